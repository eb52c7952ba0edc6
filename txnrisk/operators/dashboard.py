"""Dashboard tables aggregated from imported predictions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txnrisk.columns import LABEL
from txnrisk.functions.amounts import amount_band
from txnrisk.functions.rates import (
    CONFUSION_CELL_CLASSES,
    CONFUSION_CELLS,
    is_labelled,
    rates,
)


def count_by_amount_band(predictions_df: DataFrame) -> DataFrame:
    """Compute confusion counts per manifest and amount band, the basis of all dashboard tables.

    Each row is weighted by its ``copies`` column.
    """
    band = F.coalesce(amount_band(F.col("amount")), F.lit("unknown"))
    count_exprs = (
        F.expr(
            f"sum(if({LABEL} = {actual} AND prediction = {predicted}, copies, 0)) AS {cell}"
        )
        for cell, (actual, predicted) in CONFUSION_CELL_CLASSES.items()
    )
    return (
        predictions_df.filter(is_labelled() & is_labelled("prediction"))
        .groupBy("manifest_id", band.alias("band"))
        .agg(*count_exprs)
        .filter(f"{' + '.join(CONFUSION_CELLS)} > 0")
    )


def _overall(counts_df: DataFrame) -> DataFrame:
    return counts_df.groupBy("manifest_id", F.lit("all").alias("band")).agg(
        *(F.sum(cell).alias(cell) for cell in CONFUSION_CELLS)
    )


def amount_ranges(counts_df: DataFrame) -> DataFrame:
    """Return the transaction count, confusion counts, accuracy and recall for each amount band."""
    txn_count = F.expr(" + ".join(CONFUSION_CELLS)).alias("txns")
    return counts_df.select(
        "manifest_id",
        "band",
        txn_count,
        *CONFUSION_CELLS,
        *rates("accuracy_pct", "recall_pct"),
    )


def headline(counts_df: DataFrame) -> DataFrame:
    """Return the :func:`amount_ranges` metrics rolled up per manifest, with band ``'all'``."""
    return amount_ranges(_overall(counts_df))


def summarize_load_status(
    manifests_df: DataFrame, counts_df: DataFrame, failures_df: DataFrame
) -> DataFrame:
    """Return each manifest's load ``status`` and overall metrics.

    ``failures_df`` provides the status of manifests that failed to load.
    """
    status_sql = "coalesce(status, if(txns > 0, 'loaded', 'empty')) AS status"
    return (
        manifests_df.select("manifest_id")
        .join(headline(counts_df), "manifest_id", "left")
        .fillna(0, ["txns", *CONFUSION_CELLS])
        .join(failures_df, "manifest_id", "left")
        .selectExpr("manifest_id", status_sql, "txns", *CONFUSION_CELLS, "accuracy_pct")
    )


def build_confusion_matrix(counts_df: DataFrame) -> DataFrame:
    """Unpivot each manifest's confusion counts into four rows, by actual and predicted class."""
    stack_args = ", ".join(
        f"{a}, {p}, {cell}" for cell, (a, p) in CONFUSION_CELL_CLASSES.items()
    )
    return _overall(counts_df).selectExpr(
        "manifest_id",
        f"stack({len(CONFUSION_CELLS)}, {stack_args}) AS ({LABEL}, prediction, txns)",
    )
