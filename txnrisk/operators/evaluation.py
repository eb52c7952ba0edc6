"""Evaluation reports for scored transactions, which have ``class`` and ``prediction`` columns.

``by`` lists the grouping columns that identify a model run. Pass ``by=()`` for a single run.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from txnrisk.columns import KEY, LABEL
from txnrisk.functions import clock
from txnrisk.functions.amounts import (
    BAND_EDGES,
    amount_band,
    positive_amount_or_null,
    sum_positive_amounts,
)
from txnrisk.functions.numbers import is_finite, literal
from txnrisk.functions.rates import (
    CONFUSION_CELLS,
    confusion_counts,
    detection_counts,
    is_labelled,
    percent,
    percent_or_zero,
    rates,
)
from txnrisk.operators.updates import latest_verdicts

BY_RUN = ("run_id",)

OUTCOME_FILTERS = {
    "correct": f"prediction = {LABEL}",
    "caught": f"prediction = 1 AND {LABEL} = 1",
    "flagged": "prediction = 1",
}

# Exported metrics, in export order. Dashboards depend on these names.
_METRICS = {
    "Accuracy": "try_divide(100D * correct, txns)",
    "Total Transactions Processed": "txns",
    "Actual Frauds in Test Set": "frauds",
    "Frauds Correctly Detected": "caught",
    "Precision_Estimate": "nvl(try_divide(100D * caught, flagged), 0)",
    "Recall_Estimate": "nvl(try_divide(100D * caught, frauds), 0)",
}


def deduplicate_predictions(
    scored_df: DataFrame, by: Sequence[str] = BY_RUN
) -> DataFrame:
    """Keep one row per run and transaction, dropping duplicates left by retried writes."""
    return scored_df.dropDuplicates([*by, KEY])


def _fill_missing_runs(
    counts_df: DataFrame, runs: DataFrame | None, by: Sequence[str]
) -> DataFrame:
    """Add zero-filled rows for runs with no predictions."""
    if runs is None:
        return counts_df
    return counts_df.join(runs.select(*by), list(by), "full").fillna(0)


def _count_run_outcomes(scored_df: DataFrame, by: Sequence[str]) -> DataFrame:
    correct_count = F.expr(f"count_if({OUTCOME_FILTERS['correct']}) AS correct")
    return scored_df.groupBy(*by).agg(*detection_counts(), correct_count)


def filter_outcome(scored_df: DataFrame, outcome: str) -> DataFrame:
    """Filter predictions by outcome: ``'correct'``, ``'caught'`` or ``'flagged'``."""
    return scored_df.filter(OUTCOME_FILTERS[outcome])


def extract_outcomes(scored_df: DataFrame) -> DataFrame:
    """Build all three extracts in one scan: a row per prediction and matching ``extract_name``."""
    names_sql = ", ".join(
        f"if({predicate}, {literal(name)}, NULL)"
        for name, predicate in OUTCOME_FILTERS.items()
    )
    extracts_df = scored_df.selectExpr(
        f"explode(array({names_sql})) AS extract_name", "*"
    )
    return extracts_df.filter("extract_name IS NOT NULL")


def metrics_table(
    scored_df: DataFrame, by: Sequence[str] = (), runs: DataFrame | None = None
) -> DataFrame:
    """Compute each run's six exported ``metric`` and ``value`` rows in a single aggregation.

    Unlabelled rows count as processed and incorrect. ``runs`` adds runs with no predictions.
    """
    stack_args = ", ".join(
        f"{literal(name)}, double({sql})" for name, sql in _METRICS.items()
    )
    counts_df = _fill_missing_runs(_count_run_outcomes(scored_df, by), runs, by)
    return counts_df.selectExpr(
        *by, f"stack({len(_METRICS)}, {stack_args}) AS (metric, value)"
    )


def build_scorecard(
    scored_df: DataFrame, by: Sequence[str] = BY_RUN, runs: DataFrame | None = None
) -> DataFrame:
    """Return confusion counts and all rates, including the accuracy of an all-negative baseline."""
    counts_df = scored_df.groupBy(*by).agg(*confusion_counts())
    return _fill_missing_runs(counts_df, runs, by).select("*", *rates())


def confusion_matrix(scored_df: DataFrame, by: Sequence[str] = BY_RUN) -> DataFrame:
    """Count rows by actual and predicted class, with each count's percentage of the actual class."""
    counts_df = scored_df.groupBy(*by, LABEL, "prediction").agg(
        F.count("*").alias("txns")
    )
    class_total = F.sum("txns").over(Window.partitionBy(*by, LABEL))
    return counts_df.withColumn("class_pct", percent("txns", class_total))


def compute_detection_by_amount(
    scored_df: DataFrame,
    edges: Sequence[float] = BAND_EDGES,
    by: Sequence[str] = BY_RUN,
) -> DataFrame:
    """Return transaction, fraud, flagged and true positive counts, and recall, per amount band."""
    return (
        scored_df.groupBy(*by, amount_band(F.col("amount"), edges).alias("band"))
        .agg(*detection_counts())
        .withColumn("recall_pct", percent_or_zero("caught", "frauds"))
    )


def summarize_kpis(
    txns_df: DataFrame, scored_df: DataFrame, runs: DataFrame
) -> DataFrame:
    """Return each run's test metrics with the full dataset's transaction and fraud counts."""
    dataset_totals_df = txns_df.agg(
        F.struct(
            F.count("*").alias("txns"), F.count_if(F.col(LABEL) == 1).alias("frauds")
        )
    )
    counts_df = runs.select("run_id", "model_name").join(
        _count_run_outcomes(scored_df, BY_RUN), "run_id", "left"
    )
    return (
        counts_df.fillna(0)
        .withColumn("dataset", dataset_totals_df.scalar())
        .select(
            "run_id",
            "model_name",
            F.col("dataset.txns").alias("dataset_txns"),
            F.col("dataset.frauds").alias("dataset_frauds"),
            F.col("txns").alias("test_txns"),
            F.col("frauds").alias("test_frauds"),
            F.col("caught").alias("frauds_caught"),
            percent("correct", "txns").alias("accuracy_pct"),
        )
    )


def sum_amounts_by_outcome(
    scored_df: DataFrame, by: Sequence[str] = BY_RUN
) -> DataFrame:
    """Sum transaction amounts for true positives, false negatives and false positives."""

    def amount_if(actual: int, predicted: int) -> Column:
        return F.when(
            (F.col(LABEL) == actual) & (F.col("prediction") == predicted),
            F.col("amount"),
        )

    # True negatives add nothing, so null their keys to deduplicate them to one row per run.
    is_fraud_or_flagged = (F.col(LABEL) == 1) | (F.col("prediction") == 1)
    labelled_df = scored_df.filter(is_labelled()).withColumn(
        KEY, F.when(is_fraud_or_flagged, F.col(KEY))
    )
    totals_df = (
        deduplicate_predictions(labelled_df, by)
        .groupBy(*by)
        .agg(
            sum_positive_amounts(amount_if(1, 1)).alias("caught_amount"),
            sum_positive_amounts(amount_if(1, 0)).alias("missed_amount"),
            sum_positive_amounts(amount_if(0, 1)).alias("blocked_amount"),
            F.max(positive_amount_or_null(amount_if(1, 0))).alias("largest_miss"),
        )
    )
    total_fraud_amount = F.col("caught_amount") + F.col("missed_amount")
    return totals_df.select(
        *by,
        "caught_amount",
        "missed_amount",
        "blocked_amount",
        percent_or_zero("caught_amount", total_fraud_amount).alias("value_recall_pct"),
        "largest_miss",
    )


def compute_daily_trend(scored_df: DataFrame, by: Sequence[str] = BY_RUN) -> DataFrame:
    """Return daily detection counts with rolling recall and precision over seven calendar days."""
    daily_df = (
        scored_df.filter(is_labelled() & F.expr(is_finite("time_seconds")))
        .groupBy(*by, clock.period_no(F.col("time_seconds"), clock.DAY).alias("day_no"))
        .agg(*detection_counts())
    )
    window_7d = (
        Window.partitionBy(*by).orderBy("day_no").rangeBetween(-6, Window.currentRow)
    )
    caught_7d = F.sum("caught").over(window_7d)
    return daily_df.select(
        "*",
        percent_or_zero(caught_7d, F.sum("frauds").over(window_7d)).alias(
            "recall_7d_pct"
        ),
        percent_or_zero(caught_7d, F.sum("flagged").over(window_7d)).alias(
            "precision_7d_pct"
        ),
    )


def restate_with_label_updates(
    scored_df: DataFrame, updates_df: DataFrame, by: Sequence[str] = BY_RUN
) -> DataFrame:
    """Compute precision and recall against the original (``'at_run'``) and ``'latest'`` labels."""
    predictions_df = scored_df.select(*by, KEY, LABEL, "prediction").distinct()
    counts_df = (
        predictions_df.join(latest_verdicts(updates_df), KEY, "left")
        .selectExpr(
            *by,
            "prediction",
            f"stack(2, 'at_run', double({LABEL}), 'latest', double(nvl(verdict, {LABEL})))"
            f" AS (basis, {LABEL})",
        )
        .groupBy(*by, "basis")
        .agg(*confusion_counts())
    )
    return counts_df.select(
        *by, "basis", *CONFUSION_CELLS, *rates("precision_pct", "recall_pct")
    )
