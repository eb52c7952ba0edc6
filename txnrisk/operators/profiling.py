"""Data quality reports on raw transactions, before schema repair. Each needs a single scan."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txnrisk.columns import KEY, LABEL, MEASURES, RAW_COLUMNS
from txnrisk.functions.fingerprints import fingerprint
from txnrisk.functions.numbers import is_finite, literal, quoted
from txnrisk.functions.rates import percent
from txnrisk.operators import cleaning
from txnrisk.operators.features import is_complete, is_scorable


def compute_class_balance(txns: DataFrame) -> DataFrame:
    """Return one row with the total, fraud, normal, unlabelled and invalid-label counts."""
    label = F.col(LABEL)
    return txns.agg(
        F.count("*").alias("txns"),
        F.count_if(label == 1).alias("frauds"),
        F.count_if(label == 0).alias("normal"),
        F.count_if(label.isNull()).alias("unlabelled"),
        F.count_if(~label.isin(0, 1)).alias("invalid"),
    ).withColumn("fraud_pct", percent("frauds", "txns"))


def audit_types(txns: DataFrame, columns: Sequence[str] = RAW_COLUMNS) -> DataFrame:
    """Report each column's raw and repaired type, with null, unparsable, non-finite and valid counts."""
    raw_types = [txns.schema[name].dataType for name in columns]
    cast_exprs = [
        cleaning.coerce_numeric_sql(name, dtype)
        for name, dtype in zip(columns, raw_types)
    ]
    repaired_cols = [f"repaired_{index}" for index in range(len(columns))]
    audit_df = txns.selectExpr(
        "*",
        *(
            f"{cast_expr} AS {alias}"
            for cast_expr, alias in zip(cast_exprs, repaired_cols)
        ),
    )
    audit_schema = audit_df.schema

    report_exprs = []
    for name, dtype, repaired_col in zip(columns, raw_types, repaired_cols):
        column = quoted(name)
        is_mixed = cleaning.is_mixed_type(dtype)
        raw_sql = f"nvl(string({column}.long), {column}.string)" if is_mixed else column
        report_exprs.append(f"""named_struct(
                'column_name', {literal(name)},
                'type_before', {literal("struct" if is_mixed else dtype.simpleString())},
                'type_after', {literal(audit_schema[repaired_col].dataType.simpleString())},
                'null_values', count(*) - count({raw_sql}),
                'unparsable', count({raw_sql}) - count({repaired_col}),
                'non_finite', count({repaired_col}) - count_if({is_finite(repaired_col)}),
                'good_values', count_if({is_finite(repaired_col)}))""")
    return audit_df.agg(F.expr(f"array({', '.join(report_exprs)}) AS reports")).select(
        F.inline("reports")
    )


def compute_row_retention(txns: DataFrame) -> DataFrame:
    """Count, per class, the rows retained by feature assembly and how many contain an infinity."""
    features = [*MEASURES, "time_seconds"]
    flags_df = cleaning.repair_schema(txns).select(
        LABEL,
        is_complete(features).alias("kept"),
        is_scorable(features).alias("finite"),
    )
    return (
        flags_df.groupBy(LABEL)
        .agg(
            F.count("*").alias("rows_in"),
            F.count_if(~F.col("kept")).alias("rows_dropped"),
            F.count_if("kept").alias("rows_kept"),
            F.count_if(F.col("kept") & ~F.col("finite")).alias("kept_with_infinity"),
        )
        .withColumn("kept_pct", percent("rows_kept", "rows_in"))
    )


def find_duplicate_groups(txns: DataFrame) -> DataFrame:
    """Return one row per group of duplicate payments, matched on their raw values.

    ``label_conflict`` marks groups with both classes. Only fingerprints are shuffled, after partial
    aggregation, so even a very large group costs one narrow row per input partition.
    """
    return (
        txns.groupBy(*fingerprint(txns, ["merchant_id", "time", *MEASURES]), "amount")
        .agg(
            F.min(KEY).alias("first_txn_id"),
            F.max(KEY).alias("last_txn_id"),
            F.count("*").alias("copies"),
            F.expr(
                f"bool_or({LABEL} <=> 0) AND bool_or({LABEL} <=> 1) AS label_conflict"
            ),
        )
        .filter("copies > 1")
        .select("first_txn_id", "last_txn_id", "copies", "amount", "label_conflict")
    )
