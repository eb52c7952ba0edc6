"""Data-quality and exploration jobs over ``card_txns``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txnrisk.columns import KEY, LABEL, MEASURES
from txnrisk.functions.rates import is_labelled
from txnrisk.operators import cleaning, patterns, profiling, quantiles
from txnrisk.plans.inputs import output_folder, load_repaired_transactions, transactions
from txnrisk.sources.versions import VersionedOutput


def class_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the transactions by class before any cleaning, to measure class imbalance."""
    return profiling.compute_class_balance(transactions(spark, data_dir))


def column_type_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the effect of type coercion and the number of invalid values in each column."""
    return profiling.audit_types(transactions(spark, data_dir))


def row_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows dropped by feature assembly per class, to surface any loss of fraud rows."""
    return profiling.compute_row_retention(transactions(spark, data_dir))


def duplicate_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate transactions and identify those with conflicting labels."""
    return profiling.find_duplicate_groups(transactions(spark, data_dir))


def quarantine_unusable_rows(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Split the table into clean and quarantined rows, listing each row's invalid columns.

    Both are written in a single pass, as the ``status`` partitions of ``rows``, with their original
    values unchanged.
    """
    txns = transactions(spark, data_dir)
    validated_df = txns.withColumn(
        "bad_columns", cleaning.faulty_columns(txns)
    ).withColumn("status", F.expr("if(size(bad_columns) = 0, 'clean', 'quarantined')"))
    with VersionedOutput(
        spark, output_folder(spark, output_dir, "quarantine")
    ).publish() as version:
        version.write("rows", validated_df, partition_by=["status"])
    return (
        version.read("rows")
        .filter("status = 'quarantined'")
        .select(KEY, LABEL, "bad_columns")
    )


def recover_text_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse time values stored as strings, and flag weekend transactions."""
    return cleaning.recover_times(transactions(spark, data_dir))


def extract_fraud_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract all known frauds for investigation, including rows with data-quality issues."""
    frauds = cleaning.filter_label(load_repaired_transactions(spark, data_dir), 1)
    return frauds.select(KEY, "merchant_id", "time_seconds", "amount")


def fraud_by_weekday_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the fraud rate by weekday and hour, with subtotals for each and a grand total."""
    return patterns.compute_fraud_rate_by_weekday_hour(
        load_repaired_transactions(spark, data_dir)
    )


def merchant_fraud_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank merchants by fraud count, to show how concentrated fraud is."""
    return patterns.rank_merchants_by_fraud(load_repaired_transactions(spark, data_dir))


def frequent_amounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the most frequent amounts in each class, which can indicate card testing."""
    return patterns.find_frequent_amounts(load_repaired_transactions(spark, data_dir))


def amount_percentiles_by_class(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact amount percentiles per class, to help choose amount ranges."""
    labelled = load_repaired_transactions(spark, data_dir).filter(is_labelled())
    return quantiles.exact_percentiles(
        labelled, [LABEL], "amount", (25, 50, 75, 90, 99)
    )


def approx_feature_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the edges of 32 equal-frequency bins for each stored feature, without sorting."""
    txns = load_repaired_transactions(spark, data_dir)
    return quantiles.approximate_bin_edges(txns, [*MEASURES, "time_seconds"])


def approx_daily_distinct_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct merchants and amounts, per day and overall."""
    return patterns.estimate_daily_distinct_counts(
        load_repaired_transactions(spark, data_dir)
    )
