"""Feature jobs over ``card_txns``. Usable rows have finite features and a label of 0 or 1."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession

from txnrisk.columns import KEY, LABEL, MEASURES
from txnrisk.operators import (
    cleaning,
    covariance,
    leakage,
    splitting,
    statistics,
    velocity,
)
from txnrisk.operators.features import (
    assemble_features,
    feature_columns,
    prepare_features,
)
from txnrisk.operators.scaling import compute_feature_moments, fit_scaler
from txnrisk.plans.inputs import (
    output_folder,
    load_repaired_transactions,
    transactions,
    register_transactions_table,
    load_usable_transactions,
)
from txnrisk.sources.tables import read_table
from txnrisk.sources.versions import VersionedOutput

logger = logging.getLogger(__name__)


def prepare_feature_table(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Stage every row of the catalog table as Parquet, with repaired types and derived features."""
    output_dir = output_folder(spark, output_dir, "prepared")
    prepared = prepare_features(
        spark.table(register_transactions_table(spark, data_dir, output_dir))
    )
    return VersionedOutput(spark, output_dir).replace(
        "prepared", prepared.drop("merchant_id")
    )


def assemble_feature_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assemble each transaction's features into an array, dropping rows with missing features."""
    return assemble_features(prepare_features(transactions(spark, data_dir))).select(
        KEY, LABEL, "features"
    )


def scaler_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean and standard deviation of each feature over the usable rows."""
    txns = load_usable_transactions(spark, data_dir)
    return compute_feature_moments(txns, feature_columns(txns))


def scale_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scale each feature of the usable rows to unit standard deviation, without centring."""
    txns = load_usable_transactions(spark, data_dir)
    scaler = fit_scaler(txns, feature_columns(txns))
    return txns.select(KEY, LABEL, scaler.scaled().alias("scaled"))


def standardize_on_training_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Standardise both splits with a scaler fitted on the training set, to avoid data leakage."""
    txns = load_usable_transactions(spark, data_dir)
    split_col = splitting.keyed_side()
    train_df, _ = splitting.sides(txns, split_col)
    scaler = fit_scaler(train_df, feature_columns(txns))
    return txns.select(
        KEY, split_col.alias("split"), scaler.scaled(center=True).alias("standardized")
    )


def random_split(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write a random 80/20 train/test split of the usable rows, along with the split sizes."""
    txns = load_usable_transactions(spark, data_dir)
    with VersionedOutput(
        spark, output_folder(spark, output_dir, "split")
    ).publish() as version:
        version.write(
            "sides", txns.select(KEY, LABEL, splitting.random_side().alias("split"))
        )
        split_df = version.read("sides")
        version.write(
            "sizes",
            split_df.groupBy("split").count().withColumnRenamed("count", "txns"),
        )
    logger.info("Rows on each side: %s", dict(version.read("sizes").collect()))
    return split_df


def keyed_split_sizes(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write a key-based train/test split that is stable as the table grows, and return its sizes.

    Both datasets are written in a single pass, as the ``split`` partitions of ``rows``.
    """
    split_df = load_usable_transactions(spark, data_dir).withColumn(
        "split", splitting.keyed_side()
    )
    with VersionedOutput(
        spark, output_folder(spark, output_dir, "split")
    ).publish() as version:
        version.write("rows", split_df, partition_by=["split"])
    return splitting.compute_split_sizes(version.read("rows"))


def model_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the model job's input, usable, training and test rows, without training a model."""
    return splitting.row_counts(
        prepare_features(transactions(spark, data_dir)), splitting.keyed_side()
    )


def split_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the test rows that have a duplicate in the training set, as they bias the metrics."""
    txns = load_usable_transactions(spark, data_dir)
    return splitting.count_train_test_overlap(
        txns, splitting.keyed_side(), [*MEASURES, "time_seconds"]
    )


def feature_class_separation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how well each feature separates fraudulent from normal transactions."""
    txns = load_usable_transactions(spark, data_dir)
    return statistics.compute_class_separation(txns, feature_columns(txns))


def feature_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each feature's correlation with the other features and with the label."""
    txns = load_usable_transactions(spark, data_dir)
    return covariance.compute_correlations(txns, [*feature_columns(txns), LABEL])


def label_leak_screen(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag features that are predictive enough on their own to suggest label leakage."""
    txns = load_usable_transactions(spark, data_dir)
    return leakage.detect_label_leakage(txns, feature_columns(txns))


def feature_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure feature drift (PSI) in ``txn_feed`` against ``card_txns``, as a retraining signal."""
    feed = cleaning.repair_schema(
        read_table(spark, data_dir, "txn_feed")
    ).dropDuplicates(["message_id"])
    return statistics.compute_psi(
        load_repaired_transactions(spark, data_dir), feed, MEASURES
    )


def merchant_velocity_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute trailing-hour merchant velocity features for each transaction, without lookahead."""
    return velocity.compute_last_hour_activity(
        load_repaired_transactions(spark, data_dir)
    )


def merchant_fraud_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each transaction's merchant fraud rate over the last four weeks of known labels."""
    return velocity.compute_fraud_history(load_repaired_transactions(spark, data_dir))
