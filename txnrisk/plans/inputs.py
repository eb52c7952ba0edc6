"""Input loaders and output directory helpers shared by the built-in jobs."""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession

from txnrisk.operators import cleaning
from txnrisk.operators.features import prepare_features, usable_rows
from txnrisk.sources import files
from txnrisk.sources.tables import read_table, register_table, get_table_path
from txnrisk.sources.text_files import unpack_archive
from txnrisk.sources.workspace import new_temp_path


def output_folder(spark: SparkSession, output_dir: str | None, job_name: str) -> str:
    """Return ``output_dir`` if given, otherwise a new temporary path in the shared workspace."""
    return str(output_dir) if output_dir else new_temp_path(spark, job_name)


def get_database_name(output_dir: str) -> str:
    """Derive a database name from ``output_dir``, so that a rerun updates only its own tables."""
    return f"txnrisk_{hashlib.sha256(output_dir.encode()).hexdigest()[:12]}"


def transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the raw card transactions, normalising only the case of their column names."""
    return cleaning.normalize_names(read_table(spark, data_dir, "card_txns"))


def register_transactions_table(
    spark: SparkSession, data_dir: str, output_dir: str
) -> str:
    """Register the stored card transactions in the catalog and return the table's name."""
    schema = read_table(spark, data_dir, "card_txns").schema
    path = get_table_path(data_dir, "card_txns")
    return register_table(
        spark, get_database_name(output_dir), "transactions", path, schema
    )


def load_repaired_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all card transactions, with strings cast to numbers and a scalar ``time_seconds``."""
    return cleaning.repair_schema(transactions(spark, data_dir))


def load_usable_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the card transactions that are usable for training, with their features."""
    return usable_rows(
        prepare_features(cleaning.coerce_before_filter(transactions(spark, data_dir)))
    )


def predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the predictions of all model runs."""
    return read_table(spark, data_dir, "run_predictions")


def model_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the ``model_runs`` table, which has one row per run."""
    return read_table(spark, data_dir, "model_runs")


def unpacked_files(spark: SparkSession, data_dir: str, archive_table: str) -> str:
    """Extract the files in an archive table to a temporary directory and return its path."""
    temp_dir = new_temp_path(spark, archive_table)
    unpack_archive(read_table(spark, data_dir, archive_table), temp_dir)
    files.discard_on_exit(spark, temp_dir)
    return temp_dir
