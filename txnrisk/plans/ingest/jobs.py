"""Ingestion jobs for the uploaded CSV files, archived line by line in ``landing_lines``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txnrisk.columns import LABEL
from txnrisk.operators import uploads
from txnrisk.plans.ingest.uploads import crawl_folder, ingest_folder, load_new_uploads
from txnrisk.plans.inputs import get_database_name, output_folder, unpacked_files
from txnrisk.sources import files, text_files
from txnrisk.sources.tables import read_table
from txnrisk.sources.versions import VersionedOutput
from txnrisk.streaming.inputs import UPLOAD_BATCH_FOLDER_PATTERN, replay_uploads
from txnrisk.streaming.sinks import BatchLog

_ARCHIVE_TABLE = "landing_lines"


def _read_archived_uploads(spark: SparkSession, data_dir: str) -> text_files.TextFiles:
    return text_files.read_archive(read_table(spark, data_dir, _ARCHIVE_TABLE))


def audit_csv_headers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each upload's header for missing, extra or duplicate columns."""
    return uploads.audit_headers(_read_archived_uploads(spark, data_dir))


def split_mixed_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the uploads' mixed-type Time column, preserving non-integer values as strings."""
    return uploads.parse_mixed_column(_read_archived_uploads(spark, data_dir), "time")


def validate_csv_lines(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Quarantine each uploaded line that is unusable for training, with a rejection reason."""
    output = VersionedOutput(spark, output_folder(spark, output_dir, "faulty_lines"))
    return output.replace(
        "quarantine",
        uploads.find_invalid_lines(_read_archived_uploads(spark, data_dir)),
    )


def crawl_raw_csv(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Infer the uploads' schema from their contents and register them as a table."""
    output_dir = output_folder(spark, output_dir, "crawl")
    raw_dir = unpacked_files(spark, data_dir, _ARCHIVE_TABLE)
    return crawl_folder(
        spark, raw_dir, output_dir, get_database_name(output_dir), "uploads"
    ).columns


def ingest_csv_to_parquet(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Stage the uploads as Parquet with a common schema, and quarantine invalid lines."""
    raw_dir = unpacked_files(spark, data_dir, _ARCHIVE_TABLE)
    staged = ingest_folder(
        spark, raw_dir, output_folder(spark, output_dir, "staged_uploads")
    )
    return uploads.good_rows(staged.read("lines"))


def incremental_csv_ingest(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Ingest each upload exactly once, in arrival order, and return per-file totals.

    The stream is stopped and restarted between batches of files to simulate a scheduled job.
    """
    output_dir = output_folder(spark, output_dir, "incremental_uploads")
    landing_dir = files.join(output_dir, "inbox")
    table = BatchLog(spark, files.join(output_dir, "table"))
    for _ in replay_uploads(read_table(spark, data_dir, _ARCHIVE_TABLE), landing_dir):
        load_new_uploads(spark, landing_dir, table)
    return (
        uploads.good_rows(table.read())
        .groupBy(
            F.regexp_replace("file_path", UPLOAD_BATCH_FOLDER_PATTERN, "").alias(
                "file_path"
            )
        )
        .agg(
            F.count("*").alias("loaded_rows"),
            F.count_if(F.col(LABEL) == 1).alias("frauds"),
            F.coalesce(F.sum("amount"), F.lit(0.0)).alias("amount_total"),
        )
    )


def upload_layouts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the uploads by header layout, reading only the first line of each file."""
    raw_dir = unpacked_files(spark, data_dir, _ARCHIVE_TABLE)
    return uploads.count_layouts(text_files.read_directory(spark, raw_dir))
