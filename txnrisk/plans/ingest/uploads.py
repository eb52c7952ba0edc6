"""Batch ingestion, streaming ingestion and schema inference for a directory tree of CSV uploads."""

from __future__ import annotations

import logging
from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from txnrisk.operators import discovery, uploads
from txnrisk.session import listing_settings, temporary_settings
from txnrisk.sources import text_files, trees
from txnrisk.sources.tables import register_table
from txnrisk.sources.versions import VersionedOutput, Version
from txnrisk.sources.workspace import checkpoint
from txnrisk.streaming.sinks import BatchLog, StreamSchedule

logger = logging.getLogger(__name__)


def find_hidden_uploads(listing: DataFrame) -> DataFrame:
    """Return ``file_path`` and ``reason`` for the hidden files in a listing, and log their count.

    A file is hidden if any component of its path starts with ``_`` or ``.``. Spark cannot read
    these files until they are renamed.
    """
    reason = F.lit(uploads.HIDDEN_NAME).alias("reason")
    hidden = listing.filter("is_hidden").select("file_path", reason)
    if example := hidden.first():
        logger.warning(
            "%d hidden files were not loaded, such as %s", hidden.count(), example[0]
        )
    return hidden


def _read_uploads(
    spark: SparkSession, raw_dir: str
) -> tuple[text_files.TextFiles, DataFrame]:
    """Return the readable and the hidden uploads from a single recursive directory listing."""
    listing = trees.list_directory(spark, raw_dir)
    return text_files.read_files(
        listing.filter("NOT is_hidden"), [raw_dir]
    ), find_hidden_uploads(listing)


def _with_status(typed_df: DataFrame) -> DataFrame:
    # Partitioning by status lets a single write populate both the staged table and the quarantine.
    return typed_df.withColumn(
        "status", F.expr("if(reason IS NULL, 'good', 'quarantined')")
    )


def ingest_folder(spark: SparkSession, raw_dir: str, staged_dir: str) -> Version:
    """Stage all files under ``raw_dir`` as Parquet, replacing the previously staged data.

    Read the version's ``lines`` with ``uploads.good_rows`` and
    ``uploads.filter_quarantined_lines``. Each file returned by :func:`find_hidden_uploads` is
    quarantined as a single row with a null ``line``.
    """
    source_files, hidden = _read_uploads(spark, raw_dir)
    typed_df = uploads.parse_typed_lines(source_files).unionByName(
        hidden, allowMissingColumns=True
    )
    with VersionedOutput(spark, staged_dir).publish() as version:
        version.write("lines", _with_status(typed_df), partition_by=["status"])
    return version


def watch_folder(
    spark: SparkSession,
    raw_dir: str,
    table: BatchLog,
    schedule: StreamSchedule = StreamSchedule(),
    max_files: int | None = None,
) -> StreamingQuery:
    """Start a stream that appends each new file under ``raw_dir`` to ``table`` exactly once.

    Read the table with ``uploads.good_rows`` and ``uploads.filter_quarantined_lines``.
    """

    def parse_batch(batch: DataFrame) -> DataFrame:
        return _with_status(
            uploads.parse_typed_lines(text_files.read_files(batch, [raw_dir]))
        )

    stream = text_files.watch_directory(spark, raw_dir, max_files)
    return table.start(
        stream, parse_batch, uploads.TYPED_SCHEMA, schedule, partition_by=["status"]
    )


def load_new_uploads(
    spark: SparkSession,
    raw_dir: str,
    table: BatchLog,
    schedule: StreamSchedule = StreamSchedule(),
    max_files: int | None = None,
) -> None:
    """Log any hidden files, then run :func:`watch_folder` and block until the query terminates."""
    find_hidden_uploads(trees.list_directory(spark, raw_dir))
    # The file source uses the calling session's listing settings for the lifetime of the query.
    with temporary_settings(spark, listing_settings(spark)):
        watch_folder(spark, raw_dir, table, schedule, max_files).awaitTermination()


@dataclass(frozen=True)
class CrawlResult:
    """The registered table name and the column profiles produced by a crawl."""

    table: str
    columns: DataFrame


def crawl_folder(
    spark: SparkSession,
    raw_dir: str,
    table_dir: str,
    database: str,
    table: str,
    declared_types: Mapping[str, str] | None = None,
    only_declared: bool = False,
    limit: discovery.ColumnLimit = discovery.ColumnLimit(),
) -> CrawlResult:
    """Infer the schema of the files under ``raw_dir`` and register their rows as a table.

    A CSV table cannot span files with different column orders, so the typed rows are written as
    Parquet to ``table_dir``. ``declared_types`` adds columns or overrides their inferred types.
    Every header name becomes a typed column, unless ``only_declared`` restricts the table to the
    declared columns. Exceeding the column ``limit`` fails the crawl and leaves the previous table
    in place. The profile covers all discovered columns, and the version's ``hidden`` dataset lists
    the files returned by :func:`find_hidden_uploads`.
    """
    source_files, hidden = _read_uploads(spark, raw_dir)
    layouts = checkpoint(discovery.get_valid_layouts(source_files))
    with VersionedOutput(spark, table_dir).publish() as version:
        version.write("columns", discovery.profile_columns(source_files, layouts))
        column_profiles = version.read("columns")
        version.write("hidden", hidden)
        inferred_types, has_other_columns = (
            ({}, False)
            if only_declared
            else discovery.resolve_column_types(column_profiles, limit)
        )
        # A table needs at least one column, even when there are no files to infer a schema from.
        column_types = {**inferred_types, **(declared_types or {})} or {"": "string"}
        typed_df = discovery.parse_typed_rows(
            source_files, layouts, column_types, has_other_columns
        )
        version.write("rows", typed_df)
    qualified_name = register_table(
        spark, database, table, version.folder("rows"), typed_df.schema
    )
    return CrawlResult(qualified_name, column_profiles.drop("position"))
