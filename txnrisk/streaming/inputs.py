"""Streaming sources for the jobs, and helpers that replay stored data as a stream for backfills."""

from __future__ import annotations

import math
import uuid
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader

from txnrisk.columns import COMPONENTS, MIXED_TYPE
from txnrisk.sources import files, trees
from txnrisk.sources.text_files import unpack_archive
from txnrisk.sources.workspace import materialize
from txnrisk.streaming.sinks import StreamSchedule

# The feed sends these two components as strings, and the others as doubles.
_STRING_COMPONENT_COLUMNS = ("v9", "v22")

FEED_SCHEMA = ", ".join(
    [
        "message_id bigint, txn_id bigint, received_at timestamp, merchant_id bigint",
        f"time {MIXED_TYPE}",
        *(
            f"{name} {'string' if name in _STRING_COMPONENT_COLUMNS else 'double'}"
            for name in COMPONENTS
        ),
        "amount double",
    ]
)
VERDICT_SCHEMA = "update_id bigint, txn_id bigint, reported_at timestamp, class bigint"
PREDICTION_SCHEMA = """run_id bigint, txn_id bigint, merchant_id bigint, time_seconds double,
                       amount double, class double, prediction double, fraud_score double"""

REPLAY_BATCHES = 3
# Matches the batch folder that prefixes a delivered file's original upload path.
UPLOAD_BATCH_FOLDER_PATTERN = "^wave-[0-9]+/"

_MAX_BYTES_PER_BATCH = 64 * 1024 * 1024 * 1024
_MIN_BYTES_PER_STATE_PARTITION = 1024 * 1024
_MAX_BYTES_PER_STATE_PARTITION = 1024 * 1024 * 1024


def _create_stream_reader(spark: SparkSession, schema: str) -> DataStreamReader:
    # By default, the file source ignores files timestamped over a week before the newest one.
    return spark.readStream.schema(schema).option("maxFileAge", "36500d")


def watch_parquet(
    spark: SparkSession, folder: str, schema: str, max_files: int | None = None
) -> DataFrame:
    """Stream the rows of Parquet files as they arrive in a folder."""
    reader = _create_stream_reader(spark, schema)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(folder)


@dataclass(frozen=True)
class TableReplay:
    """A stream over a stored table, with a schedule tuned to the table's size."""

    stream: DataFrame
    schedule: StreamSchedule


def _count_upload_batches(spark: SparkSession, landing_dir: str) -> int:
    return sum(
        name.startswith("wave-") for name in files.list_names(spark, landing_dir)
    )


def _publish_upload_batch(
    spark: SparkSession, landing_dir: str, write: Callable[[str], None]
) -> None:
    """Write the next batch to a hidden folder, then rename it so streams never see partial data."""
    staging = files.join(landing_dir, f"_wave-{uuid.uuid4().hex}")
    write(staging)
    files.rename(
        spark,
        staging,
        files.join(landing_dir, f"wave-{_count_upload_batches(spark, landing_dir)}"),
    )


def _stage_new_rows(
    spark: SparkSession, path: str, schema: str, landing_dir: str, num_files: int
) -> None:
    """Copy a table's not yet staged rows to ``landing_dir``, split across several files."""
    df = spark.read.schema(schema).parquet(path)
    if _count_upload_batches(spark, landing_dir):
        staged = (
            spark.read.schema(schema)
            .option("recursiveFileLookup", True)
            .parquet(landing_dir)
        )
        df = materialize(df.exceptAll(staged))
    files.make_folder(spark, landing_dir)
    if row_count := df.count():
        writer = df.write.option("maxRecordsPerFile", math.ceil(row_count / num_files))
        _publish_upload_batch(spark, landing_dir, writer.parquet)


def replay_table(
    spark: SparkSession,
    path: str,
    schema: str,
    work_dir: str,
    num_batches: int = REPLAY_BATCHES,
) -> TableReplay:
    """Stream a Parquet table in several batches. Each restart picks up newly added data.

    A folder is streamed in place, regardless of its file count, and the checkpoint tracks its files.
    A single file can't be watched or split into batches, so its rows are staged in ``work_dir``.
    That folder then remains the stream's source, even if the table later becomes a folder.
    """
    reader = _create_stream_reader(spark, schema)
    if files.exists(spark, work_dir) or not files.is_folder(spark, path):
        _stage_new_rows(spark, path, schema, work_dir, num_batches)
        path = work_dir
        reader = reader.option("recursiveFileLookup", True)

    size_bytes = files.total_bytes(spark, path)
    num_partitions = max(
        min(
            spark.sparkContext.defaultParallelism,
            size_bytes // _MIN_BYTES_PER_STATE_PARTITION + 1,
        ),
        size_bytes // _MAX_BYTES_PER_STATE_PARTITION,
    )
    batch_bytes = min(size_bytes // num_batches + 1, _MAX_BYTES_PER_BATCH)
    stream = reader.option("maxBytesPerTrigger", batch_bytes).parquet(path)
    return TableReplay(stream, StreamSchedule(state_partitions=num_partitions))


def replay_uploads(
    archive: DataFrame, landing_dir: str, num_batches: int = REPLAY_BATCHES
) -> Iterator[int]:
    """Extract archived files to a folder in ``uploaded_at`` order, yielding after each batch.

    Files already in the folder are skipped regardless of upload time, so a replay can resume after
    the archive has grown. Yields once even if there are no new files.
    """
    spark = archive.sparkSession
    files.make_folder(spark, landing_dir)
    if _count_upload_batches(spark, landing_dir):
        upload_path = F.regexp_replace(
            "file_path", UPLOAD_BATCH_FOLDER_PATTERN, ""
        ).alias("file_path")
        listing = trees.list_directory(spark, landing_dir).filter("NOT is_hidden")
        existing_paths = materialize(listing.select(upload_path).distinct())
        archive = archive.join(existing_paths, "file_path", "left_anti")

    upload_ts = F.nvl(F.unix_micros("uploaded_at"), F.lit(0))
    min_ts, max_ts = (
        archive.filter("line_no = 1").agg(F.min(upload_ts), F.max(upload_ts)).first()
    )
    if min_ts is None:
        yield 0
        return
    upload_batch = F.floor(
        (upload_ts - min_ts) / ((max_ts - min_ts) // num_batches + 1)
    )
    for batch_no in range(num_batches):
        _publish_upload_batch(
            spark,
            landing_dir,
            partial(unpack_archive, archive.filter(upload_batch == batch_no)),
        )
        yield batch_no
