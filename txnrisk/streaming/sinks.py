"""Streaming table sinks with exactly-once writes across restarts.

Each table stores its checkpoint in its own directory to keep the checkpoint and data in sync.
"""

from __future__ import annotations

import json
import logging
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType

from txnrisk.session import temporary_settings
from txnrisk.sources import files
from txnrisk.sources.versions import VersionedOutput, Version

logger = logging.getLogger(__name__)

_STATE_STORE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}
_ROWS = "rows"
_TOO_LATE = "too_late"
_POLL_SECONDS = 5

OnChangeCallback = Callable[[DataFrame, DataFrame, int], None]
"""Callback that receives the previous rows for changed keys, their new rows, and the batch ID."""


@dataclass(frozen=True)
class StreamSchedule:
    """Trigger and state partitioning settings for a streaming query."""

    interval: str | None = None
    """Processing-time trigger interval. If unset, process all available data and stop."""

    state_partitions: int | None = None
    """State partition count, fixed at first start. Defaults to ``spark.sql.shuffle.partitions``."""


class _StreamTable:
    """Base class for sinks that store their checkpoint, schema and data in one directory."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.spark = spark
        self.root = str(root)
        self._schema_file = files.join(self.root, "_schema.json")

    def pinned(self, name: str, value: int) -> int:
        """Persist a setting that streaming state depends on, and return the first value stored."""
        path = files.join(self.root, f"_{name}")
        if not files.exists(self.spark, path):
            files.create_text_file(self.spark, path, str(value))
        return int(files.read_text(self.spark, path))

    def wait(self, query: StreamingQuery) -> None:
        """Await query termination, recording how many rows the watermark dropped in each batch."""
        last_recorded_id, terminated = -1, False
        while not terminated:
            terminated = query.awaitTermination(_POLL_SECONDS)
            for progress in query.recentProgress:
                dropped_count = sum(
                    state.numRowsDroppedByWatermark for state in progress.stateOperators
                )
                if dropped_count and progress.batchId > last_recorded_id:
                    last_recorded_id = progress.batchId
                    self.pinned(f"{_TOO_LATE}/{last_recorded_id}", dropped_count)
                    logger.warning(
                        "Batch %d ignored %d rows beyond the horizon",
                        last_recorded_id,
                        dropped_count,
                    )

    def too_late(self) -> dict[int, int]:
        """Return the counts of dropped late rows recorded by :meth:`wait`, keyed by batch ID."""
        late_counts_dir = files.join(self.root, f"_{_TOO_LATE}")
        return {
            int(name): int(
                files.read_text(self.spark, files.join(late_counts_dir, name))
            )
            for name in files.list_names(self.spark, late_counts_dir)
        }

    def _schema(self) -> StructType:
        return StructType.fromJson(
            json.loads(files.read_text(self.spark, self._schema_file))
        )

    def _start(
        self, writer: DataStreamWriter, schema: StructType, schedule: StreamSchedule
    ) -> StreamingQuery:
        spark = self.spark
        if not files.exists(spark, self._schema_file):
            files.create_text_file(spark, self._schema_file, schema.json())
        settings = {
            key: spark.conf.get(key, None) or default
            for key, default in _STATE_STORE_SETTINGS.items()
        }
        if schedule.state_partitions:
            settings["spark.sql.shuffle.partitions"] = str(schedule.state_partitions)
        if schedule.interval:
            writer = writer.trigger(processingTime=schedule.interval)
        else:
            writer = writer.trigger(availableNow=True)
        # The query copies the session config on start, so the original can be restored immediately.
        with temporary_settings(spark, settings):
            return writer.option(
                "checkpointLocation", files.join(self.root, "_checkpoint")
            ).start()


class AppendTable(_StreamTable):
    """An append-only Parquet table. Spark's file sink hides files from uncommitted batches."""

    def start(
        self,
        stream: DataFrame,
        schedule: StreamSchedule = StreamSchedule(),
        partition_by: Sequence[str] = (),
    ) -> StreamingQuery:
        """Start or resume appending the stream's rows."""
        writer = stream.writeStream.format("parquet").option(
            "path", files.join(self.root, _ROWS)
        )
        return self._start(writer.partitionBy(*partition_by), stream.schema, schedule)

    def read(self) -> DataFrame:
        """Return the rows from all committed batches."""
        return self.spark.read.schema(self._schema()).parquet(
            files.join(self.root, _ROWS)
        )


class _VersionedTable(_StreamTable):
    """Base class for sinks that publish one version per micro-batch, numbered by batch ID."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        super().__init__(spark, root)
        self.output = VersionedOutput(spark, root)
        self._last_batch_no = -1
        self._live_versions = 0

    def _start(
        self, writer: DataStreamWriter, schema: StructType, schedule: StreamSchedule
    ) -> StreamingQuery:
        # List versions once at startup so per-batch cost does not grow with the table's history.
        live_versions = self.output.live()
        self._last_batch_no = live_versions[-1].number if live_versions else -1
        self._live_versions = len(live_versions)
        return super()._start(writer, schema, schedule)

    @contextmanager
    def _publishing(self, batch_id: int, increment: bool) -> Iterator[Version]:
        with self.output.publish(batch_id, increment) as version:
            yield version
        self._last_batch_no = batch_id
        self._live_versions = self._live_versions + 1 if increment else 1


class BatchLog(_VersionedTable):
    """An append-only Parquet table that stores the result of transforming each micro-batch."""

    def start(
        self,
        stream: DataFrame,
        transform: Callable[[DataFrame], DataFrame],
        schema: str,
        schedule: StreamSchedule = StreamSchedule(),
        partition_by: Sequence[str] = (),
    ) -> StreamingQuery:
        """Start or resume appending ``transform(batch_df)`` for each batch of a stateless stream.

        ``schema`` is the DDL schema of the transformed rows, excluding partition columns.
        """

        def append_batch(batch_df: DataFrame, batch_id: int) -> None:
            if batch_id > self._last_batch_no:
                with self._publishing(batch_id, increment=True) as version:
                    version.write(_ROWS, transform(batch_df), partition_by)

        return self._start(
            stream.writeStream.foreachBatch(append_batch),
            StructType.fromDDL(schema),
            schedule,
        )

    def read(self) -> DataFrame:
        """Return the rows from all committed batches."""
        return self.output.read_live(_ROWS, self._schema())


class UpsertTable(_VersionedTable):
    """A merge-on-read Parquet table with one current row per key.

    Each batch writes only changed rows, so write cost does not grow with table size, and readers
    select the latest row per key. The table is fully compacted every ``compact_every`` batches
    to bound read cost.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        keys: Sequence[str],
        compact_every: int = 50,
    ) -> None:
        super().__init__(spark, root)
        self.keys = keys
        self.compact_every = compact_every

    def start(
        self,
        stream: DataFrame,
        schedule: StreamSchedule = StreamSchedule(),
        on_change: OnChangeCallback | None = None,
    ) -> StreamingQuery:
        """Start or resume upserting the changed rows of a streaming aggregation.

        ``on_change`` is called before a batch becomes visible to readers. It may be called again
        for the same batch after a restart.
        """
        upsert = partial(self._upsert, on_change=on_change)
        writer = stream.writeStream.outputMode("update").foreachBatch(upsert)
        return self._start(writer, self._numbered(stream, 0).schema, schedule)

    def read(self) -> DataFrame:
        """Return the latest row for each key."""
        return self._newest(self._stored()).drop("batch_no")

    def _upsert(
        self, changes_df: DataFrame, batch_id: int, on_change: OnChangeCallback | None
    ) -> None:
        if batch_id <= self._last_batch_no:
            # A replayed batch is already written, but must be evaluated to commit its state.
            changes_df.write.format("noop").mode("append").save()
            return
        output_df = self._numbered(changes_df, batch_id)
        should_compact = self._live_versions >= self.compact_every
        if should_compact:
            output_df = self._newest(output_df.unionByName(self._stored()))
        with self._publishing(batch_id, increment=not should_compact) as version:
            version.write(_ROWS, output_df)
            if on_change:
                after_df = version.read(_ROWS).filter(F.col("batch_no") == batch_id)
                before_df = self._newest(
                    self._stored().join(after_df, list(self.keys), "semi")
                )
                on_change(
                    before_df.drop("batch_no"), after_df.drop("batch_no"), batch_id
                )

    @staticmethod
    def _numbered(df: DataFrame, batch_id: int) -> DataFrame:
        return df.withColumn("batch_no", F.lit(batch_id).cast("bigint"))

    def _stored(self) -> DataFrame:
        return self.output.read_live(_ROWS, self._schema())

    def _newest(self, df: DataFrame) -> DataFrame:
        recency_rank = F.row_number().over(
            Window.partitionBy(*self.keys).orderBy(F.desc("batch_no"))
        )
        return df.withColumn("age", recency_rank).filter("age = 1").drop("age")
