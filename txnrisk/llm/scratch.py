"""Materialize intermediate tables on shared cluster storage so they survive executor loss."""

from __future__ import annotations

import itertools
import uuid

from pyspark.sql import DataFrame, SparkSession

from txnrisk.session import temporary_settings
from txnrisk.sources import files
from txnrisk.sources.workspace import new_temp_path

# Small row groups limit the size of read batches when rows contain full texts.
_PARQUET_OPTIONS = {"compression": "zstd", "parquet.block.size": str(8 << 20)}
_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}
# Each task writes one bucket or a few small ones, so concurrent writers avoid a sort.
_CONCURRENT_WRITERS_CONF = {"spark.sql.maxConcurrentOutputFileWriters": "8"}


def write_table(df: DataFrame, folder: str) -> DataFrame:
    """Write a new Parquet table, clean up its upstream shuffle files, and read it back."""
    spark = df.sparkSession
    with temporary_settings(spark, _SHUFFLE_CLEANUP_CONF):
        df.write.options(**_PARQUET_OPTIONS).parquet(folder)
    return spark.read.schema(df.schema).parquet(files.escape_glob(folder))


def stored(df: DataFrame) -> DataFrame:
    """Materialize a DataFrame and retain its files until the application exits."""
    folder = new_temp_path(df.sparkSession, "result")
    table = write_table(df, folder)
    files.discard_on_exit(df.sparkSession, folder)
    return table


class Scratch:
    """Context manager for the temporary tables of one operator call. Deletes them on exit."""

    def __init__(self, spark: SparkSession):
        self._spark = spark
        self._folder = new_temp_path(spark, "work")
        self._numbers = itertools.count()
        self._in_catalog: list[str] = []

    def __enter__(self) -> Scratch:
        return self

    def __exit__(self, *exc_info) -> None:
        try:
            for name in self._in_catalog:
                self._spark.sql(f"DROP TABLE IF EXISTS {name}")
        finally:
            files.delete_scratch_folder(self._spark, self._folder)

    def _next_folder(self) -> str:
        return files.join(self._folder, str(next(self._numbers)))

    def keep(self, df: DataFrame) -> DataFrame:
        """Materialize a DataFrame and truncate its lineage."""
        return write_table(df, self._next_folder())

    def keep_bucketed(self, df: DataFrame, key: str) -> DataFrame:
        """Like :meth:`keep`, but bucket data grouped by ``key`` so joins on it need no reshuffle.

        There is one bucket per shuffle partition. Spark tracks bucketing only in its catalog,
        so the table is registered in the current database until the ``with`` block exits.
        """
        name = f"txnrisk_work_{uuid.uuid4().hex}"
        self._in_catalog.append(name)
        n_buckets = int(self._spark.conf.get("spark.sql.shuffle.partitions"))
        # Prevent the catalog from interpreting the path as a glob pattern.
        path_options = {
            "path": files.qualify_path(self._spark, self._next_folder()),
            "__globPaths__": "false",
        }
        writer = df.write.format("parquet").options(**_PARQUET_OPTIONS, **path_options)
        with temporary_settings(
            self._spark, _SHUFFLE_CLEANUP_CONF | _CONCURRENT_WRITERS_CONF
        ):
            writer.bucketBy(n_buckets, key).saveAsTable(name)
        return self._spark.table(name)
