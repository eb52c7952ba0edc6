"""Distributed file listing, first-line reads and moves, for stores with any number of files.

Spark's readers cannot list hidden files, stop after one line or move files, so tasks use PyArrow
file systems instead: mounted disks, HDFS, S3, GCS and Azure. If only Hadoop can access a store,
for example because its credentials are in the Spark config, a thread pool on the driver processes
it in bounded batches, with the same results.
"""

from __future__ import annotations

import codecs
import io
import re
from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor
from itertools import batched, chain

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from txnrisk.sources import files
from txnrisk.sources.workspace import checkpoint, new_temp_path

SCHEME_AND_HOST_PATTERN = r"^[A-Za-z][A-Za-z0-9+.-]*:(//[^/]*)?"
_CODECS = {"gz": "gzip", "bz2": "bz2"}
_BATCH_ROWS = 10_000
_NUM_THREADS = 16


class ArrowFileStore:
    """Executor-side file operations. Paths must be fully qualified, in Hadoop's format."""

    def __init__(self) -> None:
        self._systems = {"file:": (fs.LocalFileSystem(), "")}

    def _locate(self, path: str) -> tuple[fs.FileSystem, str]:
        store_uri = re.match(SCHEME_AND_HOST_PATTERN, path)[0]
        if store_uri not in self._systems:
            self._systems[store_uri] = fs.FileSystem.from_uri(
                re.sub("^s3a:", "s3:", store_uri) + "/"
            )
        file_system, base_path = self._systems[store_uri]
        return file_system, base_path.rstrip("/") + path.removeprefix(store_uri)

    def is_folder(self, path: str) -> bool | None:
        """Return ``True`` for a folder, ``False`` for a file or ``None`` for a missing path."""
        file_system, arrow_path = self._locate(path)
        file_type = file_system.get_file_info(arrow_path).type
        return (
            None
            if file_type == fs.FileType.NotFound
            else file_type == fs.FileType.Directory
        )

    def entries(self, folder: str) -> list[tuple[str, bool]]:
        """Return ``(name, is_folder)`` for each direct child of an existing folder."""
        file_system, arrow_path = self._locate(folder)
        file_infos = file_system.get_file_info(fs.FileSelector(arrow_path))
        return [
            (entry.base_name, entry.type == fs.FileType.Directory)
            for entry in file_infos
        ]

    def make_folder(self, path: str) -> None:
        file_system, arrow_path = self._locate(path)
        file_system.create_dir(arrow_path)

    def move(self, path: str, new_path: str) -> None:
        file_system, arrow_path = self._locate(path)
        file_system.move(arrow_path, self._locate(new_path)[1])

    def first_line(self, path: str) -> bytes | None:
        """Return the first line without its BOM or line ending, or ``None`` for an empty file."""
        file_system, arrow_path = self._locate(path)
        stream = file_system.open_input_stream(
            arrow_path, _CODECS.get(path.rpartition(".")[2])
        )
        with io.BufferedReader(stream) as reader:
            line = reader.readline().removeprefix(codecs.BOM_UTF8)
        return line.removesuffix(b"\n").removesuffix(b"\r") if line else None


class HadoopFileStore:
    """Driver-side fallback for the :class:`ArrowFileStore` operations that read no file content."""

    def __init__(self, spark: SparkSession) -> None:
        self._spark = spark

    def is_folder(self, path: str) -> bool | None:
        return (
            files.is_folder(self._spark, path)
            if files.exists(self._spark, path)
            else None
        )

    def entries(self, folder: str) -> list[tuple[str, bool]]:
        return files.list_entries(self._spark, folder)

    def make_folder(self, path: str) -> None:
        files.make_folder(self._spark, path)

    def move(self, path: str, new_path: str) -> None:
        files.rename(self._spark, path, new_path)


FileStore = ArrowFileStore | HadoopFileStore
FileBatchFunc = Callable[[FileStore, list[dict]], Iterable[dict]]


def executors_can_access(spark: SparkSession, roots: Iterable[str]) -> bool:
    """Return whether executors see the same paths as Spark. Remote paths are probed in a task."""
    paths = (files.qualify_path(spark, root) for root in roots)
    expected = {
        path: files.exists(spark, path)
        for path in paths
        if not path.startswith("file:")
    }

    def probe_paths(_: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        try:
            actual = {
                path: ArrowFileStore().is_folder(path) is not None for path in expected
            }
        except (OSError, pa.ArrowException):
            actual = None
        yield pa.record_batch({"reached": [actual == expected]})

    return (
        not expected
        or spark.range(0, 1, 1, 1).mapInArrow(probe_paths, "reached boolean").first()[0]
    )


def map_on_executors(
    df: DataFrame, func: FileBatchFunc, schema: StructType
) -> DataFrame:
    """Lazily apply ``func`` to each batch of rows on the executors."""
    arrow_schema = to_arrow_schema(schema)

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store = ArrowFileStore()
        results = chain.from_iterable(
            func(store, batch.to_pylist()) for batch in batches
        )
        for chunk in batched(results, _BATCH_ROWS):
            yield pa.RecordBatch.from_pylist(chunk, arrow_schema)

    return df.mapInArrow(process_batches, schema)


def _map_in_driver_threads(
    df: DataFrame, func: FileBatchFunc, schema: StructType
) -> DataFrame:
    spark = df.sparkSession
    store = HadoopFileStore(spark)
    temp_dir = new_temp_path(spark, "files")
    files.make_folder(spark, temp_dir)
    files.discard_on_exit(spark, temp_dir)
    with ThreadPoolExecutor(_NUM_THREADS) as pool:
        for batch in batched(
            (row.asDict() for row in df.toLocalIterator()), _BATCH_ROWS
        ):
            chunks = batched(batch, len(batch) // _NUM_THREADS + 1)
            results = chain.from_iterable(
                pool.map(lambda chunk: [*func(store, [*chunk])], chunks)
            )
            table = pa.Table.from_pylist(list(results), to_arrow_schema(schema))
            spark.createDataFrame(table, schema).write.mode("append").parquet(temp_dir)
    return spark.read.schema(schema).parquet(temp_dir)


def run_on_files(
    df: DataFrame, func: FileBatchFunc, schema: StructType, roots: Iterable[str]
) -> DataFrame:
    """Eagerly apply ``func`` to rows of paths under ``roots`` and materialize the results.

    ``func`` must be idempotent, since a task may be retried after its executor is lost.
    """
    if executors_can_access(df.sparkSession, roots):
        return checkpoint(map_on_executors(df, func, schema))
    return _map_in_driver_threads(df, func, schema)


def repartition_for_file_io(df: DataFrame, *keys) -> DataFrame:
    """Repartition across all cores, since the rows are small but each one blocks on file I/O."""
    return df.repartition(df.sparkSession.sparkContext.defaultParallelism, *keys)


def _move_own_files(store: FileStore, moves: list[dict]) -> Iterator[dict]:
    for move in moves:
        source, target = move["source"], move["target"]
        store.make_folder(target)
        for name, is_folder in store.entries(source) if store.is_folder(source) else ():
            if not is_folder:
                store.move(files.join(source, name), files.join(target, name))
        yield move


def move_files(moves: DataFrame, root: str) -> None:
    """Move the files directly in each ``source`` folder to its ``target``, skipping subfolders.

    All paths must be in the same store as ``root``, which must exist.
    """
    moves = repartition_for_file_io(moves.select("source", "target"), "source")
    run_on_files(moves, _move_own_files, moves.schema, [root])
