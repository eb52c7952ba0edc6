"""Shared model fitting utilities: deterministic partitioning and parallel execution."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import AbstractContextManager, contextmanager
from typing import TypeVar

from pyspark import StorageLevel, inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from txnrisk.columns import KEY
from txnrisk.session import limit_codegen_method_size
from txnrisk.sources import files

_MIN_ROWS_PER_PARTITION = 2_000
_MAX_ROWS_PER_PARTITION = 2_000_000
_PARTITION_STEP = 8
_PARALLEL_FITS = 4

Item = TypeVar("Item")
Result = TypeVar("Result")


def choose_num_partitions(num_rows: int) -> int:
    """Choose the partition count from the row count alone, so it is the same on every cluster.

    At each tree level, a task shuffles split statistics whose size depends on the forest, not on
    the task's row count. Partition size therefore grows with the table, as far as memory allows.
    """
    target = max(math.sqrt(num_rows) / 100, num_rows / _MAX_ROWS_PER_PARTITION)
    rounded = math.ceil(target / _PARTITION_STEP) * _PARTITION_STEP
    return max(1, min(rounded, num_rows // _MIN_ROWS_PER_PARTITION))


@contextmanager
def cached(df: DataFrame, level: StorageLevel) -> Iterator[DataFrame]:
    """Persist the DataFrame lazily and unpersist it when the context exits."""
    df.persist(level)
    try:
        yield df
    finally:
        df.unpersist()


def cache_deterministic_layout(
    df: DataFrame,
    num_rows: int,
    level: StorageLevel = StorageLevel.MEMORY_AND_DISK_DESER,
) -> AbstractContextManager[DataFrame]:
    """Cache the DataFrame, partitioned and sorted by key for a deterministic row order.

    MLlib seeds its sampling per partition and samples in row order. With this layout, a seed gives
    the same model regardless of input file layout, and a lost partition is recomputed identically.
    """
    return cached(
        df.repartition(choose_num_partitions(num_rows), KEY).sortWithinPartitions(KEY),
        level,
    )


def spread_for_scoring(df: DataFrame) -> DataFrame:
    """Repartition if there are fewer files than cores, as scoring costs far more than a shuffle."""
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(num_cores, KEY)
        if files.count_input_files(df) < num_cores
        else df
    )


def fit_in_parallel(
    spark: SparkSession, fit_fn: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Run independent fits in a bounded thread pool to keep executors busy between jobs."""
    with limit_codegen_method_size(spark), ThreadPoolExecutor(_PARALLEL_FITS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(fit_fn), item)
            for item in items
        ]
        return [future.result() for future in futures]
