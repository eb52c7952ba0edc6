"""Deterministic, hash-based train/test splitting.

``DataFrame.randomSplit`` depends on how the rows are partitioned, so the same seed can give a
different split on another cluster, or after a lost task is recomputed. Hashing each row's key
needs no sort and keeps existing assignments stable as the table grows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from txnrisk.columns import KEY, LABEL
from txnrisk.functions.fingerprints import fingerprint
from txnrisk.functions.numbers import quoted
from txnrisk.functions.rates import percent
from txnrisk.operators.features import feature_columns, is_usable

SEED = 42
TRAIN_PERCENT = 80
TRAIN = "train"
TEST = "test"

_HASH_RANGE = 1 << 32
_COPIES_PER_RUN = 10_000


def hash_bucket(num_buckets: int, key: str = KEY, seed: int = SEED) -> Column:
    """Return the first 32 bits of ``MD5('<seed>:<key>')`` mod ``num_buckets``; reproducible in SQL."""
    digest = f"md5(concat('{seed:d}:', string({quoted(key)})))"
    return F.expr(f"int(bigint(conv(left({digest}, 8), 16, 10)) % {num_buckets:d})")


def keyed_side(
    key: str = KEY, train_percent: int = TRAIN_PERCENT, seed: int = SEED
) -> Column:
    """Assign ``'train'`` or ``'test'`` by hashing the key into one of 100 buckets."""
    return F.when(hash_bucket(100, key, seed) < train_percent, TRAIN).otherwise(TEST)


def random_side(
    key: str = KEY, weights: tuple[float, float] = (0.8, 0.2), seed: int = SEED
) -> Column:
    """Assign ``'train'`` or ``'test'`` in proportion to ``weights``, using a seeded hash of the key."""
    uniform_hash = (
        F.pmod(F.xxhash64(F.lit(seed), key), F.lit(_HASH_RANGE)) / _HASH_RANGE
    )
    return F.when(uniform_hash < weights[0] / sum(weights), TRAIN).otherwise(TEST)


def sides(df: DataFrame, split_expr: Column) -> tuple[DataFrame, DataFrame]:
    """Split the rows into training and test DataFrames."""
    return df.filter(split_expr == TRAIN), df.filter(split_expr == TEST)


def with_row_key(df: DataFrame, key: str = KEY) -> DataFrame:
    """Add a surrogate key to rows without an id, independent of row order and partitioning.

    The key hashes a row's values and its index among its duplicates, so duplicates are assigned to
    splits independently. Duplicates are counted before the shuffle and expanded again after it;
    skewed groups are first split into chunks and repartitioned across all tasks.
    """
    columns = [quoted(name) for name in df.columns]
    # xxhash64 skips nulls, so also hash a null flag for each column.
    null_flags = ", ".join(f"{column} IS NULL" for column in columns)
    chunks_df = (
        df.groupBy(*columns)
        .agg(F.count("*").alias("_copies"))
        .selectExpr(
            "*",
            f"xxhash64({', '.join(columns)}, {null_flags}) AS _content",
            f"explode(sequence(1L, _copies, {_COPIES_PER_RUN}L)) AS _first",
        )
    )
    is_skewed = F.col("_copies") > _COPIES_PER_RUN
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    balanced_df = chunks_df.filter(~is_skewed).union(
        chunks_df.filter(is_skewed).repartition(parallelism, "_content", "_first")
    )
    copy_no_sql = f"explode(sequence(_first, least(_first + {_COPIES_PER_RUN - 1}, _copies))) AS _copy"
    numbered_df = balanced_df.selectExpr("*", copy_no_sql)
    return numbered_df.select(F.xxhash64("_content", "_copy").alias(key), *columns)


def compute_split_sizes(df: DataFrame, split_col: str = "split") -> DataFrame:
    """Compute the row count, share of the class and id range for each split and class."""
    counts_df = df.groupBy(split_col, LABEL).agg(
        F.count("*").alias("txns"),
        F.min(KEY).alias("min_txn_id"),
        F.max(KEY).alias("max_txn_id"),
    )
    class_pct = percent("txns", F.sum("txns").over(Window.partitionBy(LABEL)))
    return counts_df.select(
        split_col,
        LABEL,
        "txns",
        class_pct.alias("class_pct"),
        "min_txn_id",
        "max_txn_id",
    )


def row_counts(prepared: DataFrame, split_expr: Column) -> DataFrame:
    """Return one row of ``total``, ``fraud``, ``normal``, ``usable``, ``training`` and ``test`` counts."""
    usable_split = F.when(is_usable(feature_columns(prepared)), split_expr)
    return prepared.select(LABEL, usable_split.alias("side")).selectExpr(
        "count(*) AS total",
        f"count_if({LABEL} = 1) AS fraud",
        f"count_if({LABEL} = 0) AS normal",
        "count(side) AS usable",
        f"count_if(side = '{TRAIN}') AS training",
        f"count_if(side = '{TEST}') AS test",
    )


def count_train_test_overlap(
    usable: DataFrame, split_expr: Column, columns: Sequence[str]
) -> DataFrame:
    """Count, per class, the test rows and those that match a training row on all given columns.

    Overlap is train/test leakage: it inflates test metrics when the labels agree and lowers them
    when they conflict. Duplicates are aggregated by fingerprint before the shuffle, with no join.
    """
    counts_df = (
        usable.withColumn("side", split_expr)
        .groupBy(*fingerprint(usable, columns))
        .agg(
            *(
                F.expr(
                    f"count_if(side = '{split}' AND {LABEL} = {label}) AS {split}_{label}"
                )
                for split in (TRAIN, TEST)
                for label in (0, 1)
            )
        )
    )
    by_class_df = counts_df.selectExpr(
        "stack(2, 0L, test_0, train_0, train_1, 1L, test_1, train_1, train_0)"
        f" AS ({LABEL}, tested, same, other)"
    )
    return (
        by_class_df.filter("tested > 0")
        .groupBy(LABEL)
        .agg(
            F.sum("tested").alias("test_txns"),
            F.expr("sum(if(same + other > 0, tested, 0)) AS seen_txns"),
            F.expr("sum(if(other > 0, tested, 0)) AS contradicted_txns"),
        )
        .withColumn("seen_pct", percent("seen_txns", "test_txns"))
    )
