"""Exact running totals over groups of any size.

A window partitioned by model run or by feature processes each run or feature in a single task.
Instead, each group is range-partitioned into blocks of similar size, the blocks are summed in
parallel, and each block is then offset by the totals of the preceding blocks.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from txnrisk.sources.workspace import materialize


def assign_ordered_blocks(
    df: DataFrame, group_cols: Sequence[str], order_cols: Sequence[Column]
) -> DataFrame:
    """Range-partition the rows and add a ``block`` id that follows the sort order within a group.

    Rows that tie on ``order_cols`` share a block, so aggregate ties first or add a tiebreaker.
    The result is materialized because Spark samples the partition boundaries, and every consumer
    must see the same ones.
    """
    partitioned_df = df.repartitionByRange(*group_cols, *order_cols)
    return materialize(partitioned_df.withColumn("block", F.spark_partition_id()))


def add_running_totals(
    df: DataFrame,
    group_cols: Sequence[str],
    order_cols: Sequence[Column],
    count_cols: Sequence[str],
) -> DataFrame:
    """Add ``<name>_running`` (including the current row) and ``<name>_total`` per count column."""
    blocks_df = assign_ordered_blocks(df, group_cols, order_cols)

    group_window = Window.partitionBy(*group_cols)
    preceding_window = group_window.orderBy("block").rowsBetween(
        Window.unboundedPreceding, -1
    )
    block_sums_df = blocks_df.groupBy(*group_cols, "block").agg(
        *(F.sum(name).alias(name) for name in count_cols)
    )
    offsets_df = block_sums_df.select(
        F.struct(*group_cols, "block").alias("block_key"),
        F.count("*").over(group_window).alias("blocks"),
        *(
            F.sum(name).over(preceding_window).alias(f"{name}_before")
            for name in count_cols
        ),
        *(
            F.sum(name).over(group_window).alias(f"{name}_overall")
            for name in count_cols
        ),
    )
    # Only a block's first and last group can span blocks, so at most two rows per block are broadcast.
    offsets_df = F.broadcast(offsets_df.filter("blocks > 1"))

    block_window = Window.partitionBy(*group_cols, "block").orderBy(*order_cols)
    running_window = block_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    full_window = block_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    windowed_df = blocks_df.select(
        "*",
        *(
            F.sum(name).over(running_window).alias(f"{name}_so_far")
            for name in count_cols
        ),
        *(
            F.sum(name).over(full_window).alias(f"{name}_in_block")
            for name in count_cols
        ),
    )
    return windowed_df.join(
        offsets_df, F.struct(*group_cols, "block") == F.col("block_key"), "left"
    ).select(
        *df.columns,
        *(
            F.expr(f"{name}_so_far + nvl({name}_before, 0) AS {name}_running")
            for name in count_cols
        ),
        *(
            F.expr(f"nvl({name}_overall, {name}_in_block) AS {name}_total")
            for name in count_cols
        ),
    )
