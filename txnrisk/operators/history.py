"""Every version of each payment and its class, with the period in which it was what we knew."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from txnrisk.columns import COMPONENTS, KEY, LABEL
from txnrisk.functions.rates import is_labelled
from txnrisk.operators.ordering import assign_ordered_blocks

_PAYMENT_STRUCT_SQL = f"(merchant_id, time, {', '.join(COMPONENTS)}, amount) AS payment"
# The stored row has no time and so comes first; at equal times "message" sorts before "verdict".
_ORDER_COLUMNS = ("valid_from", "source", "source_id")
_FORWARD_FILL_COLUMNS = ("payment", LABEL)


def _build_events(
    txns: DataFrame, feed: DataFrame, updates: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """The stored rows, and the messages and verdicts without their redeliveries."""
    stored = txns.selectExpr(KEY, "'stored' AS source", _PAYMENT_STRUCT_SQL, LABEL)
    messages = feed.selectExpr(
        KEY,
        "'message' AS source",
        "message_id AS source_id",
        "received_at AS valid_from",
        _PAYMENT_STRUCT_SQL,
    )
    known = txns.select(KEY).union(feed.select(KEY)).distinct()
    verdicts = updates.filter(is_labelled()).selectExpr(
        KEY,
        "'verdict' AS source",
        "update_id AS source_id",
        "reported_at AS valid_from",
        LABEL,
    )
    later = messages.unionByName(
        verdicts.join(known, KEY, "semi"), allowMissingColumns=True
    )
    # A limit on row_number applies before the shuffle, so a retry storm sends one row per task.
    copy_no = F.row_number().over(
        Window.partitionBy("source", "source_id").orderBy("valid_from")
    )
    once = later.withColumn("copy_no", copy_no).filter("copy_no = 1").drop("copy_no")
    return stored, once


def _get_block_boundaries(blocks: DataFrame) -> DataFrame:
    """The first and last payment of each block. No other can go on in another block."""
    ends = blocks.groupBy("block").agg(F.array(F.min(KEY), F.max(KEY)).alias("ends"))
    return F.broadcast(
        ends.select("block", F.explode(F.array_distinct("ends")).alias(KEY))
    )


def _assign_untimed_events(events: DataFrame, ends: DataFrame) -> DataFrame:
    """Put each event without a time, such as the stored row, with the others of its payment.

    A payment in ``ends`` gets a copy of it in each of its blocks. Any other has a null ``block``.
    """
    belongs = F.expr(f"{KEY} = end_key AND (block = end_block OR valid_from IS NULL)")
    named = ends.withColumnsRenamed({KEY: "end_key", "block": "end_block"})
    placed = events.join(named, belongs, "left").drop("end_key", "block")
    return placed.withColumnRenamed("end_block", "block")


def _compute_cross_block_state(blocks: DataFrame, ends: DataFrame) -> DataFrame:
    """For the first and last payment of each block, what the blocks around it add."""

    def latest(name: str):
        return F.max_by(
            name, F.when(F.col(name).isNotNull(), F.struct(*_ORDER_COLUMNS))
        ).alias(name)

    sums = (
        blocks.join(ends, ["block", KEY], "semi")
        .groupBy(KEY, "block")
        .agg(
            F.count("*").alias("events"),
            F.min("valid_from").alias("first"),
            latest("payment"),
            latest(LABEL),
        )
    )
    in_order = Window.partitionBy(KEY).orderBy("block")
    earlier = in_order.rowsBetween(Window.unboundedPreceding, -1)
    return sums.select(
        KEY,
        "block",
        F.sum("events").over(earlier).alias("events_before"),
        F.lead("first").over(in_order).alias("next_from"),
        *(
            F.last(name, True).over(earlier).alias(f"{name}_before")
            for name in _FORWARD_FILL_COLUMNS
        ),
    )


def build_payment_history(
    txns: DataFrame, feed: DataFrame, updates: DataFrame
) -> DataFrame:
    """One numbered row per stored payment, message and verdict, with all that was known then.

    A version holds from ``valid_from`` until ``valid_to``; null is open-ended. Redeliveries count
    once, and undecided verdicts and those on unknown payments not at all. Messages and verdicts are
    numbered in blocks, so a payment with countless events does not pass through one task. The
    stored rows, one per payment, need no blocks of their own and are shuffled only once.
    """
    stored, later = _build_events(txns, feed, updates)
    blocks = assign_ordered_blocks(
        later, [KEY], [F.col(name) for name in _ORDER_COLUMNS]
    )
    events = blocks.unionByName(stored, allowMissingColumns=True)
    timed = events.filter("block IS NOT NULL AND valid_from IS NOT NULL")
    ends = _get_block_boundaries(timed)

    in_order = Window.partitionBy(KEY, "block").orderBy(*_ORDER_COLUMNS)
    so_far = in_order.rowsBetween(Window.unboundedPreceding, Window.currentRow)

    def changed(name: str) -> Column:
        return F.bool_or(F.isnotnull(name) & F.isnotnull("valid_from")).over(so_far)

    def current(name: str) -> Column:
        """The value from this block's events, else from earlier blocks, else as it was stored."""
        return F.expr(f"if({name}_changed, {name}, nvl({name}_before, {name}))")

    within = _assign_untimed_events(events, ends).withColumns(
        {
            "event_no": F.row_number().over(in_order),
            "valid_to": F.lead("valid_from").over(in_order),
            **{f"{name}_changed": changed(name) for name in _FORWARD_FILL_COLUMNS},
            **{name: F.last(name, True).over(so_far) for name in _FORWARD_FILL_COLUMNS},
        }
    )
    # The broadcast side has two rows per block at most.
    joined = within.join(
        F.broadcast(_compute_cross_block_state(timed, ends)), [KEY, "block"], "left"
    )
    # Of the copies of an event without a time, the one in its payment's first block stays.
    versions = joined.filter("valid_from IS NOT NULL OR events_before IS NULL")
    return versions.withColumns(
        {name: current(name) for name in _FORWARD_FILL_COLUMNS}
    ).selectExpr(
        KEY,
        "event_no + nvl(events_before, 0L) AS version_no",
        "source",
        "source_id",
        "valid_from",
        "if(valid_from IS NULL, valid_to, nvl(valid_to, next_from)) AS valid_to",
        "payment.merchant_id",
        "payment.time.long AS time_seconds",
        "payment.time",
        *(f"payment.{name}" for name in COMPONENTS),
        "payment.amount",
        LABEL,
    )


def get_snapshot_as_of(history: DataFrame, instant: datetime) -> DataFrame:
    """The one version of each payment that held at an instant, events at that instant included."""
    begun = F.isnull("valid_from") | (F.col("valid_from") <= instant)
    return history.filter(
        begun & (F.isnull("valid_to") | (F.col("valid_to") > instant))
    )
