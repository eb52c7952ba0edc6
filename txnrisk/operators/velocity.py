"""Per-merchant transaction velocity, fraud history and burst detection.

Transactions can be heavily skewed by merchant, so no window here runs over a merchant's raw rows.
Rows are pre-aggregated per second, minute or day, and the windows run over those aggregates.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from txnrisk.columns import KEY, LABEL
from txnrisk.functions import clock
from txnrisk.functions.amounts import sum_positive_amounts
from txnrisk.functions.rates import is_labelled, percent

BURST_GAP_SECONDS = 60
BURST_MIN_EVENTS = 3

_NUM_SALTS = 32
# Longer periods shuffle fewer rows twice; shorter ones spread a skewed merchant over more tasks.
_PERIOD_HOURS = 6


def _add_salt(txns: DataFrame) -> DataFrame:
    return txns.withColumn("salt", F.pmod(F.hash(KEY), F.lit(_NUM_SALTS)))


def _salt_bitmask() -> Column:
    return F.expr("bit_or(shiftleft(1L, salt)) AS salts")


def _salted_join(
    salted: DataFrame, metrics: DataFrame, join_keys: list[str]
) -> DataFrame:
    """Left-join group metrics onto transactions, using a salted join key to avoid skew.

    Each metrics row is replicated only for the salts set in its group's ``salts`` bitmask.
    """
    replicated = metrics.withColumn("salt", F.explode(F.lit(list(range(_NUM_SALTS)))))
    return salted.join(
        replicated.filter("getbit(salts, salt) = 1"), [*join_keys, "salt"], "left"
    )


def _expand_to_hour_buckets(per_second: DataFrame) -> DataFrame:
    """Assign each per-second row to its own hour bucket and, as a ``carried`` copy, to the next.

    The result is partitioned by merchant and period. The copy is created after the shuffle, so
    only the last hour of each period is shuffled twice.
    """
    event_time = F.col("time_seconds")
    hour_no = clock.period_no(event_time, clock.HOUR)
    periods = F.sequence(
        *(clock.period_no(hour, _PERIOD_HOURS) for hour in (hour_no, hour_no + 1))
    )
    # The row count doubles after the shuffle, which Spark ignores when sizing partitions.
    num_partitions = 2 * int(
        per_second.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    return (
        per_second.withColumn("period_no", F.explode(periods))
        .repartition(num_partitions, "merchant_id", "period_no")
        .withColumn("carried", F.explode(F.lit([False, True])))
        .withColumn("hour_no", hour_no + F.col("carried").cast("int"))
        .withColumn("offset", F.pmod(event_time, F.lit(clock.HOUR)))
        .filter(clock.period_no(F.col("hour_no"), _PERIOD_HOURS) == F.col("period_no"))
    )


def compute_last_hour_activity(txns: DataFrame) -> DataFrame:
    """Compute the merchant's activity over the hour preceding each transaction.

    Returns the transaction count, the total amount and the time since the merchant's previous
    transaction. Transactions in the same second are excluded from each other's metrics. All metrics
    are null if the merchant or time is null.
    """
    event_time = F.col("time_seconds")
    salted = _add_salt(txns)
    valid_txns = salted.filter("merchant_id IS NOT NULL AND time_seconds IS NOT NULL")
    per_second = valid_txns.groupBy("merchant_id", "time_seconds").agg(
        F.count("*").alias("txns"),
        sum_positive_amounts(F.col("amount")).alias("amount"),
        _salt_bitmask(),
    )

    # The trailing hour is a prefix of the current hour bucket plus a suffix of the previous one.
    # With each row copied into the next bucket, both are running sums in opposite directions. This
    # takes linear time and avoids subtraction, so a huge amount causes no precision loss elsewhere.
    bucketed = _expand_to_hour_buckets(per_second)
    hour_window = Window.partitionBy("merchant_id", "period_no", "hour_no")
    prefix_window = hour_window.orderBy("offset").rangeBetween(
        Window.unboundedPreceding, -1
    )
    suffix_window = hour_window.orderBy(F.desc("offset")).rangeBetween(
        Window.unboundedPreceding, 0
    )

    def sum_last_hour(column: str) -> Column:
        prefix_sum = F.sum(F.expr(f"if(carried, 0, {column})")).over(prefix_window)
        suffix_sum = F.sum(F.expr(f"if(carried, {column}, 0)")).over(suffix_window)
        return (F.coalesce(prefix_sum, F.lit(0)) + suffix_sum).alias(
            f"{column}_last_hour"
        )

    max_event_time = F.max(F.when(~F.col("carried"), event_time))
    activity = bucketed.select(
        "merchant_id",
        "hour_no",
        "time_seconds",
        "salts",
        "carried",
        sum_last_hour("txns"),
        sum_last_hour("amount"),
        max_event_time.over(prefix_window).alias("last_in_hour"),
        max_event_time.over(suffix_window).alias("end_of_hour"),
    ).filter("NOT carried")

    # Only the first and last rows of each hour go into the merchant's cross-hour window partition.
    is_interior = F.col("last_in_hour").isNotNull() & (
        event_time < F.col("end_of_hour")
    )
    lag_window = Window.partitionBy(
        "merchant_id", F.when(is_interior, F.col("hour_no"))
    )
    prev_time = F.coalesce(
        "last_in_hour", F.lag(event_time).over(lag_window.orderBy(event_time))
    )
    metrics = activity.select(
        "merchant_id",
        "time_seconds",
        "salts",
        "txns_last_hour",
        "amount_last_hour",
        (event_time - prev_time).alias("seconds_since_last"),
    )
    return _salted_join(salted, metrics, ["merchant_id", "time_seconds"]).select(
        KEY, "txns_last_hour", "amount_last_hour", "seconds_since_last"
    )


def compute_fraud_history(
    txns: DataFrame, days: int = 28, delay_days: int = 7
) -> DataFrame:
    """For each transaction, count its merchant's past labelled transactions and frauds.

    The lookback window covers ``days`` full days and ends ``delay_days`` full days before the
    transaction's day, because labels are not known until the dispute period has passed. All metrics
    are null if the merchant or time is null.
    """
    salted = _add_salt(txns).withColumn(
        "day_no", clock.period_no(F.col("time_seconds"), clock.DAY)
    )
    daily_counts = (
        salted.filter("merchant_id IS NOT NULL AND day_no IS NOT NULL")
        .groupBy("merchant_id", "day_no")
        .agg(
            F.count_if(is_labelled()).alias("txns"),
            F.count_if(F.col(LABEL) == 1).alias("frauds"),
            _salt_bitmask(),
        )
    )
    merchant_window = Window.partitionBy("merchant_id").orderBy("day_no")
    lookback_window = merchant_window.rangeBetween(-delay_days - days, -delay_days - 1)
    metrics = daily_counts.select(
        "merchant_id",
        "day_no",
        "salts",
        F.coalesce(F.sum("txns").over(lookback_window), F.lit(0)).alias("past_txns"),
        F.coalesce(F.sum("frauds").over(lookback_window), F.lit(0)).alias(
            "past_frauds"
        ),
    )
    return _salted_join(salted, metrics, ["merchant_id", "day_no"]).select(
        KEY,
        "past_txns",
        "past_frauds",
        percent("past_frauds", "past_txns").alias("past_fraud_pct"),
    )


def aggregate_activity_slots(
    events: DataFrame, gap: int = BURST_GAP_SECONDS
) -> DataFrame:
    """Aggregate events per merchant into ``gap``-second slots. A slot never spans two bursts."""
    event_time = F.col("time_seconds")
    return events.groupBy(
        "merchant_id", clock.period_no(event_time, gap).alias("slot_no")
    ).agg(
        F.min(event_time).alias("first_second"),
        F.max(event_time).alias("last_second"),
        F.count("*").alias("events"),
    )


def _merge_spans(spans: DataFrame, partition_key: Column, gap: int) -> DataFrame:
    """Merge time spans at most ``gap`` seconds apart, per merchant and ``partition_key``."""
    window = Window.partitionBy("merchant_id", "section").orderBy("first_second")
    is_session_start = F.col("first_second") - F.lag("last_second").over(window) > gap
    return (
        spans.withColumn("section", partition_key)
        .withColumn("opens_chain", is_session_start)
        .withColumn("chain_no", F.count_if("opens_chain").over(window))
        .groupBy("merchant_id", "section", "chain_no")
        .agg(
            F.min("first_second").alias("first_second"),
            F.max("last_second").alias("last_second"),
            F.sum("events").alias("events"),
        )
        .drop("section", "chain_no")
    )


def detect_bursts(
    slots: DataFrame, gap: int = BURST_GAP_SECONDS, min_events: int = BURST_MIN_EVENTS
) -> DataFrame:
    """Sessionise each merchant's events and return sessions with at least ``min_events`` events.

    ``slots`` comes from :func:`aggregate_activity_slots`. Consecutive events in a session are at
    most ``gap`` seconds apart. Sessions are built within each day; only those near midnight (at
    most two per day) are then merged across days.
    """
    start = F.col("first_second")
    end = F.col("last_second")
    day_no = clock.period_no(start, clock.DAY)
    near_midnight = (start - gap < day_no * clock.DAY) | (
        end + gap >= (day_no + 1) * clock.DAY
    )
    is_burst = F.col("events") >= min_events
    daily_sessions = _merge_spans(slots, day_no, gap).filter(is_burst | near_midnight)
    return _merge_spans(daily_sessions, F.when(~near_midnight, day_no), gap).filter(
        is_burst
    )
