"""Fraud patterns by time, merchant and amount. Expects transactions with a repaired schema."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from txnrisk.columns import LABEL
from txnrisk.functions import clock
from txnrisk.functions.amounts import sum_positive_amounts
from txnrisk.functions.numbers import is_finite
from txnrisk.functions.rates import is_labelled, percent
from txnrisk.sources.workspace import materialize


def _fraud_count_aggs() -> list:
    return [F.count("*").alias("txns"), F.count_if(F.col(LABEL) == 1).alias("frauds")]


def compute_fraud_rate_by_weekday_hour(txns: DataFrame) -> DataFrame:
    """Compute the fraud rate by weekday and hour of day, with nulls marking the subtotals."""
    seconds = F.col("time_seconds")
    hourly_df = (
        txns.filter(is_labelled() & seconds.isNotNull())
        .groupBy(
            clock.weekday_no(seconds).alias("weekday_no"),
            clock.hour_of_day(seconds).alias("hour_no"),
        )
        .agg(*_fraud_count_aggs())
    )
    # Cube the 168 pre-aggregated weekday-hour rows to avoid emitting every input row four times.
    return (
        hourly_df.cube("weekday_no", "hour_no")
        .agg(F.sum("txns").alias("txns"), F.sum("frauds").alias("frauds"))
        .filter("txns > 0")
        .withColumn("fraud_pct", percent("frauds", "txns"))
    )


def rank_merchants_by_fraud(txns: DataFrame) -> DataFrame:
    """Rank merchants by fraud count, with the cumulative share of all fraud at each rank."""
    merchants_df = materialize(
        txns.filter(is_labelled() & F.col("merchant_id").isNotNull())
        .groupBy("merchant_id")
        .agg(
            *_fraud_count_aggs(),
            sum_positive_amounts(F.when(F.col(LABEL) == 1, F.col("amount"))).alias(
                "fraud_amount"
            ),
        )
    )
    # Rank fraud counts instead of merchants. F frauds yield at most about sqrt(2F) distinct
    # counts, so this table stays small enough to sort in one task and to broadcast.
    histogram_df = merchants_df.groupBy("frauds").agg(F.count("*").alias("merchants"))
    running_window = Window.orderBy(F.desc("frauds"))
    full_window = running_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    fraud_sum = F.sum(F.col("frauds") * F.col("merchants"))
    ranks_df = histogram_df.select(
        "frauds",
        (F.sum("merchants").over(running_window) - F.col("merchants") + 1).alias(
            "fraud_rank"
        ),
        percent(fraud_sum.over(running_window), fraud_sum.over(full_window)).alias(
            "cumulative_fraud_pct"
        ),
    )
    return merchants_df.join(F.broadcast(ranks_df), "frauds").select(
        "merchant_id",
        "txns",
        "frauds",
        percent("frauds", "txns").alias("fraud_pct"),
        "fraud_amount",
        "fraud_rank",
        "cumulative_fraud_pct",
    )


def find_frequent_amounts(txns: DataFrame, min_pct: float = 1.0) -> DataFrame:
    """Return the amounts that make up at least ``min_pct`` percent of a class, with their counts.

    Amounts have low enough cardinality that exact counts are cheap, so no approximation is used.
    """
    valid_df = txns.filter(is_labelled() & F.expr(is_finite("amount")))
    class_counts_df = valid_df.groupBy(LABEL).agg(F.count("*").alias("class_txns"))
    return (
        valid_df.groupBy(LABEL, "amount")
        .agg(F.count("*").alias("approx_txns"))
        .join(F.broadcast(class_counts_df), LABEL)
        .filter(F.col("approx_txns") * 100 >= F.col("class_txns") * min_pct)
        .select(LABEL, "amount", "class_txns", "approx_txns")
    )


def estimate_daily_distinct_counts(
    txns: DataFrame, precision_bits: int = 15
) -> DataFrame:
    """Estimate distinct merchants and amounts per day, with a null ``day_no`` for the grand total.

    Each day has two HyperLogLog sketches, which are merged for the total. The default precision
    has a standard error of 0.6 percent.
    """
    # Adding 0.0 normalizes -0.0 to 0.0; the two would otherwise hash differently.
    amount_hash = F.when(F.expr(is_finite("amount")), F.xxhash64(F.col("amount") + 0.0))
    daily_sketches_df = (
        txns.filter("time_seconds IS NOT NULL")
        .groupBy(clock.period_no(F.col("time_seconds"), clock.DAY).alias("day_no"))
        .agg(
            F.count("*").alias("txns"),
            F.hll_sketch_agg("merchant_id", precision_bits).alias("merchants"),
            F.hll_sketch_agg(amount_hash, precision_bits).alias("amounts"),
        )
    )
    return daily_sketches_df.rollup("day_no").agg(
        F.sum("txns").alias("txns"),
        F.hll_sketch_estimate(F.hll_union_agg("merchants")).alias("merchants"),
        F.hll_sketch_estimate(F.hll_union_agg("amounts")).alias("amounts"),
    )
