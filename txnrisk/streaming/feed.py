"""Payment feed transformations that support both streaming and batch DataFrames.

A redelivery is an exact duplicate with the same ``message_id``. A correction is a new message for
an existing ``txn_id``.

Without a ``horizon``, every message ID stays in state and late data is never dropped. A horizon
such as ``'30 days'`` sets a watermark: state is bounded to that much traffic, and messages received
that long before the latest one are dropped. The tables in ``sinks`` count dropped rows in ``wait``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txnrisk.columns import COMPONENTS, KEY, LABEL
from txnrisk.functions import clock
from txnrisk.functions.amounts import sum_positive_amounts
from txnrisk.functions.numbers import all_finite, is_null_or_non_finite
from txnrisk.functions.rates import is_labelled
from txnrisk.models.classifier import FraudModel
from txnrisk.operators import cleaning, velocity
from txnrisk.operators.features import (
    FeatureOptions,
    feature_columns,
    feature_vector,
    is_scorable,
    prepare_features,
)
from txnrisk.operators.updates import MESSAGE_ORDER
from txnrisk.streaming.repeats import deduplicate_events

ACCEPTED = "accepted"
QUARANTINED = "quarantined"


def _deduplicate_messages(messages: DataFrame, horizon: str | None) -> DataFrame:
    return deduplicate_events(messages, ["message_id"], horizon)


def _validate_messages(
    feed: DataFrame, options: FeatureOptions, horizon: str | None
) -> DataFrame:
    """Deduplicate, prepare features and add ``status``. Unscorable rows keep their raw message."""
    scorable = is_scorable(feature_columns(prepare_features(feed, options)))
    raw_messages = _deduplicate_messages(feed, horizon).withColumn(
        "message", F.struct(*feed.columns)
    )
    is_quarantined = F.col("status") == QUARANTINED
    # Finding the invalid columns repeats the schema repair, so only do it for quarantined rows.
    details = {
        "message": F.col("message"),
        "bad_columns": cleaning.faulty_columns(feed, "message"),
    }
    return (
        prepare_features(raw_messages, options)
        .withColumn("status", F.when(scorable, ACCEPTED).otherwise(QUARANTINED))
        .withColumns(
            {name: F.when(is_quarantined, detail) for name, detail in details.items()}
        )
    )


def feature_rows(
    feed: DataFrame,
    options: FeatureOptions = FeatureOptions(),
    horizon: str | None = None,
) -> DataFrame:
    """Build ``features`` per message, as in training. See :func:`accepted`, :func:`quarantined`."""
    vector = feature_vector(feature_columns(prepare_features(feed, options)))
    features = F.when(F.col("status") == ACCEPTED, vector).alias("features")
    return _validate_messages(feed, options, horizon).select(
        "message_id", KEY, features, "bad_columns", "message", "status"
    )


def scores(feed: DataFrame, model: FraudModel, horizon: str | None = None) -> DataFrame:
    """Return each message's score and prediction. See :func:`accepted`, :func:`quarantined`."""
    return model.score(_validate_messages(feed, model.options, horizon)).select(
        "message_id",
        KEY,
        "fraud_score",
        "prediction",
        "bad_columns",
        "message",
        "status",
    )


def accepted(df: DataFrame) -> DataFrame:
    """Return the results for accepted messages, whose features are all finite."""
    return df.filter(F.col("status") == ACCEPTED).drop(
        "bad_columns", "message", "status"
    )


def quarantined(df: DataFrame) -> DataFrame:
    """Return the raw quarantined messages with the names of their invalid columns."""
    return df.filter(F.col("status") == QUARANTINED).select("message.*", "bad_columns")


def latest_versions(feed: DataFrame, horizon: str | None = None) -> DataFrame:
    """Return the latest message and the distinct message count for each payment."""
    value_columns = ["merchant_id", "time_seconds", "amount"]
    messages = _deduplicate_messages(
        cleaning.flatten_time(feed).select(KEY, *MESSAGE_ORDER, *value_columns), horizon
    )
    latest = messages.groupBy(KEY).agg(
        F.max(F.struct(*MESSAGE_ORDER, *value_columns)).alias("newest"),
        F.count("*").alias("versions"),
    )
    return latest.select(
        KEY, *(f"newest.{name}" for name in ("message_id", *value_columns)), "versions"
    )


def hourly_volume(
    feed: DataFrame, late_after_seconds: int = clock.HOUR, horizon: str | None = None
) -> DataFrame:
    """Aggregate message counts and amounts by hour of payment time, including late messages."""
    seconds = F.col("time_seconds")
    with_event_time = cleaning.flatten_time(feed).filter(seconds.isNotNull())
    # Cast to decimal so that an invalid time can't overflow when converted to microseconds.
    deadline = (seconds.cast("decimal(20, 0)") + late_after_seconds) * clock.MICROS
    messages = with_event_time.select(
        *MESSAGE_ORDER,
        clock.period_no(seconds, clock.HOUR).alias("hour_no"),
        "amount",
        (clock.to_clock_micros(F.col("received_at")) > deadline).alias("is_late"),
    )
    return (
        _deduplicate_messages(messages, horizon)
        .groupBy("hour_no")
        .agg(
            F.count("*").alias("messages"),
            sum_positive_amounts(F.col("amount")).alias("amount_total"),
            F.count_if("is_late").alias("late_messages"),
        )
    )


def daily_quality(feed: DataFrame, horizon: str | None = None) -> DataFrame:
    """Count deliveries, distinct messages and unscorable messages per day of arrival."""
    arrival_micros = clock.to_clock_micros(F.col("received_at"))
    deliveries = cleaning.repair_schema(feed).select(
        *MESSAGE_ORDER,
        clock.period_no(arrival_micros, clock.DAY * clock.MICROS).alias("day_no"),
        F.expr("time_seconds IS NULL AS bad_time"),
        F.expr(f"{all_finite(COMPONENTS)} IS NOT TRUE AS bad_component"),
        F.expr(f"{is_null_or_non_finite('amount')} AS bad_amount"),
    )
    # Structured Streaming doesn't support distinct counts. Union the deduplicated messages with
    # all deliveries to get both counts from a single aggregation.
    messages = (
        _deduplicate_messages(deliveries, horizon)
        .drop(*MESSAGE_ORDER)
        .withColumn("is_message", F.lit(True))
    )
    all_deliveries = deliveries.select("day_no", F.lit(False).alias("is_message"))
    return (
        messages.unionByName(all_deliveries, allowMissingColumns=True)
        .groupBy("day_no")
        .agg(
            F.count_if(~F.col("is_message")).alias("deliveries"),
            F.count_if("is_message").alias("messages"),
            *(
                F.count_if(name).alias(name)
                for name in ("bad_time", "bad_component", "bad_amount")
            ),
            F.expr("count_if(bad_time OR bad_component OR bad_amount) AS unscorable"),
        )
    )


def merchant_slots(feed: DataFrame, horizon: str | None = None) -> DataFrame:
    """Aggregate distinct payments per merchant and minute, as input to ``velocity.detect_bursts``.

    Keying state by minute rather than by session spreads a high-volume merchant across all tasks,
    and lets a payment that arrives weeks late still merge two bursts.
    """
    event_key = ["merchant_id", KEY, "time_seconds"]
    events = (
        cleaning.flatten_time(feed)
        .select(*event_key, "received_at")
        .dropna(subset=event_key)
    )
    return velocity.aggregate_activity_slots(
        deduplicate_events(events, event_key, horizon)
    )


def match_verdicts(
    feed: DataFrame,
    updates: DataFrame,
    days_before: int = 1,
    days_after: int = 7,
    salts: int = 4,
    horizon: str | None = None,
) -> DataFrame:
    """Join each message to its payment's verdicts reported within the given days of its arrival.

    The join key is salted: messages are spread over ``salts`` buckets, and the far fewer verdicts
    are replicated to each. Increase ``salts`` if messages are heavily skewed to a few payments.
    """
    messages = _deduplicate_messages(
        feed.select("message_id", KEY, "received_at", "amount"), horizon
    ).withColumn("salt", F.pmod(F.hash("message_id"), F.lit(salts)))
    labelled = updates.filter(is_labelled()).select(
        "update_id", KEY, "reported_at", LABEL
    )
    verdicts = deduplicate_events(
        labelled, ["update_id"], horizon, "reported_at"
    ).withColumn("salt", F.explode(F.lit(list(range(salts)))))
    joined = messages.join(verdicts, [KEY, "salt"])
    if horizon:
        # Spark needs a time range condition in this form to evict join state. Day intervals depend
        # on the session time zone, so each bound is one day wider than the exact filter below.
        joined = joined.filter(
            f"""reported_at >= received_at - INTERVAL {days_before + 1:d} DAYS
                AND reported_at <= received_at + INTERVAL {days_after + 1:d} DAYS"""
        )
    delay_micros = F.unix_micros("reported_at") - F.unix_micros("received_at")
    day_micros = clock.DAY * clock.MICROS
    return joined.filter(
        delay_micros.between(-days_before * day_micros, days_after * day_micros)
    ).select(
        "message_id",
        "update_id",
        KEY,
        "amount",
        LABEL,
        (delay_micros / clock.MICROS).alias("delay_seconds"),
    )
