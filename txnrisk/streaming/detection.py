"""Real-time detection: score incoming payments, raise alerts, and resolve them as verdicts arrive.

Messages and verdicts feed a single aggregation per payment, so they can arrive in either order with
any delay. The state is one small row per payment and one key per message. Each batch upserts the
changed payments, and the alerts and dashboard counts are updated incrementally from those changes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from txnrisk.columns import KEY, LABEL
from txnrisk.functions.rates import is_labelled
from txnrisk.models.classifier import FLAG_THRESHOLD, FraudModel
from txnrisk.operators import cleaning
from txnrisk.operators.features import is_scorable, prepare_features
from txnrisk.operators.updates import MESSAGE_ORDER, VERDICT_ORDER
from txnrisk.sources import files
from txnrisk.sources.tables import create_small_dataframe
from txnrisk.sources.versions import VersionedOutput, Version
from txnrisk.streaming.repeats import deduplicate_events
from txnrisk.streaming.sinks import AppendTable, StreamSchedule, UpsertTable

FLAGGED_STATUSES = ("open", "confirmed", "dismissed")
STATUSES = (*FLAGGED_STATUSES, "missed", "passed")

_STATUS_EXPR = f"""
    CASE WHEN fraud_score > {FLAG_THRESHOLD}D
         THEN CASE verdict WHEN 1 THEN 'confirmed' WHEN 0 THEN 'dismissed' ELSE 'open' END
         ELSE CASE verdict WHEN 1 THEN 'missed' ELSE 'passed' END
    END"""
_ALERT_SCHEMA = (
    "txn_id long, message_id long, amount double, fraud_score double, batch_no long"
)
_POLL_SECONDS = 1


def get_payment_statuses(
    feed: DataFrame, updates: DataFrame, model: FraudModel
) -> DataFrame:
    """Return each payment's latest message, highest score, latest verdict and derived ``status``.

    A flagged payment is ``open`` until a verdict marks it ``confirmed`` or ``dismissed``. An
    unflagged payment is ``passed``, or ``missed`` if it is labelled as fraud. A verdict that arrives
    before its payment is held in state. Supports both streaming and batch DataFrames.
    """
    scored = model.add_score(
        prepare_features(deduplicate_events(feed, ["message_id"]), model.options)
    )
    message = F.struct(*MESSAGE_ORDER, "amount").alias("message")
    update = F.struct(*VERDICT_ORDER, LABEL).alias("update")
    events = scored.select(KEY, message, "fraud_score").unionByName(
        updates.filter(is_labelled()).select(KEY, update), allowMissingColumns=True
    )
    payment_state = events.groupBy(KEY).agg(
        F.max("message").alias("message"),
        F.count("fraud_score").alias("scored_messages"),
        F.max("fraud_score").alias("fraud_score"),
        F.max("update")[LABEL].alias("verdict"),
    )
    return payment_state.filter("message IS NOT NULL").selectExpr(
        KEY,
        "message.message_id",
        "message.amount",
        "scored_messages",
        "fraud_score",
        "verdict",
        f"{_STATUS_EXPR} AS status",
    )


def get_unscorable_messages(feed: DataFrame, model: FraudModel) -> DataFrame:
    """Return the deduplicated raw messages that can't be scored, with their ``bad_columns``."""
    prepared = prepare_features(
        feed.withColumn("message", F.struct("*")), model.options
    )
    unscorable = prepared.filter(~is_scorable(model.features).eqNullSafe(True)).select(
        "message.*"
    )
    deduplicated = deduplicate_events(unscorable, ["message_id"])
    return deduplicated.withColumn("bad_columns", cleaning.faulty_columns(feed))


class LiveDetection:
    """Manages the detection tables under one root folder. Supports one writer at a time."""

    def __init__(self, spark: SparkSession, root: str, compact_every: int = 50) -> None:
        self.spark = spark
        self.payments = UpsertTable(
            spark, files.join(root, "payments"), [KEY], compact_every
        )
        self.quarantine = AppendTable(spark, files.join(root, "quarantine"))
        self.activity = VersionedOutput(spark, files.join(root, "activity"))
        self._recorded: Version | None = None

    def start(
        self,
        feed: DataFrame,
        updates: DataFrame,
        model: FraudModel,
        schedule: StreamSchedule,
    ) -> list[StreamingQuery]:
        """Start or resume the streams. A restart never duplicates alerts or loses verdicts."""
        self._recorded = self.activity.latest()
        return [
            self.payments.start(
                get_payment_statuses(feed, updates, model), schedule, self._record
            ),
            self.quarantine.start(get_unscorable_messages(feed, model), schedule),
        ]

    def run(
        self,
        feed: DataFrame,
        updates: DataFrame,
        model: FraudModel,
        schedule: StreamSchedule,
    ) -> None:
        """Start the streams and await termination. If one fails, the other is stopped too."""
        queries = self.start(feed, updates, model, schedule)
        try:
            while not all([query.awaitTermination(_POLL_SECONDS) for query in queries]):
                continue
        finally:
            for query in queries:
                query.stop()

    def alerts(self) -> DataFrame:
        """Return one row per flagged payment, as of the batch that first flagged it."""
        return self.activity.read_live("alerts", StructType.fromDDL(_ALERT_SCHEMA))

    def counts(self) -> DataFrame:
        """Return the dashboard counts: ``txns`` per ``status``, including zero counts."""
        return self._counts_at(self.activity.latest())

    def _counts_at(self, version: Version | None) -> DataFrame:
        if version:
            return version.read("counts")
        return create_small_dataframe(
            self.spark, ((status, 0) for status in STATUSES), "status string, txns long"
        )

    def _record(self, before: DataFrame, after: DataFrame, batch_no: int) -> None:
        """Atomically publish a batch's status changes, alerts and updated counts."""
        if self._recorded and self._recorded.number >= batch_no:
            return
        with self.activity.publish(batch_no, increment=True) as version:
            joined = after.join(
                before.selectExpr(KEY, "status AS old_status"), KEY, "left"
            )
            version.write(
                "changes", joined.filter("status IS DISTINCT FROM old_status")
            )
            changes = version.read("changes").withColumn(
                "batch_no", F.lit(batch_no).cast("long")
            )

            was_flagged = F.col("old_status").isin(*FLAGGED_STATUSES).eqNullSafe(True)
            alerts = changes.filter(
                F.col("status").isin(*FLAGGED_STATUSES) & ~was_flagged
            )
            version.write(
                "alerts", alerts.select(StructType.fromDDL(_ALERT_SCHEMA).names)
            )

            count_deltas = changes.selectExpr(
                "stack(2, status, 1L, old_status, -1L)"
            ).dropna()
            by_status = (
                self._counts_at(self._recorded).union(count_deltas).groupBy("status")
            )
            version.write("counts", by_status.agg(F.sum("txns").alias("txns")))
        self._recorded = version
