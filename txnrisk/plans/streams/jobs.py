"""Jobs that replay a stored table in micro-batches and return the resulting table.

When rerun with the same ``output_dir``, a job resumes from its checkpoint. For a live source, pass
``streaming.inputs.watch_parquet`` or any other stream to the same transformation and sink.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from txnrisk.columns import KEY
from txnrisk.models.classifier import FraudModel, train_forest
from txnrisk.models.promotion import ModelStore
from txnrisk.operators import velocity
from txnrisk.plans.inputs import model_runs, output_folder, load_usable_transactions
from txnrisk.sources import files
from txnrisk.sources.tables import get_table_path
from txnrisk.streaming import feed, inputs, predictions
from txnrisk.streaming.detection import LiveDetection
from txnrisk.streaming.sinks import AppendTable, UpsertTable

# Each label update is replicated once per salt in the join state.
_MAX_SALTS = 256
_SCHEMAS = {
    "txn_feed": inputs.FEED_SCHEMA,
    "label_updates": inputs.VERDICT_SCHEMA,
    "run_predictions": inputs.PREDICTION_SCHEMA,
}


class _Backfill:
    """Replays the tables in a data folder as streams for a single job."""

    def __init__(
        self, spark: SparkSession, data_dir: str, output_dir: str | None
    ) -> None:
        self.spark = spark
        self.data_dir = data_dir
        self.output_dir = output_folder(spark, output_dir, "stream")
        self.table_dir = files.join(self.output_dir, "table")

    def replay(self, table_name: str) -> inputs.TableReplay:
        work_dir = files.join(self.output_dir, "replay", table_name)
        return inputs.replay_table(
            self.spark,
            get_table_path(self.data_dir, table_name),
            _SCHEMAS[table_name],
            work_dir,
        )

    def saved_model(self) -> FraudModel:
        """Load the model from the job's output folder, training it on the first run only."""
        store = ModelStore(self.spark, files.join(self.output_dir, "models"))
        if store.is_empty():
            store.publish(
                train_forest(load_usable_transactions(self.spark, self.data_dir))
            )
        return store.load()

    def append(
        self,
        table_name: str,
        transform: Callable[[DataFrame], DataFrame],
        partition_by: Sequence[str] = (),
    ) -> DataFrame:
        replay = self.replay(table_name)
        sink = AppendTable(self.spark, self.table_dir)
        sink.start(
            transform(replay.stream), replay.schedule, partition_by
        ).awaitTermination()
        return sink.read()

    def upsert(
        self,
        table_name: str,
        transform: Callable[[DataFrame], DataFrame],
        keys: Sequence[str],
    ) -> DataFrame:
        replay = self.replay(table_name)
        sink = UpsertTable(self.spark, self.table_dir, keys)
        sink.start(transform(replay.stream), replay.schedule).awaitTermination()
        return sink.read()


def stream_prepare_features(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Convert deduplicated feed messages to feature rows, and quarantine invalid messages."""
    backfill = _Backfill(spark, data_dir, output_dir)
    return feed.accepted(backfill.append("txn_feed", feed.feature_rows, ["status"]))


def stream_score_feed(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Score deduplicated feed messages with a saved random forest, trained on the first run."""
    backfill = _Backfill(spark, data_dir, output_dir)
    model = backfill.saved_model()
    scored_df = backfill.append(
        "txn_feed", lambda stream: feed.scores(stream, model), ["status"]
    )
    return feed.accepted(scored_df)


def stream_latest_transactions(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert the latest version of each payment, even if its messages arrive out of order."""
    return _Backfill(spark, data_dir, output_dir).upsert(
        "txn_feed", feed.latest_versions, [KEY]
    )


def stream_hourly_volume(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Maintain hourly payment counts and totals, updating past hours when messages arrive late."""
    backfill = _Backfill(spark, data_dir, output_dir)
    return backfill.upsert("txn_feed", feed.hourly_volume, ["hour_no"])


def stream_feed_quality(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Maintain daily counts of redelivered messages and invalid messages that can't be scored."""
    return _Backfill(spark, data_dir, output_dir).upsert(
        "txn_feed", feed.daily_quality, ["day_no"]
    )


def stream_merchant_bursts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Detect bursts of three or more payments at a merchant within a minute of each other."""
    backfill = _Backfill(spark, data_dir, output_dir)
    slots_df = backfill.upsert(
        "txn_feed", feed.merchant_slots, ["merchant_id", "slot_no"]
    )
    return velocity.detect_bursts(slots_df)


def stream_match_labels(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Join feed messages to label updates within the following week to build labelled examples."""
    backfill = _Backfill(spark, data_dir, output_dir)
    feed_replay = backfill.replay("txn_feed")
    label_replay = backfill.replay("label_updates")
    sink = AppendTable(spark, backfill.table_dir)
    # Use several salts per state partition to spread a hot payment key evenly across partitions.
    num_salts = sink.pinned(
        "salts", min(4 * feed_replay.schedule.state_partitions, _MAX_SALTS)
    )
    labelled_df = feed.match_verdicts(
        feed_replay.stream, label_replay.stream, salts=num_salts
    )
    sink.start(labelled_df, feed_replay.schedule).awaitTermination()
    return sink.read()


def stream_fraud_alerts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Append one alert per run and flagged payment, ignoring duplicate predictions."""
    runs_df = model_runs(spark, data_dir)
    backfill = _Backfill(spark, data_dir, output_dir)
    return backfill.append(
        "run_predictions", lambda stream: predictions.alerts(stream, runs_df)
    )


def stream_running_metrics(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Update each run's confusion matrix counts and rates as its predictions arrive."""
    backfill = _Backfill(spark, data_dir, output_dir)
    return backfill.upsert("run_predictions", predictions.running_metrics, ["run_id"])


def live_detection_job(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Score the feed, raise alerts and resolve them with label updates; return payment statuses.

    Use ``LiveDetection`` on the ``table`` folder to read the alerts, quarantine and dashboard.
    """
    backfill = _Backfill(spark, data_dir, output_dir)
    feed_replay = backfill.replay("txn_feed")
    label_replay = backfill.replay("label_updates")
    detection = LiveDetection(spark, backfill.table_dir)
    detection.run(
        feed_replay.stream,
        label_replay.stream,
        backfill.saved_model(),
        feed_replay.schedule,
    )
    return detection.payments.read()
