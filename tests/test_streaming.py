"""Test that streaming output matches batch output across micro-batch boundaries and restarts."""

import random
import shutil
import time

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tests import made_up
from tests.helpers import assert_same_table, collect_sorted_rows
from txnrisk.models.classifier import ForestSettings, train_forest
from txnrisk.operators import cleaning, velocity
from txnrisk.operators.features import prepare_features
from txnrisk.plans.inputs import model_runs, load_usable_transactions
from txnrisk.plans.streams import jobs
from txnrisk.sources.tables import read_table
from txnrisk.sources.versions import VersionedOutput
from txnrisk.streaming import feed, inputs, predictions
from txnrisk.streaming.sinks import AppendTable, StreamSchedule, UpsertTable

SCHEDULE = StreamSchedule(state_partitions=2)
SCHEMAS = {
    "txn_feed": inputs.FEED_SCHEMA,
    "label_updates": inputs.VERDICT_SCHEMA,
    "run_predictions": inputs.PREDICTION_SCHEMA,
}


def write_input_file(input_dir, table, file_index):
    input_dir.mkdir(exist_ok=True)
    pq.write_table(table, input_dir / f"{file_index}.parquet")


def run_with_restarts(
    spark, dirty_dir, tmp_path, source_names, sink, transform, num_batches=3
):
    """Stream the inputs in batches and assert that the output matches a single batch run.

    Delete the last checkpoint commit after each run to simulate a failure between writing a
    micro-batch and committing it.
    """
    for batch in range(num_batches + 1):
        for name in source_names if batch < num_batches else ():
            rows = pq.read_table(dirty_dir / f"{name}.parquet")
            write_input_file(
                tmp_path / name,
                rows.take(list(range(batch, len(rows), num_batches))),
                batch,
            )
        streams = [
            inputs.watch_parquet(spark, str(tmp_path / name), SCHEMAS[name])
            for name in source_names
        ]
        sink.start(transform(*streams), SCHEDULE).awaitTermination()
        made_up.delete_last_commit(tmp_path / "table")
    expected_df = transform(
        *(read_table(spark, str(dirty_dir), name) for name in source_names)
    )
    assert_same_table(sink.read(), expected_df)


@pytest.mark.parametrize(
    ("name", "transform", "keys"),
    [
        ("txn_feed", feed.latest_versions, ["txn_id"]),
        ("txn_feed", feed.hourly_volume, ["hour_no"]),
        ("txn_feed", feed.daily_quality, ["day_no"]),
        ("txn_feed", feed.merchant_slots, ["merchant_id", "slot_no"]),
        ("run_predictions", predictions.running_metrics, ["run_id"]),
    ],
)
def test_upserts_survive_restarts_and_compaction(
    spark, dirty_dir, tmp_path, name, transform, keys
):
    sink = UpsertTable(spark, str(tmp_path / "table"), keys, compact_every=2)
    run_with_restarts(spark, dirty_dir, tmp_path, [name], sink, transform)
    assert len(sink.output.live()) < len(sink.output.versions()) == 3


def test_feature_rows_survive_restarts(spark, dirty_dir, tmp_path):
    sink = AppendTable(spark, str(tmp_path / "table"))
    run_with_restarts(spark, dirty_dir, tmp_path, ["txn_feed"], sink, feed.feature_rows)

    messages_df = read_table(spark, str(dirty_dir), "txn_feed").distinct()
    rejected_df = messages_df.join(
        feed.accepted(sink.read()), "message_id", "left_anti"
    )
    quarantine_df = feed.quarantined(sink.read())
    assert_same_table(quarantine_df.drop("bad_columns"), rejected_df)
    assert (
        quarantine_df.count() > 20
        and quarantine_df.filter("size(bad_columns) = 0").isEmpty()
    )


def test_bad_columns_are_computed_only_for_rejected_messages(
    spark, dirty_dir, tmp_path, monkeypatch
):
    original_faulty_columns = cleaning.faulty_columns

    def require_bad_columns(*args):
        bad_columns = original_faulty_columns(*args)
        return F.when(F.size(bad_columns) > 0, bad_columns).otherwise(
            F.raise_error("Listed in vain")
        )

    monkeypatch.setattr(cleaning, "faulty_columns", require_bad_columns)
    model = train_forest(
        load_usable_transactions(spark, str(dirty_dir)), ForestSettings(2, 2)
    )
    write_input_file(
        tmp_path / "feed", pq.read_table(dirty_dir / "txn_feed.parquet"), 0
    )
    stream_df = inputs.watch_parquet(spark, str(tmp_path / "feed"), inputs.FEED_SCHEMA)
    sink = AppendTable(spark, str(tmp_path / "table"))
    sink.start(feed.scores(stream_df, model), SCHEDULE).awaitTermination()

    messages_df = read_table(spark, str(dirty_dir), "txn_feed").distinct()
    validated_df = messages_df.withColumn(
        "bad_columns", original_faulty_columns(messages_df)
    )
    assert_same_table(
        feed.quarantined(sink.read()), validated_df.filter("size(bad_columns) > 0")
    )
    assert (
        feed.accepted(sink.read()).count()
        == validated_df.filter("size(bad_columns) = 0").count()
        > 0
    )


def test_message_verdict_join_state_survives_restarts(spark, dirty_dir, tmp_path):
    sink = AppendTable(spark, str(tmp_path / "table"))
    run_with_restarts(
        spark,
        dirty_dir,
        tmp_path,
        ["txn_feed", "label_updates"],
        sink,
        feed.match_verdicts,
    )


def test_alerts_survive_restarts(spark, dirty_dir, tmp_path):
    sink = AppendTable(spark, str(tmp_path / "table"))
    runs_df = model_runs(spark, str(dirty_dir))
    run_with_restarts(
        spark,
        dirty_dir,
        tmp_path,
        ["run_predictions"],
        sink,
        lambda df: predictions.alerts(df, runs_df),
    )


def test_streaming_scores_match_batch_scores(spark, dirty_dir, tmp_path):
    model = train_forest(
        load_usable_transactions(spark, str(dirty_dir)), ForestSettings(10, 4)
    )
    sink = AppendTable(spark, str(tmp_path / "table"))
    run_with_restarts(
        spark,
        dirty_dir,
        tmp_path,
        ["txn_feed"],
        sink,
        lambda df: feed.scores(df, model),
    )

    scored_df = model.score(
        prepare_features(read_table(spark, str(dirty_dir), "txn_feed").distinct())
    )
    expected_df = scored_df.filter("fraud_score IS NOT NULL").select(
        "message_id", "txn_id", "fraud_score", "prediction"
    )
    assert_same_table(feed.accepted(sink.read()), expected_df)


def make_monthly_events(month):
    """Generate 20 payments within one minute, each with a verdict an hour later."""
    rng = random.Random(month)
    start = month * 30 * made_up.DAY
    messages, verdicts = [], []
    for txn_id in range(month * 20, month * 20 + 20):
        event_time = start + txn_id % 20
        metadata = {
            "message_id": txn_id,
            "txn_id": txn_id,
            "received_at": made_up.seconds_to_timestamp(event_time),
        }
        messages.append(made_up.payment(rng, event_time, **metadata))
        reported_at = made_up.seconds_to_timestamp(event_time + 3_600)
        verdicts.append(
            {
                "update_id": txn_id,
                "txn_id": txn_id,
                "reported_at": reported_at,
                "class": 1,
            }
        )
    return {"txn_feed": messages, "label_updates": verdicts}


@pytest.mark.parametrize(
    ("transform", "names", "keys"),
    [
        (feed.feature_rows, ["txn_feed"], None),
        (feed.match_verdicts, ["txn_feed", "label_updates"], None),
        (feed.latest_versions, ["txn_feed"], ["txn_id"]),
        (feed.hourly_volume, ["txn_feed"], ["hour_no"]),
        (feed.daily_quality, ["txn_feed"], ["day_no"]),
        (feed.merchant_slots, ["txn_feed"], ["merchant_id", "slot_no"]),
    ],
)
def test_watermark_evicts_state_and_drops_late_duplicates(
    spark, tmp_path, transform, names, keys
):
    root = str(tmp_path / "table")
    sink = UpsertTable(spark, root, keys) if keys else AppendTable(spark, root)
    input_dirs = {name: str(tmp_path / name) for name in names}
    for month in range(3):
        for name in names:
            # Redeliver the first month's rows with every monthly batch.
            rows = make_monthly_events(month)[name] + make_monthly_events(0)[name]
            write_input_file(
                tmp_path / name,
                pa.Table.from_pylist(rows, made_up.SCHEMAS[name]),
                month,
            )
        streams = [
            inputs.watch_parquet(spark, input_dirs[name], SCHEMAS[name])
            for name in names
        ]
        query = sink.start(transform(*streams, horizon="5 days"), SCHEDULE)
        sink.wait(query)

    assert_same_table(
        sink.read(), transform(*map(spark.read.parquet, input_dirs.values()))
    )
    state_row_counts = {
        state.operatorName: state.numRowsTotal
        for state in query.lastProgress.stateOperators
    }
    assert state_row_counts["dedupeWithinWatermark"] == 20
    # Only the duplicates redelivered in the last month are older than the watermark.
    assert sum(sink.too_late().values()) == 20 * len(names)
    # Join state holds the last month's messages, plus its verdicts replicated across four salts.
    assert state_row_counts.get("symmetricHashJoin", 100) == 100


def test_resumed_backfill_does_not_retrain_or_reprocess(spark, dirty_dir, tmp_path):
    first_result = jobs.stream_score_feed(
        spark, str(dirty_dir), str(tmp_path)
    ).toArrow()
    assert_same_table(
        jobs.stream_score_feed(spark, str(dirty_dir), str(tmp_path)), first_result
    )
    assert len(VersionedOutput(spark, str(tmp_path / "models")).versions()) == 1
    assert (
        len(list((tmp_path / "table" / "_checkpoint" / "commits").glob("[0-9]*"))) == 3
    )


def test_late_payment_merges_two_bursts_in_running_stream(spark, tmp_path):
    def publish_payments(batch, event_times):
        rng = random.Random(0)
        metadata = {
            "merchant_id": 7,
            "received_at": made_up.seconds_to_timestamp(batch * 30 * made_up.DAY),
        }
        rows = [
            made_up.payment(rng, ts, message_id=ts, txn_id=ts, **metadata)
            for ts in event_times
        ]
        write_input_file(
            tmp_path / "staging",
            pa.Table.from_pylist(rows, made_up.SCHEMAS["txn_feed"]),
            batch,
        )
        (tmp_path / "staging" / f"{batch}.parquet").rename(
            tmp_path / "feed" / f"{batch}.parquet"
        )

    def wait_for_bursts(expected):
        deadline = time.monotonic() + 120
        while collect_sorted_rows(velocity.detect_bursts(sink.read())) != expected:
            assert query.isActive and time.monotonic() < deadline

    (tmp_path / "feed").mkdir()
    sink = UpsertTable(spark, str(tmp_path / "table"), ["merchant_id", "slot_no"])
    stream_df = feed.merchant_slots(
        inputs.watch_parquet(spark, str(tmp_path / "feed"), inputs.FEED_SCHEMA)
    )
    query = sink.start(
        stream_df, StreamSchedule(interval="200 milliseconds", state_partitions=2)
    )
    try:
        publish_payments(0, [0, 10, 20, 140, 150, 160])
        wait_for_bursts([(7, 0, 20, 3), (7, 140, 160, 3)])
        publish_payments(1, [80])
        wait_for_bursts([(7, 0, 160, 7)])
    finally:
        query.stop()


@pytest.mark.parametrize(
    ("job", "name"),
    [
        (jobs.stream_prepare_features, "txn_feed"),
        (jobs.stream_score_feed, "txn_feed"),
        (jobs.stream_latest_transactions, "txn_feed"),
        (jobs.stream_hourly_volume, "txn_feed"),
        (jobs.stream_feed_quality, "txn_feed"),
        (jobs.stream_merchant_bursts, "txn_feed"),
        (jobs.stream_match_labels, "txn_feed"),
        (jobs.stream_fraud_alerts, "run_predictions"),
        (jobs.stream_running_metrics, "run_predictions"),
    ],
)
def test_restart_with_new_files_matches_fresh_run(
    spark, dirty_dir, tmp_path, job, name
):
    data_dir = tmp_path / "data"
    rows = pq.read_table(dirty_dir / f"{name}.parquet")
    shutil.copytree(
        dirty_dir, data_dir, ignore=shutil.ignore_patterns(f"{name}.parquet")
    )
    for file_indices in ([0], [1], [2, 3]):
        for index in file_indices:
            write_input_file(
                data_dir / f"{name}.parquet",
                rows.take(list(range(index, len(rows), 4))),
                index,
            )
        resumed_df = job(spark, str(data_dir), str(tmp_path / "output"))
    assert_same_table(resumed_df, job(spark, str(dirty_dir)))


def test_restart_handles_input_file_that_grew_or_became_a_directory(
    spark, dirty_dir, tmp_path
):
    rows = pq.read_table(dirty_dir / "txn_feed.parquet")
    steps = [("a", 45), ("b", 90), ("b", 90), ("c", len(rows))]
    for name, row_count in steps:
        (tmp_path / name).mkdir(exist_ok=True)
        if name == "c":
            write_input_file(tmp_path / name / "txn_feed.parquet", rows, 0)
        else:
            pq.write_table(rows[:row_count], tmp_path / name / "txn_feed.parquet")
        quality_df = jobs.stream_feed_quality(
            spark, str(tmp_path / name), str(tmp_path / "output")
        )
        assert quality_df.groupBy().sum("deliveries").first()[0] == row_count


def test_pinned_state_setting_keeps_initial_value(spark, tmp_path):
    sink = AppendTable(spark, str(tmp_path))
    assert [sink.pinned("salts", value) for value in (8, 32)] == [8, 8]


def test_multi_file_table_is_replayed_in_place(spark, dirty_dir, tmp_path):
    path = str(tmp_path / "run_predictions.parquet")
    read_table(spark, str(dirty_dir), "run_predictions").repartition(5).write.parquet(
        path
    )
    actual_df = jobs.stream_running_metrics(
        spark, str(tmp_path), str(tmp_path / "output")
    )
    assert_same_table(actual_df, predictions.running_metrics(spark.read.parquet(path)))
    assert not (tmp_path / "output" / "replay").exists()
