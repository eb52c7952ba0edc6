"""Test live detection against a pure-Python reference, across input batches and restarts."""

from collections import Counter, defaultdict

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from tests import made_up
from tests.helpers import assert_same_table, collect_sorted_rows
from tests.test_models import roc_auc
from tests.test_streaming import SCHEDULE, SCHEMAS, write_input_file
from txnrisk.models.classifier import ForestSettings, train_forest
from txnrisk.operators.features import prepare_features
from txnrisk.plans.inputs import load_usable_transactions
from txnrisk.plans.streams import jobs
from txnrisk.sources.tables import read_table
from txnrisk.sources.versions import VersionedOutput
from txnrisk.streaming.detection import FLAGGED_STATUSES, STATUSES, LiveDetection
from txnrisk.streaming.inputs import watch_parquet

INPUTS = ("txn_feed", "label_updates")


def reference_statuses(feed, updates, scores):
    messages = defaultdict(dict)
    verdicts = {}
    rows = []
    for message in sorted(
        feed, key=lambda row: (row["received_at"], row["message_id"])
    ):
        messages[message["txn_id"]][message["message_id"]] = message["amount"]
    for update in sorted(
        updates, key=lambda row: (row["reported_at"], row["update_id"])
    ):
        if update["class"] in (0, 1):
            verdicts[update["txn_id"]] = update["class"]
    for txn_id, amounts in messages.items():
        txn_scores = [
            scores[msg_id] for msg_id in amounts if scores[msg_id] is not None
        ]
        verdict, (message_id, amount) = verdicts.get(txn_id), amounts.popitem()
        if max(txn_scores, default=0) > 0.5:
            status = {1: "confirmed", 0: "dismissed", None: "open"}[verdict]
        else:
            status = "missed" if verdict == 1 else "passed"
        rows.append(
            {
                "txn_id": txn_id,
                "message_id": message_id,
                "amount": amount,
                "scored_messages": len(txn_scores),
                "fraud_score": max(txn_scores, default=None),
                "verdict": verdict,
                "status": status,
            }
        )
    return rows


def test_tables_match_reference_after_each_run_and_crash(
    spark, dirty_dir, tmp_path, monkeypatch
):
    model = train_forest(
        load_usable_transactions(spark, str(dirty_dir)), ForestSettings(10, 4)
    )
    messages_df = read_table(spark, str(dirty_dir), "txn_feed").distinct()
    scores = dict(
        model.add_score(prepare_features(messages_df))[
            "message_id", "fraud_score"
        ].collect()
    )
    detection = LiveDetection(spark, str(tmp_path / "live"), compact_every=2)
    original_record, input_rows, alerts = detection._record, defaultdict(list), []

    def run_detection():
        streams = (
            watch_parquet(spark, str(tmp_path / name), SCHEMAS[name]) for name in INPUTS
        )
        detection.run(*streams, model, SCHEDULE)

    def record_then_fail(*batch):
        original_record(*batch)
        raise RuntimeError(
            "Stopped between raising the alerts and storing the payments"
        )

    for chunk_index in range(3):
        for name in INPUTS:
            table = pq.read_table(dirty_dir / f"{name}.parquet")
            write_input_file(
                tmp_path / name,
                chunk := table.take(list(range(chunk_index, len(table), 3))),
                chunk_index,
            )
            input_rows[name] += chunk.to_pylist()
        if chunk_index == 1:
            made_up.delete_last_commit(tmp_path / "live/payments")
            with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
                patch.setattr(detection, "_record", record_then_fail)
                run_detection()
        run_detection()

        expected = reference_statuses(*input_rows.values(), scores)
        assert_same_table(detection.payments.read(), pa.Table.from_pylist(expected))
        counts = Counter(row["status"] for row in expected)
        assert dict(detection.counts().collect()) == {
            name: counts[name] for name in STATUSES
        }
        previous_alerts, alerts = alerts, collect_sorted_rows(
            detection.alerts()["txn_id", "batch_no"]
        )
        flagged_ids = sorted(
            row["txn_id"] for row in expected if (row["fraud_score"] or 0) > 0.5
        )
        assert [txn_id for txn_id, _ in alerts] == flagged_ids and set(
            previous_alerts
        ) < set(alerts)

    unscorable_ids = [msg_id for msg_id, score in scores.items() if score is None]
    quarantined_df = detection.quarantine.read().drop("bad_columns")
    assert_same_table(
        quarantined_df, messages_df.where(messages_df.message_id.isin(unscorable_ids))
    )
    assert set(counts) == set(STATUSES) and not spark.streams.active


def test_job_uses_batch_scoring(spark, dirty_dir, batch_scoring_only):
    statuses_df = (
        jobs.live_detection_job(spark, str(dirty_dir)).select("status").distinct()
    )
    assert {status for (status,) in statuses_df.collect()} == set(STATUSES)


def test_job_detects_fraud_and_resumes_without_retraining(spark, data_root, tmp_path):
    job_args = spark, str(data_root / "sf0.1"), str(tmp_path)
    first_result = jobs.live_detection_job(*job_args).toArrow()
    assert_same_table(jobs.live_detection_job(*job_args), first_result)
    assert len(VersionedOutput(spark, str(tmp_path / "models")).versions()) == 1
    assert len(LiveDetection(spark, str(tmp_path / "table")).activity.versions()) > 1

    scored_pdf = first_result.to_pandas().dropna(subset="fraud_score")
    scored_pdf["class"] = (scored_pdf.verdict == 1).astype(int)
    assert scored_pdf["class"].sum() >= 200 and roc_auc(scored_pdf) >= 0.85
    assert (
        scored_pdf.status.isin(FLAGGED_STATUSES) == (scored_pdf.fraud_score > 0.5)
    ).all()
