"""Test the payment audit trail on small sets of synthetic events."""

import random

import pytest

from tests import made_up
from tests.helpers import collect_sorted_rows
from txnrisk.operators.history import get_snapshot_as_of, build_payment_history
from txnrisk.plans.upkeep.jobs import payment_audit_trail
from txnrisk.sources.tables import read_table
from txnrisk.sources.versions import VersionedOutput


def write_events(folder, messages, verdicts):
    """Write stored payment 1 (amount 10, class 0) and the given message and verdict events.

    Each event is a tuple of (event ID, transaction ID, time in seconds, amount or label).
    """
    rng = random.Random(0)
    stored_payment = made_up.payment(rng, 0, txn_id=1, amount=10.0) | {"class": 0}
    made_up.write_table(folder, "card_txns", [stored_payment])
    feed = [
        made_up.payment(
            rng,
            0,
            message_id=message_id,
            txn_id=txn_id,
            received_at=made_up.seconds_to_timestamp(seconds),
            amount=amount,
        )
        for message_id, txn_id, seconds, amount in messages
    ]
    made_up.write_table(folder, "txn_feed", feed + feed[:1])
    updates = [
        {
            "update_id": update_id,
            "txn_id": txn_id,
            "reported_at": made_up.seconds_to_timestamp(seconds),
            "class": label,
        }
        for update_id, txn_id, seconds, label in verdicts
    ]
    made_up.write_table(folder, "label_updates", updates + updates[:1])


def test_audit_trail_supports_point_in_time_snapshots(spark, tmp_path):
    messages = [(7, 1, 100, None), (8, 2, 200, 30.0)]
    verdicts = [(1, 1, 100, 1), (2, 2, 50, 1), (3, 2, 300, None), (4, 99, 10, 1)]
    write_events(tmp_path, messages, verdicts)
    audit_df = payment_audit_trail(spark, str(tmp_path), str(tmp_path / "output"))
    assert collect_sorted_rows(
        audit_df.select("txn_id", "version_no", "source", "amount", "class")
    ) == [
        (1, 1, "stored", 10.0, 0),
        (1, 2, "message", None, 0),
        (1, 3, "verdict", None, 1),
        (2, 1, "verdict", None, 1),
        (2, 2, "message", 30.0, 1),
    ]

    history_df = (
        VersionedOutput(spark, str(tmp_path / "output")).current().read("history")
    )
    assert {"time", "v1", "v28"} < set(history_df.columns)
    for seconds, expected_versions in {
        0: [(1, 1)],
        100: [(1, 3), (2, 1)],
        900: [(1, 3), (2, 2)],
    }.items():
        snapshot_df = get_snapshot_as_of(
            history_df, made_up.seconds_to_timestamp(seconds)
        )
        assert (
            collect_sorted_rows(snapshot_df.select("txn_id", "version_no"))
            == expected_versions
        )


def test_payment_history_is_contiguous_across_blocks(spark, many_partitions, tmp_path):
    verdicts = [(i, 1, 10 + i, i % 2) for i in range(400)]
    write_events(tmp_path, [(7, 1, 5, 20.0)], verdicts)
    audit_rows = (
        payment_audit_trail(spark, str(tmp_path)).orderBy("version_no").collect()
    )
    assert [row.version_no for row in audit_rows] == list(range(1, 403))
    assert [row.amount for row in audit_rows] == [10.0] + [20.0] * 401
    assert [row.valid_to for row in audit_rows] == [
        row.valid_from for row in audit_rows[1:]
    ] + [None]


def test_stored_payments_are_scanned_at_most_twice(spark, tmp_path):
    write_events(tmp_path, [(7, 1, 5, 20.0)], [(1, 1, 10, 1)])
    txns_df, feed_df, updates_df = (
        read_table(spark, str(tmp_path), name)
        for name in ("card_txns", "txn_feed", "label_updates")
    )
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(batch.num_rows)
            yield batch

    assert (
        len(
            build_payment_history(
                txns_df.mapInArrow(count_rows, txns_df.schema), feed_df, updates_df
            ).collect()
        )
        == 3
    )
    assert rows_read.value <= 2  # One scan for the IDs and one for the full rows.
