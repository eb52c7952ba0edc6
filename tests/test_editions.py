"""Test editions of daily prediction files: incremental writes, file reuse and crash recovery."""

import json
from pathlib import Path

import pytest

from tests import made_up
from tests.helpers import assert_same_table, collect_sorted_rows
from txnrisk.plans.reporting import jobs, outputs
from txnrisk.session import temporary_settings
from txnrisk.sources.editions import DailyEditions
from txnrisk.sources.manifests import read_manifest_files
from txnrisk.sources.tables import create_small_dataframe

SCHEMA = "run_id long, txn_id long, time_seconds double, amount double, class double, prediction double"
ROWS = [
    (1, 10, 5.0, 9.5, 0.0, 1.0),
    (1, 11, 5.0, 9.5, 1.0, 1.0),
    (1, 12, 90_000.0, 20.0, None, 0.0),
    (1, 13, float("nan"), None, 0.0, 0.0),
    (-2, 10, -0.5, 1e10, 0.0, 0.0),
]


def make_predictions_df(spark, rows=ROWS, classes=None):
    relabelled = [
        (*row[:4], (classes or {}).get(row[:2], row[4]), row[5]) for row in rows
    ]
    return create_small_dataframe(spark, relabelled, SCHEMA)


def list_day_partitions(edition):
    folder = Path(edition.folder("days"))
    return sorted(
        str(path.parent.relative_to(folder)) for path in folder.rglob("*.csv")
    )


def read_folder_contents(folder):
    return {
        path: path.read_bytes() for path in Path(folder).rglob("*") if path.is_file()
    }


def test_publish_writes_only_changed_partitions_and_preserves_earlier_dashboards(
    spark, tmp_path
):
    editions = DailyEditions(spark, str(tmp_path / "days 100%"))
    first = editions.publish(make_predictions_df(spark))
    original_files = read_folder_contents(first.folder())
    assert list_day_partitions(first) == [
        "run_id=-2/day=-1",
        "run_id=1/day=0",
        "run_id=1/day=1",
        "run_id=1/day=undated",
    ]

    # Two payments swap class labels, so day 0 has the same CSV lines as before.
    second = editions.publish(
        make_predictions_df(spark, classes={(1, 10): 1.0, (1, 11): 0.0, (1, 12): 1.0})
    )
    assert list_day_partitions(second) == ["run_id=1/day=0", "run_id=1/day=1"]
    assert (
        read_folder_contents(first.folder()) == original_files
        and editions.output.superseded() == []
    )

    manifests = editions.manifests().filter("run_id = 1").orderBy("edition").collect()
    for manifest in manifests:
        entries = json.loads(manifest.body)["entries"]
        assert [entry["mandatory"] for entry in entries] == [True] * 3
        for entry in entries:
            text = Path(entry["url"].removeprefix("file:")).read_text()
            assert text.startswith("Time_seconds,Amount,class,prediction\n")
    manifest_df = read_manifest_files(spark, [manifest.url for manifest in manifests])
    dashboard = outputs.refresh_dashboard(
        manifest_df, editions.output.root, str(tmp_path / "dashboard")
    )
    headline_df = dashboard.read("headline")["manifest_id", "txns", "fn"]
    assert collect_sorted_rows(headline_df) == [(1, 3, 0), (2, 4, 1)]


def test_publish_preserves_other_runs_and_drops_removed_partitions(spark, tmp_path):
    editions = DailyEditions(spark, str(tmp_path))
    first = editions.publish(make_predictions_df(spark))
    assert (
        editions.publish(make_predictions_df(spark, ROWS[::-1]).repartition(3)) == first
    )
    assert list_day_partitions(
        editions.publish(make_predictions_df(spark, [*ROWS[:3], ROWS[2]]))
    ) == ["run_id=1/day=1"]
    assert collect_sorted_rows(
        editions.load([2])["run_id", "written_in", "amount"]
    ) == [(-2, 1, 1e10), (1, 1, 9.5), (1, 1, 9.5), (1, 2, 20.0), (1, 2, 20.0)]


def test_publish_is_atomic_and_load_reports_missing_files(spark, tmp_path, monkeypatch):
    def raise_interrupt(edition):
        raise KeyboardInterrupt

    editions = DailyEditions(spark, str(tmp_path))
    corrected_df = make_predictions_df(spark, classes={(1, 12): 1.0})
    editions.publish(make_predictions_df(spark))
    with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
        patch.setattr(editions, "_write_manifests", raise_interrupt)
        editions.publish(corrected_df)
    assert (
        len(list(tmp_path.glob("*/manifests/*/*.json")))
        == editions.manifests().count()
        == 2
    )

    second = editions.publish(corrected_df)
    assert (second.number, list_day_partitions(second)) == (2, ["run_id=1/day=1"])
    next(Path(second.folder("days")).rglob("*.csv")).unlink()
    assert editions.load([1]).count() == len(ROWS)
    with pytest.raises(
        FileNotFoundError, match="missing_mandatory_path .*run_id=1/day=1/"
    ):
        editions.load()


def test_large_day_partition_is_written_by_multiple_tasks(spark, tmp_path):
    single_day_df = spark.range(0, 40_000, numPartitions=4).selectExpr(
        "1L AS run_id",
        "id AS txn_id",
        "double(id) AS time_seconds",
        "rand(1) AS amount",
        "0D AS class",
        "0D AS prediction",
    )
    editions = DailyEditions(spark, str(tmp_path))
    with temporary_settings(
        spark, {"spark.sql.adaptive.advisoryPartitionSizeInBytes": "100k"}
    ):
        assert len(list_day_partitions(editions.publish(single_day_df))) > 1
    assert editions.load().count() == 40_000


def test_republish_is_idempotent_and_preserves_unrelated_files(
    spark, dirty_dir, tmp_path
):
    made_up.write_files(tmp_path, {"transactions/part-0.csv": ["of another step"]})
    first_result = jobs.republish_corrected_days(
        spark, str(dirty_dir), str(tmp_path)
    ).toArrow()
    original_files = read_folder_contents(tmp_path)
    assert_same_table(
        jobs.republish_corrected_days(spark, str(dirty_dir), str(tmp_path)),
        first_result,
    )
    assert (
        read_folder_contents(tmp_path) == original_files
        and tmp_path / "transactions/part-0.csv" in original_files
    )
    assert set(first_result["rewritten"].to_pylist()) == {True, False}
