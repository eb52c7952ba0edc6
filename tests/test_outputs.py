"""Tests for output publishing: what readers see after reruns and interrupted runs."""

from pathlib import Path

import pytest
from pyspark.errors import ParseException

from tests import made_up
from tests.helpers import assert_same_table, collect_sorted_rows, list_tables
from txnrisk.plans.features import jobs as feature_jobs
from txnrisk.plans.inputs import model_runs, predictions, transactions
from txnrisk.plans.quality import jobs as quality_jobs
from txnrisk.plans.reporting import jobs as reporting_jobs
from txnrisk.plans.reporting import outputs
from txnrisk.plans.upkeep import jobs as upkeep_jobs
from txnrisk.session import temporary_settings
from txnrisk.sources import files, workspace
from txnrisk.sources.addresses import FixedPathPublisher
from txnrisk.sources.exports import METRICS, PREDICTIONS, RunExports
from txnrisk.sources.tables import register_table
from txnrisk.sources.versions import VersionedOutput


def test_interrupted_run_is_not_published(spark, tmp_path):
    output = VersionedOutput(spark, str(tmp_path))
    output.replace("numbers", spark.range(3))
    with pytest.raises(KeyboardInterrupt), output.publish() as version:
        version.write("numbers", spark.range(100))
        raise KeyboardInterrupt
    assert output.current().read("numbers").count() == 3
    assert output.unpublished() == [version]


def test_reader_keeps_snapshot_when_new_version_is_published(spark, tmp_path):
    output = VersionedOutput(spark, str(tmp_path))
    snapshot_df = output.replace("numbers", spark.range(3))
    output.replace("numbers", spark.range(5))
    assert (snapshot_df.count(), output.current().read("numbers").count()) == (3, 5)
    assert [version.number for version in output.superseded()] == [1]


def test_current_raises_when_nothing_is_published(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="Nothing has been published"):
        VersionedOutput(spark, str(tmp_path)).current()


def test_materialize_writes_to_checkpoint_dir(spark):
    stored = workspace.materialize(spark.range(3))
    assert spark.conf.get("spark.checkpoint.dir") in stored.inputFiles()[0]


def test_lookup_is_broadcast_only_within_size_limit(spark):
    def get_join_plan(limit_bytes):
        lookup = workspace.broadcast_if_small(spark.range(100), limit_bytes)
        return (
            spark.range(1_000)
            .join(lookup, "id")
            ._jdf.queryExecution()
            .executedPlan()
            .toString()
        )

    assert "BroadcastHashJoin" in get_join_plan(10_000)
    assert "BroadcastHashJoin" not in get_join_plan(100)


def test_temporary_settings_restores_previous_config(spark):
    settings = {
        "spark.sql.shuffle.partitions": "3",
        "spark.sql.files.maxRecordsPerFile": "9",
    }
    with temporary_settings(spark, settings):
        assert spark.conf.get("spark.sql.shuffle.partitions") == "3"
    assert [spark.conf.get(key, None) for key in settings] == ["8", None]


def test_exports_one_csv_per_run_in_expected_format(spark, dirty_dir, tmp_path):
    scored = predictions(spark, str(dirty_dir)).repartition(4)
    for folder in outputs.export_predictions(scored, str(tmp_path)).folders().values():
        (part,) = Path(folder).glob("*.csv")
        assert (
            part.read_text().splitlines()[0] == "Time_seconds,Amount,class,prediction"
        )
    for folder in outputs.export_metrics(scored, str(tmp_path)).folders().values():
        (part,) = Path(folder).glob("*.csv")
        assert len(part.read_text().splitlines()) == 6 and part.read_text().startswith(
            "Accuracy,"
        )


@pytest.mark.parametrize(("single_file", "parts"), [(True, 1), (False, 6)])
def test_file_count_depends_on_single_file_flag_not_data_size(
    spark, tmp_path, single_file, parts
):
    scored = spark.range(0, 60_000, numPartitions=6).selectExpr(
        "1L AS run_id",
        "id AS time_seconds",
        "rand(1) AS amount",
        "0 AS class",
        "0 AS prediction",
    )
    small_file_settings = {
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
        "spark.sql.files.maxRecordsPerFile": "100",
    }
    with temporary_settings(spark, small_file_settings):
        exports = outputs.export_predictions(scored, str(tmp_path), single_file)
    part_files = list(Path(exports.folders()[1]).glob("*.csv"))
    assert len(part_files) == parts
    assert all(
        part.read_text().startswith("Time_seconds,Amount,class,") for part in part_files
    )
    assert exports.read().count() == 60_000


def test_superseded_exports_are_archived_and_listed(spark, dirty_dir, tmp_path):
    scored = predictions(spark, str(dirty_dir))
    for _ in range(3):
        exports = outputs.export_predictions(scored, str(tmp_path))
    parts = [
        part.read_text().splitlines() for part in Path(exports.folder).rglob("*.csv")
    ]
    assert sum(len(lines) - 1 for lines in parts) == scored.count()
    assert (len(exports.addresses.superseded()), exports.addresses.unpublished()) == (
        2,
        [],
    )


def test_interrupted_fixed_path_publish_never_mixes_runs(spark, tmp_path, monkeypatch):
    publisher = FixedPathPublisher(spark, str(tmp_path))
    rename = files.rename

    def publish(run_label):
        with publisher.replacing(["a", "b"]) as staging:
            for name in "ab":
                files.create_text_file(spark, f"{staging}/{name}/run.txt", run_label)

    def read_published_labels():
        return [path.read_text() for path in tmp_path.glob("[ab]/run.txt")]

    for renames_before_failure in range(4):
        publish("old")
        allowed_renames = iter(range(renames_before_failure))
        monkeypatch.setattr(
            files, "rename", lambda *args: (next(allowed_renames), rename(*args))
        )
        with pytest.raises((StopIteration, RuntimeError)):
            publish("new")
        monkeypatch.undo()
        assert len(set(read_published_labels())) <= 1
    publish("new")
    assert (
        read_published_labels() == ["new", "new"] and len(publisher.unpublished()) == 4
    )


def test_runs_are_staged_in_their_recorded_folders(spark, dirty_dir, tmp_path):
    for _ in range(2):
        reporting_jobs.import_parquet_manifests(
            spark, str(dirty_dir), str(tmp_path / "output")
        )
    scored = predictions(spark, str(dirty_dir))
    folders = {"runs/a": [1], "runs/a/nested": [2], "runs/b c+d%20": [3, 4]}
    for folder, run_ids in folders.items():
        stored = spark.read.parquet(str(tmp_path / "output" / folder / "*.parquet"))
        assert_same_table(
            stored, scored.filter(scored.run_id.isin(run_ids)).select(*stored.columns)
        )
    # One run's folder is "../outside/", which must not escape the output directory.
    assert [path.name for path in tmp_path.iterdir()] == ["output"]


def test_staging_replaces_run_files_and_preserves_unrelated_files(
    spark, dirty_dir, tmp_path
):
    unrelated = [
        "runs/transactions/t.csv",
        "runs/notes.txt",
        "runs/a/audit/t.csv",
        "runs/ab/t.csv",
    ]
    made_up.write_files(
        tmp_path, dict.fromkeys([*unrelated, "runs/failed/stale.txt"], ["not ours"])
    )
    scored = predictions(spark, str(dirty_dir))
    runs = model_runs(spark, str(dirty_dir))
    outputs.stage_runs(scored, runs, str(tmp_path))
    nested_files = sorted((tmp_path / "runs/a/nested").iterdir())

    subset_df = scored.filter("run_id = 1 AND txn_id < 10")
    outputs.stage_runs(subset_df, runs.filter("run_id = 1"), str(tmp_path))
    assert_same_table(spark.read.parquet(f"{tmp_path}/runs/a/*.parquet"), subset_df)
    assert (
        nested_files and sorted((tmp_path / "runs/a/nested").iterdir()) == nested_files
    )
    assert all((tmp_path / path).read_text() == "not ours\n" for path in unrelated)
    assert not (tmp_path / "runs/failed").exists()
    assert len(list(tmp_path.glob("_replaced/*/runs/failed/stale.txt"))) == 1


def test_republishing_a_run_overwrites_only_that_run(spark, dirty_dir, tmp_path):
    scored = predictions(spark, str(dirty_dir))
    subset_df = scored.filter("run_id = 2 AND txn_id < 10")
    for df in (scored, subset_df, subset_df):
        outputs.export_predictions(df, str(tmp_path))
        outputs.export_metrics(df, str(tmp_path))
        tables = outputs.register_exports(spark, str(tmp_path), "replaced_runs")

    expected = scored.filter("run_id != 2").union(subset_df)
    stored = RunExports(spark, str(tmp_path), PREDICTIONS).read()
    assert_same_table(stored, expected.select(*stored.columns))
    assert_same_table(
        spark.table(tables["predictions"]).select(*stored.columns), stored
    )
    processed = (
        RunExports(spark, str(tmp_path), METRICS).read().filter("metric LIKE 'Total%'")
    )
    assert collect_sorted_rows(
        processed.select("run_id", "value")
    ) == collect_sorted_rows(expected.groupBy("run_id").count())
    assert list_tables(spark, "replaced_runs") == set(tables)


def test_query_tables_is_read_only(spark, dirty_dir, tmp_path):
    outputs.export_metrics(predictions(spark, str(dirty_dir)), str(tmp_path))
    tables = outputs.register_exports(spark, str(tmp_path), "analysts")
    query = "WITH m AS (SELECT * FROM metrics) SELECT count(DISTINCT metric) FROM m -- {all};\n;"
    assert outputs.query_tables(spark, query, tables).first()[0] == 6
    for statement in (
        "DROP TABLE analysts.metrics",
        "INSERT INTO analysts.metrics VALUES ('a', 1, 1)",
    ):
        with pytest.raises(ParseException):
            outputs.query_tables(spark, statement, tables)


def test_register_table_refuses_to_replace_managed_table(spark, tmp_path):
    spark.range(3).write.saveAsTable("default.precious")
    with pytest.raises(ValueError, match="not an external table"):
        register_table(
            spark, "default", "precious", str(tmp_path), spark.range(1).schema
        )
    assert spark.table("default.precious").count() == 3


def test_clean_and_quarantined_rows_reconcile_with_input(spark, dirty_dir, tmp_path):
    for _ in range(2):
        quarantined = quality_jobs.quarantine_unusable_rows(
            spark, str(dirty_dir), str(tmp_path)
        )
    stored = VersionedOutput(spark, str(tmp_path)).current().read("rows")
    original = transactions(spark, str(dirty_dir))
    assert_same_table(stored.select(*original.columns), original)
    usable = feature_jobs.scale_features(spark, str(dirty_dir))
    clean = stored.filter("status = 'clean'")
    assert collect_sorted_rows(clean.select("txn_id")) == collect_sorted_rows(
        usable.select("txn_id")
    )
    assert quarantined.count() == original.count() - usable.count()


def test_merge_is_idempotent_and_ignores_stale_feed(spark, dirty_dir, tmp_path):
    output_dir = str(tmp_path / "table")
    first = upkeep_jobs.merge_feed_into_table(spark, str(dirty_dir), output_dir)
    assert_same_table(
        upkeep_jobs.merge_feed_into_table(spark, str(dirty_dir), output_dir), first
    )

    feed = spark.read.parquet(f"{dirty_dir}/txn_feed.parquet")
    feed.orderBy("received_at").limit(200).write.parquet(
        str(tmp_path / "txn_feed.parquet")
    )
    assert_same_table(
        upkeep_jobs.merge_feed_into_table(spark, str(tmp_path), output_dir), first
    )


def test_incremental_merge_matches_full_merge(spark, dirty_dir, tmp_path):
    feed = spark.read.parquet(f"{dirty_dir}/txn_feed.parquet")
    for step in (0, 1):
        data_dir = tmp_path / f"step{step}"
        feed.filter(f"message_id % 2 = {step}").write.parquet(
            str(data_dir / "txn_feed.parquet")
        )
        transactions(spark, str(dirty_dir)).write.parquet(
            str(data_dir / "card_txns.parquet")
        )
        merged = upkeep_jobs.merge_feed_into_table(
            spark, str(data_dir), str(tmp_path / "table")
        )
    assert_same_table(merged, upkeep_jobs.merge_feed_into_table(spark, str(dirty_dir)))


def test_label_updates_change_only_class_column(spark, dirty_dir, tmp_path):
    changes = upkeep_jobs.apply_label_updates(spark, str(dirty_dir), str(tmp_path))
    stored = VersionedOutput(spark, str(tmp_path)).current().read("transactions")
    assert_same_table(
        stored.drop("class"), transactions(spark, str(dirty_dir)).drop("class")
    )
    assert_same_table(
        stored.select("txn_id", "class"), changes.select("txn_id", "class")
    )
