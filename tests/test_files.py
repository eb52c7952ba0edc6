"""Tests for ingesting, crawling and importing synthetic files from the local filesystem."""

import json
import random

import pytest

from tests import made_up
from tests.helpers import assert_same_table, collect_sorted_rows, list_tables
from txnrisk.columns import MIXED_TYPE
from txnrisk.operators import discovery, uploads
from txnrisk.plans.ingest import jobs as ingest_jobs
from txnrisk.plans.ingest.uploads import crawl_folder, ingest_folder, watch_folder
from txnrisk.plans.reporting import outputs
from txnrisk.session import temporary_settings
from txnrisk.sources import manifests, text_files, trees
from txnrisk.sources.tables import create_small_dataframe
from txnrisk.sources.versions import VersionedOutput
from txnrisk.streaming.sinks import BatchLog

HEADER = "Time_seconds,Amount,class,prediction"


@pytest.fixture(scope="module")
def upload_files():
    files = made_up.generate_upload_files(random.Random(11))
    # Underscore-prefixed paths are quarantined instead of read, and are tested separately.
    return {path.replace("/_", "/"): lines for path, lines in files.items()}


def make_archive_df(spark, files):
    rows = [
        (path, n, line)
        for path, lines in files.items()
        for n, line in enumerate(lines, start=1)
    ]
    return create_small_dataframe(
        spark, rows, "file_path string, line_no bigint, line string"
    )


def parse_archive(spark, files):
    return uploads.parse_typed_lines(
        text_files.read_archive(make_archive_df(spark, files))
    )


@pytest.mark.parametrize("line_end", ["\n", "\r\n"])
def test_directory_ingest_matches_archive_when_files_are_split(
    spark, upload_files, tmp_path, line_end
):
    made_up.write_files(tmp_path / "up loads+", upload_files, line_end)
    with temporary_settings(spark, {"spark.sql.files.maxPartitionBytes": "20k"}):
        staged = ingest_folder(
            spark, str(tmp_path / "up loads+"), str(tmp_path / "staged")
        )
    assert_same_table(
        staged.read("lines").drop("status"), parse_archive(spark, upload_files)
    )


def test_unpack_splits_large_file_and_preserves_first_line(
    spark, many_partitions, tmp_path
):
    files = {"a/bïg.csv": ["first", *map(str, range(5_000))], "small.csv": ["only"]}
    archive_df = make_archive_df(spark, files).repartition(3)
    text_files.unpack_archive(archive_df, str(tmp_path / "tree"), lines_per_part=400)
    unpacked = text_files.read_directory(spark, str(tmp_path / "tree"))
    assert unpacked.heads.filter("file_path = 'a/bïg.csv'").count() > 4
    assert collect_sorted_rows(
        unpacked.heads.filter("opens_file").select("file_path")
    ) == sorted(zip(files))
    lines_df = unpacked.lines_with(unpacked.heads).select(
        "file_path", "first_line", "line"
    )
    assert collect_sorted_rows(lines_df) == sorted(
        (path, file_lines[0], line)
        for path, file_lines in files.items()
        for line in file_lines
    )


def test_unpack_creates_nested_directories_and_handles_arbitrary_paths(spark, tmp_path):
    long_path = "/".join(["folder with a long name " * 4 + "x"] * 6) + "/a.csv"
    paths = [
        long_path,
        "top.csv",
        "a/b/c.csv",
        "a/_b.csv",
        "_late/c.csv",
        "../up.csv",
        "x:y/%2F=.csv",
    ]
    root = tmp_path / "inside" / "tree"
    text_files.unpack_archive(
        make_archive_df(spark, {path: [path] for path in paths}), str(root)
    )
    heads_df = text_files.read_directory(spark, str(root)).heads
    assert collect_sorted_rows(heads_df.select("file_path", "first_line")) == sorted(
        zip(paths, paths)
    )
    assert (
        len(long_path) > 580
        and (root / long_path).parent.is_dir()
        and (root / "a/b").is_dir()
    )
    assert [path.name for path in root.parent.iterdir()] == ["tree"]


def test_hidden_files_are_quarantined(spark, tmp_path):
    paths = ("a.csv", "_b.csv", "_late/c.csv", "deep/er/.d.csv", "_SUCCESS")
    made_up.write_files(tmp_path / "raw", dict.fromkeys(paths, ["Amount", "5"]))
    lines_df = ingest_folder(
        spark, str(tmp_path / "raw"), str(tmp_path / "staged")
    ).read("lines")
    assert collect_sorted_rows(uploads.good_rows(lines_df).select("file_path")) == [
        ("a.csv",)
    ]
    assert collect_sorted_rows(uploads.filter_quarantined_lines(lines_df)) == [
        (path, None, "hidden_name")
        for path in ("_b.csv", "_late/c.csv", "deep/er/.d.csv")
    ]


def test_crawl_infers_all_column_types_for_wide_file(spark, tmp_path):
    column_names = [*(f"c{i}" for i in range(249)), "class"]
    lines = [",".join(column_names), ",".join(["1.5"] * 249 + ["1"])]
    made_up.write_files(tmp_path / "raw", {"wide.csv": lines})
    result = crawl_folder(
        spark, str(tmp_path / "raw"), str(tmp_path / "table"), "wide", "uploads"
    )
    crawled_df = spark.table(result.table)
    assert crawled_df.dtypes == list(zip(column_names, ["double"] * 249 + ["bigint"]))
    assert collect_sorted_rows(crawled_df) == [(*[1.5] * 249, 1)]


def test_crawl_over_column_limit_requires_overflow_map_or_declared_columns(
    spark, tmp_path
):
    headerless_files = {f"{n}.csv": [f"{n}.1,{n}.2,{n}.3", "1,2,3"] for n in range(100)}
    files_with_header = dict.fromkeys(("a.csv", "b.csv"), ["Time,Amount", "1,2.5"])
    made_up.write_files(tmp_path / "raw", headerless_files | files_with_header)
    crawl_args = (
        spark,
        str(tmp_path / "raw"),
        str(tmp_path / "table"),
        "stray",
        "uploads",
    )

    result = crawl_folder(
        *crawl_args, limit=discovery.ColumnLimit(200, rest_in_map=True)
    )
    crawled_df = spark.table(result.table)
    assert result.columns.count() == 302 and len(crawled_df.columns) == 200 + 1
    assert {"time", "amount"} < set(crawled_df.columns)
    assert crawled_df.selectExpr("sum(size(_other))").first()[0] == 302 - 200

    with pytest.raises(
        discovery.TooManyColumnsError, match="302 columns.* limit is 301"
    ):
        crawl_folder(*crawl_args, limit=discovery.ColumnLimit(301))
    assert spark.table(result.table).columns == crawled_df.columns

    result = crawl_folder(*crawl_args, {"amount": "double"}, only_declared=True)
    assert result.columns.count() == 302 and spark.table(result.table).columns == [
        "amount"
    ]


def test_resumed_ingest_loads_new_files(spark, dirty_dir, tmp_path):
    archive_df = spark.read.parquet(f"{dirty_dir}/landing_lines.parquet")
    paths = [
        path for path, in collect_sorted_rows(archive_df.select("file_path").distinct())
    ]
    for step, landed_paths in enumerate((paths[1:2], paths[1:3], paths, paths)):
        data_dir = tmp_path / f"data{step}"
        archive_df.filter(archive_df.file_path.isin(landed_paths)).write.parquet(
            f"{data_dir}/landing_lines.parquet"
        )
        resumed_df = ingest_jobs.incremental_csv_ingest(
            spark, str(data_dir), str(tmp_path / "output")
        )
    assert_same_table(
        resumed_df, ingest_jobs.incremental_csv_ingest(spark, str(dirty_dir))
    )


def test_invalid_lines_are_quarantined_with_reason(spark, tmp_path):
    made_up.write_files(
        tmp_path / "raw",
        {
            "a.csv": ["Amount,Time", "5,1", "6", '"7,2', "", "Amount,Time"],
            "b.csv": ["Time,time", "1,1"],
        },
    )
    lines_df = ingest_folder(
        spark, str(tmp_path / "raw"), str(tmp_path / "staged")
    ).read("lines")
    valid_df = uploads.good_rows(lines_df).select("time_seconds", "amount", "v1")
    assert collect_sorted_rows(valid_df) == [(1, 5, None)]
    assert collect_sorted_rows(uploads.filter_quarantined_lines(lines_df)) == [
        ("a.csv", '"7,2', "malformed"),
        ("a.csv", "6", "malformed"),
        ("b.csv", "1,1", "clashing_header"),
    ]


def test_ingest_accepts_single_file(spark, tmp_path):
    made_up.write_files(tmp_path, {"one.csv": ["Amount", "5"]})
    lines_df = ingest_folder(
        spark, str(tmp_path / "one.csv"), str(tmp_path / "staged")
    ).read("lines")
    assert collect_sorted_rows(lines_df.select("file_path", "amount")) == [
        ("one.csv", 5.0)
    ]


def test_recrawl_updates_table_schema_and_data(spark, tmp_path):
    def crawl_and_read():
        result = crawl_folder(
            spark, str(tmp_path / "raw"), str(tmp_path / "table"), "crawled", "uploads"
        )
        return spark.table(result.table)

    made_up.write_files(tmp_path / "raw", {"a.csv": ["Time,Amount", "1,2", "2,3.5"]})
    assert crawl_and_read().dtypes == [("time", "bigint"), ("amount", "double")]

    made_up.write_files(
        tmp_path / "raw", {"late/b.csv": ["amount,TIME,My `Note`,", "n/a,1e+05,hi,"]}
    )
    crawled_df = crawl_and_read()
    assert dict(crawled_df.dtypes) == {
        "amount": "string",
        "time": MIXED_TYPE,
        "my `note`": "string",
        "_unnamed": "string",
    }
    assert collect_sorted_rows(crawled_df.select("amount", "time")) == [
        ("2", (1, None)),
        ("3.5", (2, None)),
        ("n/a", (None, "1e+05")),
    ]
    assert list_tables(spark, "crawled") == {"uploads"}


def test_watch_folder_loads_files_exactly_once_across_restarts(
    spark, upload_files, tmp_path
):
    raw_dir = tmp_path / "raw"
    batch_log = BatchLog(spark, str(tmp_path / "table"))
    paths = list(upload_files)
    for new_paths in (paths[:4], [], paths[4:]):
        made_up.write_files(raw_dir, {path: upload_files[path] for path in new_paths})
        # The stream only lists files. Reading their binary content would exceed this limit.
        with temporary_settings(spark, {"spark.sql.sources.binaryFile.maxLength": "1"}):
            watch_folder(spark, str(raw_dir), batch_log, max_files=3).awaitTermination()
        made_up.delete_last_commit(tmp_path / "table")
    watch_folder(spark, str(raw_dir), batch_log).awaitTermination()
    assert len(batch_log.output.versions()) == 4
    assert_same_table(batch_log.read(), parse_archive(spark, upload_files))


@pytest.fixture
def export_root(tmp_path):
    root = tmp_path / "exports"
    files = {
        "out/a/part-0.csv": [HEADER, "1.0,5.0,1.0,1.0"],
        "out/a/deep/part [1].csv": [HEADER, "2.0,60.0,1.0,0.0", HEADER],
        "out/ab/part-0.csv": [HEADER, "3.0,5.0,0.0,0.0"],
        "quoted/part-0.csv": ["'t','a','c','p'", "'4.0','1,5','0.0','1.0'"],
    }
    made_up.write_files(root, files)
    return str(root)


def make_manifest_df(spark, *bodies):
    json_bodies = [
        body if isinstance(body, str) else json.dumps(body) for body in bodies
    ]
    return create_small_dataframe(
        spark, enumerate(json_bodies), "manifest_id bigint, body string"
    )


def entries(*urls, mandatory=True):
    return {"entries": [{"url": url, "mandatory": mandatory} for url in urls]}


def test_entry_manifests_fail_independently_and_report_reasons(spark, export_root):
    manifest_df = make_manifest_df(
        spark,
        entries("out/a/", "out/a/", "out/a/deep/part [1].csv"),
        entries("out/ab/", "out/gone/"),
        entries(f"{export_root}/out/ab/", "../exports/out/a/", mandatory=False),
        '{"entries": [',
    )
    selection = manifests.resolve_entry_manifests(manifest_df, export_root)
    loaded_df = manifests.load_csv(selection).select("manifest_id", "time_seconds")
    assert collect_sorted_rows(loaded_df) == [(0, 1.0), (0, 2.0), (2, 3.0)]
    assert collect_sorted_rows(selection.problems) == [
        (1, "missing_mandatory_path", "out/gone/", True),
        (2, "no_files", "../exports/out/a/", False),
        (3, "unreadable", None, True),
    ]


def test_load_csv_scans_only_referenced_files(spark, export_root):
    selection = manifests.resolve_entry_manifests(
        make_manifest_df(spark, entries("out/ab/")), export_root
    )
    (scanned_path,) = manifests.load_csv(selection).inputFiles()
    assert scanned_path.endswith("out/ab/part-0.csv")


@pytest.mark.parametrize("absent", [0, 40])
def test_unreferenced_directories_are_not_listed(
    spark, export_root, monkeypatch, absent
):
    listings = []
    original_find_files = trees.find_files
    monkeypatch.setattr(
        trees,
        "find_files",
        lambda *args: listings.append(original_find_files(*args)) or listings[-1],
    )
    urls = ["out/a/part-0.csv", *(f"out/a/part-{i}.csv" for i in range(1, absent))]
    manifest_df = make_manifest_df(spark, entries(*urls, mandatory=False))
    assert (
        manifests.resolve_entry_manifests(manifest_df, export_root).matches.count() == 1
    )
    assert [collect_sorted_rows(df.select("file_path")) for df in listings] == [
        [("out/a/part-0.csv",)]
    ]


def test_dashboard_loads_entry_and_prefix_manifests_from_allowed_stores(
    spark, export_root, tmp_path
):
    made_up.write_files(tmp_path / "second", {"p.csv": [HEADER, "1,2,0,1"]})
    made_up.write_files(tmp_path / "private", {"p.csv": [HEADER, "1,2,0,1"]})
    spark.sql("SELECT 5D AS amount, 1D AS class, 1D AS prediction").write.parquet(
        f"{tmp_path}/second/run"
    )

    def prefixes(prefix, **settings):
        return {
            "fileLocations": [{"URIPrefixes": [prefix]}],
            "globalUploadSettings": settings,
        }

    manifest_df = make_manifest_df(
        spark,
        entries(f"{export_root}/out/ab/", f"file:{tmp_path}/second/p.csv"),
        entries("out/ab/", f"{tmp_path}/private/p.csv"),
        prefixes("quo", textqualifier="'"),
        prefixes(f"{tmp_path}/second/ru", format="Parquet"),
        prefixes(f"{tmp_path}/priv"),
        prefixes("out/", format="JSON"),
    )
    stores = [export_root, str(tmp_path / "second")]
    version = outputs.refresh_all_dashboards(
        manifest_df, stores, stores, str(tmp_path / "dashboard")
    )
    assert collect_sorted_rows(version.read("status")) == [
        (0, "loaded", 2, 0, 1, 0, 1, 50.0),
        (1, "missing", 0, 0, 0, 0, 0, None),
        (2, "loaded", 1, 0, 1, 0, 0, 0.0),
        (3, "loaded", 1, 1, 0, 0, 0, 100.0),
        (4, "empty", 0, 0, 0, 0, 0, None),
        (5, "unreadable", 0, 0, 0, 0, 0, None),
    ]
    assert collect_sorted_rows(
        version.read("problems").select("manifest_id", "problem")
    ) == [
        (1, "outside_allowed_stores"),
        (4, "outside_allowed_stores"),
        (5, "unreadable"),
    ]


def test_dashboard_skips_first_line_but_keeps_identical_rows(spark, tmp_path):
    files = {
        "a.csv": ["1,5,1,1", "1,5,1,1", "1,5,1,1", "2,5,0,0"],
        "b.csv": ["1,900,1,0"],
    }
    made_up.write_files(tmp_path / "exports", files)
    manifest_df = make_manifest_df(spark, entries("a.csv", "b.csv"))
    version = outputs.refresh_dashboard(
        manifest_df, str(tmp_path / "exports"), str(tmp_path / "dashboard")
    )
    assert collect_sorted_rows(
        version.read("amount_ranges").select("band", "txns", "tp")
    ) == [("under 10", 3, 2)]


def test_prefix_manifest_applies_configured_csv_dialect(spark, export_root):
    settings = {"format": "CSV", "textqualifier": "'", "containsHeader": "true"}
    body = {
        "fileLocations": [{"URIPrefixes": ["quo"]}],
        "globalUploadSettings": settings,
    }
    selection = manifests.resolve_prefix_manifests(
        make_manifest_df(spark, body), export_root
    )
    assert collect_sorted_rows(manifests.load_csv(selection)) == [
        (0, "quoted/part-0.csv", 4.0, None, 0.0, 1.0)
    ]


def test_parquet_manifest_ignores_csv_settings(spark, tmp_path):
    for folder in ("runs/a", "runs/ab", "other"):
        spark.range(2).write.parquet(str(tmp_path / folder))
    settings = {
        "format": "PARQUET",
        "delimiter": ",",
        "textqualifier": "'",
        "containsHeader": "true",
    }
    body = {
        "fileLocations": [{"URIPrefixes": ["runs/a", "runs/ab/"]}],
        "globalUploadSettings": settings,
    }
    selection = manifests.resolve_prefix_manifests(
        make_manifest_df(spark, body), str(tmp_path), "parquet"
    )
    assert collect_sorted_rows(manifests.load_parquet(selection, "id bigint")) == [
        (0, 0),
        (0, 0),
        (0, 1),
        (0, 1),
    ]


def test_refresh_replaces_all_dashboard_tables(spark, export_root, tmp_path):
    for body in (entries("out/ab/"), entries("out/a/")):
        outputs.refresh_dashboard(
            make_manifest_df(spark, body), export_root, str(tmp_path / "dashboard")
        )
    current_version = VersionedOutput(spark, str(tmp_path / "dashboard")).current()
    assert collect_sorted_rows(current_version.read("headline")) == [
        (0, "all", 2, 1, 0, 1, 0, 50.0, 50.0)
    ]
    assert collect_sorted_rows(current_version.read("confusion_matrix")) == [
        (0, 0, 0, 0),
        (0, 0, 1, 0),
        (0, 1, 0, 1),
        (0, 1, 1, 1),
    ]
    assert collect_sorted_rows(
        current_version.read("amount_ranges").select("band", "recall_pct")
    ) == [
        ("50-100", 0.0),
        ("under 10", 100.0),
    ]
