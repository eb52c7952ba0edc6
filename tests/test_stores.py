"""Test executor-side file listing, header reads and file moves using synthetic data."""

import bz2
import gzip
import zlib

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests import made_up
from tests.helpers import assert_same_table, collect_sorted_rows
from tests.test_files import (
    HEADER,
    make_archive_df,
    entries,
    make_manifest_df,
    parse_archive,
)
from txnrisk.operators import uploads
from txnrisk.plans.ingest.uploads import ingest_folder
from txnrisk.sources import files, manifests, stores, text_files, trees
from txnrisk.sources.tables import create_small_dataframe


def make_prefix_manifest(*prefixes, **settings):
    return {
        "fileLocations": [{"URIPrefixes": prefixes}],
        "globalUploadSettings": settings,
    }


def get_input_file_names(df):
    return sorted(path.rpartition("/")[2] for path in df.inputFiles())


@pytest.fixture
def mounted(spark, tmp_path):
    """Mount the temporary directory at a ViewFS URL that only Hadoop can resolve."""
    mount_table = f"mount{abs(hash(tmp_path))}"
    hadoop_conf = spark._jsc.hadoopConfiguration()
    hadoop_conf.set(f"fs.viewfs.mounttable.{mount_table}.link./data", tmp_path.as_uri())
    return f"viewfs://{mount_table}/data"


@pytest.mark.parametrize(("named", "stored"), [(17, 200), (1_000, 1_100)])
def test_manifest_of_any_size_reads_only_listed_files(spark, tmp_path, named, stored):
    names = [f"part-{i}.csv" for i in range(stored)]
    made_up.write_files(
        tmp_path, {name: [HEADER, f"{n},1,0,0"] for n, name in enumerate(names)}
    )
    # The .gz file is not actually compressed, so reading it would fail the scan.
    made_up.write_files(
        tmp_path, dict.fromkeys(["part-0.csv.bak", "part-1.csv.gz"], [HEADER])
    )
    manifest_df = make_manifest_df(spark, entries(*names[:named]))
    loaded_df = manifests.load_csv(
        manifests.resolve_entry_manifests(manifest_df, str(tmp_path))
    )
    assert get_input_file_names(loaded_df) == sorted(names[:named])
    assert collect_sorted_rows(loaded_df.select("time_seconds")) == list(
        zip(range(named))
    )


@pytest.mark.parametrize("named", [17, 1_000])
def test_parquet_prefix_manifest_of_any_size_ignores_unrelated_files(
    spark, tmp_path, named
):
    for i in range(named + 1):
        (tmp_path / f"run-{i:04d}-a").mkdir()
        pq.write_table(pa.table({"id": [i]}), tmp_path / f"run-{i:04d}-a/0.parquet")
    made_up.write_files(
        tmp_path, dict.fromkeys(["run-notes/read me", "run-0001.txt"], ["text"])
    )
    manifest = make_prefix_manifest(
        *(f"run-{i:04d}" for i in range(named)), format="PARQUET"
    )
    selection = manifests.resolve_prefix_manifests(
        make_manifest_df(spark, manifest), str(tmp_path), "parquet"
    )
    loaded_df = manifests.load_parquet(selection, "id bigint")
    assert collect_sorted_rows(loaded_df.select("id")) == list(zip(range(named)))
    assert len(loaded_df.inputFiles()) == named


def test_resolves_special_character_paths_and_reports_invalid_paths(spark, tmp_path):
    names = [
        "a b+c%20d.csv",
        "ü #?.csv",
        "{x,y}[0]*.csv",
        "back\\slash.csv",
        "k=v/100%.csv",
    ]
    root = tmp_path / "st[o]re %41+"
    made_up.write_files(
        root, {**dict.fromkeys(names, [HEADER, "1,1,0,0"]), "empty.csv": []}
    )
    invalid_paths = [
        "x" * 300,
        "nul\0.csv",
        "empty.csv/below",
        "empty.csv/",
        "k=v",
        "",
        "k=v//100%.csv",
    ]
    manifest_df = make_manifest_df(
        spark,
        entries(*names, "empty.csv", f"file://{root}/{names[0]}"),
        entries(*invalid_paths, mandatory=False),
    )
    selection = manifests.resolve_entry_manifests(manifest_df, str(root))
    assert collect_sorted_rows(
        manifests.load_csv(selection).select("file_path")
    ) == sorted(zip(names))
    assert collect_sorted_rows(selection.problems.select("location")) == sorted(
        zip(invalid_paths)
    )


def test_prefix_matches_file_names_not_tags_in_unpacked_archive(spark, tmp_path):
    lines_by_path = dict.fromkeys(
        ["first.csv", "other.csv", "_late/a.csv"], [HEADER, "1,1,0,0"]
    )
    text_files.unpack_archive(
        make_archive_df(spark, lines_by_path), str(tmp_path / "tree"), lines_per_part=1
    )
    manifest_df = make_manifest_df(
        spark, make_prefix_manifest("f"), make_prefix_manifest("_l")
    )
    loaded_df = manifests.load_csv(
        manifests.resolve_prefix_manifests(manifest_df, str(tmp_path / "tree"))
    )
    assert collect_sorted_rows(loaded_df["manifest_id", "file_path"]) == [
        (0, "first.csv"),
        (1, "_late/a.csv"),
    ]


def test_file_under_nested_storage_roots_is_loaded_once(spark, tmp_path):
    made_up.write_files(tmp_path, {"inner/p.csv": [HEADER, "1,1,0,0"]})
    manifest_df = make_manifest_df(spark, entries(f"{tmp_path}/inner/p.csv"))
    selection = manifests.resolve_entry_manifests(
        manifest_df, [str(tmp_path), f"{tmp_path}/inner"]
    )
    assert manifests.load_csv(selection).count() == 1


def test_large_directory_listing_is_distributed_and_driver_resolves_only_root(
    spark, tmp_path, monkeypatch
):
    paths = [f"{n % 5}/{'_' * (n % 7 == 0)}{n}/deep/{n}.csv" for n in range(60)]
    made_up.write_files(tmp_path, dict.fromkeys(paths, ["Amount", "5"]))
    driver_paths = set()
    original_locate = files._locate
    monkeypatch.setattr(
        files,
        "_locate",
        lambda *args: driver_paths.add(args[1]) or original_locate(*args),
    )
    monkeypatch.setattr(trees, "FOLDERS_PER_TASK", 3)

    listing_df = trees.list_directory(spark, str(tmp_path))
    assert collect_sorted_rows(listing_df["file_path", "is_hidden"]) == sorted(
        (p, "_" in p) for p in paths
    )
    assert listing_df.selectExpr("spark_partition_id()").distinct().count() > 1
    assert text_files.read_files(listing_df, [str(tmp_path)]).heads.count() == 60
    assert driver_paths == {str(tmp_path)}


def test_header_reads_avoid_file_scan_and_match_scanned_headers(
    spark, tmp_path, mounted
):
    csv_bytes = "\ufeffTime,Größe\r\n1,2\r\n".encode()
    contents = {
        "marked.csv": csv_bytes,
        "a.csv.gz": gzip.compress(csv_bytes),
        "b.csv.bz2": bz2.compress(csv_bytes),
        "no end.csv": b"x" * 100_000,
        "blank first.csv": b"\nx\n",
        "empty.csv": b"",
        "latin.csv": b"Gr\xf6\xdfe\rx\n",
    }

    def write_files_and_compare_headers():
        for name, content in contents.items():
            (tmp_path / name).write_bytes(content)
        fetched_df, scanned_df = (
            text_files.read_directory(spark, root).heads.selectExpr(
                "file_path", "binary(first_line)"
            )
            for root in (str(tmp_path), mounted)
        )
        assert_same_table(fetched_df, scanned_df)
        return fetched_df

    assert get_input_file_names(write_files_and_compare_headers()) == []
    contents |= {
        "c.csv.deflate": zlib.compress(csv_bytes),
        "D.CSV.GZ": gzip.compress(csv_bytes),
    }
    assert (
        dict(write_files_and_compare_headers().collect())["c.csv.deflate"]
        == "Time,Größe".encode()
    )


def test_move_files_is_idempotent_and_skips_subdirectories(spark, tmp_path):
    made_up.write_files(tmp_path, {"from/a": ["1"], "from/sub/b": ["2"], "to/c": ["3"]})
    moves = [(f"file:{tmp_path}/from", f"file:{tmp_path}/to")]
    for _ in range(2):
        stores.move_files(
            create_small_dataframe(spark, moves, "source string, target string"),
            str(tmp_path),
        )
    actual_paths = sorted(
        str(p.relative_to(tmp_path)) for p in tmp_path.rglob("*") if p.is_file()
    )
    assert actual_paths == ["from/sub/b", "to/a", "to/c"]


def test_missing_directory_error_includes_path(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="nothing at .*absent"):
        text_files.read_directory(spark, str(tmp_path / "absent"))


def test_hadoop_only_filesystem_produces_same_results(spark, tmp_path, mounted):
    lines_by_path = {
        "a b/x.csv": [HEADER, "1,5,1,1", "2,6,0,0"],
        "y.csv": ["Amount", "7", "bad,line"],
    }
    assert not stores.executors_can_access(spark, [mounted])
    text_files.unpack_archive(
        make_archive_df(spark, lines_by_path), f"{mounted}/raw", lines_per_part=2
    )
    made_up.write_files(tmp_path / "raw", {"_late/z.csv": ["Amount", "8"]})

    staged_df = ingest_folder(spark, f"{mounted}/raw", f"{mounted}/staged").read(
        "lines"
    )
    assert_same_table(
        *map(uploads.good_rows, (staged_df, parse_archive(spark, lines_by_path)))
    )
    assert collect_sorted_rows(uploads.filter_quarantined_lines(staged_df)) == [
        ("_late/z.csv", None, "hidden_name"),
        ("y.csv", "bad,line", "malformed"),
    ]
    manifest_df = make_manifest_df(spark, entries(f"{mounted}/raw/a b/x.csv"))
    loaded_df = manifests.load_csv(
        manifests.resolve_entry_manifests(manifest_df, f"{mounted}/raw")
    )
    assert collect_sorted_rows(loaded_df["file_path", "amount"]) == [
        ("a b/x.csv", 5),
        ("a b/x.csv", 6),
    ]
