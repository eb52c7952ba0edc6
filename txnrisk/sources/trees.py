"""Directory trees with data-driven paths: map logical paths to storage paths and look up files.

The storage layout mirrors the logical paths. Two kinds of name are escaped and prefixed with a tag:

* ``folder_name=<name>`` is a folder whose name Spark would skip or misread, such as ``_late``.
* ``file_name=<name>`` is a file stored as a folder of parts ordered by path, so that a very large
  file does not have to be processed by a single task.

Listing runs on the executors. Each task traverses subfolders up to a limit and returns the rest to
be repartitioned for the next round. A small tree needs only one job, and a large one uses all cores.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections import deque
from collections.abc import Iterable, Iterator
from functools import lru_cache, partial, reduce
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F

from txnrisk.functions.numbers import literal
from txnrisk.session import listing_settings, temporary_settings
from txnrisk.sources import files, stores
from txnrisk.sources.stores import SCHEME_AND_HOST_PATTERN

FOLDERS_PER_TASK = 500
_FILE_TAG = "file_name"
_FOLDER_TAG = "folder_name"
_TAG_PATTERN = f"^({_FILE_TAG}|{_FOLDER_TAG})="
_NEEDS_TAG_PATTERN = rf"\A\z|^[_.]|:|{_TAG_PATTERN}"
# Characters that Spark escapes in partition folder names.
_ESCAPE_CHARS_PATTERN = r"""[\x00-\x1f"#%'*/:=?\\\x7f{\[\]^]"""
# Metadata and temporary files that writers create alongside their data.
_INTERNAL_FILE_PATTERN = re.compile(
    r"_SUCCESS|_temporary|_spark_metadata|\..*\.crc|.*\._COPYING_"
)
# No file store accepts longer names, and some raise an error when one is looked up.
_MAX_NAME_BYTES = 255


def get_parent_folder(path: Column) -> Column:
    """Return the path up to and including its last ``/``."""
    return F.regexp_extract(path, "(?s)^(.*/)?", 0)


def get_file_name(path: Column) -> Column:
    """Return the path segment after the last ``/``."""
    return F.substring_index(path, "/", -1)


def _encode_name_sql(tag: str, name: str) -> str:
    escaped = f"if(sign RLIKE {literal(_ESCAPE_CHARS_PATTERN)}, '%' || hex(sign), sign)"
    return (
        f"'{tag}=' || array_join(transform(split({name}, ''), sign -> {escaped}), '')"
    )


def get_storage_folder(path: str) -> Column:
    """Return the root-relative storage path of the parent folder of the column ``path``.

    The result is empty or ends in ``/``, and can never point outside the root.
    """
    encoded = f"if(name RLIKE {literal(_NEEDS_TAG_PATTERN)}, {_encode_name_sql(_FOLDER_TAG, 'name')}, name) || '/'"
    segments = f"regexp_extract_all({path}, '([^/]*+)/')"
    return F.expr(f"array_join(transform({segments}, name -> {encoded}), '')")


def get_parts_folder(path: str) -> Column:
    """Return the root-relative folder that stores the parts of the file in the column ``path``."""
    name = _encode_name_sql(_FILE_TAG, f"substring_index({path}, '/', -1)")
    return F.concat(get_storage_folder(path), F.expr(name))


def get_top_level_folders(paths: DataFrame, column: str, root: str) -> dict[str, str]:
    """Map each top-level folder in a path column to its storage path, which can act as a store."""
    top_folders = paths.select(
        F.regexp_extract(column, "^[^/]*/", 0).alias("top")
    ).distinct()
    locations = top_folders.select("top", get_storage_folder("top")).collect()
    return {
        folder: files.join(root, location).rstrip("/")
        for folder, location in sorted(locations)
    }


def _percent_decode(text: Column) -> Column:
    decoded = F.try_url_decode(F.replace(text, F.lit("+"), F.lit("%2B")))
    return F.coalesce(F.when(text.contains("%"), decoded), text)


def get_scanned_part_path() -> Column:
    """Return a scanned row's source path as ``part``, decoded to match the paths in listings."""
    return _percent_decode(F.col("_metadata.file_path")).alias("part")


def get_relative_file_path(root: Column, part: Column) -> Column:
    """Return the logical path of the file that a part belongs to, relative to an absolute root."""

    def decode_segment(name: Column) -> Column:
        escaped = F.regexp_replace(name, _TAG_PATTERN, "")
        return F.when(name.rlike(_TAG_PATTERN), _percent_decode(escaped)).otherwise(
            name
        )

    root_length = F.length(
        F.regexp_replace(root, rf"{SCHEME_AND_HOST_PATTERN}|/+\z", "")
    )
    relative_part = F.substr(
        F.regexp_replace(part, SCHEME_AND_HOST_PATTERN, ""), root_length + 2
    )
    encoded_path = F.regexp_replace(
        relative_part, f"((?:^|/){_FILE_TAG}=[^/]*)/.+$", "$1"
    )
    decoded_path = F.concat_ws(
        "/", F.transform(F.split(encoded_path, "/"), decode_segment)
    )
    return F.coalesce(F.nullif(decoded_path, F.lit("")), get_file_name(part))


def _decode_name(name: str) -> str:
    return unquote(name.partition("=")[2]) if re.match(_TAG_PATTERN, name) else name


def _list_parts(
    store: stores.FileStore, tasks: list[dict], hidden_too: bool, limit: int
) -> Iterator[dict]:
    """Yield a row per ``part`` found at ``place``, or under its entries with the prefix ``start``.

    Visits at most ``limit`` subfolders. Any that remain are yielded with a null ``part``.
    """

    def is_folder(path: str) -> bool | None:
        is_valid_path = "\0" not in path and all(
            len(name.encode()) <= _MAX_NAME_BYTES for name in path.split("/")
        )
        return store.is_folder(path) if is_valid_path else None

    @lru_cache(maxsize=1)
    def list_sorted_entries(folder: str) -> list[tuple[str, str, bool]]:
        entries = store.entries(folder) if is_folder(folder) else ()
        return sorted(
            (_decode_name(name), name, is_subfolder) for name, is_subfolder in entries
        )

    def iter_matching_entries(folder: str, prefix: str) -> Iterator[tuple[str, bool]]:
        entries = list_sorted_entries(folder)
        for index in range(bisect_left(entries, (prefix,)), len(entries)):
            decoded_name, name, is_subfolder = entries[index]
            if not decoded_name.startswith(prefix):
                break
            if not _INTERNAL_FILE_PATTERN.fullmatch(name) and (
                hidden_too or not files.is_hidden(name)
            ):
                yield name, is_subfolder

    queue = deque(tasks)
    remaining_visits = len(tasks) + limit
    while queue and remaining_visits:
        task = queue.popleft()
        remaining_visits = remaining_visits - 1
        location, prefix = task["place"], task["start"]
        if prefix is None:
            if is_folder(location) is False:
                yield task | {"part": location, "origin": location}
            continue
        for name, is_subfolder in iter_matching_entries(location, prefix):
            path = files.join(location, name)
            entry = task | {
                "origin": task["origin"] or (path if prefix else location),
                "is_hidden": task["is_hidden"] or files.is_hidden(name),
            }
            if is_subfolder:
                queue.append(entry | {"place": path, "start": ""})
            else:
                yield entry | {"part": path}
    yield from queue


def _list_parts_recursively(
    tasks: DataFrame, roots: Iterable[str], hidden_too: bool
) -> DataFrame:
    null_string = F.lit(None).cast("string")
    tasks = tasks.withColumns(
        {"part": null_string, "origin": null_string, "is_hidden": F.lit(False)}
    )
    list_parts = partial(_list_parts, hidden_too=hidden_too, limit=FOLDERS_PER_TASK)
    results = []
    while True:
        results.append(stores.run_on_files(tasks, list_parts, tasks.schema, roots))
        pending = results[-1].filter("part IS NULL")
        if pending.isEmpty():
            break
        tasks = stores.repartition_for_file_io(pending, "place")
    parts = (
        reduce(DataFrame.union, results)
        .filter("part IS NOT NULL")
        .drop("place", "start")
    )
    return parts.withColumn(
        "file_path", get_relative_file_path(F.col("root"), F.col("part"))
    )


def list_directory(spark: SparkSession, root: str) -> DataFrame:
    """Recursively list each ``part`` under ``root``, or ``root`` itself if it is a file.

    ``file_path`` is the relative path of the part's logical file. ``is_hidden`` marks parts that
    Spark's readers skip because a path segment starts with ``_`` or ``.``.
    """
    if not files.exists(spark, root):
        raise FileNotFoundError(f"There is nothing at {root}")
    root_literal = literal(files.qualify_path(spark, root))
    tasks = spark.range(0, 1, 1, 1).selectExpr(
        f"{root_literal} AS root",
        f"{root_literal} AS place",
        "explode(array(NULL, '')) AS start",
    )
    return _list_parts_recursively(tasks, [root], hidden_too=True)


def find_files(wanted: DataFrame, roots: Iterable[str]) -> DataFrame:
    """Find the files that match each row's absolute ``root``, ``path`` and ``is_prefix``.

    Adds ``part``, ``file_path`` and ``origin``, the matching file or folder that contains the part.
    Exact paths are looked up without listing the parent folder. For prefixes, the parent is listed
    once and only matching entries are traversed. Hidden files are always excluded.
    """
    name = get_file_name(F.col("path"))
    is_prefix = F.col("is_prefix")
    folder = F.concat("root", F.lit("/"), get_storage_folder("path"))

    def build_task(location: Column, prefix: Column) -> Column:
        return F.struct(location.alias("place"), prefix.cast("string").alias("start"))

    candidates = F.array(
        F.when(is_prefix, build_task(folder, name)),
        F.when(
            ~is_prefix & ~name.rlike(_NEEDS_TAG_PATTERN),
            build_task(F.concat(folder, name), F.lit(None)),
        ),
        F.when(
            ~is_prefix,
            build_task(
                F.concat("root", F.lit("/"), get_parts_folder("path")), F.lit("")
            ),
        ),
    )
    # Partition and sort prefixes by parent folder so that they reuse its cached listing.
    listing_key = F.when(is_prefix, get_parent_folder(F.col("path"))).otherwise(
        F.col("path")
    )
    partitioned = stores.repartition_for_file_io(
        wanted.withColumn("listed", listing_key), "root", "listed"
    ).distinct()
    tasks = partitioned.sortWithinPartitions("root", "listed").select(
        *wanted.columns, F.inline(F.array_compact(candidates))
    )
    return _list_parts_recursively(tasks, list(roots), hidden_too=False).drop(
        "is_hidden"
    )


def scan_listed_files(reader: DataFrameReader, listing: DataFrame) -> DataFrame | None:
    """Load exactly the files in a listing, or return ``None`` if the listing is empty.

    Spark plans every scan on the driver from a list of paths, so this collects the ``origin``
    column, which has a single path for all files in a matching folder.
    """
    spark = listing.sparkSession
    origins = listing.select("origin").distinct().toArrow()["origin"].to_pylist()
    if not origins:
        return None
    with temporary_settings(spark, listing_settings(spark)):
        return reader.option("recursiveFileLookup", True).load(
            [*map(files.escape_glob, origins)]
        )
