"""Load the prediction files referenced by JSON manifests.

A manifest is either entry-style or prefix-style::

    {"entries": [{"url": "output/predictions_csv/", "mandatory": true}]}

    {"fileLocations": [{"URIPrefixes": ["output/pred"]}],
     "globalUploadSettings": {"format": "CSV", "delimiter": ",",
                              "textqualifier": "'", "containsHeader": "true"}}

A manifest can reference only the allowed stores, by absolute URL or relative path. Locations are
resolved on the executors, so there can be any number of them, and only the matching files are
scanned. Each file is read once per dialect, no matter how many manifests reference it.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from txnrisk.functions.delimited import Dialect, split_fields_if_complete
from txnrisk.functions.numbers import parse_finite_decimals
from txnrisk.sources import files, text_files, trees
from txnrisk.sources.tables import create_small_dataframe
from txnrisk.sources.workspace import broadcast_if_small, checkpoint

CSV, PARQUET = "csv", "parquet"
UNREADABLE = "unreadable"
MISSING = "missing_mandatory_path"
OUTSIDE_ALLOWED_STORES = "outside_allowed_stores"
NO_FILES = "no_files"

Stores = str | Sequence[str] | Mapping[str, str]
"""Root folders that manifests may reference. In a sequence, relative paths resolve against the
first root. A mapping keys each root by its relative path prefix, such as ``'archive/'``."""

_BODY_SCHEMA = """
    entries array<struct<url: string, mandatory: string>>,
    fileLocations array<struct<URIPrefixes: array<string>>>,
    globalUploadSettings
        struct<format: string, delimiter: string, textqualifier: string, containsHeader: string>
"""
_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
_DIALECT_COLUMNS = ["delimiter", "quote", "has_header"]
_PREDICTION_EXPORT_COLUMNS = ["time_seconds", "amount", "class", "prediction"]
_ABSOLUTE_URL_PATTERN = "^(/|[A-Za-z][A-Za-z0-9+.-]*:/)"

_FORMAT_EXPR = f"lower(nvl(globalUploadSettings.format, '{CSV}'))"
_DECLARED_DIALECT = [
    "coalesce(nullif(globalUploadSettings.delimiter, ''), ',') AS delimiter",
    "coalesce(nullif(left(globalUploadSettings.textqualifier, 1), ''), '\"') AS quote",
    "NOT lower(globalUploadSettings.containsHeader) <=> 'false' AS has_header",
]
_DEFAULT_DIALECT = ["',' AS delimiter", "'\"' AS quote", "true AS has_header"]


@dataclass(frozen=True)
class ResolvedManifests:
    """The matched files and problems found when resolving a set of manifests."""

    roots: Sequence[str]
    """Root folders of the allowed stores."""

    matches: DataFrame
    """One row per manifest location and matching part file, for loadable manifests only."""

    problems: DataFrame
    """``manifest_id``, ``problem``, the affected ``location`` and a ``fatal`` flag."""

    def directly_in(self, folders: DataFrame) -> ResolvedManifests:
        """Keep only files whose immediate parent is in the ``folder`` column of ``folders``."""
        join_condition = trees.get_parent_folder(F.col("file_path")) == F.col("folder")
        matches = self.matches.join(folders.select("folder"), join_condition, "semi")
        return replace(self, matches=matches.withColumn("origin", F.col("part")))


def read_manifest_files(spark: SparkSession, paths: Sequence[str]) -> DataFrame:
    """Read manifest files into a DataFrame of ``manifest_id`` (1-based) and ``body``."""
    bodies = [files.read_text(spark, path) for path in paths]
    return create_small_dataframe(
        spark, enumerate(bodies, start=1), "manifest_id bigint, body string"
    )


def _parse_manifests(manifests: DataFrame) -> DataFrame:
    # Spark stops parsing after the first JSON value, so wrap it in an array to detect trailing text.
    is_single_value = (
        F.json_array_length(F.concat(F.lit("["), "body", F.lit(",0]"))) == 2
    )
    body = F.when(
        is_single_value, F.from_json("body", _BODY_SCHEMA, _STRICT_JSON_OPTIONS)
    )
    return manifests.select("manifest_id", body.alias("body")).select(
        "manifest_id", "body.*"
    )


def _explode_entries(parsed: DataFrame, dialect_exprs: list[str]) -> DataFrame:
    return parsed.selectExpr(
        "manifest_id", *dialect_exprs, "inline(entries)"
    ).selectExpr(
        "manifest_id",
        *_DIALECT_COLUMNS,
        "url AS location",
        "endswith(url, '/') AS is_prefix",
        "lower(mandatory) <=> 'true' AS mandatory",
    )


def _explode_prefixes(parsed: DataFrame, file_format: str) -> DataFrame:
    filtered = parsed.filter(F.expr(_FORMAT_EXPR) == file_format.lower())
    locations = filtered.selectExpr(
        "manifest_id", *_DECLARED_DIALECT, "inline(fileLocations)"
    )
    return locations.selectExpr(
        "manifest_id",
        *_DIALECT_COLUMNS,
        "explode(URIPrefixes) AS location",
        "true AS is_prefix",
        "false AS mandatory",
    )


def _find_manifests_without_locations(parsed: DataFrame) -> DataFrame:
    return parsed.filter("entries IS NULL AND fileLocations IS NULL")


def resolve_entry_manifests(manifests: DataFrame, stores: Stores) -> ResolvedManifests:
    """Resolve entry-style manifests. A URL ending in ``/`` matches all files under it.

    If a mandatory entry matches no files, the whole manifest is skipped and reported.
    """
    parsed = _parse_manifests(manifests)
    return _resolve_locations(
        _explode_entries(parsed, _DEFAULT_DIALECT),
        _find_manifests_without_locations(parsed),
        stores,
    )


def resolve_prefix_manifests(
    manifests: DataFrame, stores: Stores, file_format: str = CSV
) -> ResolvedManifests:
    """Resolve prefix-style manifests for one file format. A prefix may match a partial name.

    For Parquet, a prefix matches whole folders only.
    """
    parsed = _parse_manifests(manifests)
    locations = _explode_prefixes(parsed, file_format)
    return _resolve_locations(
        locations,
        _find_manifests_without_locations(parsed),
        stores,
        file_format.lower() == PARQUET,
    )


def resolve_all_manifests(
    manifests: DataFrame, csv_stores: Stores, parquet_stores: Stores
) -> tuple[ResolvedManifests, ResolvedManifests]:
    """Resolve manifests of both styles and return the CSV and Parquet results.

    Entries take precedence over prefixes, refer to CSV files and use the manifest's dialect.
    Manifests that declare any other format are reported as unreadable.
    """
    parsed = _parse_manifests(manifests)
    is_supported = F.expr(f"{_FORMAT_EXPR} IN ('{CSV}', '{PARQUET}')")
    is_readable = is_supported & F.expr(
        "entries IS NOT NULL OR fileLocations IS NOT NULL"
    )
    prefix_manifests = parsed.filter("entries IS NULL")
    csv_locations = _explode_entries(
        parsed.filter(is_supported), _DECLARED_DIALECT
    ).union(_explode_prefixes(prefix_manifests, CSV))
    parquet_locations = _explode_prefixes(prefix_manifests, PARQUET)
    return (
        _resolve_locations(csv_locations, parsed.filter(~is_readable), csv_stores),
        _resolve_locations(
            parquet_locations, parsed.limit(0), parquet_stores, whole_folders=True
        ),
    )


def get_file_usage(manifests: DataFrame, root: str) -> DataFrame:
    """Count the CSV manifests that load each ``file_path`` in a store, with the lowest manifest ID.

    No files are opened. Manifests with a missing mandatory path are not counted.
    """
    matches = resolve_entry_manifests(manifests, root).matches.union(
        resolve_prefix_manifests(manifests, root).matches
    )
    listing = trees.list_directory(manifests.sparkSession, root).filter("NOT is_hidden")
    usage = listing.select("file_path").unionByName(
        matches.select("file_path", "manifest_id"), True
    )
    return usage.groupBy("file_path").agg(
        F.count_distinct("manifest_id").alias("manifests"),
        F.min("manifest_id").alias("first_manifest_id"),
    )


def _map_store_roots(stores: Stores) -> dict[str, str]:
    if isinstance(stores, Mapping):
        return dict(stores)
    default_root, *other_roots = [stores] if isinstance(stores, str) else stores
    return {"": default_root, **{files.join(root, ""): root for root in other_roots}}


def _get_store_paths(spark: SparkSession, roots: Mapping[str, str]) -> Column:
    """Build an array of ``(store, root, path)`` structs, one per store matching ``location``."""
    location, candidates = F.col("location"), []

    def strip_prefix(prefix: str) -> Column:
        return F.when(
            location.startswith(prefix), F.substr(location, F.lit(len(prefix) + 1))
        )

    for store, root in roots.items():
        qualified_root = files.qualify_path(spark, root).rstrip("/")
        root_variants = (
            root,
            qualified_root,
            qualified_root.replace("file:/", "file:///", 1),
        )
        urls = {files.join(url, "") for url in root_variants}
        relative = strip_prefix(store).when(
            F.col("is_prefix") & F.lit(store).startswith(location), ""
        )
        path = F.coalesce(
            *map(strip_prefix, urls),
            F.when(~location.rlike(_ABSOLUTE_URL_PATTERN), relative),
        )
        candidates.append(F.struct(F.lit(store), F.lit(qualified_root), path))
    candidates = F.array(*candidates).cast(
        "array<struct<store: string, root: string, path: string>>"
    )
    return F.filter(candidates, lambda candidate: candidate["path"].isNotNull())


def _resolve_locations(
    locations: DataFrame,
    unreadable: DataFrame,
    stores: Stores,
    whole_folders: bool = False,
) -> ResolvedManifests:
    roots = _map_store_roots(stores)
    join_keys = ["store", "root", "path", "is_prefix"]
    unmatched_reason = F.when(
        F.isnull("store") & F.col("location").rlike(_ABSOLUTE_URL_PATTERN),
        OUTSIDE_ALLOWED_STORES,
    )
    unmatched_reason = unmatched_reason.when(F.col("mandatory"), MISSING).otherwise(
        NO_FILES
    )
    locations = checkpoint(
        locations.select(
            "*", F.inline_outer(_get_store_paths(locations.sparkSession, roots))
        )
        .withColumn("problem", unmatched_reason)
        .withColumnRenamed("mandatory", "fatal")
        .unionByName(
            unreadable.selectExpr(
                "manifest_id", f"'{UNREADABLE}' AS problem", "true AS fatal"
            ),
            allowMissingColumns=True,
        )
    )
    listing = trees.find_files(
        locations.filter("store IS NOT NULL").select(join_keys), roots.values()
    )
    if whole_folders:
        listing = listing.filter(
            trees.get_parent_folder(F.col("file_path")).startswith(F.col("path"))
        )

    joined = locations.join(listing, join_keys, "left")
    by_location = joined.groupBy("manifest_id", "problem", "location", "fatal")
    problems = checkpoint(
        by_location.agg(F.count("part").alias("n")).filter("n = 0").drop("n")
    )
    matches = joined.filter("part IS NOT NULL").selectExpr(
        "manifest_id",
        "location",
        *_DIALECT_COLUMNS,
        "origin",
        "part",
        "store || file_path AS file_path",
    )
    loadable = matches.join(problems.filter("fatal"), "manifest_id", "left_anti")
    return ResolvedManifests(list(roots.values()), checkpoint(loadable), problems)


def _collect_manifest_ids_by_part(matches: DataFrame) -> DataFrame:
    return matches.groupBy("part").agg(
        F.min("file_path").alias("file_path"),
        F.collect_set("manifest_id").alias("owners"),
    )


def _load_lines_for_dialect(
    resolved: ResolvedManifests, dialect: Dialect, by_position: bool
) -> DataFrame:
    matches = resolved.matches.filter(
        (F.col("delimiter") == dialect.delimiter)
        & (F.col("quote") == dialect.quote)
        & (F.col("has_header") == dialect.has_header)
    )
    scan = text_files.read_files(matches, resolved.roots)
    manifest_ids = _collect_manifest_ids_by_part(matches)
    lines = scan.lines.withColumn("copies", F.lit(1))
    if dialect.has_header and by_position:
        lines = lines.union(
            scan.heads.filter("opens_file").selectExpr("part", "first_line", "-1")
        )
    if dialect.has_header and not by_position:
        parts_with_headers = manifest_ids.join(
            scan.heads.select("part", "first_line"), "part"
        )
        lines = lines.join(broadcast_if_small(parts_with_headers), "part").filter(
            "line != first_line"
        )
    else:
        lines = lines.join(broadcast_if_small(manifest_ids), "part")

    columns = ["owners", "file_path"]
    fields = split_fields_if_complete(
        "line", str(len(_PREDICTION_EXPORT_COLUMNS)), dialect
    )
    return (
        lines.selectExpr(*columns, "copies", f"{fields} AS fields")
        .filter("fields IS NOT NULL")
        .selectExpr(*columns, "copies", f"{parse_finite_decimals('fields')} AS numbers")
        .selectExpr(
            "explode(owners) AS manifest_id",
            "file_path",
            *(
                f"numbers[{index}] AS {name}"
                for index, name in enumerate(_PREDICTION_EXPORT_COLUMNS)
            ),
            "copies",
        )
    )


def _load_lines(resolved: ResolvedManifests, by_position: bool) -> DataFrame:
    dialects = [
        Dialect(*row)
        for row in resolved.matches.select(_DIALECT_COLUMNS).distinct().collect()
    ]
    scans = [
        _load_lines_for_dialect(resolved, dialect, by_position)
        for dialect in dialects or [Dialect()]
    ]
    return reduce(DataFrame.union, scans)


def load_csv(resolved: ResolvedManifests) -> DataFrame:
    """Load the matched CSV files, returning one row per manifest and prediction.

    Headers, repeated headers and lines without exactly four fields are dropped. Fields that are
    not finite decimal numbers become null.
    """
    return _load_lines(resolved, by_position=False).drop("copies")


def load_csv_for_counting(resolved: ResolvedManifests) -> DataFrame:
    """Load rows for counting. Unlike :func:`load_csv`, repeated headers count as data.

    Every line has ``copies`` = 1, and each header is offset by an extra row with ``copies`` = -1.
    """
    return _load_lines(resolved, by_position=True)


def load_parquet(resolved: ResolvedManifests, schema: str) -> DataFrame:
    """Load the matched Parquet files, one row per manifest and record. CSV settings are ignored."""
    spark = resolved.matches.sparkSession
    matches = resolved.matches
    df = trees.scan_listed_files(spark.read.format("parquet").schema(schema), matches)
    if df is None:
        return create_small_dataframe(spark, [], f"manifest_id bigint, {schema}")
    return (
        df.select(F.struct("*").alias("row"), trees.get_scanned_part_path())
        .join(broadcast_if_small(_collect_manifest_ids_by_part(matches)), "part")
        .select(F.explode("owners").alias("manifest_id"), "row.*")
    )
