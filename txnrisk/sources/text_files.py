"""Read text files as DataFrames of lines, along with the first line of each file.

Files are read from a directory tree (see ``trees``) or from an archive table with the columns
``file_path``, ``line_no`` and ``line``.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from txnrisk.functions.delimited import strip_bom
from txnrisk.sources import files, stores, trees
from txnrisk.sources.tables import create_small_dataframe
from txnrisk.sources.workspace import broadcast_if_small

# Compressed file extensions, except .gz and .bz2, which tasks can decompress directly.
_HADOOP_CODEC_PATTERN = (
    r"\.(?!gz\z|bz2\z)(?i:bz2|deflate|gz|gzip|lz4|lzo|snappy|zstd?)\z"
)
_BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length bigint, content binary"
)


@dataclass(frozen=True)
class TextFiles:
    """A set of text files. ``part`` is the path of the physical file that a line was read from."""

    heads: DataFrame
    """Per ``part``: ``file_path``, the file's ``first_line`` and ``opens_file`` (is first part)."""

    lines: DataFrame
    """One row per line, including first lines: ``part`` and ``line``."""

    def lines_with(self, part_metadata: DataFrame) -> DataFrame:
        """Inner join the lines with per-part metadata on ``part``."""
        return self.lines.join(broadcast_if_small(part_metadata), "part")


def read_archive(archive: DataFrame) -> TextFiles:
    """Read the text files stored in an archive table."""
    part = F.col("file_path").alias("part")
    first_line = F.expr(strip_bom("line")).alias("first_line")
    is_first_part = F.lit(True).alias("opens_file")
    return TextFiles(
        heads=archive.filter("line_no = 1").select(
            part, "file_path", first_line, is_first_part
        ),
        lines=archive.select(part, "line"),
    )


def unpack_archive(
    archive: DataFrame, folder: str, lines_per_part: int = 500_000
) -> None:
    """Extract an archive table to a tree of text files. ``folder`` must not exist yet.

    One job writes all parts to a staging folder, and a second moves them to their target paths.
    """
    spark = archive.sparkSession
    root = files.qualify_path(archive.sparkSession, folder)
    staging = f"{root}-parts-{uuid.uuid4().hex[:12]}"
    part_no = F.expr(f"(line_no - 1) div {lines_per_part:d}")
    partition_key = F.concat_ws("-", F.sha1("file_path"), "part_no").alias("key")
    numbered = archive.withColumn("part_no", part_no)
    lines = numbered.select(partition_key, "line_no", "line").repartition("key")
    sorted_lines = lines.sortWithinPartitions("key", "line_no").drop("line_no")
    sorted_lines.write.partitionBy("key").text(staging)

    # Spark's output file names start with "part", so the first part sorts before "rest-*".
    subfolder = F.when(F.col("part_no") > 0, F.format_string("rest-%010d", "part_no"))
    moves = (
        numbered.select("file_path", "part_no")
        .distinct()
        .select(
            F.concat(F.lit(f"{staging}/key="), partition_key).alias("source"),
            F.concat_ws(
                "/", F.lit(root), trees.get_parts_folder("file_path"), subfolder
            ).alias("target"),
        )
    )
    files.make_folder(spark, root)
    stores.move_files(moves, root)
    files.delete_scratch_folder(spark, staging)


def _scan_lines(listing: DataFrame) -> DataFrame:
    spark = listing.sparkSession
    text = trees.scan_listed_files(
        spark.read.format("text").option("lineSep", "\n"), listing
    )
    if text is None:
        return create_small_dataframe(
            spark, [], "part string, in_first_block boolean, line string"
        )
    return text.select(
        trees.get_scanned_part_path(),
        F.expr("_metadata.file_block_start = 0 AS in_first_block"),
        F.expr(
            r"if(endswith(value, '\r'), left(value, length(value) - 1), value) AS line"
        ),
    )


def _fetch_first_lines(
    store: stores.ArrowFileStore, parts: list[dict]
) -> Iterator[dict]:
    for part in parts:
        if (line := store.first_line(part["part"])) is not None:
            yield part | {"line": line}


def _scan_first_lines(lines: DataFrame) -> DataFrame:
    """Return the first ``line`` of each ``part``. The input rows must be in read order."""
    numbered = lines.filter("in_first_block").withColumn(
        "position", F.monotonically_increasing_id()
    )
    return numbered.groupBy("part").agg(F.min_by("line", "position").alias("line"))


def _get_file_headers(first_lines: DataFrame) -> DataFrame:
    file_window = Window.partitionBy("file_path").orderBy("part")
    return first_lines.select(
        "part",
        "file_path",
        F.first("line").over(file_window).alias("first_line"),
        (F.row_number().over(file_window) == 1).alias("opens_file"),
    )


def read_files(listing: DataFrame, roots: Iterable[str]) -> TextFiles:
    """Read the files in a ``trees`` listing, located under ``roots``. No other file is opened.

    Tasks fetch the first lines by reading a few kilobytes of each part, so the text is scanned only
    once. If only Spark can open or decompress a file, its first block is scanned for that line.
    """
    lines = _scan_lines(listing)
    by_part = stores.repartition_for_file_io(listing, "part").groupBy("part")
    parts = by_part.agg(F.min("file_path").alias("file_path"))
    if stores.executors_can_access(listing.sparkSession, roots):
        needs_codec = F.col("part").rlike(_HADOOP_CODEC_PATTERN)
        schema = StructType.fromDDL("part string, file_path string, line binary")
        fetched = stores.map_on_executors(
            parts.filter(~needs_codec), _fetch_first_lines, schema
        )
        first_lines = fetched.withColumn("line", F.col("line").cast("string"))
        if not listing.filter(needs_codec).isEmpty():
            # Filtering only on the path lets Spark prune the other files without opening them.
            scanned = _scan_first_lines(lines.filter(needs_codec))
            first_lines = first_lines.unionByName(scanned.join(parts, "part"))
    else:
        first_lines = _scan_first_lines(lines).join(parts, "part")
    return TextFiles(_get_file_headers(first_lines), lines.select("part", "line"))


def read_directory(spark: SparkSession, root: str) -> TextFiles:
    """Recursively read all non-hidden files under a folder."""
    return read_files(trees.list_directory(spark, root).filter("NOT is_hidden"), [root])


def watch_directory(
    spark: SparkSession, root: str, max_files: int | None = None
) -> DataFrame:
    """Stream a listing of new files under a folder. Pass each batch to :func:`read_files`.

    Set ``max_files`` only for single-part files: all parts of a file must be in the same batch.
    """
    # By default, the file source ignores files timestamped over a week before the newest one.
    reader = spark.readStream.options(recursiveFileLookup=True, maxFileAge="36500d")
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    file_stream = reader.load(
        files.escape_glob(root), "binaryFile", _BINARY_FILE_SCHEMA
    )
    file_path = trees.get_relative_file_path(
        F.lit(files.qualify_path(spark, root)), F.col("part")
    )
    # The content column is not selected, so no file is opened.
    parts = file_stream.select(trees.get_scanned_part_path())
    return parts.withColumns({"origin": F.col("part"), "file_path": file_path})
