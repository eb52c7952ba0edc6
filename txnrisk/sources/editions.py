"""Publish predictions incrementally as daily CSV partitions, reusing unchanged partitions.

A late-arriving label changes one day of one run. Rewriting everything would cost a full export and
change the data behind open dashboards, so files are never modified or moved. Each edition writes
only the changed partitions, plus a manifest per run that lists all of that run's files, old and
new::

    <root>/<edition>/days/run_id=7/day=3/part-....csv    only if day 3 changed
    <root>/<edition>/manifests/run_id=7/part-....json    written after the files it lists
    <root>/<edition>/files/                              file index with partition checksums

An edition is a version of the output folder, so readers never see a partially written one.
"""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from txnrisk.columns import KEY, LABEL
from txnrisk.functions import clock
from txnrisk.functions.fingerprints import fingerprint
from txnrisk.functions.numbers import finite_or_null
from txnrisk.sources import files, manifests, trees
from txnrisk.sources.exports import PREDICTIONS
from txnrisk.sources.tables import create_small_dataframe
from txnrisk.sources.versions import VersionedOutput, Version
from txnrisk.sources.workspace import broadcast_if_small, checkpoint

_CHECKSUM_COLUMNS = (KEY, "time_seconds", "amount", LABEL, "prediction")
_MANIFEST_PATH_PATTERN = r"/(\d+)-[^/]*/manifests/run_id=([^/]*)/[^/]*\z"


def day_no() -> Column:
    """Return the day number of ``time_seconds``, or null if the time is missing or non-finite."""
    return clock.period_no(F.expr(finite_or_null("time_seconds")), clock.DAY).alias(
        "day_no"
    )


def _with_partition_path(predictions: DataFrame) -> DataFrame:
    day = F.nvl(day_no().cast("string"), F.lit("undated")).alias("day")
    df = predictions.filter("run_id IS NOT NULL").select(
        "run_id", day, *_CHECKSUM_COLUMNS
    )
    return df.withColumn(
        "folder", F.expr("'run_id=' || run_id || '/day=' || day || '/'")
    )


def _compute_daily_checksums(df: DataFrame) -> DataFrame:
    """Compute an order-independent checksum, ``content``, for each daily partition.

    It includes the transaction IDs, so swapping the labels of two rows also changes it.
    """
    hash_sums = (
        F.sum(part.cast("decimal(28, 0)"))
        for part in fingerprint(df, _CHECKSUM_COLUMNS)
    )
    checksum = F.concat_ws(" ", F.count("*"), *hash_sums).alias("content")
    return df.groupBy("run_id", "folder").agg(checksum)


class DailyEditions:
    """Versioned daily exports under a root. Supports one writer at a time and concurrent readers."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.spark = spark
        self.output = VersionedOutput(spark, root)

    def publish(
        self, predictions: DataFrame, even_if_unchanged: bool = False
    ) -> Version:
        """Publish the runs in ``predictions``, including duplicate rows, as the next edition.

        Other runs keep their files. If no partition was added, changed or removed, write nothing
        and return the current edition, unless ``even_if_unchanged`` is set.
        """
        df = _with_partition_path(predictions)
        current = self.output.latest()
        checksums = checkpoint(_compute_daily_checksums(df))
        previous_files = (
            current.read("files")
            if current
            else checksums.limit(0).withColumn("url", F.lit(""))
        )
        changed_days = checkpoint(
            checksums.join(previous_files, ["folder", "content"], "left_anti")
        )
        run_files = previous_files.join(
            checksums.select("run_id").distinct(), "run_id", "semi"
        )
        stale_files = run_files.join(checksums, ["folder", "content"], "left_anti")
        if (
            current
            and not even_if_unchanged
            and changed_days.isEmpty()
            and stale_files.isEmpty()
        ):
            return current

        # Publish as an increment: this edition depends on earlier ones, so they must not expire.
        with self.output.publish(increment=True) as edition:
            new_files = self._write_days(df, changed_days, edition)
            edition.write(
                "files",
                new_files.unionByName(
                    previous_files.join(stale_files, "url", "left_anti")
                ),
            )
            self._write_manifests(edition)
        return edition

    def _write_days(
        self, df: DataFrame, days: DataFrame, edition: Version
    ) -> DataFrame:
        """Write the given daily partitions and return them with the ``url`` of each output file."""
        changed_df = df.join(
            broadcast_if_small(days.select("folder")), "folder", "semi"
        )
        # Rebalance so a small partition becomes one file and a large one is split across tasks.
        rebalanced_df = changed_df.hint("rebalance", "run_id", "day")
        PREDICTIONS.write(rebalanced_df, edition.folder("days"), by=["run_id", "day"])
        listing = trees.list_directory(self.spark, edition.folder("days")).filter(
            "NOT is_hidden"
        )
        folder = trees.get_parent_folder(F.col("file_path")).alias("folder")
        return days.join(listing.select(folder, F.col("part").alias("url")), "folder")

    @staticmethod
    def _write_manifests(edition: Version) -> None:
        entry = F.struct("url", F.lit(True).alias("mandatory"))
        entries = F.sort_array(F.collect_list(entry)).alias("entries")
        manifests_df = edition.read("files").groupBy("run_id").agg(entries)
        manifests_df.write.partitionBy("run_id").json(edition.folder("manifests"))

    def manifests(self, editions: Collection[int] | None = None) -> DataFrame:
        """Read the manifests of the given editions (default: all).

        Returns the columns ``run_id``, ``edition``, ``url`` and ``body``.
        """
        folders = [
            files.escape_glob(version.folder("manifests"))
            for version in self.output.versions()
            if editions is None or version.number in editions
        ]
        if not folders:
            return create_small_dataframe(
                self.spark, [], "run_id long, edition int, url string, body string"
            )
        manifests_df = self.spark.read.text(
            folders, wholetext=True, recursiveFileLookup=True
        )
        url = trees.get_scanned_part_path()
        return manifests_df.select(
            F.regexp_extract(url, _MANIFEST_PATH_PATTERN, 2)
            .cast("bigint")
            .alias("run_id"),
            F.regexp_extract(url, _MANIFEST_PATH_PATTERN, 1)
            .cast("int")
            .alias("edition"),
            url.alias("url"),
            F.col("value").alias("body"),
        )

    def load(self, editions: Collection[int] | None = None) -> DataFrame:
        """Load the editions' predictions as ``run_id``, ``edition`` and the exported columns.

        ``written_in`` is the edition that wrote the row's file. Files shared by several editions
        are read once. Raises ``FileNotFoundError`` with the path if a file is missing.
        """
        manifests_df = self.manifests(editions).selectExpr(
            "(run_id, edition) AS manifest_id", "body"
        )
        resolved = manifests.resolve_entry_manifests(manifests_df, self.output.root)
        if problem := resolved.problems.first():
            raise FileNotFoundError(
                f"{problem.manifest_id}: {problem.problem} {problem.location}"
            )
        return manifests.load_csv(resolved).selectExpr(
            "manifest_id.*",
            "int(substring_index(file_path, '-', 1)) AS written_in",
            *_CHECKSUM_COLUMNS[1:],
        )
