"""Serve model output as CSV exports, SQL tables over those exports, and dashboard tables."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txnrisk.operators import dashboard
from txnrisk.operators.evaluation import BY_RUN, metrics_table
from txnrisk.sources import manifests, trees
from txnrisk.sources.addresses import FixedPathPublisher
from txnrisk.sources.exports import METRICS, PREDICTIONS, RunExports
from txnrisk.sources.manifests import Stores
from txnrisk.sources.versions import VersionedOutput, Version
from txnrisk.sources.workspace import broadcast_if_small, checkpoint

logger = logging.getLogger(__name__)

_MAX_LOGGED_PROBLEMS = 20


def export_predictions(
    predictions_df: DataFrame, output_dir: str, single_file: bool = True
) -> RunExports:
    """Export each run's predictions as CSV with a header, overwriting its previous export.

    If ``single_file`` is false, each task writes its own part files, which avoids a shuffle.
    """
    exports = RunExports(predictions_df.sparkSession, output_dir, PREDICTIONS)
    exports.publish(predictions_df, single_file)
    return exports


def export_metrics(
    predictions_df: DataFrame, output_dir: str, runs_df: DataFrame | None = None
) -> RunExports:
    """Export each run's six metrics as CSV without a header, overwriting its previous export."""
    exports = RunExports(predictions_df.sparkSession, output_dir, METRICS)
    exports.publish(metrics_table(predictions_df, BY_RUN, runs_df))
    return exports


def register_exports(
    spark: SparkSession, output_dir: str, database: str
) -> dict[str, str]:
    """Register the current exports as ``predictions`` and ``metrics``; return qualified names."""
    return {
        table: RunExports(spark, output_dir, export).register(database, table)
        for table, export in (("predictions", PREDICTIONS), ("metrics", METRICS))
    }


def query_tables(spark: SparkSession, sql: str, tables: dict[str, str]) -> DataFrame:
    """Run a single query, with ``tables`` mapping its table aliases to catalog tables.

    The SQL is wrapped in a subquery, so statements that modify or drop a table fail to parse.
    """
    ctes = ", ".join(
        f"{alias} AS (SELECT * FROM {name})" for alias, name in tables.items()
    )
    return spark.sql(f"WITH {ctes} (\n{sql.strip().rstrip(';')}\n)")


def get_run_folders(runs_df: DataFrame) -> DataFrame:
    """Return the ``run_id`` and relative ``folder`` of each run that has an output folder."""
    return runs_df.filter("output_folder IS NOT NULL").select(
        "run_id", trees.get_parent_folder(F.col("output_folder")).alias("folder")
    )


def stage_runs(
    predictions_df: DataFrame, runs_df: DataFrame, output_dir: str
) -> dict[str, str]:
    """Write each run's rows as Parquet to its ``output_folder`` under ``output_dir``.

    Only files directly in the folders of ``runs_df`` are overwritten. Sibling folders and
    subfolders are preserved, so other runs and steps can share the location. Rows of unknown runs
    are dropped. Returns the top-level folders of those paths, as stores for resolving manifests.
    """
    folders_df = checkpoint(
        get_run_folders(runs_df).withColumn("key", F.sha1("folder"))
    )
    folder_by_partition = dict(
        folders_df.select(
            F.expr("'key=' || key"), trees.get_storage_folder("folder")
        ).collect()
    )
    if "" in folder_by_partition.values():
        raise ValueError("Every output_folder must name a folder and end in /")
    keyed_df = predictions_df.join(
        broadcast_if_small(folders_df.select("run_id", "key")), "run_id"
    )
    with FixedPathPublisher(predictions_df.sparkSession, output_dir).replacing_files(
        folder_by_partition
    ) as staging_dir:
        keyed_df.write.partitionBy("key").parquet(staging_dir)
    return trees.get_top_level_folders(folders_df, "folder", output_dir)


def report_problems(problems_df: DataFrame, version: Version) -> None:
    """Write all manifest problems, and log the first few other than ``NO_FILES``."""
    version.write("problems", problems_df)
    warnings_df = problems_df.filter(F.col("problem") != manifests.NO_FILES)
    for manifest_id, problem, location, _ in warnings_df.take(_MAX_LOGGED_PROBLEMS):
        logger.warning("Manifest %s: %s %s", manifest_id, problem, location or "")


def _write_dashboard(
    version: Version, counts_df: DataFrame, problems_df: DataFrame
) -> None:
    version.write("headline", dashboard.headline(counts_df))
    version.write("confusion_matrix", dashboard.build_confusion_matrix(counts_df))
    version.write("amount_ranges", dashboard.amount_ranges(counts_df))
    report_problems(problems_df, version)


def refresh_dashboard(
    manifests_df: DataFrame, stores: Stores, output_dir: str
) -> Version:
    """Build the dashboard tables for each entry-style manifest from the files it lists.

    ``headline``, ``confusion_matrix``, ``amount_ranges`` and ``problems`` are replaced together.
    """
    resolved = manifests.resolve_entry_manifests(manifests_df, stores)
    counts_df = checkpoint(
        dashboard.count_by_amount_band(manifests.load_csv_for_counting(resolved))
    )
    with VersionedOutput(manifests_df.sparkSession, output_dir).publish() as version:
        _write_dashboard(version, counts_df, resolved.problems)
    return version


def refresh_all_dashboards(
    manifests_df: DataFrame,
    csv_stores: Stores,
    parquet_stores: Stores,
    output_dir: str,
    runs_df: DataFrame | None = None,
) -> Version:
    """Build the :func:`refresh_dashboard` tables for manifests of any style, format and store.

    An additional ``status`` table marks each manifest as ``loaded``, ``empty``, ``unreadable`` or
    ``missing`` (a mandatory path was not found). If ``runs_df`` is given, Parquet prefixes match
    only those runs' folders, ignoring anything else in the stores.
    """
    resolved_csv, resolved_parquet = manifests.resolve_all_manifests(
        manifests_df, csv_stores, parquet_stores
    )
    if runs_df is not None:
        resolved_parquet = resolved_parquet.directly_in(get_run_folders(runs_df))
    parquet_df = manifests.load_parquet(
        resolved_parquet, "amount double, class double, prediction double"
    )
    parquet_df = parquet_df.withColumn(
        "amount", F.when(F.abs("amount") < float("inf"), F.col("amount"))
    )
    predictions_df = manifests.load_csv_for_counting(resolved_csv).unionByName(
        parquet_df.withColumn("copies", F.lit(1)), True
    )
    counts_df = checkpoint(dashboard.count_by_amount_band(predictions_df))
    problems_df = resolved_csv.problems.union(resolved_parquet.problems)
    status = F.when(F.col("problem") == manifests.UNREADABLE, "unreadable").otherwise(
        "missing"
    )
    failures_df = (
        problems_df.filter("fatal")
        .select("manifest_id", status.alias("status"))
        .distinct()
    )
    with VersionedOutput(manifests_df.sparkSession, output_dir).publish() as version:
        _write_dashboard(version, counts_df, problems_df)
        version.write(
            "status",
            dashboard.summarize_load_status(manifests_df, counts_df, failures_df),
        )
    return version
