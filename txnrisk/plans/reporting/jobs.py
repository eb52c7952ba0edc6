"""Jobs that publish model output and read it back: CSV, SQL, manifests and the dashboard."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txnrisk.columns import KEY, LABEL
from txnrisk.operators.updates import apply_verdicts, latest_verdicts
from txnrisk.plans.inputs import (
    get_database_name,
    model_runs,
    output_folder,
    predictions,
    unpacked_files,
)
from txnrisk.plans.reporting import outputs
from txnrisk.sources import files, manifests, trees
from txnrisk.sources.editions import DailyEditions, day_no
from txnrisk.sources.manifests import ResolvedManifests
from txnrisk.sources.tables import read_table, register_table, get_table_path
from txnrisk.sources.versions import VersionedOutput
from txnrisk.sources.workspace import broadcast_if_small

OUTCOMES_SQL = """
    SELECT run_id,
           CASE WHEN class = 1 AND prediction = 1 THEN 'caught'
                WHEN class = 1 AND prediction = 0 THEN 'missed'
                WHEN class = 0 AND prediction = 1 THEN 'false_alarm'
                WHEN class = 0 AND prediction = 0 THEN 'cleared'
                ELSE 'unlabelled'
           END AS outcome,
           count(*) AS txns,
           avg(amount) FILTER (WHERE abs(amount) < double('inf')) AS avg_amount,
           max(amount) FILTER (WHERE abs(amount) < double('inf')) AS max_amount
    FROM predictions
    GROUP BY ALL
"""
OUTCOMES_WITH_ACCURACY_SQL = f"""
    SELECT outcomes.*, metrics.value AS run_accuracy
    FROM ({OUTCOMES_SQL}) AS outcomes
    LEFT JOIN metrics ON metrics.run_id = outcomes.run_id AND metrics.metric = 'Accuracy'
"""
RUN_LEADERBOARD_SQL = """
    WITH stored AS (
        SELECT run_id,
               max(value) FILTER (WHERE metric = 'Precision_Estimate') AS precision_pct,
               max(value) FILTER (WHERE metric = 'Recall_Estimate') AS recall_pct
        FROM metrics
        GROUP BY run_id
    ), flags AS (
        SELECT run_id,
               count(*) AS flagged,
               sum(amount) FILTER (WHERE amount > 0 AND amount < double('inf')) AS flagged_amount
        FROM predictions
        WHERE prediction = 1
        GROUP BY run_id
    )
    SELECT run_id, model_name, precision_pct, recall_pct,
           coalesce(flagged, 0) AS flagged, coalesce(flagged_amount, 0) AS flagged_amount
    FROM stored LEFT JOIN flags USING (run_id) LEFT JOIN runs USING (run_id)
    ORDER BY recall_pct DESC, run_id
"""


def publish_predictions_csv(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export predictions to one CSV folder per run, and return the exported rows."""
    output_dir = output_folder(spark, output_dir, "exports")
    return outputs.export_predictions(predictions(spark, data_dir), output_dir).read()


def publish_metrics_csv(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export the six metrics to one CSV folder per run, and return the exported rows."""
    output_dir = output_folder(spark, output_dir, "exports")
    predictions_df = predictions(spark, data_dir)
    runs_df = model_runs(spark, data_dir)
    return outputs.export_metrics(predictions_df, output_dir, runs_df).read()


def _export_and_register(
    predictions_df: DataFrame, output_dir: str, runs_df: DataFrame | None = None
) -> dict[str, str]:
    outputs.export_predictions(predictions_df, output_dir)
    outputs.export_metrics(predictions_df, output_dir, runs_df)
    return outputs.register_exports(
        predictions_df.sparkSession, output_dir, get_database_name(output_dir)
    )


def query_registered_outputs(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    sql: str = OUTCOMES_WITH_ACCURACY_SQL,
) -> DataFrame:
    """Register the CSV exports as tables and query them, by default for outcomes per run."""
    output_dir = output_folder(spark, output_dir, "exports")
    tables = _export_and_register(predictions(spark, data_dir), output_dir)
    return outputs.query_tables(spark, sql, tables)


def adhoc_output_sql(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    sql: str = RUN_LEADERBOARD_SQL,
) -> DataFrame:
    """Run an ad hoc query over ``predictions``, ``metrics`` and ``runs``.

    The default query ranks runs by recall, with the count and total amount of flagged payments.
    """
    output_dir = output_folder(spark, output_dir, "exports")
    runs_df = model_runs(spark, data_dir)
    tables = _export_and_register(predictions(spark, data_dir), output_dir, runs_df)
    runs_path = get_table_path(data_dir, "model_runs")
    tables["runs"] = register_table(
        spark, get_database_name(output_dir), "runs", runs_path, runs_df.schema
    )
    return outputs.query_tables(spark, sql, tables)


def _report_selection_problems(
    resolved: ResolvedManifests, output_dir: str | None
) -> ResolvedManifests:
    spark = resolved.problems.sparkSession
    with VersionedOutput(
        spark, output_folder(spark, output_dir, "import")
    ).publish() as version:
        outputs.report_problems(resolved.problems, version)
    return resolved


def import_entry_manifests(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load the exports listed in each entry-style manifest, and record resolution problems."""
    root = unpacked_files(spark, data_dir, "export_lines")
    resolved = manifests.resolve_entry_manifests(
        read_table(spark, data_dir, "manifests"), root
    )
    return manifests.load_csv(_report_selection_problems(resolved, output_dir))


def import_prefix_manifests(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load the CSV exports under each manifest's prefixes, using its declared CSV dialect."""
    root = unpacked_files(spark, data_dir, "export_lines")
    resolved = manifests.resolve_prefix_manifests(
        read_table(spark, data_dir, "manifests"), root
    )
    return manifests.load_csv(_report_selection_problems(resolved, output_dir))


def import_parquet_manifests(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Stage each run as Parquet in its output folder, and load files matching Parquet manifests."""
    output_dir = output_folder(spark, output_dir, "staged_runs")
    predictions_df = predictions(spark, data_dir).select(
        "run_id", KEY, "time_seconds", "amount", LABEL, "prediction"
    )
    runs_df = model_runs(spark, data_dir)
    manifests_df = read_table(spark, data_dir, "manifests")
    stores = outputs.stage_runs(predictions_df, runs_df, output_dir)
    resolved = manifests.resolve_prefix_manifests(
        manifests_df, stores, manifests.PARQUET
    )
    reported = _report_selection_problems(resolved, files.join(output_dir, "import"))
    run_manifests = reported.directly_in(outputs.get_run_folders(runs_df))
    return manifests.load_parquet(run_manifests, predictions_df.schema.toDDL())


def dashboard_refresh(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Rebuild the dashboard tables from the manifests; return the amount ranges and totals."""
    version = outputs.refresh_dashboard(
        read_table(spark, data_dir, "manifests"),
        unpacked_files(spark, data_dir, "export_lines"),
        output_folder(spark, output_dir, "dashboard"),
    )
    return version.read("amount_ranges").union(version.read("headline"))


def refresh_dashboards_across_stores(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Rebuild the dashboards for manifests of any style or format, and return their load status.

    Each top-level folder of the CSV exports and of the staged Parquet runs is a separate store.
    """
    output_dir = output_folder(spark, output_dir, "dashboards")
    root = unpacked_files(spark, data_dir, "export_lines")
    runs_df = model_runs(spark, data_dir)
    first_lines_df = read_table(spark, data_dir, "export_lines").filter("line_no = 1")
    version = outputs.refresh_all_dashboards(
        read_table(spark, data_dir, "manifests"),
        trees.get_top_level_folders(first_lines_df, "file_path", root),
        outputs.stage_runs(predictions(spark, data_dir), runs_df, output_dir),
        files.join(output_dir, "dashboards"),
        runs_df,
    )
    return version.read("status")


def republish_corrected_days(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish predictions by day, then rewrite only the days changed by late label updates.

    Returns each edition's daily counts, loaded through its manifests. A rerun adds an edition only
    if newer label updates change a day.
    """
    root = files.join(output_folder(spark, output_dir, "editions"), "daily_predictions")
    editions = DailyEditions(spark, root)
    predictions_df = predictions(spark, data_dir)
    current_version = editions.output.latest() or editions.publish(predictions_df)
    label_updates_df = broadcast_if_small(
        latest_verdicts(read_table(spark, data_dir, "label_updates"))
    )
    editions.publish(
        apply_verdicts(predictions_df, label_updates_df),
        even_if_unchanged=current_version.number == 1,
    )

    is_fraud = F.col(LABEL) == 1
    is_flagged = F.col("prediction") == 1
    return (
        editions.load()
        .groupBy("run_id", "edition", day_no())
        .agg(
            F.count("*").alias("txns"),
            F.count_if(is_fraud).alias("frauds"),
            F.count_if(is_flagged).alias("flagged"),
            F.count_if(is_fraud & is_flagged).alias("caught"),
            F.expr("any(edition > 1 AND written_in = edition) AS rewritten"),
        )
    )


def export_file_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the manifests that load each exported file, to find files that no dashboard uses."""
    root = unpacked_files(spark, data_dir, "export_lines")
    return manifests.get_file_usage(read_table(spark, data_dir, "manifests"), root)
