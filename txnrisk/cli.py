"""Command-line interface for txnrisk."""

from __future__ import annotations

import argparse
import inspect
import logging
from collections.abc import Sequence

from pyspark.sql import SparkSession

from txnrisk.models.classifier import ForestSettings
from txnrisk.models.promotion import ModelStore
from txnrisk.operators.discovery import ColumnLimit, TooManyColumnsError
from txnrisk.operators.features import FeatureOptions
from txnrisk.operators.updates import apply_verdicts, latest_verdicts
from txnrisk.plans import registry
from txnrisk.plans.ingest.uploads import crawl_folder, load_new_uploads
from txnrisk.plans.inputs import get_database_name
from txnrisk.plans.reporting.outputs import query_tables, refresh_all_dashboards
from txnrisk.plans.training.model_job import (
    JobSettings,
    UnusableInputError,
    register_outputs,
    run_csv_job,
    run_model_job,
    run_uploads_to_dashboard,
)
from txnrisk.session import build_session
from txnrisk.sources import files
from txnrisk.sources.addresses import FixedPathPublisher
from txnrisk.sources.editions import DailyEditions
from txnrisk.sources.exports import METRICS
from txnrisk.sources.manifests import read_manifest_files
from txnrisk.sources.versions import VersionedOutput, Version
from txnrisk.sources.workspace import broadcast_if_small
from txnrisk.streaming import feed
from txnrisk.streaming.detection import LiveDetection
from txnrisk.streaming.inputs import FEED_SCHEMA, VERDICT_SCHEMA, watch_parquet
from txnrisk.streaming.sinks import AppendTable, BatchLog, StreamSchedule


def _parse_setting(text: str) -> tuple[str, str]:
    key, separator, value = text.partition("=")
    if not separator:
        raise argparse.ArgumentTypeError(f"expected KEY=VALUE, got {text}")
    return key, value


def _add_model_options(parser: argparse.ArgumentParser) -> None:
    defaults = ForestSettings()
    parser.add_argument(
        "--output", required=True, help="folder for predictions and metrics"
    )
    parser.add_argument("--trees", type=int, default=defaults.trees)
    parser.add_argument("--max-depth", type=int, default=defaults.max_depth)
    parser.add_argument("--seed", type=int, default=defaults.seed)
    parser.add_argument(
        "--exclude",
        action="append",
        default=[],
        metavar="COLUMN",
        help="not a feature; repeatable",
    )
    parser.add_argument(
        "--max-training-rows", type=int, help="fit on about this many rows"
    )
    parser.add_argument(
        "--single-file", action="store_true", help="export one predictions file"
    )
    parser.add_argument(
        "--save-model", action="store_true", help="keep the fitted model too"
    )
    parser.add_argument(
        "--output-database", help="register the exports here as predictions and metrics"
    )
    parser.add_argument(
        "--recover-text-times",
        action="store_true",
        help="keep rows whose time is stored as text",
    )
    parser.add_argument(
        "--true-weekend",
        action="store_true",
        help="fill the weekend flag from the day of the week",
    )


def _add_crawl_options(parser: argparse.ArgumentParser) -> None:
    parser.add_argument("--raw", required=True, help="folder tree of uploaded files")
    parser.add_argument("--database", default="fraud_detection")
    parser.add_argument(
        "--max-columns",
        type=int,
        default=ColumnLimit.columns,
        help="fail if there are more names",
    )
    parser.add_argument(
        "--rest-in-map",
        action="store_true",
        help="keep further names as text instead of failing",
    )


def _add_feed_options(parser: argparse.ArgumentParser) -> None:
    parser.add_argument(
        "--feed", required=True, help="folder in which Parquet files appear"
    )
    parser.add_argument(
        "--models", required=True, help="output folder of a job that saved a model"
    )
    parser.add_argument(
        "--state-partitions", type=int, help="fixed for good at the first start"
    )
    _add_stream_options(parser)


def _add_stream_options(parser: argparse.ArgumentParser) -> None:
    parser.add_argument(
        "--output", required=True, help="folder for the table and its checkpoint"
    )
    parser.add_argument(
        "--every", help="keep running, with a batch this often, e.g. '1 minute'"
    )
    parser.add_argument("--max-files", type=int, help="most files to take in one batch")


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="txnrisk", description="Card-fraud detection on Spark."
    )
    parser.add_argument(
        "--master", help="Spark master; leave it out under spark-submit"
    )
    parser.add_argument(
        "--conf",
        action="append",
        default=[],
        type=_parse_setting,
        metavar="KEY=VALUE",
        help="for Spark",
    )
    subparsers = parser.add_subparsers(dest="command", required=True)

    model_parser = subparsers.add_parser(
        "model-job", help="train and evaluate on a catalog table"
    )
    model_parser.add_argument("--job-name", required=True)
    model_parser.add_argument(
        "--table", required=True, help="database.table, or parquet.`path`"
    )
    _add_model_options(model_parser)
    model_parser.set_defaults(action=_cmd_model_job)

    csv_parser = subparsers.add_parser(
        "csv-job", help="train and evaluate on a folder of CSV files"
    )
    csv_parser.add_argument(
        "--raw", required=True, help="folder tree of uploaded files"
    )
    csv_parser.add_argument(
        "--processed", required=True, help="folder for the staged Parquet tables"
    )
    csv_parser.add_argument("--database", default="fraud_detection")
    _add_model_options(csv_parser)
    csv_parser.set_defaults(action=_cmd_csv_job)

    crawl_parser = subparsers.add_parser(
        "crawl", help="register CSV files as a table of discovered types"
    )
    _add_crawl_options(crawl_parser)
    crawl_parser.add_argument("--table", default="uploads")
    crawl_parser.add_argument(
        "--output", required=True, help="folder for the table's rows"
    )
    crawl_parser.set_defaults(action=_cmd_crawl)

    uploads_parser = subparsers.add_parser(
        "uploads-job", help="crawl, train and refresh the dashboard"
    )
    _add_crawl_options(uploads_parser)
    _add_model_options(uploads_parser)
    uploads_parser.set_defaults(action=_cmd_uploads_job)

    query_parser = subparsers.add_parser(
        "query", help="run SQL over a model job's predictions and metrics"
    )
    query_parser.add_argument("folder", help="the job's output folder")
    query_parser.add_argument("sql")
    query_parser.add_argument(
        "--show", type=int, default=20, help="rows of the result to print"
    )
    query_parser.set_defaults(action=_cmd_query)

    watch_parser = subparsers.add_parser(
        "watch-uploads", help="append new CSV files to a table, each once"
    )
    watch_parser.add_argument(
        "--raw", required=True, help="folder tree in which uploads appear"
    )
    _add_stream_options(watch_parser)
    watch_parser.set_defaults(action=_cmd_watch_uploads)

    score_parser = subparsers.add_parser(
        "score-feed", help="score new payment messages with a saved model"
    )
    _add_feed_options(score_parser)
    score_parser.add_argument(
        "--horizon", help="forget and ignore messages this old, e.g. '30 days'"
    )
    score_parser.set_defaults(action=_cmd_score_feed)

    detect_parser = subparsers.add_parser(
        "detect", help="raise alerts on the feed and settle them"
    )
    _add_feed_options(detect_parser)
    detect_parser.add_argument(
        "--verdicts", required=True, help="folder in which Parquet files appear"
    )
    detect_parser.set_defaults(action=_cmd_detect)

    publish_parser = subparsers.add_parser(
        "publish-days", help="publish the days whose predictions changed"
    )
    publish_parser.add_argument("--table", required=True, help="the runs' predictions")
    publish_parser.add_argument(
        "--verdicts", metavar="TABLE", help="late verdicts to correct them by"
    )
    publish_parser.add_argument(
        "--output", required=True, help="folder of the editions"
    )
    publish_parser.set_defaults(action=_cmd_publish_days)

    dashboard_parser = subparsers.add_parser(
        "dashboard", help="build the dashboard's tables from manifests"
    )
    dashboard_parser.add_argument(
        "manifests", nargs="+", metavar="MANIFEST", help="JSON file, either style"
    )
    dashboard_parser.add_argument(
        "--root",
        action="append",
        required=True,
        help="a store that they may name; repeatable, and relative paths lie in the first",
    )
    dashboard_parser.add_argument(
        "--output", required=True, help="folder for the dashboard's tables"
    )
    dashboard_parser.set_defaults(action=_cmd_dashboard)

    run_parser = subparsers.add_parser("run", help="run one of the ready-made jobs")
    run_parser.add_argument(
        "job", choices=sorted(registry.discover_all_jobs()), metavar="JOB"
    )
    run_parser.add_argument(
        "--data", required=True, help="folder of <table>.parquet inputs"
    )
    run_parser.add_argument("--output", help="folder for what the job publishes")
    run_parser.add_argument("--sql", help="the query, for the jobs that take one")
    run_parser.add_argument(
        "--show", type=int, default=20, help="rows of the result to print"
    )
    run_parser.set_defaults(action=_cmd_run)

    versions_parser = subparsers.add_parser(
        "versions", help="say which versions of an output are in use"
    )
    versions_parser.add_argument("folder")
    versions_parser.set_defaults(action=_cmd_versions)

    subparsers.add_parser("list", help="describe the ready-made jobs")
    return parser


def _build_job_settings(args: argparse.Namespace) -> JobSettings:
    return JobSettings(
        forest=ForestSettings(args.trees, args.max_depth, args.seed),
        features=FeatureOptions(args.recover_text_times, args.true_weekend),
        exclude=tuple(args.exclude),
        max_training_rows=args.max_training_rows,
        single_file=args.single_file,
        save_model=args.save_model,
        output_database=args.output_database,
    )


def _print_metrics(version: Version) -> None:
    METRICS.read(version.spark, files.join(version.root, METRICS.name)).show(
        truncate=False
    )
    print(f"Published {version.folder()}")


def _cmd_model_job(spark: SparkSession, args: argparse.Namespace) -> None:
    version = run_model_job(
        spark, args.job_name, args.table, args.output, _build_job_settings(args)
    )
    _print_metrics(version)


def _cmd_csv_job(spark: SparkSession, args: argparse.Namespace) -> None:
    settings = _build_job_settings(args)
    version = run_csv_job(
        spark, args.raw, args.processed, args.output, args.database, settings
    )
    _print_metrics(version)


def _cmd_crawl(spark: SparkSession, args: argparse.Namespace) -> None:
    limit = ColumnLimit(args.max_columns, args.rest_in_map)
    crawl_result = crawl_folder(
        spark, args.raw, args.output, args.database, args.table, limit=limit
    )
    crawl_result.columns.orderBy("column_name").show(args.max_columns, truncate=60)
    print(f"Registered {crawl_result.table}")


def _cmd_uploads_job(spark: SparkSession, args: argparse.Namespace) -> None:
    settings = _build_job_settings(args)
    limit = ColumnLimit(args.max_columns, args.rest_in_map)
    version = run_uploads_to_dashboard(
        spark, args.raw, args.output, args.database, settings, limit
    )
    version.read("amount_ranges").union(version.read("headline")).show()
    print(f"Published {version.folder()}")


def _cmd_query(spark: SparkSession, args: argparse.Namespace) -> None:
    version = VersionedOutput(spark, args.folder).current()
    tables = register_outputs(version, get_database_name(args.folder))
    query_tables(spark, args.sql, tables).show(args.show, truncate=60)


def _cmd_watch_uploads(spark: SparkSession, args: argparse.Namespace) -> None:
    sink = BatchLog(spark, args.output)
    load_new_uploads(spark, args.raw, sink, StreamSchedule(args.every), args.max_files)


def _cmd_score_feed(spark: SparkSession, args: argparse.Namespace) -> None:
    messages_df = watch_parquet(spark, args.feed, FEED_SCHEMA, args.max_files)
    scores_df = feed.scores(
        messages_df, ModelStore(spark, args.models).load(), args.horizon
    )
    schedule = StreamSchedule(args.every, args.state_partitions)
    sink = AppendTable(spark, args.output)
    sink.wait(sink.start(scores_df, schedule, ["status"]))


def _cmd_detect(spark: SparkSession, args: argparse.Namespace) -> None:
    messages_df = watch_parquet(spark, args.feed, FEED_SCHEMA, args.max_files)
    verdicts_df = watch_parquet(spark, args.verdicts, VERDICT_SCHEMA, args.max_files)
    detection = LiveDetection(spark, args.output)
    model = ModelStore(spark, args.models).load()
    detection.run(
        messages_df,
        verdicts_df,
        model,
        StreamSchedule(args.every, args.state_partitions),
    )
    detection.counts().orderBy("status").show()


def _cmd_publish_days(spark: SparkSession, args: argparse.Namespace) -> None:
    predictions_df = spark.table(args.table)
    editions = DailyEditions(spark, args.output)
    if args.verdicts:
        verdicts_df = latest_verdicts(spark.table(args.verdicts))
        predictions_df = apply_verdicts(predictions_df, broadcast_if_small(verdicts_df))
    manifests_df = editions.manifests([editions.publish(predictions_df).number]).drop(
        "body"
    )
    for run_id, edition, url in manifests_df.orderBy("run_id").toLocalIterator():
        print(f"Run {run_id}, edition {edition}: {url}")


def _cmd_dashboard(spark: SparkSession, args: argparse.Namespace) -> None:
    manifests_df = read_manifest_files(spark, args.manifests)
    version = refresh_all_dashboards(manifests_df, args.root, args.root, args.output)
    version.read("status").show(truncate=False)
    print(f"Published {version.folder()}")


def _cmd_run(spark: SparkSession, args: argparse.Namespace) -> None:
    job = registry.discover_all_jobs()[args.job]
    job_params = inspect.signature(job).parameters
    if args.sql and "sql" not in job_params:
        raise SystemExit(f"{args.job} takes no --sql")
    options = {"sql": args.sql} if args.sql else {}
    if "output_dir" in job_params:
        result_df = job(spark, args.data, output_dir=args.output, **options)
    else:
        result_df = job(spark, args.data, **options)
        if args.output:
            result_df = VersionedOutput(spark, args.output).replace(args.job, result_df)
    result_df.show(args.show, truncate=60)


def _cmd_versions(spark: SparkSession, args: argparse.Namespace) -> None:
    output = VersionedOutput(spark, args.folder)
    publisher = FixedPathPublisher(spark, args.folder)

    def get_folders(versions: list[Version]) -> list[str]:
        return [version.folder() for version in versions]

    folders_by_state = {
        "superseded": get_folders(output.superseded()) + publisher.superseded(),
        "live": get_folders(output.live()),
        "unpublished": get_folders(output.unpublished()) + publisher.unpublished(),
    }
    for state, folders in folders_by_state.items():
        for folder in folders:
            print(state, folder)


def _list_jobs() -> None:
    for area in registry.AREAS:
        print(f"{area}:")
        for name, job in registry.discover_jobs(area).items():
            print(f"  {name}: {inspect.getdoc(job).splitlines()[0].replace('``', '')}")


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the command-line arguments and run the selected subcommand."""
    args = _build_parser().parse_args(argv)
    if args.command == "list":
        _list_jobs()
        return
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("txnrisk").setLevel(logging.INFO)
    spark = build_session(
        getattr(args, "job_name", "txnrisk"), args.master, dict(args.conf)
    )
    try:
        args.action(spark, args)
    except (FileNotFoundError, TooManyColumnsError, UnusableInputError) as error:
        raise SystemExit(str(error)) from error
