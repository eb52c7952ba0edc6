"""The main batch job, which produces predictions and metrics from a table or raw files."""

from __future__ import annotations

import json
import logging
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from txnrisk.columns import KEY, LABEL, MEASURES, MIXED_TYPE, RAW_COLUMNS
from txnrisk.functions.numbers import quoted
from txnrisk.functions.rates import is_labelled
from txnrisk.models.classifier import ForestSettings, FraudModel, train_forest
from txnrisk.models.fitting import spread_for_scoring
from txnrisk.operators import splitting
from txnrisk.operators.discovery import ColumnLimit
from txnrisk.operators.evaluation import metrics_table
from txnrisk.operators.features import (
    FeatureOptions,
    feature_columns,
    is_scorable,
    prepare_features,
    usable_rows,
)
from txnrisk.plans.ingest.uploads import crawl_folder
from txnrisk.plans.reporting.outputs import refresh_dashboard
from txnrisk.session import limit_codegen_method_size
from txnrisk.sources import files
from txnrisk.sources.addresses import FixedPathPublisher
from txnrisk.sources.exports import METRICS, PREDICTIONS
from txnrisk.sources.manifests import read_manifest_files
from txnrisk.sources.tables import create_small_dataframe
from txnrisk.sources.versions import VersionedOutput, Version
from txnrisk.sources.workspace import materialize

logger = logging.getLogger(__name__)

# Column types the model requires, regardless of the schema inferred from the uploads so far.
_MODEL_INPUT_TYPES = {
    "time": MIXED_TYPE,
    **dict.fromkeys(MEASURES, "double"),
    LABEL: "bigint",
}
_EXPORTED_INPUTS = {"time", "amount", LABEL}
# Below this many training rows, flattening the forest takes longer than scoring the test set.
_FLATTEN_FROM_ROWS = 1_000_000


class UnusableInputError(ValueError):
    """Raised when a model job has no usable input. The previous output is left unchanged."""


@dataclass(frozen=True)
class JobSettings:
    """Configuration for a model job."""

    forest: ForestSettings = ForestSettings()
    features: FeatureOptions = FeatureOptions()
    predictions_folder: str = PREDICTIONS.name
    metrics_folder: str = METRICS.name

    exclude: tuple[str, ...] = ()
    """Columns to drop (case-insensitive). All others except the label and IDs are features."""

    split_key: str | None = None
    """Column of the prepared rows to use for the train/test split instead of the payment key."""

    max_training_rows: int | None = None
    """Downsample the training set by key to approximately this many rows."""

    single_file: bool = False
    """Export predictions as one file, concatenated by a single task, instead of as part files."""

    save_model: bool = False
    """Also save the fitted model, in the ``model`` folder."""

    output_database: str | None = None
    """Register the published exports in this database, using :func:`register_outputs`."""

    def __post_init__(self) -> None:
        if required_columns := self._excluded_names() & _EXPORTED_INPUTS:
            raise UnusableInputError(
                f"The exports need {', '.join(sorted(required_columns))}, now excluded"
            )

    def _excluded_names(self) -> set[str]:
        return {name.strip().lower() for name in self.exclude}

    def without_excluded(self, raw: DataFrame) -> DataFrame:
        """Drop the excluded columns from ``raw``, ignoring any that are not present."""
        excluded = self._excluded_names()
        return raw.select(
            *(
                quoted(name)
                for name in raw.columns
                if name.strip().lower() not in excluded
            )
        )


def run_model_job(
    spark: SparkSession,
    job_name: str,
    table: str,
    output_dir: str,
    settings: JobSettings = JobSettings(),
) -> Version:
    """Train a random forest on 80% of a catalog table and score the remaining 20%.

    Predictions and metrics are written as CSV to fixed paths in ``output_dir``, overwriting the
    previous run's. The published version contains ``scores`` and ``row_counts`` as Parquet, and the
    feature names in ``features.json``. If no row is usable, :class:`UnusableInputError` lists the
    invalid columns and nothing is overwritten.
    """
    raw_df = settings.without_excluded(spark.table(table))
    features_df = prepare_features(raw_df, settings.features)
    side = splitting.keyed_side()
    if KEY not in features_df.columns:
        features_df = materialize(splitting.with_row_key(features_df))
        side = splitting.random_side()
    return _train_and_publish(job_name, features_df, side, output_dir, settings)


def run_csv_job(
    spark: SparkSession,
    raw_dir: str,
    processed_dir: str,
    output_dir: str,
    database: str = "fraud_detection",
    settings: JobSettings = JobSettings(),
) -> Version:
    """Crawl the CSV files under ``raw_dir``, stage the prepared features, and run the model job.

    The raw rows are registered as ``<database>.transactions``. The output is the same as for
    :func:`run_model_job`.
    """
    raw_table_dir = files.join(processed_dir, "transactions")
    crawl_result = crawl_folder(
        spark,
        raw_dir,
        raw_table_dir,
        database,
        "transactions",
        _MODEL_INPUT_TYPES,
        True,
    )
    raw_df = spark.table(crawl_result.table).select(*RAW_COLUMNS)
    features_df = prepare_features(settings.without_excluded(raw_df), settings.features)
    staging_output = VersionedOutput(spark, files.join(processed_dir, "prepared"))
    staged_df = staging_output.replace("prepared", splitting.with_row_key(features_df))
    return _train_and_publish(
        "csv-job", staged_df, splitting.random_side(), output_dir, settings
    )


def run_uploads_to_dashboard(
    spark: SparkSession,
    raw_dir: str,
    output_dir: str,
    database: str = "fraud_detection",
    settings: JobSettings = JobSettings(),
    limit: ColumnLimit = ColumnLimit(),
) -> Version:
    """Crawl the uploads, train on the crawled table, and refresh the dashboard from the export.

    The table has the merged schema of all uploads, but the model uses only ``RAW_COLUMNS``, in that
    order and without those excluded by ``settings``. The split key is ``time_seconds`` unless
    ``settings`` overrides it. The dashboard reads ``predictions_csv/`` through ``manifest.json``,
    which is written on the first run and never modified. Returns the dashboard's version.
    """
    table_dir = files.join(output_dir, "uploads")
    crawl_result = crawl_folder(
        spark, raw_dir, table_dir, database, "uploads", _MODEL_INPUT_TYPES, limit=limit
    )
    raw_df = settings.without_excluded(
        spark.table(crawl_result.table).select(*RAW_COLUMNS)
    )
    features_df = materialize(
        splitting.with_row_key(prepare_features(raw_df, settings.features))
    )
    time_keyed_split = splitting.keyed_side("time_seconds")
    _train_and_publish(
        "uploads-to-dashboard", features_df, time_keyed_split, output_dir, settings
    )

    manifest_path = files.join(output_dir, "manifest.json")
    if not files.exists(spark, manifest_path):
        entry = {"url": f"{settings.predictions_folder}/", "mandatory": True}
        files.create_text_file(spark, manifest_path, json.dumps({"entries": [entry]}))
    dashboard_dir = files.join(output_dir, "dashboard")
    return refresh_dashboard(
        read_manifest_files(spark, [manifest_path]), output_dir, dashboard_dir
    )


def register_outputs(
    version: Version, database: str, settings: JobSettings = JobSettings()
) -> dict[str, str]:
    """Register a job's exports as ``predictions`` and ``metrics``; return qualified names."""
    exports = {
        "predictions": (PREDICTIONS, settings.predictions_folder),
        "metrics": (METRICS, settings.metrics_folder),
    }
    return {
        table: export.register(
            version.spark, database, table, files.join(version.root, folder)
        )
        for table, (export, folder) in exports.items()
    }


def _find_invalid_columns(features_df: DataFrame) -> list[str]:
    """Return the columns that are invalid in every row, falling back to those invalid in any."""
    checks = {name: is_scorable([name]) for name in feature_columns(features_df)}
    checks[LABEL] = is_labelled()
    total, *valid_counts = features_df.agg(
        F.count("*"), *map(F.count_if, checks.values())
    ).first()
    fully_invalid_columns = [
        name for name, count in zip(checks, valid_counts) if not count
    ]
    return fully_invalid_columns or [
        name for name, count in zip(checks, valid_counts) if count < total
    ]


def _reject_unusable_input(features_df: DataFrame, output: VersionedOutput) -> None:
    """Raise :class:`UnusableInputError` unless this is the first run and the input is empty."""
    total = features_df.count()
    if total or output.latest():
        invalid_columns = ", ".join(_find_invalid_columns(features_df))
        raise UnusableInputError(
            f"None of {total} rows is usable. Faulty: {invalid_columns}"
        )


def _train(training: DataFrame, settings: JobSettings) -> tuple[FraudModel, int]:
    """Return the fitted model and the training row count before any downsampling."""
    max_rows = settings.max_training_rows
    row_count = training.count() if max_rows else None
    if max_rows and row_count > max_rows:
        sample_split = splitting.random_side(
            weights=(max_rows, row_count - max_rows), seed=splitting.SEED + 1
        )
        training, _ = splitting.sides(training, sample_split)
    model = train_forest(training, settings.forest, settings.features)
    return model, row_count or model.scaler.rows


def _compute_row_counts(
    features_df: DataFrame, training: int, test: int
) -> dict[str, int]:
    """Return row counts by class and split. Split sizes are known, so only the label is read."""
    class_counts_df = features_df.selectExpr(
        "count(*) AS total",
        f"count_if({LABEL} = 1) AS fraud",
        f"count_if({LABEL} = 0) AS normal",
    )
    split_counts = {"usable": training + test, "training": training, "test": test}
    return class_counts_df.first().asDict() | split_counts


def _train_and_publish(
    job_name: str,
    features_df: DataFrame,
    side: Column,
    output_dir: str,
    settings: JobSettings,
) -> Version:
    spark = features_df.sparkSession
    output = VersionedOutput(spark, output_dir)
    publisher = FixedPathPublisher(spark, output_dir)
    if settings.split_key:
        side = splitting.keyed_side(settings.split_key)
    # Each split scans the whole table. Split first so that each one cleans only its own rows.
    train_df, test_df = map(usable_rows, splitting.sides(features_df, side))
    model, train_count = _train(train_df, settings)
    if not train_count and test_df.isEmpty():
        _reject_unusable_input(features_df, output)
    if train_count >= _FLATTEN_FROM_ROWS:
        model = model.flattened(spark)
    scores_df = model.score(spread_for_scoring(test_df)).selectExpr(
        KEY,
        *(f"double({name}) AS {name}" for name in ("time_seconds", "amount", LABEL)),
        "fraud_score",
        "prediction",
    )

    export_folders = predictions_folder, metrics_folder = (
        settings.predictions_folder,
        settings.metrics_folder,
    )
    with output.publish() as version, publisher.replacing(
        export_folders
    ) as staging_dir:
        # Both exports derive from the saved scores, so inference runs only once.
        with limit_codegen_method_size(spark):
            version.write("scores", scores_df)
        saved_scores_df = version.read("scores")
        PREDICTIONS.write(
            saved_scores_df,
            files.join(staging_dir, predictions_folder),
            settings.single_file,
        )
        METRICS.write(
            metrics_table(saved_scores_df), files.join(staging_dir, metrics_folder)
        )
        counts = _compute_row_counts(features_df, train_count, saved_scores_df.count())
        logger.info("%s: rows %s", job_name, counts)
        report_rows = [(job_name, kind, count) for kind, count in counts.items()]
        report_df = create_small_dataframe(
            spark, report_rows, "job string, kind string, txns bigint"
        )
        version.write("row_counts", report_df.coalesce(1))
        files.create_text_file(
            spark, version.folder("features.json"), json.dumps(model.features)
        )
        if settings.save_model:
            model.save(spark, version.folder("model"))
    logger.info("%s: published %s", job_name, version.folder())
    if settings.output_database:
        register_outputs(version, settings.output_database, settings)
    return version
