"""Jobs that fit models to ``card_txns``. A key-based split holds out 20% as the test set."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txnrisk.columns import KEY, LABEL
from txnrisk.models import baselines, inspection, promotion, validation
from txnrisk.models.classifier import (
    TrainingSet,
    score_to_prediction,
    train_forest,
    training_set,
)
from txnrisk.models.fitting import fit_in_parallel, spread_for_scoring
from txnrisk.models.promotion import ModelStore
from txnrisk.operators import splitting
from txnrisk.operators.evaluation import metrics_table
from txnrisk.operators.features import prepare_features, usable_rows
from txnrisk.operators.updates import latest_messages
from txnrisk.plans.inputs import (
    get_database_name,
    output_folder,
    load_repaired_transactions,
    transactions,
    register_transactions_table,
    unpacked_files,
    load_usable_transactions,
)
from txnrisk.plans.training.model_job import (
    JobSettings,
    run_csv_job,
    run_model_job,
    run_uploads_to_dashboard,
)
from txnrisk.session import limit_codegen_method_size
from txnrisk.sources import files
from txnrisk.sources.exports import METRICS
from txnrisk.sources.tables import read_table
from txnrisk.sources.versions import VersionedOutput, Version
from txnrisk.sources.workspace import materialize


def _load_train_test_split(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    return splitting.sides(
        load_usable_transactions(spark, data_dir), splitting.keyed_side()
    )


def _run_on_catalog_table(
    spark: SparkSession, data_dir: str, output_dir: str | None
) -> Version:
    output_dir = output_folder(spark, output_dir, "model_job")
    table = register_transactions_table(spark, data_dir, output_dir)
    return run_model_job(spark, "fraud-model", table, output_dir)


def fraud_model_job(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Train the random forest, export predictions and metrics, and return the test set scores."""
    return _run_on_catalog_table(spark, data_dir, output_dir).read("scores")


def fraud_model_metrics(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run the same job as ``fraud_model_job`` and return the six exported metrics."""
    version = _run_on_catalog_table(spark, data_dir, output_dir)
    return METRICS.read(spark, files.join(version.root, METRICS.name))


def csv_to_metrics_job(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Ingest the CSV uploads in ``landing_lines``, train a model, and return its six metrics."""
    output_dir = output_folder(spark, output_dir, "csv_job")
    version = run_csv_job(
        spark,
        raw_dir=unpacked_files(spark, data_dir, "landing_lines"),
        processed_dir=files.join(output_dir, "processed"),
        output_dir=files.join(output_dir, "output"),
        database=get_database_name(output_dir),
    )
    return METRICS.read(spark, files.join(version.root, METRICS.name))


def uploads_to_dashboard_job(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    exclude: Sequence[str] = (),
) -> DataFrame:
    """Run the pipeline from CSV uploads to the dashboard, and return counts by amount range.

    Columns in ``exclude`` or outside the standard schema are not used as features.
    """
    settings = JobSettings(exclude=tuple(exclude))
    output_dir = output_folder(spark, output_dir, "uploads_to_dashboard")
    raw_dir = unpacked_files(spark, data_dir, "landing_lines")
    database = get_database_name(output_dir)
    version = run_uploads_to_dashboard(spark, raw_dir, output_dir, database, settings)
    return (
        version.read("amount_ranges")
        .union(version.read("headline"))
        .selectExpr(
            "band", "txns", "tp + fn AS frauds", "tp + fp AS flagged", "tp AS caught"
        )
    )


def class_weighted_forest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the test set with a random forest trained with balanced class weights."""
    train_df, test_df = _load_train_test_split(spark, data_dir)
    with training_set(train_df) as train_set:
        model = train_set.fit_forest(balanced=True)
    class_weight = train_set.class_weight().alias("class_weight")
    scored_df = model.score(spread_for_scoring(test_df))
    return scored_df.select(KEY, LABEL, class_weight, "fraud_score", "prediction")


def forest_versus_boosted_trees(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Score the test set with a random forest and gradient-boosted trees, and write the metrics."""
    train_df, test_df = _load_train_test_split(spark, data_dir)
    with training_set(train_df) as train_set:
        fit_methods = [TrainingSet.fit_forest, TrainingSet.fit_boosted_trees]
        forest_model, boosted_model = fit_in_parallel(
            spark, lambda fit: fit(train_set), fit_methods
        )
    forest_scored_df = forest_model.add_score(
        spread_for_scoring(test_df), "forest_score"
    )
    scored_df = boosted_model.add_score(forest_scored_df, "boosted_score")
    prediction_cols = {
        name: score_to_prediction(f"{name}_score") for name in ("forest", "boosted")
    }
    models_disagree = (prediction_cols["forest"] != prediction_cols["boosted"]).alias(
        "disagree"
    )
    comparison_df = scored_df.select(
        KEY, LABEL, "forest_score", "boosted_score", models_disagree
    )

    with VersionedOutput(
        spark, output_folder(spark, output_dir, "challenger")
    ).publish() as version:
        with limit_codegen_method_size(spark):
            version.write("scores", comparison_df)
        saved_scores_df = version.read("scores")
        predictions_df = saved_scores_df.withColumns(prediction_cols).unpivot(
            LABEL, list(prediction_cols), "model", "prediction"
        )
        metrics_df = metrics_table(predictions_df, by=["model"])
        pivoted_metrics = metrics_df.groupBy("metric").pivot(
            "model", list(prediction_cols)
        )
        version.write("metrics", pivoted_metrics.max("value"))
    return saved_scores_df


def forest_feature_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank features by the random forest's impurity-based importance."""
    return inspection.compute_impurity_importance(
        spark, train_forest(load_usable_transactions(spark, data_dir))
    )


def permutation_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the drop in the random forest's test performance when each feature is permuted."""
    train_df, test_df = _load_train_test_split(spark, data_dir)
    return inspection.compute_permutation_importance(train_forest(train_df), test_df)


def explain_flagged_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top three contributing features for each flagged payment in the test set.

    Unlabelled test payments are included, since analysts need those explanations most.
    """
    features_df = prepare_features(transactions(spark, data_dir))
    train_df, test_df = splitting.sides(features_df, splitting.keyed_side())
    model = train_forest(usable_rows(train_df))
    return inspection.explain_flags(model, spread_for_scoring(test_df))


def tune_forest_by_cross_validation(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Cross-validate four forest sizes, then refit the best on all usable rows and save it."""
    usable_df = load_usable_transactions(spark, data_dir)
    best_settings, report_df = validation.cross_validate(usable_df)
    ModelStore(spark, output_folder(spark, output_dir, "tuned")).publish(
        train_forest(usable_df, best_settings)
    )
    return report_df


def weekly_retraining_backtest(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Backtest weekly retraining, scoring each week with a forest trained only on earlier data."""
    output_dir = output_folder(spark, output_dir, "backtest")
    return validation.backtest_weeks(
        load_usable_transactions(spark, data_dir), output_dir
    )


def score_new_payments(
    store: ModelStore, transactions_df: DataFrame, feed_df: DataFrame, output_dir: str
) -> DataFrame:
    """Use the current model to score the latest message of each payment not yet in the table."""
    model = store.load()
    new_payments_df = latest_messages(feed_df).join(
        transactions_df.select(KEY), KEY, "left_anti"
    )
    scores_df = model.score(
        prepare_features(spread_for_scoring(new_payments_df), model.options)
    ).selectExpr(
        KEY,
        "message_id",
        "fraud_score IS NOT NULL AS scorable",
        "fraud_score",
        "prediction",
    )
    return VersionedOutput(store.spark, output_dir).replace("scores", scores_df)


def score_with_saved_model(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Score the new payments in ``txn_feed`` with a saved forest, training one if none exists."""
    output_dir = output_folder(spark, output_dir, "batch_scoring")
    store = ModelStore(spark, files.join(output_dir, "models"))
    if store.is_empty():
        store.publish(train_forest(load_usable_transactions(spark, data_dir)))
    transactions_df = transactions(spark, data_dir)
    feed_df = read_table(spark, data_dir, "txn_feed")
    return score_new_payments(
        store, transactions_df, feed_df, files.join(output_dir, "scores")
    )


def retrain_and_promote_model(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    as_of: datetime | None = None,
) -> DataFrame:
    """Retrain with ``txn_feed`` and ``label_updates`` merged in; promote the model if it is better.

    The current and retrained models are evaluated on the same test set, which the key-based split
    excludes from every training run. On the first run, a random forest trained only on the stored
    table serves as the current model.
    """
    output_dir = output_folder(spark, output_dir, "promotion")
    store = ModelStore(spark, files.join(output_dir, "models"))
    history_df = promotion.labelled_history(
        transactions(spark, data_dir),
        read_table(spark, data_dir, "txn_feed"),
        read_table(spark, data_dir, "label_updates"),
        as_of=as_of,
    )
    usable_df = materialize(usable_rows(prepare_features(history_df)))
    train_df, test_df = splitting.sides(usable_df, splitting.keyed_side())
    if store.is_empty():
        initial_train_df, _ = _load_train_test_split(spark, data_dir)
        current_model, retrained_model = fit_in_parallel(
            spark, train_forest, [initial_train_df, train_df]
        )
        store.publish(current_model)
    else:
        current_model = store.load()
        retrained_model = train_forest(train_df)

    results_df = promotion.compare_models(
        current_model, retrained_model, spread_for_scoring(test_df)
    )
    decisions_output = VersionedOutput(spark, files.join(output_dir, "decisions"))
    comparison_df = decisions_output.replace("comparison", results_df)
    if not comparison_df.filter(
        F.col("chosen") & (F.col("model") == promotion.RETRAINED)
    ).isEmpty():
        store.publish(retrained_model)
    return comparison_df


def logistic_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return logistic regression odds ratios per feature, as an interpretable baseline."""
    return baselines.compute_odds_ratios(load_usable_transactions(spark, data_dir))


def anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each payment by its distance from normal payments, to detect unlabelled fraud."""
    return baselines.compute_anomaly_scores(load_repaired_transactions(spark, data_dir))


def fraud_pattern_clusters(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Group known frauds into four clusters, and write each cluster's size and centroid."""
    assignments_df, clusters_df = baselines.cluster_frauds(
        load_repaired_transactions(spark, data_dir)
    )
    with VersionedOutput(
        spark, output_folder(spark, output_dir, "patterns")
    ).publish() as version:
        version.write("members", assignments_df)
        version.write("clusters", clusters_df)
    return version.read("members")
