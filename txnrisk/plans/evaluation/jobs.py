"""Evaluation jobs over ``run_predictions``, with results reported per model run."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from txnrisk.columns import KEY, LABEL
from txnrisk.operators import calibration, evaluation, ranking, significance
from txnrisk.plans.inputs import model_runs, predictions, transactions
from txnrisk.sources.tables import read_table


def kpi_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise the dashboard KPIs: dataset size and each run's test metrics."""
    return evaluation.summarize_kpis(
        transactions(spark, data_dir),
        predictions(spark, data_dir),
        model_runs(spark, data_dir),
    )


def run_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each run's classification metrics and the accuracy of an all-negative baseline."""
    return evaluation.build_scorecard(
        predictions(spark, data_dir), runs=model_runs(spark, data_dir)
    )


def confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each run's predictions by actual and predicted class."""
    return evaluation.confusion_matrix(predictions(spark, data_dir))


def detection_by_amount(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each run's fraud detection rate by amount range."""
    return evaluation.compute_detection_by_amount(predictions(spark, data_dir))


def extract_prediction_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each run's correct, true positive and flagged predictions as three named extracts."""
    extracts = evaluation.extract_outcomes(predictions(spark, data_dir))
    return extracts.select(
        "extract_name", "run_id", KEY, "amount", LABEL, "fraud_score"
    )


def fraud_value_caught(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum each run's transaction amounts for detected fraud, missed fraud and false positives."""
    return evaluation.sum_amounts_by_outcome(predictions(spark, data_dir))


def daily_detection_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each run's daily results, with weekly rates to reveal model degradation."""
    return evaluation.compute_daily_trend(predictions(spark, data_dir))


def metrics_after_late_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Show how each run's precision and recall change after applying ``label_updates``."""
    updates = read_table(spark, data_dir, "label_updates")
    return evaluation.restate_with_label_updates(predictions(spark, data_dir), updates)


def compare_model_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each run with its baseline on the same transactions and test for significance."""
    predictions_df = predictions(spark, data_dir)
    return significance.compare_with_baselines(
        predictions_df, model_runs(spark, data_dir)
    )


def bootstrap_metric_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bootstrap 95% confidence intervals for precision and recall, as test sets have few frauds."""
    return significance.bootstrap_intervals(predictions(spark, data_dir))


def ranking_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute threshold-independent ranking metrics for each run."""
    return ranking.ranking_quality(predictions(spark, data_dir))


def threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate each run at thresholds from 0 to 100 percent, in steps of 5."""
    return ranking.threshold_sweep(predictions(spark, data_dir))


def threshold_for_false_positive_budget(
    spark: SparkSession, data_dir: str
) -> DataFrame:
    """Find the threshold that maximises each run's recall at a false positive rate under 2%."""
    return ranking.threshold_for_budget(predictions(spark, data_dir))


def cheapest_threshold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the threshold that maximises each run's net savings at a review cost of 5 per flag."""
    return ranking.cheapest_threshold(predictions(spark, data_dir))


def gains_by_decile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the cumulative gains in detected fraud by score decile."""
    return ranking.gains(predictions(spark, data_dir))


def daily_review_queue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select each day's 20 highest-risk transactions for analyst review."""
    return ranking.review_queue(predictions(spark, data_dir))


def score_reliability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each run's reliability curve of predicted score against observed fraud rate."""
    return calibration.compute_reliability_curve(predictions(spark, data_dir))


def calibrate_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each run's scores to fraud probabilities with order-preserving isotonic calibration."""
    return calibration.fit_isotonic_calibration(predictions(spark, data_dir))
