"""Test metric edge cases, calibration and bootstrap confidence intervals."""

import math
import random

import numpy as np
import pytest

from tests.helpers import collect_sorted_rows
from txnrisk.operators import calibration, evaluation, significance
from txnrisk.plans.evaluation import jobs
from txnrisk.sources.tables import create_small_dataframe

SCHEMA = "run_id bigint, txn_id bigint, class double, prediction double"


def make_predictions_df(spark, tp, fp, fn, tn, repeats=1):
    outcomes = (
        [(1.0, 1.0)] * tp + [(0.0, 1.0)] * fp + [(1.0, 0.0)] * fn + [(0.0, 0.0)] * tn
    )
    return create_small_dataframe(
        spark,
        [(1, txn_id, *outcome) for txn_id, outcome in enumerate(outcomes)] * repeats,
        SCHEMA,
    )


@pytest.mark.parametrize(
    ("cells", "accuracy", "precision", "recall", "false_positives"),
    [
        ((3, 1, 2, 4), 70.0, 75.0, 60.0, 20.0),
        ((0, 0, 2, 8), 80.0, 0.0, 0.0, 0.0),
        ((0, 1, 0, 9), 90.0, 0.0, 0.0, 10.0),
        ((2, 0, 0, 0), 100.0, 100.0, 100.0, None),
        ((0, 0, 0, 0), None, 0.0, 0.0, None),
    ],
)
def test_single_run_metrics(spark, cells, accuracy, precision, recall, false_positives):
    predictions_df = make_predictions_df(spark, *cells)
    scorecard = evaluation.build_scorecard(predictions_df, by=()).first()
    actual = (
        scorecard.accuracy_pct,
        scorecard.precision_pct,
        scorecard.recall_pct,
        scorecard.false_positive_pct,
    )
    assert actual == (accuracy, precision, recall, false_positives)
    assert [
        tuple(row) for row in evaluation.metrics_table(predictions_df).collect()
    ] == [
        ("Accuracy", accuracy),
        ("Total Transactions Processed", sum(cells)),
        ("Actual Frauds in Test Set", cells[0] + cells[2]),
        ("Frauds Correctly Detected", cells[0]),
        ("Precision_Estimate", precision),
        ("Recall_Estimate", recall),
    ]


def test_outcome_filters(spark):
    predictions_df = make_predictions_df(spark, 3, 1, 2, 4)
    counts = {
        outcome: evaluation.filter_outcome(predictions_df, outcome).count()
        for outcome in evaluation.OUTCOME_FILTERS
    }
    assert counts == {"correct": 7, "caught": 3, "flagged": 4}


def test_amount_band_edges_are_configurable(spark):
    rows = [(amount, 0.0, 0.0) for amount in (-1.0, 5.0, 20.0, math.inf)]
    predictions_df = create_small_dataframe(
        spark, rows, "amount double, class double, prediction double"
    )
    bands_df = evaluation.compute_detection_by_amount(
        predictions_df, edges=(5, 20), by=()
    ).select("band")
    assert collect_sorted_rows(bands_df) == [(None,), ("20+",), ("5-20",), ("under 5",)]


def reference_isotonic_fit(frauds, txns):
    """Fit isotonic regression with the max-min formula, independently of the pooling algorithm."""
    cum_frauds = np.r_[0, np.cumsum(frauds)]
    cum_txns = np.r_[0, np.cumsum(txns)]
    return [
        max(
            np.min(
                (cum_frauds[i + 1 :] - cum_frauds[start])
                / (cum_txns[i + 1 :] - cum_txns[start])
            )
            for start in range(i + 1)
        )
        for i in range(len(frauds))
    ]


def assert_isotonic(calibration_df):
    for _, run_pdf in (
        calibration_df.toPandas().sort_values("fraud_score").groupby("run_id")
    ):
        expected = reference_isotonic_fit(
            run_pdf.frauds.to_numpy(), run_pdf.txns.to_numpy()
        )
        assert run_pdf.calibrated.tolist() == pytest.approx(expected)


def test_calibration_matches_least_squares_fit(spark, many_partitions, dirty_dir):
    calibration_df = jobs.calibrate_scores(spark, str(dirty_dir))
    assert_isotonic(calibration_df)
    labelled_df = spark.read.parquet(f"{dirty_dir}/run_predictions.parquet").where(
        "class IN (0, 1)"
    )
    expected_df = labelled_df.groupBy("run_id", "fraud_score").count()
    assert collect_sorted_rows(
        calibration_df.select("run_id", "fraud_score", "txns")
    ) == collect_sorted_rows(expected_df)


@pytest.mark.parametrize("merged_at_once", [2, 32])
def test_calibration_pools_across_all_blocks(spark, many_partitions, merged_at_once):
    rng = random.Random(3)
    ascending_rows = [(1, n / 300, float(rng.random() < n / 300)) for n in range(300)]
    scores_df = create_small_dataframe(
        spark,
        ascending_rows + [(1, 1.0, 0.0)] * 5_000,
        "run_id int, fraud_score double, class double",
    )
    assert_isotonic(
        calibration.fit_isotonic_calibration(scores_df, merged_at_once=merged_at_once)
    )


def test_bootstrap_matches_row_level_resampling(spark):
    tp, fp, fn, tn = 60, 20, 40, 880
    intervals_df = significance.bootstrap_intervals(
        make_predictions_df(spark, tp, fp, fn, tn, repeats=2), 4_000
    )
    intervals_by_metric = {row.metric: row for row in intervals_df.collect()}

    outcomes = np.repeat(range(4), (tp, fp, fn, tn))
    samples = np.random.default_rng(0).choice(outcomes, (4_000, len(outcomes)))
    tp_counts = (samples == 0).sum(axis=1)
    for metric, error_outcome, denominator in (
        ("precision", 1, 80),
        ("recall", 2, 100),
    ):
        rates = 100 * tp_counts / (tp_counts + (samples == error_outcome).sum(axis=1))
        row = intervals_by_metric[metric]
        assert (row.denominator, row.estimate_pct) == (
            denominator,
            100 * tp / denominator,
        )
        assert [row.low_pct, row.high_pct] == pytest.approx(
            np.percentile(rates, [2.5, 97.5]), abs=1
        )


def test_bootstrap_is_deterministic_and_skips_undefined_rates(spark, dirty_dir):
    intervals = collect_sorted_rows(
        jobs.bootstrap_metric_intervals(spark, str(dirty_dir))
    )
    assert intervals == collect_sorted_rows(
        jobs.bootstrap_metric_intervals(spark, str(dirty_dir))
    )
    assert all(0 <= low <= high <= 100 for *_, low, high in intervals)
    assert (3, "recall") not in {row[:2] for row in intervals}
