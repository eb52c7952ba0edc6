"""Significance tests and confidence intervals for model run metrics."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txnrisk.columns import KEY, LABEL
from txnrisk.functions.rates import (
    CONFUSION_CELLS,
    confusion_counts,
    is_labelled,
    percent,
)
from txnrisk.operators.evaluation import deduplicate_predictions
from txnrisk.operators.splitting import SEED
from txnrisk.sources.workspace import broadcast_if_small

_PAIR_COUNT_CONDITIONS = {
    "paired": "true",
    "run_tp": f"{LABEL} = 1 AND ours = 1",
    "baseline_tp": f"{LABEL} = 1 AND theirs = 1",
    "run_fp": f"{LABEL} = 0 AND ours = 1",
    "baseline_fp": f"{LABEL} = 0 AND theirs = 1",
    "only_run_right": f"ours = {LABEL} AND theirs != {LABEL}",
    "only_baseline_right": f"theirs = {LABEL} AND ours != {LABEL}",
}
_INTERVALS_SCHEMA = """run_id bigint, metric string, denominator bigint,
                estimate_pct double, low_pct double, high_pct double"""


def compare_with_baselines(scored: DataFrame, runs: DataFrame) -> DataFrame:
    """Compare each run with its baseline on the payments both scored, using McNemar's statistic.

    A single aggregation by comparison and payment both pairs and deduplicates the predictions.
    """
    comparisons_df = runs.filter("baseline_run_id IS NOT NULL").select(
        "run_id", "baseline_run_id"
    )
    roles_df = comparisons_df.selectExpr(
        "run_id AS comparison",
        "stack(2, run_id, false, baseline_run_id, true) AS (run_id, is_baseline)",
    )
    pairs_df = (
        scored.filter(is_labelled())
        .join(broadcast_if_small(roles_df), "run_id")
        .groupBy("comparison", KEY, LABEL)
        .agg(
            F.expr("max(if(is_baseline, NULL, prediction)) AS ours"),
            F.expr("max(if(is_baseline, prediction, NULL)) AS theirs"),
        )
        .filter("ours IS NOT NULL AND theirs IS NOT NULL")
    )
    counts_df = pairs_df.groupBy(F.col("comparison").alias("run_id")).agg(
        *(
            F.expr(f"count_if({condition}) AS {name}")
            for name, condition in _PAIR_COUNT_CONDITIONS.items()
        )
    )
    fp_reduction = F.col("baseline_fp") - F.col("run_fp")
    improved = F.col("only_run_right")
    regressed = F.col("only_baseline_right")
    return (
        comparisons_df.join(counts_df, "run_id", "left")
        .fillna(0)
        .withColumn("fp_reduction_pct", percent(fp_reduction, "baseline_fp"))
        .withColumn(
            "mcnemar",
            F.try_divide(F.pow(improved - regressed, 2), improved + regressed),
        )
    )


def _resample(
    resamples: int, level_pct: float, seed: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    percentiles = [(100 - level_pct) / 2, (100 + level_pct) / 2]
    for run in (row for batch in batches for row in batch.to_pylist()):
        counts = np.array([run[cell] for cell in CONFUSION_CELLS])
        rng = np.random.default_rng([seed, run["run_id"] % 2**64])
        draws = rng.multinomial(counts.sum(), counts / counts.sum(), resamples)
        samples = dict(zip(CONFUSION_CELLS, draws.T))
        for metric, error_cell in (("precision", "fp"), ("recall", "fn")):
            denominator = run["tp"] + run[error_cell]
            if denominator:
                totals = samples["tp"] + samples[error_cell]
                low, high = np.percentile(
                    100 * samples["tp"][totals > 0] / totals[totals > 0], percentiles
                )
                yield pa.record_batch(
                    {
                        "run_id": [run["run_id"]],
                        "metric": [metric],
                        "denominator": [denominator],
                        "estimate_pct": [100 * run["tp"] / denominator],
                        "low_pct": [low],
                        "high_pct": [high],
                    }
                )


def bootstrap_intervals(
    scored: DataFrame, resamples: int = 500, level_pct: float = 95.0, seed: int = SEED
) -> DataFrame:
    """Compute percentile bootstrap intervals for each run's precision and recall, where defined.

    Both metrics depend only on the four confusion matrix counts, and resampling the rows is
    equivalent to drawing those counts from a multinomial distribution. The data is therefore read
    once, regardless of the number of resamples.
    """
    predictions_df = deduplicate_predictions(scored.filter(is_labelled()))
    counts_df = predictions_df.groupBy("run_id").agg(*confusion_counts())
    return counts_df.mapInArrow(
        partial(_resample, resamples, level_pct, seed), _INTERVALS_SCHEMA
    )
