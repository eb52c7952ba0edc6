"""Probability calibration for fraud scores."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from txnrisk.columns import LABEL
from txnrisk.functions.rates import is_labelled
from txnrisk.operators.evaluation import BY_RUN
from txnrisk.operators.ordering import assign_ordered_blocks
from txnrisk.operators.ranking import class_counts

_MERGE_FAN_IN = 32


def compute_reliability_curve(
    scored_df: DataFrame, num_bins: int = 10, by: Sequence[str] = BY_RUN
) -> DataFrame:
    """Return the mean score, observed fraud rate and Brier score for each equal-width score bin."""
    score, label = F.col("fraud_score"), F.col(LABEL)
    score_bin = F.least(F.floor(score * num_bins), F.lit(num_bins - 1)).cast("int")
    return (
        scored_df.where(is_labelled())
        .groupBy(*by, score_bin.alias("score_bin"))
        .agg(
            F.count("*").alias("txns"),
            F.avg(score).alias("mean_score"),
            F.avg(label).alias("fraud_share"),
            F.avg((score - label) * (score - label)).alias("brier"),
        )
    )


def _pool_adjacent_violators(spans: pd.DataFrame) -> np.ndarray:
    """Pool adjacent spans until the fraud rate strictly increases; return each span's pool ID."""
    frauds = spans["frauds"].to_numpy()
    txns = spans["txns"].to_numpy()
    pool_starts = np.arange(len(spans))
    while True:
        fraud_rates = frauds / txns
        boundaries = np.flatnonzero(np.r_[True, fraud_rates[1:] > fraud_rates[:-1]])
        if len(boundaries) == len(pool_starts):
            return np.searchsorted(pool_starts, np.arange(len(spans)), side="right")
        pool_starts = pool_starts[boundaries]
        frauds = np.add.reduceat(frauds, boundaries)
        txns = np.add.reduceat(txns, boundaries)


def _pool_spans(spans: pd.DataFrame) -> pd.DataFrame:
    spans = spans.sort_values("fraud_score")
    aggs = dict.fromkeys(spans, "first") | {
        "last_block": "last",
        "txns": "sum",
        "frauds": "sum",
    }
    return spans.groupby(_pool_adjacent_violators(spans)).agg(aggs)


def fit_isotonic_calibration(
    scored_df: DataFrame,
    by: Sequence[str] = BY_RUN,
    merged_at_once: int = _MERGE_FAN_IN,
) -> DataFrame:
    """Fit an isotonic regression to the labels and return each distinct score's calibrated value.

    The pool adjacent violators algorithm (PAVA) gives the same fit in any merge order, so each
    block of scores is pooled independently and the pools are merged by tree reduction. A task
    processes either one block or the pools from ``merged_at_once`` adjacent groups. Each group
    yields few pools, since their fraud rates must all be distinct fractions.
    """
    counts_df = class_counts(scored_df, *by, "fraud_score").selectExpr(
        *by, "fraud_score", "frauds + normal AS txns", "frauds"
    )
    blocks_df = assign_ordered_blocks(counts_df, by, [F.col("fraud_score")])
    last_block = blocks_df.agg(F.max("block")).first()[0] or 0

    spans_df = blocks_df.withColumn("last_block", F.col("block"))
    pools_df = spans_df.groupBy(*by, "block").applyInPandas(
        _pool_spans, spans_df.schema
    )
    blocks_per_group = 1
    while blocks_per_group <= last_block:
        blocks_per_group *= merged_at_once
        grouped_pools = pools_df.groupBy(
            *by, F.expr(f"block DIV {blocks_per_group:d} AS branch")
        )
        pools_df = grouped_pools.applyInPandas(_pool_spans, spans_df.schema)

    # Emit a marker row with each pool's minimum score in every block the pool spans, then
    # forward-fill the calibrated value from the markers.
    markers_df = pools_df.selectExpr(
        *by,
        "explode(sequence(block, last_block)) AS block",
        "fraud_score",
        "frauds / txns AS calibrated",
    )
    fill_window = Window.partitionBy(*by, "block").orderBy(
        "fraud_score", F.asc_nulls_first("txns")
    )
    return (
        blocks_df.unionByName(markers_df, allowMissingColumns=True)
        .withColumn(
            "calibrated", F.last("calibrated", ignorenulls=True).over(fill_window)
        )
        .where("txns IS NOT NULL")
        .drop("block")
    )
