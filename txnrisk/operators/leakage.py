"""Label leakage detection using the exact univariate ROC AUC of each feature.

Exact AUC requires ranking every value of every feature. Shuffling one row per value would cost far
more than shuffling the table itself, so each task emits sorted arrays of distinct values and their
counts, per feature and value range. The ranges are similar in size and are ranked in parallel.
The number of coarse ranges is capped; for larger tables, the executors subdivide each range.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator, Sequence
from functools import partial
from itertools import batched

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from txnrisk.columns import LABEL
from txnrisk.functions.numbers import quoted
from txnrisk.operators.features import fill_missing_features, feature_name
from txnrisk.operators.quantiles import sketch_quantiles
from txnrisk.sources.workspace import materialize

VALUES_PER_RANGE = 4_000_000

MAX_COARSE_RANGES = 256
_BATCHES_PER_SORT = 25
_RUNS_SCHEMA = "feature_no int, range_no long, is_fraud boolean, values array<double>, counts array<int>"
_RANGES_SCHEMA = (
    "feature_no int, range_no long, frauds double, normal double, wins double"
)


def _build_sorted_runs(
    edges: list[np.ndarray], batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for chunk in batched(batches, _BATCHES_PER_SORT):
        *columns, labels = (
            column.to_numpy() for column in pa.Table.from_batches(chunk).columns
        )
        for is_fraud in (False, True):
            class_mask = labels == is_fraud
            for feature_no, (column, feature_edges) in enumerate(
                zip(columns, edges), start=1
            ):
                values, counts = np.unique(column[class_mask], return_counts=True)
                bounds = np.r_[0, np.searchsorted(values, feature_edges), len(values)]
                nonempty_ranges = np.flatnonzero(np.diff(bounds))
                offsets = pa.array(
                    np.r_[bounds[nonempty_ranges], len(values)], pa.int32()
                )
                yield pa.record_batch(
                    {
                        "feature_no": np.full(
                            len(nonempty_ranges), feature_no, np.int32
                        ),
                        "range_no": nonempty_ranges << 32,
                        "is_fraud": np.full(len(nonempty_ranges), is_fraud),
                        "values": pa.ListArray.from_arrays(offsets, values),
                        "counts": pa.ListArray.from_arrays(
                            offsets, counts.astype(np.int32)
                        ),
                    }
                )


def _rank_range(runs: pa.Table) -> pa.Table:
    def merge_class_runs(is_fraud: bool) -> tuple[np.ndarray, np.ndarray]:
        class_runs = runs.filter(runs["is_fraud"].to_numpy() == is_fraud)
        values, counts = (
            class_runs[name].combine_chunks().flatten() for name in ("values", "counts")
        )
        order = np.argsort(values.to_numpy(), kind="stable")
        return values.to_numpy()[order], counts.to_numpy()[order].astype(np.float64)

    (fraud_values, fraud_counts), (normal_values, normal_counts) = merge_class_runs(
        True
    ), merge_class_runs(False)
    normal_cumsum = np.r_[0, np.cumsum(normal_counts)]
    below = normal_cumsum[np.searchsorted(normal_values, fraud_values, side="left")]
    at_or_below = normal_cumsum[
        np.searchsorted(normal_values, fraud_values, side="right")
    ]
    totals = {
        "frauds": fraud_counts.sum(),
        "normal": normal_counts.sum(),
        "wins": fraud_counts @ (below + at_or_below) / 2,
    }
    keys = {name: runs[name][:1] for name in ("feature_no", "range_no")}
    return pa.table({**keys, **{name: [total] for name, total in totals.items()}})


def _estimate_range_edges(
    df: DataFrame, features: Sequence[str], num_ranges: int
) -> list[np.ndarray]:
    if num_ranges <= 1:
        return [np.empty(0)] * len(features)
    quantiles_df = sketch_quantiles(
        df, features, [k / num_ranges for k in range(1, num_ranges)]
    )
    return [np.unique(row.marks) for row in sorted(quantiles_df.collect())]


def _split_runs(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        values = batch["values"].flatten()
        counts = batch["counts"].flatten()
        run_idx = batch["values"].value_parent_indices().to_numpy()
        subrange_idx = np.concatenate(
            [
                np.searchsorted(
                    split_points.values.to_numpy(), run_values.values.to_numpy()
                )
                for split_points, run_values in zip(batch["cuts"], batch["values"])
            ]
        )
        starts = np.flatnonzero(
            np.r_[True, (np.diff(run_idx) != 0) | (np.diff(subrange_idx) != 0)]
        )
        offsets = pa.array(np.r_[starts, len(run_idx)], pa.int32())
        parents = batch.take(run_idx[starts])
        yield pa.record_batch(
            {
                "feature_no": parents["feature_no"],
                "range_no": parents["range_no"].to_numpy() + subrange_idx[starts],
                "is_fraud": parents["is_fraud"],
                "values": pa.ListArray.from_arrays(offsets, values),
                "counts": pa.ListArray.from_arrays(offsets, counts),
            }
        )


def _subdivide_ranges(runs: DataFrame, values_per_range: int) -> DataFrame:
    """Split ranges at hash-sampled values. Sizes vary, so target well below ``values_per_range``."""
    runs = materialize(runs)
    keys = ["feature_no", "range_no"]
    sample_sql = f"filter(values, value -> xxhash64(value) % {math.ceil(values_per_range / 8)} = 0)"
    split_points_df = (
        runs.selectExpr(*keys, f"explode_outer({sample_sql}) AS cut")
        .groupBy(*keys)
        .agg(F.sort_array(F.collect_set("cut")).alias("cuts"))
    )
    return runs.join(split_points_df, keys).mapInArrow(_split_runs, _RUNS_SCHEMA)


def compute_feature_auc(
    df: DataFrame,
    features: Sequence[str],
    values_per_range: int = VALUES_PER_RANGE,
    max_coarse_ranges: int = MAX_COARSE_RANGES,
) -> DataFrame:
    """Compute ``auc`` per ``feature_no``: the probability that a fraud ranks above a normal row.

    Ties count as 0.5. All rows must satisfy ``is_usable``; ``auc`` is null unless both classes occur.
    """
    num_ranges = math.ceil(df.count() / values_per_range)
    edges = _estimate_range_edges(df, features, min(num_ranges, max_coarse_ranges))
    cast_exprs = (
        f"double({quoted(name)}) AS {quoted(name)}" for name in (*features, LABEL)
    )
    runs_df = df.selectExpr(*cast_exprs).mapInArrow(
        partial(_build_sorted_runs, edges), _RUNS_SCHEMA
    )
    if num_ranges > max_coarse_ranges:
        runs_df = _subdivide_ranges(runs_df, values_per_range)
    ranges_df = runs_df.groupBy("feature_no", "range_no").applyInArrow(
        _rank_range, _RANGES_SCHEMA
    )
    normal_cumsum = F.sum("normal").over(
        Window.partitionBy("feature_no").orderBy("range_no")
    )
    u_statistic_sql = "sum(wins + frauds * normal_below)"
    return (
        ranges_df.withColumn("normal_below", normal_cumsum - F.col("normal"))
        .groupBy("feature_no")
        .agg(F.expr(f"try_divide({u_statistic_sql}, sum(frauds) * sum(normal)) AS auc"))
    )


def detect_label_leakage(
    df: DataFrame, features: Sequence[str], limit: float = 0.99
) -> DataFrame:
    """Flag features as ``suspect`` when ``strength``, max(auc, 1 - auc), is at least ``limit``."""
    strength = F.greatest("auc", 1 - F.col("auc"))
    return fill_missing_features(compute_feature_auc(df, features), features).select(
        feature_name(features).alias("feature"),
        "auc",
        strength.alias("strength"),
        (strength >= limit).alias("suspect"),
    )
