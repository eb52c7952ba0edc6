"""Exact and approximate quantiles, computed without loading a whole column into one task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txnrisk.functions.numbers import is_finite, literal, quoted
from txnrisk.operators.features import feature_name, melt
from txnrisk.operators.ordering import add_running_totals
from txnrisk.sources.workspace import checkpoint

# A KLL sketch of this size uses about 400 KB and has a rank error of at most about 0.02%.
_SKETCH_SIZE = 16_384
# Per-task sketches are first merged in this many groups, so no single task receives them all.
_MERGE_GROUPS = 64


def finite_values(
    df: DataFrame, features: Sequence[str], keep: Sequence[str] = ()
) -> DataFrame:
    """Unpivot every finite value to ``feature_no`` and ``value``, regardless of the rest of its row."""
    return melt(df, features, keep).filter(is_finite("value"))


def sketch_quantiles(
    df: DataFrame, features: Sequence[str], ranks: Sequence[float]
) -> DataFrame:
    """Return approximate quantiles (``marks``) and the exact ``finite_values`` count per feature.

    Each quantile is an observed value. Ranks range from 0 to 1. The result is keyed by
    ``feature_no`` and omits features with no finite values.
    """
    salted_df = df.withColumn("group", F.spark_partition_id() % _MERGE_GROUPS)
    sketches_df = (
        finite_values(salted_df, features, keep=["group"])
        .groupBy("feature_no", "group")
        .agg(F.kll_sketch_agg_double("value", _SKETCH_SIZE).alias("sketch"))
        .groupBy("feature_no")
        .agg(F.kll_merge_agg_double("sketch", _SKETCH_SIZE).alias("sketch"))
    )
    return sketches_df.selectExpr(
        "feature_no",
        "kll_sketch_get_n_double(sketch) AS finite_values",
        f"kll_sketch_get_quantile_double(sketch, array({', '.join(map(literal, ranks))})) AS marks",
    )


def approximate_bin_edges(
    df: DataFrame, features: Sequence[str], bins: int = 32
) -> DataFrame:
    """Estimate equal-frequency bin edges for each feature, to within 0.1% of its value count."""
    quantiles_df = sketch_quantiles(df, features, [k / bins for k in range(1, bins)])
    return quantiles_df.selectExpr("*", "posexplode(marks) AS (position, edge)").select(
        feature_name(features).alias("feature"),
        (F.col("position") + 1).alias("edge_no"),
        "finite_values",
        "edge",
    )


def exact_bin_edges(
    df: DataFrame, features: Sequence[str], bins: int = 10, margin: float = 0.001
) -> DataFrame:
    """Compute exact ``edges``, their ``at_or_below`` counts and ``finite_values`` per ``feature_no``.

    Edge k is the smallest value with at least k / bins of the values at or below it. A sketch first
    brackets each edge to within ``margin`` of its rank. Values between brackets are only counted,
    so just those inside the brackets need sorting. If an edge falls outside the brackets, the
    search is retried with a wider margin, so the result never depends on the sketch.
    """
    ranks = [
        min(max(k / bins + offset, 0), 1)
        for k in range(1, bins)
        for offset in (-margin, margin)
    ]
    brackets_df = sketch_quantiles(df, features, ranks).select("feature_no", "marks")
    when_clauses = " ".join(
        f"WHEN value <= marks[{2 * k + 1}] THEN greatest(value, marks[{2 * k}])"
        for k in range(bins - 1)
    )
    counts_df = (
        finite_values(df, features)
        .join(F.broadcast(checkpoint(brackets_df)), "feature_no")
        .withColumn("cell", F.expr(f"CASE {when_clauses} ELSE double('inf') END"))
        .groupBy("feature_no", "cell", F.expr("value = cell AS bracketed"))
        .count()
    )
    ranked_df = add_running_totals(
        counts_df, ["feature_no"], [F.col("cell"), F.col("bracketed")], ["count"]
    )
    edges_sql = ", ".join(
        f"min(if(count_running * {bins} >= count_total * {k}, "
        "struct(count_running, cell, bracketed), NULL))"
        for k in range(1, bins)
    )
    edges_df = checkpoint(
        ranked_df.groupBy("feature_no").agg(
            F.expr(f"array({edges_sql}) AS found"),
            F.max("count_total").alias("finite_values"),
        )
    )
    if not edges_df.filter("array_contains(found.bracketed, false)").isEmpty():
        return exact_bin_edges(df, features, bins, margin * 10)
    return edges_df.selectExpr(
        "feature_no",
        "found.cell AS edges",
        "found.count_running AS at_or_below",
        "finite_values",
    )


def exact_percentiles(
    df: DataFrame, group_cols: Sequence[str], column: str, percentiles: Sequence[int]
) -> DataFrame:
    """Compute ``txns``, ``min_<column>``, each ``p<percentile>`` and ``max_<column>`` per group.

    Percentile p is at zero-based index (n - 1) * p / 100 of a group's sorted finite values, with
    linear interpolation between adjacent values.
    """
    value_sql = quoted(column)
    counts_df = df.filter(is_finite(value_sql)).groupBy(*group_cols, column).count()
    ranked_df = add_running_totals(counts_df, group_cols, [F.col(column)], ["count"])

    def build_percentile_sql(percentile: int) -> str:
        scaled_index = f"(count_total - 1) * {percentile:d}"
        lower = f"min(if(count_running > {scaled_index} DIV 100, {value_sql}, NULL))"
        upper = (
            f"min(if(count_running > ({scaled_index} + 99) DIV 100, {value_sql}, NULL))"
        )
        fraction = f"max({scaled_index} % 100) / 100D"
        return f"least({lower} + ({upper} - {lower}) * {fraction}, {upper}) AS p{percentile:d}"

    return ranked_df.groupBy(*group_cols).agg(
        F.max("count_total").alias("txns"),
        F.min(column).alias(f"min_{column}"),
        *(F.expr(build_percentile_sql(percentile)) for percentile in percentiles),
        F.max(column).alias(f"max_{column}"),
    )
