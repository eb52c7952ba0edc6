"""Feature statistics: class separation and distribution drift."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txnrisk.columns import LABEL
from txnrisk.operators.features import fill_missing_features, feature_name, melt
from txnrisk.operators.quantiles import exact_bin_edges, finite_values
from txnrisk.operators.scaling import exact_mean, exact_std


def compute_class_separation(df: DataFrame, features: Sequence[str]) -> DataFrame:
    """Compute each feature's per-class mean and stddev, and the standardised mean difference."""
    class_stats = (
        melt(df, features, keep=[LABEL])
        .groupBy("feature_no", LABEL)
        .agg(exact_mean("value").alias("mean"), exact_std("value").alias("std"))
    )
    pivoted_stats = class_stats.groupBy("feature_no").agg(
        *(
            F.expr(f"max(if({LABEL} = {label}, {stat}, NULL)) AS {class_name}_{stat}")
            for stat in ("mean", "std")
            for class_name, label in (("fraud", 1), ("normal", 0))
        )
    )
    pooled_std = "sqrt((fraud_std * fraud_std + normal_std * normal_std) / 2)"
    return fill_missing_features(pivoted_stats, features).select(
        feature_name(features).alias("feature"),
        *pivoted_stats.columns[1:],
        F.expr(f"try_divide(fraud_mean - normal_mean, {pooled_std}) AS separation"),
    )


def compute_psi(
    baseline_df: DataFrame,
    current_df: DataFrame,
    features: Sequence[str],
    bins: int = 10,
) -> DataFrame:
    """Compute each feature's population stability index (PSI) over baseline quantile bins.

    Additive smoothing of 0.5 per bin keeps the index finite when a bin is empty.
    """
    baseline_bins = exact_bin_edges(baseline_df, features, bins)
    cumulative_counts_sql = ", ".join(
        f"count_if(value <= edges[{k}])" for k in range(bins - 1)
    )
    current_bins = (
        finite_values(current_df, features)
        .join(
            F.broadcast(baseline_bins.select("feature_no", "edges")),
            "feature_no",
            "left",
        )
        .groupBy("feature_no")
        .agg(
            F.expr(f"array({cumulative_counts_sql}) AS new_at_or_below"),
            F.count("*").alias("new_values"),
        )
    )

    def bin_proportions_sql(cumulative: str, total: str) -> str:
        upper = f"array_append({cumulative}, {total})"
        lower = f"array_prepend({cumulative}, 0L)"
        return f"zip_with({upper}, {lower}, (a, b) -> (a - b + 0.5D) / ({total} + {bins / 2}D))"

    current_dist = bin_proportions_sql("new_at_or_below", "new_values")
    baseline_dist = bin_proportions_sql("at_or_below", "finite_values")
    psi_terms = f"zip_with({current_dist}, {baseline_dist}, (now, past) -> (now - past) * ln(now / past))"
    return (
        fill_missing_features(baseline_bins, features)
        .join(current_bins, "feature_no", "left")
        .select(
            feature_name(features).alias("feature"),
            F.expr("nvl(finite_values, 0) AS old_values"),
            F.expr("nvl(new_values, 0) AS new_values"),
            F.expr(f"aggregate({psi_terms}, 0D, (total, term) -> total + term) AS psi"),
        )
    )
