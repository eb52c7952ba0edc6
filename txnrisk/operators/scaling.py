"""Feature scaling to unit standard deviation."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import batched

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from txnrisk.columns import LABEL
from txnrisk.functions.numbers import literal, quoted
from txnrisk.operators.features import feature_name, melt

# Each feature needs eight aggregation buffer fields, and whole-stage codegen supports up to 100.
_FEATURES_PER_GROUP = 11


def exact_mean(value: str) -> Column:
    """Aggregate the mean, with no floating-point error for a constant column."""
    return F.expr(f"if(min({value}) = max({value}), min({value}), avg({value}))")


def exact_std(value: str) -> Column:
    """Aggregate the sample standard deviation: 0 if constant, null for fewer than two values.

    Merging partial aggregates can give a constant column a standard deviation near 1e-17, and
    dividing by that would produce extremely large scaled values.
    """
    is_constant = f"min({value}) = max({value}) AND count({value}) > 1"
    return F.expr(f"if({is_constant}, 0D, stddev_samp({value}))")


def compute_feature_moments(df: DataFrame, features: Sequence[str]) -> DataFrame:
    """Compute the row count, mean and sample standard deviation of each feature in one pass."""
    return (
        melt(df, features)
        .groupBy("feature_no")
        .agg(
            F.count("*").alias("txns"),
            exact_mean("value").alias("mean"),
            F.coalesce(exact_std("value"), F.lit(0.0)).alias("std"),
        )
        .select(
            feature_name(features).alias("feature"), "feature_no", "txns", "mean", "std"
        )
    )


@dataclass(frozen=True)
class Scaler:
    """Per-feature means and standard deviations, and the number of rows they were fitted on."""

    features: tuple[str, ...]
    means: tuple[float, ...]
    deviations: tuple[float, ...]
    rows: int

    def scaled(self, center: bool = False) -> Column:
        """Return the feature array scaled to unit standard deviation, optionally mean-centred.

        Zero-variance features become 0.
        """
        scaled_exprs = []
        for name, mean, std in zip(self.features, self.means, self.deviations):
            value = f"({quoted(name)} - {literal(mean)})" if center else quoted(name)
            scaled_exprs.append(f"{value} * {literal(1 / std)}" if std > 0 else "0D")
        return F.expr(f"array({', '.join(scaled_exprs)})")


def _compute_grouped_moments(df: DataFrame, features: Sequence[str]) -> DataFrame:
    """Like :func:`compute_feature_moments`, with ``means`` and ``stds`` arrays per feature group.

    Each row needs one aggregation buffer lookup per group instead of one per feature. The last
    group is padded with nulls.
    """
    padded_cols = [
        *map(quoted, features),
        *["NULL"] * (-len(features) % _FEATURES_PER_GROUP),
    ]
    groups = list(
        batched((f"double({value})" for value in padded_cols), _FEATURES_PER_GROUP)
    )
    stack_args = ", ".join(
        f"{group_no}, {', '.join(group)}" for group_no, group in enumerate(groups)
    )
    value_cols = [f"value_{index}" for index in range(_FEATURES_PER_GROUP)]
    return (
        df.selectExpr(
            f"stack({len(groups)}, {stack_args}) AS (group_no, {', '.join(value_cols)})"
        )
        .groupBy("group_no")
        .agg(
            F.count("*").alias("txns"),
            F.array(*map(exact_mean, value_cols)).alias("means"),
            F.array(
                *(F.coalesce(exact_std(name), F.lit(0.0)) for name in value_cols)
            ).alias("stds"),
        )
    )


def fit_scaler(df: DataFrame, features: Sequence[str]) -> Scaler:
    """Fit a scaler to rows whose features are all finite."""
    moments = sorted(
        _compute_grouped_moments(df, features).collect(), key=lambda row: row.group_no
    )
    if not moments:
        zeros = (0.0,) * len(features)
        return Scaler(tuple(features), zeros, zeros, rows=0)
    return Scaler(
        features=tuple(features),
        means=tuple(mean for row in moments for mean in row.means)[: len(features)],
        deviations=tuple(std for row in moments for std in row.stds)[: len(features)],
        rows=moments[0].txns,
    )


def fit_scaler_and_count_frauds(
    usable: DataFrame, features: Sequence[str]
) -> tuple[Scaler, int]:
    """Fit a scaler to usable rows and count the frauds in the same pass."""
    stats = fit_scaler(usable, [*features, LABEL])
    scaler = Scaler(
        tuple(features), stats.means[:-1], stats.deviations[:-1], stats.rows
    )
    return scaler, round(stats.means[-1] * stats.rows)
