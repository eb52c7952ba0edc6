"""Feature engineering for raw transactions, shared by training, scoring and streaming."""

from __future__ import annotations

from collections.abc import Collection, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from txnrisk.columns import IDENTIFIERS, LABEL
from txnrisk.functions import clock
from txnrisk.functions.amounts import amount_log
from txnrisk.functions.numbers import all_finite, double_array, literal, quoted
from txnrisk.functions.rates import is_labelled
from txnrisk.operators import cleaning


@dataclass(frozen=True)
class FeatureOptions:
    """Opt-in feature corrections. Use the same options for training and scoring."""

    recover_text_times: bool = False
    """Parse string times such as ``1.47e+05`` so that their rows are not dropped."""

    true_weekend: bool = False
    """Derive the weekend flag from the day of the week instead of leaving it at 0."""


def prepare_features(
    raw: DataFrame, options: FeatureOptions = FeatureOptions()
) -> DataFrame:
    """Coerce column types and add ``amount_log``, ``time_seconds`` and ``is_weekend_approx``.

    No rows are dropped: unparsable values become null.
    """
    repaired_df = cleaning.coerce_numeric(cleaning.normalize_names(raw))
    seconds = cleaning.time_seconds(repaired_df, options.recover_text_times)
    weekend_fn = clock.is_weekend if options.true_weekend else clock.is_weekend_approx
    return repaired_df.withColumns(
        {
            "amount_log": amount_log(F.col("amount")),
            "time_seconds": seconds,
            "is_weekend_approx": weekend_fn(seconds),
        }
    ).drop("time")


def feature_columns(prepared: DataFrame, exclude: Collection[str] = ()) -> list[str]:
    """Return columns in schema order, omitting the label, ids and ``exclude`` (case-insensitive)."""
    reserved = {name.lower() for name in (LABEL, *IDENTIFIERS, *exclude)}
    return [name for name in prepared.columns if name.lower() not in reserved]


def is_scorable(features: Sequence[str]) -> Column:
    """True if all features are finite. A single infinity would corrupt the scaler for every row."""
    return F.expr(all_finite(features))


def is_usable(features: Sequence[str]) -> Column:
    """True if the row is valid for training: it is scorable and its label is 0 or 1."""
    return is_labelled() & is_scorable(features)


def usable_rows(prepared: DataFrame) -> DataFrame:
    """Return the rows that are valid for training."""
    return prepared.filter(is_usable(feature_columns(prepared)))


def is_complete(features: Sequence[str]) -> Column:
    """True if no feature is null or NaN. Infinite values are allowed."""
    condition = " AND ".join(
        f"NOT isnan(nvl({quoted(name)}, double('nan')))" for name in features
    )
    return F.expr(condition)


def feature_vector(features: Sequence[str]) -> Column:
    """Combine the features into an array of doubles."""
    return F.expr(double_array(features))


def assemble_features(prepared: DataFrame, output_col: str = "features") -> DataFrame:
    """Add the feature array, dropping rows with a null or NaN feature."""
    features = feature_columns(prepared)
    return prepared.filter(is_complete(features)).withColumn(
        output_col, feature_vector(features)
    )


def melt(df: DataFrame, features: Sequence[str], keep: Sequence[str] = ()) -> DataFrame:
    """Unpivot the features to long format, with a 1-based ``feature_no`` and a ``value``.

    Grouping by ``feature_no`` profiles all features in one scan and keeps the generated code small.
    """
    exploded_df = df.selectExpr(
        *keep, f"posexplode({double_array(features)}) AS (position, value)"
    )
    return exploded_df.selectExpr(*keep, "position + 1 AS feature_no", "value")


def feature_name(features: Sequence[str], index_col: str = "feature_no") -> Column:
    """Look up the feature name for the 1-based index in ``index_col``."""
    return F.expr(f"elt({index_col}, {', '.join(literal(name) for name in features)})")


def fill_missing_features(df: DataFrame, features: Sequence[str]) -> DataFrame:
    """Add a null-filled row for each ``feature_no`` missing from ``df``."""
    index_df = df.sparkSession.range(1, len(features) + 1, numPartitions=1)
    return index_df.selectExpr("int(id) AS feature_no").join(df, "feature_no", "left")
