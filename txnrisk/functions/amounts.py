"""Column expressions for payment amounts."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Lower bounds of the dashboard's amount ranges.
BAND_EDGES = (10, 50, 100, 500)


def amount_log(amount: Column) -> Column:
    """Return the natural log of the amount, or 0.0 if it is null, zero or negative."""
    return F.coalesce(F.log(amount), F.lit(0.0))


def positive_amount_or_null(amount: Column) -> Column:
    """Return the amount if it is finite and positive, otherwise null.

    This excludes refunds and invalid values from sums.
    """
    return F.when((amount > 0) & (amount < math.inf), amount)


def sum_positive_amounts(amount: Column) -> Column:
    """Return the aggregate sum of finite, positive amounts, or 0.0 if there are none."""
    return F.coalesce(F.sum(positive_amount_or_null(amount)), F.lit(0.0))


def amount_band(amount: Column, edges: Sequence[float] = BAND_EDGES) -> Column:
    """Return the amount's range label (lower bound inclusive), or null if it is not finite."""
    band = F.when(amount < edges[0], f"under {edges[0]}")
    for lower, upper in zip(edges, edges[1:]):
        band = band.when(amount < upper, f"{lower}-{upper}")
    return F.when(F.abs(amount) < math.inf, band.otherwise(f"{edges[-1]}+"))
