"""Single-pass means, covariances and correlations for many columns.

Each task reduces its partition to a count, a mean vector and a co-moment matrix. These summaries
can be merged without the precision loss of raw sums of products (Chan, Golub and LeVeque, 1979).
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import reduce
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txnrisk.functions.numbers import quoted
from txnrisk.sources.tables import create_small_dataframe

_SUMMARY_SCHEMA = "rows bigint, means array<double>, products array<double>"
# Pre-aggregate partition summaries into this many groups, so the driver does not collect them all.
_MERGE_GROUPS = 64

Summary = tuple[int, np.ndarray, np.ndarray]


def _summarize_batch(batch: pa.RecordBatch) -> Summary:
    values = np.column_stack([column.to_numpy() for column in batch.columns])
    # Subtract the first row so that constant columns have exactly zero variance.
    shifted = values - values[0]
    shifted_means = shifted.mean(axis=0)
    centred = shifted - shifted_means
    return len(values), values[0] + shifted_means, centred.T @ centred


def _merge_summaries(left: Summary, right: Summary) -> Summary:
    num_rows = left[0] + right[0]
    delta = right[1] - left[1]
    weight = right[0] / num_rows
    return (
        num_rows,
        left[1] + delta * weight,
        left[2] + right[2] + np.outer(delta, delta) * (left[0] * weight),
    )


def _to_table(summaries: Iterable[Summary]) -> pa.Table:
    num_rows, means, comoments = reduce(_merge_summaries, summaries)
    return pa.table(
        {"rows": [num_rows], "means": [means], "products": [comoments.ravel()]}
    )


def _from_table(table: pa.Table) -> Iterator[Summary]:
    for row in table.to_pylist():
        num_cols = len(row["means"])
        yield row["rows"], np.array(row["means"]), np.reshape(
            row["products"], (num_cols, num_cols)
        )


def _summarize_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    summaries = [_summarize_batch(batch) for batch in batches if batch.num_rows]
    if summaries:
        yield from _to_table(summaries).to_batches()


def _merge_group(table: pa.Table) -> pa.Table:
    return _to_table(_from_table(table))


@dataclass(frozen=True)
class CovarianceStats:
    """Row count, means and sample covariance matrix for a set of columns."""

    rows: int
    means: np.ndarray
    covariance: np.ndarray

    @property
    def deviations(self) -> np.ndarray:
        return np.sqrt(np.diag(self.covariance))

    @property
    def correlation(self) -> np.ndarray:
        """Pearson correlation matrix, with NaN for entries involving a constant column."""
        stddevs = np.where(self.deviations > 0, self.deviations, np.nan)
        return np.clip(self.covariance / stddevs / stddevs[:, None], -1, 1)


def compute_covariance(df: DataFrame, columns: Sequence[str]) -> CovarianceStats:
    """Compute covariance statistics for columns that contain only finite values.

    With fewer than two rows, all columns are treated as constant.
    """
    summary_table = (
        df.selectExpr(
            *(f"double({quoted(name)}) AS {quoted(name)}" for name in columns)
        )
        .mapInArrow(_summarize_partition, _SUMMARY_SCHEMA)
        .withColumn("group", F.spark_partition_id() % _MERGE_GROUPS)
        .groupBy("group")
        .applyInArrow(_merge_group, _SUMMARY_SCHEMA)
        .toArrow()
    )
    if not summary_table.num_rows:
        return CovarianceStats(
            0, np.zeros(len(columns)), np.zeros((len(columns), len(columns)))
        )
    num_rows, means, comoments = reduce(_merge_summaries, _from_table(summary_table))
    return CovarianceStats(num_rows, means, comoments / max(num_rows - 1, 1))


def compute_correlations(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return the Pearson correlation of each column pair, or null if either column is constant."""
    matrix = compute_covariance(df, columns).correlation
    pairs = [
        (
            columns[a],
            columns[b],
            None if np.isnan(matrix[a, b]) else float(matrix[a, b]),
        )
        for a, b in combinations(range(len(columns)), 2)
    ]
    return create_small_dataframe(
        df.sparkSession, pairs, "column_a string, column_b string, correlation double"
    )
