"""Deduplication of redelivered stream events."""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame


def _deduplicate_within_batches(
    keys: list[str], batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        indexed_keys = pa.table(batch.select(keys)).append_column(
            "row", [np.arange(batch.num_rows)]
        )
        first_indices = indexed_keys.group_by(keys, use_threads=False).aggregate(
            [("row", "min")]
        )["row_min"]
        yield (
            batch
            if len(first_indices) == batch.num_rows
            else batch.take(first_indices.to_numpy())
        )


def deduplicate_events(
    df: DataFrame,
    keys: Sequence[str],
    horizon: str | None = None,
    event_time_col: str = "received_at",
) -> DataFrame:
    """Return one row per key, by default with no time limit. Rows sharing a key must be identical.

    For streams, ``horizon`` (e.g. ``'30 days'``) sets a watermark delay on ``event_time_col``.
    The watermark expires the state of old keys and drops late rows.

    Streaming ``dropDuplicates`` has no map-side aggregation, so a retry storm would shuffle all
    duplicates of a row to one task. To limit this skew, each Arrow batch is deduplicated first.
    """
    keys = list(keys)
    if not df.isStreaming:
        return df.dropDuplicates(keys)
    locally_deduplicated_df = df.mapInArrow(
        partial(_deduplicate_within_batches, keys), df.schema
    )
    if horizon is None:
        return locally_deduplicated_df.dropDuplicates(keys)
    return locally_deduplicated_df.withWatermark(
        event_time_col, horizon
    ).dropDuplicatesWithinWatermark(keys)
