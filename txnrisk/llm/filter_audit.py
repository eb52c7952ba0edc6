"""Measure what each filter in a chain removes under every ordering, in one pass over the texts.

Each document is reduced to a bitmask of the filters it fails, and documents are counted by part
and mask. All filter subsets are then enumerated in Gray-code order. Each step toggles one filter
and updates the number of active filters each mask fails, along with the survivor count. Survivor
counts are stored for every subset, so any step of any ordering is the difference of two counts.
"""

from __future__ import annotations

import itertools
import json
import math
from collections.abc import Iterable, Iterator, Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from txnrisk.llm.scratch import stored
from txnrisk.llm.text import digest, utf8

MAX_FILTERS = 12
_MEASURES = ("documents", "good", "toxic")
_CELLS_PER_WALK = 1 << 16
_STEP_SCHEMA = (
    "array<struct<filter_order string, step int, filter_no int, before int, after int>>"
)


def compute_failure_masks(
    docs: DataFrame, filters: Mapping[str, Column | None], part: Column
) -> DataFrame:
    """Return ``doc_id``, ``part`` and a ``mask`` with bit i set if the row fails filter i.

    Each filter is a failure condition; rows pass when it evaluates to null. ``None`` denotes the
    exact-duplicate filter, which a row fails if a row with a smaller id, in any part, has the same
    ``text``. Rows tied for the smallest id all pass, as do rows with a null id. Null and empty
    texts are duplicates of each other, and a null part becomes the empty string.
    """

    def build_mask(conditions: Iterable[Column | None]) -> Column:
        indexed = ((i, cond) for i, cond in enumerate(conditions) if cond is not None)
        return sum((F.when(cond, 1 << i).otherwise(0) for i, cond in indexed), F.lit(0))

    base_cols = [
        F.col("doc_id").cast("long"),
        F.nvl(part.cast("string"), F.lit("")).alias("part"),
        build_mask(filters.values()).alias("mask"),
    ]
    if all(cond is not None for cond in filters.values()):
        return docs.select(*base_cols)

    hashed = stored(docs.select(*base_cols, digest(utf8()).alias("text_key")))
    # Include the id in the join key to avoid skew from heavily duplicated texts.
    min_ids = hashed.groupBy("text_key").agg(F.min("doc_id").alias("doc_id"))
    flagged = hashed.withColumn("key", F.struct("text_key", "doc_id")).join(
        min_ids.selectExpr("(text_key, doc_id) AS key", "true AS is_first"),
        "key",
        "left",
    )
    is_duplicate = F.isnull("is_first") & F.isnotnull("doc_id")
    duplicate_mask = build_mask(
        is_duplicate if cond is None else None for cond in filters.values()
    )
    return flagged.select(
        "doc_id", "part", (F.col("mask") + duplicate_mask).alias("mask")
    )


def count_by_mask(masks: DataFrame, labels: DataFrame) -> DataFrame:
    """Count total ``documents`` and ``good`` and ``toxic`` documents by ``part`` and ``mask``.

    A document is good if any of its ``labels`` has ``quality`` 1, and toxic if any has ``toxic`` 1.
    Duplicate documents count once per occurrence; duplicate labels count only once.
    """
    doc_labels = (
        labels.filter("quality = 1 OR toxic = 1")
        .groupBy("doc_id")
        .agg(F.expr("any(quality = 1) AS good"), F.expr("any(toxic = 1) AS toxic"))
    )
    return (
        masks.join(doc_labels, "doc_id", "left")
        .groupBy("part", "mask")
        .agg(
            F.count("*").alias("documents"),
            *(F.count_if(name).alias(name) for name in _MEASURES[1:]),
        )
    )


def gray_code_walk(counts: np.ndarray) -> np.ndarray:
    """Convert counts by failure mask (last axis) to survivor counts by active filter subset."""
    masks = np.arange(counts.shape[-1])
    active_failures = np.zeros(len(masks), np.int64)
    survivors = counts.sum(axis=-1)
    survivors_by_subset = np.empty_like(counts)
    subset = 0
    survivors_by_subset[..., subset] = survivors
    for step in range(1, len(masks)):
        toggled_bit = step & -step
        subset ^= toggled_bit
        fails_filter = (masks & toggled_bit) > 0
        if subset & toggled_bit:
            survivors -= counts[..., fails_filter & (active_failures == 0)].sum(axis=-1)
            active_failures += fails_filter
        else:
            active_failures -= fails_filter
            survivors += counts[..., fails_filter & (active_failures == 0)].sum(axis=-1)
        survivors_by_subset[..., subset] = survivors
    return survivors_by_subset


def count_subset_survivors(mask_counts: DataFrame, n_filters: int) -> DataFrame:
    """Count survivors by subset, as ``documents``, ``good`` and ``toxic`` arrays per ``part``."""
    if not 1 <= n_filters <= MAX_FILTERS:
        raise ValueError(f"An audit takes 1 to {MAX_FILTERS} filters, not {n_filters}")
    n_subsets = 1 << n_filters
    parts_per_chunk = _CELLS_PER_WALK // n_subsets

    def count_chunk_survivors(batch: pa.RecordBatch) -> pa.RecordBatch:
        entries = batch["cells"].flatten()
        part_idx = np.repeat(np.arange(batch.num_rows), batch["cells"].value_lengths())
        counts = np.zeros((len(_MEASURES), batch.num_rows, n_subsets), np.int64)
        counts[:, part_idx, entries.field("mask")] = [
            entries.field(name) for name in _MEASURES
        ]
        offsets = np.arange(batch.num_rows + 1) * n_subsets
        survivors = (
            pa.ListArray.from_arrays(offsets, x.ravel()) for x in gray_code_walk(counts)
        )
        return pa.record_batch([batch["part"], *survivors], ["part", *_MEASURES])

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, parts_per_chunk):
                yield count_chunk_survivors(batch.slice(start, parts_per_chunk))

    # The list is bounded: a part has at most one entry per subset, regardless of document count.
    parts = mask_counts.groupBy("part").agg(
        F.collect_list(F.struct("mask", *_MEASURES)).alias("cells")
    )
    schema = ", ".join(["part string", *(f"{name} array<long>" for name in _MEASURES)])
    return parts.mapInArrow(process_batches, schema)


def _build_steps_array(
    names: Sequence[str], orders: Iterable[Sequence[str]], separator: str
) -> Column:
    """Build an array of every step in ``orders``, with the active subsets before and after it."""
    steps = []
    for order in orders:
        active_mask = 0
        for step, filter_no in enumerate(map(names.index, order), start=1):
            previous_mask = active_mask
            active_mask = active_mask | 1 << filter_no
            steps.append(
                {
                    "filter_order": separator.join(order),
                    "step": step,
                    "filter_no": filter_no,
                    "before": previous_mask,
                    "after": active_mask,
                }
            )
    return F.from_json(F.lit(json.dumps(steps)), _STEP_SCHEMA)


def _sum_removals_over_orders(n_filters: int) -> Column:
    """Sum each filter's removals over all orderings, using unnormalized Shapley weights."""
    weights_by_size = ", ".join(
        f"{math.factorial(size) * math.factorial(n_filters - 1 - size)}L"
        for size in range(n_filters)
    )
    return F.expr(
        f"""
        transform(sequence(0, {n_filters - 1}), number -> aggregate(
            sequence(0, {(1 << n_filters) - 2}), 0L, (total, subset) ->
                total + array({weights_by_size})[bit_count(subset)]
                      * (documents[subset] - documents[subset | shiftleft(1, number)])))"""
    )


def compute_step_metrics(
    survivors: DataFrame,
    names: Sequence[str],
    orders: Iterable[Sequence[str]] | None = None,
    separator: str = "",
) -> DataFrame:
    """Compute the ``audit_filters`` step metrics from the output of ``count_subset_survivors``."""
    full_mask = (1 << len(names)) - 1
    filter_bit = "shiftleft(1, filter_no)"
    steps = _build_steps_array(
        names, itertools.permutations(names) if orders is None else orders, separator
    )
    with_shapley = survivors.withColumn(
        "shapley", _sum_removals_over_orders(len(names))
    )
    return with_shapley.select("*", F.inline(steps)).selectExpr(
        "part",
        "filter_order",
        "step",
        "documents[after] AS kept",
        "documents[before] - documents[after] AS removed",
        f"documents[0] - documents[{filter_bit}] - documents[before] + documents[after] AS redundant",
        f"documents[{full_mask} - {filter_bit}] - documents[{full_mask}] AS unique_fails",
        "good[before] - good[after] AS good_lost",
        "toxic[before] - toxic[after] AS toxic_lost",
        "shapley[filter_no] AS shapley",
    )


def audit_filters(
    docs: DataFrame,
    labels: DataFrame,
    filters: Mapping[str, Column | None],
    part: Column,
    orders: Iterable[Sequence[str]] | None = None,
    separator: str = "",
) -> DataFrame:
    """Return one row of metrics per ``part``, ``filter_order`` and ``step``, including zeros.

    ``kept`` counts documents remaining after the step and ``removed`` those dropped by it, of which
    ``good_lost`` are labelled good and ``toxic_lost`` toxic. ``redundant`` counts documents that
    fail the step's filter but were dropped earlier, and ``unique_fails`` those that fail only this
    filter. ``shapley`` is the filter's removals summed over all orderings, i.e. its Shapley value
    times the number of orderings. All orderings are returned by default; pass explicit ``orders``
    when there are more than seven filters.

    Texts of any length are read once, in full, and never shuffled. See ``compute_failure_masks``
    and ``count_by_mask`` for the handling of nulls, ties and duplicates. Columns not used by any
    filter are ignored, and empty input produces an empty result.
    """
    mask_counts = count_by_mask(compute_failure_masks(docs, filters, part), labels)
    return compute_step_metrics(
        count_subset_survivors(mask_counts, len(filters)),
        list(filters),
        orders,
        separator,
    )
