"""Interleave sources by target weight, preserving their proportions throughout the mix.

The mix is a sequence of equal-sized slots. Slot ``i`` is assigned to the source whose cumulative
share interval contains ``frac(i * golden ratio)``. This low-discrepancy sequence keeps any run of
slots within a few slots of each source's share. Each source's documents are reshuffled every epoch,
concatenated up to its target and split into slot-sized blocks; its n-th block fills its n-th slot.
The few unassigned blocks are appended at the end, so even the smallest source is included.

Ranks and positions use range-partitioned running totals, so no source is forced into a single task.
"""

from __future__ import annotations

import itertools
import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from fractions import Fraction

from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txnrisk.llm.scratch import stored
from txnrisk.llm.text import WORD_PATTERN, text_or_empty
from txnrisk.operators.ordering import add_running_totals
from txnrisk.sources.tables import create_small_dataframe

MAX_SOURCES = 100_000
# Decimal arithmetic keeps the fraction exact for any slot number.
_GOLDEN_POINT = "double(cast(slot + 1 AS decimal(19, 0)) * 0.618033988749894848BD % 1)"

Weights = Mapping[str | None, float] | Sequence[float]


@dataclass(frozen=True)
class Mix:
    """A source mix: how much of each row is sampled (``documents``) and its placement (``schedule``).

    ``documents``: ``row_key``, ``document`` (a struct of the pass-through columns), ``size``,
    ``source_size``, ``target``, ``taken``, and ``turns``, a sorted array with the starting ``slot``
    and ``offset`` and the sampled ``length`` for each epoch in which the document appears.
    ``schedule``: ``slot``, ``offset`` within the slot, ``row_key``, ``epoch``, and ``start`` and
    ``length`` within the document, in words.
    """

    documents: DataFrame
    schedule: DataFrame
    block_words: int

    def whole_documents(self) -> DataFrame:
        """Return pass-through columns in mix order for each occurrence at least half sampled."""
        occurrences = self.documents.select("document", "size", F.inline("turns"))
        return (
            occurrences.filter("2 * length >= size")
            .orderBy("slot", "offset")
            .select("document.*")
        )


def compute_capped_targets(
    sizes: Sequence[int], weights: Sequence[float], max_epochs: int
) -> list[float]:
    """Allocate the total size by weight, redistributing any excess over ``max_epochs`` per source."""
    targets = [Fraction(0)] * len(sizes)
    positive_weights = {
        source: Fraction(weight) for source, weight in enumerate(weights) if weight > 0
    }
    words_left = Fraction(sum(sizes))
    weight_left = sum(positive_weights.values())
    for source in sorted(
        positive_weights, key=lambda source: sizes[source] / positive_weights[source]
    ):
        targets[source] = min(
            max_epochs * sizes[source],
            words_left * positive_weights[source] / weight_left,
        )
        words_left -= targets[source]
        weight_left -= positive_weights[source]
    return [float(target) for target in targets]


def build_golden_ratio_schedule(
    spark: SparkSession, targets: Sequence[float], block_words: int
) -> DataFrame:
    """Assign each ``slot`` a ``source_no`` (index into ``targets``) and per-source ``block_no``."""
    active_sources = [source for source, target in enumerate(targets) if target > 0]
    total_words = math.fsum(targets)
    cumulative_shares = itertools.accumulate(
        targets[source] / total_words for source in active_sources[:-1]
    )
    # The points lie in [0, 1), so bucket 0 stays empty; Bucketizer needs at least two buckets.
    bucketizer = Bucketizer(
        splits=[-1.0, 0.0, *cumulative_shares, 2.0],
        inputCol="point",
        outputCol="bucket",
    )
    slot_ids = spark.range(math.ceil(total_words / block_words)).selectExpr(
        "id AS slot"
    )
    slots = bucketizer.transform(slot_ids.withColumn("point", F.expr(_GOLDEN_POINT)))
    buckets = create_small_dataframe(
        spark, enumerate(active_sources, 1), "bucket double, source_no int"
    )
    slots = slots.join(F.broadcast(buckets), "bucket").selectExpr(
        "slot", "source_no", "1L AS n"
    )
    ranked = add_running_totals(slots, ["source_no"], [F.col("slot")], ["n"])
    return ranked.selectExpr("slot", "source_no", "n_running - 1 AS block_no")


def _append_remaining_slots(
    slots: DataFrame, quotas: Sequence[int], block_words: int
) -> DataFrame:
    """Append slots for the blocks each source still needs to meet its quota."""
    slot_counts = dict(slots.groupBy("source_no").count().collect())
    next_slot = sum(slot_counts.values())
    missing_ranges = []
    for source, quota in enumerate(quotas):
        n_assigned = slot_counts.get(source, 0)
        n_required = math.ceil(Fraction(quota, block_words))
        if n_assigned < n_required:
            missing_ranges.append(
                (source, next_slot - n_assigned, n_assigned, n_required - 1)
            )
            next_slot += n_required - n_assigned
    extra_slots = create_small_dataframe(
        slots.sparkSession,
        missing_ranges,
        "source_no int, shift long, first long, last long",
    ).withColumn("block_no", F.explode(F.sequence("first", "last")))
    return slots.union(
        extra_slots.selectExpr("shift + block_no AS slot", "source_no", "block_no")
    )


def _blocks(docs: DataFrame, block_words: int, seed: int) -> DataFrame:
    """Return each document's span in each block of its source's shuffled epochs, up to ``quota``."""
    epochs = docs.filter("size > 0 AND quota > 0").selectExpr(
        "source_no",
        "row_key",
        "size",
        "identity",
        "quota",
        "explode(sequence(0, int((quota - 1) div source_size))) AS epoch",
    )
    epochs = epochs.withColumn("identity", F.xxhash64("identity", "epoch", F.lit(seed)))
    sort_keys = [F.col("epoch"), F.col("identity"), F.col("row_key")]
    spans = (
        add_running_totals(epochs, ["source_no"], sort_keys, ["size"])
        .selectExpr(
            "source_no",
            "row_key",
            "epoch",
            "size_running - size AS first",
            "least(size_running, quota) AS end",
        )
        .filter("first < end")
    )
    block_no_expr = f"explode(sequence(first div {block_words}, (end - 1) div {block_words})) AS block_no"
    block_start = F.col("block_no") * block_words
    span_start = F.greatest("first", block_start)
    return spans.selectExpr("*", block_no_expr).select(
        "source_no",
        "block_no",
        (span_start - block_start).alias("offset"),
        "row_key",
        "epoch",
        (span_start - F.col("first")).alias("start"),
        (F.least("end", block_start + block_words) - span_start).alias("length"),
    )


def _compute_source_targets(
    docs: DataFrame, weights: Weights, max_epochs: int
) -> list[tuple]:
    """Return (source, size, target) tuples, sorted by source in code-point order, nulls last."""
    sizes = dict(
        docs.groupBy("source").agg(F.sum("size")).limit(MAX_SOURCES + 1).collect()
    )
    if len(sizes) > MAX_SOURCES:
        raise ValueError(f"More than {MAX_SOURCES} sources; mix by a coarser column")
    names = sorted(sizes, key=lambda name: (name is None, name))
    if isinstance(weights, Mapping):
        source_weights = [weights.get(name, 0) for name in names]
    else:
        source_weights = list(itertools.islice(itertools.cycle(weights), len(names)))
    source_sizes = [sizes[name] for name in names]
    return list(
        zip(
            names,
            source_sizes,
            compute_capped_targets(source_sizes, source_weights, max_epochs),
        )
    )


def mix_sources(
    docs: DataFrame,
    weights: Weights,
    carry: Sequence[str] = ("doc_id",),
    max_epochs: int = 3,
    block_words: int = 1024,
    seed: int = 42,
) -> Mix:
    """Build a mix with the word count of ``docs``, allocated across ``source`` values by weight.

    ``weights`` maps sources to weights (default 0), or is a sequence cycled over the sources in
    code-point order, nulls last. No source is read more than ``max_epochs`` times. Every source,
    however small, meets its target to the nearest word: its last block may be partial and end
    mid-document, and any later slots assigned to it stay empty. Each slot holds ``block_words``
    words, regardless of corpus size.

    Null is treated as its own source. Null or empty texts have size 0 and are not sampled; long
    texts span several blocks. Duplicate rows and rows with a null ``doc_id`` count as separate
    documents; rows with the same id and text are adjacent in each epoch of their source.
    Only the ``carry`` columns are passed through, nested in a struct to avoid name collisions.
    Empty input produces an empty mix, and the result is deterministic.
    """
    spark = docs.sparkSession
    keyed_docs = stored(
        docs.select(
            F.monotonically_increasing_id().alias("row_key"),
            F.struct(*(docs[f"`{name}`"] for name in carry)).alias("document"),
            F.col("source").cast("string"),
            F.regexp_count(text_or_empty(), F.lit(WORD_PATTERN))
            .cast("long")
            .alias("size"),
            F.xxhash64("doc_id", "text").alias("identity"),
        )
    )
    sources = _compute_source_targets(keyed_docs, weights, max_epochs)
    targets = [target for _, _, target in sources]
    quotas = [round(target) for target in targets]
    source_lookup = create_small_dataframe(
        spark,
        (
            (source_no, *source, quotas[source_no])
            for source_no, source in enumerate(sources)
        ),
        "source_no int, name string, source_size long, target double, quota long",
    )
    keyed_docs = keyed_docs.join(
        F.broadcast(source_lookup), F.col("source").eqNullSafe(F.col("name"))
    )

    slots = _append_remaining_slots(
        build_golden_ratio_schedule(spark, targets, block_words), quotas, block_words
    )
    schedule = _blocks(keyed_docs, block_words, seed).join(
        slots, ["source_no", "block_no"]
    )
    schedule = schedule.select("slot", "offset", "row_key", "epoch", "start", "length")
    doc_usage = (
        schedule.groupBy("row_key", "epoch")
        .agg(F.expr("min((slot, offset)) AS first"), F.sum("length").alias("length"))
        .groupBy("row_key")
        .agg(
            F.sum("length").alias("taken"),
            F.expr(
                "sort_array(collect_list((first.slot, first.offset, length))) AS turns"
            ),
        )
    )
    documents = keyed_docs.join(doc_usage, "row_key", "left").selectExpr(
        "row_key",
        "document",
        "size",
        "source_size",
        "target",
        "nvl(taken, 0) AS taken",
        "nvl(turns, array()) AS turns",
    )
    return Mix(documents, schedule, block_words)
