"""Count the units in a corpus and sum per-unit model values for each text.

A unit is a word or a byte in its context. A model has one row per distinct unit, so it grows with
the corpus and cannot be broadcast, while shuffling one row per occurrence would be too expensive.
Texts are therefore grouped into blocks, units are deduplicated within each block, and a join
fetches only the model rows that each block needs.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F

from txnrisk.llm.batches import (
    slice_by_bytes,
    lengths_to_offsets,
    find_run_boundaries,
    rebatch_by_key,
)
from txnrisk.llm.text import utf8
from txnrisk.sources.workspace import broadcast_if_small

# Extracts at least one unit per text from a binary column, yielding one or more chunks. Each chunk
# is paired with the offsets of all texts within it.
UnitExtractor = Callable[[pa.Array], Iterator[tuple[pa.Array, np.ndarray]]]

_SLICE_BYTES = 3 << 20


def assign_blocks(docs: DataFrame, held_out: Column, block_bytes: int) -> DataFrame:
    """Assign each document a row key and a block.

    Returns ``row_key``, ``doc_id``, ``held_out``, ``text`` and ``block``. Materialise the result to
    keep the keys stable.
    """

    def add_block_ids(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first_block = TaskContext.get().partitionId() << 32
        byte_offset = 0
        for batch in batches:
            starts = byte_offset + lengths_to_offsets(
                pc.binary_length(batch["text"]).to_numpy() + 32
            )
            byte_offset = int(starts[-1])
            yield batch.append_column(
                "block", pa.array(first_block + starts[:-1] // block_bytes)
            )

    keyed_docs = docs.select(
        F.monotonically_increasing_id().alias("row_key"),
        F.col("doc_id").cast("long"),
        F.coalesce(held_out, F.lit(False)).alias("held_out"),
        utf8().alias("text"),
    )
    schema = "row_key long, doc_id long, held_out boolean, text binary, block long"
    return keyed_docs.mapInArrow(add_block_ids, schema)


def count_units(
    texts: DataFrame, extract_units: UnitExtractor, unit_type: str
) -> DataFrame:
    """Count occurrences in the training texts per ``block`` and ``unit``.

    Units that occur only in a block's held-out texts get a ``count`` of 0.
    """

    def count_slice(batch: pa.RecordBatch) -> Iterator[pa.Table]:
        for units, offsets in extract_units(batch["text"]):
            encoded = units.dictionary_encode()
            train_mask = np.repeat(
                ~batch["held_out"].to_numpy(zero_copy_only=False), np.diff(offsets)
            )
            counts = np.bincount(
                encoded.indices.to_numpy()[train_mask],
                minlength=len(encoded.dictionary),
            )
            yield pa.table({"unit": encoded.dictionary, "count": counts})

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_key(batches, "block"):
            for start, end in pairwise(find_run_boundaries(batch["block"].to_numpy())):
                slices = slice_by_bytes([batch.slice(start, end - start)], _SLICE_BYTES)
                partial_counts = pa.concat_tables(
                    chain.from_iterable(map(count_slice, slices))
                )
                by_unit = partial_counts.group_by("unit", use_threads=False)
                sums = by_unit.aggregate([("count", "sum")]).rename_columns(
                    {"count_sum": "count"}
                )
                block = pa.repeat(batch["block"][start], len(sums))
                yield from sums.select(["unit", "count"]).append_column(
                    "block", block
                ).to_batches()

    schema = f"unit {unit_type}, count long, block long"
    return texts.select("block", "held_out", "text").mapInArrow(count_partition, schema)


def aggregate_corpus_counts(counts: DataFrame) -> DataFrame:
    """Sum ``count`` per ``unit`` across all blocks."""
    return counts.groupBy("unit").agg(F.sum("count").alias("count"))


def sum_per_text(
    texts: DataFrame, counts: DataFrame, model: DataFrame, extract_units: UnitExtractor
) -> DataFrame:
    """Sum each double column of ``model`` over each text's units, keyed by ``row_key``."""
    value_cols = [name for name in model.columns if name != "unit"]

    def aggregate_block(block: pa.Table, lookup: pa.Table) -> pa.Table:
        model_units = lookup["unit"].combine_chunks()
        value_arrays = [lookup[name].to_numpy() for name in value_cols]
        results = []
        for batch in slice_by_bytes(block.to_batches(), _SLICE_BYTES):
            sums = np.zeros((len(value_cols), batch.num_rows))
            for units, offsets in extract_units(batch["text"]):
                indices = pc.index_in(units, model_units).to_numpy()
                nonempty = np.flatnonzero(np.diff(offsets))
                sums[:, nonempty] += [
                    np.add.reduceat(values[indices], offsets[nonempty])
                    for values in value_arrays
                ]
            results.append(
                pa.table([batch["row_key"], *sums], ["row_key", *value_cols])
            )
        return pa.concat_tables(results)

    # Blocks are large, so give each its own partition; hash partitioning would cause skew.
    partition_id = F.row_number().over(Window.orderBy("block")) - 1
    partition_map = broadcast_if_small(
        texts.select("block").distinct().withColumn("slot", partition_id)
    )
    num_partitions = max(partition_map.count(), 1)

    def group_by_block(df: DataFrame) -> GroupedData:
        keyed_df = (
            df.join(partition_map, "block")
            .withColumn("task", F.col("slot"))
            .drop("block", "slot")
        )
        return keyed_df.repartitionById(num_partitions, "task").groupBy("task")

    model_groups = group_by_block(counts.select("block", "unit").join(model, "unit"))
    text_groups = group_by_block(texts.select("block", "row_key", "text"))
    schema = ", ".join(["row_key long", *(f"{name} double" for name in value_cols)])
    return text_groups.cogroup(model_groups).applyInArrow(aggregate_block, schema)
