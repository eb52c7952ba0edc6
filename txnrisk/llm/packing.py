"""Pack examples into training sequences under token, segment and loss token limits.

Each sequence is a bin with a capacity in those three dimensions. Bins are filled using the
dot-product heuristic for vector bin packing (Panigrahy et al., 2011): among the segments that
still fit, pick the one whose demand has the largest dot product with the remaining capacity.

Each task packs its own partition in pools of bounded size, so no shuffle is needed. Rows may
carry a position in the training order, which the sequences preserve across pools.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from txnrisk.llm.batches import (
    build_binary_column,
    slice_by_bytes,
    lengths_to_offsets,
    find_run_boundaries,
)
from txnrisk.llm.text import utf8
from txnrisk.llm.tokenizing import ID_TYPE, EncodeFn, broadcast_encoder, append_eos_ids
from txnrisk.sources import files

_SCHEMA = (
    "sequence_id long, position long, n_tokens long, ids binary, segments array<struct<"
    "doc_id long, doc_tokens long, start long, length long, loss_tokens long, offset long>>"
)


class Limits(NamedTuple):
    """Maximum number of tokens, segments and loss tokens per sequence."""

    tokens: int = 1024
    segments: int = 64
    loss_tokens: int = 1024


def pack_by_dot_product(demands: np.ndarray, limits: Limits) -> list[list[int]]:
    """Pack (tokens, segments, loss tokens) demands into bins and return each bin's row indices.

    Every demand must fit in an empty bin. Each dimension is weighted by the number of bins it
    would fill on its own, so the most constrained dimension has the highest weight.
    """
    capacity = np.array(limits)
    is_full = (demands[:, :2] == capacity[:2]).any(axis=1)
    bins = [[row] for row in np.flatnonzero(is_full).tolist()]
    rows = np.flatnonzero(~is_full)

    # Segments with the same demand are interchangeable, so score each distinct demand once.
    unique_demands, inverse, counts = np.unique(
        demands[rows], axis=0, return_inverse=True, return_counts=True
    )
    queue = rows[np.argsort(inverse, kind="stable")]
    queue_starts = lengths_to_offsets(counts)
    weighted_demands = (
        unique_demands * demands[rows].sum(axis=0) / capacity.astype(float) ** 3
    )
    tokens, _, loss_tokens = np.ascontiguousarray(unique_demands.T)
    while counts.any():
        remaining, bin_rows = capacity.copy(), []
        while remaining[1]:
            fits = (
                (counts > 0) & (tokens <= remaining[0]) & (loss_tokens <= remaining[2])
            )
            if not fits.any():
                break
            best_idx = np.where(fits, weighted_demands @ remaining, -1).argmax()
            counts[best_idx] -= 1
            bin_rows.append(int(queue[queue_starts[best_idx] + counts[best_idx]]))
            remaining -= unique_demands[best_idx]
        bins.append(bin_rows)
    return bins


def _split_oversized_examples(
    lengths: np.ndarray, prompt_lengths: np.ndarray, limits: Limits
) -> np.ndarray:
    """Return (example, start, length, loss tokens) segments, splitting only oversized examples."""
    segments = []
    for example_idx, (n_tokens, prompt_length) in enumerate(
        zip(lengths.tolist(), prompt_lengths.tolist())
    ):
        start = 0
        while start < n_tokens:
            remaining_prompt = max(prompt_length - start, 0)
            length = min(
                n_tokens - start, limits.tokens, remaining_prompt + limits.loss_tokens
            )
            segments.append(
                (example_idx, start, length, max(length - remaining_prompt, 0))
            )
            start += length
    return np.array(segments, np.int64)


def _encode_examples(batch: pa.RecordBatch, encode: EncodeFn, end_id: int):
    """Tokenize examples as prompt + text + EOS, returning token ids, offsets and prompt lengths."""
    ids, offsets = append_eos_ids(*encode(batch["text"]), end_id)
    prompt_ids, prompt_offsets = encode(batch["prompt"])
    prompt_lengths = np.diff(prompt_offsets)
    ids = np.insert(ids, np.repeat(offsets[:-1], prompt_lengths), prompt_ids)
    return ids, offsets + prompt_offsets, prompt_lengths


def _pack_pool(
    batch: pa.RecordBatch, encode: EncodeFn, end_id: int, limits: Limits, first_id: int
) -> pa.RecordBatch:
    ids, offsets, prompt_lengths = _encode_examples(batch, encode, end_id)
    segments = _split_oversized_examples(np.diff(offsets), prompt_lengths, limits)
    demands = np.column_stack(
        [segments[:, 2], np.ones(len(segments), np.int64), segments[:, 3]]
    )
    bins = sorted(pack_by_dot_product(demands, limits), key=min)

    example_idx, start, length, loss_tokens = segments[np.concatenate(bins)].T
    n_segments = np.array([len(bin_rows) for bin_rows in bins])
    bin_offsets = lengths_to_offsets(n_segments)
    token_offsets = lengths_to_offsets(length)
    n_tokens = np.diff(token_offsets[bin_offsets])
    offset = token_offsets[:-1] - np.repeat(token_offsets[bin_offsets[:-1]], n_segments)

    padded_offsets = lengths_to_offsets(
        np.where(n_tokens & (n_tokens - 1), limits.tokens, n_tokens)
    )
    packed = np.full(padded_offsets[-1], end_id, ID_TYPE)
    targets = np.repeat(padded_offsets[:-1], n_segments) + offset
    sources = offsets[example_idx] + start
    for target, source, size in zip(
        targets.tolist(), sources.tolist(), length.tolist()
    ):
        packed[target : target + size] = ids[source : source + size]

    segment_batch = pa.record_batch(
        {
            "doc_id": batch["doc_id"].take(example_idx),
            "doc_tokens": np.diff(offsets)[example_idx],
            "start": start,
            "length": length,
            "loss_tokens": loss_tokens,
            "offset": offset,
        }
    )
    return pa.record_batch(
        {
            "sequence_id": first_id + np.arange(len(bins)),
            "position": batch["position"].take(
                np.minimum.reduceat(example_idx, bin_offsets[:-1])
            ),
            "n_tokens": n_tokens,
            "ids": build_binary_column(packed, padded_offsets),
            "segments": pa.ListArray.from_arrays(
                bin_offsets, segment_batch.to_struct_array()
            ),
        }
    )


def _iter_pools(
    batches: Iterator[pa.RecordBatch], pool_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Yield batches of rows with consecutive positions and a bounded total text size."""
    for batch in slice_by_bytes(batches, pool_bytes):
        boundaries = find_run_boundaries(
            batch["position"].to_numpy() - np.arange(batch.num_rows)
        )
        for start, end in pairwise(boundaries):
            yield batch.slice(start, end - start)


def write_order_position(df: DataFrame) -> Column:
    """Return each row's position in the order in which Spark wrote a Parquet table.

    Scans assign files to partitions by size, so a sorted table's order can only be recovered from
    its part file numbers. Rows not read directly from such files are numbered in input order.
    """

    def parse_file_number(pattern: str) -> Column:
        digits = F.regexp_extract("_metadata.file_name", pattern, 1)
        return F.nvl(digits.try_cast("long"), F.lit(0))

    task_id = parse_file_number(r"^part-(\d+)")
    file_idx = parse_file_number(r"[-.]c(\d+)\.")
    position = (
        F.shiftleft(task_id, 42)
        + F.shiftleft(file_idx, 32)
        + F.col("_metadata.row_index")
    )
    try:
        is_file_scan = files.count_input_files(df) and df.select(position).columns
    except AnalysisException:
        is_file_scan = False
    return position if is_file_scan else F.monotonically_increasing_id()


def pack_examples(
    examples: DataFrame,
    tokenizer_path: str,
    end_id: int,
    limits: Limits = Limits(),
    prompt: str | None = None,
    pool_bytes: int = 8 << 20,
    position: Column | None = None,
) -> DataFrame:
    """Tokenize examples and pack them into training sequences, one per output row.

    Returns ``sequence_id``, ``position``, ``n_tokens``, ``ids`` and ``segments``.

    An example consists of the tokens of the column named by ``prompt``, which are masked from the
    loss, followed by the ``text`` tokens and ``end_id``, which are not. It is only split if it
    exceeds a limit on its own. ``ids`` are little-endian uint32, padded to the token limit with
    ``end_id`` unless the token count is a power of two. The last ``loss_tokens`` tokens of each
    segment contribute to the loss.

    Examples only share a sequence within a pool of consecutive ``position`` values, and a sequence
    takes the position of its earliest example. By default, rows are numbered in input order.

    Null texts and prompts are treated as empty, and long ones are split into as many segments as
    needed. Ties in fit go to the shorter segment, then the later one. Every row is packed,
    including duplicates and rows with a null ``doc_id``. Other columns are ignored, and empty input
    gives no sequences. Sequence ids are unique but not consecutive, and are deterministic for the
    same input partitions.
    """
    if min(limits) < 1:
        raise ValueError(f"Limits must be positive: {limits}")
    encode = broadcast_encoder(examples.sparkSession, tokenizer_path)

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        next_id = TaskContext.get().partitionId() << 32
        for pool in _iter_pools(batches, pool_bytes):
            sequences = _pack_pool(pool, encode, end_id, limits, next_id)
            next_id += sequences.num_rows
            yield sequences

    prompts = utf8(prompt) if prompt else F.lit(b"")
    position = (
        F.monotonically_increasing_id() if position is None else position.cast("long")
    )
    input_df = examples.select(
        F.col("doc_id").cast("long"),
        utf8().alias("text"),
        prompts.alias("prompt"),
        position.alias("position"),
    )
    return input_df.mapInArrow(pack_partition, _SCHEMA)


def read_sequences(spark: SparkSession, path: str) -> DataFrame:
    """Read ``pack_examples`` output from a Parquet directory, sorted in training order."""
    return spark.read.parquet(files.escape_glob(path)).orderBy(
        "position", "sequence_id"
    )


def explode_segments(sequences: DataFrame) -> DataFrame:
    """Explode ``pack_examples`` output into one row per segment, with that segment's token ids."""
    id_bytes = ID_TYPE.itemsize
    return sequences.select("sequence_id", "ids", F.inline("segments")).withColumn(
        "ids",
        F.substring("ids", F.col("offset") * id_bytes + 1, F.col("length") * id_bytes),
    )
