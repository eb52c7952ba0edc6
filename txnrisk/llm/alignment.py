"""Token alignment between two tokenizers, and corpus-level counts of linked token id pairs.

Both tokenizers encode the text with a leading space. Two tokens are linked if their byte ranges
overlap, and links are grouped between token boundaries shared by both tokenizers (``merge_path``).
Cross-vocabulary distillation and embedding transfer build on these alignments.

The table of linked id pairs grows with the corpus, so it is never broadcast. Each block of texts
lists its distinct pairs once and stores its links as compressed indices into that list. A join
fetches the corpus counts for just those pairs, so no text is shuffled or encoded twice.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from txnrisk.llm.batches import (
    build_binary_column,
    slice_by_bytes,
    flatten_binary_column,
    lengths_to_offsets,
    find_run_boundaries,
)
from txnrisk.llm.merge_path import Overlaps, find_overlaps
from txnrisk.llm.scratch import Scratch, stored
from txnrisk.llm.spelling import load_spelling_encoder
from txnrisk.llm.text import utf8

_SLICE_BYTES = 1 << 19
_ID_BITS = 21
_COUNT_COLUMNS = ("n_a", "n_b", "n_groups", "n_links")
_TEXT_SCHEMA = (
    "doc_id long, n_a long, n_b long, n_groups long, n_links long, groups string"
)
_SEPARATORS = (",", "|", ";", "")
_WITHIN_SIDE, _BETWEEN_SIDES, _BETWEEN_GROUPS, _AT_END = range(len(_SEPARATORS))


class _TokenBatch(NamedTuple):
    """One tokenizer's output for a batch: token ids, their end byte offsets and text offsets."""

    ids: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray


class _AlignedBatch(NamedTuple):
    """The alignment of a batch of concatenated texts, with each text's offset into the links."""

    a: _TokenBatch
    b: _TokenBatch
    links: Overlaps
    offsets: np.ndarray

    def group_offsets(self) -> np.ndarray:
        return np.concatenate([[0], self.links.group + 1])[self.offsets]

    def positions(self) -> pa.Array:
        """Return each text's links, with token and group indices relative to that text."""
        starts = self.a.offsets, self.b.offsets, self.group_offsets()
        fields = [
            (values - np.repeat(start[:-1], np.diff(self.offsets))).astype(np.int32)
            for values, start in zip(self.links, starts)
        ]
        links = pa.StructArray.from_arrays(fields, Overlaps._fields)
        return pa.ListArray.from_arrays(self.offsets, links)

    def id_pairs(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each text's sorted distinct id pairs, their link counts, and its pair count."""
        text_keys = np.arange(len(self.offsets)) << 2 * _ID_BITS
        keys = np.repeat(text_keys[:-1], np.diff(self.offsets))
        keys |= (self.a.ids.astype(np.int64) << _ID_BITS)[self.links.a]
        keys |= self.b.ids[self.links.b]
        keys.sort()
        boundaries = find_run_boundaries(keys)[: len(keys) + 1]
        keys = keys[boundaries[:-1]]
        link_counts = np.diff(boundaries).astype(np.int32)
        return (
            keys & (1 << 2 * _ID_BITS) - 1,
            link_counts,
            np.diff(np.searchsorted(keys, text_keys)),
        )


class _Aligner:
    """Runs both tokenizers on a worker and aligns their output."""

    def __init__(self, definitions: list[bytes]):
        self._encoders = [
            load_spelling_encoder(definition) for definition in definitions
        ]
        self._vocabulary = max(len(encoder.spellings) for encoder in self._encoders)
        if self._vocabulary > 1 << _ID_BITS:
            raise ValueError(f"A vocabulary may have at most {1 << _ID_BITS} ids")
        id_strings = (
            f"{token}{sep}" for sep in _SEPARATORS for token in range(self._vocabulary)
        )
        self._written_ids = pa.array(id_strings, pa.large_binary())

    def align(self, texts: pa.Array) -> _AlignedBatch:
        """Align space-prefixed texts. A text gets no tokens unless it round-trips on both sides."""
        is_lossless = np.ones(len(texts), bool)
        encoded = []
        for encoder in self._encoders:
            ids, offsets = encoder.encode(texts)
            data, byte_offsets = flatten_binary_column(encoder.spellings.take(ids))
            matches_input = pc.equal(
                build_binary_column(data, byte_offsets[offsets]), texts
            )
            is_lossless &= matches_input.to_numpy(zero_copy_only=False)
            encoded.append((ids, np.diff(byte_offsets), np.diff(offsets)))

        sides = []
        for ids, lengths, counts in encoded:
            mask = np.repeat(is_lossless, counts)
            ends = np.cumsum(lengths[mask], dtype=np.int32)
            sides.append(
                _TokenBatch(ids[mask], ends, lengths_to_offsets(counts * is_lossless))
            )
        a, b = sides
        links = find_overlaps(a.ends, b.ends)
        return _AlignedBatch(a, b, links, np.searchsorted(links.a, a.offsets))

    def _written_groups(self, aligned: _AlignedBatch) -> pa.Array:
        """Serialize each text's groups as ``a1,a2|b1;a3|b2,b3``."""
        a, b, links, _ = aligned
        last_links = find_run_boundaries(links.group)[1 : len(links.group) + 1] - 1
        a_bounds = np.r_[0, links.a[last_links] + 1]
        b_bounds = np.r_[0, links.b[last_links] + 1]
        ids = np.empty(len(a.ids) + len(b.ids), np.int32)
        ids[np.arange(len(a.ids)) + np.repeat(b_bounds[:-1], np.diff(a_bounds))] = a.ids
        ids[np.arange(len(b.ids)) + np.repeat(a_bounds[1:], np.diff(b_bounds))] = b.ids

        text_offsets = a.offsets + b.offsets
        separators = np.full(len(ids), _WITHIN_SIDE, np.int32)
        separators[a_bounds[1:] + b_bounds[:-1] - 1] = _BETWEEN_SIDES
        separators[a_bounds[1:] + b_bounds[1:] - 1] = _BETWEEN_GROUPS
        separators[text_offsets[text_offsets > 0] - 1] = _AT_END
        data, byte_offsets = flatten_binary_column(
            self._written_ids.take(ids + separators * self._vocabulary)
        )
        return build_binary_column(data, byte_offsets[text_offsets]).view(pa.string())

    def describe(self, batch: pa.RecordBatch) -> tuple[pa.RecordBatch, _AlignedBatch]:
        """Return the ``_TEXT_SCHEMA`` rows and the alignment for a batch of texts."""
        aligned = self.align(batch["text"])
        offsets = (
            aligned.a.offsets,
            aligned.b.offsets,
            aligned.group_offsets(),
            aligned.offsets,
        )
        counts = dict(zip(_COUNT_COLUMNS, map(np.diff, offsets)))
        groups = self._written_groups(aligned)
        return (
            pa.record_batch({"doc_id": batch["doc_id"], **counts, "groups": groups}),
            aligned,
        )


def _make_aligner_factory(spark: SparkSession, *paths: str) -> Callable[[], _Aligner]:
    """Return a getter for the worker's cached aligner. Only the driver needs the tokenizer files."""
    broadcast = spark.sparkContext.broadcast(
        {"files": [Path(path).read_bytes() for path in paths]}
    )

    def get_aligner() -> _Aligner:
        state = broadcast.value
        if "aligner" not in state:
            state["aligner"] = _Aligner(state["files"])
        return state["aligner"]

    return get_aligner


def _prepend_space(docs: DataFrame) -> DataFrame:
    prefixed = F.when(F.length(utf8()) > 0, F.concat(F.lit(b" "), utf8())).otherwise(
        F.lit(b"")
    )
    return docs.select(F.col("doc_id").cast("long"), prefixed.alias("text"))


def _append_columns(batch: pa.RecordBatch, **columns) -> pa.RecordBatch:
    return pa.record_batch(dict(zip(batch.column_names, batch.columns)) | columns)


def align_texts(docs: DataFrame, a_path: str, b_path: str) -> DataFrame:
    """Return ``doc_id``, ``a_ids``, ``b_ids``, ``links``, ``groups`` and their counts per row.

    Each path points to a byte-level tokenizer's JSON file or a SentencePiece model. A link is a
    struct of the token positions ``a`` and ``b`` and its ``group``, all zero-based. ``groups``
    serializes the ids as ``a1,a2|b1;a3|b2,b3``. Special-token strings are treated as plain text.

    A text has no tokens if it is null or empty, or if either side's tokens do not decode to it
    exactly. Long texts are aligned in full. Every row is returned, including duplicates and rows
    with a null id. Other columns are ignored, empty input gives empty output, and there is no
    shuffle.
    """
    get_aligner = _make_aligner_factory(docs.sparkSession, a_path, b_path)

    def align_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, aligned in map(
            get_aligner().describe, slice_by_bytes(batches, _SLICE_BYTES)
        ):
            a_ids, b_ids = (
                pa.ListArray.from_arrays(side.offsets, side.ids.view(np.int32))
                for side in (aligned.a, aligned.b)
            )
            yield _append_columns(
                rows, a_ids=a_ids, b_ids=b_ids, links=aligned.positions()
            )

    schema = "a_ids array<int>, b_ids array<int>, links array<struct<a int, b int, group int>>"
    return _prepend_space(docs).mapInArrow(align_partition, f"{_TEXT_SCHEMA}, {schema}")


def _compress_ints(values: np.ndarray) -> bytes:
    """Compress integers below 2 ** 32 by byte plane, since the high bytes are mostly zero."""
    planes = np.ascontiguousarray(values.astype("<u4").view(np.uint8).reshape(-1, 4).T)
    return planes.size.to_bytes(8) + pa.compress(planes.ravel(), "zstd", asbytes=True)


def _decompress_ints(data: bytes) -> np.ndarray:
    planes = np.frombuffer(
        pa.decompress(data[8:], int.from_bytes(data[:8]), "zstd"), np.uint8
    )
    return (
        np.stack(list(planes.reshape(4, -1)), axis=1)
        .view("<u4")
        .ravel()
        .astype(np.int64)
    )


def _summarize_pairs(id_pairs: list[tuple]) -> tuple[np.ndarray, np.ndarray, bytes]:
    """Return a block's distinct pairs, their document counts, and the compressed per-text links."""
    pairs, link_counts, pairs_per_text = map(np.concatenate, zip(*id_pairs))
    encoded = pa.array(pairs).dictionary_encode()
    distinct, rank = np.unique(encoded.dictionary, return_inverse=True)
    indices = rank.astype(np.int32)[encoded.indices.to_numpy()]
    # Indices ascend within a text, so their deltas are small. They wrap around at text boundaries.
    deltas = np.diff(indices, prepend=np.int32(0)) % max(len(distinct), 1)
    values = np.concatenate(
        [[len(pairs_per_text)], pairs_per_text, deltas, link_counts], dtype=np.int32
    )
    return distinct, np.bincount(indices), _compress_ints(values)


def _align_block(
    aligner: _Aligner, block: pa.RecordBatch, next_key: int
) -> Iterator[pa.RecordBatch]:
    """Emit one row per text; the last holds the block's ``pairs``, ``documents`` and ``payload``."""
    id_pairs = []
    end_key = next_key + block.num_rows
    empty = np.empty(0, np.int64)
    for rows, aligned in map(aligner.describe, slice_by_bytes([block], _SLICE_BYTES)):
        id_pairs.append(aligned.id_pairs())
        row_keys = next_key + np.arange(rows.num_rows)
        next_key = next_key + rows.num_rows
        pairs, doc_counts, payload = (
            _summarize_pairs(id_pairs) if next_key == end_key else (empty, empty, b"")
        )
        last_offset_mask = np.arange(rows.num_rows + 1) // rows.num_rows
        yield _append_columns(
            rows,
            row_key=row_keys,
            pairs=pa.ListArray.from_arrays(last_offset_mask * len(pairs), pairs),
            documents=pa.ListArray.from_arrays(
                last_offset_mask * len(pairs), doc_counts
            ),
            payload=build_binary_column(
                np.frombuffer(payload, np.uint8), last_offset_mask * len(payload)
            ),
        )


def _aggregate_link_counts(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Compute ``n_best`` and ``count_sum`` for each text from its block's pair ``counts``."""
    for batch in batches:
        for last_key, payload, counts in zip(
            batch["row_key"], batch["payload"], batch["counts"]
        ):
            values = _decompress_ints(payload.as_py())
            offsets = lengths_to_offsets(values[1 : values[0] + 1])
            deltas, link_counts = values[values[0] + 1 :].reshape(2, -1)
            pairs, doc_counts, is_best = map(np.array, counts.values.flatten())
            indices = np.argsort(pairs)[np.cumsum(deltas) % len(pairs)]
            yield pa.record_batch(
                {
                    "row_key": last_key.as_py() + np.arange(1 - values[0], 1),
                    "n_best": np.diff(
                        lengths_to_offsets(is_best[indices] * link_counts)[offsets]
                    ),
                    "count_sum": np.diff(
                        lengths_to_offsets(doc_counts[indices] * link_counts)[offsets]
                    ),
                }
            )


@dataclass(frozen=True)
class LinkStatistics:
    """Corpus-level statistics for the links between two vocabularies.

    ``pairs``: one row per linked ``a_id`` and ``b_id``, with the number of ``documents`` that link
    them. ``is_best`` marks the pair with the highest count for each ``a_id``, including ties.
    ``texts``: ``doc_id``, ``n_a``, ``n_b``, ``n_groups``, ``n_links`` and ``groups`` per input row.
    ``n_best`` counts its links with an ``is_best`` pair, and ``count_sum`` sums the document counts
    over all its links.
    """

    pairs: DataFrame
    texts: DataFrame


def compute_link_statistics(
    docs: DataFrame,
    a_path: str,
    b_path: str,
    condense: Callable[[Column], Column] | None = None,
    block_bytes: int = 4 << 20,
) -> LinkStatistics:
    """Align every row as in ``align_texts`` and score its links against corpus-wide pair counts.

    The serialized groups are several times as long as the text; ``condense`` is applied to them
    before anything is materialized. Duplicate rows are each counted. ``block_bytes`` limits the
    text a task holds in memory, unless a single text is longer, and does not affect the result.
    """
    get_aligner = _make_aligner_factory(docs.sparkSession, a_path, b_path)

    def align_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        next_key = TaskContext.get().partitionId() << 32
        for block in slice_by_bytes(batches, block_bytes):
            yield from _align_block(get_aligner(), block, next_key)
            next_key += block.num_rows

    schema = "row_key long, pairs array<long>, documents array<long>, payload binary"
    aligned = _prepend_space(docs).mapInArrow(
        align_partition, f"{_TEXT_SCHEMA}, {schema}"
    )
    if condense:
        aligned = aligned.withColumn("groups", condense(F.col("groups")))
    with Scratch(docs.sparkSession) as scratch:
        aligned = scratch.keep(aligned)
        block_pairs = aligned.selectExpr(
            "row_key", "inline(arrays_zip(pairs, documents)) AS (pair, n)"
        )
        # Each window partition has at most one row per id in vocabulary B.
        max_count = F.max("documents").over(
            Window.partitionBy(F.shiftright("pair", _ID_BITS))
        )
        totals = block_pairs.groupBy("pair").agg(F.sum("n").alias("documents"))
        pairs = stored(totals.withColumn("is_best", F.col("documents") == max_count))

        counts = F.collect_list(F.struct(*pairs.columns)).alias("counts")
        block_counts = (
            block_pairs.drop("n")
            .join(pairs.hint("merge"), "pair")
            .groupBy("row_key")
            .agg(counts)
        )
        blocks = aligned.select("row_key", "payload").filter("length(payload) > 0")
        blocks_with_counts = blocks.join(block_counts.hint("merge"), "row_key", "left")
        link_sums = blocks_with_counts.withColumn(
            "counts", F.nvl("counts", F.array())
        ).mapInArrow(
            _aggregate_link_counts, "row_key long, n_best long, count_sum long"
        )
        scored = aligned.join(link_sums, "row_key")
        texts = stored(
            scored.select("doc_id", *_COUNT_COLUMNS, "n_best", "count_sum", "groups")
        )
    id_exprs = (
        f"int(pair >> {_ID_BITS}) AS a_id",
        f"int(pair % {1 << _ID_BITS}) AS b_id",
    )
    return LinkStatistics(pairs.selectExpr(*id_exprs, "documents", "is_best"), texts)
