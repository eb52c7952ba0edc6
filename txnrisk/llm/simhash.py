"""Cluster near-duplicates using SimHash fingerprints and a join on their deletion variants.

Fingerprints within Hamming distance ``d`` are split into ``d // 2 + 1`` segments, so one segment
differs in at most one bit (Zhang et al., 2013). Each segment is indexed once per bit, with that bit
as a wildcard. Matching fingerprints then share a variant, so an equi-join finds candidate pairs,
which are verified by their full distance. Identical fingerprints are indexed once, and edges are
reduced to spanning stars in the task that finds them.

Skewed variants (hot keys) are never fully self-joined. They are joined within small blocks, which
connects a group of near-duplicates in linear time. Only members outside the variant's largest
component are then probed, using longer keys derived from the pigeonhole principle. No edge between
two components is missed.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise, repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from txnrisk.llm.batches import slice_by_bytes, flatten_binary_column, expand_ranges
from txnrisk.llm.components import connected_components, reduce_to_stars
from txnrisk.llm.scratch import Scratch, stored
from txnrisk.llm.text import split_lowercase_words, utf8

BITS = 64
_SLICE_BYTES = 1 << 20
_BLOCK_ROWS = 64
# Each fingerprint explodes into 64 rows, so size tasks by fingerprint count rather than bytes.
_NODES_PER_TASK = 1 << 15
_VARIANT_JOIN_KEYS = ["wildcard", "value"]


def _hash_shingles(
    texts: pa.Array, shingle_size: int, seed: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the XXH64 hashes of all shingles in text order, and the shingle count per text."""
    words, offsets = split_lowercase_words(texts)
    data, byte_offsets = flatten_binary_column(
        pc.binary_join_element_wise(words, b"", b" ")
    )
    n_words = np.diff(offsets)
    counts = np.where(n_words > 0, np.maximum(n_words - shingle_size + 1, 1), 0)
    starts = expand_ranges(offsets[:-1], counts)
    ends = starts + np.repeat(np.minimum(n_words, shingle_size), counts)
    slices = map(
        slice, memoryview(byte_offsets[starts]), memoryview(byte_offsets[ends] - 1)
    )
    shingles = map(data.tobytes().__getitem__, slices)
    return (
        np.fromiter(map(xxhash.xxh64_intdigest, shingles, repeat(seed)), "<u8"),
        counts,
    )


def _majority_bits(hashes: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Return the bits set in more than half of each text's hashes, counting one byte at a time."""
    byte_to_bits = np.unpackbits(
        np.arange(256, dtype=np.uint8)[:, None], axis=1
    ).astype(np.int64)
    histogram_start = np.repeat(np.arange(len(counts)) * 256, counts)
    bit_counts = [
        np.bincount(histogram_start + byte, minlength=len(counts) * 256).reshape(
            -1, 256
        )
        @ byte_to_bits
        for byte in hashes.view(np.uint8).reshape(-1, 8).T
    ]
    return np.packbits(2 * np.hstack(bit_counts) > counts[:, None]).view("<i8")


def compute_fingerprints(docs: DataFrame, words: int = 4, seed: int = 42) -> DataFrame:
    """Return ``doc_id`` and a signed 64-bit SimHash ``fingerprint`` for each row.

    Every shingle of ``words`` words contributes, including duplicates, after ASCII lowercasing.
    A text with fewer words is one shingle. Tied bits are 0, so null texts and texts without words
    have fingerprint 0.
    """

    def hash_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_by_bytes(batches, _SLICE_BYTES):
            fingerprints = _majority_bits(*_hash_shingles(batch["text"], words, seed))
            yield pa.record_batch(
                {"doc_id": batch["doc_id"], "fingerprint": fingerprints}
            )

    texts = docs.select(F.col("doc_id").cast("long"), utf8().alias("text"))
    return texts.mapInArrow(hash_batches, "doc_id long, fingerprint long")


def _build_bit_masks(groups: list[range]) -> Column:
    """Build an array column with one bit mask per group of bit positions."""
    unsigned = np.array(
        [sum(1 << position for position in group) for group in groups], np.uint64
    )
    return F.expr(f"array({', '.join(f'{mask}L' for mask in unsigned.view(np.int64))})")


def _get_segment_ranges(max_distance: int) -> list[range]:
    count = max_distance // 2 + 1
    return [
        range(*bounds)
        for bounds in pairwise(BITS * i // count for i in range(count + 1))
    ]


def generate_deletion_variants(nodes: DataFrame, max_distance: int) -> DataFrame:
    """Return the masked segment ``value`` for each fingerprint ``node`` and ``wildcard`` bit.

    Two segments that differ in the wildcard bit match as ``is_left`` and ``is_right``. Identical
    segments share all their variants, so they match only on the first, where both flags are set.
    """
    segments = _get_segment_ranges(max_distance)
    segment_mask = _build_bit_masks([group for group in segments for _ in group])[
        F.col("wildcard")
    ]
    node = F.col("node")
    bit = F.expr("shiftleft(1L, wildcard)")
    is_segment_start = F.col("wildcard").isin([group.start for group in segments])
    wildcards = F.explode(F.sequence(F.lit(0), F.lit(BITS - 1))).alias("wildcard")
    return nodes.select("node", wildcards).withColumns(
        {
            "value": node.bitwiseAND(segment_mask).bitwiseAND(F.bitwise_not(bit)),
            "is_left": is_segment_start | (node.bitwiseAND(bit) == 0),
            "is_right": is_segment_start | (node.bitwiseAND(bit) != 0),
        }
    )


def _shuffle_join(left: DataFrame, right: DataFrame, on: str | list[str]) -> DataFrame:
    """Inner join with a sort-merge hint so that neither side is broadcast.

    Spark estimates the size of exploded data from its source files. The variants have 64 times as
    many rows, so it would mistake them for a small table and collect them on the driver.
    """
    return left.join(right.hint("merge"), on)


@dataclass(frozen=True)
class _FingerprintClusterer:
    max_distance: int
    crowd: int
    scratch: Scratch

    def _verified(self, pairs: DataFrame) -> DataFrame:
        return pairs.filter(f"bit_count(node ^ other) <= {self.max_distance:d}")

    def within_blocks(self, variants: DataFrame, hot_keys: DataFrame) -> DataFrame:
        """Return all edges for unskewed variants, and only within-block edges for hot keys."""
        n_blocks = F.nvl(
            F.ceil(F.col("count") / min(self.crowd, _BLOCK_ROWS)), F.lit(1)
        )
        salted = variants.join(hot_keys, _VARIANT_JOIN_KEYS, "left").withColumn(
            "key",
            F.xxhash64(
                *_VARIANT_JOIN_KEYS, F.pmod(F.xxhash64("node", "wildcard"), n_blocks)
            ),
        )
        left = salted.filter("is_left").select("key", "node")
        right = salted.filter("is_right").selectExpr("key", "node AS other")
        pairs = _shuffle_join(left, right, "key")
        return self._verified(pairs).selectExpr("node", "other AS root")

    def across_components(self, hot_variants: DataFrame, stars: DataFrame) -> DataFrame:
        """Return the remaining cross-component edges among fingerprints that share a hot key."""
        labelled = self.scratch.keep(
            hot_variants.join(stars, "node", "left").withColumn(
                "root", F.nvl("root", "node")
            )
        )
        sizes = (
            labelled.groupBy(*_VARIANT_JOIN_KEYS, "root")
            .count()
            .groupBy(*_VARIANT_JOIN_KEYS)
        )
        largest = sizes.agg(
            F.expr("max((count, root)).root AS largest"), F.expr("count(*) AS n")
        )
        unresolved = labelled.join(
            self.scratch.keep(largest.filter("n > 1")), _VARIANT_JOIN_KEYS
        )

        # Fingerprints within distance d match on at least one of d + 1 interleaved sets of bits.
        n_masks = self.max_distance + 1
        masks = F.explode(
            _build_bit_masks([range(i, BITS, n_masks) for i in range(n_masks)])
        )
        keyed = unresolved.withColumn("mask", masks).withColumn(
            "key", F.xxhash64(*_VARIANT_JOIN_KEYS, "mask", F.expr("node & mask"))
        )
        is_probe = F.col("root") != F.col("largest")
        salt_counts = self.scratch.keep(
            keyed.groupBy("key")
            .agg(F.count("*").alias("size"), F.max(is_probe).alias("probed"))
            .filter("probed AND size > 1")
            .select("key", F.ceil(F.col("size") / self.crowd).alias("salts"))
        )
        keyed = _shuffle_join(keyed, salt_counts, "key")
        probes = keyed.filter(is_probe).selectExpr(
            "key",
            "explode(sequence(0L, salts - 1)) AS salt",
            "is_left AS side",
            "node",
            "root",
        )
        targets = keyed.selectExpr(
            "key",
            "pmod(xxhash64(node), salts) AS salt",
            "is_right AS side",
            "node AS other",
            "root AS other_root",
        )
        pairs = _shuffle_join(probes, targets, ["key", "salt", "side"]).filter(
            "root != other_root"
        )
        return self._verified(pairs).selectExpr("other_root AS node", "root")

    def components(self, nodes: DataFrame) -> DataFrame:
        """Map each non-root ``node`` to its ``root``, the smallest fingerprint in its component."""
        partitioned = nodes.repartition(nodes.count() // _NODES_PER_TASK + 1, "node")
        materialize = self.scratch.keep
        variants = generate_deletion_variants(partitioned, self.max_distance)
        hot_keys = materialize(
            variants.groupBy(*_VARIANT_JOIN_KEYS)
            .count()
            .filter(F.col("count") > self.crowd)
        )
        edges = materialize(reduce_to_stars(self.within_blocks(variants, hot_keys)))
        stars = connected_components(edges, self.scratch)
        if hot_keys.isEmpty():
            return stars
        hot_variants = variants.join(hot_keys, _VARIANT_JOIN_KEYS, "semi")
        edges = materialize(
            reduce_to_stars(self.across_components(hot_variants, stars))
        )
        return connected_components(stars.union(edges), self.scratch)


def find_fingerprint_groups(
    df: DataFrame, max_distance: int = 4, skew_threshold: int = 512
) -> DataFrame:
    """Assign a ``component_id`` and a ``kept`` flag to each row of ``doc_id`` and ``fingerprint``.

    Fingerprints within Hamming distance ``max_distance`` are connected. ``component_id`` is the
    smallest id in the row's connected component, and rows with that id are kept. ``skew_threshold``
    is the maximum number of fingerprints per variant to join directly and does not affect the result.

    Identical fingerprints are connected, and null fingerprints match nothing. Duplicate rows are all
    returned, and a shared id alone does not connect rows. ``component_id`` is null only if all ids
    in the component are null. Other columns are ignored, and empty input gives an empty result.
    """
    if not 0 <= max_distance < BITS:
        raise ValueError(f"max_distance must be from 0 to {BITS - 1}")
    with Scratch(df.sparkSession) as scratch:
        df = scratch.keep(df.selectExpr("doc_id", "fingerprint AS node"))
        by_node = df.filter("node IS NOT NULL").groupBy("node")
        nodes = scratch.keep(by_node.agg(F.min("doc_id").alias("doc_id")))
        stars = _FingerprintClusterer(max_distance, skew_threshold, scratch).components(
            nodes
        )

        node_roots = nodes.join(stars, "node", "left").withColumn(
            "root", F.nvl("root", "node")
        )
        # Materialize first: AQE cannot split a skewed join that directly follows an aggregation.
        min_ids = scratch.keep(
            node_roots.groupBy("root").agg(F.min("doc_id").alias("component_id"))
        )
        node_components = node_roots.drop("doc_id").join(min_ids, "root")
        return stored(
            df.join(node_components, "node", "left").selectExpr(
                "doc_id",
                "node AS fingerprint",
                "nvl(component_id, doc_id) AS component_id",
                "nvl(component_id, doc_id) <=> doc_id AS kept",
            )
        )


def find_simhash_groups(
    docs: DataFrame, words: int = 4, max_distance: int = 4
) -> DataFrame:
    """Run ``compute_fingerprints`` then ``find_fingerprint_groups`` on ``doc_id`` and ``text``.

    Null texts and texts without words all have fingerprint 0 and form one group. Long texts are
    hashed without truncation. The text column is never shuffled.
    """
    return find_fingerprint_groups(compute_fingerprints(docs, words), max_distance)
