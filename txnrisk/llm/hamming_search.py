"""Exact nearest-neighbour search on binary codes by multi-index hashing (Norouzi et al., 2012).

Each code is split into ``m`` 16-bit segments, each with its own hash table. A query probes the
segments in turn at increasing radii. Once segment ``j`` has been probed at radius ``r``, any unseen
code differs in more than ``r * m + j`` bits, so the search stops as soon as the k-th verified
distance is within that bound.

Each table is partitioned into cells by segment prefix. For each radius, an equi-join routes a query
only to cells whose prefix is within that radius of the query's prefix. Results are then merged
across cells, and only unresolved queries continue to the next round. Identical query codes share
one search, and index entries for identical codes are capped at the result size.
"""

from __future__ import annotations

import json
import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial, reduce
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from txnrisk.llm.batches import (
    flatten_binary_column,
    lengths_to_offsets,
    find_run_boundaries,
    expand_ranges,
)
from txnrisk.llm.scratch import Scratch, stored

_SEGMENT_BITS = 16
_QUERIES_PER_BATCH = 64
# Radius range per round. In the last round, each query's k-th distance bounds its search.
_ROUNDS = ((0, 0), (1, 1), (2, 2), (3, 3), (4, _SEGMENT_BITS))
_CELL_KEYS = ["segment", "prefix"]
_SHARD_KEYS = [*_CELL_KEYS, "shard"]


def sign_code(vector: Column) -> Column:
    """Encode one bit per component, set if positive. Return null for a null or empty vector."""

    def encode_hex_byte(index: Column) -> Column:
        components = (F.get(vector, index * 8 + bit) for bit in range(8))
        value = sum(
            F.when((component > 0) & ~F.isnan(component), 128 >> bit).otherwise(0)
            for bit, component in enumerate(components)
        )
        return F.lpad(F.hex(value), 2, "0")

    indexes = F.sequence(F.lit(0), F.floor((F.size(vector) - 1) / 8).cast("int"))
    return F.when(
        F.size(vector) > 0,
        F.unhex(F.concat_ws("", F.transform(indexes, encode_hex_byte))),
    )


def _split_segments(codes: pa.Array) -> np.ndarray:
    return (
        flatten_binary_column(codes)[0]
        .view(">u2")
        .astype(np.uint16)
        .reshape(len(codes), -1)
    )


def _pack_words(segments: np.ndarray) -> np.ndarray:
    """Pack codes into 64-bit words, with row n holding the n-th word of every code."""
    padded = np.pad(segments, [(0, 0), (0, -segments.shape[1] % 4)])
    return np.ascontiguousarray(padded.view(np.uint64).T)


def _build_flip_masks(n_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Return all ``n_bits``-bit masks sorted by popcount, and the start offset of each popcount."""
    popcounts = np.bitwise_count(np.arange(1 << n_bits))
    offsets = lengths_to_offsets(np.bincount(popcounts, minlength=_SEGMENT_BITS + 1))
    return np.argsort(popcounts, kind="stable"), offsets


class _Shard:
    """A lookup table keyed by one segment's trailing bits, for codes that share its prefix."""

    def __init__(self, row: pa.RecordBatch, trailing_bits: int):
        ids, codes = row["entries"].flatten().flatten()
        self._segment = row["segment"][0].as_py()
        self._size = 1 << trailing_bits
        segments = _split_segments(codes)
        keys = self._keys(segments)
        order = np.argsort(keys)
        self._ids = ids.to_numpy()[order]
        self._codes = segments[order]
        self._words = _pack_words(self._codes)
        self._starts = lengths_to_offsets(np.bincount(keys, minlength=self._size))

    def _keys(self, codes: np.ndarray) -> np.ndarray:
        return codes[:, self._segment].astype(np.int64) % self._size

    def probe(
        self, queries: pa.RecordBatch, flip_masks: np.ndarray, wanted: int
    ) -> pa.RecordBatch:
        """Return each query's nearest codes from the buckets at its key XOR each flip mask."""
        codes = _split_segments(queries["code"])
        keys = self._keys(codes)[:, None] ^ flip_masks
        bucket_sizes = self._starts[keys + 1] - self._starts[keys]
        row_idx = expand_ranges(self._starts[keys].ravel(), bucket_sizes.ravel())
        n_candidates = bucket_sizes.sum(axis=1)
        distance = np.zeros(len(row_idx), np.int32)
        for query_words, row_words in zip(_pack_words(codes), self._words):
            distance += np.bitwise_count(
                np.repeat(query_words, n_candidates) ^ row_words[row_idx]
            )
        bounds = queries["bound"].to_numpy().astype(np.int32)
        within_bound = np.flatnonzero(distance <= np.repeat(bounds, n_candidates))
        query_idx = np.searchsorted(np.cumsum(n_candidates), within_bound, "right")
        row_idx = row_idx[within_bound]
        distance = distance[within_bound].astype(np.int64)

        is_self_match = pc.equal(
            queries["own_id"].take(query_idx), self._ids[row_idx]
        ).fill_null(False)
        # Deduplicate across segments: only the first minimum-distance segment emits a match.
        is_first = (
            np.bitwise_count(codes[query_idx] ^ self._codes[row_idx]).argmin(axis=1)
            == self._segment
        )
        hits = np.flatnonzero(is_first & ~is_self_match.to_numpy(zero_copy_only=False))
        hits = hits[
            np.lexsort((self._ids[row_idx[hits]], distance[hits], query_idx[hits]))
        ]
        top_k = hits[
            np.arange(len(hits)) - np.searchsorted(query_idx[hits], query_idx[hits])
            < wanted
        ]
        return pa.record_batch(
            {
                "search": queries["search"].take(query_idx[top_k]),
                "distance": distance[top_k],
                "neighbor_id": self._ids[row_idx[top_k]],
            }
        )


def _probe_shards(
    batches: Iterator[pa.RecordBatch], trailing_bits: int, wanted: int
) -> Iterator[pa.RecordBatch]:
    """Yield matches from a stream in which each shard row is followed by any number of queries."""
    flip_masks, offsets = _build_flip_masks(trailing_bits)
    for batch in batches:
        min_flips, max_flips = (
            batch[name].fill_null(-1).to_numpy() for name in ("fewest", "most")
        )
        for run_start, run_end in pairwise(
            find_run_boundaries(min_flips * 256 + max_flips)
        ):
            if max_flips[run_start] < 0:
                shard = _Shard(batch.slice(run_end - 1, 1), trailing_bits)
                continue
            run_masks = flip_masks[
                offsets[min_flips[run_start]] : offsets[max_flips[run_start] + 1]
            ]
            for start in range(run_start, run_end, _QUERIES_PER_BATCH):
                queries = batch.slice(start, min(run_end - start, _QUERIES_PER_BATCH))
                yield shard.probe(queries, run_masks, wanted)


def _explode_segments(codes: DataFrame, n_segments: int, prefix_bits: int) -> DataFrame:
    """Explode to one row per ``segment``, with that segment's leading bits as ``prefix``."""
    segment_expr = "int(conv(hex(substring(code, 2 * segment + 1, 2)), 16, 10))"
    exploded = codes.selectExpr(
        "*", f"explode(sequence(0, {n_segments - 1})) AS segment"
    )
    return exploded.selectExpr(
        "*", f"{segment_expr} >> {_SEGMENT_BITS - prefix_bits} AS prefix"
    )


@dataclass(frozen=True)
class _Index:
    """Hash tables for all segments. ``shards`` has one row per size-bounded shard of a cell."""

    shards: DataFrame
    segments: int
    prefix_bits: int
    tasks: int

    @classmethod
    def build(
        cls, entries: DataFrame, n_segments: int, shard_rows: int, scratch: Scratch
    ) -> _Index:
        n_entries = entries.count()
        prefix_bits = min((2 * n_entries // shard_rows).bit_length(), _SEGMENT_BITS)
        exploded = _explode_segments(entries, n_segments, prefix_bits)
        cell_sizes = scratch.keep(exploded.groupBy(_CELL_KEYS).count())
        shard_id = F.pmod(F.xxhash64("id", "code"), F.ceil(F.col("count") / shard_rows))
        by_shard = (
            exploded.join(cell_sizes, _CELL_KEYS)
            .withColumn("shard", shard_id)
            .groupBy(_SHARD_KEYS)
        )
        shards = scratch.keep(
            by_shard.agg(F.expr("collect_list((id, code)) AS entries"))
        )
        # Probes are small but CPU-heavy, so set the partition count explicitly, not by byte size.
        parallelism = entries.sparkSession.sparkContext.defaultParallelism
        return cls(
            shards,
            n_segments,
            prefix_bits,
            max(parallelism, n_entries * n_segments // shard_rows),
        )

    def probes(
        self, searches: DataFrame, min_radius: int, max_radius: int
    ) -> DataFrame:
        """Return the ``fewest`` and ``most`` trailing bits to flip per search and shard in range.

        A segment is probed only at radii that can still yield a code within the search's ``bound``.
        """
        flip_masks, offsets = _build_flip_masks(self.prefix_bits)
        masks = F.from_json(
            F.lit(json.dumps(flip_masks[: offsets[max_radius + 1]].tolist())),
            "array<int>",
        )
        radius = F.expr(
            f"least({max_radius}, int((bound - segment) div {self.segments}))"
        )
        masks_in_radius = F.slice(masks, 1, F.lit(offsets.tolist())[radius + 1])
        flipped = _explode_segments(searches, self.segments, self.prefix_bits).filter(
            "bound >= segment"
        )
        flipped = flipped.withColumn("flip", F.explode(masks_in_radius)).withColumns(
            {
                "prefix": F.expr("prefix ^ flip"),
                "fewest": F.greatest(F.lit(0), min_radius - F.bit_count("flip")),
                "most": radius - F.bit_count("flip"),
            }
        )
        valid_probes = flipped.filter(
            f"fewest <= least(most, {_SEGMENT_BITS - self.prefix_bits})"
        )
        return valid_probes.drop("flip").join(
            self.shards.select(_SHARD_KEYS), _CELL_KEYS
        )

    def candidates(
        self, searches: DataFrame, radii: tuple[int, int], wanted: int
    ) -> DataFrame:
        """Return each shard's top matches at ``radii``: ``search``, ``distance``, ``neighbor_id``."""
        combined = self.shards.unionByName(
            self.probes(searches, *radii), allowMissingColumns=True
        )
        by_shard = combined.repartition(self.tasks, *_SHARD_KEYS)
        ordered = by_shard.sortWithinPartitions(*_SHARD_KEYS, "most", "fewest")
        trailing_bits = _SEGMENT_BITS - self.prefix_bits
        probe_partition = partial(
            _probe_shards, trailing_bits=trailing_bits, wanted=wanted
        )
        return ordered.mapInArrow(
            probe_partition, "search long, distance long, neighbor_id long"
        )

    def nearest(self, searches: DataFrame, wanted: int, scratch: Scratch) -> DataFrame:
        """Add a ``best`` column with each search's nearest entries, sorted by distance."""
        max_distance = F.lit(_SEGMENT_BITS * self.segments).cast("long")
        empty_array = F.array().cast("array<struct<distance: long, neighbor_id: long>>")
        pending = searches.withColumns({"best": empty_array, "bound": max_distance})
        resolved = []
        rank = F.row_number().over(
            Window.partitionBy("search").orderBy("distance", "neighbor_id")
        )
        for radii in _ROUNDS:
            new_matches = self.candidates(pending.drop("best"), radii, wanted)
            previous_matches = pending.select("search", F.inline("best"))
            ranked = new_matches.union(previous_matches).withColumn("rank", rank)
            top_k = (
                ranked.filter(F.col("rank") <= wanted)
                .groupBy("search")
                .agg(
                    F.expr("sort_array(collect_list((distance, neighbor_id))) AS best")
                )
            )
            state = scratch.keep(
                pending.drop("best")
                .join(top_k, "search", "left")
                .withColumns(
                    {
                        "best": F.nvl("best", empty_array),
                        "bound": F.nvl(
                            F.get("best", wanted - 1)["distance"], max_distance
                        ),
                    }
                )
            )
            is_resolved = F.col("bound") < (radii[1] + 1) * self.segments
            resolved.append(state.filter(is_resolved))
            if (pending := state.filter(~is_resolved)).isEmpty():
                break
        return reduce(DataFrame.unionByName, resolved)


def find_nearest_codes(
    corpus: DataFrame, queries: DataFrame, k: int = 10, shard_rows: int = 1 << 16
) -> DataFrame:
    """Find each query's ``k`` nearest codes by Hamming distance.

    The result has ``query_id``, a 1-based ``rank``, ``neighbor_id`` and ``distance``.

    Both inputs need an integer ``id`` and a binary ``code``; other columns are ignored. A query
    never matches rows with its own id, and ties are broken by the smaller id. Rows with a null id
    or code are dropped, rows are deduplicated, and an id with two codes yields two entries. Codes
    may have any length; shorter ones are zero-padded. A corpus with fewer than ``k`` rows yields
    fewer results, and an empty one yields none. ``shard_rows`` bounds the size of a task's lookup
    table and does not affect the result.
    """
    with Scratch(corpus.sparkSession) as scratch:
        corpus, queries = (
            scratch.keep(
                df.select(F.col("id").cast("long"), "code").dropna().distinct()
            )
            for df in (corpus, queries)
        )
        n_segments = math.ceil(
            (corpus.union(queries).agg(F.max(F.length("code"))).first()[0] or 1) / 2
        )
        padded = F.rpad("code", 2 * n_segments, F.lit(b"\0"))
        corpus, queries = corpus.withColumn("code", padded), queries.withColumn(
            "code", padded
        )

        # Fetch k + 1 entries to allow for a self-match, so queries with the same code can share a
        # search. An id with several entries needs a separate search that excludes them.
        row_num = F.row_number().over(Window.partitionBy("code").orderBy("id"))
        entries = scratch.keep(
            corpus.withColumn("place", row_num).filter(F.col("place") <= k + 1)
        )
        multi_code_ids = (
            corpus.groupBy("id")
            .count()
            .filter("count > 1")
            .selectExpr("id", "id AS own_id")
        )
        queries = queries.join(multi_code_ids, "id", "left").selectExpr(
            "id", "(code, own_id) AS key"
        )
        search_keys = queries.select("key.*").distinct()
        searches = scratch.keep(
            search_keys.withColumn("search", F.monotonically_increasing_id())
        )
        index = _Index.build(entries, n_segments, shard_rows, scratch)
        results = index.nearest(searches, k + 1, scratch)

        top_k_expr = f"slice(filter(best, entry -> entry.neighbor_id != id), 1, {k:d})"
        query_results = queries.join(
            results.selectExpr("(code, own_id) AS key", "best"), "key"
        )
        return stored(
            query_results.selectExpr("id", f"posexplode({top_k_expr})").selectExpr(
                "id AS query_id", "pos + 1 AS rank", "col.neighbor_id", "col.distance"
            )
        )
