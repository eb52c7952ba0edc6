"""Near-duplicate detection with min-max hash LSH, verified by exact Jaccard similarity.

Duplicate groups are the connected components of the match graph, so a bucket of duplicates only
needs a spanning tree rather than all pairs. Buckets are split into tiles of bounded size and
searched in up to three passes:

1. Compare each block of a bucket with itself. This is linear and resolves almost every bucket.
2. In buckets that still span several components, compare all members with those outside the
   largest component, generating only enough candidate pairs to connect likely matches.
3. If any of those candidates fails verification, check every remaining pair that passes the
   bitmap filter.

Pages that share a template fill buckets without matching, which would make the second pass
quadratic. When the members outside the largest component exceed one tile, they are therefore
rebucketed by prefix filtering (Xiao et al., 2008) on their rarest shingles, which leaves out the
common template shingles.

A pair that shares a bucket is only discarded if a proven bound or the full sets rule out a match.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from txnrisk.llm import min_max_hash
from txnrisk.llm.batches import (
    build_binary_column,
    slice_by_bytes,
    flatten_binary_column,
    find_run_boundaries,
    rebatch_by_key,
)
from txnrisk.llm.components import connected_components
from txnrisk.llm.scratch import Scratch, stored
from txnrisk.llm.text import digest, utf8

_SLICE_BYTES = 1 << 20


@dataclass(frozen=True)
class SimilaritySettings:
    """Shingling, similarity threshold and LSH parameters.

    Two texts match if their sets of ``words``-word shingles have a Jaccard similarity of at least
    ``percent``. There are ``2 * permutations / band_rows`` bands. With the defaults, a pair at
    exactly 80% shares no band with probability 1.3e-7, and more similar pairs far less often.
    """

    words: int = 5
    percent: int = 80
    permutations: int = 100
    band_rows: int = 5
    seed: int = 42

    def __post_init__(self):
        if self.permutations % self.band_rows:
            raise ValueError("band_rows must divide permutations")


def _with_text_key(docs: DataFrame) -> DataFrame:
    return docs.select(
        F.col("doc_id").cast("long"),
        digest(utf8()).alias("text_key"),
        utf8().alias("text"),
    )


def _compute_sketches(texts: DataFrame, similarity: SimilaritySettings) -> DataFrame:
    """Compute the shingle count and LSH band keys for each row."""

    def sketch_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_by_bytes(batches, _SLICE_BYTES):
            shingles, offsets = min_max_hash.compute_shingle_sets(
                batch["text"], similarity.words
            )
            signatures = min_max_hash.compute_min_max_signatures(
                shingles, offsets, similarity.permutations, similarity.seed
            )
            keys = min_max_hash.compute_band_keys(signatures, similarity.band_rows)
            bands = pa.ListArray.from_arrays(
                np.arange(len(keys) + 1) * keys.shape[1], keys.ravel()
            )
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "text_key": batch["text_key"],
                    "n_shingles": np.diff(offsets),
                    "bands": bands,
                }
            )

    schema = "doc_id long, text_key binary, n_shingles long, bands array<long>"
    return texts.mapInArrow(sketch_batches, schema)


def _find_candidate_buckets(entries: DataFrame) -> DataFrame:
    """Return the entries of buckets with more than one text, adding the bucket ``size``.

    Buckets with identical members are deduplicated.
    """
    bucket_stats = entries.groupBy("bucket").agg(
        F.count("*").alias("size"), F.bit_xor(F.xxhash64("node")).alias("members")
    )
    shared_buckets = bucket_stats.filter("size > 1")
    unique_buckets = shared_buckets.groupBy("size", "members").agg(
        F.min("bucket").alias("bucket")
    )
    return entries.join(unique_buckets.drop("members"), "bucket")


def _explode_bands(nodes: DataFrame) -> DataFrame:
    non_empty = nodes.filter("n_shingles > 0")
    return non_empty.selectExpr(
        "explode(bands) AS bucket", "node", "bigint(NULL) AS met_in"
    )


def _build_prefix_filter_entries(
    shingle_sets: DataFrame, percent: int, scratch: Scratch
) -> DataFrame:
    """Assign each ``node`` a ``bucket`` per shingle that could be the rarest shared with a match.

    All shingles that two sets share are at least as frequent as the rarest one, so a set is only
    added to a bucket if it has enough ``remaining`` shingles to match the bucket's smallest set.
    ``met_in`` is the set's next rarer shingle; sets that share it are compared in another bucket.
    """

    def build_postings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, offsets = flatten_binary_column(batch["shingles"])
            shingles = data.view(np.int64)
            order = np.argsort(shingles)
            boundaries = find_run_boundaries(shingles[order])
            row_indices = np.repeat(np.arange(batch.num_rows), np.diff(offsets) // 8)[
                order
            ]
            posting_nodes = (
                batch.select(["node", "n_shingles"]).take(row_indices).to_struct_array()
            )
            yield pa.record_batch(
                {
                    "bucket": shingles[order[boundaries[:-1]]],
                    "holders": pa.ListArray.from_arrays(boundaries, posting_nodes),
                }
            )

    # Emit each shingle once per batch so that template shingles don't become hot join keys.
    postings = shingle_sets.select("node", "n_shingles", "shingles").mapInArrow(
        build_postings, "bucket long, holders array<struct<node long, n_shingles long>>"
    )
    frequencies = postings.groupBy("bucket").agg(
        F.sum(F.size("holders")).alias("count")
    )
    shared_postings = postings.join(
        scratch.keep(frequencies.filter("count > 1")), "bucket"
    )
    frequency_window = Window.partitionBy("node").orderBy(F.desc("count"), "bucket")
    ranked = shared_postings.select("bucket", "count", F.inline("holders")).withColumns(
        {
            "remaining": F.row_number().over(frequency_window).cast("long"),
            "met_in": F.lead("bucket").over(frequency_window),
        }
    )
    prefixes = scratch.keep(ranked.filter(f"100 * remaining >= {percent} * n_shingles"))

    def can_match(size_col: str) -> str:
        return f"{100 + percent} * remaining >= {percent} * (n_shingles + {size_col})"

    smaller_side = prefixes.filter(can_match("n_shingles")).groupBy("bucket")
    min_sizes = scratch.keep(smaller_side.agg(F.min("n_shingles").alias("smallest")))
    entries = prefixes.join(min_sizes, "bucket").filter("n_shingles >= smallest")
    return entries.filter(can_match("smallest")).select("bucket", "node", "met_in")


def _build_sets_and_bitmaps(
    texts: DataFrame, similarity: SimilaritySettings
) -> DataFrame:
    """Compute the shingle count, shingle set and parity bitmap for each ``node``."""

    def shingle_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_by_bytes(batches, _SLICE_BYTES):
            shingles, offsets = min_max_hash.compute_shingle_sets(
                batch["text"], similarity.words
            )
            bitmaps = min_max_hash.compute_parity_bitmaps(shingles, offsets)
            yield pa.record_batch(
                {
                    "node": batch["node"],
                    "n_shingles": np.diff(offsets),
                    "shingles": build_binary_column(shingles, offsets),
                    "bitmap": build_binary_column(
                        bitmaps, np.arange(len(offsets)) * bitmaps.shape[1]
                    ),
                }
            )

    schema = "node long, n_shingles long, shingles binary, bitmap binary"
    return (
        texts.select("node", "text")
        .dropDuplicates(["node"])
        .mapInArrow(shingle_batches, schema)
    )


def _assign_block(count: str, tile_rows: int) -> tuple[Column, Column]:
    """Hash-partition ``count`` nodes into blocks, returning a node's block id and all block ids."""
    n_blocks = F.ceil(F.col(count) / tile_rows)
    return F.pmod(F.xxhash64("bucket", "node"), n_blocks), F.sequence(
        F.lit(0), n_blocks - 1
    )


def _build_intra_block_tiles(members: DataFrame, tile_rows: int) -> DataFrame:
    block_id, _ = _assign_block("size", tile_rows)
    return members.select(
        F.xxhash64("bucket", block_id).alias("tile"),
        "node",
        F.col("node").alias("component"),
        F.lit(True).alias("probe"),
        F.lit(True).alias("target"),
    )


def _find_unresolved_members(members: DataFrame, components: DataFrame) -> DataFrame:
    """Return the members of buckets that still have pairs to compare.

    Members need no comparison if they are in the same component or are compared in another bucket.
    ``outsiders`` counts the members outside the bucket's largest such group (``circle``).
    """
    labelled = members.join(components, "node", "left").selectExpr(
        *members.columns,
        "nvl(root, node) AS component",
        """array_compact(array((0 AS kind, nvl(root, node) AS id),
                               nvl2(met_in, (1 AS kind, met_in AS id), NULL))) AS circles""",
    )
    largest_groups = (
        labelled.select("bucket", "size", F.explode("circles").alias("circle"))
        .groupBy("bucket", "size", "circle")
        .count()
        .groupBy("bucket", "size")
        .agg(F.max(F.struct("count", "circle")).alias("top"))
        .selectExpr("bucket", "top.circle", "size - top.count AS outsiders")
        .filter("outsiders > 0")
    )
    is_outsider = "NOT array_contains(circles, circle) AS is_outsider"
    unresolved = labelled.join(largest_groups, "bucket")
    return unresolved.selectExpr(
        *members.columns, "component", "outsiders", is_outsider
    )


def _split_skewed_buckets(
    unsettled: DataFrame,
    components: DataFrame,
    shingle_sets: DataFrame,
    percent: int,
    tile_rows: int,
    scratch: Scratch,
) -> DataFrame:
    """Return the unresolved members, rebucketing those in skewed buckets by their rare shingles."""
    is_skewed = F.col("outsiders") > tile_rows
    skewed_nodes = unsettled.filter(is_skewed).select("node")
    if skewed_nodes.isEmpty():
        return unsettled
    # These sets may be sparse across partitions, so rebalance to get many of them per batch.
    skewed_sets = shingle_sets.join(skewed_nodes.distinct(), "node", "semi").hint(
        "rebalance"
    )
    entries = scratch.keep(_build_prefix_filter_entries(skewed_sets, percent, scratch))
    rebucketed = _find_unresolved_members(
        scratch.keep(_find_candidate_buckets(entries)), components
    )
    return scratch.keep(rebucketed).unionByName(unsettled.filter(~is_skewed))


def _tiles_across_components(unsettled: DataFrame, tile_rows: int) -> DataFrame:
    """Assign tiles so that each ``is_outsider`` row shares one with every member of its bucket."""
    probe_block, probe_blocks = _assign_block("outsiders", tile_rows)
    target_block, target_blocks = _assign_block("size", tile_rows)
    probe_tiles = F.transform(
        target_blocks, lambda block: F.xxhash64("bucket", probe_block, block)
    )
    target_tiles = F.transform(
        probe_blocks, lambda block: F.xxhash64("bucket", block, target_block)
    )

    def explode_tiles(df: DataFrame, tiles: Column, is_probe: bool) -> DataFrame:
        flags = F.lit(is_probe).alias("probe"), F.lit(not is_probe).alias("target")
        return df.select(F.explode(tiles).alias("tile"), "node", "component", *flags)

    probes = unsettled.filter("is_outsider")
    return explode_tiles(probes, probe_tiles, True).union(
        explode_tiles(unsettled, target_tiles, False)
    )


def _find_candidate_pairs(
    batch: pa.RecordBatch, percent: int, every_pair: bool
) -> pa.RecordBatch:
    """Return the cross-component pairs in each tile that pass the bitmap filter.

    Unless ``every_pair`` is set, return only a spanning forest, preferring the closest pairs.
    """
    nodes = batch["node"].to_numpy()
    sizes = batch["n_shingles"].to_numpy()
    components = batch["component"].to_numpy().copy()
    is_probe, is_target = (
        batch[name].to_numpy(zero_copy_only=False) for name in ("probe", "target")
    )
    bitmaps = (
        flatten_binary_column(batch["bitmap"])[0]
        .view(np.uint64)
        .reshape(len(nodes), -1)
    )
    pairs = [np.empty((2, 0), np.int64)]
    for start, end in pairwise(find_run_boundaries(batch["tile"].to_numpy()).tolist()):
        targets = start + np.flatnonzero(is_target[start:end])
        for row in (start + np.flatnonzero(is_probe[start:end])).tolist():
            candidates = targets[components[targets] != components[row]]
            if not len(candidates):
                continue
            hamming = np.bitwise_count(bitmaps[candidates] ^ bitmaps[row]).sum(
                axis=1, dtype=np.int64
            )
            min_distance = np.maximum(hamming, np.abs(sizes[candidates] - sizes[row]))
            slack = (100 - percent) * (sizes[candidates] + sizes[row]) - (
                100 + percent
            ) * min_distance
            if not (within_bound := slack >= 0).any():
                continue
            candidates = candidates[within_bound][
                np.argsort(-slack[within_bound], kind="stable")
            ]
            if not every_pair:
                merged_components, closest = np.unique(
                    components[candidates], return_index=True
                )
                candidates = candidates[closest]
                tile_components = components[start:end]
                tile_components[np.isin(tile_components, merged_components)] = (
                    components[row]
                )
            pairs.append(
                [
                    np.maximum(nodes[candidates], nodes[row]),
                    np.minimum(nodes[candidates], nodes[row]),
                ]
            )
    return pa.record_batch(dict(zip(("node", "root"), np.concatenate(pairs, axis=1))))


def _verify_candidate_pairs(
    tiles: DataFrame, shingle_sets: DataFrame, percent: int, every_pair: bool
) -> DataFrame:
    """Return candidate pairs (``node``, ``root``), with ``linked`` set if their full sets match."""

    def generate_candidates(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_key(batches, "tile"):
            yield _find_candidate_pairs(batch, percent, every_pair)

    def meets_jaccard_threshold(left: pa.Scalar, right: pa.Scalar) -> bool:
        merged = np.sort(
            np.frombuffer(left.as_py() + right.as_py(), np.uint64), kind="stable"
        )
        n_shared = np.count_nonzero(merged[1:] == merged[:-1])
        return bool(100 * n_shared >= percent * (len(merged) - n_shared))

    def verify_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            is_match = pa.array(
                map(meets_jaccard_threshold, batch["left"], batch["right"]), pa.bool_()
            )
            yield batch.select(["node", "root"]).append_column("linked", is_match)

    tiles_with_bitmaps = tiles.join(shingle_sets.drop("shingles"), "node").repartition(
        "tile"
    )
    sorted_tiles = tiles_with_bitmaps.sortWithinPartitions("tile", "node")
    pairs = sorted_tiles.mapInArrow(
        generate_candidates, "node long, root long"
    ).distinct()
    left = shingle_sets.selectExpr("node", "shingles AS left")
    right = shingle_sets.selectExpr("node AS root", "shingles AS right")
    set_pairs = (
        pairs.join(left, "node")
        .join(right, "root")
        .select("node", "root", "left", "right")
    )
    return set_pairs.mapInArrow(verify_batches, "node long, root long, linked boolean")


def _cluster_members(
    members: DataFrame,
    shingle_sets: DataFrame,
    percent: int,
    tile_rows: int,
    scratch: Scratch,
) -> DataFrame:
    """Map each non-root node to its ``root``, the smallest node in its connected component."""

    def run_pass(tiles: DataFrame, every_pair: bool) -> tuple[DataFrame, int, int]:
        pairs = scratch.keep(
            _verify_candidate_pairs(tiles, shingle_sets, percent, every_pair)
        )
        n_candidates, n_matches = pairs.agg(F.count("*"), F.count_if("linked")).first()
        return (
            pairs.filter("linked").drop("linked"),
            n_matches,
            n_candidates - n_matches,
        )

    edges, _, _ = run_pass(
        _build_intra_block_tiles(members, tile_rows), every_pair=False
    )
    components = connected_components(edges, scratch)
    unresolved = scratch.keep(_find_unresolved_members(members, components))
    unresolved = _split_skewed_buckets(
        unresolved, components, shingle_sets, percent, tile_rows, scratch
    )
    for every_pair in (False, True):
        if unresolved.isEmpty():
            break
        edges, n_matches, n_rejected = run_pass(
            _tiles_across_components(unresolved, tile_rows), every_pair
        )
        if n_matches:
            components = connected_components(components.unionByName(edges), scratch)
        if every_pair or not n_rejected:
            break
        # Components only merge, so the same tiles still cover every remaining pair.
        relabelled = unresolved.join(components, "node", "left")
        unresolved = relabelled.withColumn("component", F.nvl("root", "node")).drop(
            "root"
        )
    return components


def find_near_duplicate_groups(
    docs: DataFrame,
    similarity: SimilaritySettings = SimilaritySettings(),
    tile_rows: int = 256,
) -> DataFrame:
    """Assign each row to a group of near duplicates.

    Returns ``doc_id``, ``text_key``, ``n_shingles``, ``component_id``, ``kept`` and ``keeper``.
    ``component_id`` is the smallest id in the row's connected component, and ``kept`` is true if
    that is the row's own id. When ids repeat, ``keeper`` is true for only one text per group.

    Null texts and texts without words match nothing, and long texts are not truncated. Duplicate
    rows are all returned and grouped together; a shared id alone is not a match. Null ids sort
    last, so ``component_id`` is null only if the group has no other id. Other columns are ignored,
    and empty input gives an empty result. Shingles are compared by their 64-bit hashes.
    """
    texts = _with_text_key(docs)
    with Scratch(docs.sparkSession) as scratch:
        sketches = scratch.keep(_compute_sketches(texts, similarity))
        unique_sketches = sketches.groupBy("text_key").agg(
            F.min("doc_id").alias("doc_id"),
            *(F.first(c).alias(c) for c in ("n_shingles", "bands")),
        )
        nodes = scratch.keep(
            unique_sketches.withColumn("node", F.monotonically_increasing_id())
        )
        members = scratch.keep(_find_candidate_buckets(_explode_bands(nodes)))

        # Include doc_id in the join key to select only one of a text's exact duplicates.
        candidates = nodes.join(members.select("node").distinct(), "node", "semi")
        candidates = candidates.selectExpr("node", "(doc_id, text_key) AS row")
        candidate_texts = texts.selectExpr("text", "(doc_id, text_key) AS row").join(
            candidates, "row"
        )
        shingle_sets = scratch.keep(
            _build_sets_and_bitmaps(candidate_texts, similarity)
        )
        components = _cluster_members(
            members, shingle_sets, similarity.percent, tile_rows, scratch
        )

        labelled = nodes.join(components, "node", "left").selectExpr(
            "doc_id", "text_key", "nvl(root, node) AS component"
        )
        canonical_doc = F.min(F.struct(F.isnull("doc_id"), "doc_id", "text_key")).alias(
            "first"
        )
        # Materialize, because AQE cannot split a skewed join that directly follows an aggregation.
        canonical_by_component = scratch.keep(
            labelled.groupBy("component").agg(canonical_doc)
        )
        canonical_by_text = labelled.drop("doc_id").join(
            canonical_by_component, "component"
        )
        is_empty = F.col("n_shingles") == 0
        component_id = F.when(is_empty, F.col("doc_id")).otherwise(
            F.col("first.doc_id")
        )
        has_canonical_id = component_id.eqNullSafe(F.col("doc_id"))
        is_canonical = has_canonical_id & (
            is_empty | (F.col("text_key") == F.col("first.text_key"))
        )
        return stored(
            sketches.drop("bands")
            .join(canonical_by_text, "text_key")
            .select(
                "doc_id",
                "text_key",
                "n_shingles",
                component_id.alias("component_id"),
                has_canonical_id.alias("kept"),
                is_canonical.alias("keeper"),
            )
        )


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilaritySettings = SimilaritySettings()
) -> DataFrame:
    """Keep one row per group from ``find_near_duplicate_groups``, preserving all columns.

    Ties between rows with the same id and text are broken by a hash of the other columns.
    """
    canonical_docs = find_near_duplicate_groups(docs, similarity).filter("keeper")
    canonical_keys = canonical_docs.selectExpr("(doc_id, text_key) AS key")
    key = F.struct(
        F.col("doc_id").cast("long").alias("doc_id"), digest(utf8()).alias("text_key")
    )
    keyed = docs.select(F.struct("*").alias("row"), key.alias("key"))
    # Aggregate first to combine duplicate rows before the shuffle, which the join then reuses.
    deduped = keyed.groupBy("key").agg(
        F.min_by("row", F.xxhash64(F.to_json("row"))).alias("row")
    )
    return deduped.join(canonical_keys, "key", "semi").select("row.*")
