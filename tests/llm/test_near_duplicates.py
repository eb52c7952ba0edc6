"""Test near-duplicate grouping against a brute-force pairwise comparison."""

from __future__ import annotations

import random
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.corpus import (
    documents,
    in_order,
    lower,
    make_edge_case_rows,
    prose,
    split_words,
)
from txnrisk.llm import min_max_hash, near_duplicates, queries
from txnrisk.llm.components import connected_components
from txnrisk.llm.near_duplicates import (
    SimilaritySettings,
    drop_near_duplicates,
    find_near_duplicate_groups,
)
from txnrisk.llm.scratch import Scratch
from txnrisk.sources.tables import create_small_dataframe

COLUMNS = ("doc_id", "n_shingles", "component_id", "kept")


def shingles(text: str | None, size: int) -> set[tuple]:
    words = split_words(lower(text))
    n_shingles = max(len(words) - size + 1, 1) if words else 0
    return {tuple(words[start : start + size]) for start in range(n_shingles)}


def components(n_nodes: int, edges) -> list[set[int]]:
    groups = [{node} for node in range(n_nodes)]
    for left, right in edges:
        if groups[left] is not groups[right]:
            merged = groups[left] | groups[right]
            for node in merged:
                groups[node] = merged
    return groups


def brute_force_groups(rows: list[tuple], shingle_size: int) -> list[tuple]:
    shingle_sets = [shingles(text, shingle_size) for _, text in rows]

    def is_near_duplicate(left: set, right: set) -> bool:
        if not left or 5 * min(len(left), len(right)) < 4 * max(len(left), len(right)):
            return False
        return 100 * len(left & right) >= 80 * len(left | right)

    edges = (
        (i, j)
        for i, j in combinations(range(len(rows)), 2)
        if is_near_duplicate(shingle_sets[i], shingle_sets[j])
    )
    result = []
    for (doc_id, _), doc_shingles, group in zip(
        rows, shingle_sets, components(len(rows), edges)
    ):
        min_id = min(
            (rows[node][0] for node in group if rows[node][0] is not None), default=None
        )
        result.append((doc_id, len(doc_shingles), min_id, doc_id == min_id))
    return in_order(result)


def mutate_text(text: str, seed: int, n_edits: int) -> str:
    rng, words = random.Random(seed), text.split()
    for _ in range(n_edits):
        words[rng.randrange(len(words))] = f"new{rng.random()}"
    return " ".join(words)


def test_min_max_signatures_give_unbiased_jaccard_estimate():
    words = [f"w{n}" for n in range(300)]
    texts = pa.array([" ".join(words[:200]).encode(), " ".join(words[100:]).encode()])
    shingle_sets = min_max_hash.compute_shingle_sets(texts, 1)
    signatures = min_max_hash.compute_min_max_signatures(
        *shingle_sets, permutations=4000, seed=1
    )
    match_rates = (signatures[..., 0] == signatures[..., 1]).mean(axis=1)
    assert match_rates == pytest.approx([1 / 3, 1 / 3], abs=0.03)
    assert (signatures[0] < signatures[1]).all()


def test_bitmap_distance_is_lower_bound_on_symmetric_difference():
    texts = [mutate_text(prose(1, 900), seed, 10 * seed) for seed in range(12)]
    shingle_sets = min_max_hash.compute_shingle_sets(
        pa.array([text.encode() for text in texts]), 2
    )
    bitmaps = min_max_hash.compute_parity_bitmaps(*shingle_sets)
    for i, j in combinations(range(len(texts)), 2):
        exact_distance = len(shingles(texts[i], 2) ^ shingles(texts[j], 2))
        assert (
            0.6 * exact_distance
            <= np.bitwise_count(bitmaps[i] ^ bitmaps[j]).sum()
            <= exact_distance
        )


def test_connected_components_handles_chain_and_star_in_small_chunks(spark):
    nodes = random.Random(1).sample(range(260), 260)
    edges = [
        *zip(nodes[:119], nodes[1:120]),
        *((nodes[120], leaf) for leaf in nodes[120:250]),
    ]
    with Scratch(spark) as scratch:
        edges_df = scratch.keep(
            create_small_dataframe(spark, edges + edges[:5], "node long, root long")
        )
        root_by_node = dict(
            connected_components(edges_df, scratch, chunk_edges=60).collect()
        )
    expected_roots = map(min, components(260, edges))
    assert root_by_node == {
        node: root for node, root in enumerate(expected_roots) if node != root
    }


@pytest.mark.parametrize("size, tile_rows", [(2, 4), (5, 256)])
def test_groups_match_brute_force(spark, size, tile_rows):
    base_text, passage = prose(1, 150), prose(2, 100)
    texts = [mutate_text(base_text, seed, seed % 24) for seed in range(90)]
    texts += [f"{passage} {prose(100 + seed, 4 + seed)}" for seed in range(30)]
    # These shingle sets saturate their bitmaps, so only an exact comparison can reject a pair.
    texts += [mutate_text(prose(3, 6000), seed, 80 + 40 * seed) for seed in range(10)]
    mutated_text = prose(4, 120)
    texts += [mutated_text := mutate_text(mutated_text, seed, 2) for seed in range(20)]
    texts += [base_text.upper(), "a b c d e", "a b c d e f", "a b c d e f g h", "b a"]
    rows = [
        *zip(random.Random(5).sample(range(1000), len(texts)), texts),
        *make_edge_case_rows(),
    ]
    actual = find_near_duplicate_groups(
        documents(spark, rows), SimilaritySettings(words=size), tile_rows
    )
    assert in_order(actual.select(*COLUMNS).collect()) == brute_force_groups(rows, size)


def test_documents_sharing_a_template_avoid_pairwise_comparison(spark, monkeypatch):
    tile_counts = []
    original_tiles_fn = near_duplicates._tiles_across_components

    def spy_tiles(*args):
        tile_counts.append((tiles := original_tiles_fn(*args)).count())
        return tiles

    monkeypatch.setattr(near_duplicates, "_tiles_across_components", spy_tiles)
    template = prose(0, 200)
    suffix_lengths = [42] * 1500 + [12, 22, 32, 36, 37, 38, 50]
    rows = [
        (n, f"{template} {prose(n + 1, n_words)}")
        for n, n_words in enumerate(suffix_lengths)
    ]
    rows.append((2000, mutate_text(rows[7][1], 1, 1)))
    actual = (
        find_near_duplicate_groups(documents(spark, rows), tile_rows=64)
        .select(*COLUMNS)
        .collect()
    )

    expected_duplicates = [
        row for row in brute_force_groups([*rows[:100], *rows[1500:]], 5) if not row[3]
    ]
    assert (
        in_order(row for row in actual if not row.kept) == expected_duplicates
        and len(expected_duplicates) >= 3
    )
    assert sum(tile_counts) < len(rows)


def test_text_spanning_multiple_slices_is_compared_in_full(spark):
    text = prose(1, 190_000)
    rows = [(1, text), (2, mutate_text(text, 1, 2000)), (3, text[: len(text) * 3 // 4])]
    actual = (
        find_near_duplicate_groups(documents(spark, rows)).select(*COLUMNS).collect()
    )
    assert in_order(actual) == brute_force_groups(rows, 5)


def test_deduplication_keeps_one_row_per_group(spark):
    text = prose(1, 200)
    rows = [
        (3, text, "en"),
        (3, text, "de"),
        (3, mutate_text(text, 1, 1), "en"),
        (7, text, "en"),
        (None, text, "en"),
        (8, None, "en"),
        (9, "", "en"),
        (None, prose(2, 50), "en"),
    ]
    docs = documents(spark, rows)
    deduplicated = drop_near_duplicates(docs)
    assert deduplicated.columns == docs.columns
    assert in_order(deduplicated.select("doc_id").collect()) == [
        (3,),
        (8,),
        (9,),
        (None,),
    ]


def test_empty_input_returns_no_rows(spark):
    assert drop_near_duplicates(documents(spark, [])).count() == 0


def test_query_matches_brute_force_on_sample_corpus(spark, corpus_dir, corpus_texts):
    actual = queries.near_duplicates(spark, corpus_dir).collect()
    assert in_order(actual) == brute_force_groups(corpus_texts, 2)
