"""Tests for SimHash fingerprints and grouping against a brute-force pairwise reference."""

from __future__ import annotations

import random
from itertools import combinations

import pytest
import xxhash
from pyspark.sql import functions as F

from tests.llm.corpus import (
    documents,
    in_order,
    lower,
    make_edge_case_rows,
    prose,
    split_words,
)
from tests.llm.test_near_duplicates import components, mutate_text
from txnrisk.llm import queries, scratch
from txnrisk.llm.simhash import (
    generate_deletion_variants,
    find_fingerprint_groups,
    compute_fingerprints,
    find_simhash_groups,
)
from txnrisk.sources.tables import create_small_dataframe

ALL_BITS = (1 << 64) - 1


def to_int64(bits: int) -> int:
    return bits - (bits >> 63 << 64)


def reference_fingerprint(text: str | None, shingle_size: int = 4) -> int:
    words = split_words(lower(text))
    starts = range(max(len(words) - shingle_size + 1, 1) if words else 0)
    hashes = [
        xxhash.xxh64_intdigest(" ".join(words[n : n + shingle_size]).encode(), 42)
        for n in starts
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def brute_force_groups(rows: list[tuple], max_distance: int = 4) -> list[tuple]:
    edges = (
        (i, j)
        for (i, (_, left)), (j, (_, right)) in combinations(enumerate(rows), 2)
        if None not in (left, right)
        and ((left ^ right) & ALL_BITS).bit_count() <= max_distance
    )
    result = []
    for (doc_id, fingerprint), group in zip(rows, components(len(rows), edges)):
        min_doc_id = min(
            (rows[i][0] for i in group if rows[i][0] is not None), default=None
        )
        result.append((doc_id, fingerprint, min_doc_id, doc_id == min_doc_id))
    return in_order(result)


def flip_bits(bits: int, positions) -> int:
    return to_int64(bits ^ sum(1 << position for position in positions))


def collect_groups(spark, rows: list[tuple], *args) -> list[tuple]:
    df = create_small_dataframe(spark, rows, "doc_id long, fingerprint long")
    return in_order(find_fingerprint_groups(df, *args).collect())


def test_simhash_groups_match_brute_force(spark):
    base = prose(1, 400)
    texts = [mutate_text(base, seed, seed % 9) for seed in range(60)]
    texts += [
        base.upper(),
        base.replace(" ", "\t \n"),
        "a b c d",
        "a b c d e",
        "b a",
        "x " * 50,
    ]
    # One text exceeds the chunk size that a task processes at a time.
    rows = [*enumerate(texts), *make_edge_case_rows(long_words=190_000)]
    expected = brute_force_groups(
        [(n, to_int64(reference_fingerprint(text))) for n, text in rows]
    )
    assert in_order(find_simhash_groups(documents(spark, rows)).collect()) == expected


def test_short_text_fingerprint_matches_xxhash64_of_normalized_text(spark):
    df = compute_fingerprints(documents(spark, [(1, " Three\tSHORT  wörds\n")]))
    assert (
        df.filter(
            F.col("fingerprint") == F.xxhash64(F.lit("three short wörds"))
        ).count()
        == 1
    )


@pytest.mark.parametrize("max_distance", [0, 1, 4, 7])
def test_finds_pairs_within_max_distance_regardless_of_bit_positions(
    spark, max_distance
):
    rng = random.Random(max_distance)
    fingerprints = []
    for distance in [max_distance, max_distance + 1] * 200:
        bits = rng.getrandbits(64)
        fingerprints += [
            to_int64(bits),
            flip_bits(bits, rng.sample(range(64), distance)),
        ]
    rows = [
        *enumerate(fingerprints),
        (-1, None),
        (None, None),
        (None, fingerprints[0]),
        (-2, -1),
        (-3, 0),
    ]
    assert collect_groups(spark, rows, max_distance) == brute_force_groups(
        rows, max_distance
    )


@pytest.mark.parametrize("crowd", [1, 6, 512])
def test_skewed_variant_buckets_do_not_lose_matches(spark, crowd):
    rng = random.Random(3)
    dense_base = rng.getrandbits(64)
    sparse_base = rng.getrandbits(64)
    fingerprints = [
        flip_bits(dense_base, rng.sample(range(0, 64, 2), rng.randrange(9)))
        for _ in range(400)
    ]
    # These differ by at most one bit in the first segment, but few are within the maximum distance.
    fingerprints += [
        flip_bits(sparse_base, rng.sample([5, *range(21, 64)], 5)) for _ in range(150)
    ]
    rows = list(zip(rng.sample(range(9999), len(fingerprints)), fingerprints))
    expected = brute_force_groups(rows)
    assert 50 < len({row[2] for row in expected}) < 300
    assert collect_groups(spark, rows, 4, crowd) == expected


def test_variant_join_matches_pair_at_most_once_per_segment(spark):
    nodes_df = create_small_dataframe(spark, [(0,), (1 << 30,)], "node long")
    variants_df = generate_deletion_variants(nodes_df, max_distance=4)
    left_df = variants_df.filter("node = 0 AND is_left")
    right_df = variants_df.filter("node > 0 AND is_right")
    matches_df = left_df.join(right_df, ["wildcard", "value"]).select("wildcard")
    assert variants_df.count() == 2 * 64 and in_order(matches_df.collect()) == [
        (0,),
        (30,),
        (42,),
    ]


def broadcasts_exploded_rows(plan, is_broadcast: bool = False) -> bool:
    if plan.nodeName() == "Generate" and is_broadcast:
        return True
    is_broadcast |= plan.nodeName() == "BroadcastExchange"
    children = map(plan.children().apply, range(plan.children().size()))
    return any(broadcasts_exploded_rows(child, is_broadcast) for child in children)


def test_exploded_variants_are_never_broadcast(spark, monkeypatch):
    plans = []
    original_write_table = scratch.write_table

    def capture_plan_and_write(df, folder):
        plan = df._jdf.queryExecution().executedPlan()
        plans.append(
            plan.initialPlan() if plan.nodeName() == "AdaptiveSparkPlan" else plan
        )
        return original_write_table(df, folder)

    monkeypatch.setattr(scratch, "write_table", capture_plan_and_write)
    rng = random.Random(5)
    rows = [(n, flip_bits(0, rng.sample(range(21, 64), 4))) for n in range(40)]
    assert collect_groups(spark, rows, 4, 6) == brute_force_groups(rows)
    assert plans and not any(map(broadcasts_exploded_rows, plans))


def test_empty_input_produces_no_groups(spark):
    assert find_simhash_groups(documents(spark, [])).count() == 0


def test_simhash_query_matches_brute_force_on_sample_corpus(
    spark, corpus_dir, corpus_texts
):
    groups = brute_force_groups(
        [(doc_id, reference_fingerprint(text)) for doc_id, text in corpus_texts]
    )
    expected = [
        (doc_id, f"{fingerprint:016x}", *rest) for doc_id, fingerprint, *rest in groups
    ]
    assert in_order(queries.simhash_duplicates(spark, corpus_dir).collect()) == expected
