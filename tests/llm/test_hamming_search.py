"""Test multi-index Hamming search against a brute-force reference."""

from __future__ import annotations

import random

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tests.llm.corpus import in_order
from txnrisk.llm import hamming_search, queries
from txnrisk.llm.hamming_search import find_nearest_codes, sign_code
from txnrisk.sources.tables import create_small_dataframe


def brute_force_neighbors(
    rows: list[tuple], wanted: list[tuple], k: int, width: int
) -> list[tuple]:
    def normalize_codes(entries):
        valid_entries = {entry for entry in entries if None not in entry}
        return [
            (code_id, int.from_bytes(code.ljust(width, b"\0")))
            for code_id, code in valid_entries
        ]

    result, candidates = [], normalize_codes(rows)
    for query_id, query in normalize_codes(wanted):
        ranked = sorted(
            ((query ^ code).bit_count(), n) for n, code in candidates if n != query_id
        )
        result += [
            (query_id, rank, n, distance)
            for rank, (distance, n) in enumerate(ranked[:k], 1)
        ]
    return in_order(result)


def make_codes_df(spark, rows):
    df = create_small_dataframe(spark, rows, "id long, code binary")
    return df.withColumns({name: F.lit("extra") for name in ("shard", "block", "rank")})


@pytest.mark.parametrize(
    "width, shard_rows", [(8, 1 << 16), (5, 70), (1, 200), (4, 2), (64, 90)]
)
def test_neighbors_match_brute_force(spark, width, shard_rows):
    rng = random.Random(width)
    common_code = rng.randbytes(width)
    rows = [
        (n, common_code if n % 3 == 0 else rng.randbytes(width)) for n in range(400)
    ]
    rows += [
        rows[20],
        (40, rng.randbytes(width)),
        (None, common_code),
        (420, None),
        (440, b""),
    ]
    query_rows = [row for row in rows if (row[0] or 0) % 20 == 0]
    actual = find_nearest_codes(
        make_codes_df(spark, rows), make_codes_df(spark, query_rows), 7, shard_rows
    )
    assert in_order(actual.collect()) == brute_force_neighbors(
        rows, query_rows, 7, width
    )


def test_search_stops_early_once_result_is_exact_across_all_shards(spark, monkeypatch):
    rng = random.Random(1)
    rounds = []
    original_probes = hamming_search._Index.probes
    rows = [(code_id, rng.randbytes(8)) for code_id in range(5000)]

    def spy_probes(index, searches, *radii):
        probes = original_probes(index, searches, *radii)
        index_stats = index.shards.selectExpr("count(*)", "sum(size(entries))").first()
        rounds.append((radii, searches.count(), probes.count(), *index_stats))
        return probes

    monkeypatch.setattr(hamming_search._Index, "probes", spy_probes)
    nearby_code = (int.from_bytes(rows[17][1]) ^ 0x0001_0001_0003_0001).to_bytes(8)
    rows += [(5000, rows[17][1]), (5001, rows[18][1])]
    query_rows = [(-1, nearby_code), (-2, nearby_code), (-3, rows[18][1])]
    actual = find_nearest_codes(
        make_codes_df(spark, rows),
        make_codes_df(spark, query_rows),
        k=1,
        shard_rows=1000,
    )
    assert in_order(actual.collect()) == [
        (-3, 1, 18, 0),
        (-2, 1, 17, 5),
        (-1, 1, 17, 5),
    ]
    # Each code is indexed once per segment. A search probes 1 of a table's 16 buckets, then 5.
    assert rounds == [
        ((0, 0), 2, 2 * 4, 64, 4 * 5002),
        ((1, 1), 1, 4 * 5, 64, 4 * 5002),
    ]


def test_small_or_empty_input_returns_fewer_than_k_neighbors(spark):
    pair_df = make_codes_df(spark, [(1, b"\x00\x00"), (2, b"\xff\xff")])
    empty_df = make_codes_df(spark, [])
    assert in_order(find_nearest_codes(pair_df, pair_df).collect()) == [
        (1, 1, 2, 16),
        (2, 1, 1, 16),
    ]
    assert (
        find_nearest_codes(empty_df, pair_df).count()
        == find_nearest_codes(pair_df, empty_df).count()
        == 0
    )


def test_sign_code_handles_edge_case_vectors(spark):
    vectors = [
        ([1.0, -1.0, 0.0, None, float("nan"), 2.0, 0.0, 0.0, 3.0],),
        ([],),
        (None,),
    ]
    df = create_small_dataframe(spark, vectors, "vector array<float>")
    assert [row[0] for row in df.select(sign_code(df.vector)).collect()] == [
        b"\x84\x80",
        None,
        None,
    ]


def test_query_matches_brute_force_on_sample_embeddings(spark, corpus_dir):
    embeddings = pq.read_table(f"{corpus_dir}/embeddings.parquet").to_pylist()
    rows = [
        (row["vec_id"], np.packbits(np.array(row["embedding"]) > 0).tobytes())
        for row in embeddings
    ]
    expected = brute_force_neighbors(
        rows, [row for row in rows if row[0] % 20 == 0], 10, len(rows[0][1])
    )
    assert in_order(queries.hamming_neighbors(spark, corpus_dir).collect()) == expected
