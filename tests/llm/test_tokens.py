"""Tests for encoding, bit-packed files and sequence packing against the tokenizers library."""

from __future__ import annotations

import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tests.llm.corpus import documents, make_edge_case_rows, prose
from txnrisk.llm import queries
from txnrisk.llm.packing import (
    Limits,
    pack_examples,
    explode_segments,
    pack_by_dot_product,
)
from txnrisk.llm.token_files import (
    required_bit_width,
    pack_bits,
    unpack_bits,
    write_token_files,
)
from txnrisk.llm.tokenizing import Encoder, resolve_tokenizer_path

WORDS = "word_bpe_49k.json"
BYTES = "byte_bpe_50k.json"


def load_reference_encoder(name: str):
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(name))
    tokenizer.encode_special_tokens = True
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


def unpack_ids(data: bytes) -> list[int]:
    return np.frombuffer(data, "<u4").tolist()


@pytest.mark.parametrize("name", [WORDS, BYTES])
def test_per_word_encoding_matches_full_text_encoding(name):
    encoder = Encoder(Tokenizer.from_file(resolve_tokenizer_path(name)).to_str())
    reference_encode = load_reference_encoder(name)
    alphabet = "   \n\n\t\r\u00a0\u2003\x1c\x85\u0301aAbs'1.,é😀Σ<|>"

    @settings(max_examples=1500, deadline=None, database=None)
    @given(st.lists(st.text(alphabet, max_size=14), min_size=1, max_size=5))
    def assert_matches_reference(texts):
        ids, offsets = encoder.encode(pa.array([text.encode() for text in texts]))
        actual = [part.tolist() for part in np.split(ids, offsets[1:-1])]
        assert actual == list(map(reference_encode, texts))

    assert_matches_reference()


def test_bit_width_is_minimal_for_vocabulary_size():
    assert [required_bit_width(size) for size in (1, 2, 3, 32768, 32769, 49408)] == [
        1,
        1,
        2,
        15,
        16,
        16,
    ]
    assert pack_bits(np.array([5, 0, 7]), 3) == bytes([0b11000101, 0b1])


@pytest.mark.parametrize("bits", [1, 7, 15, 16, 17, 32])
def test_bit_packed_id_ranges_round_trip(bits):
    ids = np.random.default_rng(bits).integers(0, 1 << bits, 101)
    payload = pack_bits(ids, bits)
    assert len(payload) == -(-101 * bits // 8)
    for start, count in [(0, 101), (0, 0), (3, 1), (37, 20), (100, 1)]:
        assert (
            unpack_bits(payload, bits, start, count).tolist()
            == ids[start:][:count].tolist()
        )


@pytest.mark.parametrize("end_id, bits", [(1, 16), (70_000, 17)])
def test_token_files_round_trip(spark, tmp_path, many_partitions, end_id, bits):
    rows = [
        (doc_id, prose(doc_id, 50)) for doc_id in range(60, 0, -1)
    ] + make_edge_case_rows()
    output_dir = str(tmp_path / "ids")
    encode = load_reference_encoder(WORDS)
    token_files = write_token_files(
        documents(spark, rows), output_dir, resolve_tokenizer_path(WORDS), end_id, 500
    )
    actual = token_files.documents().orderBy("start").collect()

    assert token_files.bits == bits
    assert [row.doc_id for row in actual] == sorted(
        (doc_id for doc_id, _ in rows), key=lambda doc_id: (doc_id is None, doc_id)
    )
    assert Counter((row.doc_id, *unpack_ids(row.ids)) for row in actual) == Counter(
        (doc_id, *encode(text), end_id) for doc_id, text in rows
    )
    token_stream = [token for row in actual for token in unpack_ids(row.ids)]
    assert [row.start for row in actual] == np.cumsum(
        [0, *(r.n_tokens for r in actual)]
    )[:-1].tolist()
    for start, count in [(0, 1), (490, 3000), (len(token_stream) - 2, 10)]:
        assert (
            token_files.tokens(start, count).tolist()
            == token_stream[start : start + count]
        )


def test_empty_input_produces_no_tokens(spark, tmp_path):
    empty_df = documents(spark, [])
    token_files = write_token_files(
        empty_df, str(tmp_path / "ids"), resolve_tokenizer_path(WORDS), 1
    )
    assert token_files.documents().count() == len(token_files.tokens(0, 5)) == 0
    assert pack_examples(empty_df, resolve_tokenizer_path(BYTES), 0).count() == 0


def test_dot_product_packing_pairs_segments_with_complementary_demands():
    # All segments have the same length, so only their loss token counts determine the pairing.
    demands = np.array([[5, 1, 5], [5, 1, 5], [5, 1, 1], [5, 1, 1]])
    bins = pack_by_dot_product(demands, Limits(tokens=10, segments=4, loss_tokens=6))
    assert sorted(demands[bin_items, 2].tolist() for bin_items in bins) == [
        [5, 1],
        [5, 1],
    ]


def test_sequences_respect_all_limits_and_contain_each_token_once(spark):
    rows = [
        (doc_id, prose(doc_id, doc_id % 9)) for doc_id in range(200)
    ] + make_edge_case_rows(300)
    # Add synthetic prompts of varying length.
    examples_df = documents(spark, rows).withColumn(
        "prompt", F.repeat(F.lit("Say "), F.expr("int(doc_id % 40)"))
    )
    limits = Limits(tokens=96, segments=4, loss_tokens=40)
    encode = load_reference_encoder(BYTES)
    sequences = pack_examples(
        examples_df, resolve_tokenizer_path(BYTES), 0, limits, "prompt", 4000
    ).collect()

    assert len({sequence.sequence_id for sequence in sequences}) == len(sequences)
    actual, segment_counts = Counter(), Counter()
    for sequence in sequences:
        ids, offset = unpack_ids(sequence.ids), 0
        assert len(sequence.segments) <= 4 and sequence.n_tokens <= 96
        assert sum(segment.loss_tokens for segment in sequence.segments) <= 40
        assert len(ids) == (
            sequence.n_tokens if sequence.n_tokens.bit_count() == 1 else 96
        )
        for segment in sequence.segments:
            assert segment.offset == offset
            segment_counts[segment.doc_id] += 1
            for pos in range(segment.length):
                is_loss_token = pos >= segment.length - segment.loss_tokens
                actual[
                    segment.doc_id,
                    segment.start + pos,
                    ids[offset + pos],
                    is_loss_token,
                ] += 1
            offset += segment.length
        assert offset == sequence.n_tokens

    expected = Counter()
    for doc_id, text in rows:
        prompt, completion = encode("Say " * (max(doc_id or 0, 0) % 40)), [
            *encode(text),
            0,
        ]
        expected.update(
            (doc_id, pos, token, pos >= len(prompt))
            for pos, token in enumerate(prompt + completion)
        )
        if (
            doc_id in range(200)
            and len(completion) <= 40
            and len(prompt + completion) <= 96
        ):
            assert segment_counts[doc_id] == 1
    assert actual == expected


def test_exploded_segments_contain_their_token_ids(spark):
    text = prose(1, 700)
    segments_df = explode_segments(
        pack_examples(documents(spark, [(1, text)]), resolve_tokenizer_path(BYTES), 0)
    )
    id_bytes = b"".join(
        segment.ids for segment in segments_df.orderBy("start").collect()
    )
    assert unpack_ids(id_bytes) == [*load_reference_encoder(BYTES)(text), 0]


def test_text_exceeding_chunk_or_packing_pool_size_preserves_all_tokens(
    spark, tmp_path
):
    # Tokens never span a phrase boundary, so repeating the phrase repeats its token IDs.
    phrase = f" {prose(1, 150).rstrip('.,')}"
    repeats = 9000
    docs_df = documents(spark, [(1, phrase * repeats)])
    assert len(phrase.encode()) * repeats > 8 << 20

    token_files = write_token_files(
        docs_df, str(tmp_path / "ids"), resolve_tokenizer_path(WORDS), 70_000
    )
    assert unpack_ids(token_files.documents().first().ids) == (
        load_reference_encoder(WORDS)(phrase) * repeats + [70_000]
    )
    segments = (
        explode_segments(pack_examples(docs_df, resolve_tokenizer_path(BYTES), 0))
        .toArrow()
        .sort_by("start")
    )
    token_ids = unpack_ids(b"".join(segments["ids"].to_pylist()))
    assert token_ids == load_reference_encoder(BYTES)(phrase) * repeats + [0]


def test_packing_selects_highest_scoring_item_that_fits():
    rng = np.random.default_rng(1)
    limits = Limits(tokens=100, segments=5, loss_tokens=50)
    lengths = rng.integers(1, 50, 150)
    demands = np.column_stack(
        [lengths, np.ones(150, int), rng.integers(0, lengths + 1)]
    )
    weights = demands.sum(axis=0) / limits
    unassigned = set(range(150))
    for bin_items in pack_by_dot_product(demands, limits):
        remaining_capacity = np.array(limits)
        for item in [*bin_items, None]:
            scores = {
                candidate: sum(
                    weights
                    * (demands[candidate] / limits)
                    * (remaining_capacity / limits)
                )
                for candidate in unassigned
                if (demands[candidate] <= remaining_capacity).all()
            }
            assert scores.get(item) == pytest.approx(max(scores.values(), default=None))
            if item is not None:
                unassigned.remove(item)
                remaining_capacity -= demands[item]
    assert not unassigned


def test_packing_conversations_reaches_all_three_limits(spark, corpus_dir):
    turns_df = spark.read.parquet(f"{corpus_dir}/conversations.parquet")
    prompts_df = turns_df.filter("role = 'user'").selectExpr(
        "conv_id", "turn + 1 AS turn", "text AS ask"
    )
    examples_df = turns_df.join(prompts_df, ["conv_id", "turn"]).withColumnRenamed(
        "conv_id", "doc_id"
    )
    limits = Limits(tokens=512, segments=4, loss_tokens=384)
    sequences_df = pack_examples(
        examples_df, resolve_tokenizer_path(BYTES), 0, limits, prompt="ask"
    )
    loss_tokens_expr = (
        "aggregate(segments.loss_tokens, 0L, (total, own) -> total + own)"
    )
    max_usage_df = sequences_df.selectExpr(
        "max(n_tokens)", "max(size(segments))", f"max({loss_tokens_expr})"
    )
    assert tuple(max_usage_df.first()) == limits


def crc32(ids: list[int]) -> int:
    return zlib.crc32(np.array(ids, "<u4").tobytes())


def test_token_query_returns_offset_length_and_checksum_per_document(
    spark, corpus_dir, corpus_texts
):
    encode, start = load_reference_encoder(WORDS), 0
    actual = queries.bit_packed_tokens(spark, corpus_dir).orderBy("doc_id").collect()
    for row, (doc_id, text) in zip(actual, corpus_texts, strict=True):
        ids = [*encode(text), 1]
        assert tuple(row) == (doc_id, start, len(ids), crc32(ids))
        start += len(ids)


def test_packing_query_preserves_tokens_with_high_utilization(
    spark, corpus_dir, corpus_texts
):
    encode = load_reference_encoder(BYTES)
    segments_by_doc = defaultdict(list)
    segments = queries.packed_sequences(spark, corpus_dir).orderBy("start").collect()
    for segment in segments:
        segments_by_doc[segment.doc_id].append(segment)
    for doc_id, text in corpus_texts:
        ids, start = [*encode(text), 0], 0
        for segment in segments_by_doc[doc_id]:
            assert (segment.start, segment.doc_tokens) == (start, len(ids))
            assert segment.ids_crc32 == crc32(ids[start : start + segment.length])
            start += segment.length
        assert start == len(ids)
    total_capacity = 1024 * len({segment.sequence_id for segment in segments})
    assert sum(segment.length for segment in segments) > 0.98 * total_capacity
