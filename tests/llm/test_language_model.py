"""Test context-tree scores against the recursive definition and the baseline against raw counts."""

from __future__ import annotations

import math
import zlib
from collections import Counter, defaultdict
from functools import cache

import pytest
from pyspark.sql import functions as F

from tests.llm.corpus import (
    documents,
    in_order,
    lower,
    make_edge_case_rows,
    prose,
    split_words,
)
from txnrisk.llm import queries
from txnrisk.llm.language_model import score_texts
from txnrisk.llm.text import in_fold


def decisions(text: str | None, depth: int):
    """Yield (context with latest byte first, bit prefix, bit) over a text and its end marker."""
    data = b"\xff" * depth + lower(text).encode() + b"\xff"
    for offset in range(depth, len(data)):
        bits = f"{data[offset]:08b}"
        for bit_index in range(8):
            yield data[offset - depth : offset][::-1], bits[:bit_index], int(
                bits[bit_index]
            )


def make_reference_scorer(train_texts: list[str | None], depth: int):
    """Build a scorer using the ratio of the root's weighted probability with and without each bit."""
    counts = defaultdict(lambda: [0, 0])
    children = defaultdict(set)
    for text in train_texts:
        for context, prefix, bit in decisions(text, depth):
            for length in range(depth + 1):
                counts[context[:length], prefix][bit] += 1
                children[context[:length], prefix].add(context[: length + 1])

    @cache
    def log_weighted_prob(
        context: bytes, prefix: str, observation: tuple | None
    ) -> float:
        zeros, ones = counts[context, prefix]
        child_contexts = set(children[context, prefix])
        if observation:
            zeros = zeros + 1 - observation[1]
            ones = ones + observation[1]
            child_contexts.add(observation[0][: len(context) + 1])
        log_kt = (
            math.lgamma(zeros + 0.5)
            + math.lgamma(ones + 0.5)
            - math.lgamma(zeros + ones + 1)
        )
        log_kt -= math.log(math.pi)
        if len(context) == depth:
            return log_kt
        log_split = sum(
            log_weighted_prob(
                child,
                prefix,
                (
                    observation
                    if observation and observation[0].startswith(child)
                    else None
                ),
            )
            for child in child_contexts
        )
        return (
            max(log_kt, log_split)
            + math.log1p(math.exp(-abs(log_kt - log_split)))
            - math.log(2)
        )

    def score(text: str | None) -> float:
        return sum(
            log_weighted_prob(b"", prefix, (context, bit))
            - log_weighted_prob(b"", prefix, None)
            for context, prefix, bit in decisions(text, depth)
        ) / math.log(10)

    return score


def is_held_out(doc_id: int | None) -> bool:
    return doc_id is not None and zlib.crc32(str(doc_id).encode()) % 10 == 0


def reference_baseline_scores(rows: list[tuple]) -> list[tuple]:
    tokenized = [[*split_words(lower(text)), None] for _, text in rows]
    counts = Counter(
        t
        for row, tokens in zip(rows, tokenized)
        if not is_held_out(row[0])
        for t in tokens
    )
    total = counts.total()
    smoothed_total = total + 0.1 * (len(counts) + 1)
    return [
        (
            doc_id,
            is_held_out(doc_id),
            len(tokens),
            sum(token in counts for token in tokens),
            total,
            sum(math.log10((counts[token] + 0.1) / smoothed_total) for token in tokens),
        )
        for (doc_id, _), tokens in zip(rows, tokenized)
    ]


def assert_close(actual, expected):
    for left, right in zip(in_order(actual), in_order(expected), strict=True):
        assert left[0] == right[0] and left[1:] == pytest.approx(right[1:], rel=1e-8)


@pytest.mark.parametrize("depth, block_bytes", [(2, 1 << 20), (4, 700), (6, 5000)])
def test_scores_match_recursive_definition(spark, depth, block_bytes):
    rows = [(doc_id, prose(doc_id, 12)) for doc_id in range(40)] + make_edge_case_rows(
        200
    )
    scored = score_texts(documents(spark, rows), in_fold(10, 0), depth, block_bytes)
    score = make_reference_scorer(
        [text for doc_id, text in rows if not is_held_out(doc_id)], depth
    )
    expected = [
        (*baseline, score(text))
        for baseline, (_, text) in zip(reference_baseline_scores(rows), rows)
    ]
    assert any(row[1] for row in expected)
    assert_close(scored.drop("bits_per_byte").collect(), expected)


def test_text_spanning_multiple_slices_is_scored_in_full(spark):
    train_text = prose(1, 60)
    phrase = f"{prose(2, 9)} "
    repeats = 90_000
    docs = documents(
        spark, [(1, train_text), (2, phrase * repeats), (3, phrase)], partitions=1
    )
    actual = score_texts(docs, F.col("doc_id") > 1).filter("held_out")[
        "doc_id", "n_tokens", "score"
    ]
    # Every repetition after the first adds the same log probability.
    score_once, score_twice = (
        make_reference_scorer([train_text], 4)(phrase * count) for count in (1, 2)
    )
    expected = [
        (2, 9 * repeats + 1, score_once + (repeats - 1) * (score_twice - score_once)),
        (3, 10, score_once),
    ]
    assert len(phrase) * repeats > 4 << 20
    assert_close(actual.collect(), expected)


def test_empty_training_set_scores_eight_bits_per_byte(spark):
    scored = score_texts(documents(spark, [(1, "abc"), (2, None)]), F.lit(True))
    assert_close(
        scored.select("train_tokens", "bits_per_byte").collect(), [(0, 8.0), (0, 8.0)]
    )


def test_empty_input_returns_no_scores(spark):
    assert score_texts(documents(spark, []), F.lit(False)).count() == 0


def test_query_compresses_held_out_text(spark, corpus_dir, corpus_texts, corpus_labels):
    actual = queries.language_model_scores(spark, corpus_dir).collect()
    assert_close([row[:6] for row in actual], reference_baseline_scores(corpus_texts))
    good_doc_bpb = [
        row.bits_per_byte
        for row in actual
        if row.held_out and corpus_labels.get(row.doc_id)
    ]
    assert sum(good_doc_bpb) / len(good_doc_bpb) < 3
