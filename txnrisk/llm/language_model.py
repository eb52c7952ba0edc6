"""Score texts with a context-tree model of the corpus and a unigram baseline."""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from txnrisk.llm.batches import build_binary_column, flatten_binary_column
from txnrisk.llm.context_tree import byte_grams, compute_code_lengths
from txnrisk.llm.scratch import Scratch, stored
from txnrisk.llm.text import split_lowercase_words
from txnrisk.llm.unit_tables import (
    aggregate_corpus_counts,
    count_units,
    assign_blocks,
    sum_per_text,
)

SMOOTHING = 0.1


def _tokenize(texts: pa.Array) -> Iterator[tuple[pa.Array, np.ndarray]]:
    """Split each text into lowercase words, followed by an empty end-of-text token."""
    words, text_offsets = split_lowercase_words(texts)
    data, byte_offsets = flatten_binary_column(words)
    token_offsets = np.insert(
        byte_offsets, text_offsets[1:], byte_offsets[text_offsets[1:]]
    )
    yield build_binary_column(data, token_offsets), text_offsets + np.arange(
        len(text_offsets)
    )


def _score_unigram_baseline(texts: DataFrame, scratch: Scratch) -> DataFrame:
    counts = scratch.keep(count_units(texts, _tokenize, "binary"))
    vocabulary = scratch.keep(aggregate_corpus_counts(counts))
    total_tokens, vocab_size = vocabulary.selectExpr(
        "nvl(sum(count), 0)", "count_if(count > 0)"
    ).first()
    probability = (F.col("count") + SMOOTHING) / (
        total_tokens + SMOOTHING * (vocab_size + 1)
    )
    model = vocabulary.select(
        "unit",
        F.lit(1.0).alias("n_tokens"),
        F.expr("double(count > 0) AS n_known"),
        F.log10(probability).alias("base_score"),
    )
    return scratch.keep(sum_per_text(texts, counts, model, _tokenize)).selectExpr(
        "row_key",
        "n_tokens::long",
        "n_known::long",
        f"{total_tokens}L AS train_tokens",
        "base_score",
    )


def _score_context_tree(texts: DataFrame, depth: int, scratch: Scratch) -> DataFrame:
    extract_ngrams = partial(byte_grams, depth=depth)
    counts = scratch.keep(count_units(texts, extract_ngrams, "long"))
    with Scratch(texts.sparkSession) as model_scratch:
        model = scratch.keep(
            compute_code_lengths(aggregate_corpus_counts(counts), depth, model_scratch)
        )
    return scratch.keep(sum_per_text(texts, counts, model, extract_ngrams))


def score_texts(
    docs: DataFrame, held_out: Column, depth: int = 4, block_bytes: int = 32 << 20
) -> DataFrame:
    """Train on the rows where ``held_out`` is not true, then score every row.

    ``score`` is the log10 probability of the ASCII-lowercased text and its end-of-text marker under
    context-tree weighting with ``depth`` bytes of context. ``bits_per_byte`` is the equivalent code
    length per byte, counting the marker as one byte. ``base_score`` is the log10 probability under
    a smoothed unigram model, over ``n_tokens`` tokens (the words plus the marker), of which
    ``n_known`` were seen among the ``train_tokens``. ``block_bytes`` bounds the amount of text per
    task and does not affect the result.

    Null texts are treated as empty, so only the marker is scored; long texts are not truncated.
    Duplicate rows and rows with a null ``doc_id`` are trained on and returned once per occurrence.
    With no training rows, each byte costs 8 bits. Other columns are ignored, and empty input
    produces an empty result.
    """
    with Scratch(docs.sparkSession) as scratch:
        texts = scratch.keep(assign_blocks(docs, held_out, block_bytes))
        metadata = texts.selectExpr(
            "row_key", "doc_id", "held_out", "length(text) + 1 AS symbols"
        )
        scored = metadata.join(_score_unigram_baseline(texts, scratch), "row_key")
        scored = scored.join(_score_context_tree(texts, depth, scratch), "row_key")
        return stored(
            scored.select(
                "doc_id",
                "held_out",
                "n_tokens",
                "n_known",
                "train_tokens",
                "base_score",
                (-math.log10(2) * F.col("bits")).alias("score"),
                (F.col("bits") / F.col("symbols")).alias("bits_per_byte"),
            )
        )
