"""Queries that run each operator on a full table in a data directory and return compact results."""

from __future__ import annotations

from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from txnrisk.llm import quality_rules, url_filter
from txnrisk.llm.alignment import compute_link_statistics
from txnrisk.llm.filter_audit import audit_filters
from txnrisk.llm.hamming_search import find_nearest_codes, sign_code
from txnrisk.llm.language_model import score_texts
from txnrisk.llm.mixing import mix_sources
from txnrisk.llm.near_duplicates import SimilaritySettings, find_near_duplicate_groups
from txnrisk.llm.packing import Limits, pack_examples, explode_segments
from txnrisk.llm.repeated_spans import (
    count_covered_bytes,
    bytes_outside_spans,
    text_outside_spans,
    with_repeated_spans,
)
from txnrisk.llm.rule_ensemble import fit_rule_ensemble
from txnrisk.llm.scratch import stored
from txnrisk.llm.simhash import find_simhash_groups
from txnrisk.llm.text import WORD_PATTERN, in_fold, text_or_empty, utf8
from txnrisk.llm.text_statistics import COUNT_COLUMNS, with_statistics
from txnrisk.llm.token_files import write_token_files
from txnrisk.llm.tokenizing import resolve_tokenizer_path
from txnrisk.llm.url_filter import ALLOW, BLOCK, UrlRule
from txnrisk.sources import files
from txnrisk.sources.tables import read_table
from txnrisk.sources.workspace import new_temp_path

URL_RULES = (
    UrlRule(ALLOW, "com", "/"),
    UrlRule(BLOCK, "example.com", "/en/"),
    UrlRule(ALLOW, "www.example.com", "/en/"),
    UrlRule(BLOCK, "net", "/es/"),
    UrlRule(BLOCK, "net", "/fr/"),
)
SOURCE_WEIGHTS = (5, 2, 1)
GOOD_QUALITY_SCORE = 0.7
# Short enough to catch any repeated 50-word passage, but longer than a boilerplate sentence.
PASSAGE_BYTES = 200
# Reference implementation of ``filter_interactions`` in DuckDB SQL.
FILTER_INTERACTIONS_SQL = (
    Path(__file__).with_name("filter_interactions.sql").read_text("utf-8")
)


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "documents")


def compute_document_statistics(docs: DataFrame) -> DataFrame:
    """Compute and materialize each document's text counts, with its ``doc_id`` and ``lang``."""
    return stored(with_statistics(docs).select("doc_id", "lang", *COUNT_COLUMNS))


def build_training_sequences(
    docs: DataFrame, position: Column | None = None
) -> DataFrame:
    """Pack documents into sequences of 1,024 tokens."""
    tokenizer_path = resolve_tokenizer_path("byte_bpe_50k.json")
    return pack_examples(
        docs, tokenizer_path, end_id=0, limits=Limits(), position=position
    )


def compute_segment_checksums(sequences: DataFrame) -> DataFrame:
    """Return the location of each packed segment and the CRC-32 of its token ids."""
    return explode_segments(sequences).select(
        "doc_id",
        "start",
        "length",
        F.crc32("ids").alias("ids_crc32"),
        "doc_tokens",
        "sequence_id",
        "offset",
        "loss_tokens",
    )


def url_verdicts(
    spark: SparkSession, data_dir: str, labelled: DataFrame | None = None
) -> DataFrame:
    """Allow or block each page by URL rules, falling back to a model trained on ``labelled``.

    ``labelled`` has ``url`` and ``verdict`` columns. If omitted, the pages matched by a rule serve
    as training data, so the model only generalizes the rules to lexically similar URLs.
    """
    pages = read_table(spark, data_dir, "pages").select("page_id", "url")
    if labelled is None:
        labelled = url_filter.apply_rules(pages, URL_RULES)
    model = url_filter.train_url_model(labelled)
    classified = url_filter.filter_urls(pages, URL_RULES, model)
    return classified.select(
        "page_id", "host", "path", "rule", "verdict", "block_score"
    )


def bit_packed_tokens(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write all documents as bit-packed token ids, then read them back and summarize each one.

    If ``output_dir`` is omitted, the files are temporary and are deleted on application exit.
    """
    output_path = output_dir or new_temp_path(spark, "tokens")
    tokenizer_path = resolve_tokenizer_path("word_bpe_49k.json")
    token_files = write_token_files(
        _read_documents(spark, data_dir), output_path, tokenizer_path, end_id=1
    )
    if not output_dir:
        files.discard_on_exit(spark, output_path)
    return token_files.documents().selectExpr(
        "doc_id", "start", "n_tokens", "crc32(ids) AS ids_crc32"
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to a near-duplicate group at 80% Jaccard similarity of word bigrams."""
    groups = find_near_duplicate_groups(
        _read_documents(spark, data_dir), SimilaritySettings(words=2, percent=80)
    )
    return groups.select("doc_id", "n_shingles", "component_id", "kept")


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the location of each document segment in the packed training sequences."""
    return compute_segment_checksums(
        build_training_sequences(_read_documents(spark, data_dir))
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words sampled per document, with source weights cycling through 5, 2, 1.

    ``first_slot`` and ``first_offset`` locate its first occurrence in the mix, or are null if none.
    """
    mix = mix_sources(_read_documents(spark, data_dir), SOURCE_WEIGHTS)
    return mix.documents.selectExpr(
        "document.doc_id",
        "size",
        "source_size",
        "target",
        "taken",
        "get(turns, 0).slot AS first_slot",
        "get(turns, 0).offset AS first_offset",
    )


def hamming_neighbors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the 10 nearest neighbors of every 20th embedding by Hamming distance of sign bits."""
    codes = read_table(spark, data_dir, "embeddings").select(
        F.col("vec_id").alias("id"), sign_code(F.col("embedding")).alias("code")
    )
    return find_nearest_codes(codes, codes.filter(F.col("id") % 20 == 0), k=10)


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's likelihood under a language model of the corpus, holding out 10%."""
    return score_texts(_read_documents(spark, data_dir), held_out=in_fold(10, 0))


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's statistics and whether it passes its language's calibrated rules."""
    statistics = compute_document_statistics(_read_documents(spark, data_dir))
    cutoffs = quality_rules.calibrate_cutoffs(
        statistics, read_table(spark, data_dir, "labels")
    )
    return quality_rules.apply_cutoffs(statistics, cutoffs).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
    )


def repeated_span_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove duplicate substrings of at least 400 bytes and summarize the result per document.

    A repeated 50-word passage is often shorter than that, so ``n_passage_bytes`` and ``n_passages``
    report what a ``PASSAGE_BYTES`` threshold removes, and ``text`` holds the text it leaves.
    """
    docs = _read_documents(spark, data_dir).select("doc_id", "text")
    return with_repeated_spans(docs, min_bytes=400, short_bytes=PASSAGE_BYTES).select(
        "doc_id",
        F.length(utf8()).cast("long").alias("n_bytes"),
        count_covered_bytes().alias("n_removed"),
        F.size("spans").cast("long").alias("n_spans"),
        F.sha2(bytes_outside_spans(), 256).alias("kept_sha256"),
        count_covered_bytes("short_spans").alias("n_passage_bytes"),
        F.size("short_spans").cast("long").alias("n_passages"),
        text_outside_spans("short_spans").alias("text"),
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's probability of good quality, holding out 25% of the labels."""
    statistics = compute_document_statistics(_read_documents(spark, data_dir))
    held_out = in_fold(4, 2)
    ensemble = fit_rule_ensemble(
        statistics, read_table(spark, data_dir, "labels").filter(~held_out)
    )
    score = ensemble.score().alias("score")
    scored = statistics.select("doc_id", held_out.alias("held_out"), score)
    return scored.withColumn(
        "predicted", (F.col("score") >= GOOD_QUALITY_SCORE).cast("int")
    )


def simhash_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and duplicate group (Hamming distance <= 4)."""
    groups = find_simhash_groups(
        _read_documents(spark, data_dir), words=4, max_distance=4
    )
    return groups.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def token_alignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Align each document's tokens across two vocabularies and report how common the links are."""
    statistics = compute_link_statistics(
        _read_documents(spark, data_dir),
        resolve_tokenizer_path("byte_bpe_50k.json"),
        resolve_tokenizer_path("piece_bpe_32k.model"),
        condense=lambda groups: F.when(groups == "", "").otherwise(F.sha2(groups, 256)),
    )
    return statistics.texts.withColumnRenamed("groups", "groups_sha256")


def filter_interactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report what five common filters remove per source, at each step of every filter ordering.

    The filters reject texts that are short (A), repetitive (B), heavily capitalized (C), contain
    markup symbols (D) or are duplicates (E).
    """
    text = text_or_empty()
    n_words = F.size("words").cast("long")
    docs = _read_documents(spark, data_dir).select(
        "doc_id",
        "source",
        "text",
        F.regexp_extract_all(text, F.lit(WORD_PATTERN), 0).alias("words"),
    )
    n_uppercase = F.regexp_count(text, F.lit("[A-Z]")).cast("long")
    filters = {
        "A": n_words < 50,
        "B": 100 * F.size(F.array_distinct("words")).cast("long") < 65 * n_words,
        "C": 100 * n_uppercase > 5 * F.length(text).cast("long"),
        "D": text.rlike("[#$%&*|]"),
        "E": None,
    }
    return audit_filters(
        docs, read_table(spark, data_dir, "labels"), filters, F.col("source")
    )
