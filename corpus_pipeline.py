"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes ``(spark, docs, sf_dir)`` and processes the full output of the previous stage. All
but the last return the ``documents`` schema. Nulls, ties, duplicate rows, long texts and empty
tables are handled by each stage's underlying operator; columns not in ``documents`` are dropped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txnrisk.llm.mixing import mix_sources
from txnrisk.llm.near_duplicates import SimilaritySettings, drop_near_duplicates
from txnrisk.llm.packing import write_order_position
from txnrisk.llm.quality_rules import apply_cutoffs, calibrate_cutoffs
from txnrisk.llm.queries import (
    PASSAGE_BYTES,
    SOURCE_WEIGHTS,
    compute_segment_checksums,
    build_training_sequences,
)
from txnrisk.llm.repeated_spans import text_outside_spans, with_repeated_spans
from txnrisk.llm.scratch import stored, write_table
from txnrisk.llm.text import WORD_PATTERN
from txnrisk.llm.text_statistics import clean_quality_labels, with_statistics
from txnrisk.sources.tables import read_table
from txnrisk.sources.workspace import broadcast_if_small, new_temp_path

COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter out documents that fail the quality rules, including null and empty texts.

    A ratio equal to its cutoff fails the rule. Statistics are computed only once per text.
    """
    docs = docs.select(*COLUMNS)
    labels = read_table(spark, sf_dir, "labels")
    labelled_ids = broadcast_if_small(clean_quality_labels(labels).select("doc_id"))
    labelled_stats = stored(with_statistics(docs.join(labelled_ids, "doc_id", "semi")))
    all_stats = labelled_stats.union(
        with_statistics(docs.join(labelled_ids, "doc_id", "anti"))
    )
    cutoffs = calibrate_cutoffs(labelled_stats, labels)
    return apply_cutoffs(all_stats, cutoffs).filter("kept").select(*COLUMNS)


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate documents that share 80% of their five-word shingles, keeping the lowest id.

    Ties on that id are broken by a content hash.
    """
    return drop_near_duplicates(
        docs.select(*COLUMNS), SimilaritySettings(words=5, percent=80)
    )


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove repeated passages and drop any document left with no words as a result.

    Every occurrence is removed, so no tie-breaking is needed.
    """
    with_spans = with_repeated_spans(docs.select(*COLUMNS), PASSAGE_BYTES)
    has_spans = F.size("spans") > 0
    cleaned = with_spans.withColumn("text", text_outside_spans()).filter(
        ~has_spans | F.col("text").rlike(WORD_PATTERN)
    )
    n_chars = F.when(has_spans, F.length("text")).otherwise(F.col("n_chars"))
    return cleaned.withColumn("n_chars", n_chars).select(*COLUMNS)


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample documents by source weight and return them in mix order, each 0 to 3 times.

    A document is included in full when exactly half of it is sampled.
    """
    return mix_sources(docs, SOURCE_WEIGHTS, carry=COLUMNS).whole_documents()


def pack_sequences(
    spark: SparkSession, docs: DataFrame, sf_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write all rows as packed sequences of 1,024 token ids and return each segment's location.

    Output goes to ``output_dir``, which must not exist, or by default to a new directory in shared
    storage; the ``folder`` column holds the path. It persists after the application exits, and
    ``packing.read_sequences`` reads it in the write order of ``docs``, breaking ties by sequence id.
    """
    output_path = output_dir or new_temp_path(spark, "sequences")
    sequences = write_table(
        build_training_sequences(docs, write_order_position(docs)), output_path
    )
    return compute_segment_checksums(sequences).withColumn("folder", F.lit(output_path))


STAGES = [
    ("quality_rules", keep_good_quality),
    ("near_duplicates", keep_one_of_each_group),
    ("repeated_passages", cut_repeated_passages),
    ("source_mix", mix_to_weights),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on ``documents`` and write the training sequences to ``output_dir``.

    Each intermediate result is materialized as Parquet in shared storage and read back.
    """
    docs = read_table(spark, sf_dir, "documents")
    *preprocessing_stages, (_, packing_stage) = STAGES
    for _, stage in preprocessing_stages:
        docs = stored(stage(spark, docs, sf_dir))
    return packing_stage(spark, docs, sf_dir, output_dir)
