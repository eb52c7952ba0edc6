"""Surface-level text statistics computed using only built-in Spark functions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from txnrisk.llm.text import WORD_PATTERN, let, text_or_empty

REPEAT_WINDOW = 5
COUNT_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_capitals",
    "n_non_letters",
    "n_lines",
    "n_dup_lines",
    "n_repeat_words",
)


def _count_repeated_words(words: Column) -> Column:
    """Count the words covered by n-grams of size ``REPEAT_WINDOW`` that occur more than once."""
    starts = F.sequence(F.lit(0), F.size(words) - REPEAT_WINDOW)

    def get_ngram(start: Column) -> list[Column]:
        return [words[start + offset] for offset in range(REPEAT_WINDOW)]

    def build_entry(start: Column) -> Column:
        return F.struct(
            F.concat_ws(" ", *get_ngram(start)).alias("words"), start.alias("start")
        )

    def find_duplicate_starts(sorted_ngrams: Column) -> Column:
        def is_duplicate(entry: Column, index: Column) -> Column:
            previous = F.get(sorted_ngrams, index - 1)
            following = F.get(sorted_ngrams, index + 1)
            return (entry["words"] == previous["words"]) | (
                entry["words"] == following["words"]
            )

        return F.sort_array(F.filter(sorted_ngrams, is_duplicate)["start"])

    def count_covered(duplicate_starts: Column) -> Column:
        def span_length(start: Column, index: Column) -> Column:
            return F.least(
                F.get(duplicate_starts, index + 1) - start, F.lit(REPEAT_WINDOW)
            )

        return F.aggregate(
            F.transform(duplicate_starts, span_length), F.lit(0), lambda acc, x: acc + x
        )

    # Distinct hashes imply distinct n-grams, so most texts can skip the sort.
    hashes = F.transform(starts, lambda start: F.xxhash64(*get_ngram(start)))
    exact_count = let(
        let(F.sort_array(F.transform(starts, build_entry)), find_duplicate_starts),
        count_covered,
    )
    return (
        F.when(F.size(words) <= REPEAT_WINDOW, 0)
        .when(F.size(F.array_distinct(hashes)) == F.size(words) - REPEAT_WINDOW + 1, 0)
        .otherwise(exact_count)
    )


def _build_counts_struct(text: Column, words: Column, lines: Column) -> Column:
    def count_matches(pattern: str) -> Column:
        return F.regexp_count(text, F.lit(pattern))

    counts = {
        "n_words": F.size(words),
        "word_chars": F.length(F.concat_ws("", words)),
        "n_symbols": count_matches("[#*$%&|<>]"),
        "n_capitals": count_matches(r"\p{Lu}"),
        "n_non_letters": count_matches(r"[^\p{L}\p{M}\x20\x09-\x0D]"),
        "n_lines": F.size(lines),
        "n_dup_lines": F.size(lines) - F.size(F.array_distinct(lines)),
        "n_repeat_words": _count_repeated_words(words),
    }
    return F.struct(*(counts[name].cast("long").alias(name) for name in COUNT_COLUMNS))


def with_statistics(docs: DataFrame) -> DataFrame:
    """Add the ``COUNT_COLUMNS`` statistics for ``text``, replacing columns with the same names.

    Characters are counted as code points, and comparisons are case-sensitive. Lines are split on
    line feeds and counted only if they contain a word; a duplicate line is identical to an earlier
    one. Texts are never truncated, and all counts are zero for null text.
    """
    text = text_or_empty()
    all_words = F.regexp_extract_all(text, F.lit(WORD_PATTERN), 0)
    all_lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD_PATTERN))
    counts = let(
        all_words,
        lambda words: let(
            all_lines, lambda lines: _build_counts_struct(text, words, lines)
        ),
    )
    # Use a generator so the optimizer does not duplicate the expression in downstream filters.
    return docs.drop(*COUNT_COLUMNS).select("*", F.inline(F.array(counts)))


def ratio_columns() -> dict[str, Column]:
    """Return length-normalised ratios of the counts. Ratios are zero for a text without words."""

    def ratio(numerator: str, denominator: str) -> Column:
        return F.col(numerator) / F.greatest(F.col(denominator), F.lit(1))

    return {
        "word_length": ratio("word_chars", "n_words"),
        "symbols_per_word": ratio("n_symbols", "n_words"),
        "capital_share": ratio("n_capitals", "word_chars"),
        "non_letter_share": ratio("n_non_letters", "word_chars"),
        "duplicate_line_share": ratio("n_dup_lines", "n_lines"),
        "repeated_word_share": ratio("n_repeat_words", "n_words"),
        "words_per_line": ratio("n_words", "n_lines"),
    }


def clean_quality_labels(labels: DataFrame) -> DataFrame:
    """Return one ``quality`` label (0 or 1) per ``doc_id``.

    Invalid labels are ignored, and documents with conflicting labels are dropped.
    """
    valid_labels = labels.filter(
        F.col("doc_id").isNotNull() & F.col("quality").isin(0, 1)
    )
    mean_labels = valid_labels.groupBy("doc_id").agg(F.avg("quality").alias("quality"))
    return mean_labels.filter("quality IN (0, 1)").selectExpr(
        "doc_id", "int(quality) AS quality"
    )
