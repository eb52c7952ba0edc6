"""Tests for text statistics, risk-controlled cutoffs and the rule ensemble."""

from __future__ import annotations

import math
import random
import re
import shutil
import zlib
from collections import Counter
from fractions import Fraction

import pytest
from pyspark.sql import functions as F

from tests.llm.corpus import (
    documents,
    in_order,
    make_edge_case_rows,
    prose,
    split_words,
)
from txnrisk.llm import queries
from txnrisk.llm.quality_rules import apply_cutoffs, binomial_p_value, calibrate_cutoffs
from txnrisk.llm.rule_ensemble import (
    Bound,
    features,
    fit_rule_ensemble,
    parse_tree_paths,
)
from txnrisk.llm.scratch import stored
from txnrisk.llm.text_statistics import with_statistics
from txnrisk.sources.tables import create_small_dataframe

BASE_COLUMNS = (
    "doc_id",
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
)


def reference_base_counts(doc_id: int | None, text: str | None) -> tuple:
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    ngrams = [tuple(words[start : start + 5]) for start in range(len(words) - 4)]
    counts = Counter(ngrams)
    repeated_positions = {
        i + j for i, ngram in enumerate(ngrams) if counts[ngram] > 1 for j in range(5)
    }
    n_symbols = len(re.findall("[#*$%&|<>]", text or ""))
    return (
        doc_id,
        len(words),
        len("".join(words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def make_labels_df(spark, rows):
    return create_small_dataframe(spark, rows, "doc_id long, quality int").withColumn(
        "first", F.lit("extra")
    )


def make_text_with_symbols(seed: int, n_symbols: int) -> str:
    """Generate 100 words and append "#" to the first `n_symbols` of them."""
    return " ".join(
        word + "#" * (n < n_symbols) for n, word in enumerate(prose(seed, 100).split())
    )


def test_statistics_match_reference_counts(spark):
    rng = random.Random(1)
    texts = [
        "".join(rng.choices(["a ", "b\n", "A ", " ", "<|>\r\n"], [6, 3, 1, 1, 1], k=k))
        for k in range(90)
    ]
    rows = [
        *enumerate([*texts, "a a a a a", "a a a a a a"]),
        *make_edge_case_rows(20_000),
    ]
    actual = with_statistics(documents(spark, rows)).select(*BASE_COLUMNS).collect()
    assert in_order(actual) == in_order(reference_base_counts(*row) for row in rows)


def test_p_values_are_exact_binomial_tails(spark):
    cases = [
        (0, 1),
        (0, 20),
        (0, 72),
        (1, 25),
        (3, 200),
        (21, 500),
        (120, 3000),
        (900, 20_000),
    ]
    df = create_small_dataframe(spark, [*cases, (5, 100), (0, 0)], "k long, n long")
    p_values = {
        (k, n): p
        for k, n, p in df.select("*", binomial_p_value(df.k, df.n, 0.05)).collect()
    }
    for k, n in cases:
        expected = Fraction(
            sum(math.comb(n, i) * 19 ** (n - i) for i in range(k + 1)), 20**n
        )
        assert p_values[k, n] == pytest.approx(float(expected), rel=1e-9)
    assert p_values[5, 100] == p_values[0, 0] == 1


def test_cutoffs_are_calibrated_per_stratum(spark):
    # Good "code" has many symbols, "rare" has too few labels, and null is its own stratum.
    strata = [("prose", 200, 0), ("code", 200, 50), ("rare", 20, 0), (None, 200, 0)]
    rows, labels = [], []
    for lang, n_good, baseline_symbols in strata:
        for quality, n_symbols in [(1, baseline_symbols)] * n_good + [
            (0, 30),
            (0, 90),
        ] * 3:
            rows.append((len(rows), make_text_with_symbols(len(rows), n_symbols), lang))
            labels.append((rows[-1][0], quality))
    labels += [labels[0], (1, 0), (2, None), (None, 1), (10**6, 1)]
    stats_df = stored(
        with_statistics(documents(spark, rows + rows[:3] + make_edge_case_rows()))
    )
    cutoffs_df = calibrate_cutoffs(stats_df, make_labels_df(spark, labels))
    counts_by_stratum = {
        row.stratum: (row.good, row.good_rejected, row.bad_rejected)
        for row in cutoffs_df.collect()
    }
    assert counts_by_stratum == {
        "prose": (199, 0, 6),
        "code": (200, 0, 3),
        None: (200, 0, 6),
    }

    verdicts_df = apply_cutoffs(stats_df, cutoffs_df)
    assert "Python" not in verdicts_df._jdf.queryExecution().toString()
    assert verdicts_df.count() == stats_df.count()
    rejected = (
        verdicts_df.filter("NOT kept AND NOT base_failed AND doc_id < 9000")
        .select("lang", "n_symbols")
        .collect()
    )
    assert set(map(tuple, rejected)) == {
        ("prose", 30),
        ("prose", 90),
        ("code", 90),
        (None, 30),
        (None, 90),
    }
    assert verdicts_df.filter("kept AND (base_failed OR text IS NULL)").count() == 0


def test_significance_level_is_corrected_for_number_of_strata(spark):
    # 0.95 ** 50 = 0.077 is below 0.1, but not below the Bonferroni-corrected 0.1 / 2.
    rows = [(n, prose(n, 30), "a" if n < 50 else "b") for n in range(100)]
    stats_df = stored(with_statistics(documents(spark, rows)))
    labels_df = make_labels_df(spark, [(n, 1) for n in range(100)])
    assert calibrate_cutoffs(stats_df.filter("lang = 'a'"), labels_df).count() == 1
    assert calibrate_cutoffs(stats_df, labels_df).count() == 0


def test_strictest_certified_cutoff_is_selected_and_holds_on_held_out_documents(spark):
    # Symbol counts of good and bad documents overlap, so stricter cutoffs reject more good ones.
    rng = random.Random(4)
    symbol_counts = [min(int(rng.expovariate(1 / 15)), 99) for _ in range(1600)] + list(
        range(100)
    )
    rows = [
        (n, make_text_with_symbols(n % 50, count), "en")
        for n, count in enumerate(symbol_counts)
    ]
    stats_df = stored(with_statistics(documents(spark, rows)))
    labels_df = make_labels_df(spark, [(n, int(n < 1600)) for n in range(1000, 1700)])
    cutoffs_df = calibrate_cutoffs(stats_df, labels_df)

    def is_certified(level: int) -> bool:
        n_rejected = sum(
            count >= 100 - Fraction(95 * level, 40)
            for count in symbol_counts[1000:1600]
        )
        return (
            10 * sum(math.comb(600, k) * 19 ** (600 - k) for k in range(n_rejected + 1))
            <= 20**600
        )

    assert cutoffs_df.first().rung == max(filter(is_certified, range(41)))
    held_out_df = apply_cutoffs(stats_df, cutoffs_df).filter("doc_id < 1000")
    assert 10 < held_out_df.filter("NOT kept").count() <= 50


def test_tree_paths_keep_tightest_bounds():
    tree = (
        "Tree\n  If (feature 0 <= 5.0)\n   If (feature 0 <= 2.0)\n    Predict: 0.0\n"
        "   Else (feature 0 > 2.0)\n    Predict: 1.0\n  Else (feature 0 > 5.0)\n   Predict: 0.0\n"
    )
    low = Bound("x", False, 5.0)
    high = Bound("x", True, 5.0)
    assert parse_tree_paths(tree, ["x"]) == {
        (low,),
        (high,),
        (Bound("x", False, 2.0),),
        (low, Bound("x", True, 2.0)),
    }


def test_ensemble_learns_conjunction_with_few_rules(spark):
    rng, rows, true_labels = random.Random(2), [], {}
    for doc_id in range(600):
        has_symbols = rng.random() < 0.5
        is_uppercase = rng.random() < 0.5
        text = make_text_with_symbols(doc_id, rng.randrange(40, 90) * has_symbols)
        rows.append((doc_id, text.upper() if is_uppercase else text))
        true_labels[doc_id] = int(not (has_symbols and is_uppercase))
    stats_df = stored(with_statistics(documents(spark, rows + make_edge_case_rows())))
    labels_df = make_labels_df(
        spark, [*list(true_labels.items())[:400], (None, 1), (3, None), (4, 7)]
    )
    ensemble = fit_rule_ensemble(stats_df, labels_df)

    assert 0 < len(ensemble.describe()) <= 25
    assert ensemble == fit_rule_ensemble(stats_df.repartition(5), labels_df)
    scores = stats_df.select("doc_id", ensemble.score()).collect()
    assert len(scores) == 600 + len(make_edge_case_rows()) and all(
        0 < score < 1 for _, score in scores
    )
    held_out_correct = [
        (score >= 0.7) == true_labels[n] for n, score in scores if n in range(400, 600)
    ]
    assert sum(held_out_correct) >= 196

    for *values, score in stats_df.select(
        *features().values(), ensemble.score()
    ).collect():
        feature_values = dict(zip(features(), values))
        log_odds = ensemble.intercept + sum(
            weight
            for rule, weight in ensemble.weights.items()
            if all(
                (feature_values[name] > threshold) == above
                for name, above, threshold in rule
            )
        )
        assert score == pytest.approx(1 / (1 + math.exp(-log_odds)))


def test_handles_single_class_labels_and_empty_input(spark):
    stats_df = with_statistics(documents(spark, make_edge_case_rows()))
    ensemble = fit_rule_ensemble(
        stats_df, make_labels_df(spark, [(9004, 1), (9007, 1)])
    )
    assert stats_df.select(ensemble.score()).distinct().collect()[0][
        0
    ] == pytest.approx(0.75)

    empty_df = with_statistics(documents(spark, []))
    empty_labels_df = make_labels_df(spark, [])
    assert fit_rule_ensemble(empty_df, empty_labels_df).intercept == 0
    assert (
        apply_cutoffs(empty_df, calibrate_cutoffs(empty_df, empty_labels_df)).count()
        == 0
    )


def test_rules_query_keeps_good_documents(
    spark, corpus_dir, corpus_texts, corpus_labels
):
    actual = queries.quality_verdicts(spark, corpus_dir).collect()
    assert in_order(row[:6] for row in actual) == [
        reference_base_counts(*row) for row in corpus_texts
    ]
    for row in actual:
        assert row.base_failed == (
            row.n_words < 10 or 100 * row.n_repeat_words > 20 * row.n_words
        )
    confusion_matrix = Counter(
        (corpus_labels.get(row.doc_id), row.kept)
        for row in actual
        if not row.base_failed
    )
    assert confusion_matrix[1, False] <= 0.01 * confusion_matrix[1, True]
    assert confusion_matrix[0, False] > 2 * confusion_matrix[0, True]


def test_classifier_query_is_accurate_on_held_out_documents(
    spark, corpus_dir, corpus_labels
):
    held_out = queries.quality_scores(spark, corpus_dir).filter("held_out").collect()
    correct = [
        row.predicted == corpus_labels[row.doc_id]
        for row in held_out
        if row.doc_id in corpus_labels
    ]
    assert sum(correct) >= 0.97 * len(correct) > 50


def test_held_out_labels_do_not_affect_scores(
    spark, corpus_dir, corpus_labels, tmp_path
):
    shutil.copy(f"{corpus_dir}/documents.parquet", tmp_path)
    flipped_labels = [
        (doc_id, quality ^ (zlib.crc32(str(doc_id).encode()) % 4 == 2))
        for doc_id, quality in corpus_labels.items()
    ]
    make_labels_df(spark, flipped_labels).write.parquet(f"{tmp_path}/labels.parquet")
    score_dfs = [
        queries.quality_scores(spark, path) for path in (corpus_dir, str(tmp_path))
    ]
    assert dict(flipped_labels) != corpus_labels
    assert in_order(score_dfs[0].collect()) == in_order(score_dfs[1].collect())
