"""Tests for URL rules and the fallback model for unmatched URLs. All URLs are synthetic."""

from __future__ import annotations

import math
import random
import re
from functools import cache

import pytest
from pyspark.ml.feature import HashingTF
from pyspark.sql import functions as F

from tests.llm.corpus import CONFLICTING_COLUMNS, in_order, lower
from txnrisk.llm import queries
from txnrisk.llm.url_filter import (
    ALLOW,
    BLOCK,
    UrlRule,
    apply_rules,
    filter_urls,
    train_url_model,
)
from txnrisk.sources.tables import create_small_dataframe

CASES = [
    (
        "https://WWW.Example.com/en/A?x=/fr/",
        "www.example.com",
        "/en/A",
        "www.example.com/en/",
    ),
    (
        "http://a.www.example.com/en/",
        "a.www.example.com",
        "/en/",
        "www.example.com/en/",
    ),
    ("http://example.com/en/1#top", "example.com", "/en/1", "example.com/en/"),
    ("http://example.com/EN/1", "example.com", "/EN/1", "com/"),
    ("http://badexample.com/en/1", "badexample.com", "/en/1", "com/"),
    ("http://example.com?/en/", "example.com", "", None),
    ("http://example.com:80/en/", "example.com:80", "/en/", None),
    ("x://É.NET/fr/\n://y", "É.net", "/fr/\n://y", "net/fr/"),
    ("http://a.org/" + "x" * 200_000, "a.org", "/" + "x" * 200_000, None),
    ("example.com/en/", "", "", None),
    ("", "", "", None),
    (None, "", "", None),
    (None, "", "", None),
]


def make_labelled_df(spark, rows):
    df = create_small_dataframe(spark, rows, "url string, verdict string")
    return df.withColumns(
        {name: F.lit("extra") for name in CONFLICTING_COLUMNS if name != "verdict"}
    )


def random_urls(seed: int, count: int) -> list[tuple[str, str]]:
    rng, rows = random.Random(seed), []
    for _ in range(count):
        name, page = ("".join(rng.choices("bdfgklmnprt", k=6)) for _ in range(2))
        rows.append(
            rng.choice(
                [
                    (f"http://{name}casino.example/{page}", "block"),
                    (f"http://{name}.example/pills/{page}", "block"),
                    (f"http://{name}.example/casino/{page}", "allow"),
                    (f"http://{name}.example/{page}", "allow"),
                ]
            )
        )
    return rows


@pytest.fixture(scope="module")
def model(spark):
    return train_url_model(
        make_labelled_df(spark, [*random_urls(1, 400), (None, "allow"), ("x", None)])
    )


def test_applies_longest_matching_rule_and_falls_back_to_model(spark, model):
    pages_df = make_labelled_df(spark, [(case[0], "stale") for case in CASES])
    actual = filter_urls(pages_df, queries.URL_RULES, model).collect()
    assert sorted(((r.url, r.host, r.path, r.rule) for r in actual), key=str) == sorted(
        CASES, key=str
    )
    verdict_by_rule = {
        rule.host + rule.path: rule.verdict for rule in queries.URL_RULES
    }
    for row in actual:
        assert row.verdict == verdict_by_rule.get(
            row.rule, "block" if row.block_score > 0.5 else "allow"
        )
        assert row.features == "extra"


def test_model_distinguishes_host_from_path_on_held_out_urls(spark, model):
    held_out = random_urls(2, 300)
    actual = (
        filter_urls(make_labelled_df(spark, held_out), [], model)
        .select("url", "verdict")
        .collect()
    )
    assert len(set(in_order(actual)) & set(held_out)) >= 294


@pytest.mark.parametrize("verdicts, outcome", [([], "allow"), (["block"], "block")])
def test_empty_or_single_class_labels_produce_constant_model(spark, verdicts, outcome):
    constant_model = train_url_model(
        make_labelled_df(spark, [("http://a/", verdict) for verdict in verdicts])
    )
    assert (
        filter_urls(make_labelled_df(spark, [("http://b/", None)]), [], constant_model)
        .first()
        .verdict
        == outcome
    )


def test_empty_input_produces_no_rows(spark, model):
    assert (
        filter_urls(make_labelled_df(spark, []), queries.URL_RULES, model).count() == 0
    )


def test_url_query_assigns_verdict_to_every_page(spark, corpus_dir):
    pages_df = apply_rules(
        spark.read.parquet(f"{corpus_dir}/pages.parquet"), queries.URL_RULES
    )
    verdicts_df = queries.url_verdicts(spark, corpus_dir)
    assert (
        verdicts_df.filter("verdict IN ('allow', 'block')").count() == pages_df.count()
    )
    assert verdicts_df.filter(
        "rule IS NOT NULL AND (block_score > 0.5) != (verdict = 'block')"
    ).isEmpty()


def test_rule_host_is_case_insensitive_and_path_is_case_sensitive(spark):
    urls = [
        "http://example.com/Ads/1",
        "http://WWW.EXAMPLE.COM/Ads/",
        "http://example.com/ads/1",
    ]
    rules = [UrlRule(BLOCK, "Example.COM", "/Ads/")]
    verdicts_df = apply_rules(
        create_small_dataframe(spark, zip(urls), "url string"), rules
    )
    verdict_by_url = dict(verdicts_df.select("url", "verdict").collect())
    assert [verdict_by_url[url] for url in urls] == ["block", "block", None]


def test_block_rule_takes_precedence_over_allow_rule_of_equal_length(spark):
    rules = [UrlRule(ALLOW, "a.org", "/"), UrlRule(BLOCK, "org", "/xy")]
    page_df = create_small_dataframe(spark, [("http://a.org/xyz",)], "url string")
    for ordered_rules in (rules, rules[::-1]):
        assert tuple(
            apply_rules(page_df, ordered_rules)["rule", "verdict"].first()
        ) == ("org/xy", "block")


def test_model_is_robust_to_class_imbalance(spark):
    rows = random_urls(1, 900)
    imbalanced_rows = [
        row for i, row in enumerate(rows) if row[1] == BLOCK or i % 10 == 0
    ]
    held_out = random_urls(2, 300)
    verdicts_df = filter_urls(
        make_labelled_df(spark, held_out),
        [],
        train_url_model(make_labelled_df(spark, imbalanced_rows)),
    )
    assert (
        len(set(in_order(verdicts_df["url", "verdict"].collect())) & set(held_out))
        >= 294
    )


def test_url_query_matches_reference_rules_and_scores(spark, corpus_dir):
    labels_df = make_labelled_df(spark, random_urls(1, 400))
    get_bucket = cache(HashingTF(numFeatures=1 << 16).indexOf)
    weights = train_url_model(labels_df).regression.coefficients.toArray()
    actual = {
        row.page_id: row
        for row in queries.url_verdicts(spark, corpus_dir, labels_df).collect()
    }
    pages = spark.read.parquet(f"{corpus_dir}/pages.parquet")[
        "page_id", "url"
    ].collect()
    assert len(actual) == len(pages)
    for page_id, url in pages:
        host_and_path = re.split("[?#]", (url or "").partition("://")[2])[0]
        host, slash, rest = host_and_path.partition("/")
        host, path = lower(host), slash + rest
        buckets = {
            get_bucket(f"{name}:{text[start : start + size]}")
            for name, text in (("host", f"^{host}$"), ("path", f"^{path}$"))
            for size in (3, 4, 5)
            for start in range(len(text) - size + 1)
        }
        score = 1 / (1 + math.exp(-sum(weights[list(buckets)])))
        matching_rules = [
            (rule.host + rule.path, rule.verdict)
            for rule in queries.URL_RULES
            if f".{host}".endswith(f".{rule.host}") and path.startswith(rule.path)
        ]
        model_fallback = None, BLOCK if score > 0.5 else ALLOW
        outcome = max(
            matching_rules, key=lambda match: len(match[0]), default=model_fallback
        )
        assert actual[page_id][1:] == (host, path, *outcome, pytest.approx(score))
