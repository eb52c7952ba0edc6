"""URL filtering with explicit allow/block rules, falling back to a character n-gram classifier."""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from txnrisk.llm.scratch import Scratch
from txnrisk.llm.text import lower_ascii, text_or_empty

ALLOW, BLOCK = "allow", "block"
_HOST_AND_PATH_PATTERN = r"://([^/?#]*)([^?#]*)"
_NGRAM_SIZES = (3, 4, 5)
_HASH_BUCKETS = 1 << 16


class UrlRule(NamedTuple):
    """An allow/block rule for a host and its subdomains, matching ``path`` as a prefix."""

    verdict: str
    host: str
    path: str


def with_host_and_path(pages: DataFrame) -> DataFrame:
    """Add ``host`` (ASCII-lowercased) and ``path``; both are empty if ``url`` has no ``://``."""
    url = text_or_empty("url")
    return pages.withColumns(
        {
            "host": lower_ascii(F.regexp_extract(url, _HOST_AND_PATH_PATTERN, 1)),
            "path": F.regexp_extract(url, _HOST_AND_PATH_PATTERN, 2),
        }
    )


def apply_rules(pages: DataFrame, rules: Sequence[UrlRule]) -> DataFrame:
    """Add ``host``, ``path``, and the ``rule`` and ``verdict`` of the longest matching rule.

    ``rule`` and ``verdict`` are null if no rule matches. Block rules take precedence in a tie.
    Path matching is case-sensitive; host matching ignores ASCII case.
    """

    def build_result(rule: str | None, verdict: str | None) -> Column:
        fields = {"rule": rule, "verdict": verdict}
        return F.struct(
            *(F.lit(value).cast("string").alias(name) for name, value in fields.items())
        )

    def matches_rule(rule: UrlRule) -> Column:
        host_matches = F.concat(F.lit("."), "host").endswith(
            lower_ascii(F.lit(f".{rule.host}"))
        )
        return host_matches & F.col("path").startswith(rule.path)

    sorted_rules = sorted(
        rules, key=lambda rule: (-len(rule.host + rule.path), rule.verdict != BLOCK)
    )
    matches = (
        F.when(matches_rule(rule), build_result(rule.host + rule.path, rule.verdict))
        for rule in sorted_rules
    )
    best_match = F.coalesce(*matches, build_result(None, None))
    return with_host_and_path(pages).withColumns(
        {"rule": best_match.rule, "verdict": best_match.verdict}
    )


def _char_ngrams(field: str) -> Column:
    """Extract character n-grams with boundary markers, namespaced by field to avoid collisions."""
    padded = F.concat(F.lit("^"), F.col(field), F.lit("$"))
    ngram_arrays = (
        F.regexp_extract_all(padded, F.lit(f"(?s)(?=(.{{{n}}}))"), 1)
        for n in _NGRAM_SIZES
    )
    return F.transform(
        F.concat(*ngram_arrays), lambda ngram: F.concat(F.lit(f"{field}:"), ngram)
    )


def _hash_url_features(urls: DataFrame) -> DataFrame:
    hashing_tf = HashingTF(
        inputCol="grams", outputCol="features", numFeatures=_HASH_BUCKETS, binary=True
    )
    return hashing_tf.transform(
        urls.withColumn("grams", F.concat(_char_ngrams("host"), _char_ngrams("path")))
    )


@dataclass(frozen=True)
class UrlModel:
    """A fitted logistic regression, or a constant probability for single-class training data."""

    regression: LogisticRegressionModel | None
    constant: float = math.nan

    def score(self, urls: DataFrame) -> DataFrame:
        """Add ``block_score``, the probability of blocking, to rows with ``host`` and ``path``."""
        if self.regression is None:
            return urls.withColumn("block_score", F.lit(self.constant))
        unscored = urls.drop("block_score")
        features = _hash_url_features(
            unscored.select(F.struct("*").alias("row"), "host", "path")
        )
        probability = vector_to_array("probability")[1].alias("block_score")
        return self.regression.transform(features).select("row.*", probability)


def train_url_model(
    labelled_urls: DataFrame, max_rows: int = 20_000, reg_param: float = 0.001
) -> UrlModel:
    """Fit a logistic regression on hashed n-grams to a table of ``url`` and ``verdict``.

    Up to ``max_rows`` distinct rows are sampled by hash. Class weights are balanced and no
    intercept is fitted, so class imbalance alone never causes a URL to be blocked.

    Null URLs get an empty host and path, and long URLs are not truncated. A URL labelled with both
    verdicts contributes to both classes. Rows with any other verdict are ignored. With no training
    rows, the model allows every URL.
    """
    examples = (
        labelled_urls.filter(F.col("verdict").isin(ALLOW, BLOCK))
        .select("url", "verdict")
        .distinct()
    )
    sort_keys = [F.xxhash64("url"), "url", "verdict"]
    with Scratch(labelled_urls.sparkSession) as scratch:
        sample = scratch.keep(examples.orderBy(*sort_keys).limit(max_rows))
        total, num_blocked = sample.agg(
            F.count("*"), F.count_if(F.col("verdict") == BLOCK)
        ).first()
        if num_blocked in (0, total):
            return UrlModel(None, float(num_blocked > 0))
        is_blocked = F.col("verdict") == BLOCK
        weight = (
            total / 2 / F.when(is_blocked, num_blocked).otherwise(total - num_blocked)
        )
        train_df = _hash_url_features(with_host_and_path(sample)).select(
            "features", is_blocked.cast("double").alias("label"), weight.alias("weight")
        )
        regression = LogisticRegression(
            weightCol="weight",
            fitIntercept=False,
            regParam=reg_param,
            maxIter=30,
            standardization=False,
        )
        return UrlModel(regression.fit(train_df))


def filter_urls(
    pages: DataFrame, rules: Sequence[UrlRule], model: UrlModel, threshold: float = 0.5
) -> DataFrame:
    """Add ``host``, ``path``, ``rule``, ``block_score`` and ``verdict`` based on ``url``.

    A matching rule determines the verdict; otherwise the URL is blocked if its score exceeds
    ``threshold``. Null or malformed URLs get an empty host and path and are classified by the
    model. Long URLs are not truncated. All rows are returned, including duplicates, and empty input
    gives empty output. Existing columns with the same names are replaced. No shuffle is required.
    """
    model_verdict = F.when(F.col("block_score") > threshold, BLOCK).otherwise(ALLOW)
    scored = model.score(apply_rules(pages, rules))
    return scored.withColumn("verdict", F.coalesce("verdict", model_verdict))
