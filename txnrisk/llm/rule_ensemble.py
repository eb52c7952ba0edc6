"""A RuleFit quality classifier: a short list of weighted rules (Friedman and Popescu, 2008).

Candidate rules come from shallow trees, where each path from the root is a conjunction of bounds
on text statistics. Lasso logistic regression selects a sparse subset, which compiles to a single
column expression, so scoring needs neither a model object nor a Python UDF.
"""

from __future__ import annotations

import math
import operator
import re
from dataclasses import dataclass
from functools import reduce
from typing import NamedTuple

from pyspark.ml.classification import LogisticRegression, RandomForestClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from txnrisk.llm.scratch import Scratch
from txnrisk.llm.text_statistics import clean_quality_labels, ratio_columns

_BRANCH = re.compile(r"^( *)(?:If|Else) \(feature (\d+) (<=|>) (\S+)\)$", re.MULTILINE)


class Bound(NamedTuple):
    """A threshold condition: ``feature > value`` if ``above``, otherwise ``feature <= value``."""

    feature: str
    above: bool
    value: float

    def __str__(self) -> str:
        return f"{self.feature} {'>' if self.above else '<='} {self.value!r}D"


Rule = tuple[Bound, ...]


def features() -> dict[str, Column]:
    """Return the only features available to rules: the word count and the text ratios."""
    return {"n_words": F.col("n_words").cast("double"), **ratio_columns()}


def parse_tree_paths(debug_string: str, feature_names: list[str]) -> set[Rule]:
    """Parse the path to each node of an MLlib tree into a rule, keeping its tightest bounds."""
    rules, path = set(), []
    for indent, index, comparison, value in _BRANCH.findall(debug_string):
        path = [step for step in path if step[0] < len(indent)]
        path.append(
            (
                len(indent),
                Bound(feature_names[int(index)], comparison == ">", float(value)),
            )
        )
        tightest = {(bound.feature, bound.above): bound for _, bound in path}
        rules.add(tuple(sorted(tightest.values())))
    return rules


@dataclass(frozen=True)
class RuleEnsemble:
    """A model whose log-odds of good quality are the intercept plus the matching rules' weights."""

    intercept: float
    weights: dict[Rule, float]

    def score(self) -> Column:
        """Return the probability of good quality, computed from the ``with_statistics`` columns."""
        feature_cols = features()

        def to_condition(bound: Bound) -> Column:
            column = feature_cols[bound.feature]
            return column > bound.value if bound.above else column <= bound.value

        terms = (
            F.when(reduce(operator.and_, map(to_condition, rule)), weight).otherwise(
                0.0
            )
            for rule, weight in self.weights.items()
        )
        return 1 / (1 + F.exp(-sum(terms, F.lit(self.intercept))))

    def describe(self) -> list[str]:
        """Format the rules as text, in descending order of absolute weight."""
        ranked = sorted(self.weights.items(), key=lambda item: -abs(item[1]))
        return [f"{weight:+.3f} if {_rule_to_sql(rule)}" for rule, weight in ranked]


def _rule_to_sql(rule: Rule) -> str:
    return " AND ".join(map(str, rule))


def _fit_weights(
    sample: DataFrame, rules: list[Rule], reg_param: float
) -> RuleEnsemble:
    indicators = ", ".join(f"double({_rule_to_sql(rule)})" for rule in rules)
    training = sample.select(
        "label", array_to_vector(F.expr(f"array({indicators})")).alias("x")
    )
    lasso = LogisticRegression(
        featuresCol="x",
        elasticNetParam=1.0,
        regParam=reg_param,
        maxIter=40,
        standardization=False,
    ).fit(training)
    weights = zip(rules, lasso.coefficients.toArray().tolist())
    return RuleEnsemble(
        lasso.intercept, {rule: weight for rule, weight in weights if weight}
    )


def fit_rule_ensemble(
    statistics: DataFrame,
    labels: DataFrame,
    max_rows: int = 30_000,
    n_trees: int = 24,
    depth: int = 3,
    reg_param: float = 0.001,
    seed: int = 42,
) -> RuleEnsemble:
    """Fit a model of ``labels.quality`` on up to ``max_rows`` labelled rows, sampled by id hash.

    ``statistics`` comes from ``with_statistics``, so null texts are treated as empty and long texts
    are not truncated. A statistic equal to a rule's threshold is not above it. Duplicate rows count
    once, rows with a null id or with null or conflicting labels are excluded, and other columns are
    ignored. If no rules are found, for example with no labels or only one class, the model predicts
    the smoothed positive rate for every text.
    """
    feature_cols = features()
    rows = statistics.select(
        "doc_id", *(col.alias(name) for name, col in feature_cols.items())
    )
    labelled = rows.distinct().join(clean_quality_labels(labels), "doc_id")
    selected = labelled.orderBy(
        F.xxhash64("doc_id", F.lit(seed)), "doc_id", *feature_cols
    ).limit(max_rows)
    with Scratch(statistics.sparkSession) as scratch:
        sample = scratch.keep(
            selected.select(F.expr("double(quality) AS label"), *feature_cols)
        )
        n_rows, n_positive = sample.agg(
            F.count("*"), F.count_if(F.col("label") == 1)
        ).first()
        rules: set[Rule] = set()
        if 0 < n_positive < n_rows:
            forest = RandomForestClassifier(
                numTrees=n_trees,
                maxDepth=depth,
                maxBins=128,
                minInstancesPerNode=2,
                seed=seed,
            ).fit(
                sample.withColumn("features", array_to_vector(F.array(*feature_cols)))
            )
            rules = rules.union(
                *(
                    parse_tree_paths(t.toDebugString, list(feature_cols))
                    for t in forest.trees
                )
            )
        if not rules:
            return RuleEnsemble(
                math.log((n_positive + 1) / (n_rows - n_positive + 1)), {}
            )
        return _fit_weights(sample, sorted(rules), reg_param)
