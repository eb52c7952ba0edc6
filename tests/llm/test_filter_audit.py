"""Test the filter audit against a reference that applies the filters sequentially in every order."""

from __future__ import annotations

import random
import re
from collections import Counter
from itertools import permutations

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.helpers import assert_same_table, run_sql
from tests.llm.corpus import (
    documents,
    in_order,
    make_edge_case_rows,
    prose,
    split_words,
)
from txnrisk.llm import queries
from txnrisk.llm.filter_audit import audit_filters, gray_code_walk
from txnrisk.sources.tables import create_small_dataframe

LABELS = "doc_id long, quality int, toxic int"


def failed_filters(row: tuple, rows: list[tuple]) -> set[str]:
    doc_id = row[0]
    text = row[1] or ""
    words = split_words(row[1])
    same_text_ids = [
        other[0] for other in rows if (other[1] or "") == text and other[0] is not None
    ]
    failures = {
        "A": len(words) < 50,
        "B": 100 * len(set(words)) < 65 * len(words),
        "C": 100 * len(re.findall("[A-Z]", text)) > 5 * len(text),
        "D": re.search("[#$%&*|]", text),
        "E": doc_id is not None and min(same_text_ids) < doc_id,
    }
    return {name for name, failed in failures.items() if failed}


def reference_filter_audit(rows: list[tuple], labels: list[tuple]) -> list[tuple]:
    good_ids, toxic_ids = (
        {label[0] for label in labels if label[n] == 1} - {None} for n in (1, 2)
    )
    evaluated = [
        ((*row, None, None)[3] or "", row[0], failed_filters(row, rows)) for row in rows
    ]
    steps, shapley = [], Counter()
    for source in {source for source, _, _ in evaluated}:
        docs = [
            (doc_id, failures)
            for doc_source, doc_id, failures in evaluated
            if doc_source == source
        ]
        for order in map("".join, permutations("ABCDE")):
            remaining, already_removed = docs, []
            for step, name in enumerate(order, start=1):
                removed = [doc for doc in remaining if name in doc[1]]
                remaining = [doc for doc in remaining if name not in doc[1]]
                steps.append(
                    (
                        source,
                        order,
                        step,
                        len(remaining),
                        len(removed),
                        sum(name in failures for _, failures in already_removed),
                        sum(failures == {name} for _, failures in docs),
                        *(
                            sum(doc_id in labelled_ids for doc_id, _ in removed)
                            for labelled_ids in (good_ids, toxic_ids)
                        ),
                    )
                )
                already_removed += removed
                shapley[source, name] += len(removed)
    return sorted((*row, shapley[row[0], row[1][row[2] - 1]]) for row in steps)


@pytest.mark.parametrize("n_filters", [1, 5, 8])
def test_gray_code_walk_counts_remaining_rows_for_every_filter_subset(n_filters):
    mask_counts = np.random.default_rng(n_filters).integers(0, 50, (3, 1 << n_filters))
    masks = np.arange(1 << n_filters)
    expected = [mask_counts[:, masks & subset == 0].sum(axis=1) for subset in masks]
    assert (gray_code_walk(mask_counts) == np.transpose(expected)).all()


def test_query_matches_reference_on_edge_cases(spark, tmp_path):
    rng, rows = random.Random(1), []
    for doc_id in range(240):
        # Synthetic low-quality data: each text gets a random subset of the defects.
        text = prose(doc_id, rng.choice([20, 49, 50, 90])) * rng.choice([1, 1, 2])
        text = rng.choice([text, text, text.upper()]) + rng.choice(["", "", "|", "*"])
        text = rng.choice(rows)[1] if doc_id % 4 == 3 else text
        rows.append(
            (doc_id, text, "en", rng.choice(["hot", "hot", "hot", "é", "", None]))
        )
    boundary_texts = [
        "A" + "😀" * 19,
        "A" + "😀" * 18,
        " ".join(map(str, [*range(65), *[0] * 35])),
    ]
    rows += [(300 + n, text, "en", "edge") for n, text in enumerate(boundary_texts)]
    rows += make_edge_case_rows(long_words=200_000)
    labels = [
        (n, rng.choice([0, 1, None]), rng.choice([0, 1, None]))
        for n in range(0, 400, 2)
    ]
    labels += [*labels[:20], (4, 1, 1), (None, 1, 1), (9008, 1, 0), (9002, 0, 1)]
    documents(spark, rows).write.parquet(f"{tmp_path}/documents.parquet")
    create_small_dataframe(spark, labels, LABELS).write.parquet(
        f"{tmp_path}/labels.parquet"
    )

    actual = queries.filter_interactions(spark, str(tmp_path))
    assert sorted(map(tuple, actual.collect())) == reference_filter_audit(rows, labels)
    assert_same_table(actual, run_sql(tmp_path, queries.FILTER_INTERACTIONS_SQL))


def test_custom_filter_orders_preserve_shapley_sum_over_all_orders(spark):
    docs = documents(
        spark, [(1, "a", "en"), (2, "b", "de"), (3, "long", "de"), (4, None, None)]
    )
    filters = {"short": F.length("text") < 3, "foreign": F.col("lang") != "en"}
    labels = create_small_dataframe(spark, [(2, 1, 0)], LABELS)
    orders = [("foreign", "short")]
    assert in_order(
        audit_filters(docs, labels, filters, F.lit("all"), orders, ">").collect()
    ) == [
        ("all", "foreign>short", 1, 2, 2, 0, 1, 1, 0, 3),
        ("all", "foreign>short", 2, 1, 1, 1, 1, 0, 0, 3),
    ]


def test_audit_handles_empty_input_and_rejects_too_many_filters(spark):
    docs = documents(spark, [])
    labels = create_small_dataframe(spark, [], LABELS)
    assert audit_filters(docs, labels, {"E": None}, F.col("source")).count() == 0
    with pytest.raises(ValueError, match="1 to 12 filters"):
        audit_filters(
            docs, labels, dict.fromkeys("abcdefghijklm", F.lit(True)), F.col("source")
        )


def test_query_matches_sql_on_sample_corpus(spark, corpus_dir):
    expected = run_sql(corpus_dir, queries.FILTER_INTERACTIONS_SQL)
    assert_same_table(queries.filter_interactions(spark, corpus_dir), expected)
