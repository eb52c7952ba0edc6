"""Test the block-, range- and sketch-based operators against NumPy reference results."""

import itertools
import math
import random

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from tests.helpers import collect_sorted_rows, run_sql
from txnrisk.operators import covariance, leakage, quantiles, velocity
from txnrisk.operators.ordering import assign_ordered_blocks, add_running_totals
from txnrisk.plans.inputs import load_repaired_transactions
from txnrisk.plans.quality import jobs
from txnrisk.sources.tables import create_small_dataframe

pytestmark = pytest.mark.usefixtures("many_partitions")


def make_edge_case_columns(num_rows):
    rng = np.random.default_rng(4)
    label = (rng.random(num_rows) < 0.1).astype(float)
    return pd.DataFrame(
        {
            "smooth": rng.normal(size=num_rows) + label,
            "one_hot_value": np.where(
                rng.random(num_rows) < 0.4, 0.25, rng.normal(size=num_rows)
            ),
            "few_values": rng.integers(0, 4, num_rows) - label,
            "far_from_zero": 1e9 + rng.normal(size=num_rows),
            "signed_zeros": np.where(label == 1, 0.0, -0.0),
            "constant": np.full(num_rows, 0.1),
            "class": label,
        }
    )


def test_running_totals_accumulate_per_group_across_blocks(spark):
    rng = random.Random(5)
    rows = [
        (rng.choice(("hot", "hot", None, f"g{n % 40}")), n, rng.randrange(5))
        for n in range(2_000)
    ]
    df = create_small_dataframe(
        spark, rng.sample(rows, len(rows)), "name string, position int, weight int"
    )
    actual_df = add_running_totals(df, ["name"], [F.desc("position")], ["weight"])

    expected = []
    for name in {row[0] for row in rows}:
        group = [row for row in reversed(rows) if row[0] == name]
        totals = list(itertools.accumulate(row[2] for row in group))
        expected += [(*row, total, totals[-1]) for row, total in zip(group, totals)]
    assert sorted(map(tuple, actual_df.collect()), key=lambda row: row[1]) == sorted(
        expected, key=lambda row: row[1]
    )


def test_skewed_group_is_split_across_blocks(spark):
    df = spark.range(20_000).selectExpr("if(id % 4 = 0, id, -1) AS name", "id")
    sizes_df = (
        assign_ordered_blocks(df, ["name"], [F.col("id")])
        .groupBy("block", "name")
        .count()
    )
    assert sizes_df.agg(F.max("count")).first()[0] < 20_000 / 4


@pytest.mark.parametrize(
    ("values_per_range", "coarse"), [(300, 256), (10**6, 256), (100, 3)]
)
def test_feature_auc_matches_pairwise_reference(spark, values_per_range, coarse):
    pdf = make_edge_case_columns(3_000)
    features = list(pdf.columns[:-1])
    df = spark.createDataFrame(pdf).repartition(5)
    actual = dict(
        leakage.compute_feature_auc(df, features, values_per_range, coarse).collect()
    )
    for feature_no, name in enumerate(features, start=1):
        positives, negatives = (
            pdf[name][pdf["class"] == label].to_numpy() for label in (1, 0)
        )
        diffs = positives[:, None] - negatives
        assert actual[feature_no] == pytest.approx(
            (diffs > 0).mean() + (diffs == 0).mean() / 2, abs=1e-12
        )


def test_label_derived_feature_is_flagged_as_leakage(spark):
    pdf = make_edge_case_columns(500).assign(leak=lambda df: -df["class"])
    leakage_df = leakage.detect_label_leakage(
        spark.createDataFrame(pdf), ["smooth", "leak", "constant"]
    )
    assert collect_sorted_rows(leakage_df.select("feature", "suspect")) == [
        ("constant", False),
        ("leak", True),
        ("smooth", False),
    ]


@pytest.mark.parametrize("margin", [0.001, 1e-7])
def test_exact_bin_edges_are_independent_of_sketch_margin(spark, margin):
    pdf = make_edge_case_columns(120_001)[
        ["smooth", "one_hot_value", "few_values", "constant"]
    ]
    df = spark.createDataFrame(pdf).repartition(3)
    for row in quantiles.exact_bin_edges(df, list(pdf), margin=margin).collect():
        values = np.sort(pdf.iloc[:, row.feature_no - 1])
        edges = [values[math.ceil(k * len(values) / 10) - 1] for k in range(1, 10)]
        assert (row.edges, row.finite_values) == (edges, len(values))
        assert row.at_or_below == np.searchsorted(values, edges, side="right").tolist()


@pytest.mark.parametrize("table", ["sample", "dirty"])
def test_approx_quantiles_are_within_error_bounds(spark, data_root, dirty_dir, table):
    data_dir = str(data_root / "sf0.1" if table == "sample" else dirty_dir)
    txns_pdf = load_repaired_transactions(spark, data_dir).toPandas()
    edges_pdf = jobs.approx_feature_quantiles(spark, data_dir).toPandas()
    assert len(edges_pdf) == 30 * 31
    for feature, group in edges_pdf.sort_values("edge_no").groupby("feature"):
        values = txns_pdf[feature].to_numpy(float)
        values = np.sort(values[np.isfinite(values)])
        target_ranks = group.edge_no * len(values) / 32
        tolerance = 0.001 * len(values) + 1
        assert (
            group.finite_values == len(values)
        ).all() and group.edge.is_monotonic_increasing
        assert group.edge.isin(values).all()
        assert (
            np.searchsorted(values, group.edge, side="left") <= target_ranks + tolerance
        ).all()
        assert (
            np.searchsorted(values, group.edge, side="right")
            >= target_ranks - tolerance
        ).all()


@pytest.mark.parametrize("table", ["sample", "dirty"])
def test_approx_distinct_counts_are_within_error_bounds(
    spark, data_root, dirty_dir, table
):
    data_dir = data_root / "sf0.1" if table == "sample" else dirty_dir
    exact_counts = run_sql(
        data_dir,
        """SELECT floor("time".long / 86400)::BIGINT AS day_no, count(*),
                  count(DISTINCT merchant_id),
                  count(DISTINCT amount) FILTER (isfinite(amount))
           FROM card_txns WHERE "time".long IS NOT NULL GROUP BY ROLLUP (day_no)""",
    )
    expected = {day: counts for day, *counts in zip(*exact_counts.to_pydict().values())}
    estimates = jobs.approx_daily_distinct_counts(spark, str(data_dir))
    actual = {day: counts for day, *counts in estimates.collect()}
    assert actual.keys() == expected.keys()
    for day, (txn_count, *estimates) in actual.items():
        assert txn_count == expected[day][0]
        assert estimates == pytest.approx(expected[day][1:], rel=0.05, abs=2)


def test_covariance_is_numerically_stable_across_partitions(spark):
    pdf = make_edge_case_columns(25_000)
    stats = covariance.compute_covariance(
        spark.createDataFrame(pdf).repartition(70), list(pdf)
    )
    shifted_pdf = pdf - pdf.iloc[0]
    assert stats.rows == len(pdf)
    assert stats.means == pytest.approx(pdf.mean().to_numpy())
    assert stats.covariance == pytest.approx(
        shifted_pdf.cov().to_numpy(), rel=1e-6, abs=1e-8
    )
    assert np.isnan(stats.correlation[list(pdf).index("constant")]).all()


def test_extreme_amount_does_not_affect_sums_outside_its_window(spark):
    rows = [
        (1, 7, 0, 1e300),
        (2, 7, 100, 0.25),
        (3, 7, 3_601, 1.0),
        (4, 7, 3_700, 1.0),
        (5, 7, 10**7, 1.0),
    ]
    txns_df = create_small_dataframe(
        spark, rows, "txn_id int, merchant_id int, time_seconds bigint, amount double"
    )
    assert collect_sorted_rows(velocity.compute_last_hour_activity(txns_df)) == [
        (1, 0, 0.0, None),
        (2, 1, 1e300, 100),
        (3, 1, 0.25, 3_501),
        (4, 2, 1.25, 99),
        (5, 0, 0.0, 10**7 - 3_700),
    ]


def test_last_hour_window_spans_hour_and_day_boundaries(spark, many_partitions):
    times = [
        hour * 3_600 + offset for hour in range(-26, 27) for offset in (-1, 0, 1, 1_800)
    ]
    events = [(7, time) for time in times] + [(8, time) for time in times[::7]]
    events += [(7, None), (None, 0), (None, 1), (9, 2**63 - 1)]
    amounts = [1.0, 2.5, None, -3.0, float("inf"), 40.0, float("nan")]
    rows = [
        (txn_id, *event, amounts[txn_id % 7]) for txn_id, event in enumerate(events)
    ]
    rows += rows[::5]

    def compute_expected(merchant, time):
        if merchant is None or time is None:
            return None, None, None
        history = [
            (ts, amount)
            for _, row_merchant, ts, amount in rows
            if row_merchant == merchant and ts is not None
        ]
        window_amounts = [
            amount or 0.0 for ts, amount in history if time - 3_600 <= ts < time
        ]
        gap = min((time - ts for ts, _ in history if ts < time), default=None)
        return (
            len(window_amounts),
            sum(amount for amount in window_amounts if 0 < amount < float("inf")),
            gap,
        )

    txns_df = create_small_dataframe(
        spark, rows, "txn_id int, merchant_id int, time_seconds bigint, amount double"
    )
    expected = sorted(
        (txn_id, *compute_expected(merchant, time))
        for txn_id, merchant, time, _ in rows
    )
    assert collect_sorted_rows(velocity.compute_last_hour_activity(txns_df)) == expected


def test_burst_can_span_multiple_days(spark):
    seconds = [
        *range(86_000, 3 * 86_400, 60),
        *(400_000, 400_060, 400_121),
        *[500_000] * 3,
    ]
    events_df = create_small_dataframe(
        spark,
        [(7, second) for second in seconds],
        "merchant_id int, time_seconds bigint",
    )
    assert collect_sorted_rows(
        velocity.detect_bursts(velocity.aggregate_activity_slots(events_df))
    ) == [
        (7, 86_000, 259_160, 2_887),
        (7, 500_000, 500_000, 3),
    ]
