"""Test type coercion, derived features, scaling and train/test splitting on hand-written rows."""

import math

import pytest
from pyspark.sql import functions as F

from tests.helpers import collect_sorted_rows
from txnrisk.columns import FEATURES
from txnrisk.functions.fingerprints import fingerprint
from txnrisk.operators import cleaning, splitting
from txnrisk.operators.features import (
    FeatureOptions,
    assemble_features,
    feature_columns,
    prepare_features,
    usable_rows,
)
from txnrisk.operators.scaling import compute_feature_moments, fit_scaler
from txnrisk.plans.features import jobs
from txnrisk.plans.inputs import load_usable_transactions
from txnrisk.sources.tables import create_small_dataframe
from txnrisk.sources.versions import VersionedOutput

LOG_20 = math.log(20)


@pytest.fixture
def raw(spark):
    rows = [
        (1, (0, None), "0.5", 100.0),
        (2, (431_999, None), " 2 ", 1.0),
        (3, (432_000, None), "1e+05", 0.5),
        (4, (604_799, None), "1", 0.0),
        (5, (604_800, None), "1", -5.0),
        (6, (10, None), "1", None),
        (7, (None, "1e+05"), "1", 20.0),
        (8, (10, None), "bad", 20.0),
        (9, (10, None), "NaN", 20.0),
        (10, (10, None), "inf", 20.0),
    ]
    schema = """TXN_ID int, Time struct<long:bigint,string:string>, V9 string, Amount double,
                Class string"""
    return create_small_dataframe(
        spark, [(*row, str(row[0] % 2)) for row in rows], schema
    )


def collect_column(df, name):
    return [row[0] for row in df.orderBy("txn_id").select(name).collect()]


def test_prepare_features_coerces_types_and_derives_features(raw):
    prepared_df = prepare_features(raw)
    assert collect_column(prepared_df, "time_seconds") == [
        0,
        431_999,
        432_000,
        604_799,
        604_800,
        10,
        None,
        10,
        10,
        10,
    ]
    assert collect_column(prepared_df, "v9") == pytest.approx(
        [0.5, 2, 1e5, 1, 1, 1, 1, None, math.nan, math.inf], nan_ok=True
    )
    assert collect_column(prepared_df, "amount_log") == pytest.approx(
        [math.log(100), 0, math.log(0.5), 0, 0, 0, LOG_20, LOG_20, LOG_20, LOG_20]
    )
    assert collect_column(prepared_df, "is_weekend_approx") == [0.0] * 10
    assert collect_column(prepared_df, "class") == [1.0, 0.0] * 5


def test_assemble_features_keeps_infinities_but_usable_rows_drops_them(raw):
    assert collect_column(assemble_features(prepare_features(raw)), "txn_id") == [
        1,
        2,
        3,
        4,
        5,
        10,
    ]
    assert collect_column(usable_rows(prepare_features(raw)), "txn_id") == [
        1,
        2,
        3,
        4,
        5,
    ]


def test_corrections_are_opt_in(raw):
    prepared_df = prepare_features(
        raw, FeatureOptions(recover_text_times=True, true_weekend=True)
    )
    assert collect_column(prepared_df, "is_weekend_approx") == [
        0,
        0,
        1,
        1,
        0,
        0,
        0,
        0,
        0,
        0,
    ]
    assert collect_column(usable_rows(prepared_df), "txn_id") == [1, 2, 3, 4, 5, 7]


@pytest.mark.parametrize(
    ("data_type", "values", "plain", "recovered"),
    [
        ("string", ["12", "1e1", "n/a"], [12, None, None], [12.0, 10.0, None]),
        ("bigint", [12, None], [12, None], [12.0, None]),
        ("double", [1.5, None], [1.5, None], [1.5, None]),
    ],
)
def test_flatten_time_accepts_non_struct_types(
    spark, data_type, values, plain, recovered
):
    df = create_small_dataframe(
        spark, enumerate(values), f"txn_id int, time {data_type}"
    )
    assert collect_column(cleaning.flatten_time(df), "time_seconds") == plain
    assert (
        collect_column(cleaning.flatten_time(df, recover=True), "time_seconds")
        == recovered
    )


def test_mixed_type_coercion_preserves_decimals(spark):
    strings_df = create_small_dataframe(
        spark, enumerate(["3", "2.5", "?"]), "txn_id int, amount string"
    )
    mixed_df = cleaning.split_mixed_types(strings_df, ["amount"])
    assert collect_column(mixed_df, "amount") == [(3, None), (None, "2.5"), (None, "?")]
    assert collect_column(cleaning.coerce_numeric(mixed_df), "amount") == [
        3.0,
        2.5,
        None,
    ]


def test_rejects_column_names_differing_only_in_case(spark):
    with pytest.raises(ValueError, match="class"):
        cleaning.normalize_names(
            spark.range(1).selectExpr("id AS Class", "id AS class")
        )


def test_feature_columns_exclude_label_and_ids(spark, dirty_dir):
    df = spark.range(1).selectExpr(
        "id AS CLASS", "id AS Txn_Id", "id AS merchant_id", "id AS v1"
    )
    assert feature_columns(df) == ["v1"]
    assert feature_columns(load_usable_transactions(spark, str(dirty_dir))) == list(
        FEATURES
    )


def test_scaler_centering_is_opt_in(spark):
    df = create_small_dataframe(
        spark, [(1.0, 5.0), (2.0, 5.0), (3.0, 5.0)], "a double, b double"
    )
    scaler = fit_scaler(df, ["a", "b"])
    assert collect_sorted_rows(df.select(scaler.scaled())) == [
        ([1, 0],),
        ([2, 0],),
        ([3, 0],),
    ]
    assert collect_sorted_rows(df.select(scaler.scaled(center=True))) == [
        ([-1, 0],),
        ([0, 0],),
        ([1, 0],),
    ]


def test_constant_column_has_zero_stddev_across_partitions(spark):
    df = spark.range(0, 1_003, numPartitions=7).select(F.lit(0.1).alias("a"))
    scaler = fit_scaler(df, ["a"])
    assert (scaler.means, scaler.deviations) == ((0.1,), (0.0,))


@pytest.mark.parametrize(("width", "groups"), [(11, 1), (12, 2), (33, 3)])
def test_scaler_fitted_in_column_groups_matches_per_feature_moments(
    spark, monkeypatch, width, groups
):
    names = [f"x.{i}" for i in range(width)]
    exprs = (f"id % {i + 1} AS `{name}`" for i, name in enumerate(names))
    df = spark.range(0, 100, numPartitions=1).selectExpr(*exprs)
    expected_moments = (
        compute_feature_moments(df, names).orderBy("feature_no").collect()
    )
    original_collect = type(df).collect
    collected_rows = []

    def spy_collect(self):
        collected_rows.extend(rows := original_collect(self))
        return rows

    monkeypatch.setattr(type(df), "collect", spy_collect)
    scaler = fit_scaler(df, names)
    assert list(zip(scaler.means, scaler.deviations)) == [
        (row.mean, row.std) for row in expected_moments
    ]
    assert scaler.rows == 100 and len(collected_rows) == groups


def test_random_split_is_complete_and_unbiased_and_reports_sizes(
    spark, data_root, tmp_path
):
    data_dir = str(data_root / "sf0.1")
    split_df = jobs.random_split(spark, data_dir, str(tmp_path))
    usable_df = load_usable_transactions(spark, data_dir).select(
        "txn_id", "time_seconds"
    )
    pdf = split_df.join(usable_df, "txn_id", "full").toPandas()
    assert pdf.txn_id.is_unique and pdf.notna().all().all()

    is_early = pdf.time_seconds < pdf.time_seconds.median()
    for group in (pdf, pdf[pdf["class"] == 1], pdf[is_early], pdf[~is_early]):
        assert abs((group.split == "test").sum() - 0.2 * len(group)) <= 1.6 * math.sqrt(
            len(group)
        )
    sizes_df = VersionedOutput(spark, str(tmp_path)).current().read("sizes")
    assert dict(sizes_df.collect()) == pdf.split.value_counts().to_dict()


@pytest.mark.parametrize("side", [splitting.keyed_side, splitting.random_side])
def test_split_assignment_depends_only_on_key(spark, side):
    small_df = spark.range(0, 500, numPartitions=1).toDF("txn_id")
    large_df = (
        spark.range(0, 2_000, numPartitions=5).toDF("txn_id").orderBy(F.desc("txn_id"))
    )
    assert set(collect_sorted_rows(small_df.select("txn_id", side()))) < set(
        collect_sorted_rows(large_df.select("txn_id", side()))
    )


def test_duplicate_rows_get_unique_keys_independent_of_partitioning(
    spark, many_partitions
):
    def collect_keyed_rows(num_partitions):
        df = spark.range(0, 3_000, numPartitions=num_partitions).selectExpr(
            "if(id % 3 = 0, -1, id % 900) AS a"
        )
        return collect_sorted_rows(splitting.with_row_key(df))

    assert collect_keyed_rows(1) == collect_keyed_rows(6)
    assert len({key for key, _ in collect_keyed_rows(6)}) == 3_000


def test_row_key_distributes_skewed_duplicates_across_tasks(spark):
    df = spark.range(95_003).selectExpr(
        "if(id < 3, id, NULL) AS a", "double('nan') AS b"
    )
    keyed_pdf = (
        splitting.with_row_key(df).withColumn("task", F.spark_partition_id()).toPandas()
    )
    assert keyed_pdf.txn_id.nunique() == len(keyed_pdf) == 95_003
    assert sorted(keyed_pdf.a.dropna()) == [0, 1, 2] and keyed_pdf.b.isna().all()
    assert keyed_pdf.task.value_counts().max() <= 95_003 * 0.8


def test_row_key_distinguishes_null_positions(spark):
    df = spark.sql("VALUES (1, NULL), (NULL, 1) AS pairs(a, b)")
    assert splitting.with_row_key(df).select("txn_id").distinct().count() == 2


def test_fingerprints_match_grouping_semantics(spark):
    df = spark.sql(
        """SELECT * FROM VALUES
           (1D, NULL, NULL), (NULL, 1D, NULL), (1D, 1D, NULL), (0D, 1D, NULL), (-0D, 1D, NULL),
           (double('nan'), 1D, NULL), (double('nan'), 1D, NULL), (1D, 1D, (NULL AS x, NULL AS y)),
           (1D, 1D, (1L AS x, NULL AS y)), (1D, 1D, (NULL AS x, 1L AS y)) AS rows(a, b, c)"""
    )
    assert df.distinct().count() == 8
    for hash_col in fingerprint(df, df.columns):
        assert df.select(hash_col).distinct().count() == 8
