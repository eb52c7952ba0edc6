"""Tests for trained models: holdout quality, data leakage, determinism, and NumPy parity."""

import hashlib
import json
import random
import sys

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from tests import made_up
from tests.helpers import assert_same_table, collect_sorted_rows
from txnrisk.columns import COMPONENTS, FEATURES, RAW_COLUMNS
from txnrisk.models import baselines, inspection
from txnrisk.models.classifier import (
    ForestSettings,
    FraudModel,
    train_forest,
    training_set,
)
from txnrisk.models.fitting import choose_num_partitions, fit_in_parallel
from txnrisk.operators import splitting
from txnrisk.operators.features import FeatureOptions, prepare_features, usable_rows
from txnrisk.plans.ingest import jobs as ingest
from txnrisk.plans.inputs import (
    load_repaired_transactions,
    transactions,
    load_usable_transactions,
)
from txnrisk.plans.training import jobs, model_job
from txnrisk.plans.training.model_job import (
    JobSettings,
    UnusableInputError,
    run_csv_job,
    run_model_job,
    run_uploads_to_dashboard,
)
from txnrisk.session import temporary_settings
from txnrisk.sources.exports import METRICS, PREDICTIONS, CsvExportSpec
from txnrisk.sources.tables import read_table, create_small_dataframe
from txnrisk.sources.versions import VersionedOutput

SMALL_FOREST = ForestSettings(trees=10, max_depth=5)
INFORMATIVE_FEATURES = {"v3", "v9", "v14"}


def roc_auc(pdf: pd.DataFrame, score_col: str = "fraud_score") -> float:
    positives, negatives = (
        pdf[score_col][pdf["class"] == label].to_numpy() for label in (1, 0)
    )
    diffs = positives[:, None] - negatives
    return (diffs > 0).mean() + (diffs == 0).mean() / 2


def run_small_job(spark, df, output_dir, **settings):
    df.createOrReplaceTempView("job_input")
    return run_model_job(
        spark,
        "test",
        "job_input",
        str(output_dir),
        JobSettings(SMALL_FOREST, **settings),
    )


@pytest.fixture(scope="module")
def usable(spark, dirty_dir):
    return load_usable_transactions(spark, str(dirty_dir))


@pytest.fixture(scope="module")
def held_out(usable):
    return splitting.sides(usable, splitting.keyed_side())[1]


@pytest.fixture(scope="module")
def model(usable):
    return train_forest(
        splitting.sides(usable, splitting.keyed_side())[0], ForestSettings(30, 6)
    )


@pytest.fixture
def scoring_limits(spark, monkeypatch):
    """Record hugeMethodLimit at each Parquet write of scores; the first write triggers scoring."""
    limits = []
    original_write = DataFrameWriter.parquet

    def record_limit(writer, *args, **kwargs):
        if any(name.endswith("_score") for name in writer._df.columns):
            limits.append(spark.conf.get("spark.sql.codegen.hugeMethodLimit"))
        original_write(writer, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", record_limit)
    return limits


def test_model_job_detects_fraud_and_exports_predictions(spark, data_root, tmp_path):
    data_dir = str(data_root / "sf0.1")
    scores = jobs.fraud_model_job(spark, data_dir, str(tmp_path))
    pdf = scores.toPandas()
    true_positives = (pdf.prediction * pdf["class"]).sum()
    assert roc_auc(pdf) >= 0.85
    assert (
        true_positives / pdf["class"].sum() >= 0.6
        and true_positives / pdf.prediction.sum() >= 0.8
    )
    assert (pdf.prediction == (pdf.fraud_score > 0.5)).all()
    assert pdf.fraud_score.between(0, 1).all()

    version = VersionedOutput(spark, str(tmp_path)).current()
    headers = {
        part.read_text().split("\n")[0]
        for part in tmp_path.glob("predictions_csv/*.csv")
    }
    assert headers == {"Time_seconds,Amount,class,prediction"}
    exported = PREDICTIONS.read(spark, str(tmp_path / "predictions_csv"))
    assert_same_table(exported, scores.select(*exported.columns))
    metrics = dict(METRICS.read(spark, str(tmp_path / "metrics")).collect())
    assert metrics["Frauds Correctly Detected"] == true_positives
    assert metrics["Accuracy"] == pytest.approx(
        100 * (pdf.prediction == pdf["class"]).mean()
    )

    counts = dict(version.read("row_counts").select("kind", "txns").collect())
    assert counts["total"] == transactions(spark, data_dir).count()
    assert counts["usable"] == counts["training"] + counts["test"] and counts[
        "test"
    ] == len(pdf)


@pytest.mark.parametrize("rows", [0, 1, 5_000, 10**5, 10**7, 10**9, 10**12])
def test_training_partition_size_is_within_bounds(rows):
    assert min(rows, 2_000) <= rows / choose_num_partitions(rows) <= 2_000_000


def test_model_job_limits_codegen_method_size(
    spark, dirty_dir, tmp_path, scoring_limits
):
    run_small_job(spark, transactions(spark, str(dirty_dir)), tmp_path)
    assert scoring_limits[0] == "8000"


def test_large_model_job_batch_scores_match_row_scores(
    spark, dirty_dir, tmp_path, monkeypatch, request
):
    txns = transactions(spark, str(dirty_dir))
    row_scores = collect_sorted_rows(
        run_small_job(spark, txns, tmp_path).read("scores")
    )
    request.getfixturevalue("batch_scoring_only")
    monkeypatch.setattr(model_job, "_FLATTEN_FROM_ROWS", 1)
    assert (
        collect_sorted_rows(run_small_job(spark, txns, tmp_path).read("scores"))
        == row_scores
    )


def test_model_job_splits_rows_before_repair(spark, dirty_dir, tmp_path, monkeypatch):
    splits = splitting.sides(
        transactions(spark, str(dirty_dir)), splitting.keyed_side()
    )
    plans = []

    def record_plan(df):
        plans.append(df._jdf.queryExecution().executedPlan().toString())
        return df

    monkeypatch.setattr(model_job, "spread_for_scoring", record_plan)
    monkeypatch.setattr(
        model_job,
        "train_forest",
        lambda df, *args: train_forest(record_plan(df), *args),
    )
    version = run_small_job(spark, transactions(spark, str(dirty_dir)), tmp_path)

    filters = [
        line for plan in plans for line in plan.splitlines() if " Filter " in line
    ]
    assert [line.index("md5") < line.index("RLIKE") for line in filters] == [True, True]
    counts = dict(version.read("row_counts").select("kind", "txns").collect())
    assert [counts["training"], counts["test"]] == [
        usable_rows(prepare_features(df)).count() for df in splits
    ]


def test_training_sets_and_restores_codegen_method_limit(spark, usable):
    key = "spark.sql.codegen.hugeMethodLimit"

    def get_effective_limit(df):
        with training_set(df):
            return spark.conf.get(key)

    assert get_effective_limit(usable) == "8000"
    assert fit_in_parallel(spark, get_effective_limit, [usable.limit(5), usable]) == [
        "8000",
        "8000",
    ]
    assert spark.conf.get(key, None) is None
    with temporary_settings(spark, {key: "4000"}):
        assert get_effective_limit(usable) == "4000"


def test_training_evaluates_each_input_row_once(spark, usable):
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(batch.num_rows)
            yield batch

    train_forest(usable.mapInArrow(count_rows, usable.schema), ForestSettings(2, 2))
    assert rows_read.value == usable.count()


def test_training_set_persists_one_disk_only_copy(spark, usable):
    def get_new_storage_levels(existing_ids):
        persisted_rdds = spark.sparkContext._jsc.getPersistentRDDs()
        return [
            persisted_rdds[key].getStorageLevel()
            for key in persisted_rdds
            if key not in existing_ids
        ]

    existing_ids = set(spark.sparkContext._jsc.getPersistentRDDs())
    with training_set(usable):
        levels = [
            (level.useDisk(), level.useMemory())
            for level in get_new_storage_levels(existing_ids)
        ]
    assert levels == [(True, False)]
    assert not get_new_storage_levels(existing_ids)


def test_default_forest_has_expected_features_and_hyperparameters(usable):
    fitted = train_forest(usable)
    assert fitted.features == FEATURES
    assert len(fitted.classifier.trees) == 100
    assert max(tree.depth for tree in fitted.classifier.trees) <= 10


def test_mixed_case_label_column_does_not_leak_into_features(
    spark, data_root, tmp_path
):
    txns = transactions(spark, str(data_root / "sf0.01")).drop("class")
    df = txns.withColumn("Class", F.expr("string(pmod(hash(txn_id, 1), 2))"))
    assert roc_auc(run_small_job(spark, df, tmp_path).read("scores").toPandas()) < 0.56


def test_scores_are_independent_of_test_labels_and_partitioning(
    spark, data_root, tmp_path
):
    txns = transactions(spark, str(data_root / "sf0.01"))
    flipped = F.when(splitting.keyed_side() == "test", 1 - F.col("class")).otherwise(
        F.col("class")
    )
    modified_df = (
        txns.withColumn("class", flipped).repartition(5).sortWithinPartitions("amount")
    )
    first, second = (
        run_small_job(spark, df, tmp_path).read("scores") for df in (txns, modified_df)
    )
    assert collect_sorted_rows(first.drop("class")) == collect_sorted_rows(
        second.drop("class")
    )


def test_interrupt_between_exports_preserves_previous_run(
    spark, dirty_dir, tmp_path, monkeypatch
):
    txns = transactions(spark, str(dirty_dir))
    first = run_small_job(spark, txns, tmp_path)
    original_write = CsvExportSpec.write

    def interrupt_on_metrics(export, *args):
        if export is METRICS:
            raise KeyboardInterrupt
        original_write(export, *args)

    monkeypatch.setattr(CsvExportSpec, "write", interrupt_on_metrics)
    with pytest.raises(KeyboardInterrupt):
        run_small_job(spark, txns.limit(200), tmp_path)
    assert VersionedOutput(spark, str(tmp_path)).current() == first
    exported = PREDICTIONS.read(spark, str(tmp_path / "predictions_csv"))
    assert exported.count() == first.read("scores").count()


def test_text_column_raises_unless_excluded_and_preserves_output(
    spark, dirty_dir, tmp_path
):
    txns = transactions(spark, str(dirty_dir))
    first = run_small_job(spark, txns, tmp_path, single_file=True)
    with_note_df = txns.withColumn("Note", F.lit("web"))
    for df, message in (
        (with_note_df, "Faulty: note$"),
        (txns.limit(0), "None of 0 rows"),
    ):
        with pytest.raises(UnusableInputError, match=message):
            run_small_job(spark, df, tmp_path)
    assert VersionedOutput(spark, str(tmp_path)).current() == first
    (part,) = tmp_path.glob("predictions_csv/*.csv")
    assert len(part.read_text().splitlines()) == first.read("scores").count() + 1

    second = run_small_job(spark, with_note_df, tmp_path, exclude=("NOTE",))
    assert_same_table(second.read("scores"), first.read("scores"))


def test_max_training_rows_does_not_reduce_test_set(spark, dirty_dir, tmp_path):
    txns = transactions(spark, str(dirty_dir))
    capped, uncapped = (
        run_small_job(spark, txns, tmp_path, max_training_rows=limit).read("scores")
        for limit in (100, None)
    )
    assert collect_sorted_rows(capped.select("txn_id")) == collect_sorted_rows(
        uncapped.select("txn_id")
    )
    assert collect_sorted_rows(capped) != collect_sorted_rows(uncapped)


def test_same_manifest_serves_latest_run_after_interrupt_and_rerun(
    spark, tmp_path, monkeypatch
):
    def run_pipeline():
        settings = JobSettings(
            SMALL_FOREST, exclude=("Note", "unused"), split_key="time_seconds"
        )
        folders = str(tmp_path / "raw"), str(tmp_path / "output")
        return run_uploads_to_dashboard(spark, *folders, "dashboards", settings).read(
            "headline"
        )

    def interrupt(*args):
        raise KeyboardInterrupt

    uploads = made_up.generate_upload_files(random.Random(1))
    made_up.write_files(tmp_path / "raw", {"raw/note.csv": uploads.pop("raw/note.csv")})
    initial_count = run_pipeline().first().txns
    manifest = (tmp_path / "output" / "manifest.json").read_text()
    made_up.write_files(tmp_path / "raw", uploads)
    with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
        patch.setattr("txnrisk.plans.training.model_job.metrics_table", interrupt)
        run_pipeline()

    latest_count = run_pipeline().first().txns
    scores = VersionedOutput(spark, str(tmp_path / "output")).current().read("scores")
    assert initial_count < latest_count == scores.count()
    assert (tmp_path / "output" / "manifest.json").read_text() == manifest
    for (seconds,) in scores.select("time_seconds").collect():
        assert (
            int(hashlib.md5(f"42:{int(seconds)}".encode()).hexdigest()[:8], 16) % 100
            >= 80
        )


@pytest.mark.parametrize(
    ("exclude", "left_out"),
    [((), ()), (("Note",), ()), (("channel", " V7", "absent"), ("v7",))],
)
def test_extra_upload_columns_are_not_used_as_features(
    spark, tmp_path, exclude, left_out
):
    header, *lines = made_up.generate_upload_files(random.Random(1))["raw/note.csv"]
    upload = [
        f"{header},Channel,Txn_Id",
        *(f"{line},{n % 3},1" for n, line in enumerate(lines)),
    ]
    made_up.write_files(tmp_path / "raw", {"a.csv": upload})
    folders = str(tmp_path / "raw"), str(tmp_path / "output")
    run_uploads_to_dashboard(
        spark, *folders, "extras", JobSettings(SMALL_FOREST, exclude=exclude)
    )

    (features_path,) = tmp_path.glob("output/*/features.json")
    assert json.loads(features_path.read_text()) == [
        name for name in FEATURES if name not in left_out
    ]
    assert len(FEATURES) == 32 and {"note", "channel"} < set(
        spark.table("extras.uploads").columns
    )


def test_required_export_columns_cannot_be_excluded():
    with pytest.raises(ValueError, match="need amount, class"):
        JobSettings(exclude=("Class", "Note", "Amount"))


def test_model_job_accepts_input_without_txn_id(spark, dirty_dir, usable, tmp_path):
    version = run_small_job(
        spark, transactions(spark, str(dirty_dir)).drop("txn_id"), tmp_path
    )
    assert version.read("scores").count() == pytest.approx(
        0.2 * usable.count(), rel=0.35
    )


def test_csv_job_is_deterministic_and_outputs_are_consistent(spark, tmp_path):
    made_up.write_files(
        tmp_path / "raw", made_up.generate_upload_files(random.Random(1))
    )
    folders = [str(tmp_path / name) for name in ("raw", "processed", "output")]
    first, second = (
        run_csv_job(spark, *folders, "csv_job", JobSettings(SMALL_FOREST))
        for _ in range(2)
    )
    assert_same_table(second.read("scores"), first.read("scores"))
    assert roc_auc(second.read("scores").toPandas()) > 0.9
    metrics = dict(METRICS.read(spark, f"{second.root}/metrics").collect())
    exported = PREDICTIONS.read(spark, f"{second.root}/predictions_csv")
    assert metrics["Total Transactions Processed"] == exported.count()
    assert spark.table("csv_job.transactions").columns == list(RAW_COLUMNS)
    findings = (
        VersionedOutput(spark, f"{folders[1]}/transactions").current().read("columns")
    )
    assert findings.where("column_name = 'note'").count() == 1


def test_csv_job_uses_lines_that_pass_validation(spark, data_root, tmp_path):
    data_dir = str(data_root / "sf0.001")
    jobs.csv_to_metrics_job(spark, data_dir, str(tmp_path))
    counts = (
        VersionedOutput(spark, str(tmp_path / "output")).current().read("row_counts")
    )
    errors = ingest.validate_csv_lines(spark, data_dir).where(
        "reason NOT IN ('malformed', 'clashing_header')"
    )
    ingested = ingest.ingest_csv_to_parquet(spark, data_dir)
    complete = ingested.join(
        errors.where("reason = 'missing_column'"), "file_path", "left_anti"
    )
    expected = complete.count() - errors.where("reason != 'missing_column'").count()
    assert counts.where("kind = 'usable'").first().txns == expected


def test_model_save_and_load_preserves_scores(spark, dirty_dir, tmp_path):
    options = FeatureOptions(recover_text_times=True, true_weekend=True)
    prepared = prepare_features(transactions(spark, str(dirty_dir)), options)
    with training_set(usable_rows(prepared), options) as training:
        models = [
            training.fit_forest(SMALL_FOREST),
            training.fit_boosted_trees(trees=3),
        ]
    for index, original in enumerate(models):
        original.save(spark, str(tmp_path / str(index)))
        loaded = FraudModel.load(spark, str(tmp_path / str(index)))
        assert (loaded.scaler, loaded.options) == (original.scaler, options)
        reordered = prepared.select(*reversed(prepared.columns))
        rescored = loaded.score(reordered).select("txn_id", "fraud_score", "prediction")
        assert collect_sorted_rows(rescored) == collect_sorted_rows(
            original.score(prepared).select("txn_id", "fraud_score", "prediction")
        )


@pytest.mark.parametrize("kind", ["deep", "balanced", "roots_only", "two_rows"])
def test_batch_scores_match_mllib_exactly(spark, usable, tmp_path, kind):
    # With only two rows, some trees get an empty bootstrap sample.
    pair = usable.where("class = 0").limit(1).union(usable.where("class = 1").limit(1))
    with training_set(pair if kind == "two_rows" else usable) as training:
        settings = ForestSettings(30, 0 if kind == "roots_only" else 30)
        fitted = training.fit_forest(settings, balanced=kind == "balanced")
    fitted.save(spark, str(tmp_path))
    loaded = FraudModel.load(spark, str(tmp_path))

    # Test values at, just above and far from the thresholds, across multiple traversal batches.
    thresholds = loaded.flat.threshold
    pool = np.concatenate(
        [thresholds, np.nextafter(thresholds, np.inf), [-np.inf, np.inf]]
    )
    values = np.random.default_rng(0).choice(pool, (5_000, len(FEATURES))).tolist()
    df = create_small_dataframe(
        spark, enumerate(values), "id int, scaled array<double>"
    ).coalesce(1)
    row_scores, batch_scores = (
        collect_sorted_rows(model.score_scaled(df, F.col("scaled")).drop("scaled"))
        for model in (fitted, loaded)
    )
    assert fitted.flat is None and batch_scores == row_scores


def test_scoring_handles_max_float_values(model, held_out):
    extreme = held_out.withColumns(dict.fromkeys(COMPONENTS, F.lit(sys.float_info.max)))
    assert model.score(extreme).toPandas().fraud_score.between(0, 1).all()


def test_scores_only_new_transactions_using_latest_message(spark, dirty_dir):
    scores = (
        jobs.score_with_saved_model(spark, str(dirty_dir))
        .toPandas()
        .set_index("txn_id")
    )
    messages = prepare_features(
        read_table(spark, str(dirty_dir), "txn_feed")
    ).toPandas()
    latest = (
        messages.sort_values(["received_at", "message_id"]).groupby("txn_id").tail(1)
    )
    new_txns = latest[latest.txn_id >= 1_000].set_index("txn_id").loc[scores.index]
    assert len(new_txns) == messages.txn_id[messages.txn_id >= 1_000].nunique()
    assert (scores.message_id == new_txns.message_id).all()
    assert (scores.scorable == np.isfinite(new_txns[list(FEATURES)]).all(axis=1)).all()
    assert (
        scores.prediction.notna() == scores.scorable
    ).all() and not scores.scorable.all()


def test_new_transactions_use_batch_scoring(spark, dirty_dir, batch_scoring_only):
    assert (
        not jobs.score_with_saved_model(spark, str(dirty_dir))
        .where("prediction = 1")
        .isEmpty()
    )


def test_training_input_parses_each_string_column_once(spark, dirty_dir, usable):
    raw = transactions(spark, str(dirty_dir))
    with temporary_settings(spark, {"spark.sql.debug.maxToStringFields": "100"}):
        plan = usable._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("RLIKE") == sum(dtype == "string" for _, dtype in raw.dtypes) > 0
    assert_same_table(usable, usable_rows(prepare_features(raw)))


def test_class_weights_offset_class_imbalance(spark, data_root):
    data_dir = str(data_root / "sf0.01")
    pdf = jobs.class_weighted_forest(spark, data_dir).toPandas()
    train_df, _ = splitting.sides(
        load_usable_transactions(spark, data_dir), splitting.keyed_side()
    )
    class_counts = dict(train_df.groupBy("class").count().collect())
    expected = pdf["class"].map(
        {
            label: sum(class_counts.values()) / (2 * n)
            for label, n in class_counts.items()
        }
    )
    assert pdf.class_weight.tolist() == pytest.approx(expected.tolist())
    assert roc_auc(pdf) >= 0.7

    # Training is deterministic, so a job that ignored the weights would give exactly these scores.
    _, test_df = splitting.sides(
        load_usable_transactions(spark, data_dir), splitting.keyed_side()
    )
    unweighted = (
        train_forest(train_df).score(test_df).toPandas().set_index("txn_id").fraud_score
    )
    score_diff = pdf.set_index("txn_id").fraud_score - unweighted
    assert (score_diff.abs() > 1e-9).mean() > 0.9 and score_diff[
        pdf.txn_id[pdf["class"] == 0]
    ].mean() > 0


def test_balanced_weights_give_equal_class_priors(usable):
    roots_only = ForestSettings(trees=50, max_depth=0)
    with training_set(usable) as training:
        models = [
            training.fit_forest(roots_only, balanced) for balanced in (True, False)
        ]
    priors = [model.score(usable).first().fraud_score for model in models]
    assert priors == pytest.approx(
        [0.5, usable.agg(F.avg("class")).first()[0]], abs=0.02
    )


@pytest.fixture(scope="module")
def large_dir(data_root):
    return str(data_root / "sf0.1")


@pytest.fixture(scope="module")
def correlated(spark, large_dir):
    """Return the 12 features most strongly correlated with the label in the large sample."""
    pdf = (
        load_usable_transactions(spark, large_dir)
        .select(*FEATURES[:-1], "class")
        .toPandas()
    )
    return set(pdf.corr()["class"].drop("class").abs().nlargest(12).index)


def test_importance_jobs_rank_correlated_features_first(spark, large_dir, correlated):
    by_impurity = jobs.forest_feature_importance(spark, large_dir).toPandas()
    assert len(set(by_impurity.nlargest(5, "importance").feature) & correlated) >= 3

    by_permutation = jobs.permutation_importance(spark, large_dir).toPandas()
    _, test_df = splitting.sides(
        load_usable_transactions(spark, large_dir), splitting.keyed_side()
    )
    assert by_permutation.base_brier.max() < test_df.agg(F.avg("class")).first()[0] / 2
    assert by_permutation.nlargest(1, "brier_rise").feature.item() in correlated


def test_upload_jobs_detect_fraud(spark, large_dir):
    metrics = dict(jobs.csv_to_metrics_job(spark, large_dir).collect())
    assert metrics["Actual Frauds in Test Set"] >= 60
    assert metrics["Recall_Estimate"] >= 50 and metrics["Precision_Estimate"] >= 70

    bands = jobs.uploads_to_dashboard_job(spark, large_dir).toPandas().set_index("band")
    total = bands.loc["all"]
    assert (bands.drop("all").sum() == total).all() and total.frauds >= 60
    assert total.caught >= 0.5 * total.frauds and total.caught >= 0.7 * total.flagged


def test_model_comparison_evaluates_forest_and_boosted_trees(
    spark, data_root, tmp_path
):
    data_dir = str(data_root / "sf0.01")
    pdf = jobs.forest_versus_boosted_trees(spark, data_dir, str(tmp_path)).toPandas()
    assert min(roc_auc(pdf, "forest_score"), roc_auc(pdf, "boosted_score")) >= 0.7
    assert (
        pdf.disagree == ((pdf.forest_score > 0.5) != (pdf.boosted_score > 0.5))
    ).all()
    metrics = VersionedOutput(spark, str(tmp_path)).current().read("metrics")
    detected = metrics.where("metric = 'Frauds Correctly Detected'").first()
    assert metrics.count() == 6
    assert detected.boosted == ((pdf.boosted_score > 0.5) & (pdf["class"] == 1)).sum()


def test_model_comparison_limits_codegen_method_size(spark, dirty_dir, scoring_limits):
    jobs.forest_versus_boosted_trees(spark, str(dirty_dir))
    assert scoring_limits[0] == "8000"


def test_impurity_and_permutation_importance_find_informative_features(
    spark, model, held_out
):
    impurity = (
        inspection.compute_impurity_importance(spark, model)
        .toPandas()
        .set_index("feature")
    )
    assert set(impurity.index[impurity.importance_rank <= 3]) == INFORMATIVE_FEATURES
    assert impurity.importance.sum() == pytest.approx(1)
    assert impurity.importance["is_weekend_approx"] == 0

    permutation = (
        inspection.compute_permutation_importance(model, held_out)
        .toPandas()
        .set_index("feature")
    )
    scored = model.score(held_out).toPandas()
    assert permutation.base_brier.unique() == pytest.approx(
        [((scored.fraud_score - scored["class"]) ** 2).mean()]
    )
    assert set(permutation.brier_rise.nlargest(3).index) == INFORMATIVE_FEATURES
    assert len(permutation) == 32 and permutation.brier_rise["is_weekend_approx"] == 0


def test_permutation_importance_runs_full_forest_once_per_row(
    model, held_out, monkeypatch
):
    score_scaled = FraudModel.score_scaled
    row_counts = []

    def record_row_count(self, df, *args):
        row_counts.append(df.count())
        return score_scaled(self, df, *args)

    monkeypatch.setattr(FraudModel, "score_scaled", record_row_count)
    inspection.compute_permutation_importance(model, held_out)
    assert row_counts == [held_out.count()]


@pytest.mark.parametrize("kind", ["forest", "roots_only", "two_rows", "boosted"])
def test_brier_increase_matches_rescoring_permuted_rows(spark, usable, model, kind):
    # With two rows, permuting a feature can only swap its values.
    pair = (
        usable.where("class = 0")
        .limit(1)
        .union(usable.where("class = 1").limit(1))
        .toPandas()
    )
    held_out = spark.createDataFrame(pair)
    if kind == "roots_only":
        model = train_forest(usable, ForestSettings(3, 0))
    elif kind == "two_rows":
        model = train_forest(held_out, ForestSettings(30, 2))
    elif kind == "boosted":
        with training_set(usable) as training:
            model = training.fit_boosted_trees(trees=3)

    variants = [
        pair.assign(**{name: pair[name][::-1].values}, swap=name) for name in FEATURES
    ]
    scored = model.score(
        spark.createDataFrame(pd.concat([pair.assign(swap=""), *variants]))
    )
    brier = dict(
        scored.groupBy("swap").agg(F.expr("avg(pow(fraud_score - class, 2))")).collect()
    )
    actual = inspection.compute_permutation_importance(model, held_out).select(
        "feature", "brier_rise"
    )
    expected = {name: brier[name] - brier[""] for name in FEATURES}
    assert dict(actual.collect()) == pytest.approx(expected, abs=1e-14)


def reference_contributions(model, scaled):
    """Return each feature's change in fraud probability along decision paths, averaged over trees."""
    contributions = dict.fromkeys(model.features, 0.0)
    for tree in model.classifier.trees:
        node = tree._java_obj.rootNode()
        while node.getClass().getSimpleName() == "InternalNode":
            index = node.split().featureIndex()
            threshold = node.split().threshold()
            child = (
                node.leftChild() if scaled[index] <= threshold else node.rightChild()
            )
            delta = child.impurityStats().prob(1.0) - node.impurityStats().prob(1.0)
            contributions[model.features[index]] += delta
            node = child
    return {
        name: total / model.classifier.getNumTrees
        for name, total in contributions.items()
    }


def test_contributions_match_decision_paths_and_sum_to_score(usable, model, held_out):
    reasons = inspection.explain_flags(model, held_out, reasons=32).toPandas()
    flagged = (
        model.score(held_out)
        .where("prediction = 1")
        .withColumn("scaled", model.scaler.scaled())
    )
    assert set(reasons.txn_id) == {row.txn_id for row in flagged.collect()} != set()
    # base_score is the score minus the contributions, so it is constant only if they sum correctly.
    assert reasons.base_score.to_numpy() == pytest.approx(reasons.base_score[0])
    assert reasons.base_score[0] == pytest.approx(
        usable.agg(F.avg("class")).first()[0], abs=0.03
    )
    for row in flagged.collect():
        actual = reasons[reasons.txn_id == row.txn_id].sort_values("reason_no")
        assert actual.contribution.is_monotonic_decreasing
        assert actual.value.tolist() == [row[name] for name in actual.feature]
        assert dict(zip(actual.feature, actual.contribution)) == pytest.approx(
            reference_contributions(model, row.scaled)
        )


def test_explanation_job_returns_three_reasons_per_flagged_transaction(
    spark, dirty_dir
):
    reasons = jobs.explain_flagged_transactions(spark, str(dirty_dir)).toPandas()
    scores = jobs.fraud_model_job(spark, str(dirty_dir)).toPandas().set_index("txn_id")
    explained = reasons[reasons.txn_id.isin(scores.index)]
    assert set(explained.txn_id) == set(scores.index[scores.prediction == 1]) != set()
    assert (
        explained.groupby("txn_id").reason_no.agg(sorted).map(tuple) == (1, 2, 3)
    ).all()
    assert set(explained.feature.value_counts().index[:3]) == INFORMATIVE_FEATURES


@pytest.mark.parametrize("table", ["sample", "dirty"])
def test_odds_ratios_match_newton_method_reference(spark, data_root, dirty_dir, table):
    data_dir = str(data_root / "sf0.01" if table == "sample" else dirty_dir)
    pdf = load_usable_transactions(spark, data_dir).toPandas()
    values = pdf[list(FEATURES)]
    design = np.c_[
        ((values - values.mean()) / values.std()).fillna(0), np.ones(len(pdf))
    ]
    penalty = np.diag([0.01] * len(FEATURES) + [0])
    weights = np.zeros(design.shape[1])
    for _ in range(30):
        probs = 1 / (1 + np.exp(-design @ weights))
        gradient = (
            design.T @ (probs - pdf["class"].to_numpy()) / len(pdf) + penalty @ weights
        )
        hessian = design.T * (probs * (1 - probs)) @ design / len(pdf) + penalty
        weights -= np.linalg.solve(hessian, gradient)
    expected = dict(zip([*FEATURES, "intercept"], np.exp(weights)))
    actual = dict(jobs.logistic_baseline(spark, data_dir).collect())
    assert actual == pytest.approx(expected, rel=1e-6)


def test_odds_ratios_are_empty_for_single_class_input(usable):
    assert baselines.compute_odds_ratios(usable.where("class = 0")).isEmpty()


def filter_finite_components(txns):
    pdf = txns.toPandas().set_index("txn_id")
    return pdf[np.isfinite(pdf[list(COMPONENTS)]).all(axis=1)]


def test_anomaly_scores_are_squared_mahalanobis_distances(spark, dirty_dir):
    txns = load_repaired_transactions(spark, str(dirty_dir))
    pdf = filter_finite_components(txns)
    non_fraud = pdf[pdf["class"] == 0][list(COMPONENTS)]
    centered = pdf[list(COMPONENTS)] - non_fraud.mean()
    expected = (
        ((centered @ np.linalg.inv(non_fraud.cov())) * centered.to_numpy())
        .sum(axis=1)
        .to_dict()
    )
    for df in (txns, txns.withColumn("v1", F.col("v1") * 1e-9).repartition(4)):
        actual = dict(
            baselines.compute_anomaly_scores(df)
            .select("txn_id", "anomaly_score")
            .collect()
        )
        assert actual == pytest.approx(expected, rel=1e-9)


@pytest.mark.parametrize("v2", ["0.1D", "2 * v1 - v3"])
def test_singular_covariance_gives_null_anomaly_scores(spark, dirty_dir, v2):
    txns = load_repaired_transactions(spark, str(dirty_dir)).withColumn(
        "v2", F.expr(v2)
    )
    assert collect_sorted_rows(
        baselines.compute_anomaly_scores(txns).select("anomaly_score").distinct()
    ) == [(None,)]


def test_fraud_clusters_are_a_valid_kmeans_solution(spark, data_root, tmp_path):
    data_dir = str(data_root / "sf0.01")
    assignments = jobs.fraud_pattern_clusters(spark, data_dir, str(tmp_path))
    actual = assignments.toPandas().set_index("txn_id").sort_index()
    known_frauds = load_repaired_transactions(spark, data_dir).where("class = 1")
    frauds = filter_finite_components(known_frauds).sort_index()
    points = frauds[list(COMPONENTS)]
    centroids = points.groupby(actual.cluster_no).mean().to_numpy()
    distances = np.square(points.to_numpy()[:, None] - centroids).sum(axis=2)

    assert actual.index.equals(
        points.index
    ) and actual.cluster_no.unique().tolist() == [1, 2, 3, 4]
    assert (distances.argmin(axis=1) + 1 == actual.cluster_no).all()
    assert actual.squared_distance.to_numpy() == pytest.approx(distances.min(axis=1))
    assert (
        actual.squared_distance.sum()
        <= 0.75 * np.square(points - points.mean()).to_numpy().sum()
    )
    clusters = (
        VersionedOutput(spark, str(tmp_path)).current().read("clusters").toPandas()
    )
    assert clusters.sort_values("cluster_no").iloc[:, 2:].to_numpy() == pytest.approx(
        centroids
    )
    assert_same_table(jobs.fraud_pattern_clusters(spark, data_dir), assignments)


def test_two_distinct_points_produce_two_clusters(spark):
    txns = spark.range(9).selectExpr(
        "id AS txn_id", "1 AS class", "double(id % 2) AS a"
    )
    assignments, _ = baselines.cluster_frauds(txns, components=["a"])
    assert collect_sorted_rows(assignments) == [
        (txn_id, txn_id % 2 + 1, 0.0) for txn_id in range(9)
    ]
