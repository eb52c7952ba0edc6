"""Global feature importance and per-transaction explanations for a random forest."""

from __future__ import annotations

import math
from itertools import zip_longest

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import RandomForestClassificationModel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from txnrisk.columns import KEY, LABEL
from txnrisk.models.classifier import FLAG_THRESHOLD, FraudModel
from txnrisk.models.flat_forest import read_nodes
from txnrisk.operators.features import feature_name, feature_vector
from txnrisk.operators.splitting import SEED
from txnrisk.sources import files
from txnrisk.sources.tables import create_small_dataframe
from txnrisk.sources.workspace import new_temp_path

# Target count and size bounds for the groups within which feature values are permuted.
_TARGET_NUM_GROUPS = 64
_MIN_GROUP_SIZE = 100
_MAX_GROUP_SIZE = 50_000


def compute_impurity_importance(spark: SparkSession, model: FraudModel) -> DataFrame:
    """Return each feature's importance (normalized decrease in Gini impurity) and its rank."""
    features = model.features
    forest = model.classifier
    importances = (
        forest.featureImportances.toArray().tolist()
        if forest
        else [0.0] * len(features)
    )
    ranked = sorted(zip(features, importances), key=lambda pair: -pair[1])
    rows = [
        (name, importance, rank)
        for rank, (name, importance) in enumerate(ranked, start=1)
    ]
    return create_small_dataframe(
        spark, rows, "feature string, importance double, importance_rank int"
    )


def compute_permutation_importance(
    model: FraudModel, holdout_df: DataFrame, seed: int = SEED
) -> DataFrame:
    """Return the holdout Brier score and its increase when each feature is permuted separately.

    Rows are hashed into random groups, and each row takes the value of the next row in its group,
    in random order. This permutes every column without a global sort and evaluates all features
    in a single pass.
    """
    spark = holdout_df.sparkSession
    features = model.features
    num_rows = holdout_df.count()
    num_groups = max(
        min(num_rows // _MIN_GROUP_SIZE, _TARGET_NUM_GROUPS),
        math.ceil(num_rows / _MAX_GROUP_SIZE),
        1,
    )
    hashed_df = holdout_df.select(
        LABEL,
        model.scaler.scaled().alias("own"),
        F.pmod(F.xxhash64(F.lit(seed), KEY), F.lit(num_groups)).alias("group"),
        F.xxhash64(KEY, F.lit(seed)).alias("turn"),
    )
    # An explicit partition count stops AQE from coalescing partitions before the rows are exploded.
    num_cores = spark.sparkContext.defaultParallelism
    partitioned_df = hashed_df.repartition(
        max(min(num_cores, num_groups), num_groups // 8), "group"
    )
    group_window = Window.partitionBy("group").orderBy("turn")
    paired_df = model.score_scaled(
        partitioned_df, F.col("own"), "base_score"
    ).withColumn(
        "other",
        F.coalesce(F.lead("own").over(group_window), F.first("own").over(group_window)),
    )

    base_error = F.pow(F.col("base_score") - F.col(LABEL), 2)
    permuted_error = F.pow(F.col("fraud_score") - F.col(LABEL), 2)
    losses = sorted(
        _score_permuted_features(model, paired_df)
        .groupBy("feature_no")
        .agg(
            F.avg(base_error).alias("base"),
            F.avg(permuted_error - base_error).alias("rise"),
        )
        .collect()
    )
    base_brier = losses[0].base if losses else None
    rows = [
        (name, base_brier, loss and loss.rise)
        for name, loss in zip_longest(features, losses)
    ]
    return create_small_dataframe(
        spark, rows, "feature string, base_brier double, brier_rise double"
    )


def _score_permuted_features(model: FraudModel, paired_df: DataFrame) -> DataFrame:
    """Compute ``fraud_score`` per row and ``feature_no``, taking that feature from ``other``."""
    num_features = len(model.features)
    if not isinstance(model.classifier, RandomForestClassificationModel):
        permuted_sql = ", ".join(
            f"if(feature_no = {i + 1}, other, own)[{i}]" for i in range(num_features)
        )
        exploded_df = paired_df.selectExpr(
            "*", f"explode(sequence(1, {num_features})) AS feature_no"
        )
        return model.score_scaled(exploded_df, F.expr(f"array({permuted_sql})"))

    table = _collect_forest_nodes(paired_df.sparkSession, model)
    nodes = {name: table[name].to_numpy() for name in table.column_names}

    @F.arrow_udf("array<double>")
    def score_deltas_udf(original: pa.Array, permuted: pa.Array) -> pa.Array:
        matrices = (
            values.flatten().to_numpy().reshape(-1, num_features)
            for values in (original, permuted)
        )
        deltas = _compute_score_deltas(nodes, *matrices).ravel()
        return pa.ListArray.from_arrays(
            np.arange(0, len(deltas) + 1, num_features, dtype=np.int32), deltas
        )

    deltas_df = paired_df.select(
        LABEL,
        "base_score",
        F.posexplode(score_deltas_udf("own", "other")).alias("position", "shift"),
    )
    return deltas_df.selectExpr(
        LABEL,
        "base_score",
        "position + 1 AS feature_no",
        "base_score + shift AS fraud_score",
    )


def _compute_score_deltas(
    nodes: dict[str, np.ndarray], original: np.ndarray, permuted: np.ndarray
) -> np.ndarray:
    """Return the change in each row's score when one feature at a time is taken from ``permuted``.

    A swap changes a tree's vote only if it flips a split on the row's decision path. Each tree is
    therefore traversed once per row, and again only from the first flipped split of each feature.
    """
    feature = nodes["feature"]
    threshold = nodes["threshold"]
    fraud_rate = nodes["share"]
    tree_start = np.arange(len(fraud_rate)) - nodes["id"]
    children = np.column_stack(
        [tree_start + nodes["leftChild"], tree_start + nodes["rightChild"]]
    ).ravel()
    is_split = nodes["leftChild"] >= 0
    # Exclude trees with an empty bootstrap sample, which do not vote.
    roots = np.flatnonzero((nodes["id"] == 0) & (nodes["weight"] > 0))
    num_rows, num_features = original.shape
    deltas = np.zeros(original.shape)
    original = original.ravel()
    permuted = permuted.ravel()

    for root in roots if num_rows else ():
        # Each traversal tracks its row offset and the flat index it swaps (-1 for the baseline).
        node = np.full(num_rows, root)
        offset = np.arange(num_rows) * num_features
        swap_idx = np.full(num_rows, -1)
        has_forked = np.zeros(len(original), bool)
        base_vote = np.empty(num_rows)
        finished = []
        while len(node):
            if not (active := is_split[node]).all():
                finished.append(
                    (
                        offset[~active] // num_features,
                        swap_idx[~active],
                        fraud_rate[node[~active]],
                    )
                )
                node = node[active]
                offset = offset[active]
                swap_idx = swap_idx[active]
            value_idx = offset + feature[node]
            cutoff = threshold[node]
            goes_right = original[value_idx] > cutoff
            permuted_goes_right = permuted[value_idx] > cutoff
            is_flipped = goes_right != permuted_goes_right
            forks = np.flatnonzero(is_flipped & (swap_idx < 0) & ~has_forked[value_idx])
            has_forked[value_idx[forks]] = True
            slot = 2 * node + (goes_right ^ (is_flipped & (value_idx == swap_idx)))
            node = children[np.concatenate([slot, slot[forks] ^ 1])]
            offset = np.concatenate([offset, offset[forks]])
            swap_idx = np.concatenate([swap_idx, value_idx[forks]])
        row_idx, swap_idx, leaf_vote = map(np.concatenate, zip(*finished))
        is_swapped = swap_idx >= 0
        base_vote[row_idx[~is_swapped]] = leaf_vote[~is_swapped]
        deltas.ravel()[swap_idx[is_swapped]] += (
            leaf_vote[is_swapped] - base_vote[row_idx[is_swapped]]
        )
    return deltas / max(len(roots), 1)


def _collect_forest_nodes(spark: SparkSession, model: FraudModel) -> pa.Table:
    """Collect the nodes of all trees, sorted by ``tree`` and ``id``.

    The table size is bounded by the forest's hyperparameters, not by the data volume.
    """
    temp_path = new_temp_path(spark, "forest")
    model.classifier.write().session(spark).save(temp_path)
    files.discard_on_exit(spark, temp_path)
    return read_nodes(spark, temp_path).drop_columns("normal_share")


def _compute_leaf_contributions(spark: SparkSession, model: FraudModel) -> DataFrame:
    """Sum the fraud rate changes by feature along the decision path, per ``tree`` and ``leaf``."""
    nodes = _collect_forest_nodes(spark, model).drop_columns(["threshold", "weight"])

    # Node IDs are assigned depth-first from the root; leaves are numbered in the same order.
    trees, leaves, contributions = [], [], []
    parents = {}
    zero_contribs = np.zeros(len(model.features))
    for tree, node, fraud_rate, feature, left, right in zip(
        *nodes.to_pydict().values()
    ):
        if node == 0:
            path_contribs, leaf = zero_contribs, 0
        else:
            parent_contribs, parent_fraud_rate, parent_feature = parents.pop(node)
            path_contribs = parent_contribs.copy()
            path_contribs[parent_feature] += fraud_rate - parent_fraud_rate
        if left >= 0:
            parents[left] = parents[right] = (path_contribs, fraud_rate, feature)
        else:
            trees.append(tree)
            leaves.append(leaf)
            contributions.append(path_contribs)
            leaf += 1
    return spark.createDataFrame(
        pa.table({"tree": trees, "leaf": leaves, "moved": contributions})
    )


def explain_flags(
    model: FraudModel, prepared_df: DataFrame, reasons: int = 3
) -> DataFrame:
    """Return each flagged transaction's top contributing features, as ``reason_no`` 1, 2, ...

    The change in fraud rate at each split on the transaction's decision path is attributed to that
    split's feature. Averaged over the trees, the contributions of all features sum to
    ``fraud_score`` minus ``base_score``, the fraud rate at the root nodes.
    """
    spark = prepared_df.sparkSession
    features = model.features
    if model.classifier is None:
        schema = """txn_id bigint, fraud_score double, base_score double, reason_no int,
                    feature string, value double, contribution double"""
        return create_small_dataframe(spark, [], schema)

    # Wrap the score in a generator so that predicate pushdown does not evaluate it a second time.
    scored_df = model.add_score(prepared_df).withColumn(
        "fraud_score", F.explode(F.array("fraud_score"))
    )
    flagged_df = scored_df.filter(F.col("fraud_score") > FLAG_THRESHOLD)
    leaves_df = model.add_leaves(flagged_df).select(
        KEY, "fraud_score", *features, F.posexplode("leaves").alias("tree", "leaf")
    )
    means_sql = ", ".join(f"avg(moved[{index}])" for index in range(len(features)))
    contributions_df = (
        leaves_df.join(
            F.broadcast(_compute_leaf_contributions(spark, model)), ["tree", "leaf"]
        )
        .groupBy(KEY, "fraud_score", *features)
        .agg(F.expr(f"array({means_sql}) AS contributions"))
    )
    top_reasons_sql = f"""slice(array_sort(transform(contributions, (contribution, index) ->
                        struct(-contribution AS negated, index + 1 AS feature_no))),
                        1, {reasons:d})"""
    return contributions_df.select(
        KEY,
        "fraud_score",
        F.expr(
            "fraud_score - aggregate(contributions, 0D, (sum, part) -> sum + part) AS base_score"
        ),
        feature_vector(features).alias("values"),
        F.expr(f"posexplode({top_reasons_sql}) AS (position, reason)"),
    ).select(
        KEY,
        "fraud_score",
        "base_score",
        (F.col("position") + 1).alias("reason_no"),
        feature_name(features, "reason.feature_no").alias("feature"),
        F.expr("element_at(values, reason.feature_no) AS value"),
        F.expr("-reason.negated AS contribution"),
    )
