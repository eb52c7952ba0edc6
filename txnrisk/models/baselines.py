"""Baseline models: logistic regression, anomaly scoring and fraud clustering."""

from __future__ import annotations

import math
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from txnrisk.columns import COMPONENTS, KEY, LABEL
from txnrisk.functions.numbers import quoted
from txnrisk.models.fitting import fit_in_parallel, cache_deterministic_layout
from txnrisk.operators.cleaning import filter_label
from txnrisk.operators.covariance import compute_covariance
from txnrisk.operators.features import feature_columns, feature_vector, is_scorable
from txnrisk.operators.scaling import fit_scaler_and_count_frauds
from txnrisk.operators.splitting import SEED
from txnrisk.sources.tables import create_small_dataframe

# Treat a correlation matrix as singular if its max/min eigenvalue ratio reaches this limit.
_MAX_CONDITION_NUMBER = 1e12


def compute_odds_ratios(train_df: DataFrame, l2_penalty: float = 0.005) -> DataFrame:
    """Return each ``term``'s ``odds_ratio`` from a logistic regression on standardised features.

    The fit minimises the mean logistic loss plus ``l2_penalty`` times the sum of squared
    coefficients. The result is empty unless both classes are present.
    """
    scaler, fraud_count = fit_scaler_and_count_frauds(
        train_df, feature_columns(train_df)
    )
    terms = []
    if 0 < fraud_count < scaler.rows:
        examples = train_df.select(
            array_to_vector(scaler.scaled(center=True)).alias("features"),
            F.col(LABEL).cast("double").alias("label"),
        )
        # Cache for MLlib's initial passes; it keeps its own compact copy for the iterations.
        examples.persist()
        try:
            model = LogisticRegression(
                regParam=2 * l2_penalty, standardization=False, tol=1e-14, maxIter=500
            ).fit(examples)
        finally:
            examples.unpersist()
        terms = [
            *zip(scaler.features, model.coefficients),
            ("intercept", model.intercept),
        ]
    rows = [(term, math.exp(coefficient)) for term, coefficient in terms]
    return create_small_dataframe(
        train_df.sparkSession, rows, "term string, odds_ratio double"
    )


def _squared_mahalanobis(normal_txns: DataFrame, components: Sequence[str]) -> Column:
    stats = compute_covariance(normal_txns, components)
    null_score = F.lit(None).cast("double")
    if stats.rows <= len(components) or stats.deviations.min() == 0:
        return null_score
    # Use correlations rather than covariances so that the singularity check is scale-invariant.
    eigenvalues, eigenvectors = np.linalg.eigh(stats.correlation)
    if eigenvalues[0] * _MAX_CONDITION_NUMBER <= eigenvalues[-1]:
        return null_score
    means = stats.means
    whitening = eigenvectors / np.sqrt(eigenvalues) / stats.deviations[:, None]

    @F.arrow_udf("double")
    def distance(points: pa.Array) -> pa.Array:
        values = points.flatten().to_numpy().reshape(-1, len(means))
        return pa.array(np.square((values - means) @ whitening).sum(axis=1))

    return distance(feature_vector(components))


def compute_anomaly_scores(
    txns: DataFrame, components: Sequence[str] = COMPONENTS
) -> DataFrame:
    """Compute each transaction's squared Mahalanobis distance from the non-fraud distribution.

    Transactions with a non-finite component are excluded. All scores are null if the covariance
    matrix of the non-fraud transactions is singular.
    """
    scorable_txns = txns.filter(is_scorable(components))
    score = _squared_mahalanobis(filter_label(scorable_txns, 0), components)
    return scorable_txns.select(KEY, LABEL, score.alias("anomaly_score"))


def cluster_frauds(
    txns: DataFrame,
    num_clusters: int = 4,
    components: Sequence[str] = COMPONENTS,
    num_runs: int = 4,
    seed: int = SEED,
) -> tuple[DataFrame, DataFrame]:
    """Cluster known frauds with k-means, keeping the best of ``num_runs`` initialisations.

    Returns the cluster assignments (``cluster_no`` and ``squared_distance`` to the centroid) and a
    cluster summary (size and component means). Clusters are numbered in order of their smallest id.
    """
    spark = txns.sparkSession
    frauds = (
        filter_label(txns, 1).filter(is_scorable(components)).select(KEY, *components)
    )
    points = frauds.withColumn("features", array_to_vector(feature_vector(components)))
    fraud_count = frauds.count()
    if fraud_count:
        with cache_deterministic_layout(points, fraud_count) as cached_points:
            kmeans = KMeans(
                k=num_clusters,
                initSteps=5,
                maxIter=200,
                tol=1e-6,
                predictionCol="cluster",
            )
            models = fit_in_parallel(
                spark,
                lambda run: kmeans.copy().setSeed(seed + run).fit(cached_points),
                range(num_runs),
            )
        # Round the cost: runs that converge to the same clusters differ by floating-point noise.
        best_model = min(
            models, key=lambda model: float(f"{model.summary.trainingCost:.9g}")
        )
        assignments = best_model.transform(points)
    else:
        assignments = points.withColumn("cluster", F.lit(0))

    cluster_stats = assignments.groupBy("cluster").agg(
        F.min(KEY),
        F.count("*"),
        *(F.expr(f"avg({quoted(name)})") for name in components),
    )
    sorted_clusters = sorted(cluster_stats.collect(), key=lambda row: row[1])
    mean_fields = ", ".join(f"{quoted(f'mean_{name}')} double" for name in components)
    summary = create_small_dataframe(
        spark,
        [
            (row[0], cluster_no, *row[2:])
            for cluster_no, row in enumerate(sorted_clusters, start=1)
        ],
        f"cluster int, cluster_no int, txns bigint, {mean_fields}",
    )
    distance_expr = " + ".join(
        f"pow({quoted(name)} - {quoted(f'mean_{name}')}, 2)" for name in components
    )
    members = assignments.join(F.broadcast(summary), "cluster").selectExpr(
        KEY, "cluster_no", f"{distance_expr} AS squared_distance"
    )
    return members, summary.drop("cluster")
