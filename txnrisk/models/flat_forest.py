"""Flat array representation of a saved random forest, for vectorized scoring one tree at a time."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from txnrisk.sources import files

# Sized so that one chunk of rows and a single tree fit in the CPU cache. A whole forest does not.
_ROWS_PER_TRAVERSAL = 4_096


def read_nodes(spark: SparkSession, model_path: str) -> pa.Table:
    """Collect the nodes of a saved forest, sorted by ``tree`` and ``id``.

    The table size is bounded by the forest's hyperparameters, not by the data volume.
    """
    weight_sql = "impurityStats[0] + impurityStats[1]"
    return (
        spark.read.parquet(files.join(model_path, "data"))
        .selectExpr("treeID AS tree", "nodeData.*")
        .selectExpr(
            "tree",
            "id",
            f"nvl(try_divide(impurityStats[1], {weight_sql}), 0) AS share",
            "split.featureIndex AS feature",
            "leftChild",
            "rightChild",
            "nvl(get(split.leftCategoriesOrThreshold, 0), 0) AS threshold",
            f"{weight_sql} AS weight",
            f"nvl(try_divide(impurityStats[0], {weight_sql}), 0) AS normal_share",
        )
        .toArrow()
        .sort_by([("tree", "ascending"), ("id", "ascending")])
    )


@dataclass(frozen=True, eq=False)
class FlatForest:
    """A random forest stored as arrays with two slots per node: right branch, then left branch.

    ``next_place`` maps each slot to the first slot of that branch's child. A leaf points to itself.
    """

    roots: np.ndarray
    feature: np.ndarray
    threshold: np.ndarray
    next_place: np.ndarray
    class_shares: np.ndarray
    depth: int

    @classmethod
    def read(cls, spark: SparkSession, model_path: str) -> FlatForest:
        """Load a forest saved by MLlib."""
        table = read_nodes(spark, model_path)
        nodes = {name: table[name].to_numpy() for name in table.column_names}
        node_idx = np.arange(len(table))[:, None]
        children = np.column_stack([nodes["rightChild"], nodes["leftChild"]])
        next_nodes = np.where(
            children < 0, node_idx, node_idx - nodes["id"][:, None] + children
        )
        roots = np.flatnonzero(nodes["id"] == 0)
        frontier, depth = roots, 0
        while len(frontier := next_nodes[frontier][children[frontier] >= 0]):
            depth += 1
        return cls(
            roots=2 * roots,
            feature=nodes["feature"].clip(0).astype(np.intp).repeat(2),
            threshold=nodes["threshold"].repeat(2),
            next_place=2 * next_nodes.ravel(),
            class_shares=np.column_stack([nodes["normal_share"], nodes["share"]]),
            depth=depth,
        )

    def scores(self, values: np.ndarray) -> np.ndarray:
        """Return the fraud probability for each row of finite features, matching MLlib exactly."""
        num_rows, num_features = values.shape
        flat = values.ravel()
        offsets = np.arange(num_rows) * num_features
        votes = np.zeros((num_rows, 2))
        for root in self.roots:
            slot = root[None]
            for _ in range(self.depth):
                value = flat.take(
                    offsets + self.feature.take(slot, mode="clip"), mode="clip"
                )
                goes_left = value <= self.threshold.take(slot, mode="clip")
                slot = self.next_place.take(slot + goes_left, mode="clip")
            votes += self.class_shares.take(slot >> 1, axis=0)
        return votes[:, 1] / votes.sum(axis=1)

    def score(self, scaled_features: Column, num_features: int) -> Column:
        """Return a fraud probability column for arrays of ``num_features`` finite features."""

        @F.arrow_udf("double")
        def forest_score(feature_arrays: pa.Array) -> pa.Array:
            values = feature_arrays.flatten().to_numpy().reshape(-1, num_features)
            chunks = np.array_split(values, len(values) // _ROWS_PER_TRAVERSAL + 1)
            return pa.array(np.concatenate([self.scores(chunk) for chunk in chunks]))

        return forest_score(scaled_features)
