"""Context-tree weighting over bytes (Willems, Shtarkov and Tjalkens, 1995).

A byte is decomposed into eight binary decisions, each identified by the preceding bits. For every
decision and every context of 0 to ``depth`` preceding bytes, the corpus counts of zeros and ones
give a Krichevsky-Trofimov (KT) estimate. A context's weighted probability is the mean of its own
estimate and the product of its children's weighted probabilities, which averages over all prunings
of the tree. A bit is predicted by mixing the estimates along its context path using the resulting
posterior weights.

The subtrees below the three most recent bytes are independent, as are the eight bit positions, so
each (subtree, bit position) pair is weighted once, within one task. At the usual depth of 4, that
is at most 65,536 n-grams. The top levels of each decision's tree have at most as many nodes and
are also weighted within one task.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txnrisk.llm.batches import (
    flatten_binary_column,
    lengths_to_offsets,
    expand_ranges,
    rebatch_by_key,
)
from txnrisk.llm.scratch import Scratch

# This byte never occurs in UTF-8. It pads the context before a text and marks the end of the text.
BOUNDARY = 0xFF
MIN_DEPTH, MAX_DEPTH = 2, 6
_ROOT_DEPTH = 3
_GRAMS_PER_BATCH = 1 << 22


def byte_grams(texts: pa.Array, depth: int) -> Iterator[tuple[pa.Array, np.ndarray]]:
    """Pack each byte and end marker of the lowercased texts with its context into an integer.

    The predicted byte is least significant. The context sits above it, most recent byte highest,
    so subtrees are contiguous ranges. Yields bounded-size batches, each with its text offsets.
    """
    data, offsets = flatten_binary_column(
        pc.ascii_lower(texts.cast(pa.binary()).view(pa.string()))
    )
    padded = np.insert(data, np.repeat(offsets, depth), BOUNDARY)
    starts = offsets[:-1] + depth * np.arange(len(texts))
    ends = starts + np.diff(offsets) + 1
    for batch_start in range(0, ends[-1], _GRAMS_PER_BATCH):
        count = min(ends[-1] - batch_start, _GRAMS_PER_BATCH)
        grams = np.zeros((count, 8), np.uint8)
        for lag in range(depth + 1):
            grams[:, -lag % (depth + 1)] = padded[batch_start + depth - lag :][:count]
        low, high = np.clip([starts - batch_start, ends - batch_start], 0, count)
        yield pa.array(
            grams.view("<i8").ravel()[expand_ranges(low, high - low)]
        ), lengths_to_offsets(high - low)


class _Nodes(NamedTuple):
    """The nodes at one tree depth. Each key packs a context with a decision in its lowest byte."""

    key: np.ndarray
    zeros: np.ndarray
    ones: np.ndarray
    log_children: np.ndarray | None

    def log_estimate(self) -> np.ndarray:
        """Return the natural log of the Krichevsky-Trofimov probability of the counts."""
        counts = np.stack(
            [self.zeros + 0.5, self.ones + 0.5, self.zeros + self.ones + 1]
        )
        distinct, inverse = np.unique(counts, return_inverse=True)
        log_gamma = np.array([math.lgamma(count) for count in distinct.tolist()])
        zeros, ones, total = log_gamma[inverse.reshape(counts.shape)]
        return zeros + ones - total - math.log(math.pi)

    def weigh(self) -> tuple[np.ndarray, np.ndarray]:
        """Return each node's weighted log probability and its KT estimate's posterior weight."""
        log_kt = self.log_estimate()
        if self.log_children is None:
            return log_kt, np.ones(len(log_kt))
        log_sum = np.logaddexp(log_kt, self.log_children)
        return log_sum - math.log(2), np.exp(log_kt - log_sum)

    def parents(self, log_weighted: np.ndarray) -> tuple[_Nodes, np.ndarray]:
        """Return the parent nodes (oldest context byte dropped) and each node's parent index."""
        key, parent = np.unique(
            self.key >> 16 << 8 | self.key & 255, return_inverse=True
        )
        sums = (
            np.bincount(parent, x, len(key))
            for x in (self.zeros, self.ones, log_weighted)
        )
        return _Nodes(key, *sums), parent

    def chances(self) -> np.ndarray:
        """Return the estimated probabilities that the next bit is 0 and that it is 1."""
        return np.stack([self.zeros + 0.5, self.ones + 0.5]) / (
            self.zeros + self.ones + 1
        )


def _extract_decisions(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    """Return each n-gram's node key and bit value at the bit position encoded in ``subtree``."""
    grams = batch["unit"].to_numpy()
    bit_pos = batch["subtree"].to_numpy() & 7
    byte = grams & 255
    return (grams - byte) | ((byte | 256) >> (8 - bit_pos)), (byte >> (7 - bit_pos)) & 1


def _weigh_subtrees(batch: pa.RecordBatch, levels: int) -> pa.RecordBatch:
    """Compute each decision's in-subtree probability (``chance``) and its subtree's parent ``key``.

    Only one row per subtree holds the subtree root's ``log_weighted`` probability.
    """
    (keys, bit), counts = _extract_decisions(batch), batch["count"].to_numpy()
    key, node = np.unique(keys, return_inverse=True)
    zeros = np.bincount(node, counts * (1 - bit))
    ones = np.bincount(node, counts * bit)
    nodes = _Nodes(key, zeros, ones, None)
    log_weighted, _ = nodes.weigh()
    probability = nodes.chances()[bit, node]
    for _ in range(levels):
        nodes, parent = nodes.parents(log_weighted)
        log_weighted, weight = nodes.weigh()
        node = parent[node]
        probability += weight[node] * (nodes.chances()[bit, node] - probability)
    parent_nodes, parent = nodes.parents(log_weighted)
    root_log_weighted = np.zeros(len(node))
    root_log_weighted[np.unique(node, return_index=True)[1]] = log_weighted
    return pa.record_batch(
        {
            "unit": batch["unit"],
            "count": counts,
            "bit": bit,
            "chance": probability,
            "key": parent_nodes.key[parent[node]],
            "log_weighted": root_log_weighted,
        }
    )


def _weigh_top_levels(batch: pa.RecordBatch, levels: int) -> pa.RecordBatch:
    """Compute mixing coefficients for the path from each subtree's parent node to the root.

    A subtree probability is scaled by ``share``, then ``to_zero`` or ``to_one`` is added.
    """
    nodes = _Nodes(*(batch[name].to_numpy() for name in _Nodes._fields))
    node = np.arange(len(nodes.key))
    scale = np.ones(len(node))
    intercepts = np.zeros((2, len(node)))
    for _ in range(levels):
        log_weighted, weight = nodes.weigh()
        intercepts += weight[node] * (nodes.chances()[:, node] - intercepts)
        scale *= 1 - weight[node]
        nodes, parent = nodes.parents(log_weighted)
        node = parent[node]
    return pa.record_batch(
        [batch["key"], scale, *intercepts], ["key", "share", "to_zero", "to_one"]
    )


def _map_by_subtree(
    df: DataFrame, weight_fn: Callable, levels: int, schema: str
) -> DataFrame:
    def map_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (
            weight_fn(batch, levels) for batch in rebatch_by_key(batches, "subtree")
        )

    return (
        df.repartition("subtree")
        .sortWithinPartitions("subtree")
        .mapInArrow(map_partition, schema)
    )


def compute_code_lengths(counts: DataFrame, depth: int, scratch: Scratch) -> DataFrame:
    """Return the code length in ``bits`` of each ``byte_grams`` n-gram in the ``unit`` column.

    The tree is trained on ``count``. N-grams with a count of 0 are scored without affecting it.
    """
    if not MIN_DEPTH <= depth <= MAX_DEPTH:
        raise ValueError(f"depth must be from {MIN_DEPTH} to {MAX_DEPTH}")
    root_depth = min(depth, _ROOT_DEPTH)
    base_id = F.shiftright("unit", 8 * (depth + 1 - root_depth)) * 8
    decisions = counts.select(
        "unit", "count", F.explode(F.sequence(base_id, base_id + 7)).alias("subtree")
    )
    schema = (
        "unit long, count long, bit long, chance double, key long, log_weighted double"
    )
    decisions = scratch.keep(
        _map_by_subtree(decisions, _weigh_subtrees, depth - root_depth, schema)
    )

    nodes = (
        decisions.groupBy("key")
        .agg(
            F.expr("double(sum(count * (1 - bit))) AS zeros"),
            F.expr("double(sum(count * bit)) AS ones"),
            F.sum("log_weighted").alias("log_children"),
        )
        .withColumn("subtree", F.col("key") % 256)
    )
    schema = "key long, share double, to_zero double, to_one double"
    coefficients = scratch.keep(
        _map_by_subtree(nodes, _weigh_top_levels, root_depth, schema)
    )
    bits = F.expr("sum(-log2(share * chance + if(bit = 0, to_zero, to_one))) AS bits")
    return decisions.join(coefficients, "key").groupBy("unit").agg(bits)
