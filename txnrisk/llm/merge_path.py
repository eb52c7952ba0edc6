"""Align two tokenizations of the same bytes using merge-path partitioning (Odeh et al., 2012).

Merging the two lists of token end offsets traces a path through a grid. Binary searches on evenly
spaced diagonals find where the path crosses them, splitting it into partitions of equal work
regardless of token and text lengths. The partitions are independent and are processed in lockstep.
Each emits its overlaps with local group ids; a prefix sum then converts these to global ids,
joining groups that span partition boundaries.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np


class Overlaps(NamedTuple):
    """Token indices and group id for each pair of tokens that share a byte, in order."""

    a: np.ndarray
    b: np.ndarray
    group: np.ndarray


def find_diagonal_splits(
    a_ends: np.ndarray, b_ends: np.ndarray, diagonals: np.ndarray
) -> np.ndarray:
    """For each diagonal d, count A's offsets among the first d merged. A sorts first on ties."""
    low = np.maximum(diagonals - len(b_ends), 0)
    high = np.minimum(diagonals, len(a_ends))
    while (active := np.flatnonzero(low < high)).size:
        mid = (low[active] + high[active]) // 2
        a_precedes_b = a_ends[mid] <= b_ends[diagonals[active] - mid - 1]
        low[active] = np.where(a_precedes_b, mid + 1, low[active])
        high[active] = np.where(a_precedes_b, high[active], mid)
    return low


def find_overlaps(
    a_ends: np.ndarray, b_ends: np.ndarray, partition_size: int = 256
) -> Overlaps:
    """Find overlapping tokens, given strictly increasing end offsets with the same final value.

    A group ends wherever a token of A and a token of B end at the same offset.
    """
    n_steps = len(a_ends) + len(b_ends)
    diagonals = np.arange(0, n_steps, partition_size)
    a_idx = find_diagonal_splits(a_ends, b_ends, diagonals)
    b_idx = diagonals - a_idx

    # Pad with sentinels so the last partition can overrun. Index -1 holds the start offset, 0.
    padding = np.array(
        [np.iinfo(a_ends.dtype).max] * partition_size + [0], a_ends.dtype
    )
    a_ends = np.concatenate([a_ends, padding])
    b_ends = np.concatenate([b_ends, padding])
    prev_end = np.maximum(a_ends[a_idx - 1], b_ends[b_idx - 1])
    group_counts = np.zeros(len(diagonals), np.int32)
    a_idx_by_step, group_by_step = np.empty(
        (2, partition_size, len(diagonals)), np.int32
    )
    is_overlap = np.empty(a_idx_by_step.shape, bool)
    for step in range(partition_size):
        a_end, b_end = a_ends[a_idx], b_ends[b_idx]
        end = np.minimum(a_end, b_end)
        a_idx_by_step[step], group_by_step[step], is_overlap[step] = (
            a_idx,
            group_counts,
            end > prev_end,
        )
        group_counts += a_end == b_end
        a_idx += a_end <= b_end
        b_idx += a_end > b_end
        prev_end = end

    group_by_step += np.cumsum(group_counts, dtype=np.int32) - group_counts
    overlap_steps = np.flatnonzero(is_overlap.T.ravel()[:n_steps])
    a_idx = a_idx_by_step.T.ravel()[overlap_steps].astype(np.int64)
    return Overlaps(
        a_idx, overlap_steps - a_idx, group_by_step.T.ravel()[overlap_steps]
    )
