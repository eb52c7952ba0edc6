"""Build suffix arrays using hash comparisons, and use them to find repeated windows.

Two suffixes are compared by binary search over their polynomial prefix hashes, which finds their
longest common prefix (LCP) in logarithmic time. The next byte determines their order. The result
is verified against the actual bytes, and a hash collision triggers a retry with another base.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterable, Iterator

import numpy as np

from txnrisk.llm.batches import find_run_boundaries

# With a power-of-two modulus, some strings would collide for every base. Sums are left unreduced,
# since equal sums are also equal modulo the prime.
_PRIME = (1 << 31) - 1


def hash_bases() -> Iterator[int]:
    """Return a fixed sequence of bases, enough that the chance of all colliding is negligible."""
    return (pow(0x7F4A7C15, exponent, _PRIME) for exponent in range(1, 65))


def _powers(base: int, count: int) -> np.ndarray:
    """Return ``base ** 1`` through ``base ** count`` modulo ``_PRIME``."""
    powers = itertools.accumulate(
        [base] * count, lambda power, _: power * base % _PRIME
    )
    return np.fromiter(powers, np.uint64, count)


def _longest_common_extension(
    hashes: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Return the length of the longest prefix with matching hashes for each pair of rows."""
    max_len = hashes.shape[1] - 1
    lcp = np.zeros(len(left), np.int64)
    for bit in reversed(range(max_len.bit_length())):
        candidate = np.minimum(lcp + (1 << bit), max_len)
        lcp = np.where(
            hashes[left, candidate] == hashes[right, candidate], candidate, lcp
        )
    return lcp


def _mergesort(
    symbols: np.ndarray, hashes: np.ndarray, boundaries: np.ndarray
) -> np.ndarray:
    """Sort all groups at once by bottom-up mergesort, ranking each row in its sibling run."""
    sizes = np.diff(boundaries)
    group_start = np.repeat(boundaries[:-1], sizes)
    group_size = np.repeat(sizes, sizes)
    order = np.arange(len(symbols))
    position, width = order - group_start, 1
    while width < sizes.max():
        run = position // width
        sibling = (run ^ 1) * width
        low = np.zeros_like(position)
        high = np.clip(group_size - sibling, 0, width)
        while (active := np.flatnonzero(low < high)).size:
            middle = (low[active] + high[active]) // 2
            current = order[active]
            other = order[group_start[active] + sibling[active] + middle]
            lcp = _longest_common_extension(hashes, current, other)
            # Break ties in favour of the earlier run to keep the sort stable.
            sorts_after = (
                symbols[current, lcp] + (run[active] & 1) > symbols[other, lcp]
            )
            low[active] = np.where(sorts_after, middle + 1, low[active])
            high[active] = np.where(sorts_after, high[active], middle)
        merged_position = group_start + (run >> 1) * 2 * width + position % width + low
        order = order[np.argsort(merged_position, kind="stable")]
        width = 2 * width
    return order


def sort_suffixes(
    symbols: np.ndarray, groups: np.ndarray, bases: Iterable[int] | None = None
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sort order within each run of ``groups`` and each row's LCP with the previous row.

    Each row is a suffix truncated to a fixed length: its byte values plus one, padded with zeros.
    The last column is always zero. The first row of each group has an LCP of -1.
    """
    boundaries = find_run_boundaries(groups)
    non_first = np.flatnonzero(groups[1:] == groups[:-1]) + 1
    for base in hash_bases() if bases is None else bases:
        hashes = np.zeros(symbols.shape, np.uint64)
        np.multiply(
            symbols[:, :-1], _powers(base, symbols.shape[1] - 1), out=hashes[:, 1:]
        )
        np.cumsum(hashes, axis=1, out=hashes)
        order = _mergesort(symbols, hashes, boundaries)

        previous = order[non_first - 1]
        current = order[non_first]
        lcp = _longest_common_extension(hashes, previous, current)
        mismatches = symbols[previous] != symbols[current]
        mismatches[:, -1] = True
        in_order = symbols[previous, lcp] <= symbols[current, lcp]
        if (mismatches.argmax(axis=1) == lcp).all() and in_order.all():
            lcp_array = np.full(len(order), -1)
            lcp_array[non_first] = lcp
            return order, lcp_array
    raise ValueError("Every base led to a hash collision")


def _build_symbol_matrix(
    data: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    """Convert ranges of ``data`` to zero-padded rows for ``sort_suffixes``."""
    width = int(lengths.max()) + 1
    padded = np.concatenate([data, np.zeros(width, np.uint8)])
    rows = (
        np.lib.stride_tricks.sliding_window_view(padded, width)[starts].astype(
            np.uint16
        )
        + 1
    )
    rows[np.arange(width) >= lengths[:, None]] = 0
    return rows


def find_repeated_ranges(
    data: np.ndarray,
    starts: np.ndarray,
    ends: np.ndarray,
    anchors: np.ndarray,
    groups: np.ndarray,
    window: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the range covered by repeated windows in each segment ``data[start:end]``.

    The range is empty if there are none. Every window of a segment contains the segment's anchor
    position, and equal windows are in the same group with the same anchor offset. Two suffix arrays
    therefore suffice: one for the suffixes at the anchors and one for the reversed text before them.
    A window starting ``lead`` bytes before its anchor is repeated if another segment matches for
    ``lead`` bytes backward and ``window - lead`` bytes forward.
    """
    count = len(starts)
    prefix_len = anchors - starts
    suffix_len = ends - anchors
    forward = sort_suffixes(_build_symbol_matrix(data, anchors, suffix_len), groups)
    backward = sort_suffixes(
        _build_symbol_matrix(data[::-1], len(data) - anchors, prefix_len), groups
    )

    def get_class_ids(
        suffix_array: tuple[np.ndarray, np.ndarray], length: int
    ) -> np.ndarray:
        order, lcp_array = suffix_array
        class_ids = np.empty(count, np.int64)
        class_ids[order] = np.cumsum(lcp_array < length)
        return class_ids

    first = np.zeros(count, np.int64)
    end = np.zeros(count, np.int64)
    for lead in range(int(prefix_len.max()) + 1):
        candidates = np.flatnonzero(
            (lead <= prefix_len) & (window - lead <= suffix_len)
        )
        keys = (
            get_class_ids(forward, window - lead) * (count + 1)
            + get_class_ids(backward, lead)
        )[candidates]
        _, inverse, key_counts = np.unique(
            keys, return_inverse=True, return_counts=True
        )
        repeated = candidates[key_counts[inverse] > 1]
        first[repeated] = prefix_len[repeated] - lead
        end[repeated] = np.maximum(end[repeated], first[repeated] + window)
    return first, end
