"""Compute shingle sets, min-max hash signatures, LSH band keys and bitmaps for batches of texts."""

from __future__ import annotations

from itertools import pairwise

import numpy as np
import pyarrow as pa
import xxhash

from txnrisk.llm.batches import lengths_to_offsets, expand_ranges
from txnrisk.llm.text import split_lowercase_words

BITMAP_WORDS = 32
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def _update_hash(state: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Mix the next value into a 64-bit sequence hash, vectorized across sequences."""
    mixed = (state ^ values) * _HASH_MULTIPLIER
    return mixed ^ (mixed >> np.uint64(32))


def compute_shingle_sets(
    texts: pa.Array, shingle_size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's distinct word shingles as sorted 64-bit hashes, with per-text offsets.

    A text shorter than ``shingle_size`` words forms a single shingle; one with no words has none.
    """
    words, word_offsets = split_lowercase_words(texts)
    encoded = words.dictionary_encode()
    vocabulary = encoded.dictionary.to_numpy(zero_copy_only=False)
    word_hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, vocabulary), np.uint64, len(vocabulary)
    )
    n_words = np.diff(word_offsets)

    # Zero-pad each text so that a short text still forms one full shingle.
    starts = lengths_to_offsets(n_words + shingle_size)
    padded = np.zeros(starts[-1] + shingle_size, np.uint64)
    padded[expand_ranges(starts[:-1], n_words)] = word_hashes[
        encoded.indices.to_numpy()
    ]
    shingles = np.zeros(starts[-1], np.uint64)
    for step in range(shingle_size):
        shingles = _update_hash(shingles, padded[step : step + len(shingles)])

    counts = np.where(n_words > 0, np.maximum(n_words - shingle_size + 1, 1), 0)
    shingles = shingles[expand_ranges(starts[:-1], counts)]
    offsets = lengths_to_offsets(counts)
    for start, end in pairwise(offsets.tolist()):
        shingles[start:end].sort()
    is_first_occurrence = np.ones(len(shingles), bool)
    is_first_occurrence[1:] = shingles[1:] != shingles[:-1]
    is_first_occurrence[offsets[:-1][counts > 0]] = True
    return (
        shingles[is_first_occurrence],
        lengths_to_offsets(is_first_occurrence)[offsets],
    )


def compute_min_max_signatures(
    shingles: np.ndarray, offsets: np.ndarray, permutations: int, seed: int
) -> np.ndarray:
    """Return each set's min and max hash per permutation, with shape (2, permutations, sets).

    Two sets match on each value with probability equal to their Jaccard similarity (Ji et al.,
    2013), so one pass over the shingles yields two signature values. Empty sets get zeros.
    """
    coefficients = np.random.RandomState(seed).randint(
        0, 1 << 32, (permutations, 2), np.uint32
    )
    values = (shingles >> np.uint64(32)).astype(np.uint32)
    non_empty = np.flatnonzero(np.diff(offsets))
    signatures = np.zeros((2, permutations, len(offsets) - 1), np.uint64)
    permuted = np.empty_like(values)
    starts = offsets[non_empty]
    for i, (multiplier, increment) in enumerate(coefficients):
        np.multiply(values, multiplier | np.uint32(1), out=permuted)
        permuted += increment
        signatures[0, i, non_empty] = np.minimum.reduceat(permuted, starts)
        signatures[1, i, non_empty] = np.maximum.reduceat(permuted, starts)
    return signatures


def compute_band_keys(signatures: np.ndarray, rows_per_band: int) -> np.ndarray:
    """Return one LSH key per set and band.

    A permutation's min and max are statistically dependent, so they never share a band.
    """
    bands = signatures.reshape(-1, rows_per_band, signatures.shape[-1])
    keys = np.arange(1, len(bands) + 1, dtype=np.uint64)[:, None] * _HASH_MULTIPLIER
    for row in range(rows_per_band):
        keys = _update_hash(keys, bands[:, row])
    return np.ascontiguousarray(keys.T).view(np.int64)


def compute_parity_bitmaps(shingles: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Build a parity bitmap per set, toggling one bit for each shingle.

    Shared shingles cancel, so the Hamming distance of two bitmaps is a lower bound on the size of
    the sets' symmetric difference. This bound prunes most candidates with no false negatives.
    """
    n_bits = 64 * BITMAP_WORDS
    n_sets = len(offsets) - 1
    bitmap_starts = np.repeat(np.arange(n_sets) * n_bits, np.diff(offsets))
    bits = np.zeros(n_sets * n_bits, np.uint8)
    np.bitwise_xor.at(
        bits, bitmap_starts + (shingles % np.uint64(n_bits)).astype(np.int64), 1
    )
    return np.packbits(bits).view(np.uint64).reshape(n_sets, BITMAP_WORDS)
