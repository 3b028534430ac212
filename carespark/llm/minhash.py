"""Per-batch shingle sets, MinHash signatures and Bayesian pruning (Satuluri and Parthasarathy, 2012)."""

from __future__ import annotations

import math
from functools import cache
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from carespark.llm.arrays import (
    TokenizedTexts,
    splitmix64,
    lengths_to_offsets,
    run_start_mask,
    hash_strings,
)

NUM_HASHES = 128
_HASHES_PER_STEP = 32
_MULTIPLIERS = splitmix64(np.arange(1, NUM_HASHES + 1, dtype=np.uint64)).astype(
    np.uint32
) | np.uint32(1)
_COLUMN_BATCH_SIZE = 4096


def build_shingle_sets(texts: pa.Array, shingle_size: int) -> list[np.ndarray]:
    """Return the sorted distinct hashes of each text's lower-cased word shingles.

    A text with fewer than ``shingle_size`` words is treated as a single shingle.
    """
    words = TokenizedTexts.of(texts)
    # Zero-pad each text so that no shingle spans two texts.
    padded = np.zeros(len(words.codes) + shingle_size * (len(texts) + 1), np.uint64)
    padded[np.arange(len(words.codes)) + shingle_size * words.rows] = hash_strings(
        pc.utf8_lower(words.vocabulary)
    )[words.codes]
    hashes = np.zeros(len(padded) - shingle_size, np.uint64)
    for shift in range(shingle_size):
        hashes = (
            hashes * np.uint64(0x9E3779B97F4A7C15) + padded[shift : shift + len(hashes)]
        )
    hashes = splitmix64(hashes)
    starts = words.offsets[:-1] + shingle_size * np.arange(len(texts))
    stops = starts + np.maximum(words.counts - shingle_size + 1, 1)
    sorted_hashes = (np.sort(hashes[start:stop]) for start, stop in zip(starts, stops))
    return [shingles[run_start_mask(shingles)] for shingles in sorted_hashes]


def compute_signatures(shingle_sets: list[np.ndarray]) -> np.ndarray:
    """Compute one MinHash signature of ``NUM_HASHES`` 32-bit values per shingle set."""
    shingles = np.concatenate(shingle_sets).astype(np.uint32)
    starts = lengths_to_offsets([len(shingle_set) for shingle_set in shingle_sets])[:-1]
    return np.stack(
        [
            np.minimum.reduceat(shingles * multiplier, starts)
            for multiplier in _MULTIPLIERS
        ],
        axis=1,
    )


def choose_band_width(threshold: float, tolerance: float) -> int:
    """Return the largest LSH band width whose false negative rate at ``threshold`` is at most ``tolerance``."""
    widths = range(1, NUM_HASHES + 1)
    return max(
        (
            width
            for width in widths
            if (1 - threshold**width) ** (NUM_HASHES // width) <= tolerance
        ),
        default=1,
    )


def compute_band_keys(signatures: np.ndarray, band_width: int) -> np.ndarray:
    num_bands = NUM_HASHES // band_width
    keys = splitmix64(np.arange(1, num_bands + 1, dtype=np.uint64))
    for offset in range(band_width):
        keys = splitmix64(
            keys + signatures[:, offset : num_bands * band_width : band_width]
        )
    return keys.view(np.int64)


@cache
def least_matches(compared: int, threshold: float, tolerance: float) -> int:
    """Return the minimum match count whose posterior probability of reaching ``threshold`` is at least ``tolerance``.

    Signatures store one byte per MinHash value, so different values collide with probability 1/256. Under a
    uniform prior the match rate has a beta posterior, whose upper tail is a binomial sum.
    """
    match_rate = threshold + (1 - threshold) / 256
    trials = compared + 1
    tail_probs = accumulate(
        math.comb(trials, k) * match_rate**k * (1 - match_rate) ** (trials - k)
        for k in range(trials)
    )
    return next(
        (
            matches
            for matches, tail_prob in enumerate(tail_probs)
            if tail_prob >= tolerance
        ),
        compared,
    )


def prune_candidate_pairs(
    signatures: np.ndarray,
    left: np.ndarray,
    right: np.ndarray,
    threshold: float,
    tolerance: float,
) -> tuple[np.ndarray, np.ndarray]:
    """Compare signatures chunk by chunk and return the row pairs that may still reach the threshold."""
    matches = np.zeros(len(left), np.uint8)
    for compared in range(_HASHES_PER_STEP, NUM_HASHES + 1, _HASHES_PER_STEP):
        chunk = signatures[:, compared - _HASHES_PER_STEP : compared]
        matches += np.einsum(
            "ij->i",
            (chunk.take(left, axis=0) == chunk.take(right, axis=0)).view(np.uint8),
        )
        is_candidate = matches >= least_matches(compared, threshold, tolerance)
        left = left[is_candidate]
        right = right[is_candidate]
        matches = matches[is_candidate]
    return left, right


def jaccard(
    shingle_sets: list[np.ndarray],
    shingle_counts: np.ndarray,
    left: np.ndarray,
    right: np.ndarray,
) -> np.ndarray:
    """Compute the exact Jaccard similarity of text pairs by multiplying the incidence matrix of shared shingles.

    ``shingle_sets`` holds either the texts' shingles or their symmetric differences from a common reference
    set; both give the same pairwise differences.
    """
    sizes = np.array([len(shingle_set) for shingle_set in shingle_sets])
    shingles = np.concatenate(shingle_sets)
    order = np.argsort(shingles)
    is_run_start = run_start_mask(shingles[order])
    is_shared = ~(is_run_start & np.append(is_run_start[1:], True))
    rows = np.repeat(np.arange(len(shingle_sets)), sizes)[order][is_shared]
    columns = np.cumsum(is_run_start[is_shared]) - 1
    intersection_sizes = np.zeros(len(left))
    num_columns = np.count_nonzero(is_run_start & is_shared)
    for col_start in range(0, num_columns, _COLUMN_BATCH_SIZE):
        cells = slice(
            *np.searchsorted(columns, [col_start, col_start + _COLUMN_BATCH_SIZE])
        )
        incidence = np.zeros(
            (len(shingle_sets), min(_COLUMN_BATCH_SIZE, num_columns - col_start)),
            np.float32,
        )
        incidence[rows[cells], columns[cells] - col_start] = 1
        intersection_sizes += (incidence @ incidence.T)[left, right]
    diff_sizes = sizes[left] + sizes[right] - 2 * intersection_sizes
    total_sizes = shingle_counts[left] + shingle_counts[right]
    return (total_sizes - diff_sizes) / (total_sizes + diff_sizes)
