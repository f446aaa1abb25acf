"""NumPy utilities for executor-side code."""

from __future__ import annotations

import numpy as np

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN = np.uint64(0x9E3779B97F4A7C15)
_MIX_MULTIPLIERS = (np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB))


def mix64(values: np.ndarray) -> np.ndarray:
    """Hash integers to 64 bits with the bijective SplitMix64 mixer."""
    mixed = values.astype(np.uint64, copy=False) + GOLDEN
    mixed ^= mixed >> 30
    mixed *= _MIX_MULTIPLIERS[0]
    mixed ^= mixed >> 27
    mixed *= _MIX_MULTIPLIERS[1]
    mixed ^= mixed >> 31
    return mixed


def segment_bounds(lengths) -> np.ndarray:
    """Return the start offsets of consecutive segments with the given lengths, plus the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def owners(bounds: np.ndarray) -> np.ndarray:
    """Return the segment ID of every element."""
    return np.repeat(np.arange(len(bounds) - 1, dtype=np.uint32), np.diff(bounds))


def segment_ids_at(bounds: np.ndarray, positions: np.ndarray) -> np.ndarray:
    """Return the ID of the segment containing each position."""
    return np.searchsorted(bounds, positions, side="right") - 1


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + length)`` for each start and length."""
    bounds = segment_bounds(lengths)
    return np.arange(bounds[-1]) + np.repeat(starts - bounds[:-1], lengths)


def run_bounds(*columns: np.ndarray) -> np.ndarray:
    """Return the boundaries of runs of consecutive rows that are equal in all ``columns``."""
    is_boundary = np.ones(len(columns[0]) + 1, bool)
    is_boundary[1:-1] = np.logical_or.reduce(
        [column[1:] != column[:-1] for column in columns]
    )
    return np.flatnonzero(is_boundary)


def unique_counts(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct values in ascending order and their counts."""
    sorted_values = np.sort(values)
    bounds = run_bounds(sorted_values)
    return sorted_values[bounds[:-1]], np.diff(bounds)


def window_hashes(hashes: np.ndarray, width: int) -> np.ndarray:
    """Compute a 64-bit hash of each sliding window of ``width`` hashes by recursively combining its halves."""
    if width == 1:
        return hashes
    half_hashes = window_hashes(hashes, (width + 1) // 2)
    shift = width // 2
    return mix64(half_hashes[:-shift] * GOLDEN + half_hashes[shift:])


def sliding_argmin(hashes: np.ndarray, width: int) -> np.ndarray:
    """Return the index of the minimum in each sliding window of ``width`` 32-bit hashes, leftmost on ties."""
    minima = hashes.astype(np.uint64) << 32 | np.arange(len(hashes), dtype=np.uint64)
    current_width = 1
    while current_width < width:
        shift = min(current_width, width - current_width)
        minima = np.minimum(minima[:-shift], minima[shift:])
        current_width += shift
    return minima.astype(np.uint32)


def merge_labels(labels: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Run vectorized union-find on the (left, right) pairs and label each element with its component's minimum."""
    while (unmerged := labels[left] != labels[right]).any():
        left = labels[left[unmerged]]
        right = labels[right[unmerged]]
        np.minimum.at(labels, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(grandparents := labels[labels], labels):
            labels = grandparents
    return labels


class InvertedIndex:
    """Index of entries keyed by 32-bit hash. A hash-prefix filter rejects most misses before the binary search."""

    def __init__(self, hashes: np.ndarray):
        self.entries = np.argsort(hashes, kind="stable").astype(np.int32)
        self.hashes = hashes[self.entries]
        prefix_bits = min(len(hashes).bit_length() + 4, 26)
        self.shift = 32 - prefix_bits
        self.has_prefix = np.zeros(1 << prefix_bits, bool)
        self.has_prefix[hashes >> self.shift] = True

    def find(self, probes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the probe indices and entry indices of all pairs with equal hashes."""
        candidates = np.flatnonzero(self.has_prefix.take(probes >> self.shift))
        starts = np.searchsorted(self.hashes, probes[candidates])
        is_match = self.hashes.take(starts, mode="clip") == probes[candidates]
        matched = candidates[is_match]
        starts = starts[is_match]
        counts = np.searchsorted(self.hashes, probes[matched], side="right") - starts
        return np.repeat(matched, counts), self.entries[concat_ranges(starts, counts)]
