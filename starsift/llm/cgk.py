"""Locality-sensitive hashing (LSH) for edit distance.

The random walk of Chakraborty, Goldenberg and Koucký (2016) emits the current input symbol at each step, then
uses a random bit indexed by step and symbol to decide whether to advance. Walks over two strings a few edits apart
diverge at an edit and soon realign, so their embeddings are close in Hamming distance. Sampling a few positions
of the embedding then gives a key that similar strings are likely to share (Zhang and Zhang, 2017).
"""

from __future__ import annotations

import math

import numpy as np

ALPHABET_SIZE = 64
KEYS_PER_EMBEDDING = 8


class CgkEmbedding:
    """A CGK embedding of fixed-width windows, with an independent sample of positions for each LSH key.

    The embedded strings are never materialized. Two lookup tables, indexed by step and symbol, store the step at
    which the walk reaches the next symbol and the contribution to each key of the positions emitted until then.
    """

    def __init__(self, width: int, n_samples: int, rng: np.random.Generator):
        # A walk takes two steps per symbol on average. Nearly all walks take at least this many steps.
        n_steps = max(2 * width - 2 * math.isqrt(2 * width), n_samples)
        self.moves = rng.random((n_steps, ALPHABET_SIZE)) < 0.5
        # Use stratified sampling, because adjacent positions often hold the same symbol.
        strata_bounds = np.linspace(0, n_steps, n_samples + 1).astype(int)
        self.positions = rng.integers(
            strata_bounds[:-1], strata_bounds[1:], (KEYS_PER_EMBEDDING, n_samples)
        )

        next_step = np.full((n_steps + 1, ALPHABET_SIZE), n_steps)
        contributions = np.zeros(
            (n_steps + 1, ALPHABET_SIZE, KEYS_PER_EMBEDDING), np.uint32
        )
        for key_idx, positions in enumerate(self.positions):
            contributions[positions, :, key_idx] = rng.integers(
                0, 1 << 32, (n_samples, ALPHABET_SIZE)
            )
        for step in reversed(range(n_steps)):
            repeat_mask = ~self.moves[step]
            next_step[step] = np.where(repeat_mask, next_step[step + 1], step + 1)
            contributions[step, repeat_mask] ^= contributions[step + 1, repeat_mask]
        self._next_row = next_step.ravel() * ALPHABET_SIZE
        self._adds = contributions.reshape(-1, KEYS_PER_EMBEDDING)

    def keys(self, windows: np.ndarray) -> np.ndarray:
        """Compute one row of LSH keys for each column of ``windows``."""
        table_indices = np.zeros(windows.shape[1], np.intp)
        keys = np.zeros((windows.shape[1], KEYS_PER_EMBEDDING), np.uint32)
        for symbols in windows:
            table_indices += symbols
            keys ^= self._adds.take(table_indices, axis=0)
            table_indices = self._next_row.take(table_indices)
        return keys


def extract_windows(
    code_points: np.ndarray, starts: np.ndarray, width: int
) -> np.ndarray:
    """Extract ``width`` code points from each start, mapped to the embedding alphabet, as one column per window."""
    symbols = np.concatenate(
        [(code_points % ALPHABET_SIZE).astype(np.uint8), np.zeros(width, np.uint8)]
    )
    return np.ascontiguousarray(
        np.lib.stride_tricks.sliding_window_view(symbols, width)[starts].T
    )
