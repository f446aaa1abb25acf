"""Approximate substring matching by Levenshtein distance."""

from __future__ import annotations

from collections import defaultdict

_QGRAM_SIZE = 4


def closest_passage(
    pattern: str, text: str, max_edits: int
) -> tuple[int, int, int] | None:
    """Return (distance, start, end) of the best-matching substring, or None if none is within ``max_edits``.

    Ties are broken by earliest end position, then by shortest length.
    """
    if (start := text.find(pattern)) >= 0:
        return 0, start, start + len(pattern)
    # Pigeonhole filter: an edit breaks at most one of the pattern's non-overlapping q-grams.
    if (
        sum(
            pattern[i : i + _QGRAM_SIZE] not in text
            for i in range(0, len(pattern), _QGRAM_SIZE)
        )
        > max_edits
    ):
        return None
    distance, end = _closest_end(pattern, text)
    if distance > max_edits:
        return None
    _, length = _closest_end(pattern[::-1], text[:end][::-1])
    return distance, end - length, end


def _closest_end(pattern: str, text: str) -> tuple[int, int]:
    """Return (distance, end) of the best match using Myers' bit-parallel algorithm (1999).

    Each column of the distance matrix is encoded as two bitmasks of its positive and negative vertical deltas.
    """
    char_masks = defaultdict(int)
    for i, char in enumerate(pattern):
        char_masks[char] |= 1 << i
    full_mask = (1 << len(pattern)) - 1
    high_bit = 1 << (len(pattern) - 1)
    v_pos = full_mask
    v_neg = 0
    distance = len(pattern)
    best = (distance, 0)
    for end, char in enumerate(text, 1):
        x_v = char_masks[char] | v_neg
        diag_zero = (((x_v & v_pos) + v_pos) ^ v_pos) | x_v
        h_pos = v_neg | ~(diag_zero | v_pos)
        h_neg = v_pos & diag_zero
        if h_pos & high_bit:
            distance += 1
        elif h_neg & high_bit:
            distance -= 1
            best = min(best, (distance, end))
        h_pos <<= 1
        v_pos = (h_neg << 1 | ~(diag_zero | h_pos)) & full_mask
        v_neg = h_pos & diag_zero & full_mask
    return best
