"""Convert Arrow text batches to flat NumPy arrays of characters or words. Null texts are treated as empty."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from starsift.llm.arrays import GOLDEN, segment_bounds, mix64, concat_ranges

BLANK = ord(" ")
CHUNK_BYTES = 1 << 19
CHUNK_ROWS = 1 << 10

_GRAM_MULTIPLIER = np.uint32(0x9E3779B1)


def chunks(
    texts: pa.Array, max_bytes: int = CHUNK_BYTES, max_rows: int = CHUNK_ROWS
) -> Iterator[slice]:
    """Yield row slices limited by ``max_bytes`` and ``max_rows``. An oversized text gets its own slice."""
    bounds = segment_bounds(pc.binary_length(texts).fill_null(0).to_numpy())
    start = 0
    while start < len(texts):
        max_end = (
            int(np.searchsorted(bounds, bounds[start] + max_bytes, side="right")) - 1
        )
        end = min(max(max_end, start + 1), start + max_rows)
        yield slice(start, end)
        start = end


def flatten_bytes(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes and the offsets of a string or binary array."""
    values = values.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = values.buffers()
    bounds = np.frombuffer(offsets, np.int64, len(values) + 1, 8 * values.offset)
    return np.frombuffer(data, np.uint8)[bounds[0] : bounds[-1]], bounds - bounds[0]


def to_binary_array(values: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """Build an Arrow binary array from the raw bytes of each segment of ``values``."""
    buffers = [
        None,
        pa.py_buffer(bounds * values.itemsize),
        pa.py_buffer(np.ascontiguousarray(values)),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(bounds) - 1, buffers).cast(
        pa.binary()
    )


@dataclass(frozen=True)
class NormalizedTexts:
    """Code points of lowercased texts, with a single space between words and at both ends."""

    codes: np.ndarray
    bounds: np.ndarray
    origins: np.ndarray

    def original_span(self, row: int, first: int, last: int) -> tuple[int, int]:
        """Map ``codes[first : last + 1]`` to its start and end code point offsets in the original text."""
        offset = self.origins[self.bounds[row]] + 1
        return int(self.origins[first] - offset), int(self.origins[last] - offset) + 1

    def text(self, start: int, end: int) -> str:
        return self.codes[start:end].tobytes().decode("utf-32-le")


def normalize_texts(
    texts: pa.Array, is_word_char: Callable[[str], bool] = str.isalnum
) -> NormalizedTexts:
    """Lowercase texts and collapse punctuation and whitespace into single spaces."""
    padded = [f" {text or ''} " for text in texts.to_pylist()]
    code_points = np.frombuffer("".join(padded).encode("utf-32-le"), np.uint32).astype(
        np.intp
    )
    lookup = np.bincount(code_points).astype(np.uint32)
    distinct_codes = np.flatnonzero(lookup)
    lookup[distinct_codes] = [
        ord(char.lower()[0]) if is_word_char(char) else BLANK
        for char in map(chr, distinct_codes)
    ]
    codes = lookup.take(code_points)

    bounds = segment_bounds([len(text) for text in padded])
    keep_mask = codes != BLANK
    keep_mask[1:] |= codes[:-1] != BLANK
    keep_mask[bounds[:-1]] = True
    source_indices = np.flatnonzero(keep_mask)
    return NormalizedTexts(
        codes.take(source_indices),
        np.searchsorted(source_indices, bounds),
        source_indices,
    )


def gram_hashes(codes: np.ndarray, length: int) -> np.ndarray:
    """Return a 32-bit hash of each n-gram of ``length`` characters. The high bits are the best mixed."""
    count = max(len(codes) - length + 1, 0)
    hashes = np.full(count, length, np.uint32)
    for offset in range(length):
        hashes ^= hashes >> 15
        hashes += codes[offset : offset + count]
        hashes *= _GRAM_MULTIPLIER
    return hashes


@dataclass(frozen=True)
class Words:
    """The words of a text batch, stored as byte ranges of ``data``. ``bounds`` delimits each text's words."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word, computed in eight-byte blocks."""
        padded = np.concatenate([self.data, np.zeros(8, np.uint8)])
        uint64_view = np.ndarray(len(self.data), "<u8", padded, strides=(1,))
        n_blocks = (self.ends - self.starts + 7) >> 3
        block_offsets = np.repeat(self.starts, n_blocks) + 8 * concat_ranges(
            np.zeros_like(n_blocks), n_blocks
        )
        remaining = (np.repeat(self.ends, n_blocks) - block_offsets).view(np.uint64)
        blocks = uint64_view[block_offsets] << (64 - 8 * np.minimum(remaining, 8))
        prefix_sums = np.concatenate(
            [np.zeros(1, np.uint64), np.cumsum(mix64(blocks + remaining * GOLDEN))]
        )
        return np.diff(prefix_sums[segment_bounds(n_blocks)])


def split_words(texts: pa.Array) -> Words:
    """Split texts on ASCII whitespace: space and the characters from tab through carriage return."""
    data, bounds = flatten_bytes(texts)
    is_word_byte = (data != BLANK) & ((data < 9) | (data > 13))
    is_boundary = np.ones(len(data) + 1, bool)
    is_boundary[1:-1] = is_word_byte[1:] != is_word_byte[:-1]
    is_boundary[bounds] = True
    starts = np.flatnonzero(is_word_byte & is_boundary[:-1])
    return Words(
        data,
        starts,
        np.flatnonzero(is_word_byte & is_boundary[1:]) + 1,
        np.searchsorted(starts, bounds),
    )
