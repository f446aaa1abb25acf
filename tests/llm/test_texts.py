"""Check the array helpers against plain Python reference implementations."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from starsift.llm.arrays import InvertedIndex, mix64, sliding_argmin, window_hashes
from starsift.llm.texts import chunks, normalize_texts, split_words

TEXTS = st.lists(
    st.none() | st.text("aB1é İß😀\t\n\x0b\x00\xa0.-", max_size=30),
    min_size=1,
    max_size=6,
)


def make_sliced_array(texts: list) -> pa.Array:
    return pa.array(["before", None, *texts, "after"], pa.string())[2:-1]


@given(TEXTS)
@settings(deadline=None)
def test_words_are_split_on_ascii_whitespace_and_hashed_by_content(texts):
    words = split_words(make_sliced_array(texts))
    word_bytes = [
        words.data[start:end].tobytes() for start, end in zip(words.starts, words.ends)
    ]
    assert [word_bytes[a:b] for a, b in zip(words.bounds, words.bounds[1:])] == [
        (t or "").encode().split() for t in texts
    ]
    assert (
        len(set(zip(word_bytes, words.hashes())))
        == len(set(word_bytes))
        == len(set(words.hashes()))
    )


@given(TEXTS)
@settings(deadline=None)
def test_normalization_preserves_words_and_original_offsets(texts):
    normalized = normalize_texts(make_sliced_array(texts))
    for row, text in enumerate(texts):
        reference = "".join(
            char.lower()[0] if char.isalnum() else " " for char in text or ""
        )
        start, end = normalized.bounds[row : row + 2]
        assert normalized.text(start, end) == " " + "".join(
            f"{word} " for word in reference.split()
        )
        if reference.strip():
            span = (len(reference) - len(reference.lstrip()), len(reference.rstrip()))
            assert normalized.original_span(row, start + 1, end - 2) == span


@given(st.lists(st.integers(0, 3), max_size=40), st.integers(1, 14))
@settings(deadline=None)
def test_sliding_windows(values, width):
    windows = [
        tuple(values[start : start + width]) for start in range(len(values) - width + 1)
    ]
    expected_argmins = [
        start + window.index(min(window)) for start, window in enumerate(windows)
    ]
    assert (
        sliding_argmin(np.array(values, np.uint32), width).tolist() == expected_argmins
    )
    hashes = window_hashes(mix64(np.array(values, int)), width)
    assert (
        len(set(zip(windows, hashes, strict=True)))
        == len(set(windows))
        == len(set(hashes))
    )


def test_chunks_cover_all_rows_within_size_limits():
    texts = pa.array(["aaaa", None, "bbbb", "c" * 50, "", "d", "e", "f"])
    assert [(rows.start, rows.stop) for rows in chunks(texts, 8, 3)] == [
        (0, 3),
        (3, 4),
        (4, 7),
        (7, 8),
    ]


def test_inverted_index_returns_all_matching_pairs():
    index = InvertedIndex(np.array([7, 2**32 - 2, 7, 0], np.uint32))
    assert list(zip(*index.find(np.array([1, 7, 2**32 - 1, 0], np.uint32)))) == [
        (1, 0),
        (1, 2),
        (3, 3),
    ]
