from __future__ import annotations

import os
import random
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from starsift.llm import tokens
from starsift.llm.packing import BestFitPacker, assemble_sequences, pack
from starsift.llm.tokens import CachingEncoder, tokenize_pieces
from tests.llm.corpus import (
    BLANK_TEXTS,
    make_documents,
    generate_text,
    with_conflicting_columns,
)
from tests.support import make_df

EDGE_CASE_TEXT = (
    "It's ΟΔΟΣ  é ́a\xa0b　c\x1cd\x85e 1234 😀 <|endoftext|>x İ ' s\x0bt\x00"
)


def tokenizer_file(name: str = "word_bpe_49k.json") -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def assert_contiguous_packing(rows, capacity: int) -> int:
    sequence_lengths = defaultdict(int)
    for row in sorted(rows, key=lambda row: row.offset):
        assert row.offset == sequence_lengths[row.sequence_id]
        sequence_lengths[row.sequence_id] += row.length
    assert max(sequence_lengths.values()) <= capacity
    return len(sequence_lengths)


@given(st.lists(st.integers(1, 20), max_size=80), st.integers(1, 5))
@settings(deadline=None)
def test_packer_selects_best_fit_bin_and_closes_fullest(lengths, open_bins):
    packer = BestFitPacker(20, open_bins)
    open_loads = []
    load_by_bin = defaultdict(int)
    for length in lengths:
        load = max((load for load in open_loads if load + length <= 20), default=0)
        if load or len(open_loads) == open_bins:
            open_loads.remove(load or max(open_loads))
        if load + length < 20:
            open_loads.append(load + length)
        bin_id, offset = packer.place(length)
        assert offset == load == load_by_bin[bin_id] and packer.n_open == len(
            open_loads
        )
        load_by_bin[bin_id] += length


def test_stream_packing_overhead_is_at_most_one_percent(spark):
    rng = random.Random(1)
    lengths = [min(int(rng.lognormvariate(6.5, 1)) + 1, 4096) for _ in range(9000)]
    rows = pack(
        make_df(spark, [(7, n) for n in lengths], "doc_id BIGINT, length BIGINT"),
        stream_pieces=2500,
    ).collect()
    assert sorted(row.length for row in rows) == sorted(lengths)
    assert assert_contiguous_packing(rows, 4096) <= 1.01 * sum(lengths) / 4096


def test_null_and_zero_lengths_get_no_offset_and_columns_are_preserved(spark):
    rows = pack(
        with_conflicting_columns(make_df(spark, [(None,), (0,), (3,)], "length INT")),
        capacity=3,
    ).collect()
    assert {(row.length, row.offset, row.stream, row.row) for row in rows} == {
        (length, offset, "mine", "mine")
        for length, offset in [(None, None), (0, None), (3, 0)]
    }
    with pytest.raises(ValueError, match="cannot go"):
        BestFitPacker(3, 1).place(4)


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_token_ids_round_trip_through_packed_sequences(spark, name):
    rows = [
        *enumerate(
            [EDGE_CASE_TEXT, generate_text(1, 9000), "a " * 63, "a " * 64, *BLANK_TEXTS]
        ),
        (None, "x"),
        (0, EDGE_CASE_TEXT),
    ]
    packed_df = pack(
        tokenize_pieces(
            make_documents(spark, rows), tokenizer_file(name), end_id=1, max_length=64
        ),
        64,
    )
    pieces = packed_df.collect()
    sequences = {
        row.sequence_id: np.frombuffer(row.ids, "<u4").tolist()
        for row in assemble_sequences(packed_df).collect()
    }
    actual = [
        (
            p.doc_id,
            p.piece,
            p.start,
            sequences[p.sequence_id][p.offset : p.offset + p.length],
        )
        for p in pieces
    ]

    tokenizer = Tokenizer.from_file(tokenizer_file(name))
    expected = []
    for doc_id, text in rows:
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids + [1]
        expected += [
            (doc_id, start // 64, start, ids[start : start + 64])
            for start in range(0, len(ids), 64)
        ]
    assert sorted(actual, key=str) == sorted(expected, key=str)
    assert_contiguous_packing(pieces, 64)


def test_word_caching_and_eviction_do_not_change_token_ids(monkeypatch):
    monkeypatch.setattr(tokens, "_REMEMBERED_WORDS", 20)
    tokenizer = Tokenizer.from_file(tokenizer_file())
    rng = random.Random(1)
    encoder = CachingEncoder(tokenizer.to_str())
    assert encoder.by_word
    for _ in range(200):
        parts = [*EDGE_CASE_TEXT, *EDGE_CASE_TEXT.split(), *" ,.'s"]
        texts = ["".join(rng.choices(parts, k=rng.randrange(30))) for _ in range(3)]
        ids, offsets = encoder.encode(pa.array(["before", *texts])[1:])
        expected = [
            tokenizer.encode(text, add_special_tokens=False).ids for text in texts
        ]
        assert [
            ids[start:end].tolist() for start, end in zip(offsets, offsets[1:])
        ] == expected
        assert len(encoder.remembered) < 70
