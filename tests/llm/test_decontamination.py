from __future__ import annotations

import random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from starsift.llm import frames
from starsift.llm.cgk import CgkEmbedding
from starsift.llm.decontamination import (
    ItemIndex,
    EditTolerance,
    drop_contaminated,
    find_leaks,
)
from starsift.llm.edit_distance import closest_passage
from tests.llm.corpus import (
    BLANK_TEXTS,
    assert_preserves_input_columns,
    collect_by_id,
    make_documents,
    generate_text,
    with_conflicting_columns,
)
from tests.support import make_df

BENCHMARK_ITEMS = [
    (n, generate_text(f"item{n}", count))
    for n, count in enumerate([6, 9, 14, 20, 30, 45, 80, 200])
]


def make_benchmark(spark, rows=BENCHMARK_ITEMS):
    return with_conflicting_columns(make_df(spark, rows, "item_id BIGINT, text STRING"))


def compute_edit_distances(pattern: str, text: str, free_start: bool) -> list[int]:
    """Return the last row of the edit distance dynamic programming (DP) table."""
    row = [0 if free_start else end for end in range(len(text) + 1)]
    for pattern_char in pattern:
        prev_row, row = row, [row[0] + 1]
        for end, text_char in enumerate(text):
            row.append(
                min(
                    prev_row[end] + (pattern_char != text_char),
                    prev_row[end + 1] + 1,
                    row[end] + 1,
                )
            )
    return row


def inject_typos(text: str, edits: int, rng: random.Random) -> str:
    """Return a copy of ``text`` with random deletions, substitutions and insertions."""
    for pos in sorted(rng.sample(range(len(text)), edits), reverse=True):
        text = text[:pos] + rng.choice(["", "x", "x" + text[pos]]) + text[pos + 1 :]
    return text


@given(
    st.text("abc", min_size=1, max_size=20),
    st.text("abc", max_size=40),
    st.integers(0, 6),
)
@settings(deadline=None, max_examples=300)
def test_closest_passage_matches_full_dp_table(pattern, text, max_edits):
    min_distance = min(compute_edit_distances(pattern, text, True))
    match = closest_passage(pattern, text, max_edits)
    if min_distance > max_edits:
        assert match is None
    else:
        assert (
            match[0]
            == min_distance
            == compute_edit_distances(pattern, text[match[1] : match[2]], False)[-1]
        )


def test_cgk_keys_match_iff_sampled_embeddings_match():
    rng = np.random.default_rng(1)
    cgk = CgkEmbedding(12, 3, rng)
    windows = rng.integers(3, size=(12, 300), dtype=np.uint8)

    def embed(window):
        pos, embedding = 0, []
        for moves in cgk.moves:
            embedding.append(int(window[pos]) if pos < len(window) else -1)
            pos += pos < len(window) and moves[window[pos]]
        return np.array(embedding)

    embeddings = np.array([embed(window) for window in windows.T])
    for positions, keys in zip(cgk.positions, cgk.keys(windows).T):
        samples = list(map(tuple, embeddings[:, positions]))
        assert len(set(zip(samples, keys))) == len(set(samples)) == len(set(keys))


@pytest.mark.parametrize("share", [0.05, 0.08, 0.1, EditTolerance().edit_share])
def test_finds_all_copies_within_edit_tolerance(share):
    tolerance, rng = EditTolerance(), random.Random(1)
    edited_items = [
        (item_id, inject_typos(text, int(len(text) * share), rng))
        for item_id, text in BENCHMARK_ITEMS * 60
    ]
    texts = [
        f"{generate_text(n, n % 17)} {copy} {generate_text(-n, n % 5)}"
        for n, (_, copy) in enumerate(edited_items)
    ]
    results = ItemIndex(BENCHMARK_ITEMS, tolerance).search(pa.array(texts))
    assert [[leak[1] for leak in leaks] for leaks in results] == [
        [item_id] for item_id, _ in edited_items
    ]


@pytest.mark.parametrize("item, text", BENCHMARK_ITEMS, ids=range(len(BENCHMARK_ITEMS)))
def test_evenly_spaced_edits_match_at_limit_but_not_above(item, text):
    max_edits = EditTolerance().max_edits(len(text))
    copies = []
    for edits in (max_edits, max_edits + 1):
        # Inject synthetic typos at evenly spaced positions.
        positions = set(np.linspace(0, len(text), edits + 2, dtype=int)[1:-1])
        copies.append(
            "".join("x" if pos in positions else char for pos, char in enumerate(text))
        )
    results = ItemIndex(BENCHMARK_ITEMS, EditTolerance()).search(pa.array(copies))
    assert results == [[(max_edits, item, 0, len(text))], []]


@pytest.mark.parametrize("share", [0, 0.15, 0.4])
@pytest.mark.parametrize("letters", ["aaaaaaab", "ab", "abcdefgh"])
def test_index_search_matches_full_dp_table(letters, share):
    tolerance = EditTolerance(share)
    rng = random.Random(2)

    def make_random_text(min_length, max_length):
        return "".join(rng.choices(letters, k=rng.randint(min_length, max_length)))

    items = [(item_id, make_random_text(24, 70)) for item_id in range(6)]
    copies = [
        inject_typos(text, tolerance.max_edits(len(text)) + extra_edits, rng)
        for _, text in items
        for extra_edits in (0, 0, 1)
    ]
    item_text = items[0][1]
    texts = [
        *copies,
        *(make_random_text(0, 30) + copy + make_random_text(0, 30) for copy in copies),
        item_text[:15],
        item_text[15:],
        "",
        "a" * 200,
    ]
    for text, leaks in zip(texts, ItemIndex(items, tolerance).search(pa.array(texts))):
        min_distances = {
            item_id: min(compute_edit_distances(pattern, text, True))
            for item_id, pattern in items
        }
        expected = {
            item_id: min_distances[item_id]
            for item_id, pattern in items
            if min_distances[item_id] <= tolerance.max_edits(len(pattern))
        }
        assert {
            item_id: edits for edits, item_id, *_ in sorted(leaks, reverse=True)
        } == expected


def test_verbatim_copies_are_found_at_every_offset():
    cases = [
        (item_id, text, offset)
        for item_id, text in BENCHMARK_ITEMS
        for offset in range(100)
    ]
    results = ItemIndex(BENCHMARK_ITEMS, EditTolerance()).search(
        pa.array(["😀" + "q" * offset + text for _, text, offset in cases])
    )
    assert results == [
        [(0, item_id, offset + 1, offset + 1 + len(text))]
        for item_id, text, offset in cases
    ]


@pytest.mark.parametrize("block_chars", [500_000, 1500])
def test_reports_spans_only_for_contaminated_documents(spark, block_chars):
    item_text = BENCHMARK_ITEMS[4][1]
    long_text = generate_text("long", 400_000)
    reformatted_text = item_text.upper().replace(" ", ",\n ")
    texts = [
        f"{long_text} {item_text}",
        reformatted_text,
        item_text[:100] + "x" + item_text[100:],
        f"{item_text} {generate_text(1, 200)} {BENCHMARK_ITEMS[1][1]}",
    ]
    clean_texts = [
        item_text[: len(item_text) // 2],
        generate_text(2, 500),
        "tiny",
        *BLANK_TEXTS,
    ]
    edge_case_items = [BENCHMARK_ITEMS[4], (50, None), (51, "tiny"), (52, "?" * 40)]
    docs_df = make_documents(spark, enumerate(texts + clean_texts))
    leaks = collect_by_id(
        find_leaks(
            docs_df,
            make_benchmark(spark, BENCHMARK_ITEMS + edge_case_items),
            block_chars=block_chars,
        ),
        "leaks",
    )
    assert leaks.pop(0) == [(0, 4, len(long_text) + 1, len(texts[0]))]
    assert leaks.pop(1) == [(0, 4, 0, len(reformatted_text))]
    assert leaks.pop(2) == [(1, 4, 0, len(item_text) + 1)]
    assert [leak.item_id for leak in leaks.pop(3)] == [1, 4]
    assert list(leaks.values()) == [[]] * len(clean_texts)


@pytest.mark.parametrize("block_chars", [500_000, 90])
def test_finds_short_items_and_logs_skipped_generic_count(spark, caplog, block_chars):
    # The questions and the typo are synthetic test data.
    short_items = [
        "请问世界上最高的山峰位于哪两个国家之间呢",
        "Who wrote Hamlet?",
        "Name  -----  the  -----  moon",
        "守株待兔",
    ]
    generic_items = ["yes", "of the", "你好", "?" * 40]
    texts = [
        f"题目{short_items[0]}答案",
        "So, WHO wrote hamlet",
        "name the moon",
        "他在守株待兔吗",
        "who wrote hamlot",
    ]
    docs_df = make_documents(
        spark, enumerate([*texts, "yes, 你好, who wrote of the moon?"])
    )
    benchmark_df = make_benchmark(
        spark, list(enumerate([*short_items, *generic_items, "", None]))
    )
    assert collect_by_id(
        find_leaks(docs_df, benchmark_df, block_chars=block_chars), "leaks"
    ) == {
        0: [(0, 0, 2, 22)],
        1: [(0, 1, 4, 20)],
        2: [(0, 2, 0, 13)],
        3: [(0, 3, 2, 6)],
        4: [(1, 1, 0, 16)],
        5: [],
    }
    assert "Benchmark items skipped as too generic to show a leak: 4" in caplog.messages


def test_multi_block_benchmark_stages_matches_without_text(spark, monkeypatch):
    staged_schemas = []
    original_staged = frames.staged
    monkeypatch.setattr(
        frames,
        "staged",
        lambda df: staged_schemas.append(df.schema.simpleString())
        or original_staged(df),
    )
    items = BENCHMARK_ITEMS[2:5]
    text = f" {generate_text(1, 100)} ".join(item_text for _, item_text in items)
    docs_df = make_documents(
        spark,
        [(1, text), (1, text), (None, text), (2, generate_text(2, 50)), (3, None)],
    )
    leaks_df = find_leaks(docs_df, make_benchmark(spark, items), block_chars=1)
    assert sorted(row[0] for row in leaks_df.select("leaks.item_id").collect()) == [
        [],
        [],
        *[[2, 3, 4]] * 3,
    ]
    assert_preserves_input_columns(leaks_df, "leaks")
    _benchmark_schema, *match_schemas = staged_schemas
    assert match_schemas and not any("string" in schema for schema in match_schemas)


def test_drop_contaminated_handles_null_and_duplicate_ids_and_preserves_columns(spark):
    docs_df = make_documents(
        spark,
        [
            (1, "clean"),
            (1, "clean"),
            (None, None),
            (None, BENCHMARK_ITEMS[3][1]),
            (1, BENCHMARK_ITEMS[3][1]),
        ],
    )
    clean_df = drop_contaminated(
        docs_df, make_benchmark(spark, [(None, BENCHMARK_ITEMS[3][1])])
    )
    assert sorted(str(row.text) for row in clean_df.collect()) == [
        "None",
        "clean",
        "clean",
    ]
    assert_preserves_input_columns(clean_df)
    assert drop_contaminated(docs_df, make_benchmark(spark, [])).count() == 5
