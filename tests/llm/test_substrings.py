from __future__ import annotations

import random

import numpy as np
import pyarrow as pa
import pytest

from starsift.llm.substrings import Level, remove_repeats
from tests.llm.corpus import (
    BLANK_TEXTS,
    assert_preserves_input_columns,
    make_documents,
    generate_text,
    words,
)
from tests.support import sort_rows, collect_sorted_rows


def brute_force(rows: list[tuple], window: int) -> list[tuple]:
    tokenized_docs = [(doc_id, (text or "").encode().split()) for doc_id, text in rows]
    min_doc_id_by_ngram = {}
    result = []
    for doc_id, tokens in sorted(row for row in tokenized_docs if row[0] is not None):
        for start in range(len(tokens) - window + 1):
            min_doc_id_by_ngram.setdefault(
                tuple(tokens[start : start + window]), doc_id
            )
    for doc_id, tokens in tokenized_docs:
        removed_positions = set()
        for start in range(len(tokens) - window + 1):
            if (
                doc_id is not None
                and min_doc_id_by_ngram[tuple(tokens[start : start + window])] < doc_id
            ):
                removed_positions.update(range(start, start + window))
        kept_text = b" ".join(
            word for pos, word in enumerate(tokens) if pos not in removed_positions
        )
        result.append((doc_id, len(tokens), len(removed_positions), kept_text.decode()))
    return sort_rows(result)


def run_substring_dedup(spark, rows, partitions: int = 2, **kwargs) -> list[tuple]:
    result_df = remove_repeats(make_documents(spark, rows, partitions), **kwargs)
    return collect_sorted_rows(
        result_df.select("doc_id", "n_words", "n_removed", "kept_text")
    )


def test_matches_brute_force_for_varied_passage_lengths_and_edge_case_rows(spark):
    shared_words = words("shared", 120)
    repeated_text = generate_text("own", 60)
    long_text = generate_text("long", 90_000)
    texts = [
        " ".join(shared_words),
        f"{repeated_text} {repeated_text}",
        "la " * 200,
        "la\n" * 50,
        "LA " * 50,
        *BLANK_TEXTS,
    ]
    texts += [
        f"{generate_text(n, n % 7)} {'\t'.join(shared_words[n % 9 :][:n])}\r\n{generate_text(-n, n % 3)}"
        for n in range(45, 58)
    ]
    texts += [
        f"{long_text} {texts[0]}",
        f"{' '.join(shared_words[:55])} x\xa0y {' '.join(shared_words[60:])}",
    ]
    rows = [
        *enumerate(texts, -1),
        (0, repeated_text),
        (99, texts[0]),
        (99, texts[0]),
        (99, generate_text(5, 70)),
        (None, texts[0]),
    ]
    assert run_substring_dedup(spark, rows) == brute_force(rows, 50)


@pytest.mark.parametrize(("window", "levels"), [(9, 4), (8, 1)])
def test_matches_brute_force_for_two_word_vocabulary(spark, window, levels):
    rng = random.Random(window)
    rows = [(n, " ".join(rng.choices("ab", k=rng.randrange(40)))) for n in range(40)]
    assert run_substring_dedup(
        spark, rows, window=window, levels=levels
    ) == brute_force(rows, window)


def test_finds_duplicates_within_and_across_batches(spark):
    rng = random.Random(3)
    passages = [
        *(generate_text(n, 55) for n in range(12)),
        "tra la " * 40,
        "la tra " * 25,
    ]
    rows = [
        (n, f"{generate_text(-n, n % 5)} {rng.choice(passages)} {passages[0]}")
        for n in rng.sample(range(99), 40)
    ]
    assert run_substring_dedup(spark, rows, partitions=7) == brute_force(rows, 50)


def test_document_spanning_two_batches_counts_as_first_occurrence(spark):
    passage = words("split", 60)
    first_batch = [(1, " ".join(passage[:45])), (2, " ".join(passage))]
    second_batch = [(1, " ".join(passage))]
    result_df = remove_repeats(
        make_documents(spark, first_batch, 1).union(
            make_documents(spark, second_batch, 2)
        )
    )
    assert collect_sorted_rows(result_df.select("doc_id", "n_removed")) == [
        (1, 0),
        (1, 0),
        (2, 60),
    ]


@pytest.mark.parametrize("level", [Level(13, 25), Level(50, 50)])
@pytest.mark.parametrize("ids", [range(300), [7] * 300])
def test_shared_passage_is_deduplicated_per_batch_before_shuffle(level, ids):
    texts = [
        f"{generate_text(n, 20)} {generate_text('common', 80)} {'tra la ' * 90}"
        for n in ids
    ]
    passages = pa.record_batch(
        {"doc_id": list(ids), "text_key": list(ids), "start": [0] * 300, "text": texts}
    )
    hashes = level.to_shuffle(passages)["hash"].to_numpy()
    assert len(np.unique(hashes)) == len(hashes) > 0


def test_preserves_text_and_columns_without_duplicate_candidates(spark):
    result_df = remove_repeats(
        make_documents(spark, [(1, generate_text(1, 80)), (2, generate_text(2, 80))])
    )
    assert [
        (row.removed, row.kept_text == row.text) for row in result_df.collect()
    ] == [([], True)] * 2
    assert_preserves_input_columns(
        result_df, "n_words", "n_removed", "removed", "kept_text"
    )
