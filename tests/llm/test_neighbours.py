from __future__ import annotations

import math

import numpy as np
import pytest

from starsift.llm import neighbours
from starsift.llm.neighbours import (
    Codebook,
    MultiIndex,
    exact_neighbours,
    fit_codebook,
    measure_recall,
    nearest_neighbours,
    prepare_vectors,
)
from tests.llm.corpus import with_conflicting_columns
from tests.support import assert_same_rows, make_df, collect_sorted_rows


def make_usable_vectors(spark, rows):
    return prepare_vectors(
        with_conflicting_columns(
            make_df(spark, list(rows), "vec_id BIGINT, embedding ARRAY<DOUBLE>")
        )
    )


@pytest.mark.parametrize("radius", [0, 3, 4, 5, 11, 27, 64])
def test_probing_finds_all_codes_within_hamming_radius(radius):
    rng = np.random.default_rng(radius)
    codes = (
        np.packbits(rng.random((2000, 64)) < rng.random((2000, 1)) ** 2, axis=1)
        .view(np.uint64)
        .ravel()
    )
    index = MultiIndex(codes, radius)
    for code in codes[:30]:
        assert (
            index.within_radius(code).tolist()
            == np.flatnonzero(np.bitwise_count(codes ^ code) <= radius).tolist()
        )


def test_recall_against_brute_force_over_several_shards_and_blocks(spark, monkeypatch):
    monkeypatch.setattr(neighbours, "SHARD_ROWS", 1000)
    monkeypatch.setattr(neighbours, "BLOCK_ROWS", 60)
    matrix = np.random.default_rng(1).standard_normal((2500, 48))
    unit_vectors = matrix / np.linalg.norm(matrix, axis=1, keepdims=True)
    vectors_df = make_usable_vectors(spark, enumerate(matrix.tolist()))
    queries_df = vectors_df.filter("vec_id % 25 = 0")

    exact_df = exact_neighbours(vectors_df, queries_df)
    nearest_ids = {
        query_id: np.argsort(-unit_vectors @ unit_vectors[query_id])[1:6].tolist()
        for query_id in range(0, 2500, 25)
    }
    expected = [
        (q, rank, v, float(unit_vectors[q] @ unit_vectors[v]))
        for q, ids in nearest_ids.items()
        for rank, v in enumerate(ids, 1)
    ]
    assert_same_rows(collect_sorted_rows(exact_df), expected)

    approximate_df = nearest_neighbours(
        vectors_df, queries_df, fit_codebook(vectors_df, sample_rows=1000)
    )
    assert measure_recall(approximate_df, exact_df) >= 0.9
    assert all(
        row.score
        == pytest.approx(unit_vectors[row.query_id] @ unit_vectors[row.vec_id])
        for row in approximate_df.collect()
    )


def test_excludes_invalid_vectors_and_breaks_ties_by_smallest_id(spark):
    valid_rows = [
        (0, [1.0, 0.0]),
        (3, [3.0, 4.0]),
        (2, [3.0, 4.0]),
        (2, [3.0, 4.0]),
        (4, [-1e300, 0.0]),
        (4, [5.0, 5.0]),
    ]
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, math.nan],
        [1.0, math.inf],
        [1.0, 0.0, 0.0],
    ]
    vectors_df = make_usable_vectors(
        spark, [*valid_rows, *enumerate(invalid_vectors, 10), (None, [1.0, 0.0])]
    )
    codebook = fit_codebook(vectors_df)
    small_radius_codebook = Codebook(codebook.centre, codebook.projection, radius=16)
    neighbours_df = nearest_neighbours(
        vectors_df, vectors_df.filter("vec_id = 0"), small_radius_codebook
    )
    assert_same_rows(
        collect_sorted_rows(neighbours_df),
        [(0, 1, 2, 0.6), (0, 2, 3, 0.6), (0, 3, 4, -1.0)],
    )


def test_single_vector_has_no_neighbours(spark):
    vectors_df = make_usable_vectors(spark, [(0, [1.0, 2.0])])
    assert (
        nearest_neighbours(vectors_df, vectors_df, fit_codebook(vectors_df)).count()
        == 0
    )
