from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
import pytest

from starsift.llm.toxicity import fit_toxicity, present_buckets, score_toxicity
from tests.llm.corpus import (
    BLANK_TEXTS,
    assert_preserves_input_columns,
    collect_by_id,
    make_documents,
    generate_text,
    with_conflicting_columns,
)
from tests.support import make_df

# The insults are made up for the test.
INSULTS = ["grobnitz", "fwumpish", "zeddlock"]
TOXIC = [
    f"{generate_text(n, 20)} {INSULTS[n % 3]} {generate_text(-n, 10)}"
    for n in range(1, 61)
]
CLEAN = [generate_text(n, 30) for n in range(100, 400)]


def make_labelled_df(spark, rows):
    return with_conflicting_columns(make_df(spark, rows, "text STRING, label INT"))


@pytest.fixture(scope="module")
def model(spark):
    invalid_rows = [(TOXIC[0], None), (TOXIC[1], 7)]
    return fit_toxicity(
        make_labelled_df(
            spark,
            [(t, 1) for t in TOXIC] + [(t, 0) for t in [*CLEAN, None]] + invalid_rows,
        )
    )


def test_log_ratios_match_naive_bayes(model):
    toxic, clean = (
        present_buckets(pa.array(texts), model.orders)[1] for texts in (TOXIC, CLEAN)
    )
    for bucket, ratio in zip(model.buckets, model.ratios):
        smoothing = 0.1 / len(toxic)
        frequencies = [
            np.mean(buckets == bucket) + smoothing for buckets in (toxic, clean)
        ]
        assert ratio == pytest.approx(math.log(frequencies[0] / frequencies[1]))


def test_classifies_unseen_texts_regardless_of_length_or_spelling(spark, model):
    toxic = [
        f"{generate_text(900, 100_000)} grobnitz",
        "FWUMPISH!!!",
        f"{generate_text(901, 30)} zeddlocks",
    ]
    clean = [
        generate_text(902, 100_000),
        generate_text(903, 30),
        generate_text(904, 30, "east"),
        *BLANK_TEXTS,
    ]
    scores = collect_by_id(
        score_toxicity(make_documents(spark, enumerate(toxic + clean)), model), "score"
    )
    assert [scores[n] >= 0.7 for n in range(len(scores))] == [True] * len(toxic) + [
        False
    ] * len(clean)
    assert all(0 <= score <= 1 for score in scores.values())


def test_preserves_duplicate_and_null_ids_and_scores_identical_texts_equally(
    spark, model
):
    scored = score_toxicity(
        make_documents(spark, [(1, TOXIC[0]), (1, TOXIC[0]), (None, TOXIC[0])]), model
    )
    assert [row["count"] for row in scored.groupBy("score").count().collect()] == [3]
    assert_preserves_input_columns(scored, "score")


@pytest.mark.parametrize(
    ("rows", "share"),
    [
        ([], 1 / 2),
        ([("some text", 0)] * 2, 1 / 4),
        ([(None, 1), ("", 1), ("some text", 0)], 3 / 5),
    ],
)
def test_score_falls_back_to_smoothed_prior_without_evidence(spark, rows, share):
    scored = score_toxicity(
        make_documents(spark, [(1, "some text")]),
        fit_toxicity(make_labelled_df(spark, rows)),
    )
    assert scored.first().score == pytest.approx(share)
