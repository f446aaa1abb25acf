from __future__ import annotations

from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from starsift.llm.language import (
    fit_languages,
    identify_language,
    packed_letter_vectors,
    trigram_profiles,
)
from tests.llm.corpus import (
    BLANK_TEXTS,
    SYLLABLES,
    assert_preserves_input_columns,
    collect_by_id,
    make_documents,
    generate_text,
    with_conflicting_columns,
)
from tests.support import make_df

TRAINING = [
    (generate_text(n, 60, language), language)
    for n in range(10)
    for language in SYLLABLES
]


def make_labelled_df(spark, rows, partitions=2):
    return with_conflicting_columns(
        make_df(spark, rows, "text STRING, lang STRING", partitions)
    )


@pytest.fixture(scope="module")
def model(spark):
    return fit_languages(
        make_labelled_df(
            spark, [*TRAINING, (None, "void"), ("123", "void"), ("words", None)]
        )
    )


def test_trigram_profile_is_weighted_sum_of_rotated_letter_vector_products():
    def get_rotated_vector(char, rotations):
        return np.roll(
            1 - 2.0 * np.unpackbits(packed_letter_vectors(np.array([ord(char)]), 128)),
            8 * rotations,
        )

    text = " abab äb "
    trigrams = Counter(zip(text, text[1:], text[2:]))
    expected = sum(
        round(16 * n**0.5)
        * get_rotated_vector(a, 2)
        * get_rotated_vector(b, 1)
        * get_rotated_vector(c, 0)
        for (a, b, c), n in trigrams.items()
    )
    assert trigram_profiles(pa.array(["other", "AbaB, 12 Äb!", None]), 128)[
        1:
    ].tolist() == [expected.tolist(), [0] * 128]


def test_identifies_language_of_unseen_texts(spark, model):
    expected = dict(enumerate(list(SYLLABLES) * 20))
    docs_df = make_documents(
        spark,
        (
            (n, generate_text(100 + n, 5, language).upper())
            for n, language in expected.items()
        ),
    )
    assert model.languages == tuple(sorted(SYLLABLES))
    assert collect_by_id(identify_language(docs_df, model), "lang_pred") == expected


def test_prediction_uses_full_text_of_long_document(spark, model):
    text = f"{generate_text(1, 3000, 'north')} {generate_text(2, 100_000, 'south')}"
    assert (
        identify_language(make_documents(spark, [(1, text)]), model).first().lang_pred
        == "south"
    )


def test_texts_without_letters_are_preserved_as_undetermined(spark, model):
    rows = [(None, text) for text in [*BLANK_TEXTS, "12 + 3 = 😀", None]]
    predictions_df = identify_language(make_documents(spark, rows), model)
    assert [(row.lang_pred, row.score) for row in predictions_df.collect()] == [
        ("und", 0)
    ] * len(rows)
    assert_preserves_input_columns(predictions_df, "lang_pred", "score")


def test_unknown_script_gets_known_language_with_low_score(spark, model):
    row = identify_language(
        make_documents(spark, [(1, "αυτό είναι ένα άλλο αλφάβητο")]), model
    ).first()
    assert row.lang_pred in model.languages and 0 <= row.score < 0.07


def test_training_does_not_depend_on_partitions(spark, model):
    assert np.array_equal(
        fit_languages(make_labelled_df(spark, TRAINING, 5)).prototypes, model.prototypes
    )


def test_ties_break_alphabetically_and_empty_model_predicts_und(spark):
    docs_df = make_documents(spark, [(1, "same")])
    tied_labels_df = make_labelled_df(spark, [("same", "b"), ("same", "a")])
    assert (
        identify_language(docs_df, fit_languages(tied_labels_df)).first().lang_pred
        == "a"
    )
    assert (
        identify_language(docs_df, fit_languages(make_labelled_df(spark, [])))
        .first()
        .lang_pred
        == "und"
    )
    with pytest.raises(ValueError, match="more than 1 languages"):
        fit_languages(tied_labels_df, max_languages=1)
