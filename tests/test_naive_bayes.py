from __future__ import annotations

import numpy as np
import pytest
from pyspark.ml import classification

from starsift.classifiers import NaiveBayes
from starsift.operators import features
from starsift.operators.sampling import Split
from starsift.plans import incremental, training
from starsift.plans.scoring import score
from starsift.queries import inputs
from starsift.queries.naive_bayes import nb_holdout_documents
from starsift.sources.models import load_model, save_model
from tests.support import assert_same_rows, make_examples, collect_sorted_rows


def test_scores_match_hand_computed_values(five_comments, four_comments):
    columns = ["doc_id", "score_0", "score_1", "probability_1", "prediction"]
    expected = [
        (6, -10.8282, -9.6583, 0.7631, 1),
        (7, -12.4102, -13.3285, 0.2853, 0),
        (8, -13.7484, -14.1725, 0.3955, 0),
        (9, -7.2316, -6.3412, 0.7090, 1),
    ]
    assert_same_rows(
        collect_sorted_rows(
            score(four_comments, NaiveBayes().fit(five_comments), columns)
        ),
        expected,
        2e-4,
    )


def test_batch_idf_makes_scores_depend_on_the_batch(five_comments, four_comments):
    scored_df = score(
        four_comments,
        NaiveBayes().fit(five_comments),
        ["doc_id", "probability_1"],
        batch_idf=True,
    )
    assert_same_rows(
        collect_sorted_rows(scored_df),
        [(6, 0.8096), (7, 0.2131), (8, 0.4348), (9, 0.7473)],
        3e-4,
    )


@pytest.mark.parametrize(("ranked_by", "auc"), [("margin", 1.0), ("score_1", 2 / 3)])
def test_metrics_match_hand_computed_values(
    five_comments, four_comments, tmp_path, ranked_by, auc
):
    result = training.train_and_test(
        NaiveBayes(), Split(five_comments, four_comments), tmp_path, auc_score=ranked_by
    )
    assert_same_rows(
        collect_sorted_rows(result.metrics),
        [(repr(NaiveBayes()), 5, 4, 0.75, 0.875, 0.25, auc)],
    )


def test_holdout_metrics_on_long_documents(spark, shop_data):
    assert_same_rows(
        collect_sorted_rows(nb_holdout_documents(spark, shop_data)),
        [(127, 0.976378, 0.977022)],
        1e-6,
    )


def test_parameters_match_mllib(spark, odd_data):
    features_df = features.select_hashed_features(
        inputs.read_examples(spark, odd_data), 500, "label"
    )
    model = NaiveBayes(500, smoothing=0.3).fit(features_df)
    expected = classification.NaiveBayes(smoothing=0.3).fit(
        features.with_weighted(features_df, model.idf)
    )
    np.testing.assert_allclose(model.log_priors, expected.pi.toArray())
    np.testing.assert_allclose(model.log_weights, expected.theta.toArray())


def test_predicts_original_labels_and_breaks_ties_by_smallest_label(spark):
    model = NaiveBayes().fit(make_examples(spark, [("good", 5), ("bad", 2)]))
    test_df = make_examples(spark, [("good", None), ("bad", None), (["", ""], None)])
    assert collect_sorted_rows(score(test_df, model, ["doc_id", "prediction"])) == [
        (1, 5.0),
        (2, 2.0),
        (3, 2.0),
    ]


@pytest.mark.parametrize("classes_per_pass", [2, 32])
def test_multiclass_predicts_string_labels_and_breaks_ties_by_most_frequent_class(
    spark, classes_per_pass
):
    samples = [
        ("un", "fr"),
        ("one", "en"),
        ("two", "en"),
        ("uno", "es"),
        ("dos", "es"),
        ("eins", "de"),
        ("一", "中文"),
    ]
    test_df = make_examples(spark, [*samples, (["", ""], "en")], label_type="STRING")
    train_df = make_examples(spark, samples, label_type="STRING")
    classifier = NaiveBayes(smoothing=0.01)
    predictions_df = classifier.classify_among_many(
        train_df, test_df, "label", classes_per_pass=classes_per_pass
    )
    assert collect_sorted_rows(predictions_df) == collect_sorted_rows(
        test_df.select("label", "label")
    )


def test_incremental_fit_matches_full_fit_and_skips_duplicate_batches(
    spark, five_comments, four_comments, tmp_path
):
    batches = {
        "positives": five_comments.filter("label = 1"),
        "negatives": five_comments.filter("label = 0"),
    }
    batches |= {"nothing": four_comments.limit(0), "later": four_comments}
    for name, batch_df in batches.items():
        assert incremental.merge_batch(batch_df, name, tmp_path)
    assert not incremental.merge_batch(batches["negatives"], "negatives", tmp_path)

    merged_model = load_model(spark, tmp_path)
    full_model = NaiveBayes().fit(five_comments.union(four_comments))
    for name in ("labels", "n_rows", "idf", "log_priors", "log_weights"):
        np.testing.assert_array_equal(
            getattr(merged_model, name), getattr(full_model, name)
        )


def test_incremental_fit_requires_saved_counts_and_matching_width(
    spark, five_comments, tmp_path
):
    incremental.merge_batch(five_comments, "first", tmp_path)
    with pytest.raises(features.WidthMismatchError):
        incremental.merge_batch(five_comments, "second", tmp_path, NaiveBayes(width=50))
    save_model(spark, NaiveBayes().fit(five_comments), tmp_path)
    with pytest.raises(ValueError, match="cannot be updated"):
        incremental.merge_batch(five_comments, "second", tmp_path)
