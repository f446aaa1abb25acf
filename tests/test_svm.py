from __future__ import annotations

import os
from collections import Counter

import numpy as np
import pytest

from starsift.classifiers import ConvergedSvm, LinearSvm
from starsift.classifiers.svm_solver import SvmProblem
from starsift.operators.features import select_hashed_features
from starsift.plans import training, tuning
from starsift.plans.scoring import score
from starsift.queries import inputs, svm
from starsift.sources.models import load_model
from tests import brute_force
from tests.brute_force import Features
from tests.support import make_examples, collect_sorted_rows


def verify_objective(weights_df, train: Features) -> float:
    """Check that the reported objective matches the value recomputed from the weights, and return it."""
    rows = sorted(weights_df.collect())
    assert [row.bucket for row in rows] == list(range(-1, 10_000))
    intercept = rows[0].weight
    weights = np.array([row.weight for row in rows[1:]])
    assert not weights[train.variance() == 0].any()
    (objective,) = {row.objective for row in rows}
    assert objective == pytest.approx(
        brute_force.svm_objective(train, weights, intercept), rel=1e-9
    )
    return objective


def test_five_iterations_beat_constant_baseline(spark, data):
    train = Features.of(brute_force.read_labelled_comments(data))
    best_constant_objective = 2 * min(train.labels.mean(), 1 - train.labels.mean())
    assert verify_objective(svm.svm_fit(spark, data), train) < best_constant_objective


@pytest.mark.parametrize(
    ("scale", "every"), [("sf0.1", 10), ("sf0.1", 57), ("sf0.01", 3), ("sf0.001", 57)]
)
def test_five_iterations_beat_constant_baseline_on_imbalanced_classes(
    spark, scale, every
):
    rows = brute_force.read_labelled_comments(
        os.path.join(os.environ["TEST_DATA_DIR"], scale)
    )
    negatives = [(row["words"], 0) for row in rows if row["classify"] == 0][::every]
    samples = negatives + [(row["words"], 1) for row in rows if row["classify"] == 1]
    assert LinearSvm().fit(make_examples(spark, samples)).objective < 0.9 * 2 * len(
        negatives
    ) / len(samples)


@pytest.mark.parametrize("margin", [-0.9, 0.0, 0.4])
def test_constant_model_evaluation_from_class_counts_matches_full_pass(
    five_comments, margin
):
    problem = SvmProblem(
        select_hashed_features(five_comments, 16, "label"), 16, reg_param=0.1
    )
    params = np.append(np.zeros(16), margin)
    point_from_counts = problem._point(
        params, 1.0, problem._constant_means(margin, 1.0)
    )
    for actual, expected in zip(
        point_from_counts, problem.evaluate(params, 1.0), strict=True
    ):
        assert actual == pytest.approx(expected)


def test_converged_fit_is_close_to_an_independent_lower_bound(spark, data):
    train = Features.of(brute_force.read_labelled_comments(data))
    objective = verify_objective(svm.svm_converged_fit(spark, data), train)
    assert 0 <= objective - brute_force.svm_lower_bound(train) <= 0.01


def test_training_trace_records_each_iteration_of_one_run(spark, odd_data):
    train, test = brute_force.build_holdout_features(odd_data)
    trace = sorted(svm.svm_training_trace(spark, odd_data).collect())
    assert [row.iteration for row in trace] == list(range(1, len(trace) + 1))
    assert [row.stop_reason for row in trace] == [None] * (len(trace) - 1) + [
        "within tolerance of the optimum"
    ]
    assert all(
        next_row.objective <= row.objective for row, next_row in zip(trace, trace[1:])
    )
    lower_bound = brute_force.svm_lower_bound(train)
    assert all(
        row.objective - row.optimality_gap <= lower_bound <= row.objective
        for row in trace
    )

    model = LinearSvm().fit(inputs.split_holdout(spark, odd_data).train)
    assert (model.iterations, model.stop_reason) == (5, "iteration limit")
    assert trace[4].objective == pytest.approx(
        brute_force.svm_objective(train, model.coefficients, model.intercept)
    )
    assert (
        trace[4].n_correct
        == ((test.times(model.coefficients) + model.intercept > 0) == test.labels).sum()
    )


def test_holdout_margins_match_saved_model(spark, odd_data, tmp_path):
    result = training.train_collection(
        spark, inputs.source(odd_data, inputs.TRAIN), tmp_path, LinearSvm()
    )
    model, (_, test) = load_model(
        spark, tmp_path / "model"
    ), brute_force.build_holdout_features(odd_data)
    expected_margins = dict(
        zip(test.ids, test.times(model.coefficients) + model.intercept)
    )
    predictions = result.predictions.collect()
    assert {row.doc_id: row.margin for row in predictions} == pytest.approx(
        expected_margins
    )
    assert all(row.prediction == (row.margin > 0) for row in predictions)
    assert "max_iter=5, reg_param=0.1" in result.metrics.first().settings


def test_holdout_and_sweep_accuracy_is_comparable_to_naive_bayes(spark, shop_data):
    train, test = brute_force.build_holdout_features(shop_data)
    sweep_results = {
        (row.max_iter, row.reg_param): row
        for row in svm.svm_sweep(spark, shop_data).collect()
    }
    assert set(sweep_results) == {(5, 0.1), (10, 0.1), (10, 0.01)}
    for row in sweep_results.values():
        assert (row.n_train, row.n_test) == (len(train.ids), len(test.ids))
        assert row.accuracy >= brute_force.naive_bayes_accuracy(train, test) - 0.05
    assert (
        svm.svm_holdout(spark, shop_data).filter("label = prediction").count()
        == sweep_results[5, 0.1].n_correct
    )


@pytest.mark.parametrize(
    ("scale", "least_accuracy"), [("sf0.01", 0.91), ("sf0.1", 0.92)]
)
def test_holdout_accuracy_on_long_documents(spark, scale, least_accuracy):
    data_dir = os.path.join(os.environ["TEST_DATA_DIR"], scale)
    model = LinearSvm().fit(inputs.split_document_holdout(spark, data_dir).train)
    test = Features.of(
        brute_force.split(brute_force.read_labelled_documents(data_dir))[1],
        idf=model.idf,
    )
    accuracy = np.mean(
        (test.times(model.coefficients) + model.intercept > 0) == test.labels
    )
    assert svm.svm_holdout_documents(spark, data_dir).first()[:2] == (
        len(test.ids),
        accuracy,
    )
    assert accuracy >= least_accuracy


def test_sweep_saves_model_for_each_hyperparameter_combination(
    spark, odd_data, tmp_path
):
    tuning.svm_sweep(inputs.split_holdout(spark, odd_data), tmp_path)
    models = [load_model(spark, model_dir) for model_dir in tmp_path.iterdir()]
    assert {(model.max_iter, model.reg_param) for model in models} == {
        (5, 0.1),
        (10, 0.1),
        (10, 0.01),
    }


def test_balanced_holdout(spark, shop_data):
    rated_rows = [
        row
        for row in brute_force.read(shop_data, "rated_comments")
        if row["classify"] is not None
    ]
    train, test = brute_force.split(
        [
            row | {"classify": row["classify"] == 5}
            for row in rated_rows
            if row["classify"] <= 5
        ]
    )
    minority_count = min(Counter(row["classify"] for row in train).values())
    train.sort(key=lambda row: brute_force.digest(row["doc_id"]))
    balanced_train = Features.of(
        [
            row
            for label in (0, 1)
            for row in [row for row in train if row["classify"] == label][
                :minority_count
            ]
        ]
    )

    rows = sorted(svm.svm_balanced_holdout(spark, shop_data).collect())
    test_class_counts = Counter(row["classify"] for row in test)
    assert [row[:3] for row in rows] == [
        (label, minority_count, test_class_counts[label]) for label in (0, 1)
    ]
    baseline_accuracy = brute_force.naive_bayes_accuracy(
        balanced_train, Features.of(test, idf=balanced_train.idf)
    )
    assert sum(row.n_correct for row in rows) / len(test) >= baseline_accuracy - 0.05


def test_save_load_round_trip_preserves_margins(spark, data):
    rows = svm.svm_train_save_score(spark, data).collect()
    assert {row.doc_id for row in rows} == {
        row["doc_id"]
        for row in brute_force.read_labelled_comments(data, "test_comments")
    }
    assert all(
        row.margin == row.margin_before and row.prediction == (row.margin > 0)
        for row in rows
    )


def test_reloaded_model_accuracy_is_comparable_to_naive_bayes_on_test_set(
    spark, shop_data
):
    train = Features.of(brute_force.read_labelled_comments(shop_data))
    test = Features.of(
        brute_force.read_labelled_comments(shop_data, "test_comments"), idf=train.idf
    )
    n_correct = (
        svm.svm_train_save_score(spark, shop_data).filter("label = prediction").count()
    )
    assert (
        n_correct / len(test.ids)
        >= brute_force.naive_bayes_accuracy(train, test) - 0.05
    )


@pytest.mark.parametrize("classifier", [LinearSvm(), ConvergedSvm()])
def test_fit_handles_single_class_and_rejects_invalid_labels(spark, classifier):
    for label in (0.0, 1.0):
        comments_df = make_examples(spark, [("good", label), ("bad", label)])
        assert (
            collect_sorted_rows(
                score(comments_df, classifier.fit(comments_df), ["prediction"])
            )
            == [(label,)] * 2
        )
    with pytest.raises(ValueError, match="labels 0 and 1"):
        classifier.fit(make_examples(spark, [("good", 5), ("bad", 1)]))


def test_converges_when_all_documents_are_identical(spark):
    model = ConvergedSvm(width=16).fit(
        make_examples(spark, [("same", 1)] * 3 + [("same", 0)])
    )
    assert not model.coefficients.any()
    assert 0.5 <= model.objective <= 0.51
