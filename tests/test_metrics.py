from __future__ import annotations

from collections import defaultdict

import numpy as np
import pytest
from pyspark.ml.evaluation import (
    BinaryClassificationEvaluator,
    MulticlassClassificationEvaluator,
)

from starsift.operators import metrics
from starsift.queries.scoring import approx_margin_quantiles
from starsift.queries.validation import approx_auc
from tests import brute_force
from tests.support import assert_same_rows, make_df, collect_sorted_rows

SCORED_SCHEMA = "label DOUBLE, score DOUBLE"


def make_noisy_scores(
    spread: float, decimals: int, centre: float = 0.0
) -> tuple[np.ndarray, np.ndarray]:
    rng = np.random.default_rng(3)
    labels = rng.integers(2, size=4_000).astype(float)
    return labels, (centre + spread * (labels + rng.normal(size=len(labels)))).round(
        decimals
    )


def test_summary_matches_mllib_with_a_class_that_is_never_predicted(spark):
    rng = np.random.default_rng(0)
    pairs = zip(
        rng.integers(0, 4, 300).astype(float), rng.integers(1, 5, 300).astype(float)
    )
    predictions = make_df(spark, pairs, "label DOUBLE, prediction DOUBLE")
    accuracy, precision = (
        MulticlassClassificationEvaluator(metricName=name).evaluate(predictions)
        for name in ("accuracy", "weightedPrecision")
    )
    assert_same_rows(
        collect_sorted_rows(metrics.summary(predictions)), [(300, accuracy, precision)]
    )
    assert_same_rows(
        collect_sorted_rows(metrics.accuracy(predictions)),
        [(300, round(300 * accuracy), accuracy, 1 - accuracy)],
    )


@pytest.mark.parametrize(
    ("spread", "decimals", "centre"),
    [(1, 0, 0), (3, 6, 0), (1e6, 2, 0), (1e-5, 6, 250)],
)
def test_exact_and_approx_auc_match_brute_force(spark, spread, decimals, centre):
    labels, scores = make_noisy_scores(spread, decimals, centre)
    scored = make_df(spark, zip(labels, scores), SCORED_SCHEMA)
    class_counts = (int(labels.sum()), int((1 - labels).sum()))
    auc = brute_force.auc(labels, scores)
    assert BinaryClassificationEvaluator(rawPredictionCol="score", numBins=0).evaluate(
        scored
    ) == pytest.approx(auc)
    assert_same_rows(
        collect_sorted_rows(metrics.area_under_roc(scored, "score")),
        [(*class_counts, auc)],
    )
    assert collect_sorted_rows(metrics.estimate_area_under_roc(scored, "score")) == [
        (*class_counts, pytest.approx(auc, abs=0.002))
    ]


@pytest.mark.parametrize(
    "rows", [[], [(1.0, 0.3), (1.0, 0.4)], [(0.0, None), (1.0, None)]]
)
def test_auc_is_null_unless_both_classes_have_scores(spark, rows):
    assert (
        metrics.area_under_roc(make_df(spark, rows, SCORED_SCHEMA), "score").first().auc
        is None
    )


def test_roc_curve_accumulates_counts_across_wide_score_range(spark):
    labels, scores = make_noisy_scores(1e5, -4)
    curve = metrics.roc_curve(
        make_df(spark, zip(labels, scores), SCORED_SCHEMA), "score"
    ).collect()
    assert len(curve) == len(set(scores))
    for row in curve:
        selected_labels = labels[scores * 100 >= row.cutoff]
        assert (row.tp, row.fp) == (selected_labels.sum(), (1 - selected_labels).sum())
        assert (row.tpr, row.cut_precision) == pytest.approx(
            (selected_labels.sum() / labels.sum(), selected_labels.mean())
        )


def test_approx_auc_of_saved_models_matches_brute_force(spark, data):
    rows = brute_force.read_labelled_comments(data, "test_comments")
    actual_by_model = {row.model_name: row for row in approx_auc(spark, data).collect()}
    for model in brute_force.read(data, "svm_models"):
        test = brute_force.Features.of(rows, len(model["coefficients"]))
        auc = brute_force.auc(
            test.labels, test.times(model["coefficients"]) + model["intercept"]
        )
        expected = (
            test.labels.sum(),
            (1 - test.labels).sum(),
            pytest.approx(auc, abs=0.002),
        )
        assert actual_by_model.pop(model["model_name"])[1:] == expected
    assert not actual_by_model


def test_approx_auc_lists_every_saved_model_on_empty_input(spark, empty_data):
    assert [row[1:] for row in collect_sorted_rows(approx_auc(spark, empty_data))] == [
        (0, 0, None)
    ] * 3


def test_daily_quantiles_are_within_rank_error_bound(spark, data):
    comments = brute_force.read(data, "new_comments")
    (model,) = (
        model
        for model in brute_force.read(data, "svm_models")
        if model["model_name"] == "svm_wide"
    )
    margins = (
        brute_force.Features.of(comments, 100_000).times(model["coefficients"])
        + model["intercept"]
    )
    margins_by_day = defaultdict(list)
    for comment, margin in zip(comments, margins):
        margins_by_day[comment["posted_at"] and comment["posted_at"].date()].append(
            margin
        )

    rows = approx_margin_quantiles(spark, data).collect()
    assert {row.posted_day: row.n for row in rows} == {
        day: len(day_margins) for day, day_margins in margins_by_day.items()
    }
    for row in rows:
        for quantile, estimate in [(0.1, row.p10), (0.5, row.p50), (0.9, row.p90)]:
            ranks = 1 + np.flatnonzero(
                np.isclose(np.sort(margins_by_day[row.posted_day]), estimate, rtol=1e-9)
            )
            assert np.abs(ranks - quantile * row.n).min() <= 0.001 * row.n + 1
