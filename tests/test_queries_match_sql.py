"""Compare each job that has an exact result with an independent DuckDB SQL reference query."""

from __future__ import annotations

from concurrent.futures import Future, ThreadPoolExecutor

import pytest

from starsift.plans import tuning, validation
from starsift.queries import (
    features_sql,
    loading_sql,
    naive_bayes_sql,
    sampling_sql,
    scoring_sql,
    validation_sql,
    words_sql,
)
from starsift.queries.catalog import discover_queries
from tests.support import assert_matches_sql

JOBS = discover_queries()
SQL = {
    name: getattr(module, name.upper())
    for name in JOBS
    for module in (
        loading_sql,
        words_sql,
        sampling_sql,
        features_sql,
        naive_bayes_sql,
        validation_sql,
        scoring_sql,
    )
    if hasattr(module, name.upper())
}

# Jobs that need edge-case handling for single-label or empty input.
SINGLE_LABEL_JOBS = (
    "balanced_examples",
    "class_counts",
    "chisq_scores",
    "nb_holdout",
    "nb_predict",
    "nb_balanced_holdout",
    "nb_selected_batch_score",
    "auc_by_score",
    "svm_roc_curve",
    "retrain_promote_score",
)
EMPTY_INPUT_JOBS = (
    "load_export",
    "validate_collections",
    "word_ranking",
    "train_test_split",
    "idf_weights",
    "hash_collisions",
    "nb_holdout",
    "nb_cross_validation",
    "nb_star_metrics",
    "selector_size_sweep",
    "auc_by_score",
    "saved_model_ranking",
    "score_backfill",
    "stream_nb_fit",
    "stream_export_train",
    "stream_svm_upsert",
    "nb_star_probabilities",
    "retrain_promote_score",
)
JOBS_BY_DATASET = {
    "shop_data": SQL,
    "odd_data": SQL,
    "one_label_data": SINGLE_LABEL_JOBS,
    "empty_data": EMPTY_INPUT_JOBS,
}


@pytest.fixture(scope="module")
def comparisons(request, spark) -> dict[tuple[str, str], Future]:
    """Return a future for each selected test case. Cases run concurrently because one leaves most cores idle."""

    def assert_job_matches_sql(name: str, data_dir: str) -> None:
        assert_matches_sql(JOBS[name](spark, data_dir), SQL[name], data_dir)

    selected_params = (
        item.callspec.params
        for item in request.session.items
        if item.function is test_result
    )
    cases = [(params["tables"], params["name"]) for params in selected_params]
    with ThreadPoolExecutor(4) as pool:
        return {
            (tables, name): pool.submit(
                assert_job_matches_sql, name, request.getfixturevalue(tables)
            )
            for tables, name in cases
        }


@pytest.mark.parametrize(
    ("tables", "name"),
    [(dataset, name) for dataset, names in JOBS_BY_DATASET.items() for name in names],
)
def test_result(comparisons, tables, name):
    comparisons[tables, name].result()


def test_jobs_leave_no_persisted_rdds(spark, comparisons):
    assert not spark.sparkContext._jsc.getPersistentRDDs()


@pytest.mark.parametrize(
    ("module", "name"),
    [(tuning, "nb_width_smoothing_grid"), (validation, "saved_model_ranking")],
)
def test_multi_pass_model_evaluation_matches_sql(
    spark, odd_data, monkeypatch, module, name
):
    monkeypatch.setattr(module, "MODELS_PER_PASS", 4)
    assert_matches_sql(JOBS[name](spark, odd_data), SQL[name], odd_data)
