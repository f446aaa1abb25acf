"""Failure recovery tests: a restarted job must produce the same rows as an uninterrupted run."""

from __future__ import annotations

import os
from contextlib import contextmanager
from dataclasses import replace

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from starsift.classifiers import ConvergedSvm, NaiveBayes
from starsift.plans import backfill, incremental, promotion, scoring, upsert
from starsift.queries import (
    inputs,
    loading_sql,
    naive_bayes_sql,
    scoring_sql,
    validation_sql,
    words_sql,
)
from starsift.queries.inputs import EXPORT, FEED, NEW, RATED, TEST, TRAIN
from starsift.session import SESSION_SETTINGS
from starsift.sources import files
from starsift.sources.comments import FEED_SCHEMA, Source
from starsift.sources.models import load_model, save_model
from starsift.sources.tables import Table
from starsift.streaming.ingest import ExportLoader
from starsift.streaming.reports import DailyAccuracy, WordReport
from starsift.streaming.scoring import HistoryTracker, ProductTracker, RevisionScorer
from starsift.streaming.training import ExportTrainer, NaiveBayesTrainer
from tests.support import assert_matches_sql, make_df, collect_sorted_rows, settings


class SimulatedCrash(Exception):
    pass


@contextmanager
def stop_after_writes(n: int):
    """Simulate a crash immediately after ``n`` table writes have completed."""
    original_write = Table._write
    completed_writes = []

    def write_with_fault_injection(*args):
        completed_writes.append(original_write(*args))
        if len(completed_writes) == n:
            raise SimulatedCrash("stopped by the test")
        return completed_writes[-1]

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        (SimulatedCrash, StreamingQueryException), match="by the test"
    ):
        patch.setattr(Table, "_write", write_with_fault_injection)
        yield


@pytest.fixture
def run_interrupted(spark, odd_data, tmp_path):
    """Stream a shuffled table in three micro-batches, forcing a replay of the second after it has written output."""

    def run(job_cls, table_name: str, *job_args, writes_before_stop: int | None = None):
        arrow_table = pq.read_table(inputs.location(odd_data, table_name))
        indices_by_batch = np.array_split(
            np.random.default_rng(0).permutation(len(arrow_table)), 3
        )
        input_dir = tmp_path / "inbox"
        input_dir.mkdir()
        job = job_cls(
            spark,
            Source(str(input_dir), options={"maxFilesPerTrigger": "1"}),
            tmp_path / "out",
            *job_args,
        )
        for batch_id, row_indices in enumerate(indices_by_batch):
            pq.write_table(
                arrow_table.take(row_indices), input_dir / f"{batch_id}.parquet"
            )
            if batch_id == 1 and writes_before_stop:
                with stop_after_writes(writes_before_stop):
                    job.catch_up()
                continue
            job.catch_up()
            if batch_id == 1:
                for filename in ("1", ".1.crc"):
                    (tmp_path / "out/checkpoint/commits" / filename).unlink()
        return job

    return run


def load_model_with_idf(spark, data_dir: str, model_name: str):
    model = load_model(
        spark,
        inputs.location(data_dir, f"{model_name.partition('_')[0]}_models"),
        model_name,
    )
    return inputs.with_training_idf(spark, data_dir, model)


def test_export_loader_recovers_after_crash(run_interrupted, odd_data):
    job = run_interrupted(ExportLoader, EXPORT, writes_before_stop=1)
    loaded_df = job.result().selectExpr(
        "doc_id",
        "line_id",
        "label",
        "size(words) AS n_words",
        "concat_ws(' ', words) AS comment_text",
    )
    assert_matches_sql(loaded_df, loading_sql.LOAD_EXPORT, odd_data)
    assert_matches_sql(job.quarantine.read(), loading_sql.EXPORT_REJECTS, odd_data)


def test_word_report_recovers_with_disk_backed_state_store(
    spark, run_interrupted, odd_data
):
    with settings(
        spark,
        {key: value for key, value in SESSION_SETTINGS.items() if "stateStore" in key},
    ):
        job = run_interrupted(WordReport, RATED, writes_before_stop=1)
    assert_matches_sql(job.result(), words_sql.WORD_REPORT, odd_data)


def test_naive_bayes_trainer_recovers_after_crash(run_interrupted, odd_data):
    job = run_interrupted(NaiveBayesTrainer, TRAIN, writes_before_stop=1)
    assert_matches_sql(job.result(), naive_bayes_sql.NB_FIT, odd_data)


def test_export_trainer_recovers_after_crash(run_interrupted, odd_data):
    job = run_interrupted(ExportTrainer, EXPORT, writes_before_stop=2)
    assert_matches_sql(job.result(), naive_bayes_sql.STREAM_EXPORT_TRAIN, odd_data)
    assert_matches_sql(job.quarantine.read(), loading_sql.EXPORT_REJECTS, odd_data)


def write_stream_batches(
    input_dir, batches: list[list[dict]], **source_kwargs
) -> Source:
    """Write each batch to a Parquet file and return a source that reads one file per micro-batch."""
    input_dir.mkdir()
    for batch_id, rows in enumerate(batches):
        pq.write_table(pa.Table.from_pylist(rows), input_dir / f"{batch_id}.parquet")
        os.utime(input_dir / f"{batch_id}.parquet", (batch_id + 1, batch_id + 1))
    return Source(input_dir, options={"maxFilesPerTrigger": "1"}, **source_kwargs)


def test_unlabelled_update_retracts_previous_training_counts(spark, tmp_path):
    lines = [
        '{"doc_id":1,"words":["good"],"classify":1}',
        '{"doc_id":1,"words":["good"]}',
    ]
    source = write_stream_batches(
        tmp_path / "inbox",
        [[{"line_id": n, "json_line": line}] for n, line in enumerate(lines)],
    )
    assert (
        ExportTrainer(spark, source, tmp_path / "out", NaiveBayes(8)).catch_up().count()
        == 0
    )


def make_revision(doc_id, revision: int, word: str) -> dict:
    return {"_id": doc_id, "revision": revision, "product_id": 1, "words": [word]}


def test_feed_jobs_accept_string_ids_and_late_revisions_split_history_intervals(
    spark, five_comments, tmp_path
):
    model = NaiveBayes().fit(five_comments)
    output_dir = tmp_path / "out"
    first_batch = [
        make_revision("a", 1, "good"),
        make_revision("a", 9000, "good"),
        make_revision("a", 5000, "good"),
    ]
    late_batch = [
        make_revision("a", 4, "bad"),
        make_revision("a", 1, "good"),
        make_revision("b", 0, "bad"),
    ]
    feed = write_stream_batches(
        tmp_path / "feed", [first_batch, late_batch], id_field="_id"
    )
    collection = write_stream_batches(
        tmp_path / "new",
        [[make_revision(doc_id, 0, "good") for doc_id in "abc"]],
        id_field="_id",
    )

    job = HistoryTracker(spark, feed, output_dir / "history", model, collection)
    with stop_after_writes(3):
        job.catch_up()
    expected_history = [
        ("a", 0, 1, 1, False),
        ("a", 4, 4, 0, False),
        ("a", 5000, 9000, 1, True),
    ]
    assert collect_sorted_rows(job.catch_up()) == [
        *expected_history,
        ("b", 0, 0, 0, True),
        ("c", 0, 0, 1, True),
    ]
    assert collect_sorted_rows(job.tables.read().select("doc_id", "prediction")) == [
        ("a", 1),
        ("b", 0),
        ("c", 1),
    ]
    assert (
        RevisionScorer(spark, feed, output_dir / "scores", model)
        .catch_up()
        .filter("doc_id = 'a'")
        .count()
        == 4
    )
    assert ProductTracker(
        spark, feed, output_dir / "products", model
    ).catch_up().first()[:3] == (1, 2, 1)


def test_product_tracker_reads_and_lists_tables_only_on_startup_and_compaction(
    spark, five_comments, tmp_path, monkeypatch
):
    batches = [
        [make_revision(n, 1, "good"), make_revision(n // 2, n + 2, "bad")]
        for n in range(36)
    ]
    feed = write_stream_batches(tmp_path / "feed", batches, id_field="_id")
    model = NaiveBayes(64).fit(five_comments)
    job = ProductTracker(spark, feed, tmp_path / "out", model)
    batches_with_reads = set()

    def spy_on(func):
        def wrapper(*args):
            batches_with_reads.add(
                len(list(tmp_path.glob("out/checkpoint/commits/[0-9]*")))
            )
            return func(*args)

        return wrapper

    monkeypatch.setattr(Table, "read", spy_on(Table.read))
    monkeypatch.setattr(files, "matching", spy_on(files.matching))
    with settings(spark, {"spark.sql.streaming.internal.stateStore.partitions": "1"}):
        job.start().awaitTermination()
    # Batch 0 checks for existing tables, and batch 32 compacts them.
    assert batches_with_reads == {0, 32}
    assert job.result().first()[:3] == (1, 36, 18)


def test_stream_rejects_existing_output_without_checkpoint(
    spark, five_comments, odd_data, tmp_path
):
    incremental.merge_batch(five_comments, "0", tmp_path / "model")
    with pytest.raises(ValueError, match="no checkpoint"):
        NaiveBayesTrainer(spark, inputs.source(odd_data, TRAIN), tmp_path).start()


def test_daily_accuracy_recovers_after_crash(spark, run_interrupted, odd_data):
    job = run_interrupted(
        DailyAccuracy,
        TEST,
        load_model_with_idf(spark, odd_data, "nb_plain"),
        writes_before_stop=1,
    )
    assert_matches_sql(job.result(), validation_sql.STREAM_DAILY_ACCURACY, odd_data)


@pytest.mark.parametrize("writes_before_stop", [1, None])
def test_revision_scorer_recovers_after_crash(
    spark, run_interrupted, odd_data, writes_before_stop
):
    model = load_model_with_idf(spark, odd_data, "nb_balanced")
    job = run_interrupted(
        RevisionScorer, FEED, model, writes_before_stop=writes_before_stop
    )
    assert_matches_sql(job.result(), scoring_sql.STREAM_NB_SCORE, odd_data)


@pytest.mark.parametrize("writes_before_stop", [1, 2])
def test_product_tracker_recovers_after_crash(
    spark, run_interrupted, odd_data, writes_before_stop
):
    model = load_model_with_idf(spark, odd_data, "svm_wide")
    job = run_interrupted(
        ProductTracker, FEED, model, writes_before_stop=writes_before_stop
    )
    assert_matches_sql(job.result(), scoring_sql.STREAM_SVM_UPSERT, odd_data)
    latest_revision_sql = (
        "SELECT doc_id, max(revision) AS revision FROM comment_feed GROUP BY doc_id"
    )
    assert_matches_sql(
        job.predictions.read().select("doc_id", "revision"),
        latest_revision_sql,
        odd_data,
    )


def test_backfill_skips_completed_months_and_reprocesses_incomplete_months(
    spark, odd_data, tmp_path
):
    archive_df = inputs.comments(spark, odd_data, RATED)
    model = load_model_with_idf(spark, odd_data, "svm_tuned")
    # Crash after writing the model and two batches of monthly partitions.
    with stop_after_writes(3):
        backfill.score_by_month(archive_df, model, tmp_path, months_per_job=2)
    completed_dir, incomplete_dir = sorted(tmp_path.glob("predictions/*-part"))
    (incomplete_dir / "_SUCCESS").unlink()

    predictions_df = backfill.score_by_month(
        archive_df, model, tmp_path, months_per_job=3
    )
    assert_matches_sql(
        backfill.monthly_totals(predictions_df), scoring_sql.SCORE_BACKFILL, odd_data
    )
    for partition_dir in completed_dir.glob("posted_month=*"):
        assert list(tmp_path.glob(f"predictions/*/{partition_dir.name}")) == [
            partition_dir
        ]


def test_backfill_keeps_rows_with_boundary_and_null_timestamps(
    spark, five_comments, tmp_path
):
    month_by_timestamp = {
        "0001-01-01 00:00:00": "0001-01",
        "2024-02-29 23:59:59.999999": "2024-02",
        "2024-03-01 00:00:00": "2024-03",
        "+10000-01-01 00:00:00": "+10000-01",
        None: "unknown",
    }
    archive_df = make_df(
        spark, enumerate(month_by_timestamp), "doc_id BIGINT, time STRING"
    ).selectExpr(
        "doc_id", "cast(time AS TIMESTAMP_NTZ) AS posted_at", "array('good') AS words"
    )
    predictions_df = backfill.score_by_month(
        archive_df, NaiveBayes().fit(five_comments), tmp_path, months_per_job=3
    )
    assert collect_sorted_rows(predictions_df.select("doc_id", "posted_month")) == list(
        enumerate(month_by_timestamp.values())
    )


def test_backfill_does_not_run_extra_job_for_null_timestamps(
    spark, tiny_data, five_comments, tmp_path
):
    archive_df = inputs.comments(spark, tiny_data, RATED)
    predictions_df = backfill.score_by_month(
        archive_df, NaiveBayes().fit(five_comments), tmp_path
    )
    assert predictions_df.select("posted_month").distinct().count() == 13
    assert len(list(tmp_path.glob("predictions/*-part"))) == 2


def test_retrained_model_is_promoted_only_if_better(
    spark, tiny_data, five_comments, tmp_path
):
    train, validation, new = (
        inputs.source(tiny_data, table) for table in (TRAIN, TEST, NEW)
    )
    serving_dir = tmp_path / "service"
    output_dir = tmp_path / "predictions"
    save_model(spark, NaiveBayes().fit(five_comments), serving_dir)
    with pytest.raises(ValueError, match="'words' of .* is missing"):
        promotion.retrain_and_score(
            spark,
            train,
            validation,
            inputs.source(tiny_data, "labels"),
            serving_dir,
            output_dir,
        )
    assert load_model(spark, serving_dir).n_train == 5
    for winner in ("retrained", "current"):
        promotion.retrain_and_score(
            spark, train, validation, new, serving_dir, output_dir
        )
        assert collect_sorted_rows(
            Table(spark, output_dir).read().groupBy("winner").count()
        ) == [(winner, new.read(spark).count())]
        assert load_model(spark, serving_dir).n_train > 5


def test_training_is_unaffected_by_cache_eviction(spark, odd_data):
    examples_df = inputs.read_examples(spark, odd_data)
    classifier = ConvergedSvm(max_iter=3)
    objectives = []
    for model in classifier.iterate(examples_df):
        objectives.append(model.objective)
        for rdd in spark.sparkContext._jsc.getPersistentRDDs().values():
            rdd.unpersist(True)
    assert objectives == pytest.approx(
        [model.objective for model in classifier.iterate(examples_df)]
    )


def test_upsert_is_idempotent_and_handles_out_of_order_batches(
    spark, odd_data, tmp_path
):
    table = upsert.CurrentPredictions(
        spark, tmp_path, load_model_with_idf(spark, odd_data, "nb_plain")
    )
    table.start_from(inputs.comments(spark, odd_data, NEW))
    feed_df = inputs.source(odd_data, FEED).read(spark, FEED_SCHEMA)
    for predicates in (["revision > 1", "revision <= 1"], ["true"]):
        for predicate in predicates:
            table.merge(feed_df.filter(predicate))
        assert_matches_sql(table.read(), scoring_sql.PREDICTION_UPSERT, odd_data)


def test_score_collection_is_idempotent(spark, odd_data, tmp_path):
    args = (
        spark,
        inputs.source(odd_data, NEW),
        inputs.location(odd_data, inputs.NB_MODELS),
        tmp_path,
        "nb_plain",
    )
    first_run_rows = collect_sorted_rows(scoring.score_collection(*args))
    scoring.score_collection(*args)
    assert collect_sorted_rows(Table(spark, tmp_path).read()) == first_run_rows


def test_restart_requires_same_model_and_idf(spark, odd_data, tmp_path):
    model = load_model_with_idf(spark, odd_data, "nb_plain")
    feed = inputs.source(odd_data, FEED)
    with pytest.raises(ValueError, match="fixed IDF"):
        RevisionScorer(spark, feed, tmp_path, replace(model, idf=None))
    RevisionScorer(spark, feed, tmp_path, model)
    RevisionScorer(
        spark, feed, tmp_path, load_model_with_idf(spark, odd_data, "nb_plain")
    )
    with pytest.raises(ValueError, match="another model or IDF"):
        RevisionScorer(spark, feed, tmp_path, replace(model, idf=model.idf + 1))
