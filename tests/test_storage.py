from __future__ import annotations

import json
from dataclasses import replace
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.errors import PySparkException

from starsift import session
from starsift.classifiers import DecisionTree, LinearSvm, NaiveBayes
from starsift.operators import quality
from starsift.operators.features import WidthMismatchError
from starsift.operators.labels import labelled
from starsift.operators.ranking import latest_per_key
from starsift.plans.scoring import score, score_collection, prediction_columns
from starsift.plans.training import train_collection
from starsift.queries import inputs
from starsift.sources.comments import WORDS_SCHEMA, Source, read_comments
from starsift.sources.models import (
    MissingModelError,
    load_model,
    load_models,
    save_model,
)
from starsift.sources.tables import MergedTable, MissingTableError, Table
from tests.support import make_df, collect_sorted_rows, settings


def test_failed_write_leaves_table_unchanged(spark, tmp_path):
    (tmp_path / "notes.txt").write_text("not ours")
    table = Table(spark, tmp_path)
    table.replace(spark.range(3))
    failing_df = spark.range(100).selectExpr(
        "if(id < 99, id, raise_error('stop')) AS id"
    )
    for write in (table.replace, lambda df: table.append(df, "late")):
        with pytest.raises(PySparkException, match="stop"):
            write(failing_df)
        assert table.read().count() == 3
    for _ in range(2):
        table.append(spark.range(2), "late")
    assert table.read().count() == 5
    assert table.replace(spark.range(1)).count() == table.read().count() == 1
    assert (tmp_path / "notes.txt").exists()


def test_pointer_file_tracks_current_snapshot_and_corruption_is_tolerated(
    spark, tmp_path
):
    table = Table(spark, tmp_path)
    for n_rows in (3, 2):
        table.replace(spark.range(n_rows))
    snapshot_dir = tmp_path / json.loads((tmp_path / "_CURRENT").read_text())["full"]
    assert spark.read.parquet(str(snapshot_dir)).count() == 2
    # Simulate a corrupt pointer file; this truncation is contrived for the test.
    (tmp_path / "_CURRENT").write_text('{"fu')
    table.append(spark.range(4))
    assert table.read().count() == 6


def test_missing_table_reads_as_empty_only_with_schema(spark, tmp_path):
    assert Table(spark, tmp_path / "new", "id BIGINT").read().count() == 0
    with pytest.raises(MissingTableError):
        Table(spark, tmp_path / "new").read()
    with pytest.raises(ValueError, match="batch name"):
        Table(spark, tmp_path).append(spark.range(1), "../elsewhere")


def test_compaction_interval_grows_and_appends_stay_idempotent(spark, tmp_path):
    table = Table(spark, tmp_path, "id BIGINT")
    table.compact_if_due(max_parts=2)
    for batch_id in sorted([*range(9)] * 2):
        table.append(
            spark.range(batch_id, batch_id + 2, numPartitions=1), str(batch_id)
        )
        table.compact_if_due(max_parts=2)
    assert sorted(path.name for path in tmp_path.glob("*-full")) == [
        "00000004-full",
        "00000010-full",
    ]
    assert len(table.folders()) == 2
    assert sorted(row.id for row in table.read().collect()) == sorted(
        [*range(9), *range(1, 10)]
    )


def test_merged_table_compacts_without_changing_rows(spark, tmp_path):
    schema = "key INT, version INT"
    table = MergedTable(
        spark,
        tmp_path,
        schema,
        lambda df: latest_per_key(df, "key", ["version"]),
        max_parts=2,
    )
    for batch_id, rows in enumerate(
        [[(1, 5), (2, 1)], [(1, 3)], [(2, 2), (3, 1)], [(3, 0)]]
    ):
        table.upsert(make_df(spark, rows, schema), str(batch_id))
    assert [Path(path).name for path in table.folders()] == [
        "00000004-full",
        "00000005-part-3",
    ]
    assert collect_sorted_rows(table.read()) == [(1, 5), (2, 2), (3, 1)]

    with pytest.raises(ValueError, match="compact"):
        Source(str(tmp_path)).read(spark)
    table.compact()
    assert collect_sorted_rows(Source(str(tmp_path)).read(spark)) == [
        (1, 5),
        (2, 2),
        (3, 1),
    ]


@pytest.mark.parametrize(
    "classifier",
    [NaiveBayes(64), NaiveBayes(n_features=2), LinearSvm(64), DecisionTree(64)],
)
def test_save_overwrites_previous_model_and_reload_preserves_scores(
    spark, five_comments, four_comments, tmp_path, classifier
):
    save_model(spark, NaiveBayes(8).fit(four_comments), tmp_path)
    model = classifier.fit(five_comments)
    save_model(spark, model, tmp_path)
    reloaded = load_model(spark, tmp_path, width=classifier.width)
    columns = ["doc_id", *prediction_columns(model)]
    assert collect_sorted_rows(
        score(four_comments, reloaded, columns)
    ) == collect_sorted_rows(score(four_comments, model, columns))


def test_load_model_raises_descriptive_errors(spark, tiny_data, tmp_path):
    models_path = inputs.location(tiny_data, inputs.SVM_MODELS)
    with pytest.raises(MissingModelError, match="no saved model"):
        load_model(spark, tmp_path / "nowhere")
    with pytest.raises(MissingModelError, match="no model named 'svm_other'"):
        load_model(spark, models_path, "svm_other")
    with pytest.raises(MissingModelError, match="several models"):
        load_model(spark, models_path)
    with pytest.raises(WidthMismatchError, match="width 100000"):
        load_model(spark, models_path, "svm_wide", width=10_000)


def test_model_table_is_loaded_in_batches(spark, tiny_data):
    models = load_models(
        spark, inputs.location(tiny_data, inputs.SVM_MODELS), at_once=2
    )
    widths = {name: model.width for name, model in models}
    assert widths == {"svm_plain": 10_000, "svm_tuned": 10_000, "svm_wide": 100_000}


def test_json_source_supports_custom_field_names(spark, tmp_path):
    (tmp_path / "comments.json").write_text(
        '{"_id":"a1","words":["好"],"stars":5}\n{"_id":"b2","stars":4.5}', "utf-8"
    )
    comments_df = read_comments(
        spark, Source(str(tmp_path), "json", {"mode": "FAILFAST"}, "_id", "stars")
    )
    assert collect_sorted_rows(comments_df.select("doc_id", "words", "classify")) == [
        ("a1", ["好"], 5.0),
        ("b2", None, 4.5),
    ]


@pytest.mark.parametrize(
    ("schema", "complaint"),
    [
        (
            "classify INT",
            "'words' of shop must be a list of strings, but it is missing",
        ),
        ("words STRING, classify INT", "has type string"),
        ("words ARRAY<INT>, classify INT", "has type array<int>"),
        (
            "words ARRAY<STRING>",
            "'classify' of shop must be a number, but it is missing",
        ),
        ("words ARRAY<STRING>, classify BOOLEAN", "has type boolean"),
    ],
)
def test_profile_rejects_invalid_schemas(spark, schema, complaint):
    with pytest.raises(quality.UnusableCollectionError, match=complaint):
        quality.profile(make_df(spark, [], schema), "shop", [0, 1])


def write_comments(
    spark, path, labels, label_type: str = "INT", file_format: str = "parquet"
) -> Source:
    rows = [
        (doc_id, ["good" if label else "bad"], label)
        for doc_id, label in enumerate(labels)
    ]
    comments_df = make_df(
        spark, rows, f"doc_id INT, words ARRAY<STRING>, classify {label_type}"
    )
    comments_df.write.save(str(path), file_format)
    return Source(path, file_format)


@pytest.mark.parametrize(
    "label_type", ["TINYINT", "INT", "BIGINT", "FLOAT", "DOUBLE", "DECIMAL(3, 1)"]
)
def test_training_accepts_any_numeric_label_type(spark, tmp_path, label_type):
    comments_df = read_comments(
        spark, write_comments(spark, tmp_path / "comments", [0, 1, 1], label_type)
    )
    assert NaiveBayes(8).fit(labelled(comments_df)).n_rows == (1, 2)


@pytest.mark.parametrize("file_format", ["parquet", "json"])
def test_missing_column_fails_job_before_writing_output(
    spark, tiny_data, tmp_path, file_format
):
    source = write_comments(
        spark, tmp_path / "comments", [0, 1], file_format=file_format
    )
    with pytest.raises(
        quality.UnusableCollectionError, match="'stars' of .* is missing"
    ):
        train_collection(
            spark, replace(source, label_field="stars"), tmp_path / "out", NaiveBayes()
        )
    source.read(spark).drop("words").write.save(str(tmp_path / "wordless"), file_format)
    invalid_source = Source(tmp_path / "wordless", file_format)
    models_path = inputs.location(tiny_data, inputs.NB_MODELS)
    with pytest.raises(
        quality.UnusableCollectionError, match="'words' of .* is missing"
    ):
        score_collection(
            spark, invalid_source, models_path, tmp_path / "out", "nb_plain"
        )
    assert not (tmp_path / "out").exists()


@pytest.mark.parametrize("classifier", [NaiveBayes(8), LinearSvm(8), DecisionTree(8)])
def test_empty_training_set_does_not_overwrite_saved_model(
    spark, five_comments, tmp_path, classifier
):
    save_model(spark, NaiveBayes(8).fit(five_comments), tmp_path / "model")
    with pytest.raises(ValueError, match="no usable training rows"):
        train_collection(
            spark,
            write_comments(spark, tmp_path / "comments", [None, 7]),
            tmp_path,
            classifier,
        )
    assert load_model(spark, tmp_path / "model").n_train == 5


def test_stream_rejects_result_table_and_reports_snapshot_path(
    spark, five_comments, tmp_path
):
    Table(spark, tmp_path).replace(five_comments)
    with pytest.raises(ValueError, match="result table.*00000001-full"):
        Source(tmp_path).stream(spark, WORDS_SCHEMA)


def test_intermediate_results_are_staged_in_shared_folder(spark):
    stub_session = SimpleNamespace(
        conf={session.SHARED_FOLDER_SETTING: "hdfs://shared/work"}, sparkContext=None
    )
    assert session.shared_folder(stub_session) == "hdfs://shared/work"
    shared_dir = session.shared_folder(spark).removeprefix("file:")
    assert all(
        shared_dir in path for path in session.staged(spark.range(3)).inputFiles()
    )


def test_cache_persists_until_outermost_context_exits_and_can_be_disabled(spark):
    df = spark.range(7)
    with session.cached(df):
        with session.cached(df.select("id")):
            pass
        assert df.storageLevel.useMemory
    assert not df.storageLevel.useMemory
    with settings(spark, {session.CACHE_LEVEL_SETTING: "NONE"}), session.cached(df):
        assert not df.storageLevel.useMemory


def test_cluster_requires_shared_folder_setting():
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match=session.SHARED_FOLDER_SETTING):
        session.shared_folder(cluster_session)
