from __future__ import annotations

import pytest

from starsift.cli import main
from starsift.queries import inputs, scoring_sql, words_sql
from starsift.sources.tables import Table
from tests.support import assert_matches_sql


@pytest.fixture
def run(spark, tiny_data, tmp_path, capsys):
    """Run a CLI command, substituting the ``{data}`` and ``{out}`` directories, and return its stdout."""

    def run_command(line: str) -> str:
        main([arg.format(data=tiny_data, out=tmp_path) for arg in line.split()])
        return capsys.readouterr().out

    return run_command


def test_end_to_end_from_raw_export_to_predictions(spark, run, tiny_data, tmp_path):
    run("load-export --source {data}/comment_export.parquet --output {out}/loaded")
    stdout = run(
        "train --source {out}/loaded/comments --label-field label --classifier svm --width 500 --output {out}/svm"
    )
    assert (
        "LinearSvm(width=500, max_iter=5, reg_param=0.1)" in stdout and "auc" in stdout
    )
    assert "weighted_precision" in run(
        "evaluate --source {data}/test_comments.parquet --model {out}/svm/model"
    )
    run(
        "score --source {data}/new_comments.parquet --model {out}/svm/model --output {out}/scored"
    )
    assert (
        Table(spark, tmp_path / "scored").read().count()
        == inputs.read_table(spark, tiny_data, inputs.NEW).count()
    )


def test_builtin_query_and_stream_match_sql(spark, run, tiny_data, tmp_path):
    run("query product_sentiment --data {data} --output {out}/products")
    assert_matches_sql(
        Table(spark, tmp_path / "products").read(),
        scoring_sql.PRODUCT_SENTIMENT,
        tiny_data,
    )
    run(
        "stream word-report --source {data}/rated_comments.parquet --output {out}/words"
    )
    assert_matches_sql(
        Table(spark, tmp_path / "words/report").read(), words_sql.WORD_REPORT, tiny_data
    )


@pytest.mark.parametrize(
    ("line", "expected"),
    [
        ("check --source {data}/rated_comments.parquet --labels stars", "stray_labels"),
        (
            "word-report --source {data}/rated_comments.parquet --top 3 --output {out}",
            "word_rank",
        ),
        (
            "split --source {data}/train_comments.parquet --train-share 1 --output {out}",
            "|train|  500|",
        ),
        (
            "featurize --source {data}/rated_comments.parquet --labels top-rating --balanced --output {out}",
            "label",
        ),
        (
            "update-model --source {data}/train_comments.parquet --batch monday --output {out}",
            "[monday]",
        ),
        (
            "train --source {data}/train_comments.parquet --test-source {data}/test_comments.parquet"
            " --classifier tree --max-depth 2 --batch-idf --output {out}",
            "max_depth=2",
        ),
        (
            "train --source {data}/rated_comments.parquet --labels stars"
            " --classifier tree --indexed --max-depth 1 --output {out}",
            "max_bins=32",
        ),
        (
            "backfill --source {data}/new_comments.parquet --model {data}/svm_models.parquet"
            " --model-name svm_plain --idf-from {data}/train_comments.parquet --output {out}",
            "2025-02",
        ),
        (
            "upsert --source {data}/comment_feed.parquet --feed --model {data}/nb_models.parquet"
            " --model-name nb_plain --idf-from {data}/train_comments.parquet --output {out}",
            "revision",
        ),
        (
            "explain --source {data}/new_comments.parquet --model {data}/svm_models.parquet"
            " --model-name svm_plain --output {out}",
            "contribution",
        ),
        (
            "export-model --model {data}/svm_models.parquet --model-name svm_plain"
            " --idf-from {data}/train_comments.parquet --output {out}",
            "folder",
        ),
    ],
)
def test_command(run, line, expected):
    assert expected in run(line)


@pytest.mark.parametrize(
    ("line", "complaint"),
    [
        (
            "score --source {data}/new_comments.parquet --model {out}/none --output {out}",
            "no saved model",
        ),
        (
            "train --source {data}/rated_comments.parquet --labels stars --balanced --output {out}",
            "0 and 1",
        ),
        (
            "train --source {data}/train_comments.parquet --max-depth 3 --output {out}",
            "nb has no setting max_depth",
        ),
    ],
)
def test_invalid_arguments_exit_with_clear_error_message(run, capsys, line, complaint):
    with pytest.raises(SystemExit, match="1"):
        run(line)
    assert complaint in capsys.readouterr().err
