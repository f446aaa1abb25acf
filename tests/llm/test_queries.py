"""Tests for the built-in corpus jobs and the pipeline, using shared datasets and test-specific tables."""

from __future__ import annotations

import hashlib
import os
import subprocess
import sys
import zlib
from pathlib import Path

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from starsift.llm import queries, queries_sql
from starsift.llm.__main__ import main
from starsift.llm.frames import materialize_frame
from starsift.session import run_concurrently
from tests.llm.corpus import (
    BLANK_TEXTS,
    collect_by_id,
    generate_text,
    with_conflicting_columns,
    write_tables,
)
from tests.support import assert_matches_sql, connect, make_df, collect_sorted_rows

JOBS = {
    queries.toxicity_scores: "doc_id:bigint,held_out:boolean,score:double,predicted:int",
    queries.benchmark_leaks: "doc_id:bigint,contaminated:boolean,n_leaks:bigint,item_id:bigint",
    queries.embedding_neighbours: "query_id:bigint,rank:int,vec_id:bigint,score:double",
    queries.license_report: "doc_id:bigint,n_matches:bigint,license_ids:string,coverage:double,spans:string",
    queries.packed_sequences: "doc_id:bigint,piece:int,start:bigint,length:bigint,ids_crc32:bigint,sequence_id:bigint",
    queries.document_languages: "doc_id:bigint,held_out:boolean,lang_pred:string,score:double",
    queries.duplicate_groups: "doc_id:bigint,n_shingles:bigint,component_id:bigint,kept:boolean",
    queries.secret_spans: "doc_id:bigint,n_assign:bigint,n_access:bigint,n_hex:bigint,base_sha256:string,spans:string",
    queries.repeated_passages: "doc_id:bigint,n_words:bigint,n_removed:bigint,kept_sha256:string",
    queries.document_shards: "doc_id:bigint,size:bigint,text_crc32:bigint,law:string,shard:int,slot:bigint",
    corpus_pipeline.run: "doc_id:bigint,piece:int,start:bigint,length:bigint,ids:binary",
}


def test_empty_tables_return_empty_results_with_expected_schema(spark, tmp_path):
    data_dir = write_tables(tmp_path)

    def check_job(job):
        result_df = job(spark, data_dir)
        assert (
            result_df.schema.simpleString().startswith(f"struct<{JOBS[job]}")
            and not result_df.collect()
        ), job

    run_concurrently(spark, check_job, JOBS)


@pytest.mark.parametrize("job", [queries.duplicate_groups, queries.repeated_passages])
def test_exact_jobs_match_reference_sql(spark, shop_data, job):
    assert_matches_sql(
        job(spark, shop_data), getattr(queries_sql, job.__name__.upper()), shop_data
    )


def test_language_accuracy_on_held_out_documents(spark, shop_data):
    docs_df = queries.read_table(spark, shop_data, "documents")
    eval_df = (
        queries.document_languages(spark, shop_data)
        .filter("held_out")
        .join(docs_df, "doc_id")
    )
    assert (
        eval_df.agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0]
        >= 0.99
    )


def test_toxicity_recall_and_false_positive_rate_on_held_out_documents(spark):
    data_dir = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    labels_df = queries.read_table(spark, data_dir, "labels")
    eval_df = (
        queries.toxicity_scores(spark, data_dir)
        .filter("held_out")
        .join(labels_df, "doc_id")
    )
    positive_rate_by_label = dict(eval_df.groupBy("toxic").avg("predicted").collect())
    assert positive_rate_by_label[1] >= 0.8 and positive_rate_by_label[0] <= 0.01


def test_training_labels_are_bounded_and_never_held_out(spark):
    rows = [(n, toxic) for n in range(3000) for toxic in (0, n % 2, None)]
    labels_df = make_df(spark, rows, "doc_id BIGINT, toxic INT")
    eligible_labels = {
        n: n % 2 for n in range(3000) if zlib.crc32(str(n).encode()) % 3 != 1
    }
    assert (
        collect_by_id(queries.training_labels(labels_df, 6000), "label")
        == eligible_labels
    )
    sampled_labels = collect_by_id(queries.training_labels(labels_df, 1000), "label")
    assert (
        400 < len(sampled_labels) < 600
        and sampled_labels.items() <= eligible_labels.items()
    )


def test_leak_and_license_reports_match_sql_text_search(spark, shop_data):
    sql = connect(shop_data).sql
    contaminated_ids = sql(
        "SELECT DISTINCT doc_id FROM documents d JOIN benchmark b ON contains(d.text, b.text)"
    ).fetchall()
    licensed_ids = sql(
        "SELECT doc_id FROM documents WHERE regexp_matches(text, '(?i)license|rights reserved')"
    ).fetchall()
    matched_df = queries.benchmark_leaks(spark, shop_data).filter("contaminated")
    assert contaminated_ids and sorted(matched_df.select("doc_id").collect()) == sorted(
        contaminated_ids
    )
    matched_df = queries.license_report(spark, shop_data).filter("n_matches > 0")
    assert licensed_ids and sorted(matched_df.select("doc_id").collect()) == sorted(
        licensed_ids
    )


def test_secret_report_lists_model_matches_but_hashes_only_rule_matches(
    spark, tmp_path
):
    # Both credentials are fake test values.
    rows = [
        (1, "é token=abcdef q7Zp2LxV9mKd4RtYb3Wn"),
        (2, None),
        *((n, generate_text(n, 30)) for n in range(3, 60)),
    ]
    report_df = queries.secret_spans(
        spark, write_tables(tmp_path, documents=rows)
    ).filter("doc_id < 3")
    digests = [hashlib.sha256(spans).hexdigest() for spans in (b"assign:2:14", b"")]
    assert collect_sorted_rows(report_df) == [
        (1, 1, 0, 0, digests[0], "assign:2:14,random:15:35"),
        (2, 0, 0, 0, digests[1], ""),
    ]


def test_cli_writes_shard_manifest(spark, tmp_path, capsys):
    data_dir = write_tables(tmp_path, documents=[(1, "né"), (2, None)])
    main(["document_shards", "--data", data_dir, "--output", str(tmp_path / "out")])
    manifest_df = spark.read.parquet(capsys.readouterr().out.strip()).drop("shard")
    assert collect_sorted_rows(manifest_df) == [
        (1, 4, zlib.crc32("né".encode()), "rows", 0, None),
        (2, 1, 0, "rows", 0, None),
    ]


def test_each_pipeline_stage_changes_only_targeted_rows(spark, tmp_path):
    item_text = generate_text("item", 30)
    long_text = generate_text("long", 40_000)
    clean_rows = [
        (n, generate_text(n, 80, lang), lang, None, None)
        for n, lang in enumerate(["north", "south"] * 10)
    ]
    # The password is a fake test value.
    edge_cases = {
        30: clean_rows[0][1] + " kata",
        31: f"{generate_text(31, 50)} {item_text.title()}",
        32: f"{generate_text(32, 50)} password=hunter22",
        33: long_text,
        None: generate_text(34, 50),
        **dict(
            enumerate([*BLANK_TEXTS, "12345 !!!", "αυτό είναι ένα άλλο αλφάβητο"], 40)
        ),
    }
    rows = [
        *clean_rows,
        clean_rows[1],
        *((doc_id, text, None, "web", 0) for doc_id, text in edge_cases.items()),
    ]
    data_dir = write_tables(tmp_path, documents=rows, benchmark=[(1, item_text)])

    docs_df = with_conflicting_columns(queries.read_table(spark, data_dir, "documents"))
    expected_ids = [row[0] for row in rows]
    for (_, stage), dropped_ids in zip(
        corpus_pipeline.STAGES, [range(40, 45), [1, 30], [31], []]
    ):
        input_dtypes, docs_df = docs_df.dtypes, materialize_frame(
            stage(spark, docs_df, data_dir)
        )
        for doc_id in dropped_ids:
            expected_ids.remove(doc_id)
        assert docs_df.dtypes == input_dtypes
        assert sorted(
            (row.doc_id for row in docs_df.select("doc_id").collect()), key=str
        ) == sorted(expected_ids, key=str)
    redacted_text = f"{generate_text(32, 50)} [REDACTED]"
    assert collect_by_id(docs_df, "text") == {
        row[0]: row[1] for row in rows if row[0] in expected_ids
    } | {32: redacted_text}
    assert collect_by_id(docs_df, "n_chars")[32] == len(redacted_text)
    assert collect_by_id(
        corpus_pipeline.pack_sequences(spark, docs_df, data_dir), "piece"
    ).keys() == set(expected_ids)


def test_tasks_run_without_package_installed_on_workers(tiny_data, tmp_path):
    script = f"""
import sys
sys.path.insert(0, {str(Path(corpus_pipeline.__file__).parent)!r})
from pyspark.sql import SparkSession
from starsift.llm import queries
spark = SparkSession.builder.master("local[2]").config("spark.ui.enabled", "false").getOrCreate()
assert queries.license_report(spark, {tiny_data!r}).where("n_matches > 0").count()
"""
    environment = {
        name: value for name, value in os.environ.items() if name != "PYTHONPATH"
    }
    subprocess.run(
        [sys.executable, "-c", script],
        cwd=tmp_path,
        env=environment,
        check=True,
        timeout=300,
    )
