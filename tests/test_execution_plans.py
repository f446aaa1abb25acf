"""Check the physical plan properties that the jobs rely on at scale."""

from __future__ import annotations

import re

import pytest
from pyspark.sql import functions as F

from starsift.classifiers import DecisionTree, LinearSvm, NaiveBayes
from starsift.operators import counts, indexing, labels, sampling
from starsift.plans import exports, tuning
from starsift.plans.scoring import score
from starsift.plans.training import train_and_test
from starsift.queries import inputs
from starsift.queries.catalog import discover_queries
from starsift.session import SCAN_PARTITIONS_SETTING
from starsift.sources import export
from starsift.sources.comments import Source
from tests.support import physical_plan, settings

JOBS = discover_queries()


@pytest.mark.parametrize("classifier", [NaiveBayes(), LinearSvm(), DecisionTree()])
def test_scoring_is_single_jvm_pass_even_when_filtered(
    spark, tiny_data, five_comments, classifier
):
    scored = score(
        inputs.read_table(spark, tiny_data, inputs.NEW),
        classifier.fit(five_comments),
        ["doc_id", "prediction"],
    )
    plan = physical_plan(scored.filter("prediction = 1"))
    assert not re.search("Exchange|Join|Python|Arrow", plan)
    assert plan.count("split(") == 1
    assert "ReadSchema: struct<doc_id:bigint,words:array<string>>" in plan


def test_bucket_totals_partially_aggregate_before_single_shuffle(spark, tiny_data):
    plan = physical_plan(
        counts.bucket_totals(inputs.read_examples(spark, tiny_data), [10, 100], "label")
    )
    assert plan.count("Exchange") == plan.count("split(") == 1
    assert plan.index("Exchange") < plan.index("partial_count")
    assert "PushedFilters: [In(classify" in plan


def test_class_balancing_filters_without_shuffle(spark, tiny_data):
    rated = labels.labelled_by_top_rating(
        inputs.read_table(spark, tiny_data, inputs.RATED)
    )
    assert not re.search(
        "Exchange|Sort|Window|Join", physical_plan(sampling.balance_classes(rated))
    )


def test_top_words_by_product_applies_group_limit_before_shuffle(spark, tiny_data):
    plan = physical_plan(JOBS["top_words_by_product"](spark, tiny_data))
    assert re.search(
        r"Exchange hashpartitioning\(product_id#\w+, 8\).*\n.*WindowGroupLimit.*Partial",
        plan,
    )


def test_export_lines_are_parsed_once_for_fields_and_once_for_validity(
    spark, tiny_data
):
    plan = physical_plan(JOBS["export_rejects"](spark, tiny_data))
    assert (
        plan.count("from_json(StructField(doc_id")
        == plan.count("from_json(ArrayType")
        == 1
    )


@pytest.mark.parametrize(
    "name",
    [
        "tokenize_comments",
        "term_frequencies",
        "idf_weights",
        "tfidf_new_comments",
        "chisq_scores",
        "hash_collisions",
        "nb_star_metrics",
        "nb_learning_curve",
        "nb_width_smoothing_grid",
        "nb_telling_tokens",
    ],
)
def test_jobs_tokenize_once_without_cross_joins_or_python_udfs(spark, tiny_data, name):
    plan = physical_plan(JOBS[name](spark, tiny_data))
    assert plan.count("split(") == 1
    assert not re.search("Cartesian|NestedLoop|Python|Arrow", plan)


MULTI_PASS_JOBS = {
    "cross-validation": lambda df, _: tuning.cross_validate(df),
    "classifier comparison": lambda df, _: tuning.compare_classifiers(
        sampling.split(df)
    ),
    "selector sweep": lambda df, _: tuning.selector_size_sweep(sampling.split(df)),
    "examples": exports.write_examples,
    "batch IDF": lambda df, output_dir: train_and_test(
        NaiveBayes(), sampling.split(df), output_dir, batch_idf=True
    ).metrics,
}


@pytest.mark.parametrize("job", MULTI_PASS_JOBS)
def test_multi_pass_jobs_evaluate_words_once_per_comment(
    spark, tiny_data, tmp_path, job
):
    call_count = spark.sparkContext.accumulator(0)

    @F.udf("ARRAY<STRING>")
    def count_calls(words):
        call_count.add(1)
        return words

    examples = inputs.read_examples(spark, tiny_data)
    MULTI_PASS_JOBS[job](
        examples.withColumn("words", count_calls("words")), tmp_path
    ).collect()
    assert call_count.value == examples.count()


def test_comments_are_repartitioned_only_when_configured_and_after_pruning(
    spark, shop_data
):
    assert "Exchange" not in physical_plan(inputs.read_examples(spark, shop_data))
    with settings(spark, {SCAN_PARTITIONS_SETTING: "5"}):
        plan = physical_plan(
            inputs.read_examples(spark, shop_data).select("words", "label")
        )
    assert (
        "RoundRobinPartitioning(5)" in plan
        and "PushedFilters: [In(classify" in plan
        and "product_id" not in plan
    )


def test_labels_are_indexed_and_decoded_without_a_join(spark, tiny_data):
    examples = inputs.read_examples(spark, tiny_data)
    index = indexing.fit_label_index(examples)
    decoded = indexing.decode_labels(
        indexing.index_labels(examples, index), index, "label_index", "decoded"
    )
    assert not re.search("Exchange|Join", physical_plan(decoded))


def test_text_lines_are_numbered_without_shuffle_or_sort(spark, tmp_path):
    (tmp_path / "export.jsonl").write_text("{}\n{}")
    plan = physical_plan(export.read_lines(spark, Source(tmp_path, "text")))
    assert "FileScan text" in plan and not re.search(r"\bExchange|Sort", plan)
