from __future__ import annotations

from collections import Counter

import pytest
from pyspark.sql import functions as F

from starsift.operators import ranking, words
from starsift.queries.words import approx_top_words, approx_vocabulary_size
from tests import brute_force
from tests.support import collect_sorted_rows, settings


def assert_top_words_within_tolerance(top_words_df, true_counts: Counter) -> None:
    rows = sorted(top_words_df.collect(), key=lambda row: row.word_rank)
    total = true_counts.total()
    assert [row.word_rank for row in rows] == list(
        range(1, min(100, len(true_counts)) + 1)
    )
    assert rows == sorted(rows, key=lambda row: (-row.n_estimate, row.word))
    assert all(row.word in true_counts for row in rows)
    assert all(
        abs(row.n_estimate - true_counts[row.word]) <= total / 10_000 for row in rows
    )
    omitted_counts = [
        true_counts[word] for word in true_counts.keys() - {row.word for row in rows}
    ]
    assert (
        max(omitted_counts, default=0)
        <= min(true_counts[row.word] for row in rows) + total / 5_000
    )


def test_estimated_top_words(spark, data):
    comments = brute_force.read(data, "rated_comments")
    true_counts = Counter(
        word for row in comments for word in row["words"] or [] if word is not None
    )
    assert_top_words_within_tolerance(approx_top_words(spark, data), true_counts)


@pytest.mark.parametrize("frequent_words", [3, 150])
def test_estimated_top_words_when_the_sketch_overflows(spark, frequent_words):
    comments = spark.range(200_000, numPartitions=3).selectExpr(
        f"array('rare' || id, 'common' || id % {frequent_words}) AS words"
    )
    true_counts = Counter(
        word
        for i in range(200_000)
        for word in (f"rare{i}", f"common{i % frequent_words}")
    )
    with settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        assert_top_words_within_tolerance(
            words.estimate_top_words(comments), true_counts
        )


def test_bounded_summaries_return_exact_top_counts_on_long_tail_data(spark):
    comments = spark.range(20_000, numPartitions=2).selectExpr(
        "array_repeat('word' || id, if(id % 200 = 199, 5, 1)) AS words"
    )
    top_words_df = words.estimate_top_words(comments, summary_words=500)
    assert {row[:2] for row in top_words_df.collect()} == {
        (f"word{i}", 5) for i in range(199, 20_000, 200)
    }


def test_estimated_vocabulary_size(spark, data):
    tokens_by_table = {
        table: [
            token
            for row in brute_force.read(data, table)
            for token in brute_force.tokens(row["words"])
        ]
        for table in (
            "rated_comments",
            "train_comments",
            "test_comments",
            "new_comments",
        )
    }
    tokens_by_table["all"] = [
        token for tokens in tokens_by_table.values() for token in tokens
    ]
    rows = approx_vocabulary_size(spark, data).collect()
    assert {row.table_name: row.n_tokens for row in rows} == {
        table: len(tokens) for table, tokens in tokens_by_table.items()
    }
    for row in rows:
        assert row.distinct_estimate == pytest.approx(
            len(set(tokens_by_table[row.table_name])), rel=0.03
        )


def test_estimates_on_empty_input(spark, empty_data):
    assert approx_top_words(spark, empty_data).count() == 0
    assert [
        row[1:]
        for row in collect_sorted_rows(approx_vocabulary_size(spark, empty_data))
    ] == [(0, 0)] * 5


def test_ranks_are_consecutive_across_partitions_and_ties(spark):
    counts = spark.range(5_000).selectExpr(
        "string(id) AS word", "least(id % 9, 2) AS n"
    )
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        ranked_rows = words.rank_words(counts).collect()
    assert [
        row.word_rank for row in sorted(ranked_rows, key=lambda row: (-row.n, row.word))
    ] == list(range(1, 5_001))


@pytest.mark.parametrize("k", [3, 1_500])
def test_top_per_group_with_skewed_groups(spark, k):
    skewed_df = spark.range(30_000).withColumn("group", F.col("id") % 10_000 == 0)
    top_rows = ranking.top_per_group(
        skewed_df, "group", [F.desc("id")], k, "rank"
    ).collect()
    expected = [(30_000 - rank, False, rank) for rank in range(1, k + 1)]
    assert sorted(top_rows) == sorted(
        expected + [(20_000, True, 1), (10_000, True, 2), (0, True, 3)]
    )
