from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from starsift.classifiers import SvmModel
from starsift.plans import explain
from starsift.queries.scoring import explain_predictions
from starsift.queries.scoring_sql import EXPLAIN_PREDICTIONS
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    make_df,
    physical_plan,
    collect_sorted_rows,
)

# Every occurrence of a token adds 1 to the margin.
COUNTING_MODEL = SvmModel(
    np.ones(10), intercept=-2.0, max_iter=1, reg_param=0.0, idf=np.ones(10)
)


def make_numbered_comments(spark, n_comments: int, n_words: int, word_length: int):
    """Build synthetic comments whose words are left-padded numbers."""
    words = F.transform(
        F.sequence(F.lit(1), F.lit(n_words)),
        lambda n: F.lpad(n.cast("string"), word_length, "x"),
    )
    return spark.range(n_comments, numPartitions=2).select(
        F.col("id").alias("doc_id"), words.alias("words")
    )


@pytest.mark.parametrize(("n_words", "word_length"), [(60, 4), (4, 1000)])
def test_partition_size_stays_bounded_as_input_grows(
    spark, monkeypatch, n_words, word_length
):
    # Each task fits about 50 comments in either parametrized case.
    monkeypatch.setattr(explain, "TOKEN_BYTES_PER_TASK", 200_000)
    for comments_per_core in (50, 300):
        n_comments = comments_per_core * spark.sparkContext.defaultParallelism
        explanations = explain.top_contributing_tokens(
            COUNTING_MODEL,
            make_numbered_comments(spark, n_comments, n_words, word_length),
        )
        partition_counts = (
            explanations.filter("token_rank = 1")
            .groupBy(F.spark_partition_id())
            .count()
        )
        sizes = [size for _, size in partition_counts.collect()]
        assert sum(sizes) == n_comments
        assert max(sizes) <= 100


def test_comments_are_shuffled_once_before_exploding_tokens(spark):
    plan = physical_plan(
        explain.top_contributing_tokens(
            COUNTING_MODEL, make_numbered_comments(spark, 10, 5, 2)
        )
    )
    assert plan.count("Exchange") == plan.count("split(") == 1
    assert plan.index("Generate") < plan.index("Exchange")


def test_result_matches_sql_with_many_partitions(spark, odd_data, monkeypatch):
    monkeypatch.setattr(explain, "TOKEN_BYTES_PER_TASK", 5_000)
    assert_matches_sql(
        explain_predictions(spark, odd_data), EXPLAIN_PREDICTIONS, odd_data
    )


def test_rows_with_duplicate_ids_are_explained_together(spark):
    rows = [
        (1, ["a", "b"]),
        (1, ["B"]),
        (None, ["c"]),
        (None, ["d"]),
        (2, None),
        (3, [" "]),
    ]
    explanations = explain.top_contributing_tokens(
        COUNTING_MODEL, make_df(spark, rows, "doc_id BIGINT, words ARRAY<STRING>")
    )
    expected = [
        (1, 1, "b", 2.0, 1.0, 1.0),
        (1, 2, "a", 1.0, 1.0, 1.0),
        (None, 1, "c", 1.0, 0.0, 0.0),
        (None, 2, "d", 1.0, 0.0, 0.0),
        (2, 1, "", 1.0, -1.0, 0.0),
    ]
    assert_same_rows(collect_sorted_rows(explanations), expected)
