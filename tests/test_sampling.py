from __future__ import annotations

import math
from collections import Counter

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from starsift.operators import labels, sampling
from starsift.queries.sampling import approx_balance
from tests import brute_force
from tests.support import make_df


def ids_of(rows) -> set:
    return {row.doc_id for row in rows.select("doc_id").collect()}


def make_binary_examples(spark, n_negative: int, n_positive: int):
    df = spark.range(n_negative + n_positive).toDF("doc_id")
    return df.withColumn("label", (F.col("doc_id") >= n_negative).cast("double"))


def test_split_is_complete_and_independent_of_partitioning(spark):
    expected = [
        {row["doc_id"] for row in subset}
        for subset in brute_force.split([{"doc_id": i} for i in range(2000)])
    ]
    for n_partitions in (1, 7):
        assert (
            list(
                map(
                    ids_of,
                    sampling.split(
                        make_binary_examples(spark, 1000, 1000).repartition(
                            n_partitions
                        )
                    ),
                )
            )
            == expected
        )


def test_different_seeds_produce_different_splits(spark):
    df = make_binary_examples(spark, 100, 100)
    assert ids_of(sampling.split(df).test) != ids_of(sampling.split(df, seed=1).test)


def test_split_rejects_null_ids(spark):
    with pytest.raises(PySparkException, match="without an id"):
        sampling.split(make_df(spark, [(1,), (None,)], "doc_id BIGINT")).train.count()


@pytest.mark.parametrize(
    ("negatives", "positives"), [(30_000, 70_001), (9_000, 1), (50, 50), (0, 9), (0, 0)]
)
def test_balance_keeps_only_rows_with_smallest_digests(spark, negatives, positives):
    ids_by_class = (range(negatives), range(negatives, negatives + positives))
    sorted_ids_by_class = (sorted(ids, key=brute_force.digest) for ids in ids_by_class)
    expected = {
        doc_id
        for ids in sorted_ids_by_class
        for doc_id in ids[: min(negatives, positives)]
    }
    assert (
        ids_of(
            sampling.balance_classes(make_binary_examples(spark, negatives, positives))
        )
        == expected
    )


def test_balance_terminates_with_duplicate_keys(spark):
    df = make_df(spark, [(1, 0.0)] * 2 + [(2, 1.0)] * 5, "doc_id BIGINT, label DOUBLE")
    assert sampling.balance_classes(df).count() == 7


def test_rating_filters_exclude_null_and_nan(spark):
    ratings_df = make_df(
        spark,
        enumerate([5.0, 4.5, -1.0, None, math.nan, 10.0]),
        "doc_id BIGINT, classify DOUBLE",
    )
    assert ids_of(labels.filter_by_rating(ratings_df)) == {0}
    assert ids_of(labels.filter_by_max_rating(ratings_df, 4.5)) == {1, 2}
    assert dict(
        labels.labelled_by_top_rating(ratings_df).select("doc_id", "label").collect()
    ) == {0: 1, 1: 0, 2: 0}


def test_approx_balance_keeps_minority_class_and_downsamples_majority_class(
    spark, data
):
    ratings = [row["classify"] for row in brute_force.read(data, "rated_comments")]
    class_counts = Counter(
        float(rating == 5) for rating in ratings if rating is not None and rating <= 5
    )
    (majority_label, _), (minority_label, minority_count) = class_counts.most_common()
    sampled_rows = approx_balance(spark, data).collect()
    sampled_counts = Counter(row.label for row in sampled_rows)
    assert sampled_counts[minority_label] == minority_count
    assert abs(sampled_counts[majority_label] - minority_count) <= 5 * math.sqrt(
        minority_count
    )
    assert sorted(sampled_rows) == sorted(approx_balance(spark, data).collect())


@pytest.mark.parametrize(
    ("negatives", "positives", "kept"), [(500, 500, 1000), (0, 500, 0)]
)
def test_approx_balance_handles_balanced_and_missing_classes(
    spark, negatives, positives, kept
):
    assert (
        sampling.balance_classes_approx(
            make_binary_examples(spark, negatives, positives)
        ).count()
        == kept
    )
