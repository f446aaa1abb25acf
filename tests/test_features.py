from __future__ import annotations

import math
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.ml.feature import IDF, Tokenizer, VectorIndexer
from pyspark.ml.stat import ChiSquareTest
from pyspark.sql import functions as F

from starsift.functions.stats import chi_square_tail, logistic
from starsift.functions.text import comment_text
from starsift.operators import counts, features, indexing, selection
from starsift.plans import exports
from starsift.queries import inputs
from tests import brute_force
from tests.support import assert_same_rows, make_examples, make_df, collect_sorted_rows

TOKEN_CASES = [
    (["Good", "PHONE"], ["good", "phone"]),
    (["a b", "c\td\x0be\ff\rg\nh"], list("abcdefgh")),
    (["a", "", "b"], ["a", "", "b"]),
    (["", "a"], ["", "a"]),
    (["a", "", None], ["a"]),
    ([], [""]),
    (None, [""]),
    ([None], [""]),
    (["", ""], []),
    (["\n"], []),
    (["好\u3000评\xa0"], ["好\u3000评\xa0"]),
    (["ЖУК", "ＡＢ", "ΟΔΟΣ", "İ"], ["жук", "ａｂ", "οδος", "i\u0307"]),
]


def test_tokenize_matches_mllib(spark):
    comments = make_examples(
        spark, [(words, 0) for words, _ in TOKEN_CASES]
    ).withColumn("text", comment_text("words"))
    tokenized = Tokenizer(inputCol="text", outputCol="mllib").transform(
        features.tokenize(comments)
    )
    rows = tokenized.orderBy("doc_id").collect()
    assert (
        [row.tokens for row in rows]
        == [row.mllib for row in rows]
        == [tokens for _, tokens in TOKEN_CASES]
    )


def test_tokenize_prose_drops_empty_tokens(spark):
    texts = make_df(
        spark, enumerate([" A\n\nb  c ", " \t", "", None]), "doc_id INT, text STRING"
    )
    assert [
        tokens for _, tokens in collect_sorted_rows(features.tokenize_prose(texts))
    ] == [["a", "b", "c"], [""], [""], [""]]


def test_tokens_hash_to_known_buckets(spark):
    bucket_by_token = {
        "good": 86168,
        "bad": 97956,
        "phone": 11626,
        "a": 26467,
        "好": 72260,
        "质量": 66722,
        "": 93372,
    }
    vocabulary = features.vocabulary(
        make_examples(spark, [(["", *bucket_by_token], 0)]), 10_000, 100_000
    )
    expected = [
        (token, 1, width, bucket % width)
        for token, bucket in bucket_by_token.items()
        for width in (10_000, 100_000)
    ]
    assert_same_rows(collect_sorted_rows(vocabulary), expected)


@settings(max_examples=10, deadline=None)
@given(
    st.lists(
        st.none()
        | st.lists(st.none() | st.text("aBé好𠮷 \t\n\u3000", max_size=6), max_size=6),
        min_size=15,
    )
)
def test_term_frequencies_match_brute_force(spark, word_lists):
    comments = make_examples(spark, [(words, 0) for words in word_lists], first_id=0)
    term_counts = Counter(
        (doc_id, brute_force.murmur3(token) % 7)
        for doc_id, words in enumerate(word_lists)
        for token in brute_force.tokens(words)
    )
    expected = [(*key, n) for key, n in term_counts.items()]
    assert_same_rows(
        collect_sorted_rows(features.term_frequencies(comments, 7, "doc_id")), expected
    )


def test_idf_matches_mllib(spark, odd_data):
    hashed = features.select_hashed_features(inputs.read_examples(spark, odd_data), 64)
    expected = IDF(inputCol="tf_64", outputCol="features").fit(hashed).idf.toArray()
    assert counts.fit_idf(hashed, 64) == pytest.approx(expected)
    assert [
        row.idf for row in counts.idf_table(hashed, 64).orderBy("bucket").collect()
    ] == pytest.approx(expected)


def test_bucket_in_every_document_keeps_explicit_zero_and_is_treated_as_constant(
    spark, tmp_path
):
    comments = make_examples(
        spark, [("good", 1), ("good good", 0), ("good good good", 0)]
    )
    exported = exports.write_examples(comments, tmp_path)
    assert collect_sorted_rows(
        features.entries(exported, "features", "x", "doc_id")
    ) == [(i, 6168, 0.0) for i in (1, 2, 3)]
    chi_square_results = selection.chi_square(
        counts.count_histogram(comments, 10_000), {0.0: 2, 1.0: 1}, 10_000
    )
    assert collect_sorted_rows(chi_square_results.filter("bucket = 6168")) == [
        (6168, 0.0, 0, 1.0)
    ]
    indexed = indexing.index_features(
        comments, indexing.fit_feature_index(comments, 10_000), 10_000
    )
    assert collect_sorted_rows(indexed) == [(6168, True, 0.0)] * 3


def test_dense_export_matches_sparse_export(five_comments, tmp_path):
    sparse = (
        exports.write_examples(five_comments, tmp_path / "sparse", width=16)
        .orderBy("doc_id")
        .collect()
    )
    dense = (
        exports.write_examples(five_comments, tmp_path / "dense", width=16, dense=True)
        .orderBy("doc_id")
        .collect()
    )
    assert [(row.label, row.features) for row in dense] == [
        (row.label, list(row.features.toArray())) for row in sparse
    ]


def test_rejects_invalid_feature_widths(five_comments):
    with pytest.raises(
        features.WidthMismatchError, match="width 100, but the features have width 10"
    ):
        features.with_weighted(
            features.select_hashed_features(five_comments, 10), np.ones(100)
        )
    with pytest.raises(ValueError, match="width"):
        features.select_hashed_features(five_comments, features.MAX_WIDTH + 1)


def test_chi_square_matches_mllib_for_three_labels(spark, odd_data):
    hashed = features.select_hashed_features(
        inputs.read_examples(spark, odd_data), 50, "doc_id", "label"
    )
    hashed = hashed.withColumn("label", F.col("label") + F.pmod("doc_id", F.lit(2)))
    weighted = features.with_weighted(hashed, counts.fit_idf(hashed, 50))
    expected = ChiSquareTest.test(
        weighted, "features", "label", flatten=True
    ).selectExpr(
        "featureIndex", "statistic", "degreesOfFreedom", "greatest(pValue, 1e-9)"
    )
    class_counts = dict(hashed.groupBy("label").count().collect())
    assert_same_rows(
        collect_sorted_rows(
            selection.chi_square(counts.count_histogram(hashed, 50), class_counts, 50)
        ),
        collect_sorted_rows(expected),
    )


def test_selection_prefers_small_p_value_over_large_statistic(five_comments):
    chi_square_results = selection.chi_square(
        counts.count_histogram(five_comments, 10_000), {0.0: 2, 1.0: 3}, 10_000
    )
    bad = 7956
    fast = 9263
    slow = 8203
    good = 6168
    phone = 1626
    assert selection.select_top_buckets(chi_square_results, 7) == (
        bad,
        fast,
        slow,
        good,
        phone,
        0,
        1,
    )


def test_chi_square_tail_matches_closed_form(spark):
    def compute_closed_form_tail(statistic, dof):
        x = statistic / 2
        powers = np.arange(dof % 2 / 2, dof / 2)
        terms = (math.exp(a * math.log(x) - x - math.lgamma(a + 1)) for a in powers)
        return dof % 2 * math.erfc(math.sqrt(x)) + math.fsum(terms)

    cases = [
        (max(1e-6, dof + z * math.sqrt(2 * dof)), dof)
        for dof in (1, 2, 3, 4, 9, 30, 501, 20_000)
        for z in (-9, -0.6, 0, 0.05, 1, 3, 4.5, 30)
    ]
    df = make_df(spark, cases, "statistic DOUBLE, dof INT")
    p_values = df.select("*", chi_square_tail(df.statistic, df.dof))
    for statistic, dof, p_value in p_values.collect():
        assert p_value == pytest.approx(
            compute_closed_form_tail(statistic, dof), rel=1e-8, abs=0
        )


def test_logistic_saturates_without_nan(spark):
    log_odds = make_df(spark, zip([-1e9, -700.0, 0.0, 1e9]), "x DOUBLE")
    assert collect_sorted_rows(log_odds.select(logistic(F.col("x")))) == [
        (0.0,),
        (0.0,),
        (0.5,),
        (1.0,),
    ]


def test_feature_index_matches_mllib_and_keeps_unseen_values(
    five_comments, four_comments
):
    train, test = (
        features.select_hashed_features(df, 100, "doc_id")
        for df in (five_comments, four_comments)
    )
    idf = counts.fit_idf(train, 100)
    indexer = VectorIndexer(
        maxCategories=2, inputCol="features", outputCol="indexed", handleInvalid="keep"
    )
    expected = indexer.fit(features.with_weighted(train, idf)).transform(
        features.with_weighted(test, idf)
    )
    actual = indexing.index_features(
        test, indexing.fit_feature_index(train, 100), 100, "doc_id"
    )
    assert_same_rows(
        collect_sorted_rows(actual.drop("categorical")),
        collect_sorted_rows(features.entries(expected, "indexed", "x", "doc_id")),
    )


def test_label_index_breaks_ties_by_value_and_keeps_unseen_labels(spark):
    index = indexing.fit_label_index(
        make_examples(spark, [("a", 10), ("a", 2), ("a", 5), ("a", 5)])
    )
    assert dict(index.collect()) == {5.0: 0, 2.0: 1, 10.0: 2}
    indexed = indexing.index_labels(
        make_examples(spark, [("a", 2), ("a", 7)]), index
    ).select("label_index")
    assert collect_sorted_rows(
        indexing.decode_labels(indexed, index, "label_index", "decoded")
    ) == [(1, 2.0), (3, None)]
