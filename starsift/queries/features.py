"""Feature pipeline steps from tokenization to TF-IDF and feature selection, plus hashing and IDF diagnostics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starsift.classifiers.naive_bayes import count_and_select_features
from starsift.functions.vectors import value_at
from starsift.operators import counts, features, indexing, labels, sampling, selection
from starsift.operators.features import DEFAULT_WIDTH, WIDE_WIDTH
from starsift.plans import explain, exports
from starsift.queries import inputs
from starsift.queries.inputs import NEW, RATED, TEST, TRAIN
from starsift.session import cached, staged, create_work_folder


def tokenize_comments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the lowercased tokens of each new comment, in order, as used by the classifiers."""
    return features.explode_tokens(inputs.comments(spark, data_dir, NEW), "doc_id")


def term_frequencies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each new comment's tokens per hash bucket, at width 100,000."""
    return features.term_frequencies(
        inputs.comments(spark, data_dir, NEW), WIDE_WIDTH, "doc_id"
    )


def idf_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the document frequency and IDF of each bucket in the training collection."""
    return counts.idf_table(inputs.comments(spark, data_dir, TRAIN), DEFAULT_WIDTH)


def featurize_comments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the labelled comments as sparse TF-IDF examples and return the stored values."""
    stored = exports.write_examples(
        inputs.read_examples(spark, data_dir), create_work_folder(spark, "examples")
    )
    values = features.entries(stored, "features", "tfidf", "doc_id", "label")
    return values.select("doc_id", "bucket", "label", "tfidf")


def tfidf_new_comments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute TF-IDF for the new comments using the training IDF, so values are independent of the batch."""
    idf = counts.fit_idf(inputs.comments(spark, data_dir, TRAIN), DEFAULT_WIDTH)
    features_df = features.select_hashed_features(
        inputs.comments(spark, data_dir, NEW), DEFAULT_WIDTH, "doc_id"
    )
    return features.entries(
        features.with_weighted(features_df, idf), "features", "tfidf", "doc_id"
    )


def dense_feature_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the validation comments as dense feature arrays and summarize the written arrays."""
    comments = labels.with_stored_label(inputs.comments(spark, data_dir, TEST))
    return exports.describe_arrays(
        exports.write_examples(comments, create_work_folder(spark, "dense"), dense=True)
    )


def chisq_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a chi-square test of each bucket against the label."""
    examples = inputs.read_examples(spark, data_dir)
    class_sizes = dict(sampling.class_sizes(examples).collect())
    return selection.chi_square(
        counts.count_histogram(examples, DEFAULT_WIDTH), class_sizes, DEFAULT_WIDTH
    )


def chisq_select(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the top two features by chi-square test and return their values for each labelled comment."""
    with cached(
        features.select_hashed_features(
            inputs.read_examples(spark, data_dir), DEFAULT_WIDTH, "doc_id", "label"
        )
    ) as features_df:
        class_counts, top_buckets = count_and_select_features(
            features_df, DEFAULT_WIDTH, selection.DEFAULT_N_FEATURES
        )
        low_bucket, high_bucket = map(F.lit, sorted(top_buckets))
        selected_df = features.with_weighted(features_df, class_counts.idf()).select(
            "doc_id",
            "label",
            low_bucket.alias("low_bucket"),
            high_bucket.alias("high_bucket"),
            value_at("features", low_bucket).alias("low_value"),
            value_at("features", high_bucket).alias("high_value"),
        )
        return staged(selected_df)


def index_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Index the labelled comments' features, encoding those with at most two distinct values as categorical."""
    features_df = staged(
        features.select_hashed_features(
            inputs.read_examples(spark, data_dir), DEFAULT_WIDTH, "doc_id"
        )
    )
    return indexing.index_features(
        features_df,
        indexing.fit_feature_index(features_df, DEFAULT_WIDTH),
        DEFAULT_WIDTH,
        "doc_id",
    )


def hash_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many tokens share a hash bucket at widths 10,000 and 100,000."""
    return explain.bucket_collisions(
        inputs.comments(spark, data_dir, RATED), (DEFAULT_WIDTH, WIDE_WIDTH)
    )


def idf_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 100 buckets with the largest IDF drift between the training and new comments."""
    train_df, new_df = (
        inputs.comments(spark, data_dir, table) for table in (TRAIN, NEW)
    )
    return explain.idf_drift(train_df, new_df, DEFAULT_WIDTH)
