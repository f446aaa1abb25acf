"""Training data preparation queries: rating filters, train/test splitting, class balancing and label indexing."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starsift.functions import vectors
from starsift.functions.text import word_count
from starsift.operators import indexing, labels, sampling
from starsift.plans import exports
from starsift.queries import inputs
from starsift.queries.inputs import RATED, TRAIN
from starsift.session import create_work_folder
from starsift.sources.tables import Table


def rating_subsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the five-star comments with those rated at most five stars. A comment may appear in both subsets."""
    comments = inputs.read_table(spark, data_dir, RATED)
    exact_rating_df = labels.filter_by_rating(comments).withColumn(
        "subset", F.lit("equal")
    )
    at_most_rating_df = labels.filter_by_max_rating(comments).withColumn(
        "subset", F.lit("at_most")
    )
    return exact_rating_df.unionByName(at_most_rating_df).select(
        "subset",
        "doc_id",
        F.col("classify").alias("rating"),
        word_count("words").alias("n_words"),
    )


def class_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five-star-vs-rest class distribution and the fraction of each class that balancing would keep."""
    return sampling.describe_imbalance(inputs.read_table(spark, data_dir, RATED))


def train_test_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a deterministic 70/30 split of the training collection and return each comment's split assignment."""
    split_df = exports.write_split(
        inputs.source(data_dir, TRAIN).read(spark), create_work_folder(spark, "split")
    )
    return labels.with_stored_label(split_df).select("doc_id", "side", "label")


def balanced_examples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write class-balanced five-star-vs-rest TF-IDF examples and summarize each feature vector."""
    balanced_df = sampling.balance_classes(
        labels.labelled_by_top_rating(inputs.comments(spark, data_dir, RATED))
    )
    return exports.write_examples(
        balanced_df, create_work_folder(spark, "examples")
    ).select(
        "doc_id",
        "label",
        F.array_size(vectors.values("features")).alias("n_buckets"),
        vectors.array_sum(vectors.values("features")).alias("feature_sum"),
    )


def approx_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximately balance five-star and lower-rated comments by randomly downsampling the majority class."""
    balanced_df = sampling.balance_classes_approx(
        labels.labelled_by_top_rating(inputs.read_table(spark, data_dir, RATED))
    )
    return balanced_df.select("doc_id", F.col("classify").alias("rating"), "label")


def index_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Index star ratings by frequency, then decode the indices using the saved mapping."""
    rated_comments = labels.labelled_by_stars(inputs.read_table(spark, data_dir, RATED))
    label_index = Table(spark, create_work_folder(spark, "labels")).replace(
        indexing.fit_label_index(rated_comments)
    )
    indexed_df = indexing.index_labels(rated_comments, label_index).select(
        "doc_id", "label_index"
    )
    return indexing.decode_labels(
        indexed_df, label_index, "label_index", "decoded_label"
    )
