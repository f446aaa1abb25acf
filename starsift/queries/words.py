"""Word frequency queries over customer comments: overall, per rating and per product."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starsift.operators import labels, words
from starsift.plans.exports import write_word_report
from starsift.queries import inputs
from starsift.queries.inputs import NEW, RATED, TEST, TRAIN
from starsift.session import create_work_folder
from starsift.streaming.reports import WordReport

WORDS_PER_PRODUCT = 10


def word_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the report of the 100 most frequent words."""
    return write_word_report(
        spark, inputs.source(data_dir, RATED), create_work_folder(spark, "words")
    )


def stream_word_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the word report from the comment stream, refreshing it after each micro-batch."""
    return WordReport(
        spark, inputs.source(data_dir, RATED), create_work_folder(spark, "words")
    ).catch_up()


def word_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the count and frequency rank of every word in the vocabulary."""
    return words.rank_words(
        words.count_words(inputs.read_table(spark, data_dir, RATED))
    )


def top_words_by_rating(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 100 most frequent words per star rating, with their share of that rating's total word count."""
    rated_df = labels.labelled_by_stars(inputs.read_table(spark, data_dir, RATED))
    counts_df = words.count_words(
        rated_df.withColumn("rating", F.col("label").cast("int")), "rating"
    )
    top_words_df = words.top_words_per_group(
        counts_df, "rating", words.DEFAULT_REPORT_SIZE
    )
    return words.with_share(top_words_df, counts_df, "rating")


def top_words_by_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most frequent words per product."""
    comments_df = inputs.read_table(spark, data_dir, RATED).filter(
        F.col("product_id").isNotNull()
    )
    return words.top_words_per_group(
        words.count_words(comments_df, "product_id"), "product_id", WORDS_PER_PRODUCT
    )


def approx_top_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate the word report with fixed-size sketches, for vocabularies too large to count exactly."""
    return words.estimate_top_words(inputs.read_table(spark, data_dir, RATED))


def approx_vocabulary_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the distinct token count per collection and overall, to help choose the number of hash buckets."""
    tables = (RATED, TRAIN, TEST, NEW)
    return words.estimate_vocabulary(
        {table: inputs.read_table(spark, data_dir, table) for table in tables}
    )
