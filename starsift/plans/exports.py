"""Jobs that export reports, splits and training examples for downstream use. Each returns the stored rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starsift.functions.vectors import array_sum
from starsift.operators import features, sampling, words
from starsift.operators.counts import fit_idf
from starsift.operators.features import DEFAULT_WIDTH
from starsift.session import cached
from starsift.sources.comments import WORDS_SCHEMA, Source
from starsift.sources.tables import Table

# Zeros compress so well that a default-sized Parquet row group would decompress to gigabytes on read.
_DENSE_VALUES_PER_ROW_GROUP = 1_000_000
_DENSE_VALUES_PER_TASK = 1_000_000_000


def write_word_report(
    spark: SparkSession, source: Source, output: str, k: int = words.DEFAULT_REPORT_SIZE
) -> DataFrame:
    """Write the ``k`` most frequent words of a collection."""
    counts = words.count_words(source.read(spark, WORDS_SCHEMA))
    return Table(spark, output).replace(words.top_words(counts, k))


def write_split(
    comments: DataFrame,
    output: str,
    train_fraction: float = sampling.DEFAULT_TRAIN_SHARE,
) -> DataFrame:
    """Write the comments with all their columns to the ``side=train`` and ``side=test`` partitions."""
    split_name = F.when(sampling.is_training_row(train_fraction), "train").otherwise(
        "test"
    )
    return Table(comments.sparkSession, output, partition_by="side").replace(
        comments.withColumn("side", split_name)
    )


def write_examples(
    examples: DataFrame, output: str, width: int = DEFAULT_WIDTH, dense: bool = False
) -> DataFrame:
    """Write ``doc_id``, ``label`` and TF-IDF ``features``, with IDF fitted on the same examples.

    Features are sparse MLlib vectors. Set ``dense`` to write arrays for consumers that cannot read those.
    """
    spark = examples.sparkSession
    with cached(
        features.select_hashed_features(examples, width, "doc_id", "label")
    ) as hashed:
        tfidf = features.with_weighted(hashed, fit_idf(hashed, width)).select(
            "doc_id", "label", "features"
        )
        if not dense:
            return Table(spark, output).replace(tfidf)
        # Dense rows are about 500x larger, so size partitions for the dense output but shuffle while still sparse.
        n_partitions = max(
            spark.sparkContext.defaultParallelism,
            hashed.count() * width // _DENSE_VALUES_PER_TASK,
        )
        options = {
            "parquet.block.row.count.limit": str(
                1 + _DENSE_VALUES_PER_ROW_GROUP // width
            )
        }
        dense_df = features.densify(tfidf.repartition(n_partitions, "doc_id"))
        return Table(spark, output, write_options=options).replace(dense_df)


def describe_arrays(df: DataFrame) -> DataFrame:
    """Return each dense feature array's length, sum, non-zero count, and first and last non-zero indices."""
    width = F.array_size("features")
    first_index = F.array_position("features", F.get("nonzero", 0)) - 1
    last_index = width - F.array_position(
        F.reverse("features"), F.try_element_at("nonzero", F.lit(-1))
    )
    return df.withColumn("nonzero", F.array_remove("features", 0.0)).select(
        "doc_id",
        width.alias("width"),
        F.array_size("nonzero").alias("n_nonzero"),
        array_sum("nonzero").alias("feature_sum"),
        first_index.cast("int").alias("first_nonzero"),
        last_index.cast("int").alias("last_nonzero"),
    )
