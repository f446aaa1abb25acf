"""Label and categorical feature indexing. Both indexes are fitted on training data only."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starsift.functions.evaluation import constant_array
from starsift.functions.stats import inverse_document_frequency
from starsift.operators.features import all_buckets, term_frequencies
from starsift.operators.sampling import class_sizes

# Maximum size of the array literal used for label lookup. A join would be skewed on the most frequent label.
MAX_LABELS = 10_000


def fit_label_index(examples: DataFrame) -> DataFrame:
    """Assign each ``label`` a zero-based ``label_index``, ordered by descending frequency, then ascending label."""
    # The unpartitioned window runs over the class sizes, so it only processes one row per label.
    rank = F.row_number().over(Window.orderBy(F.desc("n"), "label"))
    return class_sizes(examples).select("label", (rank - 1).alias("label_index"))


def index_labels(examples: DataFrame, label_index: DataFrame) -> DataFrame:
    """Add ``label_index``. All unseen labels map to the first unused index."""
    labels = _labels_in_order(label_index)
    position = F.nullif(F.array_position(labels, F.col("label")), F.lit(0)).cast("int")
    return examples.withColumn("label_index", F.coalesce(position - 1, F.size(labels)))


def decode_labels(
    df: DataFrame, label_index: DataFrame, index_col: str, output_col: str
) -> DataFrame:
    """Add ``output_col`` with the original label for each index in ``index_col``."""
    return df.withColumn(
        output_col, F.get(_labels_in_order(label_index), F.col(index_col).cast("int"))
    )


def fit_feature_index(examples: DataFrame, width: int) -> DataFrame:
    """Compute each bucket's ``idf`` and flag it as ``categorical`` if it has at most two values, including 0.

    A categorical bucket has ``n_categories`` values. If there are two, the non-zero one corresponds to a
    term frequency of ``seen_tf``.
    """
    n_rows = examples.agg(F.count("*")).scalar()
    bucket_stats = (
        term_frequencies(examples, width)
        .unionByName(
            all_buckets(examples.sparkSession, width), allowMissingColumns=True
        )
        .groupBy("bucket")
        .agg(
            F.count("tf").alias("df"),
            F.min("tf").alias("seen_tf"),
            F.max("tf").alias("max_tf"),
        )
        .withColumn("n_rows", n_rows)
    )
    always_zero = (F.col("df") == 0) | (F.col("df") == F.col("n_rows"))
    n_categories = F.when(always_zero, 1).when(F.col("seen_tf") == F.col("max_tf"), 2)
    return bucket_stats.select(
        "bucket",
        inverse_document_frequency(F.col("df"), F.col("n_rows")).alias("idf"),
        n_categories.isNotNull().alias("categorical"),
        n_categories.alias("n_categories"),
        "seen_tf",
    )


def index_features(
    comments: DataFrame, feature_index: DataFrame, width: int, *keep_cols: str
) -> DataFrame:
    """Return each non-empty bucket's ``indexed_value``: its category index if categorical, otherwise its TF-IDF.

    Categorical values not seen during training map to the first unused index.
    """
    tf_idf = F.col("tf") * F.col("idf")
    indexed_value = (
        F.when(~F.col("categorical") | (tf_idf == 0), tf_idf)
        .when(F.col("tf") == F.col("seen_tf"), 1)
        .otherwise(F.col("n_categories"))
    )
    # Safe to broadcast: the index has exactly `width` rows, which is capped at MAX_WIDTH.
    joined_df = term_frequencies(comments, width, *keep_cols).join(
        F.broadcast(feature_index), "bucket"
    )
    return joined_df.select(
        *keep_cols, "bucket", "categorical", indexed_value.alias("indexed_value")
    )


def _labels_in_order(label_index: DataFrame) -> Column:
    labels = [
        row.label for row in label_index.orderBy("label_index").take(MAX_LABELS + 1)
    ]
    if len(labels) > MAX_LABELS:
        raise ValueError(f"More than {MAX_LABELS} labels cannot be indexed.")
    return constant_array(labels, label_index.schema["label"].dataType.simpleString())
