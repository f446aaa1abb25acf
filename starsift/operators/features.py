"""Hashed TF-IDF features.

Each comment's term frequencies are stored as a sparse vector, in a column named after its width.
Feature hashing keeps model size independent of the number of comments. IDF and model weights are
therefore arrays of at most ``MAX_WIDTH`` values that are serialized with the tasks, so applying them
requires no join or shuffle.
"""

from __future__ import annotations

import numpy as np
from pyspark.ml.feature import ElementwiseProduct, HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.ml.linalg import DenseVector
from pyspark.ml.wrapper import JavaWrapper
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starsift.functions import vectors
from starsift.functions.evaluation import evaluate_once
from starsift.functions.text import comment_text, comment_tokens, prose_tokens

DEFAULT_WIDTH = 10_000
WIDE_WIDTH = 100_000
MAX_WIDTH = 1 << 20

_LINEAR_MODEL_CLASS = "org.apache.spark.ml.regression.LinearRegressionModel"


class WidthMismatchError(ValueError):
    """Raised when features and weights have different numbers of buckets."""


def tokenize(comments: DataFrame) -> DataFrame:
    """Add a ``tokens`` column derived from ``words``, unless it already exists."""
    if "tokens" in comments.columns:
        return comments
    text_df = comments.withColumn("_text", comment_text("words"))
    return text_df.withColumn("tokens", comment_tokens(F.col("_text"))).drop("_text")


def tokenize_prose(documents: DataFrame, text_col: str = "text") -> DataFrame:
    """Replace a plain text column with ``tokens``."""
    return documents.withColumn("tokens", prose_tokens(F.col(text_col))).drop(text_col)


def explode_tokens(comments: DataFrame, *keep_cols: str) -> DataFrame:
    """Explode comments into one row per ``token``, with its zero-based position ``token_pos``."""
    # An inner explode would make Spark infer a filter that evaluates the tokenizer two more times.
    tokens = tokenize(comments).select(
        *keep_cols, F.posexplode_outer("tokens").alias("token_pos", "token")
    )
    return tokens.filter(F.col("token").isNotNull())


def hash_tokens(comments: DataFrame, *widths: int) -> DataFrame:
    """Add a term frequency vector column for each width, skipping those that already exist."""
    for width in widths:
        if not 0 < width <= MAX_WIDTH:
            raise ValueError(
                f"The width must lie between 1 and {MAX_WIDTH}, not {width}"
            )
        if tf_column(width) not in comments.columns:
            hasher = HashingTF(
                numFeatures=width, inputCol="tokens", outputCol=tf_column(width)
            )
            comments = hasher.transform(tokenize(comments))
    return comments


def select_hashed_features(
    comments: DataFrame, width: int, *keep_cols: str
) -> DataFrame:
    """Select only the term frequencies and ``keep_cols``, the narrow projection used to cache comments."""
    tf_col = tf_column(width)
    if tf_col in comments.columns:
        return comments.select(*keep_cols, tf_col)
    hashed_df = hash_tokens(comments, width)
    return hashed_df.select(
        *keep_cols, evaluate_once(F.col(tf_col)).alias(tf_col)
    ).withMetadata(tf_col, hashed_df.schema[tf_col].metadata)


def tf_column(width: int) -> str:
    """Return the term frequency column name for ``width``."""
    return f"tf_{width}"


def require_tf(df: DataFrame, width: int) -> str:
    """Return the term frequency column name for ``width``, raising ``WidthMismatchError`` if it is missing."""
    if tf_column(width) not in df.columns:
        available_widths = [
            name.removeprefix("tf_") for name in df.columns if name.startswith("tf_")
        ]
        raise WidthMismatchError(
            f"The weights have width {width}, but the features have width {', '.join(available_widths) or 'none'}."
        )
    return tf_column(width)


def with_weighted(
    df: DataFrame, weights: np.ndarray, output_col: str = "features"
) -> DataFrame:
    """Add a sparse vector of term frequencies scaled by ``weights``. IDF weights give TF-IDF features."""
    tf_col = require_tf(df, len(weights))
    return ElementwiseProduct(
        scalingVec=DenseVector(weights), inputCol=tf_col, outputCol=output_col
    ).transform(df)


def with_linear_score(
    df: DataFrame, weights: np.ndarray, intercept: float, output_col: str
) -> DataFrame:
    """Add a column with the dot product of the term frequencies and ``weights``, plus ``intercept``.

    Uses MLlib's linear model, which runs in generated code and is four times as fast as summing with a
    SQL lambda. PySpark cannot construct that model from existing weights, so it is built in the JVM.
    """
    tf_col = require_tf(df, len(weights))
    model = JavaWrapper._new_java_obj(
        _LINEAR_MODEL_CLASS, output_col, DenseVector(weights), float(intercept)
    )
    return DataFrame(
        model.setFeaturesCol(tf_col).setPredictionCol(output_col).transform(df._jdf),
        df.sparkSession,
    )


def entries(
    df: DataFrame,
    vector_col: str,
    value_col: str,
    *keep_cols: str,
    extra_bucket: int | None = None,
) -> DataFrame:
    """Explode a sparse vector into one row per stored ``bucket`` and value, including explicit zeros.

    If given, ``extra_bucket`` is appended to every vector with a null value.
    """
    buckets = vectors.indices(vector_col)
    if extra_bucket is not None:
        buckets = F.array_append(buckets, extra_bucket)
    return (
        df.select(
            *keep_cols,
            buckets.alias("_buckets"),
            vectors.values(vector_col).alias("_values"),
        )
        .selectExpr("*", "posexplode_outer(_buckets) AS (_entry, bucket)")
        .filter("bucket IS NOT NULL")
        .select(*keep_cols, "bucket", F.expr("get(_values, _entry)").alias(value_col))
    )


def term_frequencies(comments: DataFrame, width: int, *keep_cols: str) -> DataFrame:
    """Return one row per comment and non-empty ``bucket``, with its term frequency ``tf``."""
    counts = entries(hash_tokens(comments, width), tf_column(width), "tf", *keep_cols)
    return counts.withColumn("tf", F.col("tf").cast("long"))


def densify(df: DataFrame, vector_col: str = "features") -> DataFrame:
    """Convert a vector column to dense arrays. For exports only: training uses sparse vectors."""
    return df.withColumn(vector_col, vector_to_array(vector_col))


def all_buckets(spark: SparkSession, width: int) -> DataFrame:
    """Return one row per ``bucket``, for reports that include unused buckets."""
    return spark.range(width, numPartitions=1).select(
        F.col("id").cast("int").alias("bucket")
    )


def vocabulary(comments: DataFrame, *widths: int) -> DataFrame:
    """Return each distinct ``token`` with its count ``n`` and its ``bucket`` at each ``width``."""
    counts = explode_tokens(comments).groupBy("token").agg(F.count("*").alias("n"))
    bucket_structs = [
        F.struct(
            F.lit(width).alias("width"),
            vectors.indices(tf_column(width))[0].alias("bucket"),
        )
        for width in widths
    ]
    hashed_df = hash_tokens(counts.withColumn("tokens", F.array("token")), *widths)
    return hashed_df.select("token", "n", F.inline(F.array(*bucket_structs)))
