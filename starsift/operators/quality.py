"""Schema validation and data quality checks for training collections."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, NumericType, StringType


class UnusableCollectionError(ValueError):
    """Raised when a column required for training is missing or has the wrong type."""


def require_training_columns(comments: DataFrame, table_name: str) -> None:
    """Validate that the training columns exist and have the expected types.

    Read ``comments`` with its stored schema: an explicit read schema would fill missing columns with nulls.
    """
    dtypes = {field.name: field.dataType for field in comments.schema}
    words_type = dtypes.get("words")
    label_type = dtypes.get("classify")
    checks = [
        (
            "words",
            "a list of strings",
            isinstance(words_type, ArrayType)
            and isinstance(words_type.elementType, StringType),
        ),
        ("classify", "a number", isinstance(label_type, NumericType)),
    ]
    for column, expected, is_valid in checks:
        if not is_valid:
            actual = (
                f"has type {dtypes[column].simpleString()}"
                if column in dtypes
                else "is missing"
            )
            raise UnusableCollectionError(
                f"Column '{column}' of {table_name} must be {expected}, but it {actual}."
            )


def profile(
    comments: DataFrame, table_name: str, allowed_labels: Sequence[float]
) -> DataFrame:
    """Return a single-row profile counting comments with missing words and with null or invalid labels."""
    require_training_columns(comments, table_name)
    label = F.col("classify")
    n_words = F.array_size("words")
    return comments.agg(
        F.lit(table_name).alias("table_name"),
        F.count("*").alias("n_rows"),
        F.count_if(F.col("words").isNull()).alias("null_lists"),
        F.count_if(n_words == 0).alias("empty_lists"),
        F.count_if(F.exists("words", F.isnull)).alias("with_null_words"),
        F.count_if(label.isNull()).alias("null_labels"),
        F.count_if(~label.isin(*allowed_labels)).alias("stray_labels"),
        F.max(n_words).alias("max_words"),
    )
