"""Filter comments for training and derive their ``label`` column.

Spark orders NaN above every number, so the rating filters exclude NaN as well as null.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BINARY_LABELS = (0.0, 1.0)
STAR_RATINGS = (1.0, 2.0, 3.0, 4.0, 5.0)
TOP_RATING = 5.0


def filter_by_rating(comments: DataFrame, rating: float = TOP_RATING) -> DataFrame:
    return comments.filter(F.col("classify") == rating)


def filter_by_max_rating(comments: DataFrame, rating: float = TOP_RATING) -> DataFrame:
    return comments.filter(F.col("classify") <= rating)


def with_stored_label(comments: DataFrame) -> DataFrame:
    """Add ``label`` by casting ``classify`` to double. Rows with null or invalid labels are kept."""
    return comments.withColumn("label", F.col("classify").try_cast("double"))


def labelled(
    comments: DataFrame, allowed: Sequence[float] = BINARY_LABELS
) -> DataFrame:
    """Keep comments whose ``classify`` value is in ``allowed`` and use that value as the label."""
    return with_stored_label(comments.filter(F.col("classify").isin(*allowed)))


def labelled_by_stars(comments: DataFrame) -> DataFrame:
    """Keep comments with an integer rating from 1 to 5 and use the rating as the label."""
    return labelled(comments, STAR_RATINGS)


def labelled_by_top_rating(
    comments: DataFrame, top_rating: float = TOP_RATING
) -> DataFrame:
    """Assign label 1 to the top rating and 0 to any lower rating, dropping all other rows."""
    is_top_rating = F.col("classify") == top_rating
    return filter_by_max_rating(comments, top_rating).withColumn(
        "label", is_top_rating.cast("double")
    )
