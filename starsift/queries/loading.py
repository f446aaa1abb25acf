"""Raw export ingestion and data quality checks on collections."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starsift.functions.text import comment_text
from starsift.operators import labels, quality
from starsift.plans import ingest
from starsift.queries import inputs
from starsift.queries.inputs import EXPORT, RATED, TEST, TRAIN
from starsift.session import create_work_folder
from starsift.sources import export
from starsift.streaming.ingest import ExportLoader

PREVIEW_ROWS = 100
ALLOWED_LABELS = {
    RATED: labels.STAR_RATINGS,
    TRAIN: labels.BINARY_LABELS,
    TEST: labels.BINARY_LABELS,
}


def load_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the raw export into a comment table, quarantining invalid lines, and return the loaded comments."""
    return _format_comments(
        ingest.load_export(
            spark, inputs.source(data_dir, EXPORT), create_work_folder(spark, "export")
        )
    )


def stream_load_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the raw export as a stream of upserts and return the loaded comments."""
    return _format_comments(
        ExportLoader(
            spark, inputs.source(data_dir, EXPORT), create_work_folder(spark, "export")
        ).catch_up()
    )


def export_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rejected export lines with their rejection reasons, so they can be fixed upstream."""
    return export.select_rejected_lines(
        export.parse_lines(export.read_lines(spark, inputs.source(data_dir, EXPORT)))
    )


def validate_collections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the comments with missing words or an invalid label in each labelled collection."""
    profiles = (
        quality.profile(
            inputs.source(data_dir, table).read(spark), table, allowed_labels
        )
        for table, allowed_labels in ALLOWED_LABELS.items()
    )
    return reduce(DataFrame.unionByName, profiles)


def comment_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the label and text of the first validation comments, ordered by ID."""
    preview_df = (
        labels.with_stored_label(inputs.read_table(spark, data_dir, TEST))
        .orderBy("doc_id")
        .limit(PREVIEW_ROWS)
    )
    return preview_df.select(
        "doc_id", "label", comment_text("words").alias("comment_text")
    )


def _format_comments(comments: DataFrame) -> DataFrame:
    text_columns = [
        F.array_size("words").alias("n_words"),
        comment_text("words").alias("comment_text"),
    ]
    return comments.select("doc_id", "line_id", "label", *text_columns)
