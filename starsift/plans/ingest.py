"""Ingest a raw export into a typed comment table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starsift.operators.ranking import latest_per_key
from starsift.session import cached
from starsift.sources import export, files
from starsift.sources.comments import Source
from starsift.sources.tables import Table


def load_export(spark: SparkSession, source: Source, output: str) -> DataFrame:
    """Write the ``comments`` and ``quarantine`` tables under ``output`` and return the stored comments.

    The latest valid line for each comment is kept. Invalid lines are quarantined with a rejection reason
    and never fail the job. Both tables are fully overwritten, so reruns are idempotent.
    """
    with cached(export.parse_lines(export.read_lines(spark, source))) as parsed:
        Table(spark, files.join(output, "quarantine")).replace(
            export.select_rejected_lines(parsed)
        )
        return Table(spark, files.join(output, "comments")).replace(
            last_lines(export.select_valid_comments(parsed))
        )


def last_lines(comments: DataFrame) -> DataFrame:
    """Deduplicate by ``doc_id``, keeping the highest ``line_id`` so corrections supersede earlier records."""
    return latest_per_key(comments, "doc_id", ["line_id"])
