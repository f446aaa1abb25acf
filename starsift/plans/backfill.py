"""Resumable backfill that scores an entire archive into monthly partitions."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from itertools import batched

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starsift.classifiers import Model
from starsift.plans.scoring import score, prediction_columns
from starsift.sources import files
from starsift.sources.models import pin_model
from starsift.sources.tables import Table

log = logging.getLogger(__name__)

UNKNOWN_MONTH = "unknown"
MONTHS_PER_JOB = 6


def score_by_month(
    comments: DataFrame, model: Model, output: str, months_per_job: int = MONTHS_PER_JOB
) -> DataFrame:
    """Write ``predictions`` under ``output``, partitioned by ``posted_month``, and return the stored table.

    Months are committed in batches of ``months_per_job``, which trades work lost on interruption against
    the cost of one scan per batch. A restart skips committed partitions and scores only the remaining ones.
    Undated comments are spread across the archive, so they are added to the first batch to avoid an extra scan.
    """
    spark = comments.sparkSession
    model = pin_model(spark, model, output)
    dated = comments.withColumn("posted_month", _format_month(F.col("posted_at")))
    columns = ["doc_id", *prediction_columns(model), "posted_month"]
    table = Table(
        spark,
        files.join(output, "predictions"),
        score(dated, model, columns).schema,
        "posted_month",
    )

    months = {
        row.posted_month for row in dated.select("posted_month").distinct().collect()
    }
    for batch in _batch_months(months - table.partitions(), months_per_job):
        table.append(score(dated.filter(_month_filter(batch)), model, columns))
        log.info("Scored the months %s", ", ".join(batch))
    return table.read()


def monthly_totals(predictions: DataFrame) -> DataFrame:
    """Compute the comment count, positive prediction count and mean margin per month."""
    return predictions.groupBy("posted_month").agg(
        F.count("*").alias("n_comments"),
        F.count_if(F.col("prediction") == 1).alias("n_positive"),
        F.avg("margin").alias("mean_margin"),
    )


def _batch_months(months: set[str], batch_size: int) -> list[list[str]]:
    known_months = sorted(months - {UNKNOWN_MONTH})
    first_batch = [*known_months[:batch_size], *(months & {UNKNOWN_MONTH})]
    return (
        [first_batch, *map(list, batched(known_months[batch_size:], batch_size))]
        if first_batch
        else []
    )


def _format_month(posted_at: Column) -> Column:
    month_start = F.trunc(posted_at.cast("date"), "month").cast("string")
    return F.coalesce(
        F.left(month_start, F.length(month_start) - len("-01")), F.lit(UNKNOWN_MONTH)
    )


def _month_filter(months: Sequence[str]) -> Column:
    """Build a filter for the given months. The redundant timestamp range enables data skipping at the source."""
    posted_at = F.col("posted_at")
    time_filter = posted_at.isNull() if UNKNOWN_MONTH in months else F.lit(False)
    if month_starts := [
        F.lit(month).cast("date") for month in months if month != UNKNOWN_MONTH
    ]:
        start = F.array_min(F.array(*month_starts))
        end = F.add_months(F.array_max(F.array(*month_starts)), 1)
        time_filter |= posted_at.between(
            start.cast("timestamp_ntz"), end.cast("timestamp_ntz")
        )
    return time_filter & F.col("posted_month").isin(*months)
