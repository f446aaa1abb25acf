"""Skew-resistant ranking and deduplication that avoid sending a large group to a single task."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starsift.functions.evaluation import constant_array
from starsift.session import staged

# monotonically_increasing_id() stores a row's offset within its partition in this many low bits.
_ROW_OFFSET_BITS = 33


def top(df: DataFrame, order_by: Sequence[Column], k: int, rank_col: str) -> DataFrame:
    """Return the top ``k`` rows, ranked from 1. Each task emits only its local top ``k``."""
    return (
        df.orderBy(*order_by)
        .limit(k)
        .withColumn(rank_col, F.row_number().over(Window.orderBy(*order_by)))
    )


def top_per_group(
    df: DataFrame, group_col: str, order_by: Sequence[Column], k: int, rank_col: str
) -> DataFrame:
    """Return the top ``k`` rows per group, ranked from 1.

    To avoid skew, each group is limited to ``k`` rows per input partition before the shuffle by group.
    Spark applies this optimization automatically for small ``k``; above its threshold it is done explicitly.
    """
    if k > int(
        df.sparkSession.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")
    ):
        partition_window = Window.partitionBy(group_col, "_task").orderBy(*order_by)
        df = (
            df.withColumn("_task", F.spark_partition_id())
            .withColumn(rank_col, F.row_number().over(partition_window))
            .filter(F.col(rank_col) <= k)
            .drop("_task", rank_col)
        )
    group_window = Window.partitionBy(group_col).orderBy(*order_by)
    return df.withColumn(rank_col, F.row_number().over(group_window)).filter(
        F.col(rank_col) <= k
    )


def rank_all(df: DataFrame, order_by: Sequence[Column], rank_col: str) -> DataFrame:
    """Assign global row numbers from 1 using a distributed sort and cumulative partition offsets.

    The sorted rows are staged because recomputing the sort may produce different partition boundaries.
    """
    sorted_df = staged(
        df.orderBy(*order_by).withColumn("_id", F.monotonically_increasing_id())
    )
    partition_id = F.shiftright("_id", _ROW_OFFSET_BITS).cast("int")
    row_offset = F.col("_id").bitwiseAND((1 << _ROW_OFFSET_BITS) - 1)
    sizes = dict(sorted_df.groupBy(partition_id).count().collect())
    start_ranks = accumulate(
        (sizes.get(index, 0) for index in range(max(sizes, default=0))), initial=1
    )
    return sorted_df.withColumn(
        rank_col, constant_array(start_ranks, "BIGINT")[partition_id] + row_offset
    ).drop("_id")


def latest_per_key(df: DataFrame, key: str, version_cols: Sequence[str]) -> DataFrame:
    """Deduplicate by key, keeping the highest version. Partial aggregation reduces hot keys before the shuffle."""
    value_cols = [name for name in df.columns if name != key]
    latest_record = F.max_by(F.struct(*value_cols), F.struct(*version_cols)).alias(
        "newest"
    )
    return (
        df.groupBy(key).agg(latest_record).select(key, "newest.*").select(*df.columns)
    )
