"""Word frequencies. Words are compared without normalizing case, whitespace or Unicode form."""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from functools import reduce

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starsift.operators.features import explode_tokens
from starsift.operators.ranking import rank_all, top, top_per_group
from starsift.session import create_small_dataframe

DEFAULT_REPORT_SIZE = 100

# Summaries of this size undercount a word by less than 1/50,000 of all occurrences.
_SUMMARY_CAPACITY = 50_000
# Sketches are pre-merged in this many groups so that no single task receives every partition's sketch.
_SKETCH_MERGE_GROUPS = 256
# 2^15 HyperLogLog registers give a standard error of about 0.6%.
_REGISTER_BITS = 15


def explode_words(comments: DataFrame, *keep_cols: str) -> DataFrame:
    """Return one row per occurrence of a non-null ``word``."""
    return comments.select(*keep_cols, F.explode("words").alias("word")).filter(
        F.col("word").isNotNull()
    )


def count_words(comments: DataFrame, *group_cols: str) -> DataFrame:
    """Return the occurrence count ``n`` of each ``word`` per group."""
    return (
        explode_words(comments, *group_cols)
        .groupBy(*group_cols, "word")
        .agg(F.count("*").alias("n"))
    )


def top_words(counts: DataFrame, k: int = DEFAULT_REPORT_SIZE) -> DataFrame:
    """Return the ``k`` most frequent words with their ``word_rank``, breaking ties by code point order."""
    return top(counts, _most_frequent_first(), k, "word_rank")


def rank_words(counts: DataFrame) -> DataFrame:
    """Rank the entire vocabulary by frequency, adding a consecutive ``word_rank``."""
    return rank_all(counts, _most_frequent_first(), "word_rank")


def top_words_per_group(counts: DataFrame, group_col: str, k: int) -> DataFrame:
    """Return the ``k`` most frequent words per group, with their ``word_rank`` within the group."""
    return top_per_group(counts, group_col, _most_frequent_first(), k, "word_rank")


def with_share(report: DataFrame, counts: DataFrame, group_col: str) -> DataFrame:
    """Add each reported word's ``share`` of all occurrences in its group."""
    totals = counts.groupBy(group_col).agg(F.sum("n").alias("total"))
    return (
        report.join(totals, group_col)
        .withColumn("share", F.col("n") / F.col("total"))
        .drop("total")
    )


def estimate_top_words(
    comments: DataFrame,
    k: int = DEFAULT_REPORT_SIZE,
    summary_words: int = _SUMMARY_CAPACITY,
) -> DataFrame:
    """Estimate the ``k`` most frequent words from a fixed-size summary per partition instead of the full vocabulary.

    Uses the Misra-Gries (1982) heavy hitters algorithm: on overflow, every counter (``credit``) is decremented by
    the largest evicted counter. A word's estimate is a separate count of its occurrences while in the summary.
    """
    capacity = max(k, summary_words)

    def merge_summaries(partials: list[pa.Table]) -> pa.Table:
        sums = (
            pa.concat_tables(partials)
            .group_by("word", use_threads=False)
            .aggregate([("credit", "sum"), ("n", "sum")])
        )
        ranked = sums.sort_by([("credit_sum", "descending"), ("n_sum", "descending")])
        retained = ranked[:capacity]
        decrement = ranked["credit_sum"][capacity] if len(ranked) > capacity else 0
        return pa.table(
            {
                "word": retained["word"],
                "credit": pc.subtract(retained["credit_sum"], decrement),
                "n": retained["n_sum"],
            }
        )

    def summarize_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        partials = []
        for batch in batches:
            words, counts = (
                batch["words"].flatten().drop_null().value_counts().flatten()
            )
            partials.append(pa.table({"word": words, "credit": counts, "n": counts}))
            if sum(map(len, partials)) > 4 * capacity:
                partials = [merge_summaries(partials)]
        if partials:
            yield from merge_summaries(partials).drop_columns("credit").to_batches()

    summaries = comments.select("words").mapInArrow(
        summarize_partition, "word STRING, n BIGINT"
    )
    return top_words(
        summaries.groupBy("word").agg(F.sum("n").alias("n")), k
    ).withColumnRenamed("n", "n_estimate")


def estimate_vocabulary(collections: Mapping[str, DataFrame]) -> DataFrame:
    """Compute total and approximate distinct token counts per collection, plus an ``all`` rollup row.

    Each collection is scanned once; the overall estimate comes from the union of their sketches.
    """
    # Hash tokens first because the sketch ignores empty strings.
    sketch = F.hll_sketch_agg(F.xxhash64("token"), _REGISTER_BITS)
    sketches = [
        explode_tokens(comments)
        .groupBy(_merge_group_id())
        .agg(F.count("*").alias("n_tokens"), sketch.alias("sketch"))
        .select(F.lit(name).alias("table_name"), "n_tokens", "sketch")
        for name, comments in collections.items()
    ]
    default_rows = ((name, 0, None) for name in collections)
    schema = "table_name STRING, n_tokens BIGINT, sketch BINARY"
    return (
        reduce(
            DataFrame.unionByName,
            sketches,
            create_small_dataframe(sketches[0].sparkSession, default_rows, schema),
        )
        .rollup("table_name")
        .agg(
            F.sum("n_tokens").alias("n_tokens"),
            F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("distinct_estimate"),
        )
        .fillna({"table_name": "all"})
    )


def _merge_group_id() -> Column:
    return F.spark_partition_id() % _SKETCH_MERGE_GROUPS


def _most_frequent_first() -> list[Column]:
    return [F.desc("n"), F.asc("word")]
