"""Hash bucket counts, the sufficient statistics for both IDF and Naive Bayes.

Counts are computed in one pass over the comments and aggregated map-side, so hot buckets and
imbalanced labels cause no shuffle skew. They are also additive: a model can add a new batch or
exclude a fold without rescanning the other comments.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starsift.functions.stats import inverse_document_frequency
from starsift.operators.features import (
    all_buckets,
    entries,
    hash_tokens,
    term_frequencies,
    tf_column,
)

# Sentinel bucket added to every comment, so that rows are counted in the same pass as buckets.
TOTAL_BUCKET = -1

# Maximum model size (labels times buckets), equivalent to 128 MB of weights.
MAX_MODEL_CELLS = 1 << 24


def explode_buckets(
    comments: DataFrame, widths: Sequence[int], *keep_cols: str
) -> DataFrame:
    """Explode comments into one row per ``width`` and non-empty ``bucket``, with ``tf``. Includes ``TOTAL_BUCKET``."""
    width_structs = ", ".join(
        f"struct({width} AS width, {tf_column(width)} AS counts)" for width in widths
    )
    stacked_df = hash_tokens(comments, *widths).select(
        *keep_cols, F.expr(f"inline(array({width_structs}))")
    )
    exploded_df = entries(
        stacked_df, "counts", "tf", *keep_cols, "width", extra_bucket=TOTAL_BUCKET
    )
    return exploded_df.withColumn("tf", F.expr("coalesce(bigint(tf), 0)"))


def bucket_totals(
    comments: DataFrame, widths: Sequence[int], *group_cols: str
) -> DataFrame:
    """Aggregate ``doc_freq`` (comment count) and ``term_freq`` (token count) by group, width and bucket."""
    return (
        explode_buckets(comments, widths, *group_cols)
        .groupBy(*group_cols, "width", "bucket")
        .agg(F.count("*").alias("doc_freq"), F.sum("tf").alias("term_freq"))
    )


def count_histogram(examples: DataFrame, width: int) -> DataFrame:
    """Return the comment count ``n`` per ``label``, ``bucket`` and non-zero term frequency ``tf``."""
    return (
        explode_buckets(examples, [width], "label")
        .groupBy("label", "bucket", "tf")
        .agg(F.count("*").alias("n"))
    )


def idf_table(comments: DataFrame, width: int) -> DataFrame:
    """Return ``df`` and ``idf`` for every bucket, including unused ones."""
    n_rows = comments.agg(F.count("*")).scalar()
    return (
        term_frequencies(comments, width)
        .unionByName(
            all_buckets(comments.sparkSession, width), allowMissingColumns=True
        )
        .groupBy("bucket")
        .agg(F.count("tf").alias("df"))
        .withColumn("idf", inverse_document_frequency(F.col("df"), n_rows))
    )


def fit_idfs(comments: DataFrame, widths: Sequence[int]) -> dict[int, np.ndarray]:
    """Compute IDF weights for multiple widths in one pass over the comments."""
    totals = bucket_totals(
        comments.withColumn("label", F.lit(0)), widths, "label"
    ).toArrow()
    return {
        w: ClassCounts.from_arrow(totals.filter(pc.field("width") == w), w).idf()
        for w in widths
    }


def fit_idf(comments: DataFrame, width: int) -> np.ndarray:
    """Compute the IDF weight of every bucket in one pass over the comments."""
    return fit_idfs(comments, [width])[width]


@dataclass(frozen=True, eq=False)
class ClassCounts:
    """Bucket totals as arrays, with one row per observed label in ascending order."""

    labels: tuple
    n_rows: np.ndarray
    doc_freq: np.ndarray
    term_freq: np.ndarray

    @classmethod
    def empty(cls, width: int, labels: Sequence = ()) -> ClassCounts:
        matrices = np.zeros((2, len(labels), width), dtype=np.int64)
        return cls(tuple(labels), np.zeros(len(labels), dtype=np.int64), *matrices)

    @classmethod
    def of(cls, examples: DataFrame, width: int) -> ClassCounts:
        # This limit is only exceeded when there are too many labels, in which case ``from_arrow`` raises.
        max_cells = MAX_MODEL_CELLS // width * (width + 1)
        totals = bucket_totals(
            examples.filter(F.col("label").isNotNull()), [width], "label"
        )
        return cls.from_arrow(totals.limit(max_cells + 1).toArrow(), width)

    @classmethod
    def from_histogram(cls, histogram: DataFrame, width: int) -> ClassCounts:
        totals = histogram.groupBy("label", "bucket").agg(
            F.sum("n").alias("doc_freq"),
            F.sum(F.col("n") * F.col("tf")).alias("term_freq"),
        )
        return cls.from_arrow(totals.toArrow(), width)

    @classmethod
    def pooled(cls, totals: DataFrame, width: int) -> ClassCounts:
        """Build counts from ``bucket_totals``, merging all labels into a single class."""
        sums = totals.groupBy("bucket").agg(
            *(F.sum(name).alias(name) for name in ("doc_freq", "term_freq"))
        )
        return cls.from_arrow(sums.withColumn("label", F.lit(0)).toArrow(), width)

    @classmethod
    def from_arrow(cls, totals: pa.Table, width: int) -> ClassCounts:
        """Build counts from collected ``bucket_totals``, summing duplicate cells and dropping null labels."""
        totals = totals.filter(pc.field("label").is_valid())
        labels, class_indices = np.unique(
            totals["label"].to_numpy(), return_inverse=True
        )
        if len(labels) * width > MAX_MODEL_CELLS:
            raise ValueError(
                f"{len(labels)} labels are too many for one model; see NaiveBayes.classify_among_many."
            )
        # TOTAL_BUCKET is -1, so it indexes the extra last column.
        doc_freq, term_freq = np.zeros((2, len(labels), width + 1), dtype=np.int64)
        cell_indices = (class_indices, totals["bucket"].to_numpy())
        np.add.at(doc_freq, cell_indices, totals["doc_freq"].to_numpy())
        np.add.at(term_freq, cell_indices, totals["term_freq"].to_numpy())
        return cls(
            tuple(labels.tolist()),
            doc_freq[:, TOTAL_BUCKET],
            doc_freq[:, :width],
            term_freq[:, :width],
        )

    @property
    def width(self) -> int:
        return self.doc_freq.shape[1]

    def idf(self) -> np.ndarray:
        return np.log((self.n_rows.sum() + 1) / (self.doc_freq.sum(axis=0) + 1))

    def __add__(self, other: ClassCounts) -> ClassCounts:
        total = ClassCounts.empty(self.width, sorted({*self.labels, *other.labels}))
        for counts in (self, other):
            class_indices = [total.labels.index(label) for label in counts.labels]
            total.n_rows[class_indices] += counts.n_rows
            total.doc_freq[class_indices] += counts.doc_freq
            total.term_freq[class_indices] += counts.term_freq
        return total

    def __sub__(self, other: ClassCounts) -> ClassCounts:
        """Subtract the counts in ``other`` and drop labels with no remaining rows."""
        diff = self + ClassCounts(
            other.labels, -other.n_rows, -other.doc_freq, -other.term_freq
        )
        nonzero = np.flatnonzero(diff.n_rows)
        labels = tuple(diff.labels[index] for index in nonzero)
        return ClassCounts(
            labels,
            diff.n_rows[nonzero],
            diff.doc_freq[nonzero],
            diff.term_freq[nonzero],
        )
