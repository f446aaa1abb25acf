"""Multinomial Naive Bayes.

The TF-IDF sum for a class and bucket equals the bucket's IDF times the class's token count in that bucket. The IDF
and the model therefore come from the same aggregation, and training takes a single pass with no caching.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce
from typing import ClassVar

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starsift.functions.stats import logistic
from starsift.functions.vectors import array_sum
from starsift.operators.counts import (
    TOTAL_BUCKET,
    ClassCounts,
    bucket_totals,
    count_histogram,
)
from starsift.operators.features import (
    DEFAULT_WIDTH,
    select_hashed_features,
    with_linear_score,
)
from starsift.operators.labels import BINARY_LABELS
from starsift.operators.ranking import rank_all
from starsift.operators.selection import select_top_buckets, chi_square
from starsift.session import cached, staged

# Each label's unnormalized log score, and the posterior of label 1.
DETAIL_COLUMNS = frozenset({"score_0", "score_1", "probability_1"})

# Smaller probabilities are flushed to 0 because they lose precision near floating-point underflow.
_MIN_PROBABILITY = 1e-300


@dataclass(frozen=True, eq=False)
class NaiveBayesModel:
    """Log priors and log bucket probabilities, one row per label. Unselected buckets have weight 0."""

    kind: ClassVar[str] = "nb"

    labels: tuple
    log_priors: np.ndarray
    log_weights: np.ndarray
    smoothing: float
    idf: np.ndarray | None = None
    n_rows: tuple[int, ...] = ()
    kept_buckets: tuple[int, ...] | None = None

    @property
    def width(self) -> int:
        return self.log_weights.shape[1]

    @property
    def n_train(self) -> int:
        return sum(self.n_rows)

    @property
    def has_margin(self) -> bool:
        return set(self.labels) <= set(BINARY_LABELS)

    @property
    def coefficients(self) -> np.ndarray:
        """Per-feature weights in the log-odds of the second label. Binary models only."""
        first, second = self.log_weights
        return second - first

    @property
    def intercept(self) -> float:
        """Prior log-odds of the second label. Binary models only."""
        first, second = self.log_priors
        return float(second - first)

    def predict(self, df: DataFrame) -> DataFrame:
        """Add ``prediction``, the label with the highest log score. Ties go to the first label.

        Models with labels 0 and 1 also add ``margin``, the score of label 1 minus that of label 0. It is null if
        either label was missing from the training data.
        """
        if self.labels != BINARY_LABELS:
            scored_df = self.with_best_class(df).drop("best_score")
            return (
                scored_df.withColumn("margin", _null_double())
                if self.has_margin
                else scored_df
            )
        scored_df = with_linear_score(
            df, self.idf * self.coefficients, self.intercept, "margin"
        )
        return scored_df.withColumn("prediction", (F.col("margin") > 0).cast("double"))

    def predict_in_detail(self, df: DataFrame) -> DataFrame:
        """Run ``predict`` and add the ``DETAIL_COLUMNS``. For models with labels 0 and 1."""
        df = self.predict(df).withColumn("probability_1", logistic(F.col("margin")))
        for label, name in zip(BINARY_LABELS, ("score_0", "score_1")):
            df = (
                self._with_score(df, label, name)
                if label in self.labels
                else df.withColumn(name, _null_double())
            )
        return df

    def with_best_class(self, df: DataFrame) -> DataFrame:
        """Add ``prediction`` and its log score, ``best_score``, for any number of labels."""
        return self._with_all_scores(df).select(*df.columns, "best_score", "prediction")

    def class_probabilities(self, df: DataFrame, *keep_cols: str) -> DataFrame:
        """Return one row per comment and ``label``, with the log ``score``, ``probability`` and ``prediction``."""
        # Subtract the max score before exponentiating to avoid underflow on long comments.
        exp_scores = F.transform(
            "_scores", lambda score: F.exp(score - F.col("best_score"))
        )
        scores_df = self._with_all_scores(df).withColumn(
            "_total", array_sum(exp_scores)
        )
        scores_df = scores_df.select(
            "*", F.posexplode("_scores").alias("_class", "score")
        )
        softmax = F.exp(F.col("score") - F.col("best_score")) / F.col("_total")
        probability = (
            F.when(softmax >= _MIN_PROBABILITY, softmax)
            .otherwise(0.0)
            .alias("probability")
        )
        label = F.array(*map(F.lit, self.labels))[F.col("_class")].alias("label")
        return scores_df.select(*keep_cols, label, "score", probability, "prediction")

    def _with_all_scores(self, df: DataFrame) -> DataFrame:
        score_cols = {
            label: f"_score_{index}" for index, label in enumerate(self.labels)
        }
        for label, name in score_cols.items():
            df = self._with_score(df, label, name)
        df = df.withColumn(
            "_scores", F.array(*score_cols.values()).cast("array<double>")
        )
        best_labels = [
            F.when(F.col(name) == F.col("best_score"), F.lit(label))
            for label, name in score_cols.items()
        ]
        prediction = F.coalesce(*best_labels) if best_labels else _null_double()
        return df.withColumn("best_score", F.array_max("_scores")).withColumn(
            "prediction", prediction
        )

    def _with_score(self, df: DataFrame, label, output_col: str) -> DataFrame:
        index = self.labels.index(label)
        return with_linear_score(
            df, self.idf * self.log_weights[index], self.log_priors[index], output_col
        )


@dataclass(frozen=True)
class NaiveBayes:
    """``smoothing`` is added to every row count and feature sum. ``n_features`` enables chi-square selection."""

    width: int = DEFAULT_WIDTH
    smoothing: float = 1.0
    n_features: int | None = None

    def __post_init__(self):
        if not self.smoothing > 0:
            raise ValueError(f"smoothing must be positive, not {self.smoothing}")
        if self.n_features is not None and self.n_features < 1:
            raise ValueError(f"n_features must be at least 1, not {self.n_features}")

    def fit(self, train_df: DataFrame) -> NaiveBayesModel:
        if self.n_features is None:
            return self.from_counts(ClassCounts.of(train_df, self.width))
        return self.from_counts(
            *count_and_select_features(train_df, self.width, self.n_features)
        )

    def from_counts(
        self, counts: ClassCounts, kept_buckets: Sequence[int] | None = None
    ) -> NaiveBayesModel:
        idf = counts.idf()
        selected = slice(None) if kept_buckets is None else sorted(kept_buckets)
        log_weights = np.zeros(counts.term_freq.shape)
        log_weights[:, selected] = self._log_shares(
            (counts.term_freq * idf)[:, selected]
        )
        return NaiveBayesModel(
            labels=counts.labels,
            log_priors=self._log_shares(counts.n_rows),
            log_weights=log_weights,
            smoothing=self.smoothing,
            idf=idf,
            n_rows=tuple(counts.n_rows.tolist()),
            kept_buckets=None if kept_buckets is None else tuple(kept_buckets),
        )

    def classify_among_many(
        self,
        train_df: DataFrame,
        test_df: DataFrame,
        *keep_cols: str,
        classes_per_pass: int = 32,
    ) -> DataFrame:
        """Train and predict with an arbitrary number of classes. Ties go to the most frequent class.

        Labels and counts stay on the executors and are collected and redistributed in batches of ``classes_per_pass``
        classes. Each batch stores only its best class per ``doc_id``, and a final aggregation picks the overall best.
        """
        totals_df = staged(bucket_totals(train_df, [self.width], "label"))
        pooled_counts = ClassCounts.pooled(totals_df, self.width)
        sizes_df = totals_df.filter(F.col("bucket") == TOTAL_BUCKET).select(
            "label", F.col("doc_freq").alias("size")
        )
        classes_df = rank_all(sizes_df, [F.desc("size"), F.col("label")], "rank")
        n_classes, batch_results = classes_df.count(), []
        smoothed_row_count = pooled_counts.n_rows.sum() + n_classes * self.smoothing
        if not n_classes:
            return test_df.select(
                *keep_cols,
                F.lit(None).cast(train_df.schema["label"].dataType).alias("prediction"),
            )

        keys = list(dict.fromkeys(["doc_id", *keep_cols]))
        with cached(select_hashed_features(test_df, self.width, *keys)) as df:
            for start_rank in range(1, n_classes + 1, classes_per_pass):
                batch_df = classes_df.filter(
                    F.col("rank").between(start_rank, start_rank + classes_per_pass - 1)
                )
                counts = ClassCounts.from_arrow(
                    totals_df.join(batch_df, "label", "semi").toArrow(), self.width
                )
                order = np.argsort(-counts.n_rows, kind="stable")
                model = NaiveBayesModel(
                    labels=tuple(counts.labels[index] for index in order),
                    log_priors=np.log(
                        (counts.n_rows[order] + self.smoothing) / smoothed_row_count
                    ),
                    log_weights=self._log_shares(
                        counts.term_freq[order] * pooled_counts.idf()
                    ),
                    smoothing=self.smoothing,
                    idf=pooled_counts.idf(),
                )
                sort_key = F.struct(
                    "best_score", F.lit(-start_rank).alias("precedence")
                ).alias("lead")
                batch_results.append(
                    staged(
                        model.with_best_class(df).select(*keys, "prediction", sort_key)
                    )
                )
        best_df = (
            reduce(DataFrame.union, batch_results)
            .groupBy(*keys)
            .agg(F.max_by("prediction", "lead").alias("prediction"))
        )
        return best_df.select(*keep_cols, "prediction")

    def _log_shares(self, sums: np.ndarray) -> np.ndarray:
        smoothed = sums + self.smoothing
        return np.log(smoothed / smoothed.sum(axis=-1, keepdims=True))


def count_and_select_features(
    train_df: DataFrame, width: int, k: int
) -> tuple[ClassCounts, tuple[int, ...]]:
    """Compute the class counts and the top ``k`` buckets by chi-square in a single pass."""
    histogram_df = staged(count_histogram(train_df, width))
    counts = ClassCounts.from_histogram(histogram_df, width)
    class_sizes = dict(zip(counts.labels, counts.n_rows.tolist()))
    return counts, select_top_buckets(chi_square(histogram_df, class_sizes, width), k)


def _null_double() -> Column:
    return F.lit(None).cast("double")
