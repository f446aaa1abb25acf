"""A toxicity classifier on character n-grams, scaled by naive Bayes log-count ratios (Wang and Manning, 2012).

Each feature indicates the presence of an n-gram, scaled by its log-likelihood ratio between toxic and clean
texts. Logistic regression then learns a weight for each ratio. Only n-grams associated with the label are
selected as features, so an insult is not diluted by a long surrounding text.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from starsift.llm.arrays import owners, unique_counts
from starsift.llm.frames import map_text_chunks, materialize_frame
from starsift.llm.texts import chunks, normalize_texts, gram_hashes

# Leaves ten bits of a packed 32-bit key for the row index within its chunk.
_BUCKET_BITS = 22
_BUCKETS = 1 << _BUCKET_BITS
# Sentinel bucket that stores the number of texts per label.
_TOTAL_BUCKET = _BUCKETS
# High enough that, across all buckets, hardly any reach it by chance.
_CHI_SQUARE_THRESHOLD = 35.0
# Vectors with a much larger L2 norm are scaled to unit length, so one insult counts nearly as much as ten.
_SOFT_LENGTH = 10.0


@dataclass(frozen=True)
class ToxicityModel:
    """The selected hash buckets, in ascending order, with their log-count ratios and learned coefficients."""

    orders: tuple[int, ...]
    buckets: np.ndarray
    ratios: np.ndarray
    coefficients: np.ndarray
    intercept: float


def fit_toxicity(
    labelled_df: DataFrame,
    orders: Sequence[int] = (4, 5, 6, 7),
    max_features: int = 20_000,
    smoothing: float = 0.1,
    penalty: float = 0.1,
    max_iter: int = 50,
) -> ToxicityModel:
    """Fit a model on ``text`` and a 0/1 ``label``. Counting and regression both run on the executors.

    Selects up to ``max_features`` n-grams whose chi-square is significant or at least half the maximum.
    Class weights are balanced so both labels contribute equally to the loss. The L2 ``penalty`` is relative
    to the summed loss, so its effect decreases as the training set grows.

    Rows with a null or invalid label are dropped, null texts are treated as empty, and rows are not
    deduplicated. If either class has no n-grams, the model predicts the smoothed prior of label 1 for every
    text, which is 0.5 for empty input.
    """
    orders = tuple(orders)
    examples = labelled_df.where(F.col("label").isin(0, 1)).select(
        "text", F.col("label").cast("int")
    )
    counts = materialize_frame(_presence_counts(examples, orders))
    sums = (
        counts.groupBy(F.col("bucket") == _TOTAL_BUCKET).sum("clean", "toxic").collect()
    )
    totals = {is_total_bucket: (clean, toxic) for is_total_bucket, clean, toxic in sums}
    (n_clean, n_toxic), (n_clean_ngrams, n_toxic_ngrams) = totals.get(
        True, (0, 0)
    ), totals.get(False, (0, 0))
    if not (n_clean_ngrams and n_toxic_ngrams):
        empty = np.zeros(0, np.int32)
        return ToxicityModel(
            orders, empty, empty, empty, math.log((n_toxic + 1) / (n_clean + 1))
        )

    odds = n_toxic_ngrams / n_clean_ngrams
    chi_square = (F.col("toxic") - odds * F.col("clean")) ** 2 / (
        odds * (F.col("toxic") + F.col("clean"))
    )
    ngrams = counts.where(F.col("bucket") != _TOTAL_BUCKET).withColumn(
        "chi_square", chi_square
    )
    top_ngrams = ngrams.orderBy(F.desc("chi_square"), "bucket").take(max_features)
    threshold = min(_CHI_SQUARE_THRESHOLD, top_ngrams[0].chi_square / 2)
    buckets, clean, toxic = np.array(
        sorted(ngram[:3] for ngram in top_ngrams if ngram.chi_square >= threshold)
    ).T
    # Smoothing in proportion to class size shrinks the log-count ratio of a rare n-gram towards zero.
    ratios = np.log((toxic + smoothing) / (clean * odds + smoothing))

    n_texts = n_clean + n_toxic
    class_weight = n_texts / 2 / F.when(F.col("label") == 1, n_toxic).otherwise(n_clean)
    estimator = LogisticRegression(
        regParam=penalty / n_texts,
        maxIter=max_iter,
        tol=1e-4,
        standardization=False,
        weightCol="weight",
    )
    model = estimator.fit(
        materialize_frame(
            _build_feature_vectors(examples, orders, buckets, ratios)
        ).withColumn("weight", class_weight)
    )
    return ToxicityModel(
        orders, buckets, ratios, model.coefficients.toArray(), model.intercept
    )


def score_toxicity(documents: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add ``score``, the probability that the full ``text`` is toxic, assuming equal class priors.

    Null and empty texts score the same as a text with no selected n-grams. Identical texts get identical
    scores. All rows are preserved, including duplicates and null ids, and empty input gives empty output.
    An existing ``score`` column is overwritten.
    """

    def predict_proba(texts: pa.Array) -> list[np.ndarray]:
        rows, feature_indices, values = scaled_features(
            texts, model.orders, model.buckets, model.ratios
        )
        margins = model.intercept + np.bincount(
            rows, values * model.coefficients[feature_indices], len(texts)
        )
        return [np.exp(-np.logaddexp(0, -margins))]

    return documents.withColumns(map_text_chunks(predict_proba, "score DOUBLE"))


def present_buckets(
    texts: pa.Array, orders: Sequence[int], bucket_mask: np.ndarray | None = None
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted, distinct (row index, n-gram bucket) pairs for one chunk of texts."""
    normalized = normalize_texts(texts)
    rows, packed_keys = owners(normalized.bounds), []
    for order in orders:
        buckets = gram_hashes(normalized.codes, order) >> (32 - _BUCKET_BITS)
        within_row = rows[: len(buckets)] == rows[order - 1 :]
        positions = np.flatnonzero(
            within_row
            if bucket_mask is None
            else within_row & bucket_mask.take(buckets)
        )
        packed_keys.append(rows[positions] << _BUCKET_BITS | buckets[positions])
    return np.divmod(unique_counts(np.concatenate(packed_keys))[0], _BUCKETS)


def scaled_features(
    texts: pa.Array, orders: Sequence[int], buckets: np.ndarray, ratios: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the non-zero features in COO format: row indices, indices into ``buckets`` and values."""
    bucket_mask = np.zeros(_BUCKETS, bool)
    bucket_mask[buckets] = True
    rows, matched_buckets = present_buckets(texts, orders, bucket_mask)
    feature_indices = np.searchsorted(buckets, matched_buckets)
    norms = np.sqrt(np.bincount(rows, ratios[feature_indices] ** 2) + _SOFT_LENGTH**2)
    return rows, feature_indices, ratios[feature_indices] / norms[rows]


def _presence_counts(examples: DataFrame, orders: Sequence[int]) -> DataFrame:
    """Count the clean and toxic texts containing each bucket, aggregating per partition before the shuffle."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros((_BUCKETS + 1, 2), np.int32)
        for batch in batches:
            labels = batch["label"].to_numpy()
            counts[_TOTAL_BUCKET] += np.bincount(labels, minlength=2)
            for chunk in chunks(batch["text"]):
                rows, buckets = present_buckets(batch["text"][chunk], orders)
                np.add.at(
                    counts.ravel(), 2 * buckets + labels[chunk][rows], np.int32(1)
                )
        nonzero = np.flatnonzero(counts[:, 0] | counts[:, 1])
        yield pa.record_batch(
            {
                "bucket": nonzero,
                "clean": counts[nonzero, 0],
                "toxic": counts[nonzero, 1],
            }
        )

    partial_counts = examples.mapInArrow(
        count_partition, "bucket BIGINT, clean INT, toxic INT"
    )
    return partial_counts.groupBy("bucket").agg(
        F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic")
    )


def _build_feature_vectors(
    examples: DataFrame, orders: Sequence[int], buckets: np.ndarray, ratios: np.ndarray
) -> DataFrame:
    """Return each example's label and sparse MLlib feature vector."""
    vector_type = to_arrow_type(VectorUDT())

    def vectorize_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for chunk in (
            batch[rows] for batch in batches for rows in chunks(batch["text"])
        ):
            rows, feature_indices, values = scaled_features(
                chunk["text"], orders, buckets, ratios
            )
            bounds = np.searchsorted(rows, np.arange(len(chunk) + 1))
            type_tags = np.zeros(len(chunk), np.int8)
            sizes = np.full(len(chunk), len(buckets), np.int32)
            list_arrays = [
                pa.ListArray.from_arrays(bounds, part)
                for part in (feature_indices.astype(np.int32), values)
            ]
            sparse_vectors = pa.StructArray.from_arrays(
                [type_tags, sizes, *list_arrays], vector_type.names
            ).cast(vector_type)
            yield pa.record_batch({"label": chunk["label"], "features": sparse_vectors})

    return examples.mapInArrow(
        vectorize_batches,
        StructType().add("label", "integer").add("features", VectorUDT()),
    )
