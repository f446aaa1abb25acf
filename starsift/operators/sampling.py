"""Train/test splitting and class balancing. Both are applied as row filters, so comments are never shuffled."""

from __future__ import annotations

from collections import defaultdict
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starsift.functions.draws import (
    DEFAULT_SEED,
    hash_uniform,
    seeded_digest,
    hash_randint,
)
from starsift.operators.labels import BINARY_LABELS, TOP_RATING

DEFAULT_TRAIN_SHARE = 0.7

_SPLIT_OUTCOMES = 10_000
_DIGEST_DIGITS = 32
# Each counting pass extends the cutoff prefix by this many hex digits, narrowing the search 4,096-fold.
_DIGITS_PER_PASS = 3


class Split(NamedTuple):
    """Disjoint training and test sets."""

    train: DataFrame
    test: DataFrame


def is_training_row(
    train_fraction: float = DEFAULT_TRAIN_SHARE,
    key: Column | str = "doc_id",
    seed: int = DEFAULT_SEED,
) -> Column:
    """Return a predicate for training set membership, based on the row's key and independent of other rows."""
    if not 0 <= train_fraction <= 1:
        raise ValueError(f"train_share must lie between 0 and 1, not {train_fraction}")
    return hash_randint(key, _SPLIT_OUTCOMES, seed) < round(
        train_fraction * _SPLIT_OUTCOMES
    )


def split(
    df: DataFrame,
    train_fraction: float = DEFAULT_TRAIN_SHARE,
    key: Column | str = "doc_id",
    seed: int = DEFAULT_SEED,
) -> Split:
    """Split deterministically into disjoint training and test sets. Keying by text keeps duplicates together."""
    is_train = is_training_row(train_fraction, key, seed)
    return Split(df.filter(is_train), df.filter(~is_train))


def with_fold(
    df: DataFrame, n_folds: int, key: str = "doc_id", seed: int = DEFAULT_SEED
) -> DataFrame:
    """Add ``fold``, from 0, for cross-validation."""
    return df.withColumn("fold", hash_randint(key, n_folds, seed).cast("int"))


def with_slice(
    df: DataFrame, n_slices: int, key: str = "doc_id", seed: int = DEFAULT_SEED
) -> DataFrame:
    """Add a zero-based ``slice`` column, hashed with ``seed + 1`` so it is independent of the split."""
    return df.withColumn("slice", hash_randint(key, n_slices, seed + 1).cast("int"))


def class_sizes(examples: DataFrame) -> DataFrame:
    """Return the row count ``n`` per ``label``."""
    return examples.groupBy("label").agg(F.count("*").alias("n"))


def describe_imbalance(
    comments: DataFrame, top_rating: float = TOP_RATING
) -> DataFrame:
    """Report the count, share and fraction kept by balancing for the positive, negative and unusable classes."""
    rating = F.col("classify")
    counts = comments.agg(
        F.count_if(rating == top_rating).alias("positive"),
        F.count_if(rating < top_rating).alias("negative"),
        F.count("*").alias("total"),
    ).withColumn("unusable", F.col("total") - F.col("positive") - F.col("negative"))
    sample_size = F.when(F.col("class_name") != "unusable", F.col("quota")).otherwise(0)
    return (
        counts.withColumn("quota", F.least("positive", "negative"))
        .unpivot(
            ["total", "quota"], ["positive", "negative", "unusable"], "class_name", "n"
        )
        .filter(F.col("n") > 0)
        .select(
            "class_name",
            "n",
            (F.col("n") / F.col("total")).alias("share"),
            (sample_size / F.col("n")).alias("keep_fraction"),
        )
    )


def balance_classes(
    examples: DataFrame, key: str = "doc_id", seed: int = DEFAULT_SEED
) -> DataFrame:
    """Downsample the majority class to exactly the minority class size. Requires 0/1 labels and unique keys.

    The rows with the smallest digests are kept. To avoid sorting the class, the cutoff digest is found
    by counting rows per digest prefix, in passes that read only the key and the label. A trillion
    rows need four or five passes.
    """
    digest = seeded_digest(key, seed)
    prefix_counts = _count_by_digest_prefix(examples, digest, "")
    if not prefix_counts.keys() <= set(BINARY_LABELS):
        raise ValueError(
            f"Only the labels 0 and 1 can be balanced, not {list(prefix_counts)}"
        )
    minority_label, majority_label = sorted(
        BINARY_LABELS, key=lambda label: sum(prefix_counts[label].values())
    )
    remaining = sum(prefix_counts[minority_label].values())
    if remaining == 0:
        return examples.filter(F.lit(False))

    majority_df = examples.filter(F.col("label") == majority_label)
    while True:
        for cutoff, n in sorted(prefix_counts[majority_label].items()):
            if n >= remaining:
                break
            remaining -= n
        if n == remaining or len(cutoff) == _DIGEST_DIGITS:
            break
        prefix_counts = _count_by_digest_prefix(majority_df, digest, cutoff)
    is_sampled = (F.col("label") == majority_label) & (
        F.substring(digest, 1, len(cutoff)) <= cutoff
    )
    return examples.filter((F.col("label") == minority_label) | is_sampled)


def balance_classes_approx(
    examples: DataFrame, key: str = "doc_id", seed: int = DEFAULT_SEED
) -> DataFrame:
    """Approximately balance classes 0 and 1 with stratified Bernoulli sampling after one counting pass."""
    counts = dict(class_sizes(examples).collect())
    n_negative = counts.get(0.0, 0)
    n_positive = counts.get(1.0, 0)
    class_size = F.when(F.col("label") == 0, n_negative).when(
        F.col("label") == 1, n_positive
    )
    return examples.filter(
        hash_uniform(key, seed) * class_size < min(n_negative, n_positive)
    )


def _count_by_digest_prefix(
    examples: DataFrame, digest: Column, prefix: str
) -> dict[float, dict[str, int]]:
    """Count rows whose digest starts with ``prefix``, by label and a prefix ``_DIGITS_PER_PASS`` digits longer."""
    extended_prefix = F.substring(digest, 1, len(prefix) + _DIGITS_PER_PASS)
    matching_df = examples.filter(digest.startswith(prefix)) if prefix else examples
    prefix_counts: dict[float, dict[str, int]] = defaultdict(dict)
    for label, digits, n in (
        matching_df.groupBy("label", extended_prefix).count().collect()
    ):
        prefix_counts[label][digits] = n
    return prefix_counts
