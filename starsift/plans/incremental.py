"""Incrementally update a saved Naive Bayes model without rereading earlier batches."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from starsift.classifiers import NaiveBayes
from starsift.operators.counts import ClassCounts
from starsift.operators.features import WidthMismatchError
from starsift.sources.models import read_model_rows, save_model
from starsift.sources.tables import Table

_COUNT_MATRIX = pa.list_(pa.list_(pa.int64()))


def merge_batch(
    examples: DataFrame,
    batch_id: str,
    model_path: str,
    classifier: NaiveBayes = NaiveBayes(),
    retracted: DataFrame | None = None,
    in_order: bool = False,
) -> bool:
    """Merge labelled comments into the model at ``model_path``, creating it if needed. Return whether it changed.

    The result, including IDF, equals a single fit on all batches. Bucket counts and batch IDs are
    saved in the same row as the model weights, so the merge is atomic and idempotent.
    ``retracted`` holds comments from earlier batches to subtract. When batches arrive ``in_order``, as in
    streaming, only the latest can be replayed, so only its ID is stored.
    """
    if classifier.n_features is not None:
        raise ValueError("A model with selected features cannot be updated.")
    spark = examples.sparkSession
    counts = ClassCounts.empty(classifier.width)
    merged_batch_ids = []
    if Table(spark, model_path).folders():
        counts, merged_batch_ids = _read_state(
            read_model_rows(spark, model_path), classifier.width
        )
    if batch_id in merged_batch_ids:
        return False

    counts += ClassCounts.of(examples, classifier.width)
    if retracted is not None:
        counts -= ClassCounts.of(retracted, classifier.width)
    state = {
        "doc_freq": pa.array([list(counts.doc_freq)], _COUNT_MATRIX),
        "term_freq": pa.array([list(counts.term_freq)], _COUNT_MATRIX),
        "batches": pa.array(
            [[batch_id] if in_order else [*merged_batch_ids, batch_id]]
        ),
    }
    save_model(
        spark, classifier.from_counts(counts), model_path, extras=state, may_forget=True
    )
    return True


def _read_state(model_df: DataFrame, width: int) -> tuple[ClassCounts, list[str]]:
    if "batches" not in model_df.columns:
        raise ValueError(
            "This model was saved without its bucket counts and cannot be updated."
        )
    (row,) = (
        model_df.select("width", "labels", "n_rows", "doc_freq", "term_freq", "batches")
        .toArrow()
        .to_pylist()
    )
    if row["width"] != width:
        raise WidthMismatchError(
            f"The stored model has width {row['width']}, but the new features have {width}."
        )
    matrices = (
        np.array(row[name], dtype=np.int64).reshape(-1, width)
        for name in ("doc_freq", "term_freq")
    )
    return (
        ClassCounts(
            tuple(row["labels"]), np.array(row["n_rows"], dtype=np.int64), *matrices
        ),
        row["batches"],
    )
