"""Language identification with hyperdimensional profiles (Joshi, Halseth and Kanerva, 2016).

Every letter has a random vector of +1 and -1. A trigram's vector is the product of its letters' vectors,
each rotated by its position. A text's profile is the sum of its trigram vectors, a language's prototype is the
sum of its texts' profiles, and a text is assigned the language whose prototype has the highest cosine similarity.

Training is a single pass that shuffles one vector per batch and language. Prediction is map-only.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starsift.llm.arrays import mix64, owners, run_bounds, unique_counts
from starsift.llm.frames import map_text_chunks
from starsift.llm.texts import chunks, normalize_texts

UNDETERMINED = "und"

_CHUNK_LIMITS = {"max_bytes": 1 << 18, "max_rows": 64}
_TRIGRAM_BATCH_SIZE = 256
# Normalized profiles are summed as fixed-point integers at this scale, so the sum is order-independent.
_PRECISION = 1 << 16


@dataclass(frozen=True)
class LanguageModel:
    """One unit-length prototype vector per language."""

    languages: tuple[str, ...]
    prototypes: np.ndarray


def fit_languages(
    labelled_df: DataFrame, dimensions: int = 2048, max_languages: int = 1000
) -> LanguageModel:
    """Fit language prototypes from ``text`` and ``lang``. Rows are weighted equally, regardless of text length.

    Rows with a null ``lang`` or no letters are skipped, and rows are not deduplicated. An empty DataFrame
    produces a model with no languages. Raises ValueError if there are more than ``max_languages`` labels.
    """
    if dimensions <= 0 or dimensions % 64:
        raise ValueError("dimensions must be a positive multiple of 64.")

    def sum_profiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sums = defaultdict(int)
            for chunk in chunks(batch["text"], **_CHUNK_LIMITS):
                profiles = np.rint(
                    _PRECISION
                    * _l2_normalize(trigram_profiles(batch["text"][chunk], dimensions))
                ).astype(np.int64)
                for language, profile in zip(
                    batch["lang"][chunk].to_pylist(), profiles
                ):
                    if profile.any():
                        sums[language] += profile
            vectors = pa.array(sums.values(), pa.list_(pa.int64()))
            yield pa.record_batch(
                {"lang": pa.array(sums.keys(), pa.string()), "vector": vectors}
            )

    rows = (
        labelled_df.select("text", F.col("lang").cast("string"))
        .dropna()
        .mapInArrow(sum_profiles, "lang STRING, vector ARRAY<BIGINT>")
        .select("lang", F.posexplode("vector").alias("dimension", "value"))
        .groupBy("lang", "dimension")
        .agg(F.sum("value").alias("value"))
        .groupBy("lang")
        .agg(
            F.sort_array(F.collect_list(F.struct("dimension", "value")))["value"].alias(
                "vector"
            )
        )
        .orderBy("lang")
        .take(max_languages + 1)
    )
    if len(rows) > max_languages:
        raise ValueError(f"lang holds more than {max_languages} languages.")
    prototypes = np.array([row.vector for row in rows], float).reshape(
        len(rows), dimensions
    )
    return LanguageModel(tuple(row.lang for row in rows), _l2_normalize(prototypes))


def identify_language(documents: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``lang_pred`` and ``score``, the cosine similarity to that language's prototype, clipped at 0.

    Reads only ``text``, without truncation. Texts that are null or have no letters get ``und`` and 0, as do
    all texts if the model has no languages. Ties are broken alphabetically. All rows are preserved, including
    duplicates and null ids, and empty input produces empty output. Existing ``lang_pred`` and ``score``
    columns are overwritten.
    """
    prototypes_bc = documents.sparkSession.sparkContext.broadcast(model.prototypes)
    labels = np.array([UNDETERMINED, *model.languages], object)

    def predict(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        profiles = _l2_normalize(trigram_profiles(texts, prototypes_bc.value.shape[1]))
        undetermined_scores = np.where(profiles.any(axis=1), -np.inf, 0)
        similarities = np.column_stack(
            [undetermined_scores, profiles @ prototypes_bc.value.T]
        ).round(12)
        return labels[similarities.argmax(axis=1)], similarities.max(axis=1).clip(0, 1)

    return documents.withColumns(
        map_text_chunks(predict, "lang_pred STRING, score DOUBLE", **_CHUNK_LIMITS)
    )


def packed_letter_vectors(letters: np.ndarray, dimensions: int) -> np.ndarray:
    """Return a bit-packed random vector per code point. A set bit encodes -1, so XOR acts as multiplication."""
    return mix64(
        letters[:, None].astype(np.int64) << 32 | np.arange(dimensions // 64)
    ).view(np.uint8)


def trigram_profiles(texts: pa.Array, dimensions: int) -> np.ndarray:
    """Return the weighted sum of trigram vectors for each text.

    A trigram that occurs n times has weight sqrt(n), in units of 1/16, so that a frequently repeated word
    does not dominate the profile.
    """
    normalized = normalize_texts(texts, str.isalpha)
    is_present = np.bincount(normalized.codes) > 0
    letters = np.flatnonzero(is_present)
    letter_ids = (np.cumsum(is_present) - 1).take(normalized.codes)
    rows = owners(normalized.bounds)
    trigrams = (letter_ids[:-2] * len(letters) + letter_ids[1:-1]) * len(
        letters
    ) + letter_ids[2:]
    trigram_row_keys, counts = unique_counts(
        (trigrams * len(texts) + rows[2:])[rows[:-2] == rows[2:]]
    )
    trigrams, rows = np.divmod(trigram_row_keys, len(texts))
    runs = run_bounds(trigrams)
    weights = np.zeros((len(runs) - 1, len(texts)), np.float32)
    weights[owners(runs), rows] = np.rint(16 * np.sqrt(counts))

    trigram_letter_ids = np.unravel_index(trigrams[runs[:-1]], (len(letters),) * 3)
    rotated = [
        np.roll(packed_letter_vectors(letters, dimensions), shift, axis=1)
        for shift in (2, 1, 0)
    ]
    negative_weights = np.zeros((len(texts), dimensions))
    for start in range(0, len(weights), _TRIGRAM_BATCH_SIZE):
        batch = slice(start, start + _TRIGRAM_BATCH_SIZE)
        trigram_bits = np.bitwise_xor.reduce(
            [vectors[ids[batch]] for vectors, ids in zip(rotated, trigram_letter_ids)]
        )
        negative_weights += weights[batch].T @ np.unpackbits(
            trigram_bits, axis=1
        ).astype(np.float32)
    return weights.sum(axis=0, dtype=float)[:, None] - 2 * negative_weights


def _l2_normalize(vectors: np.ndarray) -> np.ndarray:
    norms = np.linalg.norm(vectors, axis=1, keepdims=True)
    return vectors / np.where(norms > 0, norms, 1)
