"""Exact substring deduplication across documents, using multi-level filtering with doubling window sizes.

A window can only be a duplicate if its half-length subwindows are. Each level therefore counts windows of one
length and extends only the duplicates to twice that length. The remaining candidates are extracted as passages
for the next level, until the windows reach their full length or no passages remain.

Testing one half-length subwindow is enough to extend a window, provided all occurrences select the same one.
The subwindow with the minimum hash (the minimizer) is selected, and adjacent windows usually share it. Lower
levels therefore shuffle only a fraction of their windows, with no false negatives. The last level compares every
remaining window by a 128-bit hash.

Each level hashes and shuffles its windows once. Duplicates within a batch are resolved map-side, and only the
earliest document's occurrences are compared across batches. This limits skew: a passage that appears in every
document, or many times in one text, is shuffled by its hash only once per batch.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starsift.llm.arrays import (
    segment_bounds,
    mix64,
    owners,
    segment_ids_at,
    concat_ranges,
    run_bounds,
    sliding_argmin,
    window_hashes,
)
from starsift.llm.frames import map_text_chunks, materialize_frame, text_key, unnest_row
from starsift.llm.texts import chunks, split_words

# A passage is keyed by its document and the offset of its first word in that document.
_PASSAGE_COLUMNS = ["doc_id", "text_key", "start"]
_PASSAGE_SCHEMA = "doc_id BIGINT, text_key BIGINT, start INT"
_RUN_COLUMNS = ["first", "count"]
_RESULT_SCHEMA = "n_words BIGINT, n_removed BIGINT, removed ARRAY<STRUCT<start: INT, end: INT>>, kept_text STRING"
_BATCH_BYTES = 1 << 22


def remove_repeats(
    documents: DataFrame, window: int = 50, levels: int = 3
) -> DataFrame:
    """Remove every span of ``window`` consecutive words that also occurs in a document with a smaller id.

    Adds ``n_words``, ``n_removed``, ``removed`` (word index ranges) and ``kept_text`` (the remaining words
    joined by spaces). Full texts are split on ASCII whitespace and compared without normalization. Windows
    are matched against the original input. Duplicates within a document, or between rows with the same id,
    are kept.

    Null texts have no words. Rows with a null ``doc_id`` are excluded from matching. All rows are preserved,
    including duplicates, and empty input gives empty output. Existing columns with the four output names are
    overwritten.
    """
    if min(window, levels) < 1:
        raise ValueError("window and levels must be positive.")

    def deduplicate_chunk(texts: pa.Array, run_lists: pa.Array) -> Iterator[tuple]:
        return zip(
            *(
                _remove_runs(text or b"", runs, window)
                for text, runs in zip(texts.cast("binary").to_pylist(), run_lists)
            )
        )

    keyed_df = documents.select(
        "doc_id", text_key().alias("text_key"), F.struct("*").alias("row")
    )
    joined_df = keyed_df.join(
        repeated_windows(documents, window, levels), ["doc_id", "text_key"], "left"
    )
    return unnest_row(
        joined_df.withColumn("text", F.col("row.text")),
        map_text_chunks(deduplicate_chunk, _RESULT_SCHEMA, "runs"),
    )


def repeated_windows(documents: DataFrame, window: int, levels: int) -> DataFrame:
    """Return ``doc_id``, ``text_key`` and the ``runs`` (first word, count) of windows found in an earlier document."""
    lengths = sorted({-(-window // 2**level) for level in range(levels)})
    valid_df = documents.filter(F.col("doc_id").isNotNull())
    passages = valid_df.select(
        F.col("doc_id").cast("long"), text_key(), F.lit(0), "text"
    ).toDF(*_PASSAGE_COLUMNS, "text")
    for length, next_length in zip(lengths, lengths[1:]):
        candidates_df = materialize_frame(
            _collect_runs(
                Level(length, next_length).repeats(passages), _PASSAGE_COLUMNS
            )
        )
        passages = materialize_frame(
            _narrow_candidates(
                passages.join(candidates_df, _PASSAGE_COLUMNS), next_length, window
            )
        )
        if passages.isEmpty():
            break

    duplicates_df = Level(window, window).repeats(passages)
    return materialize_frame(
        _collect_runs(
            duplicates_df.withColumn("first", F.col("start") + F.col("first")),
            ["doc_id", "text_key"],
        )
    )


@dataclass(frozen=True)
class Level:
    """One pass that filters windows of ``doubled`` words by testing subwindows of ``length`` words.

    At the last level both lengths are equal, and a window is a duplicate if an earlier document contains it.
    Lower levels match any other document, because a passage's first occurrence must also reach the last level.
    """

    length: int
    doubled: int

    @property
    def is_last(self) -> bool:
        return self.length == self.doubled

    @property
    def key(self) -> list[str]:
        return ["hash", "check"] if self.is_last else ["hash"]

    def repeats(self, passages: DataFrame) -> DataFrame:
        """Return each passage's runs (``first``, ``count``) of windows whose minimizer is a duplicate."""

        def hash_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for rows in chunks(batch["text"], _BATCH_BYTES, len(batch)):
                    yield from self.to_shuffle(batch[rows]).to_batches()

        key_schema = ", ".join(f"{name} BIGINT" for name in self.key)
        schema = (
            f"{_PASSAGE_SCHEMA}, first INT, count INT, {key_schema}, repeats BOOLEAN"
        )
        windows = passages.mapInArrow(
            hash_windows, f"{schema}, first_list ARRAY<INT>, count_list ARRAY<INT>"
        )
        by_hash = Window.partitionBy(self.key)
        compared_id, is_batch_duplicate = (
            F.col(name) if self.is_last else F.max(name).over(by_hash)
            for name in ("doc_id", "repeats")
        )
        is_duplicate = is_batch_duplicate | (
            F.min("doc_id").over(by_hash) < compared_id
        )
        runs = F.arrays_zip(
            *(F.coalesce(f"{name}_list", F.array(name)) for name in _RUN_COLUMNS)
        )
        return (
            windows.withColumn("repeats", is_duplicate)
            .filter("repeats")
            .select(*_PASSAGE_COLUMNS, F.inline(runs).alias(*_RUN_COLUMNS))
        )

    def to_shuffle(self, passages: pa.RecordBatch) -> pa.Table:
        """Pre-aggregate a batch: emit each minimizer from its earliest document, and other occurrences as runs.

        Multiple occurrences within a passage are combined into one row with lists of their positions.
        """
        passage_keys = np.column_stack(
            [passages[name].to_numpy() for name in _PASSAGE_COLUMNS]
        )
        passages = passages.take(np.unique(passage_keys, axis=0, return_index=True)[1])
        windows = pa.table(
            pa.concat_batches(
                [self._tested(passages[rows]) for rows in chunks(passages["text"])]
            )
        )

        doc_ids = windows["doc_id"].to_numpy()
        reduce_by_key = _make_key_reducer(
            [windows[name].to_numpy() for name in self.key]
        )
        min_ids = reduce_by_key(np.minimum, doc_ids)
        compared_ids = doc_ids if self.is_last else reduce_by_key(np.maximum, doc_ids)
        windows = windows.append_column("repeats", pa.array(min_ids < compared_ids))

        is_earliest = doc_ids == min_ids
        repeats_in_doc = is_earliest & (
            reduce_by_key(np.add, is_earliest.astype(int)) > 1
        )
        grouped = windows.filter(repeats_in_doc).group_by(
            [*_PASSAGE_COLUMNS, *self.key, "repeats"], use_threads=False
        )
        run_lists = grouped.aggregate([(name, "list") for name in _RUN_COLUMNS])
        parts = [
            windows.filter(is_earliest & ~repeats_in_doc),
            _coalesce_adjacent_runs(windows.filter(~is_earliest)),
            run_lists,
        ]
        return pa.concat_tables(parts, promote_options="default")

    def _tested(self, passages: pa.RecordBatch) -> pa.RecordBatch:
        """Return the hash of each minimizer and the run of ``doubled``-word windows that share it."""
        words = split_words(passages["text"])
        word_hashes = words.hashes()
        hashes = window_hashes(word_hashes, self.length)
        starts = concat_ranges(
            words.bounds[:-1], np.maximum(np.diff(words.bounds) - self.doubled + 1, 0)
        )
        minimizers = sliding_argmin(hashes >> 32, self.doubled - self.length + 1)[
            starts
        ]
        bounds = run_bounds(minimizers)
        run_starts = starts[bounds[:-1]]
        minimizers = minimizers[bounds[:-1]]
        rows = segment_ids_at(words.bounds, run_starts)
        columns = {name: passages[name].take(rows) for name in _PASSAGE_COLUMNS} | {
            "first": (run_starts - words.bounds[rows]).astype(np.int32),
            "count": np.diff(bounds).astype(np.int32),
            "hash": hashes[minimizers].view(np.int64),
        }
        if self.is_last:
            columns["check"] = window_hashes(mix64(word_hashes), self.length)[
                minimizers
            ].view(np.int64)
        return pa.record_batch(columns)


def _make_key_reducer(
    key_columns: list[np.ndarray],
) -> Callable[[np.ufunc, np.ndarray], np.ndarray]:
    """Build a function that aggregates values by key (min, max or sum) and returns each row's group result.

    Sorting by the first key column is sufficient: a collision on it only sends more rows to the shuffle.
    """
    order = np.argsort(key_columns[0])
    bounds = run_bounds(*(column[order] for column in key_columns))
    group_ids = np.empty(len(order), np.intp)
    group_ids[order] = owners(bounds)
    return lambda ufunc, values: ufunc.reduceat(values[order], bounds[:-1])[group_ids]


def _coalesce_adjacent_runs(duplicates: pa.Table) -> pa.Table:
    """Merge adjacent runs. Known duplicates need no co-location, so hash by position to spread them across partitions."""
    run_starts = duplicates["first"].to_numpy()
    cumulative_counts = segment_bounds(duplicates["count"].to_numpy())
    bounds = run_bounds(
        run_starts - cumulative_counts[:-1],
        *(duplicates[name].to_numpy() for name in _PASSAGE_COLUMNS),
    )
    runs = duplicates.take(bounds[:-1])
    position_hash = np.zeros(len(runs), np.uint64)
    for name in (*_PASSAGE_COLUMNS, "first"):
        position_hash = mix64(position_hash ^ mix64(runs[name].to_numpy()))
    updated_columns = {
        "count": np.diff(cumulative_counts[bounds]).astype(np.int32),
        "hash": position_hash.view(np.int64),
    }
    return pa.table(
        dict(zip(runs.column_names, runs.columns)) | updated_columns, runs.schema
    )


def _collect_runs(windows: DataFrame, group_cols: list[str]) -> DataFrame:
    return windows.groupBy(*group_cols).agg(
        F.collect_set(F.struct(_RUN_COLUMNS)).alias("runs")
    )


def _merge_ranges(
    runs: pa.ListScalar, end_padding: int
) -> tuple[np.ndarray, np.ndarray]:
    """Extend each run by ``end_padding`` and return the starts and ends of the merged ranges."""
    if not runs.is_valid:
        return np.zeros(0, int), np.zeros(0, int)
    run_starts, counts = (field.to_numpy() for field in runs.values.flatten())
    starts = np.sort(run_starts)
    ends = np.sort(run_starts + counts + end_padding)
    gaps = starts[1:] > ends[:-1]
    return starts[np.append(True, gaps)], ends[np.append(gaps, True)]


def _narrow_candidates(passages: DataFrame, length: int, window: int) -> DataFrame:
    """Extract spans of at least ``window`` words in which every ``length``-word window is still a candidate."""

    def extract_spans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in (
            batch[rows] for batch in batches for rows in chunks(batch["text"])
        ):
            words, rows, starts, texts = split_words(chunk["text"]), [], [], []
            for row, (runs, offset) in enumerate(zip(chunk["runs"], words.bounds)):
                for first, stop in zip(*_merge_ranges(runs, 0)):
                    if (end := stop + length - 1) - first >= window:
                        rows.append(row)
                        starts.append(first)
                        texts.append(
                            words.data[
                                words.starts[offset + first] : words.ends[
                                    offset + end - 1
                                ]
                            ].tobytes()
                        )
            parents = chunk.select(_PASSAGE_COLUMNS).take(np.array(rows, int))
            start = parents["start"].to_numpy() + np.array(starts, np.int32)
            columns = [
                parents["doc_id"],
                parents["text_key"],
                start,
                pa.array(texts, pa.string()),
            ]
            yield pa.record_batch(columns, [*_PASSAGE_COLUMNS, "text"])

    return passages.mapInArrow(extract_spans, f"{_PASSAGE_SCHEMA}, text STRING")


def _remove_runs(
    text: bytes, runs: pa.ListScalar, window: int
) -> tuple[int, int, list[tuple[int, int]], bytes]:
    words = text.split()
    n_words = len(words)
    removed_ranges = list(zip(*_merge_ranges(runs, window - 1)))
    for start, end in reversed(removed_ranges):
        del words[start:end]
    return n_words, n_words - len(words), removed_ranges, b" ".join(words)
