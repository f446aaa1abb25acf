"""Benchmark decontamination: detect exact and approximate matches of benchmark items in documents.

Each item is split into more non-overlapping q-grams (pieces) than the allowed number of edits. An edit breaks at
most one piece and shifts later ones by at most one position, so by the pigeonhole principle every leak contains a
known number of intact pieces near their original offsets. All such positions become candidates, so there are no
false negatives, and each candidate is verified by exact edit distance.

The index is broadcast in blocks of bounded size. Each block takes one corpus scan, and only its matches are kept.
"""

from __future__ import annotations

import logging
import unicodedata
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starsift.llm.arrays import segment_bounds, segment_ids_at, concat_ranges
from starsift.llm.edit_distance import closest_passage
from starsift.llm.frames import (
    prepare_lookup,
    map_text_chunks,
    materialize_frame,
    share,
    union,
    unnest_row,
)
from starsift.llm.texts import NormalizedTexts, normalize_texts, gram_hashes

log = logging.getLogger(__name__)

LEAKS_TYPE = "ARRAY<STRUCT<edits: INT, item_id: BIGINT, start: BIGINT, end: BIGINT>>"

# Items below both thresholds, such as "yes" or "of the", would cause false positives in many unrelated texts.
MIN_DISTINCTIVE_WORDS = 3
MIN_DISTINCTIVE_CHARS = 12

_CHUNK_BYTES = 1 << 21
# These two trade index lookups against verifying false candidates. They do not affect recall.
_MAX_PIECE_WIDTH = 8
_MIN_INTACT_CHARS = 30


@dataclass(frozen=True)
class EditTolerance:
    """Match threshold: a passage is a leak if its edit distance is at most ``edit_share`` times the item's length.

    All such passages are found, regardless of where the edits occur. Higher values make the search more expensive.
    """

    edit_share: float = 0.15

    def __post_init__(self):
        if not 0 <= self.edit_share < 1:
            raise ValueError(
                f"edit_share must be at least 0 and below 1, not {self.edit_share}."
            )

    def max_edits(self, length: int) -> int:
        return int(length * self.edit_share)


def find_leaks(
    documents: DataFrame,
    benchmark: DataFrame,
    tolerance: EditTolerance = EditTolerance(),
    block_chars: int = 500_000,
) -> DataFrame:
    """Add a ``leaks`` column with the edit distance, ``item_id`` and code point span of each benchmark match.

    Texts are compared after lowercasing and collapsing each run of non-alphanumeric characters to one space.
    Leaks are sorted by edit distance, item and position. Nearly adjacent matches of one item are reported as one.
    The corpus is scanned once per ``block_chars`` characters of benchmark text.

    Short items are searched the same way as long ones. Only items flagged by ``is_generic`` are skipped, and their
    count is logged as a warning. Items with null or empty text are ignored.

    Null and empty documents have no leaks, and long ones are not truncated. A null ``item_id`` is reported as null,
    and items are deduplicated. An empty benchmark yields no leaks. All document rows are preserved, including
    duplicates and null IDs, and empty input yields empty output. An existing ``leaks`` column is replaced.
    """
    rows = documents.select(
        "text", F.unhex(F.sha2("text", 256)).alias("digest"), F.struct("*").alias("row")
    )
    leaks = empty_leaks = F.array().cast(LEAKS_TYPE)
    block_matches, n_skipped = [], 0
    for block_idx, items in enumerate(_iter_item_blocks(benchmark, block_chars)):
        if block_idx:
            # Materialize the previous block's matches so a task never holds more than one index.
            contaminated = rows.select("digest", leaks.alias("leaks")).filter(
                F.size("leaks") > 0
            )
            block_matches.append(materialize_frame(contaminated.distinct()))
        index = ItemIndex(items, tolerance)
        n_skipped += index.skipped
        leaks = _build_leaks_column(index, documents.sparkSession)
    if n_skipped:
        log.warning(
            "Benchmark items skipped as too generic to show a leak: %d", n_skipped
        )
    if block_matches:
        prior_leaks = (
            union(block_matches)
            .groupBy("digest")
            .agg(F.flatten(F.collect_list("leaks")).alias("earlier"))
        )
        rows = rows.join(
            prepare_lookup(prior_leaks, F.size("earlier")), "digest", "left"
        )
        leaks = F.concat(leaks, F.coalesce("earlier", empty_leaks))
    return unnest_row(rows, {"leaks": F.sort_array(leaks)})


def drop_contaminated(
    documents: DataFrame,
    benchmark: DataFrame,
    tolerance: EditTolerance = EditTolerance(),
) -> DataFrame:
    """Drop the rows flagged by ``find_leaks``, preserving the input schema regardless of column names."""
    with_leaks = find_leaks(
        documents.select("text", F.struct("*").alias("row")), benchmark, tolerance
    )
    return with_leaks.filter(F.size("leaks") == 0).select("row.*")


def is_generic(normalized_text: str) -> bool:
    """Return whether a normalized item is below both ``MIN_DISTINCTIVE_WORDS`` and ``MIN_DISTINCTIVE_CHARS``.

    Each wide (CJK) character counts as one word.
    """
    if len(normalized_text) >= MIN_DISTINCTIVE_CHARS:
        return False
    spaced = "".join(
        f" {char} " if unicodedata.east_asian_width(char) == "W" else char
        for char in normalized_text
    )
    return len(spaced.split()) < MIN_DISTINCTIVE_WORDS


class ItemIndex:
    """Search index for a block of benchmark items, with one sub-index per piece width."""

    def __init__(self, items: list[tuple[int | None, str]], tolerance: EditTolerance):
        normalized = normalize_texts(pa.array([text for _, text in items], pa.string()))
        self.ids = [item_id for item_id, _ in items]
        self.texts = [
            normalized.text(*span).strip()
            for span in zip(normalized.bounds, normalized.bounds[1:])
        ]
        self.tolerance = tolerance
        texts_by_width = defaultdict(dict)
        for item_idx, text in enumerate(self.texts):
            if not is_generic(text):
                texts_by_width[_piece_width(len(text), tolerance.max_edits(len(text)))][
                    item_idx
                ] = text
        self.indexes = [
            _PieceIndex(width, texts, tolerance)
            for width, texts in texts_by_width.items()
        ]
        self.skipped = len(items) - sum(map(len, texts_by_width.values()))

    def search(self, texts: pa.Array) -> list[list[tuple]]:
        normalized = normalize_texts(texts)
        leaks = [[] for _ in range(len(texts))]
        for index in self.indexes:
            for row, item_idx, start, end in self._passages(normalized, index):
                text = self.texts[item_idx]
                if match := closest_passage(
                    text,
                    normalized.text(start, end),
                    self.tolerance.max_edits(len(text)),
                ):
                    edits = match[0]
                    first = start + match[1]
                    last = start + match[2] - 1
                    leaks[row].append(
                        (
                            edits,
                            self.ids[item_idx],
                            *normalized.original_span(row, first, last),
                        )
                    )
        return leaks

    def _passages(
        self, normalized: NormalizedTexts, index: _PieceIndex
    ) -> Iterator[tuple[int, int, int, int]]:
        """Yield (row, item index, start, end) for each span to verify around an item's candidate start positions."""
        for item_idx, starts in index.nominate(normalized.codes):
            length = len(self.texts[item_idx])
            max_edits = self.tolerance.max_edits(length)
            for cluster in np.split(
                starts, np.flatnonzero(np.diff(starts) > length + 2 * max_edits) + 1
            ):
                low = max(cluster[0] - max_edits, 0)
                high = min(cluster[-1] + length + max_edits, len(normalized.codes))
                first_row, last_row = segment_ids_at(
                    normalized.bounds, np.array([low, high - 1])
                )
                for row in range(first_row, last_row + 1):
                    start = max(low, normalized.bounds[row] + 1)
                    end = min(high, normalized.bounds[row + 1] - 1)
                    if end - start >= length - max_edits:
                        yield row, item_idx, start, end


class _PieceIndex:
    """Hash index over the consecutive fixed-width pieces of a set of items."""

    def __init__(self, width: int, texts: dict[int, str], tolerance: EditTolerance):
        self.width = width
        self.items = list(texts)
        self.bounds = segment_bounds([len(text) // width for text in texts.values()])
        self.edits = [tolerance.max_edits(len(text)) for text in texts.values()]
        self.unspoiled = np.diff(self.bounds) - self.edits
        pieces = "".join(text[: len(text) // width * width] for text in texts.values())
        self.hashes = gram_hashes(
            np.frombuffer(pieces.encode("utf-32-le"), np.uint32), width
        )[::width].copy()
        prefix_bits = min(len(self.hashes).bit_length() + 6, 24)
        self.shift = 32 - prefix_bits
        self.has_prefix = np.zeros(1 << prefix_bits, bool)
        self.has_prefix[self.hashes >> self.shift] = True

    def nominate(self, code_points: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
        """Yield items with their sorted candidate starts. Each leak starts within the item's edit budget of one."""
        hashes = gram_hashes(code_points, self.width)
        candidates = np.flatnonzero(self.has_prefix.take(hashes >> self.shift))
        packed = np.sort(
            hashes.take(candidates).astype(np.uint64) << 32 | candidates.view(np.uint64)
        )
        hashes = (packed >> 32).astype(np.uint32)
        positions = packed.astype(np.int32)
        hit_starts = np.searchsorted(hashes, self.hashes)
        counts = np.searchsorted(hashes, self.hashes, side="right") - hit_starts
        n_matched_pieces = np.diff(segment_bounds(counts > 0)[self.bounds])
        for local_idx in np.flatnonzero(n_matched_pieces >= self.unspoiled):
            pieces = slice(self.bounds[local_idx], self.bounds[local_idx + 1])
            starts = self._agreed_starts(
                local_idx,
                positions,
                hit_starts[pieces],
                counts[pieces],
                len(code_points),
            )
            if len(starts):
                yield self.items[local_idx], starts

    def _agreed_starts(
        self,
        local_idx: int,
        positions: np.ndarray,
        hit_starts: np.ndarray,
        counts: np.ndarray,
        text_length: int,
    ) -> np.ndarray:
        """Return the lowest start of each window with enough votes. Each piece match votes for one item start."""
        min_votes = self.unspoiled[local_idx]
        max_edits = self.edits[local_idx]
        offsets = self.width * np.arange(len(counts), dtype=np.int32)
        if counts.sum() <= text_length:
            votes = np.sort(
                positions.take(concat_ranges(hit_starts, counts))
                - np.repeat(offsets, counts)
            )
            window_starts = votes[: len(votes) - min_votes + 1]
            return window_starts[votes[min_votes - 1 :] - window_starts <= max_edits]
        # A repetitive item gets many votes per position in repetitive text. Use a histogram to bound memory.
        votes = np.zeros(offsets[-1] + text_length + max_edits, np.int32)
        for hit_start, count, offset in zip(hit_starts, counts, offsets):
            votes[
                positions[hit_start : hit_start + count] + (offsets[-1] - offset)
            ] += 1
        candidates = np.flatnonzero(votes)
        prefix_sums = segment_bounds(votes)
        return (
            candidates[
                prefix_sums[candidates + max_edits + 1] - prefix_sums[candidates]
                >= min_votes
            ]
            - offsets[-1]
        )


def _piece_width(length: int, max_edits: int) -> int:
    """Return the largest width that leaves enough pieces intact after ``max_edits`` edits to reject chance matches."""
    min_intact = min(_MIN_INTACT_CHARS, length / 3)
    widths = range(1, _MAX_PIECE_WIDTH + 1)
    return max(
        (
            width
            for width in widths
            if (length // width - max_edits) * width >= min_intact
        ),
        default=1,
    )


def _build_leaks_column(index: ItemIndex, spark: SparkSession) -> Column:
    index_bc = share(spark, index)
    return map_text_chunks(
        lambda texts: [index_bc.value.search(texts)],
        f"leaks {LEAKS_TYPE}",
        max_bytes=_CHUNK_BYTES,
    )["leaks"]


def _iter_item_blocks(
    benchmark: DataFrame, block_chars: int
) -> Iterator[list[tuple[int | None, str]]]:
    items = benchmark.select(F.col("item_id").cast("long"), "text").filter(
        F.length("text") > 0
    )
    block, n_chars = [], 0
    for item_id, text in materialize_frame(items.distinct()).toLocalIterator():
        if block and n_chars + len(text) > block_chars:
            yield sorted(block, key=lambda item: item[1])
            block, n_chars = [], 0
        block.append((item_id, text))
        n_chars += len(text)
    if block:
        yield sorted(block, key=lambda item: item[1])
