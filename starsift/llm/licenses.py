"""Detect license texts and notices in documents in a map-only pass.

Winnowing (Schleimer, Wilkerson and Aiken, 2003) keeps the minimum hash in each window of character n-grams, so a
document and a template that share a substring of ``GUARANTEE_THRESHOLD`` characters also share a fingerprint. An
inverted index of template fingerprints yields candidate templates and positions. A banded word-level local
alignment around each position then gives the matched span and the fraction of the template that it covers.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from starsift.llm.arrays import (
    InvertedIndex,
    segment_ids_at,
    run_bounds,
    sliding_argmin,
)
from starsift.llm.frames import map_text_chunks, share
from starsift.llm.license_templates import Template, standard_templates
from starsift.llm.texts import BLANK, NormalizedTexts, normalize_texts, gram_hashes

GRAM_SIZE = 11
WINNOW_WINDOW = 5
GUARANTEE_THRESHOLD = GRAM_SIZE + WINNOW_WINDOW - 1
MAX_TEMPLATE_CHARS = 20_000_000
LICENSES_TYPE = (
    "ARRAY<STRUCT<start: BIGINT, end: BIGINT, license: STRING, coverage: DOUBLE>>"
)

_MATCH, _MISMATCH, _GAP = 3, -1, -1


class Alignment(NamedTuple):
    """A local alignment with ``matched`` template words in the document's word range ``[start, end)``."""

    score: int
    matched: int
    start: int
    end: int


def scan_licenses(
    documents: DataFrame, templates: Sequence[Template] | None = None, band: int = 32
) -> DataFrame:
    """Add ``licenses``: the code point span, license and coverage of each template match in the full ``text``.

    Case, punctuation and whitespace are ignored, and a match may be offset by up to ``band`` inserted or deleted
    words. Matches are sorted by position and never overlap. Overlaps are resolved by alignment score, then
    coverage, then template order.

    Null and empty texts get an empty array. All rows are preserved, including duplicates and null ids, and empty
    input produces empty output. An existing ``licenses`` column is overwritten. Raises ValueError if a template
    is too short to fingerprint or the templates exceed ``MAX_TEMPLATE_CHARS`` in total.
    """
    index = share(
        documents.sparkSession,
        TemplateIndex(standard_templates() if templates is None else templates, band),
    )
    return documents.withColumns(
        map_text_chunks(
            lambda texts: [index.value.search(texts)], f"licenses {LICENSES_TYPE}"
        )
    )


def winnow(normalized: NormalizedTexts) -> tuple[np.ndarray, np.ndarray]:
    """Return the fingerprint positions and hashes for all texts."""
    hashes = gram_hashes(normalized.codes, GRAM_SIZE)
    min_positions = sliding_argmin(hashes, WINNOW_WINDOW)
    positions = min_positions[run_bounds(min_positions)[:-1]]
    return positions, hashes[positions]


def align(
    template_words: Sequence[str], words: Sequence[str | None], diagonal: int, band: int
) -> Alignment:
    """Return the best banded Smith-Waterman alignment, matching template word i near word ``diagonal + i``."""
    best = empty = (0, 0, 0, 0)
    previous_row = {}
    for row, template_word in enumerate(template_words):
        current_row, left = {}, empty
        for column in range(
            max(diagonal + row - band, 0), min(diagonal + row + band + 1, len(words))
        ):
            score, matched, start, end = previous_row.get(column - 1, empty)
            if words[column] == template_word:
                cell = (
                    score + _MATCH,
                    matched + 1,
                    start if matched else column,
                    column + 1,
                )
                best = cell if cell[:2] > best[:2] else best
            else:
                cell = (score + _MISMATCH, matched, start, end)
            gap_source = max(left, previous_row.get(column, empty))
            cell = max(cell, (gap_source[0] + _GAP, *gap_source[1:]))
            left = current_row[column] = (
                cell if cell[0] >= 0 and words[column] is not None else empty
            )
        previous_row = current_row
    return Alignment(*best)


class TemplateIndex:
    """Tokenized templates and an inverted index from each fingerprint to its template and starting word."""

    def __init__(self, templates: Sequence[Template], band: int):
        if (
            not 0
            < sum(len(template.text) for template in templates)
            <= MAX_TEMPLATE_CHARS
        ):
            raise ValueError(
                f"The templates must hold 1 to {MAX_TEMPLATE_CHARS} characters."
            )
        normalized = normalize_texts(
            pa.array([template.text for template in templates])
        )
        if np.diff(normalized.bounds).min() < GUARANTEE_THRESHOLD:
            raise ValueError(
                f"Every template needs at least {GUARANTEE_THRESHOLD - 2} characters."
            )
        self.templates, self.band = list(templates), band
        self.words = [
            normalized.text(*span).split()
            for span in zip(normalized.bounds, normalized.bounds[1:])
        ]

        positions, hashes = winnow(normalized)
        in_bounds = segment_ids_at(normalized.bounds, positions) == segment_ids_at(
            normalized.bounds, positions + GRAM_SIZE - 1
        )
        self.template_of, self.word_of = _locate_words(normalized, positions[in_bounds])
        self.n_fingerprints = np.bincount(self.template_of)
        self.fingerprints = InvertedIndex(hashes[in_bounds])

    def search(self, texts: pa.Array) -> list[list[tuple]]:
        normalized = normalize_texts(texts)
        positions, hashes = winnow(normalized)
        probes, entries = self.fingerprints.find(hashes)
        rows, word_positions = _locate_words(normalized, positions[probes])
        matches = [[] for _ in range(len(texts))]
        runs = run_bounds(rows)
        for start, end in zip(runs, runs[1:]):
            matches[rows[start]] = self._matches(
                normalized, rows[start], word_positions[start:end], entries[start:end]
            )
        return matches

    def _matches(
        self,
        normalized: NormalizedTexts,
        row: int,
        word_positions: np.ndarray,
        entries: np.ndarray,
    ) -> list[tuple]:
        """Align one text against its candidate templates and resolve overlapping matches."""
        start, end = normalized.bounds[row : row + 2]
        words = normalized.text(start, end).split()
        hit_templates = self.template_of[entries]
        candidates = []
        for template_id in np.unique(hit_templates):
            mask = hit_templates == template_id
            for alignment in self._alignments(
                template_id, words, word_positions[mask], self.word_of[entries[mask]]
            ):
                candidates.append(
                    (
                        alignment,
                        alignment.matched / len(self.words[template_id]),
                        template_id,
                    )
                )

        spaces = start + np.flatnonzero(normalized.codes[start:end] == BLANK)
        is_matched = np.zeros(len(words), bool)
        matches = []
        for alignment, coverage, template_id in sorted(
            candidates, key=lambda x: (-x[0].score, -x[1], x[2])
        ):
            if not is_matched[alignment.start : alignment.end].any():
                is_matched[alignment.start : alignment.end] = True
                span = normalized.original_span(
                    row, spaces[alignment.start] + 1, spaces[alignment.end] - 1
                )
                matches.append((*span, self.templates[template_id].license, coverage))
        return sorted(matches)

    def _alignments(
        self,
        template_id: int,
        words: list[str],
        word_positions: np.ndarray,
        template_positions: np.ndarray,
    ) -> Iterator[Alignment]:
        """Yield each occurrence of a template, starting with the diagonals that have the most fingerprint hits."""
        template_words = self.words[template_id]
        min_coverage = self.templates[template_id].min_coverage
        band = min(self.band, len(template_words))
        diagonals, first_hits, hit_counts = np.unique(
            word_positions - template_positions, return_index=True, return_counts=True
        )
        hit_diagonals = np.repeat(diagonals, hit_counts)
        band_hits = np.searchsorted(
            hit_diagonals, diagonals + band, "right"
        ) - np.searchsorted(hit_diagonals, diagonals - band)
        # An edited word also changes nearby fingerprints, and those at a template's ends depend on surrounding text.
        candidates = np.flatnonzero(
            band_hits
            >= self.n_fingerprints[template_id] * min_coverage**3 - 2 * WINNOW_WINDOW
        )
        unmatched = list(words) if len(candidates) else []
        for candidate in candidates[np.argsort(-hit_counts[candidates], kind="stable")]:
            while (
                unmatched
                and unmatched[
                    min(word_positions[first_hits[candidate]], len(unmatched) - 1)
                ]
                is not None
            ):
                alignment = align(
                    template_words, unmatched, int(diagonals[candidate]), band
                )
                if alignment.matched < max(min_coverage * len(template_words), 1):
                    break
                unmatched[alignment.start : alignment.end] = [None] * (
                    alignment.end - alignment.start
                )
                yield alignment


def _locate_words(
    normalized: NormalizedTexts, positions: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the text index and word index of each position. A space belongs to the following word."""
    spaces = np.flatnonzero(normalized.codes == BLANK)
    rows = segment_ids_at(normalized.bounds, positions)
    return rows, segment_ids_at(spaces, positions) - np.searchsorted(
        spaces, normalized.bounds[rows]
    )
