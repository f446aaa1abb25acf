from __future__ import annotations

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from starsift.llm.license_templates import Template, standard_templates
from starsift.llm.licenses import TemplateIndex, align, scan_licenses
from tests.llm.corpus import (
    BLANK_TEXTS,
    assert_preserves_input_columns,
    collect_by_id,
    make_documents,
    generate_text,
    words,
)

TEMPLATES = standard_templates()
MIT = TEMPLATES[0].text
WORDS = st.lists(st.sampled_from("abc"), max_size=12)


def search(*texts):
    return TemplateIndex(TEMPLATES, band=32).search(pa.array(texts))


@given(WORDS, WORDS)
@settings(deadline=None)
def test_wide_band_gives_optimal_local_alignment(template, text):
    best_score, row = 0, [0] * (len(text) + 1)
    for template_word in template:
        prev_row, row = row, [0]
        for i, word in enumerate(text):
            row.append(
                max(
                    0,
                    prev_row[i] + (3 if word == template_word else -1),
                    prev_row[i + 1] - 1,
                    row[i] - 1,
                )
            )
        best_score = max(best_score, *row)
    assert align(template, text, 0, 12).score == best_score


def test_every_template_matches_regardless_of_surrounding_text():
    for prefix, suffix in [
        ("", ""),
        ("Äö 😀 ", " and more"),
        (generate_text(1, 40) + "\n", "\n" + generate_text(2, 40)),
    ]:
        for template, matches in zip(
            TEMPLATES, search(*(prefix + t.text.upper() + suffix for t in TEMPLATES))
        ):
            assert matches == [
                (
                    len(prefix),
                    len(prefix) + len(template.text.rstrip("./")),
                    template.license,
                    1.0,
                )
            ]


def test_reports_coverage_for_modified_license_text():
    # The modified license texts are synthetic test data.
    original = MIT.split()
    reworded = ["changed" if i % 10 == 5 else word for i, word in enumerate(original)]
    with_insertion = original[:80] + words(1, 20) + original[80:]
    variants = [reworded, with_insertion, original[:120], original[:40]]
    results = search(*(" ".join(variant) for variant in variants))
    assert [[match[2] for match in matches] for matches in results] == [
        ["MIT"],
        ["MIT"],
        ["MIT"],
        [],
    ]
    assert [matches[0][3] for matches in results[:3]] == pytest.approx(
        [0.9, 1, 0.74], abs=0.02
    )


def test_reports_all_adjacent_notices():
    (matches,) = search("All rights reserved. " * 200)
    assert [match[0] for match in matches] == list(range(0, 21 * 200, 21))


def test_scan_handles_edge_case_rows_and_long_texts(spark):
    long_text = generate_text(1, 200_000)
    texts = [
        f"{long_text} Released under the MIT License.",
        "All rights were reserved.",
        *BLANK_TEXTS,
    ]
    scanned_df = scan_licenses(
        make_documents(spark, [*enumerate(texts), (None, "x"), (None, "x")])
    )
    licenses_by_id = collect_by_id(scanned_df, "licenses")
    assert licenses_by_id.pop(0) == [
        (len(long_text) + 10, len(texts[0]) - 1, "MIT", 1.0)
    ]
    assert not any(licenses_by_id.values()) and scanned_df.count() == len(texts) + 2
    assert_preserves_input_columns(scanned_df, "licenses")


def test_custom_templates_break_ties_by_order_and_require_min_length(spark):
    docs_df = make_documents(spark, [(1, "For household use only.")])
    tied_templates = [
        Template(name, "for household use only") for name in ("second", "first")
    ]
    assert [
        match.license
        for match in scan_licenses(docs_df, tied_templates).first().licenses
    ] == ["second"]
    for invalid_templates in ([], [Template("short", "MIT")]):
        with pytest.raises(ValueError, match="characters"):
            scan_licenses(docs_df, invalid_templates)
