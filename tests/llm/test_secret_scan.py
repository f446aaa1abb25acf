"""Tests for secret detection and redaction. All keys, tokens and passwords here are fake."""

from __future__ import annotations

import random
import re
import string

import pytest

from starsift.llm.secret_scan import (
    corpus_samples,
    find_secrets,
    fit_secret_model,
    redact_secrets,
)
from tests.llm.corpus import (
    BLANK_TEXTS,
    assert_preserves_input_columns,
    collect_by_id,
    make_documents,
    generate_text,
    words,
)
from tests.support import make_df, physical_plan

ASSIGNMENT_PATTERN = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([a-z0-9+/_.=-]+)""",
    re.I | re.A,
)
ACCESS_KEY = "AKIA" + "TEST0FAKE1KEY2XY"
HEX_KEY = "0f1e2d3c4b5a69788796a5b4"
RANDOM_KEY = "q7Zp2LxV9mKd4RtYb3Wn"


@pytest.fixture(scope="module")
def model(spark):
    texts = [
        generate_text(n, 40, language)
        for n in range(60)
        for language in ("north", "south")
    ]
    return fit_secret_model(
        corpus_samples(make_documents(spark, enumerate(texts + BLANK_TEXTS)))
    )


def find_expected_spans(text: str) -> list[tuple]:
    spans = [
        ("assign", *match.span())
        for match in ASSIGNMENT_PATTERN.finditer(text)
        if len(match[2]) >= 6
    ]
    spans += [
        ("access", *match.span())
        for match in re.finditer("AKIA[A-Z0-9]+", text)
        if len(match[0]) >= 20
    ]
    spans += [
        ("hex", *match.span())
        for match in re.finditer("[0-9a-f]+", text)
        if len(match[0]) >= 24
    ]
    return sorted(spans, key=lambda span: span[1])


def test_rules_match_reference_regexes(spark, model):
    parts = [
        "token",
        "PassWd",
        "api_key",
        "ſecret",
        "toKen",
        "=",
        ": ",
        '"',
        " ",
        "\n",
        "😀",
        "é",
        "abc",
        "AKIA",
    ]
    parts += ["token=", ACCESS_KEY, ACCESS_KEY[:-1], HEX_KEY, HEX_KEY[:-1]]
    rng = random.Random(1)
    texts = [
        "".join(rng.choices(parts, k=count)) for count in [*range(300), 20_000]
    ] + BLANK_TEXTS
    secrets_by_id = collect_by_id(
        find_secrets(make_documents(spark, enumerate(texts)), model), "secrets"
    )
    for doc_id, text in enumerate(texts):
        assert [
            tuple(span) for span in secrets_by_id[doc_id] if span.kind != "random"
        ] == find_expected_spans(text or "")


def test_model_distinguishes_unseen_random_strings_from_identifiers(spark, model):
    rng = random.Random(1)
    alphabets = [
        string.ascii_letters + string.digits,
        string.ascii_lowercase + string.digits,
        "0123456789ABCDEF",
    ]
    keys = ["".join(rng.choices(alphabet, k=22)) for alphabet in alphabets * 100]
    identifiers = [
        separator.join(map(case_fn, words(-n, 4)))
        for n in range(50)
        for separator in "_/"
        for case_fn in (str.title, str.upper)
    ]
    identifiers += [
        "getUserAccountByIdentifier",
        "MAX_CONNECTION_POOL_SIZE",
        "internationalization",
        "2024-01-15-release",
    ]
    secrets_by_id = collect_by_id(
        find_secrets(make_documents(spark, enumerate(keys + identifiers)), model),
        "secrets",
    )
    assert sum(
        secrets_by_id[n] == [("random", 0, 22)] for n in range(len(keys))
    ) >= 0.95 * len(keys)
    assert [
        identifier
        for n, identifier in enumerate(identifiers, len(keys))
        if secrets_by_id[n]
    ] == []


def test_redaction_merges_overlapping_spans_and_preserves_other_text(spark, model):
    long_text = generate_text(1, 100_000)
    cases = [
        (f'😀 token = "{HEX_KEY}" and {ACCESS_KEY}.', '😀 #" and #.'),
        (f"{RANDOM_KEY} {long_text} password=hunter22", f"# {long_text} #"),
        *((text, text) for text in [*BLANK_TEXTS, "token = short"]),
    ]
    docs_df = make_documents(
        spark, [(n, text) for n, (text, _) in enumerate(cases)] + [(None, None)] * 2
    )
    redacted_df = redact_secrets(docs_df, model, "#")
    assert collect_by_id(redacted_df, "text") == {None: None} | {
        n: expected for n, (_, expected) in enumerate(cases)
    }
    assert redacted_df.count() == len(cases) + 2
    assert_preserves_input_columns(redacted_df)


def test_falls_back_to_rules_without_usable_training_samples(spark):
    samples_df = make_df(
        spark,
        [("abc", False), (None, True), ("xyz", None)],
        "sample STRING, is_random BOOLEAN",
    )
    secrets_df = find_secrets(
        make_documents(spark, [(1, f"{HEX_KEY} {RANDOM_KEY}")]),
        fit_secret_model(samples_df),
    )
    assert secrets_df.first().secrets == [("hex", 0, 24)]
    assert_preserves_input_columns(secrets_df, "secrets")


def test_scan_plan_has_no_python_udfs_or_shuffles(spark, model, tiny_data):
    plan = physical_plan(
        redact_secrets(spark.read.parquet(f"{tiny_data}/documents.parquet"), model)
    )
    assert not re.search("Python|Arrow|Exchange", plan)
    assert plan.count("regexp_extract_all") == 4
