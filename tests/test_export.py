from __future__ import annotations

import gzip
import random

from starsift.plans import ingest
from starsift.sources import export
from starsift.sources.comments import Source
from starsift.sources.tables import Table
from tests import brute_force
from tests.support import make_df, collect_sorted_rows, settings

# Synthetic malformed lines, grouped by expected rejection reason.
BAD_LINES = {
    "blank": ["", " \t\r\x0b"],
    "not_object": [
        '{"doc_id":1,"words":["a"',
        '{"doc_id":1,"words":["a"],',
        '{"doc_id":1,"x":[0',
        '{"doc_id":1} x',
        '{"doc_id":1}}',
        '{"doc_id":1}]',
        '{"doc_id":1}{"doc_id":2}',
        '{"doc_id":1},{"_seal":2}',
        '[{"doc_id":1}]',
        "{'doc_id':1}",
        '{"doc_id":01}',
        '{"doc_id":1,"classify":NaN}',
        '{"doc_id":1,"words":[tru],"classify":1}',
        '{"doc_id":1,"words":["a\tb"]}',
        "null",
        '""',
        "7",
        "\u3000",
    ],
    "bad_id": [
        "{}",
        '{"doc_id":null}',
        '{"doc_id":"7"}',
        '{"doc_id":7.0}',
        '{"doc_id":1e3}',
        '{"doc_id":true,"words":0}',
        '{"doc_id":9223372036854775808}',
        '{"reply":{"doc_id":5}}',
        '{"DOC_ID":5}',
    ],
    "bad_words": [
        '{"doc_id":1,"words":""}',
        '{"doc_id":1,"words":"[]"}',
        '{"words":false,"doc_id":1}',
        '{"words":{"doc_id":"x"},"doc_id":1}',
    ],
}

LABELS = {
    "1": 1.0,
    "0.0": 0.0,
    "-2.5e1": -25.0,
    '"4.5"': 4.5,
    '{"$numberInt":"1"}': 1.0,
    '{"$numberLong": "0"}': 0.0,
    '{"$numberDouble":"1.0"}': 1.0,
    '{"$numberDouble":"NaN"}': None,
    '{"$numberDouble":"-Infinity"}': None,
    '{"$numberInt":1}': None,
    '{"$numberDecimal":"1"}': None,
    '{"a":1,"a":2}': None,
    r'"{\"$numberInt\":\"1\"}"': None,
    "1e999": None,
    '"1d"': None,
    r'"1\n"': None,
    '""': None,
    "[1]": None,
    "true": None,
    "null": None,
}


def parse(spark, lines):
    return (
        export.parse_lines(make_df(spark, enumerate(lines), export.LINE_SCHEMA))
        .orderBy("line_id")
        .collect()
    )


def test_rejection_reasons(spark):
    expected = {line: reason for reason, lines in BAD_LINES.items() for line in lines}
    assert {row.json_line: row.reason for row in parse(spark, expected)} == expected


def test_parsing_fuzzed_lines_matches_strict_parser(spark):
    valid_lines = [
        r'{"doc_id":71,"words":["好",null,"a\"b",""],"classify":{"$numberInt":"1"}}',
        '{"reply":{"words":[1,{}],"classify":-9.5e1},"pinned":true, "classify":1.0,"words":[],"doc_id":-3}',
    ]
    insertions = ["", *'{}[]",:\\ \t\x0b\0-+.01en/#']
    rng, lines = random.Random(0), []
    for _ in range(30_000):
        line = rng.choice(valid_lines)
        for _ in range(rng.randint(1, 3)):
            position = rng.randrange(len(line) + 1)
            line = (
                line[:position]
                + rng.choice(insertions)
                + line[position + rng.choice([0, 1, 9]) :]
            )
        lines.append(line)
    for line, row in zip(lines, parse(spark, lines), strict=True):
        actual = (
            (row.reason, None, None)
            if row.reason
            else (None, row.doc_id, len(row.words))
        )
        assert actual == brute_force.parse_line(line), line


def test_parses_labels(spark):
    rows = parse(
        spark,
        [
            f'{{"classify":{text},"doc_id":1,"reply":{{"classify":9}}}}'
            for text in LABELS
        ],
    )
    assert dict(zip(LABELS, (row.label for row in rows))) == LABELS
    assert not any(row.reason for row in rows)


def test_parses_words(spark):
    cases = {
        ' {"doc_id":-9223372036854775808} \r': [],
        '{"doc_id":1,"words":null,"reply":{"words":0}}': [],
        r'{"doc_id":1,"words":["好",null,"","A b"]}': ["好", "", "A b"],
        '{"doc_id":1,"words":[7,1.0,true,["x"],{"k":null}]}': [
            "7",
            "1.0",
            "true",
            '["x"]',
            '{"k":null}',
        ],
    }
    assert [(row.words, row.reason) for row in parse(spark, cases)] == [
        (words, None) for words in cases.values()
    ]


def test_numeric_literals_in_words_are_preserved_verbatim(spark):
    values = [
        "12345678.5",
        "0.0001",
        "1e999",
        "-0",
        "1.50",
        "-2.5E+3",
        "9" * 30,
        '{"k":[1e2,"3",true],"4":0.10}',
    ]
    cases = {
        f'{{"classify":1e0,"words":[{", ".join(values)}],"doc_id":-1}}': values,
        r'{"doc_id":1,"words":["a\",1e2","\\",1e2,null,"[1e2"],"classify":1}': [
            'a",1e2',
            "\\",
            "1e2",
            "[1e2",
        ],
        '{"doc_id":1,"words":[{"k":1e2}],"classify":"1"}': ['{"k":1e2}'],
        '{"doc_id":1,"classify":1,"words":['
        + r'"好",' * 50_000
        + "1e2]}": ["好"] * 50_000
        + ["1e2"],
    }
    actual = [(row.words, row.label, row.reason) for row in parse(spark, cases)]
    assert actual == [(words, 1.0, None) for words in cases.values()]


def test_loading_text_files_preserves_order_and_is_idempotent(spark, tmp_path):
    export_dir = tmp_path / "export"
    export_dir.mkdir()
    lines = [
        f'{{"doc_id":{number % 3},"words":["v{number}"],"classify":1}}'
        for number in range(1, 301)
    ]
    (export_dir / "a.jsonl").write_text("\n".join(lines[:20] + ["", '{"doc_id":1,"wo']))
    (export_dir / "b.jsonl").write_text("\n".join(lines[20:299]))
    (export_dir / "c.jsonl.gz").write_bytes(gzip.compress(lines[299].encode()))

    expected = [
        (0, 302, ["v300"], 1.0),
        (1, 300, ["v298"], 1.0),
        (2, 301, ["v299"], 1.0),
    ]
    for split_bytes in ("1000", "128m"):
        with settings(spark, {"spark.sql.files.maxPartitionBytes": split_bytes}):
            ingest.load_export(spark, Source(str(export_dir), "text"), tmp_path / "out")
        assert (
            collect_sorted_rows(Table(spark, tmp_path / "out/comments").read())
            == expected
        )
        quarantine = Table(spark, tmp_path / "out/quarantine").read()
        assert collect_sorted_rows(quarantine) == [
            (21, "blank", ""),
            (22, "not_object", '{"doc_id":1,"wo'),
        ]
