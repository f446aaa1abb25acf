"""Generate small test datasets of edge-case rows. All content is synthetic."""

from __future__ import annotations

import json
import random
from datetime import datetime, timedelta
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq

POSITIVE_WORDS = ["好", "不错", "good", "GOOD", "Fast", "👍", "Жук"]
NEGATIVE_WORDS = ["差", "坏了", "bad", "Slow", "😡", "ＢＡＤ"]
EDGE_CASE_WORDS = [
    None,
    "",
    " ",
    "a b",
    "a\tb\n",
    "\x0b",
    "x\u3000y",
    "\xa0",
    "\u200b",
    "é",
    "e\u0301",
    "𠮷",
    "～",
]
EDGE_CASE_WORD_LISTS = [
    None,
    [],
    [None],
    [""],
    ["", ""],
    [" ", "\t"],
    ["", "好"],
    ["好", ""],
    ["差"] * 3000,
    ["长" * 2000],
]

_COMMON_FIELDS = [
    ("product_id", pa.int64()),
    ("posted_at", pa.timestamp("us")),
    ("words", pa.list_(pa.string())),
]


def write_tables(data_dir: Path, n_rows: int = 300, positive_share: float = 0.6) -> str:
    """Write all test tables, sized by ``n_rows``. A ``positive_share`` of 0 or 1 produces a single class."""
    rng = random.Random(n_rows)

    def generate_comment(index: int) -> tuple[bool, list]:
        is_positive = rng.random() < positive_share
        word_pool = (
            (POSITIVE_WORDS if is_positive else NEGATIVE_WORDS) * 2
            + POSITIVE_WORDS
            + NEGATIVE_WORDS
            + EDGE_CASE_WORDS
        )
        words = rng.choices(word_pool, k=rng.randint(1, 9)) + [f"w{rng.randrange(150)}"]
        if index % 7 == 0:
            words = EDGE_CASE_WORD_LISTS[index // 7 % len(EDGE_CASE_WORD_LISTS)]
        posted_at = datetime(2024, 12, 31, 23, 59, 59) + timedelta(
            days=rng.choice([-400, -31, 0, 1, 45])
        )
        return is_positive, [
            rng.choice([None, 1, 1, 1, 2, 3, -4]),
            rng.choice([None] + [posted_at] * 9),
            words,
        ]

    def write_parquet(name: str, columns: list[tuple], rows) -> None:
        schema = pa.schema(columns)
        table = pa.Table.from_pylist(
            [dict(zip(schema.names, row)) for row in rows], schema
        )
        pq.write_table(table, data_dir / f"{name}.parquet")

    ids = ([-(2**63), 2**63 - 1, 0, -1] + list(range(10, 10 + 3 * n_rows, 3)))[:n_rows]
    for name in ("rated", "train", "test", "new"):
        rows = []
        for index, doc_id in enumerate(ids):
            is_positive, fields = generate_comment(index)
            if name in ("rated", "new"):
                rating = (
                    5.0
                    if is_positive
                    else rng.choice([1.0, 2.0, 4.0, 4.0, 4.5, 0.0, -1.0])
                )
                label = rng.choice([rating] * 20 + [None, float("nan"), 10.0])
            else:
                label = rng.choice([int(is_positive)] * 20 + [None, 5, -1])
            rows.append([doc_id, *fields, label])
        label_type = pa.float64() if name in ("rated", "new") else pa.int32()
        write_parquet(
            f"{name}_comments",
            [("doc_id", pa.int64()), *_COMMON_FIELDS, ("classify", label_type)],
            rows,
        )

    keys = {
        (rng.choice([7, doc_id, doc_id // 2]), rng.choice([-1, 0, 1, 2, index]))
        for index, doc_id in enumerate(ids)
    }
    feed = [
        [*key, *generate_comment(index)[1]] for index, key in enumerate(sorted(keys))
    ]
    feed += feed[::5]
    rng.shuffle(feed)
    write_parquet(
        "comment_feed",
        [("doc_id", pa.int64()), ("revision", pa.int32()), *_COMMON_FIELDS],
        feed,
    )

    lines = []
    for index in range(n_rows):
        label = rng.choice(
            [
                1,
                0.0,
                "1",
                "x",
                None,
                True,
                {"$numberLong": "0"},
                {"$numberDouble": "NaN"},
            ]
        )
        doc_id = rng.choice([index] * 6 + [3, 3, 3, None, "9", 2.5, 2**63])
        words = rng.choice(
            [generate_comment(index)[1][-1]] * 9 + ["text", 0, ["a", 1, True]]
        )
        line = json.dumps(
            {"doc_id": doc_id, "words": words, "classify": label},
            ensure_ascii=index % 2 == 0,
        )
        lines.append(
            [
                n_rows - index,
                rng.choice(
                    [line] * 15 + [line[:-3], line + "}", "", " \t", "null", "[1]"]
                ),
            ]
        )
    write_parquet(
        "comment_export", [("line_id", pa.int64()), ("json_line", pa.string())], lines
    )

    documents, labels = [], []
    for index, doc_id in enumerate(ids):
        is_positive, (_, _, words) = generate_comment(index)
        text = None if words is None else "  ".join(filter(None, words))
        language = rng.choice(
            ["en" if is_positive else "de"] * 12 + [None, "EN", "", f"x{index}"]
        )
        documents.append([doc_id, text, language])
        labels.append([doc_id, rng.choice([int(is_positive)] * 9 + [None, 2])])
    write_parquet(
        "documents",
        [("doc_id", pa.int64()), ("text", pa.string()), ("lang", pa.string())],
        documents,
    )
    write_parquet(
        "labels",
        [("doc_id", pa.int64()), ("quality", pa.int32())],
        labels[: n_rows * 3 // 4],
    )

    _write_models(data_dir)
    return str(data_dir)


def _write_models(data_dir: Path) -> None:
    rng = np.random.default_rng(1)
    nb_models = [
        {
            "model_name": name,
            "smoothing": 1.0,
            "log_prior_0": np.log(1 - prior),
            "log_prior_1": np.log(prior),
            "log_weights_0": np.log(rng.dirichlet(np.ones(10_000))),
            "log_weights_1": np.log(rng.dirichlet(np.ones(10_000))),
        }
        for name, prior in [("nb_plain", 0.6), ("nb_balanced", 0.5), ("nb_early", 0.8)]
    ]
    svm_models = [
        {
            "model_name": name,
            "max_iter": 5,
            "reg_param": 0.1,
            "intercept": intercept,
            "coefficients": rng.normal(size=width) * rng.integers(2, size=width),
        }
        for name, intercept, width in [
            ("svm_plain", 0.123, 10_000),
            ("svm_tuned", 0.0, 10_000),
            ("svm_wide", -0.3, 100_000),
        ]
    ]
    pq.write_table(pa.Table.from_pylist(nb_models), data_dir / "nb_models.parquet")
    pq.write_table(pa.Table.from_pylist(svm_models), data_dir / "svm_models.parquet")
