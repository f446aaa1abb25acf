"""Small synthetic corpora and helpers for the tests."""

from __future__ import annotations

import random
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tests.support import make_df

SYLLABLES = {
    "north": "ka ki ku ta ti tu la li lu ssa nen hä yö va".split(),
    "south": "ro re ri do de di mo me mi zio gli ccè bo be".split(),
    "east": "ра ре ри до де ди мо ме ми ско ный ще бо бе".split(),
}
BLANK_TEXTS = [None, "", " \t\r\n\x0b\x0c"]
SCHEMAS = {
    "documents": "doc_id BIGINT, text STRING, lang STRING, source STRING, n_chars BIGINT",
    "labels": "doc_id BIGINT, quality INT, toxic INT",
    "benchmark": "item_id BIGINT, text STRING",
    "embeddings": "vec_id BIGINT, embedding ARRAY<FLOAT>",
}
# Column names that the operators use for outputs and intermediate results.
CONFLICTING_COLUMNS = """row score lang_pred leaks licenses secrets runs text_key node root group payload signature digest
start first count hash n_words kept_text position alone rank seat shard slot place stream sequence_id offset ids
features weight""".split()


def words(seed, count: int, language: str = "north") -> list[str]:
    rng = random.Random(f"{seed}{language}")
    return [
        "".join(rng.choices(SYLLABLES[language], k=rng.randint(2, 4)))
        for _ in range(count)
    ]


def generate_text(seed, count: int, language: str = "north") -> str:
    return " ".join(words(seed, count, language))


def make_documents(spark, rows, partitions: int = 2) -> DataFrame:
    """Create a DataFrame from ``(doc_id, text)`` rows and add all ``CONFLICTING_COLUMNS``."""
    return with_conflicting_columns(
        make_df(spark, list(rows), "doc_id BIGINT, text STRING", partitions)
    )


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns({name: F.lit("mine") for name in CONFLICTING_COLUMNS})


def collect_by_id(df: DataFrame, column: str) -> dict:
    return dict(df.select("doc_id", column).collect())


def assert_preserves_input_columns(df: DataFrame, *added_columns: str) -> None:
    assert sorted(df.columns) == sorted(
        {"doc_id", "text", *CONFLICTING_COLUMNS, *added_columns}
    )
    assert set(
        df.select(
            *(name for name in CONFLICTING_COLUMNS if name not in added_columns)
        ).first()
    ) == {"mine"}


def write_tables(data_dir: Path, **tables: list[tuple]) -> str:
    for name, schema in SCHEMAS.items():
        arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
        records = [dict(zip(arrow_schema.names, row)) for row in tables.get(name, [])]
        pq.write_table(
            pa.Table.from_pylist(records, arrow_schema), data_dir / f"{name}.parquet"
        )
    return str(data_dir)
