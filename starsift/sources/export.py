"""Parse raw JSON Lines exports from a document store without failing the job on malformed lines."""

from __future__ import annotations

from itertools import accumulate

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starsift.functions.evaluation import evaluate_once
from starsift.functions.text import WHITESPACE
from starsift.session import create_small_dataframe
from starsift.sources.comments import WORDS_SCHEMA, Source, repartition_scan

LINE_SCHEMA = "line_id BIGINT, json_line STRING"
LOADED_SCHEMA = "doc_id BIGINT, line_id BIGINT, words ARRAY<STRING>, label DOUBLE"
REJECTED_SCHEMA = "line_id BIGINT, reason STRING, json_line STRING"

# Extended JSON wrapper keys for numbers encoded as strings.
NUMBER_WRAPPERS = ("$numberInt", "$numberLong", "$numberDouble")

_DECIMAL_PATTERN = r"\A[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\z"
# Matches an array element that is a number, or an object that may contain one.
_ARRAY_NUMBER_PATTERN = r"[\[,]\s*[-\d{]"
# Captures the text since the previous match (group 1) and the next number outside a string literal (group 2).
_NEXT_NUMBER_PATTERN = r'\G((?:"(?:[^"\\]++|\\.)*+"|[^"\d-]++)*+)(-?\d[\d.eE+-]*+)'
_STRICT_JSON = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def read_lines(spark: SparkSession, source: Source) -> DataFrame:
    """Read ``line_id`` and ``json_line``. Text file lines are numbered from 1, ordered by path and then position."""
    if source.format != "text":
        return repartition_scan(source.read(spark, LINE_SCHEMA))
    return _assign_line_ids(source.read(spark, "json_line STRING"))


def stream_lines(spark: SparkSession, source: Source) -> DataFrame:
    """Read ``line_id`` and ``json_line`` as a stream."""
    if source.format == "text":
        raise ValueError(
            "A streamed export must bring its own line_id; load plain text files as a batch."
        )
    return repartition_scan(source.stream(spark, LINE_SCHEMA))


def parse_lines(lines_df: DataFrame) -> DataFrame:
    """Parse each line into ``doc_id``, ``words``, ``label`` and a rejection ``reason`` (null for valid lines).

    The reason is the first match among ``blank``, ``not_object`` (not exactly one valid JSON
    object), ``bad_id`` (no 64-bit integer ``doc_id``) and ``bad_words`` (``words`` is not an array).
    Only rejected lines keep their raw text, to avoid storing comments twice. Null words are dropped, and
    other non-string words are serialized as compact JSON, preserving the original number formatting.
    """
    line = F.col("json_line")
    fields = F.from_json(
        line, "doc_id BIGINT, words ARRAY<STRING>, classify VARIANT", _STRICT_JSON
    )
    # Spark's parser ignores content after the first value. Wrap the line in an array ending with a sentinel
    # that the input cannot forge: the line is a single valid value if and only if the sentinel comes second.
    sentinel = F.xxhash64(line)
    json_array = F.concat(
        F.lit("["), line, F.lit(',{"_seal":'), sentinel.cast("string"), F.lit("}]")
    )
    values = F.from_json(json_array, "ARRAY<STRUCT<_seal: BIGINT>>", _STRICT_JSON)
    parsed_df = lines_df.withColumn("fields", evaluate_once(fields)).withColumn(
        "values", evaluate_once(values)
    )

    first = F.get("values", 0)
    second = F.get("values", 1)
    is_single_object = first.isNotNull() & second["_seal"].eqNullSafe(sentinel)
    has_words = F.from_json(line, "words STRING")["words"].isNotNull()
    reason = (
        F.when(line.isNull() | (F.ltrim(line, F.lit(WHITESPACE)) == ""), "blank")
        .when(~is_single_object, "not_object")
        .when(F.col("fields.doc_id").isNull(), "bad_id")
        .when(F.col("fields.words").isNull() & has_words, "bad_words")
    )
    words = F.when(
        line.rlike(_ARRAY_NUMBER_PATTERN), _parse_words_verbatim(line, sentinel)
    ).otherwise(F.col("fields.words"))
    return parsed_df.withColumns({"reason": reason, "words": words}).select(
        "line_id",
        "reason",
        F.when(F.col("reason").isNotNull(), line).alias("json_line"),
        "fields.doc_id",
        F.coalesce(F.array_compact("words"), F.array()).alias("words"),
        _parse_label(F.col("fields.classify")).alias("label"),
    )


def select_valid_comments(parsed_df: DataFrame) -> DataFrame:
    """Return the comments from valid lines, in ``LOADED_SCHEMA``. IDs are not deduplicated."""
    return parsed_df.filter(F.col("reason").isNull()).select(
        "doc_id", "line_id", "words", "label"
    )


def select_rejected_lines(parsed_df: DataFrame) -> DataFrame:
    """Return the rejected lines, in ``REJECTED_SCHEMA``."""
    return parsed_df.filter(F.col("reason").isNotNull()).select(
        "line_id", "reason", "json_line"
    )


def _assign_line_ids(df: DataFrame) -> DataFrame:
    """Assign sequential line IDs by adding each line's index within its file split to the split's start offset.

    One row per split is collected and broadcast, which is less data than Spark already holds to plan the scan.
    """
    split_cols = [
        "_metadata.file_path",
        "_metadata.file_block_start",
        "_metadata.file_block_length",
    ]
    indexed_df = df.select(
        "json_line",
        F.struct(*split_cols).alias("split"),
        F.monotonically_increasing_id().alias("place"),
    )
    split_stats = sorted(
        indexed_df.groupBy("split")
        .agg(F.xxhash64("split"), F.min("place"), F.count("*"))
        .collect()
    )
    start_ids = accumulate((line_count for *_, line_count in split_stats), initial=1)
    schema = "key BIGINT, first_place BIGINT, size BIGINT, start BIGINT"
    offsets_df = create_small_dataframe(
        df.sparkSession,
        ((*row[1:], start) for row, start in zip(split_stats, start_ids)),
        schema,
    )

    row_index = F.col("place") - F.col("first_place")
    split_error = F.raise_error(
        "The export's files or splits changed while it was read. Load it again."
    )
    line_id = F.when(
        row_index.between(0, F.col("size") - 1), F.col("start") + row_index
    ).otherwise(split_error)
    joined_df = indexed_df.join(
        F.broadcast(offsets_df), F.xxhash64("split") == F.col("key"), "left"
    )
    return joined_df.select(line_id.alias("line_id"), "json_line")


def _parse_words_verbatim(line: Column, sentinel: Column) -> Column:
    """Parse ``words``, passing numbers through as sentinel-tagged strings so Spark cannot rewrite 0.0001 as 1.0E-4."""
    tagged_line = F.regexp_replace(
        line, F.lit(_NEXT_NUMBER_PATTERN), F.format_string('$1"%s:$2"', sentinel)
    )
    words = F.from_json(tagged_line, WORDS_SCHEMA, _STRICT_JSON)["words"]
    return F.transform(
        words,
        lambda word: F.regexp_replace(
            word, F.format_string('"?%s:([^"]+)"?', sentinel), F.lit("$1")
        ),
    )


def _parse_label(value: Column) -> Column:
    """Parse a finite number from a JSON number, decimal string or Extended JSON wrapper; otherwise return null."""
    unwrapped = F.coalesce(
        *(F.try_variant_get(value, f"$['{key}']", "variant") for key in NUMBER_WRAPPERS)
    )
    text = (
        F.when(F.schema_of_variant(unwrapped) == "STRING", unwrapped)
        .otherwise(value)
        .try_cast("string")
    )
    number = F.when(text.rlike(_DECIMAL_PATTERN), text.try_cast("double"))
    return F.when(F.abs(number) < float("inf"), number)
