"""DuckDB SQL equivalents of the ``loading`` queries."""

from starsift.queries.sql_parts import COMMENT_TEXT, WHITESPACE, build_query, union_all

_CHECKED_LINES = f"""lines AS (SELECT *, CASE WHEN json_valid(json_line) THEN json_line END AS j FROM comment_export),
    checked AS (
        SELECT *, CASE
            WHEN trim(json_line, {WHITESPACE}) = '' THEN 'blank'
            WHEN json_type(j) IS DISTINCT FROM 'OBJECT' THEN 'not_object'
            WHEN coalesce(json_type(j, '$.doc_id'), '') NOT IN ('BIGINT', 'UBIGINT')
                OR try_cast(j ->> '$.doc_id' AS BIGINT) IS NULL THEN 'bad_id'
            WHEN json_type(j, '$.words') NOT IN ('ARRAY', 'NULL') THEN 'bad_words' END AS reason
        FROM lines)"""

LOAD_EXPORT = build_query(
    _CHECKED_LINES,
    r"""fields AS (
        SELECT try_cast(j ->> '$.doc_id' AS BIGINT) AS doc_id, line_id, coalesce(j ->> '$.words[*]', []) AS words,
            coalesce(
                j ->> '$.classify."$numberInt"', j ->> '$.classify."$numberLong"',
                j ->> '$.classify."$numberDouble"', j ->> '$.classify') AS label_text,
            try_cast(regexp_extract(label_text, '^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?$') AS DOUBLE) AS number
        FROM checked WHERE reason IS NULL)""",
    f"""SELECT doc_id, line_id, CASE WHEN isfinite(number) THEN number END AS label,
        list_count(words)::INT AS n_words, {COMMENT_TEXT} AS comment_text
    FROM fields QUALIFY line_id = max(line_id) OVER (PARTITION BY doc_id)""",
)

STREAM_LOAD_EXPORT = LOAD_EXPORT

EXPORT_REJECTS = build_query(
    _CHECKED_LINES,
    "SELECT line_id, reason, json_line FROM checked WHERE reason IS NOT NULL",
)

VALIDATE_COLLECTIONS = union_all(
    f"""SELECT '{table}' AS table_name, count(*) AS n_rows,
        count(*) FILTER (words IS NULL) AS null_lists,
        count(*) FILTER (len(words) = 0) AS empty_lists,
        count(*) FILTER (list_count(words) < len(words)) AS with_null_words,
        count(*) FILTER (classify IS NULL) AS null_labels,
        count(*) FILTER (classify NOT IN {valid_labels}) AS stray_labels,
        max(len(words))::INT AS max_words
    FROM {table}"""
    for table, valid_labels in [
        ("rated_comments", (1, 2, 3, 4, 5)),
        ("train_comments", (0, 1)),
        ("test_comments", (0, 1)),
    ]
)

COMMENT_PREVIEW = f"""SELECT doc_id, classify::DOUBLE AS label, {COMMENT_TEXT} AS comment_text
    FROM test_comments ORDER BY doc_id LIMIT 100"""
