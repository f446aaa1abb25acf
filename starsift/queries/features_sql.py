"""DuckDB SQL reference implementations of the ``features`` queries."""

from starsift.queries.sql_parts import (
    CHI_SQUARE,
    COMMENT_TOKENS,
    binary,
    select_all_comments,
    build_query,
    term_counts,
    tfidf,
    union_all,
)

_LABELLED = f"train AS ({binary('train_comments')}), {tfidf('train')}"
_ALL_TRAINING = f"train AS ({select_all_comments('train_comments')}), {tfidf('train')}"
_NEW = f"fresh AS ({select_all_comments('new_comments')})"

TOKENIZE_COMMENTS = f"""SELECT doc_id, unnest(range(len(tokens)))::INT AS token_pos, unnest(tokens) AS token
    FROM (SELECT doc_id, {COMMENT_TOKENS} AS tokens FROM new_comments)"""

TERM_FREQUENCIES = build_query(
    _NEW, term_counts("fresh", 100_000), "SELECT id AS doc_id, bucket, tf FROM fresh_tf"
)

IDF_WEIGHTS = build_query(_ALL_TRAINING, "SELECT bucket, df, idf FROM train_idf")

FEATURIZE_COMMENTS = build_query(
    _LABELLED,
    "SELECT doc_id, bucket, label, x AS tfidf FROM train JOIN train_x USING (id)",
)

TFIDF_NEW_COMMENTS = build_query(
    _ALL_TRAINING,
    _NEW,
    tfidf("fresh", idf_of="train"),
    "SELECT id AS doc_id, bucket, x AS tfidf FROM fresh_x",
)

DENSE_FEATURE_EXPORT = build_query(
    f"test AS ({select_all_comments('test_comments')})",
    tfidf("test"),
    """SELECT doc_id, 10000 AS width, count(x)::INT AS n_nonzero, coalesce(sum(x), 0) AS feature_sum,
        min(bucket) AS first_nonzero, max(bucket) AS last_nonzero
    FROM test LEFT JOIN (SELECT * FROM test_x WHERE x <> 0) USING (id) GROUP BY doc_id""",
)

CHISQ_SCORES = build_query(
    _LABELLED, CHI_SQUARE, "SELECT bucket, statistic, dof, p_value FROM tests"
)

CHISQ_SELECT = build_query(
    _LABELLED,
    CHI_SQUARE,
    "kept AS (SELECT min(bucket) AS low_bucket, max(bucket) AS high_bucket FROM ranked WHERE place <= 2)",
    """SELECT doc_id, label, low_bucket, high_bucket,
        coalesce(sum(x) FILTER (bucket = low_bucket), 0) AS low_value,
        coalesce(sum(x) FILTER (bucket = high_bucket), 0) AS high_value
    FROM kept, train LEFT JOIN train_x USING (id) GROUP BY ALL""",
)

INDEX_FEATURES = build_query(
    _LABELLED,
    """feature_values AS (
        SELECT bucket, x FROM train_x
        UNION SELECT bucket, 0 FROM train_idf WHERE df < (SELECT count(*) FROM train))""",
    """places AS (
        SELECT bucket, x, count(*) OVER (PARTITION BY bucket) <= 2 AS categorical,
            row_number() OVER (PARTITION BY bucket ORDER BY x) - 1 AS place
        FROM feature_values)""",
    """SELECT id AS doc_id, bucket, categorical, CASE WHEN categorical THEN place ELSE x END AS indexed_value
    FROM train_x JOIN places USING (bucket, x)""",
)

HASH_COLLISIONS = union_all(
    build_query(
        f"rated AS ({select_all_comments('rated_comments')})",
        term_counts("rated", width),
        f"""loads AS (
            SELECT count(DISTINCT token) AS n_tokens, count(token) AS occurrences
            FROM range({width}) r(bucket) LEFT JOIN rated_buckets USING (bucket) LEFT JOIN rated_tokens USING (token)
            GROUP BY r.bucket)""",
        f"""SELECT {width} AS width, n_tokens, count(*) AS n_buckets, sum(occurrences)::BIGINT AS occurrences
        FROM loads GROUP BY n_tokens""",
    )
    for width in (10_000, 100_000)
)

IDF_DRIFT = build_query(
    _ALL_TRAINING,
    _NEW,
    tfidf("fresh"),
    """SELECT bucket, a.idf AS idf_train, b.idf AS idf_new,
        (row_number() OVER (ORDER BY round(abs(a.idf - b.idf), 9) DESC, bucket))::INT AS drift_rank
    FROM train_idf a JOIN fresh_idf b USING (bucket) QUALIFY drift_rank <= 100""",
)
