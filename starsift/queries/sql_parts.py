"""Reusable CTEs and SQL expressions for the DuckDB queries.

These implementations are written for clarity and are not intended to scale. Each comment relation
has a unique ``id`` column.
"""

from __future__ import annotations

WHITESPACE = "' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)"
COMMENT_TEXT = (
    "coalesce(array_to_string(list_filter(words, lambda w: w IS NOT NULL), ' '), '')"
)
_TRIMMED = f"rtrim(lower({COMMENT_TEXT}), {WHITESPACE})"
COMMENT_TOKENS = f"""CASE WHEN {COMMENT_TEXT} = '' THEN [''] WHEN {_TRIMMED} = '' THEN []
    ELSE string_split(translate({_TRIMMED}, {WHITESPACE}, '      '), ' ') END"""
PROSE_TOKENS = rf"regexp_split_to_array(trim(lower(coalesce(text, '')), {WHITESPACE}), '[ \t\n\x0B\f\r]+')"

SAMPLING_DIGEST = "md5('42:' || doc_id)"
SAMPLING_HASH = f"('0x' || substr({SAMPLING_DIGEST}, 1, 8))::BIGINT"
TRAIN_SPLIT_PREDICATE = f"{SAMPLING_HASH} % 10000 < 7000"


def build_query(*parts: str) -> str:
    """Build a ``WITH`` query from CTEs followed by a final ``SELECT``."""
    return "WITH " + ",\n".join(parts[:-1]) + "\n" + parts[-1]


def union_all(statements) -> str:
    return "\nUNION ALL\n".join(f"({statement})" for statement in statements)


def select_all_comments(table: str) -> str:
    """Build a query for all comments in a table, with their stored labels."""
    return f"SELECT *, doc_id AS id, classify::DOUBLE AS label FROM {table}"


def binary(table: str) -> str:
    """Build a query for the comments labelled 0 or 1."""
    return f"{select_all_comments(table)} WHERE classify IN (0, 1)"


STAR_RATED_COMMENTS = (
    f"{select_all_comments('rated_comments')} WHERE classify IN (1, 2, 3, 4, 5)"
)
FIVE_STAR_VS_REST = """SELECT *, doc_id AS id, (classify = 5)::DOUBLE AS label
    FROM rated_comments WHERE classify <= 5 AND NOT isnan(classify)"""


def balanced(source_sql: str) -> str:
    """Build a query that downsamples to the minority class size, keeping the rows with the smallest digests."""
    minority_count_sql = f"SELECT least(count(*) FILTER (label = 0), count(*) FILTER (label = 1)) FROM ({source_sql})"
    return f"SELECT * FROM ({source_sql}) QUALIFY row_number() OVER (PARTITION BY label ORDER BY {SAMPLING_DIGEST}) <= ({minority_count_sql})"


def split(source_sql: str, balance: bool = False) -> str:
    """Build the ``train`` and ``test`` CTEs, optionally balancing the training classes."""
    train_sql = f"SELECT * FROM ({source_sql}) WHERE {TRAIN_SPLIT_PREDICATE}"
    return f"""train AS ({balanced(train_sql) if balance else train_sql}),
    test AS (SELECT * FROM ({source_sql}) WHERE NOT {TRAIN_SPLIT_PREDICATE})"""


def _multiply_uint32(value: str, factor: int) -> str:
    return f"(({value}) * {factor}::UBIGINT % 4294967296::UBIGINT)"


def _rotate_left(value: str, bits: int) -> str:
    return f"({_multiply_uint32(value, 1 << bits)} | (({value}) >> {32 - bits}))"


def murmur3(tokens: str) -> str:
    """Build a query returning each ``token`` of a subquery with its ``hash`` (signed MurmurHash3 x86_32, seed 42)."""
    little_endian = " || ".join(
        f"substr(bytes, 8 * i + {start}, 2)" for start in (7, 5, 3, 1)
    )
    mixed_block = _multiply_uint32(
        _rotate_left(_multiply_uint32("k", 0xCC9E2D51), 15), 0x1B873593
    )
    updated_hash = f"({_rotate_left('xor(h, k)', 13)} * 5 + {0xE6546B64}::UBIGINT) % 4294967296::UBIGINT"
    return f"""WITH
        encoded AS (SELECT token, strlen(token) AS n, hex(encode(token)) || '00000000' AS bytes FROM ({tokens})),
        blocks AS (
            SELECT token, n, [{mixed_block} FOR k IN [('0x' || {little_endian})::UBIGINT FOR i IN range(n // 4 + 1)]] AS ks
            FROM encoded),
        folded AS (
            SELECT token,
                xor(xor(list_reduce(ks[:-2], lambda h, k: {updated_hash}, 42::UBIGINT), ks[-1]), n::UBIGINT) AS a,
                {_multiply_uint32("xor(a, a >> 16)", 0x85EBCA6B)} AS b,
                {_multiply_uint32("xor(b, b >> 13)", 0xC2B2AE35)} AS c,
                xor(c, c >> 16)::BIGINT AS d
            FROM blocks)
        SELECT token, CASE WHEN d >= 2147483648 THEN d - 4294967296 ELSE d END AS hash FROM folded"""


def term_counts(table: str, width: int = 10_000, tokens: str = COMMENT_TOKENS) -> str:
    """Build CTEs ``<table>_tokens(id, token)``, ``<table>_buckets(token, bucket)`` and ``<table>_tf(id, bucket, tf)``."""
    return f"""{table}_tokens AS (SELECT id, unnest({tokens}) AS token FROM {table}),
    {table}_buckets AS (
        SELECT token, ((hash % {width} + {width}) % {width})::INT AS bucket
        FROM ({murmur3(f"SELECT DISTINCT token FROM {table}_tokens")})),
    {table}_tf AS (
        SELECT id, bucket, count(*) AS tf FROM {table}_tokens JOIN {table}_buckets USING (token) GROUP BY ALL)"""


def tfidf(
    table: str,
    width: int = 10_000,
    idf_of: str | None = None,
    tokens: str = COMMENT_TOKENS,
) -> str:
    """Build the ``term_counts`` CTEs, ``<table>_idf(bucket, df, idf)`` and the features ``<table>_x(id, bucket, x)``."""
    return f"""{term_counts(table, width, tokens)},
    {table}_idf AS (
        SELECT bucket::INT AS bucket, count(id) AS df, ln(((SELECT count(*) FROM {table}) + 1) / (df + 1)) AS idf
        FROM range({width}) r(bucket) LEFT JOIN {table}_tf USING (bucket) GROUP BY r.bucket),
    {table}_x AS (SELECT id, bucket, tf * idf AS x FROM {table}_tf JOIN {idf_of or table}_idf USING (bucket))"""


# Pearson's chi-square test on the training features. The p-value is one minus the series expansion
# of the regularized lower incomplete gamma function.
CHI_SQUARE = """sizes AS (SELECT label, count(*) AS size FROM train GROUP BY label),
    held AS (SELECT bucket, x, label, count(*) AS n FROM train_x JOIN train USING (id) WHERE x <> 0 GROUP BY ALL),
    observed AS (
        SELECT * FROM held
        UNION ALL
        SELECT bucket, 0, label, size - coalesce(sum(n), 0)
        FROM (SELECT bucket, label, size FROM train_idf, sizes) LEFT JOIN held USING (bucket, label)
        GROUP BY bucket, label, size),
    expected AS (
        SELECT bucket, x, label, total * size / (SELECT count(*) FROM train) AS e
        FROM (SELECT bucket, x, sum(n) AS total FROM observed GROUP BY ALL HAVING total > 0), sizes),
    statistics AS (
        SELECT bucket,
            (greatest(count(DISTINCT x) - 1, 0) * (count(DISTINCT label) - 1))::INT AS dof,
            CASE WHEN dof > 0 THEN sum((coalesce(n, 0) - e) ** 2 / e) ELSE 0 END AS statistic
        FROM train_idf LEFT JOIN expected USING (bucket) LEFT JOIN observed USING (bucket, x, label)
        GROUP BY bucket),
    tests AS (
        SELECT bucket, statistic, dof,
            CASE WHEN statistic = 0 THEN 1 WHEN statistic > 3 * dof + 100 THEN 1e-9
            ELSE greatest(1e-9, 1 - list_sum([
                exp((dof / 2 + i) * ln(statistic / 2) - statistic / 2 - lgamma(dof / 2 + i + 1))
                FOR i IN range(2 * dof + 200)])) END AS p_value
        FROM statistics),
    ranked AS (
        SELECT bucket, row_number() OVER (ORDER BY round(p_value, 14), round(statistic, 9) DESC, bucket) AS place
        FROM tests)"""


def fitted_nb(smoothing: float = 1.0, n_features: int | None = None) -> str:
    """Build CTEs fitting ``priors(label, n_rows, log_prior)`` and ``weights(label, bucket, log_weight)`` on ``train``."""
    selected_buckets = (
        "train_idf"
        if n_features is None
        else f"(SELECT * FROM ranked WHERE place <= {n_features})"
    )
    return f"""priors AS (
        SELECT label, count(*) AS n_rows,
            ln((n_rows + {smoothing}::DOUBLE) / sum(count(*) + {smoothing}::DOUBLE) OVER ()) AS log_prior
        FROM train GROUP BY label),
    sums AS (
        SELECT label, bucket, coalesce(s, 0) + {smoothing} AS s
        FROM (SELECT label, bucket FROM priors, {selected_buckets})
        LEFT JOIN (SELECT label, bucket, sum(x) AS s FROM train_x JOIN train USING (id) GROUP BY ALL)
            USING (label, bucket)),
    weights AS (SELECT label, bucket, ln(s / sum(s) OVER (PARTITION BY label)) AS log_weight FROM sums)"""


def saved_nb(model_name: str) -> str:
    """Build the ``priors`` and ``weights`` CTEs for a saved Naive Bayes model."""
    return f"""model AS (SELECT * FROM nb_models WHERE model_name = '{model_name}'),
    priors AS (SELECT unnest([0, 1]::DOUBLE[]) AS label, unnest([log_prior_0, log_prior_1]) AS log_prior FROM model),
    weights AS (
        SELECT 0::DOUBLE AS label, unnest(range(10000)) AS bucket, unnest(log_weights_0) AS log_weight FROM model
        UNION ALL SELECT 1, unnest(range(10000)), unnest(log_weights_1) FROM model)"""


def nb_scores(tie_break: str = "label") -> str:
    """Build the ``scored`` CTE: ``test`` rows with their Naive Bayes scores and predictions."""
    return f"""class_scores AS (
        SELECT pairs.*, log_prior + coalesce(total, 0) AS score
        FROM (SELECT id, priors.* FROM test, priors) pairs
        LEFT JOIN (
            SELECT id, label, sum(x * log_weight ORDER BY bucket) AS total
            FROM test_x JOIN weights USING (bucket) GROUP BY ALL) USING (id, label)),
    scored AS (
        SELECT *, score_1 - score_0 AS margin,
            CASE WHEN margin < ln(1e-300) THEN 0 ELSE 1 / (1 + exp(-margin)) END AS probability_1
        FROM test LEFT JOIN (
            SELECT id, max(score) FILTER (label::VARCHAR = '0.0') AS score_0,
                max(score) FILTER (label::VARCHAR = '1.0') AS score_1,
                first(label ORDER BY score DESC, {tie_break}) AS prediction
            FROM class_scores GROUP BY id) USING (id))"""


def svm_scores(model_name: str) -> str:
    """Build the ``scored`` CTE: ``test`` rows with margins and predictions from a saved SVM model."""
    return f"""model AS (SELECT * FROM svm_models WHERE model_name = '{model_name}'),
    weights AS (SELECT unnest(range(len(coefficients))) AS bucket, unnest(coefficients) AS weight FROM model),
    scored AS (
        SELECT test.*, intercept + coalesce(total, 0) AS margin, (margin > 0)::DOUBLE AS prediction
        FROM model, test LEFT JOIN (
            SELECT id, sum(x * weight ORDER BY bucket) AS total
            FROM test_x JOIN weights USING (bucket) GROUP BY id) USING (id))"""


def scored_by(
    model_name: str, source_sql: str, width: int = 10_000, training_idf: bool = False
) -> str:
    """Build the ``scored`` CTE for a saved model, fitting IDF on the input rows or the full training collection."""
    ctes = [f"test AS ({source_sql})"]
    if training_idf:
        ctes += [
            f"train AS ({select_all_comments('train_comments')})",
            tfidf("train", width),
        ]
    ctes.append(tfidf("test", width, idf_of="train" if training_idf else None))
    ctes += (
        [saved_nb(model_name), nb_scores()]
        if model_name.startswith("nb_")
        else [svm_scores(model_name)]
    )
    return ",\n".join(ctes)


METRICS_CTE = """measures AS (
        SELECT (SELECT count(*) FROM train) AS n_train, count(*) AS n_test,
            avg((label = prediction)::DOUBLE) AS accuracy,
            avg(coalesce(class_precision, 0)) FILTER (prediction IS NOT NULL) AS weighted_precision
        FROM scored LEFT JOIN (
            SELECT prediction AS class, avg((label = prediction)::DOUBLE) AS class_precision
            FROM scored GROUP BY prediction) ON label = class)"""


def auc(score_col: str) -> str:
    """Build a scalar subquery for the ROC AUC of ``scored``, using the rank sum of the positive examples."""
    rounded_score = f"round({score_col}, 6)"
    return f"""(SELECT (sum(label * place) - sum(label) * (sum(label) + 1) / 2) / nullif(sum(label) * sum(1 - label), 0)
        FROM (
            SELECT label, rank() OVER (ORDER BY {rounded_score}) + (count(*) OVER (PARTITION BY {rounded_score}) - 1) / 2 AS place
            FROM scored WHERE {score_col} IS NOT NULL))"""
