"""DuckDB reference SQL for the exact queries in ``validation``."""

from starsift.queries.sql_parts import (
    auc,
    binary,
    select_all_comments,
    scored_by,
    build_query,
    term_counts,
    union_all,
)

_ALL = select_all_comments("test_comments")
_LABELLED = binary("test_comments")
_MODEL_WIDTHS = {
    "nb_plain": 10_000,
    "nb_balanced": 10_000,
    "nb_early": 10_000,
    "svm_plain": 10_000,
    "svm_tuned": 10_000,
    "svm_wide": 100_000,
}

NB_VALIDATE = build_query(
    scored_by("nb_plain", _ALL),
    "SELECT doc_id, label, score_0, score_1, probability_1, prediction FROM scored",
)

SVM_VALIDATE = build_query(
    scored_by("svm_plain", _ALL), "SELECT doc_id, label, margin, prediction FROM scored"
)

AUC_BY_SCORE = build_query(
    scored_by("nb_plain", _LABELLED),
    union_all(
        f"""SELECT '{name}' AS score_name, count(*) FILTER (label = 1) AS n_positive,
            count(*) FILTER (label = 0) AS n_negative, {auc(score_col)} AS auc FROM scored"""
        for name, score_col in [
            ("raw", "score_1"),
            ("margin", "margin"),
            ("probability", "probability_1"),
        ]
    ),
)

NB_CALIBRATION = build_query(
    scored_by("nb_plain", _LABELLED),
    """SELECT least(floor(probability_1 * 10), 9)::INT AS band, count(*) AS n,
        avg(probability_1) AS mean_probability, avg(label) AS positive_share
    FROM scored GROUP BY band""",
)

SVM_ROC_CURVE = build_query(
    scored_by("svm_plain", _LABELLED),
    """totals AS (
        SELECT DISTINCT cutoff,
            (sum(label) OVER (ORDER BY cutoff DESC))::BIGINT AS tp,
            (sum(1 - label) OVER (ORDER BY cutoff DESC))::BIGINT AS fp
        FROM (SELECT label, floor(100 * margin)::BIGINT AS cutoff FROM scored))""",
    """SELECT *, tp / nullif(max(tp) OVER (), 0) AS tpr, fp / nullif(max(fp) OVER (), 0) AS fpr,
        tp / (tp + fp) AS cut_precision FROM totals""",
)

_CONFUSION_BY_MODEL = union_all(
    build_query(
        scored_by(name, _LABELLED, width),
        f"""SELECT '{name.partition("_")[0]}' AS kind, '{name}' AS model_name,
            count(*) FILTER (prediction = 1 AND label = 1) AS tp,
            count(*) FILTER (prediction = 1 AND label = 0) AS fp,
            count(*) FILTER (prediction = 0 AND label = 0) AS tn,
            count(*) FILTER (prediction = 0 AND label = 1) AS fn,
            avg((prediction = label)::DOUBLE) AS accuracy FROM scored""",
    )
    for name, width in _MODEL_WIDTHS.items()
)

SAVED_MODEL_RANKING = f"SELECT *, (rank() OVER (ORDER BY tp + tn DESC))::INT AS model_rank FROM ({_CONFUSION_BY_MODEL})"

NB_WORST_ERRORS = build_query(
    scored_by("nb_plain", _LABELLED),
    """SELECT doc_id, label, abs(margin) AS score_gap,
        (row_number() OVER (PARTITION BY label ORDER BY round(abs(margin), 6) DESC, doc_id))::INT AS error_rank
    FROM scored WHERE prediction <> label QUALIFY error_rank <= 100""",
)


def _top_tokens_by_weight_sql(
    model_table: str, name: str, width: int, coefficient_expr: str
) -> str:
    return build_query(
        f"train AS ({select_all_comments('train_comments')})",
        term_counts("train", width),
        f"""coefficients AS (
            SELECT unnest(range({width}))::INT AS bucket, {coefficient_expr} AS coefficient
            FROM {model_table} WHERE model_name = '{name}')""",
        """telling AS (
            SELECT label::DOUBLE AS label, bucket, (2 * label - 1) * coefficient AS advantage,
                (row_number() OVER (PARTITION BY label ORDER BY round(advantage, 9) DESC, bucket))::INT AS bucket_rank
            FROM coefficients, range(2) r(label) QUALIFY bucket_rank <= 50)""",
        """occurrences AS (
            SELECT bucket, token, count(*) AS n FROM train_tokens JOIN train_buckets USING (token) GROUP BY ALL)""",
        """SELECT label, bucket, bucket_rank, advantage, count(token) AS n_tokens,
            first(token ORDER BY n DESC, token) AS top_token
        FROM telling LEFT JOIN occurrences USING (bucket) GROUP BY ALL""",
    )


NB_TELLING_TOKENS = _top_tokens_by_weight_sql(
    "nb_models", "nb_plain", 10_000, "unnest(log_weights_1) - unnest(log_weights_0)"
)

SVM_TELLING_TOKENS = _top_tokens_by_weight_sql(
    "svm_models", "svm_wide", 100_000, "unnest(coefficients)"
)

STREAM_DAILY_ACCURACY = build_query(
    scored_by("nb_plain", f"{_LABELLED} AND posted_at IS NOT NULL", training_idf=True),
    """SELECT posted_at::DATE AS posted_day, count(*) AS n_comments,
        count(*) FILTER (prediction = label) AS n_correct, n_correct / n_comments AS accuracy
    FROM scored GROUP BY posted_day""",
)

_RAW_SCORES = {"nb": "score_0, score_1", "svm": "-margin AS score_0, margin AS score_1"}

PORTABLE_MODEL_EXPORT = union_all(
    build_query(
        scored_by(name, _ALL, width, training_idf=True),
        f"SELECT '{kind}' AS kind, '{name}' AS model_name, doc_id, {score_exprs}, prediction FROM scored",
    )
    for kind, score_exprs in _RAW_SCORES.items()
    for name, width in _MODEL_WIDTHS.items()
    if name.startswith(kind)
)
