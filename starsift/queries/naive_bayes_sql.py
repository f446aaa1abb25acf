"""DuckDB SQL equivalents of the ``naive_bayes`` queries."""

from __future__ import annotations

from starsift.queries.loading_sql import LOAD_EXPORT
from starsift.queries.sql_parts import (
    CHI_SQUARE,
    COMMENT_TEXT,
    COMMENT_TOKENS,
    SAMPLING_HASH,
    FIVE_STAR_VS_REST,
    TRAIN_SPLIT_PREDICATE,
    METRICS_CTE,
    PROSE_TOKENS,
    STAR_RATED_COMMENTS,
    auc,
    binary,
    select_all_comments,
    fitted_nb,
    nb_scores,
    split,
    build_query,
    tfidf,
    union_all,
)


def _tested(
    split_ctes: str,
    final_select: str,
    width: int = 10_000,
    smoothing: float = 1.0,
    selected: int | None = None,
    test_idf: str = "train",
    tokens: str = COMMENT_TOKENS,
    tie_break: str = "label",
) -> str:
    """Build a query that fits on ``train`` and scores ``test``, exposing ``scored`` and ``measures`` CTEs."""
    return build_query(
        split_ctes,
        tfidf("train", width, tokens=tokens),
        tfidf("test", width, test_idf, tokens),
        *([CHI_SQUARE] if selected else []),
        fitted_nb(smoothing, selected),
        nb_scores(tie_break),
        METRICS_CTE,
        final_select,
    )


def _nb_parameters_sql(train_sql: str) -> str:
    final_select = "SELECT label, bucket, n_rows, log_prior, log_weight FROM priors JOIN weights USING (label)"
    return build_query(
        f"train AS ({train_sql})", tfidf("train"), fitted_nb(), final_select
    )


_LABELLED = binary("train_comments")
_HOLDOUT = split(_LABELLED)
_BALANCED_HOLDOUT = split(FIVE_STAR_VS_REST, balance=True)
_TRAINING_AND_NEW = (
    f"train AS ({_LABELLED}), test AS ({select_all_comments('new_comments')})"
)
_KEPT_BUCKETS = """(SELECT bucket FROM ranked WHERE place = 1) AS first_bucket,
    (SELECT bucket FROM ranked WHERE place = 2) AS second_bucket"""
_HITS = """count(*) AS n_test, count(*) FILTER (label = prediction) AS n_correct,
    n_correct / nullif(n_test, 0) AS accuracy FROM scored"""

NB_HOLDOUT = _tested(_HOLDOUT, f"SELECT *, {auc('margin')} AS auc FROM measures")

NB_HOLDOUT_BATCH_IDF = _tested(
    _HOLDOUT, f"SELECT *, {auc('score_1')} AS auc FROM measures", test_idf="test"
)

NB_HOLDOUT_BY_TEXT = _tested(
    split(f"SELECT id, words, label, {COMMENT_TEXT} AS doc_id FROM ({_LABELLED})"),
    "SELECT n_test, accuracy, weighted_precision FROM measures",
)

NB_EXTERNAL_TEST = _tested(
    f"train AS ({_LABELLED}), test AS ({binary('test_comments')})",
    "SELECT * FROM measures",
)

NB_BALANCED_HOLDOUT = _tested(_BALANCED_HOLDOUT, "SELECT * FROM measures")

NB_SELECTED_HOLDOUT = _tested(
    _HOLDOUT, f"SELECT {_KEPT_BUCKETS}, * FROM measures", selected=2
)

NB_SELECTED_BALANCED_HOLDOUT = _tested(
    _BALANCED_HOLDOUT,
    f"SELECT {_KEPT_BUCKETS}, n_train, n_test, accuracy FROM measures",
    selected=2,
)

NB_FIT = _nb_parameters_sql(_LABELLED)

STREAM_NB_FIT = NB_FIT

STREAM_EXPORT_TRAIN = _nb_parameters_sql(
    f"SELECT doc_id AS id, [comment_text] AS words, label FROM ({LOAD_EXPORT}) WHERE label IN (0, 1)"
)

NB_STAR_PROBABILITIES = _tested(
    f"train AS ({STAR_RATED_COMMENTS}), test AS ({select_all_comments('new_comments')})",
    """SELECT doc_id, rating, score,
        CASE WHEN odds / sum(odds) OVER comment < 1e-300 THEN 0 ELSE odds / sum(odds) OVER comment END AS probability,
        first(rating ORDER BY score DESC, rating) OVER comment AS predicted_rating
    FROM (
        SELECT id AS doc_id, label::INT AS rating, score, exp(score - max(score) OVER (PARTITION BY id)) AS odds
        FROM class_scores)
    WINDOW comment AS (PARTITION BY doc_id)""",
)

NB_MODEL_UPDATE = _nb_parameters_sql(
    union_all(
        f"SELECT '{table}' || doc_id AS id, words, label FROM ({binary(table)})"
        for table in ("train_comments", "test_comments")
    )
)

NB_PREDICT = _tested(
    _HOLDOUT,
    "SELECT doc_id, label, score_0, score_1, probability_1, prediction FROM scored",
)

NB_TRAIN_SAVE_SCORE = _tested(
    _TRAINING_AND_NEW, "SELECT doc_id, margin, prediction FROM scored"
)

NB_SELECTED_BATCH_SCORE = _tested(
    _TRAINING_AND_NEW, "SELECT doc_id, margin, prediction FROM scored", selected=2
)

NB_STAR_METRICS = _tested(
    split(STAR_RATED_COMMENTS),
    """SELECT r.stars::INT AS rating, count(*) FILTER (label = stars) AS n_true,
        count(*) FILTER (prediction = stars) AS n_predicted, count(*) FILTER (label = prediction) AS n_correct,
        coalesce(n_correct / nullif(n_predicted, 0), 0) AS class_precision,
        coalesce(n_correct / nullif(n_true, 0), 0) AS class_recall
    FROM range(1, 6) r(stars) LEFT JOIN scored ON label = stars OR prediction = stars GROUP BY r.stars""",
)

NB_CROSS_VALIDATION = union_all(
    _tested(
        f"train AS ({_LABELLED} AND {SAMPLING_HASH} % 5 <> {fold}), test AS ({_LABELLED} AND {SAMPLING_HASH} % 5 = {fold})",
        f"SELECT {fold} AS fold, * FROM measures",
    )
    for fold in range(5)
)

NB_LEARNING_CURVE = union_all(
    _tested(
        split(
            f"{_LABELLED} AND (NOT {TRAIN_SPLIT_PREDICATE} OR ('0x' || md5('43:' || doc_id)[:8])::BIGINT % 5 < {n_train_folds})"
        ),
        f"SELECT {n_train_folds} / 5 AS training_share, (SELECT count(*) FROM train) AS n_train, {_HITS}",
    )
    for n_train_folds in range(1, 6)
)

NB_WIDTH_SMOOTHING_GRID = union_all(
    _tested(
        _HOLDOUT,
        f"SELECT {width} AS width, {smoothing}::DOUBLE AS smoothing, {_HITS}",
        width,
        smoothing,
    )
    for width in (10_000, 100_000)
    for smoothing in (0.1, 1.0, 10.0)
)

SELECTOR_SIZE_SWEEP = union_all(
    _tested(
        _HOLDOUT, f"SELECT {n_features} AS n_features, {_HITS}", selected=n_features
    )
    for n_features in (2, 20, 200, 10_000)
)

NB_HOLDOUT_DOCUMENTS = _tested(
    split("""SELECT doc_id, doc_id AS id, text, quality::DOUBLE AS label
        FROM documents JOIN labels USING (doc_id) WHERE quality IN (0, 1)"""),
    "SELECT n_test, accuracy, weighted_precision FROM measures",
    tokens=PROSE_TOKENS,
)

NB_TEXT_LABELS = _tested(
    split(
        "SELECT doc_id, doc_id AS id, text, lang AS label FROM documents WHERE lang IS NOT NULL"
    ),
    "SELECT label, prediction AS predicted_label, count(*) AS n FROM scored GROUP BY ALL",
    tokens=PROSE_TOKENS,
    tie_break="n_rows DESC, label",
)
