"""DuckDB SQL equivalents of the ``scoring`` queries, excluding approximate ones."""

from starsift.queries.sql_parts import (
    COMMENT_TOKENS,
    binary,
    select_all_comments,
    fitted_nb,
    nb_scores,
    saved_nb,
    scored_by,
    build_query,
    tfidf,
)

_NEW = select_all_comments("new_comments")
_NB_BALANCED = scored_by("nb_balanced", _NEW)
_SVM_WIDE = scored_by("svm_wide", _NEW, 100_000)
_TOKEN_TEXT = f"coalesce(array_to_string({COMMENT_TOKENS}, ' '), '') AS token_text"
_TOTALS = "count(*) AS n_comments, count(*) FILTER (prediction = 1) AS n_positive"
_REVISIONS = "SELECT DISTINCT *, doc_id || '/' || revision AS id FROM comment_feed"
_CURRENT_COMMENTS = """SELECT *, doc_id AS id FROM (
        SELECT doc_id, 0 AS revision, product_id, words, false AS from_feed FROM new_comments
        UNION ALL SELECT doc_id, revision, product_id, words, true FROM comment_feed)
    QUALIFY row_number() OVER (PARTITION BY doc_id ORDER BY revision DESC, from_feed DESC) = 1"""

NB_BATCH_SCORE = build_query(
    _NB_BALANCED, f"SELECT doc_id, {_TOKEN_TEXT}, prediction FROM scored"
)

SVM_BATCH_SCORE = build_query(
    _SVM_WIDE, f"SELECT doc_id, {_TOKEN_TEXT}, margin, prediction FROM scored"
)

EXPLAIN_PREDICTIONS = build_query(
    _NB_BALANCED,
    """leads AS (SELECT bucket, sum((2 * label - 1) * log_weight) AS lead FROM weights GROUP BY bucket),
    contributions AS (
        SELECT id, token, count(*) * idf * lead AS contribution
        FROM test_tokens JOIN test_buckets USING (token) JOIN test_idf USING (bucket) JOIN leads USING (bucket)
        GROUP BY id, token, idf, lead)""",
    """SELECT doc_id,
        row_number() OVER (PARTITION BY id ORDER BY (1 - 2 * prediction) * round(contribution, 6), token)::INT
            AS token_rank,
        token, contribution, margin, prediction
    FROM contributions JOIN scored USING (id) QUALIFY token_rank <= 3""",
)

_CONTESTANTS = {"current": saved_nb("nb_balanced"), "retrained": fitted_nb()}

RETRAIN_PROMOTE_SCORE = build_query(
    f"""train AS ({binary('train_comments')}),
    test AS (
        SELECT 'test' || doc_id AS id, doc_id, words, label FROM ({binary('test_comments')})
        UNION ALL SELECT 'new' || doc_id, doc_id, words, NULL FROM new_comments)""",
    tfidf("train"),
    tfidf("test", idf_of="train"),
    *(
        f"by_{name} AS ({build_query(model_ctes, nb_scores(), 'FROM scored')})"
        for name, model_ctes in _CONTESTANTS.items()
    ),
    """contest AS (
        SELECT (SELECT count(*) FROM by_current WHERE label = prediction) AS current_correct,
            (SELECT count(*) FROM by_retrained WHERE label = prediction) AS retrained_correct,
            (SELECT count(DISTINCT label) FROM train) AS n_labels)""",
    """SELECT doc_id, current_correct, retrained_correct, winner, margin, prediction
    FROM contest, (SELECT *, 'current' AS winner FROM by_current UNION ALL SELECT *, 'retrained' FROM by_retrained)
    WHERE label IS NULL AND (winner = 'retrained') = (retrained_correct > current_correct AND n_labels = 2)""",
)

MODEL_DISAGREEMENTS = build_query(
    f"nb AS ({build_query(_NB_BALANCED, 'SELECT doc_id, margin AS nb_margin FROM scored')})",
    f"svm AS ({build_query(_SVM_WIDE, 'SELECT doc_id, margin AS svm_margin FROM scored')})",
    "SELECT * FROM nb JOIN svm USING (doc_id) WHERE (nb_margin > 0) <> (svm_margin > 0)",
)

IDF_SCOPE_FLIPS = build_query(
    f"own AS ({build_query(_NB_BALANCED, 'SELECT doc_id, margin AS batch_margin FROM scored')})",
    scored_by("nb_balanced", _NEW, training_idf=True),
    """SELECT doc_id, batch_margin, margin AS training_margin
    FROM own JOIN scored USING (doc_id) WHERE (batch_margin > 0) <> (margin > 0)""",
)

PRODUCT_SENTIMENT = build_query(
    _NB_BALANCED,
    f"SELECT product_id, {_TOTALS}, n_positive / n_comments AS positive_share FROM scored GROUP BY product_id",
)

PREDICTION_UPSERT = build_query(
    scored_by("nb_plain", _CURRENT_COMMENTS, training_idf=True),
    "SELECT doc_id, revision, product_id, margin, prediction FROM scored",
)

SCORE_BACKFILL = build_query(
    scored_by("svm_tuned", select_all_comments("rated_comments"), training_idf=True),
    f"""SELECT coalesce(strftime(posted_at, '%Y-%m'), 'unknown') AS posted_month, {_TOTALS},
        avg(margin) AS mean_margin FROM scored GROUP BY posted_month""",
)

STREAM_NB_SCORE = build_query(
    scored_by("nb_balanced", _REVISIONS, training_idf=True),
    "SELECT doc_id, revision, margin, prediction FROM scored",
)

STREAM_SVM_UPSERT = build_query(
    scored_by(
        "svm_wide",
        f"{_REVISIONS} QUALIFY revision = max(revision) OVER (PARTITION BY doc_id)",
        100_000,
        training_idf=True,
    ),
    f"SELECT product_id, {_TOTALS}, avg(margin) AS mean_margin FROM scored GROUP BY product_id",
)
