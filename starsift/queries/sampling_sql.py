"""DuckDB SQL equivalents of the ``sampling`` queries, excluding approximate ones."""

from starsift.queries.sql_parts import (
    FIVE_STAR_VS_REST,
    TRAIN_SPLIT_PREDICATE,
    STAR_RATED_COMMENTS,
    balanced,
    build_query,
    tfidf,
    union_all,
)

RATING_SUBSETS = union_all(
    f"""SELECT '{subset}' AS subset, doc_id, classify AS rating, coalesce(list_count(words), 0)::INT AS n_words
    FROM rated_comments WHERE classify {comparison} 5 AND NOT isnan(classify)"""
    for subset, comparison in [("equal", "="), ("at_most", "<=")]
)

CLASS_COUNTS = build_query(
    """classes AS (
        SELECT CASE WHEN isnan(classify) THEN 'unusable' WHEN classify = 5 THEN 'positive'
            WHEN classify < 5 THEN 'negative' ELSE 'unusable' END AS class_name
        FROM rated_comments)""",
    """totals AS (
        SELECT count(*) AS total,
            least(count(*) FILTER (class_name = 'positive'), count(*) FILTER (class_name = 'negative')) AS quota
        FROM classes)""",
    """SELECT class_name, count(*) AS n, n / total AS share,
        CASE WHEN class_name = 'unusable' THEN 0 ELSE quota / n END AS keep_fraction
    FROM classes, totals GROUP BY class_name, total, quota""",
)

TRAIN_TEST_SPLIT = f"""SELECT doc_id, CASE WHEN {TRAIN_SPLIT_PREDICATE} THEN 'train' ELSE 'test' END AS side,
    classify::DOUBLE AS label FROM train_comments"""

BALANCED_EXAMPLES = build_query(
    f"kept AS ({balanced(FIVE_STAR_VS_REST)})",
    tfidf("kept"),
    """SELECT doc_id, label, count(bucket)::INT AS n_buckets, coalesce(sum(x), 0) AS feature_sum
    FROM kept LEFT JOIN kept_x USING (id) GROUP BY ALL""",
)

INDEX_LABELS = build_query(
    f"rated AS ({STAR_RATED_COMMENTS})",
    """numbers AS (
        SELECT label, (row_number() OVER (ORDER BY count(*) DESC, label) - 1)::INT AS label_index
        FROM rated GROUP BY label)""",
    "SELECT doc_id, label_index, label AS decoded_label FROM rated JOIN numbers USING (label)",
)
