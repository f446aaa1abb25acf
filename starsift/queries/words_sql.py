"""DuckDB reference SQL for the exact queries in ``words``."""

_WORDS = "(SELECT product_id, classify, unnest(words) AS word FROM rated_comments) WHERE word IS NOT NULL"

WORD_RANKING = f"""SELECT word, count(*) AS n, row_number() OVER (ORDER BY count(*) DESC, word) AS word_rank
    FROM {_WORDS} GROUP BY word"""

WORD_REPORT = f"SELECT word, n, word_rank::INT AS word_rank FROM ({WORD_RANKING}) WHERE word_rank <= 100"

STREAM_WORD_REPORT = WORD_REPORT

TOP_WORDS_BY_RATING = f"""SELECT classify::INT AS rating, word, count(*) AS n,
        (row_number() OVER (PARTITION BY classify ORDER BY count(*) DESC, word))::INT AS word_rank,
        count(*) / sum(count(*)) OVER (PARTITION BY classify) AS share
    FROM {_WORDS} AND classify IN (1, 2, 3, 4, 5) GROUP BY classify, word QUALIFY word_rank <= 100"""

TOP_WORDS_BY_PRODUCT = f"""SELECT product_id, word, count(*) AS n,
        (row_number() OVER (PARTITION BY product_id ORDER BY count(*) DESC, word))::INT AS word_rank
    FROM {_WORDS} AND product_id IS NOT NULL GROUP BY product_id, word QUALIFY word_rank <= 10"""
