"""Tokenization of stored word arrays and plain text for the classifiers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Token delimiters. Non-ASCII spaces such as U+3000 and U+00A0 are not delimiters.
WHITESPACE = " \t\n\x0b\f\r"


def comment_text(words: Column | str) -> Column:
    """Join the non-null words with single spaces. A null array yields an empty string."""
    return F.concat_ws(" ", words)


def word_count(words: Column | str) -> Column:
    """Count the non-null words. A null array yields 0."""
    return F.coalesce(F.array_size(F.array_compact(words)), F.lit(0))


def comment_tokens(text: Column) -> Column:
    """Lowercase and split on each whitespace character, matching MLlib's tokenizer in a neutral locale.

    Leading and interior empty tokens are kept and trailing ones are dropped. Empty text yields one empty token.
    """
    tokens = F.split(F.rtrim(F.lower(text), F.lit(WHITESPACE)), r"\s")
    only_whitespace = (text != "") & (F.ltrim(text, F.lit(WHITESPACE)) == "")
    return F.when(only_whitespace, F.array()).otherwise(tokens)


def prose_tokens(text: Column) -> Column:
    """Lowercase and split on runs of whitespace. Null or blank text yields one empty token."""
    return F.split(
        F.btrim(F.lower(F.coalesce(text, F.lit(""))), F.lit(WHITESPACE)), r"\s+"
    )
