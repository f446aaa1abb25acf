"""Detect and redact credentials using only Spark SQL functions, without shuffling document text.

Three regex rules match well-known credential formats. Other long tokens are scored by two character-level Markov
models, one for random strings and one for ordinary identifiers, and flagged if much more likely under the first.
"""

from __future__ import annotations

import string
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starsift.functions.evaluation import constant_array
from starsift.llm.frames import bounded_sample

# Rule order breaks ties between spans with the same start offset.
RULES = {
    "assign": r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
    "access": r"AKIA[A-Z0-9]{16,}",
    "hex": r"[0-9a-f]{24,}",
}
MIN_ASSIGNED_CHARS = 6
LEARNED_KIND = "random"
KINDS = (*RULES, LEARNED_KIND)

_CHAR_CLASSES = (string.ascii_lowercase, string.ascii_uppercase, string.digits, "+/_-")
_TOKEN_CHAR = "[A-Za-z0-9+/_-]"
_ASCII_SIZE = 128
# Interpolation weight of the character-class model in each transition probability, so that bigrams
# unseen in training are not scored as random.
_CLASS_WEIGHT = 0.4
_WORDS_PER_SAMPLE = 3
_SAMPLES_PER_DOCUMENT = 4


@dataclass(frozen=True)
class SecretModel:
    """``log_ratios[a, b]`` is the log-likelihood ratio (random vs. identifier) of ASCII code b following a."""

    log_ratios: np.ndarray

    def log_likelihood_ratio(self, token: Column) -> Column:
        table = constant_array(self.log_ratios.ravel().round(6).tolist(), "DOUBLE")
        return F.aggregate(
            _transitions(token), F.lit(0.0), lambda acc, index: acc + table[index]
        )


def corpus_samples(documents: DataFrame, max_documents: int = 1000) -> DataFrame:
    """Generate synthetic training samples for ``fit_secret_model`` when no labelled data is available.

    Identifiers are word n-grams formatted in common naming styles, taken from at most ``max_documents`` texts
    sampled by hash. Random strings are hashes of those n-grams in common key encodings.
    """
    sampled = bounded_sample(documents.select("text"), "text", max_documents).dropna()
    words = sampled.select(
        F.regexp_extract_all(F.lower("text"), F.lit("[a-z]{2,20}"), 0).alias("words")
    )
    step = F.greatest(
        F.lit(_WORDS_PER_SAMPLE),
        F.ceil(F.size("words") / _SAMPLES_PER_DOCUMENT).cast("int"),
    )
    ngrams = F.transform(
        F.sequence(F.lit(1), F.size("words"), step),
        lambda i: F.slice("words", i, _WORDS_PER_SAMPLE),
    )
    ngrams_df = words.select(
        F.explode(F.when(F.size("words") > 0, ngrams)).alias("run")
    )

    snake = F.array_join("run", "_")
    pascal = F.array_join(F.transform("run", lambda word: F.initcap(word)), "")
    suffix = F.pmod(F.hash(snake), F.lit(2100)).cast("string")
    styles = [
        snake,
        F.upper(snake),
        pascal,
        *(F.array_join("run", separator) for separator in ("-", "/", "")),
    ]
    date = F.date_from_unix_date(F.pmod(F.hash(snake), F.lit(25_000))).cast("string")
    styles += [
        F.concat(pascal, suffix),
        F.concat_ws("-", date, snake),
        F.concat_ws("_", snake, F.crc32(snake)),
    ]
    digest = F.sha2(snake, 256)
    base64 = F.rtrim(F.base64(F.unhex(digest)), F.lit("="))
    base62 = F.translate(base64, "+/", "")
    encodings = [
        digest,
        F.upper(digest),
        base64,
        F.translate(base64, "+/", "-_"),
        F.upper(base62),
        F.lower(base62),
    ]
    samples = [
        F.struct(sample.alias("sample"), F.lit(is_random).alias("is_random"))
        for is_random, variants in ((False, styles), (True, encodings))
        for sample in variants
    ]
    return ngrams_df.select(F.inline(F.array(*samples)))


def fit_secret_model(samples: DataFrame) -> SecretModel:
    """Fit log-likelihood ratios from character bigram counts in ``sample``, grouped by the boolean ``is_random``.

    Rows with nulls and characters outside the token alphabet are ignored. If either label has no samples, the
    model classifies nothing as random.
    """
    tokens = F.regexp_extract_all("sample", F.lit(f"{_TOKEN_CHAR}{{2,}}"), 0)
    labelled = samples.filter(F.col("is_random").isNotNull()).select(
        "is_random", F.explode(tokens).alias("token")
    )
    bigrams = labelled.select(
        F.col("is_random").cast("int"),
        F.explode(_transitions(F.col("token"))).alias("cell"),
    )
    counts = np.zeros((2, _ASCII_SIZE * _ASCII_SIZE))
    for is_random, index, count in (
        bigrams.groupBy("is_random", "cell").count().collect()
    ):
        counts[is_random, index] = count
    identifier_logp, random_logp = (
        _log_probabilities(table.reshape(_ASCII_SIZE, _ASCII_SIZE)) for table in counts
    )
    return SecretModel((random_logp - identifier_logp) * counts.any(axis=1).all())


def find_secrets(
    documents: DataFrame,
    model: SecretModel,
    min_chars: int = 16,
    min_ratio: float = 8.0,
) -> DataFrame:
    """Scan the full ``text`` and add a ``secrets`` array of ``kind``, ``start`` and ``end`` (in code points).

    Each rule yields its leftmost non-overlapping matches. A token of at least ``min_chars`` characters is
    reported as ``random`` if its log-likelihood ratio is at least ``min_ratio`` and no rule match covers it.
    Spans are sorted by start offset, with ties broken by the order of ``KINDS``.

    Null and empty texts get an empty array. All rows are preserved, including duplicates and null ids, and
    empty input returns no rows. An existing ``secrets`` column is overwritten.
    """
    text = F.coalesce("text", F.lit(""))
    predicates = {
        "assign": lambda match: F.length(F.regexp_extract(match, RULES["assign"], 2))
        >= MIN_ASSIGNED_CHARS,
        LEARNED_KIND: lambda match: model.log_likelihood_ratio(match) >= min_ratio,
    }
    patterns = RULES | {
        LEARNED_KIND: f"(?<!{_TOKEN_CHAR}){_TOKEN_CHAR}{{{min_chars},}}"
    }
    spans = F.sort_array(
        F.concat(
            *(
                _match_spans(text, kind, patterns[kind], predicates.get(kind))
                for kind in KINDS
            )
        )
    )

    def drop_redundant_spans(sorted_spans: Column) -> Column:
        def to_output_span(span: Column, prev_max_end: Column) -> Column:
            should_keep = (span["kind"] != LEARNED_KIND) | (span["end"] > prev_max_end)
            return F.when(
                should_keep,
                F.struct(
                    *(span[name].alias(name) for name in ("kind", "start", "end"))
                ),
            )

        return F.array_compact(
            F.zip_with(sorted_spans, _prefix_max_ends(sorted_spans), to_output_span)
        )

    return documents.withColumn("secrets", _let(spans, drop_redundant_spans))


def redact_secrets(
    documents: DataFrame, model: SecretModel, mask: str = "[REDACTED]"
) -> DataFrame:
    """Replace spans of ``text`` detected by ``find_secrets`` with ``mask``, preserving nulls and all other data."""
    scanned = find_secrets(documents.select("text", F.struct("*").alias("row")), model)

    def redact_segment(span: Column, prev_max_end: Column) -> Column:
        clean_text = F.substring(
            "text",
            prev_max_end + 1,
            F.coalesce(span["start"], F.length("text")) - prev_max_end,
        )
        return F.when(span.isNull(), clean_text).when(
            span["start"] >= prev_max_end, F.concat(clean_text, F.lit(mask))
        )

    segments = F.zip_with("secrets", _prefix_max_ends(F.col("secrets")), redact_segment)
    redacted = F.when(F.size("secrets") > 0, F.array_join(segments, "")).otherwise(
        F.col("text")
    )
    return scanned.select(F.col("row").withField("text", redacted).alias("row")).select(
        "row.*"
    )


def _match_spans(
    text: Column, kind: str, pattern: str, predicate: Callable[[Column], Column] | None
) -> Column:
    """Return the spans of matches that satisfy ``predicate``. Offsets are cumulative sums of gap and match lengths."""

    def compute_spans(matches: Column) -> Column:
        def build_span(match: Column, end: Column) -> Column:
            fields = dict(
                start=end - F.length(match),
                order=F.lit(KINDS.index(kind)),
                end=end,
                kind=F.lit(kind),
            )
            span = F.struct(*(value.alias(name) for name, value in fields.items()))
            return F.when(predicate(match), span) if predicate else span

        gaps = F.slice(F.split(text, pattern), 1, F.size(matches))
        lengths = F.zip_with(
            gaps, matches, lambda gap, match: F.length(gap) + F.length(match)
        )
        spans = F.array_compact(
            F.zip_with(matches, _prefix_scan(lengths, lambda a, b: a + b), build_span)
        )
        return F.when(F.size(matches) > 0, spans).otherwise(F.array())

    return _let(F.regexp_extract_all(text, F.lit(pattern), 0), compute_spans)


def _prefix_max_ends(spans: Column) -> Column:
    """Return the maximum end offset of the spans preceding each span, followed by the overall maximum."""
    return F.concat(F.array(F.lit(0)), _prefix_scan(spans["end"], F.greatest))


def _prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute inclusive prefix sums or maxima of non-negative values in O(log n) passes over the array."""
    rounds = F.sequence(F.lit(0), F.log2(F.size(values) + 1).cast("int"))
    return F.aggregate(
        F.transform(rounds, lambda exponent: F.pow(2, exponent).cast("int")),
        values,
        lambda acc, stride: F.transform(
            acc,
            lambda value, i: combine(
                value, F.coalesce(F.get(acc, i - stride), F.lit(0))
            ),
        ),
    )


def _transitions(token: Column) -> Column:
    """Map each character bigram to its index in the flattened ASCII transition matrix."""
    return _let(
        F.transform(F.split(token, ""), lambda char: F.ascii(char)),
        lambda codes: F.transform(
            F.slice(codes, 2, F.size(codes)),
            lambda code, i: codes[i] * _ASCII_SIZE + code,
        ),
    )


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` only once regardless of how often ``body`` references it."""
    return F.transform(F.array(value), body)[0]


def _log_probabilities(counts: np.ndarray) -> np.ndarray:
    """Return log transition probabilities, smoothed by interpolating with a character-class model."""
    classes = np.array(
        [
            [chr(code) in members for members in _CHAR_CLASSES]
            for code in range(_ASCII_SIZE)
        ],
        float,
    )
    class_counts = classes.T @ counts @ classes + 1
    class_probs = (
        classes
        @ (class_counts / class_counts.sum(axis=1, keepdims=True))
        @ (classes / classes.sum(axis=0)).T
    )
    char_probs = (counts + class_probs) / (counts.sum(axis=1, keepdims=True) + 1)
    smoothed = (1 - _CLASS_WEIGHT) * char_probs + _CLASS_WEIGHT * class_probs
    return np.log(np.where(smoothed > 0, smoothed, 1))
