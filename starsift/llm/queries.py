"""Jobs that run the corpus operators with production settings on a directory of ``NAME.parquet`` tables.

Each job takes ``(spark, data_dir)`` and reports on every row of its input table. Reports contain hashes instead
of full texts or token ids, so that runs are cheap to compare.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starsift.llm.decontamination import find_leaks
from starsift.llm.frames import prepare_lookup, approximate_sample
from starsift.llm.language import fit_languages, identify_language
from starsift.llm.licenses import scan_licenses
from starsift.llm.near_duplicates import near_duplicate_groups
from starsift.llm.neighbours import fit_codebook, nearest_neighbours, prepare_vectors
from starsift.llm.packing import pack
from starsift.llm.secret_scan import (
    LEARNED_KIND,
    RULES,
    corpus_samples,
    find_secrets,
    fit_secret_model,
)
from starsift.llm.sharding import assign_shards
from starsift.llm.substrings import remove_repeats
from starsift.llm.tokens import tokenize_pieces
from starsift.llm.toxicity import fit_toxicity, score_toxicity
from starsift.sources import files

TOXICITY_THRESHOLD = 0.7
MAX_TRAINING_LABELS = 400_000
QUERY_STRIDE = 50
N_NEIGHBOURS = 5
TOKENIZER_FILE = "word_bpe_49k.json"
END_OF_DOCUMENT = 1
SEQUENCE_LENGTH = 4096
N_SHARDS = 16


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(files.join(data_dir, f"{name}.parquet"))


def held_out() -> Column:
    """Return a predicate that is true for the third of ids held out from training, and false for other or null ids."""
    return F.equal_null(
        F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3, F.lit(1)
    )


def training_labels(labels: DataFrame, max_labels: int) -> DataFrame:
    """Sample ``doc_id`` and ``label`` rows for training. A document is toxic if any of its labels is toxic."""
    sampled = approximate_sample(
        labels.filter(~held_out() & F.col("toxic").isin(0, 1)), "doc_id", max_labels
    )
    return sampled.groupBy("doc_id").agg(F.max("toxic").alias("label"))


def toxicity_scores(
    spark: SparkSession, data_dir: str, max_labels: int = MAX_TRAINING_LABELS
) -> DataFrame:
    """Fit a toxicity model on the training split and score every document.

    Training uses up to roughly ``max_labels`` labels, sampled by id hash. The default is small enough to
    broadcast, which avoids shuffling text regardless of corpus size.
    """
    documents = read_table(spark, data_dir, "documents").select("doc_id", "text")
    labels = prepare_lookup(
        training_labels(read_table(spark, data_dir, "labels"), max_labels)
    )
    scored = score_toxicity(documents, fit_toxicity(documents.join(labels, "doc_id")))
    predicted = (F.col("score") >= TOXICITY_THRESHOLD).cast("int")
    return scored.select(
        "doc_id", held_out().alias("held_out"), "score", predicted.alias("predicted")
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each document for benchmark contamination and report the closest matching item and its span."""
    documents = read_table(spark, data_dir, "documents").select("doc_id", "text")
    best_match = F.get("leaks", 0)
    return find_leaks(documents, read_table(spark, data_dir, "benchmark")).select(
        "doc_id",
        (F.size("leaks") > 0).alias("contaminated"),
        F.size("leaks").cast("long").alias("n_leaks"),
        *(
            best_match[name].alias(name)
            for name in ("item_id", "edits", "start", "end")
        ),
    )


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Search all embeddings for the five nearest neighbours of each vector whose id is a multiple of 50."""
    vectors = prepare_vectors(read_table(spark, data_dir, "embeddings"))
    queries = vectors.filter(F.col("vec_id") % QUERY_STRIDE == 0)
    return nearest_neighbours(
        vectors, queries, fit_codebook(vectors, N_NEIGHBOURS), N_NEIGHBOURS
    )


def license_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the licences detected in each document, with their spans and coverage of the licence text."""

    def format_match(match: Column) -> Column:
        return F.concat_ws(
            ":",
            match["license"],
            match["start"],
            match["end"],
            F.round(match["coverage"], 3),
        )

    return scan_licenses(
        read_table(spark, data_dir, "documents").select("doc_id", "text")
    ).select(
        "doc_id",
        F.size("licenses").cast("long").alias("n_matches"),
        F.array_join(F.array_sort(F.array_distinct("licenses.license")), ",").alias(
            "license_ids"
        ),
        F.array_max("licenses.coverage").alias("coverage"),
        F.array_join(F.transform("licenses", format_match), ",").alias("spans"),
    )


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokenize all documents and assign each piece a training sequence and offset."""
    pieces = training_pieces(read_table(spark, data_dir, "documents"))
    return pack(
        pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"), SEQUENCE_LENGTH
    )


def training_pieces(
    documents: DataFrame, tokenizer_dir: str | None = None
) -> DataFrame:
    """Tokenize documents into pieces with the production tokenizer, loaded from ``TOKENIZER_DIR`` by default."""
    tokenizer_file = os.path.join(
        tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE
    )
    return tokenize_pieces(documents, tokenizer_file, END_OF_DOCUMENT, SEQUENCE_LENGTH)


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a language classifier on the training split and predict the language of every document."""
    documents = read_table(spark, data_dir, "documents").select(
        "doc_id", "text", "lang"
    )
    predictions = identify_language(
        documents, fit_languages(documents.filter(~held_out()))
    )
    return predictions.select(
        "doc_id", held_out().alias("held_out"), "lang_pred", "score"
    )


def duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicates (five-word shingle Jaccard >= 0.75) and mark the first of each cluster as kept."""
    return near_duplicate_groups(read_table(spark, data_dir, "documents"))


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's match counts per rule, a hash of those matches, and all rule and model spans."""

    def format_spans(spans: Column) -> Column:
        return F.array_join(
            F.transform(
                spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
            ),
            ",",
        )

    def count_matches(kind: str) -> Column:
        return (
            F.size(F.filter("secrets", lambda s: s["kind"] == kind))
            .cast("long")
            .alias(f"n_{kind}")
        )

    documents = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return find_secrets(documents, fit_secret_model(corpus_samples(documents))).select(
        "doc_id",
        *map(count_matches, RULES),
        F.sha2(
            format_spans(F.filter("secrets", lambda s: s["kind"] != LEARNED_KIND)), 256
        ).alias("base_sha256"),
        format_spans(F.col("secrets")).alias("spans"),
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove 50-word passages that appear in an earlier document and hash the remaining text."""
    deduplicated = remove_repeats(
        read_table(spark, data_dir, "documents").select("doc_id", "text")
    )
    return deduplicated.select(
        "doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256")
    )


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign documents to shards balanced by row count, keyed by content hash to co-locate duplicates."""
    content = F.coalesce("text", F.lit("")).cast("binary")
    manifest = read_table(spark, data_dir, "documents").select(
        "doc_id",
        (F.octet_length(content).cast("long") + 1).alias("size"),
        F.crc32(content).alias("text_crc32"),
        F.xxhash64(content).alias("content_key"),
    )
    balance_strategy = F.lit("rows").alias("law")
    grown_shard = F.lit(None).cast("int").alias("grown_shard")
    sharded = assign_shards(manifest, "content_key", N_SHARDS)
    return sharded.select(
        "doc_id", "size", "text_crc32", balance_strategy, "shard", "slot", grown_shard
    )
