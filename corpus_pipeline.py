"""Pipeline from raw documents to packed training sequences: ``python corpus_pipeline.py TABLES OUTPUT``.

Every stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the input table directory, and processes the full
output of the previous stage without truncating texts. All stages except the last preserve their input columns,
including extra ones, and empty input produces empty output. The second stage handles tie-breaking and
duplicate rows; the others process each row independently.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starsift.llm.decontamination import drop_contaminated
from starsift.llm.frames import materialize_frame
from starsift.llm.language import fit_languages, identify_language
from starsift.llm.near_duplicates import drop_near_duplicates
from starsift.llm.packing import assemble_sequences, pack
from starsift.llm.queries import SEQUENCE_LENGTH, held_out, read_table, training_pieces
from starsift.llm.secret_scan import corpus_samples, fit_secret_model, redact_secrets
from starsift.session import build_session

# About three times the cosine similarity that a text in an unknown script scores by chance.
MIN_LANGUAGE_SCORE = 0.07


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop texts that are null, contain no letters, or match none of the languages in ``lang``.

    The filter uses only the text, so a null ``lang`` or ``doc_id`` does not exclude a row. If there is no
    training data for any language, the result is empty.
    """
    model = fit_languages(docs.filter(~held_out()))
    scored_df = identify_language(
        docs.select("text", F.struct("*").alias("row")), model
    )
    return scored_df.filter(F.col("score") >= MIN_LANGUAGE_SCORE).select("row.*")


def keep_first_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row per group of exact or near duplicates. Rows with no words or a null id are not deduplicated."""
    return drop_near_duplicates(docs)


def keep_uncontaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain an item from the ``benchmark`` table. Null and empty texts are kept."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact credentials in every text and recompute ``n_chars``. No rows are dropped, and nulls are preserved."""
    redacted_df = redact_secrets(docs, fit_secret_model(corpus_samples(docs)))
    return redacted_df.withColumn("n_chars", F.length("text").cast("long"))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document chunk, with its token ``ids`` and sequence position. Null texts count as empty.

    ``assemble_sequences`` concatenates the chunks into complete sequences.
    """
    return pack(
        training_pieces(docs).withColumn("ids_crc32", F.crc32("ids")), SEQUENCE_LENGTH
    )


STAGES = [
    ("language_id", keep_known_languages),
    ("near_dedup", keep_first_copies),
    ("decontamination", keep_uncontaminated),
    ("secret_scan", mask_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, materializing each result as Parquet in the shared directory."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize_frame(stage(spark, docs, sf_dir))
    return docs


def main() -> None:
    parser = argparse.ArgumentParser(
        description="Clean a corpus and write it as packed training sequences."
    )
    parser.add_argument(
        "tables", help="folder with documents.parquet and benchmark.parquet"
    )
    parser.add_argument("output", help="new folder for the sequences")
    args = parser.parse_args()
    assemble_sequences(
        run(build_session("corpus pipeline"), args.tables)
    ).write.parquet(args.output)


if __name__ == "__main__":
    main()
