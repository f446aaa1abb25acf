"""Readers for the input tables in a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starsift.classifiers import Model
from starsift.operators import labels, sampling
from starsift.operators.features import DEFAULT_WIDTH, tokenize_prose
from starsift.plans.scoring import with_fitted_idf
from starsift.sources import files
from starsift.sources.comments import COMMENT_SCHEMA, LABEL, Source, read_comments
from starsift.sources.models import load_model

RATED = "rated_comments"
TRAIN = "train_comments"
TEST = "test_comments"
NEW = "new_comments"
FEED = "comment_feed"
EXPORT = "comment_export"
NB_MODELS = "nb_models"
SVM_MODELS = "svm_models"


def location(data_dir: str, table: str) -> str:
    return files.join(data_dir, f"{table}.parquet")


def source(data_dir: str, table: str) -> Source:
    return Source(location(data_dir, table))


def read_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read a collection as stored, for jobs with a low per-row cost."""
    return source(data_dir, table).read(spark, COMMENT_SCHEMA)


def comments(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read a collection for tokenization and hashing."""
    return read_comments(spark, source(data_dir, table))


def read_examples(spark: SparkSession, data_dir: str, table: str = TRAIN) -> DataFrame:
    """Read the comments labelled 0 or 1 from a collection."""
    return labels.labelled(read_comments(spark, source(data_dir, table), needs=LABEL))


def split_holdout(spark: SparkSession, data_dir: str) -> sampling.Split:
    """Return a 70/30 train/test split of the labelled training collection."""
    return sampling.split(read_examples(spark, data_dir))


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the plain-text documents."""
    schema = "doc_id BIGINT, text STRING, lang STRING"
    return read_comments(spark, source(data_dir, "documents"), schema)


def read_labelled_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read and tokenize the documents that have a quality of 0 or 1 in the separate label table."""
    quality = source(data_dir, "labels").read(spark, "doc_id BIGINT, quality INT")
    labelled = labels.labelled(quality.withColumnRenamed("quality", "classify"))
    return tokenize_prose(read_documents(spark, data_dir).join(labelled, "doc_id"))


def split_document_holdout(spark: SparkSession, data_dir: str) -> sampling.Split:
    """Return a 70/30 train/test split of the labelled documents."""
    return sampling.split(read_labelled_documents(spark, data_dir))


def load_nb_model(spark: SparkSession, data_dir: str, name: str) -> Model:
    """Load a model from the Naive Bayes model table and validate that it has the default width."""
    return load_model(spark, location(data_dir, NB_MODELS), name, DEFAULT_WIDTH)


def load_svm_model(
    spark: SparkSession, data_dir: str, name: str, width: int = DEFAULT_WIDTH
) -> Model:
    """Load a model from the SVM model table and validate that it has the given width."""
    return load_model(spark, location(data_dir, SVM_MODELS), name, width)


def with_training_idf(spark: SparkSession, data_dir: str, model: Model) -> Model:
    """Return a copy of the model with IDF fitted on the full training collection."""
    return with_fitted_idf(model, comments(spark, data_dir, TRAIN))
