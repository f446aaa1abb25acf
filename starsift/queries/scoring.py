"""Queries that score new, updated and archived comments with saved models."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starsift.operators import metrics
from starsift.operators.features import DEFAULT_WIDTH, WIDE_WIDTH
from starsift.plans import backfill, explain, promotion, scoring, upsert, validation
from starsift.queries import inputs
from starsift.queries.inputs import FEED, NB_MODELS, NEW, RATED, SVM_MODELS, TEST, TRAIN
from starsift.session import staged, create_work_folder
from starsift.sources.comments import FEED_SCHEMA, read_comments
from starsift.sources.models import save_model
from starsift.streaming.scoring import ProductTracker, RevisionScorer


def nb_batch_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each new comment with ``nb_balanced`` and write its tokens and prediction."""
    source = inputs.source(data_dir, NEW)
    models_path = inputs.location(data_dir, NB_MODELS)
    output_path = create_work_folder(spark, "predictions")
    return scoring.score_collection(
        spark, source, models_path, output_path, "nb_balanced", DEFAULT_WIDTH
    ).drop("margin")


def svm_batch_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each new comment with ``svm_wide`` and write its tokens, margin and prediction."""
    source = inputs.source(data_dir, NEW)
    models_path = inputs.location(data_dir, SVM_MODELS)
    output_path = create_work_folder(spark, "predictions")
    return scoring.score_collection(
        spark, source, models_path, output_path, "svm_wide", WIDE_WIDTH
    )


def explain_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the three tokens that contribute most to each new comment's ``nb_balanced`` prediction."""
    comments = inputs.comments(spark, data_dir, NEW)
    model = scoring.with_fitted_idf(
        inputs.load_nb_model(spark, data_dir, "nb_balanced"), comments
    )
    return explain.top_contributing_tokens(model, comments)


def retrain_promote_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Retrain Naive Bayes, promote it if it beats ``nb_balanced`` on validation data, then score new comments."""
    serving_path = create_work_folder(spark, "service")
    save_model(
        spark, inputs.load_nb_model(spark, data_dir, "nb_balanced"), serving_path
    )
    sources = (inputs.source(data_dir, table) for table in (TRAIN, TEST, NEW))
    return promotion.retrain_and_score(
        spark, *sources, serving_path, create_work_folder(spark, "predictions")
    )


def model_disagreements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return new comments on which the two batch models disagree, as candidates for manual review."""
    models = {
        "nb_margin": inputs.load_nb_model(spark, data_dir, "nb_balanced"),
        "svm_margin": inputs.load_svm_model(spark, data_dir, "svm_wide", WIDE_WIDTH),
    }
    return validation.find_disagreements(inputs.comments(spark, data_dir, NEW), models)


def idf_scope_flips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return new comments whose ``nb_balanced`` prediction differs between batch IDF and training IDF."""
    model = inputs.load_nb_model(spark, data_dir, "nb_balanced")
    models = {
        "batch_margin": model,
        "training_margin": inputs.with_training_idf(spark, data_dir, model),
    }
    return validation.find_disagreements(inputs.comments(spark, data_dir, NEW), models)


def product_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the fraction of each product's new comments that ``nb_balanced`` classifies as positive."""
    comments = inputs.comments(spark, data_dir, NEW)
    model = inputs.load_nb_model(spark, data_dir, "nb_balanced")
    columns = ["product_id", "prediction"]
    return scoring.score(
        comments,
        model,
        columns,
        store=lambda scored_df: staged(scoring.product_opinion(scored_df)),
    )


def approx_margin_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return approximate daily quantiles of ``svm_wide`` margins to detect drift before labels are available."""
    comments = inputs.comments(spark, data_dir, NEW).withColumn(
        "posted_day", F.to_date("posted_at")
    )
    model = inputs.load_svm_model(spark, data_dir, "svm_wide", WIDE_WIDTH)
    return metrics.score_quantiles(
        scoring.score(comments, model, ["posted_day", "margin"]), "margin", "posted_day"
    )


def prediction_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Initialize a predictions table from the new comments, then upsert predictions for the feed's changes."""
    model = inputs.with_training_idf(
        spark, data_dir, inputs.load_nb_model(spark, data_dir, "nb_plain")
    )
    table = upsert.CurrentPredictions(
        spark, create_work_folder(spark, "predictions"), model
    )
    table.start_from(inputs.comments(spark, data_dir, NEW))
    table.merge(read_comments(spark, inputs.source(data_dir, FEED), FEED_SCHEMA))
    return table.read()


def score_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill ``svm_tuned`` predictions for the rated archive, partitioned by month, and return monthly totals."""
    model = inputs.with_training_idf(
        spark, data_dir, inputs.load_svm_model(spark, data_dir, "svm_tuned")
    )
    archive = inputs.comments(spark, data_dir, RATED)
    return backfill.monthly_totals(
        backfill.score_by_month(archive, model, create_work_folder(spark, "backfill"))
    )


def stream_nb_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each revision in the feed once with ``nb_balanced``, deduplicating repeated deliveries."""
    model = inputs.with_training_idf(
        spark, data_dir, inputs.load_nb_model(spark, data_dir, "nb_balanced")
    )
    return RevisionScorer(
        spark,
        inputs.source(data_dir, FEED),
        create_work_folder(spark, "revisions"),
        model,
    ).catch_up()


def stream_svm_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the feed and maintain per-product ``svm_wide`` aggregates over each comment's latest revision."""
    model = inputs.with_training_idf(
        spark, data_dir, inputs.load_svm_model(spark, data_dir, "svm_wide", WIDE_WIDTH)
    )
    return ProductTracker(
        spark,
        inputs.source(data_dir, FEED),
        create_work_folder(spark, "products"),
        model,
    ).catch_up()
