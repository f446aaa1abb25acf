"""Scoring comments with saved models."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starsift.classifiers import Model
from starsift.classifiers.naive_bayes import DETAIL_COLUMNS
from starsift.operators.counts import fit_idf, fit_idfs
from starsift.operators.features import (
    hash_tokens,
    select_hashed_features,
    tf_column,
    tokenize,
)
from starsift.session import cached, staged
from starsift.sources.comments import Source, read_comments
from starsift.sources.models import load_model
from starsift.sources.tables import Table

# Maximum number of models whose weights a comparison job sends to the executors at once.
MODELS_PER_PASS = 16


def with_fitted_idf(model: Model, comments: DataFrame) -> Model:
    """Return a copy of the model with IDF fitted on ``comments``, making its scores independent of the batch."""
    return replace(model, idf=fit_idf(comments, model.width))


def score(
    comments: DataFrame,
    model: Model,
    columns: Sequence[str],
    batch_idf: bool = False,
    store: Callable[[DataFrame], DataFrame] | None = None,
) -> DataFrame:
    """Score the comments and select ``columns`` from the input columns and model outputs.

    A model with IDF weights scores in one lazy pass. If it has none, or ``batch_idf`` is set, IDF is fitted
    on these comments. The hashed features are then cached for both passes, and the result is materialized
    before they are unpersisted: by ``store`` if given, otherwise by staging it in the shared folder.
    """
    features_df = select_hashed_features(
        comments, model.width, *(name for name in columns if name in comments.columns)
    )
    predict = (
        type(model).predict
        if DETAIL_COLUMNS.isdisjoint(columns)
        else type(model).predict_in_detail
    )
    if model.idf is not None and not batch_idf:
        scored = predict(model, features_df).select(*columns)
        return store(scored) if store else scored
    with cached(features_df):
        return (store or staged)(
            predict(with_fitted_idf(model, features_df), features_df).select(*columns)
        )


def compare_margins(
    comments: DataFrame,
    models: dict[str, Model],
    report_fn: Callable[[DataFrame], DataFrame],
    *keep: str,
) -> DataFrame:
    """Apply ``report_fn`` to one margin column per model, named by its key. Only the report is materialized.

    Comments are tokenized once and hashed once per width.
    """
    widths = sorted({model.width for model in models.values()})
    with cached(
        hash_tokens(comments, *widths).select(*keep, *map(tf_column, widths))
    ) as df:
        batch_idf = (
            fit_idfs(df, widths)
            if any(model.idf is None for model in models.values())
            else {}
        )
        for name, model in models.items():
            model = (
                replace(model, idf=batch_idf[model.width])
                if model.idf is None
                else model
            )
            df = model.predict(df).select(*df.columns, F.col("margin").alias(name))
        return staged(report_fn(df.select(*keep, *models)))


def score_collection(
    spark: SparkSession,
    source: Source,
    model_location: str,
    output: str,
    model_name: str | None = None,
    width: int | None = None,
) -> DataFrame:
    """Classify a collection with a saved model and overwrite the table at ``output`` with the predictions.

    Raises an error if the model is missing or, when ``width`` is given, was trained with a different width.
    """
    model = load_model(spark, model_location, model_name, width)
    return write_predictions(read_comments(spark, source), model, output)


def write_predictions(comments: DataFrame, model: Model, output: str) -> DataFrame:
    """Overwrite the table at ``output`` with each comment's tokens, as ``token_text``, and its prediction."""
    tokenized = tokenize(comments).withColumn("token_text", F.concat_ws(" ", "tokens"))
    columns = ["doc_id", "token_text", *prediction_columns(model)]
    return score(
        tokenized, model, columns, store=Table(comments.sparkSession, output).replace
    )


def product_opinion(predictions: DataFrame) -> DataFrame:
    """Aggregate the comment count and the count and share of positive predictions per product."""
    totals = predictions.groupBy("product_id").agg(
        F.count("*").alias("n_comments"),
        F.count_if(F.col("prediction") == 1).alias("n_positive"),
    )
    return totals.withColumn(
        "positive_share", F.col("n_positive") / F.col("n_comments")
    )


def prediction_columns(model: Model) -> list[str]:
    """Return the model output columns that are stored with every prediction."""
    return ["margin", "prediction"] if model.has_margin else ["prediction"]
