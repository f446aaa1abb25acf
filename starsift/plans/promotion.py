"""Champion/challenger retraining: replace the production model only if validation accuracy improves."""

from __future__ import annotations

import logging
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starsift.classifiers import NaiveBayes
from starsift.operators import labels
from starsift.plans.scoring import score, prediction_columns
from starsift.plans.tuning import evaluate_models
from starsift.sources.comments import LABEL, Source, read_comments
from starsift.sources.models import load_model, save_model
from starsift.sources.tables import Table

log = logging.getLogger(__name__)


def retrain_and_score(
    spark: SparkSession,
    train: Source,
    validation: Source,
    new: Source,
    model_location: str,
    output: str,
) -> DataFrame:
    """Retrain Naive Bayes, promote it to ``model_location`` if better, then score ``new`` into ``output``.

    The retrained model is promoted only if it was trained on both labels and has higher validation accuracy.
    If the current model has no IDF weights, it gets those fitted on the training set. All sources are
    validated before any write, and a failure at any point leaves a complete model in production.
    """
    train_df, validation_df = (
        labels.labelled(read_comments(spark, source, needs=LABEL))
        for source in (train, validation)
    )
    comments = read_comments(spark, new)
    current = load_model(spark, model_location)

    retrained = NaiveBayes(current.width).fit(train_df)
    if current.idf is None:
        current = replace(current, idf=retrained.idf)
    models = {"current": current, "retrained": retrained}
    results = evaluate_models(
        validation_df, list(models.values()), list(zip(models)), "name STRING"
    )
    n_correct = dict(results.select("name", "n_correct").collect())
    should_promote = (
        retrained.labels == labels.BINARY_LABELS
        and n_correct["retrained"] > n_correct["current"]
    )
    winner = "retrained" if should_promote else "current"
    log.info(
        "Validation comments predicted right: %s. The %s model is in service.",
        n_correct,
        winner,
    )
    save_model(spark, models[winner], model_location)

    production_model = load_model(spark, model_location)
    output_columns = prediction_columns(production_model)
    count_columns = (
        F.lit(n_correct[name]).cast("long").alias(f"{name}_correct") for name in models
    )
    scored = score(comments, production_model, ["doc_id", *output_columns])
    return Table(spark, output).replace(
        scored.select(
            "doc_id", *count_columns, F.lit(winner).alias("winner"), *output_columns
        )
    )
