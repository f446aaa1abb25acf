"""Evaluating saved models on labelled comments and comparing them with each other."""

from __future__ import annotations

from collections.abc import Callable, Iterable
from functools import reduce
from itertools import islice

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starsift.classifiers import Model, NaiveBayesModel
from starsift.operators import metrics
from starsift.operators.ranking import top_per_group
from starsift.plans.scoring import MODELS_PER_PASS, compare_margins, score
from starsift.session import create_small_dataframe

# Maps each reported score name to the Naive Bayes output column used to rank comments.
RANKING_SCORES = {"raw": "score_1", "margin": "margin", "probability": "probability_1"}


def auc_by_score(examples: DataFrame, model: NaiveBayesModel) -> DataFrame:
    """Compute the exact ROC AUC for each ranking score.

    The raw score mostly reflects comment length, and probabilities saturate, which produces ties.
    """
    scored = score(examples, model, ["label", *RANKING_SCORES.values()]).toDF(
        "label", *RANKING_SCORES
    )
    auc_df = metrics.area_under_roc(
        scored.unpivot("label", None, "score_name", "score"), "score", "score_name"
    )
    score_names = create_small_dataframe(
        examples.sparkSession, zip(RANKING_SCORES), "score_name STRING"
    )
    return score_names.join(auc_df, "score_name", "left").fillna(
        0, ["n_positive", "n_negative"]
    )


def rank_models(examples: DataFrame, models: Iterable[tuple[str, Model]]) -> DataFrame:
    """Return each model's confusion matrix counts, accuracy and ``model_rank``. Tied models share a rank."""
    predicted = F.col("margin") > 0
    actual = F.col("label") == 1
    cells = {
        "tp": predicted & actual,
        "fp": predicted & ~actual,
        "tn": ~predicted & ~actual,
        "fn": ~predicted & actual,
    }
    counts = [F.count_if(condition).alias(name) for name, condition in cells.items()]
    accuracy = F.avg((predicted == actual).cast("double")).alias("accuracy")
    results = _report_by_model(
        examples,
        models,
        lambda margins: margins.groupBy("model").agg(*counts, accuracy),
    )
    # An unpartitioned window is safe here: the aggregated input has one row per model.
    rank_window = Window.orderBy((F.col("tp") + F.col("tn")).desc())
    return results.fillna(0, list(cells)).withColumn(
        "model_rank", F.rank().over(rank_window)
    )


def estimate_aucs(
    examples: DataFrame, models: Iterable[tuple[str, Model]]
) -> DataFrame:
    """Estimate each model's ROC AUC without ranking its scores."""
    auc_df = _report_by_model(
        examples,
        models,
        lambda df: metrics.estimate_area_under_roc(df, "margin", "model"),
    )
    return auc_df.fillna(0, ["n_positive", "n_negative"])


def find_disagreements(comments: DataFrame, models: dict[str, Model]) -> DataFrame:
    """Return the comments on which the models disagree, with a margin column for each model."""
    models_disagree = (F.greatest(*models) > 0) & (F.least(*models) <= 0)
    return compare_margins(
        comments, models, lambda margins: margins.filter(models_disagree), "doc_id"
    )


def find_worst_errors(examples: DataFrame, model: Model, k: int = 100) -> DataFrame:
    """Return the ``k`` misclassified comments with the largest ``score_gap`` for each label."""
    scored = score(examples, model, ["doc_id", "label", "margin", "prediction"])
    errors = scored.filter(F.col("prediction") != F.col("label"))
    gaps = errors.select("doc_id", "label", F.abs("margin").alias("score_gap"))
    order = [F.round("score_gap", metrics.SCORE_DECIMALS).desc(), F.col("doc_id")]
    return top_per_group(gaps, "label", order, k, "error_rank")


def _report_by_model(
    examples: DataFrame,
    models: Iterable[tuple[str, Model]],
    report_fn: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Apply ``report_fn`` to rows of ``model``, ``label`` and ``margin``, then join each model's kind and name."""

    def unpivot_and_report(margins: DataFrame) -> DataFrame:
        return report_fn(margins.unpivot("label", None, "model", "margin"))

    keyed_models = (
        (f"model_{index}", name, model) for index, (name, model) in enumerate(models)
    )
    metadata, batch_results = [], []
    while batch := list(islice(keyed_models, MODELS_PER_PASS)):
        metadata += [(key, model.kind, name) for key, name, model in batch]
        batch_results.append(
            compare_margins(
                examples,
                {key: model for key, _, model in batch},
                unpivot_and_report,
                "label",
            )
        )
    if not batch_results:
        raise ValueError("There are no models to judge.")
    metadata_df = create_small_dataframe(
        examples.sparkSession, metadata, "model STRING, kind STRING, model_name STRING"
    )
    return metadata_df.join(
        reduce(DataFrame.unionByName, batch_results), "model", "left"
    ).drop("model")
