"""Queries that evaluate saved models on the validation set. The models store no IDF, so it is fitted on that set."""

from __future__ import annotations

from itertools import chain

from pyspark.sql import DataFrame, SparkSession

from starsift.operators import labels, metrics
from starsift.operators.features import WIDE_WIDTH
from starsift.plans import explain, portable, validation
from starsift.plans.scoring import score
from starsift.queries import inputs
from starsift.queries.inputs import NB_MODELS, SVM_MODELS, TEST, TRAIN
from starsift.session import create_work_folder
from starsift.sources.models import load_models
from starsift.streaming.reports import DailyAccuracy


def nb_validate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ``nb_plain`` scores and the stored label for each validation comment."""
    comments_df = labels.with_stored_label(inputs.comments(spark, data_dir, TEST))
    columns = ["doc_id", "label", "score_0", "score_1", "probability_1", "prediction"]
    return score(
        comments_df, inputs.load_nb_model(spark, data_dir, "nb_plain"), columns
    )


def svm_validate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ``svm_plain`` margin and the stored label for each validation comment."""
    comments_df = labels.with_stored_label(inputs.comments(spark, data_dir, TEST))
    columns = ["doc_id", "label", "margin", "prediction"]
    return score(
        comments_df, inputs.load_svm_model(spark, data_dir, "svm_plain"), columns
    )


def auc_by_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact ROC AUC of ``nb_plain`` when ranking by raw score, by margin and by probability."""
    model = inputs.load_nb_model(spark, data_dir, "nb_plain")
    return validation.auc_by_score(inputs.read_examples(spark, data_dir, TEST), model)


def nb_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the calibration curve of ``nb_plain``: the fraction of positives in ten equal-width probability bins."""
    model = inputs.load_nb_model(spark, data_dir, "nb_plain")
    return metrics.calibration(
        score(
            inputs.read_examples(spark, data_dir, TEST),
            model,
            ["label", "probability_1"],
        )
    )


def approx_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the ROC AUC of each saved SVM from quantile sketches instead of a full ranking."""
    models = load_models(spark, inputs.location(data_dir, SVM_MODELS))
    return validation.estimate_aucs(
        inputs.read_examples(spark, data_dir, TEST), models
    ).drop("kind")


def svm_roc_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the TPR, FPR and precision of ``svm_plain`` in margin steps of 0.01, for threshold selection."""
    model = inputs.load_svm_model(spark, data_dir, "svm_plain")
    return metrics.roc_curve(
        score(inputs.read_examples(spark, data_dir, TEST), model, ["label", "margin"]),
        "margin",
    )


def saved_model_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all saved Naive Bayes and SVM models by number of correct predictions."""
    model_groups = (
        load_models(spark, inputs.location(data_dir, table))
        for table in (NB_MODELS, SVM_MODELS)
    )
    return validation.rank_models(
        inputs.read_examples(spark, data_dir, TEST), chain.from_iterable(model_groups)
    )


def portable_model_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export all saved models in MLlib format with the training IDF, then score with the exported models."""
    model_groups = (
        load_models(spark, inputs.location(data_dir, table))
        for table in (NB_MODELS, SVM_MODELS)
    )
    train_df = inputs.comments(spark, data_dir, TRAIN)
    exported = portable.export_all(
        chain.from_iterable(model_groups), train_df, create_work_folder(spark, "mllib")
    )
    return portable.score_exported(inputs.comments(spark, data_dir, TEST), exported)


def nb_worst_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 100 most confident ``nb_plain`` misclassifications per label, which often indicate label errors."""
    model = inputs.load_nb_model(spark, data_dir, "nb_plain")
    return validation.find_worst_errors(
        inputs.read_examples(spark, data_dir, TEST), model
    )


def nb_telling_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 50 most informative ``nb_plain`` hash buckets per label, each with its most frequent token."""
    model = inputs.load_nb_model(spark, data_dir, "nb_plain")
    return explain.most_informative_tokens(
        model, inputs.comments(spark, data_dir, TRAIN)
    )


def svm_telling_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 50 most informative ``svm_wide`` hash buckets per label, each with its most frequent token."""
    model = inputs.load_svm_model(spark, data_dir, "svm_wide", WIDE_WIDTH)
    return explain.most_informative_tokens(
        model, inputs.comments(spark, data_dir, TRAIN)
    )


def stream_daily_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the daily accuracy of ``nb_plain`` on the stream of validation comments, using the training IDF."""
    model = inputs.with_training_idf(
        spark, data_dir, inputs.load_nb_model(spark, data_dir, "nb_plain")
    )
    return DailyAccuracy(
        spark,
        inputs.source(data_dir, TEST),
        create_work_folder(spark, "accuracy"),
        model,
    ).catch_up()
