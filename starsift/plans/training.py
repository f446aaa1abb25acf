"""Training a classifier, saving it and evaluating it on held-out comments."""

from __future__ import annotations

import logging
from collections.abc import Callable
from dataclasses import replace
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starsift.classifiers import Classifier, DecisionTree, Model
from starsift.operators import indexing, labels, metrics, sampling
from starsift.operators.features import select_hashed_features
from starsift.operators.sampling import Split
from starsift.plans.explain import tree_rules
from starsift.plans.scoring import score, prediction_columns
from starsift.session import cached, staged
from starsift.sources import files
from starsift.sources.comments import LABEL, Source, read_comments
from starsift.sources.models import save_model
from starsift.sources.tables import Table

log = logging.getLogger(__name__)

INDEXED_TREE = DecisionTree(max_bins=32)


class TrainingResult(NamedTuple):
    """A trained model, its test predictions and one row of metrics, as stored under the job's output path."""

    model: Model
    predictions: DataFrame
    metrics: DataFrame


def train_collection(
    spark: SparkSession,
    source: Source,
    output: str,
    classifier: Classifier,
    *,
    test_source: Source | None = None,
    labelling: Callable[[DataFrame], DataFrame] = labels.labelled,
    train_share: float = sampling.DEFAULT_TRAIN_SHARE,
    balanced: bool = False,
    batch_idf: bool = False,
    auc_score: str | None = None,
) -> TrainingResult:
    """Run the full training job: ``read_train_test_split``, then ``train_and_test``."""
    split = read_train_test_split(
        spark, source, test_source, labelling, train_share, balanced
    )
    return train_and_test(classifier, split, output, batch_idf, auc_score)


def read_train_test_split(
    spark: SparkSession,
    source: Source,
    test_source: Source | None = None,
    labelling: Callable[[DataFrame], DataFrame] = labels.labelled,
    train_share: float = sampling.DEFAULT_TRAIN_SHARE,
    balanced: bool = False,
) -> Split:
    """Split ``source`` into training and test sets, or use all of it for training if ``test_source`` is given.

    ``labelling`` filters to valid comments and labels them. ``balanced`` downsamples the training set, never
    the test set, to equal class sizes.
    """
    examples = labelling(read_comments(spark, source, needs=LABEL))
    if test_source is None:
        train_df, test_df = sampling.split(examples, train_share)
    else:
        train_df = examples
        test_df = labelling(read_comments(spark, test_source, needs=LABEL))
    return Split(sampling.balance_classes(train_df) if balanced else train_df, test_df)


def train_and_test(
    classifier: Classifier,
    split: Split,
    output: str,
    batch_idf: bool = False,
    auc_score: str | None = None,
) -> TrainingResult:
    """Fit the classifier, then overwrite ``model``, ``predictions`` and ``metrics`` under ``output``.

    The test set is weighted with the training IDF or, with ``batch_idf``, with IDF fitted on the test set.
    ``auc_score`` names the model output column used to compute ROC AUC, usually ``margin``.
    """
    spark = split.train.sparkSession
    model = classifier.fit(split.train)
    if not model.n_train:
        log.warning(
            "There are no usable training rows, so the model at %s has learned nothing.",
            output,
        )
    save_model(spark, model, files.join(output, "model"))
    columns = ["doc_id", "label", *prediction_columns(model)]
    if auc_score and auc_score not in columns:
        columns.append(auc_score)
    store = Table(spark, files.join(output, "predictions")).replace
    predictions = score(split.test, model, columns, batch_idf, store)
    return TrainingResult(
        model,
        predictions,
        _write_metrics(classifier, model, predictions, output, auc_score),
    )


def fit_and_evaluate(classifier: Classifier, split: Split) -> DataFrame:
    """Fit the classifier and return its test metrics without saving anything."""
    return metrics.summary(
        score(split.test, classifier.fit(split.train), ["label", "prediction"])
    )


def train_indexed_tree(
    split: Split, output: str, tree: DecisionTree = INDEXED_TREE
) -> TrainingResult:
    """Train a tree on indexed labels and features, and decode its classes to the original labels.

    Writes ``label_index`` and the tree's ``rules`` in addition to the model, predictions and metrics.
    """
    spark = split.train.sparkSession
    label_index = staged(indexing.fit_label_index(split.train))
    train_df = indexing.index_labels(split.train, label_index).withColumn(
        "label", F.col("label_index")
    )
    with cached(select_hashed_features(train_df, tree.width, "label")) as features_df:
        categorical = (
            indexing.fit_feature_index(features_df, tree.width)
            .filter("categorical")
            .select("bucket")
        )
        model = tree.fit(
            features_df, categorical=set(categorical.toArrow()["bucket"].to_pylist())
        )
    index_to_label = dict(label_index.select("label_index", "label").collect())
    model = replace(
        model, labels=tuple(index_to_label[index] for index in model.labels)
    )
    save_model(spark, model, files.join(output, "model"))
    Table(spark, files.join(output, "label_index")).replace(label_index)

    test_df = indexing.index_labels(split.test, label_index)
    store = Table(spark, files.join(output, "predictions")).replace
    predictions = score(
        test_df,
        model,
        ["doc_id", "label", "label_index", "leaf", "prediction"],
        store=store,
    )
    Table(spark, files.join(output, "rules")).replace(tree_rules(model, predictions))
    return TrainingResult(
        model, predictions, _write_metrics(tree, model, predictions, output)
    )


def _write_metrics(
    classifier: Classifier,
    model: Model,
    predictions: DataFrame,
    output: str,
    auc_score: str | None = None,
) -> DataFrame:
    """Write the test metrics together with the classifier's hyperparameters."""
    metrics_df = metrics.summary(predictions).select(
        F.lit(repr(classifier)).alias("settings"),
        F.lit(model.n_train).cast("long").alias("n_train"),
        "*",
        (1 - F.col("accuracy")).alias("test_error"),
    )
    if auc_score:
        metrics_df = metrics_df.withColumn(
            "auc", metrics.area_under_roc(predictions, auc_score).select("auc").scalar()
        )
    stored = Table(predictions.sparkSession, files.join(output, "metrics")).replace(
        metrics_df
    )
    if log.isEnabledFor(logging.INFO):
        log.info("Test result: %s", stored.first().asDict())
    return stored
