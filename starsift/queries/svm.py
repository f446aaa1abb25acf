"""Linear SVM training, evaluation and tuning queries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starsift.classifiers import ConvergedSvm, LinearSvm
from starsift.operators import labels, metrics
from starsift.operators.features import select_hashed_features
from starsift.plans import training, tuning
from starsift.queries import inputs
from starsift.queries.inputs import RATED, TEST, TRAIN
from starsift.session import create_small_dataframe, create_work_folder
from starsift.sources import models


def svm_holdout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on 70% of the labelled comments, save the model and its accuracy, and return the test predictions."""
    source = inputs.source(data_dir, TRAIN)
    return training.train_collection(
        spark, source, create_work_folder(spark, "svm"), LinearSvm()
    ).predictions


def svm_balanced_holdout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a five-star-vs-rest model on balanced classes and count correct holdout predictions per class."""
    result = training.train_collection(
        spark,
        inputs.source(data_dir, RATED),
        create_work_folder(spark, "svm"),
        LinearSvm(),
        labelling=labels.labelled_by_top_rating,
        balanced=True,
    )
    train_counts = (
        (label, result.model.n_train // 2) for label in labels.BINARY_LABELS
    )
    test_counts = metrics.accuracy(result.predictions, "label").select(
        "label", "n_test", "n_correct"
    )
    return (
        create_small_dataframe(spark, train_counts, "label DOUBLE, n_train BIGINT")
        .join(test_counts, "label", "left")
        .fillna(0)
    )


def svm_holdout_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return SVM holdout metrics for the long plain-text documents."""
    return training.fit_and_evaluate(
        LinearSvm(), inputs.split_document_holdout(spark, data_dir)
    )


def svm_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return holdout accuracy for three combinations of iteration count and regularization, saving each model."""
    return tuning.svm_sweep(
        inputs.split_holdout(spark, data_dir), create_work_folder(spark, "svm")
    )


def svm_training_trace(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the objective value and holdout accuracy after each iteration, to help choose ``max_iter``."""
    return tuning.svm_trace(inputs.split_holdout(spark, data_dir))


def svm_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train for five iterations on all labelled comments, save the model and return the saved weights."""
    return _fit_and_save(spark, data_dir, LinearSvm())


def svm_converged_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train to within 0.01 of the optimum. The saved model records its iteration count and stopping reason."""
    return _fit_and_save(spark, data_dir, ConvergedSvm())


def svm_train_save_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the validation comments before and after a model save/load round trip to show that margins match."""
    model_path = create_work_folder(spark, "svm")
    trained_model = LinearSvm(max_iter=10, reg_param=0.01).fit(
        inputs.read_examples(spark, data_dir)
    )
    models.save_model(spark, trained_model, model_path)
    loaded_model = models.load_model(spark, model_path)
    features_df = select_hashed_features(
        inputs.read_examples(spark, data_dir, TEST),
        loaded_model.width,
        "doc_id",
        "label",
    )
    baseline_df = trained_model.predict(features_df).select(
        *features_df.columns, F.col("margin").alias("margin_before")
    )
    return loaded_model.predict(baseline_df).select(
        "doc_id", "label", "margin_before", "margin", "prediction"
    )


def _fit_and_save(
    spark: SparkSession, data_dir: str, classifier: LinearSvm
) -> DataFrame:
    model = classifier.fit(inputs.read_examples(spark, data_dir))
    return models.svm_parameters(
        models.save_model(spark, model, create_work_folder(spark, "svm"))
    )
