"""Naive Bayes training, evaluation and tuning queries."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starsift.classifiers import NaiveBayes, NaiveBayesModel
from starsift.functions.text import comment_text
from starsift.operators import labels, metrics, sampling
from starsift.operators.features import select_hashed_features, tokenize_prose
from starsift.operators.selection import DEFAULT_N_FEATURES
from starsift.plans import incremental, training, tuning
from starsift.plans.scoring import score
from starsift.queries import inputs
from starsift.queries.inputs import EXPORT, NEW, RATED, TEST, TRAIN
from starsift.session import create_small_dataframe, create_work_folder
from starsift.sources import models
from starsift.streaming.training import ExportTrainer, NaiveBayesTrainer

WITH_SELECTION = NaiveBayes(n_features=DEFAULT_N_FEATURES)
MEASURES = ("n_train", "n_test", "accuracy", "weighted_precision")


def nb_holdout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on 70% of the labelled comments, save the model and evaluate it on the remaining 30%."""
    return _train(spark, data_dir, TRAIN, auc_score="margin").metrics.select(
        *MEASURES, "auc"
    )


def nb_holdout_batch_idf(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run holdout evaluation with IDF fitted per split and ROC AUC computed from the raw score of label 1."""
    return _train(
        spark, data_dir, TRAIN, batch_idf=True, auc_score="score_1"
    ).metrics.select(*MEASURES, "auc")


def nb_holdout_by_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run holdout evaluation, splitting by text instead of id so duplicates cannot leak across splits."""
    return training.fit_and_evaluate(
        NaiveBayes(),
        sampling.split(
            inputs.read_examples(spark, data_dir), key=comment_text("words")
        ),
    )


def nb_external_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on the full training collection and evaluate on the later validation collection."""
    return _train(
        spark, data_dir, TRAIN, test_source=inputs.source(data_dir, TEST)
    ).metrics.select(*MEASURES)


def nb_balanced_holdout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a five-star-vs-rest model on balanced classes and evaluate it on the unbalanced holdout set."""
    result = _train(
        spark, data_dir, RATED, labelling=labels.labelled_by_top_rating, balanced=True
    )
    return result.metrics.select(*MEASURES)


def nb_selected_holdout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run holdout evaluation using only the top two hash buckets from chi-square feature selection."""
    result = _train(spark, data_dir, TRAIN, WITH_SELECTION)
    return result.metrics.select(*_selected_bucket_columns(result.model), *MEASURES)


def nb_selected_balanced_holdout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Balance the five-star-vs-rest classes, select two hash buckets, then train and evaluate in one job."""
    result = _train(
        spark,
        data_dir,
        RATED,
        WITH_SELECTION,
        labelling=labels.labelled_by_top_rating,
        balanced=True,
    )
    return result.metrics.select(
        *_selected_bucket_columns(result.model), "n_train", "n_test", "accuracy"
    )


def nb_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on all labelled comments, save the model and return the saved priors and weights."""
    model = NaiveBayes().fit(inputs.read_examples(spark, data_dir))
    return models.naive_bayes_parameters(
        models.save_model(spark, model, create_work_folder(spark, "nb"))
    )


def nb_model_update(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save a model fitted on the training collection, then update it incrementally with the validation collection."""
    model_path = create_work_folder(spark, "nb")
    for table in (TRAIN, TEST):
        incremental.merge_batch(
            inputs.read_examples(spark, data_dir, table), table, model_path
        )
    return models.naive_bayes_parameters(models.read_model_rows(spark, model_path))


def stream_nb_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on the training collection in streaming micro-batches and return the final model parameters."""
    return NaiveBayesTrainer(
        spark, inputs.source(data_dir, TRAIN), create_work_folder(spark, "nb")
    ).catch_up()


def stream_export_train(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on the raw export stream, retracting superseded comments, and return the final model parameters."""
    return ExportTrainer(
        spark, inputs.source(data_dir, EXPORT), create_work_folder(spark, "nb")
    ).catch_up()


def nb_predict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the class scores, posterior probability and prediction for each held-out comment."""
    splits = inputs.split_holdout(spark, data_dir)
    columns = ["doc_id", "label", "score_0", "score_1", "probability_1", "prediction"]
    return score(splits.test, NaiveBayes().fit(splits.train), columns)


def nb_train_save_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save a model, then reload it to score the new comments."""
    return _train_save_score(spark, data_dir, NaiveBayes())


def nb_selected_batch_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the new comments with a reloaded two-bucket model, using its saved feature selection."""
    return _train_save_score(spark, data_dir, WITH_SELECTION)


def nb_star_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict star ratings and return precision and recall for each rating."""
    splits = sampling.split(
        labels.labelled_by_stars(inputs.comments(spark, data_dir, RATED))
    )
    predictions = score(
        splits.test, NaiveBayes().fit(splits.train), ["label", "prediction"]
    )
    ratings = create_small_dataframe(
        spark,
        ((int(stars), stars) for stars in labels.STAR_RATINGS),
        "rating INT, label DOUBLE",
    )
    return (
        ratings.join(metrics.per_class_metrics(predictions), "label", "left")
        .drop("label")
        .fillna(0)
    )


def nb_star_probabilities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save a star rating model, then return per-rating probabilities for each new comment."""
    model_path = create_work_folder(spark, "nb")
    rated_comments = labels.labelled_by_stars(inputs.comments(spark, data_dir, RATED))
    models.save_model(spark, NaiveBayes().fit(rated_comments), model_path)
    loaded_model = models.load_model(spark, model_path)
    features_df = select_hashed_features(
        inputs.comments(spark, data_dir, NEW), loaded_model.width, "doc_id"
    )
    return loaded_model.class_probabilities(features_df, "doc_id").selectExpr(
        "doc_id",
        "int(label) AS rating",
        "score",
        "probability",
        "int(prediction) AS predicted_rating",
    )


def nb_cross_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Five-fold cross-validation, which tests every labelled comment once."""
    return tuning.cross_validate(inputs.read_examples(spark, data_dir))


def nb_learning_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return holdout accuracy using 20% to 100% of the training rows, to show whether more labels would help."""
    return tuning.learning_curve(inputs.split_holdout(spark, data_dir))


def nb_width_smoothing_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return holdout accuracy over a grid of two hash widths and three smoothing values."""
    return tuning.width_smoothing_grid(inputs.split_holdout(spark, data_dir))


def selector_size_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return holdout accuracy with 2, 20, 200 and all buckets selected, to show how many features are needed."""
    return tuning.selector_size_sweep(inputs.split_holdout(spark, data_dir))


def nb_holdout_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run holdout evaluation on plain-text documents, with quality labels joined from a separate table."""
    return training.fit_and_evaluate(
        NaiveBayes(), inputs.split_document_holdout(spark, data_dir)
    )


def nb_text_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify documents by language and return the confusion matrix by language name."""
    documents = inputs.read_documents(spark, data_dir).withColumnRenamed(
        "lang", "label"
    )
    splits = sampling.split(
        tokenize_prose(documents.filter(F.col("label").isNotNull()))
    )
    predictions = NaiveBayes().classify_among_many(splits.train, splits.test, "label")
    return metrics.confusion_matrix(predictions).withColumnRenamed(
        "prediction", "predicted_label"
    )


def _train(
    spark: SparkSession,
    data_dir: str,
    table: str,
    classifier: NaiveBayes = NaiveBayes(),
    **options,
) -> training.TrainingResult:
    source = inputs.source(data_dir, table)
    return training.train_collection(
        spark, source, create_work_folder(spark, "nb"), classifier, **options
    )


def _train_save_score(
    spark: SparkSession, data_dir: str, classifier: NaiveBayes
) -> DataFrame:
    model_path = create_work_folder(spark, "nb")
    models.save_model(
        spark, classifier.fit(inputs.read_examples(spark, data_dir)), model_path
    )
    loaded_model = models.load_model(spark, model_path)
    return score(
        inputs.comments(spark, data_dir, NEW),
        loaded_model,
        ["doc_id", "margin", "prediction"],
    )


def _selected_bucket_columns(model: NaiveBayesModel) -> list[Column]:
    first_bucket, second_bucket = model.kept_buckets
    return [
        F.lit(first_bucket).alias("first_bucket"),
        F.lit(second_bucket).alias("second_bucket"),
    ]
