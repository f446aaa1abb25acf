"""Queries that train, evaluate and explain decision trees, and compare them with the other classifiers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starsift.classifiers import DecisionTree
from starsift.operators import metrics
from starsift.plans import explain, training, tuning
from starsift.plans.scoring import score
from starsift.queries import inputs
from starsift.queries.inputs import NEW, TRAIN
from starsift.session import staged, create_work_folder
from starsift.sources.models import load_model, save_model

MEDIAN_TREE = DecisionTree(thresholds="median")


def tree_holdout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a two-bin tree on 70% of the labelled comments, save its accuracy and return the test predictions."""
    source = inputs.source(data_dir, TRAIN)
    return training.train_collection(
        spark, source, create_work_folder(spark, "tree"), DecisionTree()
    ).predictions


def tree_indexed_holdout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a 32-bin tree on indexed labels and features, and map its predictions back to the original labels."""
    result = training.train_indexed_tree(
        inputs.split_holdout(spark, data_dir), create_work_folder(spark, "tree")
    )
    return result.predictions.select(
        "doc_id", "label", "label_index", F.col("prediction").alias("predicted_label")
    )


def tree_holdout_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute holdout metrics for the two-bin tree on the long plain-text documents."""
    return training.fit_and_evaluate(
        DecisionTree(), inputs.split_document_holdout(spark, data_dir)
    )


def tree_train_save_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train, save and reload a tree, then return the prediction and leaf node for each new comment."""
    model_path = create_work_folder(spark, "tree")
    save_model(
        spark, DecisionTree().fit(inputs.read_examples(spark, data_dir)), model_path
    )
    return score(
        inputs.comments(spark, data_dir, NEW),
        load_model(spark, model_path),
        ["doc_id", "leaf", "prediction"],
    )


def tree_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a two-bin tree on all labelled comments and return its nodes."""
    return explain.tree_nodes(
        spark, DecisionTree().fit(inputs.read_examples(spark, data_dir))
    )


def tree_probabilities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the tree's class counts and probability for each holdout comment, along with the overall ROC AUC."""
    split = inputs.split_holdout(spark, data_dir)
    columns = ["doc_id", "label", "score_0", "score_1", "probability_1", "prediction"]
    scored_df = score(split.test, MEDIAN_TREE.fit(split.train), columns, store=staged)
    # Scale the probabilities so that leaves differing only beyond the sixth decimal place are not treated as ties.
    auc_df = metrics.area_under_roc(
        scored_df.withColumn("share", F.col("probability_1") * 1e9), "share"
    )
    return scored_df.withColumn("auc", auc_df.select("auc").scalar())


def tree_learned_thresholds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a tree on long documents with learned thresholds, and return each bucket's threshold and importance."""
    return explain.tree_importance(
        spark, MEDIAN_TREE.fit(inputs.read_labelled_documents(spark, data_dir))
    )


def tree_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one human-readable decision rule per leaf, with its errors on the holdout set."""
    split = inputs.split_holdout(spark, data_dir)
    tree = DecisionTree().fit(split.train)
    return explain.tree_rules(
        tree, score(split.test, tree, ["label", "leaf", "prediction"])
    )


def tree_depth_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute training and holdout accuracy at depths 1 to 8 to show the gain from each additional level."""
    return tuning.tree_depth_sweep(inputs.split_holdout(spark, data_dir))


def classifier_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the holdout accuracy of Naive Bayes, the SVM, the decision tree and a majority-class baseline."""
    results_df = tuning.compare_classifiers(inputs.split_holdout(spark, data_dir))
    return results_df.select("classifier", "n_test", "accuracy", "test_error")


def idf_scope_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each classifier's holdout accuracy using the training IDF versus IDF refitted on the test set."""
    return tuning.compare_idf_scopes(inputs.split_holdout(spark, data_dir))
