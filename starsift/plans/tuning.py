"""Hyperparameter tuning and classifier comparison. Candidates share passes over the data where possible."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace
from functools import reduce
from itertools import product

import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starsift.classifiers import (
    ConvergedSvm,
    DecisionTree,
    LinearSvm,
    Model,
    NaiveBayes,
)
from starsift.classifiers.naive_bayes import count_and_select_features
from starsift.classifiers.svm import fit_svms
from starsift.operators import metrics, sampling
from starsift.operators.counts import ClassCounts, bucket_totals, fit_idf
from starsift.operators.features import (
    DEFAULT_WIDTH,
    WIDE_WIDTH,
    hash_tokens,
    select_hashed_features,
    tf_column,
)
from starsift.operators.sampling import Split
from starsift.plans.scoring import MODELS_PER_PASS
from starsift.session import cached, run_concurrently, create_small_dataframe, staged
from starsift.sources import files
from starsift.sources.models import save_model

# Default iteration counts and regularization strengths for the SVM sweep.
SVM_SETTINGS = (
    LinearSvm(max_iter=5, reg_param=0.1),
    LinearSvm(max_iter=10, reg_param=0.1),
    LinearSvm(max_iter=10, reg_param=0.01),
)


def evaluate_models(
    test_df: DataFrame,
    models: Sequence[Model],
    metadata: Sequence[Sequence],
    schema: str,
) -> DataFrame:
    """Return one row per model: its ``metadata`` columns, then ``n_test``, ``n_correct`` and ``accuracy``."""
    batch_results = []
    for start in range(0, len(models), MODELS_PER_PASS):
        batch = models[start : start + MODELS_PER_PASS]
        map_args = ", ".join(
            f"{start + index}, count_if(label = prediction_{index})"
            for index in range(len(batch))
        )
        totals = _with_predictions(test_df, batch, "label").selectExpr(
            "count(*) AS n_test", f"map({map_args}) AS hits"
        )
        batch_results.append(
            totals.selectExpr("n_test", "explode(hits) AS (candidate, n_correct)")
        )
    candidate_rows = ((index, *values) for index, values in enumerate(metadata))
    candidates = create_small_dataframe(
        test_df.sparkSession, candidate_rows, f"candidate INT, {schema}"
    )
    joined = candidates.join(reduce(DataFrame.union, batch_results), "candidate").drop(
        "candidate"
    )
    return joined.withColumn("accuracy", F.try_divide("n_correct", "n_test"))


def cross_validate(
    examples: DataFrame, classifier: NaiveBayes = NaiveBayes(), n_folds: int = 5
) -> DataFrame:
    """Run k-fold cross-validation, evaluating each fold with a model and IDF fitted on the other folds.

    This takes two passes regardless of the number of folds: one computes per-fold counts, which are summed
    to build each model, and one computes the out-of-fold predictions.
    """
    if classifier.n_features is not None:
        raise ValueError("Cross-validation does not select features.")
    width, folds = classifier.width, range(n_folds)
    with cached(
        select_hashed_features(
            sampling.with_fold(examples, n_folds), width, "fold", "label"
        )
    ) as features_df:
        totals = bucket_totals(features_df, [width], "fold", "label").toArrow()
        counts = (
            ClassCounts.from_arrow(totals.filter(pc.field("fold") != fold), width)
            for fold in folds
        )
        models = list(map(classifier.from_counts, counts))
        oof_prediction = F.coalesce(
            *(
                F.when(F.col("fold") == fold, F.col(f"prediction_{fold}"))
                for fold in folds
            )
        )
        predictions = _with_predictions(
            features_df, models, "fold", "label"
        ).withColumn("prediction", oof_prediction)
        results = staged(metrics.summary(predictions, "fold"))
    train_sizes = ((fold, model.n_train) for fold, model in enumerate(models))
    all_folds = create_small_dataframe(
        examples.sparkSession, train_sizes, "fold INT, n_train BIGINT"
    )
    return all_folds.join(results, "fold", "left").fillna(0, "n_test")


def learning_curve(
    split: Split, width: int = DEFAULT_WIDTH, steps: int = 5
) -> DataFrame:
    """Evaluate Naive Bayes on increasing fractions of the training set, summing per-slice counts from one pass."""
    totals = bucket_totals(
        sampling.with_slice(split.train, steps), [width], "slice", "label"
    ).toArrow()
    counts = (
        ClassCounts.from_arrow(totals.filter(pc.field("slice") <= step), width)
        for step in range(steps)
    )
    models = list(map(NaiveBayes(width).from_counts, counts))
    metadata = [
        (n_slices / steps, model.n_train) for n_slices, model in enumerate(models, 1)
    ]
    return evaluate_models(
        split.test, models, metadata, "training_share DOUBLE, n_train BIGINT"
    )


def width_smoothing_grid(
    split: Split,
    widths: Sequence[int] = (DEFAULT_WIDTH, WIDE_WIDTH),
    smoothings: Sequence[float] = (0.1, 1.0, 10.0),
) -> DataFrame:
    """Grid-search Naive Bayes width and smoothing, with one pass each over the training and test sets."""
    totals = bucket_totals(split.train, widths, "label").toArrow()
    counts = {
        width: ClassCounts.from_arrow(totals.filter(pc.field("width") == width), width)
        for width in widths
    }
    grid = list(product(widths, smoothings))
    models = [
        NaiveBayes(width, smoothing).from_counts(counts[width])
        for width, smoothing in grid
    ]
    return evaluate_models(split.test, models, grid, "width INT, smoothing DOUBLE")


def selector_size_sweep(
    split: Split,
    sizes: Sequence[int] = (2, 20, 200, 10_000),
    classifier: NaiveBayes = NaiveBayes(),
) -> DataFrame:
    """Evaluate Naive Bayes on the top ``n_features`` buckets for each size. The buckets are ranked once."""
    counts, ranking = count_and_select_features(
        split.train, classifier.width, max(sizes)
    )
    models = [classifier.from_counts(counts, ranking[:size]) for size in sizes]
    return evaluate_models(
        split.test, models, [(size,) for size in sizes], "n_features INT"
    )


def svm_sweep(
    split: Split, output: str, settings: Sequence[LinearSvm] = SVM_SETTINGS
) -> DataFrame:
    """Train and evaluate each SVM configuration on the same features, saving each model under ``output``."""
    spark = split.train.sparkSession
    models = fit_svms(split.train, settings)
    for model in models:
        save_model(
            spark,
            model,
            files.join(output, f"iter-{model.max_iter}-reg-{model.reg_param}"),
        )
    metadata = [(model.max_iter, model.reg_param, model.n_train) for model in models]
    return evaluate_models(
        split.test, models, metadata, "max_iter INT, reg_param DOUBLE, n_train BIGINT"
    )


def svm_trace(split: Split, classifier: LinearSvm = ConvergedSvm()) -> DataFrame:
    """Return the objective and test accuracy after each solver ``iteration``, to help choose ``max_iter``.

    Each row matches a fit with that many iterations. ``optimality_gap`` is an upper bound on how much
    further iterations could reduce the objective, and the last row has the ``stop_reason``.
    """
    models = list(classifier.iterate(split.train))
    metadata = [
        (m.iterations, m.objective, m.optimality_gap, m.stop_reason, m.n_train)
        for m in models
    ]
    schema = "iteration INT, objective DOUBLE, optimality_gap DOUBLE, stop_reason STRING, n_train BIGINT"
    return evaluate_models(split.test, models, metadata, schema)


def tree_depth_sweep(
    split: Split, classifier: DecisionTree = DecisionTree(max_depth=8)
) -> DataFrame:
    """Return training and test accuracy at each depth, fitting one tree and scoring the test set once."""
    tree = classifier.fit(split.train)
    leaf_predictions = []
    for depth in range(1, classifier.max_depth + 1):
        pruned = tree.cut(depth)
        n_correct = sum(
            max(pruned.nodes[leaf].class_counts, default=0) for leaf in pruned.leaves()
        )
        train_accuracy = n_correct / tree.n_train if tree.n_train else None
        for leaf in tree.leaves():
            ancestor = leaf >> max(0, leaf.bit_length() - 1 - depth)
            leaf_predictions.append(
                (leaf, depth, tree.n_train, train_accuracy, tree.majority(ancestor))
            )
    schema = "leaf INT, max_depth INT, n_train BIGINT, train_accuracy DOUBLE, prediction DOUBLE"
    test_counts = (
        tree.predict(select_hashed_features(split.test, tree.width, "label"))
        .groupBy("leaf", "label")
        .count()
    )
    n_correct = F.sum(
        F.when(F.col("label") == F.col("prediction"), F.col("count")).otherwise(0)
    )
    return (
        create_small_dataframe(split.test.sparkSession, leaf_predictions, schema)
        .join(test_counts, "leaf", "left")
        .groupBy("max_depth", "n_train", "train_accuracy")
        .agg(
            F.coalesce(F.sum("count"), F.lit(0)).alias("n_test"),
            (n_correct / F.sum("count")).alias("accuracy"),
        )
        .select("max_depth", "n_train", "n_test", "train_accuracy", "accuracy")
    )


def compare_classifiers(split: Split, width: int = DEFAULT_WIDTH) -> DataFrame:
    """Compare Naive Bayes, SVM and decision tree with a majority-class baseline on the same cached features."""
    models = _fit_classifiers(split.train, width)
    models["majority"] = models["tree"].cut(0)
    results = evaluate_models(
        split.test,
        list(models.values()),
        [(name,) for name in models],
        "classifier STRING",
    )
    return results.withColumn("test_error", 1 - F.col("accuracy"))


def compare_idf_scopes(split: Split, width: int = DEFAULT_WIDTH) -> DataFrame:
    """Evaluate each classifier with the ``training`` IDF and with IDF fitted on the test ``batch``."""
    models = {
        (name, "training"): model
        for name, model in _fit_classifiers(split.train, width).items()
    }
    with cached(select_hashed_features(split.test, width, "label")) as test_df:
        batch_idf = fit_idf(test_df, width)
        models |= {
            (name, "batch"): replace(model, idf=batch_idf)
            for (name, _), model in models.items()
        }
        return staged(
            evaluate_models(
                test_df,
                list(models.values()),
                list(models),
                "classifier STRING, idf_scope STRING",
            )
        )


def _fit_classifiers(examples: DataFrame, width: int) -> dict[str, Model]:
    classifiers = (NaiveBayes(width), LinearSvm(width), DecisionTree(width))
    with cached(select_hashed_features(examples, width, "label")) as features_df:
        models = run_concurrently(
            features_df.sparkSession,
            lambda classifier: classifier.fit(features_df),
            classifiers,
        )
    return {model.kind: model for model in models}


def _with_predictions(
    comments: DataFrame, models: Sequence[Model], *keep: str
) -> DataFrame:
    """Add one ``prediction_<index>`` column per model, passing through the ``keep`` columns."""
    widths = sorted({model.width for model in models})
    df = hash_tokens(comments, *widths).select(*keep, *map(tf_column, widths))
    for index, model in enumerate(models):
        df = model.predict(df).select(
            *df.columns, F.col("prediction").alias(f"prediction_{index}")
        )
    return df
