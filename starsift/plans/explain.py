"""Model explainability reports and diagnostics for hashed features."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

import numpy as np
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starsift.classifiers import NaiveBayesModel, SvmModel, TreeModel
from starsift.operators.counts import idf_table
from starsift.operators.features import (
    all_buckets,
    explode_tokens,
    hash_tokens,
    tokenize,
    vocabulary,
    with_linear_score,
)
from starsift.operators.metrics import SCORE_DECIMALS
from starsift.operators.ranking import top
from starsift.session import create_small_dataframe

# Target bytes of token rows per task when counting and ranking tokens. Memory use is several times this size.
TOKEN_BYTES_PER_TASK = 32 << 20
# Per-row overhead in bytes, excluding the token text.
_TOKEN_ROW_BYTES = 64


def tree_nodes(spark: SparkSession, tree: TreeModel) -> DataFrame:
    """Return one row per tree node with its split and training row counts. Assumes labels 0 and 1."""
    rows = (
        (
            node_id,
            node.bucket,
            node.threshold,
            sum(node.class_counts),
            dict(zip(tree.labels, node.class_counts)).get(1, 0),
            tree.majority(node_id),
        )
        for node_id, node in sorted(tree.nodes.items())
    )
    schema = "node_id INT, bucket INT, threshold DOUBLE, n_rows BIGINT, n_positive BIGINT, prediction DOUBLE"
    return create_small_dataframe(spark, rows, schema)


def tree_rules(tree: TreeModel, predictions: DataFrame) -> DataFrame:
    """Return each leaf's decision rule and training row count, with test and error counts from ``predictions``."""
    label_type = predictions.schema["prediction"].dataType.simpleString()
    rules = create_small_dataframe(
        predictions.sparkSession,
        (
            (
                leaf,
                tree.rule(leaf),
                sum(tree.nodes[leaf].class_counts),
                tree.majority(leaf),
            )
            for leaf in tree.leaves()
        ),
        f"leaf INT, rule_text STRING, n_train BIGINT, prediction {label_type}",
    )
    test_counts = predictions.groupBy("leaf").agg(
        F.count("*").alias("n_test"),
        F.count_if(F.col("label") != F.col("prediction")).alias("n_errors"),
    )
    joined = rules.join(test_counts, "leaf", "left").fillna(0, ["n_test", "n_errors"])
    return joined.select("rule_text", "n_train", "n_test", "prediction", "n_errors")


def tree_importance(spark: SparkSession, tree: TreeModel) -> DataFrame:
    """Return each bucket's learned ``threshold``, ``n_splits`` and normalized Gini ``importance``."""
    n_splits = np.zeros(tree.width, int)
    gains = np.zeros(tree.width)
    for node_id, node in tree.nodes.items():
        if node.bucket is not None:
            children = (tree.nodes[2 * node_id], tree.nodes[2 * node_id + 1])
            n_splits[node.bucket] += 1
            gains[node.bucket] += node.weighted_gini() - sum(
                child.weighted_gini() for child in children
            )
    thresholds = [None] * tree.width if tree.thresholds is None else tree.thresholds
    rows = zip(range(tree.width), thresholds, n_splits, gains / (gains.sum() or 1))
    return create_small_dataframe(
        spark, rows, "bucket INT, threshold DOUBLE, n_splits INT, importance DOUBLE"
    )


def top_contributing_tokens(
    model: NaiveBayesModel | SvmModel, comments: DataFrame, k: int = 3
) -> DataFrame:
    """Return each comment's ``margin``, ``prediction`` and the ``k`` tokens contributing most to that prediction.

    A token's ``contribution`` to the margin is summed over its occurrences. Comments without tokens are omitted.
    An initial pass estimates the token data size, so larger collections get more partitions, not larger ones.
    """
    # Shuffle once before exploding; the aggregation and both windows reuse this partitioning.
    repartitioned = comments.repartition(_token_partition_count(comments), "doc_id")
    counts = explode_tokens(repartitioned, "doc_id").groupBy("doc_id", "token").count()
    hashed = hash_tokens(counts.withColumn("tokens", F.array("token")), model.width)
    weighted = with_linear_score(hashed, model.idf * model.coefficients, 0, "weight")
    doc_window = Window.partitionBy("doc_id")
    sort_key = (1 - 2 * F.col("prediction")) * F.round("contribution", SCORE_DECIMALS)
    return (
        weighted.select(
            "doc_id", "token", (F.col("count") * F.col("weight")).alias("contribution")
        )
        .withColumn("margin", model.intercept + F.sum("contribution").over(doc_window))
        .withColumn("prediction", (F.col("margin") > 0).cast("double"))
        .withColumn(
            "token_rank", F.row_number().over(doc_window.orderBy(sort_key, "token"))
        )
        .filter(F.col("token_rank") <= k)
        .select("doc_id", "token_rank", "token", "contribution", "margin", "prediction")
    )


def _token_partition_count(comments: DataFrame) -> int:
    """Return a partition count that uses all cores and caps partitions at about ``TOKEN_BYTES_PER_TASK``."""
    row_bytes = F.array_size("tokens").cast("long") * _TOKEN_ROW_BYTES + F.octet_length(
        F.concat_ws("", "tokens")
    )
    total_bytes = tokenize(comments).agg(F.sum(row_bytes)).first()[0] or 0
    return max(
        comments.sparkSession.sparkContext.defaultParallelism,
        total_bytes // TOKEN_BYTES_PER_TASK + 1,
    )


def most_informative_tokens(
    model: NaiveBayesModel | SvmModel, comments: DataFrame, k: int = 50
) -> DataFrame:
    """Return the ``k`` most predictive buckets for each of labels 0 and 1.

    Each bucket includes its distinct token count and most frequent token in ``comments``.
    Its ``advantage`` is the change in margin towards the label per unit of the feature.
    """
    rows = []
    for label, signed_weights in [
        (0.0, -model.coefficients),
        (1.0, model.coefficients),
    ]:
        top_buckets = np.argsort(-signed_weights.round(9), kind="stable")[:k]
        rows += [
            (label, bucket, rank, signed_weights[bucket])
            for rank, bucket in enumerate(top_buckets.tolist(), 1)
        ]
    buckets = create_small_dataframe(
        comments.sparkSession,
        rows,
        "label DOUBLE, bucket INT, bucket_rank INT, advantage DOUBLE",
    )
    token_stats = (
        vocabulary(comments, model.width)
        .filter(F.col("bucket").isin([bucket for _, bucket, _, _ in rows]))
        .groupBy("bucket")
        .agg(
            F.count("*").alias("n_tokens"),
            F.min_by("token", F.struct(-F.col("n"), "token")).alias("top_token"),
        )
    )
    joined = buckets.join(token_stats, "bucket", "left").fillna(0, "n_tokens")
    return joined.select(*buckets.columns, "n_tokens", "top_token")


def bucket_collisions(comments: DataFrame, widths: Sequence[int]) -> DataFrame:
    """For each width, count the buckets containing ``n_tokens`` distinct tokens and sum their ``occurrences``."""
    bucket_dfs = (
        all_buckets(comments.sparkSession, width).withColumn("width", F.lit(width))
        for width in widths
    )
    return (
        vocabulary(comments, *widths)
        .unionByName(
            reduce(DataFrame.unionByName, bucket_dfs), allowMissingColumns=True
        )
        .groupBy("width", "bucket")
        .agg(
            F.count("n").alias("n_tokens"),
            F.coalesce(F.sum("n"), F.lit(0)).alias("occurrences"),
        )
        .groupBy("width", "n_tokens")
        .agg(F.count("*").alias("n_buckets"), F.sum("occurrences").alias("occurrences"))
    )


def idf_drift(
    train_df: DataFrame, new_df: DataFrame, width: int, k: int = 100
) -> DataFrame:
    """Return the ``k`` buckets whose IDF differs most between the training collection and a new batch."""
    train_idf = idf_table(train_df, width).select(
        "bucket", F.col("idf").alias("idf_train")
    )
    new_idf = idf_table(new_df, width).select("bucket", F.col("idf").alias("idf_new"))
    drift = F.round(F.abs(F.col("idf_train") - F.col("idf_new")), 9)
    return top(
        train_idf.join(new_idf, "bucket"),
        [drift.desc(), F.col("bucket")],
        k,
        "drift_rank",
    )
