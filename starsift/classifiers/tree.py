"""Gini decision tree trained on sparse rows, with one aggregation per level.

MLlib's tree densifies every row to the full feature width, which takes 40 KB for a twenty-word comment.
Here each level counts only the buckets present in its comments. Counts for rows without a bucket are derived
by subtracting from the node totals, so time and memory scale with the number of tokens. Each node's best
split is also selected in Spark, and only those splits are collected to the driver.
"""

from __future__ import annotations

import math
import sys
from collections.abc import Collection, Mapping
from dataclasses import dataclass, replace
from typing import ClassVar, NamedTuple

import numpy as np
from pyspark.sql import DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F

from starsift.functions.evaluation import constant_array, evaluate_once
from starsift.functions.vectors import value_at
from starsift.operators.counts import TOTAL_BUCKET, ClassCounts, count_histogram
from starsift.operators.features import (
    DEFAULT_WIDTH,
    entries,
    select_hashed_features,
    require_tf,
    tf_column,
)
from starsift.session import cached, create_small_dataframe, staged

ROOT = 1

# Node ids double with every level and must fit in an INT.
MAX_DEPTH = 30


class Node(NamedTuple):
    """Training row counts per label, plus the split for internal nodes. Node k has children 2k and 2k + 1."""

    class_counts: tuple[int, ...]
    bucket: int | None = None
    threshold: float | None = None
    categorical: bool = False

    def is_mixed(self) -> bool:
        return sum(n > 0 for n in self.class_counts) > 1

    def weighted_gini(self) -> float:
        """Return the Gini impurity multiplied by the row count."""
        n = sum(self.class_counts)
        return n - sum(count * count for count in self.class_counts) / n

    def condition(self, right: bool) -> str:
        if self.categorical:
            return f"b{self.bucket} {'not in' if right else 'in'} {{0}}"
        return f"b{self.bucket}{'>' if right else '<='}{np.format_float_positional(self.threshold, trim='0')}"


@dataclass(frozen=True, eq=False)
class TreeModel:
    """Fitted tree with nodes keyed by id. A row goes to the left child if its feature is at most the threshold.

    ``thresholds`` holds each bucket's candidate threshold when thresholds are derived from the data.
    """

    kind: ClassVar[str] = "tree"
    has_margin: ClassVar[bool] = False

    labels: tuple
    nodes: Mapping[int, Node]
    idf: np.ndarray
    thresholds: np.ndarray | None = None

    @property
    def width(self) -> int:
        return len(self.idf)

    @property
    def n_train(self) -> int:
        return sum(self.nodes[ROOT].class_counts)

    def leaves(self) -> list[int]:
        return [node_id for node_id, node in self.nodes.items() if node.bucket is None]

    def majority(self, node_id: int):
        """Return a node's most frequent training label. Ties go to the smallest label."""
        return (
            self.labels[np.argmax(self.nodes[node_id].class_counts)]
            if self.labels
            else 0.0
        )

    def rule(self, node_id: int) -> str:
        """Return the conditions on the decision path from the root to a node."""
        path = [node_id >> shift for shift in reversed(range(_depth(node_id)))]
        return " AND ".join(
            self.nodes[child_id // 2].condition(right=child_id % 2 == 1)
            for child_id in path
        )

    def cut(self, depth: int) -> TreeModel:
        """Return the tree pruned to ``depth``, as if training had stopped there."""
        nodes = {
            node_id: node if _depth(node_id) < depth else Node(node.class_counts)
            for node_id, node in self.nodes.items()
            if _depth(node_id) <= depth
        }
        return replace(self, nodes=nodes)

    def route(self, df: DataFrame) -> DataFrame:
        """Add ``_place``, the positional index in ``nodes`` of the leaf that each row reaches."""
        index_by_id = {
            node_id: node_index for node_index, node_id in enumerate(self.nodes)
        }
        buckets = constant_array((node.bucket for node in self.nodes.values()), "INT")
        tf_limits = constant_array(
            map(self._token_limit, self.nodes.values()), "DOUBLE"
        )
        children = constant_array(
            ([index_by_id.get(2 * k), index_by_id.get(2 * k + 1)] for k in index_by_id),
            "ARRAY<INT>",
        )
        node_index = F.col("_place")
        branch = (
            value_at(require_tf(df, self.width), buckets[node_index])
            > tf_limits[node_index]
        ).cast("int")
        next_index = F.coalesce(children[node_index][branch], node_index)
        df = df.withColumn("_place", F.lit(index_by_id[ROOT]))
        for _ in range(_depth(max(self.nodes))):
            df = df.withColumn("_place", next_index)
        return df.withColumn("_place", evaluate_once(node_index))

    def predict(self, df: DataFrame) -> DataFrame:
        """Add ``leaf``, a node id, and ``prediction``, the leaf's most frequent training label."""
        label_type = "STRING" if isinstance(self.majority(ROOT), str) else "DOUBLE"
        leaf_id = constant_array(self.nodes, "INT")[F.col("_place")]
        prediction = constant_array(map(self.majority, self.nodes), label_type)[
            F.col("_place")
        ]
        return self.route(df).select(
            *df.columns, leaf_id.alias("leaf"), prediction.alias("prediction")
        )

    def predict_in_detail(self, df: DataFrame) -> DataFrame:
        """Run ``predict`` and add the leaf's class counts, ``score_0`` and ``score_1``, plus ``probability_1``."""
        node_index = (
            F.array_position(constant_array(self.nodes, "INT"), F.col("leaf")).cast(
                "int"
            )
            - 1
        )
        counts = [
            dict(zip(self.labels, node.class_counts)) for node in self.nodes.values()
        ]
        scores = {
            f"score_{label}": constant_array(
                (n.get(label, 0) for n in counts), "BIGINT"
            )
            for label in (0, 1)
        }
        scored_df = self.predict(df).withColumns(
            {name: by_node[node_index] for name, by_node in scores.items()}
        )
        return scored_df.withColumn(
            "probability_1",
            F.try_divide("score_1", F.col("score_0") + F.col("score_1")),
        )

    def _token_limit(self, node: Node) -> float | None:
        """Return the largest token count whose TF-IDF value does not exceed the node's threshold."""
        if node.bucket is None:
            return None
        if (idf := self.idf[node.bucket]) == 0:
            return sys.float_info.max
        # A threshold can equal a feature value exactly, and the division may round to just below its token count.
        nearest_tf = math.floor(node.threshold / idf + 0.5)
        return nearest_tf if nearest_tf * idf <= node.threshold else nearest_tf - 1


@dataclass(frozen=True)
class DecisionTree:
    """Decision tree estimator that bins each bucket by token count: 0, 1, ... and ``max_bins - 1`` or more.

    Two bins test for presence or, with ``thresholds="median"``, split at the count that divides the training rows
    most evenly. Median thresholds suit long texts, nearly all of which contain the common words.
    """

    width: int = DEFAULT_WIDTH
    max_depth: int = 5
    max_bins: int = 2
    thresholds: str = "counts"

    def __post_init__(self):
        if not 0 <= self.max_depth <= MAX_DEPTH:
            raise ValueError(
                f"max_depth must lie between 0 and {MAX_DEPTH}, not {self.max_depth}"
            )
        if self.max_bins < 2:
            raise ValueError(f"max_bins must be at least 2, not {self.max_bins}")
        if self.thresholds != "counts" and (self.thresholds, self.max_bins) != (
            "median",
            2,
        ):
            raise ValueError("thresholds must be 'counts' or, with two bins, 'median'")

    def fit(self, train_df: DataFrame, categorical: Collection[int] = ()) -> TreeModel:
        """Fit the tree. ``categorical`` buckets split category 0 from all others, including unseen categories."""
        with cached(select_hashed_features(train_df, self.width, "label")) as df:
            counts, medians = self._count(df)
            idf = counts.idf()
            root = Node(tuple(counts.n_rows.tolist()))
            tree = TreeModel(
                counts.labels,
                {ROOT: root},
                idf,
                None if medians is None else medians * idf,
            )
            for depth in range(self.max_depth):
                is_splittable = [
                    _depth(node_id) == depth and node.is_mixed()
                    for node_id, node in tree.nodes.items()
                ]
                if not any(is_splittable):
                    break
                if depth == 0 and medians is None and self.max_bins == 2:
                    candidates_df = _presence_splits(df.sparkSession, counts)
                else:
                    candidates_df = self._candidate_splits(
                        df, tree, is_splittable, medians
                    )
                nodes = dict(tree.nodes)
                for leaf_id, split in _best_splits(candidates_df, tree).items():
                    nodes |= _nodes_after_split(
                        tree, leaf_id, split, split.bucket in categorical
                    )
                tree = replace(tree, nodes=dict(sorted(nodes.items())))
        return tree

    def _count(self, df: DataFrame) -> tuple[ClassCounts, np.ndarray | None]:
        if self.thresholds == "counts":
            return ClassCounts.of(df, self.width), None
        histogram_df = staged(count_histogram(df, self.width))
        counts = ClassCounts.from_histogram(histogram_df, self.width)
        return counts, _median_counts(
            histogram_df, int(counts.n_rows.sum()), self.width
        )

    def _candidate_splits(
        self,
        df: DataFrame,
        tree: TreeModel,
        is_splittable: list[bool],
        medians: np.ndarray | None,
    ) -> DataFrame:
        """Count rows with ``tf >= min_tf`` by label, as ``right``, per splittable leaf, ``bucket`` and ``min_tf``."""
        active_df = tree.route(df).filter(
            constant_array(is_splittable, "BOOLEAN")[F.col("_place")]
        )
        entries_df = entries(active_df, tf_column(self.width), "tf", "_place", "label")
        if medians is not None:
            min_tf = constant_array((medians + 1).tolist(), "INT")[F.col("bucket")]
        elif self.max_bins > 2:
            min_tf = F.expr(
                f"explode(sequence(1, least(int(tf), {self.max_bins - 1})))"
            )
        else:
            min_tf = F.lit(1)
        # A bucket present in every row has an IDF of 0, so its feature is constant regardless of token count.
        has_nonzero_idf = ~F.col("bucket").isin(np.flatnonzero(tree.idf == 0).tolist())
        return (
            entries_df.withColumn("min_tf", min_tf)
            .filter(has_nonzero_idf & (F.col("tf") >= F.col("min_tf")))
            .groupBy("_place", "bucket", "min_tf")
            .agg(
                F.array(
                    *(F.count_if(F.col("label") == label) for label in tree.labels)
                ).alias("right")
            )
        )


def _presence_splits(spark: SparkSession, counts: ClassCounts) -> DataFrame:
    """Build the root's candidate presence splits from the document frequencies, avoiding another pass."""
    splits = (
        (0, bucket, 1, doc_freq)
        for bucket, doc_freq in enumerate(counts.doc_freq.T.tolist())
        if any(doc_freq)
    )
    return create_small_dataframe(
        spark, splits, "_place INT, bucket INT, min_tf INT, right ARRAY<BIGINT>"
    )


def _median_counts(histogram_df: DataFrame, n_rows: int, width: int) -> np.ndarray:
    """Return the token count per bucket, possibly 0, that splits the rows most evenly. Ties go to the larger count."""
    counts_df = (
        histogram_df.filter(F.col("bucket") != TOTAL_BUCKET)
        .groupBy("bucket", "tf")
        .agg(F.sum("n").alias("n"))
    )
    tf_desc_window = Window.partitionBy("bucket").orderBy(F.desc("tf"))
    # Splitting just below a count sends rows with at least that many tokens to the right child.
    splits_df = counts_df.select(
        "bucket",
        F.lead("tf", 1, 0).over(tf_desc_window).alias("limit"),
        F.abs(2 * F.sum("n").over(tf_desc_window) - n_rows).alias("imbalance"),
    )
    best_splits = (
        splits_df.groupBy("bucket")
        .agg(F.expr("min_by(limit, (imbalance, -limit)) AS limit"))
        .toArrow()
    )
    medians = np.zeros(width, np.int64)
    medians[best_splits["bucket"].to_numpy()] = best_splits["limit"].to_numpy()
    return medians


def _best_splits(candidates_df: DataFrame, tree: TreeModel) -> dict[int, Row]:
    """Return the highest-gain split per node id, rounding gains to nine decimals. Ties go to the smaller bucket."""
    totals = constant_array(
        (node.class_counts for node in tree.nodes.values()), "ARRAY<BIGINT>"
    )
    parent, right = (
        [f"{name}[{index}]" for index in range(len(tree.labels))]
        for name in ("totals", "right")
    )
    left = [f"({total} - {n})" for total, n in zip(parent, right)]
    gain = f"({_weighted_gini(parent)} - {_weighted_gini(left)} - {_weighted_gini(right)}) / ({' + '.join(parent)})"
    best_split = F.expr(
        f"min(struct(-rint(1e9 * {gain}) AS loss, bucket, min_tf, right))"
    )
    best_splits_df = (
        candidates_df.withColumn("totals", totals[F.col("_place")])
        .groupBy("_place")
        .agg(best_split)
    )
    node_ids = list(tree.nodes)
    return {
        node_ids[node_index]: split
        for node_index, split in best_splits_df.collect()
        if split.loss < 0
    }


def _depth(node_id: int) -> int:
    return node_id.bit_length() - 1


def _weighted_gini(class_counts: list[str]) -> str:
    """Build a SQL expression for the Gini impurity multiplied by the row count."""
    n = " + ".join(class_counts)
    sum_squares = " + ".join(f"double({count}) * {count}" for count in class_counts)
    return f"({n} - ({sum_squares}) / greatest({n}, 1))"


def _nodes_after_split(
    tree: TreeModel, leaf_id: int, split: Row, categorical: bool
) -> dict[int, Node]:
    """Return the updated parent node and its two new children, keyed by node id."""
    parent = tree.nodes[leaf_id].class_counts
    right = tuple(split.right)
    left = tuple(total - n for total, n in zip(parent, right))
    if tree.thresholds is None:
        threshold = float(tree.idf[split.bucket]) * (
            (1 if categorical else split.min_tf) - 0.5
        )
    else:
        threshold = float(tree.thresholds[split.bucket])
    return {
        leaf_id: Node(parent, split.bucket, threshold, categorical),
        2 * leaf_id: Node(left),
        2 * leaf_id + 1: Node(right),
    }
