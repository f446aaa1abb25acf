"""Distributed connected components for graphs of any size."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starsift.llm.arrays import merge_labels
from starsift.llm.frames import prepare_lookup, materialize_frame

LINKS_PER_TASK = 1_000_000


def connected_components(
    input_edges: DataFrame, links_per_task: int = LINKS_PER_TASK
) -> DataFrame:
    """Return each non-isolated ``node`` with its ``root``, the smallest node in its component.

    ``input_edges`` has two BIGINT columns. This alternates the two steps of Kiveris et al. (2014): each task
    contracts its partition of the edges to stars, then every node is reattached to its parent's smallest parent.
    Edges are partitioned by their larger endpoint so the root of a very large component does not cause skew.
    """
    pairs = input_edges.toDF("one", "other").filter(F.col("one") != F.col("other"))
    oriented = pairs.select(
        F.greatest("one", "other").alias("node"), F.least("one", "other").alias("root")
    )
    edges = materialize_frame(oriented.distinct())
    n_partitions = edges.count() // links_per_task + 1

    def contract_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        buffer = []
        for batch in batches:
            if sum(map(len, buffer)) > 2 * links_per_task:
                yield _local_components(buffer)
                buffer = []
            buffer.append(batch)
        if buffer:
            yield _local_components(buffer)

    while True:
        partitioned = edges.repartition(n_partitions, "node").sortWithinPartitions(
            "node"
        )
        edges = materialize_frame(
            partitioned.mapInArrow(
                contract_partition, "node BIGINT, root BIGINT"
            ).distinct()
        )
        if _is_star_forest(edges):
            return edges.unionByName(
                edges.select(F.col("root").alias("node"), "root").distinct()
            )
        parents = prepare_lookup(
            edges.groupBy("node").agg(F.min("root")).toDF("root", "parent")
        )
        edges = edges.join(parents, "root", "left").select(
            "node", F.coalesce("parent", "root").alias("root")
        )


def _local_components(batches: list[pa.RecordBatch]) -> pa.RecordBatch:
    endpoints = np.array(
        [column.to_numpy() for column in pa.concat_batches(batches).columns]
    )
    nodes, node_indices = np.unique(endpoints, return_inverse=True)
    roots = nodes[merge_labels(np.arange(len(nodes)), *node_indices.reshape(2, -1))]
    return pa.record_batch(
        {"node": nodes[roots != nodes], "root": roots[roots != nodes]}
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every non-root node has exactly one parent and no children."""
    endpoints = edges.select(
        F.posexplode(F.array("root", "node")).alias("has_root", "end")
    )
    violation_flags = endpoints.groupBy("end").agg(
        ((F.max("has_root") == 1) & (F.count("*") > 1)).alias("tangled")
    )
    return violation_flags.filter("tangled").count() == 0
