from __future__ import annotations

from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from starsift.llm import frames
from starsift.llm.sharding import Ring, assign_shards
from tests.llm.corpus import (
    BLANK_TEXTS,
    assert_preserves_input_columns,
    collect_by_id,
    make_documents,
)


def make_doc_ids(spark, count: int, partitions: int = 3):
    return spark.range(count, numPartitions=partitions).toDF("doc_id")


def get_shard_sizes(rows, n_shards: int) -> list[int]:
    slots_by_shard = defaultdict(list)
    for row in rows:
        slots_by_shard[row.shard].append(row.slot)
    assert all(
        sorted(slots) == list(range(len(slots))) for slots in slots_by_shard.values()
    )
    return [len(slots_by_shard[shard]) for shard in range(n_shards)]


def test_hash_ring_assigns_overflow_clockwise():
    ring = Ring(shards=4, virtual_nodes=1)
    runs = ring.place([[(3, 8)]], slack=0)
    assert runs.tolist() == [
        [2 * hops, ring.owners[(3 + hops) % 4], 0] for hops in range(4)
    ]
    with pytest.raises(ValueError, match="points"):
        Ring(0, 1)


@pytest.mark.parametrize("broadcast_rows", [0, frames.BROADCAST_ROWS])
def test_shards_are_balanced_with_hot_key_and_edge_case_rows(
    spark, monkeypatch, broadcast_rows
):
    monkeypatch.setattr(frames, "BROADCAST_ROWS", broadcast_rows)
    texts = (
        ["hot"] * 400
        + [f"text {n // 2}" for n in range(200)]
        + [f"lone {n}" for n in range(500)]
    )
    rows = [
        *enumerate([*texts, *BLANK_TEXTS, "long " * 200_000]),
        (None, None),
        (1, "hot"),
    ]
    sharded_df = assign_shards(make_documents(spark, rows), "text", shards=7)
    shard_sizes = get_shard_sizes(sharded_df.collect(), 7)
    assert sum(shard_sizes) == len(rows) and max(shard_sizes) - min(shard_sizes) <= 1
    assert_preserves_input_columns(sharded_df, "shard", "slot")


def test_duplicate_keys_are_colocated_within_capacity_and_slack_bounds_load(spark):
    key = F.when(F.col("doc_id") < 900, F.col("doc_id") % 300).otherwise(
        F.col("doc_id")
    )
    rows = assign_shards(
        make_doc_ids(spark, 4000).withColumn("key", key),
        "key",
        8,
        virtual_nodes=16,
        slack=0.02,
    ).collect()
    assert max(get_shard_sizes(rows, 8)) == 510
    assert (
        max(Counter(key for key, _ in {(row.key, row.shard) for row in rows}).values())
        == 1
    )


def test_adding_shard_reassigns_few_rows_and_repartitioning_reassigns_none(spark):
    baseline, repartitioned, with_extra_shard = (
        collect_by_id(
            assign_shards(make_doc_ids(spark, 20_000, partitions), "doc_id", n_shards),
            "shard",
        )
        for partitions, n_shards in [(3, 16), (5, 16), (3, 17)]
    )
    assert repartitioned == baseline
    assert (
        np.mean(
            [with_extra_shard[doc_id] != shard for doc_id, shard in baseline.items()]
        )
        < 1.5 / 17
    )
