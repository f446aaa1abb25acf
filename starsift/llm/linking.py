"""Link similar members within arbitrarily large groups without materializing all pairs.

Each group is hash-partitioned into blocks. A task compares one pair of blocks (a tile) at a time, skipping rows
that it has already connected. Block 0, the anchor block, is compared with every block first. Members that join
the largest anchor component need not be compared with each other, which eliminates most of the work in a large
group of near duplicates. The unmatched members, flagged as ``stray``, are then compared with all remaining
blocks, so no link is missed.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starsift.llm.arrays import merge_labels, owners, concat_ranges, run_bounds
from starsift.llm.frames import prepare_lookup, materialize_frame
from starsift.llm.texts import chunks

_BATCH_BYTES = 1 << 22
# Takes a batch's payloads and returns a predicate that tests pairs of row indices for similarity.
Similarity = Callable[[pa.Array], Callable[[np.ndarray, np.ndarray], np.ndarray]]

_MEMBER_COLUMNS = ["group", "node", "blocks", "payload"]


def link_within_groups(members: DataFrame, similarity: Similarity) -> DataFrame:
    """Return edges (``node``, ``root``) with the same connected components as all similar pairs within groups.

    ``members`` has BIGINT ``group`` and ``node``, a binary ``payload``, and the number of ``blocks`` into
    which the row's group must be split for two blocks to fit in one task.
    """
    n_blocks = F.col("blocks")
    block_id = F.pmod(F.xxhash64("node", "group"), n_blocks)
    tile_ids = F.when(block_id == 0, _index_range(n_blocks)).otherwise(
        F.array(block_id)
    )
    anchor_results = materialize_frame(
        _map_tiles(
            members.select(
                *_MEMBER_COLUMNS,
                (block_id > 0).alias("second"),
                F.explode(tile_ids).alias("tile"),
            ),
            lambda batch: _link_to_anchors(_TileBatch(batch, similarity)),
            "group BIGINT, node BIGINT, blocks BIGINT, payload BINARY, root BIGINT, stray BOOLEAN",
        )
    )
    edges = anchor_results.select("node", "root")
    if anchor_results.filter("stray").isEmpty():
        return edges

    non_anchors = anchor_results.filter(F.col("payload").isNotNull())
    unmatched_ratio = F.avg(F.col("stray").cast("double"))
    block_counts = non_anchors.groupBy("group").agg(
        F.ceil(unmatched_ratio * F.max("blocks")).alias("stray_blocks")
    )
    non_anchors = non_anchors.join(
        prepare_lookup(block_counts.filter(F.col("stray_blocks") > 0)), "group"
    )
    unmatched_block_id = F.pmod(F.xxhash64("group", "node"), F.col("stray_blocks"))
    unmatched_tiles = F.transform(
        F.sequence(F.lit(1), n_blocks - 1), lambda i: unmatched_block_id * n_blocks + i
    )
    candidate_tiles = F.transform(
        _index_range(F.col("stray_blocks")), lambda i: i * n_blocks + block_id
    )
    unmatched = non_anchors.filter("stray").select(
        *_MEMBER_COLUMNS,
        F.lit(False).alias("second"),
        F.explode(unmatched_tiles).alias("tile"),
    )
    candidates = non_anchors.select(
        *_MEMBER_COLUMNS,
        F.lit(True).alias("second"),
        F.explode(candidate_tiles).alias("tile"),
    )
    extra_edges = _map_tiles(
        unmatched.union(candidates),
        lambda batch: _link_unmatched(_TileBatch(batch, similarity)),
        edges.schema,
    )
    return edges.union(extra_edges)


class _TileBatch:
    """A batch of complete tiles. Each tile holds the rows of its first block, followed by those of its second."""

    def __init__(self, batch: pa.RecordBatch, similarity: Similarity):
        self.batch = batch
        self.similar = similarity(batch["payload"])
        self.bounds = _tile_bounds(batch)
        self.starts, self.ends = self.bounds[:-1], self.bounds[1:]
        self.second = batch["second"].to_numpy(zero_copy_only=False)
        self.middles = self.ends - np.add.reduceat(
            self.second, self.starts, dtype=np.int64
        )
        self.labels = np.arange(len(batch))

    def compare(
        self,
        left_start: np.ndarray,
        left_end: np.ndarray,
        right_start: np.ndarray,
        right_end: np.ndarray,
    ) -> None:
        """Link each row in the left range to similar later rows in the right range, vectorized across tiles."""
        active_tiles = np.flatnonzero(
            (left_start < left_end) & (right_start < right_end)
        )
        rows = left_start[active_tiles]
        while len(active_tiles):
            starts = np.maximum(rows + 1, right_start[active_tiles])
            counts = right_end[active_tiles] - starts
            left = np.repeat(rows, counts)
            right = concat_ranges(starts, counts)
            unlinked = np.flatnonzero(self.labels[left] != self.labels[right])
            matches = unlinked[self.similar(left[unlinked], right[unlinked])]
            self.labels = merge_labels(self.labels, left[matches], right[matches])
            has_next = rows + 1 < left_end[active_tiles]
            active_tiles = active_tiles[has_next]
            rows = rows[has_next] + 1

    def roots(self) -> pa.Array:
        return self.batch["node"].take(self.labels)

    def linked(self) -> np.ndarray:
        return self.labels != np.arange(len(self.labels))


def _link_to_anchors(tiles: _TileBatch) -> pa.RecordBatch:
    """Return the edges within each tile and the rows of its second block, flagging unmatched rows as ``stray``."""
    tiles.compare(tiles.starts, tiles.middles, tiles.starts, tiles.middles)
    # Pick the largest component using only anchor rows, so that all tiles of a group pick the same one.
    tile_ids = owners(tiles.bounds)
    sizes = np.bincount(tiles.labels[~tiles.second], minlength=len(tiles.labels))
    largest_roots = np.lexsort((-sizes, tile_ids))[tiles.starts][tile_ids]
    tiles.compare(tiles.starts, tiles.ends, tiles.middles, tiles.ends)
    in_largest = (tiles.labels == tiles.labels[largest_roots]) & ~tiles.second[
        largest_roots
    ]

    batch = tiles.batch
    payload = batch["payload"].take(pa.array(np.arange(len(batch)), mask=~tiles.second))
    columns = [
        batch["group"],
        batch["node"],
        batch["blocks"],
        payload,
        tiles.roots(),
        tiles.second & ~in_largest,
    ]
    return pa.record_batch(columns, [*_MEMBER_COLUMNS, "root", "stray"]).filter(
        tiles.second | tiles.linked()
    )


def _link_unmatched(tiles: _TileBatch) -> pa.RecordBatch:
    tiles.compare(tiles.starts, tiles.middles, tiles.middles, tiles.ends)
    return pa.record_batch({"node": tiles.batch["node"], "root": tiles.roots()}).filter(
        tiles.linked()
    )


def _map_tiles(
    df: DataFrame, func: Callable[[pa.RecordBatch], pa.RecordBatch], schema
) -> DataFrame:
    """Apply ``func`` to batches of complete tiles. Most tiles are tiny, so one call per tile would be too slow."""

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        pending = []
        for part in (
            batch[rows]
            for batch in batches
            for rows in chunks(batch["payload"], _BATCH_BYTES, len(batch))
        ):
            batch = pa.concat_batches([*pending, part])
            last_tile_start = int(_tile_bounds(batch)[-2])
            if last_tile_start:
                yield func(batch[:last_tile_start])
            pending = [batch[last_tile_start:]]
        yield from map(func, pending)

    sorted_df = df.repartition("group", "tile").sortWithinPartitions(
        "group", "tile", "second", "node"
    )
    return sorted_df.mapInArrow(process_partition, schema)


def _tile_bounds(batch: pa.RecordBatch) -> np.ndarray:
    return run_bounds(batch["group"].to_numpy(), batch["tile"].to_numpy())


def _index_range(limit: Column) -> Column:
    return F.sequence(F.lit(0).cast("long"), limit - 1)
