"""Sharding by consistent hashing with bounded loads (Mirrokni, Thorup and Zadimoghaddam, 2018).

Each shard owns many virtual nodes on a hash ring, and a row maps to the first node clockwise from its key's hash.
If that shard is full, the row overflows clockwise to the next shard with spare capacity. This bounds each shard's
load while keeping data movement close to the minimum when the shard count changes.

Overflow is planned from per-arc row counts, and the number of arcs is bounded by the ring size. Rows then look up
their shard by rank along the ring, so no single task has to process an entire shard or group of duplicates.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starsift.llm.arrays import segment_bounds, mix64, segment_ids_at
from starsift.llm.frames import prepare_lookup, materialize_frame, unnest_row
from starsift.operators.ranking import rank_all

MAX_RING_POINTS = 1 << 21


class Ring:
    """A consistent hash ring with the virtual nodes of all shards in clockwise order. Arc i ends at ``points[i]``."""

    def __init__(self, shards: int, virtual_nodes: int):
        if min(shards, virtual_nodes) < 1 or shards * virtual_nodes > MAX_RING_POINTS:
            raise ValueError(
                f"A ring has 1 to {MAX_RING_POINTS} points: shards times virtual nodes."
            )
        owners, replicas = np.divmod(np.arange(shards * virtual_nodes), virtual_nodes)
        points = mix64(owners << 32 | replicas).view(np.int64)
        sort_order = np.argsort(points)
        self.shards = shards
        self.points = points[sort_order]
        self.owners = owners[sort_order]

    def arcs(self, positions: np.ndarray) -> np.ndarray:
        """Return each position's arc index. Positions past the last point use an extra arc that wraps to the first."""
        return np.searchsorted(self.points, positions)

    def place(
        self, batches: Sequence[Sequence[tuple[int, int]]], slack: float
    ) -> np.ndarray:
        """Assign batches of (arc, row count) to shards and return sorted (start row, shard, start slot) ranges.

        Rows are numbered consecutively across batches. Within a batch, rows closer to a shard take priority.
        """
        starts = iter(
            segment_bounds([count for batch in batches for _, count in batch]).tolist()
        )
        total = sum(count for batch in batches for _, count in batch)
        capacity, remainder = divmod(math.ceil(total * (1 + slack)), self.shards)
        limits = [capacity + (shard < remainder) for shard in range(self.shards)]
        loads, ranges = [0] * self.shards, []
        for batch in batches:
            pending = [(arc, next(starts), count) for arc, count in batch]
            while pending:
                overflow = []
                for point, start, count in pending:
                    shard = self.owners[point % len(self.owners)]
                    if n_assigned := min(count, limits[shard] - loads[shard]):
                        ranges.append((start, shard, loads[shard]))
                        loads[shard] += n_assigned
                    if n_assigned < count:
                        overflow.append(
                            (point + 1, start + n_assigned, count - n_assigned)
                        )
                pending = overflow
        return np.array(sorted(ranges), np.int64).reshape(-1, 3)


def assign_shards(
    df: DataFrame,
    key: Column | str,
    shards: int,
    virtual_nodes: int = 1024,
    slack: float = 0.0,
) -> DataFrame:
    """Add ``shard`` and ``slot`` columns, where ``slot`` is a contiguous zero-based index within the shard.

    No shard exceeds ``1 + slack`` times the mean row count, rounded up; with no slack, counts differ by at most
    one. Rows with duplicate keys are assigned first, so they are co-located unless such rows alone exceed the
    shard's capacity. Ties are broken by ``doc_id``, and the result is independent of input partitioning.

    Null is treated as a regular key, duplicate rows each get their own slot, and empty input returns no rows.
    Existing ``shard`` and ``slot`` columns are overwritten. All other columns are carried through, so pass a
    narrow DataFrame where possible.
    """
    if slack < 0:
        raise ValueError("slack cannot be negative.")
    ring = Ring(shards, virtual_nodes)
    row_id = F.monotonically_increasing_id().alias("place")
    keyed = materialize_frame(
        df.select(F.xxhash64(key).alias("position"), row_id, F.struct("*").alias("row"))
    )
    duplicate_keys = prepare_lookup(
        keyed.groupBy("position").count().filter(F.col("count") > 1)
    )
    flagged = keyed.join(duplicate_keys, "position", "left").select(
        F.isnull("count").alias("alone"), "position", "place", "row"
    )
    ranked = rank_all(
        flagged,
        [F.col("alone"), F.col("position"), F.col("row.doc_id"), F.col("place")],
        "rank",
    )

    @F.arrow_udf("BIGINT")
    def get_arc(positions: pa.Array) -> pa.Array:
        return pa.array(ring.arcs(positions.to_numpy()))

    counts = sorted(ranked.groupBy("alone", get_arc("position")).count().collect())
    plan = ring.place(
        [
            [row[1:] for row in counts if row.alone == is_unique]
            for is_unique in (False, True)
        ],
        slack,
    )
    broadcast_plan = df.sparkSession.sparkContext.broadcast(plan)

    @F.arrow_udf("shard INT, slot BIGINT")
    def assign_slot(ranks: pa.Array) -> pa.Array:
        row_indices = ranks.to_numpy() - 1
        start, shard, slot = broadcast_plan.value[
            segment_ids_at(broadcast_plan.value[:, 0], row_indices)
        ].T
        return pa.StructArray.from_arrays(
            [shard.astype(np.int32), slot + row_indices - start], ["shard", "slot"]
        )

    return unnest_row(
        ranked.withColumn("seat", assign_slot("rank")),
        {name: F.col("seat")[name] for name in ("shard", "slot")},
    )
