"""Pack document pieces into training sequences using bounded-space best fit (Csirik and Johnson, 2001).

Pieces are hash-partitioned evenly into streams, regardless of skew in their ids. Each stream is packed
independently in descending length order, with memory bounded by the number of open sequences. Packers only
receive piece lengths.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starsift.llm.frames import prepare_lookup, materialize_frame, unnest_row


class BestFitPacker:
    """An online best-fit bin packer. Bit n of ``free_spaces`` is set if an open bin has exactly n free slots."""

    def __init__(self, capacity: int, open_bins: int):
        self.capacity = capacity
        self.open_bins = open_bins
        self.free_spaces = 0
        self.bins_by_space: dict[int, list[int]] = defaultdict(list)
        self.n_open = self.n_bins = 0

    def place(self, length: int) -> tuple[int, int]:
        """Assign an item to the best-fitting open bin and return its bin id and offset.

        If no bin fits, open a new one, first closing the fullest bin if the open-bin limit is reached.
        """
        if not 0 < length <= self.capacity:
            raise ValueError(
                f"A piece of {length} tokens cannot go into a sequence of {self.capacity}."
            )
        if fit_mask := self.free_spaces >> length:
            space = length + _lowest_bit(fit_mask)
            bin_id = self._take(space)
        else:
            if self.n_open == self.open_bins:
                self._take(_lowest_bit(self.free_spaces))
            space, bin_id = self.capacity, self.n_bins
            self.n_bins += 1
        if remaining := space - length:
            self.bins_by_space[remaining].append(bin_id)
            self.free_spaces |= 1 << remaining
            self.n_open += 1
        return bin_id, self.capacity - space

    def _take(self, space: int) -> int:
        bins = self.bins_by_space[space]
        if len(bins) == 1:
            self.free_spaces ^= 1 << space
        self.n_open -= 1
        return bins.pop()


def pack(
    pieces: DataFrame,
    capacity: int = 4096,
    open_bins: int = 4096,
    stream_pieces: int = 25_000,
) -> DataFrame:
    """Pack rows by ``length``, adding ``sequence_id`` and ``offset``. Pieces are contiguous from offset 0.

    Each row is assigned exactly once, including duplicates, and rows of equal length are packed in input
    order. Rows with a null or zero length use no capacity and get nulls; a negative length or one above
    ``capacity`` raises an error. Empty input returns no rows. Existing ``sequence_id`` and ``offset`` columns
    are overwritten, and all other columns are preserved.
    """
    if min(capacity, open_bins, stream_pieces) < 1:
        raise ValueError("capacity, open_bins and stream_pieces must be positive.")

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current_stream = packer = None
        for batch in batches:
            placements = np.empty((2, len(batch)), np.int64)
            for i, (stream, length) in enumerate(
                zip(batch["stream"].to_pylist(), batch["length"].to_pylist())
            ):
                if stream != current_stream:
                    current_stream = stream
                    packer = BestFitPacker(capacity, open_bins)
                bin_id, offset = packer.place(length)
                placements[:, i] = stream << 32 | bin_id, offset
            yield pa.record_batch(
                [batch["place"], *placements], ["place", "sequence_id", "offset"]
            )

    df = materialize_frame(
        pieces.select(
            "length",
            F.monotonically_increasing_id().alias("place"),
            F.struct("*").alias("row"),
        )
    )
    n_streams = df.count() // stream_pieces + 1
    assignments = prepare_lookup(
        df.filter(F.col("length") != 0)
        .select(
            "place",
            "length",
            F.pmod(F.xxhash64("place"), F.lit(n_streams)).alias("stream"),
        )
        .repartition("stream")
        .sortWithinPartitions("stream", F.desc("length"), "place")
        .mapInArrow(pack_partition, "place BIGINT, sequence_id BIGINT, offset BIGINT")
    )
    return unnest_row(
        df.join(assignments, "place", "left"),
        {name: F.col(name) for name in ("sequence_id", "offset")},
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per sequence: token ``ids``, plus its pieces' ``doc_ids`` and ``offsets`` for attention masks."""
    parts = F.sort_array(F.collect_list(F.struct("offset", "doc_id", "ids"))).alias(
        "parts"
    )
    return (
        packed.dropna(subset="sequence_id")
        .groupBy("sequence_id")
        .agg(parts)
        .select(
            "sequence_id",
            F.aggregate(
                "parts.ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
            ).alias("ids"),
            F.col("parts.doc_id").alias("doc_ids"),
            F.col("parts.offset").alias("offsets"),
        )
    )


def _lowest_bit(bits: int) -> int:
    return (bits & -bits).bit_length() - 1
