"""Near-duplicate detection using a multi-index Hamming join on b-bit MinHash signatures.

1. Compute a signature of 8-bit MinHash symbols (Li and König, 2010) for each document's set of word shingles.
   Identical sets are deduplicated into one node, so exact duplicates add no further cost.
2. Split the signatures into chunks. By the pigeonhole principle, two signatures within the Hamming radius have
   at most ``chunk_errors`` mismatches in some chunk. Enumerating the possible mismatch positions produces join
   keys, and every such pair shares at least one.
3. Connect nodes that share a key and have similar signatures into candidate clusters.
4. Verify edges within each cluster against the full shingle sets and return their connected components.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from fractions import Fraction
from itertools import accumulate, combinations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starsift.llm.arrays import (
    segment_bounds,
    mix64,
    concat_ranges,
    run_bounds,
    unique_counts,
    window_hashes,
)
from starsift.llm.components import connected_components
from starsift.llm.frames import (
    prepare_lookup,
    map_text_chunks,
    materialize_frame,
    text_key,
)
from starsift.llm.linking import link_within_groups
from starsift.llm.texts import flatten_bytes, split_words

PairPredicate = Callable[[np.ndarray, np.ndarray], np.ndarray]


@dataclass(frozen=True)
class MinHash:
    """MinHash settings for linking documents whose shingle sets have Jaccard similarity of at least ``threshold``.

    The join finds every pair of signatures within Hamming distance ``radius``. More distant pairs that share a
    key are considered up to ``reach``. With the defaults, the false negative rate for pairs exactly at the
    threshold is about 1 in 100,000.
    """

    threshold: float = 0.75
    shingle_words: int = 5
    chunks: int = 16
    chunk_symbols: int = 6
    chunk_errors: int = 1
    seed: int = 42

    def __post_init__(self):
        if not (
            0 < self.threshold <= 1 and 0 <= self.chunk_errors < self.chunk_symbols
        ):
            raise ValueError(
                "threshold must lie in (0, 1], and a chunk must have more symbols than errors."
            )

    @property
    def symbols(self) -> int:
        return self.chunks * self.chunk_symbols

    @property
    def radius(self) -> int:
        """The largest Hamming distance that guarantees a chunk with at most ``chunk_errors`` mismatches."""
        return self.chunks * (self.chunk_errors + 1) - 1

    @property
    def reach(self) -> int:
        """The Hamming distance cutoff, exceeded by at most five in a million pairs at the threshold."""
        n, p_match = self.symbols, self.threshold
        cdf = accumulate(
            math.comb(n, k) * (1 - p_match) ** k * p_match ** (n - k)
            for k in range(n + 1)
        )
        return max(self.radius, sum(probability < 1 - 5e-6 for probability in cdf))

    def shingle_sets(self, texts: pa.Array) -> list[np.ndarray]:
        """Return each text's distinct shingles as sorted 64-bit hashes.

        Texts with fewer than ``shingle_words`` words produce one shingle, and texts with no words produce none.
        """
        words = split_words(pc.ascii_lower(texts))
        counts = np.diff(words.bounds)
        padding = np.maximum(self.shingle_words - counts, 0) * (counts > 0)
        hashes = np.insert(words.hashes(), np.repeat(words.bounds[1:], padding), 0)
        shingles = window_hashes(hashes, self.shingle_words)
        bounds = segment_bounds(counts + padding)
        ends = np.maximum(bounds[1:] - self.shingle_words + 1, bounds[:-1])
        return [
            unique_counts(shingles[start:end])[0] for start, end in zip(bounds, ends)
        ]

    def signatures(self, sets: list[np.ndarray]) -> np.ndarray:
        """Return one row of one-byte symbols per set. The signature of an empty set is only a placeholder."""
        padded = [
            shingles if len(shingles) else np.zeros(1, np.uint64) for shingles in sets
        ]
        values = np.concatenate(padded).astype(np.uint32)
        starts = segment_bounds(list(map(len, padded)))[:-1]
        hash_params = (
            mix64(np.arange(self.symbols) + (self.seed << 32))
            .view(np.uint32)
            .reshape(-1, 2)
        )
        minima = [
            np.minimum.reduceat((values ^ salt) * (multiplier | 1), starts)
            for salt, multiplier in hash_params
        ]
        return mix64(np.column_stack(minima)).astype(np.uint8)

    def keys(self, signatures: np.ndarray) -> np.ndarray:
        """Return join keys per signature by hashing each chunk with every choice of mismatch positions masked."""
        terms = mix64(np.arange(self.symbols) << 8 | signatures).reshape(
            -1, self.chunks, self.chunk_symbols
        )
        masked_positions = np.array(
            list(combinations(range(self.chunk_symbols), self.chunk_errors)), int
        )
        keys = terms.sum(axis=2, keepdims=True) - terms[:, :, masked_positions].sum(
            axis=3
        )
        return keys.reshape(len(signatures), -1).view(np.int64)


@dataclass(frozen=True)
class BlockSizes:
    """Target block sizes for splitting a join key's nodes or a candidate cluster. Tasks compare pairs of blocks."""

    signatures: int = 1024
    sets: int = 256
    shingles: int = 1 << 20


def near_duplicate_groups(
    documents: DataFrame,
    minhash: MinHash = MinHash(),
    blocks: BlockSizes = BlockSizes(),
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` (the component's smallest id) and ``kept`` for each row.

    Full texts are ASCII-lowercased and split on ASCII whitespace. Texts that are null or have no words are
    never linked. Rows with a null ``doc_id`` are also never linked, and are kept with a null component.
    Rows that share an id are each compared using their own text. Other columns are ignored, and empty
    input produces empty output.
    """
    groups = _assign_components(documents, minhash, blocks)
    return groups.select(
        "doc_id",
        "n_shingles",
        "component_id",
        F.equal_null("doc_id", "component_id").alias("kept"),
    )


def drop_near_duplicates(
    documents: DataFrame, minhash: MinHash = MinHash()
) -> DataFrame:
    """Keep the row with the smallest id in each group, with all its columns. Repeated rows are deduplicated."""
    groups = _assign_components(documents, minhash, BlockSizes())
    is_duplicate = (F.col("doc_id") != F.col("component_id")) | (
        F.col("text_key") != F.col("component_key")
    )
    duplicates = prepare_lookup(
        groups.filter(is_duplicate).select("doc_id", "text_key").distinct()
    )
    keyed_df = documents.select(
        "doc_id", text_key().alias("text_key"), F.struct("*").alias("row")
    )
    return (
        keyed_df.join(duplicates, duplicates.columns, "anti")
        .dropDuplicates(duplicates.columns)
        .select("row.*")
    )


def hamming_clusters(nodes: DataFrame, minhash: MinHash, block_rows: int) -> DataFrame:
    """Return ``node`` and ``root`` for nodes whose ``signature`` is close to another's in Hamming distance."""

    def explode_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = minhash.keys(
                flatten_bytes(batch["signature"])[0].reshape(-1, minhash.symbols)
            )
            yield pa.record_batch(
                {"group": keys.ravel(), "node": np.repeat(batch["node"], keys.shape[1])}
            )

    def build_predicate(
        payloads: pa.Array, max_distance: int = minhash.reach
    ) -> PairPredicate:
        signatures = flatten_bytes(payloads)[0].reshape(-1, minhash.symbols)
        return (
            lambda left, right: (signatures[left] != signatures[right]).sum(
                axis=1, dtype=np.uint16
            )
            <= max_distance
        )

    signatures = nodes.select("node", "signature")
    keys = signatures.mapInArrow(explode_keys, "group BIGINT, node BIGINT")
    # Most keys belong to a single node, so filter those out before joining the signatures.
    shared_keys = prepare_lookup(
        keys.groupBy("group").count().filter(F.col("count") > 1)
    )
    members = materialize_frame(keys.join(shared_keys, "group")).join(
        signatures.toDF("node", "payload"), "node"
    )
    edges = link_within_groups(
        members.withColumn("blocks", F.ceil(F.col("count") / block_rows)),
        build_predicate,
    )
    return connected_components(edges)


def _assign_components(
    documents: DataFrame, minhash: MinHash, blocks: BlockSizes
) -> DataFrame:
    """Return each row's id, text key and shingle count, with the id and text key of its component's canonical row."""

    def compute_sketches(texts: pa.Array) -> tuple[list, list, list]:
        sets = minhash.shingle_sets(texts)
        digests = [xxhash.xxh3_128_digest(shingles) for shingles in sets]
        return (
            [len(shingles) for shingles in sets],
            digests,
            [row.tobytes() for row in minhash.signatures(sets)],
        )

    texts = documents.select("doc_id", "text", text_key().alias("text_key"))
    with_sketches = texts.withColumns(
        map_text_chunks(
            compute_sketches, "n_shingles BIGINT, digest BINARY, signature BINARY"
        )
    )
    sketches = materialize_frame(with_sketches.drop("text"))
    is_linkable = (F.col("n_shingles") > 0) & F.col("doc_id").isNotNull()
    first_row = F.min(F.struct("doc_id", "text_key", "n_shingles", "signature")).alias(
        "first"
    )
    distinct_sets = sketches.filter(is_linkable).groupBy("digest").agg(first_row)
    nodes = materialize_frame(
        distinct_sets.select(
            F.monotonically_increasing_id().alias("node"), "digest", "first.*"
        )
    )

    clusters = hamming_clusters(nodes, minhash, blocks.signatures)
    candidates = materialize_frame(
        clusters.join(nodes.drop("digest", "signature"), "node").withColumnRenamed(
            "root", "group"
        )
    )
    components = connected_components(
        _verify_candidates(texts, candidates, minhash, blocks)
    )

    linked = materialize_frame(components.join(candidates, "node"))
    row_key = F.struct("doc_id", "text_key")
    canonical_by_node = linked.join(
        prepare_lookup(linked.groupBy("root").agg(F.min(row_key).alias("leader"))),
        "root",
    )
    canonical_by_set = nodes.join(
        canonical_by_node.select("node", "leader"), "node", "left"
    )
    assigned = sketches.filter(is_linkable).join(
        canonical_by_set.select(
            "digest", F.coalesce("leader", row_key).alias("leader")
        ),
        "digest",
    )
    all_rows = assigned.unionByName(
        sketches.filter(~is_linkable).withColumn("leader", row_key)
    )
    component_cols = [
        F.col("leader.doc_id").alias("component_id"),
        F.col("leader.text_key").alias("component_key"),
    ]
    return all_rows.select("doc_id", "text_key", "n_shingles", *component_cols)


def _verify_candidates(
    texts: DataFrame, candidates: DataFrame, minhash: MinHash, blocks: BlockSizes
) -> DataFrame:
    """Reread the candidates' texts and link them by the Jaccard similarity of their full shingle sets."""

    def serialize_shingles(chunk: pa.Array) -> list[list[bytes]]:
        return [[hashes.tobytes() for hashes in minhash.shingle_sets(chunk)]]

    n_blocks = F.ceil(
        F.greatest(F.count("*") / blocks.sets, F.sum("n_shingles") / blocks.shingles)
    )
    lookup_df = prepare_lookup(
        candidates.join(
            prepare_lookup(candidates.groupBy("group").agg(n_blocks.alias("blocks"))),
            "group",
        )
    )
    members = texts.join(lookup_df, ["doc_id", "text_key"]).dropDuplicates(["node"])
    threshold = Fraction(minhash.threshold).limit_denominator(10_000)
    return link_within_groups(
        members.withColumns(map_text_chunks(serialize_shingles, "payload BINARY")),
        lambda payloads: _build_jaccard_predicate(payloads, threshold),
    )


def _build_jaccard_predicate(payloads: pa.Array, threshold: Fraction) -> PairPredicate:
    """Build a Jaccard predicate that uses a membership mask of the left set, for pairs sorted by left index."""
    data, byte_bounds = flatten_bytes(payloads)
    distinct_hashes, shingle_ids = np.unique(data.view(np.uint64), return_inverse=True)
    starts = byte_bounds[:-1] // 8
    sizes = np.diff(byte_bounds) // 8
    in_left_set = np.zeros(len(distinct_hashes), bool)

    def is_similar(left: np.ndarray, right: np.ndarray) -> np.ndarray:
        overlap = np.zeros(len(left), np.int64)
        runs = run_bounds(left)
        for start, end in zip(runs, runs[1:]):
            left_row = left[start]
            right_rows = right[start:end]
            left_shingles = shingle_ids[
                starts[left_row] : starts[left_row] + sizes[left_row]
            ]
            in_left_set[left_shingles] = True
            hits = in_left_set.take(
                shingle_ids.take(concat_ranges(starts[right_rows], sizes[right_rows]))
            )
            overlap[start:end] = np.add.reduceat(
                hits, segment_bounds(sizes[right_rows])[:-1], dtype=np.int64
            )
            in_left_set[left_shingles] = False
        return (
            overlap * threshold.denominator
            >= (sizes[left] + sizes[right] - overlap) * threshold.numerator
        )

    return is_similar
