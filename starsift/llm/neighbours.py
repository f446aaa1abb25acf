"""Cosine nearest-neighbour search using multi-index hashing (Norouzi, Punjani and Fleet, 2012).

Iterative quantization (Gong and Lazebnik, 2011) learns a rotation, and the signs of each rotated vector form a
64-bit code. Codes are split into substrings, which are indexed separately. Any code within a Hamming radius of
the query must closely match it in at least one substring, so probing nearby substrings retrieves every such
code. The candidates are then ranked by exact cosine similarity.

Vectors are partitioned into shards and queries into blocks, both of bounded size. Each task indexes one shard
and searches it for one query block, so the full dataset is never collected or broadcast.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starsift.llm.arrays import segment_bounds, concat_ranges, unique_counts
from starsift.llm.frames import bounded_sample, materialize_frame, union
from starsift.operators.ranking import top_per_group

CODE_BITS = 64
SHARD_ROWS = 1 << 13
BLOCK_ROWS = 1 << 12

# Sized so that each substring has about as many possible values as a shard has rows.
_SUBSTRING_BITS = (13, 13, 13, 13, 12)
_ROTATION_ROUNDS = 20
_RADIUS_TRIALS = 500
_PAIRS = "query_id BIGINT, vec_id BIGINT, score DOUBLE"

# Takes a shard's vectors and returns a function that maps a query vector to candidate row indices.
CandidateGenerator = Callable[[np.ndarray], Callable[[np.ndarray], np.ndarray]]


def prepare_vectors(embeddings: DataFrame) -> DataFrame:
    """Return valid, deduplicated ``vec_id`` and ``embedding`` rows, materialized to shared storage.

    Drops rows with a null id and vectors that are null, empty or all zero, contain a null or non-finite value,
    or differ from the most common dimension. For duplicate ids, keeps the lexicographically smallest vector.
    """
    is_finite = F.forall(
        "embedding", lambda value: F.coalesce(F.abs(value) < math.inf, F.lit(False))
    )
    is_valid = (
        F.col("vec_id").isNotNull()
        & is_finite
        & F.exists("embedding", lambda value: value != 0)
    )
    by_id = embeddings.filter(is_valid).groupBy(
        F.col("vec_id").cast("long").alias("vec_id")
    )
    vectors = materialize_frame(by_id.agg(F.min("embedding").alias("embedding")))
    dimensions = vectors.agg(F.mode(F.size("embedding"), deterministic=True)).first()[0]
    return vectors.filter(F.size("embedding") == F.lit(dimensions))


@dataclass(frozen=True)
class Codebook:
    """Encodes vectors as binary codes. ``radius`` is the Hamming radius needed to reach the target recall."""

    centre: np.ndarray
    projection: np.ndarray
    radius: int

    def encode(self, vectors: np.ndarray) -> np.ndarray:
        signs = (_l2_normalize(vectors) - self.centre) @ self.projection > 0
        return np.packbits(signs, axis=1).view(np.uint64).ravel()


def fit_codebook(
    vectors: DataFrame,
    k: int = 5,
    recall: float = 0.98,
    sample_rows: int = 10_000,
    seed: int = 42,
) -> Codebook:
    """Fit the rotation and Hamming radius on at most ``sample_rows`` prepared vectors.

    Neighbours are closer in the full table than in a sample, so the radius tends to be an overestimate.
    """
    sample = bounded_sample(vectors, "vec_id", sample_rows, seed).toArrow()
    if not len(sample):
        return Codebook(np.zeros(0), np.zeros((0, CODE_BITS)), CODE_BITS)
    normalized = _l2_normalize(_to_scaled_matrix(sample))
    rng = np.random.default_rng(seed)
    centre = normalized.mean(axis=0)
    centred = normalized - centre
    pca_axes = np.linalg.eigh(centred.T @ centred)[1][:, -CODE_BITS:]
    # Use multiple rotations when the vectors have fewer than CODE_BITS dimensions.
    rotations = [
        _fit_rotation(centred @ pca_axes, rng)
        for _ in range(math.ceil(CODE_BITS / pca_axes.shape[1]))
    ]
    codebook = Codebook(
        centre, (pca_axes @ np.hstack(rotations))[:, :CODE_BITS], CODE_BITS
    )

    codes, distances = codebook.encode(normalized), []
    for trial in range(min(_RADIUS_TRIALS, len(normalized))):
        nearest = np.argsort(normalized @ normalized[trial])[-k - 1 : -1]
        distances.extend(np.bitwise_count(codes[nearest] ^ codes[trial]))
    radius = np.quantile(distances, recall, method="higher") if distances else CODE_BITS
    return Codebook(centre, codebook.projection, int(radius))


def nearest_neighbours(
    vectors: DataFrame, queries: DataFrame, codebook: Codebook, k: int = 5
) -> DataFrame:
    """Return ``query_id``, ``rank``, ``vec_id`` and exact cosine ``score`` for each query's top ``k`` candidates.

    Both inputs must come from ``prepare_vectors``, which removes nulls, duplicate ids and extra columns.
    Self-matches are excluded, and ties are broken by ascending id. Queries with fewer than ``k`` results are
    retried at about twice the radius, so they only return fewer if the table is too small. Empty inputs
    return no rows.
    """
    radius, completed = codebook.radius, []
    while True:
        matches = materialize_frame(
            _search(vectors, queries, k, _radius_candidates(codebook, radius))
        )
        pending = queries.join(
            matches.filter(F.col("rank") == k).select("query_id").toDF("vec_id"),
            "vec_id",
            "anti",
        )
        if radius >= CODE_BITS or (queries := materialize_frame(pending)).isEmpty():
            return union([*completed, matches])
        completed.append(
            matches.join(queries.select("vec_id").toDF("query_id"), "query_id", "anti")
        )
        radius = 2 * radius + 1


def exact_neighbours(vectors: DataFrame, queries: DataFrame, k: int = 5) -> DataFrame:
    """Find the exact ``k`` nearest neighbours by brute force, as ground truth for evaluating the index."""
    return _search(
        vectors, queries, k, lambda shard: lambda query: np.arange(len(shard))
    )


def measure_recall(approximate: DataFrame, exact: DataFrame) -> float | None:
    """Return the fraction of exact neighbours that were retrieved, or None if ``exact`` is empty."""
    hits = exact.join(
        approximate.select("query_id", "vec_id", F.lit(1).alias("hit")),
        ["query_id", "vec_id"],
        "left",
    )
    return hits.agg(F.avg(F.coalesce("hit", F.lit(0)))).first()[0]


class MultiIndex:
    """A Hamming-distance index with one hash table per code substring, stored contiguously."""

    def __init__(self, codes: np.ndarray, radius: int):
        self.codes, self.radius = codes, radius
        self.shifts = segment_bounds(_SUBSTRING_BITS)[:-1].astype(np.uint64)
        self.sizes = 1 << np.array(_SUBSTRING_BITS)
        self.first_slots = np.arange(len(self.sizes)) * self.sizes.max()
        slots = self._slots(codes[:, None]).ravel()
        self.rows = np.argsort(slots) // len(self.sizes)
        self.counts = np.bincount(
            slots, minlength=self.first_slots[-1] + self.sizes[-1]
        )
        self.starts = segment_bounds(self.counts)

        # Pigeonhole principle: if every substring exceeded its limit, the total distance would exceed the radius.
        limits = [
            (radius - table) // len(self.sizes) for table in range(len(self.sizes))
        ]
        flips = [
            np.flatnonzero(np.bitwise_count(np.arange(size)) <= limit)
            for size, limit in zip(self.sizes, limits)
        ]
        self.flips = np.concatenate(flips)
        self.n_flips = [len(masks) for masks in flips]

    def within_radius(self, code: np.uint64) -> np.ndarray:
        """Return the indices of all rows within the Hamming radius of ``code``, in ascending order."""
        probes = np.repeat(self._slots(code), self.n_flips) ^ self.flips
        rows = self.rows[concat_ranges(self.starts[probes], self.counts[probes])]
        return unique_counts(
            rows[np.bitwise_count(self.codes[rows] ^ code) <= self.radius]
        )[0]

    def _slots(self, codes: np.ndarray) -> np.ndarray:
        return self.first_slots + (
            (codes >> self.shifts).astype(np.int64) & (self.sizes - 1)
        )


def _radius_candidates(codebook: Codebook, radius: int) -> CandidateGenerator:
    def index_shard(shard: np.ndarray):
        index = MultiIndex(codebook.encode(shard), radius)
        return lambda query: index.within_radius(codebook.encode(query[None])[0])

    return index_shard


def _search(
    vectors: DataFrame,
    queries: DataFrame,
    k: int,
    candidate_generator: CandidateGenerator,
) -> DataFrame:
    def search_shard(shard: pa.Table, block: pa.Table) -> pa.Table:
        query_ids, vec_ids, scores = [], [], []
        if len(shard) and len(block):
            ids = shard["vec_id"].to_numpy()
            matrix = _to_scaled_matrix(shard)
            norms = np.sqrt((matrix * matrix).sum(axis=1))
            get_candidates = candidate_generator(matrix)
            for query_id, query in zip(
                block["vec_id"].to_numpy(), _to_scaled_matrix(block)
            ):
                rows = get_candidates(query)
                rows = rows[ids[rows] != query_id]
                # Unlike a matrix product, this uses a fixed summation order, so identical vectors tie exactly.
                cosines = (matrix[rows] * query).sum(axis=1) / (
                    norms[rows] * np.sqrt((query * query).sum())
                )
                top_k = _top_k_indices(cosines, ids[rows], k)
                query_ids.extend([query_id] * len(top_k))
                vec_ids.extend(ids[rows[top_k]])
                scores.extend(cosines[top_k])
        columns = [
            np.array(query_ids, np.int64),
            np.array(vec_ids, np.int64),
            np.array(scores, float),
        ]
        return pa.table(columns, ["query_id", "vec_id", "score"])

    n_shards = vectors.count() // SHARD_ROWS + 1
    n_blocks = queries.count() // BLOCK_ROWS + 1
    shards = _replicate_for_block_join(
        vectors, "shard", n_shards, "block", n_blocks
    ).groupBy("shard", "block")
    blocks = _replicate_for_block_join(
        queries, "block", n_blocks, "shard", n_shards
    ).groupBy("shard", "block")
    pairs = shards.cogroup(blocks).applyInArrow(search_shard, _PAIRS)
    ranked = top_per_group(
        pairs, "query_id", [F.desc("score"), F.asc("vec_id")], k, "rank"
    )
    return ranked.select("query_id", "rank", "vec_id", "score")


def _replicate_for_block_join(
    df: DataFrame, own_col: str, n_own: int, other_col: str, n_other: int
) -> DataFrame:
    """Hash each row into one of ``n_own`` buckets and replicate it for every bucket on the other join side."""
    # The aliases avoid ambiguous self-join columns when queries and vectors come from the same table.
    return df.select(
        F.col("vec_id").alias("vec_id"),
        F.col("embedding").alias("embedding"),
        F.pmod(F.hash("vec_id", F.lit(own_col)), F.lit(n_own)).alias(own_col),
        F.explode(F.sequence(F.lit(0), F.lit(n_other - 1))).alias(other_col),
    )


def _top_k_indices(scores: np.ndarray, ids: np.ndarray, k: int) -> np.ndarray:
    cutoff = np.partition(scores, -k)[-k] if len(scores) > k else -np.inf
    candidates = np.flatnonzero(scores >= cutoff)
    return candidates[np.lexsort((ids[candidates], -scores[candidates]))[:k]]


def _fit_rotation(points: np.ndarray, rng: np.random.Generator) -> np.ndarray:
    """Fit a rotation by iterative quantization, alternating binarization and orthogonal Procrustes updates."""
    rotation = np.linalg.qr(rng.standard_normal((points.shape[1],) * 2))[0]
    for _ in range(_ROTATION_ROUNDS):
        u, _, vt = np.linalg.svd(points.T @ np.sign(points @ rotation))
        rotation = u @ vt
    return rotation


def _to_scaled_matrix(table: pa.Table) -> np.ndarray:
    """Return a float64 matrix with each vector scaled by a power of two to avoid overflow or underflow when squared."""
    matrix = (
        table["embedding"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .astype(float)
        .reshape(len(table), -1)
    )
    return np.ldexp(matrix, -np.frexp(np.abs(matrix).max(axis=1, keepdims=True))[1])


def _l2_normalize(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
