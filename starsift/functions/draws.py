"""Deterministic pseudorandom values derived from a seed and a row key, unaffected by partitioning or retries."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

DEFAULT_SEED = 42


def seeded_digest(key: Column | str, seed: int = DEFAULT_SEED) -> Column:
    """Return the MD5 hex digest of ``"<seed>:<key>"``, for use as a pseudorandom sort key."""
    key = (F.col(key) if isinstance(key, str) else key).cast("string")
    key = F.coalesce(
        key, F.raise_error("Rows without an id cannot be split or balanced repeatably.")
    )
    return F.md5(F.concat(F.lit(f"{seed}:"), key))


def hash_randint(
    key: Column | str, upper_bound: int, seed: int = DEFAULT_SEED
) -> Column:
    """Return an integer in ``[0, upper_bound)`` derived from the first 32 bits of the digest."""
    return (
        F.conv(F.substring(seeded_digest(key, seed), 1, 8), 16, 10).cast("long")
        % upper_bound
    )


def hash_uniform(key: Column | str, seed: int = DEFAULT_SEED) -> Column:
    """Return a uniform value in [0, 1) that is independent of ``hash_randint``."""
    return F.shiftrightunsigned(F.xxhash64(F.lit(seed), key), 11) / float(1 << 53)
