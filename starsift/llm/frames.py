"""DataFrame utilities shared by the corpus operators."""

from __future__ import annotations

import pickle
from collections.abc import Callable, Mapping, Sequence
from functools import reduce

import pyarrow as pa
from pyspark import Broadcast, cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from starsift.functions.draws import DEFAULT_SEED, hash_uniform
from starsift.llm.texts import CHUNK_BYTES, CHUNK_ROWS, chunks
from starsift.session import staged

# Up to about 50 MB, assuming a few numeric columns per row.
BROADCAST_ROWS = 500_000

_WHILE_SETTLING = {
    # Multi-step jobs would otherwise accumulate shuffle files until the next garbage collection.
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    # Keep text batches small, because several copies of each are held off-heap.
    "spark.sql.execution.arrow.maxBytesPerBatch": "8m",
}


def materialize_frame(df: DataFrame) -> DataFrame:
    """Write ``df`` to the shared directory, temporarily applying resource-saving defaults for unset configs."""
    conf = df.sparkSession.conf
    unset_keys = [key for key in _WHILE_SETTLING if conf.get(key, None) is None]
    for key in unset_keys:
        conf.set(key, _WHILE_SETTLING[key])
    try:
        return staged(df)
    finally:
        for key in unset_keys:
            conf.unset(key)


def prepare_lookup(df: DataFrame, entry_count: Column | None = None) -> DataFrame:
    """Materialize a lookup table of fixed-width rows for a join whose other side may be skewed.

    Small tables are broadcast. Large ones are reshuffled, which lets Spark split the skewed partition. It cannot
    do so when an aggregate feeds the join directly. For rows that hold an array, ``entry_count`` gives the number
    of entries that each row counts toward the broadcast limit.
    """
    lookup_df = materialize_frame(df)
    size = (
        lookup_df.count()
        if entry_count is None
        else lookup_df.agg(F.sum(entry_count)).first()[0] or 0
    )
    return F.broadcast(lookup_df) if size <= BROADCAST_ROWS else lookup_df


def approximate_sample(
    df: DataFrame, key: str, size: int, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Sample about ``size`` rows by a hash of ``key``, without a shuffle. Smaller inputs are returned in full."""
    return df.where(hash_uniform(key, seed) * df.count() < size)


def bounded_sample(
    df: DataFrame, key: str, size: int, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Sample at most ``size`` rows by a hash of ``key``, downsampling before the single-task limit."""
    return (
        approximate_sample(df, key, 2 * size, seed)
        .orderBy(hash_uniform(key, seed))
        .limit(size)
    )


def share(spark: SparkSession, bounded: object) -> Broadcast:
    """Broadcast an object together with its class definition. Each Python worker loads it once and caches it."""

    class CloudpickleWrapper:
        def __reduce__(self):
            return pickle.loads, (cloudpickle.dumps(bounded),)

    return spark.sparkContext.broadcast(CloudpickleWrapper())


def text_key() -> Column:
    """Return a hash of ``text`` that distinguishes rows with the same ``doc_id`` but different text."""
    return F.xxhash64("text")


def map_text_chunks(
    func: Callable[..., Sequence],
    schema: str,
    *extra_cols: Column | str,
    max_bytes: int = CHUNK_BYTES,
    max_rows: int = CHUNK_ROWS,
) -> dict[str, Column]:
    """Compute the columns of ``schema`` from ``text`` and ``extra_cols`` in one UDF, in size-limited chunks.

    ``func`` takes one Arrow array per input column and returns one sequence of values per output column.
    """
    struct_type = StructType.fromDDL(schema)
    arrow_type = to_arrow_type(struct_type)

    def compute_batch(texts: pa.Array, *extra_arrays: pa.Array) -> pa.Array:
        parts = [pa.array([], arrow_type)]
        for chunk in chunks(texts, max_bytes, max_rows):
            results = func(texts[chunk], *(array[chunk] for array in extra_arrays))
            columns = [
                pa.array(values, field.type)
                for values, field in zip(results, arrow_type, strict=True)
            ]
            parts.append(pa.StructArray.from_arrays(columns, type=arrow_type))
        return pa.concat_arrays(parts)

    result_col = F.arrow_udf(compute_batch, struct_type)("text", *extra_cols)
    return {name: result_col[name] for name in struct_type.names}


def unnest_row(nested_df: DataFrame, extra_cols: Mapping[str, Column]) -> DataFrame:
    """Flatten the ``row`` struct, which protects input columns from name collisions, and append ``extra_cols``."""
    fields = [
        name
        for name in nested_df.schema["row"].dataType.names
        if name.lower() not in extra_cols
    ]
    columns = {name: F.col("row")[name] for name in fields} | dict(extra_cols)
    return nested_df.select(*(column.alias(name) for name, column in columns.items()))


def union(dfs: Sequence[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, dfs)
