"""Spark session setup and helpers for staging and caching intermediate results."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import TypeVar

import pyarrow as pa
from pyspark import StorageLevel, inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from starsift.sources import files

Item = TypeVar("Item")
Result = TypeVar("Result")

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"
# StorageLevel name. With NONE, jobs recompute hashes instead of caching, for clusters with limited local disk.
CACHE_LEVEL_SETTING = "spark.starsift.cacheLevel"
# Target partition count for comments before hashing, for inputs with fewer splits than there are cores.
SCAN_PARTITIONS_SETTING = "spark.starsift.scanPartitions"

SESSION_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    # Training runs many short, similar queries. These settings let them reuse generated code and start faster.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Streams accept arbitrarily late data, so state grows with the number of keys and should be stored on disk.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def build_session(app_name: str = "starsift") -> SparkSession:
    """Return the active session or create one. The master and resource settings come from ``spark-submit``."""
    return (
        SparkSession.getActiveSession()
        or SparkSession.builder.appName(app_name)
        .config(map=SESSION_SETTINGS)
        .getOrCreate()
    )


def shared_folder(spark: SparkSession) -> str:
    """Return the folder accessible to all executors, as configured by ``spark.checkpoint.dir``."""
    sc = spark.sparkContext
    folder = spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    if folder:
        return folder
    if not sc.master.startswith("local"):
        raise RuntimeError(
            f"Set {SHARED_FOLDER_SETTING} to a folder that all executors can reach."
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="starsift-"))
    return sc.getCheckpointDir()


def create_work_folder(spark: SparkSession, purpose: str) -> str:
    """Create a temporary folder under the shared folder. It is deleted when the application exits."""
    folder = files.join(shared_folder(spark), f"starsift-{purpose}-{uuid.uuid4().hex}")
    files.make_temporary_folder(spark, folder)
    return folder


def create_small_dataframe(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a DataFrame of settings or model parameters via Arrow, so that no Python workers are needed."""
    spark_schema = StructType.fromDDL(schema)
    records = [dict(zip(spark_schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(spark_schema)), spark_schema
    )


def staged(frame: DataFrame) -> DataFrame:
    """Materialize ``frame`` as Parquet in the shared folder, so that executor loss cannot change its contents."""
    spark = frame.sparkSession
    staging_path = files.join(create_work_folder(spark, "stage"), "rows")
    frame.write.parquet(staging_path)
    return spark.read.schema(frame.schema).parquet(staging_path)


@contextmanager
def cached(frame: DataFrame) -> Iterator[DataFrame]:
    """Persist ``frame`` for the duration of a ``with`` block. Lost partitions are recomputed."""
    level = getattr(
        StorageLevel,
        frame.sparkSession.conf.get(CACHE_LEVEL_SETTING, "MEMORY_AND_DISK_DESER"),
    )
    if level == StorageLevel.NONE or frame.storageLevel != StorageLevel.NONE:
        yield frame
        return
    frame.persist(level)
    try:
        yield frame
    finally:
        frame.unpersist()


def run_concurrently(
    spark: SparkSession,
    job: Callable[[Item], Result],
    items: Iterable[Item],
    max_workers: int = 4,
) -> list[Result]:
    """Run independent Spark jobs in a thread pool to use cores that a single job would leave idle."""
    with ThreadPoolExecutor(max_workers) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(job), item) for item in items
        ]
        return [future.result() for future in futures]
