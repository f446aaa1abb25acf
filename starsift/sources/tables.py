"""Result tables with atomic overwrite and append on plain Parquet.

Every write goes to a new numbered folder and is committed once Spark writes its ``_SUCCESS`` marker::

    predictions/00000001-full/            full snapshot of the table
    predictions/00000002-part-7/          rows appended after the snapshot, here by batch 7
    predictions/_CURRENT                  JSON pointer to the latest ``full`` folder and the ``recent`` folders

Interrupted writes are therefore invisible to readers, replayed batches are detected, and nothing is deleted.
``_CURRENT`` points external readers to the current data and lets writers avoid listing every folder. If it is
missing, a directory listing is used as a fallback. Concurrent writers are not supported.
"""

from __future__ import annotations

import json
import logging
import re
from collections.abc import Callable, Mapping
from contextlib import suppress
from functools import reduce
from typing import NamedTuple

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from starsift.sources import files

log = logging.getLogger(__name__)

POINTER_FILE = "_CURRENT"
MAX_PARTS = 32

_RECENT_WRITES = 16
_BATCH_NAME = r"[\w.-]+"
_FOLDER_NAME = re.compile(rf"\d{{8}}-(full|part(-{_BATCH_NAME})?)")


class MissingTableError(FileNotFoundError):
    """Raised when no table has been written at a location."""


class _CommitPointer(NamedTuple):
    """The latest committed ``full`` folder and the most recent folders, the last of which may be uncommitted."""

    full: str | None
    recent: list[str]


class Table:
    """A result table. An optional ``schema`` declares its columns and lets it read as empty before the first write."""

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        schema: StructType | str | None = None,
        partition_by: str | None = None,
        write_options: Mapping[str, str] | None = None,
    ):
        self.spark = spark
        self.location = str(location)
        self.schema = schema
        self.partition_by = partition_by
        self.write_options = {
            **(write_options or {}),
            "mapreduce.fileoutputcommitter.marksuccessfuljobs": "true",
        }

    def replace(self, df: DataFrame) -> DataFrame:
        """Overwrite the table with ``df`` and return the stored rows."""
        return self.spark.read.schema(df.schema).parquet(self._write(df, "full"))

    def replace_with(self, write_fn: Callable[[str], None]) -> str:
        """Call ``write_fn`` to write files of any format to a new ``full`` folder, and return its path."""

        def write_with_success_marker(folder: str) -> None:
            write_fn(folder)
            files.write_text(self.spark, files.join(folder, "_SUCCESS"), "")

        return self._commit(write_with_success_marker, "full")

    def append(self, df: DataFrame, batch_name: str | None = None) -> None:
        """Append ``df``, skipping the write if ``batch_name`` is among the recent commits."""
        if batch_name is None:
            self._write(df, "part")
        elif not self.has_batch(batch_name):
            self._write(df, f"part-{batch_name}")

    def compact(self) -> None:
        """Rewrite the current rows as a single ``full`` folder that any Parquet reader can use."""
        self.replace(self.read())

    def compact_if_due(self, max_parts: int = MAX_PARTS) -> None:
        """Compact once more than ``max_parts`` batches have accumulated and the number of writes has doubled.

        This keeps the total compaction cost linear in the number of batches.
        """
        full, recent = self._pointer()
        snapshot_seq = _parse_sequence_number(full) if full else 0
        if recent and _parse_sequence_number(recent[-1]) - snapshot_seq > max(
            max_parts, snapshot_seq
        ):
            self.compact()

    def has_batch(self, batch_name: str) -> bool:
        return bool(self._batch_folders(batch_name))

    def read_batch(self, batch_name: str, schema: StructType) -> DataFrame:
        """Read a recent batch as it was appended, including any columns outside the table schema."""
        return self.spark.read.schema(schema).parquet(*self._batch_folders(batch_name))

    def folders(self) -> list[str]:
        """Return the folders containing the table's current rows, oldest first."""
        full, recent = self._pointer()
        names = (
            recent
            if full in recent or len(recent) < _RECENT_WRITES
            else self._listing()
        )
        return [
            files.join(self.location, name)
            for name in names
            if name >= (full or "") and self._is_complete(name)
        ]

    def is_compact(self) -> bool:
        """Return whether the table is a single ``full`` folder with no later appends."""
        return [folder.endswith("-full") for folder in self.folders()] == [True]

    def partitions(self) -> set[str]:
        """Return the partition values, parsed from the partition folder names."""
        listings = (
            files.matching(self.spark, folder, f"{self.partition_by}=*")
            for folder in self.folders()
        )
        return {name.partition("=")[2] for listing in listings for name in listing}

    def read(self) -> DataFrame:
        folders = self.folders()
        if not folders and self.schema is None:
            raise MissingTableError(f"No table has been written at {self.location}")
        if not folders:
            return self.spark.read.schema(self.schema).parquet()
        if self.partition_by:
            reader = (
                self.spark.read
                if self.schema is None
                else self.spark.read.schema(self.schema)
            )
            return reduce(DataFrame.unionByName, map(reader.parquet, folders))
        # Infer types from the files, because IDs may be integers or strings.
        stored_df = self.spark.read.parquet(*folders)
        declared_schema = (
            StructType.fromDDL(self.schema)
            if isinstance(self.schema, str)
            else self.schema
        )
        return (
            stored_df.select(*declared_schema.names) if declared_schema else stored_df
        )

    def _batch_folders(self, batch_name: str) -> list[str]:
        if not re.fullmatch(_BATCH_NAME, batch_name):
            raise ValueError(
                f"A batch name may hold only letters, digits, '_', '.' and '-': {batch_name!r}"
            )
        matches = (
            name
            for name in self._pointer().recent
            if _parse_suffix(name) == f"part-{batch_name}"
        )
        return [
            files.join(self.location, name)
            for name in matches
            if self._is_complete(name)
        ]

    def _is_complete(self, name: str) -> bool:
        return files.is_file(self.spark, files.join(self.location, name, "_SUCCESS"))

    def _listing(self) -> list[str]:
        return list(
            filter(
                _FOLDER_NAME.fullmatch,
                files.matching(self.spark, self.location, "????????-*"),
            )
        )

    def _pointer(self) -> _CommitPointer:
        location = files.join(self.location, POINTER_FILE)
        stored_pointer = None
        if files.is_file(self.spark, location):
            # An interrupted write may have left the file truncated.
            with suppress(json.JSONDecodeError, Py4JJavaError):
                stored_pointer = _CommitPointer(
                    **json.loads(files.read_text(self.spark, location))
                )
        full, names = stored_pointer or (None, self._listing())
        newer_snapshots = (
            name
            for name in reversed(names)
            if name > (full or "") and _parse_suffix(name) == "full"
        )
        return _CommitPointer(
            next(filter(self._is_complete, newer_snapshots), full),
            names[-_RECENT_WRITES:],
        )

    def _note(self, pointer: _CommitPointer) -> None:
        files.write_text(
            self.spark,
            files.join(self.location, POINTER_FILE),
            json.dumps(pointer._asdict()),
        )

    def _write(self, df: DataFrame, suffix: str) -> str:
        writer = df.write.options(**self.write_options)
        return self._commit(
            lambda folder: writer.parquet(folder, partitionBy=self.partition_by), suffix
        )

    def _commit(self, write_fn: Callable[[str], None], suffix: str) -> str:
        full, recent = self._pointer()
        name = f"{1 + max(map(_parse_sequence_number, recent), default=0):08d}-{suffix}"
        committed = recent if recent and self._is_complete(recent[-1]) else recent[:-1]
        recent = [*committed, name][-_RECENT_WRITES:]
        folder = files.join(self.location, name)
        self._note(_CommitPointer(full, recent))
        write_fn(folder)
        if suffix == "full":
            self._note(_CommitPointer(name, recent))
            log.info("The current contents of %s are in %s", self.location, folder)
        return folder


class MergedTable(Table):
    """A merge-on-read table with one row per key, where an upsert only needs to write the incoming batch.

    ``merge`` reduces rows to one per key, such as the latest row or the sum, and must be order-independent.
    It is applied on read, and the merged rows are materialised on compaction.
    """

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        schema: StructType | str,
        merge: Callable[[DataFrame], DataFrame],
        max_parts: int = MAX_PARTS,
    ):
        super().__init__(spark, location, schema)
        self.merge = merge
        self.max_parts = max_parts

    def upsert(self, df: DataFrame, batch_name: str | None = None) -> None:
        self.append(df, batch_name)
        self.compact_if_due(self.max_parts)

    def read(self) -> DataFrame:
        return super().read() if self.is_compact() else self.merge(super().read())


def _parse_sequence_number(name: str) -> int:
    return int(name.partition("-")[0])


def _parse_suffix(name: str) -> str:
    return name.partition("-")[2]
