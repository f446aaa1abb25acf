"""Base class for streaming jobs, which store their tables and checkpoint in one output folder."""

from __future__ import annotations

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from starsift.sources import files
from starsift.sources.comments import Source
from starsift.sources.models import PINNED_MODEL_FOLDER


class StreamingJob(ABC):
    """A streaming job that can be stopped at any time and restarted with the same ``output``.

    Spark replays the interrupted batch on restart. Every job handles replays idempotently, so no row is lost
    or counted twice. Jobs do not use watermarks, because late data is always accepted.
    """

    def __init__(self, spark: SparkSession, source: Source, output: str):
        self.spark = spark
        self.source = source
        self.output = str(output)

    def start(self, interval: str | None = None) -> StreamingQuery:
        """Trigger a batch every ``interval`` (e.g. ``"1 minute"``). If omitted, process available data and stop."""
        self._require_checkpoint_of_results()
        trigger = {"processingTime": interval} if interval else {"availableNow": True}
        return (
            self.writer()
            .option("checkpointLocation", self.folder("checkpoint"))
            .trigger(**trigger)
            .start()
        )

    def catch_up(self) -> DataFrame:
        """Process all available data and return the result."""
        self.start().awaitTermination()
        return self.result()

    def folder(self, name: str) -> str:
        return files.join(self.output, name)

    def _require_checkpoint_of_results(self) -> None:
        """Raise if results have no checkpoint, as batch IDs would reset and new batches would look like replays."""
        if files.matching(self.spark, self.output, "checkpoint/offsets/*"):
            return
        success_markers = files.matching(self.spark, self.output, "*/*/_SUCCESS")
        if any(
            not marker.startswith(PINNED_MODEL_FOLDER) for marker in success_markers
        ):
            raise ValueError(
                f"{self.output} holds results but no checkpoint; start the job on a new folder."
            )

    @abstractmethod
    def writer(self) -> DataStreamWriter:
        """Build the stream and configure its sink."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the stored result of all committed batches."""
