"""Streaming ingestion of export lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from starsift.plans.ingest import last_lines
from starsift.session import cached
from starsift.sources import export
from starsift.sources.comments import Source
from starsift.sources.tables import MergedTable, Table
from starsift.streaming.job import StreamingJob


class ExportLoader(StreamingJob):
    """Upserts valid lines into ``comments`` by ``doc_id`` and writes rejected lines to ``quarantine`` exactly once."""

    def __init__(self, spark: SparkSession, source: Source, output: str):
        super().__init__(spark, source, output)
        self.comments = MergedTable(
            spark, self.folder("comments"), export.LOADED_SCHEMA, merge=last_lines
        )
        self.quarantine = Table(
            spark, self.folder("quarantine"), export.REJECTED_SCHEMA
        )

    def writer(self) -> DataStreamWriter:
        return export.stream_lines(self.spark, self.source).writeStream.foreachBatch(
            self.load_batch
        )

    def load_batch(self, lines: DataFrame, batch_id: int) -> None:
        with cached(export.parse_lines(lines)) as parsed:
            self.quarantine.append(export.select_rejected_lines(parsed), str(batch_id))
            self.comments.upsert(export.select_valid_comments(parsed), str(batch_id))
        self.quarantine.compact_if_due()

    def result(self) -> DataFrame:
        return self.comments.read()
