"""Incremental training on a stream of labelled comments."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from starsift.classifiers import NaiveBayes
from starsift.operators import labels
from starsift.plans.incremental import merge_batch
from starsift.session import cached
from starsift.sources import export
from starsift.sources.comments import COMMENT_SCHEMA, LABEL, Source, repartition_scan
from starsift.sources.models import read_model_rows, naive_bayes_parameters
from starsift.sources.tables import Table
from starsift.streaming.changes import latest_changes
from starsift.streaming.job import StreamingJob


class NaiveBayesTrainer(StreamingJob):
    """Merges every batch into the saved ``model``, which scoring jobs can load at any time.

    The only state is the model's bucket counts, so state size does not grow with the stream.
    """

    def __init__(
        self,
        spark: SparkSession,
        source: Source,
        output: str,
        classifier: NaiveBayes = NaiveBayes(),
    ):
        super().__init__(spark, source, output)
        self.classifier = classifier

    def writer(self) -> DataStreamWriter:
        return self.source.stream(
            self.spark, COMMENT_SCHEMA, LABEL
        ).writeStream.foreachBatch(self.learn)

    def learn(self, comments: DataFrame, batch_id: int) -> None:
        examples = labels.labelled(repartition_scan(comments))
        merge_batch(
            examples,
            str(batch_id),
            self.folder("model"),
            self.classifier,
            in_order=True,
        )

    def result(self) -> DataFrame:
        return naive_bayes_parameters(read_model_rows(self.spark, self.folder("model")))


class ExportTrainer(NaiveBayesTrainer):
    """Trains directly on raw export lines and writes rejected lines to ``quarantine`` exactly once.

    Only the latest valid line for each comment is used. That line is kept in keyed state so that its
    contribution to the model can be retracted when a later line supersedes it.
    """

    def __init__(
        self,
        spark: SparkSession,
        source: Source,
        output: str,
        classifier: NaiveBayes = NaiveBayes(),
    ):
        super().__init__(spark, source, output, classifier)
        self.quarantine = Table(
            spark, self.folder("quarantine"), export.REJECTED_SCHEMA
        )

    def writer(self) -> DataStreamWriter:
        parsed = export.parse_lines(export.stream_lines(self.spark, self.source))
        changes = latest_changes(
            export.select_valid_comments(parsed), "doc_id", "line_id"
        )
        changes_and_rejects = changes.unionByName(
            export.select_rejected_lines(parsed), allowMissingColumns=True
        )
        return changes_and_rejects.writeStream.outputMode("update").foreachBatch(
            self.correct
        )

    def correct(self, changes_and_rejects: DataFrame, batch_id: int) -> None:
        with cached(changes_and_rejects) as batch:
            # Force evaluation even on replay, or the batch's lines would be missing from the state store.
            batch.count()
            self.quarantine.append(export.select_rejected_lines(batch), str(batch_id))
            has_valid_label = F.col("label").isin(*labels.BINARY_LABELS)
            added, retracted = (
                batch.select(f"{column}.*").filter(has_valid_label)
                for column in ("row", "replaced")
            )
            merge_batch(
                added,
                str(batch_id),
                self.folder("model"),
                self.classifier,
                retracted,
                in_order=True,
            )
        self.quarantine.compact_if_due()
