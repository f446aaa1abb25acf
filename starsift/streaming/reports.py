"""Streaming reports over comments, with running counts kept in Spark's state store."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from starsift.classifiers import Model
from starsift.operators import labels, metrics, words
from starsift.plans.scoring import score
from starsift.sources.comments import COMMENT_SCHEMA, WORDS_SCHEMA, Source
from starsift.sources.models import pin_model
from starsift.sources.tables import Table
from starsift.streaming.job import StreamingJob


class WordReport(StreamingJob):
    """Refreshes the ``report`` of the ``k`` most frequent words after each batch.

    Counts only increase, so a word can enter the top ``k`` only in a batch that contains it. Each report is
    computed from the previous report and the updated counts, which avoids re-ranking the whole vocabulary.
    """

    def __init__(
        self,
        spark: SparkSession,
        source: Source,
        output: str,
        k: int = words.DEFAULT_REPORT_SIZE,
    ):
        super().__init__(spark, source, output)
        self.k = k
        self.report = Table(
            spark, self.folder("report"), "word STRING, n BIGINT, word_rank INT"
        )

    def writer(self) -> DataStreamWriter:
        counts = words.count_words(self.source.stream(self.spark, WORDS_SCHEMA))
        return counts.writeStream.outputMode("update").foreachBatch(self.refresh)

    def refresh(self, changed_counts: DataFrame, batch_id: int) -> None:
        candidates = words.top_words(changed_counts, self.k).unionByName(
            self.report.read()
        )
        self.report.replace(
            words.top_words(
                candidates.groupBy("word").agg(F.max("n").alias("n")), self.k
            )
        )

    def result(self) -> DataFrame:
        return self.report.read()


class DailyAccuracy(StreamingJob):
    """Tracks a model's accuracy per ``posted_day``. Late-arriving comments update the day they were posted on."""

    def __init__(self, spark: SparkSession, source: Source, output: str, model: Model):
        super().__init__(spark, source, output)
        self.model = pin_model(spark, model, output)
        schema = "posted_day DATE, n_comments BIGINT, n_correct BIGINT, accuracy DOUBLE"
        self.days = Table(spark, self.folder("days"), schema)

    def writer(self) -> DataStreamWriter:
        examples = labels.labelled(
            self.source.stream(
                self.spark, COMMENT_SCHEMA, needs=["classify", "posted_at"]
            )
        )
        dated = examples.filter(F.col("posted_at").isNotNull()).withColumn(
            "posted_day", F.to_date("posted_at")
        )
        daily_accuracy = metrics.accuracy(
            score(dated, self.model, ["posted_day", "label", "prediction"]),
            "posted_day",
        )
        daily_accuracy = daily_accuracy.select(
            "posted_day", F.col("n_test").alias("n_comments"), "n_correct", "accuracy"
        )
        return daily_accuracy.writeStream.outputMode("complete").foreachBatch(
            self.refresh
        )

    def refresh(self, daily_accuracy: DataFrame, batch_id: int) -> None:
        self.days.replace(daily_accuracy)

    def result(self) -> DataFrame:
        return self.days.read()
