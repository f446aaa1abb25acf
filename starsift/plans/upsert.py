"""Incremental upserts into a predictions table as comments are added and updated."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starsift.classifiers import Model
from starsift.operators.ranking import latest_per_key
from starsift.plans.scoring import score
from starsift.session import cached
from starsift.sources import files
from starsift.sources.models import pin_model
from starsift.sources.tables import MergedTable

PREDICTION_SCHEMA = (
    "doc_id BIGINT, revision INT, product_id BIGINT, margin DOUBLE, prediction DOUBLE"
)
PREDICTION_COLUMNS = ("doc_id", "revision", "product_id", "margin", "prediction")

_REVISIONS_PER_BLOCK = 4096


class CurrentPredictions:
    """The prediction for the latest revision of each comment, stored in ``predictions`` under ``output``.

    Merging a feed scores and writes only that feed. The model and its IDF are pinned alongside the table,
    so a prediction does not depend on which feed contained the comment. IDs may be integers or strings.
    """

    def __init__(self, spark: SparkSession, output: str, model: Model):
        self.model = pin_model(spark, model, output)
        schema = f"{PREDICTION_SCHEMA}, from_feed BOOLEAN"
        self.table = MergedTable(
            spark,
            files.join(output, "predictions"),
            schema,
            merge=_get_latest_predictions,
        )

    def start_from(self, comments: DataFrame) -> None:
        """Overwrite the table with predictions for an initial snapshot of comments, stored as revision 0."""
        self.table.replace(
            self._score(comments.withColumn("revision", F.lit(0)), from_feed=False)
        )

    def merge(self, feed: DataFrame) -> None:
        """Score and upsert a change feed. On equal revisions, feed rows take precedence over the snapshot.

        Conflicts are resolved by revision, so merges are idempotent and order-independent.
        """
        self.table.upsert(_get_latest_predictions(self._score(feed, from_feed=True)))

    def read(self) -> DataFrame:
        return self.table.read().select(*PREDICTION_COLUMNS)

    def _score(self, comments: DataFrame, from_feed: bool) -> DataFrame:
        return score(comments, self.model, PREDICTION_COLUMNS).withColumn(
            "from_feed", F.lit(from_feed)
        )


class PredictionHistory(CurrentPredictions):
    """Also stores the prediction for every revision in ``history``, to handle late-arriving revisions."""

    def __init__(self, spark: SparkSession, output: str, model: Model):
        super().__init__(spark, output, model)
        schema = "doc_id BIGINT, revision INT, prediction DOUBLE, from_feed BOOLEAN"
        self.history = MergedTable(
            spark, files.join(output, "history"), schema, merge=_deduplicate_revisions
        )

    def start_from(self, comments: DataFrame) -> None:
        super().start_from(comments)
        self.history.replace(
            self.table.read().select("doc_id", "revision", "prediction", "from_feed")
        )

    def merge(self, feed: DataFrame) -> None:
        with cached(self._score(feed, from_feed=True)) as scored:
            self.table.upsert(_get_latest_predictions(scored))
            self.history.upsert(_deduplicate_revisions(scored))

    def runs(self) -> DataFrame:
        """Return SCD Type 2 history: one row per comment and run of revisions with the same prediction.

        ``is_current`` marks each comment's latest run.
        """
        revisions = self.history.read().withColumn("first_revision", F.col("revision"))
        # Merge runs within blocks first to limit skew, so one task does not sort all of a hot key's revisions.
        block = F.floor(F.col("first_revision") / _REVISIONS_PER_BLOCK)
        runs = _merge_adjacent_runs(
            _merge_adjacent_runs(
                revisions.withColumnRenamed("revision", "last_revision"), block
            ),
            F.lit(0),
        )
        latest_revision = F.max("last_revision").over(Window.partitionBy("doc_id"))
        return runs.withColumn("is_current", F.col("last_revision") == latest_revision)


def _deduplicate_revisions(predictions: DataFrame) -> DataFrame:
    preferred_prediction = F.max_by("prediction", "from_feed").alias("prediction")
    return predictions.groupBy("doc_id", "revision").agg(
        preferred_prediction, F.max("from_feed").alias("from_feed")
    )


def _merge_adjacent_runs(runs: DataFrame, block: Column) -> DataFrame:
    """Merge adjacent runs with the same prediction per comment and block (gaps and islands)."""
    revision_window = Window.partitionBy("doc_id", "block").orderBy("first_revision")
    return (
        runs.withColumn("block", block)
        .withColumn(
            "changed", F.col("prediction") != F.lag("prediction").over(revision_window)
        )
        .withColumn("run", F.count_if("changed").over(revision_window))
        .groupBy("doc_id", "block", "run", "prediction")
        .agg(
            F.min("first_revision").alias("first_revision"),
            F.max("last_revision").alias("last_revision"),
        )
        .select("doc_id", "first_revision", "last_revision", "prediction")
    )


def _get_latest_predictions(predictions: DataFrame) -> DataFrame:
    return latest_per_key(predictions, "doc_id", ["revision", "from_feed"])
