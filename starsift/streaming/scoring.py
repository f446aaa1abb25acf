"""Score a feed of new and edited comments that may contain duplicate and out-of-order events."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from starsift.classifiers import Model
from starsift.operators.ranking import latest_per_key
from starsift.plans.scoring import score
from starsift.plans.upsert import (
    PREDICTION_COLUMNS,
    PREDICTION_SCHEMA,
    PredictionHistory,
)
from starsift.sources.comments import (
    FEED_SCHEMA,
    Source,
    read_comments,
    repartition_scan,
)
from starsift.sources.models import pin_model
from starsift.sources.tables import MergedTable, Table
from starsift.streaming.changes import latest_changes
from starsift.streaming.job import StreamingJob

# Sum margins as decimals so that retractions do not accumulate floating-point error.
_SUM_DECIMAL_TYPE = "DECIMAL(38, 18)"


class RevisionScorer(StreamingJob):
    """Appends one row to ``predictions`` for each revision of each comment.

    Events are deduplicated with a streaming aggregation instead of ``dropDuplicates``, because partial
    aggregation combines duplicates before the shuffle. The aggregation tracks the first and last batch
    in which a revision was seen, and emits the revision only when they are the same.
    """

    def __init__(self, spark: SparkSession, source: Source, output: str, model: Model):
        super().__init__(spark, source, output)
        self.model = pin_model(spark, model, output)
        schema = "doc_id BIGINT, revision INT, margin DOUBLE, prediction DOUBLE"
        self.predictions = Table(spark, self.folder("predictions"), schema)

    def writer(self) -> DataStreamWriter:
        feed = self.source.stream(self.spark, FEED_SCHEMA)
        # In a stream, current_timestamp() is the batch start time, which Spark checkpoints and reuses on replay.
        revisions = (
            score(feed, self.model, ["doc_id", "revision", "margin", "prediction"])
            .withColumn("batch_time", F.current_timestamp())
            .groupBy("doc_id", "revision")
            .agg(
                F.any_value("margin").alias("margin"),
                F.any_value("prediction").alias("prediction"),
                (F.min("batch_time") == F.max("batch_time")).alias("is_new"),
            )
        )
        return (
            revisions.filter("is_new")
            .drop("is_new")
            .writeStream.outputMode("update")
            .foreachBatch(self.append)
        )

    def append(self, new_revisions: DataFrame, batch_id: int) -> None:
        if self.predictions.has_batch(str(batch_id)):
            # Force evaluation of a replayed batch, or its revisions would be missing from the state store.
            new_revisions.count()
        else:
            self.predictions.append(new_revisions, str(batch_id))
        self.predictions.compact_if_due()

    def result(self) -> DataFrame:
        return self.predictions.read()


class ProductTracker(StreamingJob):
    """Maintains each comment's latest prediction in ``predictions`` and per-product totals in ``products``.

    Each batch adds new predictions to the totals and retracts the ones they replace, even when an edit moves a
    comment to another product. Replaced predictions come from keyed state, so earlier batches are not reread.
    """

    def __init__(self, spark: SparkSession, source: Source, output: str, model: Model):
        super().__init__(spark, source, output)
        self.model = pin_model(spark, model, output)
        self.predictions = MergedTable(
            spark,
            self.folder("predictions"),
            PREDICTION_SCHEMA,
            merge=_get_latest_predictions,
        )
        schema = f"product_id BIGINT, n_comments BIGINT, n_positive BIGINT, margin_sum {_SUM_DECIMAL_TYPE}"
        self.products = MergedTable(
            spark, self.folder("products"), schema, merge=_sum_by_product
        )

    def writer(self) -> DataStreamWriter:
        feed = repartition_scan(
            self.source.stream(self.spark, FEED_SCHEMA, needs=["product_id"])
        )
        scored = score(feed, self.model, PREDICTION_COLUMNS)
        changes = latest_changes(scored, "doc_id", "revision").select(
            "row.*", "replaced"
        )
        return changes.writeStream.outputMode("update").foreachBatch(self.upsert)

    def upsert(self, changes: DataFrame, batch_id: int) -> None:
        batch_name = str(batch_id)
        if self.predictions.has_batch(batch_name):
            # Force evaluation of a replayed batch, or its revisions would be missing from the state store.
            changes.count()
        self.predictions.upsert(changes, batch_name)
        # Compute deltas from the stored changes, so a replay after a failure here produces the same totals.
        self.products.upsert(
            _sum_by_product(
                _compute_product_deltas(
                    self.predictions.read_batch(batch_name, changes.schema)
                )
            ),
            batch_name,
        )

    def result(self) -> DataFrame:
        mean_margin = F.col("margin_sum").cast("double") / F.col("n_comments")
        products = self.products.read().filter(F.col("n_comments") > 0)
        return products.select(
            "product_id", "n_comments", "n_positive", mean_margin.alias("mean_margin")
        )


class HistoryTracker(StreamingJob):
    """Maintains each comment's latest prediction in ``predictions`` and its change history in ``history``.

    Comments in ``collection`` are treated as revision 0 and are scored when the job first starts.
    """

    def __init__(
        self,
        spark: SparkSession,
        source: Source,
        output: str,
        model: Model,
        collection: Source | None = None,
    ):
        super().__init__(spark, source, output)
        self.tables = PredictionHistory(spark, output, model)
        self.collection = collection

    def start(self, interval: str | None = None) -> StreamingQuery:
        if self.collection and not self.tables.history.folders():
            self.tables.start_from(read_comments(self.spark, self.collection))
        return super().start(interval)

    def writer(self) -> DataStreamWriter:
        feed = repartition_scan(self.source.stream(self.spark, FEED_SCHEMA))
        return feed.writeStream.foreachBatch(lambda batch, _: self.tables.merge(batch))

    def result(self) -> DataFrame:
        return self.tables.runs().withColumnRenamed("doc_id", self.source.id_field)

    def _require_checkpoint_of_results(self) -> None:
        """Skip the check: merges are idempotent, so this job can restart without its checkpoint."""


def _get_latest_predictions(predictions: DataFrame) -> DataFrame:
    return latest_per_key(predictions, "doc_id", ["revision"])


def _compute_product_deltas(changes: DataFrame) -> DataFrame:
    """Return signed deltas that add each new prediction to its product and retract each replaced prediction."""
    by_sign = F.create_map(
        F.lit(1), F.struct(*PREDICTION_COLUMNS), F.lit(-1), "replaced"
    )
    signed = changes.select(F.explode(by_sign).alias("sign", "row"))
    sign = F.col("sign")
    return signed.filter(F.col("row").isNotNull()).select(
        "row.product_id",
        sign.alias("n_comments"),
        (sign * F.col("row.prediction")).cast("long").alias("n_positive"),
        (sign * F.col("row.margin")).cast(_SUM_DECIMAL_TYPE).alias("margin_sum"),
    )


def _sum_by_product(sums: DataFrame) -> DataFrame:
    columns = ("n_comments", "n_positive", "margin_sum")
    return sums.groupBy("product_id").agg(
        *(F.sum(name).alias(name) for name in columns)
    )
