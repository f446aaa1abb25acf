"""Evaluation metrics over ``label`` and ``prediction`` columns. Undefined metrics are null."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starsift.functions.evaluation import constant_array

# Scores that are equal when rounded to this many decimal places are treated as ties.
SCORE_DECIMALS = 6

# Cumulative sums are computed within blocks of 2^18 consecutive quantized scores, then across blocks.
_BLOCK_BITS = 18
# Number of quantiles per class. Each has a relative rank error of at most 1/_QUANTILE_ACCURACY.
_QUANTILES = 1_000
_QUANTILE_ACCURACY = 2_000


def accuracy(predictions: DataFrame, *group_cols: str) -> DataFrame:
    """Compute ``n_test``, ``n_correct``, ``accuracy`` and ``test_error`` per group."""
    return _aggregate(
        predictions,
        group_cols,
        n_test="count(*)",
        n_correct="count_if(label = prediction)",
        accuracy="avg(double(label = prediction))",
        test_error="1 - avg(double(label = prediction))",
    )


def confusion_matrix(predictions: DataFrame) -> DataFrame:
    """Return the row count ``n`` for each observed (``label``, ``prediction``) pair."""
    return _aggregate(predictions, ["label", "prediction"], n="count(*)")


def per_class_metrics(predictions: DataFrame, *group_cols: str) -> DataFrame:
    """Compute counts, precision and recall for each true or predicted ``label``. Division by zero yields 0."""
    exploded = predictions.selectExpr(
        *group_cols,
        "label = prediction AS hit",
        "posexplode(array(prediction, label)) AS (is_truth, class)",
    )
    counts = _aggregate(
        exploded.filter("class IS NOT NULL").withColumnRenamed("class", "label"),
        [*group_cols, "label"],
        n_true="count_if(is_truth = 1)",
        n_predicted="count_if(is_truth = 0)",
        n_correct="count_if(is_truth = 1 AND hit)",
    )
    return counts.selectExpr(
        "*",
        "n_correct / greatest(n_predicted, 1) AS class_precision",
        "n_correct / greatest(n_true, 1) AS class_recall",
    )


def summary(predictions: DataFrame, *group_cols: str) -> DataFrame:
    """Compute ``n_test``, ``accuracy`` and ``weighted_precision`` (per-class precision weighted by support)."""
    return _aggregate(
        per_class_metrics(predictions, *group_cols),
        group_cols,
        n_test="coalesce(sum(n_true), 0)",
        accuracy="try_divide(sum(n_correct), sum(n_predicted))",
        weighted_precision="try_divide(sum(n_true * class_precision), sum(n_predicted))",
    )


def area_under_roc(df: DataFrame, score_col: str, *group_cols: str) -> DataFrame:
    """Compute ``n_positive``, ``n_negative`` and the exact ``auc`` per group.

    AUC is the fraction of positive-negative pairs in which the positive scores higher. Ties count as half.
    """
    return _compute_auc(
        df.select(
            *group_cols,
            "label",
            _quantize_score(score_col).alias("step"),
            F.lit(1).alias("n"),
        ),
        group_cols,
    )


def estimate_area_under_roc(
    df: DataFrame, score_col: str, *group_cols: str
) -> DataFrame:
    """Compute ``auc_estimate``, within 0.002 of the exact AUC, from one quantile sketch per class.

    Evenly spaced quantiles approximate each class's score distribution, so only the sketches are shuffled.
    """
    probabilities = constant_array(
        ((k + 0.5) / _QUANTILES for k in range(_QUANTILES)), "DOUBLE"
    )
    sketches = df.groupBy(*group_cols, "label").agg(
        F.count("*").alias("n"),
        F.percentile_approx(
            _quantize_score(score_col), probabilities, _QUANTILE_ACCURACY
        ).alias("steps"),
    )
    # Each quantile is weighted by its full class count. The extra factor cancels out in the AUC.
    auc_df = _compute_auc(
        sketches.selectExpr(*group_cols, "label", "n", "explode(steps) AS step"),
        group_cols,
    )
    count_exprs = (
        f"{name} div {_QUANTILES} AS {name}" for name in ("n_positive", "n_negative")
    )
    return auc_df.selectExpr(*group_cols, *count_exprs, "auc AS auc_estimate")


def roc_curve(df: DataFrame, score_col: str, cutoffs_per_unit: int = 100) -> DataFrame:
    """Compute true and false positive counts and rates, predicting positive at or above each ``cutoff``.

    A row's cutoff is ``floor(score * cutoffs_per_unit)``. Cumulative sums are computed within blocks of
    cutoffs, then offset by the totals of all higher blocks.
    """
    binned = df.withColumn("cutoff", F.floor(F.col(score_col) * cutoffs_per_unit))
    cutoff_counts = _aggregate(
        binned, ["cutoff"], tp="count_if(label = 1)", fp="count_if(label = 0)"
    )
    cutoff_counts = cutoff_counts.withColumn(
        "block", F.shiftright("cutoff", _BLOCK_BITS)
    )
    block_offsets = _aggregate(
        cutoff_counts, ["block"], tp="sum(tp)", fp="sum(fp)"
    ).selectExpr(
        "block",
        *(
            f"sum({name}) OVER (ORDER BY block DESC) - {name} AS higher_{name}"
            for name in ("tp", "fp")
        ),
        *(f"sum({name}) OVER () AS all_{name}" for name in ("tp", "fp")),
    )
    block_window = Window.partitionBy("block").orderBy(F.desc("cutoff"))
    cumulative = cutoff_counts.join(block_offsets, "block", "left").withColumns(
        {
            name: F.sum(name).over(block_window) + F.col(f"higher_{name}")
            for name in ("tp", "fp")
        }
    )
    return cumulative.selectExpr(
        "cutoff",
        "tp",
        "fp",
        "try_divide(tp, all_tp) AS tpr",
        "try_divide(fp, all_fp) AS fpr",
        "try_divide(tp, tp + fp) AS cut_precision",
    )


def calibration(df: DataFrame, n_bins: int = 10) -> DataFrame:
    """Bin ``probability_1`` and compute the mean probability and positive rate per zero-based ``band``."""
    binned = df.withColumn(
        "band",
        F.least((F.col("probability_1") * n_bins).cast("int"), F.lit(n_bins - 1)),
    )
    return _aggregate(
        binned,
        ["band"],
        n="count(*)",
        mean_probability="avg(probability_1)",
        positive_share="avg(label)",
    )


def score_quantiles(
    df: DataFrame,
    score_col: str,
    group_col: str,
    percentiles: Sequence[int] = (10, 50, 90),
) -> DataFrame:
    """Compute the row count ``n`` and approximate score percentiles (``p10``, ``p50``, etc.) per group."""
    probabilities = [p / 100 for p in percentiles]
    sketches = df.groupBy(group_col).agg(
        F.count("*").alias("n"),
        F.percentile_approx(score_col, probabilities, _QUANTILE_ACCURACY).alias(
            "quantiles"
        ),
    )
    return sketches.selectExpr(
        group_col, "n", *(f"quantiles[{i}] AS p{p}" for i, p in enumerate(percentiles))
    )


def _aggregate(df: DataFrame, group_cols: Sequence[str], **agg_exprs: str) -> DataFrame:
    return df.groupBy(*group_cols).agg(
        *(F.expr(f"{sql} AS {name}") for name, sql in agg_exprs.items())
    )


def _quantize_score(score_col: str) -> Column:
    """Convert the score to a fixed-point integer with ``SCORE_DECIMALS`` decimal places."""
    return F.rint(F.col(score_col) * 10**SCORE_DECIMALS).cast("long")


def _compute_auc(counts: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Compute ROC AUC from row counts ``n`` per ``label`` and quantized score ``step``, without a global sort.

    Equal scores are pre-aggregated before any shuffle. Pairs are then counted within blocks of consecutive
    steps, and finally across blocks. The number of blocks depends on the score range, not the row count.
    Pair counts are doubles because they can overflow a BIGINT.
    """
    step_counts = _aggregate(
        counts,
        [*group_cols, "step"],
        positives="sum(if(label = 1, n, 0))",
        negatives="sum(if(label = 0, n, 0))",
    )
    step_counts = step_counts.selectExpr(
        "*",
        f"shiftright(step, {_BLOCK_BITS}) AS block",
        "CASE WHEN step IS NOT NULL THEN positives * (negatives / 2) END AS won",
    )
    return _merge_partial_aucs(
        _merge_partial_aucs(step_counts, [*group_cols, "block"], order="step"),
        group_cols,
        order="block",
    ).selectExpr(
        *group_cols,
        "coalesce(positives, 0) AS n_positive",
        "coalesce(negatives, 0) AS n_negative",
        "try_divide(won, double(positives) * negatives) AS auc",
    )


def _merge_partial_aucs(
    partials: DataFrame, group_cols: Sequence[str], order: str
) -> DataFrame:
    """Merge partial AUC counts of consecutive score ranges, adding the concordant pairs that span ranges."""
    cumulative = partials.withColumn(
        "so_far",
        F.sum("negatives").over(Window.partitionBy(*group_cols).orderBy(order)),
    )
    concordant_sql = "sum(won + positives * double(so_far - negatives))"
    return _aggregate(
        cumulative,
        group_cols,
        positives="sum(positives)",
        negatives="sum(negatives)",
        won=concordant_sql,
    )
