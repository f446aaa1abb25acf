"""Feature selection using chi-square tests of hashed features against the label."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starsift.functions.stats import chi_square_tail
from starsift.operators.counts import TOTAL_BUCKET
from starsift.operators.features import all_buckets

DEFAULT_N_FEATURES = 2

# Many p-values approach 0 on large collections. Values below this floor tie and are ranked by the statistic.
P_VALUE_FLOOR = 1e-9


def chi_square(histogram: DataFrame, class_sizes: dict, width: int) -> DataFrame:
    """Compute Pearson's ``statistic``, ``dof`` and ``p_value`` per bucket from a ``count_histogram``.

    Each distinct TF-IDF value in a bucket is a category. These map one-to-one to term frequencies,
    unless the bucket occurs in every comment, in which case its IDF and values are all 0. Counts for
    a term frequency of zero are not in the histogram and are derived by subtraction from ``class_sizes``.
    """
    sizes = list(class_sizes.values())
    n_rows = sum(sizes)

    def build_contribution_sql(observed: list[str]) -> str:
        """Build SQL for one category's contribution to the statistic from its observed counts per label."""
        expected = (
            f"(({' + '.join(observed)}) * ({size} / {n_rows}))" for size in sizes
        )
        return (
            " + ".join(
                f"coalesce(try_divide(pow({n} - {e}, 2), {e}), 0)"
                for n, e in zip(observed, expected)
            )
            or "0"
        )

    label_counts = {
        f"n_{index}": F.sum(F.when(F.col("label") == label, F.col("n")).otherwise(0))
        for index, label in enumerate(class_sizes)
    }
    bucket_stats = (
        histogram.filter(F.col("bucket") != TOTAL_BUCKET)
        .unionByName(
            all_buckets(histogram.sparkSession, width), allowMissingColumns=True
        )
        .repartition("bucket")
        .groupBy("bucket", "tf")
        .agg(
            F.sum("n").alias("n"),
            *(count.alias(name) for name, count in label_counts.items()),
        )
        .groupBy("bucket")
        .agg(
            F.expr(
                f"int(if(sum(n) < {n_rows}, count(tf) * {len(sizes) - 1}, 0)) AS dof"
            ),
            F.expr(f"sum({build_contribution_sql(list(label_counts))}) AS held"),
            *(F.sum(name).alias(name) for name in label_counts),
        )
    )
    zero_tf_sql = build_contribution_sql(
        [f"({size} - {name})" for name, size in zip(label_counts, sizes)]
    )
    results = bucket_stats.selectExpr(
        "bucket", f"double(if(dof > 0, held + {zero_tf_sql}, 0)) AS statistic", "dof"
    )
    p_value = chi_square_tail(F.col("statistic"), F.col("dof"))
    return results.withColumn("p_value", F.greatest(p_value, F.lit(P_VALUE_FLOOR)))


def select_top_buckets(results: DataFrame, k: int) -> tuple[int, ...]:
    """Return the ``k`` buckets most associated with the label, by p-value, descending statistic, then bucket."""
    # Round to nine decimals so that floating-point summation order cannot affect tie-breaking.
    order_by = [
        F.round(F.log("p_value"), 9),
        F.round("statistic", 9).desc(),
        F.col("bucket"),
    ]
    return tuple(
        results.orderBy(*order_by)
        .limit(k)
        .select("bucket")
        .toArrow()["bucket"]
        .to_pylist()
    )
