"""Statistical functions that Spark SQL lacks."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

MIN_PROBABILITY = 1e-300


def inverse_document_frequency(doc_freq: Column, n_rows: Column) -> Column:
    """Compute the smoothed IDF: 0 for a bucket present in every row, and highest for an unseen bucket."""
    return F.log((n_rows + 1) / (doc_freq + 1))


def logistic(log_odds: Column) -> Column:
    """Convert log odds to a probability. Never yields NaN; values near underflow are flushed to 0."""
    probability = 1 / (1 + F.exp(-log_odds))
    return F.when(probability < MIN_PROBABILITY, 0.0).otherwise(probability)


def chi_square_tail(statistic: Column, dof: Column) -> Column:
    """Compute the chi-square survival function (p-value) of ``statistic``, or 1 for zero degrees of freedom.

    This is the regularized upper incomplete gamma function Q(dof/2, statistic/2). Its power series is
    used below the mean, and its continued fraction above, which keeps small tail probabilities accurate
    (Abramowitz and Stegun, 6.5.29 and 6.5.31). Both are evaluated from the last term to the first.
    """
    a, x = dof / 2, statistic / 2
    terms = F.sequence((40 + 10 * F.sqrt(a)).cast("int"), F.lit(1))
    scale = F.exp(a * F.log(x) - x - _log_gamma_of_half(dof))
    series = F.aggregate(terms, F.lit(1.0), lambda acc, k: 1 + acc * x / (a + k))
    fraction = F.aggregate(
        terms, F.lit(0.0), lambda acc, k: k * (a - k) / (x - a + 2 * k + 1 + acc)
    )
    return (
        F.when((dof <= 0) | (statistic <= 0), 1.0)
        .when(x < a + 3, 1 - scale * series / a)
        .otherwise(scale / (x - a + 1 + fraction))
    )


def _log_gamma_of_half(n: Column) -> Column:
    """Compute ln Gamma(n/2) for integer n > 0, applying Gamma(z + 1) = z Gamma(z) down to z = 1 or 1/2."""
    base = F.when(n % 2 == 0, 0.0).otherwise(math.lgamma(0.5))
    return F.aggregate(
        F.sequence(n, F.lit(1), F.lit(-2)), base, lambda acc, k: acc + F.log(k / 2)
    ) - F.log(n / 2)
