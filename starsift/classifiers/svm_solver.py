"""Solver shared by the linear SVM estimators.

MLlib's ``LinearSVC`` converges slowly on the non-smooth hinge loss, can do worse than a constant model on imbalanced
classes, and does not expose intermediate weights. This solver minimizes the same objective with L-BFGS on a smoothed
hinge loss, gradually reducing the smoothing (Nesterov, 2005). Every pass tightens two bounds on the optimum. The
slopes of the smoothed loss give a feasible dual solution, and so a lower bound. The margins determine the best scale
and intercept for the exact hinge loss, which gives a primal solution, and so an upper bound.

A pass is one aggregation over the cached sparse rows and returns one sum per label and bucket. Each pass
reads the same cache, so query plans and lineage do not grow across iterations.
"""

from __future__ import annotations

import math
from collections import deque
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starsift.functions.evaluation import evaluate_once
from starsift.operators.counts import TOTAL_BUCKET, ClassCounts, explode_buckets
from starsift.operators.features import with_linear_score

_LBFGS_HISTORY_SIZE = 10
_MAX_LINE_SEARCH_STEPS = 20
_SUFFICIENT_DECREASE = 1e-4
_SMOOTHING_DECAY = 0.3

# Margin histogram bins are narrow near zero and widen with distance. Both 1 and -1 are bin edges.
_BINS_PER_UNIT = 48
_BINS_PER_SIDE = 6 * _BINS_PER_UNIT
_BIN_EDGES = np.sinh(
    np.arange(-_BINS_PER_SIDE, _BINS_PER_SIDE + 1) / _BINS_PER_UNIT
) / math.sinh(1)
# SQL expressions summed in each pass. The last is needed per bucket, and the others per margin bin.
_AGGREGATE_TERMS = dict(
    share="1",
    margin="margin",
    pull="pull",
    pull_squared="pull * pull",
    pulled_tf="pull * tf",
)


class Solution(NamedTuple):
    """Weights for unscaled features, with their exact objective value."""

    objective: float
    coefficients: np.ndarray
    intercept: float


class _Iterate(NamedTuple):
    """Result of one pass at ``position``, which holds the standardized feature weights followed by the intercept."""

    position: np.ndarray
    smoothing: float
    smoothed_objective: float
    smoothing_error: float
    gradient: np.ndarray


class SvmProblem:
    """The SVM objective over cached rows. Standardization is applied to the weights, so the rows stay sparse."""

    def __init__(self, df: DataFrame, width: int, reg_param: float):
        self.rows = df
        self.width = width
        self.reg_param = reg_param
        tf = F.col("tf")
        moments = (
            explode_buckets(df, [width], "label")
            .groupBy("label", "bucket")
            .agg(
                F.count("*").alias("doc_freq"),
                F.sum(tf).alias("term_freq"),
                F.sum(tf * (tf / 1)).alias("squares"),
            )
            .toArrow()
        )
        self.counts = ClassCounts.from_arrow(moments, width)
        self.idf, self.n_rows = self.counts.idf(), int(self.counts.n_rows.sum())

        n = max(self.n_rows, 2)
        sums = self.counts.term_freq.sum(axis=0)
        sum_squares = np.bincount(
            moments["bucket"].to_numpy() + 1, moments["squares"].to_numpy(), width + 1
        )[1:]
        std = self.idf * np.sqrt(
            np.maximum(sum_squares - sums * (sums / n), 0) / (n - 1)
        )
        self.mean = self.idf * sums / n
        self.scale = np.divide(1, std, out=np.zeros(width), where=std > 0)
        self._dual_sum = 0.0
        self._dual_weights = np.zeros(width)

        class_sizes = dict(zip(self.counts.labels, self.counts.n_rows.tolist()))
        n_neg = class_sizes.get(0, 0)
        n_pos = class_sizes.get(1, 0)
        self.best = Solution(
            2 * min(n_neg, n_pos) / n, np.zeros(width), 1.0 if n_pos > n_neg else -1.0
        )

    @property
    def lower_bound(self) -> float:
        return self._dual_sum - self._dual_weights @ self._dual_weights / (
            2 * self.reg_param
        )

    def descend(self, tolerance: float) -> Iterator[bool]:
        """Run L-BFGS steps indefinitely, updating ``best``. Yield whether each step made progress."""
        start = np.zeros(self.width + 1)
        start[-1] = np.diff(self.counts.n_rows)[0] / self.counts.n_rows.max()
        point = self._point(start, 1.0, self._constant_means(start[-1], 1.0))
        history: deque[tuple[np.ndarray, np.ndarray]] = deque(
            maxlen=_LBFGS_HISTORY_SIZE
        )
        while True:
            # The gap is optimization error, reduced by more steps, plus smoothing error, reduced only by less smoothing.
            optimization_error = point.gradient @ point.gradient / (2 * self.reg_param)
            if point.smoothing_error > max(tolerance, optimization_error) / 2:
                point = self.evaluate(
                    point.position, point.smoothing * _SMOOTHING_DECAY
                )
            next_point = _line_search(
                self, point, _lbfgs_direction(point.gradient, history)
            )
            if next_point:
                history.append(
                    (
                        next_point.position - point.position,
                        next_point.gradient - point.gradient,
                    )
                )
                point = next_point
            yield next_point is not None

    def evaluate(self, position: np.ndarray, smoothing: float) -> _Iterate:
        return self._point(
            position, smoothing, self._means(*self._unscaled(position), smoothing)
        )

    def _unscaled(self, position: np.ndarray) -> tuple[np.ndarray, float]:
        coefficients = position[:-1] * self.scale
        return coefficients, position[-1] - coefficients @ self.mean

    def _point(
        self, position: np.ndarray, smoothing: float, means: np.ndarray
    ) -> _Iterate:
        weights, (coefficients, intercept) = position[:-1], self._unscaled(position)
        penalty = self.reg_param / 2 * weights @ weights
        by_bucket, by_bin = (
            dict(zip(_AGGREGATE_TERMS, part))
            for part in np.split(means, [self.width], axis=2)
        )
        alpha = by_bin["pull"].sum(axis=1)
        alpha_tfidf = by_bucket["pulled_tf"] * self.idf
        self._raise_lower_bound(alpha, alpha_tfidf)
        objective, factor, shift = _best_rescaling(
            by_bin["share"], by_bin["margin"], penalty
        )
        if objective < self.best.objective:
            self.best = Solution(
                objective, factor * coefficients, float(factor * intercept + shift)
            )

        net_alpha = alpha[1] - alpha[0]
        alpha_squared = by_bin["pull_squared"].sum()
        negative_loss, positive_loss = _hinge_losses(by_bin["share"], by_bin["margin"])
        hinge_loss = (
            negative_loss[_BINS_PER_SIDE - _BINS_PER_UNIT]
            + positive_loss[_BINS_PER_SIDE + _BINS_PER_UNIT]
        )
        smoothing_error = smoothing * (alpha.sum() - alpha_squared)
        gradient = self.reg_param * weights - self.scale * (
            alpha_tfidf[1] - alpha_tfidf[0] - self.mean * net_alpha
        )
        return _Iterate(
            position,
            smoothing,
            smoothed_objective=penalty
            + hinge_loss
            - smoothing_error
            - smoothing * alpha_squared / 2,
            smoothing_error=smoothing_error,
            gradient=np.append(gradient, -net_alpha),
        )

    def _means(
        self, coefficients: np.ndarray, intercept: float, smoothing: float
    ) -> np.ndarray:
        """Run one pass and return sums by (label, bucket) and (label, margin bin), divided by the row count.

        The ``pull`` column is a row's dual variable (alpha): the slope of the smoothed loss, which rises from 0 to 1
        as the row's hinge loss grows to ``smoothing``.
        """
        bin_expr = (
            f"floor(asinh(margin * sinh(1)) * {_BINS_PER_UNIT}) + {_BINS_PER_SIDE + 1}"
        )
        scored_df = (
            with_linear_score(self.rows, self.idf * coefficients, intercept, "margin")
            .withColumn("margin", evaluate_once(F.col("margin")))
            .withColumn(
                "pull",
                F.least(
                    F.expr("greatest(1 - (2 * label - 1) * margin, 0)") / smoothing,
                    F.lit(1.0),
                ),
            )
            .withColumn(
                "bin", F.expr(f"least(greatest({bin_expr}, 0), {len(_BIN_EDGES)})")
            )
        )
        sums = (
            explode_buckets(scored_df, [self.width], "label", "margin", "pull", "bin")
            .filter(f"pull > 0 OR bucket = {TOTAL_BUCKET}")
            .groupBy(
                "label",
                F.expr(
                    f"if(bucket = {TOTAL_BUCKET}, {self.width} + bin, bucket) AS cell"
                ),
            )
            .agg(
                *(
                    F.expr(f"sum({term}) AS {name}")
                    for name, term in _AGGREGATE_TERMS.items()
                )
            )
            .toArrow()
        )
        totals = self._no_totals()
        totals[:, sums["label"].to_numpy().astype(int), sums["cell"].to_numpy()] = [
            sums[t].to_numpy() for t in _AGGREGATE_TERMS
        ]
        return totals / self.n_rows

    def _constant_means(self, margin: float, smoothing: float) -> np.ndarray:
        """Compute the result of ``_means`` for a constant margin from the class counts, without scanning the rows."""
        totals = self._no_totals()
        by_term = dict(zip(_AGGREGATE_TERMS, totals))
        alpha = np.clip(np.array([1 + margin, 1 - margin]) / smoothing, 0, 1)
        cell = self.width + np.searchsorted(_BIN_EDGES, margin, side="right")
        for name, value in dict(
            share=1, margin=margin, pull=alpha, pull_squared=alpha * alpha
        ).items():
            by_term[name][:, cell] = value * self.counts.n_rows
        by_term["pulled_tf"][:, : self.width] = alpha[:, None] * self.counts.term_freq
        return totals / self.n_rows

    def _no_totals(self) -> np.ndarray:
        """Return a zero array indexed by term, label and cell. Cells are the buckets followed by the margin bins."""
        return np.zeros((len(_AGGREGATE_TERMS), 2, self.width + len(_BIN_EDGES) + 1))

    def _raise_lower_bound(self, alpha: np.ndarray, alpha_tfidf: np.ndarray) -> None:
        """Store the convex combination of the new and best dual solutions that maximizes the lower bound."""
        if alpha.min() == 0:
            return
        # An unregularized intercept requires equal alpha sums for both labels, so scale down the larger one.
        class_scale = alpha.min() / alpha
        sum_delta = 2 * alpha.min() - self._dual_sum
        direction = (
            self.scale
            * (class_scale[1] * alpha_tfidf[1] - class_scale[0] * alpha_tfidf[0])
            - self._dual_weights
        )
        slope = self.reg_param * sum_delta - self._dual_weights @ direction
        curvature = direction @ direction
        if slope > 0:
            step_size = slope / max(slope, curvature)
            self._dual_sum += step_size * sum_delta
            self._dual_weights += step_size * direction


def _hinge_losses(
    row_fractions: np.ndarray, margins: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return, per bin edge, the hinge loss of negatives above it and positives below it, averaged over all rows."""
    fraction_below = row_fractions.cumsum(axis=1)[:, :-1]
    margin_below = margins.cumsum(axis=1)[:, :-1]
    loss_below = _BIN_EDGES * fraction_below - margin_below
    return (
        loss_below[0] + margins[0].sum() - _BIN_EDGES * row_fractions[0].sum(),
        loss_below[1],
    )


def _best_rescaling(
    row_fractions: np.ndarray, margins: np.ndarray, penalty: float
) -> tuple[float, float, float]:
    """Return (objective, factor, shift) for the best ``factor * margin + shift`` mapping two bin edges to -1 and 1."""
    negative_loss, positive_loss = _hinge_losses(row_fractions, margins)
    low, high = np.triu_indices(len(_BIN_EDGES), 1)
    factors = 2 / (_BIN_EDGES[high] - _BIN_EDGES[low])
    objectives = factors * (
        negative_loss[low] + positive_loss[high] + factors * penalty
    )
    best = objectives.argmin()
    return (
        float(objectives[best]),
        float(factors[best]),
        float(1 - factors[best] * _BIN_EDGES[high[best]]),
    )


def _lbfgs_direction(
    gradient: np.ndarray, history: Sequence[tuple[np.ndarray, np.ndarray]]
) -> np.ndarray:
    """Compute the L-BFGS direction from recent position deltas ``s`` and gradient deltas ``y`` (Nocedal, 1980)."""
    curvature_pairs = [(s, y) for s, y in history if s @ y > 0]
    direction, alphas = -gradient, []
    for s, y in reversed(curvature_pairs):
        alphas.insert(0, s @ direction / (s @ y))
        direction = direction - alphas[0] * y
    if curvature_pairs:
        s, y = curvature_pairs[-1]
        direction = direction * (s @ y) / (y @ y)
    for (s, y), alpha in zip(curvature_pairs, alphas):
        direction = direction + (alpha - y @ direction / (s @ y)) * s
    return direction


def _line_search(
    problem: SvmProblem, start: _Iterate, direction: np.ndarray
) -> _Iterate | None:
    """Backtrack until the smoothed objective meets the Armijo condition. The first step is usually accepted."""
    if (slope := start.gradient @ direction) >= 0:
        return None
    # The objective is non-negative, which bounds the step to the minimum of a quadratic approximation.
    step_size = min(1, 2 * start.smoothed_objective / -slope)
    for _ in range(_MAX_LINE_SEARCH_STEPS):
        point = problem.evaluate(
            start.position + step_size * direction, start.smoothing
        )
        predicted_change = step_size * slope
        actual_change = point.smoothed_objective - start.smoothed_objective
        if actual_change <= _SUFFICIENT_DECREASE * predicted_change:
            return point
        step_size *= np.clip(
            predicted_change / (2 * (predicted_change - actual_change)), 0.1, 0.5
        )
    return None
