"""Binary linear SVM on sparse TF-IDF vectors.

The objective is the mean hinge loss plus ``reg_param / 2`` times the sum of the squared weights of
the standardized features. The intercept is not regularized.
"""

from __future__ import annotations

import logging
from collections import deque
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from typing import ClassVar

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starsift.classifiers.svm_solver import SvmProblem
from starsift.operators.features import (
    DEFAULT_WIDTH,
    select_hashed_features,
    with_linear_score,
)
from starsift.operators.labels import BINARY_LABELS
from starsift.session import cached, run_concurrently

log = logging.getLogger(__name__)


@dataclass(frozen=True, eq=False)
class SvmModel:
    """Weights for unscaled features, plus training diagnostics. Positive weights favour label 1."""

    kind: ClassVar[str] = "svm"
    has_margin: ClassVar[bool] = True

    coefficients: np.ndarray
    intercept: float
    max_iter: int
    reg_param: float
    idf: np.ndarray | None = None
    n_train: int | None = None
    objective: float | None = None
    optimality_gap: float | None = None
    iterations: int | None = None
    stop_reason: str | None = None

    @property
    def width(self) -> int:
        return len(self.coefficients)

    def predict(self, df: DataFrame) -> DataFrame:
        """Add ``margin`` and ``prediction``, which is 1 where the margin exceeds 0."""
        scored_df = with_linear_score(
            df, self.idf * self.coefficients, self.intercept, "margin"
        )
        return scored_df.withColumn("prediction", (F.col("margin") > 0).cast("double"))


@dataclass(frozen=True)
class LinearSvm:
    """Linear SVM estimator with a low iteration limit, which is usually enough for a good classifier.

    Training stops early once the duality gap shows the objective is within ``tolerance`` of the optimum. It returns
    the best model seen so far, so the result is never worse than a constant model.
    """

    width: int = DEFAULT_WIDTH
    max_iter: int = 5
    reg_param: float = 0.1
    tolerance: ClassVar[float] = 0.01

    def __post_init__(self):
        if min(self.max_iter, self.reg_param, self.tolerance) <= 0:
            raise ValueError("max_iter, reg_param and tolerance must be positive")

    def fit(self, train_df: DataFrame) -> SvmModel:
        (model,) = deque(self.iterate(train_df), maxlen=1)
        log.info(
            "%s: stopped after %d iterations (%s)",
            self,
            model.iterations,
            model.stop_reason,
        )
        return model

    def iterate(self, train_df: DataFrame) -> Iterator[SvmModel]:
        """Yield each iteration's model, as if fitted with that iteration limit. The last has a ``stop_reason``."""
        with cached(select_hashed_features(train_df, self.width, "label")) as df:
            problem = SvmProblem(df, self.width, self.reg_param)
            if not set(problem.counts.labels) <= set(BINARY_LABELS):
                raise ValueError(
                    f"The SVM needs the labels 0 and 1, not {problem.counts.labels}"
                )
            if problem.counts.labels != BINARY_LABELS:
                yield self._model(problem, 0, "fewer than two labels")
                return

            # With imbalanced classes, even the constant model would be within the usual tolerance.
            tolerance = min(self.tolerance, problem.best.objective / 20)
            for iteration, made_progress in enumerate(problem.descend(tolerance), 1):
                stop_conditions = {
                    "within tolerance of the optimum": problem.best.objective
                    - problem.lower_bound
                    <= tolerance,
                    "no further descent": not made_progress,
                    "iteration limit": iteration == self.max_iter,
                }
                stop_reason = next(
                    (reason for reason, is_met in stop_conditions.items() if is_met),
                    None,
                )
                yield self._model(problem, iteration, stop_reason)
                if stop_reason:
                    return

    def _model(
        self, problem: SvmProblem, iteration: int, stop_reason: str | None
    ) -> SvmModel:
        gap = problem.best.objective - problem.lower_bound
        log.info(
            "Iteration %d: objective %.6f, at most %.6f above the optimum",
            iteration,
            problem.best.objective,
            gap,
        )
        return SvmModel(
            **problem.best._asdict(),
            max_iter=self.max_iter,
            reg_param=self.reg_param,
            idf=problem.idf,
            n_train=problem.n_rows,
            optimality_gap=gap,
            iterations=iteration,
            stop_reason=stop_reason,
        )


@dataclass(frozen=True)
class ConvergedSvm(LinearSvm):
    """``LinearSvm`` with an iteration limit high enough to converge to within ``tolerance``."""

    max_iter: int = 300
    tolerance: float = 0.01


def fit_svms(
    train_df: DataFrame, estimators: Sequence[LinearSvm], parallelism: int = 3
) -> list[SvmModel]:
    """Fit estimators of the same width, ``parallelism`` at a time, hashing and caching the features only once."""
    widths = {estimator.width for estimator in estimators}
    if len(widths) != 1:
        raise ValueError(f"The settings must share one width, not {sorted(widths)}")
    with cached(select_hashed_features(train_df, *widths, "label")) as df:
        return run_concurrently(
            train_df.sparkSession,
            lambda estimator: estimator.fit(df),
            estimators,
            parallelism,
        )
