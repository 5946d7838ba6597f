"""Logistic regression of response on population shares, fitting many models at once.

The models have at most six coefficients, so Newton's method needs only a few passes, and all models
share each pass. Fitting them separately would scan the examples hundreds of times.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from cytocohort.errors import ModelFitError
from cytocohort.operators.array_sums import as_matrix, sum_arrays
from cytocohort.schema import POPULATIONS

# Converged once the next step would improve the log-likelihood by less than this.
TOLERANCE = 1e-10
MAX_PASSES = 200

_N_TERMS = 1 + len(POPULATIONS)
# Relative rounding error of a large sum of doubles; smaller decreases in the objective are ignored.
_SUMMATION_TOLERANCE = 1e-12


@dataclass(frozen=True)
class LogisticSpec:
    """A model's features, SQL filter for training rows, and L2 penalty on the feature weights."""

    features: Sequence[str] = POPULATIONS
    training_rows: str = "true"
    penalty: float = 0.0


@dataclass(frozen=True)
class LogisticModel:
    """A fitted model. `weights` are in `POPULATIONS` order, with 0 for unused features."""

    intercept: float
    weights: tuple[float, ...]
    log_likelihood: float


def fit_logistic(
    examples: DataFrame, specs: Sequence[LogisticSpec]
) -> list[LogisticModel | None]:
    """Fit one model per spec to materialized examples with the five shares and a 0/1 `label`.

    Returns None for any spec whose training rows don't contain both labels.
    """
    predicates = sorted({spec.training_rows for spec in specs})
    flags = [f"in_{index}" for index in range(len(predicates))]
    training_df = examples.selectExpr(
        "label",
        *POPULATIONS,
        *(f"({predicate}) AS {flag}" for predicate, flag in zip(predicates, flags)),
    ).where(" OR ".join(flags))
    centre, has_both_labels = training_df.selectExpr(
        f"array({', '.join(f'avg({name})' for name in POPULATIONS)})",
        f"array({', '.join(f'any({f} AND label = 1) AND any({f} AND label = 0)' for f in flags)})",
    ).first()

    optimizers = {
        index: _NewtonOptimizer(spec, flags[predicate_index])
        for index, spec in enumerate(specs)
        if has_both_labels[predicate_index := predicates.index(spec.training_rows)]
    }
    for _ in range(MAX_PASSES):
        active = [
            optimizer for optimizer in optimizers.values() if not optimizer.converged
        ]
        if not active:
            return [
                optimizers[i].fit(centre) if i in optimizers else None
                for i in range(len(specs))
            ]
        compute_batch_derivatives = partial(
            _compute_derivatives,
            centre=np.array(centre),
            coefficients=np.array(
                [optimizer.best + optimizer.step for optimizer in active]
            ),
            flags=[optimizer.flag for optimizer in active],
        )
        totals = sum_arrays(
            training_df,
            compute_batch_derivatives,
            (len(active), 1 + _N_TERMS + _N_TERMS**2),
        )
        for optimizer, total in zip(active, totals):
            optimizer.advance(
                total[0],
                total[1 : 1 + _N_TERMS],
                total[1 + _N_TERMS :].reshape(_N_TERMS, -1),
            )
    raise ModelFitError(f"Logistic regression didn't converge in {MAX_PASSES} passes")


def _compute_derivatives(
    batch: pa.RecordBatch,
    centre: np.ndarray,
    coefficients: np.ndarray,
    flags: list[str],
) -> np.ndarray:
    """Return each model's log-likelihood, gradient and flattened information matrix for a batch."""
    design_matrix = np.column_stack(
        [np.ones(len(batch)), as_matrix(batch, POPULATIONS) - centre]
    )
    labels = as_matrix(batch, ["label"])
    train_mask = as_matrix(batch, flags)
    log_odds = design_matrix @ coefficients.T
    log_p_pos = -np.logaddexp(0, -log_odds)
    log_p_neg = -np.logaddexp(0, log_odds)
    p_pos = np.exp(log_p_pos)
    p_neg = np.exp(log_p_neg)
    outer_products = (design_matrix[:, :, None] * design_matrix[:, None, :]).reshape(
        len(batch), -1
    )
    return np.column_stack(
        [
            (train_mask * np.where(labels, log_p_pos, log_p_neg)).sum(axis=0),
            (train_mask * np.where(labels, p_neg, -p_pos)).T @ design_matrix,
            (train_mask * p_pos * p_neg).T @ outer_products,
        ]
    )


class _NewtonOptimizer:
    """Optimizer state for one model: the best coefficients on centred shares, and the next step."""

    def __init__(self, spec: LogisticSpec, flag: str):
        self.flag = flag
        self.used = [0, *(1 + POPULATIONS.index(name) for name in spec.features)]
        self.penalty = np.array([0.0, *[spec.penalty] * len(POPULATIONS)])
        self.best = np.zeros(_N_TERMS)
        self.step = np.zeros(_N_TERMS)
        self.objective = self.log_likelihood = -np.inf
        self.converged = False

    def advance(
        self, log_likelihood: float, gradient: np.ndarray, information: np.ndarray
    ) -> None:
        """Halve the step if the objective decreased; otherwise accept it and compute the next one.

        The arguments must be evaluated at `best + step`.
        """
        candidate = self.best + self.step
        objective = log_likelihood - self.penalty @ candidate**2 / 2
        if objective < self.objective * (1 + _SUMMATION_TOLERANCE):
            self.step /= 2
            return
        self.best, self.objective, self.log_likelihood = (
            candidate,
            objective,
            log_likelihood,
        )
        penalized_gradient = (gradient - self.penalty * candidate)[self.used]
        penalized_information = (information + np.diag(self.penalty))[
            np.ix_(self.used, self.used)
        ]
        # Least squares also handles constant or collinear features.
        self.step[self.used] = np.linalg.lstsq(
            penalized_information, penalized_gradient
        )[0]
        self.converged = penalized_gradient @ self.step[self.used] / 2 < TOLERANCE

    def fit(self, centre: Sequence[float]) -> LogisticModel:
        """Return the model after the final step, with its intercept adjusted to uncentred shares."""
        intercept, *weights = (self.best + self.step).tolist()
        return LogisticModel(
            intercept - float(np.dot(weights, centre)),
            tuple(weights),
            self.log_likelihood,
        )
