"""A linear mixed model of each share: fixed response and day effects, random patient intercepts.

A patient's sample count, means and scatter matrix are sufficient statistics, and patients with the
same sample count can be aggregated. N samples allow fewer than sqrt(2 N) distinct counts, so one
pass produces a small summary from which the likelihood can be computed exactly.
"""

from collections.abc import Sequence
from itertools import combinations_with_replacement

import numpy as np
from pyspark.sql import DataFrame, Row

from cytocohort.functions.sql import exprs
from cytocohort.operators.rows import create_local_df
from cytocohort.plans.analysis.cohorts import ARMS
from cytocohort.plans.analysis.frames import compute_shares
from cytocohort.schema import DAY, POPULATIONS

ESTIMATES = (
    "intercept",
    "response_effect",
    "response_se",
    "day_effect",
    "patient_variance",
    "residual_variance",
)

_VARIABLES = ("responds", "day", "percentage")
_VARIABLE_PAIRS = tuple(combinations_with_replacement(_VARIABLES, 2))

# Grid of patient-to-residual variance ratios used to bracket the likelihood's local maxima.
_RATIO_GRID = np.concatenate([[0], np.logspace(-14, 26, 321)])
_BISECTION_STEPS = 50


def response_effects(samples: DataFrame) -> DataFrame:
    """Return each population's sample and patient counts and maximum-likelihood `ESTIMATES`.

    Estimates are null if response, day and the intercept are collinear, or if the likelihood has
    no maximum.
    """
    summaries = _summarize_by_size(samples).collect()

    def build_row(name: str) -> tuple:
        rows = [row for row in summaries if row.population == name]
        counts = sum(row.size * row.patients for row in rows), sum(
            row.patients for row in rows
        )
        estimates = (
            _ProfileLikelihood(rows).maximize() if _is_identified(rows) else None
        )
        return name, *counts, *(estimates or [None] * len(ESTIMATES))

    estimates_ddl = ", ".join(f"{name} double" for name in ESTIMATES)
    schema = f"population string, n_samples bigint, n_patients bigint, {estimates_ddl}"
    return create_local_df(samples.sparkSession, schema, map(build_row, POPULATIONS))


def _summarize_by_size(samples: DataFrame) -> DataFrame:
    """Aggregate between- and within-patient moments by population and samples per patient."""
    day_aggs = [(agg, arm) for agg in ("min", "max") for arm in ARMS]
    per_patient = (
        compute_shares(samples, "patient_id", "response", DAY)
        .selectExpr("*", f"double({ARMS['yes']}) AS responds", f"{DAY} AS day")
        .groupBy("population", "patient_id")
        .agg(
            *exprs(
                "count(*) AS size",
                *(f"avg({x}) AS {x}" for x in _VARIABLES),
                *(
                    f"covar_pop({x}, {y}) * count(*) AS {x}_{y}"
                    for x, y in _VARIABLE_PAIRS
                ),
                *(
                    f"{agg}(if({ARMS[arm]}, day, NULL)) AS {agg}_day_{arm}"
                    for agg, arm in day_aggs
                ),
            )
        )
    )
    return per_patient.groupBy("population", "size").agg(
        *exprs(
            "count(*) AS patients",
            f"array({', '.join(f'avg({x})' for x in _VARIABLES)}) AS means",
            f"array({', '.join(f'covar_pop({x}, {y})' for x, y in _VARIABLE_PAIRS)}) AS covariances",
            f"array({', '.join(f'sum({x}_{y})' for x, y in _VARIABLE_PAIRS)}) AS scatter",
            *(f"{agg}({agg}_day_{arm}) AS {agg}_day_{arm}" for agg, arm in day_aggs),
        )
    )


def _is_identified(rows: Sequence[Row]) -> bool:
    """Check that the design has full rank: both arms are present and one spans multiple days."""
    days_by_arm = [
        {row[f"{agg}_day_{arm}"] for row in rows for agg in ("min", "max")} - {None}
        for arm in ARMS
    ]
    return all(days_by_arm) and any(len(days) > 1 for days in days_by_arm)


def _pad_for_intercept(upper_triangle: Sequence[float]) -> np.ndarray:
    """Build a symmetric matrix with a leading zero row and column for the intercept."""
    matrix = np.zeros((4, 4))
    rows, columns = np.triu_indices(3)
    matrix[rows + 1, columns + 1] = matrix[columns + 1, rows + 1] = upper_triangle
    return matrix


class _ProfileLikelihood:
    """The likelihood as a function of the variance ratio, with all other parameters profiled out.

    Matrices are indexed by (intercept, responds, day, percentage), centred on the overall means.
    """

    def __init__(self, rows: Sequence[Row]):
        self.sizes = np.array([row.size for row in rows], float)
        self.patients = np.array([row.patients for row in rows], float)
        self.n = self.sizes @ self.patients
        means = np.array([row.means for row in rows])
        self.centre = (self.sizes * self.patients) @ means / self.n
        offsets = np.column_stack([np.ones(len(rows)), means - self.centre])
        covariances = np.array([_pad_for_intercept(row.covariances) for row in rows])
        second_moments = covariances + offsets[:, :, None] * offsets[:, None, :]
        self.between = self.patients[:, None, None] * second_moments
        self.within = sum(_pad_for_intercept(row.scatter) for row in rows)

    def maximize(self) -> list[float] | None:
        """Return the maximum-likelihood `ESTIMATES`, or None if the likelihood is unbounded."""
        if not self._has_residual_scatter():
            return None
        slopes = np.array([self._slope(ratio) for ratio in _RATIO_GRID])
        sign_changes = np.flatnonzero((slopes[:-1] < 0) & (slopes[1:] >= 0))
        local_optima = (
            self._bisect(_RATIO_GRID[i], _RATIO_GRID[i + 1]) for i in sign_changes
        )
        ratio = min([0.0, *local_optima], key=self._deviance)

        moments, residual = self._regress(ratio)
        residual_var = residual @ moments @ residual / self.n
        centred_intercept, response_effect, day_effect = -residual[:3]
        intercept = centred_intercept + residual[1:] @ self.centre
        response_se = np.sqrt(residual_var * np.linalg.inv(moments[:3, :3])[1, 1])
        return [
            intercept,
            response_effect,
            response_se,
            day_effect,
            ratio * residual_var,
            residual_var,
        ]

    def _has_residual_scatter(self) -> bool:
        """Check for within-patient variance not explained by response, day or rounding error."""
        xtx = self.within[1:3, 1:3]
        xty = self.within[1:3, 3]
        total_ss = self.within[3, 3]
        residual_ss = total_ss - xty @ np.linalg.lstsq(xtx, xty)[0]
        magnitude = self.n * self.centre[2] ** 2 + self.sizes @ self.between[:, 3, 3]
        return residual_ss > 1e-13 * total_ss + 1e-26 * magnitude

    def _weights(self, ratio: float) -> np.ndarray:
        return self.sizes / (1 + self.sizes * ratio)

    def _regress(self, ratio: float) -> tuple[np.ndarray, np.ndarray]:
        """Return the weighted moments, and the GLS residual as a linear combination of variables."""
        moments = self.within + np.tensordot(self._weights(ratio), self.between, 1)
        # At extreme ratios the equations are badly scaled and can be singular in double precision.
        scale = np.sqrt(moments.diagonal()[:3])
        scaled_moments = moments[:3, :3] / np.outer(scale, scale)
        coefficients = (
            np.linalg.lstsq(scaled_moments, moments[:3, 3] / scale)[0] / scale
        )
        return moments, np.append(-coefficients, 1)

    def _deviance(self, ratio: float) -> float:
        moments, residual = self._regress(ratio)
        log_determinant = self.patients @ np.log1p(self.sizes * ratio)
        return self.n * np.log(residual @ moments @ residual) + log_determinant

    def _slope(self, ratio: float) -> float:
        """Return the derivative of the deviance with respect to the variance ratio."""
        moments, residual = self._regress(ratio)
        weights = self._weights(ratio)
        neg_rss_slope = weights**2 @ (self.between @ residual @ residual)
        return self.patients @ weights - self.n * neg_rss_slope / (
            residual @ moments @ residual
        )

    def _bisect(self, lower: float, upper: float) -> float:
        for _ in range(_BISECTION_STEPS):
            midpoint = (lower + upper) / 2
            lower, upper = (
                (midpoint, upper) if self._slope(midpoint) < 0 else (lower, midpoint)
            )
        return upper
