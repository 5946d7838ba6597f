"""Differential abundance: a mixed model of each population's raw count out of the sample's total.

    logit(p) = intercept + effect * responds + project effect + patient effect
    count has mean total * p, and variance total * p * (1 - p) * (1 + (total - 1) * rho)

Project and patient are normally distributed random effects, with patients nested in projects. The
overdispersion `rho` is estimated from patients' repeated samples (Williams, 1982), and is used to
reduce each patient to effective successes and trials per arm.

The model is fitted by penalized quasi-likelihood (Breslow and Clayton, 1993). Each pass linearizes
around the patients' shrunken proportions, integrates out the patient effects, aggregates by
project, integrates out the project effects, and aggregates by population. The random effects
themselves are never materialized.
"""

from dataclasses import astuple, dataclass
from math import inf, log, sqrt

import numpy as np
from pyspark.sql import DataFrame, Row

from cytocohort.errors import ModelFitError
from cytocohort.functions.numeric import two_sided_normal_p
from cytocohort.functions.sql import all_of, array_of, exprs, literal
from cytocohort.operators.rows import create_local_df
from cytocohort.plans.analysis.cohorts import ARMS
from cytocohort.plans.analysis.frames import (
    adjust_over_populations,
    compute_frequencies,
    filter_complete_samples,
)
from cytocohort.plans.analysis.response import materialize_arm_counts
from cytocohort.runtime.scratch import materialize, releasing
from cytocohort.schema import POPULATIONS

# Converged once the effect and its standard error change by less than this fraction of the latter.
TOLERANCE = 1e-3
MAX_PASSES = 500

# Score and information columns for a group's intercept ("level") and the response effect.
_DERIVATIVES = (
    "level_score",
    "effect_score",
    "level_weight",
    "cross_weight",
    "effect_weight",
)
_SCHEMA = """population string, n_samples bigint, n_patients bigint, n_projects bigint,
    overdispersion double, log_odds_ratio double, standard_error double, patient_variance double,
    project_variance double, converged boolean"""


@dataclass
class _PopulationModel:
    """The current parameter estimates for one population."""

    intercept: float
    effect: float = 0.0
    standard_error: float = inf
    patient_variance: float = 0.1
    project_variance: float = 0.01
    converged: bool = False

    def advance(self, sums: Row) -> None:
        """Take one Fisher scoring step, scaled so that no coefficient changes by more than 1."""
        covariance = np.linalg.pinv(
            [
                [sums.level_weight, sums.cross_weight],
                [sums.cross_weight, sums.effect_weight],
            ]
        )
        step = covariance @ [sums.level_score, sums.effect_score]
        std_error = sqrt(covariance[1, 1])
        max_change = max(abs(step[1]), abs(std_error - self.standard_error))
        self.converged, self.standard_error = (
            bool(max_change < TOLERANCE * std_error),
            std_error,
        )

        step /= max(1, *abs(step))
        self.intercept, self.effect = self.intercept + step[0], self.effect + step[1]
        self.patient_variance += max(sums.patient_step, -0.9 * self.patient_variance)
        self.project_variance += max(sums.project_step, -0.9 * self.project_variance)


@releasing()
def abundance_tests(samples: DataFrame) -> DataFrame:
    """Return each population's log odds ratio for responders, p-value and variance components.

    Only complete samples are used: a missing count understates the sample's total, which would
    inflate its odds for every other population. Estimates are null if an arm is empty, or if the
    population accounts for none or all of its cells. Raises `ModelFitError` on non-convergence.
    """
    id_cols = ("project_id", "patient_id")
    counts = compute_frequencies(
        materialize_arm_counts(filter_complete_samples(samples), *id_cols),
        *id_cols,
        "response",
    )
    dispersions = _estimate_overdispersions(counts)
    patients = materialize(_compute_effective_counts(counts, dispersions))
    stats = {row.population: row for row in _summarize_populations(patients).collect()}

    models = {
        p: _PopulationModel(log(row.mean / (1 - row.mean)))
        for p, row in stats.items()
        if row.testable
    }
    _fit_models(patients, models)

    def build_row(name: str) -> tuple:
        estimates = astuple(models[name])[1:] if name in models else [None] * 5
        return (
            name,
            *(stats[name].n if name in stats else [0] * 3),
            dispersions[name],
            *estimates,
        )

    p_value = two_sided_normal_p("try_divide(log_odds_ratio, standard_error)")
    results = create_local_df(
        samples.sparkSession, _SCHEMA, map(build_row, POPULATIONS)
    )
    return adjust_over_populations(results.selectExpr("*", f"{p_value} AS p_value"))


def _fit_models(patients: DataFrame, models: dict[str, _PopulationModel]) -> None:
    """Update the models in place, sharing each pass over the data, until all have converged."""
    n_passes = 0
    while active := {
        name: model for name, model in models.items() if not model.converged
    }:
        if n_passes == MAX_PASSES:
            raise ModelFitError(
                f"{', '.join(active)} didn't converge in {MAX_PASSES} passes"
            )
        for sums in _compute_likelihood_sums(patients, active).collect():
            active[sums.population].advance(sums)
        n_passes += 1


def _population_lookup_expr(values: dict[str, str]) -> str:
    """Build a SQL expression that looks up the row's population in `values`; null if absent."""
    entries = ", ".join(f"{literal(name)}, {value}" for name, value in values.items())
    return f"map({entries})[population]"


def _estimate_overdispersions(counts: DataFrame) -> dict[str, float]:
    """Estimate each population's `rho` from the extra-binomial variance within patient and arm."""
    rho = """try_divide(sum(freedom * (scatter - mean * (1 - mean) * counting)),
                        sum(freedom * mean * (1 - mean) * (1 - counting)))"""
    estimates = (
        counts.groupBy("population", "patient_id", "response")
        .agg(
            *exprs(
                "count(*) - 1 AS freedom",
                "avg(1 / total_count) AS counting",
                "avg(count / total_count) AS mean",
                "var_samp(count / total_count) AS scatter",
            )
        )
        .groupBy("population")
        .agg(*exprs(f"least(greatest({rho}, 0), 1)"))
    )
    return dict.fromkeys(POPULATIONS, 0.0) | dict(estimates.collect())


def _compute_effective_counts(
    counts: DataFrame, dispersions: dict[str, float]
) -> DataFrame:
    """Sum counts by population and patient, down-weighting each sample for overdispersion."""
    rho = _population_lookup_expr(
        {name: literal(value) for name, value in dispersions.items()}
    )
    sum_exprs = (
        f"sum(if({arm_filter}, {count_col} / inflation, 0)) AS {prefix}_{arm}"
        for prefix, count_col in (("hits", "count"), ("trials", "total_count"))
        for arm, arm_filter in ARMS.items()
    )
    return (
        counts.selectExpr("*", f"1 + (total_count - 1) * {rho} AS inflation")
        .groupBy("population", "project_id", "patient_id")
        .agg(*exprs("count(*) AS n_samples", *sum_exprs))
    )


def _summarize_populations(patients: DataFrame) -> DataFrame:
    """Return each population's sample, patient and project counts, testability and initial mean."""
    testable = all_of(
        f"any(hits_{arm} > 0) AND any(hits_{arm} < trials_{arm})" for arm in ARMS
    )
    return patients.groupBy("population").agg(
        *exprs(
            "array(sum(n_samples), count(*), count(DISTINCT project_id)) AS n",
            f"{testable} AS testable",
            "avg((hits_yes + hits_no) / (trials_yes + trials_no)) AS mean",
        )
    )


def _compute_likelihood_sums(
    patients: DataFrame, models: dict[str, _PopulationModel]
) -> DataFrame:
    """Compute each population's `_DERIVATIVES` and both variances' scoring steps in one pass.

    A variance's step is zero when the groups' squared scores sum to their expected value, which
    is given by the weights.
    """
    param_names = ("intercept", "effect", "patient_variance", "project_variance")
    param_lookup = _population_lookup_expr(
        {p: array_of(getattr(models[p], x) for x in param_names) for p in models}
    )
    param_exprs = (
        f"{param_lookup}[{index}] AS {name}" for index, name in enumerate(param_names)
    )
    patients = _linearize(
        patients.selectExpr("*", *param_exprs).where("intercept IS NOT NULL")
    )
    sum_exprs = exprs(*(f"sum({name}) AS {name}" for name in _DERIVATIVES))
    projects = (
        _integrate_out_random_effect(patients, "patient_variance")
        .groupBy("population", "project_variance", "project_id")
        .agg(
            *sum_exprs,
            *exprs(
                "sum(level_score * level_score - level_weight) AS excess",
                "sum(level_score * level_weight) AS leaning",
                "sum(level_weight * level_weight) AS squared_weights",
            ),
        )
    )
    # Adjust the patients' `excess` for the project effect, using its posterior mean and variance.
    posterior_mean = "project_variance * level_score"
    posterior_var = "project_variance * shrinkage"
    excess = f"excess - 2 * {posterior_mean} * leaning + (pow({posterior_mean}, 2) + {posterior_var}) * squared_weights"
    step_exprs = exprs(
        f"sum({excess}) / sum(squared_weights) AS patient_step",
        "sum(pow(level_score, 2) - level_weight) / sum(pow(level_weight, 2)) AS project_step",
    )
    return (
        _integrate_out_random_effect(projects, "project_variance")
        .groupBy("population")
        .agg(*sum_exprs, *step_exprs)
    )


def _linearize(patients: DataFrame) -> DataFrame:
    """Add each patient's `_DERIVATIVES`, evaluated at the shrunken proportion (`chance`) per arm.

    The random effects shrink a proportion toward its arm's mean like `prior` extra trials would.
    """
    linear_predictor = {"yes": "(intercept + effect)", "no": "intercept"}
    for template in (
        "1 / (1 + exp(-{fixed})) AS mean_{a}",
        "1 / ((patient_variance + project_variance) * mean_{a} * (1 - mean_{a})) AS prior_{a}",
        "(hits_{a} + prior_{a} * mean_{a}) / (trials_{a} + prior_{a}) AS chance_{a}",
        "trials_{a} * chance_{a} * (1 - chance_{a}) AS weight_{a}",
        """hits_{a} - trials_{a} * chance_{a}
           + weight_{a} * (ln(chance_{a}) - log1p(-chance_{a}) - {fixed}) AS score_{a}""",
    ):
        patients = patients.selectExpr(
            "*", *(template.format(a=arm, fixed=linear_predictor[arm]) for arm in ARMS)
        )
    return patients.selectExpr(
        "*",
        "score_yes + score_no AS level_score",
        "score_yes AS effect_score",
        "weight_yes + weight_no AS level_weight",
        "weight_yes AS cross_weight",
        "weight_yes AS effect_weight",
    )


def _integrate_out_random_effect(groups: DataFrame, variance_col: str) -> DataFrame:
    """Marginalize the `_DERIVATIVES` over each group's random intercept, and add `shrinkage`."""
    correction = f"{variance_col} * cross_weight * shrinkage"
    return groups.selectExpr(
        "*", f"1 / (1 + {variance_col} * level_weight) AS shrinkage"
    ).selectExpr(
        f"* EXCEPT ({', '.join(_DERIVATIVES)})",
        "level_score * shrinkage AS level_score",
        f"effect_score - {correction} * level_score AS effect_score",
        "level_weight * shrinkage AS level_weight",
        "cross_weight * shrinkage AS cross_weight",
        f"effect_weight - {correction} * cross_weight AS effect_weight",
    )
