"""Summaries of the whole store, across projects and cohorts."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from cytocohort.functions.sql import all_of, array_of, exprs, literal, named
from cytocohort.plans.analysis.cohorts import STANDARD_COHORTS, Cohort
from cytocohort.plans.analysis.frames import normalize_labels, counts_to_percentages
from cytocohort.schema import DAY, LABELS, POPULATIONS
from cytocohort.sources.store import Store

SKETCH_QUANTILES = {"p05": 0.05, "q1": 0.25, "median": 0.5, "q3": 0.75, "p95": 0.95}
# The relative rank error of an approximate quantile is about 1 / SKETCH_ACCURACY.
SKETCH_ACCURACY = 10_000


def project_totals(store: Store) -> DataFrame:
    """Return patient, sample, responder and cell totals per project, including empty projects.

    Each level is aggregated before it is joined to its parent, so every join is one-to-one.
    """
    per_sample = store.cell_counts.groupBy("sample_id").agg(
        expr("sum(count) AS total_cells")
    )
    agg_exprs = {
        "n_samples": "count(*)",
        "n_baseline_samples": f"count_if({DAY} = 0)",
        "n_responders": "max(int(lower(response) = 'yes'))",
        "total_cells": "sum(total_cells)",
    }
    per_patient = (
        store.samples.join(per_sample, "sample_id", "left")
        .groupBy("patient_id")
        .agg(*exprs(*named(agg_exprs)))
    )
    per_project = (
        store.patients.join(per_patient, "patient_id", "left")
        .groupBy("project_id")
        .agg(
            *exprs("count(*) AS n_patients", "avg(age) AS mean_age"),
            *exprs(*(f"sum({name}) AS {name}" for name in agg_exprs)),
        )
    )
    all_projects = store.projects.join(per_project, "project_id", "left")
    return all_projects.fillna(0, ["n_patients", *agg_exprs])


def compute_attrition(
    wide_df: DataFrame, cohorts: Sequence[Cohort] = STANDARD_COHORTS
) -> DataFrame:
    """Count the samples and patients remaining after each cohort criterion, in a single pass."""
    steps = [
        (
            cohort.name,
            step,
            criterion,
            all_of(list(cohort.conditions().values())[:step]),
        )
        for cohort in cohorts
        for step, criterion in enumerate(["all", *cohort.criteria])
    ]
    per_patient = wide_df.groupBy("patient_id").agg(
        *exprs(
            *(
                f"count_if({predicate}) AS left_{i}"
                for i, (*_, predicate) in enumerate(steps)
            )
        )
    )
    step_structs = ", ".join(
        f"""struct({literal(name)} AS cohort, {step} AS step, {literal(criterion)} AS criterion,
                   coalesce(sum(left_{i}), 0) AS n_samples, count_if(left_{i} > 0) AS n_patients)"""
        for i, (name, step, criterion, _) in enumerate(steps)
    )
    return per_patient.selectExpr(f"array({step_structs}) AS steps").selectExpr(
        "inline(steps)"
    )


def estimate_share_quantiles(wide_df: DataFrame) -> DataFrame:
    """Estimate `SKETCH_QUANTILES` of the percentages per label combination and population."""
    probabilities = array_of(SKETCH_QUANTILES.values())
    sketch_exprs = (
        f"struct(count({p}) AS n, approx_percentile({p}, {probabilities}, {SKETCH_ACCURACY}) AS at) AS {p}"
        for p in POPULATIONS
    )
    return (
        counts_to_percentages(normalize_labels(wide_df), *LABELS)
        .groupBy(*LABELS)
        .agg(*exprs(*sketch_exprs))
        .unpivot(list(LABELS), list(POPULATIONS), "population", "sketch")
        .where("sketch.n > 0")
        .selectExpr(
            *LABELS,
            "population",
            "sketch.n",
            *(
                f"sketch.at[{index}] AS {name}"
                for index, name in enumerate(SKETCH_QUANTILES)
            ),
        )
    )
