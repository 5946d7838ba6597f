"""Plausibility and repeatability checks for cell counts."""

from pyspark.sql import DataFrame

from cytocohort.functions.sql import all_of, any_of, exprs, concat_matching_names
from cytocohort.operators.constraints import repeated_keys
from cytocohort.operators.joins import lookup_join
from cytocohort.plans.analysis.frames import fill_missing_populations
from cytocohort.plans.maintenance.recounts import is_usable
from cytocohort.runtime.scratch import materialize
from cytocohort.schema import POPULATIONS

# Below this many cells, counting noise alone gives a 10% frequency a relative error of 10% or more.
MIN_CELLS = 1000
# The chance that five measured counts are all multiples of this is one in ten billion.
ROUNDING_UNIT = 100


def find_implausible_samples(
    wide_samples: DataFrame, min_cells: int = MIN_CELLS
) -> DataFrame:
    """Return samples whose counts pass store constraints but need lab review, with their `issues`.

    A sample is `copied` if others have the same five counts; `n_identical` is that group's size.
    """
    samples = materialize(
        wide_samples.select("sample", "project", *POPULATIONS, "total_count")
    )
    has_min_cells = f"total_count >= {min_cells}"
    duplicates = materialize(repeated_keys(samples.where(has_min_cells), POPULATIONS))
    issues = {
        "copied": "n_rows > 1",
        "few_cells": f"NOT {has_min_cells}",
        "incomplete": any_of(f"{name} IS NULL" for name in POPULATIONS),
        "negative": any_of(f"{name} < 0" for name in POPULATIONS),
        "rounded": all_of(
            [has_min_cells, *(f"{name} % {ROUNDING_UNIT} = 0" for name in POPULATIONS)]
        ),
    }
    return (
        lookup_join(samples, duplicates, POPULATIONS, "left", spread_by="sample")
        .where(any_of(issues.values()))
        .selectExpr(
            "sample",
            "project",
            "total_count",
            "coalesce(n_rows, 1) AS n_identical",
            f"{concat_matching_names(issues)} AS issues",
        )
    )


def compute_repeatability(feed: DataFrame) -> DataFrame:
    """Compute the within-sample variability of replicate instrument counts for each population.

    Uses samples with at least two usable, positive readings. `cv_pct` is the geometric
    coefficient of variation. Samples are weighted equally, so a control measured in every run
    doesn't dominate the estimate.
    """
    readings = feed.where(f"{is_usable(POPULATIONS)} AND count > 0")
    per_population = (
        readings.select("reading_id", "sample_id", "population", "count")
        .distinct()
        .groupBy("population", "sample_id")
        .agg(*exprs("count(*) AS n_readings", "var_samp(ln(count)) AS log_variance"))
        .where("n_readings > 1")
        .groupBy("population")
        .agg(
            *exprs(
                "count(*) AS n_samples",
                "sum(n_readings) AS n_readings",
                "sqrt(expm1(avg(log_variance))) * 100 AS cv_pct",
            )
        )
    )
    return fill_missing_populations(per_population, zeros=["n_samples", "n_readings"])
