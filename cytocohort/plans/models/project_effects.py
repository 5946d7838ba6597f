"""Project batch effects: share = stratum level + project effect, with ridge-penalized effects.

A stratum is a combination of population, condition and sample type. The fit needs only the count
and mean of the shares in each *cell*, a (project, stratum) pair. Given the levels, a project's
effect depends only on its own cells, so the conjugate gradient method solves for the levels alone.
Each iteration is one pass over the projects that returns one value per stratum. Cells and effects
are never collected to the driver.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from cytocohort.errors import ModelFitError
from cytocohort.functions.sql import exprs
from cytocohort.operators.array_sums import sum_arrays
from cytocohort.operators.joins import lookup_join
from cytocohort.operators.numbering import number_rows
from cytocohort.plans.analysis.frames import compute_shares
from cytocohort.runtime.scratch import materialize

# Converged once the residual norm falls to this fraction of the right-hand side's norm.
TOLERANCE = 1e-11
MAX_STEPS = 10_000

_EFFECT = ["project", "population"]
_STRATUM = ["population", "condition", "sample_type"]


def fit_project_effects(samples: DataFrame) -> DataFrame:
    """Return `n_samples`, `mean_pct` and the fitted `effect` per project and population.

    Expects wide-format samples with normalized labels.
    """
    cells = materialize(
        compute_shares(samples, "project", "condition", "sample_type")
        .groupBy("project", *_STRATUM)
        .agg(*exprs("count(*) AS n", "avg(percentage) AS mean"))
    )
    stratum_aggs = exprs("sum(n) AS size", "sum(n * mean) / sum(n) AS start")
    strata = number_rows(
        cells.groupBy(*_STRATUM).agg(*stratum_aggs), _STRATUM, "stratum", start=0
    )
    # Precondition: centre levels on the stratum mean and scale them so all strata weigh equally.
    cell_struct = "struct(stratum, n, mean - start AS gap, 1 / sqrt(size) AS unit)"
    projects = materialize(
        lookup_join(cells, strata, _STRATUM, spread_by="project")
        .groupBy(*_EFFECT)
        .agg(
            *exprs(
                "sum(n) AS n_samples",
                "sum(n * mean) / sum(n) AS mean_pct",
                f"collect_list({cell_struct}) AS cells",
            )
        )
    )
    levels = _solve_levels(projects.select("cells"), strata.count())

    def add_effects(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            effects, _ = _fit_projects(batch, levels, with_gaps=True)
            yield batch.drop_columns("cells").append_column("effect", pa.array(effects))

    schema = f"{projects.drop('cells').schema.toDDL()}, effect double"
    return projects.mapInArrow(add_effects, schema)


def adjusted_shares(samples: DataFrame, effects: DataFrame) -> DataFrame:
    """Return each share along with `adjusted_pct`, the share minus its project effect."""
    shares = compute_shares(samples, "sample", "project")
    with_effects = lookup_join(
        shares, effects.select(*_EFFECT, "effect"), _EFFECT, spread_by="sample"
    )
    return with_effects.selectExpr(
        *shares.columns, "percentage - effect AS adjusted_pct"
    )


def _fit_projects(
    batch: pa.RecordBatch, levels: np.ndarray, with_gaps: bool
) -> tuple[np.ndarray, np.ndarray]:
    """Return the optimal project effects given `levels`, and weighted residual sums by stratum."""
    project = batch["cells"].value_parent_indices().to_numpy()
    stratum, n, deviation, scale = (
        field.to_numpy() for field in batch["cells"].flatten().flatten()
    )
    residuals = deviation * with_gaps - scale * levels[stratum]
    effects = np.bincount(project, n * residuals) / (np.bincount(project, n) + 1)
    return effects, np.bincount(
        stratum, scale * n * (residuals - effects[project]), len(levels)
    )


def _solve_levels(projects: DataFrame, n_strata: int) -> np.ndarray:
    def compute_residual(levels: np.ndarray, with_gaps: bool) -> np.ndarray:
        fit_batch = partial(_fit_projects, levels=levels, with_gaps=with_gaps)
        return sum_arrays(projects, lambda batch: fit_batch(batch)[1], (n_strata,))

    levels = np.zeros(n_strata)
    direction = residual = compute_residual(levels, with_gaps=True)
    sq_norm = residual @ residual
    threshold = TOLERANCE**2 * max(sq_norm, 1)
    for _ in range(MAX_STEPS):
        if sq_norm <= threshold:
            return levels
        matvec = -compute_residual(direction, with_gaps=False)
        step_size = sq_norm / (direction @ matvec)
        levels, residual = levels + step_size * direction, residual - step_size * matvec
        sq_norm, previous_sq_norm = residual @ residual, sq_norm
        direction = residual + sq_norm / previous_sq_norm * direction
    raise ModelFitError(f"The project effects didn't converge in {MAX_STEPS} steps")
