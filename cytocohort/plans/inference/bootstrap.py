"""Patient-level Poisson bootstrap of the difference in mean percentage between arms.

When n patients are sampled with replacement, each patient's weight is approximately Poisson(1), so
tasks can draw weights independently (Chamandy et al., 2012) and compute all replicates in a single
pass. Weights are derived by hashing patient and replicate, so they don't depend on partitioning.
"""

from math import exp, factorial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from cytocohort.functions.sql import exprs
from cytocohort.operators.array_sums import as_matrix, sum_arrays
from cytocohort.operators.rows import create_local_df
from cytocohort.plans.analysis.cohorts import ARMS
from cytocohort.plans.analysis.frames import counts_to_percentages
from cytocohort.schema import POPULATIONS

REPLICATES = 1000
CI_QUANTILES = (0.025, 0.975)

_POISSON_CDF = np.cumsum([exp(-1) / factorial(k) for k in range(16)])
_PATIENT_BATCH_SIZE = 256
_SCHEMA = "population string, n_patients bigint, difference_pct double, ci_low double, ci_high double"


def compute_mean_difference_intervals(
    samples: DataFrame, n_replicates: int = REPLICATES, seed: int = 0
) -> DataFrame:
    """Return the patient count, observed mean difference (yes - no) and 95% CI per population."""
    agg_exprs = {
        f"{name}_{arm}_{agg_func}": f"coalesce({agg_func}({name}) FILTER (WHERE {predicate}), 0)"
        for name in POPULATIONS
        for arm, predicate in ARMS.items()
        for agg_func in ("sum", "count")
    }
    patients = (
        counts_to_percentages(samples, "patient_id", "response")
        .groupBy("patient_id")
        .agg(*exprs(*(f"{agg_expr} AS {name}" for name, agg_expr in agg_exprs.items())))
        .selectExpr(f"xxhash64({seed}, patient_id) AS draw", *agg_exprs)
    )

    def compute_replicate_sums(batch: pa.RecordBatch) -> np.ndarray:
        """Sum arm totals and patient counts by replicate and population. Index 0 is unresampled."""
        arm_totals = as_matrix(batch, list(agg_exprs)).reshape(
            len(batch), len(POPULATIONS), 4
        )
        has_observations = arm_totals[:, :, 1] + arm_totals[:, :, 3] > 0
        metrics = np.dstack([arm_totals, has_observations])
        patient_seeds = batch["draw"].to_numpy().view(np.uint64)
        chunks = (
            slice(i, i + _PATIENT_BATCH_SIZE)
            for i in range(0, len(batch), _PATIENT_BATCH_SIZE)
        )
        return sum(
            np.tensordot(
                _compute_bootstrap_weights(patient_seeds[c], n_replicates),
                metrics[c],
                1,
            )
            for c in chunks
        )

    sums = sum_arrays(
        patients, compute_replicate_sums, (1 + n_replicates, len(POPULATIONS), 5)
    )
    rows = (
        (name, *_compute_interval(sums[:, index]))
        for index, name in enumerate(POPULATIONS)
    )
    return create_local_df(samples.sparkSession, _SCHEMA, rows)


def _compute_bootstrap_weights(
    patient_seeds: np.ndarray, n_replicates: int
) -> np.ndarray:
    """Return a replicate-by-patient weight matrix. Row 0 is all ones, for the observed data."""
    # Constants are from the SplitMix64 generator.
    bits = (
        patient_seeds
        + np.arange(1 + n_replicates, dtype=np.uint64)[:, None] * 0x9E3779B97F4A7C15
    )
    bits = (bits ^ (bits >> 30)) * 0xBF58476D1CE4E5B9
    bits = (bits ^ (bits >> 27)) * 0x94D049BB133111EB
    weights = np.searchsorted(_POISSON_CDF, (bits ^ (bits >> 31)) / 2.0**64).astype(
        float
    )
    weights[0] = 1
    return weights


def _compute_interval(sums: np.ndarray) -> tuple:
    """Return the patient count, mean difference and CI bounds from observed and replicate sums."""
    sum_yes, n_yes, sum_no, n_no, n_patients = sums.T
    has_both_arms = (n_yes > 0) & (n_no > 0)
    if not has_both_arms[0]:
        return int(n_patients[0]), None, None, None
    observed_diff, *replicate_diffs = (
        sum_yes[has_both_arms] / n_yes[has_both_arms]
        - sum_no[has_both_arms] / n_no[has_both_arms]
    )
    return (
        int(n_patients[0]),
        observed_diff,
        *np.quantile(replicate_diffs or [observed_diff], CI_QUANTILES),
    )
