"""Changes in frequencies between visits. `samples` are wide rows with case-normalized labels.

A *visit* pools a patient's samples by day and sample type. Pooling runs before any window function
to limit skew: even a control donor with a third of all samples reduces to one row per calendar day.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from cytocohort.functions.numeric import correlation
from cytocohort.functions.sql import exprs, over
from cytocohort.operators.distributions import cumulative_counts, quantile
from cytocohort.operators.rank_tests import signed_rank
from cytocohort.plans.analysis.frames import (
    fill_missing_populations,
    pool_samples,
    counts_to_percentages,
    compute_shares,
)
from cytocohort.plans.analysis.response import materialize_arm_counts
from cytocohort.schema import DAY, POPULATIONS

_SERIES_KEY = ("patient_id", "sample_type")


def _with_reference_share(
    samples: DataFrame, keys: Sequence[str], compare_by: str, anchor: str
) -> DataFrame:
    """Return shares pooled by `keys` and `compare_by`, with a reference share in `anchor_pct`.

    The reference has the same keys and population and comes from the row matching `anchor`.
    """
    group_keys = [*keys, compare_by]
    pair_exprs = (
        f"struct({name} AS percentage, max(if({anchor}, {name}, NULL)) {over(keys)} AS anchor_pct) "
        f"AS {name}"
        for name in POPULATIONS
    )
    return (
        counts_to_percentages(pool_samples(samples, group_keys), *group_keys)
        .selectExpr(*group_keys, *pair_exprs)
        .unpivot(group_keys, list(POPULATIONS), "population", "pair")
        .select(*group_keys, "population", "pair.*")
        .where("percentage IS NOT NULL")
    )


def compute_baseline_changes(
    samples: DataFrame, series_keys: Sequence[str] = _SERIES_KEY
) -> DataFrame:
    """Compute each follow-up share's change from day 0, or null if the series has no baseline."""
    return (
        _with_reference_share(
            samples.where(f"{DAY} >= 0"), series_keys, DAY, anchor=f"{DAY} = 0"
        )
        .where(f"{DAY} > 0")
        .withColumnRenamed("anchor_pct", "baseline_pct")
        .selectExpr(
            "*",
            "percentage - baseline_pct AS change_pct",
            "try_divide(percentage, baseline_pct) AS fold_change",
        )
    )


def run_paired_tests(samples: DataFrame) -> DataFrame:
    """Run a signed-rank test on patients' changes from day 0, per population, response and day."""
    changes = compute_baseline_changes(samples, ["patient_id", "response"])
    return signed_rank(changes, ["population", "response", DAY], "change_pct")


def fit_linear_trends(samples: DataFrame) -> DataFrame:
    """Fit a least-squares regression of share on day for each series with at least two visits."""
    return (
        compute_shares(pool_samples(samples, [*_SERIES_KEY, DAY]), *_SERIES_KEY, DAY)
        .groupBy(*_SERIES_KEY, "population")
        .agg(
            *exprs(
                "count(*) AS n_visits",
                f"min({DAY}) AS first_day",
                f"max({DAY}) AS last_day",
                f"regr_slope(percentage, {DAY}) AS slope_per_day",
                f"regr_intercept(percentage, {DAY}) AS intercept_pct",
            )
        )
        .where("n_visits > 1")
    )


def compute_sample_type_agreement(samples: DataFrame) -> DataFrame:
    """Measure per-population agreement of PBMC and whole-blood shares, paired by patient and day."""
    blood_samples = samples.where("sample_type IN ('PBMC', 'WB')")
    agreement = (
        _with_reference_share(
            blood_samples,
            ["patient_id", DAY],
            "sample_type",
            anchor="sample_type = 'WB'",
        )
        .where("sample_type = 'PBMC' AND anchor_pct IS NOT NULL")
        .selectExpr("population", "percentage AS pbmc", "anchor_pct AS wb")
        .groupBy("population")
        .agg(
            *exprs(
                "count(*) AS n_pairs",
                "avg(pbmc) AS pbmc_mean_pct",
                "avg(wb) AS wb_mean_pct",
                "stddev_samp(pbmc - wb) AS sd_difference",
                f"{correlation('pbmc', 'wb')} AS correlation",
            )
        )
    )
    return fill_missing_populations(agreement, zeros=["n_pairs"])


def compute_arm_trajectories(samples: DataFrame) -> DataFrame:
    """Compute summary statistics of sample shares per population, response and day."""
    trajectory_keys = ["population", "response"]
    keys = [*trajectory_keys, DAY]
    shares = compute_shares(
        materialize_arm_counts(samples, "patient_id", DAY),
        "patient_id",
        "response",
        DAY,
    )
    moments = shares.groupBy(*keys).agg(
        *exprs(
            "count(*) AS n_samples",
            "count(DISTINCT patient_id) AS n_patients",
            "avg(percentage) AS mean_pct",
            "stddev_samp(percentage) AS sd_pct",
        )
    )
    medians = (
        cumulative_counts(shares, keys, "percentage")
        .groupBy(*keys)
        .agg(expr(f"{quantile('percentage', 0.5)} AS median_pct"))
    )
    previous_mean = f"lag(mean_pct) {over(trajectory_keys, [DAY])} AS previous_mean_pct"
    return moments.join(medians, keys).selectExpr("*", previous_mean)
