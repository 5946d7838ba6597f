"""Comparison of responders and non-responders.

Inputs are a cohort's samples in wide format, with normalized labels. The unit of analysis is the
sample: repeat visits count as separate observations, and a patient can appear in both arms.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast

from cytocohort.functions.numeric import percent
from cytocohort.functions.sql import any_of, exprs, named
from cytocohort.functions.text import display_label, population_position
from cytocohort.operators.distributions import cumulative_counts, quantile
from cytocohort.operators.rank_tests import RANK_SUMS, mann_whitney
from cytocohort.plans.analysis.cohorts import ARMS, STANDARD_STUDY, Study
from cytocohort.plans.analysis.frames import (
    adjust_over_populations,
    fill_missing_populations,
    compute_shares,
)
from cytocohort.runtime.scratch import materialize
from cytocohort.schema import POPULATIONS

ARM_NAMES = {"yes": "responders", "no": "non_responders"}
ARM_SIZES = tuple(f"n_{arm} AS n_{name}" for arm, name in ARM_NAMES.items())

# Whiskers extend at most this many interquartile ranges beyond the box.
WHISKER_IQR_MULTIPLIER = 1.5

_BOX_PLOT_KEYS = ["population", "response"]
_QUARTILES = {"q1": 0.25, "median": 0.5, "q3": 0.75}


def compute_arm_statistics(
    samples: DataFrame, panel: Sequence[str] = POPULATIONS
) -> DataFrame:
    """Compute each population's rank sums and per-arm means and quartiles with a single sort.

    Per-arm columns are suffixed with the arm, e.g. `mean_yes` and `q1_no`.
    """
    agg_exprs = {}
    for arm in ARMS:
        agg_exprs[f"mean_{arm}"] = f"try_divide(sum(percentage * {arm}), sum({arm}))"
        agg_exprs |= {
            f"{q}_{arm}": quantile("percentage", p, arm) for q, p in _QUARTILES.items()
        }
    percentages = compute_shares(samples, "response", panel=panel)
    return (
        cumulative_counts(percentages, ["population"], "percentage", ARMS)
        .groupBy("population")
        .agg(*exprs(*RANK_SUMS, *named(agg_exprs)))
    )


def compare_arms(
    samples: DataFrame,
    study: Study = STANDARD_STUDY,
    statistics: DataFrame | None = None,
) -> DataFrame:
    """Return each arm's mean, median and size, and the FDR-adjusted rank test, per population.

    Pass the result of `compute_arm_statistics` as `statistics` to avoid recomputing it.
    """
    if statistics is None:
        statistics = compute_arm_statistics(samples, study.populations)
    mean_median_exprs = (
        f"{stat}_{arm} AS {name}_{stat}_pct"
        for stat in ("mean", "median")
        for arm, name in ARM_NAMES.items()
    )
    test_results = mann_whitney(
        fill_missing_populations(statistics, ["n_yes", "n_no"], study.populations)
    )
    columns = ("population", *mean_median_exprs, "mannwhitney_u", "p_value", *ARM_SIZES)
    return adjust_over_populations(
        test_results.selectExpr(*columns), study.false_discovery_rate, study.populations
    )


def compute_arm_means(samples: DataFrame) -> DataFrame:
    """Compute only the means and sizes reported by `compare_arms`, which avoids ranking."""
    agg_exprs = (
        agg_expr
        for arm, name in ARM_NAMES.items()
        for agg_expr in (
            f"avg(percentage) FILTER (WHERE {ARMS[arm]}) AS {name}_mean_pct",
            f"count_if({ARMS[arm]}) AS n_{name}",
        )
    )
    means = (
        compute_shares(samples, "response")
        .groupBy("population")
        .agg(*exprs(*agg_exprs))
    )
    return fill_missing_populations(means, zeros=["n_responders", "n_non_responders"])


def build_chart_data(means: DataFrame) -> DataFrame:
    """Build chart data with display labels, mean percentages and the response rate.

    `means` is the output of `compute_arm_means` or `compare_arms`.
    """
    response_rate = percent("n_responders", "n_responders + n_non_responders")
    return means.selectExpr(
        "population",
        f"{population_position('population')} AS position",
        f"{display_label('population')} AS label",
        "responders_mean_pct",
        "non_responders_mean_pct",
        "n_responders AS responders",
        "n_non_responders AS non_responders",
        f"coalesce({response_rate}, 0) AS percent_responders",
    )


def materialize_arm_counts(
    samples: DataFrame, *columns: str, panel: Sequence[str] = POPULATIONS
) -> DataFrame:
    """Materialize the counts, response and `columns` of samples in either arm for reuse."""
    arm_samples = samples.where(any_of(ARMS.values()))
    return materialize(arm_samples.select(*columns, "response", *panel, "total_count"))


def _join_box_statistics(
    samples: DataFrame,
    *columns: str,
    panel: Sequence[str] = POPULATIONS,
    statistics: DataFrame | None = None,
) -> DataFrame:
    """Join each percentage with the quartiles and Tukey fences of its population and arm."""
    if statistics is None:
        samples = materialize_arm_counts(samples, *columns, panel=panel)
        statistics = compute_arm_statistics(samples, panel)
    percentages = compute_shares(samples, *columns, "response", panel=panel)
    arm_structs = ", ".join(
        f"struct('{arm}' AS response, {', '.join(f'{q}_{arm} AS {q}' for q in _QUARTILES)})"
        for arm in ARMS
    )
    box_stats = statistics.selectExpr(
        "population", f"inline(array({arm_structs}))"
    ).selectExpr(
        "*",
        f"q1 - {WHISKER_IQR_MULTIPLIER} * (q3 - q1) AS low_fence",
        f"q3 + {WHISKER_IQR_MULTIPLIER} * (q3 - q1) AS high_fence",
    )
    # Safe to broadcast: there are at most two rows per population.
    return percentages.join(broadcast(box_stats), _BOX_PLOT_KEYS)


def compute_box_plots(
    samples: DataFrame,
    study: Study = STANDARD_STUDY,
    statistics: DataFrame | None = None,
) -> DataFrame:
    """Compute exact quartiles and whiskers per population and arm.

    Whiskers end at the most extreme percentages within the fences. Pass the result of
    `compute_arm_statistics` as `statistics` to avoid recomputing it.
    """
    return (
        _join_box_statistics(samples, panel=study.populations, statistics=statistics)
        .groupBy(*_BOX_PLOT_KEYS)
        .agg(
            *exprs(
                "count(*) AS n",
                "min(if(percentage BETWEEN low_fence AND q1, percentage, q1)) AS whisker_low",
                *(f"max({name}) AS {name}" for name in ("q1", "median", "q3")),
                "max(if(percentage BETWEEN q3 AND high_fence, percentage, q3)) AS whisker_high",
            )
        )
    )


def find_outliers(samples: DataFrame) -> DataFrame:
    """Return percentages strictly outside the Tukey fences, with the `side` and `fence` crossed."""
    return (
        _join_box_statistics(samples, "sample")
        .where("percentage NOT BETWEEN low_fence AND high_fence")
        .selectExpr(
            "sample",
            *_BOX_PLOT_KEYS,
            "percentage",
            "if(percentage < low_fence, 'low', 'high') AS side",
            "if(percentage < low_fence, low_fence, high_fence) AS fence",
        )
    )
