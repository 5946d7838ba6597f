"""Analyses that require exact ranks of population shares."""

from itertools import combinations, permutations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from cytocohort.functions.numeric import correlation, exact_product
from cytocohort.functions.sql import exprs
from cytocohort.operators.distributions import average_rank, cumulative_counts
from cytocohort.operators.joins import lookup_join
from cytocohort.operators.rank_tests import AUC, RANK_SUMS
from cytocohort.operators.rows import fill_missing_keys, create_literal_df
from cytocohort.operators.running import add_running_totals
from cytocohort.plans.analysis.cohorts import ARMS
from cytocohort.plans.analysis.frames import (
    fill_missing_populations,
    pool_samples,
    compute_shares,
)
from cytocohort.plans.analysis.response import ARM_SIZES, materialize_arm_counts
from cytocohort.schema import POPULATIONS

_POPULATION_PAIRS = tuple(combinations(sorted(POPULATIONS), 2))


def compute_rank_correlations(samples: DataFrame) -> DataFrame:
    """Compute Spearman's correlation per arm and population pair over pairwise-complete samples."""
    rank_columns = (
        f"max(if(population = '{population}', ranks.{other}, NULL)) AS {population}_with_{other}"
        for population, other in permutations(POPULATIONS, 2)
    )
    rank_pairs = ", ".join(
        f"'{a}', '{b}', {a}_with_{b}, {b}_with_{a}" for a, b in _POPULATION_PAIRS
    )
    keys = ["response", "population_a", "population_b"]
    correlations = (
        _compute_pairwise_ranks(samples)
        .groupBy("response", "sample")
        .agg(*exprs(*rank_columns))
        .selectExpr(
            "response",
            f"stack({len(_POPULATION_PAIRS)}, {rank_pairs}) AS (population_a, population_b, x, y)",
        )
        .where("x IS NOT NULL AND y IS NOT NULL")
        .groupBy(*keys)
        .agg(*exprs("count(*) AS n", f"{correlation('x', 'y')} AS spearman"))
    )
    expected_keys = [(arm, *pair) for arm in ARMS for pair in _POPULATION_PAIRS]
    return fill_missing_keys(
        create_literal_df(samples.sparkSession, keys, expected_keys),
        correlations,
        zeros=["n"],
    )


def _compute_pairwise_ranks(samples: DataFrame) -> DataFrame:
    """Return shares with a `ranks` struct containing one field per population.

    Each field is the share's rank among samples where that population is non-null. Keeping a
    separate cumulative count per population yields all ranks from a single sort.
    """
    non_null_flags = ", ".join(f"{name} IS NOT NULL AS {name}" for name in POPULATIONS)
    counts = materialize_arm_counts(samples, "sample").selectExpr(
        "*", f"struct({non_null_flags}) AS has"
    )
    shares = compute_shares(counts, "sample", "response", "has")

    group_keys = ["response", "population"]
    presence_conditions = {name: f"has.{name}" for name in POPULATIONS}
    rank_fields = ", ".join(f"{average_rank(name)} AS {name}" for name in POPULATIONS)
    ranks = cumulative_counts(
        shares, group_keys, "percentage", presence_conditions
    ).selectExpr(*group_keys, "percentage", f"struct({rank_fields}) AS ranks")
    return lookup_join(shares, ranks, [*group_keys, "percentage"], spread_by="sample")


def compute_donor_percentiles(
    samples: DataFrame, donor_condition: str = "healthy"
) -> DataFrame:
    """Compute the percentile of each patient sample's shares among donors of the same sample type.

    Samples are pooled so each donor counts once. Each donor share becomes two half-weight rows
    that sort just before and after any tied patient shares. The running count of these rows gives
    the percentile's numerator, which avoids joining patient shares to donors.
    """
    group_keys = ["sample_type", "population"]
    is_donor = col("condition") == donor_condition
    donors = pool_samples(samples.where(is_donor), ["patient_id", "sample_type"])
    donor_weights = compute_shares(donors, "patient_id", "sample_type").selectExpr(
        *group_keys,
        "percentage",
        "explode(array(-1, 1)) AS side",
        "CAST(patient_id AS string) AS owner",
        "1L AS halves",
    )
    patient_shares = compute_shares(
        samples.where(~is_donor), "sample", "sample_type"
    ).selectExpr(
        *group_keys, "percentage", "0 AS side", "sample AS owner", "0L AS halves"
    )
    return (
        add_running_totals(
            patient_shares.union(donor_weights),
            group_keys,
            ["percentage", "side", "owner"],
            ["halves"],
        )
        .where("side = 0")
        .selectExpr(
            "owner AS sample",
            "population",
            "percentage",
            "halves_total DIV 2 AS n_reference",
            "try_divide(100 * halves_so_far, halves_total) AS percentile",
        )
    )


def find_best_cutoffs(samples: DataFrame) -> DataFrame:
    """Compute each population's AUC as a response marker and the cutoff that maximizes Youden's J.

    A `high` rule predicts response at or above the cutoff, a `low` rule at or below it.
    """
    correct_counts = {
        "high": ("yes_total - yes_so_far + yes", "no_so_far - no"),
        "low": ("yes_so_far", "no_total - no_so_far"),
    }
    best_rules = (
        f"""min(struct(
                -{exact_product(true_positives, "no_total")} - {exact_product(true_negatives, "yes_total")},
                percentage AS cutoff_pct,
                try_divide({true_positives}, yes_total) AS sensitivity,
                try_divide({true_negatives}, no_total) AS specificity)) AS {direction}"""
        for direction, (true_positives, true_negatives) in correct_counts.items()
    )
    markers = (
        cumulative_counts(
            compute_shares(samples, "response"), ["population"], "percentage", ARMS
        )
        .groupBy("population")
        .agg(*exprs(*RANK_SUMS, *best_rules))
        .selectExpr("*", f"{AUC} AS auc")
        .selectExpr(
            "*", "CASE WHEN auc >= 0.5 THEN high WHEN auc < 0.5 THEN low END AS rule"
        )
    )
    return fill_missing_populations(markers, zeros=["n_yes", "n_no"]).selectExpr(
        "population",
        *ARM_SIZES,
        "auc",
        "CASE WHEN auc >= 0.5 THEN 'high' WHEN auc < 0.5 THEN 'low' END AS direction",
        "rule.cutoff_pct",
        "rule.sensitivity",
        "rule.specificity",
    )
