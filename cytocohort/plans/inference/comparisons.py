"""Rank tests comparing responders with non-responders.

`samples` must be in wide format, with normalized labels.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from cytocohort.operators.false_discovery import adjust_p_values_distributed
from cytocohort.operators.rank_tests import mann_whitney, compute_rank_sums, van_elteren
from cytocohort.plans.analysis.cohorts import ARMS
from cytocohort.plans.analysis.frames import (
    adjust_over_populations,
    fill_missing_populations,
    pool_samples,
    compute_shares,
)
from cytocohort.plans.analysis.response import ARM_SIZES

_TEST_COLUMNS = (*ARM_SIZES, "mannwhitney_u", "p_value")


def _compute_share_rank_sums(
    samples: DataFrame, group_cols: Sequence[str] = ()
) -> DataFrame:
    percentages = compute_shares(samples, *group_cols, "response")
    return compute_rank_sums(
        percentages, [*group_cols, "population"], "percentage", **ARMS
    )


def compare_within_groups(samples: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Run a Mann-Whitney test per group and population, with FDR correction across all tests."""
    keys = [*group_cols, "population"]
    test_results = mann_whitney(_compute_share_rank_sums(samples, group_cols))
    return adjust_p_values_distributed(
        test_results.selectExpr(*keys, *_TEST_COLUMNS), keys
    )


def compare_patients(samples: DataFrame) -> DataFrame:
    """Pool samples by patient and test each population, excluding patients found in both arms."""
    patients = pool_samples(
        samples,
        ["patient_id"],
        "min(response) AS response",
        "min(response) = max(response) AS is_consistent",
    ).where("is_consistent")
    rank_sums = fill_missing_populations(
        _compute_share_rank_sums(patients), zeros=["n_yes", "n_no"]
    )
    return adjust_over_populations(
        mann_whitney(rank_sums).selectExpr("population", *_TEST_COLUMNS)
    )


def compare_across_projects(samples: DataFrame) -> DataFrame:
    """Run a van Elteren test per population, stratified by project."""
    test_results = van_elteren(
        _compute_share_rank_sums(samples, ["project_id"]), ["population"]
    )
    renamed = test_results.withColumnsRenamed(
        {"n_strata": "n_projects", "n_values": "n_samples"}
    )
    return fill_missing_populations(renamed, zeros=["n_projects", "n_samples"])
