"""Tests that approximate queries match brute-force results within their stated error bounds."""

from math import ceil, floor

import numpy as np
import pandas as pd
import pytest

from cytocohort.catalog import load_sql
from cytocohort.plans.analysis.overview import SKETCH_QUANTILES
from cytocohort.plans.analysis.queries import approx_share_quantiles
from cytocohort.plans.inference.queries import bootstrap_mean_difference, median_shift
from cytocohort.plans.quality.queries import approx_distinct_subjects
from cytocohort.schema import POPULATIONS
from tests.datasets import make_store_tables, write_folder
from tests.support import (
    LARGE_DATA_SETTINGS,
    assert_same_rows,
    collect_dicts,
    run_sql,
    settings,
    collect_sorted_tuples,
)


def load_cohort_shares(data_dir: str) -> dict[str, pd.DataFrame]:
    columns = ["population", "patient_id", "arm", "percentage"]
    shares = pd.DataFrame(
        run_sql(data_dir, load_sql("response_shares")), columns=columns
    )
    return {name: shares[shares.population == name] for name in sorted(POPULATIONS)}


def test_approx_quantiles_are_within_rank_error(spark, data_dir):
    groups = run_sql(
        data_dir,
        f"""SELECT [lower(condition), lower(treatment), arm, upper(sample_type), population] AS key,
                   list(percentage ORDER BY percentage) AS shares
            FROM ({load_sql("described_counts")}) WHERE percentage IS NOT NULL GROUP BY key""",
    )
    expected = sorted((tuple(group["key"]), group["shares"]) for group in groups)
    actual = collect_sorted_tuples(approx_share_quantiles(spark, data_dir))
    assert [row[:6] for row in actual] == [
        (*key, len(shares)) for key, shares in expected
    ]
    for row, (_, shares) in zip(actual, expected):
        n = len(shares)
        for estimate, p in zip(row[6:], SKETCH_QUANTILES.values(), strict=True):
            min_rank = max(floor((p - 0.001) * n), 1)
            max_rank = min(ceil((p + 0.001) * n) + 1, n)
            assert shares[min_rank - 1] <= estimate <= shares[max_rank - 1]


def test_approx_distinct_counts_are_within_relative_error(spark, data_dir):
    exact_counts = run_sql(
        data_dir,
        f"""SELECT if(project IS NULL, 'all', 'project'), coalesce(project, 'all'), count(*),
                   count(DISTINCT subject), count(DISTINCT sample)
            FROM ({load_sql("sheet_fields")}) WHERE project IS NOT NULL GROUP BY ROLLUP (project)""",
    )
    expected = sorted(tuple(row.values()) for row in exact_counts)
    actual = collect_sorted_tuples(approx_distinct_subjects(spark, data_dir))
    assert [row[:3] for row in actual] == [row[:3] for row in expected]
    assert [row[3:] for row in actual] == [
        pytest.approx(row[3:], rel=0.05) for row in expected
    ]


def assert_shifts_match_all_pairs(spark, data_dir: str) -> None:
    expected = []
    for population, shares in load_cohort_shares(data_dir).items():
        yes, no = (
            shares.percentage[shares.arm == arm].to_numpy() for arm in ("yes", "no")
        )
        shift = np.median(np.subtract.outer(yes, no)) if len(yes) and len(no) else None
        expected.append(pytest.approx((population, len(yes), len(no), shift), abs=0.01))
    assert collect_sorted_tuples(median_shift(spark, data_dir)) == expected


def test_median_shift_matches_pairwise_reference(spark, data_dir):
    assert_shifts_match_all_pairs(spark, data_dir)


def test_median_shift_handles_out_of_range_shares(spark, tmp_path):
    arms = {"yes": [900, 3], "no": [-700, 40]}
    samples = [
        {"response": a, "counts": [x, 1 - x, 0, 0, None]} for a in arms for x in arms[a]
    ]
    assert_shifts_match_all_pairs(
        spark, write_folder(tmp_path, **make_store_tables(samples))
    )


def test_bootstrap_matches_patient_level_resampling(spark, trial_dir):
    rng = np.random.default_rng(5)
    actual = collect_sorted_tuples(bootstrap_mean_difference(spark, trial_dir))
    for row, shares in zip(actual, load_cohort_shares(trial_dir).values(), strict=True):
        _, n_patients, difference, ci_lower, ci_upper = row
        patients = shares.pivot_table(
            "percentage", "patient_id", "arm", ["sum", "count"], 0
        )
        weights = rng.multinomial(
            len(patients), [1 / len(patients)] * len(patients), 20_000
        )
        sum_no, sum_yes, n_no, n_yes = (weights @ patients.to_numpy()).T
        replicates = sum_yes / n_yes - sum_no / n_no
        means = shares.groupby("arm").percentage.mean()
        assert (n_patients, difference) == pytest.approx(
            (len(patients), means.yes - means.no)
        )
        assert 0.005 < (replicates < ci_lower).mean() < 0.06
        assert 0.94 < (replicates < ci_upper).mean() < 0.995


def test_bootstrap_is_independent_of_partitioning(spark, awkward_dir):
    expected = collect_dicts(bootstrap_mean_difference(spark, awkward_dir))
    with settings(spark, LARGE_DATA_SETTINGS):
        assert_same_rows(
            collect_dicts(bootstrap_mean_difference(spark, awkward_dir)), expected
        )


def test_bootstrap_returns_nulls_for_single_arm(spark, tmp_path):
    folder = write_folder(
        tmp_path, **make_store_tables([{"counts": [1, 2, 3, None, 4]}])
    )
    assert collect_sorted_tuples(bootstrap_mean_difference(spark, folder)) == [
        (name, int(name != "nk_cell"), None, None, None) for name in sorted(POPULATIONS)
    ]
