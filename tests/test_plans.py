"""Tests that the physical plans of the core queries avoid unnecessary reads and shuffles."""

import re

import pytest
from pyspark.sql import DataFrame

from cytocohort.catalog import QUERIES
from cytocohort.plans.analysis.frames import get_wide_samples
from cytocohort.plans.loading import sheet
from cytocohort.sources.deliveries import read_delivery
from tests.support import LARGE_DATA_SETTINGS, settings


@pytest.fixture
def plan_of(spark, trial_dir, capsys):
    def explain(query: str | DataFrame) -> str:
        df = QUERIES[query](spark, trial_dir) if isinstance(query, str) else query
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


def count_operators(plan: str, operator_name: str) -> int:
    return len(re.findall(rf"^\(\d+\) {operator_name}\b", plan, re.MULTILINE))


def test_relative_frequency_uses_one_shuffle_and_no_window(plan_of):
    plan = plan_of("relative_frequency")
    assert (count_operators(plan, "Exchange"), count_operators(plan, "Window")) == (
        1,
        0,
    )
    assert "cell_count_id" not in plan


@pytest.mark.parametrize("name", ["typed_load", "unpivot_counts"])
def test_narrow_queries_avoid_shuffles_and_prune_remarks(plan_of, name):
    plan = plan_of(name)
    assert count_operators(plan, "Exchange") == 0
    assert "remark" not in plan


@pytest.mark.parametrize(
    "name",
    [
        "relative_frequency",
        "key_lookup",
        "project_overview",
        "cohort_cube",
        "arm_switchers",
    ],
)
def test_large_tables_are_not_broadcast(spark, plan_of, name):
    with settings(spark, LARGE_DATA_SETTINGS):
        assert not re.search(
            "Broadcast|Cartesian|SinglePartition|Python", plan_of(name)
        )


def test_analysis_frame_avoids_pivot(plan_of):
    assert not re.search("Aggregate|Expand", plan_of("analysis_frame"))


def test_load_deduplicates_and_orders_rows_in_one_sort(spark, trial_dir, plan_of):
    with settings(spark, LARGE_DATA_SETTINGS):
        plan = plan_of(
            sheet.deduplicate_and_sort_samples(
                read_delivery(spark, trial_dir, "sample_sheet")
            )
        )
    assert count_operators(plan, "Sort") == 1
    assert len(re.findall(r"\) Exchange\nInput.*treatment", plan)) == 1


def test_load_packs_columns_before_shuffle(spark, trial_dir, plan_of):
    plan = plan_of(
        sheet.deduplicate_and_sort_samples(
            read_delivery(spark, trial_dir, "sample_sheet")
        )
    )
    (n_columns,) = re.findall(r"\) Exchange\nInput \[(\d+)\].*treatment", plan)
    assert int(n_columns) <= 4


def test_rejection_candidates_are_selected_without_shuffling_raw_fields(
    spark, trial_dir, plan_of
):
    df = read_delivery(spark, trial_dir, "sample_sheet")
    with settings(spark, LARGE_DATA_SETTINGS):
        candidates_df = sheet.get_rejection_candidates(
            df, sheet.get_first_line_numbers(df).where("n_rows > 1")
        )
        assert not re.search(r"Exchange\nInput.*(_raw|remark)", plan_of(candidates_df))
        assert candidates_df.count() < df.count() / 10


def test_unique_check_prefilters_rows_before_comparison(plan_of):
    assert re.search(r"Filter\nInput.*content.*_bits", plan_of("unique_check"))
