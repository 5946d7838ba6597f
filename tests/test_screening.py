"""Tests for Bloom filtering of unmatched rows before shuffles, and for compact table output."""

import pytest

from cytocohort.operators.joins import bloom_filter_join, split_by_possible_match
from cytocohort.operators.rows import create_local_df
from cytocohort.plans.loading.normalize import assign_sample_numbers
from cytocohort.sources.versions import publish_tables
from tests.support import (
    LARGE_DATA_SETTINGS,
    list_part_files,
    settings,
    collect_sorted_tuples,
)


@pytest.mark.parametrize("how", ["left", "full", "anti"])
def test_bloom_filter_join_matches_standard_join(spark, how):
    left_df = create_local_df(
        spark, "x int, key string", enumerate(["a", "a", "b", None, "c"])
    )
    right_df = create_local_df(
        spark, "y int, key string", enumerate(["a", "b", "b", None, "d"])
    )
    with settings(spark, LARGE_DATA_SETTINGS):
        actual = collect_sorted_tuples(bloom_filter_join(left_df, right_df, "key", how))
    assert actual == collect_sorted_tuples(left_df.join(right_df, "key", how))


def test_split_by_possible_match_has_few_false_positives(spark):
    candidates_df, unmatched_df = split_by_possible_match(
        spark.range(20_000), spark.range(1_000), "id"
    )
    assert 1_000 <= candidates_df.count() < 1_100
    assert unmatched_df.where("id < 1000").isEmpty()


def test_sequential_ids_are_stored_compactly(spark, tmp_path):
    publish_tables(spark, str(tmp_path), ids=spark.range(0, 100_000, numPartitions=1))
    assert (
        sum(
            part.stat().st_size for part in list_part_files(spark, str(tmp_path), "ids")
        )
        < 10_000
    )
