"""Tests for the generic operators, with settings that force their large-data code paths."""

from itertools import accumulate, groupby
from random import Random

import numpy as np
import pytest
from pyspark.sql.functions import spark_partition_id

from cytocohort.functions.sql import exprs
from cytocohort.operators.components import connected_components
from cytocohort.operators.distributions import cumulative_counts, quantile
from cytocohort.operators.false_discovery import adjust_few, adjust_p_values_distributed
from cytocohort.operators.joins import flag_possible_matches, lookup_join
from cytocohort.operators.numbering import number_in_file_order, number_rows
from cytocohort.operators.rank_tests import mann_whitney, compute_rank_sums
from cytocohort.operators.rows import (
    first_per_key,
    create_local_df,
    multiset_difference,
)
from cytocohort.operators.running import BLOCK, add_running_totals
from cytocohort.runtime import files
from cytocohort.runtime.scratch import (
    materialize,
    materialize_result,
    release,
    releasing,
)
from cytocohort.runtime.session import run_concurrently
from tests.support import LARGE_DATA_SETTINGS, settings, collect_sorted_tuples


@pytest.fixture(autouse=True)
def as_if_large(spark):
    with settings(spark, LARGE_DATA_SETTINGS):
        yield


@pytest.mark.parametrize("how", ["inner", "left", "semi", "anti"])
def test_lookup_join_matches_standard_join(spark, how):
    key_expr = "CASE id % 3 WHEN 0 THEN 0 WHEN 1 THEN id % 700 END AS key"
    df = spark.range(6000).selectExpr(key_expr, "id")
    lookup_df = spark.range(0, 700, 2).selectExpr("id AS key", "-id AS value")
    actual_df = lookup_join(df, lookup_df, ["key"], how, spread_by="id")
    assert collect_sorted_tuples(actual_df) == collect_sorted_tuples(
        df.join(lookup_df, "key", how)
    )


@pytest.mark.parametrize("hot_key", ["0", "NULL"])
def test_lookup_join_distributes_skewed_key_across_partitions(spark, hot_key):
    df = spark.range(60_000).selectExpr(f"if(id % 2 = 0, {hot_key}, id) AS key", "id")
    lookup_df = spark.range(60_000).selectExpr("id AS key", "-id AS value")
    joined_df = lookup_join(df, lookup_df, ["key"], "left", spread_by="id")
    sizes = [
        size for _, size in joined_df.groupBy(spark_partition_id()).count().collect()
    ]
    assert sum(sizes) == 60_000
    assert max(sizes) < 15_000


def test_rows_are_numbered_in_code_point_order(spark):
    codes = ["Ｚ", "𝐀", "B", "a", "", *(f"pt{i}" for i in range(300))]
    df = create_local_df(spark, "code string", zip(codes)).repartition(5)
    assert collect_sorted_tuples(number_rows(df, ["code"], "n", start=7)) == [
        *enumerate(sorted(codes), 7)
    ]


def test_file_order_is_preserved_across_files_and_splits(spark, tmp_path):
    for name, lines in {
        "a": range(1, 10),
        "b": range(10, 900),
        "c": range(900, 1000),
    }.items():
        (tmp_path / name).write_text("".join(f"{line}\n" for line in lines))
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "500"}):
        numbered_df = number_in_file_order(spark.read.text(str(tmp_path)), "n")
    assert collect_sorted_tuples(numbered_df) == [
        (line, str(line)) for line in range(1, 1000)
    ]


def test_part_files_sort_numerically_beyond_zero_padding(spark, tmp_path):
    parts = [("20000", "000"), ("99999", "999"), ("99999", "1000"), ("100000", "000")]
    for position, (task_id, file_index) in enumerate(parts, 1):
        (tmp_path / f"part-{task_id}-0a-c7b1-c{file_index}.txt").write_text(
            str(position)
        )
    numbered_df = number_in_file_order(spark.read.text(str(tmp_path)), "n")
    assert collect_sorted_tuples(numbered_df) == [(i, str(i)) for i in range(1, 5)]


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark):
    flagged_df = flag_possible_matches(
        spark.range(200_000), spark.range(0, 200_000, 10), "id", "flag"
    )
    false_negatives, false_positives = flagged_df.selectExpr(
        "count_if(id % 10 = 0 AND NOT flag)", "count_if(id % 10 > 0 AND flag)"
    ).first()
    assert false_negatives == 0
    assert false_positives < 20


def test_only_in_scope_intermediates_are_released(spark, awkward_dir):
    source_df = spark.read.parquet(f"{awkward_dir}/samples.parquet")
    unscoped_df = materialize(spark.range(1))
    with releasing():
        (scoped_df,) = run_concurrently(
            spark, {"step": lambda: materialize(spark.range(1))}
        ).values()
        paths = [df.inputFiles()[0] for df in (source_df, unscoped_df, scoped_df)]
    release(source_df)
    assert [files.exists(spark, path) for path in paths] == [True, True, False]


def test_materialized_result_is_readable_after_intermediates_are_released(spark):
    paths = []

    def build_result():
        intermediate_df = materialize(spark.range(3))
        paths.extend(intermediate_df.inputFiles())
        return intermediate_df.where("id > 0")

    assert collect_sorted_tuples(materialize_result(build_result)) == [(1,), (2,)]
    assert not any(files.exists(spark, path) for path in paths)


def test_running_totals_accumulate_across_bounded_blocks(spark):
    rng = Random(2)
    rows = [
        (rng.choice(["hot"] * 6 + ["a", None]), i, rng.randrange(9)) for i in range(400)
    ]
    df = create_local_df(spark, "g string, i bigint, w bigint", rows)
    actual_df = add_running_totals(df, ["g"], ["i"], ["w"])
    expected = []
    for _, group_rows in groupby(
        sorted(rows, key=lambda row: str(row[0])), lambda row: row[0]
    ):
        _, indices, weights = zip(*group_rows)
        expected += [
            (i, cumsum, sum(weights)) for i, cumsum in zip(indices, accumulate(weights))
        ]
    assert collect_sorted_tuples(actual_df, "i", "w_so_far", "w_total") == sorted(
        expected
    )
    assert max(size for _, size in actual_df.groupBy(BLOCK).count().collect()) <= 7


def test_row_numbers_and_ranks_are_stable_after_shuffle_output_loss(spark):
    df = spark.range(500).selectExpr("id", "id % 3 AS g", "hash(id) % 90 AS x")
    numbered_df = number_rows(df, ["x", "id"], "n")
    results = [
        add_running_totals(numbered_df, ["g"], ["id"], ["n"]),
        compute_rank_sums(df, ["g"], "x", yes="id % 2 = 0", no="id % 2 = 1"),
    ]
    expected = [sorted(result.collect()) for result in results]
    spark_env = spark._jvm.org.apache.spark.SparkEnv.get()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
    assert [sorted(result.collect()) for result in results] == expected


def test_quantiles_are_exact(spark):
    rng = np.random.default_rng(3)
    groups = [
        [7.0],
        [1.0, 2.0],
        rng.normal(size=201),
        rng.integers(0, 4, 100).astype(float),
    ]
    levels = [0, 0.05, 0.25, 0.5, 0.75, 1]
    df = create_local_df(
        spark, "g int, x double", ((g, x) for g in range(4) for x in groups[g])
    )
    counts_df = cumulative_counts(df, ["g"], "x")
    actual_df = counts_df.groupBy("g").agg(
        *exprs(*(quantile("x", level) for level in levels))
    )
    expected = [np.quantile(values, levels) for values in groups]
    np.testing.assert_allclose(
        [row[1:] for row in collect_sorted_tuples(actual_df)], expected, rtol=1e-12
    )


def test_mann_whitney_matches_known_results(spark):
    cases = [
        ([1, 2, 3], [4, 5, 6], 0, 0.1, "exact"),
        ([19, 22, 16, 29, 24], [20, 11, 17, 12], 17, 1 / 9, "exact"),
        ([1, 4], [2, 3], 2, 1, "exact"),
        (range(1, 9), range(9, 18), 0, 1 / 12155, "exact"),
        (range(9, 18), range(1, 9), 72, 1 / 12155, "exact"),
        (range(1, 10), range(10, 19), 0, 0.000412294802, "asymptotic"),
        ([1, 2, 2, 3], [2, 3, 4, 5], 2.5, 0.136658247738, "asymptotic"),
        ([5, 5], [5, 5, 5], 3, 1, "asymptotic"),
        ([1, 2], [None], None, None, None),
    ]
    rows = [
        (i, arm, x) for i, case in enumerate(cases) for arm in (0, 1) for x in case[arm]
    ]
    df = create_local_df(spark, "test int, arm int, x bigint", rows)
    result_df = mann_whitney(
        compute_rank_sums(df, ["test"], "x", yes="arm = 0", no="arm = 1")
    )
    actual = collect_sorted_tuples(
        result_df, "test", "mannwhitney_u", "p_value", "method"
    )
    assert actual == [
        (test_id, u, p and pytest.approx(p, rel=1e-9), method)
        for test_id, (_, _, u, p, method) in enumerate(cases)
    ]


@pytest.mark.parametrize(
    "adjust", [adjust_few, lambda df: adjust_p_values_distributed(df, ["test"])]
)
@pytest.mark.parametrize(
    "p_values",
    [[0.05], [0.01, 0.04, 0.03, None, 0.2], [(i % 17 / 17) ** 3 for i in range(60)]],
)
def test_fdr_correction_matches_benjamini_hochberg(spark, adjust, p_values):
    ranked = list(enumerate(sorted(p for p in p_values if p is not None), 1))
    expected = [
        (
            None
            if p is None
            else min(q * len(ranked) / rank for rank, q in ranked if q >= p)
        )
        for p in p_values
    ]
    result_df = adjust(
        create_local_df(spark, "test int, p_value double", enumerate(p_values))
    )
    _, _, adjusted, significant = zip(*collect_sorted_tuples(result_df))
    assert list(adjusted) == pytest.approx(expected)
    assert list(significant) == [p is not None and p < 0.05 for p in expected]


def test_first_per_key_preserves_nulls_in_first_row(spark):
    rows = [
        ("a", 2, None),
        ("a", 3, "later"),
        ("a", 1, "out"),
        ("b", 1, "out"),
        (None, 5, "x"),
    ]
    df = create_local_df(spark, "key string, line int, value string", rows)
    actual_df = first_per_key(df, ["key"], "line", among="line > 1")
    assert collect_sorted_tuples(actual_df) == [(None, 5, "x", 1), ("a", 2, None, 2)]


def test_multiset_difference_counts_duplicates_and_is_null_safe(spark):
    left_df = create_local_df(spark, "x string", zip(["a", "a", None, "b"]))
    right_df = create_local_df(spark, "x string", zip(["a", None, "c"]))
    assert collect_sorted_tuples(multiset_difference(left_df, right_df)) == [
        ("a", 2, 1),
        ("b", 1, 0),
        ("c", 0, 1),
    ]


def test_multiset_difference_packs_string_columns_without_collisions(spark, capsys):
    schema = "a string, n double, b string"
    left_df = create_local_df(
        spark, schema, [("x,", 1.0, "y"), (None, 1.0, ""), ("z", -0.0, "z")]
    )
    right_df = create_local_df(
        spark, schema, [("x", 1.0, ",y"), ("", 1.0, None), ("z", 0.0, "z")]
    )
    actual_df = multiset_difference(left_df, right_df)
    actual_df.explain()
    assert "keys=[a#" not in capsys.readouterr().out
    assert collect_sorted_tuples(actual_df) == [
        (None, 1.0, "", 1, 0),
        ("", 1.0, None, 0, 1),
        ("x", 1.0, ",y", 0, 1),
        ("x,", 1.0, "y", 1, 0),
    ]


def test_connected_components_on_long_chain_star_and_pairs(spark):
    edges = [(f"chain-{i}", f"chain-{i + 1}") for i in range(150)]
    edges += [("star-0", f"star-{i}") for i in range(100)]
    edges += [(f"pair{i}-0", f"pair{i}-1") for i in range(10)] * 2
    labels_df = connected_components(
        create_local_df(spark, "a string, b string", edges)
    )
    nodes, components = zip(*collect_sorted_tuples(labels_df))
    assert list(nodes) == sorted({node for edge in edges for node in edge})
    assert [c.split("-")[0] for c in components] == [
        node.split("-")[0] for node in nodes
    ]
    assert len(set(components)) == 12
