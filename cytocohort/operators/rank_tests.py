"""Distributed rank tests that scale to any number of groups of any size."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, expr

from cytocohort.functions.exact_u import EXACT_ARM_SIZE, exact_u_p_value
from cytocohort.functions.numeric import two_sided_normal_p
from cytocohort.functions.sql import exprs, over
from cytocohort.operators.distributions import count_values
from cytocohort.operators.running import (
    FRAME_BEFORE_CURRENT_ROW,
    BLOCK,
    FRAME_THROUGH_CURRENT_ROW,
    assign_sorted_blocks,
)

# Aggregates over the cumulative counts of the `yes` and `no` arms. `u` counts the (yes, no) pairs
# where yes is larger, with ties counting 0.5; `ties` sums t^3 - t over each set of t tied values.
RANK_SUMS = (
    "sum(yes) AS n_yes",
    "sum(no) AS n_no",
    "sum(yes * (no_so_far - no / 2)) AS u",
    "sum(pow(yes + no, 3) - (yes + no)) AS ties",
    "count_if(yes + no > 0) AS n_distinct",
)

# Expressions over rank sums: the variance of U under the null hypothesis, and the ROC AUC.
U_VARIANCE = """if(n_distinct < 2, 0, n_yes / 12 * n_no
    * (n_yes + n_no + 1 - try_divide(ties, (n_yes + n_no) * (n_yes + n_no - 1D))))"""
AUC = "try_divide(u, CAST(n_yes AS double) * n_no)"


def compute_rank_sums(
    df: DataFrame, group_cols: Sequence[str], value: str, *, yes: str, no: str
) -> DataFrame:
    """Compute per-group rank sums of `value` for the arms defined by predicates `yes` and `no`.

    Returns the `RANK_SUMS` columns and `n_rows`, which also counts values in neither arm. U is
    decomposed into within-block and between-block terms, so pairs are never enumerated.
    """
    block_keys = [*group_cols, BLOCK]
    additive_cols = ("n_yes", "n_no", "ties", "n_distinct", "n_rows")
    counts = count_values(df, group_cols, value, {"yes": yes, "no": no, "n": "true"})
    return (
        assign_sorted_blocks(counts, [*group_cols, value])
        .selectExpr(
            "*",
            f"sum(no) {over(block_keys, [value], FRAME_THROUGH_CURRENT_ROW)} AS no_so_far",
        )
        .groupBy(*block_keys)
        .agg(*exprs(*RANK_SUMS, "sum(n) AS n_rows"))
        .selectExpr(
            "*",
            f"sum(n_no) {over(group_cols, [BLOCK], FRAME_BEFORE_CURRENT_ROW)} AS no_earlier",
        )
        .groupBy(*group_cols)
        .agg(
            expr("sum(u + n_yes * coalesce(no_earlier, 0D)) AS u"),
            *exprs(*(f"sum({col}) AS {col}" for col in additive_cols)),
        )
    )


def mann_whitney(rank_sums: DataFrame) -> DataFrame:
    """Add `mannwhitney_u`, its two-sided `p_value` and the `method` used to the rank sums.

    The method is `exact` if an arm is small and there are no ties. Otherwise it is `asymptotic`,
    a normal approximation with tie and continuity corrections. All three columns are null if
    either arm is empty.
    """
    corrected_deviation = "greatest(abs(u - n_yes / 2 * n_no) - 0.5, 0)"
    test_results = rank_sums.selectExpr(
        "*",
        "if(least(n_yes, n_no) > 0, u, NULL) AS mannwhitney_u",
        f"coalesce(try_divide({corrected_deviation}, sqrt({U_VARIANCE})), 0) AS _z",
        f"""CASE WHEN least(n_yes, n_no) BETWEEN 1 AND {EXACT_ARM_SIZE} AND ties = 0 THEN 'exact'
                 WHEN least(n_yes, n_no) > 0 THEN 'asymptotic'
            END AS method""",
    )
    exact_p = exact_u_p_value(
        *exprs(
            "least(n_yes, n_no)",
            "greatest(n_yes, n_no)",
            "if(method = 'exact', u, NULL)",
        )
    )
    asymptotic_p = expr(f"if(method = 'asymptotic', {two_sided_normal_p('_z')}, NULL)")
    return test_results.withColumn("p_value", coalesce(exact_p, asymptotic_p)).drop(
        "_z"
    )


def van_elteren(stratum_sums: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Run the van Elteren test for each group from its per-stratum rank sums.

    Returns `n_strata`, `n_values`, `z` and `p_value`. A stratum of n values has weight
    1 / (n + 1). Strata missing either arm are excluded.
    """
    return (
        stratum_sums.where("n_yes > 0 AND n_no > 0")
        .groupBy(*group_cols)
        .agg(
            *exprs(
                "count(*) AS n_strata",
                "sum(n_yes + n_no) AS n_values",
                f"""try_divide(sum((u - n_yes / 2 * n_no) / (n_yes + n_no + 1)),
                               sqrt(sum({U_VARIANCE} / pow(n_yes + n_no + 1, 2)))) AS z""",
            )
        )
        .selectExpr("*", f"{two_sided_normal_p('z')} AS p_value")
    )


def signed_rank(df: DataFrame, group_cols: Sequence[str], diff_col: str) -> DataFrame:
    """Run the Wilcoxon signed-rank test for each group.

    Returns `n_pairs`, `n_nonzero`, `w_plus` and `p_value`. Zero differences aren't ranked. The
    p-value uses a normal approximation with a tie correction but no continuity correction.
    """
    abs_diffs = df.selectExpr(*group_cols, diff_col, f"abs({diff_col}) AS _size")
    rank_sums = compute_rank_sums(
        abs_diffs, group_cols, "_size", yes=f"{diff_col} > 0", no=f"{diff_col} < 0"
    )
    z = "try_divide(w_plus - n / 4 * (n + 1), sqrt(n / 24 * (n + 1) * (2 * n + 1) - ties / 48))"
    return rank_sums.selectExpr(
        "*", "n_yes + n_no AS n", "u + n_yes / 2 * (n_yes + 1) AS w_plus"
    ).selectExpr(
        *group_cols,
        "n_rows AS n_pairs",
        "n AS n_nonzero",
        "w_plus",
        f"{two_sided_normal_p(z)} AS p_value",
    )
