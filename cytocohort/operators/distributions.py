"""Exact quantiles and ranks, computed from cumulative counts of distinct values.

Spark's `percentile` holds all of a group's distinct values in one task's memory. These operators
keep them distributed. Equal values are aggregated before any shuffle, so heavy ties add no cost.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame

from cytocohort.functions.sql import exprs, literal
from cytocohort.operators.running import add_running_totals


def count_values(
    df: DataFrame, group_cols: Sequence[str], value_col: str, series: Mapping[str, str]
) -> DataFrame:
    """Return one row per group and distinct non-null value, with a count for each series.

    `series` maps each count column's name to the SQL predicate for the rows it counts.
    """
    return (
        df.where(f"{value_col} IS NOT NULL")
        .groupBy(*group_cols, value_col)
        .agg(
            *exprs(
                *(
                    f"count_if({condition}) AS {name}"
                    for name, condition in series.items()
                )
            )
        )
    )


def cumulative_counts(
    df: DataFrame,
    group_cols: Sequence[str],
    value_col: str,
    series: Mapping[str, str] | None = None,
) -> DataFrame:
    """Return `count_values` plus `x_so_far` and `x_total` for each series `x` (default: `n`)."""
    series = series or {"n": "true"}
    return add_running_totals(
        count_values(df, group_cols, value_col, series),
        group_cols,
        [value_col],
        list(series),
    )


def quantile(value_col: str, p: float, series: str = "n") -> str:
    """Build a SQL aggregate over cumulative counts for the quantile interpolated at (n - 1) * p.

    Evaluates to null if the series has no values.
    """
    position = f"({series}_total - 1) * {literal(float(p))}"
    lower, upper = (
        f"min({value_col}) FILTER (WHERE {series} > 0 AND {series}_so_far > {round_fn}({position}))"
        for round_fn in ("floor", "ceil")
    )
    return f"({lower} + max({position} % 1) * ({upper} - {lower}))"


def average_rank(series: str = "n") -> str:
    """Build a SQL expression over cumulative counts for the 1-based rank, averaging ties."""
    return f"({series}_so_far - ({series} - 1) / 2)"
