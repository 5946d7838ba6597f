"""Benjamini-Hochberg correction for multiple testing.

Both implementations add `p_adjusted_bh` and a significance flag named after the rate, such as
`significant_0_05`. Null p-values don't count as tests, stay null, and are not significant.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from cytocohort.functions.sql import literal
from cytocohort.operators.running import accumulate, assign_sorted_blocks
from cytocohort.runtime.scratch import materialize

FALSE_DISCOVERY_RATE = 0.05


def significance_column_name(rate: float) -> str:
    """Return the name of the significance flag column for a false discovery rate."""
    return f"significant_{rate:f}".rstrip("0").replace(".", "_")


def adjust_few(tests: DataFrame, rate: float = FALSE_DISCOVERY_RATE) -> DataFrame:
    """Adjust p-values for a small, fixed-size family of tests, such as one per population."""
    bound = "try_divide(p_value * count(p_value) OVER (), count(p_value) OVER (ORDER BY p_value))"
    min_bounds = tests.selectExpr("*", f"{bound} AS bound").selectExpr(
        "*", "min(bound) OVER (ORDER BY p_value DESC) AS bound_so_far"
    )
    return _add_significance(min_bounds, tests.columns, rate)


def adjust_p_values_distributed(
    tests: DataFrame, keys: Sequence[str], rate: float = FALSE_DISCOVERY_RATE
) -> DataFrame:
    """Adjust any number of p-values without moving them to one partition. `keys` identify a test."""
    descending_order = ["-p_value", *keys]
    flagged = tests.selectExpr("*", "CAST(p_value IS NOT NULL AS bigint) AS tested")
    blocks = materialize(assign_sorted_blocks(flagged, descending_order))
    bounds = accumulate(blocks, [], descending_order, "sum", ["tested"]).selectExpr(
        "*", "p_value * tested_total / (tested_total - tested_so_far + 1) AS bound"
    )
    min_bounds = accumulate(bounds, [], descending_order, "min", ["bound"])
    return _add_significance(min_bounds, tests.columns, rate)


def _add_significance(
    min_bounds: DataFrame, columns: Sequence[str], rate: float
) -> DataFrame:
    adjusted = "if(p_value IS NULL, NULL, bound_so_far)"
    return min_bounds.selectExpr(
        *columns,
        f"{adjusted} AS p_adjusted_bh",
        f"coalesce({adjusted} < {literal(rate)}, false) AS {significance_column_name(rate)}",
    )
