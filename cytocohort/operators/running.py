"""Running sums and minima within groups of any size.

A window over a whole group runs in a single task, so the sorted rows are split into blocks of
bounded size instead. One window runs within each block, and a second window over one summary row
per block propagates the result across blocks.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from cytocohort.functions.sql import exprs, over
from cytocohort.runtime.scratch import materialize

BLOCK = "_block"

# Smaller blocks balance better across tasks, while larger blocks produce fewer summary rows. The
# default yields 4 million summary rows for a group of 100 billion rows.
BLOCK_ROWS_SETTING = "spark.cytocohort.blockRows"
DEFAULT_BLOCK_ROWS = 25_000

FRAME_THROUGH_CURRENT_ROW = "ROWS UNBOUNDED PRECEDING"
FRAME_BEFORE_CURRENT_ROW = "ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"

# Merges the within-block running value with the aggregate of preceding blocks, which may be null.
_CARRY = {
    "sum": "{x}_own + coalesce({x}_before, 0)",
    "min": "least({x}_own, {x}_before)",
}


def assign_sorted_blocks(df: DataFrame, order_by: Sequence[str]) -> DataFrame:
    """Sort by `order_by` and add an increasing `BLOCK` ID, with a bounded row count per block.

    The sort key must be unique so that task retries produce the same blocks. Each action resamples
    the range partition boundaries, so use the result only once or materialize it.
    """
    block_size = int(
        df.sparkSession.conf.get(BLOCK_ROWS_SETTING, str(DEFAULT_BLOCK_ROWS))
    )
    block_expr = f"monotonically_increasing_id() DIV {block_size} AS {BLOCK}"
    return df.orderBy(*exprs(*order_by)).selectExpr("*", block_expr)


def accumulate(
    blocks: DataFrame,
    group_cols: Sequence[str],
    order_by: Sequence[str],
    agg_func: str,
    columns: Sequence[str],
) -> DataFrame:
    """Compute a running `sum` or `min` within each group.

    `blocks` must be materialized and sorted by `group_cols`, then `order_by`. For each column `x`,
    adds `x_so_far` (up to and including the current row) and `x_total` (over the whole group).
    """
    # Using one struct key for the window and the join reuses the shuffle and matches null groups.
    keyed_blocks = blocks.selectExpr(
        "*", f"struct({', '.join([BLOCK, *group_cols])}) AS _piece"
    )
    preceding_window = over(group_cols, [BLOCK], FRAME_BEFORE_CURRENT_ROW)
    block_summaries = (
        keyed_blocks.groupBy("_piece")
        .agg(*exprs(*(f"{agg_func}({col}) AS {col}" for col in columns)))
        .selectExpr("*", "_piece.*")
        .selectExpr(
            "_piece",
            *(
                f"{agg_func}({col}) {preceding_window} AS {col}_before"
                for col in columns
            ),
            *(
                f"{agg_func}({col}) {over(group_cols)} AS {col}_total"
                for col in columns
            ),
        )
    )
    within_block_exprs = (
        f"{agg_func}({col}) {over(['_piece'], order_by, FRAME_THROUGH_CURRENT_ROW)} AS {col}_own"
        for col in columns
    )
    return (
        keyed_blocks.selectExpr("*", *within_block_exprs)
        .join(block_summaries, "_piece")
        .selectExpr(
            *blocks.columns,
            *(f"{_CARRY[agg_func].format(x=col)} AS {col}_so_far" for col in columns),
            *(f"{col}_total" for col in columns),
        )
    )


def add_running_totals(
    df: DataFrame,
    group_cols: Sequence[str],
    order_by: Sequence[str],
    weight_cols: Sequence[str],
) -> DataFrame:
    """For each weight column `x`, add its running sum `x_so_far` and its group total `x_total`.

    The `order_by` key must be unique within each group.
    """
    blocks = materialize(assign_sorted_blocks(df, [*group_cols, *order_by]))
    return accumulate(blocks, group_cols, order_by, "sum", weight_cols)
