"""Helpers to deduplicate, union, compare and create DataFrames."""

from collections.abc import Iterable, Sequence
from functools import reduce

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import DataType

from cytocohort.functions.sql import exprs, literal
from cytocohort.operators.packing import ColumnPacker


def first_per_key(
    df: DataFrame, keys: Sequence[str], order_by: str, among: str = "true"
) -> DataFrame:
    """Deduplicate by key, keeping the row with the lowest `order_by` and adding the count `n_rows`.

    Only rows matching `among` are considered. Unlike a filter, this predicate isn't pushed down,
    which avoids computing its inputs twice. Partial aggregation means each task shuffles one row
    per key, regardless of the number of duplicates.
    """
    non_key_cols = ", ".join(name for name in df.columns if name not in keys)
    return (
        df.groupBy(*keys)
        .agg(
            *exprs(
                f"min_by(struct({non_key_cols}), {order_by}) FILTER (WHERE {among}) AS first_row",
                f"count_if({among}) AS n_rows",
            )
        )
        .where("n_rows > 0")
        .selectExpr(
            *(name if name in keys else f"first_row.{name}" for name in df.columns),
            "n_rows",
        )
    )


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames that have the same column names, keeping duplicates."""
    return reduce(lambda left, right: left.unionByName(right), dfs)


def count_row_occurrences(left: DataFrame, right: DataFrame) -> DataFrame:
    """Count each distinct row in both inputs as `n_left` and `n_right`. Nulls compare equal."""
    combined = left.selectExpr("*", "true AS _left").unionByName(
        right.selectExpr("*", "false AS _left")
    )
    string_packer = ColumnPacker(
        [name for name, dtype in combined.dtypes if dtype == "string"]
    )
    packed = string_packer.pack(combined)
    counts = packed.groupBy(*packed.drop("_left").columns).agg(
        *exprs("count_if(_left) AS n_left", "count_if(NOT _left) AS n_right")
    )
    return string_packer.unpack(counts).select(*left.columns, "n_left", "n_right")


def multiset_difference(left: DataFrame, right: DataFrame) -> DataFrame:
    """Return the rows of `count_row_occurrences` whose left and right counts differ.

    A single aggregation covers both directions, whereas `exceptAll` would need one for each.
    """
    return count_row_occurrences(left, right).where("n_left <> n_right")


def create_literal_df(
    spark: SparkSession,
    columns: Sequence[str],
    rows: Iterable[Sequence[str | int | float]],
) -> DataFrame:
    """Create a small, single-partition DataFrame from literal values."""
    values = ", ".join(f"({', '.join(map(literal, row))})" for row in rows)
    return spark.sql(f"VALUES {values} AS constants({', '.join(columns)})").coalesce(1)


def create_local_df(
    spark: SparkSession, schema: str, rows: Iterable[Sequence]
) -> DataFrame:
    """Create a small DataFrame from local rows, using Arrow to avoid a Python worker."""
    struct_type = DataType.fromDDL(schema)
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type))
    ).coalesce(1)


def fill_missing_keys(
    expected_keys: DataFrame, df: DataFrame, zeros: Sequence[str]
) -> DataFrame:
    """Return one row per expected key, filling missing rows with 0 in `zeros` and null elsewhere.

    `expected_keys` is a small, fixed set. `df` must have at most one row per expected key and no
    other keys, which makes it safe to broadcast.
    """
    return expected_keys.join(broadcast(df), expected_keys.columns, "left").fillna(
        0, list(zeros)
    )
