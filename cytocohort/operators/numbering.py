"""Consecutive row numbers for DataFrames of any size.

Rows are numbered within each partition, then offset by the sizes of the preceding partitions. They
are materialized between the two steps, so the numbers are stable across actions and executor loss.
"""

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import DataFrame

from cytocohort.functions.sql import array_of, exprs, literal, over
from cytocohort.operators.joins import lookup_join
from cytocohort.operators.rows import union_all
from cytocohort.operators.running import add_running_totals
from cytocohort.runtime.scratch import materialize

# The lower 33 bits of `monotonically_increasing_id` hold the row's index within its partition.
_ROW_INDEX_IN_PARTITION = f"monotonically_increasing_id() & {2**33 - 1}L"

# Matches Spark part file names. Their task and file numbers can exceed the zero-padded width.
_PART_FILE_PATTERN = literal(r"(?<=/part-)(\d+)-[^/]*-c(\d+)[^/]*\z")


def number_rows(
    df: DataFrame, order_by: Sequence[str], output_col: str, start: int = 1
) -> DataFrame:
    """Prepend `output_col` with row numbers from `start`, in ascending `order_by` order."""
    return number_sorted_rows(df.orderBy(*order_by), output_col, start)


def number_sorted_rows(
    sorted_df: DataFrame, output_col: str, start: int = 1
) -> DataFrame:
    """Like `number_rows`, for input that is already sorted within and across partitions."""
    indexed = materialize(
        sorted_df.selectExpr(
            "*", "spark_partition_id() AS _task", f"{_ROW_INDEX_IN_PARTITION} AS _place"
        ),
        compact=True,
    )
    row_counts = dict(indexed.groupBy("_task").count().collect())
    sizes = (
        row_counts.get(partition_id, 0)
        for partition_id in range(max(row_counts, default=0))
    )
    partition_offsets = array_of(accumulate(sizes, initial=start))
    numbered = indexed.selectExpr(
        f"{partition_offsets}[_task] + _place AS `{output_col}`", "*"
    )
    return numbered.drop("_task", "_place")


def number_in_file_order(
    scan: DataFrame, output_col: str, file_col: str | None = None
) -> DataFrame:
    """Prepend `output_col` with row numbers for a file scan, ordered by file name, then position.

    Spark part files are ordered numerically. Only the file splits are sorted, not the rows.
    If `file_col` is given, it holds the path of each row's source file.
    """
    split_keys = ["_file", "_offset"]
    indexed = materialize(
        scan.selectExpr(
            "*",
            "_metadata.file_path AS _file",
            "_metadata.file_block_start AS _offset",
            f"{_ROW_INDEX_IN_PARTITION} AS _place",
        )
    )
    order_by = [
        f"regexp_replace(_file, {_PART_FILE_PATTERN}, '')",
        *(
            f"try_cast(regexp_extract(_file, {_PART_FILE_PATTERN}, {group}) AS bigint)"
            for group in (1, 2)
        ),
        *split_keys,
    ]
    sizes = indexed.groupBy(*split_keys).agg(
        *exprs("count(*) AS size", "max(_place) AS last_place")
    )
    totals = add_running_totals(sizes, [], order_by, ["size"])
    offsets = materialize(
        totals.selectExpr(*split_keys, "size_so_far - last_place AS _shift")
    )
    return (
        lookup_join(indexed, offsets, split_keys, spread_by="_place")
        .selectExpr(f"_place + _shift AS `{output_col}`", "*")
        .withColumnRenamed("_file", file_col or "_file")
        .drop(*split_keys, "_place", "_shift")
    )


def get_top_rows(
    df: DataFrame, order_by: Sequence[str], limit: int, output_col: str
) -> DataFrame:
    """Return the top `limit` rows by `order_by` expressions, numbered from 1, without a full sort."""
    top_rows = df.orderBy(*exprs(*order_by)).limit(limit)
    return top_rows.selectExpr(
        f"CAST(row_number() {over(order=order_by)} AS bigint) AS {output_col}", "*"
    )


def next_id(id_col: str, *dfs: DataFrame) -> int:
    """Return the smallest positive ID greater than every `id_col` value in the DataFrames."""
    existing_ids = union_all(df.select(id_col) for df in dfs)
    return existing_ids.selectExpr(f"greatest(max({id_col}), 0) + 1").first()[0]
