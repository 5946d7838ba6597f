"""Test helpers for comparing results and running SQL against a data directory."""

from collections.abc import Iterable, Iterator, Mapping
from contextlib import contextmanager
from math import isclose
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame, SparkSession

from cytocohort.catalog import load_sql
from cytocohort.sources.store import open_store
from cytocohort.sources.versions import get_current_version
from tests.datasets import SCHEMAS

# Changes and slopes near 0 are differences of much larger numbers, so they need an absolute tolerance.
ABSOLUTE_TOLERANCE = 1e-10
RELATIVE_TOLERANCE = 1e-9


def run_sql(data_dir: str, statement: str) -> list[dict]:
    """Run a DuckDB statement against the tables in a data directory and return the rows."""
    return _query_duckdb(data_dir, statement).to_pylist()


def _query_duckdb(data_dir: str, statement: str):
    with duckdb.connect() as conn:
        for name in SCHEMAS:
            conn.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
        return conn.sql(statement).to_arrow_table()


def collect_dicts(df: DataFrame) -> list[dict]:
    """Collect all rows as dictionaries."""
    return df.toArrow().to_pylist()


def collect_sorted_tuples(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as a sorted list of tuples."""
    return sorted(map(tuple, df.select(*columns or "*").collect()), key=_sort_key)


def collect_store_tables(spark: SparkSession, location: str) -> dict[str, list[tuple]]:
    """Collect all rows of the store's four tables, keyed by table name."""
    return {
        name: collect_sorted_tuples(df)
        for name, df in open_store(spark, location).tables().items()
    }


def list_part_files(spark: SparkSession, location: str, table_name: str) -> list[Path]:
    """List the part files of a published table, sorted by file name."""
    (table_dir,) = get_current_version(spark, location).tables[table_name].paths
    return sorted(Path(table_dir.removeprefix("file:")).glob("part-*"))


def _sort_key(values: Iterable) -> tuple:
    """Build a sort key that compares non-float values first, so rounding errors rarely affect the order."""
    values = list(values)
    exact_keys = [(0,) if v is None or isinstance(v, float) else (1, v) for v in values]
    return exact_keys, [
        round(v, 6) if isinstance(v, float) else float("-inf") for v in values
    ]


def _values_match(column: str, actual, expected) -> bool:
    if not (isinstance(actual, float) and isinstance(expected, float)):
        return actual == expected
    abs_tol = 1e-300 if column.startswith("p_") else ABSOLUTE_TOLERANCE
    return isclose(actual, expected, rel_tol=RELATIVE_TOLERANCE, abs_tol=abs_tol)


def assert_same_rows(actual: list[dict], expected: list[dict]) -> None:
    """Assert that the rows match in any order, comparing floats within a tolerance."""
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"
    sorted_rows = (
        sorted(rows, key=lambda row: _sort_key(row.values()))
        for rows in (actual, expected)
    )
    for left, right in zip(*sorted_rows):
        assert list(left) == list(
            right
        ), f"columns {list(left)} instead of {list(right)}"
        assert all(
            _values_match(name, left[name], right[name]) for name in left
        ), f"{left} != {right}"


def assert_matches_sql(df: DataFrame, data_dir: str, query_name: str) -> None:
    """Assert that the DataFrame has the same columns, types and rows as the result of `<query_name>.sql`."""
    actual = df.toArrow()
    expected = _query_duckdb(data_dir, load_sql(query_name))
    schemas = [
        [(field.name, field.type) for field in table.schema]
        for table in (actual, expected)
    ]
    assert schemas[0] == schemas[1], f"columns {schemas[0]} instead of {schemas[1]}"
    assert_same_rows(actual.to_pylist(), expected.to_pylist())


@contextmanager
def settings(spark: SparkSession, values: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override Spark session settings, restoring them on exit."""
    original_values = {key: spark.conf.get(key, None) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_values.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


# Force small inputs through the large-data code paths: salted joins, many partitions, many blocks.
LARGE_DATA_SETTINGS = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.cytocohort.blockRows": "7",
}
