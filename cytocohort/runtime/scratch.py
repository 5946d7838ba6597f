"""Working space in the shared folder that `spark.checkpoint.dir` names."""

import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from functools import cache
from weakref import WeakKeyDictionary

from pyspark import SparkContext
from pyspark.sql import DataFrame, SparkSession

from cytocohort.errors import CytocohortError
from cytocohort.runtime import files

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

_intermediate_folders: dict[str, str] = {}
_table_paths: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()
_scoped_tables: ContextVar[list[DataFrame]] = ContextVar("tables_of_block")


def get_shared_folder(spark: SparkSession) -> str:
    """Return the shared folder, which is accessible to all executors and survives executor loss."""
    context = spark.sparkContext
    return (
        spark.conf.get(SHARED_FOLDER_SETTING, None)
        or context.getCheckpointDir()
        or _create_local_folder(context)
    )


@cache
def _create_local_folder(context: SparkContext) -> str:
    if not context.master.startswith("local"):
        raise CytocohortError(
            f"Set {SHARED_FOLDER_SETTING} to a folder that all executors share"
        )
    return "file:" + tempfile.mkdtemp(prefix="cytocohort-")


def new_output_location(spark: SparkSession, prefix: str) -> str:
    """Return a unique output path for a job whose caller didn't specify one."""
    return f"{get_shared_folder(spark)}/cytocohort/{prefix}-{uuid.uuid4().hex[:12]}"


def materialize(rows: DataFrame, compact: bool = False) -> DataFrame:
    """Materialize rows as a Parquet table that is kept until it is released or Spark exits.

    This truncates the lineage and tolerates executor loss. Unlike a checkpoint, the table
    supports column pruning and gives the planner accurate size statistics.
    `compact` trades slightly slower writes for smaller files, which is worthwhile for short fields.
    """
    spark = rows.sparkSession
    parent = f"{get_shared_folder(spark)}/cytocohort/intermediate"
    if parent not in _intermediate_folders:
        _intermediate_folders[parent] = files.create_temp_folder(spark, parent)
    path = f"{_intermediate_folders[parent]}/{uuid.uuid4().hex}"
    writer = (
        rows.write.options(**files.COMPACT_PARQUET_OPTIONS) if compact else rows.write
    )
    writer.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", False).parquet(
        path
    )
    table = spark.read.schema(rows.schema).parquet(path)
    _table_paths[table] = path
    _scoped_tables.get([]).append(table)
    return table


def release(*tables: DataFrame) -> None:
    """Delete the files backing tables returned by `materialize`. Other tables are ignored."""
    for table in tables:
        if path := _table_paths.pop(table, None):
            fs, hadoop_path = files.get_fs_and_path(table.sparkSession, path)
            fs.delete(hadoop_path, True)


@contextmanager
def releasing() -> Iterator[None]:
    """Release all tables materialized in a `with` block or decorated function when it exits."""
    tables: list[DataFrame] = []
    token = _scoped_tables.set(tables)
    try:
        yield
    finally:
        _scoped_tables.reset(token)
        release(*tables)


def materialize_result(step: Callable[[], DataFrame]) -> DataFrame:
    """Materialize the result of `step` and release its intermediate tables."""
    with releasing():
        result = materialize(step())
        _scoped_tables.get().pop()
    _scoped_tables.get([]).append(result)
    return result


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache a DataFrame for the duration of a `with` block; lost partitions are recomputed.

    Unlike `materialize`, this preserves partitioning and row order.
    """
    try:
        rows.persist().count()
        yield rows
    finally:
        rows.unpersist()
