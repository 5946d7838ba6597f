"""Readers for source data delivered by labs, instruments and study managers."""

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from cytocohort.errors import MissingColumnsError
from cytocohort.functions.sql import exprs
from cytocohort.operators.numbering import number_in_file_order
from cytocohort.runtime import files
from cytocohort.schema import DELIVERY_SCHEMAS, SHEET_COLUMNS
from cytocohort.sources.csv_exports import read_csv_export

_CSV_GLOB = "*.[cC][sS][vV]{,.gz}"


def delivery_path(data_dir: str, delivery_type: str) -> str:
    """Return the path under `data_dir` for a delivery type, such as `sample_sheet`."""
    return f"{data_dir}/{delivery_type}.parquet"


def read_with_schema(spark: SparkSession, path: str, delivery_type: str) -> DataFrame:
    """Read Parquet data from `path` using the delivery type's declared schema."""
    return spark.read.schema(DELIVERY_SCHEMAS[delivery_type]).parquet(
        files.require_path(spark, path)
    )


def read_delivery(spark: SparkSession, data_dir: str, delivery_type: str) -> DataFrame:
    """Read a delivery of the given type from `data_dir`."""
    return read_with_schema(
        spark, delivery_path(data_dir, delivery_type), delivery_type
    )


def read_stream_with_schema(
    spark: SparkSession,
    path: str,
    delivery_type: str,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Stream Parquet files from `path` using the delivery type's declared schema."""
    reader = spark.readStream.schema(DELIVERY_SCHEMAS[delivery_type])
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    if files.is_file(spark, files.require_path(spark, path)):
        # The file stream source only accepts folders and globs, so match the file with a glob.
        folder, _, name = files.qualify_path(spark, path).rpartition("/")
        path = f"{folder}/{{{name}}}"
    return reader.parquet(path)


def require_columns(
    df: DataFrame, required: Iterable[str] = SHEET_COLUMNS
) -> DataFrame:
    """Return `df` if it has all required columns, otherwise raise `MissingColumnsError`."""
    missing_columns = set(required) - set(df.columns)
    if missing_columns:
        raise MissingColumnsError(missing_columns)
    return df


def read_sheet(spark: SparkSession, path: str, trim_names: bool = False) -> DataFrame:
    """Read a sample sheet with its required columns as raw strings and `line_no` for row order.

    Files that end in `.csv` or `.csv.gz`, and folders of them, are read as CSV, and any other path
    as Parquet. If there is no `line_no` column, rows are numbered in file order. Set
    `trim_names` to strip surrounding whitespace from column names.
    """
    files.require_path(spark, path)
    if path.lower().endswith((".csv", ".csv.gz")) or files.exists(
        spark, f"{path}/{_CSV_GLOB}"
    ):
        return read_csv_export(spark, path, trim_names)
    sheet = spark.read.parquet(path)
    normalize_name = str.strip if trim_names else str
    if "line_no" not in map(normalize_name, sheet.columns):
        sheet = number_in_file_order(sheet, "line_no")
    sheet = require_columns(sheet.toDF(*map(normalize_name, sheet.columns)))
    non_string_columns = [
        name
        for name, dtype in sheet.dtypes
        if name in SHEET_COLUMNS and dtype != "string"
    ]
    casts = exprs(*(f"CAST({name} AS string)" for name in non_string_columns))
    return sheet.withColumns(dict(zip(non_string_columns, casts)))
