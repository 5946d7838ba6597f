"""File utilities for any Hadoop-compatible file system (HDFS, object stores, local disk)."""

import uuid

from pyspark.sql import DataFrame, SparkSession

from cytocohort.errors import MissingInputError

# Parquet v2 uses delta encoding, which suits increasing IDs and sorted codes.
COMPACT_PARQUET_OPTIONS = {"compression": "zstd", "parquet.writer.version": "v2"}


def get_fs_and_path(spark: SparkSession, path: str):
    """Return the Hadoop `FileSystem` and `Path` objects for `path`."""
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, including its scheme."""
    fs, hadoop_path = get_fs_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether the path or glob pattern matches any file or folder."""
    fs, hadoop_path = get_fs_and_path(spark, path)
    return bool(fs.globStatus(hadoop_path))


def require_path(spark: SparkSession, path: str) -> str:
    """Return the path if it exists, otherwise raise `MissingInputError`."""
    if not exists(spark, path):
        raise MissingInputError(f"Nothing found at {path}")
    return path


def is_file(spark: SparkSession, path: str) -> bool:
    """Return whether the path is a single file rather than a folder or glob pattern."""
    fs, hadoop_path = get_fs_and_path(spark, path)
    return fs.isFile(hadoop_path)


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted entry names in a folder, or an empty list if it doesn't exist."""
    fs, hadoop_path = get_fs_and_path(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    return sorted(status.getPath().getName() for status in fs.listStatus(hadoop_path))


def list_input_files(df: DataFrame) -> DataFrame:
    """Return the `path` of every input file, including empty ones. The paths stay in the JVM."""
    spark = df.sparkSession
    paths = spark._jvm.scala.Predef.genericWrapArray(df._jdf.inputFiles()).toList()
    encoder = getattr(spark._jvm, "org.apache.spark.sql.Encoders").STRING()
    return DataFrame(
        spark._jsparkSession.createDataset(paths, encoder).toDF(), spark
    ).toDF("path")


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small UTF-8 file into a string."""
    fs, hadoop_path = get_fs_and_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def create_text_atomically(spark: SparkSession, path: str, text: str) -> bool:
    """Create a small text file atomically. Return False if the path already exists."""
    fs, target_path = get_fs_and_path(spark, path)
    _, temp_path = get_fs_and_path(spark, f"{path}.{uuid.uuid4().hex}.draft")
    stream = fs.create(temp_path, False)
    try:
        stream.write(text.encode())
    finally:
        stream.close()
    return not fs.exists(target_path) and fs.rename(temp_path, target_path)


def create_temp_folder(spark: SparkSession, parent: str) -> str:
    """Create a randomly named folder under `parent` that is deleted when Spark exits."""
    folder = f"{parent}/{uuid.uuid4().hex}"
    fs, hadoop_path = get_fs_and_path(spark, folder)
    fs.mkdirs(hadoop_path)
    fs.deleteOnExit(hadoop_path)
    return folder


def fingerprint(spark: SparkSession, path: str) -> str:
    """Return a fingerprint that changes when a file under `path` is added, removed or rewritten."""
    listing = spark.read.format("binaryFile").load(
        require_path(spark, path), recursiveFileLookup=True
    )
    fingerprint_expr = (
        "concat_ws(':', count(*), bit_xor(xxhash64(path, length, modificationTime)))"
    )
    return listing.selectExpr(fingerprint_expr).first()[0]
