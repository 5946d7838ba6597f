"""Corpus table readers, and the column conventions shared by the corpus operators."""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import DataFrame, SparkSession

from cytocohort.functions.sql import literal
from cytocohort.runtime import files
from cytocohort.sources.deliveries import require_columns

COLUMN_TYPES = {
    "doc_id": "bigint",
    "text": "string",
    "lang": "string",
    "source": "string",
    "toxic": "int",
    "token_ids": "array<int>",
}

# A word is a run of characters other than ASCII whitespace.
WORD_PATTERN = literal(r"[^\x20\x09-\x0D]+")


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the documents table from a data folder."""
    return spark.read.parquet(
        files.require_path(spark, f"{data_dir}/documents.parquet")
    )


def read_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the annotator labels, which cover a subset of the documents in a data folder."""
    return spark.read.parquet(files.require_path(spark, f"{data_dir}/labels.parquet"))


def stash_columns(docs: DataFrame, *required: str) -> DataFrame:
    """Rename all columns to positional names, and add typed copies of the `required` ones.

    This prevents name collisions between an operator's columns and the caller's.
    """
    columns = require_columns(docs, required).columns
    casts = (
        f"CAST(_{columns.index(name)} AS {COLUMN_TYPES[name]}) AS {name}"
        for name in required
    )
    return docs.toDF(*(f"_{i}" for i in range(len(columns)))).selectExpr("*", *casts)


def restore_columns(df: DataFrame, docs: DataFrame, *added: str) -> DataFrame:
    """Restore the stashed columns of `docs` and append `added`, replacing any of the same name."""
    renames = {
        f"_{i}": name
        for i, name in enumerate(docs.columns)
        if name.lower() not in added
    }
    return df.select(*renames, *added).toDF(*renames.values(), *added)


def select_typed_columns(docs: DataFrame, *required: str) -> DataFrame:
    """Select only the `required` columns, cast to their standard types."""
    return stash_columns(docs, *required).select(*required)


def lower_ascii(text: str) -> str:
    """Lowercase ASCII letters, leaving all other characters unchanged."""
    translated = f"translate({text}, '{ascii_uppercase}', '{ascii_lowercase}')"
    # `lower` is many times faster, and gives the same result for ASCII-only text.
    return f"if(octet_length({text}) = length({text}), lower({text}), {translated})"


def in_fold(fold: int, folds: int) -> str:
    """Check whether `doc_id` hashes to the given fold out of `folds`. A null id is in no fold."""
    return f"(crc32(CAST(doc_id AS string)) % {folds} <=> {fold})"
