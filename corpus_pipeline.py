"""Build a tokenized training mixture from raw documents.

    spark-submit --conf spark.checkpoint.dir=SHARED_FOLDER corpus_pipeline.py DATA_FOLDER OUTPUT

Each stage consumes the full output of the previous one, and all but the last return rows of
`documents`. Every stage is materialized to the shared folder before the next one reads it, so
losing an executor recomputes at most part of one stage.
"""

import argparse
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from cytocohort.llm import bpe
from cytocohort.llm.documents import read_documents
from cytocohort.llm.exact_dedup import drop_duplicates
from cytocohort.llm.jaccard import drop_near_duplicates
from cytocohort.llm.mixing import get_mixed_documents
from cytocohort.llm.quality_classifier import fit_quality_model, filter_by_quality
from cytocohort.runtime.scratch import materialize_result, release
from cytocohort.runtime.session import build_session


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a quality classifier on heuristic labels for these documents, and filter them by it."""
    return filter_by_quality(docs, fit_quality_model(docs))


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate by text, ignoring ASCII case and keeping the highest id."""
    return drop_duplicates(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the lowest id per near-duplicate cluster (Jaccard threshold 0.8, five-word shingles)."""
    return drop_near_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample large sources and upsample small ones, preserving the total token count."""
    return get_mixed_documents(docs)


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each row's `token_ids`, token count and a checksum of the decoded bytes."""
    return bpe.encode(docs, decode_again=True).selectExpr(
        "doc_id",
        "bigint(size(token_ids)) AS n_tokens",
        "token_ids",
        "sha2(decoded, 256) AS decoded_sha256",
    )


STAGES = [
    ("quality_classifier", filter_quality),
    ("exact_dedup", drop_exact_copies),
    ("jaccard_join", drop_near_copies),
    ("source_mixing", mix_sources),
    ("byte_bpe", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents in a data folder.

    The first stage drops texts that are null or have no words, and the second drops duplicate rows.
    Other nulls and extra columns pass through up to the last stage. Empty input gives empty output.
    """
    docs = read_documents(spark, sf_dir)
    for _, stage in STAGES:
        stage_output = materialize_result(partial(stage, spark, docs, sf_dir))
        release(docs)
        docs = stage_output
    return docs


def main() -> None:
    """Run the pipeline from the command line."""
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument("data_folder", help="the folder that holds documents.parquet")
    parser.add_argument("output", help="a new folder for the tokens")
    args = parser.parse_args()
    run(build_session(), args.data_folder).write.parquet(args.output)


if __name__ == "__main__":
    main()
