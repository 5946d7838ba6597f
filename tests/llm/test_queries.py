"""Test the named corpus queries on realistic, edge-case and empty tables."""

from collections import Counter
from concurrent.futures import ThreadPoolExecutor
from hashlib import sha256
from zlib import crc32

import duckdb
import pandas as pd
import pytest

from cytocohort.llm import queries, statements
from cytocohort.operators.rows import create_local_df
from tests.llm.corpus import make_edge_case_rows
from tests.llm.test_secret_scan import expected_spans
from tests.support import assert_same_rows, collect_dicts

PER_DOCUMENT_QUERIES = (
    "near_duplicate_groups",
    "exact_duplicate_groups",
    "document_likelihoods",
    "toxicity_scores",
    "language_predictions",
    "quality_scores",
    "quality_ledger",
    "secret_spans",
    "token_digests",
)
QUERY_NAMES = (*PER_DOCUMENT_QUERIES, "source_mixture")


@pytest.fixture(scope="module")
def result_of(spark, trial_dir, odd_docs, tmp_path_factory):
    """Run all queries on all datasets concurrently and yield a function that returns a query's rows."""
    labels = create_local_df(
        spark, "doc_id bigint, toxic int", [(4, 1), (4, 0), (6, None), (None, 0)]
    )
    data_dirs = {"trial": trial_dir}
    for name, n_rows in (("odd", 99), ("empty", 0)):
        data_dirs[name] = str(tmp_path_factory.mktemp(name))
        odd_docs.limit(n_rows).write.parquet(f"{data_dirs[name]}/documents.parquet")
        labels.limit(n_rows).write.parquet(f"{data_dirs[name]}/labels.parquet")

    def run_query(name: str, dataset: str) -> list[dict]:
        return collect_dicts(getattr(queries, name)(spark, data_dirs[dataset]))

    pool = ThreadPoolExecutor(max_workers=4)
    futures = {
        (name, dataset): pool.submit(run_query, name, dataset)
        for name in QUERY_NAMES
        for dataset in data_dirs
    }
    yield lambda name, dataset="trial": futures[name, dataset].result()
    pool.shutdown(cancel_futures=True)


@pytest.fixture(scope="module")
def with_truth(result_of, trial_dir):
    """Return a function that joins a query's results on the realistic dataset to its documents and labels."""
    docs, labels = (
        pd.read_parquet(f"{trial_dir}/{t}.parquet") for t in ("documents", "labels")
    )
    return (
        lambda name: pd.DataFrame(result_of(name)).merge(docs).merge(labels, how="left")
    )


@pytest.mark.parametrize("name", QUERY_NAMES)
def test_empty_table_returns_no_rows(result_of, name):
    assert result_of(name, "empty") == []


@pytest.mark.parametrize("name", PER_DOCUMENT_QUERIES)
def test_returns_complete_result_for_each_edge_case_row(result_of, name):
    rows = result_of(name, "odd")
    assert Counter(row["doc_id"] for row in rows) == Counter(
        row[0] for row in make_edge_case_rows()
    )
    assert (
        not pd.DataFrame([row for row in rows if row["doc_id"]]).isna().any(axis=None)
    )


def test_mixture_includes_all_edge_case_sources(result_of):
    sampled_rows = result_of("source_mixture", "odd")
    assert {row["source"] for row in sampled_rows} == {None, "", "web", "books"}


@pytest.mark.parametrize("name", ["near_duplicate_groups", "exact_duplicate_groups"])
def test_duplicate_groups_match_reference_sql(result_of, trial_dir, name):
    with duckdb.connect() as conn:
        conn.read_parquet(f"{trial_dir}/documents.parquet").create_view("documents")
        expected = (
            conn.sql(getattr(statements, name.upper())).to_arrow_table().to_pylist()
        )
    assert_same_rows(result_of(name), expected)


@pytest.mark.parametrize(
    ("name", "folds", "fold"),
    [
        ("language_predictions", 4, 2),
        ("toxicity_scores", 5, 0),
        ("document_likelihoods", 7, 2),
    ],
)
def test_assigns_folds_by_doc_id_checksum(result_of, name, folds, fold):
    for row in result_of(name):
        assert row["held_out"] == (crc32(str(row["doc_id"]).encode()) % folds == fold)


def test_quality_predictions_match_unseen_labels(with_truth):
    model_results = with_truth("quality_scores").dropna()
    assert (model_results.kept == model_results.quality).mean() > 0.99
    rule_results = with_truth("quality_ledger").dropna().query("n_words >= 50")
    assert (rule_results.kept == rule_results.quality).mean() > 0.99
    assert not (rule_results.kept & rule_results.base_failed).any()


def test_held_out_accuracy(with_truth):
    languages = with_truth("language_predictions").query("held_out")
    assert (languages.lang_pred == languages.lang).mean() > 0.98
    toxicity = with_truth("toxicity_scores").dropna().query("held_out")
    assert (toxicity.predicted == toxicity.toxic).mean() > 0.97
    likelihoods = with_truth("document_likelihoods").query("held_out")
    assert likelihoods.score.sum() > likelihoods.base_score.sum()


def test_checksums(with_truth, result_of):
    def checksum(text: str) -> str:
        return sha256(text.encode()).hexdigest()

    for row in with_truth("token_digests").itertuples():
        assert row.decoded_sha256 == checksum(row.text)
    (numeric_doc,) = (
        row for row in result_of("token_digests", "odd") if row["doc_id"] == 10
    )
    assert (numeric_doc["n_tokens"], numeric_doc["ids_sha256"]) == (
        3,
        checksum("10163 604 3980"),
    )
    for row in with_truth("secret_spans").itertuples():
        spans = [
            f"{kind}:{start}:{end}" for start, end, kind in expected_spans(row.text)
        ]
        assert row.base_sha256 == checksum(",".join(spans))
        assert row.n_assign + row.n_access + row.n_hex == len(spans)
        assert set(spans) <= set(row.spans.split(","))
