"""Test that temperature-based source mixing meets its targets regardless of partitioning."""

import numpy as np
import pandas as pd
import pytest

from cytocohort.llm.mixing import MixtureConfig, mix_sources, get_mixed_documents
from tests.llm.corpus import make_documents, split_words
from tests.support import (
    LARGE_DATA_SETTINGS,
    collect_dicts,
    settings,
    collect_sorted_tuples,
)

SOURCES = ["big"] * 800 + ["mid"] * 160 + ["small"] * 40
SOURCE_SHARES = np.array([0.8, 0.16, 0.04])
MAX_LENGTH = 8


@pytest.fixture(scope="module")
def docs(spark):
    rows = [
        (i, "w " * (1 + i % MAX_LENGTH), "xa", source)
        for i, source in enumerate(SOURCES)
    ]
    return make_documents(spark, rows)


def entropy(weights: np.ndarray) -> float:
    return -(weights * np.log(weights)).sum()


def test_weights_reach_target_entropy_and_fill_token_budget(spark, docs):
    config = MixtureConfig(
        flattening=0.6, max_epochs=20, token_budget=6000, block_docs=50
    )
    with settings(spark, LARGE_DATA_SETTINGS):
        samples = pd.DataFrame(collect_dicts(mix_sources(docs, config)))
    weights = samples.groupby("source").weight.first().to_numpy()
    tempered = SOURCE_SHARES ** samples.exponent[0]
    assert weights == pytest.approx(tempered / tempered.sum())
    assert entropy(weights) == pytest.approx(
        0.4 * entropy(SOURCE_SHARES) + 0.6 * np.log(3), abs=1e-5
    )

    for (source, source_rows), quota in zip(
        samples.groupby("source"), (6000 * weights).round()
    ):
        source_rows = source_rows.sort_values("position")
        assert quota <= source_rows.n_tokens.sum() < quota + MAX_LENGTH
        token_offsets = source_rows.n_tokens.cumsum() - source_rows.n_tokens
        assert list(source_rows.position * quota) == pytest.approx(list(token_offsets))
        *full_epochs, _ = orders = [
            list(epoch.doc_id) for _, epoch in source_rows.groupby("epoch")
        ]
        assert all(len(set(order)) == len(order) for order in orders)
        assert all(len(order) == SOURCES.count(source) for order in full_epochs)
        assert len(set(map(tuple, orders))) == len(orders)

    repartitioned_rows = collect_sorted_tuples(
        mix_sources(docs.repartition(5), config), "doc_id", "epoch", "position"
    )
    assert repartitioned_rows == sorted(
        zip(samples.doc_id, samples.epoch, samples.position)
    )


def test_max_epochs_overrides_target_entropy(docs):
    grouped = get_mixed_documents(
        docs, MixtureConfig(flattening=1, max_epochs=2)
    ).groupBy("source", "doc_id")
    assert (
        collect_sorted_tuples(grouped.count().where("source = 'small'"), "count")
        == [(2,)] * 40
    )


def test_rejects_invalid_configs(docs):
    with pytest.raises(ValueError, match="can't fill"):
        mix_sources(docs, MixtureConfig(token_budget=10**6))
    with pytest.raises(ValueError, match="between"):
        MixtureConfig(flattening=2)


def test_zero_flattening_samples_each_nonblank_edge_case_row_once(odd_docs):
    mixed_df = get_mixed_documents(odd_docs, MixtureConfig(flattening=0))
    assert mixed_df.columns == odd_docs.columns
    assert collect_sorted_tuples(mixed_df) == [
        row for row in collect_sorted_tuples(odd_docs) if split_words(row[1])
    ]
