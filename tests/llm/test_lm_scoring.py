"""Test language model scores against a pure-Python unigram baseline and on reversed texts."""

from collections import Counter
from math import log10
from random import Random

import pytest

from cytocohort.llm import lm_scoring
from cytocohort.llm.gru import NetworkConfig
from tests.llm.corpus import (
    make_documents,
    ascii_lower,
    make_edge_case_rows,
    split_words,
)
from tests.support import collect_sorted_tuples

SMALL_DESIGN = NetworkConfig(n_classes=4, class_size=4, lanes=8)


def test_untrained_network_matches_unigram_scores_on_edge_case_rows(
    odd_docs, monkeypatch
):
    def tokenize(text: str | None) -> list[str | None]:
        return [*split_words(ascii_lower(text)), None]

    counts = Counter(
        t
        for i, text, *_ in make_edge_case_rows()
        if i in (1, 4, 8, 9)
        for t in tokenize(text)
    )

    def compute_expected_row(tokens: list) -> tuple:
        score = sum(
            log10((counts[t] + 1) / (counts.total() + len(counts) + 1)) for t in tokens
        )
        return len(tokens), sum(t in counts for t in tokens), score

    monkeypatch.setattr(lm_scoring, "MAX_COMMON_WORDS", 40)
    train_df = odd_docs.where("doc_id IN (1, 4, 8, 9)")
    model = lm_scoring.fit_corpus_model(train_df, SMALL_DESIGN, averagings=0)
    actual = collect_sorted_tuples(
        lm_scoring.score_documents(odd_docs, model).drop("doc_id")
    )
    expected = sorted(
        compute_expected_row(tokenize(text)) for _, text, *_ in make_edge_case_rows()
    )
    assert [row[:3] for row in actual] == [
        pytest.approx(row, rel=1e-9) for row in expected
    ]
    # The network computes in single precision.
    assert [row[3] for row in actual] == pytest.approx(
        [row[2] for row in expected], rel=1e-6
    )


def test_learns_word_order_across_tasks(spark):
    rng = Random(11)
    cycle = "one two three four five six seven".split() * 9
    docs = make_documents(
        spark, [(i, " ".join(cycle[rng.randrange(7) :])) for i in range(900)]
    )
    model = lm_scoring.fit_corpus_model(docs, SMALL_DESIGN)
    held_out_df = make_documents(
        spark, [(0, " ".join(cycle * 3)), (1, " ".join(reversed(cycle * 3)))]
    )
    scores = collect_sorted_tuples(
        lm_scoring.score_documents(held_out_df, model), "doc_id", "base_score", "score"
    )
    (_, base_score, forward_score), (_, _, reversed_score) = scores
    assert reversed_score < base_score < 5 * forward_score


def test_learns_order_of_rare_words_without_dedicated_tokens(spark):
    frequent_words = [f"w{i}" for i in range(SMALL_DESIGN.n_tokens)] * 4
    rare_words = "one two three four five six seven".split() * 3
    docs = make_documents(
        spark, [(i, " ".join(frequent_words + rare_words)) for i in range(600)]
    )
    model = lm_scoring.fit_corpus_model(docs, SMALL_DESIGN)
    texts = [
        " ".join(frequent_words + order) for order in (rare_words, rare_words[::-1])
    ]
    scored_df = lm_scoring.score_documents(
        make_documents(spark, list(enumerate(texts))), model
    )
    (_, forward_score), (_, reversed_score) = collect_sorted_tuples(
        scored_df, "doc_id", "score"
    )
    assert reversed_score + 10 < forward_score < 0
