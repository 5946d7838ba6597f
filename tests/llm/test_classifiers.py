"""Test the accuracy of the quality, language and toxicity classifiers on held-out texts."""

from random import Random

import pyarrow as pa
import pytest

from cytocohort.llm.batches import Words
from cytocohort.llm.language import fit_language_model, identify_languages
from cytocohort.llm.quality_classifier import (
    fit_quality_model,
    filter_by_quality,
    score_quality,
)
from cytocohort.llm.toxicity import fit_toxicity, score_toxicity
from cytocohort.operators.rows import create_local_df
from tests.llm.corpus import (
    SYLLABLES,
    make_documents,
    apply_random_edits,
    generate_spam,
    generate_prose,
)
from tests.support import collect_sorted_tuples

SEEN, UNSEEN = "doc_id < 400", "doc_id >= 400"
LABEL_SCHEMA = "doc_id bigint, toxic int"


def test_quality_model_learns_without_labels(spark, odd_docs):
    rng = Random(8)
    texts = [
        (
            generate_prose(rng, rng.randint(1, 200))
            if i % 5
            else generate_spam(rng, i, rng.randint(40, 200))
        )
        for i in range(600)
    ]
    docs = make_documents(spark, list(enumerate(texts)))
    model = fit_quality_model(docs.where(SEEN), max_training_docs=300)
    filtered_df = filter_by_quality(docs.where(UNSEEN), model)
    assert filtered_df.columns == docs.columns
    assert collect_sorted_tuples(filtered_df, "doc_id") == [
        (i,) for i in range(400, 600) if i % 5
    ]
    assert model.accuracies["not_plain"] > model.accuracies["stutter"] > 0.5

    scored_df = score_quality(odd_docs, model)
    assert (
        collect_sorted_tuples(
            scored_df.where("doc_id BETWEEN 1 AND 3"), "score", "kept"
        )
        == [(0, False)] * 3
    )
    assert (
        collect_sorted_tuples(scored_df.where("doc_id = 4 OR doc_id IS NULL"), "kept")
        == [(True,)] * 3
    )


def test_identifies_languages(spark, odd_docs):
    rng = Random(9)
    languages = rng.choices(list(SYLLABLES), [20, 4, 1], k=600)
    docs = make_documents(
        spark,
        [(i, generate_prose(rng, 5 + i % 40, x), x) for i, x in enumerate(languages)],
    )
    model = fit_language_model(docs.where(SEEN), max_training_docs=150)
    actual = collect_sorted_tuples(
        identify_languages(docs.where(UNSEEN), model), "lang", "lang_pred", "score"
    )
    assert len(actual) == 200
    assert all(
        lang == predicted and 0.5 < score <= 1 for lang, predicted, score in actual
    )

    predictions_df = identify_languages(odd_docs, model)
    undetermined = collect_sorted_tuples(
        predictions_df.where("lang_pred = 'und'"), "doc_id", "score"
    )
    assert undetermined == [(1, 0), (2, 0), (3, 0), (10, 0)]
    assert collect_sorted_tuples(
        predictions_df.where("doc_id IN (6, 8)"), "lang_pred"
    ) == [("xa",), ("xb",), ("xc",)]


@pytest.fixture(scope="module")
def abusive_docs(spark):
    """Synthetic corpus where every tenth text has English insults and the next has variants of a toxic stem."""
    rng = Random(10)

    def make_text(i: int) -> str:
        suffixes = rng.choices(SYLLABLES["xb"], k=3)
        insults = [
            "You stupid idiot, shut up!",
            " ".join(f"grolm{suffix}," for suffix in suffixes),
            "",
        ]
        return f"{generate_prose(rng, 30, 'xb')} {insults[min(i % 10, 2)]} {generate_prose(rng, 30, 'xb')}"

    return make_documents(spark, [(i, make_text(i)) for i in range(600)])


def test_learns_toxic_stems_from_few_labels(spark, abusive_docs, odd_docs):
    labels = [(i, int(i % 10 < 2)) for i in range(150)] + [
        (0, 0),
        (5, None),
        (None, 1),
        (999, 1),
    ]
    model = fit_toxicity(
        abusive_docs.where(SEEN), create_local_df(spark, LABEL_SCHEMA, labels)
    )
    actual = collect_sorted_tuples(
        score_toxicity(abusive_docs.where(UNSEEN), model), "doc_id", "predicted"
    )
    assert actual == [(i, int(i % 10 < 2)) for i in range(400, 600)]
    assert all(
        0 < score < 0.5
        for (score,) in collect_sorted_tuples(score_toxicity(odd_docs, model), "score")
    )


def test_learns_from_builtin_lexicons_without_labels(spark, abusive_docs):
    model = fit_toxicity(
        abusive_docs.where(SEEN), create_local_df(spark, LABEL_SCHEMA, [])
    )
    toxic_df = score_toxicity(abusive_docs.where(UNSEEN), model).where("predicted = 1")
    assert collect_sorted_tuples(toxic_df, "doc_id") == [
        (i,) for i in range(400, 600, 10)
    ]


def fit_with_toxic_texts(spark, abusive_docs, texts: list[str]):
    toxic_rows = list(enumerate(texts, 1000))
    labels = [(i, int(i % 10 < 2)) for i in range(400)] + [
        (i, 1) for i, _ in toxic_rows
    ]
    docs = abusive_docs.where(SEEN).unionByName(make_documents(spark, toxic_rows))
    return fit_toxicity(docs, create_local_df(spark, LABEL_SCHEMA, labels))


def words_with_cues(model, words: list[str]) -> set[str]:
    positions, _ = model.lexicons.hits(Words.of(pa.array(words)))
    return {words[position] for position in positions}


def test_duplicate_toxic_texts_count_once(spark, abusive_docs):
    # Synthetic toxic texts: exact and near duplicates of a long text, and duplicates of one with no known cue.
    rng = Random(12)
    benign_words = [f"{i:04}ndorf" for i in range(1000)]
    long_text = " ".join(benign_words)
    duplicates = [
        f"{apply_random_edits(rng, long_text, i % 2 * 3)} grolmung" for i in range(300)
    ]
    model = fit_with_toxic_texts(spark, abusive_docs, duplicates + ["qwix vorp"] * 600)
    actual = collect_sorted_tuples(
        score_toxicity(abusive_docs.where(UNSEEN), model), "doc_id", "predicted"
    )
    assert actual == [(i, int(i % 10 < 2)) for i in range(400, 600)]
    assert words_with_cues(model, [*benign_words, "grolmung"]) == {"grolmung"}


def test_retains_all_cues_shared_by_two_distinct_toxic_texts(spark, abusive_docs):
    # Synthetic toxic texts with 6,000 cues. One extra word appears only in each text's last near duplicate.
    words = [f"{i:04}ndorf" for i in range(1000)]
    orders = (words, words[::-1])
    texts = [
        " ".join(order * 2) + suffix
        for order in orders
        for suffix in ("", " qwix qwix")
    ]
    model = fit_with_toxic_texts(spark, abusive_docs, texts)
    assert words_with_cues(model, [*words, "qwix"]) == {*words, "qwix"}
