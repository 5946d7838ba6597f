"""Test the Jaccard similarity join and signature trees against brute-force pairwise comparison."""

from collections import Counter
from itertools import combinations
from random import Random

import numpy as np
import pytest
from hypothesis import given
from hypothesis import settings as trials
from hypothesis import strategies as st

from cytocohort.llm import jaccard, signature_tree
from cytocohort.llm.shingles import SimilarityConfig
from tests.llm.corpus import (
    make_documents,
    apply_random_edits,
    ascii_lower,
    generate_prose,
    split_words,
)
from tests.support import LARGE_DATA_SETTINGS, settings, collect_sorted_tuples

SMALL_BLOCK_WEIGHT = 6 * jaccard.SET_WEIGHT
SMALL_SETS = st.lists(st.sets(st.integers(0, 9), min_size=1), min_size=2, max_size=40)


def get_shingles(text: str | None, width: int = 5) -> frozenset:
    words = split_words(ascii_lower(text))
    starts = range(max(len(words) - width, 0) + 1) if words else ()
    return frozenset(tuple(words[start : start + width]) for start in starts)


def brute_force_similar_pairs(
    sets: list, percent: int = 80
) -> dict[tuple[int, int], float]:
    return {
        (i, j): len(a & b) / len(a | b)
        for (i, a), (j, b) in combinations(enumerate(sets), 2)
        if a and 100 * len(a & b) >= percent * len(a | b)
    }


def run_tree_join(sets: list, left: range, right: range, percent: int) -> list[tuple]:
    sizes = np.array([len(members) for members in sets])
    bitmaps = signature_tree.build_signatures(
        np.array([x for members in sets for x in members]), sizes
    )
    a, b, _ = signature_tree.join_similar_sets(
        bitmaps, sizes, np.array(left), np.array(right), percent
    )
    return sorted(zip(np.minimum(a, b), np.maximum(a, b)))


@trials(deadline=None)
@given(SMALL_SETS, st.integers(1, 100))
def test_dual_traversal_matches_brute_force(sets, percent):
    expected = sorted(brute_force_similar_pairs(sets, percent))
    indices = range(len(sets))
    half = len(sets) // 2
    assert run_tree_join(sets, indices, indices, percent) == expected
    cross_pairs = [(a, b) for a, b in expected if a < half <= b]
    assert run_tree_join(sets, indices[:half], indices[half:], percent) == cross_pairs


def test_dual_traversal_prunes_unrelated_nodes(monkeypatch):
    visit_counts = []
    possible_pairs = signature_tree._possible_pairs

    def spy_possible_pairs(left, right, a, b, percent):
        visit_counts.append(len(a))
        return possible_pairs(left, right, a, b, percent)

    monkeypatch.setattr(signature_tree, "_possible_pairs", spy_possible_pairs)
    duplicate_sets = [range(i // 2 * 50, i // 2 * 50 + 50) for i in range(256)]
    assert len(run_tree_join(duplicate_sets, range(256), range(256), 80)) == 128
    assert sum(visit_counts) < 1000


@given(
    st.integers(1, 3000), st.integers(0, 700), st.integers(0, 700), st.integers(50, 100)
)
def test_similar_sets_never_skip_all_shared_probed_shingles(overlap, a, b, percent):
    config = SimilarityConfig(percent=percent)
    unique_counts = np.array([a, b])
    # In the worst case, each set's unique shingles all sort before the shared ones.
    probed_by_both = (config.probed(overlap + unique_counts) - unique_counts).min()
    are_similar = 100 * overlap >= percent * (overlap + a + b)
    assert (
        not are_similar
        or probed_by_both > config.skippable(overlap + unique_counts).sum()
    )


@pytest.fixture(scope="module")
def texts() -> list[str]:
    """A large cluster around the similarity threshold, an edit chain, boilerplate, duplicates and short texts."""
    rng = Random(7)
    original = generate_prose(rng, 90)
    footer = generate_prose(rng, 30)
    chain = [generate_prose(rng, 70)]
    for _ in range(25):
        chain.append(apply_random_edits(rng, chain[-1], 1))
    cluster = [apply_random_edits(rng, original, rng.randrange(7)) for _ in range(120)]
    with_footer = [
        f"{generate_prose(rng, rng.randrange(12))} {footer}" for _ in range(50)
    ]
    at_threshold = ["a b c d e f g h", "a b c d e f g h i", "a b c d e f g"]
    corpus = [
        *cluster,
        *chain,
        *with_footer,
        *at_threshold,
        "A  b",
        "a\nB",
        "a",
        "É",
        "é",
        "",
        "",
    ]
    rng.shuffle(corpus)
    return corpus


def test_similarity_groups_with_hot_keys_split_into_many_blocks(spark, texts):
    sets = [get_shingles(text) for text in texts]
    component_ids = list(range(len(texts)))
    for pair in brute_force_similar_pairs(sets):
        low, high = sorted(component_ids[doc_id] for doc_id in pair)
        component_ids = [low if label == high else label for label in component_ids]
    with settings(spark, LARGE_DATA_SETTINGS):
        docs = make_documents(spark, list(enumerate(texts)))
        actual = collect_sorted_tuples(
            jaccard.find_similarity_groups(docs, block_weight=SMALL_BLOCK_WEIGHT)
        )
    assert actual == [
        (i, len(shingles), component_ids[i]) for i, shingles in enumerate(sets)
    ]


def test_finds_all_representative_pairs_with_custom_config(spark, texts):
    sets = [get_shingles(text, width=3) for text in texts]
    representative_ids = [sets.index(shingles) for shingles in sets]
    docs = make_documents(spark, list(enumerate(texts)))
    pairs, duplicates = jaccard.find_similar_pairs(
        docs, SimilarityConfig(width=3, percent=85), SMALL_BLOCK_WEIGHT
    )
    assert collect_sorted_tuples(duplicates) == [
        (i, j) for i, j in enumerate(representative_ids) if sets[i] and j < i
    ]
    assert collect_sorted_tuples(pairs) == [
        (a, b, similarity)
        for (a, b), similarity in brute_force_similar_pairs(sets, 85).items()
        if (representative_ids[a], representative_ids[b]) == (a, b)
    ]


def test_similarity_groups_for_edge_case_rows(odd_docs):
    group_ids = {5: 4, 7: 6}
    assert Counter(
        collect_sorted_tuples(jaccard.find_similarity_groups(odd_docs))
    ) == Counter(
        (doc_id, len(get_shingles(text)), group_ids.get(doc_id, doc_id))
        for doc_id, text in odd_docs.select("doc_id", "text").collect()
    )


def test_drop_near_duplicates_keeps_one_edge_case_row_per_group(odd_docs):
    deduped_df = jaccard.drop_near_duplicates(odd_docs)
    assert deduped_df.columns == odd_docs.columns
    assert [i for (i,) in collect_sorted_tuples(deduped_df, "doc_id")] == [
        None,
        -(2**63),
        1,
        2,
        3,
        4,
        6,
        8,
        8,
        9,
        10,
    ]
