"""Test block-based exact deduplication against grouping by the full text."""

from collections import Counter, defaultdict
from random import Random

from cytocohort.llm.exact_dedup import drop_duplicates, mark_duplicates
from tests.llm.corpus import make_documents, ascii_lower
from tests.support import LARGE_DATA_SETTINGS, settings, collect_sorted_tuples


def test_marks_duplicates_across_block_levels_with_skewed_group(spark):
    rng = Random(6)
    texts = [
        "".join(rng.choices("aAb", [8, 8, 1], k=rng.randrange(17))) for _ in range(700)
    ]
    texts += ["one text in 3"] * 400 + ["É", "é", "a\0", "a\0\0", None]
    groups = defaultdict(list)
    for doc_id, text in enumerate(texts):
        groups[ascii_lower(text)].append(doc_id)
    with settings(spark, LARGE_DATA_SETTINGS):
        marked_df = mark_duplicates(
            make_documents(spark, list(enumerate(texts))), block_bytes=3
        )
        assert collect_sorted_tuples(
            marked_df, "doc_id", "keep_id", "group_size", "kept"
        ) == sorted(
            (i, ids[-1], len(ids), i == ids[-1]) for ids in groups.values() for i in ids
        )


def test_marks_duplicates_in_edge_case_rows(odd_docs):
    marked_df = mark_duplicates(odd_docs)
    duplicates = [(1, 2, 2, False), (2, 2, 2, True), (5, 5, 3, True)] + [
        (4, 5, 3, False)
    ] * 2
    singletons = [
        (doc_id, doc_id, 1, True) for doc_id in (3, 6, 7, 8, 8, 9, 10, None, -(2**63))
    ]
    actual = collect_sorted_tuples(marked_df, "doc_id", "keep_id", "group_size", "kept")
    assert Counter(actual) == Counter(duplicates + singletons)
    assert set(collect_sorted_tuples(marked_df, "key", "_0", "`a.b`")) == {
        ("extra", "extra", 7)
    }


def test_drop_duplicates_keeps_one_row_per_group(spark):
    docs = make_documents(
        spark, [(1, "a"), (1, "a"), (1, "A"), (None, "a"), (None, "b"), (None, "b")]
    )
    deduped_df = drop_duplicates(docs)
    assert deduped_df.columns == docs.columns
    assert collect_sorted_tuples(deduped_df.selectExpr("doc_id", "lower(text)")) == [
        (None, "b"),
        (1, "a"),
    ]
