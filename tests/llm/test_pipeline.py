"""Test each stage of the corpus pipeline in an end-to-end run."""

from hashlib import sha256
from random import Random

import corpus_pipeline
from tests.llm.corpus import (
    make_documents,
    generate_spam,
    generate_prose,
    with_conflicting_columns,
)
from tests.support import collect_sorted_tuples


def test_each_stage_processes_previous_stage_output(spark, tmp_path, monkeypatch):
    rng = Random(12)
    texts = [generate_prose(rng, 120) for _ in range(99)] + [generate_prose(rng, 3000)]
    texts += [texts[0].lower(), texts[1] + " more", None, " "]
    texts += [generate_spam(rng, i, 90) for i in range(20)]
    rows = [(i, text, None, "web" if i % 10 else None) for i, text in enumerate(texts)]
    docs = with_conflicting_columns(
        make_documents(spark, [*rows, rows[5], (None, texts[6])])
    )
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    stage_input_ids = []

    def spy_on_stage(stage):
        def wrapper(session, input_df, folder):
            assert input_df.columns == docs.columns
            stage_input_ids.append(
                [doc_id for (doc_id,) in collect_sorted_tuples(input_df, "doc_id")]
            )
            return stage(session, input_df, folder)

        return wrapper

    stages = [(name, spy_on_stage(stage)) for name, stage in corpus_pipeline.STAGES]
    monkeypatch.setattr(corpus_pipeline, "STAGES", stages)
    tokens_df = corpus_pipeline.run(spark, str(tmp_path))

    _, filtered_ids, exact_deduped_ids, near_deduped_ids, mixed_ids = stage_input_ids
    assert filtered_ids == [None, *sorted([*range(102), 5])]
    assert exact_deduped_ids == list(range(1, 102))
    assert near_deduped_ids == list(range(1, 101))
    assert set(mixed_ids) < set(near_deduped_ids)
    assert all(mixed_ids.count(doc_id) > 1 for doc_id in range(10, 101, 10))
    expected = [
        (doc_id, sha256(texts[doc_id].encode()).hexdigest()) for doc_id in mixed_ids
    ]
    assert collect_sorted_tuples(tokens_df, "doc_id", "decoded_sha256") == expected


def test_empty_table_passes_through_all_stages(spark, tmp_path):
    make_documents(spark, []).write.parquet(f"{tmp_path}/documents.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).isEmpty()
