"""Test BPE encoding against tiktoken on unsegmented text, and decoding with exact round trips."""

from base64 import b64decode
from collections import Counter
from pathlib import Path

import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from cytocohort.llm import bpe
from cytocohort.operators.rows import create_local_df
from tests.llm.corpus import make_edge_case_rows

TEXT_FRAGMENTS = [
    " ",
    "  ",
    "\n",
    "\x1c",
    "\x85",
    "　",
    "a",
    "'s",
    "'",
    "ll",
    "7",
    ".",
    "é",
    "中",
    "。",
]


@pytest.fixture(scope="module")
def rank_lines() -> bytes:
    return Path(bpe.default_rank_file()).read_bytes()


@pytest.fixture(scope="module")
def whole(rank_lines) -> tiktoken.Encoding:
    ranks = {
        b64decode(token): int(rank)
        for token, rank in map(bytes.split, rank_lines.splitlines())
    }
    return tiktoken.Encoding(
        "whole", pat_str=bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )


@pytest.fixture(scope="module")
def eager_cutter(rank_lines) -> bpe.Codec:
    return bpe.Codec(rank_lines, segment_chars=1)


@settings(max_examples=500, deadline=None)
@given(
    text=st.lists(st.sampled_from([*TEXT_FRAGMENTS, "<|endoftext|>"])).map("".join)
    | st.text()
)
def test_segmented_encoding_matches_tiktoken(eager_cutter, whole, text):
    assert eager_cutter.encode(text) == whole.encode_ordinary(text)


@pytest.mark.parametrize("after", ["", "a", " a"])
def test_long_whitespace_runs_match_tiktoken(eager_cutter, whole, after):
    text = "a" + "\n" * 5001 + after
    assert eager_cutter.encode(text) == whole.encode_ordinary(text)


@pytest.mark.parametrize("character", "\na7!")
def test_round_trips_run_of_over_a_million_characters(eager_cutter, character):
    text = character * 1_100_000 + " x"
    assert eager_cutter.decode(eager_cutter.encode(text)) == text.encode()


def test_round_trips_edge_case_rows(odd_docs, whole):
    texts = [(doc_id, text or "") for doc_id, text, *_ in make_edge_case_rows()]
    encoded_df = bpe.encode(odd_docs, decode_again=True)
    assert Counter(
        (i, tuple(ids), bytes(raw)) for i, ids, raw in encoded_df.collect()
    ) == Counter(
        (i, tuple(whole.encode_ordinary(text)), text.encode()) for i, text in texts
    )
    decoded_rows = bpe.decode(encoded_df).collect()
    assert Counter((i, raw.decode()) for i, raw in decoded_rows) == Counter(texts)


def test_decode_returns_raw_bytes_for_partial_utf8_character(spark, whole):
    partial_token_ids = whole.encode_ordinary("𝐀")[:1]
    tokens_df = create_local_df(
        spark,
        "doc_id bigint, token_ids array<int>",
        [(1, partial_token_ids), (2, None)],
    )
    assert [bytes(raw) for _, raw in bpe.decode(tokens_df).collect()] == [
        b"\xf0\x9d",
        b"",
    ]
