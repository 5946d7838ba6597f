"""Byte-level BPE encoding and decoding with tiktoken, using a local rank file.

Rows are processed within their partition, so there is no shuffle. The ranks are serialized with
the tasks, so only the machine that submits the job needs the file.
"""

import os
from base64 import b64decode
from collections.abc import Callable, Iterator
from pathlib import Path

import pyarrow as pa
import regex
import tiktoken
from pyspark.sql import DataFrame

from cytocohort.errors import MissingInputError
from cytocohort.llm.batches import chunks, limit_arrow_batch_size
from cytocohort.llm.documents import select_typed_columns

FOLDER_VARIABLE = "TOKENIZER_DIR"
DEFAULT_RANK_FILE = "byte_bpe_50k.tiktoken"

# The pre-tokenization pattern that the ranks were trained with; no token spans two pre-tokens.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

SEGMENT_CHARS = 2**15

# Positions that are pre-token boundaries regardless of context: where whitespace begins, and
# where punctuation follows a letter, a digit or an ideograph.
_SEGMENT_BOUNDARY = regex.compile(
    r"(?<=\P{White_Space})(?=\p{White_Space})|(?<=[A-Za-z0-9一-龥])(?=[!-/:-@、。，])"
)

# The pre-token formed by a long whitespace run. Matching it would overflow tiktoken's stack.
_LONG_WHITESPACE = regex.compile(
    r"(?<!\p{White_Space})(\p{White_Space}{4096,})(?!\P{White_Space})"
)


class Codec:
    """Per-task tokenizer. Long texts are encoded in segments, which doesn't change the result."""

    def __init__(self, rank_data: bytes, segment_chars: int = SEGMENT_CHARS):
        fields = rank_data.split()
        self._ranks = dict(zip(map(b64decode, fields[::2]), map(int, fields[1::2])))
        self._segment_chars = segment_chars
        self._by_pieces = self._encoding(SPLIT_PATTERN)
        self._as_one_piece: tiktoken.Encoding | None = None

    def _encoding(self, pattern: str) -> tiktoken.Encoding:
        return tiktoken.Encoding(
            "ranks", pat_str=pattern, mergeable_ranks=self._ranks, special_tokens={}
        )

    def encode(self, text: str) -> list[int]:
        """Encode text to token ids, treating special-token strings as ordinary text."""
        if len(text) <= self._segment_chars:
            return self._by_pieces.encode_ordinary(text)
        ids = []
        for i, part in enumerate(_LONG_WHITESPACE.split(text)):
            if i % 2:
                self._as_one_piece = self._as_one_piece or self._encoding("(?s).+")
                ids += self._as_one_piece.encode_ordinary(part)
            else:
                for segment in self._segments(part):
                    ids += self._by_pieces.encode_ordinary(segment)
        return ids

    def _segments(self, text: str) -> Iterator[str]:
        start = 0
        while boundary := _SEGMENT_BOUNDARY.search(text, start + self._segment_chars):
            yield text[start : boundary.start()]
            start = boundary.start()
        yield text[start:]

    def decode(self, ids: list[int]) -> bytes:
        """Decode token ids to raw bytes, which may begin or end in the middle of a character."""
        return self._by_pieces.decode_bytes(ids)


def encode(
    docs: DataFrame, rank_file: str | None = None, decode_again: bool = False
) -> DataFrame:
    """Return each row's `doc_id` and `token_ids`, plus the `decoded` bytes if `decode_again`.

    `rank_file` defaults to the standard vocabulary in `TOKENIZER_DIR`. Null and empty texts produce
    no tokens, and texts are never truncated. Null and duplicate `doc_id` values pass through, other
    columns are ignored, and empty input gives empty output.
    """
    codec_factory = _make_codec_factory(rank_file)

    def encode_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = codec_factory()
        for chunk, texts in chunks(batches, 2**19):
            ids = [codec.encode(text) for text in texts.to_pylist()]
            columns = {
                "doc_id": chunk["doc_id"],
                "token_ids": pa.array(ids, pa.list_(pa.int32())),
            }
            if decode_again:
                columns["decoded"] = pa.array(map(codec.decode, ids), pa.binary())
            yield pa.record_batch(columns)

    schema = "doc_id bigint, token_ids array<int>" + (
        ", decoded binary" if decode_again else ""
    )
    return select_typed_columns(
        limit_arrow_batch_size(docs), "doc_id", "text"
    ).mapInArrow(encode_partition, schema)


def decode(tokens: DataFrame, rank_file: str | None = None) -> DataFrame:
    """Decode each row's `token_ids`, returning `doc_id` and the `decoded` bytes.

    Null is treated as an empty list. An out-of-vocabulary id fails the job.
    """
    codec_factory = _make_codec_factory(rank_file)

    def decode_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = codec_factory()
        for batch in batches:
            decoded = [codec.decode(ids.as_py() or []) for ids in batch["token_ids"]]
            yield batch.select(["doc_id"]).append_column(
                "decoded", pa.array(decoded, pa.binary())
            )

    typed_df = select_typed_columns(
        limit_arrow_batch_size(tokens), "doc_id", "token_ids"
    )
    return typed_df.mapInArrow(decode_partition, "doc_id bigint, decoded binary")


def default_rank_file() -> str:
    """Return the path of the standard vocabulary in `TOKENIZER_DIR`."""
    if FOLDER_VARIABLE not in os.environ:
        raise MissingInputError(f"Name a rank file, or set {FOLDER_VARIABLE}")
    return os.path.join(os.environ[FOLDER_VARIABLE], DEFAULT_RANK_FILE)


def _make_codec_factory(rank_file: str | None) -> Callable[[], Codec]:
    rank_data = Path(rank_file or default_rank_file()).read_bytes()
    return lambda: Codec(rank_data)
