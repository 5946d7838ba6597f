"""Vectorized text processing over Arrow batches, in chunks of bounded size."""

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf

# A chunk holds about this much text, or one longer document. A fixed overhead is added per row,
# so that chunks of short texts are bounded too.
CHUNK_BYTES = 2**21
ROW_BYTES = 256

BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
BATCH_BYTES = 2**23


def limit_arrow_batch_size(docs: DataFrame) -> DataFrame:
    """Set the session's Arrow batch size limit if it is unset, and return `docs` unchanged.

    Spark's default suits short rows. With documents, both the JVM and each Python worker would
    hold several copies of a batch of tens of megabytes.
    """
    conf = docs.sparkSession.conf
    if conf.get(BATCH_BYTES_SETTING, None) is None:
        conf.set(BATCH_BYTES_SETTING, BATCH_BYTES)
    return docs


def _get_chunk_bounds(texts: pa.Array, chunk_bytes: int) -> Iterator[tuple[int, int]]:
    sizes = pc.binary_length(texts).fill_null(0).to_numpy().astype(np.int64) + ROW_BYTES
    starts = np.flatnonzero(np.diff(np.cumsum(sizes) // chunk_bytes, prepend=-1))
    return pairwise([*starts.tolist(), len(texts)])


def chunks(
    batches: Iterable[pa.RecordBatch], chunk_bytes: int = CHUNK_BYTES
) -> Iterator[tuple[pa.RecordBatch, pa.Array]]:
    """Yield each chunk of the batches with its `text` column, with nulls as empty strings."""
    for batch in batches:
        for start, end in _get_chunk_bounds(batch["text"], chunk_bytes):
            chunk = batch[start:end]
            yield chunk, chunk["text"].fill_null("")


def map_text_chunks(
    function: Callable[[pa.Array], pa.Array],
    result_type: str,
    chunk_bytes: int = CHUNK_BYTES,
) -> Column:
    """Apply a function to chunks of the `text` column as an Arrow UDF, treating null as empty."""

    def apply(texts: pa.Array) -> pa.Array:
        bounds = _get_chunk_bounds(texts, chunk_bytes)
        return pa.concat_arrays(
            [function(texts[start:end].fill_null("")) for start, end in bounds]
        )

    return arrow_udf(apply, result_type)("text")


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Convert the sizes of consecutive runs to start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(sizes)])


def get_run_positions(sizes: np.ndarray) -> np.ndarray:
    """Return each element's 0-based position within its run, given consecutive run sizes."""
    offsets = sizes_to_offsets(sizes)
    return np.arange(offsets[-1]) - np.repeat(offsets[:-1], sizes)


def group_values_by_row(
    row_indices: np.ndarray, values: np.ndarray | pa.Array, n_rows: int
) -> pa.ListArray:
    """Group values into one list per row. `row_indices` must be sorted in ascending order."""
    offsets = np.searchsorted(row_indices, np.arange(n_rows + 1)).astype(np.int32)
    return pa.ListArray.from_arrays(offsets, values)


def lookup_indices(
    values: np.ndarray | pa.Array, table: np.ndarray | pa.Array
) -> np.ndarray:
    """Return the index of each value in the lookup table, or -1 if it is not found."""
    return pc.index_in(pa.array(values), pa.array(table)).fill_null(-1).to_numpy()


def splitmix64_hash(values: np.ndarray) -> np.ndarray:
    """Compute a well-mixed signed 64-bit hash of each integer with the SplitMix64 finalizer."""
    hashes = values.astype(np.uint64) + np.uint64(0x9E3779B97F4A7C15)
    for shift, multiplier in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        hashes ^= hashes >> shift
        hashes *= np.uint64(multiplier)
    hashes ^= hashes >> 31
    return hashes.view(np.int64)


def get_utf8_bytes(strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated UTF-8 bytes of all strings, and the byte length of each."""
    strings = strings.cast(pa.large_binary())
    _, offsets, data = strings.buffers()
    offsets = np.frombuffer(offsets, np.int64)[strings.offset :][: len(strings) + 1]
    return np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]], np.diff(
        offsets
    )


class StringHashes:
    """64-bit hashes of strings and their prefixes, all derived from one cumulative sum."""

    def __init__(self, strings: pa.Array):
        data, self.sizes = get_utf8_bytes(strings)
        self._starts = sizes_to_offsets(self.sizes)[:-1]
        self._sums = sizes_to_offsets(
            splitmix64_hash(get_run_positions(self.sizes) << 8 | data)
        )

    def of_first(self, n_bytes: int | np.ndarray) -> np.ndarray:
        """Hash each string's prefix of at most `n_bytes` bytes."""
        ends = self._starts + np.minimum(self.sizes, n_bytes)
        return splitmix64_hash(self._sums[ends] - self._sums[self._starts])

    def whole(self) -> np.ndarray:
        """Hash each full string."""
        return self.of_first(self.sizes)


@dataclass(frozen=True)
class Words:
    """Dictionary-encoded words, in order: word `i` is `vocabulary[codes[i]]`, in text `rows[i]`."""

    vocabulary: pa.Array
    codes: np.ndarray
    rows: np.ndarray
    per_text: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "Words":
        """Split texts on ASCII whitespace. The vocabulary may contain an unused empty string."""
        tokens = pc.ascii_split_whitespace(texts)
        encoded = tokens.flatten().dictionary_encode()
        codes = encoded.indices.to_numpy()
        is_word = codes != encoded.dictionary.index("").as_py()
        rows = pc.list_parent_indices(tokens).to_numpy()[is_word]
        return cls(
            encoded.dictionary,
            codes[is_word],
            rows,
            np.bincount(rows, minlength=len(texts)),
        )

    def window_hashes(self, word_hashes: np.ndarray, width: int) -> np.ndarray:
        """Hash the `width`-word window starting at each word, truncated at the end of its text."""
        unigram_hashes = word_hashes[self.codes]
        hashes = unigram_hashes.copy()
        for offset, multiplier in enumerate(
            splitmix64_hash(np.arange(1, width)) | 1, 1
        ):
            hashes[:-offset] += (
                unigram_hashes[offset:]
                * multiplier
                * (self.rows[offset:] == self.rows[:-offset])
            )
        return hashes
