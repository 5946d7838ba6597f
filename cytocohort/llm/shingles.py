"""Word shingling and prefix filtering to find candidates for a set similarity join.

Shingles follow one global order, with rare shingles first. Two similar sets must share several
prefix shingles (Wang, Li and Feng, 2012), so only the prefix is *probed*. Each shingle maps to a
*hub*, a candidate bucket keyed by the ID of a document containing it. Each set is assigned to the
hubs of its prefix shingles, so similar sets are guaranteed to share a hub. Near-duplicates share
most of their prefix, so each set maps to few hubs, and most sets map to none.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from hashlib import blake2b

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import desc, expr

from cytocohort.functions.sql import exprs, over
from cytocohort.llm.batches import (
    StringHashes,
    Words,
    chunks,
    group_values_by_row,
    sizes_to_offsets,
    get_run_positions,
    lookup_indices,
    splitmix64_hash,
)

# A shingle is frequent if it appears in at least this many documents of one chunk. The most
# frequent sort last. Any order yields the same pairs; this one avoids hubs caused by boilerplate.
MIN_CHUNK_FREQUENCY = 3
MAX_FREQUENT_SHINGLES = 2**17

# Extend the minimal prefix by one shingle per LOOK_AHEAD shingles in the set. A match must share
# that many, which prunes sets and hubs that only have a passage or phrase in common.
LOOK_AHEAD = 10


@dataclass(frozen=True)
class SimilarityConfig:
    """Shingle size in words (`width`) and Jaccard similarity threshold (`percent`)."""

    width: int = 5
    percent: int = 80

    def __post_init__(self) -> None:
        if self.width < 1 or not 0 < self.percent <= 100:
            raise ValueError("width must be positive, and percent between 1 and 100")

    def sets(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return row indices and 64-bit hashes of each text's distinct shingles, sorted by both."""
        words = Words.of(pc.ascii_lower(texts))
        hashes = words.window_hashes(StringHashes(words.vocabulary).whole(), self.width)
        last_starts = (words.per_text - self.width).clip(min=0)
        is_start = get_run_positions(words.per_text) <= last_starts[words.rows]
        rows = words.rows[is_start]
        hashes = hashes[is_start]
        for text_hashes in np.split(hashes, np.flatnonzero(np.diff(rows)) + 1):
            text_hashes.sort()
        is_new = (np.diff(hashes, prepend=0) != 0) | (np.diff(rows, prepend=-1) != 0)
        return rows[is_new], hashes[is_new]

    def spare(self, sizes: np.ndarray) -> np.ndarray:
        """Return, for each set size, the maximum number of shingles a similar set can lack."""
        return sizes * (100 - self.percent) // 100

    def probed(self, sizes: np.ndarray) -> np.ndarray:
        """Return the prefix length to probe for each set size."""
        return np.minimum(sizes, self.spare(sizes) + 1 + sizes // LOOK_AHEAD)

    def skippable(self, sizes: np.ndarray) -> np.ndarray:
        """Return, for each set size, how many prefix shingles hub assignment can skip.

        This is under half of those shared with any similar set, so a pair never skips them all.
        """
        min_match_sizes = sizes - self.spare(sizes)
        return (self.probed(min_match_sizes) - self.spare(min_match_sizes) - 1) // 2


def profile_shingle_sets(docs: DataFrame, config: SimilarityConfig) -> DataFrame:
    """Return each row's `doc_id`, `n_bytes`, and shingle set `size` and 128-bit `digest`.

    See `SimilarityConfig` for `probed` and `skippable`. Each frequent shingle is listed in the
    `frequent` column of the first document in the chunk that contains it.
    """

    def profile_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk, texts in chunks(batches):
            rows, hashes = config.sets(texts)
            sizes = np.bincount(rows, minlength=len(texts))
            sets = np.split(hashes, sizes_to_offsets(sizes)[1:-1])
            yield pa.record_batch(
                {
                    "doc_id": chunk["doc_id"],
                    "n_bytes": pc.binary_length(texts).cast(pa.int64()),
                    "size": sizes,
                    "digest": [
                        blake2b(shingles, digest_size=16).digest() for shingles in sets
                    ],
                    "probed": config.probed(sizes),
                    "skippable": config.skippable(sizes),
                    "frequent": _find_frequent_shingles(rows, hashes, len(texts)),
                }
            )

    return docs.mapInArrow(
        profile_batches,
        """doc_id bigint, n_bytes bigint, size bigint, digest binary, probed bigint,
           skippable bigint, frequent array<struct<shingle: bigint, n_docs: bigint>>""",
    )


def _find_frequent_shingles(
    rows: np.ndarray, hashes: np.ndarray, n_rows: int
) -> pa.ListArray:
    distinct, counts = np.unique(hashes, return_counts=True)
    indices = np.flatnonzero(
        lookup_indices(hashes, distinct[counts >= MIN_CHUNK_FREQUENCY]) >= 0
    )
    _, first_indices, n_docs = np.unique(
        hashes[indices], return_index=True, return_counts=True
    )
    order = np.argsort(first_indices)
    indices = indices[first_indices[order]]
    entries = pa.StructArray.from_arrays(
        [hashes[indices], n_docs[order]], ["shingle", "n_docs"]
    )
    return group_values_by_row(rows[indices], entries, n_rows)


def find_candidate_hubs(
    docs: DataFrame, profiles: DataFrame, config: SimilarityConfig
) -> DataFrame:
    """Return a row per `doc_id` and `hub` for prefix shingles shared with other documents.

    `n_shared` counts those shingles across all of the document's hubs. `n_up_to_hub` is their
    running total, with hubs ordered by ascending shingle count.
    """
    frequent = (
        profiles.selectExpr("doc_id", "inline(frequent)")
        .groupBy("shingle")
        .agg(*exprs("sum(n_docs) AS n_docs", "coalesce(min(doc_id), 0) AS hub"))
        .orderBy(desc("n_docs"), "shingle")
        .limit(MAX_FREQUENT_SHINGLES)
        .toArrow()
    )
    shingles, hubs = (
        frequent[name].to_numpy()[::-1].copy() for name in ("shingle", "hub")
    )
    hubs = np.append(hubs, 0)

    def extract_prefixes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk, texts in chunks(batches):
            rows, hashes = config.sets(texts)
            sizes = np.bincount(rows, minlength=len(texts))
            ranks = lookup_indices(hashes, shingles)
            in_prefix = get_run_positions(sizes) < config.probed(sizes)[rows]
            indices = np.argsort(
                rows * (MAX_FREQUENT_SHINGLES + 1) + ranks, kind="stable"
            )[in_prefix]
            rows = rows[indices]
            ranks = ranks[indices]
            hashes = hashes[indices]
            doc_ids = chunk["doc_id"].to_numpy()[rows]
            yield pa.record_batch(
                {
                    # A frequent shingle's hub is already known, so salt its key to avoid skew.
                    "key": np.where(
                        ranks < 0, hashes, hashes ^ splitmix64_hash(doc_ids)
                    ),
                    "doc_id": doc_ids,
                    "known_hub": pa.array(hubs[ranks], mask=ranks < 0),
                }
            )

    min_doc_id, max_doc_id = (
        f"{agg}(doc_id) {over(['key'])}" for agg in ("min", "max")
    )
    return (
        docs.where("doc_id IS NOT NULL")
        .mapInArrow(extract_prefixes, "key bigint, doc_id bigint, known_hub bigint")
        .selectExpr("*", f"{min_doc_id} AS lowest", f"{max_doc_id} AS highest")
        .where("known_hub IS NOT NULL OR lowest < highest")
        .groupBy("doc_id", expr("coalesce(known_hub, lowest) AS hub"))
        .count()
        .selectExpr(
            "doc_id",
            "hub",
            f"sum(count) {over(['doc_id'], ['count', 'hub'])} AS n_up_to_hub",
            f"sum(count) {over(['doc_id'])} AS n_shared",
        )
    )
