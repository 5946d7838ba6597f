"""Set similarity join over a bounded block of sets, using dual traversal of signature trees.

Each node stores the bitwise OR of its descendants' token bitmaps and their range of set sizes. The
intersection of two nodes' bitmaps bounds the overlap of any pair of sets below them. If that upper
bound is too low for their sizes, the node pair is pruned along with all its descendant pairs.
"""

from dataclasses import dataclass

import numpy as np

FAN_OUT = 4

# Number of 64-bit bitmap words compared per batch.
_WORDS_AT_ONCE = 2**19


@dataclass(frozen=True)
class Level:
    """One level of a signature tree. The children of node `i` start at index `FAN_OUT * i`."""

    bitmaps: np.ndarray
    min_sizes: np.ndarray
    max_sizes: np.ndarray

    def __len__(self) -> int:
        return len(self.bitmaps)

    def parents(self) -> "Level":
        """Build the parent level."""
        offsets = np.arange(0, len(self), FAN_OUT)
        return Level(
            np.bitwise_or.reduceat(self.bitmaps, offsets),
            np.minimum.reduceat(self.min_sizes, offsets),
            np.maximum.reduceat(self.max_sizes, offsets),
        )


def build_signatures(tokens: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Build a bitmap for each of the sets concatenated in `tokens`.

    Only tokens that appear in multiple sets need a bit, and each gets its own. The popcount of
    two bitmaps' intersection therefore equals the exact overlap of their sets.
    """
    _, codes, token_counts = np.unique(tokens, return_inverse=True, return_counts=True)
    is_shared = token_counts > 1
    shared_mask = is_shared[codes]
    bits = (np.cumsum(is_shared) - 1)[codes[shared_mask]].astype(np.uint64)
    set_indices = np.repeat(np.arange(len(sizes)), sizes)[shared_mask]
    bitmaps = np.zeros((len(sizes), is_shared.sum() // 64 + 1), np.uint64)
    np.bitwise_or.at(bitmaps, (set_indices, bits // 64), np.uint64(1) << bits % 64)
    return bitmaps


def join_similar_sets(
    bitmaps: np.ndarray,
    sizes: np.ndarray,
    left: np.ndarray,
    right: np.ndarray,
    percent: int,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the (`left`, `right`) pairs that meet the Jaccard threshold, with their overlaps.

    In a self-join, each pair is returned once and no set is paired with itself.
    """
    is_self_join = np.array_equal(left, right)
    left, right = (
        side[np.argsort(sizes[side], kind="stable")] for side in (left, right)
    )
    levels = [
        tuple(Level(bitmaps[side], sizes[side], sizes[side]) for side in (left, right))
    ]
    while max(map(len, levels[-1])) > 1:
        levels.append(tuple(level.parents() for level in levels[-1]))

    a = b = np.zeros(1, int)
    for left_level, right_level in reversed(levels):
        child_of_a, child_of_b = np.divmod(np.arange(FAN_OUT**2), FAN_OUT)
        a = FAN_OUT * a[:, None] + child_of_a
        b = FAN_OUT * b[:, None] + child_of_b
        is_valid = (
            (a < len(left_level))
            & (b < len(right_level))
            & ((a <= b) | (not is_self_join))
        )
        a, b, overlaps = _possible_pairs(
            left_level, right_level, a[is_valid], b[is_valid], percent
        )
    is_distinct = left[a] != right[b]
    return left[a[is_distinct]], right[b[is_distinct]], overlaps[is_distinct]


def _possible_pairs(
    ours: Level, theirs: Level, a: np.ndarray, b: np.ndarray, percent: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the node pairs that may contain similar sets, with upper bounds on their overlap."""
    # Sets are similar if 100 * overlap >= percent * (size + size - overlap).
    min_overlaps = -(
        -percent * (ours.min_sizes[a] + theirs.min_sizes[b]) // (100 + percent)
    )
    overlaps = np.minimum(ours.max_sizes[a], theirs.max_sizes[b])
    candidates = np.flatnonzero(overlaps >= min_overlaps)
    batch_size = max(1, _WORDS_AT_ONCE // ours.bitmaps.shape[1])
    for start in range(0, len(candidates), batch_size):
        batch = candidates[start : start + batch_size]
        popcounts = np.bitwise_count(ours.bitmaps[a[batch]] & theirs.bitmaps[b[batch]])
        overlaps[batch] = np.minimum(overlaps[batch], popcounts.sum(axis=1, dtype=int))
    is_candidate = overlaps >= min_overlaps
    return a[is_candidate], b[is_candidate], overlaps[is_candidate]
