"""Lexicons of toxic words and stems, both predefined and learned from labelled texts.

A *cue* is the hash of a word or its first few bytes, after lowercasing and trimming punctuation.
Stems let a few labelled texts in any language generalize to other forms of the same words.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from string import punctuation

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from cytocohort.llm.batches import (
    StringHashes,
    Words,
    chunks,
    map_text_chunks,
    lookup_indices,
)
from cytocohort.llm.linear import SparseRows

# Abusive English words, grouped by category.
SEED_LEXICONS = {
    "insults": "idiot idiots moron morons imbecile cretin loser losers jerk clown fool dumbass",
    "contempt": "stupid dumb pathetic worthless disgusting brainless despicable repulsive",
    "dehumanizing": "scum trash filth vermin parasite parasites subhuman maggot",
    "profanity": "fuck fucking shit bullshit asshole bastard bitch",
}

STEM_BYTES = (4, 5, 6, 7, 8)
CUE_FAMILIES = ("words", *(f"stems_{size}" for size in STEM_BYTES))

# A candidate cue needs this minimum support in toxic texts and this lift over clean texts.
MIN_TOXIC_DOCS = 2
MIN_LIFT = 8

# Cap on the occurrences of a cue counted per text.
MAX_OCCURRENCES = 3

_COUNT_COLUMNS = ("toxic_docs", "in_toxic", "in_clean")


def _extract_cues(vocabulary: pa.Array) -> np.ndarray:
    """Return each word's cue, with one row per `CUE_FAMILIES` entry; 0 if the word is too short."""
    hashes = StringHashes(pc.utf8_trim(pc.utf8_lower(vocabulary), punctuation))
    stems = (
        (hashes.of_first(size) + size) * (hashes.sizes >= size) for size in STEM_BYTES
    )
    return np.stack([hashes.whole() * (hashes.sizes > 0), *stems])


@dataclass(frozen=True)
class Lexicons:
    """All seed and candidate `cues`, with a membership mask for each named lexicon."""

    cues: np.ndarray
    members: dict[str, np.ndarray]

    def hits(self, words: Words) -> tuple[np.ndarray, np.ndarray]:
        """Return the word position and cue index of every cue occurrence."""
        cues = _extract_cues(words.vocabulary)
        cue_indices = lookup_indices(cues.ravel(), self.cues).reshape(cues.shape)
        positions = np.flatnonzero((cue_indices >= 0).any(axis=0)[words.codes])
        matches = cue_indices[:, words.codes[positions]].T
        return positions[np.nonzero(matches >= 0)[0]], matches[matches >= 0]


def learn_lexicons(labelled: DataFrame) -> Lexicons:
    """Return the seed lexicons plus one per cue family, learned from `text` and `toxic` columns.

    Duplicates share a `group`, which is null for unique texts. Duplicates with the same label
    count as one text with the union of their cues. All candidates are included in `cues`, but each
    toxic text contributes only its top-ranked cue to the lexicons. This excludes harmless words
    that qualify as candidates by chance.
    """
    candidates = _find_candidate_cues(labelled)
    ranked = Lexicons(candidates["cue"].to_numpy(), {})

    def find_top_cue(texts: pa.Array) -> pa.Array:
        words = Words.of(texts)
        positions, cue_ranks = ranked.hits(words)
        best_ranks = np.full(len(texts), len(candidates))
        np.minimum.at(best_ranks, words.rows[positions], cue_ranks)
        return pa.array(best_ranks, mask=best_ranks == len(candidates))

    top_ranks = (
        labelled.where("toxic = 1")
        .select(map_text_chunks(find_top_cue, "bigint"))
        .distinct()
        .toArrow()
    )
    learned = candidates.take(top_ranks[0].drop_null())
    lexicons = {
        name: _extract_cues(pa.array(words.split()))[0]
        for name, words in SEED_LEXICONS.items()
    }
    for family_id, family in enumerate(CUE_FAMILIES):
        lexicons[family] = (
            learned["cue"].filter(pc.equal(learned["family"], family_id)).to_numpy()
        )
    cues = np.unique(np.concatenate([ranked.cues, *lexicons.values()]))
    return Lexicons(
        cues,
        {
            name: np.isin(cues, lexicon)
            for name, lexicon in lexicons.items()
            if len(lexicon)
        },
    )


def _find_candidate_cues(labelled: DataFrame) -> pa.Table:
    """Return the `cue` and `family` of each candidate, sorted by descending evidence score."""
    n_texts = expr("count_if(group IS NULL) + count(DISTINCT group)")
    class_counts = dict(labelled.groupBy("toxic").agg(n_texts).collect())
    n_toxic = class_counts.get(1, 0)
    n_clean = class_counts.get(0, 0)
    keys = ("cue", "family", "group")
    schema = ", ".join(f"{name} bigint" for name in (*keys, *_COUNT_COLUMNS))
    ungrouped_counts = labelled.where("group IS NULL").mapInArrow(
        partial(_count_cues, "sum"), schema
    )
    grouped_counts = (
        labelled.where("group IS NOT NULL")
        .mapInArrow(partial(_count_cues, "max"), schema)
        .groupBy(*keys)
        .agg(*(F.max(name).alias(name) for name in _COUNT_COLUMNS))
    )
    return (
        ungrouped_counts.unionByName(grouped_counts)
        .groupBy("cue", "family")
        .agg(*(F.sum(name).alias(name) for name in _COUNT_COLUMNS))
        .withColumn(
            "lift", expr(f"in_toxic / {n_toxic + 1} / ((in_clean + 1) / {n_clean + 1})")
        )
        .where(f"toxic_docs >= {MIN_TOXIC_DOCS} AND lift >= {MIN_LIFT}")
        .select("cue", "family", expr("in_toxic * ln(lift) AS evidence"))
        .toArrow()
        .sort_by(
            [("evidence", "descending"), ("family", "ascending"), ("cue", "ascending")]
        )
    )


def _count_cues(
    combine: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Aggregate per-text counts by cue and `group` within each chunk, using `sum` or `max`."""
    for chunk, texts in chunks(batches):
        words = Words.of(texts)
        toxic = chunk["toxic"].to_numpy().astype(np.int64)
        for family, word_cues in enumerate(_extract_cues(words.vocabulary)):
            cues, codes = np.unique(word_cues, return_inverse=True)
            counts = SparseRows.counting(len(texts), words.rows, codes[words.codes], 32)
            is_toxic = toxic[counts.rows]
            capped_counts = counts.values.clip(max=MAX_OCCURRENCES).astype(np.int64)
            keys = {
                "cue": cues[counts.columns],
                "family": np.full(len(capped_counts), family),
                "group": chunk["group"].take(counts.rows),
            }
            metrics = {
                "toxic_docs": is_toxic,
                "in_toxic": capped_counts * is_toxic,
                "in_clean": capped_counts * (1 - is_toxic),
            }
            grouped = pa.table(keys | metrics).group_by(list(keys), use_threads=False)
            aggregated = (
                grouped.aggregate([(name, combine) for name in metrics])
                .select([*keys, *(f"{name}_{combine}" for name in metrics)])
                .rename_columns([*keys, *metrics])
            )
            yield from aggregated.filter(
                pc.not_equal(aggregated["cue"], 0)
            ).to_batches()
