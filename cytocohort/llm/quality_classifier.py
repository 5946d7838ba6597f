"""A weakly supervised quality classifier that needs no labelled data.

Overlapping labelling functions vote on every document. A label model estimates their accuracies
from their agreement, and its posterior labels train a linear scorer on hashed word features.
The scorer needs no thresholds and also covers documents on which all labelling functions abstain.
"""

from dataclasses import dataclass
from string import ascii_lowercase, ascii_uppercase, digits

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from cytocohort.llm.batches import (
    StringHashes,
    Words,
    get_utf8_bytes,
    limit_arrow_batch_size,
    map_text_chunks,
    sizes_to_offsets,
    splitmix64_hash,
)
from cytocohort.llm.documents import (
    select_typed_columns,
    stash_columns,
    restore_columns,
)
from cytocohort.llm.label_models import (
    ABSTAIN,
    NO,
    YES,
    IndependentVoters,
    fit_label_model,
)
from cytocohort.llm.linear import (
    FEATURES_TYPE,
    Ftrl,
    LinearModel,
    SparseRows,
    draw_sample,
    fit_on_sample,
    softmax,
)

MAX_TRAINING_DOCS = 10_000
FEATURE_BITS = 18

# Below this word count, ratios are too noisy to vote against a document.
MIN_WORDS_TO_REJECT = 12

# A word's shape is a bitmask of its character classes. Non-ASCII characters count as letters.
LOWER, UPPER, OTHER_LETTER, DIGIT, FULL_STOP, EXCLAMATION, PUNCTUATION, SYMBOL = (
    2 ** np.arange(8)
)
LETTER = LOWER | UPPER | OTHER_LETTER
_CHARACTERS_BY_KIND = {
    LOWER: ascii_lowercase,
    UPPER: ascii_uppercase,
    DIGIT: digits,
    FULL_STOP: ".?",
    EXCLAMATION: "!",
    PUNCTUATION: ",;:'\"()-",
}
_KIND_BY_CODE_POINT = {
    ord(character): kind
    for kind, characters in _CHARACTERS_BY_KIND.items()
    for character in characters
}
_BYTE_KINDS = np.array(
    [
        _KIND_BY_CODE_POINT.get(byte, SYMBOL if byte < 128 else OTHER_LETTER)
        for byte in range(256)
    ],
    np.uint8,
)


@dataclass(frozen=True)
class LabellingFunction:
    """Votes on a document's fraction of flagged words, abstaining between the two thresholds."""

    good_below: float
    bad_above: float


LABELLING_FUNCTIONS = {
    "symbols": LabellingFunction(0.05, 0.3),
    "no_letters": LabellingFunction(0, 0.4),
    "capitals": LabellingFunction(0.1, 0.6),
    "exclamations": LabellingFunction(0, 0.3),
    "not_plain": LabellingFunction(0.2, 0.45),
    "stutter": LabellingFunction(0.05, 0.3),
    "repeated_word": LabellingFunction(0, 0.85),
    "repeated_phrase": LabellingFunction(0.2, 0.7),
}
_VOTE_PLACE_VALUES = 3 ** np.arange(len(LABELLING_FUNCTIONS))


class _WordAttributes:
    """Per-word shapes and repetition flags, used by labelling functions and feature extraction."""

    def __init__(self, texts: pa.Array):
        self.words = words = Words.of(texts)
        data, sizes = get_utf8_bytes(words.vocabulary)
        byte_kinds = np.append(_BYTE_KINDS[data], np.uint8(0))
        self.shapes = np.bitwise_or.reduceat(byte_kinds, sizes_to_offsets(sizes)[:-1])[
            words.codes
        ]
        self.sizes = sizes[words.codes]
        row_word_keys = words.rows << 32 | words.codes
        self.stutter = np.diff(row_word_keys, prepend=-1) == 0
        self.repeated_word = _flag_repeated_keys(row_word_keys)
        trigram_hashes = words.window_hashes(splitmix64_hash(np.arange(len(sizes))), 3)
        self.repeated_phrase = _flag_repeated_keys(trigram_hashes + words.rows)

    def has(self, mask: int) -> np.ndarray:
        return self.shapes & int(mask) != 0


def _flag_repeated_keys(keys: np.ndarray) -> np.ndarray:
    """Flag previously seen keys. Relies on dictionary codes being assigned in first-seen order."""
    codes = pa.array(keys).dictionary_encode().indices.to_numpy()
    return np.diff(np.maximum.accumulate(codes), prepend=-1) == 0


def _encode_votes(texts: pa.Array) -> pa.Array:
    """Apply the labelling functions and encode each text's votes as a base-3 integer."""
    attrs = _WordAttributes(texts)
    is_all_caps = attrs.has(UPPER) & ~attrs.has(LOWER)
    word_flags = {
        "symbols": attrs.has(SYMBOL),
        "no_letters": ~attrs.has(LETTER),
        "capitals": is_all_caps,
        "exclamations": attrs.has(EXCLAMATION),
        "not_plain": is_all_caps | attrs.has(SYMBOL | EXCLAMATION) | ~attrs.has(LETTER),
        "stutter": attrs.stutter,
        "repeated_word": attrs.repeated_word,
        "repeated_phrase": attrs.repeated_phrase,
    }
    n_words = attrs.words.per_text
    votes = []
    for name, labelling_fn in LABELLING_FUNCTIONS.items():
        n_flagged = np.bincount(
            attrs.words.rows[word_flags[name]], minlength=len(texts)
        )
        is_bad = (n_flagged > labelling_fn.bad_above * n_words) & (
            n_words >= MIN_WORDS_TO_REJECT
        )
        is_good = n_flagged < labelling_fn.good_below * n_words
        votes.append(np.select([is_bad, is_good], [NO, YES], ABSTAIN))
    return pa.array(_VOTE_PLACE_VALUES @ np.array(votes))


def _decode_votes(patterns: pa.ChunkedArray) -> np.ndarray:
    return patterns.to_numpy()[:, None] // _VOTE_PLACE_VALUES % 3


def _extract_features(texts: pa.Array) -> SparseRows:
    """Count three hashed features per word: shape and length, shape and repetition, and the word."""
    attrs = _WordAttributes(texts)
    words = attrs.words
    shapes = attrs.shapes.astype(np.int64)
    repetition_bits = (
        attrs.repeated_word + 2 * attrs.repeated_phrase + 4 * attrs.stutter
    )
    hashes = (
        splitmix64_hash(shapes << 8 | attrs.sizes.clip(max=30) // 3),
        splitmix64_hash(~(shapes << 8 | repetition_bits)),
        StringHashes(words.vocabulary).whole()[words.codes],
    )
    rows = np.tile(words.rows, len(hashes))
    columns = np.concatenate(hashes) & (2**FEATURE_BITS - 1)
    counts = SparseRows.counting(len(texts), rows, columns, FEATURE_BITS)
    # Very short texts provide little evidence, so damping shrinks their scores toward the intercept.
    return counts.unit_rows(counts.values, damping=2 * MIN_WORDS_TO_REJECT)


@dataclass(frozen=True)
class QualityModel:
    """The fitted scorer and the estimated accuracy of each labelling function."""

    scorer: LinearModel
    accuracies: dict[str, float]

    def scores(self, texts: pa.Array) -> pa.Array:
        """Return the probability that each text is high quality, or 0 if it has no words."""
        features = _extract_features(texts)
        has_words = features.row_sums(features.values) > 0
        return pa.array(softmax(self.scorer.logits(features))[:, YES] * has_words)


def fit_quality_model(
    docs: DataFrame, max_training_docs: int = MAX_TRAINING_DOCS
) -> QualityModel:
    """Fit a quality model on unlabelled texts.

    The label model uses the votes on all documents, and the scorer trains on a sample of at most
    `max_training_docs`. With no training data, every text that contains words scores 0.5.
    """
    docs = select_typed_columns(limit_arrow_batch_size(docs), "doc_id", "text")
    pattern = map_text_chunks(_encode_votes, "bigint").alias("pattern")
    pattern_counts = docs.select(pattern).groupBy("pattern").count().toArrow()
    votes = _decode_votes(pattern_counts["pattern"])
    # Exclude texts where every function abstains (e.g. empty ones), or they would form their own class.
    n_docs = pattern_counts["count"].to_numpy() * (votes != ABSTAIN).any(axis=1)
    label_model = fit_label_model(
        IndependentVoters.estimate, votes, n_docs, (votes != NO).all(axis=1)
    )

    def fit_scorer(examples: pa.Table) -> LinearModel:
        targets = label_model.posterior(_decode_votes(examples["pattern"]))
        return Ftrl().fit(examples["features"], targets, 2**FEATURE_BITS)

    features = map_text_chunks(
        lambda texts: _extract_features(texts).to_arrow(), FEATURES_TYPE
    ).alias("features")
    sample = draw_sample(docs, max_training_docs).where("text <> ''")
    scorer = fit_on_sample(
        sample.select("draw", pattern, features), max_training_docs, fit_scorer
    )
    return QualityModel(
        scorer, dict(zip(LABELLING_FUNCTIONS, label_model.accuracies.tolist()))
    )


def score_quality(
    docs: DataFrame, model: QualityModel, threshold: float = 0.5
) -> DataFrame:
    """Add or replace `score` and `kept`, preserving all rows and other columns.

    A document is kept if its score is at least `threshold`. Texts are never truncated, and null
    texts and texts without words score 0. Ids are not used, so they may be null or duplicated.
    Empty input gives empty output.
    """
    return restore_columns(
        _add_quality_scores(docs, model, threshold), docs, "score", "kept"
    )


def filter_by_quality(
    docs: DataFrame, model: QualityModel, threshold: float = 0.5
) -> DataFrame:
    """Return the rows that `score_quality` marks as kept, with only their original columns."""
    return restore_columns(
        _add_quality_scores(docs, model, threshold).where("kept"), docs
    )


def _add_quality_scores(
    docs: DataFrame, model: QualityModel, threshold: float
) -> DataFrame:
    rows = stash_columns(limit_arrow_batch_size(docs), "text")
    scored = rows.withColumn("score", map_text_chunks(model.scores, "double"))
    return scored.withColumn("kept", scored["score"] >= threshold)
