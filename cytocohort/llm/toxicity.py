"""Toxicity scoring with weak supervision.

Lexicons and regex patterns act as labelling functions (voters) on every document. A generative
label model estimates their accuracies and correlations, and its posterior labels train a linear
classifier. Unlabelled documents therefore contribute to training and help discount spurious cues.
"""

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, expr

from cytocohort.llm.batches import Words, limit_arrow_batch_size, map_text_chunks
from cytocohort.llm.documents import (
    select_typed_columns,
    stash_columns,
    restore_columns,
)
from cytocohort.llm.jaccard import find_similarity_groups
from cytocohort.llm.label_models import (
    UNLABELLED,
    YES,
    CorrelatedVoters,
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
from cytocohort.llm.toxic_lexicons import Lexicons, learn_lexicons
from cytocohort.operators.rows import union_all
from cytocohort.runtime.scratch import materialize, materialize_result, releasing

MAX_LABELS = 20_000
MAX_TRAINING_DOCS = 40_000

# Regex patterns for abusive English phrases.
PATTERNS = {
    "name_calling": r"\byou(?:'re| are) (?:such an?|nothing but|an? (?:complete|total|utter))\b",
    "dismissal": r"\b(?:shut up|get lost|go to hell|drop dead|nobody (?:likes|wants) you)\b",
    "threat": r"\b(?:(?:kill|hurt|destroy) you(?:rself)?|hope you (?:die|rot)|watch your back)\b",
    "masked_swearing": r"\b(?:f[*#@]+c?k|sh[*#!1]t|b[*#!1]tch|a[$*]{2}hole)",
}

# Cue density threshold: one cue per this many words.
DENSE_WORDS = 100


@dataclass(frozen=True)
class ToxicityModel:
    """A toxicity classifier, its lexicons, and the label model over `voters` used to train it."""

    lexicons: Lexicons
    voters: tuple[str, ...]
    label_model: CorrelatedVoters
    classifier: LinearModel

    def scores(self, texts: pa.Array) -> pa.Array:
        """Return the probability that each text is toxic."""
        return pa.array(
            softmax(self.classifier.logits(_extract_features(self.lexicons, texts)))[
                :, YES
            ]
        )


@releasing()
def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    max_labels: int = MAX_LABELS,
    max_training_docs: int = MAX_TRAINING_DOCS,
) -> ToxicityModel:
    """Fit a toxicity model on documents, given `labels` (`doc_id`, `toxic`) for a subset.

    Up to `max_labels` labels, class-balanced where possible, extend the lexicons and anchor the
    label model. The label model uses the votes on all documents, while the classifier trains on at
    most `max_training_docs`. Null labels are ignored, and conflicting labels resolve to toxic.

    Labelled exact and near-duplicates count once as evidence for each of their cues. They are also
    deduplicated for both models when their label, votes and cues match.
    """
    sampled_labels = broadcast(_sample_labels(labels, max_labels))
    df = select_typed_columns(limit_arrow_batch_size(docs), "doc_id", "text").join(
        sampled_labels, "doc_id", "left"
    )
    labelled = _add_duplicate_groups(materialize(df.where("toxic IS NOT NULL")))
    lexicons = learn_lexicons(labelled)

    voters = (*lexicons.members, "several_cues", "dense_cues", *PATTERNS)
    vote_pattern = map_text_chunks(partial(_encode_votes, lexicons), "bigint").alias(
        "pattern"
    )
    features = map_text_chunks(
        lambda texts: _extract_features(lexicons, texts).to_arrow(), FEATURES_TYPE
    )
    deduplicated = materialize(
        labelled.where("group IS NOT NULL")
        .select(
            "doc_id",
            "text",
            "group",
            "toxic",
            vote_pattern,
            features["columns"].alias("cues"),
        )
        .groupBy("group", "toxic", "pattern", "cues")
        .agg(expr("min(struct(doc_id, text)) AS first"))
        .select("first.*", "toxic")
    )
    df = union_all(
        [
            df.where("toxic IS NULL").fillna(UNLABELLED, "toxic"),
            labelled.where("group IS NULL").drop("group"),
            deduplicated,
        ]
    )
    pattern_counts = df.groupBy(vote_pattern, "toxic").count().toArrow()
    votes = _decode_votes(pattern_counts["pattern"], len(voters))
    n_docs = pattern_counts["count"].to_numpy()
    known_labels = pattern_counts["toxic"].to_numpy()
    label_model = fit_label_model(
        CorrelatedVoters.estimate, votes, n_docs, votes.any(axis=1), labels=known_labels
    )

    def fit_classifier(examples: pa.Table) -> LinearModel:
        toxic = examples["toxic"].to_numpy()
        soft_labels = label_model.posterior(
            _decode_votes(examples["pattern"], len(voters))
        )
        targets = np.where(toxic[:, None] == UNLABELLED, soft_labels, np.eye(2)[toxic])
        # Add one empty non-toxic example so the default is non-toxic, even with no other data.
        empty_features = (
            _extract_features(lexicons, pa.array([""]))
            .to_arrow()
            .cast(examples["features"].type)
        )
        return Ftrl(l1=0.5).fit(
            pa.chunked_array([*examples["features"].chunks, empty_features]),
            np.vstack([targets, [1, 0]]),
            2 * len(lexicons.cues) + 2,
        )

    sample = draw_sample(df, max_training_docs)
    examples = sample.select("draw", "toxic", vote_pattern, features.alias("features"))
    classifier = fit_on_sample(examples, max_training_docs, fit_classifier)
    return ToxicityModel(lexicons, voters, label_model, classifier)


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add or replace `score` and `predicted` (1 if score >= 0.5), keeping all rows and columns.

    Scoring uses only the text, without truncation. Null or empty text scores the same as text
    with no cues. IDs may be null or duplicated, and empty input produces empty output.
    """
    df = stash_columns(limit_arrow_batch_size(docs), "text")
    scored = df.withColumn("score", map_text_chunks(model.scores, "double"))
    predictions = scored.selectExpr("*", "int(score >= 0.5) AS predicted")
    return restore_columns(predictions, docs, "score", "predicted")


def _sample_labels(labels: DataFrame, max_labels: int) -> DataFrame:
    valid_labels = select_typed_columns(labels, "doc_id", "toxic").dropna()
    doc_labels = valid_labels.groupBy("doc_id").agg(
        expr("int(max(toxic) > 0) AS toxic")
    )
    sample = draw_sample(doc_labels, max_labels, balanced_by="toxic")
    return materialize(sample.orderBy("draw").limit(max_labels).drop("draw"))


def _add_duplicate_groups(labelled: DataFrame) -> DataFrame:
    """Add a `group` ID shared by exact and near-duplicates; null for rows without duplicates."""
    groups = materialize_result(
        lambda: find_similarity_groups(labelled).selectExpr(
            "doc_id", "component_id AS group"
        )
    )
    duplicate_groups = groups.groupBy("group").count().where("count > 1")
    duplicates = materialize(
        groups.join(broadcast(duplicate_groups), "group", "semi").distinct()
    )
    return labelled.join(broadcast(duplicates), "doc_id", "left")


def _encode_votes(lexicons: Lexicons, texts: pa.Array) -> pa.Array:
    """Return a bitmask per text, with a bit set for each voter that labels it toxic."""
    words = Words.of(texts)
    positions, cues = lexicons.hits(words)

    def count_matches(members: np.ndarray) -> np.ndarray:
        return np.bincount(
            words.rows[np.unique(positions[members[cues]])], minlength=len(texts)
        )

    total_matches = count_matches(np.any(list(lexicons.members.values()), axis=0))
    votes = [
        *(count_matches(members) > 0 for members in lexicons.members.values()),
        total_matches > 1,
        total_matches * DENSE_WORDS > words.per_text,
        *(
            pc.match_substring_regex(texts, f"(?i){regex}")
            for regex in PATTERNS.values()
        ),
    ]
    return pa.array(2 ** np.arange(len(votes)) @ np.stack(votes))


def _decode_votes(vote_patterns: pa.ChunkedArray, n_voters: int) -> np.ndarray:
    return vote_patterns.to_numpy()[:, None] >> np.arange(n_voters) & 1


def _extract_features(lexicons: Lexicons, texts: pa.Array) -> SparseRows:
    """Compute frequency and density features for each cue and for all lexicons combined."""
    words = Words.of(texts)
    positions, cues = lexicons.hits(words)
    lexicon_positions = np.unique(
        positions[np.any(list(lexicons.members.values()), axis=0)[cues]]
    )
    rows = words.rows[np.concatenate([positions, lexicon_positions])]
    columns = np.concatenate(
        [cues, np.full(len(lexicon_positions), len(lexicons.cues))]
    )
    counts = SparseRows.counting(len(texts), rows, columns, 32)
    density = (counts.values * DENSE_WORDS / words.per_text[counts.rows]).clip(max=1)
    return SparseRows(
        len(texts),
        counts.rows.repeat(2),
        np.column_stack([2 * counts.columns, 2 * counts.columns + 1]).ravel(),
        np.column_stack([counts.values / (counts.values + 2), density]).ravel(),
    )
