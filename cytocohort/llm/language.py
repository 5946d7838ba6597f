"""Language identification by sparse logistic regression on TF-IDF character n-grams."""

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from cytocohort.functions.sql import literal
from cytocohort.llm.batches import chunks, limit_arrow_batch_size, map_text_chunks
from cytocohort.llm.documents import (
    select_typed_columns,
    stash_columns,
    restore_columns,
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
from cytocohort.operators.array_sums import sum_arrays

UNDETERMINED = "und"
MAX_TRAINING_DOCS = 6_000
MAX_NGRAM_LENGTH = 3
FEATURE_BITS = 18

# Every nth example of each language is held out from training to calibrate the temperature.
CALIBRATION_STEP = 5
TEMPERATURES = np.geomspace(1 / 16, 16, 257)

_LETTER = r"\p{L}"

# Each character produces several array entries, so chunks are smaller than for word features.
_CHUNK_BYTES = 2**18


def _count_ngrams(texts: pa.Array) -> SparseRows:
    """Count the hashed character n-grams of each lowercased, space-padded text."""
    padding = " " * (MAX_NGRAM_LENGTH - 1)
    padded = [padding + text for text in pc.utf8_lower(texts).to_pylist()]
    code_points = np.frombuffer(
        "".join([*padded, padding]).encode("utf-32-le"), np.uint32
    )
    rows = np.repeat(
        np.arange(len(texts), dtype=np.int32), [len(text) for text in padded]
    )
    hashes = np.ones(len(rows), np.uint32)
    columns = []
    for offset in range(MAX_NGRAM_LENGTH):
        # Fibonacci (golden ratio) hashing mixes the high bits best, so keep those.
        hashes = (hashes + code_points[offset : offset + len(rows)]) * np.uint32(
            0x9E3779B1
        )
        columns.append(hashes >> (32 - FEATURE_BITS))
    return SparseRows.counting(
        len(texts),
        np.tile(rows, MAX_NGRAM_LENGTH),
        np.concatenate(columns),
        FEATURE_BITS,
    )


def _tf_idf(texts: pa.Array, idf: np.ndarray) -> SparseRows:
    counts = _count_ngrams(texts)
    return counts.unit_rows((1 + np.log(counts.values)) * idf[counts.columns])


@dataclass(frozen=True)
class LanguageModel:
    """A classifier over `languages`. Its logits are divided by `temperature` to calibrate them."""

    languages: tuple[str, ...]
    idf: np.ndarray
    classifier: LinearModel
    temperature: float

    def predictions(self, texts: pa.Array) -> pa.StructArray:
        """Return the most likely language of each text and its probability."""
        probs = softmax(
            self.classifier.logits(_tf_idf(texts, self.idf)) / self.temperature
        )
        has_letter = pc.match_substring_regex(texts, _LETTER).to_numpy(
            zero_copy_only=False
        )
        is_classifiable = has_letter & bool(self.languages)
        class_ids = np.where(is_classifiable, probs.argmax(axis=1), len(self.languages))
        labels = pa.array([*self.languages, UNDETERMINED]).take(class_ids)
        scores = pa.array(probs.max(axis=1) * is_classifiable)
        return pa.StructArray.from_arrays([labels, scores], ["lang_pred", "score"])


def fit_language_model(
    docs: DataFrame, max_training_docs: int = MAX_TRAINING_DOCS, learner: Ftrl = Ftrl()
) -> LanguageModel:
    """Fit a language classifier on documents with a non-null `lang` and at least one letter.

    Document frequencies are computed over all such documents. The weights and temperature are
    fitted on a stratified sample of at most `max_training_docs`, with an equal quota per language.
    """
    labelled = select_typed_columns(
        limit_arrow_batch_size(docs), "doc_id", "text", "lang"
    ).where("lang IS NOT NULL")
    has_letter = f"text RLIKE {literal(_LETTER)}"
    idf = _compute_idf(labelled.where(has_letter))

    features = map_text_chunks(
        lambda texts: _tf_idf(texts, idf).to_arrow(), FEATURES_TYPE, _CHUNK_BYTES
    )
    sample = draw_sample(labelled, max_training_docs, balanced_by="lang").where(
        has_letter
    )
    examples = sample.select("draw", "lang", features.alias("features"))
    return fit_on_sample(
        examples, max_training_docs, partial(_fit_and_calibrate, idf, learner)
    )


def _fit_and_calibrate(
    idf: np.ndarray, learner: Ftrl, examples: pa.Table
) -> LanguageModel:
    languages, class_ids = np.unique(examples["lang"].to_numpy(), return_inverse=True)
    targets = np.eye(max(len(languages), 1))[class_ids]
    is_holdout = (targets.cumsum(axis=0) * targets).sum(axis=1) % CALIBRATION_STEP == 0

    train, holdout = (
        examples["features"].filter(mask) for mask in (~is_holdout, is_holdout)
    )
    classifier = learner.fit(train, targets[~is_holdout], 2**FEATURE_BITS)
    logits = classifier.logits(SparseRows.from_arrow(holdout))
    temperature = fit_temperature(logits, targets[is_holdout])
    return LanguageModel(tuple(languages), idf, classifier, temperature)


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add or replace `lang_pred` and its probability `score`, keeping all rows and other columns.

    Predictions use the full text and no other column. The result is `und` with a score of 0 if the
    text is null or has no letters, or if the model has no languages. Ties go to the language that
    sorts first. Ids may be null or duplicated, and empty input produces empty output.
    """
    prediction = map_text_chunks(
        model.predictions, "struct<lang_pred: string, score: double>", _CHUNK_BYTES
    )
    stashed = stash_columns(limit_arrow_batch_size(docs), "text")
    scored = stashed.withColumn("guess", prediction).select("*", "guess.*")
    return restore_columns(scored, docs, "lang_pred", "score")


def _compute_idf(docs: DataFrame) -> np.ndarray:
    """Compute the smoothed IDF of each hashed n-gram. Unseen n-grams get 0, so they are ignored."""

    def count_doc_frequencies(batch: pa.RecordBatch) -> np.ndarray:
        counts = np.zeros(2**FEATURE_BITS)
        for _, texts in chunks([batch], _CHUNK_BYTES):
            np.add.at(counts, _count_ngrams(texts).columns, 1.0)
        return np.append(counts, batch.num_rows)

    totals = sum_arrays(
        docs.select("text"), count_doc_frequencies, (2**FEATURE_BITS + 1,)
    )
    doc_freqs, n_docs = totals[:-1], totals[-1]
    return ((1 + np.log((1 + n_docs) / (1 + doc_freqs))) * (doc_freqs > 0)).astype(
        np.float32
    )


def fit_temperature(logits: np.ndarray, targets: np.ndarray) -> float:
    """Return the temperature that minimizes log loss on held-out examples, or 1 if there are none.

    As in Platt scaling, the targets are smoothed with one pseudo-example. Otherwise a model that
    makes no errors would be calibrated to unbounded confidence.
    """
    if not len(targets):
        return 1.0
    smoothed_targets = (len(targets) * targets + 1 / targets.shape[1]) / (
        len(targets) + 1
    )

    def loss(temperature: float) -> float:
        scaled = logits / temperature
        return (
            np.logaddexp.reduce(scaled, axis=1).sum()
            - (smoothed_targets * scaled).sum()
        )

    return float(min(TEMPERATURES, key=loss))
