"""Score documents with a recurrent language model trained on the corpus.

The network (`gru.py`) has a dedicated token for each of the most frequent words. The remaining
words map to additional token classes, with one token per frequency bucket. A bucket's probability
is split among its words in proportion to their counts, so the model assigns every text a
normalized probability. Word counts stay in a DataFrame because the vocabulary grows with the corpus.

Training runs for one epoch, split into a few rounds of parameter averaging. In each round, all
tasks start from the same weights and train on their own partition before the weights are averaged.
"""

from collections.abc import Iterator
from dataclasses import dataclass, replace
from math import log, log10

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import desc, expr

from cytocohort.functions.sql import exprs, literal
from cytocohort.llm.batches import (
    Words,
    chunks,
    limit_arrow_batch_size,
    group_values_by_row,
    map_text_chunks,
    sizes_to_offsets,
    lookup_indices,
)
from cytocohort.llm.documents import select_typed_columns
from cytocohort.llm.gru import END, NetworkConfig, Network, Trainer
from cytocohort.runtime.scratch import materialize

OTHER_WORD = 1
FIRST_WORD = 2

# Number of token classes added for the frequency buckets of words without a dedicated token.
TAIL_CLASSES = 16

AVERAGINGS = 3

# Limits on the size and word length of the common vocabulary shipped to every task. The minimum
# relative frequency bounds the number of candidates. Counts for all other words come from a join.
MAX_COMMON_WORDS = 2**18
MAX_COMMON_BYTES = 64
MIN_COMMON_SHARE = 2**-23

# Number of slices the weight vector is split into. Each slice is averaged by one task.
_SLICES = 16

# Fits a full batch of typical documents, since larger chunks amortize per-word and per-step costs.
_CHUNK_BYTES = 10 * 2**20


@dataclass(frozen=True)
class WordCounts:
    """Word counts and totals for a corpus.

    `table` holds each `word` and its `count`; `common` holds the top rows by descending count.
    The end-of-document marker counts as a token and is stored in `table` as the empty string.
    """

    table: DataFrame
    common: pa.Table
    n_docs: int
    n_tokens: int
    n_distinct: int

    @property
    def smoothed_total(self) -> int:
        """Total token count with add-one smoothing, including one count for unseen tokens."""
        return self.n_tokens + self.n_distinct + 1

    def word_tokens(self, first_bucket_id: int, n_buckets: int) -> np.ndarray:
        """Return the token id of each common word, followed by the id for rare and unseen words.

        The buckets have roughly equal total counts. One extra bucket of the least frequent common
        words maps to `OTHER_WORD`, so the network trains on that token even if no word is rare.
        """
        tokens = np.arange(len(self.common)) + FIRST_WORD
        in_tail = tokens >= first_bucket_id
        offsets = sizes_to_offsets(self.common["count"].to_numpy()[in_tail])
        buckets = offsets[:-1] * (n_buckets + 1) // offsets[-1]
        tokens[in_tail] = np.where(
            buckets < n_buckets, first_bucket_id + buckets, OTHER_WORD
        )
        return np.append(tokens, OTHER_WORD).astype(np.int32)

    def token_counts(
        self, word_tokens: np.ndarray, config: NetworkConfig
    ) -> np.ndarray:
        """Return the smoothed count of each network token, or 0 for unused tokens."""
        counts = np.zeros(config.n_tokens)
        np.add.at(counts, word_tokens[:-1], self.common["count"].to_numpy() + 1)
        counts[END] = self.n_docs + 1
        counts[OTHER_WORD] += max(self.smoothed_total - counts.sum(), 1)
        return counts


@dataclass(frozen=True)
class CorpusModel:
    """Word counts, word-to-token mapping and trained network for a corpus."""

    counts: WordCounts
    word_tokens: np.ndarray
    design: NetworkConfig
    weights: np.ndarray


def fit_corpus_model(
    docs: DataFrame,
    config: NetworkConfig = NetworkConfig(),
    averagings: int = AVERAGINGS,
    tail_classes: int = TAIL_CLASSES,
) -> CorpusModel:
    """Count words and train the network on all texts, after ASCII lowercasing.

    The most frequent words use the tokens in `config`, and `tail_classes` are added for the rest.
    Counts are exact. Weights vary slightly with the partitioning of the input.
    """
    docs = select_typed_columns(limit_arrow_batch_size(docs), "doc_id", "text")
    counts = count_words(docs)
    common_words = counts.common["word"].combine_chunks()
    word_tokens = counts.word_tokens(config.n_tokens, tail_classes * config.class_size)
    config = replace(config, n_classes=config.n_classes + tail_classes)
    token_counts = counts.token_counts(word_tokens, config)
    weights = config.initial_weights(token_counts / token_counts.sum())
    for round_index in range(averagings):
        shard = docs.where(
            f"pmod(xxhash64(doc_id), {averagings}) = {round_index}"
        ).select("text")
        weights = _train_and_average(shard, common_words, word_tokens, config, weights)
    return CorpusModel(counts, word_tokens, config, weights)


def score_documents(docs: DataFrame, model: CorpusModel) -> DataFrame:
    """Return `doc_id`, `n_tokens`, `n_known`, `base_score` and `score` for each row.

    Tokens are the words plus the end marker, and are known if they occurred in the training data.
    `score` is the model's log10 probability of the full, untruncated text. `base_score` is the same
    under a unigram model with add-one smoothing. A null or empty text has only the end marker. Null
    and duplicate ids pass through, other columns are ignored, and empty input gives empty output.
    """
    counts = model.counts
    text_stats = materialize(
        select_typed_columns(limit_arrow_batch_size(docs), "doc_id", "text")
        .select("doc_id", _compute_text_stats(model).alias("found"))
        .selectExpr("monotonically_increasing_id() AS row", "doc_id", "found.*")
    )
    rare_word_stats = (
        text_stats.selectExpr("row", "explode(rare_words) AS word")
        .join(counts.table, "word")
        .groupBy("row")
        .agg(*exprs("count(*) AS n_rare_known", "sum(log10(count + 1)) AS rare_logs"))
    )
    log_total = literal(log10(counts.smoothed_total))
    return (
        text_stats.join(rare_word_stats, "row", "left")
        .fillna(0, ["n_rare_known", "rare_logs"])
        .selectExpr(
            "doc_id",
            "n_tokens",
            "n_common + n_rare_known AS n_known",
            f"common_logs + rare_logs - n_tokens * {log_total} AS base_score",
            "network_score + share_logs + rare_logs AS score",
        )
    )


def count_words(docs: DataFrame) -> WordCounts:
    """Count all tokens, pre-aggregating each chunk of texts to one row per distinct word."""

    def count_chunk_words(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for _, texts in chunks(batches, _CHUNK_BYTES):
            words = Words.of(pc.ascii_lower(texts))
            counts = np.bincount(words.codes, minlength=len(words.vocabulary))
            yield pa.record_batch({"word": words.vocabulary, "count": counts})
            yield pa.record_batch(
                {"word": pa.array([""], texts.type), "count": [len(texts)]}
            )

    partial_counts = docs.select("text").mapInArrow(
        count_chunk_words, "word string, count bigint"
    )
    table = materialize(partial_counts.groupBy("word").agg(expr("sum(count) AS count")))
    totals = table.selectExpr(
        "sum(if(word = '', count, 0))", "sum(count)", "count(*)"
    ).first()
    n_docs, n_tokens, n_distinct = (total or 0 for total in totals)
    common = (
        table.where(f"count >= {literal(n_tokens * MIN_COMMON_SHARE)}")
        .where(f"octet_length(word) BETWEEN 1 AND {MAX_COMMON_BYTES}")
        .orderBy(desc("count"), "word")
        .limit(MAX_COMMON_WORDS)
    )
    return WordCounts(table, common.toArrow(), n_docs, n_tokens, n_distinct)


def _build_token_stream(
    words: Words, ranks: np.ndarray, word_tokens: np.ndarray
) -> np.ndarray:
    """Map words to token ids by frequency rank, appending `END` after each text."""
    return np.insert(word_tokens[ranks][words.codes], np.cumsum(words.per_text), END)


def _train_and_average(
    texts: DataFrame,
    common_words: pa.Array,
    word_tokens: np.ndarray,
    config: NetworkConfig,
    start: np.ndarray,
) -> np.ndarray:
    """Train each partition from the `start` weights and average the results by token count."""

    def train_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        trainer = Trainer(Network(config, start.copy()))
        n_tokens = 0
        for _, chunk in chunks(batches):
            words = Words.of(pc.ascii_lower(chunk))
            tokens = _build_token_stream(
                words, lookup_indices(words.vocabulary, common_words), word_tokens
            )
            trainer.learn(tokens)
            n_tokens += len(tokens)
        if n_tokens:
            slices = np.array_split(trainer.network.vector, _SLICES)
            yield pa.record_batch(
                {
                    "slice": np.arange(_SLICES),
                    "n_tokens": [n_tokens] * _SLICES,
                    "values": slices,
                }
            )

    def average_slice(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        weighted_sum, n_tokens = 0, 0
        for batch in batches:
            sizes = batch["n_tokens"].to_numpy()
            weighted_sum += sizes @ batch["values"].flatten().to_numpy().reshape(
                len(sizes), -1
            )
            n_tokens += sizes.sum()
        mean = (weighted_sum / n_tokens).astype(np.float32)
        yield pa.record_batch({"slice": batch["slice"][:1], "values": [mean]})

    means = (
        texts.mapInArrow(
            train_partition, "slice bigint, n_tokens bigint, values array<float>"
        )
        .groupBy("slice")
        .applyInArrow(average_slice, "slice bigint, values array<float>")
        .toArrow()
    )
    return (
        pc.list_flatten(means.sort_by("slice")["values"]).to_numpy()
        if len(means)
        else start
    )


def _compute_text_stats(model: CorpusModel) -> Column:
    """Build a struct column of the per-text statistics that need no counts for `rare_words`.

    `common_logs` sums the log10 smoothed counts of all common tokens. `share_logs` sums the log10
    probability of each word given its network token, using a smoothed count of 1 for rare words.
    """
    config = model.design
    weights = model.weights
    n_docs = model.counts.n_docs
    common_words = model.counts.common["word"].combine_chunks()
    log_counts = np.append(np.log10(model.counts.common["count"].to_numpy() + 1), 0)
    word_tokens = model.word_tokens
    token_counts = model.counts.token_counts(word_tokens, config)

    def compute_chunk_stats(texts: pa.Array) -> pa.StructArray:
        words = Words.of(pc.ascii_lower(texts))
        ranks = lookup_indices(words.vocabulary, common_words)
        tokens = _build_token_stream(words, ranks, word_tokens)
        sizes = words.per_text + 1
        is_rare = (ranks < 0)[words.codes]
        word_log_counts = log_counts[ranks][words.codes]
        log_shares = log_counts[ranks] - np.log10(token_counts[word_tokens[ranks]])
        rare_words = words.vocabulary.take(words.codes[is_rare])

        def sum_by_text(values: np.ndarray, dtype: type = float) -> np.ndarray:
            return np.bincount(words.rows, values, len(texts)).astype(dtype)

        return pa.record_batch(
            {
                "n_tokens": sizes,
                "n_common": sum_by_text(~is_rare, int) + (n_docs > 0),
                "common_logs": sum_by_text(word_log_counts) + log10(n_docs + 1),
                "share_logs": sum_by_text(log_shares[words.codes]),
                "network_score": Network(config, weights).log_likelihoods(tokens, sizes)
                / log(10),
                "rare_words": group_values_by_row(
                    words.rows[is_rare], rare_words, len(texts)
                ),
            }
        ).to_struct_array()

    return map_text_chunks(
        compute_chunk_stats,
        """struct<n_tokens: bigint, n_common: bigint, common_logs: double, share_logs: double,
                  network_score: double, rare_words: array<string>>""",
        _CHUNK_BYTES,
    )
