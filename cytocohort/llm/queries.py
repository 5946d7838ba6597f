"""Queries that run each operator with production settings on the documents in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from cytocohort.functions.sql import literal
from cytocohort.llm import bpe
from cytocohort.llm.documents import (
    in_fold,
    select_typed_columns,
    read_documents,
    read_labels,
)
from cytocohort.llm.exact_dedup import NORMALIZED_TEXT, mark_duplicates
from cytocohort.llm.jaccard import find_similarity_groups
from cytocohort.llm.language import fit_language_model, identify_languages
from cytocohort.llm.lm_scoring import fit_corpus_model, score_documents
from cytocohort.llm.mixing import mix_sources
from cytocohort.llm.quality_classifier import fit_quality_model, score_quality
from cytocohort.llm.quality_rules import BASE_POLICY, apply_policy, evaluate_rules
from cytocohort.llm.secret_scan import SECRET_PATTERNS, ENTROPY_KIND, scan_secrets
from cytocohort.llm.toxicity import fit_toxicity, score_toxicity


def quality_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's metrics, failed rules and results under the base and current policies."""
    leading_columns = (
        "doc_id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words"
    )
    return apply_policy(evaluate_rules(read_documents(spark, data_dir))).selectExpr(
        *leading_columns.split(", "),
        f"NOT {BASE_POLICY.keeps()} AS base_failed",
        "kept",
        f"* EXCEPT ({leading_columns}, kept)",
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicates using a Jaccard similarity threshold of 0.8 on five-word shingles."""
    return find_similarity_groups(read_documents(spark, data_dir))


def token_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's BPE token count and checksums of its token ids and decoded text."""
    return bpe.encode(read_documents(spark, data_dir), decode_again=True).selectExpr(
        "doc_id",
        "bigint(size(token_ids)) AS n_tokens",
        "sha2(array_join(CAST(token_ids AS array<string>), ' '), 256) AS ids_sha256",
        "sha2(decoded, 256) AS decoded_sha256",
    )


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's secret spans, with counts and a checksum of pattern-based findings."""

    def format_spans(findings: str) -> str:
        span = "concat_ws(':', f.kind, string(f.start), string(f.end))"
        return f"array_join(transform({findings}, f -> {span}), ',')"

    pattern_findings = f"filter(findings, f -> f.kind <> {literal(ENTROPY_KIND)})"
    return scan_secrets(read_documents(spark, data_dir)).selectExpr(
        "doc_id",
        *(
            f"bigint(size(filter(findings, f -> f.kind = '{k}'))) AS n_{k}"
            for k in SECRET_PATTERNS
        ),
        f"sha2({format_spans(pattern_findings)}, 256) AS base_sha256",
        f"{format_spans('findings')} AS spans",
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score document quality with a weakly supervised classifier trained on the corpus."""
    docs = select_typed_columns(read_documents(spark, data_dir), "doc_id", "text")
    return score_quality(docs, fit_quality_model(docs)).drop("text")


def exact_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the retained exact duplicate and normalized text checksum for each document."""
    docs = select_typed_columns(read_documents(spark, data_dir), "doc_id", "text")
    hashed = docs.selectExpr("*", f"sha2({NORMALIZED_TEXT}, 256) AS text_sha256")
    return mark_duplicates(hashed).select(
        "doc_id", "keep_id", "group_size", "kept", "text_sha256"
    )


def source_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample a training mixture the size of the corpus, with its sources rebalanced."""
    docs = select_typed_columns(
        read_documents(spark, data_dir), "doc_id", "source", "text"
    )
    return mix_sources(docs).drop("text")


def language_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, holding out one of four folds from training."""
    held_out = in_fold(2, folds=4)
    docs = select_typed_columns(
        read_documents(spark, data_dir), "doc_id", "text", "lang"
    )
    predictions = identify_languages(
        docs, fit_language_model(docs.where(f"NOT {held_out}"))
    )
    return predictions.selectExpr(
        "doc_id", f"{held_out} AS held_out", "lang_pred", "score"
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity, holding out one of five folds from training."""
    held_out = in_fold(0, folds=5)
    docs = select_typed_columns(read_documents(spark, data_dir), "doc_id", "text")
    labels = read_labels(spark, data_dir)
    model = fit_toxicity(docs.where(f"NOT {held_out}"), labels.where(f"NOT {held_out}"))
    scores = score_toxicity(docs, model)
    return scores.selectExpr("doc_id", f"{held_out} AS held_out", "score", "predicted")


def document_likelihoods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's log-likelihood, holding out one of seven folds from training."""
    held_out = in_fold(2, folds=7)
    docs = select_typed_columns(read_documents(spark, data_dir), "doc_id", "text")
    model = fit_corpus_model(docs.where(f"NOT {held_out}"))
    return score_documents(docs, model).selectExpr(
        "doc_id",
        f"{held_out} AS held_out",
        "n_tokens",
        "n_known",
        f"{literal(model.counts.n_tokens)} AS train_tokens",
        "base_score",
        "score",
    )
