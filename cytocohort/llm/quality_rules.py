"""Heuristic quality rules, with results stored as per-document metrics and a failure bitmask.

The texts are scanned once to build the results table. Policies and ablations are bitwise operations
on that table, so trying another policy is far cheaper than rescanning the corpus. Only built-in
expressions are used, and building the table requires no shuffle.
"""

from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import DataFrame

from cytocohort.functions.sql import array_of, exprs, let, literal
from cytocohort.llm.documents import WORD_PATTERN, select_typed_columns
from cytocohort.runtime.scratch import materialize


def _count_chars(char_class: str) -> str:
    return f"length(array_join(regexp_extract_all(text, {literal(f'{char_class}+')}, 0), ''))"


def _count_repeated_words() -> str:
    """Build SQL that counts the words covered by a trigram occurring more than once in the text.

    Each trigram is suffixed with its position, then sorted so that duplicates are adjacent.
    """
    trigrams = """sort_array(transform(
        sequence(0, size(w) - 3), i -> concat_ws(' ', w[i], w[i + 1], w[i + 2], string(i))))"""
    repeated = let(
        "bare",
        "transform(sorted, entry -> substring_index(entry, ' ', 3))",
        "filter(sorted, (entry, k) -> bare[k] = get(bare, k - 1) OR bare[k] = get(bare, k + 1))",
    )
    starts = f"transform({let('sorted', trigrams, repeated)}, e -> int(substring_index(e, ' ', -1)))"
    covered = (
        f"flatten(transform({starts}, start -> array(start, start + 1, start + 2)))"
    )
    return let("w", "words", f"if(size(w) < 4, 0, size(array_distinct({covered})))")


# SQL expressions over `text`, `words`, `lines` (those containing a word) and `distinct_lines`.
MEASUREMENTS = {
    "n_words": "size(words)",
    "word_chars": "length(array_join(words, ''))",
    "n_symbols": _count_chars("[#*$%&|<>]"),
    "n_dup_lines": "size(lines) - size(distinct_lines)",
    "n_repeat_words": _count_repeated_words(),
    "n_lines": "size(lines)",
    "line_chars": "length(array_join(lines, ''))",
    "distinct_line_chars": "length(array_join(distinct_lines, ''))",
    "n_capitals": _count_chars(r"\p{Lu}"),
    "n_digits": _count_chars("[0-9]"),
    "n_bullet_lines": "size(filter(lines, line -> left(ltrim(line), 1) IN ('-', '*', '•')))",
    "n_cut_lines": "size(filter(lines, line -> endswith(line, '...') OR endswith(line, '…')))",
}

# Failure condition for each rule. A rule's position is its bit index in stored results, so new
# rules must be appended at the end.
RULES = {
    "too_short": "n_words < 50",
    "repeated_phrases": "100 * n_repeat_words > 50 * n_words",
    "odd_word_length": "word_chars < 2 * n_words OR word_chars > 15 * n_words",
    "symbols": "10 * n_symbols > n_words",
    "repeated_lines": "2 * distinct_line_chars < line_chars",
    "capitals": "2 * n_capitals > word_chars",
    "digits": "4 * n_digits > word_chars",
    "bullets": "10 * n_bullet_lines > 9 * n_lines",
    "cut_lines": "10 * n_cut_lines > 3 * n_lines",
}


def get_rule_mask(rules: Iterable[str]) -> int:
    """Return the failure bitmask for the named rules."""
    return sum(1 << list(RULES).index(rule) for rule in set(rules))


@dataclass(frozen=True)
class FilterPolicy:
    """A document is kept if it fails no `fatal` rules and at most `tolerance` `minor` rules."""

    version: int
    fatal: tuple[str, ...]
    minor: tuple[str, ...] = ()
    tolerance: int = 0

    def keeps(self, bits: str = "failure_bits") -> str:
        """Build a SQL predicate on the failure bitmask that is true for documents to keep."""
        minor_failures = f"bit_count(({bits}) & {get_rule_mask(self.minor)})"
        return f"(({bits}) & {get_rule_mask(self.fatal)} = 0 AND {minor_failures} <= {self.tolerance})"


BASE_POLICY = FilterPolicy(1, fatal=("too_short", "repeated_phrases"))
CURRENT_POLICY = FilterPolicy(
    2,
    fatal=(
        *BASE_POLICY.fatal,
        "odd_word_length",
        "symbols",
        "repeated_lines",
        "capitals",
    ),
    minor=("digits", "bullets", "cut_lines"),
    tolerance=1,
)


def evaluate_rules(docs: DataFrame) -> DataFrame:
    """Materialize `doc_id`, the `MEASUREMENTS` and `failure_bits` for each input row.

    A null text is treated as empty: all its metrics are 0 and it fails `too_short`. Texts are
    never truncated. Null and duplicate ids pass through, and other columns are ignored.
    """
    failure_bits = " | ".join(
        f"if({condition}, {get_rule_mask([rule])}L, 0L)"
        for rule, condition in RULES.items()
    )
    return materialize(
        select_typed_columns(docs, "doc_id", "text")
        .fillna("", "text")
        .selectExpr(
            "*",
            f"regexp_extract_all(text, {WORD_PATTERN}, 0) AS words",
            f"filter(split(text, '\\n'), line -> line RLIKE {WORD_PATTERN}) AS lines",
        )
        .selectExpr("*", "array_distinct(lines) AS distinct_lines")
        .selectExpr(
            "doc_id",
            *(f"bigint({expr}) AS {name}" for name, expr in MEASUREMENTS.items()),
        )
        .selectExpr("*", f"{failure_bits} AS failure_bits")
    )


def apply_policy(
    rule_results: DataFrame, policy: FilterPolicy = CURRENT_POLICY
) -> DataFrame:
    """Add or replace the `kept` flag and the `policy_version` that produced it."""
    kept, version = exprs(policy.keeps(), str(policy.version))
    return rule_results.withColumns({"kept": kept, "policy_version": version})


def compute_rule_ablations(
    rule_results: DataFrame, policy: FilterPolicy = CURRENT_POLICY
) -> DataFrame:
    """Summarize the impact of each `rule` under a policy. Empty input returns no rows.

    `n_failed` counts the documents that fail the rule. `n_rescued` and `words_rescued` count the
    additional documents and words that would be kept without it. `always_with` and `ever_with` are
    bitmasks of the rules failed by all and by any of its failing documents, respectively.
    """
    fails_rule = "getbit(failure_bits, bit) = 1"
    newly_kept = (
        f"{policy.keeps('failure_bits & ~shiftleft(1L, bit)')} AND NOT {policy.keeps()}"
    )
    return (
        rule_results.groupBy("failure_bits")
        .agg(*exprs("count(*) AS n_docs", "sum(n_words) AS n_words"))
        .selectExpr("*", f"posexplode({array_of(RULES)}) AS (bit, rule)")
        .groupBy("bit", "rule")
        .agg(
            *exprs(
                f"sum(if({fails_rule}, n_docs, 0)) AS n_failed",
                f"sum(if({newly_kept}, n_docs, 0)) AS n_rescued",
                f"sum(if({newly_kept}, n_words, 0)) AS words_rescued",
                f"bit_and(failure_bits) FILTER (WHERE {fails_rule}) AS always_with",
                f"bit_or(failure_bits) FILTER (WHERE {fails_rule}) AS ever_with",
            )
        )
    )
