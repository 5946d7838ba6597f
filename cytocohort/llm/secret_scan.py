"""Detect credentials in text using known patterns and Shannon entropy.

The scan uses only row-level built-in expressions, so it requires no shuffle.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import pairwise
from math import log2
from string import ascii_letters, ascii_uppercase, digits, hexdigits

from pyspark.sql import DataFrame

from cytocohort.functions.sql import all_of, any_of, array_of, let, literal
from cytocohort.llm.documents import select_typed_columns


@dataclass(frozen=True)
class SecretPattern:
    """A match of `pattern` is a secret if its `group` has at least `min_length` characters."""

    pattern: str
    group: int = 0
    min_length: int = 0


@dataclass(frozen=True)
class CharacterClass:
    """An alphabet used to encode keys, with its detection criteria.

    A run of these characters is reported if it matches every regex in `marks` and has a window with
    at least `min_bits` of entropy per character. The regexes exclude words, numbers and narrower
    character classes.
    """

    alphabet: str
    marks: tuple[str, ...]
    min_bits: float


SECRET_PATTERNS = {
    "assign": SecretPattern(
        r"""(?i)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        group=2,
        min_length=6,
    ),
    "access": SecretPattern("AKIA[A-Z0-9]{16,}"),
    "hex": SecretPattern("[0-9a-f]{24,}"),
}
ENTROPY_KIND = "entropy"
KINDS = (*SECRET_PATTERNS, ENTROPY_KIND)

# The thresholds are about two standard deviations below the mean entropy of a random window.
ENTROPY_WINDOW = 20
CHARACTER_CLASSES = {
    "hex": CharacterClass(hexdigits, ("[0-9]", "[a-fA-F]"), 3.0),
    "base36": CharacterClass(ascii_uppercase + digits, ("[0-9]", "[G-Z]"), 3.5),
    "base64": CharacterClass(
        ascii_letters + digits + "+/_-", ("[g-z]", "[0-9]|[A-Z]{2}"), 3.7
    ),
}
_CANDIDATE = f"(?<![A-Za-z0-9+/_-])[A-Za-z0-9+/_-]{{{ENTROPY_WINDOW},}}"

# Known high-entropy false positives: placeholders, alphabets, UUIDs, Subresource Integrity
# hashes, and paths or identifiers made of words.
ALLOW_LIST = (
    "(?i)example|placeholder|changeme|x{6}",
    "(?i)abcdefgh|01234567",
    r"(?i)\A[0-9a-f]{8}(-[0-9a-f]{4}){3}-[0-9a-f]{12}\z",
    r"\Asha(256|384|512)-",
    r"\A[/_-]*+(?:(?:[A-Z]?[a-z]++|[A-Z]++|[0-9]++)[0-9]{0,4}+(?:[/_-]++|\z))++\z",
)


def scan_secrets(docs: DataFrame, allow_list: Sequence[str] = ALLOW_LIST) -> DataFrame:
    """Return `doc_id` and `findings` per row, with findings sorted by start, then `KINDS` order.

    Each finding has a `kind`, and `start` and exclusive `end` offsets in code points. Pattern-based
    findings span the whole match. `entropy` findings also include their `char_class` and the `bits`
    of their highest-entropy window. Candidates matching a regex in `allow_list` skip the entropy
    check; the allow list never suppresses pattern-based findings.

    Null and empty texts have no findings, and texts are never truncated. Null and duplicate ids
    pass through, and other columns are ignored.
    """
    finding_arrays = [
        *map(_find_pattern_secrets, SECRET_PATTERNS),
        _find_entropy_secrets(allow_list),
    ]
    without_rank = "struct(f.start, f.end, f.kind, f.char_class, f.bits)"
    findings = f"transform(sort_array(concat({', '.join(finding_arrays)})), f -> {without_rank})"
    schema = "array<struct<start: int, end: int, kind: string, char_class: string, bits: double>>"
    texts = select_typed_columns(docs, "doc_id", "text").fillna("", "text")
    return texts.selectExpr("doc_id", f"CAST({findings} AS {schema}) AS findings")


def _build_finding(
    start: str, value: str, kind: str, char_class: str = "NULL", bits: str = "NULL"
) -> str:
    return f"""struct(
        {start} AS start, {KINDS.index(kind)} AS rank, {start} + length({value}) AS end,
        '{kind}' AS kind, string({char_class}) AS char_class, double({bits}) AS bits)"""


def _find_pattern_secrets(kind: str) -> str:
    rule = SECRET_PATTERNS[kind]
    secret = f"regexp_extract(m.value, {literal(rule.pattern)}, {rule.group})"
    is_long_enough = f"length({secret}) >= {rule.min_length}"
    matches = f"filter({_find_matches('text', rule.pattern)}, m -> {is_long_enough})"
    return f"transform({matches}, m -> {_build_finding('m.start', 'm.value', kind)})"


def _find_entropy_secrets(allow_list: Sequence[str]) -> str:
    is_allowed = any_of(
        f"candidate.value RLIKE {literal(pattern)}" for pattern in allow_list
    )
    candidates = (
        f"filter({_find_matches('text', _CANDIDATE)}, candidate -> NOT {is_allowed})"
    )
    findings_by_class = ", ".join(map(_find_high_entropy_runs, CHARACTER_CLASSES))
    return f"flatten(transform({candidates}, candidate -> concat({findings_by_class})))"


def _find_high_entropy_runs(name: str) -> str:
    """Build SQL that finds high-entropy runs of the named character class in a `candidate`."""
    char_class = CHARACTER_CLASSES[name]
    runs = _find_matches(
        "candidate.value", f"[{char_class.alphabet}]{{{ENTROPY_WINDOW},}}"
    )
    matches_class = all_of(
        f"run.value RLIKE {literal(pattern)}" for pattern in char_class.marks
    )
    bits = peak_entropy("run.value", char_class.alphabet)
    finding = _build_finding(
        "candidate.start + run.start", "run.value", ENTROPY_KIND, literal(name), bits
    )
    scored_runs = f"transform(filter({runs}, run -> {matches_class}), run -> {finding})"
    return f"filter({scored_runs}, measured -> measured.bits >= {char_class.min_bits})"


def peak_entropy(value: str, alphabet: str) -> str:
    """Build SQL for the maximum Shannon entropy, in bits, of any `ENTROPY_WINDOW`-length substring.

    Entropy is derived from the sum of `c * log2(c)` over the window's character counts. Sliding the
    window decrements one count and increments another, so each step updates only two terms.
    """
    terms = [0.0, *(count * log2(count) for count in range(1, ENTROPY_WINDOW + 1))]
    deltas = array_of(curr - prev for prev, curr in pairwise(terms))
    incoming = "codes[i]"
    outgoing = f"get(codes, i - {ENTROPY_WINDOW})"
    incoming_delta = f"{deltas}[w.counts[{incoming}]]"
    outgoing_delta = f"if(i < {ENTROPY_WINDOW}, 0, {deltas}[w.counts[{outgoing}] - 1])"
    max_entropy = f"""aggregate(
        sequence(0, size(codes) - 1),
        struct(array_repeat(0, {len(alphabet)}) AS counts, 0D AS total, double('inf') AS lowest),
        (w, i) -> struct(
            transform(w.counts, (n, code) -> n + int(code = {incoming}) - int(code <=> {outgoing}))
                AS counts,
            w.total + if({incoming} <=> {outgoing}, 0, {incoming_delta} - {outgoing_delta}) AS total,
            if(i < {ENTROPY_WINDOW}, w.lowest, least(w.lowest, w.total)) AS lowest),
        w -> round(log2({ENTROPY_WINDOW}) - least(w.lowest, w.total) / {ENTROPY_WINDOW}, 6))"""
    codes = f"transform(split({value}, ''), symbol -> instr({literal(alphabet)}, symbol) - 1)"
    return let("codes", codes, max_entropy)


def _find_matches(text: str, pattern: str) -> str:
    """Build SQL for the `start` and `value` of each non-overlapping regex match, left to right.

    Offsets are prefix sums of the lengths of the matches and the gaps between them.
    """
    gaps = f"slice(split({text}, {literal(pattern)}), 1, size(hits))"
    end_offsets = _prefix_sums(
        f"zip_with({gaps}, hits, (gap, hit) -> length(gap) + length(hit))"
    )
    match = "struct(stop - length(hit) AS start, hit AS value)"
    matches_with_offsets = f"zip_with({end_offsets}, hits, (stop, hit) -> {match})"
    matches = f"regexp_extract_all({text}, {literal(pattern)}, 0)"
    return let("hits", matches, f"if(size(hits) = 0, array(), {matches_with_offsets})")


def _prefix_sums(numbers: str) -> str:
    """Build SQL for the prefix sums of an array using a Hillis-Steele scan (doubling strides).

    Appending to an accumulator array instead would copy it for every element.
    """
    strides = (
        "transform(sequence(0, int(log2(size(terms)))), power -> shiftleft(1, power))"
    )
    scan_step = "transform(sums, (term, place) -> term + coalesce(get(sums, place - stride), 0))"
    return let(
        "terms", numbers, f"aggregate({strides}, terms, (sums, stride) -> {scan_step})"
    )
