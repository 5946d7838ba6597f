"""Test secret scanning against a Python regex reference. All credentials here are fake."""

import re
from collections import Counter
from math import log2
from random import Random

import pytest

from cytocohort.llm.secret_scan import ENTROPY_WINDOW, peak_entropy, scan_secrets
from cytocohort.operators.rows import create_local_df
from tests.llm.corpus import (
    make_documents,
    make_edge_case_rows,
    with_conflicting_columns,
)

SECRET_NAME_PATTERN = "password|passwd|secret|token|api_?key"
SECRET_PATTERNS = [
    (
        "assign",
        f"""(?ai)({SECRET_NAME_PATTERN})["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        6,
    ),
    ("access", "AKIA[A-Z0-9]+", 0, 20),
    ("hex", "[0-9a-f]+", 0, 24),
]
FAKE_KEY = "q7Zx3VbN9kLm2PwR8tYc5HdJ"


def expected_spans(text: str | None) -> tuple:
    spans = sorted(
        (match.start(), rank, match.end(), kind)
        for rank, (kind, pattern, group, min_length) in enumerate(SECRET_PATTERNS)
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    )
    return tuple((start, end, kind) for start, _, end, kind in spans)


def collect_findings(spark, texts: list[str], **options) -> list[list[tuple]]:
    rows = sorted(
        scan_secrets(make_documents(spark, list(enumerate(texts))), **options).collect()
    )
    return [
        [(f.char_class or f.kind, texts[i][f.start : f.end]) for f in findings]
        for i, findings in rows
    ]


def test_detects_known_patterns_in_edge_case_and_random_texts(spark):
    rng = Random(4)
    fragments = [
        "Token",
        "api_KEY",
        "=",
        " : ",
        '"',
        "abc12",
        "0f" * 6,
        "AKIA",
        "Q7" * 4,
        *" 𝐀ſ",
    ]
    rows = [
        (i, "".join(rng.choices(fragments, k=40))) for i in range(100, 600)
    ] + make_edge_case_rows()
    rows.append((99, "é secret=abcdef " * 20_000))
    results = scan_secrets(
        with_conflicting_columns(make_documents(spark, rows))
    ).collect()
    pattern_spans = (
        (i, tuple(f[:3] for f in findings if f.kind != "entropy"))
        for i, findings in results
    )
    assert Counter(pattern_spans) == Counter(
        (row[0], expected_spans(row[1])) for row in rows
    )


def test_peak_entropy_equals_max_over_sliding_windows(spark):
    def entropy(window: str) -> float:
        return -sum(
            n / ENTROPY_WINDOW * log2(n / ENTROPY_WINDOW)
            for n in Counter(window).values()
        )

    rng, alphabet = Random(5), "abcdefghij"
    values = [
        "".join(rng.choices(alphabet[: 1 + i % 10], k=ENTROPY_WINDOW + i))
        for i in range(60)
    ]
    actual_df = create_local_df(spark, "x string", zip(values)).selectExpr(
        peak_entropy("x", alphabet)
    )
    expected = [
        max(
            entropy(x[i : i + ENTROPY_WINDOW])
            for i in range(len(x) - ENTROPY_WINDOW + 1)
        )
        for x in values
    ]
    assert [bits for (bits,) in actual_df.collect()] == pytest.approx(
        expected, abs=1e-6
    )


def test_detects_high_entropy_strings_by_character_class(spark):
    keys = {
        "base64": FAKE_KEY,
        "hex": "9F3A61C0E7B2D845A1F0",
        "base36": "K7QX2MZP9WD4TRB8NH3V",
    }
    padded_key = "a" * 200 + FAKE_KEY
    benign_text = (
        "Donaudampfschifffahrtsgesellschaft 41274556892678921234 " + "ab12" * 9 + "g"
    )
    texts = [
        *(f"é𝐀 ({key})." for key in keys.values()),
        padded_key,
        benign_text.upper(),
    ]
    expected = [[entry] for entry in keys.items()] + [
        [("hex", "a" * 200), ("base64", padded_key)],
        [],
    ]
    assert collect_findings(spark, texts) == expected


def test_allow_list_suppresses_entropy_findings_but_not_known_patterns(spark):
    texts = [
        f"sha256-{FAKE_KEY}",
        "docs/Build-2024/quick_view7",
        f"token={FAKE_KEY}EXAMPLE",
    ]
    assert collect_findings(spark, texts) == [[], [], [("assign", texts[2])]]
    assert [
        len(findings) for findings in collect_findings(spark, texts, allow_list=())
    ] == [1, 1, 2]
