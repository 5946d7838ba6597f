"""Builders for small test corpora. All texts, languages and sources are synthetic."""

import re
from random import Random
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import DataFrame, SparkSession

from cytocohort.operators.rows import create_local_df

SYLLABLES = {
    "xa": "ka lo mi ten sur va the on re st an ble".split(),
    "xb": "schu pf ä ung ein tz ber keit ch ge ö zu".split(),
    "xc": "жи ка но вы ст пр ль ого ен ть ра ия".split(),
}

# Extra column names that collide with the operators' internal columns.
CONFLICTING_COLUMNS = "score kept key count block weight size words row epoch draw hub toxic _0 _salt".split()

_TO_LOWER = str.maketrans(ascii_uppercase, ascii_lowercase)


def ascii_lower(text: str | None) -> str:
    return (text or "").translate(_TO_LOWER)


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def generate_prose(rng: Random, n_words: int, lang: str = "xa") -> str:
    """Generate sentences of random words."""
    syllable_counts = rng.choices([1, 2, 3, 4], k=n_words)
    words = [
        "".join(rng.choices(SYLLABLES[lang], k=count)) for count in syllable_counts
    ]
    sentences = (" ".join(words[start : start + 9]) for start in range(0, n_words, 9))
    return " ".join(sentence.capitalize() + "." for sentence in sentences)


def apply_random_edits(rng: Random, text: str, n_edits: int) -> str:
    """Randomly replace, delete or insert words in the text."""
    words = text.split(" ")
    for _ in range(n_edits):
        index = rng.randrange(len(words))
        replacement = [f"x{rng.randrange(4)}"] * rng.randint(0, 1)
        words[index : index + rng.randint(0, 1)] = replacement
    return " ".join(words)


def generate_spam(rng: Random, spam_type: int, n_words: int) -> str:
    """Generate one of four types of spam text."""
    words = generate_prose(rng, n_words).split()
    return [
        " ".join(word + rng.choice("#$%*") * 3 for word in words),
        " ".join(f"{word.upper()}!!" for word in words),
        " | ".join(words),
        " ".join(word for word in words[:6] for _ in range(n_words // 6)),
    ][spam_type % 4]


def make_documents(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    """Build a two-partition DataFrame from `(doc_id, text[, lang[, source]])` tuples."""
    padded_rows = [
        (*row, None, None)[:4] + (row[1] and len(row[1]) or 0,) for row in rows
    ]
    schema = "doc_id bigint, text string, lang string, source string, n_chars bigint"
    return create_local_df(spark, schema, padded_rows).repartition(2)


def with_conflicting_columns(docs: DataFrame) -> DataFrame:
    return docs.selectExpr(
        "*", *(f"'extra' AS {name}" for name in CONFLICTING_COLUMNS), "7 AS `a.b`"
    )


def make_edge_case_rows() -> list[tuple]:
    """Build rows with nulls in each column, blank and long texts, ties, and duplicate rows and IDs."""
    rng = Random(1)
    short_text = generate_prose(rng, 80)
    long_text = generate_prose(rng, 40_000)
    return [
        (1, None, None, None),
        (2, "", "xa", "web"),
        (3, " \t\r\n\x0b\x0c", "xa", "web"),
        (4, short_text, "xa", "web"),
        (4, short_text, "xa", "web"),
        (5, short_text.upper(), None, "books"),
        (6, long_text, "xa", "books"),
        (7, long_text + " tail", "xa", None),
        (8, generate_prose(rng, 70, "xb"), "xb", "web"),
        (8, generate_prose(rng, 70, "xc"), "xc", "web"),
        (None, generate_prose(rng, 60), "xa", "web"),
        (9, "É é\N{NO-BREAK SPACE}𝐀 \0 12", "xb", ""),
        (10, "123 456", "xa", "web"),
        (-(2**63), "y" * 150_000, "xa", "web"),
    ]
