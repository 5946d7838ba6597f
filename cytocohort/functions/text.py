"""SQL expressions for normalizing and formatting strings."""

from collections.abc import Sequence

from cytocohort.functions.sql import array_of, literal
from cytocohort.schema import POPULATIONS

# The characters that have Unicode's White_Space property.
WHITE_SPACE = (
    "\t\n\v\f\r \u0085\u00a0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006"
    "\u2007\u2008\u2009\u200a\u2028\u2029\u202f\u205f\u3000"
)


def strip_whitespace(text: str) -> str:
    """Trim leading and trailing Unicode whitespace."""
    # Trimming by a character list is slow, and most strings have visible ASCII at both ends.
    is_trimmed = (
        f"{text} BETWEEN '!' AND '~' AND substring({text}, -1) BETWEEN '!' AND '~'"
    )
    return f"if({is_trimmed}, {text}, btrim({text}, {literal(WHITE_SPACE)}))"


def normalize_case(column: str) -> str:
    """Normalize a label column: uppercase for `sample_type`, lowercase for the others."""
    return f"upper({column})" if column == "sample_type" else f"lower({column})"


def normalize_case_columns(*columns: str) -> list[str]:
    """Build a select list that normalizes the case of label columns, keeping their names."""
    return [f"{normalize_case(column)} AS {column}" for column in columns]


def display_label(name: str) -> str:
    """Format a population name for charts: `cd8_t_cell` becomes `Cd8 T Cell`."""
    return f"initcap(replace({name}, '_', ' '))"


def population_position(name: str, panel: Sequence[str] = POPULATIONS) -> str:
    """Return a population's 1-based position in the panel."""
    return f"CAST(array_position({array_of(panel)}, {name}) AS int)"


def format_two_decimals(value: str) -> str:
    """Format a double's exact value to two decimals, rounding half to even; `nan` for null.

    The fractional part is formatted separately from the integer part, because `format_number`
    uses only the first 17 digits of a large value.
    """
    fraction = f"CAST(format_number(abs({value}) % 1, 2) AS decimal(3, 2))"
    digits = f"CAST(floor(abs({value})) + {fraction} AS string)"
    return f"coalesce(concat(if({value} < 0, '-', ''), {digits}), 'nan')"
