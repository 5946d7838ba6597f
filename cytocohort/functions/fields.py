"""SQL expressions for parsing the raw string fields of a sample sheet."""

import sys
from collections.abc import Sequence

from cytocohort.functions.sql import let, literal, is_in

# Missing-value markers written by spreadsheets and data tools. Matching is case- and
# whitespace-sensitive: the treatment "none" is a real value.
MISSING_MARKERS = (
    "",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "-1.#IND",
    "-1.#QNAN",
    "-NaN",
    "-nan",
    "1.#IND",
    "1.#QNAN",
    "<NA>",
    "N/A",
    "NA",
    "NULL",
    "NaN",
    "None",
    "n/a",
    "nan",
    "null",
)

# Stored in place of a missing code or label.
MISSING_PLACEHOLDER = "nan"

# Decimal or scientific notation, optionally space-padded. A plain cast would also accept "7d".
NUMBER_PATTERN = (
    r"\A *+[+-]?+(?:[0-9]++\.?+[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?+ *+\z"
)

# Captures a number's integer digits, fractional digits and exponent.
_NUMBER_PARTS = r"\A[ +-]*+([0-9]*+)\.?+([0-9]*+)[eE]?+([^ ]*+)"

# Fast path for the common case, which is cheaper to match and to cast.
_DIGITS = "[0-9]{1,15}+"
_PLAIN_DIGITS = rf"\A{_DIGITS}\z"

# Below this magnitude a double represents every integer exactly.
NUMBER_LIMIT = 1e15


def is_missing(field: str) -> str:
    """Check whether the field is null, empty or a missing-value marker."""
    return f"({field} IS NULL OR {is_in(field, MISSING_MARKERS)})"


def text_or_null(field: str) -> str:
    """Return the field unchanged, or null if it is missing."""
    return f"if({is_missing(field)}, NULL, {field})"


def text_or_placeholder(field: str) -> str:
    """Return the field unchanged, or `MISSING_PLACEHOLDER` if it is missing."""
    return f"if({is_missing(field)}, {literal(MISSING_PLACEHOLDER)}, {field})"


def number(field: str) -> str:
    """Parse the field as a double, or return null if it isn't numeric.

    The result keeps the input's integer part, and has a fractional part only when the input does.
    """
    value = f"if(nearest % 1 = 0, {_correct_integer_rounding(field)}, nearest)"
    within_limit = let(
        "value", value, f"if(abs(value) < {literal(NUMBER_LIMIT)}, value, NULL)"
    )
    return f"""CASE
        WHEN {field} RLIKE {literal(_PLAIN_DIGITS)} THEN double(try_cast({field} AS bigint))
        WHEN {field} RLIKE {literal(NUMBER_PATTERN)}
        THEN {let("nearest", f"try_cast({field} AS double)", within_limit)} END"""


def _correct_integer_rounding(field: str) -> str:
    """Shift the integral double `nearest` an epsilon toward the field's value, if fractional."""
    int_digits, frac_digits, exponent = (
        f"regexp_extract({field}, {literal(_NUMBER_PARTS)}, {group})"
        for group in (1, 2, 3)
    )
    point_position = (
        f"length({int_digits}) + coalesce(try_cast({exponent} AS double), 0)"
    )
    # One leading zero represents all zeros between the decimal point and a tiny number's digits.
    digits = f"concat('0', {int_digits}, {frac_digits})"
    fraction = (
        f"substring({digits}, int(least(greatest({point_position} + 2, 1), 2e9)))"
    )
    signed_min = (
        f"if(startswith(ltrim({field}), '-'), -1, 1) * {literal(sys.float_info.min)}"
    )
    adjusted = f"""CASE WHEN fraction NOT RLIKE '[1-9]' THEN nearest
                     WHEN nearest = 0 THEN {signed_min}
                     ELSE nearest * (1 + if(fraction >= '5', -1, 1) * {literal(2.0**-52)}) END"""
    return let("fraction", fraction, adjusted)


def truncated_number(field: str) -> str:
    """Parse the field as a bigint, truncating toward zero, or return null if it isn't numeric."""
    return f"CAST({number(field)} AS bigint)"


def numbers(fields: Sequence[str]) -> str:
    """Build a select expression for the array of all fields parsed with `number`.

    The array is wrapped in a single-row generator, because the optimizer would otherwise inline
    the parsing, which is most of the cost of reading a sheet, into every filter on an element.
    Rows whose fields are all plain digits are detected with a single regex match.
    """
    concat_args = ", ',', ".join(fields)
    digits_pattern = literal(rf"\A{','.join([_DIGITS] * len(fields))}\z")
    fast_path = ", ".join(f"double(try_cast({field} AS bigint))" for field in fields)
    slow_path = f"transform(array({', '.join(fields)}), raw -> {number('raw')})"
    return f"explode(array(if(concat({concat_args}) RLIKE {digits_pattern}, array({fast_path}), {slow_path})))"
