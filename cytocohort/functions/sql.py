"""Helpers for building Spark SQL expression strings."""

from collections.abc import Iterable, Mapping

from pyspark.sql import Column
from pyspark.sql.functions import expr


def exprs(*expressions: str) -> list[Column]:
    """Convert expression strings to columns, as in `.agg(*exprs("count(*) AS n"))`."""
    return [expr(expression) for expression in expressions]


def named(expressions: Mapping[str, str]) -> list[str]:
    """Build a select list that aliases each expression to its key."""
    return [f"{expression} AS {name}" for name, expression in expressions.items()]


def literal(value: str | int | float) -> str:
    """Format a value as a string, bigint or double literal."""
    if isinstance(value, str):
        return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"
    if isinstance(value, float):
        return f"{float(value)!r}D"
    return f"{value:d}L"


def array_of(values: Iterable[str | int | float]) -> str:
    """Format values as an array literal."""
    return f"array({', '.join(map(literal, values))})"


def is_in(expression: str, values: Iterable[str | int]) -> str:
    """Build an IN predicate; false if there are no values."""
    in_list = ", ".join(map(literal, values))
    return f"({expression} IN ({in_list}))" if in_list else "false"


def all_of(conditions: Iterable[str]) -> str:
    """Combine conditions with AND; true if there are none."""
    return (
        "("
        + (" AND ".join(f"({condition})" for condition in conditions) or "true")
        + ")"
    )


def any_of(conditions: Iterable[str]) -> str:
    """Combine conditions with OR; false if there are none."""
    return (
        "("
        + (" OR ".join(f"({condition})" for condition in conditions) or "false")
        + ")"
    )


def concat_matching_names(conditions: Mapping[str, str]) -> str:
    """Return the sorted, comma-separated names whose condition is true; empty if there are none."""
    names = (
        f"if({conditions[name]}, {literal(name)}, NULL)" for name in sorted(conditions)
    )
    return f"concat_ws(',', {', '.join(names)})"


def let(name: str, value: str, body: str) -> str:
    """Bind `name` to `value` within the expression `body`.

    The value is evaluated once per row, even if a lambda in the body references it.
    """
    return f"transform(array({value}), {name} -> {body})[0]"


def over(
    partition: Iterable[str] = (), order: Iterable[str] = (), frame: str = ""
) -> str:
    """Build the OVER clause of a window function."""
    clauses = {"PARTITION BY": ", ".join(partition), "ORDER BY": ", ".join(order)}
    window = " ".join(
        f"{clause} {columns}" for clause, columns in clauses.items() if columns
    )
    return f"OVER ({window} {frame})"
