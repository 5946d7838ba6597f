"""Numeric SQL expressions shared by the analyses."""


def percent(part: str, total: str) -> str:
    """Compute `part / total * 100` as a double, or null if the total is 0.

    Dividing first maps equal fractions to identical doubles, which rank tests need to detect ties.
    """
    return f"(try_divide(CAST({part} AS double), CAST({total} AS double)) * 100)"


def exact_product(left: str, right: str) -> str:
    """Multiply two row counts as decimals, since pair counts can overflow a bigint."""
    return f"(CAST({left} AS decimal(18, 0)) * CAST({right} AS decimal(18, 0)))"


def two_sided_normal_p(z: str) -> str:
    """Compute the two-sided standard normal p-value for `z`, or null if `z` is null.

    Spark SQL has no error function, so this calls the one in Commons Math, which ships with Spark.
    """
    erfc = (
        f"reflect('org.apache.commons.math3.special.Erf', 'erfc', abs({z}) / sqrt(2))"
    )
    return f"if({z} IS NULL, NULL, CAST({erfc} AS double))"


def correlation(x: str, y: str) -> str:
    """Build a Pearson correlation aggregate of two non-null columns; null if either is constant."""
    both_vary = f"min({x}) < max({x}) AND min({y}) < max({y})"
    pearson = f"try_divide(covar_pop({x}, {y}), stddev_pop({x}) * stddev_pop({y}))"
    return f"if({both_vary}, greatest(-1, least(1, {pearson})), NULL)"


def utc_date(timestamp: str) -> str:
    """Return the timestamp's UTC date, regardless of the session time zone."""
    return f"date_from_unix_date(CAST(floor(unix_seconds({timestamp}) / 86400) AS int))"
