"""Registry of named queries and the reference SQL that defines their expected results."""

import inspect
from collections.abc import Callable
from functools import cache
from pathlib import Path
from string import Template

from pyspark.sql import DataFrame, SparkSession

from cytocohort.plans.analysis import queries as analysis
from cytocohort.plans.inference import queries as inference
from cytocohort.plans.loading import queries as loading
from cytocohort.plans.longitudinal import queries as longitudinal
from cytocohort.plans.maintenance import queries as maintenance
from cytocohort.plans.models import queries as models
from cytocohort.plans.publishing import queries as publishing
from cytocohort.plans.quality import queries as quality
from cytocohort.streaming import queries as streaming

Query = Callable[[SparkSession, str], DataFrame]

_QUERY_MODULES = (
    *(loading, quality, maintenance, streaming),
    *(analysis, publishing, inference, longitudinal, models),
)

QUERIES: dict[str, Query] = {
    name: function
    for module in _QUERY_MODULES
    for name, function in inspect.getmembers(module, inspect.isfunction)
    if function.__module__ == module.__name__ and not name.startswith("_")
}


@cache
def _find_sql_files() -> dict[str, Path]:
    return {path.stem: path for path in Path(__file__).parent.rglob("*.sql")}


def has_sql(name: str) -> bool:
    """Return whether the query has a reference SQL file."""
    return name in _find_sql_files()


def load_sql(name: str) -> str:
    """Load the DuckDB statement in `<name>.sql`, expanding each `$other` from `other.sql`."""
    template = Template(_find_sql_files()[name].read_text(encoding="utf-8"))
    return template.substitute(
        {ref: load_sql(ref) for ref in template.get_identifiers()}
    )
