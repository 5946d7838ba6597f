"""Published results: CSV tables with a header. Sorting part files by name gives the row order."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from cytocohort.errors import UnknownResultError
from cytocohort.functions.sql import exprs
from cytocohort.functions.text import population_position
from cytocohort.schema import DAY, POPULATIONS
from cytocohort.sources.csv_files import DOUBLED_QUOTES
from cytocohort.sources.versions import DraftVersion, TableMetadata, Version


@dataclass(frozen=True)
class ResultLayout:
    """The DDL schema and sort expressions of a result."""

    schema: str
    order: tuple[str, ...]

    def order_for(self, panel: Sequence[str]) -> list[str]:
        """Return `order` with the standard population order replaced by the panel's."""
        panel_order = population_position("population", panel)
        return [panel_order if key == _STANDARD_ORDER else key for key in self.order]

    def sort(self, df: DataFrame, panel: Sequence[str] = POPULATIONS) -> DataFrame:
        """Sort `df` into the published row order."""
        return df.orderBy(*exprs(*self.order_for(panel)))


_STANDARD_ORDER = population_position("population")
_SUMMARY_DDL = "sample string, total_count bigint, population string, count bigint, percentage double"

LAYOUTS = {
    "summary_table": ResultLayout(_SUMMARY_DDL, ("sample", "population")),
    "summary_table_full": ResultLayout(
        f"{_SUMMARY_DDL}, project string, subject string, age bigint, sex string, condition string, "
        f"treatment string, response string, sample_type string, {DAY} bigint",
        ("sample", "population"),
    ),
    "response_stats": ResultLayout(
        "population string, responders_mean_pct double, non_responders_mean_pct double, "
        "responders_median_pct double, non_responders_median_pct double, mannwhitney_u double, "
        "p_value double, n_responders bigint, n_non_responders bigint, p_adjusted_bh double, "
        "significant_0_05 boolean",
        (_STANDARD_ORDER,),
    ),
    "boxplot_stats": ResultLayout(
        "population string, response string, n bigint, whisker_low double, q1 double, "
        "median double, q3 double, whisker_high double",
        (_STANDARD_ORDER, "response = 'no'"),
    ),
    "cohort_report": ResultLayout(
        "section string, metric string, label string, value double",
        ("section <> 'headline'", "section", "metric", "label"),
    ),
}

# There is one baseline subset for each sample type, such as `baseline_subset_pbmc`.
SUBSET_PREFIX = "baseline_subset_"
SUBSET_LAYOUT = ResultLayout(
    "project string, subject string, sex string, age bigint, sample string, response string, "
    f"treatment string, sample_type string, {DAY} bigint, "
    + ", ".join(f"{name} bigint" for name in POPULATIONS),
    ("project", "subject", "sample"),
)

_CSV_OPTIONS = {**DOUBLED_QUOTES, "header": True, "lineSep": "\n"}
_WRITE_OPTIONS = {
    **_CSV_OPTIONS,
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
# Unquoted empty fields are always null. A sentinel `nullValue` preserves quoted empty strings.
_READ_OPTIONS = {
    **_CSV_OPTIONS,
    "multiLine": True,
    "nullValue": "\0null",
    "mode": "FAILFAST",
}

# Results above this row count are gzipped. The default is the spreadsheet row limit.
MAX_UNCOMPRESSED_ROWS_SETTING = "spark.cytocohort.plainCsvRows"
DEFAULT_MAX_UNCOMPRESSED_ROWS = 2**20
# The FILTERED strategy skips short, coincidental matches, which suits numeric columns.
_GZIP_WRITE_OPTIONS = {
    **_WRITE_OPTIONS,
    "compression": "gzip",
    "zlib.compress.strategy": "FILTERED",
}


def resolve_result_name(name: str) -> str:
    """Return the full result name, resolving dashboard aliases (summary, stats, subset_<type>)."""
    if name.startswith("subset_"):
        return SUBSET_PREFIX + name.removeprefix("subset_").lower()
    return {"summary": "summary_table", "stats": "response_stats"}.get(name, name)


def get_layout(name: str) -> ResultLayout:
    """Return the layout of a result, or raise `UnknownResultError` if the name is unknown."""
    name = resolve_result_name(name)
    if name.startswith(SUBSET_PREFIX):
        return SUBSET_LAYOUT
    if name not in LAYOUTS:
        raise UnknownResultError(f"Unknown result: {name}")
    return LAYOUTS[name]


def write_result(
    draft: DraftVersion, name: str, sorted_df: DataFrame, expected_rows: int = 0
) -> None:
    """Write a result that is already sorted in published order, preserving strings exactly.

    Part files are `.csv.gz` if `expected_rows` exceeds the `MAX_UNCOMPRESSED_ROWS_SETTING` limit.
    """
    max_uncompressed_rows = int(
        draft.spark.conf.get(
            MAX_UNCOMPRESSED_ROWS_SETTING, str(DEFAULT_MAX_UNCOMPRESSED_ROWS)
        )
    )
    options = (
        _GZIP_WRITE_OPTIONS if expected_rows > max_uncompressed_rows else _WRITE_OPTIONS
    )
    sorted_df.write.options(**options).csv(draft.add(name, sorted_df.schema.toDDL()))


def is_published(version: Version, name: str) -> bool:
    """Return whether the version contains the named result."""
    return resolve_result_name(name) in version.tables


def read_result(version: Version, name: str) -> DataFrame:
    """Read a result exactly as written, or return an empty DataFrame if it isn't published."""
    table = version.tables.get(
        resolve_result_name(name), TableMetadata([], get_layout(name).schema)
    )
    return (
        version.spark.read.schema(table.schema)
        .options(**_READ_OPTIONS)
        .csv(list(table.paths))
    )
