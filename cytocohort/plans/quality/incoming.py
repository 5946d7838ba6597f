"""Pre-load data quality checks for sample sheets and count feeds."""

from pyspark.sql import DataFrame

from cytocohort.functions.fields import is_missing, text_or_placeholder, text_or_null
from cytocohort.functions.sql import exprs, literal
from cytocohort.operators.constraints import (
    count_matches,
    outside_domain,
    repeated_keys,
)
from cytocohort.operators.joins import flag_possible_matches
from cytocohort.operators.rows import union_all
from cytocohort.schema import DAY, POPULATIONS, SHEET_COLUMNS

# HLL sketches with 2^14 registers have a 0.8% standard error and are near exact at low cardinality.
SKETCH_PRECISION = 14


def count_missing_values(sheet: DataFrame, feed: DataFrame) -> DataFrame:
    """Count missing values in each required column and report the first affected row."""
    sheet_checks = {name: is_missing(name) for name in ("project", DAY, *POPULATIONS)}
    feed_checks = {
        name: f"{name} IS NULL" for name in ("sample_id", "population", "count")
    }
    missing_counts = {
        "sample_sheet": count_matches(sheet, sheet_checks, "line_no"),
        "count_feed": count_matches(feed, feed_checks, "reading_id"),
    }
    return union_all(
        df.selectExpr(
            f"{literal(table)} AS table_name",
            "name AS column_name",
            "n_rows",
            "n_matches AS n_missing",
            "first_id",
        )
        for table, df in missing_counts.items()
    )


def find_duplicate_keys(sheet: DataFrame, feed: DataFrame) -> DataFrame:
    """Return duplicate keys in the sheet and feed. `n_versions > 1` indicates a conflict.

    Duplicate sample IDs in the sheet are found first, so only candidate rows are shuffled in full.
    """
    key_columns = ["table_name", "sample_id", "population"]
    sheet_rows = sheet.selectExpr(
        "'sample_sheet' AS table_name",
        f"{text_or_placeholder('sample')} AS sample_id",
        "'all' AS population",
        f"struct({', '.join(SHEET_COLUMNS)}) AS content",
    )
    duplicate_ids = repeated_keys(sheet_rows, ["sample_id"])
    flagged_rows = flag_possible_matches(
        sheet_rows, duplicate_ids, "sample_id", "may_repeat"
    )
    readings = feed.dropna(subset=["sample_id", "population"]).selectExpr(
        "'count_feed' AS table_name",
        "sample_id",
        "population",
        "struct(count) AS content",
    )
    return union_all(
        repeated_keys(df, key_columns, "count(DISTINCT content) AS n_versions")
        for df in (flagged_rows.where("may_repeat"), readings)
    )


def find_unknown_populations(feed: DataFrame) -> DataFrame:
    """Return row, reading and sample counts for each feed population the store doesn't allow."""
    return (
        outside_domain(feed, "population", POPULATIONS)
        .groupBy("population")
        .agg(
            *exprs(
                "count(*) AS n_rows",
                "count(DISTINCT reading_id) AS n_readings",
                "count(DISTINCT sample_id) AS n_samples",
            )
        )
    )


def estimate_delivery_size(sheet: DataFrame) -> DataFrame:
    """Count rows and estimate distinct subjects and samples, per project and overall.

    The overall row merges the per-project HLL sketches, so the sheet is scanned only once.
    """
    sketch_columns = {"subjects": "subject", "samples": "sample"}
    sketches = (
        sheet.where(f"NOT {is_missing('project')}")
        .groupBy("project")
        .agg(
            *exprs(
                "count(*) AS n_rows",
                *(
                    f"hll_sketch_agg({text_or_null(column)}, {SKETCH_PRECISION}) AS {name}"
                    for name, column in sketch_columns.items()
                ),
            )
        )
    )
    overall = sketches.selectExpr(
        "'all' AS scope",
        "'all' AS project",
        "coalesce(sum(n_rows), 0) AS n_rows",
        *(f"hll_union_agg({name}) AS {name}" for name in sketch_columns),
    )
    return overall.union(sketches.selectExpr("'project' AS scope", "*")).selectExpr(
        "scope",
        "project",
        "n_rows",
        *(f"hll_sketch_estimate({name}) AS approx_{name}" for name in sketch_columns),
    )
