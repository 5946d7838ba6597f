"""Parse, validate and deduplicate raw sample sheets.

A row is *loadable* if it has a project, its day and five counts are numeric, and its age is numeric
or missing. Deduplication keeps the loadable row with the lowest `line_no` for each sample.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast

from cytocohort.functions.fields import (
    is_missing,
    numbers,
    text_or_placeholder,
    text_or_null,
    truncated_number,
)
from cytocohort.functions.sql import all_of, exprs, named, concat_matching_names, is_in
from cytocohort.operators.joins import flag_possible_matches, lookup_join, find_hot_keys
from cytocohort.operators.packing import ColumnPacker
from cytocohort.operators.rows import first_per_key
from cytocohort.runtime.scratch import materialize
from cytocohort.schema import DAY, LABELS, NUMERIC_COLUMNS, POPULATIONS, SHEET_COLUMNS

# SQL predicates on the parsed row that mark a field as invalid.
_INVALID_FIELD_CONDITIONS = {
    "age": "age_given AND age IS NULL",
    **{name: f"{name} IS NULL" for name in ("project", DAY, *POPULATIONS)},
}


def _typed_column_expr(name: str) -> str:
    if name in NUMERIC_COLUMNS:
        return f"CAST(_numbers[{NUMERIC_COLUMNS.index(name)}] AS bigint)"
    return (
        text_or_null(name) if name in ("project", "sex") else text_or_placeholder(name)
    )


def parse_rows(sheet: DataFrame, *passthrough_columns: str) -> DataFrame:
    """Cast rows to the store's types and add `loadable` and `bad_columns`.

    Retains `passthrough_columns`. Numbers are truncated toward zero. A missing project, age or sex
    becomes null, and other missing text becomes `nan`. Whitespace and case are preserved.
    """
    return (
        sheet.selectExpr("*", f"{numbers(NUMERIC_COLUMNS)} AS _numbers")
        .selectExpr(
            "line_no",
            *(f"{_typed_column_expr(name)} AS {name}" for name in SHEET_COLUMNS),
            f"NOT {is_missing('age')} AS age_given",
            *passthrough_columns,
        )
        .selectExpr(
            "* EXCEPT (age_given)",
            f"{all_of(f'NOT ({is_invalid})' for is_invalid in _INVALID_FIELD_CONDITIONS.values())} AS loadable",
            f"nullif({concat_matching_names(_INVALID_FIELD_CONDITIONS)}, '') AS bad_columns",
        )
    )


def parse_rows_with_raw(sheet: DataFrame) -> DataFrame:
    """Apply `parse_rows`, preserving all original columns in a `_raw` struct."""
    return parse_rows(sheet.selectExpr("*", "struct(*) AS _raw"), "_raw")


def deduplicate_samples(
    sheet: DataFrame, columns: tuple[str, ...] = SHEET_COLUMNS
) -> DataFrame:
    """Return each sample's first loadable row, parsed, with its loadable row count in `n_rows`."""
    parsed = parse_rows(sheet).select("line_no", *columns, "loadable")
    return first_per_key(parsed, ["sample"], "line_no", among="loadable").drop(
        "loadable"
    )


def get_first_line_numbers(sheet: DataFrame) -> DataFrame:
    """Return each sample's first loadable `line_no` and loadable row count, without a sort."""
    return (
        parse_rows(sheet)
        .groupBy("sample")
        .agg(
            *exprs(
                "min(if(loadable, line_no, NULL)) AS line_no",
                "count_if(loadable) AS n_rows",
            )
        )
    )


def deduplicate_and_sort_samples(sheet: DataFrame) -> DataFrame:
    """Deduplicate as in `deduplicate_samples` and order by sample, using one shuffle and one sort.

    Hot keys are deduplicated beforehand, so each sends only one row into that shuffle.
    """
    raw = sheet.selectExpr(
        "line_no", *SHEET_COLUMNS, f"{_typed_column_expr('sample')} AS key"
    )
    hot_key_rows = raw.where(
        is_in("xxhash64(key)", find_hot_keys(raw, "xxhash64(key)"))
    )
    hot_key_first_lines = get_first_line_numbers(hot_key_rows).toDF(
        "key", "first_line", "n_settled"
    )
    non_key_columns = [name for name in SHEET_COLUMNS if name != "sample"]
    # Keep fields that repeat across rows adjacent so they compress together.
    packer = ColumnPacker(
        ["project", "subject", "age", "sex", *LABELS, DAY, *POPULATIONS]
    )
    partitioned = (
        packer.pack(raw.drop("sample"))
        .join(broadcast(hot_key_first_lines), "key", "left")
        .where("n_settled IS NULL OR line_no = first_line")
        .repartitionByRange("key")
    )
    unpacked = packer.unpack(partitioned).selectExpr("*", "key AS sample")
    parsed = parse_rows(unpacked, "key", "n_settled").drop("sample", "bad_columns")
    return (
        first_per_key(parsed, ["key"], "line_no", among="loadable")
        .sortWithinPartitions("key")
        .selectExpr(
            "line_no",
            "key AS sample",
            *non_key_columns,
            "coalesce(n_settled, n_rows) AS n_rows",
        )
    )


def get_rejection_candidates(
    sheet: DataFrame, duplicate_samples: DataFrame
) -> DataFrame:
    """Return rows from `parse_rows_with_raw` that are invalid or may match `duplicate_samples`."""
    flagged = flag_possible_matches(
        parse_rows_with_raw(sheet), duplicate_samples, "sample", "may_repeat"
    )
    return flagged.where("may_repeat OR NOT loadable").select(
        "line_no", "sample", "loadable", "bad_columns", "_raw"
    )


def get_rejected_rows(sheet: DataFrame, deduplicated: DataFrame) -> DataFrame:
    """Return the raw rows dropped by validation or deduplication, with a rejection `reason`.

    The reason is `bad_field` (with `bad_columns`) or `repeated_sample` (with `kept_line_no`).
    """
    duplicate_samples = deduplicated.where("n_rows > 1").selectExpr(
        "sample", "line_no AS kept_line_no"
    )
    candidates = materialize(get_rejection_candidates(sheet, duplicate_samples))
    rejection_columns = {
        "reason": "if(loadable, 'repeated_sample', 'bad_field')",
        "bad_columns": "bad_columns",
        "kept_line_no": "if(loadable, kept_line_no, NULL)",
    }
    return (
        lookup_join(
            candidates, duplicate_samples, ["sample"], "left", spread_by="line_no"
        )
        .where("NOT loadable OR line_no > kept_line_no")
        .select(
            *(
                candidates["_raw"][name].alias(name)
                for name in sheet.columns
                if name not in rejection_columns
            ),
            *exprs(*named(rejection_columns)),
        )
    )


def count_defects(sheet: DataFrame) -> DataFrame:
    """Return one row with `n_unloadable` and `n_repeated_samples`, counted over valid and invalid rows."""
    return (
        parse_rows(sheet)
        .groupBy("sample")
        .agg(*exprs("count(*) AS n_rows", "count_if(NOT loadable) AS n_unloadable"))
        .selectExpr(
            "coalesce(sum(n_unloadable), 0) AS n_unloadable",
            "count_if(n_rows > 1) AS n_repeated_samples",
        )
    )


def unpivot_raw_counts(sheet: DataFrame) -> DataFrame:
    """Unpivot each sheet row into one row per population, with the raw and parsed count."""
    return (
        sheet.selectExpr(
            "line_no", f"{_typed_column_expr('sample')} AS sample_id", *POPULATIONS
        )
        .unpivot(["line_no", "sample_id"], list(POPULATIONS), "population", "raw_count")
        .selectExpr("*", f"{truncated_number('raw_count')} AS count")
    )
