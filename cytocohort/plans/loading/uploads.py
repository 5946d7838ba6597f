"""Validate uploaded CSV files, accepting or rejecting each file as a whole."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from cytocohort.functions.sql import exprs
from cytocohort.operators.joins import lookup_join
from cytocohort.plans.loading.sheet import parse_rows
from cytocohort.sources.csv_files import (
    parse_upload_records,
    with_headers,
    with_rejection_reason,
)

_MISSING_COLUMNS_EXPR = "array_join(absent, ',') AS missing_columns"


def validate_headers(uploads: DataFrame) -> DataFrame:
    """Check each upload's header for the required columns and list any that are missing."""
    return with_headers(uploads).selectExpr(
        "upload_id",
        "size(absent) = 0 AS valid",
        "size(absent) AS n_missing",
        _MISSING_COLUMNS_EXPR,
    )


def find_unreadable_uploads(uploads: DataFrame) -> DataFrame:
    """Return the uploads that cannot be parsed into records, each with a rejection `reason`."""
    return (
        with_rejection_reason(uploads)
        .where("refusal IS NOT NULL")
        .selectExpr(
            "upload_id", "file_name", "refusal AS reason", _MISSING_COLUMNS_EXPR
        )
    )


def combine_uploads_into_sheet(uploads: DataFrame) -> DataFrame:
    """Combine readable uploads into one sheet whose `line_no` orders by upload, then record."""
    return parse_upload_records(uploads).selectExpr(
        "struct(upload_id, record_no) AS line_no", "*"
    )


def get_upload_statuses(uploads: DataFrame, sheet: DataFrame) -> DataFrame:
    """Return each upload's `status` and its `n_records` in `sheet` (null if unreadable)."""
    upload_stats = (
        parse_rows(sheet, "upload_id")
        .groupBy("upload_id")
        .agg(
            *exprs(
                "count(*) AS n_records",
                "bool_and(loadable) AS loadable",
                "count(DISTINCT sample) AS n_samples",
            )
        )
    )
    rejection_reasons = with_rejection_reason(uploads).select(
        "upload_id", "file_name", "refusal"
    )
    return rejection_reasons.join(upload_stats, "upload_id", "left").selectExpr(
        "upload_id",
        "file_name",
        """CASE WHEN refusal IS NOT NULL THEN refusal
                WHEN NOT loadable THEN 'bad_row'
                WHEN n_samples < n_records THEN 'repeated_sample'
                ELSE 'loaded'
           END AS status""",
        "if(refusal IS NULL, coalesce(n_records, 0), NULL) AS n_records",
    )


def get_accepted_rows(sheet: DataFrame, statuses: DataFrame) -> DataFrame:
    """Return the rows from uploads whose status is `loaded`."""
    rejected_uploads = statuses.where("status <> 'loaded'").select("upload_id")
    return lookup_join(
        sheet, rejected_uploads, ["upload_id"], "anti", spread_by="record_no"
    )


def with_samples_stored(statuses: DataFrame, duplicate_rows: DataFrame) -> DataFrame:
    """Add `n_samples_stored`: each upload's record count, excluding duplicates of earlier uploads."""
    duplicate_counts = duplicate_rows.groupBy("upload_id").agg(
        expr("count(*) AS n_repeats")
    )
    return statuses.join(duplicate_counts, "upload_id", "left").selectExpr(
        *statuses.columns,
        "if(status = 'loaded', n_records - coalesce(n_repeats, 0), 0) AS n_samples_stored",
    )
