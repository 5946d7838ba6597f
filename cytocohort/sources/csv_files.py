"""CSV grammar and parsing for lab uploads.

Each uploaded file has its own header and is accepted or rejected individually. Spark's CSV
reader doesn't support this, so the files are parsed with regular expressions in the JVM.
"""

from pyspark.sql import DataFrame, SparkSession

from cytocohort.functions.fields import text_or_null
from cytocohort.functions.sql import array_of, literal
from cytocohort.functions.text import strip_whitespace
from cytocohort.operators.numbering import number_rows
from cytocohort.runtime import files
from cytocohort.schema import SHEET_COLUMNS

# Spark CSV reader and writer options: quotes are escaped by doubling, and nothing else is escaped.
DOUBLED_QUOTES = {"escape": '"', "charToEscapeQuoteEscaping": '"'}

# CSV grammar. Quoting can only begin at the start of a field, and a lone CR is ordinary text.
# Possessive quantifiers keep matching time linear and stack depth constant for any field length.
_BYTE_ORDER_MARK = r"\x{FEFF}"
_QUOTED_FIELD_PREFIX = r'"(?:[^"]++|"")*+'
_UNQUOTED_TEXT = r"(?:[^,\r\n]++|\r(?!\n))*+"
_FIELD = rf'(?:{_QUOTED_FIELD_PREFIX}"|(?!")){_UNQUOTED_TEXT}'
_RECORD = rf"{_FIELD}(?:,{_FIELD})*+"
_RECORD_END = r"(?:\r?\n|\z)"
_BLANK_LINES = r"(?:[ \t]*+\r?\n)*+"
_NEXT_RECORD = (
    rf"\G(?:\A{_BYTE_ORDER_MARK})?+{_BLANK_LINES}(?![ \t]*+\z)({_RECORD}){_RECORD_END}"
)

# Captures the text inside a quoted field and any text after the closing quote.
_QUOTED_FIELD = r'(?s)\A"((?:[^"]++|"")*+)"(.*)'


def is_complete_record(text: str) -> str:
    """Build a SQL predicate checking that `text` is exactly one record, with no unclosed quote."""
    pattern = literal(rf"\A{_RECORD}\z")
    return f"({text} RLIKE {pattern})"


def parse_fields(record: str) -> str:
    """Build a SQL expression that splits a record into fields and unquotes them."""
    quoted, suffix = (
        f"regexp_extract(f, {literal(_QUOTED_FIELD)}, {group})" for group in (1, 2)
    )
    unquoted = (
        f"""if(startswith(f, '"'), concat(replace({quoted}, '""', '"'), {suffix}), f)"""
    )
    field_pattern = literal(rf"\G({_FIELD}),")
    raw_fields = f"regexp_extract_all(concat({record}, ','), {field_pattern}, 1)"
    return (
        f"""if(contains({record}, '"'), transform({raw_fields}, f -> {unquoted}), """
        f"split({record}, ','))"
    )


def read_upload_files(spark: SparkSession, path: str) -> DataFrame:
    """Read CSV files as uploads, numbered in file name order. Each must be smaller than 2 GB."""
    raw_files = spark.read.text(
        files.require_path(spark, path), wholetext=True, recursiveFileLookup=True
    )
    # The scan skips empty files, which must be rejected like any other file without a header.
    listing = files.list_input_files(raw_files)

    def build_file_name_expr(uri: str) -> str:
        """Normalize the URI, since the listing returns `file:///a` and the scan `file:/a`."""
        return f"regexp_replace({uri}, '^([^/]+:)///', '$1/') AS file_name"

    upload_ids = number_rows(
        listing.selectExpr(build_file_name_expr("path")), ["file_name"], "upload_id"
    )
    contents = raw_files.selectExpr(
        build_file_name_expr("_metadata.file_path"), "value AS content"
    )
    return upload_ids.join(contents, "file_name", "left")


def with_headers(uploads: DataFrame, trim_names: bool = False) -> DataFrame:
    """Add `header` (the upload's column names) and `absent` (missing required columns, sorted)."""
    first_record = f"regexp_extract(coalesce(content, ''), {literal(_NEXT_RECORD)}, 1)"
    names = parse_fields("first_record")
    header = (
        f"transform({names}, name -> {strip_whitespace('name')})"
        if trim_names
        else names
    )
    return (
        uploads.selectExpr("*", f"{first_record} AS first_record")
        .selectExpr(*uploads.columns, f"{header} AS header")
        .selectExpr(
            "*", f"array_except({array_of(sorted(SHEET_COLUMNS))}, header) AS absent"
        )
    )


def with_rejection_reason(uploads: DataFrame, trim_names: bool = False) -> DataFrame:
    """Add the header columns and `refusal`: the rejection reason, or null for a valid upload.

    A file is `malformed` if a record has more fields than the header or a quote is left unclosed.
    """
    # The whole-file regex, split where the maximum number of delimiters per record is inserted.
    pattern_prefix = literal(
        rf"\A{_BYTE_ORDER_MARK}?+(?:(?!\z){_FIELD}(?:,{_FIELD}){{0,"
    )
    pattern_suffix = literal(rf"}}+{_RECORD_END})*+\z")
    return with_headers(uploads, trim_names).selectExpr(
        "*",
        f"""CASE WHEN size(absent) > 0 THEN 'missing_columns'
                 WHEN content NOT RLIKE concat({pattern_prefix}, size(header) - 1, {pattern_suffix})
                 THEN 'malformed'
            END AS refusal""",
    )


def parse_upload_records(uploads: DataFrame, trim_names: bool = False) -> DataFrame:
    """Parse the data records of valid uploads into `upload_id`, `record_no` and the sheet columns.

    Columns are matched by header name, and missing fields are null. Records are repartitioned
    before they are split into fields, so a large upload doesn't cause task skew.
    """
    positions = ", ".join(
        f"int(array_position(header, '{name}')) - 1" for name in SHEET_COLUMNS
    )
    records = f"regexp_extract_all(content, {literal(_NEXT_RECORD)}, 1)"
    return (
        with_rejection_reason(uploads, trim_names)
        .selectExpr(
            "upload_id",
            f"array({positions}) AS positions",
            f"if(refusal IS NULL, {records}, NULL) AS records",
        )
        # A non-outer explode would make the optimizer infer a filter that re-evaluates `records`.
        .selectExpr(
            "upload_id", "positions", "posexplode_outer(records) AS (record_no, record)"
        )
        .where("record_no > 0")
        .repartition("upload_id", "record_no")
        .selectExpr("*", f"{parse_fields('record')} AS fields")
        .selectExpr(
            "upload_id",
            "CAST(record_no AS bigint) AS record_no",
            *(
                f"{text_or_null(f'get(fields, positions[{index}])')} AS {name}"
                for index, name in enumerate(SHEET_COLUMNS)
            ),
        )
    )
