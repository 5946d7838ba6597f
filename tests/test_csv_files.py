"""Tests for parsing uploaded CSV files, using a character-by-character reference parser."""

import pytest
from cytocohort.functions.fields import MISSING_MARKERS
from cytocohort.plans.loading import queries
from cytocohort.schema import SHEET_COLUMNS
from cytocohort.sources.csv_files import parse_upload_records
from cytocohort.sources.deliveries import read_delivery, read_sheet
from tests.datasets import START_TIME, write_folder
from tests.support import run_sql, settings, collect_sorted_tuples

HEADER = ",".join(SHEET_COLUMNS)


def split_records(content: str | None) -> tuple[list[list[str]], bool]:
    """Return the complete CSV records and whether the content ends in an unterminated quote."""
    text = (content or "").removeprefix("\N{BYTE ORDER MARK}")
    records = []
    fields = [""]
    state = "start"
    line_start = 0
    for pos, char in enumerate([*text, None]):
        if state == "quoted":
            if char is None:
                return records, True
            if char == '"':
                state = "closed"
            else:
                fields[-1] += char
        elif char == '"' and state != "plain":
            fields[-1] += '"' * (state == "closed")
            state = "quoted"
        elif char == ",":
            fields, state = [*fields, ""], "start"
        elif char in ("\n", None):
            line = text[line_start:pos]
            if (line.removesuffix("\r") if char else line).strip(" \t"):
                records.append(fields)
            fields, state, line_start = [""], "start", pos + 1
        elif not text.startswith("\r\n", pos):
            fields[-1] += char
            state = "plain"
    return records, False


def read_upload(content: str | None) -> tuple[list[str], str | None, list[dict]]:
    """Return an upload's missing columns, rejection reason and parsed rows."""
    records, has_unterminated_quote = split_records(content)
    header, *data = records or [[]]
    if missing_columns := sorted(set(SHEET_COLUMNS) - set(header)):
        return missing_columns, "missing_columns", []
    if has_unterminated_quote or any(len(record) > len(header) for record in data):
        return [], "malformed", []
    padded = (
        [None if f in MISSING_MARKERS else f for f in r] + [None] * len(header)
        for r in data
    )
    return (
        [],
        None,
        [{name: r[header.index(name)] for name in SHEET_COLUMNS} for r in padded],
    )


def read_uploads(data_dir: str) -> dict[int, tuple]:
    uploads = run_sql(
        data_dir, "SELECT upload_id, content FROM lab_uploads ORDER BY upload_id"
    )
    return {upload["upload_id"]: read_upload(upload["content"]) for upload in uploads}


def expected_records(data_dir: str) -> list[dict]:
    return [
        {"upload_id": upload_id, "record_no": record_no, **row}
        for upload_id, (_, _, rows) in read_uploads(data_dir).items()
        for record_no, row in enumerate(rows, 1)
    ]


def write_uploads_folder(tmp_path, contents: list[str]) -> str:
    uploads = [
        {
            "upload_id": i,
            "file_name": "f.csv",
            "uploaded_at": START_TIME,
            "content": content,
        }
        for i, content in enumerate(contents)
    ]
    return write_folder(tmp_path, lab_uploads=uploads)


def test_required_columns_match_reference_parser(spark, data_dir):
    expected = [
        (
            upload_id,
            not missing_columns,
            len(missing_columns),
            ",".join(missing_columns),
        )
        for upload_id, (missing_columns, _, _) in read_uploads(data_dir).items()
    ]
    assert collect_sorted_tuples(queries.required_columns(spark, data_dir)) == expected


def test_bulk_upload_with_large_field_is_not_truncated(spark, tmp_path):
    large_field = '"' + 'say ""x"",\n' * 50_000 + '"'
    folder = write_uploads_folder(
        tmp_path, [HEADER + "\np,a" * 100_000 + f"\np,{large_field}\n"]
    )
    records_df = parse_upload_records(read_delivery(spark, folder, "lab_uploads"))
    actual = records_df.selectExpr(
        "count(*)", "max(record_no)", "max(length(subject))"
    ).first()
    assert tuple(actual) == (100_001, 100_001, 9 * 50_000)


@pytest.mark.parametrize("remark", ['"a, ""b"""', '"two\nlines"'])
def test_read_sheet_preserves_row_order_of_large_export(spark, tmp_path, remark):
    path = tmp_path / "export.csv"
    lines = (f"{remark},p{line},007" for line in range(1, 301))
    path.write_text("\r\n".join([f"lab remark.1,{HEADER}", *lines]), newline="")
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "700"}):
        sheet_df = read_sheet(spark, str(path))
    actual = collect_sorted_tuples(sheet_df, "line_no", "project", "subject")
    lines_per_record = 1 + remark.count("\n")
    assert actual == [
        (2 + i * lines_per_record, f"p{i + 1}", "007") for i in range(300)
    ]
