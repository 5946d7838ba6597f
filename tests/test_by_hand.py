"""Test the queries on small synthetic trials against results calculated by hand from their definitions."""

from dataclasses import dataclass
from math import erfc, expm1, log, sqrt

import pytest

from cytocohort.catalog import QUERIES
from cytocohort.schema import DAY
from tests.datasets import (
    START_TIME,
    TEN_SAMPLES_CSV,
    make_sheet_row,
    make_store_tables,
    write_folder,
)


def make_sample_with_share(b_cell: int, **columns) -> dict:
    """Build a sample of 100 cells, so its B-cell count equals its B-cell percentage."""
    return {"counts": [b_cell, 100 - b_cell, 0, 0, 0], **columns}


def make_visit_tables() -> dict[str, list[dict]]:
    """Build tables for five treated patients and two healthy donors, with samples s0 to s14 in listed order."""
    healthy_fields = {"condition": "healthy", "treatment": "none"}
    patients = {
        (1, 1, 40, "M"): [
            (0, "yes", 10),
            (7, "yes", 30),
            (14, "yes", 50),
            (0, "yes", 20, "WB"),
        ],
        (2, 1, 60, "F"): [(0, "yes", 40), (7, "yes", 20), (0, "yes", 70, "wb")],
        (3, 1, None, None): [(0, "no", 20), (7, "no", 20)],
        (4, 2, 50, "male"): [(0, "yes", 60), (7, "no", 10), (14, "yes", 70)],
        (5, 2, 30, "F"): [(0, "No", 30)],
        (6, 2, 20, "F"): [(0, "nan", 20)],
        (7, 2, 70, "M "): [(0, "nan", 50)],
    }
    return make_store_tables(
        [
            make_sample_with_share(
                share,
                response=response,
                sample_type=sample_type[0] if sample_type else "PBMC",
            )
            | dict(
                zip(["patient_id", "project_id", "age", "sex", DAY], [*patient, day])
            )
            | (healthy_fields if response == "nan" else {})
            for patient, samples in patients.items()
            for day, response, share, *sample_type in samples
        ]
    )


def make_boxplot_tables() -> dict[str, list[dict]]:
    arms = {"yes": [1, 2, 3, 4, 100], "no": [1, 2, 3, 100]}
    return make_store_tables(
        [make_sample_with_share(x, response=arm) for arm in arms for x in arms[arm]]
    )


def make_data_quality_tables() -> dict[str, list[dict]]:
    """Build store tables, a sample sheet and a count feed with one example of each data quality issue."""
    sample_counts = [
        [None, 501, 502, 503, 504],
        [None] * 5,
        [101, 202, 303, 404, 505],
        [101, 202, 303, 404, 505],
        [100, 200, 300, 400, 500],
        [-1, 20, 30, 15, 25],
        [111, 222, 333, 444, 555],
    ]
    tables = make_store_tables(
        [{"counts": counts, "age": 50, "sex": "M"} for counts in sample_counts]
    )
    tables["patients"].append({"patient_id": 8, "project_id": 9, "subject_code": "u8"})
    orphan_row = {"sample_id": "gone", "population": "t_reg", "count": 1}
    tables["cell_counts"] += [orphan_row | {"cell_count_id": key} for key in (98, 99)]
    tables["sample_sheet"] = [
        make_sheet_row(1, project="p1", subject="u5", sample="s5", b_cell="-1"),
        make_sheet_row(2, project="p1", subject="u5", sample="s5", b_cell="-1"),
        make_sheet_row(3, project="p1", subject="new", sample="s5"),
        make_sheet_row(4, project="p1", subject="new", sample="x"),
        make_sheet_row(5, project="P1", subject="new", sample="x"),
        make_sheet_row(6, project="p1", subject="new", sample="y", age="51.9"),
        make_sheet_row(7, project="NA", sample="z", monocyte=""),
        make_sheet_row(
            8, project="p1", subject="u6", sample="s6", b_cell="111", cd8_t_cell="222"
        ),
    ]
    readings = [
        (1, "s0", "b_cell", 5),
        (2, "s0", "b_cell", None),
        (3, "s9", "B_cell", 7),
        (3, "s9", "B_cell", 7),
        (4, None, "B_cell", 7),
    ]
    columns = ["reading_id", "sample_id", "population", "count"]
    return tables | {
        "count_feed": [dict(zip(columns, reading)) for reading in readings]
    }


def make_long_decimal_tables() -> dict[str, list[dict]]:
    values = [
        "2.9999999999999999",
        "12.0000000000000001",
        "1e-400",
        "999999999999999.99",
    ]
    values += ["-0.99999999999999999", "1200e-2", "1000000000000000.01"]
    return {
        "sample_sheet": [
            make_sheet_row(i, b_cell=value) for i, value in enumerate(values, 1)
        ]
    }


def make_delivery_tables() -> dict[str, list[dict]]:
    """Build a placebo-controlled trial with recounts that revert to an earlier value, and four uploads."""
    arms = {"miraclib": "yes yes yes no", "Placebo": "yes no no no"}
    tables = make_store_tables(
        [
            make_sample_with_share(10, treatment=arm, response=x)
            for arm in arms
            for x in arms[arm].split()
        ]
    )
    tables["count_feed"] = [
        {"reading_id": key, "sample_id": "s0", "population": "b_cell", "count": count}
        | {"measured_at": START_TIME.replace(day=day)}
        for key, day, count in [
            (1, 1, 10),
            (2, 2, 7),
            (3, 2, 8),
            (3, 2, 8),
            (4, 3, 8),
            (5, 4, 10),
        ]
    ]
    header, first_row, *_ = TEN_SAMPLES_CSV.splitlines()
    reupload_lines = [
        f" {header}",
        first_row,
        first_row.replace(",50,", ",51,"),
        first_row.replace("s01", "s99"),
    ]
    contents = [TEN_SAMPLES_CSV, "\n".join(reupload_lines), header, None]
    uploads = [{"upload_id": key, "content": text} for key, text in enumerate(contents)]
    return tables | {"lab_uploads": uploads}


@dataclass(frozen=True)
class Case:
    query: str
    columns: str
    rows: list[tuple]
    where: str = "true"


B_CELL_FILTER = "population = 'b_cell'"
EXPECTED_INTEGER_PARTS = [
    (1, 2),
    (2, 12),
    (3, 0),
    (4, 10**15 - 1),
    (5, 0),
    (6, 12),
    (7, None),
]

# Mann-Whitney test of seven responder percentages vs. four others: U is 22 of 28, with ties of sizes 2, 3 and 2.
POOLED_P = erfc((22 - 14 - 0.5) / sqrt(2 * 28 / 12 * (12 - 36 / 110)))
# U is 7 of 10 in the first project, with one three-way tie, and 4 of 4 in the second.
STRATIFIED_Z = (2 / 8 + 2 / 5) / sqrt(10 / 12 * (8 - 24 / 42) / 64 + 4 / 12 * 5 / 25)


def test_recount_repeatability_when_count_doubles(spark, tmp_path):
    readings = [
        {"reading_id": key, "sample_id": "s", "population": "b_cell", "count": count}
        | {"measured_at": START_TIME}
        for key, count in [(1, 100), (2, 200), (2, 200)]
    ]
    actual_df = QUERIES["recount_repeatability"](
        spark, write_folder(tmp_path, count_feed=readings)
    )
    expected = ("b_cell", 1, 2, pytest.approx(100 * sqrt(expm1(log(2) ** 2 / 2))))
    assert tuple(actual_df.where(B_CELL_FILTER).first()) == expected
