"""Tests for combined updates and panel extension, using hand-computed expected rows."""

from datetime import timedelta

import pytest
from cytocohort.errors import CytocohortError
from cytocohort.plans.analysis.cohorts import Study
from cytocohort.schema import POPULATIONS
from tests.datasets import START_TIME, make_sheet_row, make_store_tables, write_folder

DEFAULT_COUNTS = [10, 20, 30, 15, 25]
EXTENDED_PANEL = (*POPULATIONS, "t_reg", "dendritic")


def make_reading(
    reading_id: int, sample_id: str, population: str, count: int | None, hour: int = 0
) -> dict:
    fields = {
        "reading_id": reading_id,
        "sample_id": sample_id,
        "population": population,
        "count": count,
    }
    return fields | {
        "measured_at": START_TIME + timedelta(hours=hour),
        "received_at": START_TIME,
    }


# Patient i is subject u<i> and has sample s<i>. Patients 0 and 1 are in p1, and patient 2 in p2.
INITIAL_STORE_TABLES = make_store_tables(
    [{"counts": DEFAULT_COUNTS, "project_id": project_id} for project_id in (1, 1, 2)]
)
UPDATE_TABLES = {
    "sample_sheet": [
        make_sheet_row(
            1, project="p1", subject="u0", sample="s0", b_cell="11", nk_cell="16"
        ),
        make_sheet_row(2, project="p1", subject="u1", sample="of withdrawn patient"),
        make_sheet_row(3, project="p2", subject="new", sample="of closed project"),
        make_sheet_row(4, project="p3", subject="new", sample="added"),
        make_sheet_row(5, project="p3", subject="new", sample="added and withdrawn"),
        make_sheet_row(6, project="p3", subject="new", sample="added", b_cell="77"),
    ],
    "count_feed": [
        make_reading(1, "s0", "b_cell", 12, hour=2),
        make_reading(2, "s0", "b_cell", 13, hour=1),
        make_reading(3, "added", "monocyte", 125),
        make_reading(4, "unknown", "b_cell", 1),
        make_reading(5, "s0", "nk_cell", None),
    ],
    "withdrawals": [
        {"request_id": 1, "patient_id": 1},
        {"request_id": 2, "project_id": 2},
        {"request_id": 3, "sample_id": "added and withdrawn"},
        # These IDs are assigned to the new project and its patient from the sample sheet.
        {"request_id": 4, "project_id": 3, "patient_id": 4},
    ],
}


def get_input_paths(input_dir: str) -> list[str]:
    return [f"{input_dir}/{name}.parquet" for name in UPDATE_TABLES]


def stop(*_) -> None:
    raise InterruptedError


@pytest.mark.parametrize(
    "names", [[], ["t_reg", "t_reg"], ["age"], ["count"], ["t reg"], ["T"]]
)
def test_rejects_invalid_population_column_names(names):
    with pytest.raises(CytocohortError):
        Study(populations=names)
