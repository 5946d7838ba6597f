"""Normalize deduplicated sheet rows into the store's four tables.

IDs are assigned from 1 in code-point order of the natural keys, so the output is deterministic for
a given sheet.
"""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame

from cytocohort.functions.sql import array_of
from cytocohort.operators.joins import lookup_join
from cytocohort.operators.numbering import number_rows, number_sorted_rows
from cytocohort.operators.packing import ColumnPacker
from cytocohort.operators.rows import first_per_key
from cytocohort.plans.loading.sheet import deduplicate_and_sort_samples
from cytocohort.runtime.session import run_concurrently
from cytocohort.schema import DAY, LABELS, POPULATIONS
from cytocohort.sources.store import Store

# A subject code identifies a patient only within its project.
PATIENT_KEY = ("project", "subject")
PATIENT_COLUMNS = ("patient_id", "project_id", "subject AS subject_code", "age", "sex")
SAMPLE_COLUMNS = ("sample AS sample_id", "patient_id", *LABELS, DAY)


def assign_sample_numbers(sheet: DataFrame) -> DataFrame:
    """Deduplicate the sheet, assign `sample_no` and materialize the result for reuse across tables."""
    return number_sorted_rows(deduplicate_and_sort_samples(sheet), "sample_no")


def deduplicate_patients(kept: DataFrame) -> DataFrame:
    """Deduplicate by project and subject, taking age and sex from the first row even if null."""
    rows = kept.select(*PATIENT_KEY, "age", "sex", "line_no")
    return first_per_key(rows, PATIENT_KEY, "line_no").drop("line_no", "n_rows")


def number_patients(kept: DataFrame) -> DataFrame:
    """Assign a `patient_id` to each distinct patient in the deduplicated sheet rows."""
    return number_rows(deduplicate_patients(kept), PATIENT_KEY, "patient_id")


def number_projects(rows: DataFrame, first_id: int = 1) -> DataFrame:
    """Assign a `project_id` to each distinct `project`."""
    return number_rows(
        rows.select("project").distinct(), ["project"], "project_id", first_id
    )


def build_sample_rows(kept: DataFrame, patients: DataFrame) -> DataFrame:
    """Build `samples` from deduplicated sheet rows, looking up `patient_id` by `PATIENT_KEY`."""
    packer = ColumnPacker(LABELS, [DAY])
    patient_ids = patients.select(*PATIENT_KEY, "patient_id")
    samples = lookup_join(
        packer.pack(kept), patient_ids, PATIENT_KEY, spread_by="sample"
    )
    return packer.unpack(samples).selectExpr(*SAMPLE_COLUMNS)


def build_cell_count_rows(
    numbered_samples: DataFrame,
    first_id: int = 1,
    passthrough_columns: Sequence[str] = (),
    panel: Sequence[str] = POPULATIONS,
) -> DataFrame:
    """Build one `cell_counts` row per sample and population, retaining `passthrough_columns`.

    IDs are derived from `sample_no` to avoid sorting or shuffling the largest table.
    """
    populations = sorted(panel)
    explode_expr = f"posexplode(array({', '.join(populations)})) AS (position, count)"
    return numbered_samples.selectExpr("*", explode_expr).selectExpr(
        f"{first_id} + (sample_no - 1) * {len(populations)} + position AS cell_count_id",
        "sample AS sample_id",
        f"{array_of(populations)}[position] AS population",
        "count",
        *passthrough_columns,
    )


def normalize(numbered_samples: DataFrame) -> Store:
    """Build a normalized store containing exactly the given samples."""
    projects, patients = run_concurrently(
        numbered_samples.sparkSession,
        {
            "projects": partial(number_projects, numbered_samples),
            "patients": partial(number_patients, numbered_samples),
        },
    ).values()
    enriched_patients = lookup_join(
        patients, projects, ["project"], spread_by="patient_id"
    )
    return Store(
        projects=projects.selectExpr("project_id", "project AS project_code"),
        patients=enriched_patients.selectExpr(*PATIENT_COLUMNS),
        samples=build_sample_rows(numbered_samples, patients),
        cell_counts=build_cell_count_rows(numbered_samples),
    )
