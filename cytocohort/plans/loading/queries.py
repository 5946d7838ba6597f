"""Named queries for loading. Any writes go to a new location in the shared folder."""

from pyspark.sql import DataFrame, SparkSession

from cytocohort.functions.sql import literal
from cytocohort.operators.joins import lookup_join
from cytocohort.operators.rows import union_all
from cytocohort.plans.analysis.frames import denormalize_store
from cytocohort.plans.loading import normalize, sheet, uploads
from cytocohort.runtime.scratch import new_output_location
from cytocohort.schema import DAY, LABELS
from cytocohort.sources.deliveries import delivery_path, read_delivery
from cytocohort.sources.store import Store, clone_store, open_store


def required_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each uploaded file's header and report any missing required columns."""
    return uploads.validate_headers(read_delivery(spark, data_dir, "lab_uploads"))


def typed_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the staging table: all sheet rows cast to the store's types, with a `loadable` flag."""
    return sheet.parse_rows(read_delivery(spark, data_dir, "sample_sheet")).drop(
        "bad_columns"
    )


def unpivot_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unpivot the sheet's counts to long format, retaining the raw text to show unparseable values."""
    return sheet.unpivot_raw_counts(read_delivery(spark, data_dir, "sample_sheet"))


def projects_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the project dimension from the deduplicated sheet, with one ID per project code."""
    deduplicated = sheet.deduplicate_samples(
        read_delivery(spark, data_dir, "sample_sheet"), ("sample", "project")
    )
    return normalize.number_projects(deduplicated).withColumnRenamed(
        "project", "project_code"
    )


def patients_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the patient dimension, with an ID and the age and sex from each patient's first row."""
    columns = ("sample", *normalize.PATIENT_KEY, "age", "sex")
    deduplicated = sheet.deduplicate_samples(
        read_delivery(spark, data_dir, "sample_sheet"), columns
    )
    patients = normalize.number_patients(deduplicated)
    projects = normalize.number_projects(patients)
    return lookup_join(
        patients, projects, ["project"], spread_by="patient_id"
    ).selectExpr(
        "patient_id",
        "project_id",
        "project AS project_code",
        "subject AS subject_code",
        "age",
        "sex",
    )


def samples_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sheet's deduplicated samples with their labels and patient IDs."""
    numbered_samples = normalize.assign_sample_numbers(
        read_delivery(spark, data_dir, "sample_sheet")
    )
    return normalize.normalize(numbered_samples).samples
