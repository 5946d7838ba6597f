"""Named queries for longitudinal analyses."""

from pyspark.sql import DataFrame, SparkSession

from cytocohort.plans.analysis.cohorts import RESPONSE
from cytocohort.plans.analysis.frames import (
    get_cohort_samples,
    normalize_labels,
    get_wide_samples,
)
from cytocohort.plans.longitudinal import follow_up, visits
from cytocohort.sources.store import open_store


def change_from_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the change in share from day 0 to each later visit, per patient and population."""
    return visits.compute_baseline_changes(
        normalize_labels(get_wide_samples(open_store(spark, data_dir)))
    )


def patient_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a linear trend in share over the study, per patient and population."""
    return visits.fit_linear_trends(
        normalize_labels(get_wide_samples(open_store(spark, data_dir)))
    )


def sample_type_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure agreement between PBMC and whole-blood samples from the same patient and day."""
    return visits.compute_sample_type_agreement(
        normalize_labels(get_wide_samples(open_store(spark, data_dir)))
    )


def response_trajectory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each population's share by arm and study day."""
    return visits.compute_arm_trajectories(
        get_cohort_samples(open_store(spark, data_dir), RESPONSE)
    )


def paired_visit_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test within-patient changes in share from baseline for each arm and follow-up day."""
    return visits.run_paired_tests(
        get_cohort_samples(open_store(spark, data_dir), RESPONSE)
    )


def visit_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count enrolled patients seen and still in follow-up, per project and day."""
    return follow_up.compute_retention(open_store(spark, data_dir))


def arm_switchers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find patients who count in both arms because their samples have both response values."""
    return follow_up.find_response_switches(open_store(spark, data_dir))
