"""Named queries for data quality."""

from pyspark.sql import DataFrame, SparkSession

from cytocohort.plans.analysis.frames import get_wide_samples
from cytocohort.plans.loading.normalize import normalize, assign_sample_numbers
from cytocohort.plans.quality import (
    identities,
    incoming,
    labels,
    measurements,
)
from cytocohort.runtime.scratch import new_output_location
from cytocohort.sources.deliveries import delivery_path, read_delivery
from cytocohort.sources.store import open_store


def _read_sample_sheet(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_delivery(spark, data_dir, "sample_sheet")


def _read_count_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_delivery(spark, data_dir, "count_feed")


def not_null_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count missing values in the required columns of the sheet and the feed."""
    return incoming.count_missing_values(
        _read_sample_sheet(spark, data_dir), _read_count_feed(spark, data_dir)
    )


def unique_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate keys in the sheet and feed, distinguishing exact duplicates from conflicts."""
    return incoming.find_duplicate_keys(
        _read_sample_sheet(spark, data_dir), _read_count_feed(spark, data_dir)
    )


def domain_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find populations in the feed that aren't among the five allowed values."""
    return incoming.find_unknown_populations(_read_count_feed(spark, data_dir))


def approx_distinct_subjects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the sheet's distinct subject and sample counts, per project and overall."""
    return incoming.estimate_delivery_size(_read_sample_sheet(spark, data_dir))


def key_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each sheet row's project and subject to store IDs, and flag unmatched rows."""
    store = open_store(spark, data_dir)
    return identities.resolve_codes(
        _read_sample_sheet(spark, data_dir), store.projects, store.patients
    )


def patient_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find patients with conflicting age or sex values. A load keeps the first row's values."""
    return identities.find_conflicting_patients(_read_sample_sheet(spark, data_dir))


def subject_linkage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group subjects that share barcodes to detect patients enrolled or labelled twice."""
    return identities.link_subjects(_read_sample_sheet(spark, data_dir))


def label_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """List all label variants and flag those excluded from a cohort by untrimmed whitespace."""
    return labels.find_label_variants(open_store(spark, data_dir))


def suspect_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    """List stored samples whose counts are incomplete, negative, low, rounded or duplicated."""
    samples = get_wide_samples(open_store(spark, data_dir), uncounted_too=True)
    return measurements.find_implausible_samples(samples)


def recount_repeatability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure instrument repeatability across replicate counts of the same sample."""
    return measurements.compute_repeatability(_read_count_feed(spark, data_dir))
