"""Named queries for the standard analysis. `data_dir` can be any store location."""

from pyspark.sql import DataFrame, SparkSession

from cytocohort.plans.analysis import cube, frames, overview, response
from cytocohort.plans.analysis.cohorts import RESPONSE
from cytocohort.plans.analysis.frames import get_cohort_samples, get_wide_samples
from cytocohort.schema import DAY, LABELS, SHEET_COLUMNS
from cytocohort.sources.store import open_store

_LONG_COLUMNS = (
    "project",
    "subject",
    "age",
    "sex",
    "sample",
    *LABELS,
    DAY,
    "population",
    "count",
)


def analysis_frame(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all cell counts in long format, with sample and patient metadata."""
    return frames.get_long_counts(open_store(spark, data_dir)).select(*_LONG_COLUMNS)


def reconstruct_wide(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the store in sample sheet format, with nulls for missing counts."""
    return get_wide_samples(open_store(spark, data_dir)).select(*SHEET_COLUMNS)


def sample_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the total cell count for each sample."""
    return get_wide_samples(open_store(spark, data_dir)).select("sample", "total_count")


def relative_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each population's percentage per sample, with sample and patient metadata."""
    store = open_store(spark, data_dir)
    return frames.summarize_frequencies(
        get_wide_samples(store), frames.METADATA_COLUMNS, store.panel
    )


def response_cohort(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the frequencies used in the responder comparison, with normalized labels."""
    store = open_store(spark, data_dir)
    return frames.summarize_frequencies(
        get_cohort_samples(store, RESPONSE), frames.METADATA_COLUMNS, store.panel
    )


def response_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare responders with non-responders using means, medians and FDR-adjusted rank tests."""
    return response.compare_arms(
        get_cohort_samples(open_store(spark, data_dir), RESPONSE)
    )


def boxplot_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the quartiles and whiskers for the responder box plots."""
    return response.compute_box_plots(
        get_cohort_samples(open_store(spark, data_dir), RESPONSE)
    )


def share_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the outlier samples beyond the box plot whiskers, for lab review."""
    return response.find_outliers(
        get_cohort_samples(open_store(spark, data_dir), RESPONSE)
    )


def response_chart_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return dashboard chart data: mean percentage per arm and the sample-level response rate."""
    samples = get_cohort_samples(open_store(spark, data_dir), RESPONSE)
    return response.build_chart_data(response.compute_arm_means(samples))


def project_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return patient, sample, responder and cell totals per project."""
    return overview.project_totals(open_store(spark, data_dir))


def cohort_attrition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the samples and patients remaining after each criterion of the standard cohorts."""
    return overview.compute_attrition(get_wide_samples(open_store(spark, data_dir)))


def cohort_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return day-0 mean counts (the headline metric) for every cohort, with all subtotals."""
    return cube.baseline_cube(get_wide_samples(open_store(spark, data_dir)))


def approx_share_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate percentage quantiles for every cohort in a single pass, for store-wide box plots."""
    return overview.estimate_share_quantiles(
        get_wide_samples(open_store(spark, data_dir))
    )
