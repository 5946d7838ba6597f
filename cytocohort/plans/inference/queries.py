"""Named queries for additional statistical tests and effect sizes."""

from pyspark.sql import DataFrame, SparkSession

from cytocohort.plans.analysis.cohorts import ARMS, PRETREATMENT, RESPONSE, Cohort
from cytocohort.plans.analysis.frames import (
    get_cohort_samples,
    enrich_samples,
    normalize_labels,
    get_wide_samples,
)
from cytocohort.plans.inference import (
    bootstrap,
    comparisons,
    ranking,
    response_rates,
    shift,
)
from cytocohort.schema import DAY
from cytocohort.sources.store import open_store


def cohort_screen(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare responders with non-responders for every condition, treatment and sample type."""
    cohort = Cohort("with_response", {"response": list(ARMS)})
    samples = get_cohort_samples(open_store(spark, data_dir), cohort)
    return comparisons.compare_within_groups(
        samples, ["condition", "treatment", "sample_type"]
    )


def project_visit_tests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare response arms per project and day, using exact tests for small groups."""
    samples = get_cohort_samples(open_store(spark, data_dir), RESPONSE)
    return comparisons.compare_within_groups(samples, ["project", DAY])


def patient_level_tests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare response arms using one value per patient to avoid pseudoreplication across visits."""
    return comparisons.compare_patients(
        get_cohort_samples(open_store(spark, data_dir), RESPONSE)
    )


def stratified_rank_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run van Elteren's stratified rank test to control for confounding by project."""
    samples = get_cohort_samples(open_store(spark, data_dir), RESPONSE)
    return comparisons.compare_across_projects(samples)


def population_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute rank correlations between population shares in each arm."""
    return ranking.compute_rank_correlations(
        get_cohort_samples(open_store(spark, data_dir), RESPONSE)
    )


def healthy_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Express each patient sample's shares as percentiles of the healthy donor distribution."""
    return ranking.compute_donor_percentiles(
        normalize_labels(get_wide_samples(open_store(spark, data_dir)))
    )


def response_cutoffs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate each population as a univariate baseline marker of response and find its best cutoff."""
    return ranking.find_best_cutoffs(
        get_cohort_samples(open_store(spark, data_dir), PRETREATMENT)
    )


def median_shift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the rank test's effect size: the Hodges-Lehmann shift, responders minus non-responders."""
    return shift.median_differences(
        get_cohort_samples(open_store(spark, data_dir), RESPONSE)
    )


def bootstrap_mean_difference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bootstrap a 95% CI for the difference in mean share, resampling patients rather than samples."""
    samples = get_cohort_samples(open_store(spark, data_dir), RESPONSE)
    return bootstrap.compute_mean_difference_intervals(samples)


def treatment_response_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each treatment's response rate and test it against placebo, stratified by project."""
    return response_rates.compare_response_rates_to_placebo(
        enrich_samples(open_store(spark, data_dir))
    )
