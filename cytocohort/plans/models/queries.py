"""Named queries for the models. Queries that save a model write to a new output location."""

from pyspark.sql import DataFrame, SparkSession

from cytocohort.plans.analysis.cohorts import PRETREATMENT, RESPONSE
from cytocohort.plans.analysis.frames import get_cohort_samples
from cytocohort.plans.models import abundance, jobs, mixed, prediction
from cytocohort.runtime.scratch import new_output_location, releasing
from cytocohort.sources.store import open_store


def mixed_effects_response(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate response effects on population frequencies, accounting for repeated measures."""
    return mixed.response_effects(
        get_cohort_samples(open_store(spark, data_dir), RESPONSE)
    )


def differential_abundance_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test the raw counts for a response effect, with random patient and project effects."""
    return abundance.abundance_tests(
        get_cohort_samples(open_store(spark, data_dir), RESPONSE)
    )


def project_effect_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate and remove project batch effects, returning raw and adjusted mean frequencies."""
    published = jobs.remove_project_effects(
        spark, data_dir, new_output_location(spark, "project-effects")
    )
    return published.read("effects").selectExpr(
        "project",
        "population",
        "n_samples",
        "mean_pct",
        "mean_pct - effect AS adjusted_mean_pct",
    )


def response_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save a response classifier on baseline frequencies, and score held-out patients."""
    return jobs.train_classifier(
        spark, data_dir, new_output_location(spark, "classifier")
    )


@releasing()
def response_feature_selection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the one to three populations whose baseline frequencies best predict response."""
    samples = get_cohort_samples(open_store(spark, data_dir), PRETREATMENT)
    return prediction.select_features(prediction.build_labelled_examples(samples))


@releasing()
def response_cross_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross-validate the response model to check whether it generalizes to unseen projects."""
    samples = get_cohort_samples(open_store(spark, data_dir), PRETREATMENT)
    return prediction.cross_validate_by_project(
        prediction.build_labelled_examples(samples)
    )


def immune_profile_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster samples into four immune profiles by population frequency and save the centroids."""
    return jobs.cluster_profiles(
        spark, data_dir, new_output_location(spark, "profiles")
    )


def composition_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run PCA on sample composition, save the scores and return the loadings."""
    return jobs.find_components(
        spark, data_dir, new_output_location(spark, "components")
    ).read("loadings")
