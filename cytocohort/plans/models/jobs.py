"""Jobs that fit models to a store, publish them and produce per-sample results."""

import logging

import numpy as np
from pyspark.sql import DataFrame, SparkSession

from cytocohort.operators.rows import create_local_df
from cytocohort.plans.analysis import frames
from cytocohort.plans.analysis.cohorts import PRETREATMENT
from cytocohort.plans.models import clustering, composition, prediction, project_effects
from cytocohort.plans.models.logistic import LogisticModel
from cytocohort.runtime.scratch import materialize, releasing
from cytocohort.schema import POPULATIONS
from cytocohort.sources.store import open_store
from cytocohort.sources.versions import (
    Version,
    get_current_version,
    next_version,
    publish_tables,
)

log = logging.getLogger(__name__)

N_IMMUNE_PROFILES = 4

_POPULATION_COLUMNS_DDL = ", ".join(f"{name} double" for name in POPULATIONS)


def train_classifier(spark: SparkSession, store: str, output: str) -> DataFrame:
    """Train and publish a response `model` and `auc` per split; return the saved model's scores."""
    samples = frames.get_cohort_samples(open_store(spark, store), PRETREATMENT)
    examples = prediction.build_labelled_examples(samples)
    model = prediction.train(examples)
    model_df = create_local_df(
        spark,
        f"intercept double, {_POPULATION_COLUMNS_DDL}, log_likelihood double",
        [(model.intercept, *model.weights, model.log_likelihood)] if model else [],
    )
    with next_version(get_current_version(spark, output)) as new_version:
        new_version.write("model", model_df)
        predictions = prediction.scores(examples, read_classifier(new_version))
        auc_by_split = dict(
            new_version.write(
                "auc", prediction.roc_auc(predictions, "split", "score")
            ).collect()
        )
    log.info(
        "Published a classifier with a test AUC of %s at %s",
        auc_by_split.get("test"),
        output,
    )
    return predictions


def read_classifier(version: Version) -> LogisticModel | None:
    """Load the model saved by `train_classifier`, or None if its training data lacked an arm."""
    row = version.read("model").first()
    if row is None:
        return None
    return LogisticModel(
        row.intercept, tuple(row[name] for name in POPULATIONS), row.log_likelihood
    )


def cluster_profiles(
    spark: SparkSession, store: str, output: str, profiles: int = N_IMMUNE_PROFILES
) -> DataFrame:
    """Fit immune profiles, publish their `centres` and sizes, and return cluster assignments."""
    points = materialize(_build_profile_features(spark, store))
    centres = clustering.fit_centroids(points, profiles)
    assignments = clustering.assign(points, centres)
    cluster_sizes = dict(assignments.groupBy("cluster").count().collect())
    rows = (
        (index, cluster_sizes.get(index, 0), *centre)
        for index, centre in enumerate(centres)
    )
    schema = f"cluster int, n_samples bigint, {_POPULATION_COLUMNS_DDL}"
    publish_tables(spark, output, centres=create_local_df(spark, schema, rows))
    return assignments.select("sample", "cluster", "distance")


def assign_profiles(
    spark: SparkSession, profiles: str, store: str, output: str
) -> DataFrame:
    """Assign a store's samples to previously saved immune profiles, and publish `assignments`."""
    centres = read_centroids(get_current_version(spark, profiles))
    assignments = clustering.assign(
        _build_profile_features(spark, store), centres
    ).drop(*POPULATIONS)
    return publish_tables(spark, output, assignments=assignments).read("assignments")


def _build_profile_features(spark: SparkSession, store: str) -> DataFrame:
    wide_samples = frames.filter_complete_samples(
        frames.get_wide_samples(open_store(spark, store))
    )
    return frames.counts_to_percentages(wide_samples, "sample")


def read_centroids(version: Version) -> np.ndarray:
    """Load the centres saved by `cluster_profiles`, ordered by cluster index."""
    centres = version.read("centres").orderBy("cluster").select(*POPULATIONS)
    return np.array(centres.collect(), float).reshape(-1, len(POPULATIONS))


@releasing()
def find_components(spark: SparkSession, store: str, output: str) -> Version:
    """Fit PCA and publish its `loadings` and each sample's `scores` on the first two components."""
    vectors = materialize(
        composition.compute_centred_log_ratios(
            frames.get_wide_samples(open_store(spark, store))
        )
    )
    pca = composition.fit_pca(vectors)
    return publish_tables(
        spark,
        output,
        loadings=composition.build_loadings_table(spark, pca),
        scores=composition.compute_component_scores(vectors, pca),
    )


@releasing()
def remove_project_effects(spark: SparkSession, store: str, output: str) -> Version:
    """Publish the projects' batch `effects`, and the `adjusted_shares` of all samples."""
    wide_samples = frames.normalize_labels(
        frames.get_wide_samples(open_store(spark, store))
    )
    required_cols = (
        "sample",
        "project",
        "condition",
        "sample_type",
        *POPULATIONS,
        "total_count",
    )
    samples = materialize(wide_samples.select(*required_cols))
    with next_version(get_current_version(spark, output)) as new_version:
        effects = new_version.write(
            "effects", project_effects.fit_project_effects(samples)
        )
        new_version.write(
            "adjusted_shares", project_effects.adjusted_shares(samples, effects)
        )
    return new_version
