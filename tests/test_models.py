"""Tests for the models against dense reference fits and known effects in simulated trials."""

from itertools import combinations

import numpy as np
import pandas as pd
import pytest

from cytocohort.catalog import load_sql
from cytocohort.errors import ModelFitError
from cytocohort.plans.analysis.frames import normalize_labels, get_wide_samples
from cytocohort.plans.models import (
    abundance,
    clustering,
    jobs,
    project_effects,
    queries,
)
from cytocohort.plans.models.mixed import ESTIMATES
from cytocohort.plans.models.project_effects import fit_project_effects
from cytocohort.schema import DAY, POPULATIONS
from cytocohort.sources.store import open_store
from cytocohort.sources.versions import get_current_version
from tests.datasets import make_store_tables, write_folder
from tests.support import (
    LARGE_DATA_SETTINGS,
    assert_same_rows,
    collect_dicts,
    run_sql,
    settings,
    collect_sorted_tuples,
)

SHARE_COLUMNS = list(POPULATIONS)


@pytest.fixture(params=["trial", "awkward"])
def filled_dir(request) -> str:
    return request.getfixturevalue(f"{request.param}_dir")


def write_store_folder(path, samples: list[dict]) -> str:
    return write_folder(path, **make_store_tables(samples))


def load_stored_shares(data_dir: str, predicate: str = "true") -> pd.DataFrame:
    statement = f"FROM ({load_sql('described_counts')}) WHERE percentage IS NOT NULL AND {predicate}"
    return pd.DataFrame(run_sql(data_dir, statement))


def load_complete_samples(data_dir: str, predicate: str = "true") -> pd.DataFrame:
    """Return shares in wide format, one row per sample with five non-negative counts."""
    shares = load_stored_shares(data_dir, f"count >= 0 AND {predicate}")
    keys = ["sample", "patient_id", "project_id", "arm"]
    wide_df = shares.pivot(
        index=keys, columns="population", values="percentage"
    ).dropna()
    return wide_df.reset_index().assign(label=lambda df: (df.arm == "yes").astype(int))


def load_baseline_examples(data_dir: str) -> pd.DataFrame:
    return load_complete_samples(data_dir, f"in_response AND {DAY} = 0")


def with_intercept(df: pd.DataFrame, columns) -> np.ndarray:
    return np.column_stack([np.ones(len(df)), df[list(columns)].to_numpy(float)])


def fit_reference_logistic(df: pd.DataFrame, features, penalty: float) -> np.ndarray:
    x = with_intercept(df, features)
    ridge = np.diag([0] + [penalty] * len(features))
    beta = np.zeros(x.shape[1])
    for _ in range(50):
        p = 1 / (1 + np.exp(-x @ beta))
        gradient = x.T @ (df.label - p) - ridge @ beta
        beta += np.linalg.solve((x.T * p * (1 - p)) @ x + ridge, gradient)
    return beta


def log_losses(labels, log_odds) -> np.ndarray:
    return np.logaddexp(0, np.where(labels, -log_odds, log_odds))


def pairwise_auc(labels, scores) -> float:
    labels = np.asarray(labels)
    scores = np.asarray(scores)
    return (
        np.sign(np.subtract.outer(scores[labels == 1], scores[labels == 0])).mean() + 1
    ) / 2


def test_mixed_model_maximizes_dense_likelihood(spark, filled_dir):
    cohort_df = load_stored_shares(filled_dir, "in_response").assign(
        yes=lambda df: df.arm == "yes"
    )
    for fit in queries.mixed_effects_response(spark, filled_dir).collect():
        df = cohort_df[cohort_df.population == fit.population]
        x = with_intercept(df, ["yes", DAY])
        y = df.percentage.to_numpy()
        same_patient = np.equal.outer(*[df.patient_id.to_numpy()] * 2)
        covariance = (
            fit.patient_variance * same_patient + fit.residual_variance * np.eye(len(y))
        )
        precision = np.linalg.inv(covariance)
        beta_covariance = np.linalg.inv(x.T @ precision @ x)
        beta = beta_covariance @ x.T @ precision @ y
        weighted_resid = precision @ (y - x @ beta)

        assert (fit.n_samples, fit.n_patients) == (len(df), df.patient_id.nunique())
        assert [fit.intercept, fit.response_effect, fit.day_effect] == pytest.approx(
            beta
        )
        assert fit.response_se == pytest.approx(np.sqrt(beta_covariance[1, 1]))
        # At the MLE, each variance component satisfies its score equation unless clamped to 0.
        assert weighted_resid @ weighted_resid == pytest.approx(np.trace(precision))
        observed = weighted_resid @ same_patient @ weighted_resid
        expected = (precision * same_patient).sum()
        assert (
            observed == pytest.approx(expected)
            if fit.patient_variance
            else observed < expected
        )


@pytest.mark.parametrize(
    "visits",
    [
        pytest.param(
            [(1, 0, 10), (1, 0, 12), (2, 7, 15), (2, 7, 19)], id="day follows response"
        ),
        pytest.param([(1, 0, 10), (2, 7, 12), (3, 7, 15), (4, 0, 19)], id="no repeats"),
        pytest.param(
            [(1, 0, 10), (1, 7, 17), (2, 0, 30), (2, 3, 33)], id="perfect fit"
        ),
        pytest.param([(1, 0, 10), (1, 7, 17), (1, 9, 11)], id="one arm"),
    ],
)
def test_mixed_model_returns_nulls_for_degenerate_data(spark, tmp_path, visits):
    arms = ["no", "yes"]
    samples = [
        {
            "patient_id": p,
            "response": arms[p % 2],
            DAY: day,
            "counts": [b, 67 - b, 7, 13, 13],
        }
        for p, day, b in visits
    ]
    fits_df = queries.mixed_effects_response(
        spark, write_store_folder(tmp_path, samples)
    )
    assert (
        collect_sorted_tuples(fits_df, "n_samples", *ESTIMATES)
        == [(len(visits), *[None] * 6)] * 5
    )


def test_abundance_model_recovers_simulated_effects(spark, tmp_path):
    # Only b_cell has a simulated response effect. Projects high in cd8_t_cell also enrol more
    # responders, so a model that ignores this confounding would report a spurious effect.
    rng = np.random.default_rng(6)
    samples = []
    for project in range(40):
        batch_effects = rng.normal(0, 0.3, 2)
        for patient in range(project * 30, project * 30 + 30):
            is_responder = rng.random() < (0.75 if batch_effects[1] > 0 else 0.25)
            odds = np.exp(
                -2.5 + batch_effects + rng.normal(0, 0.2, 2) + [0.25 * is_responder, 0]
            )
            for total in rng.integers(500, 200_000, 3):
                probabilities = rng.beta(499 * odds / (1 + odds), 499 / (1 + odds))
                b, cd8 = rng.binomial(total, probabilities)
                ids = {"project_id": project, "patient_id": patient}
                counts = [b, cd8, total - b - cd8, 0, 0]
                samples.append(
                    {
                        **ids,
                        "response": "yes" if is_responder else "no",
                        "counts": counts,
                    }
                )
    fits_df = queries.differential_abundance_model(
        spark, write_store_folder(tmp_path, samples)
    )
    fits = {row.population: row for row in fits_df.collect()}

    for name, effect in (("b_cell", 0.25), ("cd8_t_cell", 0)):
        assert fits[name].converged
        assert (fits[name].n_samples, fits[name].n_patients, fits[name].n_projects) == (
            3600,
            1200,
            40,
        )
        assert 0.012 < fits[name].standard_error < 0.018
        assert fits[name].log_odds_ratio == pytest.approx(
            effect, abs=3 * fits[name].standard_error
        )
        assert fits[name].overdispersion == pytest.approx(1 / 500, rel=0.15)
        assert fits[name].patient_variance == pytest.approx(0.2**2, rel=0.2)
        assert fits[name].project_variance == pytest.approx(0.3**2, rel=0.6)
        assert fits[name].significant_0_05 == bool(effect)
    assert (fits["nk_cell"].p_value, fits["nk_cell"].significant_0_05) == (None, False)


def test_abundance_model_converges_on_dirty_data(spark, filled_dir):
    fits = queries.differential_abundance_model(spark, filled_dir).collect()
    assert [fit.converged and 0 <= fit.p_value <= 1 for fit in fits] == [True] * 5


def fit_reference_project_effects(shares: pd.DataFrame) -> dict[tuple, float]:
    effects = {}
    for population, df in shares.groupby("population"):
        projects = pd.get_dummies(df.project, dtype=float)
        strata = pd.get_dummies(
            (df.condition + "/" + df.sample_type).str.lower(), dtype=float
        )
        design = np.hstack([projects, strata])
        ridge = np.eye(projects.shape[1], design.shape[1])
        target = np.append(df.percentage, np.zeros(len(ridge)))
        solution = np.linalg.lstsq(np.vstack([design, ridge]), target)[0]
        effects |= {
            (name, population): value for name, value in zip(projects, solution)
        }
    return effects


def test_project_effects_match_penalized_least_squares(spark, filled_dir, tmp_path):
    shares = load_stored_shares(filled_dir)
    effects = fit_reference_project_effects(shares)
    keys = ["project", "population"]
    shares["adjusted_pct"] = shares.percentage - pd.MultiIndex.from_frame(
        shares[keys]
    ).map(effects)
    means_df = shares.groupby(keys, as_index=False).agg(
        n_samples=("sample", "size"),
        mean_pct=("percentage", "mean"),
        adjusted_mean_pct=("adjusted_pct", "mean"),
    )
    actual = collect_dicts(queries.project_effect_fit(spark, filled_dir))
    assert_same_rows(actual, means_df.to_dict("records"))
    adjusted_df = jobs.remove_project_effects(spark, filled_dir, str(tmp_path)).read(
        "adjusted_shares"
    )
    assert_same_rows(
        collect_dicts(adjusted_df), shares[adjusted_df.columns].to_dict("records")
    )


def test_project_effects_with_unbalanced_strata(spark, tmp_path):
    samples = [
        {
            "project_id": i % 3,
            "condition": f"c{i % 4 // 3}",
            "counts": [i * i, 50, 7, 8, 9],
        }
        for i in range(11)
    ]
    folder = write_store_folder(tmp_path, samples)
    wide_df = normalize_labels(get_wide_samples(open_store(spark, folder)))
    effects_df = fit_project_effects(wide_df)
    actual = {(row.project, row.population): row.effect for row in effects_df.collect()}
    assert actual == pytest.approx(
        fit_reference_project_effects(load_stored_shares(folder))
    )


def test_classifier_scores_and_saved_auc_match_reference(spark, filled_dir, tmp_path):
    df = load_baseline_examples(filled_dir)
    df["split"] = np.where(df.patient_id % 5 == 0, "test", "train")
    beta = fit_reference_logistic(df[df.split == "train"], SHARE_COLUMNS, penalty=1)
    df["score"] = 1 / (1 + np.exp(-with_intercept(df, SHARE_COLUMNS) @ beta))

    scored_df = jobs.train_classifier(spark, filled_dir, str(tmp_path))
    assert_same_rows(collect_dicts(scored_df), df[scored_df.columns].to_dict("records"))
    auc_by_split = dict(get_current_version(spark, str(tmp_path)).read("auc").collect())
    test_df = df[df.split == "test"]
    assert auc_by_split["test"] == pytest.approx(
        pairwise_auc(test_df.label, test_df.score)
    )


def test_classifier_learns_simulated_marker_without_label_leakage(spark, tmp_path):
    rng = np.random.default_rng(7)
    counts = [
        rng.integers(100, 200, 5) + [60 * (i % 2), 0, 0, 0, 0] for i in range(600)
    ]

    def fit_and_score(name: str, label_fn) -> pd.DataFrame:
        samples = [
            {"response": ["no", "yes"][label_fn(i)], "counts": c}
            for i, c in enumerate(counts)
        ]
        scored_df = queries.response_classifier(
            spark, write_store_folder(tmp_path / name, samples)
        )
        return pd.DataFrame(collect_dicts(scored_df.orderBy("sample")))

    original_df = fit_and_score("honest", lambda i: i % 2)
    test_df = original_df[original_df.split == "test"]
    assert pairwise_auc(test_df.label, test_df.score) > 0.8
    assert list(
        fit_and_score("flipped", lambda i: (i + (i % 5 == 0)) % 2).score
    ) == list(original_df.score)


def test_feature_selection_minimizes_bic(spark, filled_dir):
    df = load_baseline_examples(filled_dir)
    expected = []
    for features in (
        s for size in (1, 2, 3) for s in combinations(sorted(POPULATIONS), size)
    ):
        log_odds = with_intercept(df, features) @ fit_reference_logistic(
            df, features, penalty=0
        )
        log_likelihood = -log_losses(df.label, log_odds).sum()
        bic = (len(features) + 1) * np.log(len(df)) - 2 * log_likelihood
        expected.append((",".join(features), len(df), log_likelihood, bic))
    min_bic = min(row[3] for row in expected)
    actual = collect_sorted_tuples(
        queries.response_feature_selection(spark, filled_dir)
    )
    assert actual == [
        pytest.approx((*row, bool(row[3] == min_bic))) for row in sorted(expected)
    ]


def test_feature_selection_with_perfect_separation_and_constant_features(
    spark, tmp_path
):
    samples = [
        {"response": "yes" if b > 500 else "no", "counts": [b, 1000 - b, 7, 7, 7]}
        for b in (100, 300, 500, 501, 700, 900)
    ]
    fits = queries.response_feature_selection(
        spark, write_store_folder(tmp_path, samples)
    ).collect()
    for fit in fits:
        is_separable = "b_cell" in fit.features or "cd8" in fit.features
        assert fit.log_likelihood == pytest.approx(
            0 if is_separable else 6 * np.log(0.5), abs=1e-4
        )
    assert [fit.features for fit in fits if fit.selected] == ["b_cell"]


def test_cross_validation_matches_reference(spark, filled_dir):
    df = load_baseline_examples(filled_dir)
    expected = []
    for fold in range(5):
        train_df = df[df.project_id % 5 != fold]
        test_df = df[df.project_id % 5 == fold]
        log_odds = with_intercept(test_df, SHARE_COLUMNS) @ fit_reference_logistic(
            train_df, SHARE_COLUMNS, penalty=1
        )
        auc = (
            pairwise_auc(test_df.label, log_odds)
            if test_df.label.nunique() == 2
            else None
        )
        loss = log_losses(test_df.label, log_odds).mean() if len(test_df) else None
        expected.append(pytest.approx((fold, len(train_df), len(test_df), loss, auc)))
    assert (
        collect_sorted_tuples(queries.response_cross_validation(spark, filled_dir))
        == expected
    )


def test_prediction_returns_nulls_for_single_arm(spark, tmp_path):
    folder = write_store_folder(tmp_path, [{"counts": [1, 2, 3, 4, 5]}] * 3)
    assert (
        collect_sorted_tuples(queries.response_classifier(spark, folder), "score")
        == [(None,)] * 3
    )
    selection_df = queries.response_feature_selection(spark, folder).drop("features")
    assert collect_sorted_tuples(selection_df) == [(3, None, None, False)] * 25
    assert collect_sorted_tuples(queries.response_cross_validation(spark, folder))[
        :2
    ] == [
        (0, 3, 0, None, None),
        (1, 0, 3, None, None),
    ]


def reference_kmeans_cost(points: np.ndarray) -> float:
    """Return the lowest k-means cost across random restarts of Lloyd's algorithm."""
    rng = np.random.default_rng(8)
    costs = []
    for _ in range(40):
        centroids = rng.choice(points, 4, replace=False)
        for _ in range(40):
            squared_distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
            assignments = squared_distances.argmin(axis=1)
            centroids = np.array(
                [points[assignments == k].mean(axis=0) for k in set(assignments)]
            )
        costs.append(squared_distances.min(axis=1).sum())
    return min(costs)


def test_clusters_are_near_optimal_and_match_saved_centroids(
    spark, filled_dir, tmp_path
):
    df = load_complete_samples(filled_dir)
    actual = collect_dicts(jobs.cluster_profiles(spark, filled_dir, str(tmp_path)))
    version = get_current_version(spark, str(tmp_path))
    distances = np.linalg.norm(
        df[SHARE_COLUMNS].to_numpy()[:, None] - jobs.read_centroids(version), axis=2
    )
    expected_df = df[["sample"]].assign(
        cluster=distances.argmin(1), distance=distances.min(1)
    )
    assert_same_rows(actual, expected_df.to_dict("records"))
    cluster_sizes = sorted(expected_df.cluster.value_counts().items())
    assert (
        collect_sorted_tuples(version.read("centres"), "cluster", "n_samples")
        == cluster_sizes
    )
    assert (expected_df.distance**2).sum() < 1.02 * reference_kmeans_cost(
        df[SHARE_COLUMNS].to_numpy()
    )
    with settings(spark, LARGE_DATA_SETTINGS):
        assert_same_rows(
            collect_dicts(queries.immune_profile_clusters(spark, filled_dir)), actual
        )


@pytest.mark.parametrize("copies", [[20_000, 700, 1, 1], [5, 1]])
def test_rare_profiles_form_separate_clusters(spark, tmp_path, copies):
    samples = [
        {"counts": [1, 2, 3, 4, 7 * k]} for k, n in enumerate(copies) for _ in range(n)
    ]
    clusters_df = queries.immune_profile_clusters(
        spark, write_store_folder(tmp_path, samples)
    )
    actual_df = clusters_df.groupBy("cluster", "distance").count()
    assert collect_sorted_tuples(actual_df, "count", "distance") == [
        (n, 0.0) for n in sorted(copies)
    ]


def test_principal_components_match_dense_svd(spark, filled_dir, tmp_path):
    df = load_complete_samples(filled_dir, "count > 0")
    log_shares = np.log(df[SHARE_COLUMNS].to_numpy())
    clr_vectors = log_shares - log_shares.mean(axis=1, keepdims=True)
    centred = clr_vectors - clr_vectors.mean(axis=0)
    _, singular_values, axes = np.linalg.svd(centred, full_matrices=False)
    axes *= np.sign([[max(axis, key=abs)] for axis in axes])
    variances = singular_values**2 / (len(df) - 1)
    explained_variance_ratio = variances / variances.sum()

    version = jobs.find_components(spark, filled_dir, str(tmp_path))
    assert collect_sorted_tuples(version.read("loadings")) == [
        pytest.approx(
            (k + 1, name, len(df), loading, variances[k], explained_variance_ratio[k])
        )
        for k in range(4)
        for name, loading in sorted(zip(POPULATIONS, axes[k]))
    ]
    scores_df = df[["sample"]].assign(
        score_1=centred @ axes[0], score_2=centred @ axes[1]
    )
    assert_same_rows(
        collect_dicts(version.read("scores")), scores_df.to_dict("records")
    )


def test_proportional_samples_have_no_principal_components(spark, tmp_path):
    samples = [
        {"counts": np.array([3, 5, 7, 11, 13]) * scale} for scale in (1, 7, 1000)
    ]
    assert queries.composition_components(
        spark, write_store_folder(tmp_path, samples)
    ).isEmpty()


@pytest.mark.parametrize(
    ("query", "n_rows"),
    [
        (queries.mixed_effects_response, 5),
        (queries.differential_abundance_model, 5),
        (queries.project_effect_fit, 0),
        (queries.response_classifier, 0),
        (queries.response_feature_selection, 25),
        (queries.response_cross_validation, 5),
        (queries.immune_profile_clusters, 0),
        (queries.composition_components, 0),
    ],
)
def test_models_handle_empty_store(spark, empty_dir, query, n_rows):
    assert len(query(spark, empty_dir).collect()) == n_rows


@pytest.mark.parametrize(
    ("query", "module", "limit", "allowed"),
    [
        (queries.differential_abundance_model, abundance, "MAX_PASSES", 1),
        (queries.immune_profile_clusters, clustering, "MAX_PASSES", 0),
        (queries.project_effect_fit, project_effects, "MAX_STEPS", 1),
    ],
)
def test_unconverged_fit_raises(
    spark, awkward_dir, monkeypatch, query, module, limit, allowed
):
    monkeypatch.setattr(module, limit, allowed)
    with pytest.raises(ModelFitError):
        query(spark, awkward_dir)
