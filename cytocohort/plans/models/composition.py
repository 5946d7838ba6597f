"""Principal components of the samples' composition, on centred log-ratios (Aitchison, 1983)."""

from dataclasses import dataclass
from itertools import product

import numpy as np
from pyspark.sql import DataFrame, SparkSession

from cytocohort.functions.sql import literal
from cytocohort.operators.rows import create_local_df
from cytocohort.plans.analysis.frames import filter_complete_samples
from cytocohort.schema import POPULATIONS


@dataclass(frozen=True)
class PrincipalComponents:
    """A fitted PCA model, with one row of loadings per component in descending variance order."""

    n_samples: int
    mean: np.ndarray
    variances: np.ndarray
    loadings: np.ndarray


def compute_centred_log_ratios(wide_samples: DataFrame) -> DataFrame:
    """Apply the centred log-ratio (CLR) transform to samples whose counts are all positive.

    Normalizing to shares first gives samples with proportional counts exactly the same vector.
    """
    log_shares = filter_complete_samples(wide_samples, at_least=1).selectExpr(
        "sample", *(f"ln({name} / total_count) AS {name}" for name in POPULATIONS)
    )
    mean = f"({' + '.join(POPULATIONS)}) / {len(POPULATIONS)}"
    return log_shares.selectExpr(
        "sample", *(f"{name} - {mean} AS {name}" for name in POPULATIONS)
    )


def fit_pca(vectors: DataFrame) -> PrincipalComponents:
    """Fit PCA to the output of `compute_centred_log_ratios` in one pass.

    The result has no components unless at least two vectors differ.
    """
    n_features = len(POPULATIONS)
    covariance_exprs = (
        f"covar_samp({min(pair)}, {max(pair)})"
        for pair in product(POPULATIONS, repeat=2)
    )
    n_samples, has_variance, mean, covariance = vectors.selectExpr(
        "count(*)",
        " OR ".join(f"min({name}) < max({name})" for name in POPULATIONS),
        f"array({', '.join(f'avg({name})' for name in POPULATIONS)})",
        f"array({', '.join(covariance_exprs)})",
    ).first()
    if not has_variance:
        return PrincipalComponents(
            n_samples, np.zeros(n_features), np.zeros(0), np.zeros((0, n_features))
        )

    # CLR vectors sum to 0. Projecting onto that subspace excludes the constant direction, even
    # when other components also have zero variance.
    basis = np.linalg.svd(np.ones((1, n_features))).Vh[1:]
    variances, eigenvectors = np.linalg.eigh(
        basis @ np.reshape(covariance, (n_features, n_features)) @ basis.T
    )
    loadings = eigenvectors.T[::-1] @ basis
    dominant_loadings = np.take_along_axis(
        loadings, np.abs(loadings).argmax(axis=1)[:, None], axis=1
    )
    return PrincipalComponents(
        n_samples,
        np.array(mean),
        variances[::-1].clip(min=0),
        loadings * np.sign(dominant_loadings),
    )


def build_loadings_table(spark: SparkSession, pca: PrincipalComponents) -> DataFrame:
    """Return one loading per component and population, with the `explained` variance ratio."""
    total_variance = pca.variances.sum()
    return create_local_df(
        spark,
        "component int, population string, n_samples bigint, loading double, variance double, "
        "explained double",
        (
            (
                index + 1,
                name,
                pca.n_samples,
                loading,
                variance,
                variance / total_variance,
            )
            for index, variance in enumerate(pca.variances)
            for name, loading in zip(POPULATIONS, pca.loadings[index])
        ),
    )


def compute_component_scores(
    vectors: DataFrame, pca: PrincipalComponents, n_components: int = 2
) -> DataFrame:
    """Project samples onto the leading components as `score_<n>`; null for missing components."""

    def build_score_expr(index: int) -> str:
        if index >= len(pca.loadings):
            return "double(NULL)"
        terms = zip(POPULATIONS, pca.mean, pca.loadings[index])
        return " + ".join(
            f"({x} - {literal(mean)}) * {literal(w)}" for x, mean, w in terms
        )

    return vectors.selectExpr(
        "sample",
        *(f"{build_score_expr(i)} AS score_{i + 1}" for i in range(n_components)),
    )
