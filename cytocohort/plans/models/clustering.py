"""K-means clustering of samples by their five population shares.

A single k-means run can converge to a poor local optimum, and Spark's built-in initialization
depends on the partitioning. This module instead samples candidates over a few passes in the style
of k-means|| (Bahmani et al., 2012), using hashes of the sample ids. One pass aggregates all samples
by nearest candidate, many restarts run on that weighted summary, and the best result is refined on
the full dataset.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from cytocohort.errors import ModelFitError
from cytocohort.functions.sql import literal
from cytocohort.operators.array_sums import as_matrix, sum_arrays
from cytocohort.schema import POPULATIONS

DRAWS_PER_PASS = 500
SUMMARY_POINTS = 256
RESTARTS = 30
# Refinement stops when a pass reduces the sum of squared distances by less than this fraction.
TOLERANCE = 1e-3
MAX_PASSES = 500


def fit_centroids(points: DataFrame, k: int) -> np.ndarray:
    """Fit up to `k` centres to materialized rows of `sample` and shares, and return them sorted.

    With fewer than `k` distinct points, each is its own centre.
    """
    rng = np.random.default_rng(0)
    candidates = _sample_candidates(points, k, rng)
    if len(candidates) <= k:
        return np.unique(candidates, axis=0)

    sizes, means, _ = _compute_cluster_stats(points, candidates)
    initializations = (
        _init_kmeans_plus_plus(means, sizes, k, rng) for _ in range(RESTARTS)
    )
    _, centres = min(
        (_run_lloyd(means, sizes, init) for init in initializations),
        key=lambda run: run[0],
    )

    for _ in range(MAX_PASSES):
        sizes, means, cost = _compute_cluster_stats(points, centres)
        cost_reduction = sizes @ ((means - centres) ** 2).sum(axis=1)
        centres = means
        if cost_reduction <= TOLERANCE * cost:
            return np.unique(centres, axis=0)
    raise ModelFitError(f"The centres didn't come to rest in {MAX_PASSES} passes")


def assign(points: DataFrame, centres: np.ndarray) -> DataFrame:
    """Add the index of the nearest centre as `cluster`, and the Euclidean `distance` to it."""
    if len(centres) == 0:
        return points.selectExpr(
            "*", "int(NULL) AS cluster", "double(NULL) AS distance"
        )

    def build_sq_distance_expr(centre: np.ndarray) -> str:
        diffs = (
            f"({name} - {literal(value)})" for name, value in zip(POPULATIONS, centre)
        )
        return " + ".join(f"{diff} * {diff}" for diff in diffs)

    sq_distances = (
        f"array({', '.join(map(build_sq_distance_expr, centres))}) AS squares"
    )
    return points.selectExpr("*", sq_distances).selectExpr(
        *points.columns,
        "int(array_position(squares, array_min(squares)) - 1) AS cluster",
        "sqrt(array_min(squares)) AS distance",
    )


def _sample_candidates(
    points: DataFrame, k: int, rng: np.random.Generator
) -> np.ndarray:
    """Sample distinct candidate centres that cover the data, including rare and outlying groups."""
    candidates = np.empty((0, len(POPULATIONS)))
    for seed in range(k + 1):
        sampled = _sample_by_distance(
            points,
            _init_kmeans_plus_plus(candidates, np.ones(len(candidates)), 2 * k, rng),
            seed,
        )
        candidates = np.vstack([candidates, sampled])
        if len(sampled) < DRAWS_PER_PASS:
            break
    return _init_kmeans_plus_plus(
        candidates, np.ones(len(candidates)), SUMMARY_POINTS, rng
    )


def _sample_by_distance(
    points: DataFrame, centres: np.ndarray, seed: int
) -> np.ndarray:
    """Sample points without replacement, weighted by squared distance to the nearest centre.

    Each point's priority (`speed`) is its weight divided by an exponential variate (`wait`), and
    the points with the highest priorities are selected.
    """

    def take_top_per_batch(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            shares = as_matrix(batch, POPULATIONS)
            sq_distances = [((shares - centre) ** 2).sum(axis=1) for centre in centres]
            priority = np.min(sq_distances or [1], axis=0) / batch["wait"].to_numpy()
            top_indices = np.argsort(-priority)[:DRAWS_PER_PASS]
            yield batch.append_column("speed", pa.array(priority)).take(top_indices)

    uniform = f"(shiftrightunsigned(xxhash64({seed}, sample), 12) + 0.5D) / {2**52}"
    with_variates = points.selectExpr(*POPULATIONS, f"-ln({uniform}) AS wait")
    top_per_batch = with_variates.mapInArrow(
        take_top_per_batch, f"{with_variates.schema.toDDL()}, speed double"
    )
    sampled = (
        top_per_batch.where("speed > 0")
        .orderBy("speed", ascending=False)
        .limit(DRAWS_PER_PASS)
    )
    return as_matrix(sampled.toArrow(), POPULATIONS)


def _compute_cluster_stats(
    points: DataFrame, centres: np.ndarray
) -> tuple[np.ndarray, np.ndarray, float]:
    """Compute the cluster sizes, cluster means and total cost over all points."""
    shape = (len(centres), 2 + len(POPULATIONS))
    sums = sum_arrays(
        points.select(*POPULATIONS),
        partial(_compute_batch_sums, centres=centres),
        shape,
    )
    return _cluster_stats_from_sums(sums, centres)


def _compute_batch_sums(batch: pa.RecordBatch, centres: np.ndarray) -> np.ndarray:
    return _sum_by_centroid(as_matrix(batch, POPULATIONS), np.ones(len(batch)), centres)


def _sum_by_centroid(
    points: np.ndarray, weights: np.ndarray, centres: np.ndarray
) -> np.ndarray:
    """Sum the points' weights, and weighted squared distances and offsets, by nearest centre."""
    nearest = ((centres**2).sum(axis=1) - 2 * points @ centres.T).argmin(axis=1)
    offsets = points - centres[nearest]
    point_stats = [1, (offsets**2).sum(axis=1), *offsets.T]
    return np.column_stack(
        [np.bincount(nearest, weights * x, len(centres)) for x in point_stats]
    )


def _cluster_stats_from_sums(
    sums: np.ndarray, centres: np.ndarray
) -> tuple[np.ndarray, np.ndarray, float]:
    sizes = sums[:, 0]
    return (
        sizes,
        centres + sums[:, 2:] / np.maximum(sizes, 1)[:, None],
        sums[:, 1].sum(),
    )


def _init_kmeans_plus_plus(
    points: np.ndarray, weights: np.ndarray, count: int, rng: np.random.Generator
) -> np.ndarray:
    """Select up to `count` distinct points by weighted k-means++ initialization."""
    indices = []
    sq_distances = np.inf
    sampling_weights = weights
    while len(indices) < count and sampling_weights.sum() > 0:
        indices.append(
            rng.choice(len(points), p=sampling_weights / sampling_weights.sum())
        )
        sq_distances = np.minimum(
            sq_distances, ((points - points[indices[-1]]) ** 2).sum(axis=1)
        )
        sampling_weights = weights * sq_distances
    return points[indices]


def _run_lloyd(
    points: np.ndarray, weights: np.ndarray, centres: np.ndarray
) -> tuple[float, np.ndarray]:
    """Run Lloyd's algorithm on weighted points to convergence, and return the cost and centres."""
    previous_cost = np.inf
    while True:
        _, centres, cost = _cluster_stats_from_sums(
            _sum_by_centroid(points, weights, centres), centres
        )
        if cost >= previous_cost:
            return cost, centres
        previous_cost = cost
