"""Distributed summation of fixed-size arrays, used in each iteration of a model fit."""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame


def as_matrix(
    batch: pa.RecordBatch, columns: list[str] | tuple[str, ...]
) -> np.ndarray:
    """Convert numeric columns of a batch to a float64 matrix with one row per record."""
    arrays = [batch[name].to_numpy(zero_copy_only=False) for name in columns]
    return np.column_stack(arrays).astype(float, copy=False)


def sum_arrays(
    df: DataFrame,
    summarize: Callable[[pa.RecordBatch], np.ndarray],
    shape: tuple[int, ...],
) -> np.ndarray:
    """Sum `summarize(batch)`, an array of the given shape, over all record batches.

    Each task computes a partial sum and Spark combines them, so the driver collects only one
    array's worth of data regardless of the number of rows or tasks.
    """

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = sum(map(summarize, batches), np.zeros(shape)).ravel()
        positions = np.flatnonzero(total)
        yield pa.record_batch({"position": positions, "value": total[positions]})

    partial_sums = df.mapInArrow(sum_partition, "position bigint, value double")
    positions, values = partial_sums.groupBy("position").sum("value").toArrow().columns
    total = np.zeros(shape)
    total.flat[positions.to_numpy()] = values.to_numpy()
    return total
