"""Sparse linear classifiers, and the bounded samples that they are fitted on."""

from collections.abc import Callable, Iterator
from dataclasses import dataclass, replace
from typing import TypeVar

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, create_map, expr, lit

from cytocohort.errors import ModelFitError
from cytocohort.llm.batches import group_values_by_row

Fitted = TypeVar("Fitted")

FEATURES_TYPE = "struct<columns: array<int>, values: array<float>>"

MAX_CLASSES = 256
_SAMPLE_HASH_RANGE = 2**40


def draw_sample(rows: DataFrame, max_rows: int, balanced_by: str = "0") -> DataFrame:
    """About `max_rows` rows or all of them, each with its `draw`, a hash of its `doc_id`.

    Each value of the expression `balanced_by` gets an equal part of that number.
    """
    sizes = rows.groupBy(expr(f"{balanced_by} AS class")).count().head(MAX_CLASSES + 1)
    if len(sizes) > MAX_CLASSES:
        raise ModelFitError(f"{balanced_by} has more than {MAX_CLASSES} values")
    drawn = rows.selectExpr(
        "*", f"pmod(xxhash64(doc_id), {_SAMPLE_HASH_RANGE}) AS draw"
    )
    limits = {
        value: _SAMPLE_HASH_RANGE * max_rows // (len(sizes) * size)
        for value, size in sizes
    }
    limit_of = create_map(*(lit(part) for entry in limits.items() for part in entry))
    return drawn.where(col("draw") < limit_of[expr(balanced_by)]) if limits else drawn


def fit_on_sample(
    sample: DataFrame, max_rows: int, fit: Callable[[pa.Table], Fitted]
) -> Fitted:
    """What `fit` makes of the `max_rows` rows with the lowest `draw`, an order that shuffles them.

    It runs in a task, so that only the model comes back, and none of the examples.
    """

    def fit_in_task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if parts := list(batches):
            yield pa.record_batch(
                {"model": [cloudpickle.dumps(fit(pa.Table.from_batches(parts)))]}
            )

    examples = sample.orderBy("draw").limit(max_rows).coalesce(1)
    found = examples.mapInArrow(fit_in_task, "model binary").collect()
    return (
        cloudpickle.loads(found[0].model) if found else fit(sample.limit(0).toArrow())
    )


@dataclass(frozen=True)
class SparseRows:
    """A sparse matrix, as the row, column and value of each entry, in the order of the rows."""

    n_rows: int
    rows: np.ndarray
    columns: np.ndarray
    values: np.ndarray

    @classmethod
    def counting(
        cls, n_rows: int, rows: np.ndarray, columns: np.ndarray, bits: int
    ) -> "SparseRows":
        """How often each pair of a row and a column below `2**bits` occurs."""
        narrow = np.int32 if n_rows << bits < 2**31 else np.int64
        keys = rows.astype(narrow) << bits | columns.astype(narrow)
        keys.sort()
        starts = np.flatnonzero(np.diff(keys, prepend=narrow(-1)) != 0)
        pairs = keys[starts]
        counts = np.diff(starts, append=len(keys))
        return cls(
            n_rows, pairs >> bits, pairs & (2**bits - 1), counts.astype(np.float32)
        )

    @classmethod
    def from_arrow(cls, features: pa.ChunkedArray) -> "SparseRows":
        """The matrix in a column of `FEATURES_TYPE`."""
        columns, values = features.combine_chunks().flatten()
        rows = pc.list_parent_indices(columns).to_numpy()
        return cls(
            len(features),
            rows,
            columns.flatten().to_numpy(),
            values.flatten().to_numpy(),
        )

    def to_arrow(self) -> pa.StructArray:
        """The matrix as a column of `FEATURES_TYPE`."""
        parts = (self.columns.astype(np.int32), self.values.astype(np.float32))
        lists = [group_values_by_row(self.rows, part, self.n_rows) for part in parts]
        return pa.StructArray.from_arrays(lists, ["columns", "values"])

    def row_sums(self, values: np.ndarray) -> np.ndarray:
        """For each row, the sum of the given value of each of its entries."""
        return np.bincount(self.rows, values, self.n_rows)

    def unit_rows(self, values: np.ndarray, damping: float = 1e-12) -> "SparseRows":
        """The same entries with other values. Rows far longer than `damping` get length 1."""
        lengths = np.sqrt(self.row_sums(values * values) + damping**2)
        return replace(self, values=values / lengths[self.rows])

    def times(self, weights: np.ndarray) -> np.ndarray:
        """The product with one vector of weights for each class: one column for each class."""
        return np.column_stack(
            [self.row_sums(self.values * w[self.columns]) for w in weights]
        )


def softmax(logits: np.ndarray) -> np.ndarray:
    """The probabilities that each row of logits stands for."""
    odds = np.exp(logits - logits.max(axis=1, keepdims=True))
    return odds / odds.sum(axis=1, keepdims=True)


@dataclass(frozen=True)
class LinearModel:
    """Multinomial logistic regression. Only columns with a weight other than zero are stored.

    `slots` gives each column's place in `weights`; the last place holds zeros.
    """

    slots: np.ndarray
    weights: np.ndarray
    intercepts: np.ndarray

    def logits(self, features: SparseRows) -> np.ndarray:
        """One row of class scores for each row of features."""
        stored = replace(features, columns=self.slots[features.columns])
        return stored.times(self.weights) + self.intercepts


@dataclass(frozen=True)
class Ftrl:
    """Follow the regularised leader, with an elastic-net penalty (McMahan et al., 2013).

    Each weight has its own learning rate, and stays exactly zero until the gradients that it has
    seen add up to more than `l1`.
    """

    rate: float = 1.0
    l1: float = 0.05
    l2: float = 0.01
    batch_rows: int = 32
    epochs: int = 2
    min_steps: int = 200

    def fit(
        self, features: pa.ChunkedArray, targets: np.ndarray, n_columns: int
    ) -> LinearModel:
        """Fit to shuffled examples, with one row of class probabilities for each."""
        pull, squares = np.zeros((2, targets.shape[1], n_columns + 1), np.float32)
        starts = np.arange(0, len(targets), self.batch_rows)
        steps = max(self.epochs * len(starts), self.min_steps) if len(starts) else 0
        for start in np.resize(starts, steps):
            part = slice(start, start + self.batch_rows)
            batch = SparseRows.from_arrow(features[part])
            used, slots = np.unique(batch.columns, return_inverse=True)
            used = np.append(used, n_columns)
            weights = self._leader(pull[:, used], squares[:, used])

            logits = replace(batch, columns=slots).times(weights) + weights[:, -1]
            errors = (softmax(logits) - targets[part]).T
            by_column = [
                np.bincount(slots, error[batch.rows] * batch.values) for error in errors
            ]
            gradient = np.column_stack([by_column, errors.sum(axis=1)])
            before = np.sqrt(squares[:, used])
            squares[:, used] += gradient**2
            pull[:, used] += (
                gradient - (np.sqrt(squares[:, used]) - before) / self.rate * weights
            )

        weights = self._leader(pull, squares)
        is_used = weights[:, :-1].any(axis=0)
        slots = np.where(is_used, np.cumsum(is_used) - 1, -1).astype(np.int32)
        stored = np.pad(weights[:, :-1][:, is_used], ((0, 0), (0, 1)))
        return LinearModel(slots, np.ascontiguousarray(stored), weights[:, -1].copy())

    def _leader(self, pull: np.ndarray, squares: np.ndarray) -> np.ndarray:
        """The weights that minimize the losses so far plus the penalties."""
        beyond_l1 = pull.clip(-self.l1, self.l1) - pull
        return beyond_l1 / ((1 + np.sqrt(squares)) / self.rate + self.l2)
