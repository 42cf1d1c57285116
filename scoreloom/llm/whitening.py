"""PCA whitening of integer vectors, giving uncorrelated components with unit variance.

The covariance comes from the polarisation identity, 2 cov(a, b) = var(a + b) - var(a) - var(b).
Tasks only accumulate sums of squares, for each centred dimension and each centred pairwise sum.
These are exact integers, so the subtraction loses no precision, regardless of the magnitude of the
mean or how the rows are partitioned. Vectors are never shuffled, and the amount of data collected
to the driver depends only on the number of dimensions.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from scoreloom.functions.sql import Sql
from scoreloom.llm.arrays import list_array, lengths_to_offsets, with_mapped_column
from scoreloom.llm.frames import (
    complex_literal,
    unnest_input_columns,
    nest_input_columns,
)
from scoreloom.llm.vectors import (
    COMPLETE_VECTOR_EXPR,
    compute_exact_sums,
    max_abs_value,
    iter_matrix_chunks,
    select_complete_vectors,
    widen_to_fit,
)
from scoreloom.operators.relational import aggregate
from scoreloom.runtime.workers import Batches, map_batches


@dataclass(frozen=True)
class Mean:
    """The exact mean of ``n`` vectors, represented as ``whole + remainder / n``.

    ``fill`` is the padding value for short vectors.
    """

    n: int
    whole: np.ndarray
    remainder: np.ndarray
    fill: int

    def from_whole(self, rows: np.ndarray) -> np.ndarray:
        return (
            widen_to_fit(rows, max_abs_value(rows) + max_abs_value(self.whole))
            - self.whole
        )

    def scaled_distance(self, vector: Sql) -> Sql:
        """Build an expression for n^2 times a vector's squared distance from the mean.

        The result is exact, or null if it overflows 64 bits.
        """
        mean_parts = np.column_stack([self.whole, self.remainder])
        mean_literal = complex_literal(mean_parts.tolist(), "array<array<long>>")
        scaled = f"try_multiply({self.n}L, try_subtract(nvl(x, {self.fill}L), mean[0]))"
        deviations = f"zip_with({vector}, {mean_literal}, (x, mean) -> try_subtract({scaled}, mean[1]))"
        return f"aggregate({deviations}, 0L, (total, gap) -> try_add(total, try_multiply(gap, gap)))"


@dataclass(frozen=True)
class WhiteningModel:
    """A fitted whitening transform.

    The columns of ``axes`` are unit eigenvectors, in descending order of their ``variances``.
    """

    mean: Mean
    axes: np.ndarray
    variances: np.ndarray
    total_variance: float

    @property
    def explained(self) -> list[float]:
        """The explained variance ratio of each component."""
        return [variance / self.total_variance for variance in self.variances.tolist()]

    def apply(self, vectors: pa.ListArray) -> pa.ListArray:
        mean = self.mean
        projection = self.axes / np.sqrt(self.variances)
        whitened = [
            (mean.from_whole(rows).astype(float) - mean.remainder / max(1, mean.n))
            @ projection
            for rows in iter_matrix_chunks(vectors, len(self.axes), mean.fill)
        ]
        offsets = np.arange(len(vectors) + 1) * len(self.variances)
        whitened_vectors = list_array(np.concatenate(whitened).ravel(), offsets)
        return pc.if_else(vectors.is_valid(), whitened_vectors, None)


def compute_covariance(vectors: DataFrame, fill: int = 0) -> tuple[Mean, np.ndarray]:
    """Return the mean and population covariance. Each entry is rounded only once, at the end."""
    valid_df = select_complete_vectors(vectors)
    n, dimensions = aggregate(
        valid_df, [], n="count(*)", size="nvl(max(size(vector)), 0)"
    ).first()
    sums = compute_exact_sums(valid_df, _column_sums, dimensions, dimensions, fill)
    mean = Mean(n, (sums // n).astype(np.int64), (sums % n).astype(np.int64), fill)

    offsets = lengths_to_offsets(np.arange(dimensions, 0, -1))
    squares = compute_exact_sums(
        valid_df, partial(_sums_of_squares, mean=mean), offsets[-1], dimensions, fill
    )
    # The squares are centred on the integer part of the mean. Correcting for the fractional part
    # gives n^2 times each variance.
    remainders = sums % n
    scaled_variances = n * squares[offsets[:-1]] - remainders**2
    covariance = np.diag((scaled_variances / (n * n)).astype(float))
    for dim, (start, end) in enumerate(pairwise(offsets)):
        later_dims = slice(dim + 1, None)
        scaled_pair_variances = (
            n * squares[start + 1 : end]
            - (remainders[dim] + remainders[later_dims]) ** 2
        )
        scaled_covariances = (
            scaled_pair_variances - scaled_variances[dim] - scaled_variances[later_dims]
        )
        covariance[dim, later_dims] = covariance[later_dims, dim] = (
            scaled_covariances / (2 * n * n)
        )
    return mean, covariance


def fit_whitening(vectors: DataFrame, components: int, fill: int = 0) -> WhiteningModel:
    """Fit on the integer ``vector`` column, keeping at most ``components`` principal components.

    Directions with zero variance, to double precision, cannot be whitened and are dropped. So n
    rows give fewer than n components, and empty input gives none. Each axis is oriented so that its
    largest-magnitude entry is positive; axes with equal variance have an arbitrary but
    deterministic order.

    Null vectors and vectors with a null component are ignored. Short and empty vectors are padded
    with ``fill``. Rows are not deduplicated.
    """
    mean, covariance = compute_covariance(vectors, fill)
    variances, axes = np.linalg.eigh(covariance)
    tolerance = len(variances) * np.finfo(float).eps * variances.max(initial=0)
    top_indices = np.flatnonzero(variances > tolerance)[::-1][:components]
    signs = [np.sign(axis[np.abs(axis).argmax()]) for axis in axes.T[top_indices]]
    return WhiteningModel(
        mean,
        axes[:, top_indices] * signs,
        variances[top_indices],
        float(covariance.trace()),
    )


def whiten(vectors: DataFrame, model: WhiteningModel) -> DataFrame:
    """Add ``whitened``, the centred vector projected onto each axis and scaled to unit variance.

    It is null if the vector is null, has a null component or has more dimensions than the model.
    Rows are transformed independently, so duplicates get the same values and empty input gives
    empty output.
    """
    nested_df = nest_input_columns(
        vectors,
        known=f"IF(size(vector) <= {len(model.axes)}, {COMPLETE_VECTOR_EXPR}, NULL)",
    )
    whitened_df = with_mapped_column(
        nested_df, "whitened", "known", model.apply, "array<double>"
    )
    return unnest_input_columns(whitened_df, "whitened")


def identity_error(whitened_df: DataFrame, components: int) -> float:
    """Return the largest absolute deviation of the covariance of ``whitened`` from the identity.

    On the training data this is only rounding error; on other data it measures drift. Returns 0
    for empty input.
    """

    def compute_partial_moments(batches: Batches) -> Batches:
        products = np.zeros((components + 1, components + 1))
        for batch in batches:
            # Append a constant 1 so that the products also include the column sums and row count.
            for rows in iter_matrix_chunks(batch["whitened"], components + 1, fill=1):
                products += rows.T @ rows
        yield pa.record_batch(
            dict(slot=np.arange(products.size), product=products.ravel())
        )

    non_null_df = whitened_df.select("whitened").where("whitened IS NOT NULL")
    partial_moments = map_batches(
        non_null_df, compute_partial_moments, "slot long, product double"
    )
    totals = aggregate(partial_moments, ["slot"], product="sum(product)").toArrow()
    products = np.zeros((components + 1, components + 1))
    products.flat[totals["slot"].to_numpy()] = totals["product"].to_numpy()
    if not products[-1, -1]:
        return 0.0
    moments = products / products[-1, -1]
    covariance = moments[:-1, :-1] - np.outer(moments[-1, :-1], moments[-1, :-1])
    return float(np.abs(covariance - np.eye(components)).max(initial=0))


def _column_sums(blocks: Iterable[np.ndarray]) -> Iterator[np.ndarray]:
    return (
        widen_to_fit(rows, len(rows) * max_abs_value(rows)).sum(axis=0)
        for rows in blocks
    )


def _sums_of_squares(blocks: Iterable[np.ndarray], mean: Mean) -> Iterator[np.ndarray]:
    """Yield one array of sums of squares per block.

    Each centred dimension's entry is followed by those for its pairwise sums with later dimensions.
    """
    for rows in map(mean.from_whole, blocks):
        columns = widen_to_fit(
            rows, len(rows) * (2 * max_abs_value(rows)) ** 2
        ).T.copy()
        squares = [np.zeros(0, columns.dtype)]
        for dimension, column in enumerate(columns):
            pair_sums = columns[dimension + 1 :] + column
            squares += [
                column[None] @ column,
                np.einsum("ij,ij->i", pair_sums, pair_sums),
            ]
        yield np.concatenate(squares)
