"""Integer vector utilities: quantisation, conversion to NumPy matrices and exact summation."""

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from scoreloom.functions.sql import Sql
from scoreloom.llm.arrays import value_lengths
from scoreloom.operators.relational import aggregate, project
from scoreloom.runtime.workers import Batches, map_batches

# Casts the vector column to 64-bit integers; null if the vector or any component is null.
COMPLETE_VECTOR_EXPR = (
    "IF(forall(vector, x -> x IS NOT NULL), CAST(vector AS array<bigint>), NULL)"
)

_VALUES_PER_CHUNK = 1 << 17
_TOTAL_TYPE = pa.decimal128(38, 0)


def quantise_vector(vector: Sql, scale: int) -> Sql:
    """Build an expression that quantises each component to floor(scale * x), clamped to 64 bits.

    The result is null if any component is null or not finite.
    """
    is_finite = "x IS NOT NULL AND abs(double(x)) < double('inf')"
    quantised = f"transform({vector}, x -> floor({scale} * double(x)))"
    return f"IF(forall({vector}, x -> {is_finite}), {quantised}, NULL)"


def select_complete_vectors(df: DataFrame, *extra_columns: str) -> DataFrame:
    """Select ``extra_columns`` and ``vector``, dropping rows with a null vector or component."""
    return project(df, *extra_columns, vector=COMPLETE_VECTOR_EXPR).where(
        "vector IS NOT NULL"
    )


def to_matrix(vectors: pa.ListArray, dimensions: int, fill: int = 0) -> np.ndarray:
    """Convert vectors to a matrix with one row each, padding short and null ones with ``fill``."""
    components = vectors.flatten().to_numpy()
    matrix = np.full((len(vectors), dimensions), fill, components.dtype)
    matrix[np.arange(dimensions) < value_lengths(vectors)[:, None]] = components
    return matrix


def iter_matrix_chunks(
    vectors: pa.ListArray, dimensions: int, fill: int = 0
) -> Iterator[np.ndarray]:
    """Yield the rows of ``to_matrix`` in chunks sized to fit the CPU cache."""
    chunk_size = max(1, _VALUES_PER_CHUNK // max(1, dimensions))
    for start in range(0, len(vectors), chunk_size):
        yield to_matrix(vectors[start : start + chunk_size], dimensions, fill)


def max_abs_value(values: np.ndarray) -> int:
    """Return the largest absolute value as a Python int, which cannot overflow."""
    return max(int(values.max(initial=0)), -int(values.min(initial=0)))


def widen_to_fit(values: np.ndarray, max_result: int) -> np.ndarray:
    """Cast values to int64, or to Python ints if ``max_result`` would overflow int64."""
    return values.astype(np.int64 if max_result < 2**63 else object, copy=False)


def compute_exact_sums(
    vectors: DataFrame,
    compute_terms: Callable[[Iterable[np.ndarray]], Iterable[np.ndarray]],
    size: int,
    dimensions: int,
    fill: int = 0,
) -> np.ndarray:
    """Sum the integer arrays of length ``size`` that ``compute_terms`` yields, element-wise.

    In each task, ``compute_terms`` receives the matrices from ``iter_matrix_chunks``. Each task
    emits one array of partial sums regardless of its row count. The totals are Python ints of up to
    38 digits.
    """

    def sum_partition(batches: Batches) -> Batches:
        totals, bound = np.zeros(size, np.int64), 0
        blocks = (
            rows
            for batch in batches
            for rows in iter_matrix_chunks(batch["vector"], dimensions, fill)
        )
        for term in compute_terms(blocks):
            bound += max_abs_value(term)
            totals = widen_to_fit(totals, bound) + widen_to_fit(term, bound)
        for indices in np.array_split(
            np.flatnonzero(totals), size // _VALUES_PER_CHUNK + 1
        ):
            values = pa.array(
                totals[indices], _TOTAL_TYPE if totals.dtype == object else None
            )
            yield pa.record_batch(dict(slot=indices, total=values.cast(_TOTAL_TYPE)))

    partial_totals = map_batches(
        vectors.select("vector"), sum_partition, "slot long, total decimal(38,0)"
    )
    totals_table = aggregate(partial_totals, ["slot"], total="sum(total)").toArrow()
    totals = np.zeros(size, object)
    for totals_batch in totals_table.to_batches():
        totals[totals_batch["slot"].to_numpy()] = [
            *map(int, totals_batch["total"].cast(pa.string()).to_pylist())
        ]
    return totals
