"""NumPy and Arrow helpers for executor-side code."""

from collections.abc import Callable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, arrow_udf, explode, expr

from scoreloom.functions.sql import Sql
from scoreloom.runtime.workers import ship_package

_CHUNK_SIZE = 1 << 19


def chunks(sizes: np.ndarray, limit: int = _CHUNK_SIZE) -> Iterator[slice]:
    """Split a sequence into slices whose size exceeds ``limit`` by at most their last item."""
    start_offsets = np.cumsum(sizes, dtype=np.int64) - sizes
    boundaries = [*run_starts(start_offsets // limit).tolist(), len(sizes)]
    return (slice(start, end) for start, end in pairwise(boundaries))


def value_lengths(values: pa.Array) -> np.ndarray:
    """Return the length of each list or byte string, or 0 for null."""
    length_fn = (
        pc.list_value_length if pa.types.is_nested(values.type) else pc.binary_length
    )
    return length_fn(values).fill_null(0).to_numpy()


def with_mapped_column(
    df: DataFrame,
    name: str,
    source: Sql,
    map_fn: Callable[[pa.Array], pa.Array],
    data_type: str,
) -> DataFrame:
    """Add a column by applying an Arrow UDF to a binary or list expression in small chunks.

    The UDF is evaluated once, regardless of how many downstream columns and filters reference it.
    """

    def map_in_chunks(column: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [map_fn(column[chunk]) for chunk in chunks(value_lengths(column))]
        )

    ship_package(df.sparkSession)
    mapped_col = arrow_udf(map_in_chunks, data_type)(expr(source))
    return df.withColumn(name, explode(array(mapped_col)))


def is_run_start(values: np.ndarray) -> np.ndarray:
    """Return a mask that is true at the start of each run of equal values."""
    mask = np.ones(len(values), bool)
    np.not_equal(values[1:], values[:-1], out=mask[1:])
    return mask


def run_starts(values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal values."""
    return np.flatnonzero(is_run_start(values))


def lengths_to_offsets(lengths: np.ndarray | list[int]) -> np.ndarray:
    """Return the start offset of each contiguous segment, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def expand_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Return the concatenated indices of the ranges with the given starts and lengths."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.BinaryArray:
    """Wrap ``data`` as a zero-copy binary array, split at the given byte offsets."""
    buffers = [None, pa.array(offsets, pa.int32()).buffers()[1], pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def uint32_bytes(id_lists: pa.ListArray) -> pa.BinaryArray:
    """Serialise each list of ids as little-endian unsigned 32-bit integers."""
    ids = id_lists.flatten().to_numpy().astype("<u4")
    return binary_array(ids, lengths_to_offsets(value_lengths(id_lists)) * ids.itemsize)
