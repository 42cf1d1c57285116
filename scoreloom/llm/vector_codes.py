"""Product quantisation for compressing vectors to a few bytes each.

Following Jegou et al., "Product Quantization for Nearest Neighbor Search" (2011), each vector is
split into subvectors, and each subvector is replaced by the index of the nearest centroid in its
subspace's codebook. Codebooks are trained with k-means on all rows in integer arithmetic, so they
do not depend on partitioning. Nearest-centroid lookups use ``grid_cells``. Vectors are never
shuffled: in each iteration, each task emits one partial sum per codebook component.
"""

import hashlib
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, arrow_udf, asc_nulls_last, inline

from scoreloom.llm.arrays import binary_array
from scoreloom.llm.frames import (
    complex_literal,
    unnest_input_columns,
    nest_input_columns,
)
from scoreloom.llm.grid_cells import CellCache, choose_cell_bits
from scoreloom.llm.vectors import (
    COMPLETE_VECTOR_EXPR,
    compute_exact_sums,
    max_abs_value,
    iter_matrix_chunks,
    to_matrix,
    select_complete_vectors,
    widen_to_fit,
)
from scoreloom.operators.relational import aggregate, extend
from scoreloom.runtime.workers import ship_package

_MAX_CODEBOOK_SIZE = 256


@dataclass(frozen=True)
class TrainingConfig:
    """Training settings: ``parts`` subspaces (one code byte each) of ``entries`` centroids each."""

    parts: int = 8
    entries: int = 256
    rounds: int = 10

    def __post_init__(self):
        if self.parts < 1 or not 1 <= self.entries <= _MAX_CODEBOOK_SIZE:
            raise ValueError(
                f"a code has at least one part, of 1 to {_MAX_CODEBOOK_SIZE} entries"
            )


@dataclass(frozen=True)
class Codebooks:
    """One codebook per subspace, where ``entries[subspace, index]`` is a centroid."""

    entries: np.ndarray

    @property
    def dimensions(self) -> int:
        return self.entries.shape[0] * self.entries.shape[2]

    def digest(self) -> str:
        """Return the SHA-256 of all components in order, formatted as comma-separated decimals."""
        return hashlib.sha256(
            ",".join(map(str, self.entries.flat)).encode()
        ).hexdigest()


def train_codebooks(
    vectors: DataFrame, config: TrainingConfig = TrainingConfig()
) -> Codebooks:
    """Train codebooks on the integer ``vector`` column, scanning the input once per iteration.

    Centroids are initialised from the rows with the smallest ``vec_id``, with ties broken by vector
    and null ids last. Each iteration moves a centroid to the mean of its assigned subvectors,
    rounded down; centroids of empty clusters are unchanged. Rows are not deduplicated.

    Null vectors and vectors with a null component are ignored. Vectors are zero-padded to the same
    multiple of ``parts``. With fewer rows than ``entries``, each codebook has one centroid per row.
    """
    valid_df = select_complete_vectors(vectors, "vec_id")
    max_dimensions = aggregate(valid_df, [], n="max(size(vector))").first().n or 1
    subvector_dim = -(-max_dimensions // config.parts)
    seeds = valid_df.orderBy(asc_nulls_last("vec_id"), "vector").take(config.entries)
    seed_matrix = to_matrix(
        pa.array([s.vector for s in seeds], pa.list_(pa.int64())),
        config.parts * subvector_dim,
    )
    codebooks = Codebooks(
        seed_matrix.reshape(len(seeds), config.parts, subvector_dim)
        .swapaxes(0, 1)
        .copy()
    )
    for _ in range(config.rounds if seeds else 0):
        codebooks = _update_centroids(codebooks, valid_df)
    return codebooks


def encode(vectors: DataFrame, codebooks: Codebooks) -> DataFrame:
    """Add ``code``, one byte per subvector, and ``error``, the squared reconstruction error.

    Ties between centroids are broken by the lowest index. Both columns are null if the vector is
    null, has a null component or has more dimensions than the codebooks, or if the codebooks are
    empty. ``error`` is also null if it overflows 64 bits. Rows are encoded independently, so
    duplicates get the same code.
    """
    has_centroids = codebooks.entries.size > 0
    is_encodable = f"{has_centroids} AND size(vector) <= {codebooks.dimensions}"
    nested_df = nest_input_columns(
        vectors, components=f"IF({is_encodable}, {COMPLETE_VECTOR_EXPR}, NULL)"
    )
    if not has_centroids:
        return unnest_input_columns(
            extend(nested_df, code="binary(NULL)", error="bigint(NULL)"),
            "code",
            "error",
        )

    def encode_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        yield from map(_CentroidAssigner(codebooks).encode, batches)

    ship_package(vectors.sparkSession)
    encoded = arrow_udf(encode_batches, "code binary, error long")("components")
    return unnest_input_columns(
        nested_df.select("input", inline(array(encoded))), "code", "error"
    )


def decode(codes: DataFrame, codebooks: Codebooks) -> DataFrame:
    """Add ``decoded``, the concatenated centroids that ``code`` indexes, or null if it is null."""
    centroids = complex_literal(codebooks.entries.tolist(), "array<array<array<long>>>")
    index_expr = "int(conv(hex(substring(code, part + 1, 1)), 16, 10))"
    decoded_expr = (
        f"flatten(transform({centroids}, (codebook, part) -> codebook[{index_expr}]))"
    )
    return unnest_input_columns(
        nest_input_columns(codes, decoded=decoded_expr), "decoded"
    )


def _update_centroids(codebooks: Codebooks, vectors: DataFrame) -> Codebooks:
    def compute_cluster_stats(blocks: Iterable[np.ndarray]) -> Iterator[np.ndarray]:
        return map(_CentroidAssigner(codebooks).tally, blocks)

    n_subspaces, n_centroids, subvector_dim = codebooks.entries.shape
    totals = compute_exact_sums(
        vectors,
        compute_cluster_stats,
        n_subspaces * n_centroids * (1 + subvector_dim),
        codebooks.dimensions,
    )
    counts, sums = np.split(
        totals.reshape(n_subspaces, n_centroids, 1 + subvector_dim), [1], axis=2
    )
    means = (sums // np.maximum(counts, 1)).astype(np.int64)
    return Codebooks(np.where(counts > 0, means, codebooks.entries))


class _CentroidAssigner:
    """Assigns subvectors to their nearest centroids, reusing caches across all rows of a task."""

    def __init__(self, codebooks: Codebooks):
        self._codebooks = codebooks
        self._caches = [
            CellCache(centroids, choose_cell_bits(centroids))
            for centroids in codebooks.entries
        ]

    def tally(self, rows: np.ndarray) -> np.ndarray:
        """Return each centroid's count of assigned subvectors followed by their sum, flattened."""
        n_subspaces, n_centroids, subvector_dim = self._codebooks.entries.shape
        subvectors = widen_to_fit(rows, len(rows) * max_abs_value(rows)).reshape(
            -1, subvector_dim
        )
        cluster_ids = (
            self._assign(rows)[0] + n_centroids * np.arange(n_subspaces)
        ).ravel()
        sums = np.zeros((n_subspaces * n_centroids, subvector_dim), subvectors.dtype)
        np.add.at(sums, cluster_ids, subvectors)
        return np.column_stack(
            [np.bincount(cluster_ids, minlength=len(sums)), sums]
        ).ravel()

    def encode(self, vectors: pa.ListArray) -> pa.StructArray:
        assignments = map(
            self._assign, iter_matrix_chunks(vectors, self._codebooks.dimensions)
        )
        indices, errors = map(np.concatenate, zip(*assignments))
        offsets = np.arange(len(vectors) + 1) * indices.shape[1]
        overflow_mask = errors >= 2**63
        columns = [
            binary_array(indices.astype(np.uint8).ravel(), offsets),
            pa.array(
                np.where(overflow_mask, 0, errors).astype(np.int64), mask=overflow_mask
            ),
        ]
        return pa.StructArray.from_arrays(
            columns, ["code", "error"], mask=vectors.is_null()
        )

    def _assign(self, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        subvectors = np.split(rows, len(self._caches), axis=1)
        nearest = (
            cache.nearest(subvector)
            for cache, subvector in zip(self._caches, subvectors)
        )
        indices, distances = map(np.column_stack, zip(*nearest))
        return indices, widen_to_fit(
            distances, len(subvectors) * max_abs_value(distances)
        ).sum(axis=1)
