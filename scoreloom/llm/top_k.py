"""Exact top-k maximum inner product search.

Items are sorted by descending norm and partitioned into blocks, and queries into groups; each task
scans one block for one group (see ``pruned_scan``). The block with the largest norms is scanned
first to give each query a score threshold. A query is then sent only to the blocks whose norms are
large enough to reach that threshold. Queries that need a similar number of blocks are grouped
together, and each block is replicated only to the groups that scan it.
"""

import math
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from scoreloom.llm.frames import checkpoint
from scoreloom.llm.prefix_sums import with_global_index
from scoreloom.llm.pruned_scan import (
    OVERFLOW_SENTINEL,
    Rotation,
    TopKScanner,
    PreparedVectors,
)
from scoreloom.llm.vectors import to_matrix
from scoreloom.operators.ranking import with_running_sums
from scoreloom.operators.relational import (
    aggregate,
    extend,
    lookup,
    project,
    union_by_name,
    top_n_per_group,
)
from scoreloom.runtime.sizing import broadcast_if_small
from scoreloom.runtime.workers import Batches, map_batches

# Vectors with more dimensions are rotated by a truncated SVD of this rank (Halko et al., 2011).
_ROTATION_RANK = 256
_MIN_QUERIES_PER_GROUP = 64
_INTEGER_TYPE_BOUNDS = {
    "tinyint": 2**7,
    "smallint": 2**15,
    "int": 2**31,
    "bigint": math.inf,
}


def top_k_inner_products(
    queries: DataFrame,
    items: DataFrame,
    k: int,
    exclude_self: bool = True,
    values_per_block: int = 1 << 20,
) -> DataFrame:
    """Return up to ``k`` top items per query as ``query_id``, ``rank``, ``vec_id`` and ``score``.

    Both inputs need an integer ``vec_id`` and an integer array ``vector``; other columns are
    ignored. Ties are broken by the smaller id. With ``exclude_self``, items that have the same id
    as the query are skipped.

    Rows with a null id, vector or component are dropped. Short and empty vectors are zero-padded.
    Neither queries nor items are deduplicated. The result is empty if either input is empty.
    Vectors may have any dimensionality and norm; a score that overflows 64 bits raises an error
    only if it is in a query's top k.

    ``values_per_block`` is the approximate maximum number of vector components that one task holds
    from each input.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    queries = checkpoint(
        extend(_prepare_vectors(queries), query="monotonically_increasing_id()"),
        "queries",
    )
    items = with_global_index(
        extend(_prepare_vectors(items), shortness="-length"), ["shortness", "vec_id"]
    )
    items = checkpoint(items.drop("shortness"), "items")
    layout = _Layout.measure(queries, items, values_per_block)

    vector_expr = f"CAST(vector AS array<{layout.component_type}>)"
    items = extend(items, vector=vector_expr, block=f"position DIV {layout.block_rows}")
    queries = extend(queries, vector=vector_expr)
    rotation = Rotation.from_gram(_compute_gram_matrix(items, layout.dimensions))

    def scan(query_rows: pa.Table, item_rows: pa.Table) -> pa.Table:
        return _scan_block(query_rows, item_rows, rotation, k, exclude_self)

    def search_blocks(assigned_queries: DataFrame, block_items: DataFrame) -> DataFrame:
        cogroup_keys = ["group", "block"]
        replicated_items = extend(
            block_items, group="explode(sequence(0L, last_group))"
        )
        grouped_queries = assigned_queries.select(
            *cogroup_keys, "query", "vec_id", "vector", "floor"
        ).groupBy(*cogroup_keys)
        cogrouped = grouped_queries.cogroup(
            replicated_items.select(*cogroup_keys, "vec_id", "vector").groupBy(
                *cogroup_keys
            )
        )
        return cogrouped.applyInArrow(
            scan, "query long, query_id long, vec_id long, score long"
        )

    group_expr = f"pmod(xxhash64(query), {layout.n_groups}L)"
    first_pass_queries = extend(
        queries, group=group_expr, block="0L", floor="double('-inf')"
    )
    first_block = extend(items.where("block = 0"), last_group=f"{layout.n_groups - 1}L")
    first_hits = checkpoint(
        search_blocks(first_pass_queries, first_block), "first_hits"
    )
    regrouped = _regroup_queries(queries, first_hits, layout, k)
    remaining_hits = search_blocks(
        *assign_remaining_blocks(regrouped, items.where("block > 0"))
    )
    top_hits = top_n_per_group(
        first_hits.unionByName(remaining_hits), ["query"], ["score DESC", "vec_id"], k
    )
    overflow_error = (
        "raise_error(concat('a score of query ', query_id, ' does not fit 64 bits'))"
    )
    score_expr = (
        f"IF(abs(score) = {OVERFLOW_SENTINEL}, {overflow_error}, score) AS score"
    )
    return top_hits.selectExpr("query_id", "position AS rank", "vec_id", score_expr)


@dataclass(frozen=True)
class _Layout:
    dimensions: int
    component_type: str
    block_rows: int
    n_groups: int
    group_rows: int

    @classmethod
    def measure(
        cls, queries: DataFrame, items: DataFrame, values_per_block: int
    ) -> "_Layout":
        stat_exprs = dict(
            n="count(*)",
            dimensions="coalesce(max(size(vector)), 0)",
            length="coalesce(max(length), 0D)",
        )
        query_stats, item_stats = (
            aggregate(df, [], **stat_exprs).first() for df in (queries, items)
        )
        dimensions = max(1, query_stats.dimensions, item_stats.dimensions)
        max_norm = max(query_stats.length, item_stats.length)
        rows_per_block = max(1, values_per_block // dimensions)
        cores = queries.sparkSession.sparkContext.defaultParallelism
        usable_cores = min(cores, query_stats.n // _MIN_QUERIES_PER_GROUP)
        n_groups = max(1, usable_cores, math.ceil(query_stats.n / rows_per_block))
        return cls(
            dimensions,
            component_type=next(
                name for name, limit in _INTEGER_TYPE_BOUNDS.items() if max_norm < limit
            ),
            block_rows=rows_per_block,
            n_groups=n_groups,
            group_rows=max(1, math.ceil(query_stats.n / n_groups)),
        )


def _prepare_vectors(vectors: DataFrame) -> DataFrame:
    typed_df = project(
        vectors, vec_id="bigint(vec_id)", vector="CAST(vector AS array<bigint>)"
    )
    valid_df = typed_df.where(
        "vec_id IS NOT NULL AND forall(vector, x -> x IS NOT NULL)"
    )
    return extend(
        valid_df, length="sqrt(aggregate(vector, 0D, (sum, x) -> sum + double(x) * x))"
    )


def _regroup_queries(
    queries: DataFrame, first_hits: DataFrame, layout: _Layout, k: int
) -> DataFrame:
    """Add ``floor``, the k-th best score so far, and ``needed``, the minimum item norm to reach it.

    Queries are regrouped by ``needed``, so lower ``group`` numbers must scan down to smaller norms.
    """
    thresholds = aggregate(
        first_hits, ["query"], floor=f"IF(count(*) = {k}, min(score), NULL)"
    )
    bounded = extend(
        lookup(queries, thresholds, ["query"]),
        floor="coalesce(double(floor), double('-inf'))",
        needed="IF(floor > 0, floor / length / (1 + 1e-9), 0D)",
    )
    ordered = with_global_index(bounded, ["needed", "query"])
    return checkpoint(
        extend(ordered, group=f"position DIV {layout.group_rows}"), "open_queries"
    )


def assign_remaining_blocks(
    queries: DataFrame, items: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Return one row per query and block that meets its minimum norm, and those blocks' items.

    Blocks are numbered from 1 in descending order of norm. When blocks and queries are sorted
    together, the number of blocks before a query is therefore the last block it must scan. Groups
    are in ascending order of minimum norm, so a block is scanned by groups 0 to its ``last_group``.
    Blocks that no query needs are pruned.
    """
    blocks = extend(aggregate(items, ["block"], needed="max(length)"), is_query="false")
    combined = checkpoint(
        union_by_name(blocks, extend(queries, is_query="true")), "lengths_and_needs"
    )
    sort_keys = ["-needed", "is_query", "block", "query"]
    with_last_block = with_running_sums(
        combined, [], sort_keys, last_block="int(NOT is_query)"
    )
    active_queries = checkpoint(
        with_last_block.where("is_query AND last_block > 0"), "visitors"
    )

    explode_blocks = "explode(sequence(1L, last_block))"
    group_blocks = extend(
        aggregate(active_queries, ["group"], last_block="max(last_block)"),
        block=explode_blocks,
    )
    last_groups = checkpoint(
        aggregate(group_blocks, ["block"], last_group="max(group)"), "reach"
    )
    return extend(active_queries, block=explode_blocks), items.join(
        broadcast_if_small(last_groups, last_groups), "block"
    )


def _compute_gram_matrix(items: DataFrame, dimensions: int) -> np.ndarray:
    """Compute the Gram matrix X'X of all items, multiplied by ``_random_projection``.

    The size of the result depends only on ``dimensions``.
    """
    compute_partial = partial(_compute_partial_gram, dimensions=dimensions)
    entries = map_batches(
        items.select("vector"), compute_partial, "entry long, product double"
    )
    totals = aggregate(entries, ["entry"], product="sum(product)").toArrow()
    gram = np.zeros((dimensions, min(dimensions, _ROTATION_RANK)))
    gram.flat[totals["entry"].to_numpy()] = totals["product"].to_numpy()
    return gram


def _random_projection(dimensions: int) -> np.ndarray:
    if dimensions <= _ROTATION_RANK:
        return np.eye(dimensions)
    return np.random.default_rng(0).normal(size=(dimensions, _ROTATION_RANK))


def _compute_partial_gram(batches: Batches, dimensions: int) -> Batches:
    projection = _random_projection(dimensions)
    gram = np.zeros(projection.shape)
    for batch in batches:
        values = to_matrix(batch["vector"], dimensions).astype(float)
        gram += values.T @ (values @ projection)
    nonzero_indices = np.flatnonzero(gram)
    yield pa.record_batch(
        dict(entry=nonzero_indices, product=gram.ravel()[nonzero_indices])
    )


def _scan_block(
    query_rows: pa.Table,
    item_rows: pa.Table,
    rotation: Rotation,
    k: int,
    exclude_self: bool,
) -> pa.Table:
    def load_vectors(table: pa.Table) -> PreparedVectors:
        values = to_matrix(table["vector"].combine_chunks(), len(rotation.basis))
        return PreparedVectors(table["vec_id"].to_numpy(), values, rotation)

    queries = load_vectors(query_rows)
    hits = TopKScanner(queries, load_vectors(item_rows), k, exclude_self).run(
        query_rows["floor"].to_numpy()
    )
    columns = dict(
        query=query_rows["query"].to_numpy()[hits.rows],
        query_id=queries.ids[hits.rows],
        vec_id=hits.ids,
        score=hits.scores,
    )
    return pa.table(columns)
