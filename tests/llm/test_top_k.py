import math
from collections import Counter

import numpy as np
import pytest
from pyspark.errors import PySparkException

from scoreloom.llm import jobs, sql
from scoreloom.llm.pruned_scan import Rotation, TopKScanner, PreparedVectors
from scoreloom.llm.top_k import assign_remaining_blocks, top_k_inner_products
from scoreloom.llm.vectors import quantise_vector
from tests.llm.corpora import collect_multiset, query_duckdb_multiset, make_vectors_df


def brute_force_top_k(queries, items, k, skip_own):
    def filter_valid(rows):
        return [
            (vec_id, v)
            for vec_id, v in rows
            if vec_id is not None and v is not None and None not in v
        ]

    top_k = Counter()
    for query_id, query in filter_valid(queries):
        candidates = [
            (vec_id, vector)
            for vec_id, vector in filter_valid(items)
            if not (skip_own and vec_id == query_id)
        ]
        scores = sorted(
            (-sum(a * b for a, b in zip(query, vector)), vec_id)
            for vec_id, vector in candidates
        )
        top_k.update(
            (query_id, rank, vec_id, -score)
            for rank, (score, vec_id) in enumerate(scores[:k], 1)
        )
    return top_k


def make_edge_case_vectors():
    rng = np.random.default_rng(0)
    values = rng.integers(-3, 4, (200, 6)) * rng.choice([1, 1, 5, 90], (200, 1))
    return [
        *[
            (900, None),
            (901, [1, None]),
            (None, [9] * 6),
            (902, []),
            (903, [0] * 6),
            (904, [-7]),
        ],
        *[
            (905, [2**29 + 1] * 6),
            (906, [2**29 + 1] * 5 + [2**29]),
            (907, [1, 2]),
            (907, [1, 2]),
        ],
        *[(vec_id, [300, -300, 5, 5, 5, 5]) for vec_id in range(500, 440, -1)],
        *enumerate(values.tolist()),
    ]


@pytest.mark.parametrize(
    "k, skip_own, block_values",
    [(5, True, 1 << 20), (5, True, 120), (1, False, 120), (400, True, 300)],
)
def test_edge_case_vectors_match_brute_force(spark, k, skip_own, block_values):
    items = make_edge_case_vectors()
    queries = items[:12] + items[12::7]
    top_k_df = top_k_inner_products(
        make_vectors_df(spark, queries),
        make_vectors_df(spark, items),
        k,
        skip_own,
        block_values,
    )
    assert collect_multiset(top_k_df) == brute_force_top_k(queries, items, k, skip_own)


def test_bounds_prune_nearly_all_inner_products():
    rng = np.random.default_rng(1)
    values = (
        rng.normal(size=(20_000, 32)) * 0.8 ** np.arange(32) @ rng.normal(size=(32, 32))
    )
    values = (values * rng.lognormal(3, 0.3, (20_000, 1))).astype(np.int64)
    rotation = Rotation.from_gram((values.T @ values).astype(float))
    queries, items = (
        PreparedVectors(np.arange(len(v)), v, rotation) for v in (values[:300], values)
    )
    scanner = TopKScanner(queries, items, k=10, skip_own=False)
    hits = scanner.run(np.full(300, -np.inf))
    assert np.array_equal(
        hits.scores.reshape(300, 10), -np.sort(-values[:300] @ values.T)[:, :10]
    )
    assert scanner.n_scored < 0.02 * 300 * 20_000 and rotation.stops[-1] < 8


def test_blocks_are_assigned_only_to_groups_whose_norm_threshold_they_meet(spark):
    norm_thresholds = [(0, 0, 3.0), (1, 0, 6.0), (2, 1, 8.0), (3, 2, 20.0)]
    item_norms = [(1, 9.0), (1, 7.0), (2, 6.0), (3, 3.0), (4, 2.0)]
    assignments_df, items_df = assign_remaining_blocks(
        spark.createDataFrame(norm_thresholds, "query long, group long, needed double"),
        spark.createDataFrame(item_norms, "block long, length double"),
    )
    assert collect_multiset(assignments_df, "query", "block") == Counter(
        [(0, 1), (0, 2), (0, 3), (1, 1), (1, 2), (2, 1)]
    )
    assert collect_multiset(items_df, "block", "last_group") == Counter(
        [(1, 1), (1, 1), (2, 0), (3, 0)]
    )


@pytest.mark.parametrize(
    "queries, items", [([], []), ([(1, [1])], []), ([], [(1, [1])])]
)
def test_empty_queries_or_items_return_no_rows(spark, queries, items):
    assert (
        top_k_inner_products(
            make_vectors_df(spark, queries), make_vectors_df(spark, items), 3
        ).collect()
        == []
    )


def test_high_dimensional_vectors_match_brute_force(spark):
    items = list(
        enumerate(np.random.default_rng(2).integers(-9, 10, (300, 5120)).tolist())
    )
    top_k_df = top_k_inner_products(
        make_vectors_df(spark, items[:3]), make_vectors_df(spark, items), 4
    )
    assert collect_multiset(top_k_df) == brute_force_top_k(
        items[:3], items, 4, skip_own=True
    )


def test_int64_overflow_raises_only_for_returned_scores(spark):
    query = (1, [2**32, 2**32])
    items = [
        query,
        (2, [3, 4]),
        (3, [2**33, 1 - 2**33]),
        (4, [-(2**40), 0]),
        (5, [2**31 - 1, 0]),
    ]
    input_dfs = make_vectors_df(spark, [query]), make_vectors_df(spark, items)
    assert collect_multiset(top_k_inner_products(*input_dfs, 3)) == brute_force_top_k(
        [query], items, 3, skip_own=True
    )
    with pytest.raises(PySparkException, match="query 1 does not fit"):
        top_k_inner_products(*input_dfs, 4).collect()


def test_only_finite_vectors_are_quantised(spark):
    vectors = [
        [0.5, -0.001, 0.02],
        None,
        [1.0, None],
        [math.nan],
        [-math.inf],
        [math.inf],
        [],
    ]
    df = spark.createDataFrame([(vector,) for vector in vectors], "v array<float>")
    results = [row[0] for row in df.selectExpr(quantise_vector("v", 64)).collect()]
    assert results == [[32, -1, 1], None, None, None, None, None, []]


def test_job_matches_reference_sql(spark, sample_dir):
    result_df = jobs.nearest_embeddings(spark, sample_dir)
    assert collect_multiset(result_df) == query_duckdb_multiset(
        sql.NEAREST_EMBEDDINGS, sample_dir, "embeddings"
    )
