import hashlib
import math
from collections import Counter

import numpy as np
import pytest

from scoreloom.llm import jobs
from scoreloom.llm.grid_cells import CellCache, choose_cell_bits
from scoreloom.llm.vector_codes import TrainingConfig, decode, encode, train_codebooks
from tests.llm.corpora import (
    collect_multiset,
    has_clashing_columns,
    get_physical_plan,
    read_rows,
    make_vectors_df,
    write_embeddings,
)


def nearest(subvector, centroids):
    """Return (squared distance, index) of the nearest centroid, breaking ties by lowest index."""
    return min(
        (sum((a - b) ** 2 for a, b in zip(subvector, centroid)), index)
        for index, centroid in enumerate(centroids)
    )


def brute_force_quantise(rows, config):
    """Return the product quantisation codebooks and each row's (code, error).

    `rows` must be (id, vector) pairs in the order used to initialise the centroids.
    """
    width = math.ceil(max(len(vector) for _, vector in rows) / config.parts)
    padded = [vector + [0] * (width * config.parts - len(vector)) for _, vector in rows]
    codebooks, assignments = [], []
    for start in range(0, width * config.parts, width):
        subvectors = [vector[start : start + width] for vector in padded]
        centroids = subvectors[: config.entries]
        for _ in range(config.rounds):
            clusters = [[] for _ in centroids]
            for subvector in subvectors:
                clusters[nearest(subvector, centroids)[1]].append(subvector)
            centroids = [
                [sum(column) // len(cluster) for column in zip(*cluster)] or centroid
                for centroid, cluster in zip(centroids, clusters)
            ]
        codebooks.append(centroids)
        assignments.append([nearest(subvector, centroids) for subvector in subvectors])
    encoded = [
        (bytes(i for _, i in row), sum(d for d, _ in row)) for row in zip(*assignments)
    ]
    return codebooks, encoded


def brute_force_job_output(embeddings):
    valid_rows = [
        row
        for row in sorted(embeddings, key=lambda row: row["vec_id"])
        if row["embedding"] is not None
        and all(x is not None and math.isfinite(x) for x in row["embedding"])
    ]
    rows = [
        (row["vec_id"], [math.floor(4096 * x) for x in row["embedding"]])
        for row in valid_rows
    ]
    codebooks, encoded = brute_force_quantise(rows, jobs.CODEBOOK_CONFIG)
    serialised = ",".join(
        str(x) for centroids in codebooks for centroid in centroids for x in centroid
    )
    error_by_label = Counter()
    for row, (_, error) in zip(valid_rows, encoded):
        error_by_label[row["label"]] += error
    digest = hashlib.sha256(serialised.encode()).hexdigest()
    return Counter(
        (row["vec_id"], code.hex(), error, error_by_label[row["label"]], digest)
        for row, (code, error) in zip(valid_rows, encoded)
    )


@pytest.mark.parametrize("cell_bits", [0, 1, 3, 9])
@pytest.mark.parametrize("max_bytes", [1, 1 << 16])
def test_cell_cache_finds_first_nearest_centroid_for_any_cell_size(
    cell_bits, max_bytes
):
    rng = np.random.default_rng(cell_bits)
    centroids = rng.integers(-6, 7, (12, 3))[[0, *range(12)]]
    cache = CellCache(centroids, cell_bits, max_bytes)
    for points in rng.integers(-9, 10, (3, 500, 3)):
        indexes, distances = cache.nearest(points)
        expected = [nearest(point, centroids.tolist()) for point in points.tolist()]
        assert list(zip(distances, indexes)) == expected


def test_cell_cache_computes_few_boxes_and_distances_for_clustered_points():
    rng = np.random.default_rng(0)
    centroids = rng.integers(-2000, 2000, (64, 4))
    points = centroids[rng.integers(64, size=50_000)] + rng.integers(
        -60, 60, (50_000, 4)
    )
    cache = CellCache(centroids, choose_cell_bits(centroids) - 2)
    cache.nearest(points)
    assert cache.n_boxes < 0.02 * len(points) and cache.n_distances < 0.05 * 64 * len(
        points
    )


def test_edge_case_vectors_match_brute_force(spark):
    values = np.random.default_rng(1).integers(-4, 5, (120, 7)).tolist()
    valid_rows = [
        (-5, [1] * 7),
        (-5, [1] * 7),
        (-5, [2] * 7),
        (-1, []),
        *enumerate(values),
    ]
    valid_rows += [(500, [-9]), (None, [3] * 7)]
    invalid_rows = [(-9, None), (-8, [1, None])]
    config = TrainingConfig(parts=3, entries=6, rounds=3)
    df = make_vectors_df(spark, invalid_rows + valid_rows[::-1])
    codebooks = train_codebooks(df, config)
    expected_codebooks, expected_codes = brute_force_quantise(valid_rows, config)
    assert codebooks.entries.tolist() == expected_codebooks

    rows = decode(encode(df, codebooks), codebooks).collect()
    assert Counter((row.vec_id, row.code, row.error) for row in rows) == Counter(
        [
            (-9, None, None),
            (-8, None, None),
            *((n, *c) for (n, _), c in zip(valid_rows, expected_codes)),
        ]
    )
    for row in rows:
        assert has_clashing_columns(row) and (row.decoded is None) == (row.code is None)
        if row.code is not None:
            assert nearest(row.vector + [0] * 9, [row.decoded])[0] == row.error
    assert (
        encode(make_vectors_df(spark, [(1, [0] * 10)]), codebooks).first().code is None
    )


def test_distances_and_sums_are_exact_beyond_int64_range(spark):
    rows = list(
        enumerate([[2**62, 1], [-(2**62), 2], [2**62 + 4, 3], [2**62 + 9, 2**40]])
    )
    config = TrainingConfig(parts=2, entries=2, rounds=2)
    codebooks = train_codebooks(make_vectors_df(spark, rows, partitions=1), config)
    expected_codebooks, expected_codes = brute_force_quantise(rows, config)
    assert codebooks.entries.tolist() == expected_codebooks
    actual = (
        encode(make_vectors_df(spark, [*rows, (9, [0, 0])]), codebooks)
        .orderBy("vec_id")
        .collect()
    )
    assert [(row.code, row.error) for row in actual] == [
        *expected_codes,
        (b"\x01\x00", None),
    ]


def test_empty_training_data_produces_null_codes(spark):
    codebooks = train_codebooks(make_vectors_df(spark, []))
    [row] = decode(
        encode(make_vectors_df(spark, [(1, [1])]), codebooks), codebooks
    ).collect()
    assert (row.code, row.error, row.decoded) == (None, None, None)


def test_config_rejects_more_than_256_entries():
    with pytest.raises(ValueError):
        TrainingConfig(entries=257)


def test_encoding_does_not_shuffle(spark):
    df = spark.range(50).selectExpr("id AS vec_id", "array(id, -id) AS vector")
    codebooks = train_codebooks(df, TrainingConfig(parts=2, entries=4, rounds=1))
    assert "Exchange" not in get_physical_plan(encode(df, codebooks))


def test_job_matches_brute_force(spark, sample_dir):
    expected = brute_force_job_output(read_rows(sample_dir, "embeddings"))
    assert collect_multiset(jobs.embedding_codes(spark, sample_dir)) == expected


def test_job_handles_small_input_with_invalid_rows_and_skewed_label(
    session_with, tmp_path
):
    spark = session_with(
        {
            "spark.scoreloom.hotGroupRows": "2",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
        }
    )
    values = np.random.default_rng(2).normal(size=(30, 8)).tolist()
    rows = [(n, vector, [None, None, 1][n % 3]) for n, vector in enumerate(values)]
    rows += [
        (-1, None, 1),
        (-2, [math.nan] * 8, 1),
        (-3, [math.inf] * 8, 1),
        (-4, [None] * 8, 1),
    ]
    input_dir = write_embeddings(spark, tmp_path, [*rows, rows[4]])
    expected = brute_force_job_output(read_rows(input_dir, "embeddings"))
    assert collect_multiset(jobs.embedding_codes(spark, input_dir)) == expected
    assert jobs.embedding_codes(
        spark, write_embeddings(spark, tmp_path / "none", [])
    ).isEmpty()
