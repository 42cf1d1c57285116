import math
from fractions import Fraction

import numpy as np
import pytest

from scoreloom.llm import jobs
from scoreloom.llm.whitening import (
    compute_covariance,
    fit_whitening,
    identity_error,
    whiten,
)
from tests.llm.corpora import (
    has_clashing_columns,
    get_physical_plan,
    read_rows,
    make_vectors_df,
    write_embeddings,
)


def generate_correlated_vectors(n_rows, dimensions, seed=0):
    rng = np.random.default_rng(seed)
    correlated = rng.normal(size=(n_rows, dimensions)) @ rng.normal(
        size=(dimensions, dimensions)
    )
    return (30 * correlated).astype(np.int64)


def compute_exact_covariance(values):
    columns = [
        [x - Fraction(sum(column), len(column)) for x in column]
        for column in zip(*values)
    ]
    return [
        [float(sum(map(Fraction.__mul__, a, b)) / len(a)) for b in columns]
        for a in columns
    ]


@pytest.mark.parametrize(("scale", "offset"), [(1, 0), (1, 2**62), (2**33, -(10**6))])
@pytest.mark.parametrize("partitions", [1, 5])
def test_covariance_is_correctly_rounded(spark, scale, offset, partitions):
    values = (generate_correlated_vectors(41, 5) * scale + offset).tolist()
    _, covariance = compute_covariance(
        make_vectors_df(spark, list(enumerate(values)), partitions)
    )
    assert covariance.tolist() == compute_exact_covariance(values)


def test_whitening_handles_edge_case_vectors(spark):
    valid_vectors = [
        *generate_correlated_vectors(60, 4).tolist(),
        [5],
        [],
        [1, 2, 3, 4],
        [1, 2, 3, 4],
    ]
    df = make_vectors_df(
        spark, [*enumerate(valid_vectors), (100, None), (101, [1, None, 3, 4, 5])]
    )
    whitening = fit_whitening(df, components=3, fill=7)
    rows = whiten(df, whitening).orderBy("vec_id").collect()

    padded = np.array([vector + [7] * (4 - len(vector)) for vector in valid_vectors])
    left_vectors, singular_values, _ = np.linalg.svd(
        padded - padded.mean(axis=0), full_matrices=False
    )
    actual = np.array([row.whitened for row in rows[:-2]])
    expected = left_vectors[:, :3] * math.sqrt(len(valid_vectors))
    assert actual == pytest.approx(expected * np.sign(actual[0] * expected[0]))
    assert whitening.explained == pytest.approx(
        singular_values[:3] ** 2 / (singular_values**2).sum()
    )
    assert all(axis[np.abs(axis).argmax()] > 0 for axis in whitening.axes.T)
    assert [row.whitened for row in rows[-2:]] == [None, None]
    assert all(map(has_clashing_columns, rows))
    assert (
        whiten(make_vectors_df(spark, [(None, [1] * 5)]), whitening).first().whitened
        is None
    )


@pytest.mark.parametrize(
    ("values", "rank"),
    [
        ([], 0),
        ([[], []], 0),
        ([[3, 4]] * 3, 0),
        ([[1, 2, 7], [2, 4, 7], [5, 10, 7]], 1),
        ([[1, 0], [-1, 0], [0, 1], [0, -1]], 2),
    ],
    ids=["no rows", "no dimensions", "constant", "on a line", "equal variances"],
)
def test_drops_zero_variance_components(spark, values, rank):
    df = make_vectors_df(spark, list(enumerate(values)))
    whitened_df = whiten(df, fit_whitening(df, components=9))
    assert [len(row.whitened) for row in whitened_df.collect()] == [rank] * len(values)
    assert identity_error(whitened_df, rank) < 1e-12


def test_fits_high_dimensional_vectors(spark):
    values = np.random.default_rng(3).integers(-50, 50, (12, 700))
    whitening = fit_whitening(
        make_vectors_df(spark, list(enumerate(values.tolist()))), components=32
    )
    singular_values = np.linalg.svd(values - values.mean(axis=0), compute_uv=False)
    assert whitening.variances == pytest.approx(singular_values[:11] ** 2 / 12)


def test_whitening_error_detects_data_drift(spark):
    values = generate_correlated_vectors(200, 3)
    whitening = fit_whitening(
        make_vectors_df(spark, list(enumerate(values.tolist()))), 3
    )
    drifted_df = make_vectors_df(spark, list(enumerate((2 * values + 50).tolist())))
    assert identity_error(whiten(drifted_df, whitening), 3) == pytest.approx(3)


def test_distance_is_null_on_int64_overflow(spark):
    df = make_vectors_df(spark, [(1, [-(2**40)]), (2, [1]), (3, [2**40])])
    distance_expr = fit_whitening(df, 1).mean.scaled_distance("vector")
    assert dict(df.selectExpr("vec_id", distance_expr).collect()) == {
        1: None,
        2: 4,
        3: None,
    }


def test_whitening_does_not_shuffle(spark):
    df = spark.range(50).selectExpr("array(id, id * id) AS vector")
    assert "Exchange" not in get_physical_plan(whiten(df, fit_whitening(df, 2)))


def test_job_matches_brute_force(spark, sample_dir):
    embeddings = sorted(
        read_rows(sample_dir, "embeddings"), key=lambda row: row["vec_id"]
    )
    values = (
        np.floor(64 * np.array([row["embedding"] for row in embeddings])).astype(int)
        + 10**6
    )
    n = len(values)
    centred = values - values.mean(axis=0)
    variances, axes = np.linalg.eigh(centred.T @ centred / n)
    expected = (centred @ axes / np.sqrt(variances))[:, :-33:-1]

    table = (
        jobs.whitened_embeddings(spark, sample_dir)
        .orderBy("vec_id", "component")
        .toArrow()
    )
    actual = {
        name: table[name].to_numpy().reshape(n, 32) for name in table.column_names
    }
    assert (actual["vec_id"].T == [row["vec_id"] for row in embeddings]).all()
    assert (actual["component"] == np.arange(1, 33)).all() and (actual["n"] == n).all()
    assert (
        actual["deviation"].T == ((n * values - values.sum(axis=0)) ** 2).sum(axis=1)
    ).all()
    assert np.allclose(actual["explained"], variances[:-33:-1] / variances.sum())
    assert np.allclose(
        actual["whitened"], expected * np.sign(actual["whitened"][0] * expected[0])
    )
    assert (
        len(np.unique(actual["identity_error"])) == 1
        and actual["identity_error"].max() < 1e-12
    )


def test_job_drops_null_and_non_finite_embeddings(spark, tmp_path):
    rows = [
        (1, [0.0], 1),
        (2, [1.0], None),
        (3, None, 1),
        (4, [math.nan], 1),
        (5, [None], 1),
    ]
    actual = jobs.whitened_embeddings(
        spark, write_embeddings(spark, tmp_path, rows)
    ).collect()
    assert sorted(actual) == [(1, 1, 2, 64**2, -1, 1, 0), (2, 1, 2, 64**2, 1, 1, 0)]
    assert jobs.whitened_embeddings(
        spark, write_embeddings(spark, tmp_path / "none", [])
    ).isEmpty()
