import numpy as np
import pytest

from scoreloom.errors import InputError
from scoreloom.llm import jobs
from scoreloom.llm.saved_models import load_model, save_model
from scoreloom.llm.url_filter import UrlModel, classify_urls
from scoreloom.llm.vector_codes import Codebooks, decode, train_codebooks
from scoreloom.llm.whitening import WhiteningModel, fit_whitening, whiten
from scoreloom.sinks.tables import read_table, write_table
from tests.llm.corpora import collect_multiset, read_rows, make_vectors_df


def read_quantised_embeddings(folder, steps):
    rows = read_rows(folder, "embeddings")
    return {
        row["vec_id"]: np.floor(steps * np.array(row["embedding"])).astype(int)
        for row in rows
    }


def test_saved_codebooks_decode_job_output(spark, sample_dir, tmp_path):
    codes_df = jobs.embedding_codes(spark, sample_dir, model_dir=str(tmp_path))
    codebooks = load_model(spark, Codebooks, str(tmp_path))
    binary_codes_df = codes_df.selectExpr("vec_id", "error", "unhex(code) AS code")
    decoded = decode(binary_codes_df, codebooks).collect()
    embeddings = read_quantised_embeddings(sample_dir, jobs.CODE_STEPS)
    assert (
        len(decoded) == len(embeddings)
        and codes_df.first().codebooks_sha256 == codebooks.digest()
    )
    assert all(
        ((embeddings[row.vec_id] - row.decoded) ** 2).sum() == row.error
        for row in decoded
    )


def test_saved_whitening_model_reproduces_job_output(spark, sample_dir, tmp_path):
    whitened_df = jobs.whitened_embeddings(spark, sample_dir, model_dir=str(tmp_path))
    vec_id, vector = read_quantised_embeddings(
        sample_dir, jobs.QUANTISATION_STEPS
    ).popitem()
    input_df = make_vectors_df(
        spark, [(vec_id, (vector + jobs.WHITENING_OFFSET).tolist())]
    )
    components_df = whitened_df.where(f"vec_id = {vec_id}").sort("component")
    expected = [row.whitened for row in components_df.collect()]
    actual = (
        whiten(input_df, load_model(spark, WhiteningModel, str(tmp_path)))
        .first()
        .whitened
    )
    assert len(actual) == jobs.WHITENED_COMPONENTS and actual == pytest.approx(
        expected, abs=1e-12
    )


def test_saved_url_model_reproduces_probabilities(spark, sample_dir, tmp_path):
    expected_df = jobs.url_verdicts(spark, sample_dir, model_dir=str(tmp_path))
    model = load_model(spark, UrlModel, str(tmp_path))
    actual_df = classify_urls(
        jobs.read_table(spark, sample_dir, "pages"), jobs.URL_RULES, model
    )
    assert model.slope > 0 and collect_multiset(
        actual_df, *expected_df.columns
    ) == collect_multiset(expected_df)


def test_empty_models_preserve_shape_and_can_be_overwritten(spark, tmp_path):
    folder = str(tmp_path)
    int64_limits = np.array([[[2**63 - 1, -(2**63)]]])
    save_model(spark, train_codebooks(make_vectors_df(spark, [])), folder)
    save_model(spark, fit_whitening(make_vectors_df(spark, []), components=2), folder)
    assert load_model(spark, Codebooks, folder).entries.shape == (8, 0, 1)
    save_model(spark, Codebooks(int64_limits), folder)
    assert (
        load_model(spark, Codebooks, folder).entries.tolist() == int64_limits.tolist()
    )
    assert load_model(spark, WhiteningModel, folder).axes.shape == (0, 0)


def test_loading_missing_or_partial_model_raises(spark, tmp_path):
    folder = str(tmp_path / "whole")
    partial_folder = str(tmp_path / "partial")
    save_model(
        spark,
        fit_whitening(make_vectors_df(spark, [(1, [1]), (2, [5])]), components=1),
        folder,
    )
    with pytest.raises(InputError, match="no table url_model"):
        load_model(spark, UrlModel, folder)
    without_axes_df = read_table(spark, folder, "whitening").where("field != 'axes'")
    write_table(without_axes_df, partial_folder, "whitening")
    with pytest.raises(InputError, match="lacks axes"):
        load_model(spark, WhiteningModel, partial_folder)
