import random
import string
import zlib
from dataclasses import replace

import numpy as np
import pyarrow as pa
import pytest
import regex

from scoreloom.errors import InputError
from scoreloom.llm import jobs
from scoreloom.llm.calibration import calibrate
from scoreloom.llm.language_id import (
    LanguageModel,
    Network,
    TrainingConfig,
    drop_unidentified,
    identify_languages,
    hash_subwords,
    train_language_model,
)
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_multiset,
    documents,
    has_clashing_columns,
    generate_text,
)

# Synthetic languages with different letter frequencies.
ALPHABETS = {"aa": "aaabbcdeklm", "nn": "nnoopeklmrs", "zz": "zzyyxüeklmr"}
SMALL_TRAINING_CONFIG = TrainingConfig(max_documents=150, lessons=2000)


def make_labelled_rows():
    rows = [
        (n, generate_text(n, 30, ALPHABETS[lang]), lang)
        for n, lang in enumerate([*ALPHABETS] * 100)
    ]
    return [
        *rows,
        *rows[:5],
        (900, None, "aa"),
        (901, "12 34", "nn"),
        (None, "abba", None),
    ]


@pytest.fixture(scope="module")
def model(spark):
    return train_language_model(
        documents(spark, make_labelled_rows(), "lang"), SMALL_TRAINING_CONFIG
    )


def get_sorted_subwords(text):
    return sorted(np.concatenate([[], *hash_subwords(text.encode(), 30)]).tolist())


def test_subwords_are_per_word_ngrams():
    assert len(get_sorted_subwords("abc")) == 3 + 4 + 3 + 2
    assert get_sorted_subwords("ÄB, 12  c!") == sorted(
        get_sorted_subwords("äb") + get_sorted_subwords("c")
    )
    assert get_sorted_subwords("12 ́ ...") == []


def test_long_text_preserves_subwords_across_chunks():
    words = generate_text(1, 7000).split()
    assert get_sorted_subwords(" ".join(words)) == sorted(
        b for word in words for b in get_sorted_subwords(word)
    )


def test_identifies_edge_case_documents(spark, model):
    mostly_zz_text = f"{generate_text(1, 2000, ALPHABETS['aa'])} {generate_text(2, 100_000, ALPHABETS['zz'])}"
    known_rows = [
        (1, mostly_zz_text, "aa"),
        *[(None, generate_text(1000, 20, ALPHABETS["nn"]), None)] * 2,
    ]
    unknown_rows = [
        (2, None, "aa"),
        (3, "", "aa"),
        (4, "12 ?!", "aa"),
        (5, "дом и сад у реки", "aa"),
    ]
    docs = documents(spark, known_rows + unknown_rows, "score")
    rows = {row.doc_id: row for row in identify_languages(docs, model).collect()}

    assert (rows[1].lang_pred, rows[None].lang_pred) == ("zz", "nn")
    assert all(
        (rows[n].lang_pred, rows[n].score, rows[n].rejected) == ("und", 0, True)
        for n in (2, 3, 4)
    )
    assert (
        rows[5].rejected and rows[5].lang_pred in ALPHABETS and 0 < rows[5].score < 0.6
    )
    assert all(map(has_clashing_columns, rows.values()))
    assert collect_multiset(drop_unidentified(docs, model)) == collect_multiset(
        documents(spark, known_rows, "score")
    )


def test_training_is_independent_of_row_order_and_ids(spark, model):
    rows = [(7, text, lang) for _, text, lang in reversed(make_labelled_rows())]
    retrained = train_language_model(
        documents(spark, rows, "lang").repartition(5), SMALL_TRAINING_CONFIG
    )
    assert np.array_equal(retrained.network.embeddings, model.network.embeddings)
    assert retrained.calibration == model.calibration


@pytest.mark.parametrize("rows", [[], [(1, "some words", None)]])
def test_model_trained_without_labels_rejects_all_documents(spark, rows):
    docs = documents(spark, rows, "lang")
    identified_df = identify_languages(
        docs, train_language_model(docs, SMALL_TRAINING_CONFIG)
    )
    assert [(r.lang_pred, r.rejected) for r in identified_df.collect()] == [
        ("und", True)
    ] * len(rows)


def test_drop_unidentified_raises_when_model_has_no_languages(spark):
    docs = documents(spark, [(1, "some words", None), (2, "12", "aa")], "lang")
    with pytest.raises(InputError, match="no language was learnt"):
        drop_unidentified(docs, train_language_model(docs, SMALL_TRAINING_CONFIG))


def test_duplicates_and_texts_without_letters_do_not_skew_training(spark):
    noise_df = spark.range(300_000).selectExpr(
        "id AS doc_id",
        "IF(id % 9 = 0, string(id), 'page not found') AS text",
        "'nn' AS lang",
    )
    docs = documents(spark, make_labelled_rows(), "lang").select(*noise_df.columns)
    noisy_model = train_language_model(docs.union(noise_df), SMALL_TRAINING_CONFIG)
    baseline_model = train_language_model(
        docs.union(noise_df.where("doc_id = 1")), SMALL_TRAINING_CONFIG
    )
    assert np.array_equal(
        noisy_model.network.embeddings, baseline_model.network.embeddings
    )
    assert noisy_model.calibration == baseline_model.calibration

    languages = enumerate([*ALPHABETS] * 50, 5000)
    held_out_rows = [
        (n, generate_text(n, 30, ALPHABETS[lang]), lang) for n, lang in languages
    ]
    filtered_df = drop_unidentified(
        documents(spark, held_out_rows, "lang"), noisy_model
    )
    assert identify_languages(filtered_df, noisy_model).where(
        "lang_pred = lang"
    ).count() == len(held_out_rows)


def test_training_scales_to_hundreds_of_languages(spark):
    rng = random.Random(0)
    alphabets = {
        f"l{n}": rng.sample(string.ascii_lowercase + "äöüßéèçñ", 6) for n in range(300)
    }
    rows = [
        (n, generate_text(n, 40, alphabets[lang]), lang)
        for n, lang in enumerate([*alphabets] * 11)
    ]
    large_model = train_language_model(documents(spark, rows[300:], "lang"))
    identified_df = identify_languages(
        documents(spark, rows[:300], "lang"), large_model
    )
    assert identified_df.where("lang_pred = lang AND NOT rejected").count() > 0.97 * 300


def reference_buckets(text, bits):
    def hash_ngram(ngram):
        value = 0
        for char in ngram:
            value = (value ^ value >> 15 ^ ord(char)) * 0x9E3779B1 % 2**32
        return value >> 32 - bits

    words = (
        regex.findall(r"[\p{L}\p{M}]+", text) if regex.search(r"\p{L}", text) else []
    )
    padded_words = (
        "\x01" + "".join(char.lower()[0] for char in word) + "\x01" for word in words
    )
    ngrams = (
        w[i : i + n]
        for w in padded_words
        for n in (1, 2, 3, 4)
        for i in range(len(w) - n + 1)
    )
    return [hash_ngram(ngram) for ngram in ngrams if ngram != "\x01"]


def test_subwords_and_scores_match_reference_implementation(spark, model):
    texts = [
        *filter(None, EDGE_CASE_TEXTS),
        *(generate_text(n, n, "anzeklmü ,") for n in range(1, 30)),
    ]
    for row in identify_languages(documents(spark, enumerate(texts)), model).collect():
        assert get_sorted_subwords(row.text) == sorted(reference_buckets(row.text, 30))
        if buckets := reference_buckets(row.text, SMALL_TRAINING_CONFIG.bucket_bits):
            logits = (
                model.network.embeddings[buckets].mean(0, float) @ model.network.weights
            )
            exp_logits = np.exp(logits / model.calibration.temperature)
            assert row.lang_pred == model.languages[logits.argmax()]
            assert row.score == pytest.approx(
                exp_logits.max() / exp_logits.sum(), rel=1e-4
            )


def test_tie_predicts_first_language_and_is_rejected(spark, model):
    tied_network = Network(
        model.network.embeddings, model.network.weights[:, [0, 2, 2]]
    )
    docs = documents(spark, [(1, generate_text(1, 30, ALPHABETS["zz"]))])
    row = identify_languages(docs, replace(model, network=tied_network)).first()
    assert (row.lang_pred, row.rejected) == ("nn", True)


def test_model_save_load_round_trip(spark, model, tmp_path):
    model.save(spark, str(tmp_path))
    loaded = LanguageModel.load(spark, str(tmp_path))
    assert (loaded.languages, loaded.calibration) == (
        model.languages,
        model.calibration,
    )
    assert np.array_equal(loaded.network.embeddings, model.network.embeddings)
    assert np.array_equal(loaded.network.weights, model.network.weights)


def held_out(spark, margins, is_first_class):
    logits = [[margin, 0.0] for margin in margins.tolist()]
    return spark.createDataFrame(
        pa.table({"logits": logits, "label": np.int32(~is_first_class)})
    )


def test_calibration_recovers_temperature_of_overconfident_logits(spark):
    rng = np.random.default_rng(0)
    margins = rng.normal(0, 2, 5000)
    is_first_class = rng.random(5000) < 1 / (1 + np.exp(-margins))
    assert (
        calibrate(
            held_out(spark, 4 * margins, is_first_class), error_cost=2
        ).temperature
        == 4
    )


def test_calibrated_threshold_rejects_incorrect_predictions(spark):
    margins = np.repeat([4.0, 8.0], [40, 4000])
    calibration = calibrate(held_out(spark, margins, margins > 5), error_cost=2)
    incorrect_score, correct_score = 1 / (
        1 + np.exp(-np.array([4, 8]) / calibration.temperature)
    )
    assert 2 / 3 < incorrect_score < calibration.threshold <= correct_score


def test_job_is_accurate_on_held_out_documents(spark, sample_dir, sample_documents):
    labels = {doc["doc_id"]: doc["lang"] for doc in sample_documents}
    rows = jobs.document_languages(spark, sample_dir).collect()
    assert {row.doc_id: row.held_out for row in rows} == {
        doc_id: zlib.crc32(str(doc_id).encode()) % 4 == 2 for doc_id in labels
    }
    held_out_rows = [row for row in rows if row.held_out]
    assert (
        np.mean([row.lang_pred == labels[row.doc_id] for row in held_out_rows]) > 0.97
    )
    assert np.mean([row.rejected for row in held_out_rows]) < 0.03
    assert all(0 <= row.score <= 1 for row in rows)
