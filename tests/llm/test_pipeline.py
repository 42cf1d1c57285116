from collections import Counter

import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from scoreloom.errors import InputError
from scoreloom.llm import jobs
from scoreloom.llm.tokenizing import get_tokenizer_path
from tests.llm.corpora import documents, has_clashing_columns, generate_text

# Synthetic languages with different letter frequencies.
ALPHABETS = {"aa": "aaabbcdeklm", "zz": "zzyyxüeklmr"}


def run_stages(spark, docs, folder):
    results = {}
    for name, stage in corpus_pipeline.STAGES:
        stage(spark, docs, str(folder)).write.parquet(str(folder / name))
        results[name] = docs = spark.read.parquet(str(folder / name))
    return results


def test_each_stage_processes_previous_stage_output(spark, tmp_path):
    clean_rows = [
        (
            doc_id,
            generate_text(doc_id, 80, ALPHABETS[lang]),
            lang,
            [None, "one", "two"][doc_id % 3],
        )
        for doc_id, lang in enumerate([*ALPHABETS] * 40)
    ]
    long_text = generate_text(100, 50_000, ALPHABETS["aa"])
    edge_case_rows = [
        *[(100, long_text, "aa", "one"), (101, long_text + " abba", None, "two")],
        *[
            (102, *clean_rows[0][1:]),
            clean_rows[1],
            (None, generate_text(103, 50, ALPHABETS["zz"]), None, None),
        ],
        *[
            (104, None, "aa", "one"),
            (105, "", "aa", "one"),
            (106, "дом и сад", None, "one"),
        ],
    ]
    docs = documents(spark, clean_rows + edge_case_rows, "lang", "source")
    *stage_dfs, tokens_df = run_stages(spark, docs, tmp_path).values()
    assert all(df.dtypes == docs.dtypes for df in stage_dfs)

    identified, exact_deduped, near_deduped, mixed = (df.collect() for df in stage_dfs)
    assert Counter(row.doc_id for row in identified) == Counter(
        [*range(80), 1, 100, 101, 102, None]
    )
    assert Counter(row.doc_id for row in exact_deduped) == Counter(
        [*range(1, 80), 100, 101, 102, None]
    )
    assert Counter(row.doc_id for row in near_deduped) == Counter(
        [*range(1, 80), 100, 102, None]
    )
    n_words_before, n_words_after = (
        sum(len(row.text.split()) for row in rows) for rows in (near_deduped, mixed)
    )
    assert n_words_after == pytest.approx(1.5 * n_words_before, abs=2)
    assert all(map(has_clashing_columns, mixed))

    tokenizer = Tokenizer.from_file(get_tokenizer_path(jobs.BYTE_TOKENIZER))
    decoded = Counter(
        (row.doc_id, tokenizer.decode(row.token_ids)) for row in tokens_df.collect()
    )
    assert decoded == Counter((row.doc_id, row.text) for row in mixed)
    assert tokens_df.where("NOT round_trips").isEmpty()


def test_every_stage_handles_null_and_empty_texts(spark, tmp_path):
    rows = [(1, None, None, None), (2, "", "aa", "one"), (None, None, None, None)]
    docs = documents(spark, rows, "lang", "source")
    counts = [
        stage(spark, docs, str(tmp_path)).count() for _, stage in corpus_pipeline.STAGES
    ]
    assert counts == [0, 1, 1, 0, 3]


def test_unlabelled_documents_require_saved_model(spark, tmp_path):
    rows = [
        (n, generate_text(n, 80, ALPHABETS[lang]), lang)
        for n, lang in enumerate([*ALPHABETS] * 20)
    ]
    labelled_df = documents(spark, rows, "lang")
    unlabelled_df = labelled_df.selectExpr("doc_id", "text", "string(NULL) AS lang")
    with pytest.raises(InputError, match="no language was learnt"):
        corpus_pipeline.keep_known_languages(spark, unlabelled_df, str(tmp_path))
    jobs.fit_language_model(labelled_df).save(spark, str(tmp_path))
    assert (
        corpus_pipeline.keep_known_languages(
            spark, unlabelled_df, str(tmp_path)
        ).count()
        == 40
    )


def test_empty_input_returns_no_tokens(spark, tmp_path):
    documents(spark, [], "lang", "source").write.parquet(
        str(tmp_path / "documents.parquet")
    )
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []


def test_end_to_end_run_samples_each_document_at_most_twice(
    spark, sample_dir, sample_documents
):
    doc_counts = Counter(
        row.doc_id for row in corpus_pipeline.run(spark, sample_dir).collect()
    )
    texts = [doc["text"] for doc in sample_documents if doc["doc_id"] in doc_counts]
    assert max(doc_counts.values()) == 2
    assert len(set(texts)) == len(texts) > len(sample_documents) / 2
