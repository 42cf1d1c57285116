import hashlib
import struct
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import explode, expr
from tokenizers import Tokenizer

from scoreloom.errors import InputError
from scoreloom.llm import jobs
from scoreloom.llm.bpe import (
    ByteLevelBpe,
    decode_documents,
    encode_and_decode,
    encode_documents,
)
from scoreloom.llm.merge_trees import MergeTable, merge_pieces
from scoreloom.llm.tokenizing import PieceCache, get_tokenizer_path
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_multiset,
    documents,
    has_clashing_columns,
    get_physical_plan,
    generate_text,
)


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(get_tokenizer_path(jobs.BYTE_TOKENIZER))


@pytest.fixture(scope="module")
def tokenizer():
    return jobs.load_byte_tokenizer()


def encode_with_library(library, text):
    return library.encode(text or "", add_special_tokens=False).ids


def encode_with_tokenizer(tokenizer, texts):
    return tokenizer.encode(
        pa.array([text.encode() for text in texts], pa.binary())
    ).to_pylist()


def brute_force_merge(symbols, merges):
    ranks = {
        (left, right): (rank, merged)
        for rank, (left, right, merged) in enumerate(merges)
    }
    while candidates := [
        (ranks[p], pos) for pos, p in enumerate(pairwise(symbols)) if p in ranks
    ]:
        (_, merged), pos = min(candidates)
        symbols = [*symbols[:pos], merged, *symbols[pos + 2 :]]
    return symbols


@pytest.mark.parametrize("n_pieces", [12, 900], ids=["alone", "in step"])
def test_merge_pieces_merges_leftmost_lowest_rank_pair(n_pieces):
    # The first merge rule depends on the output of a later rule.
    merges = [
        (4, 0, 8),
        (0, 0, 3),
        (0, 1, 4),
        (3, 3, 5),
        (2, 4, 6),
        (1, 1, 7),
        (8, 8, 9),
    ]
    rng = np.random.default_rng(1)
    pieces = [
        rng.integers(3, size=rng.integers(1, 40)).tolist() for _ in range(n_pieces)
    ]
    lengths = np.array([len(piece) for piece in pieces])
    ids, offsets = merge_pieces(np.concatenate(pieces), lengths, MergeTable(merges))
    merged = [ids[start:end].tolist() for start, end in pairwise(offsets)]
    assert merged == [brute_force_merge(piece, merges) for piece in pieces]


@settings(deadline=None, database=None)
@given(st.lists(st.text() | st.text(" \n'stael1.<|>")))
def test_encode_matches_reference_tokenizer(library, tokenizer, texts):
    assert encode_with_tokenizer(tokenizer, texts) == [
        encode_with_library(library, text) for text in texts
    ]


def test_character_classes_match_reference_tokenizer(library, tokenizer):
    code_points = [
        *range(0x3000),
        *range(0x3000, 0xD800, 7),
        *range(0xE000, 0x33500, 7),
    ]
    texts = [
        "".join(f"{chr(code)}'s " for code in chunk)
        for chunk in np.array_split(code_points, 100)
    ]
    assert encode_with_tokenizer(tokenizer, texts) == [
        encode_with_library(library, text) for text in texts
    ]


@settings(deadline=None, database=None)
@given(st.lists(st.lists(st.integers(0, 300) | st.integers(50_200, 50_300))))
def test_decode_matches_reference_tokenizer(library, tokenizer, id_lists):
    decoded = tokenizer.decode(pa.array(id_lists, pa.list_(pa.int32()))).to_pylist()
    assert decoded == [
        library.decode(ids, skip_special_tokens=False) for ids in id_lists
    ]


def test_cache_resets_when_full():
    cache = PieceCache(
        lambda pieces: pa.array([[len(piece)] for piece in pieces]), max_bytes=1
    )
    assert cache.encode(pa.array([["ab", "c", "ab"], []])).to_pylist() == [
        [2, 1, 2],
        [],
    ]
    assert cache.encode(pa.array([["c", "defg"]])).to_pylist() == [[1, 4]]


def test_edge_case_documents_round_trip(spark, library, tokenizer):
    texts = [
        *EDGE_CASE_TEXTS,
        "a" * 100_000,
        generate_text(1, 200_000),
        "twice",
        "twice",
    ]
    docs_df = documents(
        spark, [(index % 5 or None, text) for index, text in enumerate(texts)]
    )
    rows = decode_documents(encode_documents(docs_df, tokenizer), tokenizer).collect()
    assert len(rows) == len(texts)
    for row in rows:
        assert row.token_ids == encode_with_library(library, row.text)
        assert row.decoded == (row.text or "") and has_clashing_columns(row)


def test_round_trip_is_lossy_only_for_invalid_utf8(spark, tokenizer):
    # The last value is deliberately invalid UTF-8.
    texts_expr = "array(NULL, '', 'héllo  world', string(X'61FF'))"
    docs_df = documents(spark, [(1, "")]).withColumn("text", explode(expr(texts_expr)))
    rows = encode_and_decode(docs_df, tokenizer).drop("text").collect()
    assert [row.decoded for row in rows] == ["", "", "héllo  world", "a\ufffd"]
    assert all(map(has_clashing_columns, rows))


def test_encodes_once_when_token_ids_are_reused(spark, tokenizer):
    df = decode_documents(
        encode_documents(documents(spark, [(1, "a")]), tokenizer), tokenizer
    )
    assert (
        get_physical_plan(df.selectExpr("size(token_ids)", "decoded")).count("mapped(")
        == 2
    )


def test_decode_skips_null_and_unknown_ids(spark, tokenizer):
    rows = [(None, "old"), ([64, None, -1, 2**40, 65], "old")]
    df = spark.createDataFrame(rows, "token_ids array<long>, decoded string")
    assert collect_multiset(decode_documents(df, tokenizer), "decoded") == {
        ("",): 1,
        ("ab",): 1,
    }


def test_empty_input_returns_no_rows(spark, tokenizer):
    assert encode_documents(documents(spark, []), tokenizer).collect() == []


def test_rejects_unsupported_tokenizer_type():
    with pytest.raises(InputError):
        ByteLevelBpe.from_file(get_tokenizer_path(jobs.WORD_TOKENIZER))


def test_job_computes_digests_for_every_document(
    spark, library, sample_dir, sample_documents
):
    expected = {}
    for doc in sample_documents:
        ids = encode_with_library(library, doc["text"])
        packed = struct.pack(f"<{len(ids)}I", *ids)
        digests = (
            hashlib.sha256(data).hexdigest() for data in (packed, doc["text"].encode())
        )
        expected[doc["doc_id"], len(ids), *digests] = 1
    assert collect_multiset(jobs.bpe_round_trip(spark, sample_dir)) == expected
