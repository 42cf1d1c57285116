import hashlib
import math
import os
import random
import re
from collections import Counter
from itertools import compress, pairwise

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from scoreloom.llm import bwt, jobs
from scoreloom.llm.arrays import lengths_to_offsets
from scoreloom.llm.passage_search import SearchResult, search_bucket
from scoreloom.llm.shared_anchors import (
    count_pack_anchors,
    reduce_anchor_bucket,
    bucket_anchor_counts,
)
from scoreloom.llm.substring_dedup import PartitionConfig, remove_repeated_passages
from scoreloom.llm.text_packs import TextPack
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_multiset,
    documents,
    generate_text,
)

BYTE_STRING_LISTS = st.lists(
    st.lists(st.sampled_from([0, 97, 255]), max_size=30).map(bytes), min_size=1
)

PASSAGE = generate_text(1, 60)
LINE = generate_text(2, 12)
LONG = generate_text(3, 30_000)
ROWS = [
    *enumerate(EDGE_CASE_TEXTS, 200),
    *[(5, PASSAGE), (6, PASSAGE[:49]), (7, PASSAGE[:50])],
    (8, f"<{PASSAGE[9:200]}|{PASSAGE[:70]}>"),
    *[
        (5, PASSAGE),
        (None, PASSAGE),
        (None, generate_text(4, 30)),
        (None, generate_text(4, 30)),
    ],
    *[(9, generate_text(5, 20) * 3), (10, "a" * 5000), (11, "a" * 50)],
    *[(12, "ab" * 99), (13, "xb" + "ab" * 40)],
    *[
        (14, "é" * 30 + "è"),
        (15, "©" + "é" * 29 + "ê"),
        (-1, "\x00" * 60),
        (16, "\x00" * 55),
    ],
    *[
        (17, LONG[:30]),
        (18, LONG[30:60]),
        (19, LONG),
        (20, f"{LONG[:90_000]}!{LONG[90_001:]}"),
    ],
    *[
        (doc_id, f"{generate_text(doc_id, 5)} {LINE} {generate_text(-doc_id - 900, 5)}")
        for doc_id in range(30, 90)
    ],
]


def brute_force_deduplicate(rows, window=50):
    texts = [
        (doc_id, math.inf if doc_id is None else doc_id, (t or "").encode())
        for doc_id, t in rows
    ]
    min_rank_by_window = {}
    for _, rank, text in sorted(texts, key=lambda entry: -entry[1]):
        min_rank_by_window.update(
            (text[i : i + window], rank) for i in range(len(text) - window + 1)
        )
    for doc_id, rank, text in texts:
        keep_mask = bytearray([1]) * len(text)
        for i in range(len(text) - window + 1):
            if min_rank_by_window[text[i : i + window]] < rank:
                keep_mask[i : i + window] = bytes(window)
        spans = tuple(run.span() for run in re.finditer(b"\x00+", keep_mask))
        yield doc_id, len(text), keep_mask.count(0), spans, bytes(
            compress(text, keep_mask)
        )


def results(df):
    return Counter(
        (*row[:3], tuple(map(tuple, row.removed)), bytes(row.kept))
        for row in df.collect()
    )


def make_pack(texts, pack_id=0):
    content = np.frombuffer(b"".join(texts), np.uint8)
    return TextPack(
        pack_id,
        pa.array(range(len(texts))),
        lengths_to_offsets([*map(len, texts)]),
        content,
    )


@settings(deadline=None, database=None)
@given(st.lists(BYTE_STRING_LISTS, min_size=1, max_size=4))
def test_bwt_merge_sorts_suffixes_and_computes_lcp(shards):
    transforms, suffixes = [], []
    for strings in shards:
        text = [
            symbol
            for string in strings
            for symbol in (*(byte + 1 for byte in string), bwt.END)
        ]
        transform = bwt.build_bwt(np.array(text, np.uint16))
        transforms.append(transform.symbols)
        suffixes += [
            text[pos : text.index(bwt.END, pos)] for pos in transform.positions
        ]
    interleave, lcp = bwt.merge(transforms, depth=40)
    assert sorted(interleave) == list(range(len(suffixes)))
    assert [suffixes[row] for row in interleave] == sorted(suffixes)
    expected_lcp = [
        len(os.path.commonprefix(pair)) for pair in pairwise(sorted(suffixes))
    ]
    assert lcp.tolist() == [0, *expected_lcp]


@settings(deadline=None, database=None)
@given(BYTE_STRING_LISTS, st.integers(1, 6), st.sampled_from([1, 20, 1000]))
def test_min_owner_is_first_string_containing_each_window(
    strings, window, shard_symbols
):
    content = np.frombuffer(b"".join(strings), np.uint8)
    lengths = np.array([*map(len, strings)])
    owners = bwt.min_owner_per_window(
        content, lengths, np.arange(len(strings)), window, shard_symbols
    )
    assert owners.tolist() == [
        (
            [string[pos : pos + window] in other for other in strings].index(True)
            if pos + window <= len(string)
            else string_index
        )
        for string_index, string in enumerate(strings)
        for pos in range(len(string))
    ]


def test_fragments_cover_each_window_once_with_content_defined_anchors():
    texts = [(text or "").encode() for _, text in ROWS]
    pack = make_pack(texts)
    anchor_by_window = {}
    positions = []
    for anchor, start, n_windows in zip(*pack.fragments(50)):
        for pos in range(start, start + n_windows):
            assert (
                anchor_by_window.setdefault(
                    pack.content[pos : pos + 50].tobytes(), anchor
                )
                == anchor
            )
            positions.append(pos)
    assert positions == [
        pos for start, end in pairwise(pack.offsets) for pos in range(start, end - 49)
    ]


def test_flushing_hot_anchors_early_does_not_change_results():
    packs = [
        make_pack([LINE.encode(), generate_text(pack_id // 2, 40).encode()], pack_id)
        for pack_id in range(9)
    ]

    def reduce_anchors(max_buffered):
        bucketed_counts = (
            bucket_anchor_counts(count_pack_anchors(pack, 50), n_buckets=1)
            for pack in packs
        )
        rows = pa.Table.from_batches(
            reduce_anchor_bucket(bucketed_counts, 3, max_buffered)
        ).to_pylist()
        return sorted(
            (r["pack_id"], anchor, anchor in r["hot"])
            for r in rows
            for anchor in r["shared"]
        )

    assert reduce_anchors(max_buffered=1) == reduce_anchors(max_buffered=10**6)
    assert {is_hot for _, _, is_hot in reduce_anchors(max_buffered=1)} == {True, False}


@pytest.mark.parametrize(
    "sizes",
    [
        PartitionConfig(),
        PartitionConfig(300, 20_000, 30_000, hot_fragments=5),
        PartitionConfig(1, hot_fragments=0),
    ],
    ids=["large pieces", "small pieces", "every anchor hot"],
)
def test_edge_case_documents_match_brute_force(spark, sizes):
    deduped_df = remove_repeated_passages(documents(spark, ROWS), 50, sizes)
    assert results(deduped_df) == Counter(brute_force_deduplicate(ROWS))


def test_bwt_merge_finds_exact_duplicates_across_shards(monkeypatch):
    text = LONG[: bwt.SHARD_SYMBOLS].encode()
    starts = pa.array([[0], [7]], pa.list_(pa.int32()))
    duplicates = dict(
        pack_id=[1, 2],
        starts=starts,
        route=[0, 0],
        content=[text] * 2,
        first_doc=[1, 2],
    )
    n_fragments = len(make_pack([text]).fragments(50).starts)

    def run_search(corpus_count=3):
        strings = pa.table(
            duplicates | dict(copies=[1, 1], totals=[[corpus_count] * n_fragments] * 2)
        )
        rows = search_bucket(strings, 50, SearchResult.open_fragments).to_pylist()
        ranges = [
            (row["pack_id"], row["starts"], row["lengths"])
            for row in rows
            if row["lengths"]
        ]
        return ranges, {row["first_doc"] for row in rows if row["content"]}

    def concat_without_merging(transforms, depth):
        size = sum(map(len, transforms))
        return bwt.MergedBwt(np.arange(size), np.zeros(size, int))

    assert run_search() == ([(2, [7], [len(text)])], {1})
    assert run_search(corpus_count=2) == ([(2, [7], [len(text)])], set())
    monkeypatch.setattr(bwt, "merge", concat_without_merging)
    assert run_search() == ([], {1, 2})


def test_hot_line_exceeding_bucket_capacity_is_deduplicated_in_multiple_rounds(spark):
    rows = [(i // 2, f"{i % 7} {LINE}") for i in range(60, 0, -1)]
    config = PartitionConfig(pack_bytes=1, bucket_bytes=350, hot_fragments=10)
    deduped_df = remove_repeated_passages(documents(spark, rows), 50, config)
    assert results(deduped_df) == Counter(brute_force_deduplicate(rows))


@pytest.mark.parametrize("window", [8, 17])
def test_dense_repeats_match_brute_force(session_with, window):
    spark = session_with({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    rng = random.Random(window)
    rows = [
        (rng.randrange(60), "".join(rng.choices("ab", k=rng.randrange(300))))
        for _ in range(80)
    ]
    deduped_df = remove_repeated_passages(
        documents(spark, rows), window, PartitionConfig(2000, hot_fragments=40)
    )
    assert results(deduped_df) == Counter(brute_force_deduplicate(rows, window))


@pytest.mark.parametrize(
    "rows", [[], [(1, None), (2, "")], [(1, PASSAGE), (2, LINE)]], ids=len
)
def test_documents_without_repeats_are_unchanged(spark, rows):
    assert results(remove_repeated_passages(documents(spark, rows))) == Counter(
        brute_force_deduplicate(rows)
    )


def test_job_matches_brute_force(spark, sample_dir, sample_documents):
    expected = brute_force_deduplicate(
        [(doc["doc_id"], doc["text"]) for doc in sample_documents]
    )
    assert collect_multiset(jobs.repeated_passages(spark, sample_dir)) == {
        (*id_and_counts, len(spans), hashlib.sha256(deduped_text).hexdigest()): 1
        for *id_and_counts, spans, deduped_text in expected
    }
