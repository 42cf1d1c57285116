import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
import xxhash

from scoreloom.llm import jobs
from scoreloom.llm.components import connected_components
from scoreloom.llm.hamming_balls import build_hamming_edges
from scoreloom.llm.key_filter import KEY_FILTER_BYTES_CONF
from scoreloom.llm.simhash import (
    drop_near_duplicates,
    fingerprint,
    group_near_duplicates,
)
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_multiset,
    documents,
    has_clashing_columns,
    generate_text,
)
from tests.llm.shuffles import create_mostly_unique_documents, get_shuffle_write_bytes

BASE_TEXT = generate_text(1, 1500)
ROWS = [
    *enumerate(EDGE_CASE_TEXTS, 20),
    *[(doc_id, f"{BASE_TEXT} {doc_id}") for doc_id in range(5, 15)],
    *[
        (5, BASE_TEXT.upper()),
        (None, BASE_TEXT),
        (3, "one two"),
        (3, "one two"),
        (3, "three four five"),
    ],
    *[(None, "has no id at all"), (None, "has no id at all")],
]


def reference_fingerprint(text):
    words = (text or "").encode().lower().split()
    shingles = [words[i : i + 3] for i in range(max(len(words) - 2, bool(words)))]
    hashes = [xxhash.xxh64_intdigest(b" ".join(shingle), 42) for shingle in shingles]
    hashes = np.array(hashes, np.uint64)
    return sum(
        1 << bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
    )


def brute_force_groups(values, max_distance):
    groups = []
    for value in set(values):
        matching_groups = [
            g
            for g in groups
            if any(((value ^ v) % 2**64).bit_count() <= max_distance for v in g)
        ]
        groups = [
            *(group for group in groups if group not in matching_groups),
            {value}.union(*matching_groups),
        ]
    return groups


def brute_force_components(rows):
    fingerprints = [(doc_id, reference_fingerprint(text)) for doc_id, text in rows]
    components = []
    for group in brute_force_groups([value for _, value in fingerprints], 3):
        members = [(doc_id, value) for doc_id, value in fingerprints if value in group]
        min_doc_id = min(
            (doc_id for doc_id, _ in members if doc_id is not None), default=None
        )
        components.append((min_doc_id, members))
    return components


@pytest.mark.parametrize(
    "text", [*EDGE_CASE_TEXTS[1:], "A b", "a b c d", "a a a " * 30_000], ids=len
)
def test_fingerprint_matches_bitwise_majority_vote(text):
    assert fingerprint(text.encode()) % 2**64 == reference_fingerprint(text)


@pytest.mark.parametrize(
    "max_distance, max_cell_variants",
    [(0, 10**6), (1, 10**6), (3, 10**6), (3, 4000), (4, 10**6)],
)
def test_hamming_edge_components_match_brute_force(
    spark, max_distance, max_cell_variants
):
    rng, values = random.Random(max_distance), set()
    for value in [0, 2**63, *(rng.getrandbits(64) for _ in range(20))]:
        for _ in range(20):
            values.add(value - 2**63)
            value ^= sum(1 << bit for bit in rng.sample(range(64), rng.randint(1, 5)))
    fingerprints_df = spark.createDataFrame(pa.table({"fingerprint": sorted(values)}))
    roots_df = connected_components(
        build_hamming_edges(fingerprints_df, max_distance, max_cell_variants)
    )
    groups = brute_force_groups(values, max_distance)
    assert collect_multiset(roots_df) == {
        (v, min(group)): 1 for group in groups for v in group - {min(group)}
    }


def test_hamming_edges_are_independent_of_row_order(spark):
    rng = random.Random(1)
    values = list(
        {sum(1 << bit for bit in rng.sample(range(40, 60), 3)) for _ in range(150)}
    )
    values += [value ^ 1 for value in values[:30]]
    forward_edges_df, reversed_edges_df = (
        build_hamming_edges(
            spark.createDataFrame(pa.table({"fingerprint": ordered_values})), 3
        )
        for ordered_values in (values, values[::-1])
    )
    assert collect_multiset(forward_edges_df) == collect_multiset(reversed_edges_df)


def test_connected_components_handles_long_chains_and_large_stars(spark):
    chain_nodes = random.Random(1).sample(range(200), 200)
    edges = [(max(pair), min(pair)) for pair in zip(chain_nodes, chain_nodes[1:])]
    edges += [(2000, leaf) for leaf in range(1000, 2000)] * 2
    roots_df = connected_components(spark.createDataFrame(edges, "high long, low long"))
    expected = [(node, 0) for node in range(1, 200)] + [
        (node, 1000) for node in range(1001, 2001)
    ]
    assert collect_multiset(roots_df) == Counter(expected)


def test_groups_edge_case_documents(session_with):
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.scoreloom.hotGroupRows": "2",
    }
    rows = group_near_duplicates(documents(session_with(settings), ROWS)).collect()
    assert Counter(
        (r.doc_id, r.fingerprint % 2**64, r.component_id) for r in rows
    ) == Counter(
        (*member, min_doc_id)
        for min_doc_id, members in brute_force_components(ROWS)
        for member in members
    )


@pytest.mark.parametrize(
    "settings",
    [{}, {KEY_FILTER_BYTES_CONF: "0", "spark.sql.autoBroadcastJoinThreshold": "-1"}],
    ids=["filtered", "all shuffled"],
)
def test_keeps_one_document_per_group(session_with, settings):
    deduped_rows = drop_near_duplicates(
        documents(session_with(settings), ROWS)
    ).collect()
    expected_ids = Counter(min_doc_id for min_doc_id, _ in brute_force_components(ROWS))
    assert (
        Counter(row.doc_id for row in deduped_rows) == expected_ids
        and 6 not in expected_ids
    )
    assert all(map(has_clashing_columns, deduped_rows))


def test_retained_texts_are_not_shuffled(spark):
    docs, n_bytes = create_mostly_unique_documents(spark, n_unique=500, n_copies=5)
    shuffle_bytes_before = get_shuffle_write_bytes(spark)
    assert len(drop_near_duplicates(docs).collect()) == 500
    assert 0 < get_shuffle_write_bytes(spark) - shuffle_bytes_before < n_bytes / 5


def test_empty_input_returns_no_rows(spark):
    assert drop_near_duplicates(documents(spark, [])).collect() == []
    assert group_near_duplicates(documents(spark, [])).collect() == []


def test_job_matches_brute_force(spark, sample_dir, sample_documents):
    components = brute_force_components(
        [(d["doc_id"], d["text"]) for d in sample_documents]
    )
    assert collect_multiset(jobs.near_duplicates(spark, sample_dir)) == {
        (doc_id, f"{value:016x}", min_doc_id): 1
        for min_doc_id, members in components
        for doc_id, value in members
    }
