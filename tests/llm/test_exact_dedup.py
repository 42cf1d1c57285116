from collections import Counter, defaultdict

import pytest

from scoreloom.llm import jobs, sql
from scoreloom.llm.exact_dedup import MD5, drop_exact_duplicates, mark_exact_duplicates
from scoreloom.llm.key_filter import KEY_FILTER_BYTES_CONF
from tests.llm.corpora import (
    collect_multiset,
    query_duckdb_multiset,
    documents,
    has_clashing_columns,
    generate_text,
    uses_python_udf,
)
from tests.llm.shuffles import create_mostly_unique_documents, get_shuffle_write_bytes

LONG_TEXT = generate_text(1, 200_000)
ROWS = [
    *[(1, None), (2, ""), (3, " "), (4, "é"), (5, "é"), (6, "Same"), (-7, "same")],
    *[
        (8, LONG_TEXT),
        (9, LONG_TEXT),
        (10, LONG_TEXT + "."),
        (None, "same"),
        (None, "no id"),
        (None, "no id"),
    ],
    *[(11, "repeated"), (11, "repeated"), (12, "repeated"), (11, "same id")],
    *[(doc_id, "same") for doc_id in range(100, 160)],
]
SHUFFLE_JOIN_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.scoreloom.hotGroupRows": "10",
}


def brute_force_deduplicate(rows, choose):
    ids_by_text = defaultdict(list)
    for doc_id, text in rows:
        ids_by_text[text or ""].append(doc_id)
    expected = Counter()
    for text, ids in ids_by_text.items():
        keep_id = choose((doc_id for doc_id in ids if doc_id is not None), default=None)
        for index, doc_id in enumerate(ids):
            expected[doc_id, text, keep_id, len(ids), index == ids.index(keep_id)] += 1
    return expected


@pytest.mark.parametrize(
    "keep, choose, content_hash, settings",
    [
        ("smallest", min, MD5, {}),
        ("largest", max, MD5, SHUFFLE_JOIN_CONF),
        ("smallest", min, "length(content) % 3", SHUFFLE_JOIN_CONF),
        ("largest", max, "0", {}),
        ("smallest", min, MD5, {**SHUFFLE_JOIN_CONF, KEY_FILTER_BYTES_CONF: "0"}),
    ],
    ids=["plain", "hot group", "some collisions", "only collisions", "no filter"],
)
def test_keeps_one_row_per_distinct_text(
    session_with, keep, choose, content_hash, settings
):
    docs_df = documents(session_with(settings), ROWS)
    rows = mark_exact_duplicates(docs_df, keep, content_hash).collect()
    actual = Counter(
        (r.doc_id, r.text or "", r.keep_id, r.group_size, r.kept) for r in rows
    )
    assert actual == brute_force_deduplicate(ROWS, choose)
    assert all(map(has_clashing_columns, rows))


def test_drop_duplicates_preserves_input_columns(spark):
    docs_df = documents(
        spark, [(2, "a", "second"), (1, "a", "first"), (3, None, None)], "kept"
    )
    deduped_df = drop_exact_duplicates(docs_df)
    assert deduped_df.columns == docs_df.columns
    assert collect_multiset(deduped_df, "doc_id", "text", "kept") == {
        (1, "a", "first"): 1,
        (3, None, None): 1,
    }


def test_unique_texts_are_not_shuffled_with_broadcast_disabled(session_with):
    spark = session_with(SHUFFLE_JOIN_CONF)
    docs_df, n_bytes = create_mostly_unique_documents(spark, n_unique=500, n_copies=5)
    shuffle_bytes_before = get_shuffle_write_bytes(spark)
    assert len(drop_exact_duplicates(docs_df).collect()) == 500
    assert 0 < get_shuffle_write_bytes(spark) - shuffle_bytes_before < n_bytes / 5


def test_empty_input_returns_no_rows(spark):
    assert mark_exact_duplicates(documents(spark, [])).collect() == []


def test_job_matches_reference_sql_without_python_udfs(spark, sample_dir):
    result_df = jobs.exact_duplicates(spark, sample_dir)
    assert collect_multiset(result_df) == query_duckdb_multiset(
        sql.EXACT_DUPLICATES, sample_dir, "documents"
    )
    assert not uses_python_udf(result_df)
