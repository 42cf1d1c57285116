from collections import Counter
from fractions import Fraction

import pytest

from scoreloom.llm import jobs
from scoreloom.llm.mixing import MixConfig, assign_cyclic_weights, build_mix, plan_mix
from scoreloom.llm.prefix_sums import with_global_index
from tests.llm.corpora import (
    collect_multiset,
    documents,
    has_clashing_columns,
    generate_text,
)

RECIPE = MixConfig(scale=1.5, max_epochs=2)
ROWS = [
    *[
        (doc_id, generate_text(doc_id, 400 + doc_id % 90), "hot")
        for doc_id in range(300)
    ],
    *[(doc_id, generate_text(doc_id, 30), "Ünder") for doc_id in range(300, 500)],
    *[
        (500, generate_text(500, 60_000).replace("e ", "e\t\n "), "long"),
        (501, "a\xa0b c", "Z"),
    ],
    *[
        (502, None, "blank"),
        (503, " \n", "blank"),
        (None, "no id", ""),
        (504, "", "hot"),
    ],
    *[(505, "said three times", None)] * 3,
]


def size_of(text):
    return len((text or "").encode().split())


def brute_force_targets(rows):
    sizes = Counter()
    for _, text, source in rows:
        sizes[source] += size_of(text)
    sorted_sources = sorted(sizes, key=lambda source: (source is None, source or ""))
    weights = {source: (3, 1, 2)[i % 3] for i, source in enumerate(sorted_sources)}
    capped = {}
    while True:
        remaining_budget = Fraction(3, 2) * sizes.total() - sum(capped.values())
        uncapped_weight = sum(
            weights[source] for source in sizes if source not in capped
        )
        shares = {
            s: remaining_budget * weights[s] / uncapped_weight
            for s in sizes
            if s not in capped
        }
        newly_capped = {
            s: 2 * sizes[s] for s, share in shares.items() if share > 2 * sizes[s]
        }
        if not newly_capped:
            return sizes, capped | shares
        capped |= newly_capped


def assert_meets_targets(plan, rows):
    sizes, targets = brute_force_targets(rows)
    assert Counter((r.doc_id, r["size"]) for r in plan) == Counter(
        (r[0], size_of(r[1])) for r in rows
    )
    for source, target in targets.items():
        source_rows = [row for row in plan if row.source == source]
        assert all(
            r.source_size == sizes[source] and r.target == pytest.approx(target)
            for r in source_rows
        )
        assert abs(sum(row.taken for row in source_rows) - target) <= 0.5
        epochs = [
            Fraction(row.taken, row["size"]) for row in source_rows if row["size"]
        ] or [0]
        assert 0 <= min(epochs) and max(epochs) <= min(2, min(epochs) + 1)
        assert sum(epoch.denominator > 1 for epoch in epochs) <= 1


@pytest.fixture(scope="module")
def docs(spark):
    return documents(spark, ROWS, "source").selectExpr("*", "-1L AS n_chars")


@pytest.fixture(scope="module")
def weights(docs):
    return assign_cyclic_weights(docs, (3, 1, 2))


@pytest.fixture(scope="module")
def plan(docs, weights):
    return plan_mix(docs, weights, RECIPE).collect()


def test_each_source_meets_its_target(plan):
    assert_meets_targets(plan, ROWS)


def test_sampling_is_deterministic_for_a_given_seed(session_with, plan):
    spark = session_with(
        {"spark.sql.shuffle.partitions": "3", "spark.scoreloom.hotGroupRows": "2"}
    )
    docs = documents(spark, reversed(ROWS), "source")
    weights = assign_cyclic_weights(docs, (3, 1, 2))
    assert collect_multiset(plan_mix(docs, weights, RECIPE)) == Counter(
        map(tuple, plan)
    )
    assert collect_multiset(
        plan_mix(docs, weights, MixConfig(1.5, 2, seed=1))
    ) != Counter(map(tuple, plan))


def test_mix_matches_planned_word_counts(docs, weights, plan):
    mixed_df = build_mix(docs, weights, RECIPE, length_column="n_chars")
    assert mixed_df.dtypes == docs.dtypes
    texts = {doc_id: text for doc_id, text, _ in ROWS}
    word_counts = Counter()
    for row in mixed_df.collect():
        assert texts[row.doc_id].startswith(row.text) and has_clashing_columns(row)
        assert row.n_chars == (-1 if row.text == texts[row.doc_id] else len(row.text))
        word_counts[row.doc_id] += size_of(row.text)
    assert word_counts == sum(
        (Counter({row.doc_id: row.taken}) for row in plan), Counter()
    )


def group_words_by_document(mixed_df):
    word_counts = Counter()
    for row in mixed_df.collect():
        word_counts[row.doc_id] += size_of(row.text)
    return word_counts


def test_salting_sources_does_not_change_mix(session_with, plan):
    spark = session_with(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.scoreloom.hotGroupRows": "50",
        }
    )
    docs = documents(spark, ROWS, "source")
    mixed_df = build_mix(docs, assign_cyclic_weights(docs, (3, 1, 2)), RECIPE)
    assert group_words_by_document(mixed_df) == sum(
        (Counter({r.doc_id: r.taken}) for r in plan), Counter()
    )


@pytest.mark.parametrize(
    "scale, sizes", [(0.5, [4, 4, 2]), (1, [4] * 5), (1.4, [4] * 7)]
)
def test_budget_cutoff_can_fall_within_duplicate_rows(spark, scale, sizes):
    docs = documents(spark, [(1, "four words five times", "one")] * 5, "source")
    weights = spark.sql("SELECT 'one' AS source, 1 AS weight")
    texts = [row.text for row in build_mix(docs, weights, MixConfig(scale)).collect()]
    assert sorted(map(size_of, texts), reverse=True) == sizes


def test_untruncated_documents_are_not_shuffled(spark, docs, weights, tmp_path):
    docs.write.parquet(str(tmp_path / "docs"))
    stored_df = spark.read.parquet(str(tmp_path / "docs")).selectExpr(
        "*", "_metadata.file_name"
    )
    mixed_df = build_mix(stored_df, weights, RECIPE).selectExpr(
        "file_name", "spark_partition_id()"
    )
    shuffled_counts = sorted(collect_multiset(mixed_df).values(), reverse=True)[
        len(stored_df.inputFiles()) :
    ]
    assert sum(shuffled_counts) <= weights.count()


def test_sources_without_positive_weight_are_not_sampled(spark, docs):
    weights = spark.createDataFrame(
        [("Z", 1.0), ("hot", -1.0), ("long", None)], "source string, weight double"
    )
    assert collect_multiset(
        plan_mix(docs, weights, RECIPE).where("taken > 0"), "doc_id", "taken"
    ) == {(501, 4): 1}


def test_empty_input_returns_no_rows(spark):
    docs = documents(spark, [], "source")
    weights = assign_cyclic_weights(docs, (1,))
    assert (
        plan_mix(docs, weights, RECIPE).collect()
        == build_mix(docs, weights, RECIPE).collect()
        == []
    )


def test_global_index_is_contiguous_across_range_partitions(session_with):
    spark = session_with({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    indexed_df = with_global_index(
        spark.range(500).selectExpr("id * 37 % 500 AS value"), ["value"]
    )
    assert collect_multiset(indexed_df, "value", "position") == {
        (i, i): 1 for i in range(500)
    }


def test_job_meets_source_targets(spark, sample_dir, sample_documents):
    rows = [(doc["doc_id"], doc["text"], doc["source"]) for doc in sample_documents]
    assert_meets_targets(jobs.source_mix(spark, sample_dir).collect(), rows)
