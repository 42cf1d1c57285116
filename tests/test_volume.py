"""Tests that shuffle volume and driver-side data stay small. All test data is synthetic."""

import re

import pyarrow.parquet as pq
import pytest

from scoreloom.functions import metrics
from scoreloom.operators import (
    comparability,
    history,
    nested_views,
    ratings,
    resolution,
)
from scoreloom.operators.sieve import Sieve
from scoreloom.plans.corpus import Corpus
from scoreloom.plans.curation import Curation
from scoreloom.plans.details import CELLS, KEYS
from scoreloom.plans.serving import Serving
from scoreloom.plans.tables import Shelf
from scoreloom.runtime.scratch import store
from scoreloom.runtime.session import HOT_GROUP_ROWS
from scoreloom.sinks import packing
from scoreloom.sinks.sorting import KeyRanges, sort_single_pass
from scoreloom.sources.records import read_records, upsert_records
from tests.building import (
    NO_BROADCAST_CONF,
    alias,
    make_document,
    make_df,
    make_record_row,
    write_inputs,
)


def find_plan_nodes(plan, name):
    """Yield every node with the given name in a query plan."""
    if plan.nodeName() == "AdaptiveSparkPlan":
        plan = plan.initialPlan()
    if plan.nodeName() == name:
        yield plan
    children = plan.children()
    for i in range(children.size()):
        yield from find_plan_nodes(children.apply(i), name)


def get_exchange_columns(df, node_name="Exchange"):
    """Return the column names of each exchange in the physical plan (shuffles by default)."""
    plan = df._jdf.queryExecution().executedPlan()
    return [
        set(node.schema().fieldNames()) for node in find_plan_nodes(plan, node_name)
    ]


@pytest.mark.parametrize("stored", [(), ("results", "staged_results")])
def test_deduplication_window_only_processes_duplicate_runs(
    session_with, tmp_path, stored
):
    session = session_with(
        {HOT_GROUP_ROWS: "2", "spark.sql.maxMetadataStringLength": "10000"}
    )
    records = [
        make_record_row(f"data/s/{n}.json", make_document(f"run {n}"))
        for n in range(40)
    ]
    records += [
        make_record_row(f"data/s/nameless {n}.json", make_document(""))
        for n in (0, 1, 1)
    ]
    records.append(
        make_record_row(
            "data/s/again.json", make_document("run 0", retrieved="2026-06-01")
        )
    )
    input_dir = write_inputs(tmp_path, eval_records=records)
    curation = Curation(session, input_dir, shelf=Shelf(stored))
    facts_df = Corpus(read_records(session, input_dir), curation, KEYS).cleaned_results
    plan = facts_df._jdf.queryExecution().optimizedPlan()
    [window] = find_plan_nodes(plan, "Window")
    assert "LeftSemi" in window.toString()
    assert (
        "prompt_template"
        not in facts_df._jdf.queryExecution().executedPlan().toString()
    )
    expected = {row["record_path"] for row in records} - {"data/s/0.json"}
    assert sorted(row.record_path for row in facts_df.collect()) == sorted(expected)


@pytest.mark.parametrize(
    "limit, most_passing", [("1m", 110), ("16", 1000), ("-1", 1000)]
)
def test_prefilter_split_preserves_all_rows_at_any_filter_size(
    session_with, limit, most_passing
):
    df = session_with({"spark.sql.autoBroadcastJoinThreshold": limit}).range(1000)
    splits = Sieve.of(df.where("id < 100"), "id").split(df)
    passing_ids, rejected_ids = (
        [row.id for row in split.collect()] if split else [] for split in splits
    )
    assert set(range(100)) <= set(passing_ids) and len(passing_ids) <= most_passing
    assert sorted(passing_ids + rejected_ids) == list(range(1000))


def test_materialized_facts_use_zstd_compression(spark):
    facts_df = Shelf().keep(
        "facts", lambda: spark.range(10, numPartitions=1), reused=True
    )
    [part_file] = facts_df.inputFiles()
    assert pq.read_metadata(part_file).row_group(0).column(0).compression == "ZSTD"


@pytest.fixture(scope="module")
def serving(session_with, odd_dir):
    """Build the serving tables with broadcast joins disabled and the view inputs materialized."""
    session = session_with(NO_BROADCAST_CONF)
    table_store = Shelf(
        ["fact_table", "group_signals", "described_appearances", "models_dim"]
    )
    corpus = Corpus(
        read_records(session, odd_dir), Curation(session, odd_dir, shelf=table_store)
    )
    corpus.detailed_facts = corpus.fact_table
    return Serving(corpus)


def test_nested_results_shuffle_run_details_once(serving):
    table_names = (
        "fact_table",
        "models_dim",
        "described_appearances",
        "composites_dim",
    )
    view_df = nested_views.results(
        serving.results_view, *serving.corpus.fetch(*table_names)
    )
    assert (
        sum("generation_config" in columns for columns in get_exchange_columns(view_df))
        == 1
    )


def test_full_fact_rows_join_signals_and_payload_in_one_shuffle(serving, odd_dir):
    corpus = Corpus.open(serving.spark, odd_dir)
    for name in ("facts", "documented_facts", "group_signals"):
        setattr(corpus, name, store(getattr(serving.corpus, name), name))
    assert (
        sum(
            "model_strategy" in columns
            for columns in get_exchange_columns(corpus.fact_table)
        )
        == 1
    )


def test_card_join_does_not_shuffle_full_fact_rows(serving, odd_dir):
    corpus = Corpus.open(serving.spark, odd_dir)
    corpus.facts, corpus.group_signals = serving.corpus.fetch("facts", "group_signals")
    corpus.curation = serving.curation
    assert (
        sum(
            "model_strategy" in columns
            for columns in get_exchange_columns(corpus.fact_table)
        )
        == 1
    )


def make_skewed_results_with_names(session, benchmark_expr):
    """Build results skewed on one source and model, join the name lookups and verify the output."""
    results_df = session.range(600).selectExpr(
        "string(id) AS record_path",
        "0 AS result_idx",
        "CASE WHEN id < 500 THEN 'hub' WHEN id < 590 THEN string(id % 9) END AS source_config",
        "CASE id % 3 WHEN 0 THEN 'owl' WHEN 1 THEN concat('elk', id % 40) END AS model_raw",
        f"{benchmark_expr} AS benchmark_raw",
        "IF(id % 2 = 0, 'lab', NULL) AS org_raw",
    )
    kinds, lookups = ("model", "benchmark", "org"), {}
    for kind in kinds:
        join_key = resolution.raw_name_key([kind])
        columns = (
            *join_key,
            "count AS result_count",
            f"upper({kind}_raw) AS {kind}_id",
        )
        lookups[kind,] = store(
            results_df.groupBy(join_key).count().selectExpr(*columns), "spellings"
        )
    expected_df = results_df.selectExpr(
        "*", *(f"upper({kind}_raw) AS {kind}_id" for kind in kinds)
    )
    joined_df = resolution.join_lookups(results_df, lookups)
    assert sorted(joined_df.columns) == sorted(expected_df.columns)
    assert sorted(joined_df.select(expected_df.columns).collect()) == sorted(
        expected_df.collect()
    )
    return joined_df


def test_results_join_all_name_lookups_in_one_shuffle(session_with):
    joined_df = make_skewed_results_with_names(
        session_with(NO_BROADCAST_CONF), "concat('quiz', nullif(id % 5, 0))"
    )
    assert (
        sum("record_path" in columns for columns in get_exchange_columns(joined_df))
        == 1
    )


@pytest.mark.parametrize("n_benchmarks, are_copied", [(5, True), (600, False)])
def test_lookup_join_spreads_skewed_source_across_partitions(
    session_with, n_benchmarks, are_copied
):
    session = session_with(
        {
            HOT_GROUP_ROWS: "20",
            "spark.sql.adaptive.enabled": "false",
            **NO_BROADCAST_CONF,
        }
    )
    joined_df = make_skewed_results_with_names(
        session, f"concat('quiz', id % {n_benchmarks})"
    )
    assert (
        any("_share" in columns for columns in get_exchange_columns(joined_df))
        == are_copied
    )
    partition_sizes_df = (
        joined_df.selectExpr("spark_partition_id() AS task").groupBy("task").count()
    )
    assert max(size for _, size in partition_sizes_df.collect()) < 200


def test_packed_range_count_does_not_grow_with_shuffle_partitions(session_with):
    session = session_with({"spark.sql.shuffle.partitions": "600"})
    ranges = KeyRanges.measure(session.range(2_000_000), ["id"])
    assert ranges.packed and ranges.count == max(
        20, session.sparkContext.defaultParallelism
    )


def test_packed_repartition_uses_two_shuffles_for_many_partitions(spark, monkeypatch):
    monkeypatch.setattr(packing, "_MOST_DIRECT_TARGETS", 4)
    repartitioned_df = packing.repartition_packed(
        spark.range(200, numPartitions=4), 11, "id % 11"
    )
    assert get_exchange_columns(repartitioned_df) == [{"target", "content"}] * 2
    assignments = repartitioned_df.selectExpr("id", "spark_partition_id()").collect()
    assert sorted(map(tuple, assignments)) == [(n, n % 11) for n in range(200)]


def test_large_table_sort_uses_packed_shuffle_and_preserves_values(session_with):
    session = session_with(
        {HOT_GROUP_ROWS: "10", "spark.sql.adaptive.coalescePartitions.enabled": "false"}
    )
    df = session.range(300).selectExpr(
        "id",
        "IF(id % 7 = 0, NULL, concat('é', id % 11)) AS key",
        "timestamp_micros(id * 999999999999) AS time",
        "IF(id % 2 = 0, double('inf'), id / 7) AS score",
        "IF(id % 3 = 0, NULL, struct(id, array(string(id), NULL), map('a', id))) AS nested",
        "IF(id % 5 = 0, NULL, parse_json(string(id))) AS free_form",
    )
    sorted_df = sort_single_pass(df, ["key", "id"], keys_from=df)
    assert get_exchange_columns(sorted_df) == [{"target", "content"}]
    expected_df = df.orderBy(df.key.asc_nulls_last(), "id")
    json_expr = "to_json(struct(*))"
    assert (
        sorted_df.selectExpr(json_expr).collect()
        == expected_df.selectExpr(json_expr).collect()
    )


def test_source_specific_alias_lookup_skips_other_sources(session_with, tmp_path):
    session = session_with({"spark.sql.autoBroadcastJoinThreshold": "256"})
    alias_rows = [
        alias("model", "owl", "common"),
        alias("model", "owl", "special", source="own"),
    ]
    aliases = Curation(
        session, write_inputs(tmp_path, entity_aliases=alias_rows)
    ).entity_aliases
    names_df = make_df(
        session,
        source_config=["own", "other", None, "other"],
        model_raw=[*["owl"] * 3, "elk"],
    )
    resolved_df = resolution.resolve(names_df, aliases, ["model"])
    assert "LeftSemi" in resolved_df._jdf.queryExecution().optimizedPlan().toString()
    assert {tuple(row[:3]) for row in resolved_df.collect()} == {
        ("own", "owl", "special"),
        ("other", "owl", "common"),
        (None, "owl", "common"),
        ("other", "elk", None),
    }


def test_results_view_does_not_rejoin_facts(serving):
    view_df = serving.results_view
    # Cells are shuffled twice: once for ranking and once for the join with signals.
    assert (
        sum("record_path" in columns for columns in get_exchange_columns(view_df)) == 2
    )
    assert (
        view_df.where("source_info.party IS NOT NULL").count()
        == serving.cells.count()
        > 0
    )


def test_leaderboard_join_and_cell_ranking_share_one_shuffle(serving, monkeypatch):
    shuffles = []

    def spy_store(df, name, options):
        shuffles.extend(get_exchange_columns(df))
        return store(df, name, options)

    fresh_serving = Serving(serving.corpus)
    fresh_serving.cells, fresh_serving.board_headers = serving.fetch(
        "cells", "board_headers"
    )
    monkeypatch.setattr("scoreloom.plans.tables.store", spy_store)
    assert fresh_serving.comparison_index.count() == serving.cells.count()
    assert sum("model_key" in columns for columns in shuffles) == 1


def test_metric_kind_prefilter_has_no_false_negatives(spark):
    patterns = metrics.KIND_PATTERNS
    words = re.findall(r"(?<!\\)\w\w+", " ".join(patterns.values()))
    names = [
        *words,
        *map("_".join, zip(words, words[1:])),
        "pass @ 1",
        "kilotokens/per sec",
        "",
    ]
    names += [f"É {name.upper().replace('_', ' ')} (mean)" for name in names]
    inferred_kinds = (
        make_df(spark, name=names)
        .selectExpr("name", metrics.kind_from_name("name"))
        .collect()
    )
    for name, kind in inferred_kinds:
        matching_kinds = (
            k
            for k, pattern in patterns.items()
            if re.search(pattern, name, re.I | re.A)
        )
        assert kind == next(matching_kinds, None)
    assert {kind for _, kind in inferred_kinds} == {*patterns, None}


def test_large_upsert_of_mostly_new_paths_does_not_shuffle_existing_records(
    session_with,
):
    session = session_with({"spark.sql.autoBroadcastJoinThreshold": "16k"})

    def make_records(start, end, content):
        columns = ("md5(string(id)) AS record_path", f"'{content}' AS content")
        return store(session.range(start, end).selectExpr(*columns), "records")

    merged_df = upsert_records(
        make_records(0, 5000, "old"), make_records(4990, 10_000, "new")
    )
    assert get_exchange_columns(merged_df) == []
    assert dict(merged_df.groupBy("content").count().collect()) == {
        "old": 4990,
        "new": 5010,
    }


def test_ratings_fit_does_not_broadcast(spark, monkeypatch):
    broadcasts = []

    def spy_store(df, name):
        broadcasts.extend(get_exchange_columns(df, "BroadcastExchange"))
        return store(df, name)

    monkeypatch.setattr(ratings, "store", spy_store)
    observations_df = make_df(
        spark, model_key=["a", "b"], task=["t", "t"], outcome=[1.0, -1.0]
    )
    fitted = ratings.fit(observations_df, penalty=1.0, tolerance=1e-6)
    strengths = {row.model_key: row.strength for row in fitted.strengths.collect()}
    assert broadcasts == [] and strengths == pytest.approx({"a": 0.5, "b": -0.5})


def test_multi_org_prefilter_drops_single_org_groups(session_with):
    facts_df = (
        session_with({HOT_GROUP_ROWS: "10"})
        .range(400)
        .selectExpr(
            *(f"'x' AS {key}" for key in KEYS),
            "string(id DIV 2) AS group_id",
            "CASE WHEN id < 20 THEN string(id % 2) WHEN id % 4 > 0 THEN 'alone' END AS org_key",
        )
    )
    group_ids = [
        int(row.group_id)
        for row in comparability.prefilter_multi_org_facts(facts_df).collect()
    ]
    assert sorted(group_ids) == [i // 2 for i in range(20)]


def test_history_window_only_processes_reports_with_duplicate_keys(spark, odd_dir):
    staged_df = Corpus.open(spark, odd_dir, [*CELLS, "retrieved_at"]).staged_results
    periods_df = history.build_fact_periods(
        staged_df, history.Months.between("2026-01", "2026-07")
    )
    [window] = find_plan_nodes(
        periods_df._jdf.queryExecution().optimizedPlan(), "Window"
    )
    assert "LeftSemi" in window.toString()


def test_table_above_broadcast_threshold_at_runtime_is_not_broadcast(spark):
    df = spark.range(800_000).selectExpr("md5(string(id)) AS key")
    joined_df = df.join(df.selectExpr("reverse(key) AS key"), "key")
    assert joined_df.collect() == []
    plan = joined_df._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastExchange" not in plan


def test_groups_join_both_divergence_checks_in_one_shuffle(serving):
    shuffles = get_exchange_columns(serving.corpus.divergences)
    assert shuffles and not any("threshold" in columns for columns in shuffles)


def test_org_medians_prune_run_columns(serving):
    medians_df = serving.corpus.organisation_scores.select(
        "group_id", "org_key", "median_score"
    )
    assert (
        "record_path" not in medians_df._jdf.queryExecution().executedPlan().toString()
    )


def test_materialized_cells_use_zstd_compression(spark):
    [part_file] = (
        Shelf()
        .keep("cells", lambda: spark.range(10, numPartitions=1), True)
        .inputFiles()
    )
    assert pq.read_metadata(part_file).row_group(0).column(0).compression == "ZSTD"
