"""Tests that hot keys are split across tasks and scans are column-pruned without changing results."""

import random
from itertools import accumulate
from statistics import median

import pytest

from scoreloom.jobs import results
from scoreloom.operators import ranking
from scoreloom.operators.relational import (
    aggregate,
    first_row_per_group,
    with_group_aggregates,
)
from scoreloom.operators.skew import HotKeys
from scoreloom.plans.corpus import Corpus
from scoreloom.runtime.scratch import store
from scoreloom.runtime.session import HOT_GROUP_ROWS, apply_runtime_defaults
from tests.brute_force.basics import column, group_by
from tests.building import NO_BROADCAST_CONF, make_df
from tests.comparing import collect_dicts


@pytest.fixture(scope="module")
def cluster(session_with):
    """Return a session with thresholds low enough that a few thousand rows trigger skew handling."""
    conf = {
        HOT_GROUP_ROWS: "20",
        **NO_BROADCAST_CONF,
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "8k",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "8k",
        "spark.sql.shuffle.partitions": "32",
    }
    return apply_runtime_defaults(session_with(conf))


@pytest.fixture(scope="module")
def scores(cluster):
    randrange = random.Random(5).randrange
    keys = ["even"] * 400 + [None] * 101 + ["limit"] * 20 + ["over"] * 21 + ["one"]
    values = [float(randrange(40)) for _ in keys]
    return make_df(cluster, key=keys, score=values, id=list(range(len(keys))))


def get_final_plan(df):
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


def test_row_numbers_and_ranks_across_partitions(scores):
    ranked_rows = collect_dicts(
        ranking.with_row_numbers(
            scores,
            ["key"],
            ["score", "id"],
            total="total",
            rank="rank",
            mean_rank="mean",
        )
    )
    assert len(ranked_rows) == scores.count()
    for group in group_by(ranked_rows, "key").values():
        group.sort(key=lambda row: (row["score"], row["id"]))
        values = column(group, "score")
        assert column(group, "position") == list(range(1, len(group) + 1))
        assert column(group, "rank") == [values.index(value) + 1 for value in values]
        assert column(group, "mean") == [
            values.index(v) + (values.count(v) + 1) / 2 for v in values
        ]
        assert set(column(group, "total")) == {len(group)}


@pytest.mark.parametrize("keys", [["key"], []])
def test_running_sums_across_partitions(scores, keys):
    sums_df = ranking.with_running_sums(
        scores, keys, ["score", "id"], total="score", count="1"
    )
    rows = sorted(collect_dicts(sums_df), key=lambda row: (row["score"], row["id"]))
    assert len(rows) == scores.count()
    for group in group_by(rows, "key").values() if keys else [rows]:
        assert column(group, "total") == list(accumulate(column(group, "score")))
        assert column(group, "count") == list(range(1, len(group) + 1))


def test_median_collects_bounded_candidate_list(scores):
    candidates_expr = "sort_array(collect_list(IF(median_candidate, score, NULL)))"
    medians = aggregate(
        ranking.with_median_candidates(scores, ["key"], ["score"]),
        ["key"],
        median=ranking.array_median(candidates_expr),
        collected=f"size({candidates_expr})",
    ).collect()
    groups = group_by(collect_dicts(scores), "key")
    assert {row.key: row.median for row in medians} == {
        key: median(column(rows, "score")) for key, rows in groups.items()
    }
    candidate_counts = {row.key: row.collected for row in medians}
    assert candidate_counts == {"even": 2, None: 1, "limit": 20, "over": 1, "one": 1}


def make_skewed_df(spark):
    columns = ["IF(id % 3 = 0, 0, id) AS key", "md5(string(id)) AS payload"]
    return spark.range(30_000, numPartitions=8).selectExpr(*columns)


def test_group_aggregates_use_skew_join_for_hot_key(cluster):
    counts_df = with_group_aggregates(make_skewed_df(cluster), ["key"], size="count(*)")
    assert "skew=true" in get_final_plan(counts_df)


def test_salted_lookup_balances_partitions(session_with):
    spark = session_with({HOT_GROUP_ROWS: "100", "spark.sql.adaptive.enabled": "false"})
    skewed_df = make_skewed_df(spark)
    sizes_df = aggregate(skewed_df, ["key"], size="count(*)").hint("merge")
    joined_df = HotKeys.find(skewed_df, ["key"]).lookup(
        skewed_df, sizes_df, ["payload"]
    )
    rows = collect_dicts(joined_df.selectExpr("*", "spark_partition_id() AS task"))
    assert len(rows) == 30_000
    assert all(row["size"] == (1 if row["key"] else 10_000) for row in rows)
    assert max(map(len, group_by(rows, "task").values())) < 6_000


def test_first_row_per_group_partially_deduplicates_before_shuffle(cluster):
    plan = get_final_plan(
        first_row_per_group(make_skewed_df(cluster), ["key"], ["payload"])
    )
    assert "1, Partial" in plan.partition("Exchange")[2]


def test_scan_prunes_unused_nested_columns(session_with, odd_dir):
    spark = session_with({"spark.sql.maxMetadataStringLength": "10000"})
    read_schema = get_final_plan(results.result_times(spark, odd_dir)).partition(
        "ReadSchema"
    )[2]
    assert (
        "evaluation_results:array<struct<evaluation_timestamp:string>>" in read_schema
    )
    assert "model_info" not in read_schema


def test_repartitioning_small_input_preserves_column_pruning(session_with, odd_dir):
    spark = session_with({"spark.sql.maxMetadataStringLength": "10000"})
    plan = get_final_plan(results.setup_variants(spark, odd_dir))
    assert "RoundRobinPartitioning" in plan and "score_details" not in plan


def test_detects_hot_key_in_highly_compressible_data(spark):
    cells_df = store(
        spark.range(3_000_000).selectExpr("'board' AS key", "id % 3 AS score"), "cells"
    )
    assert HotKeys.find(cells_df, ["key"]).table.count() == 1


def parse_exchange_columns(plan):
    """Yield the schema string of each Exchange node in a physical plan."""
    if plan.nodeName() == "Exchange":
        yield plan.schema().catalogString()
    children = plan.children()
    for i in range(children.size()):
        yield from parse_exchange_columns(children.apply(i))


def test_prompts_are_shuffled_only_for_fact_join_and_sort(session_with, odd_dir):
    spark = session_with({**NO_BROADCAST_CONF, "spark.sql.adaptive.enabled": "false"})
    corpus = Corpus.open(spark, odd_dir)
    corpus.results = store(corpus.results, "results")
    dfs = (corpus.cleaned_results, corpus.fact_table.orderBy("composite_slug"))
    shuffle_schemas = [
        schema
        for df in dfs
        for schema in parse_exchange_columns(df._jdf.queryExecution().executedPlan())
    ]
    assert (
        len(shuffle_schemas) > 10
        and sum("prompt_template:string" in schema for schema in shuffle_schemas) == 2
    )
