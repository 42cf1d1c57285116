"""Check approximations against exact values, and models against an optimum or held-out data."""

import math
import random

import numpy as np
import pytest

from scoreloom.jobs import analytics
from scoreloom.operators import ratings
from scoreloom.operators.prediction import ScoreModel
from tests.brute_force.basics import column, group_by, md5, mean
from tests.brute_force.hierarchy import count_distinct
from tests.brute_force.views import LEADERBOARD_KEY, CELL_KEY
from tests.building import make_df
from tests.comparing import assert_rows_match, collect_dicts


def test_approx_distinct_counts_are_within_tolerance(
    spark, sample_dir, sample_expected
):
    results_by_source = group_by(sample_expected.results, "source_config") | {
        "": sample_expected.results
    }
    estimates = collect_dicts(analytics.approx_corpus_counts(spark, sample_dir))
    assert sorted(column(estimates, "source_config")) == sorted(results_by_source)
    keys_by_count_column = {
        "model_count": ["model_raw"],
        "benchmark_count": ["evaluation_name"],
        "pair_count": ["model_raw", "evaluation_name"],
    }
    for row in estimates:
        results = results_by_source[row["source_config"]]
        assert row["result_count"] == len(results)
        for name, keys in keys_by_count_column.items():
            assert row[name] == pytest.approx(
                count_distinct(results, *keys), rel=0.05, abs=2
            )


def test_approx_quantiles_are_within_rank_error_bounds(
    spark, sample_dir, sample_expected
):
    groups = group_by(sample_expected.clean_facts, "benchmark_key", "metric_key")
    rows = collect_dicts(analytics.approx_score_quantiles(spark, sample_dir))
    assert len(rows) == sum(None not in key for key in groups)
    for row in rows:
        scores = sorted(
            column(groups[row["benchmark_key"], row["metric_key"]], "score")
        )
        count = len(scores)
        assert (row["fact_count"], row["lowest"], row["highest"]) == (
            count,
            scores[0],
            scores[-1],
        )
        for percentile in (10, 50, 90, 99):
            low = (percentile - 1) * count // 100
            high = math.ceil((percentile + 1) * count / 100)
            assert row[f"p{percentile}"] in scores[max(low - 1, 0) : high]


def solve_exact_strengths(observations, penalty):
    unknowns = sorted({(side, row[side]) for row in observations for side in (0, 1)})
    column_index = {unknown: index for index, unknown in enumerate(unknowns)}
    design = np.zeros((len(observations), len(unknowns)))
    for row, (model, task, _) in zip(design, observations):
        row[column_index[0, model]], row[column_index[1, task]] = 1, -1
    outcomes = np.array([outcome for _, _, outcome in observations])
    solution = np.linalg.solve(
        design.T @ design + penalty * np.eye(len(unknowns)), design.T @ outcomes
    )
    return {name: value for (side, name), value in zip(unknowns, solution) if side == 0}


def test_model_strengths_match_exact_solution(spark, sample_dir, sample_expected):
    observations = [
        (
            cell["model_key"],
            tuple(cell[key] for key in LEADERBOARD_KEY),
            cell["percentile"] - 0.5,
        )
        for cell in sample_expected.leaderboard_cells
        if cell["percentile"] is not None
    ]
    expected = {
        model: 1 + value
        for model, value in solve_exact_strengths(observations, 5).items()
    }
    rows = analytics.model_strengths(spark, sample_dir).collect()
    assert {row.model_key: row.rating for row in rows} == pytest.approx(
        expected, rel=0.002
    )
    assert sum(row.board_count for row in rows) == len(observations)


def test_ratings_handle_disconnected_leaderboards(spark):
    observations = [("a", "x", 0.5), ("b", "x", -0.5), ("c", "y", 0.5), ("d", "y", 0.1)]
    models, tasks, outcomes = map(list, zip(*observations))
    observations_df = make_df(spark, model_key=models, task=tasks, outcome=outcomes)
    strengths = ratings.fit(
        observations_df, penalty=1, tolerance=1e-6
    ).strengths.collect()
    expected = solve_exact_strengths(observations, 1)
    assert {row.model_key: row.strength for row in strengths} == pytest.approx(
        expected, abs=1e-6
    )


def test_predictions_beat_mean_baseline_on_held_out_cells(
    spark, sample_dir, sample_expected, tmp_path
):
    cells = [
        cell
        | {"held_out": md5(f"{cell['model_key']}|{cell['benchmark_key']}")[0] in "012"}
        for cell in sample_expected.leaderboard_cells
        if cell["metric_unit"] == "proportion" and not cell["lower_is_better"]
        if 0 <= cell["score"] <= 1
    ]
    training, held_out = (
        group_by(cells, "held_out")[is_held_out] for is_held_out in (False, True)
    )
    training_by_task = group_by(training, "benchmark_key", "metric_key")
    for cell in held_out:
        baseline_cells = training_by_task.get(
            (cell["benchmark_key"], cell["metric_key"]), training
        )
        cell |= {
            "actual": cell["score"],
            "baseline": mean(column(baseline_cells, "score")),
        }

    rows = collect_dicts(
        analytics.predict_missing_scores(spark, sample_dir, str(tmp_path))
    )
    assert_rows_match(rows, held_out, CELL_KEY, ignore=["predicted"])
    assert all(0 <= row["predicted"] <= 1 for row in rows)

    def rmse(column_name):
        return math.sqrt(mean((row[column_name] - row["actual"]) ** 2 for row in rows))

    assert len(rows) >= 200 and rmse("predicted") <= 0.85 * rmse("baseline")

    unseen_df = make_df(
        spark, model_key=["new"], benchmark_key=["new"], metric_key=["new"]
    )
    prediction = (
        ScoreModel.load(spark, str(tmp_path)).predict(unseen_df).first().predicted
    )
    assert prediction == pytest.approx(mean(column(training, "score")))
