"""Aggregate facts into cells, boards and evals.

A cell is one model's score on one metric of a benchmark in a composite. A board (leaderboard) groups
all cells for that metric, and an eval groups all boards for that benchmark.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from scoreloom.functions import labels, metrics
from scoreloom.functions.sql import Sql, case_when, collect_sorted_set, struct
from scoreloom.operators import ranking
from scoreloom.operators.comparability import filter_comparable_facts
from scoreloom.operators.relational import aggregate, extend, project
from scoreloom.operators.results import RESULT_KEY

EVAL_KEY = ("composite_slug", "benchmark_key")
BOARD_KEY = (*EVAL_KEY, "metric_key")
CELL_KEY = ("composite_slug", "model_key", "benchmark_key", "metric_key")

_COVERAGE_EXPR = case_when(
    [
        ("bool_and(party = 'first_party')", "'self'"),
        ("bool_or(party = 'first_party')", "'both'"),
    ],
    otherwise="'third'",
)

# Counts over cell signals. They are additive, so they can be rolled up to any higher level.
SIGNAL_COUNTS: dict[str, Sql] = {
    "gap_count": "count_if(has_gap)",
    "multi_source_count": "count_if(is_multi_source)",
    "first_party_only_count": "count_if(first_party_only)",
    "first_party_count": "count_if(coverage = 'self')",
    "third_party_count": "count_if(coverage = 'third')",
    "collaborative_count": "count_if(coverage = 'both')",
    "variant_checked": "count(has_variant_divergence)",
    "cross_party_checked": "count(has_cross_party_divergence)",
    "variant_divergent": "count_if(has_variant_divergence)",
    "cross_party_divergent": "count_if(has_cross_party_divergence)",
}


def score_cells(
    facts: DataFrame, within: Sequence[str] = (), details: Sequence[str] = ()
) -> DataFrame:
    """Return one row per cell with its score and the columns of a representative fact.

    The score is the median of the first-party scores if there are any, otherwise of all scores.
    ``within`` lists extra grouping keys, and ``details`` extra columns from the representative fact.
    """
    keys = (*CELL_KEY, *within)
    fact_columns = (*RESULT_KEY, "metric_unit", "lower_is_better", "org_raw", *details)
    comparable = filter_comparable_facts(facts).select(
        *keys, "party", "score", "evaluation_id", *fact_columns
    )

    def collect_median_candidates(party: str) -> Sql:
        return f"sort_array(collect_list(IF(median_candidate AND party = '{party}', score, NULL)))"

    cells = aggregate(
        ranking.with_median_candidates(
            comparable, [*keys, "party"], ["score", *RESULT_KEY]
        ),
        keys,
        fact_count="count(*)",
        coverage=_COVERAGE_EXPR,
        first_party=collect_median_candidates("first_party"),
        third_party=collect_median_candidates("third_party"),
        first=f"min({struct('party', 'evaluation_id', *fact_columns)})",
    )
    return project(
        cells,
        *keys,
        "fact_count",
        "coverage",
        score=f"coalesce({ranking.array_median('first_party')}, {ranking.array_median('third_party')})",
        **{name: f"first.{name}" for name in fact_columns},
    )


def with_positions(cells: DataFrame, within: Sequence[str] = ()) -> DataFrame:
    """Add each cell's ``position``, ``total`` and ``percentile`` within its board, best score first."""
    order_by = [metrics.score_sort_key(), "model_key"]
    ranked = ranking.with_row_numbers(
        cells, [*BOARD_KEY, *within], order_by, total="total"
    )
    return extend(ranked, percentile="1 - try_divide(position - 1, total - 1)")


def cell_signals(fact_table: DataFrame) -> DataFrame:
    """Aggregate the reproducibility, completeness, provenance and comparability signals per cell.

    A divergence flag stays null if none of the cell's facts was checked for it.
    """
    return aggregate(
        filter_comparable_facts(fact_table),
        CELL_KEY,
        coverage=_COVERAGE_EXPR,
        has_gap="bool_or(has_gap)",
        completeness_score="avg(completeness_score)",
        is_multi_source="bool_or(is_multi_source)",
        first_party_only="bool_or(first_party_only)",
        has_variant_divergence="bool_or(has_variant_divergence)",
        has_cross_party_divergence="bool_or(has_cross_party_divergence)",
        variant_magnitude="max(variant_magnitude)",
        cross_party_magnitude="max(cross_party_magnitude)",
        org_count="max(org_count)",
        org_names=collect_sorted_set("org_raw"),
    )


def boards(cells: DataFrame) -> DataFrame:
    """Return each board's model count, sort direction, mean score, and best and worst model."""
    entry = struct("score", "model_key")
    summary = aggregate(
        cells,
        BOARD_KEY,
        models_count="count(*)",
        lower_is_better="bool_or(lower_is_better)",
        metric_unit="max(metric_unit)",
        avg_score="avg(score)",
        lowest=f"min({entry})",
        highest=f"max({entry})",
    )
    best = "IF(lower_is_better, lowest, highest)"
    worst = "IF(lower_is_better, highest, lowest)"
    return extend(
        summary,
        top_score=f"{best}.score",
        worst_score=f"{worst}.score",
        best_model=f"{best}.model_key",
        worst_model=f"{worst}.model_key",
    ).drop("lowest", "highest")


def primary_boards(boards_df: DataFrame) -> DataFrame:
    """Return the board with the highest ``models_count`` for each eval, plus the eval's board count."""
    board_struct = struct(*(name for name in boards_df.columns if name not in EVAL_KEY))
    per_eval = aggregate(
        boards_df,
        EVAL_KEY,
        metrics_count="count(*)",
        board=f"min_by({board_struct}, (-models_count, metric_key))",
    )
    flattened = per_eval.select(*EVAL_KEY, "metrics_count", "board.*")
    return flattened.withColumnRenamed("metric_key", "primary_metric")


def exclude_rollups(df: DataFrame) -> DataFrame:
    """Filter out aggregate totals that leaderboards report as benchmarks, since they are not evals."""
    return df.where(f"NOT {labels.is_rollup('benchmark_key')}")


def diff_rankings(old_cells: DataFrame, new_cells: DataFrame) -> DataFrame:
    """Return the cells whose score or position differs between two sets of ranked cells."""
    old = project(old_cells, *CELL_KEY, old_score="score", old_position="position")
    new = project(new_cells, *CELL_KEY, new_score="score", new_position="position")
    change_type = case_when(
        [
            ("old_position IS NULL", "'entered'"),
            ("new_position IS NULL", "'left'"),
            ("old_score <> new_score", "'rescored'"),
            ("old_position <> new_position", "'moved'"),
        ]
    )
    diff = project(
        old.join(new, list(CELL_KEY), "full"),
        *CELL_KEY,
        "old_score",
        "new_score",
        "old_position",
        "new_position",
        movement=change_type,
    )
    return diff.where("movement IS NOT NULL")
