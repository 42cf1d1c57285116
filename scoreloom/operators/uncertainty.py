"""Compute the range of possible ranks given each score's reported margin of error."""

from pyspark.sql import DataFrame

from scoreloom.functions import metrics
from scoreloom.functions.sql import Sql
from scoreloom.operators import ranking
from scoreloom.operators.leaderboards import BOARD_KEY, CELL_KEY
from scoreloom.operators.relational import (
    aggregate,
    extend,
    project,
    unpivot,
    with_group_aggregates,
)
from scoreloom.runtime.scratch import store

# Columns of a cell's representative fact used to compute its margin of error.
MARGIN_INPUTS = ("ci_lower", "ci_upper", "score_se")

# Half-width of a 95% confidence interval, in standard errors.
_Z_SCORE_95 = 1.96


def compute_rank_ranges(cells: DataFrame) -> DataFrame:
    """Return each cell's ``score``, ``margin``, ``best_rank`` and ``worst_rank``.

    One cell outranks another if its entire interval is better. A sweep line avoids pairwise
    comparisons: each leaderboard's interval endpoints are sorted from best to worst. A cell is
    outranked by intervals that close before it opens, and outranks those that open after it closes.
    """
    margins = ("(ci_upper - ci_lower) / 2", f"{_Z_SCORE_95}D * score_se")
    intervals = project(
        with_group_aggregates(
            cells, BOARD_KEY, board_is_lower="bool_or(lower_is_better)"
        ),
        *CELL_KEY,
        "score",
        margin=f"coalesce({', '.join(map(_valid_margin_or_null, margins))})",
        middle=metrics.score_sort_key("score", "board_is_lower"),
    )
    endpoints = unpivot(
        extend(store(intervals, "intervals"), reach="coalesce(margin, 0)"),
        [*CELL_KEY, "score", "margin"],
        [
            dict(at="middle - reach", closes="false"),
            dict(at="middle + reach", closes="true"),
        ],
    )
    # Opening endpoints sort first on ties, so intervals that only touch count as overlapping.
    order_by = ["at", "closes", "model_key"]
    running_counts = ranking.with_running_sums(
        endpoints, BOARD_KEY, order_by, opened="int(NOT closes)", closed="int(closes)"
    )
    return aggregate(
        running_counts,
        CELL_KEY,
        score="min(score)",
        margin="min(margin)",
        best_rank="min(closed) + 1",
        worst_rank="max(opened)",
    )


def _valid_margin_or_null(margin: Sql) -> Sql:
    return f"IF({metrics.finite(margin)} >= 0, {margin}, NULL)"
