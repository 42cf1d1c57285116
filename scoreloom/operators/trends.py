"""Compute score progress over time and rank correlations between leaderboards."""

from pyspark.sql import DataFrame

from scoreloom.functions import metrics
from scoreloom.functions.sql import matches, struct
from scoreloom.operators import leaderboards, ranking
from scoreloom.operators.leaderboards import BOARD_KEY, EVAL_KEY
from scoreloom.operators.relational import aggregate, extend, lookup, project
from scoreloom.runtime.scratch import store

MIN_SHARED_MODELS = 3

_PAIR_KEY = ("composite_slug", "benchmark_a", "benchmark_b")

# The self-join of a model's evals is tiled to limit skew: at most this many squared pairs per key.
_EVALS_PER_TILE = 64


def score_frontier(cells: DataFrame, models: DataFrame) -> DataFrame:
    """Return each release date that set a leaderboard's best score, and when it was surpassed.

    Year-month dates are treated as the first of the month. Cells of models without a valid date
    are only used to determine the leaderboard's sort direction.
    """
    is_date = matches("release_date", r"^(?!0000)[0-9]{4}-[0-9]{2}(?:-[0-9]{2})?\z")
    release_dates = project(
        models.where(is_date),
        model_key="id",
        released_on="try_cast(release_date AS date)",
    )
    daily_scores = aggregate(
        lookup(cells, release_dates, ["model_key"]),
        [*BOARD_KEY, "released_on"],
        any_lower="bool_or(lower_is_better)",
        lowest=f"min({struct(signed='score', model_key='model_key', score='score')})",
        highest=f"min({struct(signed='-score', model_key='model_key', score='score')})",
    )
    # Each window partition has one row per day, regardless of the leaderboard's model count.
    board_window = f"PARTITION BY {', '.join(BOARD_KEY)}"
    date_window = f"{board_window} ORDER BY released_on"
    with_direction = extend(
        daily_scores, lower_is_better=f"bool_or(any_lower) OVER ({board_window})"
    )
    daily_best = extend(
        with_direction.where("released_on IS NOT NULL"),
        best="IF(lower_is_better, lowest, highest)",
    )
    previous_best = f"min(best.signed) OVER ({date_window} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
    frontier = extend(daily_best, to_beat=previous_best).where(
        "(best.signed < to_beat) IS NOT FALSE"
    )
    return project(
        frontier,
        *BOARD_KEY,
        "released_on",
        "best.model_key",
        "best.score",
        "lower_is_better",
        previous_score=f"lag(best.score) OVER ({date_window})",
        beaten_on=f"lead(released_on) OVER ({date_window})",
    )


def benchmark_agreement(cells: DataFrame, primary_boards: DataFrame) -> DataFrame:
    """Compute Spearman's correlation for each pair of evals in a composite, over shared models.

    Each eval is represented by its primary leaderboard, ranked best first. The correlation is null
    if either eval gives all shared models the same score.
    """
    pairs = store(
        _join_shared_models(_get_primary_scores(cells, primary_boards)), "shared_models"
    )
    for side in ("a", "b"):
        order_by = [f"score_{side}", "model_key"]
        ranked = ranking.with_row_numbers(
            pairs, _PAIR_KEY, order_by, total="total", mean_rank="rank"
        )
        # Doubling the centred rank makes it an integer, which keeps the sums exact.
        centred = extend(ranked, **{f"score_{side}": "2 * rank - total - 1"})
        pairs = centred.where(f"total >= {MIN_SHARED_MODELS}").drop(
            "position", "total", "rank"
        )
        pairs = store(pairs, "half_ranked") if side == "a" else pairs
    denominator = "sqrt(sum(score_a * score_a) * sum(score_b * score_b))"
    return aggregate(
        pairs,
        _PAIR_KEY,
        shared_models="count(*)",
        correlation=f"round(try_divide(sum(score_a * score_b), {denominator}), 9)",
    )


def _get_primary_scores(cells: DataFrame, primary_boards: DataFrame) -> DataFrame:
    eligible_boards = primary_boards.where(f"models_count >= {MIN_SHARED_MODELS}")
    evals = leaderboards.exclude_rollups(eligible_boards)
    boards = project(evals, *EVAL_KEY, "lower_is_better", metric_key="primary_metric")
    primary_cells = lookup(cells.drop("lower_is_better"), boards, BOARD_KEY, "inner")
    scores = project(
        primary_cells, *EVAL_KEY, "model_key", score=metrics.score_sort_key()
    )
    return store(scores, "primary_scores")


def _join_shared_models(scores: DataFrame) -> DataFrame:
    """Self-join scores into one row per pair of evals in a composite and model that they share."""
    model_keys = ["composite_slug", "model_key"]
    numbered = ranking.with_row_numbers(
        scores, model_keys, ["benchmark_key"], total="total"
    ).where("total > 1")
    tile, last_tile = (
        f"({column} - 1) DIV {_EVALS_PER_TILE}" for column in ("position", "total")
    )
    left = project(
        numbered,
        *model_keys,
        benchmark_a="benchmark_key",
        score_a="score",
        tile_a=tile,
        tile_b=f"explode(sequence({tile}, {last_tile}))",
    )
    right = project(
        numbered,
        *model_keys,
        benchmark_b="benchmark_key",
        score_b="score",
        tile_a=f"explode(sequence(0L, {tile}))",
        tile_b=tile,
    )
    tile_keys = ["tile_a", "tile_b"]
    return (
        left.join(right, [*model_keys, *tile_keys])
        .where("benchmark_a < benchmark_b")
        .drop(*tile_keys)
    )
