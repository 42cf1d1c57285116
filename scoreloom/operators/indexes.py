"""Model comparison indexes, keyed by leaderboard, model and benchmark."""

from pyspark.sql import DataFrame

from scoreloom.functions import ids, metrics
from scoreloom.functions.sql import null_if_empty, struct
from scoreloom.operators import ranking
from scoreloom.operators.leaderboards import BOARD_KEY, EVAL_KEY
from scoreloom.operators.metric_metadata import with_metric_name
from scoreloom.operators.relational import aggregate, extend, lookup, project
from scoreloom.operators.skew import HotKeys

_METRIC_KEY = ("benchmark_key", "metric_key")

# Non-nullable form of the board key, so a join and a window on it can reuse the same shuffle.
# The hash comes first so that most sort comparisons do not need to compare the struct.
_BOARD_KEY_EXPRS = {
    "_board_hash": f"xxhash64({', '.join(BOARD_KEY)})",
    "_board": struct(*BOARD_KEY),
}


def metric_groups(facts: DataFrame, canonical_metrics: DataFrame) -> DataFrame:
    """Return the display group for each (benchmark, metric) pair."""
    keyed_facts = facts.where("benchmark_key IS NOT NULL AND metric_key IS NOT NULL")
    metric_kinds = aggregate(keyed_facts, _METRIC_KEY, metric_kind="max(metric_kind)")
    classified_metrics = extend(
        with_metric_name(metric_kinds, canonical_metrics),
        metric_group=metrics.display_group("metric_kind", "metric_name"),
    )
    return extend(classified_metrics, group_order=metrics.group_order("metric_group"))


def board_headers(boards: DataFrame, metric_groups_df: DataFrame) -> DataFrame:
    """Return each board with its routes, sort direction, unit and display group."""
    headers = project(
        boards,
        *BOARD_KEY,
        "lower_is_better",
        "metric_unit",
        eval_route=ids.eval_route(),
        metric_route=ids.metric_route(),
    )
    return lookup(headers, metric_groups_df.drop("metric_kind"), _METRIC_KEY)


def with_metric_order(headers: DataFrame) -> DataFrame:
    """Add ``metric_order``, the row number of each ``board_headers`` row within its eval."""
    order_by = ["group_order", "coalesce(metric_name, '')", "metric_route"]
    numbered = ranking.with_row_numbers(headers, EVAL_KEY, order_by)
    return extend(numbered, metric_order="int(position)").drop("position")


def join_board_headers(cells: DataFrame, ordered_headers: DataFrame) -> DataFrame:
    """Join each cell's score to its board header, whose sort direction applies to all the board's cells."""
    scores = project(cells, "model_key", "score", **_BOARD_KEY_EXPRS)
    headers = extend(ordered_headers, **_BOARD_KEY_EXPRS).drop(*BOARD_KEY)
    joined = scores.join(headers, list(_BOARD_KEY_EXPRS), "left")
    return project(joined, "_board.*", "*", model_route=ids.url_encode("model_key"))


def hot_boards(cells: DataFrame) -> HotKeys:
    """Find skewed boards that have too many cells for a single task."""
    return HotKeys.find(cells, BOARD_KEY)


def with_ranks(board_cells: DataFrame, hot_boards: HotKeys | None = None) -> DataFrame:
    """Add ``rank`` (shared by ties), ``row_order`` and ``total`` to the output of ``join_board_headers``.

    If ``hot_boards`` is supplied from ``hot_boards``, ``board_cells`` need not be materialised.
    """
    order_by = [metrics.score_sort_key(), "model_route"]
    ranked = ranking.with_row_numbers(
        board_cells,
        list(_BOARD_KEY_EXPRS),
        order_by,
        "row_order",
        total="total",
        rank="rank",
        hot_keys=hot_boards,
    )
    return ranked.drop(*_BOARD_KEY_EXPRS)


def build_peer_index(comparison_index: DataFrame) -> DataFrame:
    """Invert the comparison index into one row per model, with its score and rank on each board."""
    entry = struct("eval_route", "metric_route", "score", "rank", "total")
    per_model = aggregate(
        comparison_index, ["model_route"], entries=f"sort_array(collect_list({entry}))"
    )
    return project(
        per_model,
        "model_route",
        eval_count="bigint(size(array_distinct(entries.eval_route)))",
        entry_count="bigint(size(entries))",
        entries="entries",
    )


def benchmark_appearances(eval_scores: DataFrame, benchmarks: DataFrame) -> DataFrame:
    """Join each eval to its benchmark's metadata. ``benchmarks`` must include the family columns."""
    benchmark_metadata = project(
        benchmarks,
        "family_id",
        "family_name",
        "is_slice",
        benchmark_key="benchmark_id",
        benchmark_name="display_name",
        parent_id="IF(is_slice, parent_id, NULL)",
    )
    return extend(
        lookup(eval_scores, benchmark_metadata, ["benchmark_key"]),
        family_id="coalesce(family_id, benchmark_key)",
        family_name="coalesce(family_name, family_id, benchmark_key)",
        is_slice="is_slice IS TRUE",
        benchmark_name="coalesce(benchmark_name, benchmark_key)",
        metric_name=f"coalesce({null_if_empty('metric_name')}, primary_metric)",
    )


def with_appearance_order(appearances: DataFrame) -> DataFrame:
    """Add ``appearance_order`` and ``appearance_count`` within each benchmark."""
    return ranking.with_row_numbers(
        appearances,
        ["benchmark_key"],
        ["composite_slug"],
        "appearance_order",
        "appearance_count",
    )
