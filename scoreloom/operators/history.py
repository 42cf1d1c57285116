"""Reconstruct monthly leaderboard history in a single pass.

Instead of building each snapshot separately, every result is assigned the validity periods in which
it was a fact, and a cell is rescored only in months when its set of facts changed. A period is the
half-open interval of snapshot indexes from ``since`` (inclusive) to ``until`` (exclusive).
"""

from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame

from scoreloom.errors import SnapshotError
from scoreloom.functions import times
from scoreloom.functions.sql import Sql, let, struct
from scoreloom.operators import cleaning, leaderboards
from scoreloom.operators.comparability import filter_comparable_facts
from scoreloom.operators.leaderboards import CELL_KEY
from scoreloom.operators.relational import (
    aggregate,
    extend,
    first_row_per_group,
    lookup,
    project,
)
from scoreloom.operators.results import RESULT_KEY
from scoreloom.operators.sieve import Sieve
from scoreloom.operators.skew import HotKeys
from scoreloom.operators.staging import IS_PROPORTION
from scoreloom.runtime.scratch import store

_PERIOD_COLUMNS = ("since", "until")
_METRIC_KEY = ("benchmark_key", "metric_key")
_FACT_COLUMNS = (
    *CELL_KEY,
    *RESULT_KEY,
    *("evaluation_id", "party", "score", "metric_unit", "lower_is_better", "org_raw"),
)


@dataclass(frozen=True)
class Months:
    """A range of ``count`` monthly snapshots starting at ``first``, each at midnight UTC on the 1st."""

    first: date
    count: int

    @classmethod
    def between(cls, first: str, last: str) -> "Months":
        """Build an inclusive range from two months such as '2026-07'. Any day component is ignored."""
        try:
            start, end = (
                date.fromisoformat(f"{month[:7]}-01") for month in (first, last)
            )
        except ValueError as error:
            raise SnapshotError(
                f"{first!r} and {last!r} are not both like 2026-07"
            ) from error
        if end < start:
            raise SnapshotError(f"the month {first} comes after {last}")
        return cls(start, 12 * (end.year - start.year) + end.month - start.month + 1)

    def first_to_hold(self, retrieved_at: Sql) -> Sql:
        """Return the index of the first snapshot after ``retrieved_at``; null or later times map to the last."""
        day = times.to_utc_date(retrieved_at)
        last_index = self.count - 1
        month_offset = f"12 * (year({day}) - {self.first.year}) + month({day}) - {self.first.month}"
        return f"IF({retrieved_at} IS NULL, {last_index}, least(greatest({month_offset} + 1, 0), {last_index}))"

    def time_of(self, snapshot: Sql) -> Sql:
        """Return the timestamp for a snapshot index, or null if the index is past the last snapshot."""
        epoch_day = f"unix_date(add_months(DATE '{self.first}', {snapshot}))"
        return f"IF({snapshot} < {self.count}, timestamp_seconds(86400L * {epoch_day}), NULL)"


def score_history(staged: DataFrame, months: Months) -> DataFrame:
    """Return each cell's score history with ``valid_from``, ``valid_to`` and ``best_position`` per period.

    ``staged`` holds the staged results, including ``retrieved_at``. Consecutive snapshots with the same
    score are merged into one row, and ``valid_to`` is null if that row includes the last snapshot.
    """
    scores = _score_cell_periods(
        store(build_fact_periods(staged, months), "fact_periods")
    )
    cell_window = f"PARTITION BY {', '.join(CELL_KEY)} ORDER BY since"
    continues_run = f"lag(until) OVER ({cell_window}) = since AND lag(score) OVER ({cell_window}) = score"
    run_starts = extend(scores, start=f"IF({continues_run}, NULL, since)")
    runs = extend(run_starts, start=f"max(start) OVER ({cell_window})")
    explode_months = "explode(sequence(since, until - 1))"
    monthly_cells = project(
        runs, *CELL_KEY, "score", "lower_is_better", "start", month=explode_months
    )
    ranked = leaderboards.with_positions(
        store(monthly_cells, "monthly_cells"), within=["month"]
    )
    periods = aggregate(
        ranked,
        [*CELL_KEY, "start"],
        end="max(month) + 1",
        score="min(score)",
        best="min(position)",
    )
    return project(
        periods,
        *CELL_KEY,
        valid_from=months.time_of("start"),
        valid_to=months.time_of("end"),
        score="score",
        best_position="best",
    )


def build_fact_periods(staged: DataFrame, months: Months) -> DataFrame:
    """Return one row for each period in which a result was a fact of a cell.

    A result is a fact while it is usable and not superseded by a later usable report of the same
    result. It can therefore become a fact again if that report is later identified as a failed run.
    """
    usable = _get_usable_periods(staged, months)
    duplicate_reports, unique_reports = Sieve.of(
        usable, "report", having="count(*) > 1"
    ).split(usable)
    periods = _get_latest_report_periods(duplicate_reports)
    if unique_reports is None:
        return periods
    return periods.unionByName(
        filter_comparable_facts(unique_reports).select(*_FACT_COLUMNS, *_PERIOD_COLUMNS)
    )


def _get_latest_report_periods(usable: DataFrame) -> DataFrame:
    reports, skewed = HotKeys.find(usable, ["report"]).split(usable)
    if skewed is not None:
        # Only the latest report per period can be a fact, so deduplicating hot keys leaves few rows.
        reports = reports.unionByName(
            first_row_per_group(
                skewed, ["report", *_PERIOD_COLUMNS], cleaning.LATEST_FIRST
            )
        )
    newer_window = (
        f"PARTITION BY report ORDER BY {', '.join(cleaning.LATEST_FIRST)}"
        " ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
    )
    with_newer_periods = extend(
        reports, rivals=f"collect_set({struct(*_PERIOD_COLUMNS)}) OVER ({newer_window})"
    )

    def is_current(month: Sql) -> Sql:
        is_superseded = (
            f"exists(rivals, rival -> rival.since <= {month} AND {month} < rival.until)"
        )
        return f"(since <= {month} AND {month} < until AND NOT {is_superseded})"

    boundaries = "sort_array(array_distinct(concat(array(since, until), rivals.since, rivals.until)))"
    transitions = f"filter({boundaries}, edge -> {is_current('edge')} <> {is_current('edge - 1')})"
    periods = f"filter({_boundaries_to_periods(transitions)}, (stretch, number) -> number % 2 = 0)"
    return filter_comparable_facts(with_newer_periods).selectExpr(
        *_FACT_COLUMNS, f"inline({periods})"
    )


def _get_usable_periods(staged: DataFrame, months: Months) -> DataFrame:
    """Return the period in which each score is usable, starting at its first snapshot.

    A possible -1 sentinel is usable only until a score shows that its metric is a proportion.
    """
    arrivals = project(
        staged.where(
            f"score IS NOT NULL AND NOT {cleaning.is_sentinel_score('false')}"
        ),
        *_FACT_COLUMNS,
        "retrieved_timestamp",
        report=cleaning.DEDUP_KEY,
        since=months.first_to_hold("retrieved_at"),
        is_doubtful=cleaning.is_sentinel_score(),
    )
    arrivals = store(arrivals, "arrivals")
    proportion_metrics = aggregate(
        arrivals.where(IS_PROPORTION), _METRIC_KEY, until="min(since)"
    )
    possible_sentinels = lookup(
        arrivals.where("is_doubtful"), proportion_metrics, _METRIC_KEY
    ).where("since < until")
    valid_scores = extend(arrivals.where("NOT is_doubtful"), until=str(months.count))
    return valid_scores.unionByName(store(possible_sentinels, "doubtful_scores"))


def _score_cell_periods(periods: DataFrame) -> DataFrame:
    """Score each cell once per period in which its set of facts was unchanged."""
    boundaries = "sort_array(array_union(collect_set(since), collect_set(until)))"
    cell_boundaries = aggregate(periods, CELL_KEY, edges=boundaries)
    facts = HotKeys.find(periods, CELL_KEY).lookup(periods, cell_boundaries, RESULT_KEY)
    subperiods = _boundaries_to_periods(
        "filter(edges, edge -> edge BETWEEN since AND until)"
    )
    facts_by_period = store(
        facts.selectExpr(*_FACT_COLUMNS, f"inline({subperiods})"), "cell_stretches"
    )
    return leaderboards.score_cells(facts_by_period, within=_PERIOD_COLUMNS)


def _boundaries_to_periods(boundaries: Sql) -> Sql:
    """Convert a sorted array of snapshot indexes into the periods between consecutive elements."""
    period = struct(since="points[number]", until="point")
    periods = f"transform(slice(points, 2, size(points)), (point, number) -> {period})"
    return let("points", boundaries, periods)
