"""Test leaderboard history and rank ranges on cases small enough to verify by hand."""

import pyarrow.parquet as pq
import pytest

from scoreloom import cli
from scoreloom.errors import SnapshotError
from scoreloom.jobs import analytics
from scoreloom.operators.history import Months
from tests.brute_force import Expected
from tests.brute_force.basics import instant
from tests.building import make_document, make_record_row, result, write_inputs


def make_report_row(model, retrieved, score, run=None, **uncertainty):
    eval_result = result(score=score)
    eval_result["score_details"]["uncertainty"] = uncertainty
    document = make_document(run or model, [eval_result], model, retrieved=retrieved)
    return make_record_row(f"data/s/{model} {retrieved}.json", document)


def test_history_tracks_added_removed_and_restored_scores(spark, tmp_path):
    records = [
        # The -1 supersedes the 7 until the May snapshot, when the first proportion score (0.5)
        # identifies -1 as a sentinel for a failed run.
        *(
            make_report_row("revived", "2025-12-05", 7),
            make_report_row("revived", "2026-02-10", -1),
        ),
        *(
            make_report_row("vanished", "2026-01-31T23:59:59Z", -1),
            make_report_row("vanished", "junk", -1, "other"),
        ),
        make_report_row("share", "2026-04-01T00:00:00Z", 0.5),
        *(
            make_report_row("steady", "2026-01-02", 5),
            make_report_row("steady", "2026-03-02", 5, "again"),
        ),
        *(
            make_report_row("late", "2031-01-01", 9),
            make_report_row("undated", "junk", 8),
        ),
    ]
    input_dir = write_inputs(tmp_path / "in", eval_records=records)
    month_args = ("--first-month", "2026-01", "--last-month", "2026-06")
    assert (
        cli.main(
            ["history", "--input", input_dir, "--output", str(tmp_path), *month_args]
        )
        == 0
    )

    def summarise_history(rows):
        return sorted(
            (
                row["model_key"],
                row["valid_from"].month,
                row["valid_to"] and row["valid_to"].month,
            )
            + (row["score"], row["best_position"])
            for row in rows
        )

    actual = summarise_history(
        pq.read_table(tmp_path / "score_history.parquet").to_pylist()
    )
    assert actual == [
        ("late", 6, None, 9, 1),
        ("revived", 1, 3, 7, 1),
        ("revived", 3, 5, -1, 2),
        ("revived", 5, None, 7, 1),
        ("share", 5, None, 0.5, 3),
        ("steady", 2, None, 5, 1),
        ("undated", 6, None, 8, 2),
        ("vanished", 2, 5, -1, 3),
    ]
    snapshots = [instant(f"2026-0{month}-01") for month in range(1, 7)]
    assert actual == summarise_history(Expected(input_dir).score_history(snapshots))


def test_month_range_is_inclusive_and_rejects_invalid_bounds():
    assert Months.between("2025-11", "2026-02-01").count == 4
    for first, last in [("2026-03", "2026-02"), ("March", "2026-04")]:
        with pytest.raises(SnapshotError):
            Months.between(first, last)


def test_only_non_overlapping_intervals_separate_ranks(spark, tmp_path):
    def make_interval(lower, upper):
        return {"confidence_interval": {"lower": lower, "upper": upper}}

    retrieved_date = "2026-05-01"
    records = [
        make_report_row(
            "wide",
            retrieved_date,
            10,
            **make_interval(0, 4),
            standard_error={"value": 50},
        ),
        make_report_row("touching", retrieved_date, 7, **make_interval(6, 8)),
        make_report_row(
            "inverted",
            retrieved_date,
            3,
            **make_interval(4, 2),
            standard_error={"value": 1},
        ),
        make_report_row(
            "exact",
            retrieved_date,
            1,
            **make_interval(0, float("inf")),
            standard_error={"value": -1},
        ),
        make_report_row(
            "equal", retrieved_date, 1, standard_error={"value": float("nan")}
        ),
    ]
    rows = analytics.rank_uncertainty(
        spark, write_inputs(tmp_path, eval_records=records)
    ).collect()
    assert {
        row.model_key: (row.margin, row.best_rank, row.worst_rank) for row in rows
    } == {
        "wide": (2, 1, 2),
        "touching": (1, 1, 2),
        "inverted": (1.96, 3, 3),
        "exact": (None, 4, 5),
        "equal": (None, 4, 5),
    }
