"""Helpers for comparing DataFrame rows with expected rows."""

import json
import math
from itertools import groupby
from pathlib import Path

from tests.brute_force.views import AnyOf

# JSON string columns, parsed before comparison so that formatting is ignored.
JSON_COLUMNS = {
    "card",
    "original_value",
    "agentic_json",
    "plan_json",
    "limits_json",
    "metric_details_json",
}


def collect_dicts(df):
    """Collect rows as dicts, with map columns as dicts and timestamps in UTC."""
    return df.toArrow().to_pylist(maps_as_pydicts="strict")


def agree(actual, expected):
    if isinstance(expected, AnyOf):
        return actual in expected
    if isinstance(actual, float) and isinstance(expected, int | float):
        both_nan = math.isnan(actual) and math.isnan(expected)
        return both_nan or math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-12)
    if isinstance(actual, list) and isinstance(expected, list):
        return len(actual) == len(expected) and all(map(agree, actual, expected))
    if isinstance(actual, dict) and isinstance(expected, dict):
        same_keys = actual.keys() == expected.keys()
        return same_keys and all(agree(actual[key], expected[key]) for key in actual)
    return actual == expected


def assert_rows_match(actual, expected, key_columns, ignore=()):
    """Assert that both sides have the same unique keys and match on the columns of ``actual``."""

    def index_by_key(rows):
        rows_by_key = {tuple(row[name] for name in key_columns): row for row in rows}
        assert len(rows_by_key) == len(rows), "a key is repeated"
        return rows_by_key

    actual_by_key = index_by_key(actual)
    expected_by_key = index_by_key(expected)
    assert not list(expected_by_key.keys() - actual_by_key.keys())[
        :5
    ], "rows are missing"
    assert not list(actual_by_key.keys() - expected_by_key.keys())[
        :5
    ], "there are rows too many"
    for row_key, row in actual_by_key.items():
        for name in row.keys() - set(ignore):
            value = (
                json.loads(row[name])
                if name in JSON_COLUMNS and row[name]
                else row[name]
            )
            expected_value = expected_by_key[row_key][name]
            assert agree(
                value, expected_value
            ), f"{name} of {row_key} is {value!r}, not {expected_value!r}"


def read_json_lines(document_dir):
    """Read a document's part files in order, parsing each line as a separate JSON object."""
    part_files = sorted(Path(document_dir).glob("part-*"))
    return [
        json.loads(line)
        for part in part_files
        for line in part.read_bytes().splitlines()
    ]


def read_json_entries(document_dir):
    """Read a JSON document's entries in order, reassembling any that were split into chunks."""
    entries = []
    for key, lines in groupby(
        read_json_lines(document_dir), lambda line: line.get("_piece", {}).get("key")
    ):
        if key is None:
            entries += lines
        else:
            entries.append(
                json.loads("".join(line["_piece"]["text"] for line in lines))
            )
    return entries
