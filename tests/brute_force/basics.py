"""Helpers for working with lists of dictionaries, plus row-level parsing and normalization."""

import hashlib
import json
import math
import re
from collections import defaultdict
from datetime import UTC, datetime, timedelta
from urllib.parse import quote

UNREADABLE = object()
ENTITIES = ("model", "benchmark", "metric", "org", "harness")
CATEGORIES = ("General", "Reasoning", "Agentic", "Safety", "Knowledge")


def get_nested(value, path):
    for name in path.split("."):
        value = value.get(name) if isinstance(value, dict) else None
    return value


def first(*values):
    return next((value for value in values if value is not None), None)


def drop_nulls(values):
    return [value for value in values if value is not None]


def distinct(values):
    return sorted(set(drop_nulls(values)))


def column(rows, name):
    return [row[name] for row in rows]


def mean(values):
    values = drop_nulls(values)
    return sum(values) / len(values) if values else None


def safe_divide(numerator, denominator):
    return numerator / denominator if denominator else None


def group_by(rows, *keys):
    groups = defaultdict(list)
    for row in rows:
        groups[
            row[keys[0]] if len(keys) == 1 else tuple(row[key] for key in keys)
        ].append(row)
    return dict(groups)


def index_by(rows, *keys):
    return {key: group[0] for key, group in group_by(rows, *keys).items()}


def parse(text):
    def reject_constant(constant):
        raise ValueError(constant)

    try:
        return json.loads(text, parse_constant=reject_constant)
    except (TypeError, ValueError):
        return UNREADABLE


def parse_json_list(text):
    value = parse(text)
    return value if isinstance(value, list) else None


def parse_json_strings(text):
    return [item for item in parse_json_list(text) or [] if isinstance(item, str)]


def normal(name):
    return re.sub("[^a-z0-9]+", "_", name.lower()).strip("_")


def md5(text):
    return hashlib.md5(text.encode()).hexdigest()


def url_encode(text):
    return quote(text, safe="")


def collapse_whitespace(text):
    return re.sub(r"\s+", " ", text, flags=re.ASCII).strip(" ")


def finite_or_none(number):
    return number if number is not None and math.isfinite(number) else None


def instant(text):
    text = (text or "").strip(" ")
    iso_pattern = r"\d{4}-\d\d-\d\d([T ]\d\d:\d\d:\d\d(\.\d+)?(Z|[+-]\d\d:[0-5]\d)?)?"
    try:
        if re.fullmatch(r"\d+(\.\d+)?", text, re.ASCII):
            seconds, _, fraction = text.partition(".")
            epoch_offset = timedelta(
                seconds=int(seconds), microseconds=int(fraction.ljust(6, "0")[:6])
            )
            return datetime(1970, 1, 1, tzinfo=UTC) + epoch_offset
        if re.fullmatch(iso_pattern, text, re.ASCII):
            timestamp = datetime.fromisoformat(text)
            return (
                timestamp.astimezone(UTC)
                if timestamp.tzinfo
                else timestamp.replace(tzinfo=UTC)
            )
    except (ValueError, OverflowError):
        pass
    return None


def has_word(name, *terms):
    pattern = "|".join(terms).replace("~", r"[\s_]?")
    return bool(re.search(rf"\b({pattern})\b", name, re.IGNORECASE | re.ASCII))


def levenshtein(left, right):
    row = list(range(len(right) + 1))
    for i, left_char in enumerate(left, 1):
        prev_row, row = row, [i]
        for j, right_char in enumerate(right, 1):
            row.append(
                min(
                    row[-1] + 1,
                    prev_row[j] + 1,
                    prev_row[j - 1] + (left_char != right_char),
                )
            )
    return row[-1]
