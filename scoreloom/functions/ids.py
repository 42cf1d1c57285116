"""Stable identifiers and URL-safe routes."""

from scoreloom.functions.sql import Sql


def fact_id(evaluation_id: Sql, result_idx: Sql) -> Sql:
    """Sixteen hex digits shared by all reports of one result; null without an evaluation id."""
    digest = f"sha2(concat({evaluation_id}, ':', string({result_idx})), 256)"
    return f"IF({evaluation_id} <> '', left({digest}, 16), NULL)"


def run_hash(evaluation_id: Sql, record_path: Sql) -> Sql:
    """A number shared by all records that can report the same result."""
    return f"xxhash64(IF({evaluation_id} <> '', {evaluation_id}, {record_path}))"


def group_id(model: Sql, benchmark: Sql, slice_key: Sql, metric: Sql) -> Sql:
    """The id of the facts that measure the same thing; null unless all but the slice are known.

    Each part is hashed on its own, so no choice of names can move a border between two parts.
    """
    parts = (model, benchmark, f"coalesce({slice_key}, '')", metric)
    return f"md5(concat({', '.join(f'md5({part})' for part in parts)}))"


def url_encode(text: Sql) -> Sql:
    """Percent-encoding as in RFC 3986; ``url_encode`` alone encodes for HTML forms."""
    return f"replace(replace(replace(url_encode({text}), '+', '%20'), '*', '%2A'), '%7E', '~')"


def eval_route(
    composite: Sql = "composite_slug", benchmark: Sql = "benchmark_key"
) -> Sql:
    return url_encode(f"concat({composite}, '/', {benchmark})")


def metric_route(benchmark: Sql = "benchmark_key", metric: Sql = "metric_key") -> Sql:
    return url_encode(f"concat({benchmark}, ':', {metric})")
