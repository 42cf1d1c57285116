"""Resolve each result's metric metadata, preferring the registry over the source record."""

from pyspark.sql import DataFrame

from scoreloom.functions.sql import Sql, case_when, null_if_empty, quote
from scoreloom.operators.relational import extend, lookup, project

# The result columns that each step reads and then drops.
SCALE_INPUTS = (
    "reported_unit",
    "reported_lower_is_better",
    "reported_score_type",
    "reported_min_score",
    "reported_max_score",
)
KIND_INPUTS = ("reported_kind", "guessed_kind")


def _coalesce_choices(choices: dict[str, Sql]) -> Sql:
    return f"coalesce({', '.join(choices.values())})"


def _coalesce_origin(choices: dict[str, Sql]) -> Sql:
    branches = (
        (f"{value} IS NOT NULL", quote(origin)) for origin, value in choices.items()
    )
    return case_when(branches, otherwise="'none'")


def with_scales(results: DataFrame, metrics: DataFrame) -> DataFrame:
    """Add bounds, direction, unit and the source of each to results with a ``metric_id``."""
    registry = project(
        metrics,
        metric_id="id",
        registered="struct(metric_unit, score_type, lower_is_better, min_score, max_score)",
    )
    min_choices = {"registry": "registered.min_score", "record": "reported_min_score"}
    max_choices = {"registry": "registered.max_score", "record": "reported_max_score"}
    direction_choices = {
        "registry": "registered.lower_is_better",
        "record": "reported_lower_is_better",
        "default": "false",
    }
    score_type = (
        f"coalesce({null_if_empty('reported_score_type')}, registered.score_type)"
    )
    is_proportion = (
        f"{_coalesce_choices(min_choices)} = 0 AND {_coalesce_choices(max_choices)} = 1"
        f" AND lower({score_type}) = 'continuous'"
    )
    unit_choices = {
        "registry": "registered.metric_unit",
        "record": "reported_unit",
        "shape": f"IF({is_proportion}, 'proportion', NULL)",
    }
    unit_name = _coalesce_choices(unit_choices)
    return extend(
        lookup(results, registry, ["metric_id"]),
        min_score=_coalesce_choices(min_choices),
        max_score=_coalesce_choices(max_choices),
        lower_is_better=_coalesce_choices(direction_choices),
        metric_unit=f"IF(lower({unit_name}) = 'percentage', 'percent', {unit_name})",
        min_source=_coalesce_origin(min_choices),
        max_source=_coalesce_origin(max_choices),
        direction_source=_coalesce_origin(direction_choices),
        unit_source=_coalesce_origin(unit_choices),
    ).drop("registered", *SCALE_INPUTS)


def with_kinds(results: DataFrame, metrics: DataFrame) -> DataFrame:
    """Add ``metric_kind`` and its source to results with a ``metric_id``."""
    registry = project(metrics, metric_id="id", registered_kind="metric_kind")
    kind_choices = {
        "registry": "registered_kind",
        "record": "reported_kind",
        "name": "guessed_kind",
        "default": "'score'",
    }
    return extend(
        lookup(results, registry, ["metric_id"]),
        metric_kind=_coalesce_choices(kind_choices),
        kind_source=_coalesce_origin(kind_choices),
    ).drop("registered_kind", *KIND_INPUTS)


def with_metric_name(
    df: DataFrame, metrics: DataFrame, key: str = "metric_key"
) -> DataFrame:
    """Add the registry's display name of the metric in column ``key`` as ``metric_name``."""
    return lookup(
        df, project(metrics, **{key: "id"}, metric_name="display_name"), [key]
    )
