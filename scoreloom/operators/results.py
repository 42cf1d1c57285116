"""Flatten nested records into one row per result.

Callers specify the columns they need. Spark cannot prune the fields of an exploded struct, so only
the leaf fields those columns depend on are zipped and exploded, and the scan skips the rest.
"""

from collections.abc import Callable, Iterable, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame

from scoreloom.functions import ids, jsons, metrics, setups, text, times
from scoreloom.functions.sql import Sql, struct
from scoreloom.operators.relational import (
    extend,
    lookup,
    project,
    with_group_aggregates,
)

RESULT_KEY = ("record_path", "result_idx")

_ARGS = "generation_config.generation_args"
_UNCERTAINTY = "score_details.uncertainty"

# Record-level columns, shared by all results of a record.
RECORD_FIELDS: dict[str, Sql] = {
    "record_path": "record_path",
    "source_config": "source_config",
    "evaluation_id": "evaluation_id",
    "retrieved_timestamp": "retrieved_timestamp",
    "record_timestamp": "evaluation_timestamp",
    "benchmark_updated": "source_metadata.additional_details['benchmark_updated']",
    "model_raw": "model_info.id",
    "inference_platform": "model_info.inference_platform",
    "inference_engine": "model_info.inference_engine.name",
    "source_name": "source_metadata.source_name",
    "source_type": "source_metadata.source_type",
    "org_raw": "source_metadata.source_organization_name",
    "org_url": "source_metadata.source_organization_url",
    "declared_relationship": "source_metadata.evaluator_relationship",
    "library_name": "eval_library.name",
    "library_version": "eval_library.version",
    "instance_file_path": "detailed_evaluation_results.file_path",
    "instance_file_format": "detailed_evaluation_results.format",
    "instance_rows": "detailed_evaluation_results.total_rows",
}

# Result-level columns, mapped to their paths in the result struct.
RESULT_FIELDS: dict[str, str] = {
    "evaluation_name": "evaluation_name",
    "given_result_id": "evaluation_result_id",
    "result_timestamp": "evaluation_timestamp",
    "source_data": "source_data",
    "evaluation_description": "metric_config.evaluation_description",
    "reported_metric_name": "metric_config.metric_name",
    "reported_kind": "metric_config.metric_kind",
    "reported_unit": "metric_config.metric_unit",
    "reported_lower_is_better": "metric_config.lower_is_better",
    "reported_score_type": "metric_config.score_type",
    "reported_min_score": "metric_config.min_score",
    "reported_max_score": "metric_config.max_score",
    "metric_details": "metric_config.additional_details",
    "reported_score": "score_details.score",
    "score_se": f"{_UNCERTAINTY}.standard_error.value",
    "ci_lower": f"{_UNCERTAINTY}.confidence_interval.lower",
    "ci_upper": f"{_UNCERTAINTY}.confidence_interval.upper",
    "ci_level": f"{_UNCERTAINTY}.confidence_interval.confidence_level",
    "n_samples": f"{_UNCERTAINTY}.num_samples",
    "temperature": f"{_ARGS}.temperature",
    "top_p": f"{_ARGS}.top_p",
    "top_k": f"{_ARGS}.top_k",
    "max_tokens": f"{_ARGS}.max_tokens",
    "prompt_template": f"{_ARGS}.prompt_template",
    "reasoning": f"{_ARGS}.reasoning",
    "agentic_eval_config": f"{_ARGS}.agentic_eval_config",
    "eval_plan": f"{_ARGS}.eval_plan",
    "eval_limits": f"{_ARGS}.eval_limits",
    "sandbox": f"{_ARGS}.sandbox",
    "generation_details": "generation_config.additional_details",
}

# The setup fields that have a presence flag, has_FIELD.
FLAGGED_FIELDS = (*setups.SETUP_FIELDS, "eval_plan", "eval_limits")


class DerivedColumn(NamedTuple):
    """A column's SQL expression and the input fields it depends on."""

    value: Sql
    reads: Sequence[str]


def _derive_column(build_expr: Callable[..., Sql], *columns: str) -> DerivedColumn:
    return DerivedColumn(build_expr(*columns), columns)


DERIVED_COLUMNS: dict[str, DerivedColumn] = {
    "org_key": _derive_column(text.organisation_key, "org_raw"),
    "harness_raw": _derive_column(text.raw_harness, "library_name", "library_version"),
    "retrieved_at": _derive_column(times.instant, "retrieved_timestamp"),
    "benchmark_updated_at": _derive_column(times.instant, "benchmark_updated"),
    "fact_id": _derive_column(ids.fact_id, "evaluation_id", "result_idx"),
    "run_hash": _derive_column(ids.run_hash, "evaluation_id", "record_path"),
    "result_id": DerivedColumn(
        "coalesce(given_result_id, concat(evaluation_id, '#', string(result_idx)))",
        ["given_result_id", "evaluation_id"],
    ),
    "score": _derive_column(metrics.finite, "reported_score"),
    "benchmark_raw": _derive_column(text.raw_benchmark, "evaluation_name"),
    "metric_raw": _derive_column(
        text.raw_metric,
        "evaluation_description",
        "reported_metric_name",
        "evaluation_name",
    ),
    "guessed_kind": _derive_column(metrics.kind_from_name, "reported_metric_name"),
    "raw_verified": DerivedColumn("metric_details['raw_verified']", ["metric_details"]),
    "evaluated_at": _derive_column(
        times.run_time, "result_timestamp", "record_timestamp"
    ),
    "setup": DerivedColumn(setups.setup_fingerprints(), list(setups.SETUP_FIELDS)),
    "reported_setup": _derive_column(struct, *setups.SETUP_FIELDS),
    "agentic_json": _derive_column(jsons.to_text, "agentic_eval_config"),
    "plan_json": _derive_column(jsons.to_text, "eval_plan"),
    "limits_json": _derive_column(jsons.to_text, "eval_limits"),
    "sandbox_json": _derive_column(jsons.to_text, "sandbox"),
    "metric_details_json": _derive_column(jsons.to_text, "metric_details"),
    "generation_details_json": _derive_column(jsons.to_text, "generation_details"),
    **{
        f"has_{name}": DerivedColumn(f"{name} IS NOT NULL", [name])
        for name in FLAGGED_FIELDS
    },
}

ALL_COLUMNS = frozenset(
    ["result_idx", *RECORD_FIELDS, *RESULT_FIELDS, *DERIVED_COLUMNS]
)


def _get_column_definition(column: str) -> DerivedColumn:
    if column not in ALL_COLUMNS:
        raise ValueError(f"results have no column {column}")
    return DERIVED_COLUMNS.get(column, DerivedColumn(column, [column]))


def _is_record_level(column: str) -> bool:
    """Check whether a column depends only on record-level fields."""
    return all(field in RECORD_FIELDS for field in _get_column_definition(column).reads)


def flatten_records(
    records: DataFrame, columns: Iterable[str], **lists: Sql
) -> DataFrame:
    """Return one flat row per record, with ``lists`` as array columns extracted from its results."""
    definitions = {name: _get_column_definition(name) for name in columns}
    fields = {
        field: RECORD_FIELDS[field]
        for column in definitions.values()
        for field in column.reads
    }
    # Schema pruning is only reliable if the projection directly above the scan just selects fields.
    selected = project(records, **fields, **lists)
    return project(
        selected, *lists, **{name: column.value for name, column in definitions.items()}
    )


def result_rows(records: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Return one flat row per result. ``result_idx`` is its zero-based position in the record."""
    definitions = {
        name: (
            DerivedColumn(name, [name])
            if _is_record_level(name)
            else _get_column_definition(name)
        )
        for name in columns
    }
    dependencies = dict.fromkeys(
        name for column in definitions.values() for name in column.reads
    )
    record_columns = [name for name in dependencies if _is_record_level(name)]
    # At least one leaf field must be read to determine how many results a record has.
    leaf_fields = [name for name in dependencies if name in RESULT_FIELDS] or [
        "reported_lower_is_better"
    ]
    array_exprs = {
        name: f"evaluation_results.{RESULT_FIELDS[name]}" for name in leaf_fields
    }
    exploded = flatten_records(records, record_columns, **array_exprs).selectExpr(
        *record_columns,
        f"posexplode(arrays_zip({', '.join(leaf_fields)})) AS (result_idx, result)",
    )
    flattened = exploded.selectExpr(*record_columns, "result_idx", "result.*")
    return project(
        flattened, **{name: column.value for name, column in definitions.items()}
    )


def flag_id_collisions(results: DataFrame, given_ids: DataFrame) -> DataFrame:
    """Flag generated ``result_id`` values that collide with any row's ``given_result_id``."""
    # Every generated id contains '#', so only the few given ids that contain it can collide.
    candidate_ids = given_ids.where("contains(given_result_id, '#')")
    existing_ids = project(
        candidate_ids, result_id="given_result_id", is_taken="true"
    ).distinct()
    joined = lookup(results, existing_ids, ["result_id"])
    is_collision = "given_result_id IS NULL AND is_taken IS NOT NULL"
    return extend(joined, id_collision=is_collision).drop("is_taken")


def extract_normalised_setups(records: DataFrame) -> DataFrame:
    """Return each result's normalised setup, with its fingerprint as ``variant_key``."""
    fields = dict(setups.SETUP_FIELDS)
    del fields["agentic_eval_config"]
    results = result_rows(records, [*RESULT_KEY, *fields, "setup"])
    return project(
        results, *RESULT_KEY, **fields, variant_key=setups.variant_key("setup")
    )


def with_setup_counts(results: DataFrame) -> DataFrame:
    """Add the total number of results that share each row's setup."""
    return with_group_aggregates(results, ["variant_key"], same_setup_count="count(*)")
