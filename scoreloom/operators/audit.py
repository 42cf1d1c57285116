"""Data profiling for a batch of raw record files, both valid and invalid."""

from pyspark.sql import DataFrame

from scoreloom.functions import jsons
from scoreloom.functions.sql import (
    case_when,
    names_where,
    null_if_empty,
    collect_ordered_list,
    struct,
)
from scoreloom.operators.relational import (
    aggregate,
    evaluate_once,
    project,
    top_n_per_group,
    unpivot,
)

EXAMPLES_PER_SOURCE = 3

_GENERATION_ARGS_PATH = "generation_config.generation_args"

# Fields tracked for coverage. A result-level field counts as populated if any result has it.
RECORD_PATHS = ("schema_version", "evaluation_timestamp", "detailed_evaluation_results")
RESULT_PATHS = (
    f"{_GENERATION_ARGS_PATH}.temperature",
    f"{_GENERATION_ARGS_PATH}.max_tokens",
    f"{_GENERATION_ARGS_PATH}.prompt_template",
    f"{_GENERATION_ARGS_PATH}.eval_plan",
    f"{_GENERATION_ARGS_PATH}.eval_limits",
    f"{_GENERATION_ARGS_PATH}.agentic_eval_config",
    "score_details.uncertainty",
    "metric_config.metric_parameters",
    "metric_config.llm_scoring",
)


def profile_files(validated_files: DataFrame) -> DataFrame:
    """Return each file's status and, for JSON objects, its schema version and populated fields."""
    presence_checks = {
        path: jsons.is_present("document", f"$.{path}") for path in RECORD_PATHS
    }
    for path in RESULT_PATHS:
        present_in_result = jsons.is_present("result", f"$.{path}")
        presence_checks[path.rpartition(".")[2]] = (
            f"exists(results, result -> {present_in_result})"
        )
    version = null_if_empty(jsons.get("document", "$.schema_version", "string"))
    return project(
        evaluate_once(
            validated_files,
            "results",
            jsons.array_at("document", "$.evaluation_results"),
        ),
        "source_config",
        "file_path",
        "status",
        "reason",
        schema_version=f"IF({jsons.is_object('document')}, coalesce({version}, '<missing>'), NULL)",
        populated=names_where(presence_checks),
    )


def count_files(file_profiles: DataFrame) -> DataFrame:
    """Count files by source, measure and item."""
    failure_type = case_when(
        [
            ("status = 'validation_error'", "'validation_failures'"),
            ("status <> 'accepted'", "'read_errors'"),
        ]
    )
    measures = unpivot(
        file_profiles,
        ["source_config"],
        [
            {"measure": "'total'", "items": f"array('records', {failure_type})"},
            {"measure": "'schema_version'", "items": "array(schema_version)"},
            {"measure": "'populated'", "items": "populated"},
        ],
    )
    items = project(measures, "source_config", "measure", item="explode(items)")
    return aggregate(
        items.where("item IS NOT NULL"), items.columns, file_count="count(*)"
    )


def sample_failures(file_profiles: DataFrame) -> DataFrame:
    """Return the first few rejected files per source, ordered by path, with rejection reasons."""
    failures = file_profiles.where("status <> 'accepted'")
    sampled_failures = top_n_per_group(
        failures, ["source_config"], ["file_path"], EXAMPLES_PER_SOURCE
    )
    examples = collect_ordered_list(struct("file_path", "status", "reason"), "position")
    return aggregate(sampled_failures, ["source_config"], examples=examples)
