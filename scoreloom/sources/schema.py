"""Schemas for raw evaluation record documents and for loaded records."""

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DoubleType,
    LongType,
    MapType,
    StringType,
    StructField,
    StructType,
)

STRING = StringType()
DOUBLE = DoubleType()
LONG = LongType()
BOOLEAN = BooleanType()
STRING_ARRAY = ArrayType(STRING)
STRING_MAP = MapType(STRING, STRING)


def _optional(name: str, data_type: DataType = STRING, **rules) -> StructField:
    """Build a nullable field with its validation rules stored as field metadata.

    ``choices`` lists the allowed values, and ``minimum`` and ``maximum`` bound a number. ``needs``
    maps a choice to the sibling fields it requires. A ``closed`` object allows no undeclared keys,
    and a ``kept_as_json`` object is loaded as a JSON string.
    """
    return StructField(name, data_type, True, rules)


def _required(name: str, data_type: DataType = STRING, **rules) -> StructField:
    return StructField(name, data_type, False, rules)


def _struct(*fields: StructField) -> StructType:
    return StructType(list(fields))


_SOURCE = _struct(
    _optional("source_name"),
    _required("source_type", choices=["documentation", "evaluation_run"]),
    _required("source_organization_name"),
    _optional("source_organization_url"),
    _optional("source_organization_logo_url"),
    _required(
        "evaluator_relationship",
        choices=["first_party", "third_party", "collaborative", "other"],
    ),
    _optional("additional_details", STRING_MAP),
)

_LIBRARY = _struct(
    _required("name"), _required("version"), _optional("additional_details", STRING_MAP)
)

_MODEL = _struct(
    _required("name"),
    _required("id"),
    _optional("developer"),
    _optional("inference_platform"),
    _optional("inference_engine", _struct(_optional("name"), _optional("version"))),
    _optional("additional_details", STRING_MAP),
)

_DATASET = _struct(
    _required("dataset_name"),
    _required("source_type", choices=["url", "hf_dataset", "other"]),
)

_JUDGE = _struct(
    _required("model_info", _struct(_required("name"), _required("id"))),
    _optional("temperature", DOUBLE),
    _optional("weight", DOUBLE),
)

_JUDGING = _struct(
    _required("judges", ArrayType(_JUDGE)),
    _required("input_prompt"),
    _optional(
        "aggregation_method",
        choices=["majority_vote", "average", "weighted_average", "median"],
    ),
    _optional("expert_baseline", DOUBLE),
)

_METRIC = _struct(
    _optional("evaluation_description"),
    _optional("metric_id"),
    _optional("metric_name"),
    _optional("metric_kind"),
    _optional("metric_unit"),
    _optional("metric_parameters", _struct(), kept_as_json=True),
    _required("lower_is_better", BOOLEAN),
    _optional(
        "score_type",
        choices=["binary", "continuous", "levels"],
        needs={
            "continuous": ["min_score", "max_score"],
            "levels": ["level_names", "has_unknown_level"],
        },
    ),
    _optional("level_names", STRING_ARRAY),
    _optional("level_metadata", STRING_ARRAY),
    _optional("has_unknown_level", BOOLEAN),
    _optional("min_score", DOUBLE),
    _optional("max_score", DOUBLE),
    _optional("llm_scoring", _JUDGING),
    _optional("additional_details", STRING_MAP),
)

_INTERVAL = _struct(
    _required("lower", DOUBLE),
    _required("upper", DOUBLE),
    _optional("confidence_level", DOUBLE, minimum=0, maximum=1),
    _optional("method"),
)

_UNCERTAINTY = _struct(
    _optional(
        "standard_error", _struct(_required("value", DOUBLE), _optional("method"))
    ),
    _optional("confidence_interval", _INTERVAL),
    _optional("standard_deviation", DOUBLE),
    _optional("num_samples", LONG),
    _optional("num_bootstrap_samples", LONG),
)

_SCORE = _struct(
    _required("score", DOUBLE),
    _optional("details", STRING_MAP),
    _optional("uncertainty", _UNCERTAINTY),
)

_TOOL = _struct(
    _optional("name"), _optional("description"), _optional("parameters", STRING_MAP)
)

_AGENT = _struct(
    _optional("available_tools", ArrayType(_TOOL)),
    _optional("additional_details", STRING_MAP),
)

_PLAN = _struct(
    _optional("name"), _optional("steps", STRING_ARRAY), _optional("config", STRING_MAP)
)

_LIMITS = _struct(
    _optional("time_limit", LONG),
    _optional("message_limit", LONG),
    _optional("token_limit", LONG),
)

_GENERATION_ARGS = _struct(
    _optional("temperature", DOUBLE),
    _optional("top_p", DOUBLE),
    _optional("top_k", DOUBLE),
    _optional("max_tokens", LONG, minimum=1),
    _optional("execution_command"),
    _optional("reasoning", BOOLEAN),
    _optional("prompt_template"),
    _optional("agentic_eval_config", _AGENT),
    _optional("eval_plan", _PLAN),
    _optional("eval_limits", _LIMITS),
    _optional("sandbox", _struct(_optional("type"), _optional("config"))),
    _optional("max_attempts", LONG),
    _optional("incorrect_attempt_feedback"),
)

_GENERATION = _struct(
    _optional("generation_args", _GENERATION_ARGS, closed=True),
    _optional("additional_details", STRING_MAP),
)

_RESULT = _struct(
    _optional("evaluation_result_id"),
    _required("evaluation_name"),
    _optional("evaluation_timestamp"),
    _required("source_data", _DATASET, kept_as_json=True),
    _required("metric_config", _METRIC),
    _required("score_details", _SCORE),
    _optional("generation_config", _GENERATION),
)

_SAMPLE_FILE = _struct(
    _optional("format", choices=["jsonl", "json"]),
    _optional("file_path"),
    _optional("hash_algorithm", choices=["sha256", "md5"]),
    _optional("checksum"),
    _optional("total_rows", LONG),
    _optional("additional_details", STRING_MAP),
)

# Schema of a single record file. Undeclared top-level keys are not allowed.
DOCUMENT_SCHEMA = _struct(
    _required("evaluation_id"),
    _required("schema_version"),
    _required("retrieved_timestamp"),
    _optional("evaluation_timestamp"),
    _required("source_metadata", _SOURCE),
    _required("eval_library", _LIBRARY),
    _required("model_info", _MODEL),
    _required("evaluation_results", ArrayType(_RESULT)),
    _optional("detailed_evaluation_results", _SAMPLE_FILE),
)


def _to_loaded_type(data_type: DataType) -> DataType:
    """Strip validation rules, make all fields nullable and type free-form objects as strings."""
    if isinstance(data_type, ArrayType):
        return ArrayType(_to_loaded_type(data_type.elementType))
    if not isinstance(data_type, StructType):
        return data_type
    loaded_type = StructType()
    for field in data_type:
        is_json_string = field.metadata.get("kept_as_json")
        loaded_type.add(
            field.name, STRING if is_json_string else _to_loaded_type(field.dataType)
        )
    return loaded_type


LOADED_DOCUMENT_SCHEMA = _to_loaded_type(DOCUMENT_SCHEMA)

# A loaded record adds lineage columns for its file path and source.
RECORD_SCHEMA = _struct(
    _optional("record_path"), _optional("source_config"), *LOADED_DOCUMENT_SCHEMA
)
