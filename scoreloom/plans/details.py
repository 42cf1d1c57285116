"""Groups of fact columns that each workload needs in addition to the four keys.

Facts are shuffled and materialised, so each job requests only the groups that it uses.
"""

from scoreloom.operators import documentation
from scoreloom.operators.resolution import ENTITY_TYPES
from scoreloom.operators.results import FLAGGED_FIELDS, RESULT_KEY

KEYS = ("composite_slug", "model_key", "benchmark_key", "metric_key")

SOURCE = ("source_config",)
KIND = ("metric_kind",)
PARTY_FLAG = (*SOURCE, "raw_verified")
SLICES = ("slice_key", "benchmark_raw")
MODEL_NAMES = ("model_raw", "model_id")
RAW_NAMES = tuple(f"{entity_type}_raw" for entity_type in ENTITY_TYPES)
IDS = tuple(f"{entity_type}_id" for entity_type in ENTITY_TYPES)
STRATEGIES = tuple(f"{entity_type}_strategy" for entity_type in ENTITY_TYPES)
SCALE = ("metric_unit", "min_score", "max_score")
TIMES = ("evaluated_at", "retrieved_at", "benchmark_updated_at")

CLEAN_FACT_COLUMNS = (
    *RESULT_KEY,
    *("fact_id", "slice_key", "party", "group_id", "score"),
    *(*SCALE, "lower_is_better", "scale_anomaly"),
)

_REPORT_COLUMNS = (*RESULT_KEY, "evaluation_id", "org_raw", "score")

CELLS = (*_REPORT_COLUMNS, "party", "metric_unit", "lower_is_better")
PROVENANCE = ("group_id", "org_key", "party")
VARIANTS = ("group_id", "score", "setup", *SCALE)
DIVERGENCE = (*VARIANTS, *_REPORT_COLUMNS, "org_key")
DOCUMENTATION = (
    "benchmark_id",
    *documentation.REPRODUCIBILITY_INPUTS,
    *documentation.COMPLETENESS_INPUTS,
)
SIGNALS = (*DOCUMENTATION, *PROVENANCE, *DIVERGENCE)

REPRESENTATIVE_RUN = (
    "evaluated_at",
    "source_type",
    "temperature",
    "top_p",
    "max_tokens",
    "reasoning",
)
EVIDENCE = (
    "setup",
    "has_temperature",
    "has_top_p",
    "has_max_tokens",
    "org_id",
    "org_raw",
    "party",
    "library_name",
    "library_version",
    "evaluated_at",
)

# Nested result fields, flattened into top-level columns.
FLATTENED = (
    "score_se",
    "ci_lower",
    "ci_upper",
    "ci_level",
    "n_samples",
    "temperature",
    "top_p",
    "top_k",
    "max_tokens",
    "reasoning",
    "prompt_template",
    "instance_file_path",
    "instance_file_format",
    "instance_rows",
    "agentic_json",
    "plan_json",
    "limits_json",
    "metric_details_json",
)

# All fact columns stored in the warehouse.
ALL_FACT_COLUMNS = (
    *RESULT_KEY,
    "fact_id",
    "result_id",
    "given_result_id",
    *PARTY_FLAG,
    *RAW_NAMES,
    *IDS,
    *STRATEGIES,
    *SLICES,
    *CELLS,
    *SCALE,
    *KIND,
    *(f"{field}_source" for field in ("min", "max", "direction", "unit", "kind")),
    "scale_anomaly",
    *SIGNALS,
    *EVIDENCE,
    *FLATTENED,
    *(f"has_{field}" for field in FLAGGED_FIELDS),
    *TIMES,
    "retrieved_timestamp",
    "source_name",
    "org_url",
    "declared_relationship",
    "inference_platform",
    "inference_engine",
    "sandbox_json",
    "generation_details_json",
)

# Pass-through columns of the fact table. They are joined back after all keys and signals have
# been computed, so prompts and JSON text are not carried through the earlier steps.
PAYLOAD = (
    *FLATTENED,
    *TIMES,
    "result_id",
    "given_result_id",
    "library_name",
    "library_version",
    "source_name",
    "org_url",
    "declared_relationship",
    "inference_platform",
    "inference_engine",
    "sandbox_json",
    "generation_details_json",
)
