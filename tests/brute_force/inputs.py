"""Reference implementations for loading record files, cards and the registry."""

import re
from collections import Counter
from functools import cache, cached_property

import pyarrow.parquet as pq

from tests.brute_force.basics import (
    UNREADABLE,
    get_nested,
    parse_json_list,
    normal,
    parse,
)

MAP, NUMBER, WHOLE = "map", "number", "whole"

# Schema notation: a trailing '!' marks a required field, a set lists the allowed values,
# and the key '*' disallows additional properties.
RESULT_SHAPE = {
    "evaluation_result_id": str,
    "evaluation_name!": str,
    "evaluation_timestamp": str,
    "source_data!": {
        "dataset_name!": str,
        "source_type!": {"url", "hf_dataset", "other"},
    },
    "metric_config!": {
        **dict.fromkeys(["evaluation_description", "metric_id", "metric_name"], str),
        **dict.fromkeys(["metric_kind", "metric_unit"], str),
        "metric_parameters": {},
        "lower_is_better!": bool,
        "score_type": {"binary", "continuous", "levels"},
        "level_names": [str],
        "level_metadata": [str],
        "has_unknown_level": bool,
        "min_score": NUMBER,
        "max_score": NUMBER,
        "llm_scoring": {
            "judges!": [
                {
                    "model_info!": {"name!": str, "id!": str},
                    "temperature": NUMBER,
                    "weight": NUMBER,
                }
            ],
            "input_prompt!": str,
            "aggregation_method": {
                "majority_vote",
                "average",
                "weighted_average",
                "median",
            },
            "expert_baseline": NUMBER,
        },
        "additional_details": MAP,
    },
    "score_details!": {
        "score!": NUMBER,
        "details": MAP,
        "uncertainty": {
            "standard_error": {"value!": NUMBER, "method": str},
            "confidence_interval": {
                **dict.fromkeys(["lower!", "upper!", "confidence_level"], NUMBER),
                "method": str,
            },
            "standard_deviation": NUMBER,
            "num_samples": WHOLE,
            "num_bootstrap_samples": WHOLE,
        },
    },
    "generation_config": {
        "generation_args": {
            "*": None,
            **dict.fromkeys(["temperature", "top_p", "top_k"], NUMBER),
            **dict.fromkeys(["max_tokens", "max_attempts"], WHOLE),
            **dict.fromkeys(["execution_command", "prompt_template"], str),
            "incorrect_attempt_feedback": str,
            "reasoning": bool,
            "agentic_eval_config": {
                "available_tools": [
                    {"name": str, "description": str, "parameters": MAP}
                ],
                "additional_details": MAP,
            },
            "eval_plan": {"name": str, "steps": [str], "config": MAP},
            "eval_limits": dict.fromkeys(
                ["time_limit", "message_limit", "token_limit"], WHOLE
            ),
            "sandbox": {"type": str, "config": str},
        },
        "additional_details": MAP,
    },
}
RECORD_SHAPE = {
    "*": None,
    **dict.fromkeys(["evaluation_id!", "schema_version!", "retrieved_timestamp!"], str),
    "evaluation_timestamp": str,
    "source_metadata!": {
        **dict.fromkeys(["source_name", "source_organization_name!"], str),
        **dict.fromkeys(
            ["source_organization_url", "source_organization_logo_url"], str
        ),
        "source_type!": {"documentation", "evaluation_run"},
        "evaluator_relationship!": {
            "first_party",
            "third_party",
            "collaborative",
            "other",
        },
        "additional_details": MAP,
    },
    "eval_library!": {"name!": str, "version!": str, "additional_details": MAP},
    "model_info!": {
        **dict.fromkeys(["name!", "id!", "developer", "inference_platform"], str),
        "inference_engine": {"name": str, "version": str},
        "additional_details": MAP,
    },
    "evaluation_results!": [RESULT_SHAPE],
    "detailed_evaluation_results": {
        "format": {"jsonl", "json"},
        "file_path": str,
        "hash_algorithm": {"sha256", "md5"},
        "checksum": str,
        "total_rows": WHOLE,
        "additional_details": MAP,
    },
}
GENERATION_ARGS_PATH = "generation_config.generation_args"


def fits(value, schema):
    if schema in (str, bool):
        return type(value) is schema
    if schema in (NUMBER, WHOLE):
        return type(value) in (int, float) and (schema == NUMBER or value == int(value))
    if schema == MAP:
        return isinstance(value, dict) and all(
            isinstance(item, str) for item in value.values()
        )
    if isinstance(schema, set):
        return isinstance(value, str) and value in schema
    if isinstance(schema, list):
        return isinstance(value, list) and all(fits(item, schema[0]) for item in value)
    if not isinstance(value, dict):
        return False
    if "*" in schema and value.keys() - {
        name.rstrip("!") for name in schema if name != "*"
    }:
        return False
    fields = ((name, value.get(name.rstrip("!"))) for name in schema if name != "*")
    return all(
        (
            not name.endswith("!")
            if field_value is None
            else fits(field_value, schema[name])
        )
        for name, field_value in fields
    )


def is_consistent(result):
    metric_config = result["metric_config"]
    required_fields = {
        "continuous": ("min_score", "max_score"),
        "levels": ("level_names", "has_unknown_level"),
    }.get(metric_config.get("score_type"), ())
    max_tokens = get_nested(result, f"{GENERATION_ARGS_PATH}.max_tokens")
    ci_level = get_nested(
        result, "score_details.uncertainty.confidence_interval.confidence_level"
    )
    return (
        all(metric_config.get(name) is not None for name in required_fields)
        and (max_tokens is None or max_tokens >= 1)
        and (ci_level is None or 0 <= ci_level <= 1)
    )


def get_validation_status(document):
    if document is UNREADABLE:
        return "read_error"
    if not isinstance(document, dict):
        return "not_a_dict"
    is_valid = fits(document, RECORD_SHAPE) and all(
        map(is_consistent, document["evaluation_results"])
    )
    return "accepted" if is_valid else "validation_error"


@cache
def _read(path):
    return pq.read_table(path).to_pylist(maps_as_pydicts="lossy")


class InputsReference:
    def __init__(self, folder, records=None):
        self.folder = folder
        self.records = self.table("eval_records") if records is None else records

    def table(self, name):
        return _read(f"{self.folder}/{name}.parquet")

    def over(self, records):
        return type(self)(self.folder, records)

    @cached_property
    def ingest_record_files(self):
        rows = []
        for file in self.table("record_files"):
            path_match = re.fullmatch(
                r"data/([^/]+)/.*\.json", file["file_path"], re.DOTALL
            )
            if not path_match or path_match[1] == "paper-scrape":
                continue
            document = parse(file["content"])
            status = get_validation_status(document)
            record = document if status == "accepted" else None
            rows.append(
                file
                | {
                    "source_config": path_match[1],
                    "document": document,
                    "status": status,
                    "evaluation_id": get_nested(record, "evaluation_id"),
                    "model_raw": get_nested(record, "model_info.id"),
                    "result_count": record and len(record["evaluation_results"]),
                }
            )
        return rows

    @cached_property
    def delivered(self):
        return [
            file["document"] | file | {"record_path": file["file_path"]}
            for file in self.ingest_record_files
            if file["status"] == "accepted"
        ]

    @cached_property
    def after_delivery(self):
        records_by_path = {
            record["record_path"]: record for record in self.records + self.delivered
        }
        return self.over(list(records_by_path.values()))

    @property
    def audit_record_files(self):
        record_fields = [
            "schema_version",
            "evaluation_timestamp",
            "detailed_evaluation_results",
        ]
        arg_names = "temperature max_tokens prompt_template eval_plan eval_limits agentic_eval_config"
        result_fields = [
            f"{GENERATION_ARGS_PATH}.{name}" for name in arg_names.split()
        ] + [
            "score_details.uncertainty",
            "metric_config.metric_parameters",
            "metric_config.llm_scoring",
        ]
        counts = Counter()
        for file in self.ingest_record_files:
            document, items = file["document"], [("total", "records")]
            if file["status"] == "validation_error":
                items.append(("total", "validation_failures"))
            if isinstance(document, dict):
                version = document.get("schema_version")
                items.append(
                    (
                        "schema_version",
                        "<missing>" if version in (None, "") else version,
                    )
                )
                items += [
                    ("populated", name)
                    for name in record_fields
                    if get_nested(document, name) is not None
                ]
                results = document.get("evaluation_results")
                for path in result_fields if isinstance(results, list) else []:
                    if any(get_nested(result, path) is not None for result in results):
                        items.append(("populated", path.split(".")[-1]))
            else:
                items.append(("total", "read_errors"))
            counts.update(
                (file["source_config"], measure, str(item)) for measure, item in items
            )
        return [
            {
                "source_config": source,
                "measure": measure,
                "item": item,
                "file_count": count,
            }
            for (source, measure, item), count in counts.items()
        ]

    @cached_property
    def load_cards(self):
        def has_details(card):
            return isinstance(get_nested(card, "benchmark_details"), dict)

        standalone_cards, bundled_cards = [], []
        for file in sorted(
            self.table("card_files"), key=lambda file: file["file_path"]
        ):
            path, document = file["file_path"], parse(file["content"])
            path_match = re.fullmatch(r"cards/([^/]*)\.json", path)
            if path == "benchmark-metadata.json" and isinstance(document, dict):
                bundled_cards = [
                    (name, path, card)
                    for name, card in document.items()
                    if has_details(card)
                ]
            elif path_match and isinstance(
                get_nested(document, "benchmark_card"), dict
            ):
                name = path_match[1].replace("benchmark_card_", "")
                standalone_cards.append((name, path, document["benchmark_card"]))
            elif path_match and has_details(document):
                standalone_cards.append((path_match[1], path, document))
        cards_by_key = {
            normal(name): (path, card)
            for name, path, card in standalone_cards[::-1] + bundled_cards
        }
        return [
            {
                "card_key": key,
                "file_path": path,
                "card_name": get_nested(card, "benchmark_details.name"),
                "card": card,
            }
            for key, (path, card) in cards_by_key.items()
            if key
        ]

    @property
    def load_registry(self):
        entities = "models benchmarks metrics orgs families composites".split()
        table_names = [
            "entity_aliases",
            "eval_harnesses",
            *(f"canonical_{name}" for name in entities),
        ]
        list_columns = """parents input_modalities output_modalities tags benchmark_ids folder_aliases
            composite_keys source_configs""".split()
        rows = []
        for table_name in table_names:
            for field in pq.read_schema(f"{self.folder}/{table_name}.parquet"):
                values = [row[field.name] for row in self.table(table_name)]
                malformed_count = sum(
                    text is not None and parse_json_list(text) is None
                    for text in values
                )
                rows.append(
                    {
                        "table_name": table_name,
                        "column_name": field.name,
                        "data_type": str(field.type).replace("bool", "boolean"),
                        "row_count": len(values),
                        "null_count": values.count(None),
                        "malformed_count": (
                            malformed_count if field.name in list_columns else None
                        ),
                    }
                )
        return rows
