"""Reference implementation of result flattening, the fact table and its quality signals."""

import hashlib
import json
import re
from collections import Counter
from functools import cached_property
from operator import itemgetter
from statistics import median

from tests.brute_force.basics import (
    ENTITIES,
    column,
    get_nested,
    distinct,
    finite_or_none,
    first,
    group_by,
    has_word,
    index_by,
    instant,
    drop_nulls,
    md5,
    collapse_whitespace,
)
from tests.brute_force.curation import Curation
from tests.brute_force.inputs import GENERATION_ARGS_PATH

SETUP_FIELDS = "temperature top_p top_k max_tokens prompt_template reasoning agentic_eval_config".split()
METRIC_KIND_PATTERNS = {
    "pass_rate": r"pass\s*@?\s*\d\w*",
    "exact_match": r"em|exact~match\w*",
    "f1": "f1",
    "win_rate": "win~rate",
    "elo": "elo",
    "refusal_rate": "refusal~rate|abstain~rate",
    "cost": "cost|usd|dollar|price",
    "latency": "latency|elapsed|wall~time",
    "throughput": r"throughput|\w*tokens?[\s_/]?per[\s_]?sec\w*",
    "rank": "rank",
    "standard_deviation": "standard~deviation|stddev|variance",
    "difference": "sensitivity|delta",
    "ndcg": "ndcg|mrr",
    "bleu": "bleu",
    "rouge": "rouge",
    "count": "attempts|retries|tries",
    "accuracy": "accuracy|acc|correct|harmlessness|recall|precision",
}
CARD_SECTION_FIELDS = {
    "benchmark_details": "name overview data_type domains languages similar_benchmarks resources",
    "purpose_and_intended_users": "goal audience tasks limitations out_of_scope_uses",
    "methodology": "methods metrics calculation interpretation baseline_results validation",
    "ethical_and_legal_considerations": """privacy_and_anonymity data_licensing consent_procedures
        compliance_with_regulations""",
}


def trim(text):
    return text and text.strip(" ")


def flatten(record, index, result):
    """Flatten a result into a row of the columns that need no join to another table."""
    evaluation_id = record["evaluation_id"]
    name = get_nested(result, "evaluation_name")
    metric = get_nested(result, "metric_config") or {}
    args = get_nested(result, GENERATION_ARGS_PATH) or {}
    metric_label = first(
        metric.get("evaluation_description"), metric.get("metric_name"), name
    )
    library = get_nested(record, "eval_library.name"), get_nested(
        record, "eval_library.version"
    )
    version = "" if (trim(library[1]) or "").lower() in ("", "unknown") else library[1]
    digest = hashlib.sha256(f"{evaluation_id}:{index}".encode()).hexdigest()
    uncertainty = get_nested(result, "score_details.uncertainty")
    source = record["source_metadata"]
    return {
        **{
            key: record[key]
            for key in ("record_path", "source_config", "retrieved_timestamp")
        },
        **{key: args.get(key) for key in (*SETUP_FIELDS, "eval_plan", "eval_limits")},
        "result_idx": index,
        "evaluation_id": evaluation_id,
        "evaluation_name": name,
        "fact_id": digest[:16] if evaluation_id else None,
        "given_id": get_nested(result, "evaluation_result_id"),
        "result_id": first(
            get_nested(result, "evaluation_result_id"), f"{evaluation_id}#{index}"
        ),
        "score": finite_or_none(get_nested(result, "score_details.score")),
        "metric": metric,
        "library": library,
        "model_raw": get_nested(record, "model_info.id"),
        "benchmark_raw": trim(name),
        "metric_raw": metric_label and trim(metric_label.split(" on ")[0]),
        "org_raw": source.get("source_organization_name"),
        "harness_raw": trim(f"{library[0] or ''} {version}") or None,
        "source_type": source.get("source_type"),
        "source_name": source.get("source_name"),
        "inference_platform": get_nested(record, "model_info.inference_platform"),
        "inference_engine": get_nested(record, "model_info.inference_engine.name"),
        "declared": source.get("evaluator_relationship"),
        "flag": get_nested(metric, "additional_details.raw_verified"),
        "score_se": get_nested(uncertainty, "standard_error.value"),
        "ci_lower": get_nested(uncertainty, "confidence_interval.lower"),
        "ci_upper": get_nested(uncertainty, "confidence_interval.upper"),
        "ci_level": get_nested(uncertainty, "confidence_interval.confidence_level"),
        "n_samples": get_nested(uncertainty, "num_samples"),
        "instance_file_path": get_nested(
            record, "detailed_evaluation_results.file_path"
        ),
        "instance_file_format": get_nested(
            record, "detailed_evaluation_results.format"
        ),
        "instance_rows": get_nested(record, "detailed_evaluation_results.total_rows"),
        "agentic_json": args.get("agentic_eval_config"),
        "plan_json": args.get("eval_plan"),
        "limits_json": args.get("eval_limits"),
        "metric_details_json": metric.get("additional_details"),
        "evaluated_at": instant(
            get_nested(result, "evaluation_timestamp")
            or record.get("evaluation_timestamp")
        ),
        "retrieved_at": instant(record["retrieved_timestamp"]),
        "benchmark_updated_at": instant(
            get_nested(source, "additional_details.benchmark_updated")
        ),
    }


def extract_setup(row):
    sampling_params = (
        row[name] and float(f"{row[name]:.8g}") for name in SETUP_FIELDS[:3]
    )
    prompt = row["prompt_template"]
    agentic_config = row["agentic_eval_config"]
    prompt = prompt and prompt.replace("\r\n", "\n").replace("\r", "\n").strip()
    return (
        *sampling_params,
        row["max_tokens"],
        prompt,
        row["reasoning"],
        json.dumps(agentic_config, sort_keys=True),
    )


def settle(**choices):
    non_null_choices = (
        (value, origin) for origin, value in choices.items() if value is not None
    )
    return next(non_null_choices, (None, "none"))


def resolve_metric_metadata(reported, registered):
    def get_candidates(field):
        return {"registry": registered.get(field), "record": reported.get(field)}

    min_score = settle(**get_candidates("min_score"))[0]
    max_score = settle(**get_candidates("max_score"))[0]
    score_type = reported.get("score_type") or registered.get("score_type") or ""
    is_proportion = (min_score, max_score, score_type.lower()) == (0, 1, "continuous")
    unit, unit_source = settle(
        **get_candidates("metric_unit"), shape="proportion" if is_proportion else None
    )
    lower_is_better, direction_source = settle(
        **get_candidates("lower_is_better"), default=False
    )
    name = reported.get("metric_name") or ""
    inferred_kind = next(
        (
            kind
            for kind, pattern in METRIC_KIND_PATTERNS.items()
            if has_word(name, pattern)
        ),
        None,
    )
    kind, kind_source = settle(
        **get_candidates("metric_kind"), name=inferred_kind, default="score"
    )
    return {
        "min_score": min_score,
        "max_score": max_score,
        "lower_is_better": lower_is_better,
        "direction_source": direction_source,
        "metric_unit": "percent" if (unit or "").lower() == "percentage" else unit,
        "unit_source": unit_source,
        "metric_kind": kind,
        "kind_source": kind_source,
    }


def compute_reproducibility(row, card):
    tasks = {task.strip().lower() for task in drop_nulls(card.get("tasks") or [])}
    normalized_id = re.sub("[^a-z0-9]+", "_", (row["benchmark_id"] or "").lower())
    agentic_keywords = "appworld swe_bench tau_bench browsecomp agent livecodebench terminal_bench".split()
    is_agentic = (
        bool(tasks & {"agentic", "tool_use", "multi_step_agent"})
        or row["agentic_eval_config"] is not None
        or any(keyword in normalized_id for keyword in agentic_keywords)
    )
    required = ["temperature", "max_tokens"] + ["eval_plan", "eval_limits"] * is_agentic
    missing = [field for field in required if row[field] is None]
    return {
        "is_agentic": is_agentic,
        "required_count": len(required),
        "populated_count": len(required) - len(missing),
        "missing_fields": missing,
        "has_gap": bool(missing),
    }


def compute_completeness(row, card):
    paths = [
        f"{section}.{name}"
        for section, names in CARD_SECTION_FIELDS.items()
        for name in names.split()
    ]
    field_scores = {
        path: get_nested(card, f"card.{path}") is not None for path in paths
    }
    data_fields = ("source", "size", "format", "annotation")
    field_scores["data"] = (
        sum(get_nested(card, f"card.data.{name}") is not None for name in data_fields)
        / 4
    )
    card_missing_count = sum(not value for value in field_scores.values())
    field_scores |= {
        "source_type": row["source_type"] is not None,
        "source_organization_name": row["org_raw"] is not None,
        "evaluator_relationship": 1,
        "lifecycle_status": 0,
        "preregistration_url": 0,
    }
    return {
        "completeness_score": sum(field_scores.values()) / 28,
        "data_share": field_scores["data"],
        "undocumented": sorted(
            name for name, value in field_scores.items() if not value
        ),
        "card_missing_count": card_missing_count,
        "has_partial": 0 < field_scores["data"] < 1,
    }


def find_differing_setup_fields(facts):
    return [
        name
        for i, name in enumerate(SETUP_FIELDS)
        if len({fact["setup"][i] for fact in facts}) > 1
    ]


class FactsReference(Curation):
    @cached_property
    def results(self):
        rows = [
            flatten(record, index, result)
            for record in self.records
            for index, result in enumerate(record["evaluation_results"])
        ]
        roots = {row["model_id"]: row["root_id"] for row in self.model_roots}
        composites = index_by(self.source_composites, "source_config")
        metrics = self.by_id("canonical_metrics")
        reported_ids = set(column(rows, "given_id"))
        for row in rows:
            source = row["source_config"]
            for kind in ENTITIES:
                resolved = self.resolve(kind, row[f"{kind}_raw"], source)
                row[f"{kind}_id"], row[f"{kind}_strategy"] = resolved
            card = self.cards.get(row["benchmark_id"], {})
            row |= resolve_metric_metadata(
                row["metric"], metrics.get(row["metric_id"], {})
            )
            row |= compute_reproducibility(row, card) | compute_completeness(row, card)
            row |= {
                "id_collision": row["given_id"] is None
                and row["result_id"] in reported_ids,
                "setup": extract_setup(row),
                "composite_slug": composites[source]["composite_slug"],
                "model_key": first(
                    roots.get(row["model_id"]), row["model_id"], row["model_raw"]
                ),
                "benchmark_key": first(row["benchmark_id"], row["benchmark_raw"]),
                "metric_key": first(row["metric_id"], row["metric_raw"]),
                "party": (
                    "first_party"
                    if (source, row["flag"]) == ("score-hub", "false")
                    else "third_party"
                ),
            }
        for benchmark_id, group in group_by(rows, "benchmark_id").items():
            has_slices = (
                benchmark_id is not None
                and len({r["benchmark_raw"].lower() for r in group}) > 1
            )
            for row in group:
                row["slice_key"] = row["benchmark_raw"].lower() if has_slices else None
                slice_key = row["slice_key"] or ""
                keys = (
                    row["model_key"],
                    row["benchmark_key"],
                    slice_key,
                    row["metric_key"],
                )
                row["group_id"] = None if None in keys else md5("".join(map(md5, keys)))
        return rows

    explode_results = raw_entity_names = resolve_entities = property(
        lambda self: self.results
    )
    metric_scales = metric_kinds = flatten_results = result_times = explode_results
    stage_results = reproducibility_gaps = explode_results

    @property
    def reporting_completeness(self):
        return [row | {"missing_fields": row["undocumented"]} for row in self.results]

    @property
    def setup_variants(self):
        counts = Counter(column(self.results, "setup"))
        return [
            row
            | dict(zip(SETUP_FIELDS, row["setup"]))
            | {"same_setup_count": counts[row["setup"]]}
            for row in self.results
        ]

    @cached_property
    def judged_results(self):
        proportion_pairs = {
            (row["benchmark_key"], row["metric_key"])
            for row in self.results
            if row["score"] is not None and 0 <= row["score"] <= 1
        }

        def classify_result(row):
            unit = row["metric_unit"]
            min_score = row["min_score"]
            pair = row["benchmark_key"], row["metric_key"]
            if row["score"] is None:
                return "dropped_no_score"
            if row["score"] == -1 and (
                unit in ("proportion", "percent")
                or (min_score is not None and min_score > -1)
                or (
                    unit is None
                    and min_score is None
                    and None not in pair
                    and pair in proportion_pairs
                )
            ):
                return "dropped_sentinel"
            return "kept"

        rows = [row | {"fate": classify_result(row)} for row in self.results]
        for (fact_id, status), versions in group_by(rows, "fact_id", "fate").items():
            if fact_id is not None and status == "kept":
                versions.sort(key=itemgetter("retrieved_timestamp", "record_path"))
                for row in versions[:-1]:
                    row["fate"] = "dropped_duplicate"
        return rows

    @cached_property
    def clean_facts(self):
        facts = [dict(row) for row in self.judged_results if row["fate"] == "kept"]
        for fact in facts:
            score = fact["score"]
            fact["below_min"] = score < first(fact["min_score"], score)
            fact["above_max"] = score > first(fact["max_score"], score)
            is_invalid_proportion = (
                fact["metric_unit"] == "proportion" and not 0 <= score <= 1
            )
            fact["scale_anomaly"] = (
                fact["below_min"] or fact["above_max"] or is_invalid_proportion
            )
            fact["org_key"] = (
                collapse_whitespace((fact["org_raw"] or "").lower()) or None
            )
        return facts

    @cached_property
    def comparable(self):
        return [fact for fact in self.clean_facts if fact["group_id"]]

    @cached_property
    def provenance_signals(self):
        facts_by_pair = group_by(self.comparable, "model_key", "benchmark_key")
        org_counts = {
            pair: len(distinct(column(facts, "org_key")))
            for pair, facts in facts_by_pair.items()
        }
        rows = []
        for fact in self.clean_facts:
            signals = dict.fromkeys(
                ["reporting_orgs", "is_multi_source", "first_party_only"]
            )
            if fact["group_id"]:
                org_count = org_counts[fact["model_key"], fact["benchmark_key"]]
                first_party_only = org_count == 1 and fact["party"] == "first_party"
                signals = dict(
                    zip(signals, (org_count, org_count > 1, first_party_only))
                )
            rows.append(fact | signals)
        return rows

    @cached_property
    def variant_divergence(self):
        rows = []
        for group_id, facts in group_by(self.comparable, "group_id").items():
            unit, min_score, max_score = (
                max(drop_nulls(column(facts, name)), default=None)
                for name in ("metric_unit", "min_score", "max_score")
            )
            if unit in ("proportion", "percent"):
                threshold = 0.05 if unit == "proportion" else 5.0
                basis = unit
            elif None not in (min_score, max_score) and max_score > min_score:
                threshold = 0.05 * (max_score - min_score)
                basis = "range_5pct"
            else:
                threshold, basis = 0.05, "fallback_default"
            differing_fields = find_differing_setup_fields(facts)
            scores = column(facts, "score")
            magnitude = max(scores) - min(scores) if differing_fields else None
            rows.append(
                {
                    "group_id": group_id,
                    "fact_count": len(facts),
                    "threshold": threshold,
                    "basis": basis,
                    "differing_fields": differing_fields,
                    "magnitude": magnitude,
                    "has_variant_divergence": (
                        magnitude > threshold if differing_fields else None
                    ),
                }
            )
        return rows

    @property
    def differing_setup_values(self):
        sorted_facts = sorted(
            self.comparable, key=itemgetter("record_path", "result_idx")
        )
        rows = []
        for facts in group_by(sorted_facts, "group_id").values():
            for field in find_differing_setup_fields(facts):
                facts_with_value = (
                    fact | {"value": fact["setup"][SETUP_FIELDS.index(field)]}
                    for fact in facts
                )
                for order, value_facts in enumerate(
                    group_by(facts_with_value, "value").values(), 1
                ):
                    summary = {
                        "field": field,
                        "value_order": order,
                        "fact_count": len(value_facts),
                    }
                    rows.append(
                        value_facts[0]
                        | summary
                        | {"original_value": value_facts[0][field]}
                    )
        return rows

    @cached_property
    def organisation_scores(self):
        facts_with_org = [fact for fact in self.comparable if fact["org_key"]]
        rows = []
        for facts in group_by(facts_with_org, "group_id").values():
            facts_by_org = group_by(facts, "org_key")
            for org_facts in facts_by_org.values() if len(facts_by_org) > 1 else []:
                org_facts.sort(
                    key=itemgetter(
                        "score", "evaluation_id", "record_path", "result_idx"
                    )
                )
                summary = {
                    "org_name": collapse_whitespace(
                        min(org_facts, key=itemgetter("record_path"))["org_raw"]
                    ),
                    "fact_count": len(org_facts),
                    "median_score": median(column(org_facts, "score")),
                }
                rows.append(org_facts[(len(org_facts) - 1) // 2] | summary)
        return rows

    @cached_property
    def cross_party_divergence(self):
        variant_by_group = index_by(self.variant_divergence, "group_id")
        rows = []
        for group_id, orgs in group_by(self.organisation_scores, "group_id").items():
            medians = {org["org_name"]: org["median_score"] for org in orgs}
            magnitude = max(medians.values()) - min(medians.values())
            divergence = {
                "org_count": len(orgs),
                "scores_by_organization": medians,
                "magnitude": magnitude,
                "has_cross_party_divergence": magnitude
                > variant_by_group[group_id]["threshold"],
                "differing_fields": find_differing_setup_fields(orgs),
            }
            rows.append(variant_by_group[group_id] | divergence)
        return rows

    @cached_property
    def fact_table(self):
        variant_by_group = index_by(self.variant_divergence, "group_id")
        cross_party_by_group = index_by(self.cross_party_divergence, "group_id")
        rows = []
        for fact in self.provenance_signals:
            variant = variant_by_group.get(fact["group_id"], {})
            cross_party = cross_party_by_group.get(fact["group_id"], {})
            signals = {
                "snapshot_id": instant("2026-07-01"),
                "has_variant_divergence": variant.get("has_variant_divergence"),
                "variant_magnitude": variant.get("magnitude"),
                "has_cross_party_divergence": cross_party.get(
                    "has_cross_party_divergence"
                ),
                "cross_party_magnitude": cross_party.get("magnitude"),
                "org_count": cross_party.get("org_count"),
            }
            rows.append(fact | signals)
        return rows
