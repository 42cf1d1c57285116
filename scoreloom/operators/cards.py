"""Match cards to benchmarks and derive card profiles, categories and quality metrics."""

from collections.abc import Iterable

from pyspark.sql import DataFrame

from scoreloom.functions import categories, json_syntax, jsons
from scoreloom.functions.sql import case_when, names_where, quote, struct
from scoreloom.operators import resolution
from scoreloom.operators.relational import (
    aggregate,
    extend,
    lookup,
    project,
    cross_join_single_rows,
    unpivot,
)

# Card schema: section name -> field names.
CARD_SECTIONS = {
    "benchmark_details": (
        "name",
        "overview",
        "data_type",
        "domains",
        "languages",
        "similar_benchmarks",
        "resources",
    ),
    "purpose_and_intended_users": (
        "goal",
        "audience",
        "tasks",
        "limitations",
        "out_of_scope_uses",
    ),
    "data": ("source", "size", "format", "annotation"),
    "methodology": (
        "methods",
        "metrics",
        "calculation",
        "interpretation",
        "baseline_results",
        "validation",
    ),
    "ethical_and_legal_considerations": (
        "privacy_and_anonymity",
        "data_licensing",
        "consent_procedures",
        "compliance_with_regulations",
    ),
}

# Fields of type array<string>; all other fields are strings.
LIST_FIELDS = (
    "domains",
    "languages",
    "similar_benchmarks",
    "resources",
    "audience",
    "tasks",
    "out_of_scope_uses",
    "methods",
    "metrics",
)

# Card fields that count towards the completeness score. The data section counts as a single
# item, scored by the fraction of its fields that are populated.
SCORED_FIELDS = tuple(
    f"{section}.{field}"
    for section, fields in CARD_SECTIONS.items()
    for field in fields
    if section != "data"
)
COMPLETENESS_ITEMS = (*SCORED_FIELDS, "data")

_RISK_TYPE = "struct<category:string,description:array<string>,url:string>"


def card_column_name(section: str, field: str) -> str:
    """Return the column name for a card field."""
    if section == "data":
        return f"data_{field}"
    return f"card_{field}" if field in ("name", "metrics") else field


def resolve_card_keys(cards: DataFrame, aliases: DataFrame) -> DataFrame:
    """Resolve each ``card_key`` to a benchmark ID.

    Cards have no source, so source-specific aliases do not apply.
    """
    raw_names = project(cards, source_config="string(NULL)", benchmark_raw="card_key")
    return project(
        resolution.resolve(raw_names, aliases, ["benchmark"]),
        card_key="benchmark_raw",
        benchmark_id="benchmark_id",
        strategy="benchmark_strategy",
    )


def _select_card_per_benchmark(resolved_cards: DataFrame) -> DataFrame:
    """Select the card with the lowest key for each benchmark and count the candidates."""
    matched = resolved_cards.where("benchmark_id IS NOT NULL")
    return aggregate(
        matched, ["benchmark_id"], used_key="min(card_key)", card_count="count(*)"
    )


def with_card_status(resolved_cards: DataFrame) -> DataFrame:
    """Label each card 'used', 'shadowed' (another card was selected) or 'orphan' (unmatched)."""
    status = case_when(
        [("used_key IS NULL", "'orphan'"), ("card_key = used_key", "'used'")],
        "'shadowed'",
    )
    return project(
        lookup(
            resolved_cards, _select_card_per_benchmark(resolved_cards), ["benchmark_id"]
        ),
        *resolved_cards.columns,
        status=status,
        rival_count="coalesce(card_count - 1, 0)",
    )


def _struct_type(fields: Iterable[str], field_type: str) -> str:
    return f"struct<{','.join(f'{field}:{field_type}' for field in fields)}>"


def _parse_sections(cards: DataFrame) -> DataFrame:
    """Parse each card with two schemas: fields as arrays (``lists``) and as strings (``texts``).

    Parsing is permissive, so a malformed field does not affect the others. Every non-null value
    has a string form, and numbers keep their original formatting. A section that is not a JSON
    object yields null for all its fields.
    """
    list_schema_fields = [
        *(
            f"{name}:{_struct_type(fields, 'array<string>')}"
            for name, fields in CARD_SECTIONS.items()
        ),
        f"possible_risks:array<{_RISK_TYPE}>",
        "flagged_fields:map<string,string>",
    ]
    parsed = extend(
        cards,
        lists=jsons.get(
            jsons.parse_valid("card"), "$", f"struct<{','.join(list_schema_fields)}>"
        ),
        top=f"from_json(card, {quote(_struct_type([*CARD_SECTIONS, '_generated_by'], 'string'))})",
    )
    text_exprs = {
        name: f"from_json(IF(lists.{name} IS NULL, NULL, top.{name}),"
        f" {quote(_struct_type(fields, 'string'))})"
        for name, fields in CARD_SECTIONS.items()
    }
    return extend(parsed, texts=struct(**text_exprs), generated_by="top._generated_by")


def build_card_profiles(cards: DataFrame, resolved_cards: DataFrame) -> DataFrame:
    """Return the typed fields and missing items of each benchmark's selected card."""
    field_exprs = {
        card_column_name(
            section, name
        ): f"{'lists' if name in LIST_FIELDS else 'texts'}.{section}.{name}"
        for section, names in CARD_SECTIONS.items()
        for name in names
    }
    data_fields = CARD_SECTIONS["data"]
    populated_count = " + ".join(
        f"int(texts.data.{name} IS NOT NULL)" for name in data_fields
    )
    null_checks = {item: f"texts.{item} IS NULL" for item in SCORED_FIELDS}
    selected = project(
        _select_card_per_benchmark(resolved_cards), "benchmark_id", card_key="used_key"
    )
    return project(
        _parse_sections(cards.select("card_key", "card").join(selected, "card_key")),
        "benchmark_id",
        "card_key",
        "generated_by",
        **field_exprs,
        risks="lists.possible_risks",
        flagged_fields="lists.flagged_fields",
        flagged_count="coalesce(array_size(map_keys(lists.flagged_fields)), 0)",
        data_share=f"({populated_count}) / {len(data_fields)}",
        card_gaps=names_where({**null_checks, "data": f"{populated_count} = 0"}),
    )


def categorise(benchmarks: DataFrame, card_profiles: DataFrame) -> DataFrame:
    """Assign a ``category`` to every benchmark that is known or has a card.

    ``matched_on`` records the field that determined the category.
    """
    joined = benchmarks.select("benchmark_id", "tags").join(
        card_profiles.select("benchmark_id", "domains", "tasks"), "benchmark_id", "full"
    )
    match_exprs = {
        name: categories.match_category(name, name)
        for name in categories.DESCRIPTION_FIELDS
    }
    return project(
        project(joined, "benchmark_id", **match_exprs),
        "benchmark_id",
        category=f"coalesce({', '.join(match_exprs)}, {quote(categories.DEFAULT_CATEGORY)})",
        matched_on=case_when(
            ((f"{name} IS NOT NULL", quote(name)) for name in match_exprs),
            otherwise="'default'",
        ),
    )


def build_quality_report(
    files: DataFrame, cards: DataFrame, card_statuses: DataFrame, appearances: DataFrame
) -> DataFrame:
    """Compute ten data quality counts for the card corpus, one row per measure."""
    is_malformed = (
        f"endswith(file_path, '.json') AND NOT {json_syntax.is_valid('content')}"
    )
    purpose_type = jsons.type_at(
        jsons.parse_valid("card"), "$.purpose_and_intended_users"
    )
    benchmarks_with_card = project(
        card_statuses.where("status = 'used'"), benchmark_key="benchmark_id"
    )
    totals = cross_join_single_rows(
        aggregate(
            files,
            [],
            malformed_files=f"count(DISTINCT IF({is_malformed}, file_path, NULL))",
        ),
        aggregate(
            extend(card_statuses.join(cards, "card_key"), purpose=purpose_type),
            [],
            cards="count(*)",
            used="count_if(status = 'used')",
            shadowed="count_if(status = 'shadowed')",
            orphan="count_if(status = 'orphan')",
            contested_benchmarks="count_if(status = 'used' AND rival_count > 0)",
            purpose_text="count_if(purpose = 'STRING')",
            purpose_list="count_if(purpose = 'ARRAY')",
            purpose_other="count_if(purpose NOT IN ('STRING', 'ARRAY', 'OBJECT', 'VOID'))",
        ),
        aggregate(
            appearances.join(benchmarks_with_card, "benchmark_key", "left_anti"),
            [],
            benchmarks_without_card="count(*)",
        ),
    )
    return unpivot(
        totals, [], ({"measure": quote(name), "total": name} for name in totals.columns)
    )
