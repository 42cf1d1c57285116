"""Compute the documentation quality signals for each result: reproducibility and completeness."""

from pyspark.sql import DataFrame

from scoreloom.functions.sql import Sql, is_in, matches, names_where, string_array
from scoreloom.functions.text import normalize_name, strip
from scoreloom.operators.cards import COMPLETENESS_ITEMS, SCORED_FIELDS
from scoreloom.operators.relational import extend, lookup, project

# Setup fields required to reproduce any run, and the additional fields required for agentic runs.
REQUIRED_FIELDS = ("temperature", "max_tokens")
AGENTIC_FIELDS = ("eval_plan", "eval_limits")

# Card tasks and benchmark ID substrings that mark an evaluation as agentic.
AGENTIC_TASKS = ("agentic", "tool_use", "multi_step_agent")
AGENTIC_NAME_PATTERN = (
    "appworld|swe_bench|tau_bench|browsecomp|agent|livecodebench|terminal_bench"
)

# Non-card completeness items, mapped to their presence checks. evaluator_relationship is always
# populated, and the last two items are not collected yet.
_SOURCE_ITEMS: dict[str, Sql] = {
    "source_type": "source_type IS NOT NULL",
    "source_organization_name": "org_raw IS NOT NULL",
    "evaluator_relationship": "true",
    "lifecycle_status": "false",
    "preregistration_url": "false",
}

# Result columns required by the two signals, in addition to ``benchmark_id``.
REPRODUCIBILITY_INPUTS = tuple(
    f"has_{field}"
    for field in (*REQUIRED_FIELDS, *AGENTIC_FIELDS, "agentic_eval_config")
)
COMPLETENESS_INPUTS = ("source_type", "org_raw")


def with_card_summary(results: DataFrame, card_profiles: DataFrame) -> DataFrame:
    """Add only the card columns needed by the reproducibility and completeness signals."""
    is_agentic_task = is_in(f"lower({strip('task')})", AGENTIC_TASKS)
    card_summaries = project(
        card_profiles,
        "benchmark_id",
        "card_key",
        "card_gaps",
        "data_share",
        has_agentic_task=f"exists(tasks, task -> {is_agentic_task})",
    )
    joined = lookup(results, card_summaries, ["benchmark_id"])
    return extend(joined, data_share="coalesce(data_share, 0d)")


def with_reproducibility(results: DataFrame) -> DataFrame:
    """Add columns describing which required setup fields are missing.

    Expects the output of ``with_card_summary``.
    """
    has_agentic_name = matches(normalize_name("benchmark_id"), AGENTIC_NAME_PATTERN)
    is_agentic = f"coalesce(has_agentic_eval_config OR has_agentic_task OR {has_agentic_name}, false)"
    flagged = extend(results, is_agentic=is_agentic)
    missing_checks = {
        **{field: f"NOT has_{field}" for field in REQUIRED_FIELDS},
        **{field: f"is_agentic AND NOT has_{field}" for field in AGENTIC_FIELDS},
    }
    required_count = f"IF(is_agentic, {len(missing_checks)}, {len(REQUIRED_FIELDS)})"
    return extend(
        flagged,
        missing_setup_fields=names_where(missing_checks),
        required_count=required_count,
        populated_count=" - ".join(
            [required_count, *(f"int({check})" for check in missing_checks.values())]
        ),
        has_gap=" OR ".join(missing_checks.values()),
    ).drop("has_agentic_task")


def with_completeness(results: DataFrame) -> DataFrame:
    """Add the completeness score: the fraction of the 28 documentation items that are populated.

    Expects the output of ``with_card_summary``.
    """
    card_points = (
        f"{len(SCORED_FIELDS)} - size(card_gaps) + int(data_share = 0) + data_share"
    )
    total_points = " + ".join(
        [card_points, *(f"int({check})" for check in _SOURCE_ITEMS.values())]
    )
    missing_source_items = names_where(
        {item: f"NOT ({check})" for item, check in _SOURCE_ITEMS.items()}
    )
    # Without a card, every card item is missing. Fill in that large default array only here,
    # after all shuffles.
    return extend(
        extend(
            results,
            card_gaps=f"coalesce(card_gaps, {string_array(COMPLETENESS_ITEMS)})",
        ),
        completeness_score=f"({total_points}) / {len(COMPLETENESS_ITEMS) + len(_SOURCE_ITEMS)}",
        missing_documentation=f"sort_array(concat(card_gaps, {missing_source_items}))",
        card_missing_count="size(card_gaps)",
        has_partial="data_share > 0 AND data_share < 1",
    ).drop("card_gaps")
