"""Keyword-based classification of benchmarks into subject categories."""

import re

from scoreloom.functions.sql import Sql, case_when, matches, quote

DEFAULT_CATEGORY = "General"
CATEGORIES = (DEFAULT_CATEGORY, "Reasoning", "Agentic", "Safety", "Knowledge")

# Benchmark description fields, from most to least informative.
DESCRIPTION_FIELDS = ("domains", "tasks", "tags")

# Keywords per category, in order of precedence. Keywords under "any" apply to all fields.
CATEGORY_TERMS = {
    "Safety": {
        "any": "safety, harm, toxic, bias, fairness, jailbreak, alignment, redteam, hallucination",
        "domains": "red-team, red team, ethic",
        "tasks": "refusal",
    },
    "Agentic": {
        "any": "agent, browse",
        "domains": "tool-use, tool_use, tool use, autonomy, autonomous, browsing",
        "tasks": "tool, swe-bench, swe_bench, browsing, navigation, web",
        "tags": "tool, swe-bench, web",
    },
    "Reasoning": {
        "any": "reasoning, math, logic, code, coding, programming",
        "domains": "arithmetic, theorem, proof",
        "tasks": "theorem, proof",
    },
    "Knowledge": {
        "any": "knowledge, trivia",
        "domains": "factual, common sense, commonsense",
        "tasks": "question_answering, question answering, qa, factuality, open_domain, open domain",
        "tags": "factual, qa, mmlu",
    },
}


def match_category(field_name: str, entries: Sql) -> Sql:
    """Return the first category with a keyword in any entry of a description field, or null."""
    # Keywords contain no newlines, so a match cannot span two entries.
    lines = rf"lower(array_join({entries}, '\n'))"
    rules = []
    for category, terms in CATEGORY_TERMS.items():
        keywords = ", ".join(
            terms[scope] for scope in ("any", field_name) if scope in terms
        )
        pattern = "|".join(map(re.escape, keywords.split(", ")))
        rules.append((matches(lines, pattern), quote(category)))
    return case_when(rules)
