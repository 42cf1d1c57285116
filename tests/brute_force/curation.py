"""Reference implementation of model lineage, the benchmark taxonomy and benchmark cards."""

import json
import os
import re
from functools import cached_property

from tests.brute_force.basics import (
    column,
    get_nested,
    distinct,
    first,
    group_by,
    index_by,
    parse_json_list,
    parse_json_strings,
    drop_nulls,
    normal,
)
from tests.brute_force.inputs import InputsReference

VARIANT_SUFFIXES = r"""-level-\d+ -l\d+ -v\d+(\.\d+)? -(diamond|lite|mini|hard|extra|easy|pro)
    -vs-[a-z0-9-]+ -(auto-avg|caption-length) -(zero-shot|few-shot|cot) _\d+shot""".split()

# Per category: keywords shared by all fields, then those specific to domains, tasks and tags.
CATEGORY_KEYWORDS = {
    "Safety": (
        "safety,harm,toxic,bias,fairness,jailbreak,alignment,redteam,hallucination",
        "red-team,red team,ethic",
        "refusal",
        "",
    ),
    "Agentic": (
        "agent,browse",
        "tool-use,tool_use,tool use,autonomy,autonomous,browsing",
        "tool,swe-bench,swe_bench,browsing,navigation,web",
        "tool,swe-bench,web",
    ),
    "Reasoning": (
        "reasoning,math,logic,code,coding,programming",
        "arithmetic,theorem,proof",
        "theorem,proof",
        "",
    ),
    "Knowledge": (
        "knowledge,trivia",
        "factual,common sense,commonsense",
        "question_answering,question answering,qa,factuality,open_domain,open domain",
        "factual,qa,mmlu",
    ),
}


def find_root(links, start):
    """Return the root model and hop count, following each model's links in priority order."""
    path = [start]
    while unvisited := [
        link for link in links.get(path[-1], ()) if link and link not in path
    ]:
        path.append(unvisited[0])
    return path[-1], len(path) - 1


def strip_suffixes(name):
    for suffix in VARIANT_SUFFIXES:
        match = re.search(suffix + r"\Z", name, re.ASCII)
        if match and match.start():
            return strip_suffixes(name[: match.start()])
    return name


def common_title_prefix(names):
    prefix = os.path.commonprefix(names)
    if any(name[len(prefix) :][:1].isalnum() for name in names):
        prefix = prefix[
            : max((i for i, char in enumerate(prefix) if char.isspace()), default=0)
        ]
    prefix = prefix.rstrip(" \t-_:/")
    while (
        len(words := prefix.rsplit(None, 1)) == 2
        and len(words[1]) == 1
        and words[1].isalpha()
    ):
        prefix = words[0]
    return prefix.rstrip(" \t-_:/")


class Curation(InputsReference):
    def overrides(self, kind):
        return [row for row in self.table("registry_overrides") if row["kind"] == kind]

    def by_id(self, table):
        return index_by(self.table(table), "id")

    @cached_property
    def active_aliases(self):
        return [
            alias | {"normal": normal(alias["raw_value"])}
            for alias in self.table("entity_aliases")
            if alias["status"] == "active"
            if None not in (alias["canonical_id"], alias["raw_value"])
        ]

    @cached_property
    def _aliases_by_normal_form(self):
        return group_by(self.active_aliases, "entity_type", "normal")

    def resolve(self, kind, name, source):
        if name is None or not name.strip(" "):
            return None, "no_match"
        candidates = self._aliases_by_normal_form.get((kind, normal(name)), [])
        exact_matches = [alias for alias in candidates if alias["raw_value"] == name]
        for strategy, aliases in (
            ("exact", exact_matches),
            ("normalized", candidates if normal(name) else []),
        ):
            for scope in (source, None):
                ids = [
                    alias["canonical_id"]
                    for alias in aliases
                    if alias["source_config"] == scope
                ]
                if ids:
                    return min(ids), strategy
        return None, "no_match"

    @cached_property
    def model_roots(self):
        links = {}
        for model in self.table("canonical_models"):
            parents = parse_json_list(model["parents"]) or []
            variants = [
                parent
                for parent in parents
                if get_nested(parent, "relationship") == "variant"
            ]
            links[model["id"]] = model["root_model_id"], (
                variants[0].get("id") if variants else None
            )
        columns = ("model_id", "variant_parent", "root_id", "hops")
        return [
            dict(zip(columns, (model, links[model][1], *find_root(links, model))))
            for model in links
        ]

    @cached_property
    def source_composites(self):
        composites_by_source = {}
        for composite in sorted(
            self.table("canonical_composites"), key=lambda row: row["id"]
        ):
            sources_json = composite["source_configs"]
            default_sources = [composite["id"].replace("-", "_")]
            for source in set(
                parse_json_strings(sources_json)
                if parse_json_list(sources_json)
                else default_sources
            ):
                composites_by_source.setdefault(source, []).append(composite)
        records = group_by(self.records, "source_config")
        rows = []
        for source in composites_by_source.keys() | records.keys():
            if source in composites_by_source:
                slug = composites_by_source[source][0]["id"]
                name = composites_by_source[source][0]["display_name"] or slug
            else:
                slug = re.sub(
                    "[^a-z0-9-]+", "-", source.lower().replace("_", "-")
                ).strip("-")
                names = (
                    get_nested(record, "source_metadata.source_name")
                    for record in records[source]
                )
                name = min(drop_nulls(names), default=source)
            rows.append(
                {
                    "source_config": source,
                    "composite_slug": slug,
                    "composite_name": name,
                    "claims": len(composites_by_source.get(source, [])),
                }
            )
        return rows

    @cached_property
    def benchmark_stems(self):
        rows = []
        for benchmark in self.table("canonical_benchmarks"):
            benchmark_id = benchmark["id"]
            replacements = drop_nulls(
                row["replacement"]
                for row in self.overrides("stem")
                if row["subject"] == benchmark_id
                or (
                    row["subject"].endswith("*")
                    and benchmark_id.startswith(row["subject"][:-1])
                )
            )
            stem = min(replacements, default=strip_suffixes(benchmark_id))
            stem = re.sub(r"[-_\s]+", "-", stem.lower()).strip("-")
            rows.append(
                benchmark
                | {
                    "benchmark_id": benchmark_id,
                    "stem": stem,
                    "overridden": bool(replacements),
                }
            )
        return rows

    @cached_property
    def benchmark_parents(self):
        promoted = column(self.overrides("promote"), "subject")
        groups = group_by(
            (row for row in self.benchmark_stems if row["id"] not in promoted), "stem"
        )
        rows = []
        for row in self.benchmark_stems:
            group = groups.get(row["stem"], [])
            parent = row["parent_benchmark_id"]
            curated_parents = set(column(group, "parent_benchmark_id"))
            if row["id"] in promoted:
                parent = None
            elif len(group) > 1 and curated_parents <= {None, row["stem"]}:
                parent = row["stem"]
            rows.append(
                row
                | {
                    "parent_id": parent,
                    "is_slice": parent not in (None, row["id"]),
                    "changed": parent != row["parent_benchmark_id"],
                    "tags": parse_json_strings(row["tags"]),
                }
            )
        return rows

    @cached_property
    def phantom_benchmarks(self):
        acronyms = column(self.overrides("acronym"), "subject")
        registered = self.by_id("canonical_benchmarks")
        rows = []
        for parent, members in group_by(self.benchmark_parents, "parent_id").items():
            if parent is None or parent in registered:
                continue
            names = drop_nulls(column(members, "display_name"))
            title = common_title_prefix(names) if len(names) > 1 else ""
            if len(title) < 2:
                tokens = filter(None, parent.split("-"))
                title = " ".join(
                    t.upper() if t in acronyms else t.capitalize() for t in tokens
                )
            rows.append(
                {
                    "benchmark_id": parent,
                    "display_name": title,
                    "tags": distinct(
                        tag for member in members for tag in member["tags"]
                    ),
                    "member_count": len(members),
                    "parent_id": None,
                    "is_slice": False,
                }
            )
        return rows

    @cached_property
    def benchmarks(self):
        return index_by(
            self.benchmark_parents + self.phantom_benchmarks, "benchmark_id"
        )

    def families_listing(self, benchmark_id):
        families = sorted(
            self.table("canonical_families"), key=lambda family: family["id"]
        )
        return [
            family
            for family in families
            if benchmark_id in parse_json_strings(family["benchmark_ids"])
        ]

    @cached_property
    def family_membership(self):
        rows = []
        for benchmark_id, benchmark in self.benchmarks.items():
            anchor_id = (
                benchmark["parent_id"] if benchmark["is_slice"] else benchmark_id
            )
            if families := self.families_listing(anchor_id):
                family_id = families[0]["id"]
                family_name = families[0]["display_name"] or families[0]["id"]
            else:
                family_id = (
                    benchmark_id
                    if self.benchmarks[anchor_id]["is_slice"]
                    else anchor_id
                )
                family_name = first(
                    self.benchmarks[family_id]["display_name"], family_id
                )
            columns = (
                "benchmark_id",
                "anchor_id",
                "family_id",
                "family_name",
                "claims",
            )
            rows.append(
                dict(
                    zip(
                        columns,
                        (
                            benchmark_id,
                            anchor_id,
                            family_id,
                            family_name,
                            len(families),
                        ),
                    )
                )
            )
        return rows

    @cached_property
    def match_cards(self):
        rows = []
        for card in self.load_cards:
            benchmark_id, strategy = self.resolve("benchmark", card["card_key"], None)
            rows.append(card | {"benchmark_id": benchmark_id, "strategy": strategy})
        for benchmark_id, candidates in group_by(rows, "benchmark_id").items():
            for card in candidates:
                is_selected = card["card_key"] == min(column(candidates, "card_key"))
                card["status"] = (
                    "orphan"
                    if benchmark_id is None
                    else "used" if is_selected else "shadowed"
                )
                card["rival_count"] = 0 if benchmark_id is None else len(candidates) - 1
        return rows

    @cached_property
    def card_fields(self):
        text_fields = {
            "card_name": "benchmark_details.name",
            "overview": "benchmark_details.overview",
            "goal": "purpose_and_intended_users.goal",
            "data_size": "data.size",
            "data_licensing": "ethical_and_legal_considerations.data_licensing",
            "generated_by": "_generated_by",
        }
        list_fields = {
            "domains": "benchmark_details.domains",
            "languages": "benchmark_details.languages",
            "tasks": "purpose_and_intended_users.tasks",
            "methods": "methodology.methods",
            "risks": "possible_risks",
        }
        rows = [dict(card) for card in self.match_cards if card["status"] == "used"]
        for row in rows:
            for name, path in text_fields.items():
                value = get_nested(row["card"], path)
                row[name] = (
                    value
                    if value is None or isinstance(value, str)
                    else json.dumps(value)
                )
            for name, path in list_fields.items():
                value = get_nested(row["card"], path)
                row[name] = value if isinstance(value, list) else None
            row["risks"] = row["risks"] and [
                {name: risk.get(name) for name in ("category", "description", "url")}
                for risk in row["risks"]
            ]
            flagged = row["card"].get("flagged_fields")
            row["flagged_count"] = len(flagged) if isinstance(flagged, dict) else 0
        return rows

    @cached_property
    def cards(self):
        return index_by(self.card_fields, "benchmark_id")

    def categorise(self, benchmark_id):
        metadata = self.cards.get(benchmark_id, {}) | self.benchmarks.get(
            benchmark_id, {}
        )
        for index, field in enumerate(("domains", "tasks", "tags"), 1):
            entries = [entry.lower() for entry in drop_nulls(metadata.get(field) or [])]
            for category, keywords in CATEGORY_KEYWORDS.items():
                for keyword in filter(
                    None, f"{keywords[0]},{keywords[index]}".split(",")
                ):
                    if any(keyword in entry for entry in entries):
                        return category, field
        return "General", "default"

    @cached_property
    def benchmark_categories(self):
        return [
            dict(
                zip(
                    ("benchmark_id", "category", "matched_on"),
                    (benchmark_id, *self.categorise(benchmark_id)),
                )
            )
            for benchmark_id in self.benchmarks.keys() | self.cards.keys()
        ]

    @cached_property
    def _categories(self):
        return {
            row["benchmark_id"]: row["category"] for row in self.benchmark_categories
        }

    def category(self, benchmark_id):
        return self._categories.get(benchmark_id, "General")

    def pretty(self, label):
        acronyms = {row["subject"].lower() for row in self.overrides("acronym")}

        def format_token(token):
            if token in acronyms:
                return token.upper()
            return (
                token
                if re.fullmatch(r"v\d+(\.\d+)*", token)
                else token[:1].upper() + token[1:]
            )

        text = label.replace("_", " ").strip()
        if any(map(str.isupper, text)):
            return text
        return " ".join(
            "-".join(map(format_token, word.split("-"))) for word in text.split()
        )
