"""Reference implementation of the navigation hierarchy and corpus-level summary statistics."""

from functools import cached_property
from operator import itemgetter

from tests.brute_force.basics import (
    CATEGORIES,
    column,
    distinct,
    group_by,
    index_by,
    parse_json_strings,
    drop_nulls,
    safe_divide,
)
from tests.brute_force.views import (
    LEADERBOARD_KEY,
    CELL_KEY,
    EVAL_KEY,
    ViewsReference,
    summarise_signals,
)

PREFERRED_METRICS = (
    "overall,mean win rate,mean score,score,accuracy,exact match,exact_match,win rate,elo,rank,"
    "pass@1,f1,mean"
).split(",")
SUMMED_COLUMNS = """results_total gap_count multi_source_count first_party_only_count variant_divergent
    cross_party_divergent""".split()


def aggregate_signals(rows):
    values_by_column = {name: drop_nulls(column(rows, name)) for name in SUMMED_COLUMNS}
    scored_rows = [row for row in rows if row["completeness_avg"] is not None]
    weighted_sum = sum(
        row["completeness_avg"] * row["results_total"] for row in scored_rows
    )
    return {
        **{
            name: sum(values) if values else None
            for name, values in values_by_column.items()
        },
        "completeness_avg": safe_divide(
            weighted_sum, sum(column(scored_rows, "results_total"))
        ),
    }


def merge_distinct_values(rows, name):
    return distinct(entry for row in rows for entry in row[name] or [])


def count_distinct(rows, *keys):
    return len(
        {key for row in rows if None not in (key := tuple(row[name] for name in keys))}
    )


class HierarchyReference(ViewsReference):
    def family_of(self, slug):
        return self.by_id("canonical_composites").get(slug, {}).get("family_id") or slug

    @cached_property
    def children(self):
        return group_by(self.benchmarks_dim, "composite_slug", "parent_id")

    @cached_property
    def cells_by_eval(self):
        return group_by(self.leaderboard_cells, *EVAL_KEY)

    @cached_property
    def hierarchy_benchmarks(self):
        roots = []
        for key, row in self.appearances.items():
            if not row["is_slice"]:
                slices = [
                    child for child in self.children.get(key, []) if child["is_slice"]
                ]
                roots += [row] if key in self.evals else slices
        rows = []
        for root in roots:
            name, key = root["display_name"], root["benchmark_key"]
            leaderboards = group_by(
                self.cells_by_eval.get((root["composite_slug"], key), []), "metric_key"
            )
            metrics_by_name = {
                (self.metric_name(m) or m).strip().lower(): m
                for m in sorted(leaderboards)
            }
            candidates = [
                metrics_by_name[preferred]
                for preferred in PREFERRED_METRICS
                if preferred in metrics_by_name
            ]
            candidates += sorted(
                leaderboards, key=lambda metric: (-len(leaderboards[metric]), metric)
            )
            summary = {
                "promoted": root["is_slice"],
                "family_key": self.family_of(root["composite_slug"]),
                "display_name": self.pretty(key) if name in ("", key) else name,
                "metrics": [
                    {"metric_key": m, "models_count": len(leaderboards[m])}
                    for m in sorted(leaderboards)
                ],
                "headline_metric": candidates[0] if candidates else None,
            }
            rows.append(root | summary)
        return rows

    @property
    def hierarchy_slices(self):
        def build_node(origin, name, rows):
            return {
                "origin": origin,
                "display_name": name,
                "metrics": distinct(column(rows, "metric_key")),
                "sources": distinct(column(rows, "org_raw")),
            }

        slice_facts = (
            f for f in self.clean_facts if None not in (f["slice_key"], f["metric_key"])
        )
        slice_facts_by_eval = group_by(slice_facts, *EVAL_KEY)
        rows = []
        for root in self.hierarchy_benchmarks:
            key, slices = itemgetter(*EVAL_KEY)(root), {}
            for slice_id, facts in group_by(
                slice_facts_by_eval.get(key, []), "slice_key"
            ).items():
                slices[slice_id] = build_node(
                    "cut", min(column(facts, "benchmark_raw")), facts
                )
            for child in self.children.get(key, []):
                cells = self.cells_by_eval.get(itemgetter(*EVAL_KEY)(child), [])
                slices[child["benchmark_key"]] = build_node(
                    "sibling", child["display_name"], cells
                )
            for slice_id, node in slices.items():
                rows.append(
                    root
                    | node
                    | {"slice_id": slice_id, "is_bare_stem": slice_id == key[1]}
                )
        return rows

    @cached_property
    def hierarchy_composites(self):
        summaries = index_by(self.eval_signal_summaries, *EVAL_KEY)
        roots_by_composite = group_by(self.hierarchy_benchmarks, "composite_slug")
        rows = []
        for composite in self.composites_dim:
            roots = roots_by_composite.get(composite["composite_slug"], [])
            evals = [
                r | summaries[key]
                for r in roots
                if (key := itemgetter(*EVAL_KEY)(r)) in summaries
            ]
            category_sort_keys = [
                (
                    -len(category_evals),
                    min(column(category_evals, "benchmark_key")),
                    category,
                )
                for category, category_evals in group_by(evals, "category").items()
            ]
            summary = {
                "family_key": self.family_of(composite["composite_slug"]),
                "benchmark_count": len(roots),
                "category": (
                    min(category_sort_keys)[2] if category_sort_keys else "General"
                ),
                **{
                    name: merge_distinct_values(roots, name)
                    for name in ("domains", "languages", "tasks")
                },
            }
            rows.append(composite | summary | aggregate_signals(evals))
        return rows

    @cached_property
    def hierarchy_families(self):
        composites_by_family = group_by(self.hierarchy_composites, "family_key")
        rows = []
        for family, roots in group_by(self.hierarchy_benchmarks, "family_key").items():
            composites = sorted(
                composites_by_family[family], key=itemgetter("composite_slug")
            )
            benchmark_keys = column(roots, "benchmark_key")
            curated_family = self.by_id("canonical_families").get(family)
            primary_overrides = drop_nulls(
                o["replacement"]
                for o in self.overrides("primary")
                if o["subject"] == family
            )
            if primary_overrides:
                primary = (
                    min(primary_overrides)
                    if min(primary_overrides) in benchmark_keys
                    else None
                )
            else:
                primary = family if family in benchmark_keys else min(benchmark_keys)
            has_multiple_composites = len(composites) > 1
            flat_layout = "standalone_benchmarks" if len(roots) == 1 else "benchmarks"
            summary = {
                "family_key": family,
                "layout": "composites" if has_multiple_composites else flat_layout,
                "category": (curated_family or composites[0])["category"] or "other",
                "composite_count": len(composites),
                "benchmark_count": len(roots),
                "evals_count": sum(column(composites, "evals_count")),
                "primary_composite": (
                    composites[0]["composite_slug"] if has_multiple_composites else None
                ),
                "primary_benchmark": primary,
                "domains": distinct(
                    merge_distinct_values(composites, "domains")
                    + parse_json_strings(curated_family and curated_family["tags"])
                ),
            }
            rows.append(aggregate_signals(composites) | summary)
        return rows

    @property
    def corpus_manifest(self):
        facts = self.clean_facts
        counts = {
            "fact_count": len(facts),
            "model_count": count_distinct(facts, "model_key"),
            "eval_count": count_distinct(facts, *EVAL_KEY),
            "metric_count": count_distinct(facts, *LEADERBOARD_KEY),
            "cell_count": count_distinct(facts, *CELL_KEY),
            "slice_count": count_distinct(facts, "benchmark_key", "slice_key"),
            "composite_count": len(self.composites_dim),
            "benchmark_count": count_distinct(self.benchmarks_dim, "benchmark_key"),
            "family_count": len(self.hierarchy_families),
            "source_count": count_distinct(self.records, "source_config"),
        }
        return [counts]

    @property
    def headline_reproducibility(self):
        triples = group_by(self.comparable, "benchmark_key", "model_key", "metric_key")
        rows = []
        for scope in ("overall", *CATEGORIES):
            scoped_triples = [
                f
                for key, f in triples.items()
                if scope in ("overall", self.category(key[0]))
            ]
            gap_count = sum(any(column(facts, "has_gap")) for facts in scoped_triples)
            agentic_count = sum(
                any(column(facts, "is_agentic")) for facts in scoped_triples
            )
            for field in ("temperature", "max_tokens", "eval_plan", "eval_limits"):
                missing_count = sum(
                    field in merge_distinct_values(facts, "missing_fields")
                    for facts in scoped_triples
                )
                applicable_count = (
                    agentic_count if field.startswith("eval_") else len(scoped_triples)
                )
                rows.append(
                    {
                        "scope": scope,
                        "field": field,
                        "total_triples": len(scoped_triples),
                        "gap_triples": gap_count,
                        "agentic_triples": agentic_count,
                        "gap_rate": safe_divide(gap_count, len(scoped_triples)),
                        "missing_count": missing_count,
                        "missing_rate": safe_divide(missing_count, applicable_count),
                    }
                )
        return rows

    @property
    def headline_signals(self):
        rows = []
        for scope in ("overall", *CATEGORIES):
            cells = [
                c for c in self.leaderboard_cells if scope in ("overall", c["category"])
            ]
            summary = {
                "scope": scope,
                "total_cells": len(cells),
                "completeness_min": min(
                    column(cells, "completeness_score"), default=None
                ),
                "completeness_max": max(
                    column(cells, "completeness_score"), default=None
                ),
            }
            rows.append(summarise_signals(cells) | summary)
        return rows

    @property
    def headline_rollups(self):
        cells_by_model = group_by(self.results_view, "model_key")
        rollups = {"developer": [], "model_family": [], "composite": [], "category": []}
        for developer, models in group_by(self.models_dim, "developer").items():
            cells = [cells_by_model.get(model["model_key"], []) for model in models]
            rollups["model_family"] += [
                (m["model_key"], 1, None, len(c)) for m, c in zip(models, cells)
            ]
            if developer is not None:
                names = [
                    set(column(model_cells, "benchmark_name")) for model_cells in cells
                ]
                evaluation_count = sum(
                    max(len(benchmark_names), 1) for benchmark_names in names
                )
                rollups["developer"].append(
                    (developer, len(models), len(set().union(*names)), evaluation_count)
                )
        for slug, cells in group_by(self.results_view, "composite_slug").items():
            models, benchmarks = count_distinct(cells, "model_key"), count_distinct(
                cells, *EVAL_KEY
            )
            rollups["composite"].append((slug, models, benchmarks, len(cells)))
        for category, cells in group_by(self.results_view, "category").items():
            pair_count = count_distinct(cells, "benchmark_key", "metric_key")
            rollups["category"].append(
                (category, count_distinct(cells, "model_key"), None, pair_count)
            )
        names = "dimension position name model_count benchmark_count evaluation_count".split()
        return [
            dict(zip(names, (dimension, position, *entry)))
            for dimension, entries in rollups.items()
            for position, entry in enumerate(
                sorted(entries, key=lambda e: (-e[3], e[0])), 1
            )
        ]
