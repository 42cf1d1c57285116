"""Reference implementation of the dimension tables, leaderboards, views and indexes."""

from functools import cached_property
from operator import itemgetter
from statistics import median

from tests.brute_force.basics import (
    CATEGORIES,
    column,
    distinct,
    first,
    group_by,
    has_word,
    index_by,
    parse_json_list,
    drop_nulls,
    mean,
    safe_divide,
    url_encode,
)
from tests.brute_force.facts import FactsReference

EVAL_KEY = ("composite_slug", "benchmark_key")
LEADERBOARD_KEY = (*EVAL_KEY, "metric_key")
CELL_KEY = (*LEADERBOARD_KEY, "model_key")
ROLLUP_METRIC_NAMES = (
    "mean win rate,mean score,overall,overall score,score,aggregate,aggregate score,mean,total,"
    "total score,all,rank,elo,average"
).split(",")
METRIC_GROUPS = [
    "capability",
    "robustness",
    "efficiency",
    "cost",
    "latency",
    "rank",
    "other",
]


class AnyOf(frozenset):
    """An expected value that matches any member of the set."""


def score_sort_key(row):
    return row["score"] if row["lower_is_better"] else -row["score"]


def nullable_any(flags):
    return any(flags) if drop_nulls(flags) else None


def summarise_signals(cells):
    coverage = column(cells, "coverage")
    variant_flags = column(cells, "has_variant_divergence")
    cross_party_flags = column(cells, "has_cross_party_divergence")
    return {
        "gap_count": sum(column(cells, "has_gap")),
        "completeness_avg": mean(column(cells, "completeness_score")),
        "multi_source_count": sum(column(cells, "is_multi_source")),
        "first_party_only_count": sum(column(cells, "first_party_only")),
        "first_party_count": coverage.count("self"),
        "third_party_count": coverage.count("third"),
        "collaborative_count": coverage.count("both"),
        "third_party_ratio": safe_divide(
            len(cells) - coverage.count("self"), len(cells)
        ),
        "variant_checked": len(drop_nulls(variant_flags)),
        "cross_party_checked": len(drop_nulls(cross_party_flags)),
        "variant_divergent": variant_flags.count(True),
        "cross_party_divergent": cross_party_flags.count(True),
    }


def metric_group(kind, name):
    kinds_by_group = {
        "capability": "accuracy elo score pass f1 win_rate winrate",
        "cost": "cost",
        "latency": "latency throughput time",
        "rank": "rank",
        "robustness": "difference",
    }
    patterns_by_group = {
        "cost": "cost usd dollar price",
        "latency": r"""latency throughput elapsed wall~time tokens?[\s_/]?(per|sec|s) p\d{2,3}
            percentile""",
        "rank": "rank",
        "robustness": "sensitivity delta stddev standard~deviation variance robustness",
        "efficiency": "attempts retries tries",
        "capability": r"""accuracy acc elo score pass@\d+ win~rate f1 exact~match em bleu rouge
            recall precision mrr ndcg coverage correct harmlessness""",
    }
    matches = [
        group
        for group, kinds in kinds_by_group.items()
        if kind.strip().lower() in kinds.split()
    ]
    matches += [
        group
        for group, patterns in patterns_by_group.items()
        if has_word(name or "", *patterns.split())
    ]
    return first(*matches, "other")


class ViewsReference(FactsReference):
    @cached_property
    def metrics(self):
        return self.by_id("canonical_metrics")

    def metric_name(self, key):
        return self.metrics.get(key, {}).get("display_name")

    @cached_property
    def benchmarks_dim(self):
        reported_keys = {
            key for key in group_by(self.clean_facts, *EVAL_KEY) if key[1] is not None
        }
        parent_keys = {
            (composite, self.benchmarks[key]["parent_id"])
            for composite, key in reported_keys
            if self.benchmarks.get(key, {}).get("is_slice")
        }
        families = index_by(self.family_membership, "benchmark_id")
        facts_by_benchmark = group_by(self.clean_facts, "benchmark_key")
        rows = []
        for composite, key in reported_keys | parent_keys:
            benchmark, card = self.benchmarks.get(key, {}), self.cards.get(key, {})
            missing_counts = column(
                facts_by_benchmark.get(key, []), "card_missing_count"
            )
            rows.append(
                {
                    "composite_slug": composite,
                    "benchmark_key": key,
                    "has_facts": (composite, key) in reported_keys,
                    "display_name": first(benchmark.get("display_name"), key),
                    "parent_id": benchmark.get("parent_id"),
                    "is_slice": benchmark.get("is_slice", False),
                    "family_id": families.get(key, {}).get("family_id"),
                    "category": self.category(key),
                    "has_card": bool(card),
                    **{
                        name: card.get(name)
                        for name in ("domains", "languages", "tasks")
                    },
                    "flagged_count": card.get("flagged_count", 0),
                    "card_missing_count": max(missing_counts, default=None),
                }
            )
        return rows

    @cached_property
    def appearances(self):
        return index_by(self.benchmarks_dim, *EVAL_KEY)

    @cached_property
    def composites_dim(self):
        names = {
            row["source_config"]: row["composite_name"]
            for row in self.source_composites
        }
        return [
            {
                "composite_slug": slug,
                "composite_name": AnyOf(names[fact["source_config"]] for fact in facts),
                "source_configs": distinct(column(facts, "source_config")),
                "evals_count": sum(
                    None not in key for key in group_by(facts, *LEADERBOARD_KEY)
                ),
            }
            for slug, facts in group_by(self.clean_facts, "composite_slug").items()
            if drop_nulls(column(facts, "benchmark_key"))
        ]

    @property
    def families_dim(self):
        registered = index_by(self.benchmark_parents, "id")
        members_by_family = {}
        for benchmark in distinct(column(self.clean_facts, "benchmark_id")):
            families = column(self.families_listing(benchmark), "id")
            if (
                not families
                and benchmark in registered
                and not registered[benchmark]["is_slice"]
            ):
                families = [benchmark]
            for family in families:
                members_by_family.setdefault(family, []).append(benchmark)
        curated = self.by_id("canonical_families")

        def get_family_name(family):
            if family in curated:
                return curated[family]["display_name"] or family
            return first(registered[family]["display_name"], family)

        return [
            {
                "family_id": family,
                "family_name": get_family_name(family),
                "members": members,
            }
            for family, members in members_by_family.items()
        ]

    @cached_property
    def models_dim(self):
        models = self.by_id("canonical_models")
        orgs = self.by_id("canonical_orgs")
        rows = []
        for key, facts in group_by(self.clean_facts, "model_key").items():
            model, raw_names = models.get(key, {}), distinct(column(facts, "model_raw"))
            org = orgs.get(model.get("org_id"), {})
            rows.append(
                {
                    "model_key": key,
                    "model_id": model.get("id"),
                    "display_name": first(model.get("display_name"), AnyOf(raw_names)),
                    "raw_model_ids": raw_names,
                    "leaf_model_ids": distinct(column(facts, "model_id")),
                    "variant_keys": distinct(
                        first(f["model_id"], f["model_raw"]) for f in facts
                    ),
                    **{
                        n: model.get(n)
                        for n in ("family", "params_billions", "open_weights")
                    },
                    "input_modalities": parse_json_list(model.get("input_modalities")),
                    "review_status": first(model.get("review_status"), "unresolved"),
                    "developer": first(org.get("display_name"), model.get("developer")),
                    "org_kind": org.get("kind"),
                    "org_parent_id": org.get("parent_org_id"),
                }
            )
        return [row for row in rows if row["model_key"] is not None]

    @cached_property
    def leaderboard_cells(self):
        cells = []
        for facts in group_by(
            (f for f in self.fact_table if f["group_id"]), *CELL_KEY
        ).values():
            first_party = [fact for fact in facts if fact["party"] == "first_party"]
            representative = min(
                first_party or facts,
                key=itemgetter("evaluation_id", "record_path", "result_idx"),
            )
            flag_columns = (
                """has_gap is_multi_source first_party_only has_variant_divergence
                has_cross_party_divergence""".split()
            )
            max_columns = ("variant_magnitude", "cross_party_magnitude", "org_count")
            summary = {
                "facts": facts,
                "fact_count": len(facts),
                "score": median(column(first_party or facts, "score")),
                "coverage": (
                    "self"
                    if len(first_party) == len(facts)
                    else "both" if first_party else "third"
                ),
                "completeness_score": mean(column(facts, "completeness_score")),
                "org_names": distinct(column(facts, "org_raw")),
                "category": self.category(representative["benchmark_key"]),
                "eval_route": url_encode(
                    "{composite_slug}/{benchmark_key}".format(**representative)
                ),
                "metric_route": url_encode(
                    "{benchmark_key}:{metric_key}".format(**representative)
                ),
                "model_route": url_encode(representative["model_key"]),
                **{name: nullable_any(column(facts, name)) for name in flag_columns},
                **{
                    name: max(drop_nulls(column(facts, name)), default=None)
                    for name in max_columns
                },
            }
            cells.append(representative | summary)
        for leaderboard in group_by(cells, *LEADERBOARD_KEY).values():
            leaderboard.sort(key=lambda cell: (score_sort_key(cell), cell["model_key"]))
            for index, cell in enumerate(leaderboard):
                percentile = (
                    1 - index / (len(leaderboard) - 1) if len(leaderboard) > 1 else None
                )
                cell |= {
                    "position": index + 1,
                    "total": len(leaderboard),
                    "percentile": percentile,
                }
        return cells

    cell_signals = property(lambda self: self.leaderboard_cells)

    @cached_property
    def results_view(self):
        models = index_by(self.models_dim, "model_key")
        rows = []
        for cell in self.leaderboard_cells:
            benchmark = self.appearances[cell["composite_slug"], cell["benchmark_key"]]
            is_total = cell["metric_key"].lower() in (
                "overall",
                "aggregate",
                "total",
                "all",
            )
            context = {
                "developer": models[cell["model_key"]]["developer"],
                "metric_name": self.metric_name(cell["metric_key"]),
                "benchmark_name": benchmark["display_name"],
                "family_id": benchmark["family_id"],
                "parent_id": benchmark["parent_id"] if benchmark["is_slice"] else None,
                "is_summary_score": benchmark["is_slice"] and is_total,
                "source_info": {
                    "source_organization_name": cell["org_raw"],
                    "source_type": cell["source_type"],
                    "party": cell["party"],
                },
                "run_setup": {
                    n: cell[n]
                    for n in ("temperature", "top_p", "max_tokens", "reasoning")
                },
            }
            rows.append(cell | context)
        return rows

    @property
    def models_view(self):
        cells_by_model = group_by(self.leaderboard_cells, "model_key")
        rows = []
        for key in column(self.models_dim, "model_key"):
            cells = cells_by_model.get(key, [])
            signals = summarise_signals(cells)
            scores = column(cells, "score")
            status = {0: "complete", len(cells): "missing"}.get(
                signals["gap_count"], "partial"
            )
            summary = {
                "model_key": key,
                "evaluations_count": len(cells),
                "benchmarks_count": len(distinct(column(cells, "benchmark_key"))),
                "verification_ratio": signals["third_party_ratio"],
                "score_min": min(scores, default=None),
                "score_max": max(scores, default=None),
                "score_avg": mean(scores),
                "reproducibility_status": status if cells else None,
                **{
                    f"{c.lower()}_count": column(cells, "category").count(c)
                    for c in CATEGORIES
                },
            }
            rows.append(signals | summary)
        return rows

    @property
    def model_evidence(self):
        rows = []
        for key, facts in group_by(self.clean_facts, "model_key").items():
            dated_facts = [
                f for f in facts if None not in (f["evaluated_at"], f["org_raw"])
            ]
            facts_by_time = group_by(dated_facts, "evaluated_at")
            latest_facts = (
                facts_by_time[max(facts_by_time)]
                if dated_facts
                else [{"org_raw": None}]
            )
            libraries = sorted(
                set(column(facts, "library")) - {(None, None)},
                key=lambda pair: [(part is not None, part or "") for part in pair],
            )
            get_config = itemgetter("temperature", "top_p", "max_tokens")
            rows.append(
                {
                    "model_key": key,
                    "evidence_count": len(facts),
                    "variant_count": len(set(column(facts, "setup"))),
                    "missing_config_count": sum(
                        None in get_config(fact) for fact in facts
                    ),
                    "evaluator_count": len(distinct(column(facts, "org_id"))),
                    "evaluator_names": distinct(column(facts, "org_raw")),
                    "parties": distinct(column(facts, "party")),
                    "libraries": [
                        {"name": name, "version": version}
                        for name, version in libraries
                    ],
                    "latest_at": max(
                        drop_nulls(column(facts, "evaluated_at")), default=None
                    ),
                    "latest_source": AnyOf(column(latest_facts, "org_raw")),
                }
            )
        return [row for row in rows if row["model_key"] is not None]

    @property
    def model_top_scores(self):
        return [
            min(
                cells,
                key=lambda cell: (
                    score_sort_key(cell),
                    cell["eval_route"],
                    cell["metric_key"],
                ),
            )
            for cells in group_by(self.results_view, "model_key", "category").values()
        ]

    @cached_property
    def evals_view(self):
        cells_by_eval = group_by(self.leaderboard_cells, *EVAL_KEY)
        rows = []
        for key in group_by(self.clean_facts, *EVAL_KEY):
            if key[1] is None or key[1].lower() in ROLLUP_METRIC_NAMES:
                continue
            leaderboards = group_by(cells_by_eval.get(key, []), "metric_key")
            primary_metric = min(
                leaderboards,
                key=lambda metric: (-len(leaderboards[metric]), metric),
                default=None,
            )
            cells = leaderboards.get(primary_metric, [])
            lower_is_better = nullable_any(column(cells, "lower_is_better"))
            avg_score = mean(column(cells, "score"))
            scores = sorted(column(cells, "score"), reverse=not lower_is_better) or [
                None
            ]
            models_by_score = {
                s: AnyOf(column(c, "model_key"))
                for s, c in group_by(cells, "score").items()
            }
            low, high = (
                self.metrics.get(primary_metric, {}).get(n)
                for n in ("min_score", "max_score")
            )
            avg_score_norm = (
                None
                if None in (low, high)
                else safe_divide(avg_score - low, high - low)
            )
            rows.append(
                {
                    **dict(zip(EVAL_KEY, key)),
                    "boards": leaderboards,
                    "cells": cells_by_eval.get(key, []),
                    "primary_cells": cells,
                    "metrics_count": len(leaderboards),
                    "primary_metric": primary_metric,
                    "models_count": len(cells),
                    "lower_is_better": lower_is_better,
                    "avg_score": avg_score,
                    "avg_score_norm": avg_score_norm,
                    "top_score": scores[0],
                    "worst_score": scores[-1],
                    "best_model": models_by_score.get(scores[0]),
                    "worst_model": models_by_score.get(scores[-1]),
                }
            )
        return rows

    @cached_property
    def evals(self):
        return index_by(self.evals_view, *EVAL_KEY)

    @cached_property
    def eval_signal_summaries(self):
        return [
            row
            | summarise_signals(row["primary_cells"])
            | {"results_total": row["models_count"]}
            for row in self.evals_view
        ]

    @property
    def eval_score_matrix(self):
        return [
            cells[0]
            | {
                "scores": {cell["metric_key"]: cell["score"] for cell in cells},
                "metrics_present": len(cells),
                "column_keys": sorted(row["boards"]),
            }
            for row in self.evals_view
            for cells in group_by(row["cells"], "model_key").values()
        ]

    @property
    def eval_subtasks(self):
        def summarise_metric(key, facts):
            lower_is_better = any(column(facts, "lower_is_better"))
            return {
                "metric_key": key,
                "models_count": len(distinct(column(facts, "model_key"))),
                "lower_is_better": lower_is_better,
                "top_score": (min if lower_is_better else max)(column(facts, "score")),
            }

        slice_facts = (
            fact for fact in self.comparable if fact["slice_key"] is not None
        )
        rows = []
        for key, eval_facts in group_by(slice_facts, *EVAL_KEY).items():
            slices = group_by(eval_facts, "slice_key") if key in self.evals else {}
            for facts in slices.values():
                summary = {
                    "slice_name": min(column(facts, "benchmark_raw")),
                    "metrics": [
                        summarise_metric(*item)
                        for item in sorted(group_by(facts, "metric_key").items())
                    ],
                    "subtasks_count": len(slices),
                }
                rows.append(facts[0] | summary)
        return rows

    @property
    def eval_sources(self):
        rows = []
        for row in self.evals_view:
            facts = [fact for cell in row["primary_cells"] for fact in cell["facts"]]
            cells_with_file = [
                cell for cell in row["cells"] if cell["instance_file_path"] is not None
            ]
            urls = distinct(column(cells_with_file, "instance_file_path"))
            summary = {
                "evaluator_names": distinct(column(facts, "org_raw")),
                "parties": distinct(column(facts, "party")),
                "url_count": len(urls),
                "sample_urls": urls[:5],
                "models_with_instances": len(
                    distinct(column(cells_with_file, "model_key"))
                ),
            }
            rows.append(row | summary)
        return rows

    @property
    def metric_groups(self):
        rows = []
        for key, facts in group_by(
            self.clean_facts, "benchmark_key", "metric_key"
        ).items():
            if None not in key:
                kind = max(column(facts, "metric_kind"))
                group = metric_group(kind, self.metric_name(key[1]))
                order = METRIC_GROUPS.index(group)
                rows.append(
                    facts[0]
                    | {"metric_kind": kind, "metric_group": group, "group_order": order}
                )
        return rows

    @cached_property
    def comparison_index(self):
        groups = index_by(self.metric_groups, "benchmark_key", "metric_key")

        def display_sort_key(leaderboard):
            group = groups[
                leaderboard[0]["benchmark_key"], leaderboard[0]["metric_key"]
            ]
            return (
                group["group_order"],
                leaderboard[0]["metric_name"] or "",
                leaderboard[0]["metric_route"],
            )

        rows = []
        for cells in group_by(self.results_view, "eval_route").values():
            leaderboards = sorted(
                group_by(cells, "metric_key").values(), key=display_sort_key
            )
            for metric_order, leaderboard in enumerate(leaderboards, 1):
                metric_fields = {
                    "lower_is_better": any(column(leaderboard, "lower_is_better")),
                    "metric_group": METRIC_GROUPS[display_sort_key(leaderboard)[0]],
                    "metric_order": metric_order,
                }
                ranked = [cell | metric_fields for cell in leaderboard]
                ranked.sort(
                    key=lambda cell: (score_sort_key(cell), cell["model_route"])
                )
                scores = column(ranked, "score")
                for order, cell in enumerate(ranked, 1):
                    rows.append(
                        cell
                        | {"row_order": order, "rank": scores.index(cell["score"]) + 1}
                    )
        return rows

    @property
    def model_peer_index(self):
        fields = ("eval_route", "metric_route", "score", "rank", "total")
        sorted_rows = sorted(self.comparison_index, key=itemgetter(*fields))
        return [
            {
                "model_route": model,
                "eval_count": len(distinct(column(rows, "eval_route"))),
                "entry_count": len(rows),
                "entries": [{name: row[name] for name in fields} for row in rows],
            }
            for model, rows in group_by(sorted_rows, "model_route").items()
        ]

    @property
    def benchmark_index(self):
        sorted_evals = sorted(self.evals_view, key=itemgetter("composite_slug"))
        rows = []
        for key, evals in group_by(sorted_evals, "benchmark_key").items():
            for order, row in enumerate(evals, 1):
                benchmark = self.appearances[row["composite_slug"], key]
                index_fields = {
                    "family_id": first(benchmark["family_id"], key),
                    "parent_id": (
                        benchmark["parent_id"] if benchmark["is_slice"] else None
                    ),
                    "metric_name": self.metric_name(row["primary_metric"])
                    or row["primary_metric"],
                    "appearance_count": len(evals),
                    "appearance_order": order,
                }
                rows.append(row | index_fields)
        return rows
