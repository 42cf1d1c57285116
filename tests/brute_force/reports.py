"""Reference implementations for quality reports, incremental jobs and end-to-end pipeline runs."""

import re
from collections import Counter
from datetime import timedelta
from functools import cached_property
from itertools import combinations
from operator import itemgetter
from statistics import StatisticsError, correlation

from tests.brute_force.basics import (
    ENTITIES,
    UNREADABLE,
    column,
    distinct,
    finite_or_none,
    group_by,
    index_by,
    instant,
    drop_nulls,
    levenshtein,
    mean,
    normal,
    parse,
    url_encode,
)
from tests.brute_force.hierarchy import HierarchyReference, count_distinct
from tests.brute_force.views import (
    LEADERBOARD_KEY,
    CELL_KEY,
    EVAL_KEY,
    METRIC_GROUPS,
    AnyOf,
    score_sort_key,
)

SNAPSHOT_TIME = instant("2026-07-01")
METRIC_SUFFIX_PATTERN = (
    r"((mean )?(score|accuracy|f1|em|loss)|pass@(\d+|k)|standard error|win rate"
    r"|avg( (attempts|latency|latency_ms))?|average attempts|mean|rank|elo)"
)
REPORT_KEY = ("evaluation_id", "result_idx")
recency_key = itemgetter("retrieved_timestamp", "record_path")


def table(column_names, rows):
    return [dict(zip(column_names.split(), row)) for row in rows]


def rank_top_counts(counts, limit):
    return enumerate(
        sorted(counts.items(), key=lambda item: (-item[1], item[0]))[:limit], 1
    )


class ReportsReference(HierarchyReference):
    @property
    def cross_suite_index(self):
        return [
            root
            | {
                "family_count": count_distinct(roots, "family_key"),
                "is_home": root["family_key"] == key,
                "eval_route": url_encode(f"{root['composite_slug']}/{key}"),
            }
            for key, roots in group_by(
                self.hierarchy_benchmarks, "benchmark_key"
            ).items()
            if count_distinct(roots, "family_key") > 1
            for root in roots
        ]

    @property
    def display_labels(self):
        counts = Counter(drop_nulls(column(self.results, "evaluation_name")))
        rows = (
            (label, self.pretty(label), url_encode(label), count)
            for label, count in counts.items()
        )
        return table("label pretty_name route result_count", rows)

    @property
    def split_metric_labels(self):
        def split_label(label):
            for start in range(1, len(label)):
                suffix = re.sub(r"\s+", " ", label[start:])
                if label[start - 1].isspace() and re.fullmatch(
                    METRIC_SUFFIX_PATTERN, suffix, re.IGNORECASE
                ):
                    base = label[:start].rstrip()
                    return (base, label[start:]) if base else (label, None)
            return label, None

        labels = distinct(column(self.results, "evaluation_name"))
        return table(
            "label base_label metric_tail",
            ((label, *split_label(label)) for label in labels),
        )

    @property
    def drop_report(self):
        results_by_source = group_by(self.judged_results, "source_config")
        rows = []
        for source, records in group_by(self.records, "source_config").items():
            statuses = column(results_by_source.get(source, []), "fate")
            status_names = (
                "dropped_no_score",
                "dropped_sentinel",
                "dropped_duplicate",
                "kept",
            )
            counts = {name: statuses.count(name) for name in status_names}
            rows.append(
                {
                    "source_config": source,
                    "records": len(records),
                    "results": len(statuses),
                }
                | counts
            )
        return rows

    @property
    def run_summary(self):
        facts = self.clean_facts
        scores = column(facts, "completeness_score")
        variant_flags = drop_nulls(
            column(self.variant_divergence, "has_variant_divergence")
        )
        cross_party_flags = column(
            self.cross_party_divergence, "has_cross_party_divergence"
        )
        summary = {
            "fact_count": len(facts),
            **{
                f"unresolved_{entity}": column(facts, f"{entity}_id").count(None)
                for entity in ENTITIES
            },
            "resolved_triples": count_distinct(
                facts, "model_id", "benchmark_id", "metric_id"
            ),
            "scale_anomalies": sum(column(facts, "scale_anomaly")),
            "variant_checked": len(variant_flags),
            "variant_divergent": sum(variant_flags),
            "cross_party_checked": len(cross_party_flags),
            "cross_party_divergent": sum(cross_party_flags),
            "completeness_avg": mean(scores),
            "completeness_min": min(scores, default=None),
            "completeness_max": max(scores, default=None),
            "no_partial_rate": mean(
                not has_partial for has_partial in column(facts, "has_partial")
            ),
        }
        return [summary]

    def misses(self, entity):
        raw_names = (
            row[f"{entity}_raw"] for row in self.results if row[f"{entity}_id"] is None
        )
        return Counter(name for name in drop_nulls(raw_names) if name.strip(" "))

    @property
    def unresolved_names(self):
        return table(
            "entity_type position raw_name miss_count total_misses distinct_names",
            (
                (
                    entity,
                    position,
                    *entry,
                    unresolved_counts.total(),
                    len(unresolved_counts),
                )
                for entity, unresolved_counts in zip(
                    ENTITIES, map(self.misses, ENTITIES)
                )
                for position, entry in rank_top_counts(unresolved_counts, 10)
            ),
        )

    @property
    def alias_collapse(self):
        rows = []
        for entity in ENTITIES:
            id_name_pairs = group_by(self.clean_facts, f"{entity}_id", f"{entity}_raw")
            alias_counts = Counter(
                drop_nulls(canonical_id for canonical_id, _ in id_name_pairs)
            )
            high_counts = {
                canonical_id: count
                for canonical_id, count in alias_counts.items()
                if count > 5
            }
            rows += [
                (entity, position, *entry)
                for position, entry in rank_top_counts(high_counts, 20)
            ]
        return table("entity_type position canonical_id raw_count", rows)

    @property
    def scale_anomaly_report(self):
        return [
            facts[0]
            | {
                "fact_count": len(facts),
                "anomaly_count": sum(column(facts, "scale_anomaly")),
                "anomaly_rate": mean(column(facts, "scale_anomaly")),
                "below_min": sum(column(facts, "below_min")),
                "above_max": sum(column(facts, "above_max")),
            }
            for facts in group_by(
                self.clean_facts, "metric_unit", "metric_kind"
            ).values()
            if any(column(facts, "scale_anomaly"))
        ]

    @property
    def unit_conflicts(self):
        checked_groups = (
            row for row in self.variant_divergence if row["differing_fields"]
        )
        basis_by_group = {row["group_id"]: row["basis"] for row in checked_groups}
        rows = []
        for facts in group_by(
            self.comparable, "model_key", "benchmark_key", "metric_key"
        ).values():
            units = distinct(column(facts, "metric_unit"))
            unit_basis_pairs = [
                (fact["metric_unit"], basis_by_group.get(fact["group_id"]))
                for fact in facts
            ]
            summary = {
                "units": units,
                "fact_count": len(facts),
                "percent_as_proportion": unit_basis_pairs.count(
                    ("percent", "proportion")
                ),
                "proportion_as_percent": unit_basis_pairs.count(
                    ("proportion", "percent")
                ),
            }
            if len(units) > 1:
                rows.append(facts[0] | summary)
        return rows

    @property
    def verified_flag_coverage(self):
        rows = []
        for group, is_aggregator in (("aggregator", True), ("other", False)):
            facts = (
                f
                for f in self.clean_facts
                if (f["source_config"] == "score-hub") == is_aggregator
            )
            flags = [(fact["flag"] or "").lower() for fact in facts]
            flag_counts = flags.count("true"), flags.count("false")
            rows.append(
                (group, len(flags), *flag_counts, len(flags) - sum(flag_counts))
            )
        return table(
            "source_group fact_count verified_true verified_false verified_missing",
            rows,
        )

    @property
    def declared_party_report(self):
        def get_declared_party(fact):
            return (
                "unspecified"
                if fact["declared"] in (None, "other")
                else fact["declared"]
            )

        totals = Counter(column(self.clean_facts, "source_config"))
        counts = Counter(
            (f["source_config"], get_declared_party(f), f["party"])
            for f in self.clean_facts
        )
        return table(
            "source_config declared_type party fact_count share overridden",
            (
                (*key, n, n / totals[key[0]], key[1] != key[2])
                for key, n in counts.items()
            ),
        )

    @property
    def inference_report(self):
        origins_by_field = {
            "metric_unit": column(self.results, "unit_source"),
            "lower_is_better": column(self.results, "direction_source"),
            "metric_kind": column(self.results, "kind_source"),
            "category": column(self.benchmark_categories, "category"),
            "category_basis": column(self.benchmark_categories, "matched_on"),
        }
        rows = (
            (field, origin, count, count / len(origins))
            for field, origins in origins_by_field.items()
            for origin, count in Counter(origins).items()
        )
        return table("field origin row_count share", rows)

    @property
    def card_quality_report(self):
        files = [
            file
            for file in self.table("card_files")
            if file["file_path"].endswith(".json")
        ]
        cards = self.match_cards
        statuses = column(cards, "status")
        purpose_types = [
            type(card["card"].get("purpose_and_intended_users")) for card in cards
        ]
        totals = {
            "malformed_files": sum(
                parse(file["content"]) is UNREADABLE for file in files
            ),
            "cards": len(cards),
            **{
                status: statuses.count(status)
                for status in ("used", "shadowed", "orphan")
            },
            "contested_benchmarks": len(
                {c["benchmark_id"] for c in cards if c["rival_count"]}
            ),
            "purpose_text": purpose_types.count(str),
            "purpose_list": purpose_types.count(list),
            "purpose_other": sum(map(purpose_types.count, (int, float, bool))),
            "benchmarks_without_card": column(self.benchmarks_dim, "has_card").count(
                False
            ),
        }
        return table("measure total", totals.items())

    @property
    def stream_ingest_files(self):
        return [
            files[0]
            | {
                "file_count": len(files),
                "result_count": sum(drop_nulls(column(files, "result_count"))),
                "first_path": min(column(files, "file_path")),
                "last_modified": max(column(files, "modified_at")),
            }
            for files in group_by(
                self.ingest_record_files, "source_config", "status"
            ).values()
        ]

    @cached_property
    def stream_latest_results(self):
        valid_results = (
            row
            for row in self.results
            if row["evaluation_id"] and row["score"] is not None
        )
        return [
            max(versions, key=recency_key)
            for versions in group_by(valid_results, *REPORT_KEY).values()
        ]

    @property
    def stream_daily_activity(self):
        records = []
        for record in self.delivered:
            retrieved_at = instant(record["retrieved_timestamp"])
            is_late = retrieved_at is not None and record[
                "modified_at"
            ] - retrieved_at > timedelta(hours=24)
            records.append(
                record
                | {
                    "retrieval_day": retrieved_at and retrieved_at.date(),
                    "late": is_late,
                }
            )
        return table(
            "source_config retrieval_day record_count result_count late_count",
            (
                (
                    *key,
                    len(group),
                    sum(column(group, "result_count")),
                    sum(column(group, "late")),
                )
                for key, group in group_by(
                    records, "source_config", "retrieval_day"
                ).items()
            ),
        )

    @property
    def upsert_new_results(self):
        target = index_by(
            (r | {"action": "untouched"} for r in self.stream_latest_results),
            *REPORT_KEY,
        )
        updates = self.over(self.delivered).stream_latest_results
        for key, result in index_by(updates, *REPORT_KEY).items():
            if key not in target:
                target[key] = result | {"action": "inserted"}
            elif recency_key(result) > recency_key(target[key]):
                target[key] = result | {"action": "updated"}
            else:
                target[key]["action"] = "stale"
        return list(target.values())

    @property
    def leaderboard_movement(self):
        before = index_by(self.leaderboard_cells, *CELL_KEY)
        after = index_by(self.after_delivery.leaderboard_cells, *CELL_KEY)
        rows = []
        for key in before.keys() | after.keys():
            old, new = before.get(key, {}), after.get(key, {})
            scores = old.get("score"), new.get("score")
            positions = old.get("position"), new.get("position")
            changes = {
                "entered": not old,
                "left": not new,
                "rescored": scores[0] != scores[1],
                "moved": positions[0] != positions[1],
            }
            if movement := next(
                (name for name, applies in changes.items() if applies), None
            ):
                rows.append((*key, *scores, *positions, movement))
        return table(
            " ".join(CELL_KEY)
            + " old_score new_score old_position new_position movement",
            rows,
        )

    @property
    def suggest_aliases(self):
        global_aliases = group_by(
            (a for a in self.active_aliases if a["source_config"] is None),
            "entity_type",
        )
        rows = []
        for entity in ("model", "benchmark"):
            for name, count in self.misses(entity).items():
                normalized = normal(name)
                for alias in global_aliases.get(entity, []):
                    candidate = alias["normal"]
                    if (
                        min(len(normalized), len(candidate)) < 8
                        or len(set(normalized) ^ set(candidate)) > 4
                    ):
                        continue
                    distance = (
                        levenshtein(normalized, candidate)
                        if abs(len(normalized) - len(candidate)) <= 2
                        else 3
                    )
                    if distance <= 2:
                        rows.append(
                            (
                                entity,
                                name,
                                alias["id"],
                                alias["canonical_id"],
                                distance,
                                count,
                            )
                        )
        return table(
            "entity_type raw_name alias_id canonical_id distance miss_count", rows
        )

    @property
    def comparison_labels(self):
        composites = index_by(self.composites_dim, "composite_slug")
        family_names = {
            row["benchmark_id"]: row["family_name"] for row in self.family_membership
        }
        null_labels = dict.fromkeys(
            [
                *EVAL_KEY,
                "composite_name",
                "display_name",
                "family_id",
                "family_name",
                "parent_id",
            ]
        )
        rows = []
        for key, cells in group_by(self.leaderboard_cells, *EVAL_KEY).items():
            labels = null_labels | {
                "category": "General",
                "is_slice": False,
                "is_summary_score": False,
            }
            if key in self.evals:
                labels = self.appearances[key] | composites[key[0]]
                metric = self.evals[key]["primary_metric"].lower()
                is_summary_metric = metric in ("overall", "aggregate", "total", "all")
                labels |= {
                    "family_name": family_names.get(key[1]),
                    "parent_id": labels["parent_id"] if labels["is_slice"] else None,
                    "is_summary_score": labels["is_slice"] and is_summary_metric,
                }
            counts = {
                "metric_count": count_distinct(cells, "metric_key"),
                "score_count": len(cells),
            }
            rows.append(labels | counts | {"eval_route": cells[0]["eval_route"]})
        return rows

    @property
    def headline_labels(self):
        models = index_by(self.models_dim, "model_key")
        composites = index_by(self.composites_dim, "composite_slug")

        def get_labels(dimension, name):
            if dimension == "developer":
                return {"route": url_encode(name)}
            if dimension == "model_family":
                return {"family_name": models[name]["family"] or name}
            return {
                "composite_name": AnyOf(
                    n or name for n in composites[name]["composite_name"]
                )
            }

        null_labels = dict.fromkeys(["route", "family_name", "composite_name"])
        rollups = (
            row for row in self.headline_rollups if row["dimension"] != "category"
        )
        return [
            row | null_labels | get_labels(row["dimension"], row["name"])
            for row in rollups
        ]

    hierarchy_document = property(lambda self: self.hierarchy_families)

    @property
    def score_frontier(self):
        release_dates = {}
        for model in self.table("canonical_models"):
            raw_date = model["release_date"] or ""
            if re.fullmatch(r"\d{4}-\d\d(-\d\d)?", raw_date) and (
                released_at := instant(f"{raw_date}-01"[:10])
            ):
                release_dates[model["id"]] = released_at.date()
        rows = []
        for cells in group_by(self.leaderboard_cells, *LEADERBOARD_KEY).values():
            direction = {"lower_is_better": any(column(cells, "lower_is_better"))}
            dated_cells = [
                cell
                | direction
                | {"released_on": release_dates[cell["model_key"]], "beaten_on": None}
                for cell in cells
                if cell["model_key"] in release_dates
            ]
            best_cell = None
            for cell in sorted(
                dated_cells,
                key=lambda c: (c["released_on"], score_sort_key(c), c["model_key"]),
            ):
                if best_cell is None or score_sort_key(cell) < score_sort_key(
                    best_cell
                ):
                    cell["previous_score"] = best_cell and best_cell["score"]
                    if best_cell:
                        best_cell["beaten_on"] = cell["released_on"]
                    rows.append(best_cell := cell)
        return rows

    @property
    def benchmark_agreement(self):
        def get_signed_scores(row):
            sign = -1 if row["lower_is_better"] else 1
            return {
                cell["model_key"]: sign * cell["score"] for cell in row["primary_cells"]
            }

        rows = []
        for slug, evals in group_by(self.evals_view, "composite_slug").items():
            leaderboards = sorted(
                (row["benchmark_key"], get_signed_scores(row)) for row in evals
            )
            for (benchmark_a, scores_a), (benchmark_b, scores_b) in combinations(
                leaderboards, 2
            ):
                score_pairs = [
                    (scores_a[model], scores_b[model])
                    for model in scores_a.keys() & scores_b.keys()
                ]
                if len(score_pairs) >= 3:
                    try:
                        spearman_corr = round(
                            correlation(*zip(*score_pairs), method="ranked"), 9
                        )
                    except StatisticsError:
                        spearman_corr = None
                    rows.append(
                        (
                            slug,
                            benchmark_a,
                            benchmark_b,
                            len(score_pairs),
                            spearman_corr,
                        )
                    )
        return table(
            "composite_slug benchmark_a benchmark_b shared_models correlation", rows
        )

    @property
    def apply_new_aliases(self):
        baseline = self.over(self.records)
        baseline.active_aliases = [
            alias
            for alias in self.active_aliases
            if (alias["created_at"] or "") < "2026-04-01"
        ]
        before, after = (
            index_by(run.clean_facts, "record_path", "result_idx")
            for run in (baseline, self)
        )
        key_columns = ("model_key", "benchmark_key", "slice_key", "metric_key")
        rows = []
        for key in before.keys() | after.keys():
            old, new = (
                [facts.get(key, {}).get(name) for name in key_columns]
                for facts in (before, after)
            )
            changes = {
                "added": key not in before,
                "removed": key not in after,
                "rekeyed": old != new,
            }
            change = next(
                (name for name, applies in changes.items() if applies), "unchanged"
            )
            rows.append((*key, *old, *new, change))
        columns = [
            "record_path result_idx",
            *(f"old_{name}" for name in key_columns),
            *key_columns,
            "change",
        ]
        return table(" ".join(columns), rows)

    @property
    def run_metadata(self):
        run = self.over(self.delivered)
        file_statuses = column(self.ingest_record_files, "status")
        status_counts = Counter(column(run.judged_results, "fate"))
        available_sources = (
            row for row in self.build_selected_sources if row["status"] != "ignored"
        )
        summary = {
            "snapshot_id": SNAPSHOT_TIME,
            "config_version": 1,
            "sources": sorted(column(available_sources, "source_config")),
            "ignored_sources": ["paper-scrape"],
            "records_modified_at": max(
                column(self.table("record_files"), "modified_at")
            ),
            "records": len(self.delivered),
            "rejects": {
                s: file_statuses.count(s)
                for s in ("read_error", "not_a_dict", "validation_error")
            },
            "results": len(run.results),
            "id_collisions": sum(column(run.results, "id_collision")),
            **{
                f"dropped_{n}": status_counts[f"dropped_{n}"]
                for n in ("no_score", "sentinel", "duplicate")
            },
            "cards": sum(card["status"] != "shadowed" for card in self.match_cards),
            "unit_conflicts": len(run.unit_conflicts),
            "table_rows": {
                row["table_name"]: row["row_count"] for row in self.build_warehouse
            },
            "documents": {
                "manifest": "manifest.json",
                **{
                    n: n
                    for n in (
                        "headline",
                        "hierarchy",
                        "comparison_index",
                        "benchmark_index",
                    )
                },
            },
        }
        return [summary]

    @property
    def build_warehouse(self):
        run = self.over(self.delivered)
        tables = {
            "fact_results": run.fact_table,
            "benchmarks": run.benchmarks_dim,
            "composites": run.composites_dim,
            "families": run.families_dim,
            "models": run.models_dim,
            "canonical_metrics": run.metrics,
            "results_view": run.results_view,
            "models_view": run.models_view,
            "evals_view": run.evals_view,
        }
        rows = (
            (name, len(table_rows), SNAPSHOT_TIME)
            for name, table_rows in tables.items()
        )
        return table("table_name row_count snapshot_id", rows)

    @property
    def resume_warehouse_build(self):
        cell_counts = Counter(column(self.leaderboard_cells, "composite_slug"))
        return [
            {
                "composite_slug": slug,
                "fact_count": len(facts),
                "fact_ids": count_distinct(facts, "fact_id"),
                "model_count": count_distinct(facts, "model_key"),
                "cell_count": cell_counts[slug],
                "snapshot_id": SNAPSHOT_TIME,
            }
            for slug, facts in group_by(self.clean_facts, "composite_slug").items()
        ]

    @property
    def rebuild_views(self):
        control_values = {
            "results_view": column(self.results_view, "fact_count"),
            "models_view": column(self.models_view, "evaluations_count"),
            "evals_view": column(self.evals_view, "models_count"),
        }
        rows = (
            (view, len(values), sum(values), SNAPSHOT_TIME)
            for view, values in control_values.items()
        )
        return table("view_name row_count control_total snapshot_id", rows)

    @property
    def build_selected_sources(self):
        json_file_counts = Counter()
        for path in column(self.table("record_files"), "file_path"):
            if path_match := re.match("data/([^/]+)/", path):
                json_file_counts[path_match[1]] += path.endswith(".json")
        selected_sources = sorted(json_file_counts.keys() - {"paper-scrape"})[:3]
        run = self.over(
            [
                record
                for record in self.delivered
                if record["source_config"] in selected_sources
            ]
        )
        fact_counts = Counter(column(run.clean_facts, "source_config"))

        def get_status_and_count(source):
            if source in selected_sources:
                return "chosen", fact_counts[source]
            return "ignored" if source == "paper-scrape" else "skipped", None

        rows = (
            (source, count, *get_status_and_count(source))
            for source, count in json_file_counts.items()
        )
        return table("source_config json_files status fact_count", rows)

    @property
    def publish_snapshot(self):
        old_facts = self.clean_facts
        new_facts = self.after_delivery.clean_facts
        snapshots = [
            ("2026-06-30T00-00-00Z", instant("2026-06-30"), old_facts),
            ("2026-07-01T00-00-00Z", SNAPSHOT_TIME, new_facts),
            ("latest", SNAPSHOT_TIME, new_facts),
        ]
        rows = (
            (folder, time, len(f), count_distinct(f, "model_key"))
            for folder, time, f in snapshots
        )
        return table("folder snapshot_id fact_count model_count", rows)

    @property
    def gate_snapshot(self):
        facts = self.clean_facts
        duplicate_count = len(facts) - count_distinct(facts, "fact_id")
        singleton_rate = (
            mean(size == 1 for size in column(self.variant_divergence, "fact_count"))
            or 0
        )
        rows = [
            ("duplicate_fact_ids", duplicate_count, True, duplicate_count == 0),
            ("null_fact_ids", column(facts, "fact_id").count(None), False, True),
            ("singleton_groups", singleton_rate, True, singleton_rate <= 0.8),
        ]
        for entity in ENTITIES:
            match_rate = mean(f[f"{entity}_id"] is not None for f in facts) or 0
            is_blocking = entity != "harness"
            rows.append(
                (
                    f"{entity}_resolution",
                    match_rate,
                    is_blocking,
                    match_rate >= 0.5 or not is_blocking,
                )
            )
        return table("check_name observed is_hard passed", rows)

    def score_history(self, months):
        rows, current_rows = [], {}
        for month in months:
            snapshot, is_last = self.over([]), month == months[-1]
            snapshot.results = [
                row
                for row in self.results
                if is_last or (row["retrieved_at"] or month) < month
            ]
            cells = index_by(snapshot.leaderboard_cells, *CELL_KEY)
            for key, row in list(current_rows.items()):
                if key not in cells or cells[key]["score"] != row["score"]:
                    current_rows.pop(key)["valid_to"] = month
            for key, cell in cells.items():
                if key not in current_rows:
                    validity_period = {"valid_from": month, "valid_to": None}
                    current_rows[key] = (
                        cell | validity_period | {"best_position": cell["position"]}
                    )
                    rows.append(current_rows[key])
                current_rows[key]["best_position"] = min(
                    current_rows[key]["best_position"], cell["position"]
                )
        return rows

    @cached_property
    def backfill_score_history(self):
        month_starts = (
            f"{2025 + month // 12}-{month % 12 + 1:02d}-01" for month in range(1, 19)
        )
        return self.score_history(list(map(instant, month_starts)))

    @property
    def rank_uncertainty(self):
        def with_interval(cell):
            ci_bounds = drop_nulls([cell["ci_lower"], cell["ci_upper"]])
            std_error = cell["score_se"]
            margins = [(ci_bounds[1] - ci_bounds[0]) / 2] if len(ci_bounds) == 2 else []
            margins += [] if std_error is None else [1.96 * std_error]
            margin = next(
                (m for m in margins if finite_or_none(m) is not None and m >= 0), None
            )
            half_width = margin or 0
            return cell | dict(
                margin=margin,
                low=cell["score"] - half_width,
                high=cell["score"] + half_width,
            )

        rows = []
        for leaderboard in group_by(
            map(with_interval, self.leaderboard_cells), *LEADERBOARD_KEY
        ).values():
            for cell in leaderboard:
                num_above = sum(other["low"] > cell["high"] for other in leaderboard)
                num_below = sum(other["high"] < cell["low"] for other in leaderboard)
                lower_is_better = any(column(leaderboard, "lower_is_better"))
                num_better, num_worse = (
                    (num_below, num_above)
                    if lower_is_better
                    else (num_above, num_below)
                )
                rows.append(
                    cell
                    | {
                        "best_rank": 1 + num_better,
                        "worst_rank": len(leaderboard) - num_worse,
                    }
                )
        return rows

    @property
    def load_index_documents(self):
        def summarize_section(section, rows, key_col, control_col, score_col):
            groups = group_by(rows, key_col)
            is_comparison = section != "benchmarks"
            for entry_key, items in groups.items():
                scores = drop_nulls(column(items, score_col))
                yield {
                    "section": section,
                    "entry_key": entry_key,
                    "generated_at": SNAPSHOT_TIME,
                    "config_version": 1,
                    "metric_group_order": (
                        list(METRIC_GROUPS) if is_comparison else None
                    ),
                    "benchmark_count": None if is_comparison else len(groups),
                    "item_count": len(items),
                    "control_total": sum(column(items, control_col)),
                    "score_min": min(scores, default=None),
                    "score_max": max(scores, default=None),
                    "metrics": (
                        get_metric_leaders(items) if section == "evals" else None
                    ),
                }

        def get_metric_leaders(cells):
            return [
                {name: cell[name] for name in ("metric_route", "metric_group")}
                | {
                    "group_order": METRIC_GROUPS.index(cell["metric_group"]),
                    "leader": cell["model_route"],
                }
                for cell in sorted(cells, key=itemgetter("metric_order"))
                if cell["row_order"] == 1
            ]

        return [
            *summarize_section(
                "evals", self.comparison_index, "eval_route", "rank", "score"
            ),
            *summarize_section(
                "by_model", self.comparison_index, "model_route", "rank", "score"
            ),
            *summarize_section(
                "benchmarks",
                self.benchmark_index,
                "benchmark_key",
                "models_count",
                "top_score",
            ),
        ]
