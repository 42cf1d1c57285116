"""Nested, denormalised results, models and evals views that a web front end reads without joins.

Each view has one row per key at any data volume. An oversized row fails the run with an error that
identifies its key.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from scoreloom.errors import SnapshotError
from scoreloom.functions import ids
from scoreloom.functions.categories import CATEGORIES
from scoreloom.functions.sql import (
    names_where,
    coalesce_array,
    collect_ordered_list,
    collect_ordered_map,
    quote,
    collect_sorted_set,
    struct,
)
from scoreloom.operators import comparability, leaderboards
from scoreloom.operators.documents import SUMMARY_STRUCTS
from scoreloom.operators.leaderboards import CELL_KEY, EVAL_KEY
from scoreloom.operators.metric_metadata import with_metric_name
from scoreloom.operators.provenance import DECLARED_TYPE
from scoreloom.operators.relational import aggregate, extend, lookup, project, unpivot
from scoreloom.operators.results import RESULT_KEY
from scoreloom.runtime.scratch import ZSTD_OPTIONS, store
from scoreloom.runtime.session import MAX_ROW_BYTES, max_row_bytes

_MODEL_INFO_STRUCT = struct(
    id="model_key",
    name="display_name",
    developer="developer",
    family="family",
    architecture="architecture",
    parameter_count="concat(string(params_billions), 'B')",
    release_date="release_date",
    open_weights="open_weights",
    modalities=struct(input="input_modalities", output="output_modalities"),
)

_SOURCE_DATA_STRUCT = struct(
    dataset_name="display_name",
    format="data_format",
    dataset_repo="dataset_repo",
    urls=coalesce_array("resources"),
)

_ANNOTATIONS_STRUCT = struct(
    reproducibility_gap=struct(
        "required_count", "populated_count", missing_fields="missing_setup_fields"
    ),
    completeness=struct(
        score="completeness_score", missing_fields="missing_documentation"
    ),
    provenance=struct(
        "party",
        "reporting_orgs",
        declared_type=DECLARED_TYPE,
        organization_name="org_raw",
    ),
    variant_divergence=struct(
        magnitude="variant_magnitude",
        threshold="divergence_threshold",
        basis="threshold_basis",
        differing_fields="variant_differing_fields",
    ),
    cross_party_divergence=struct(
        magnitude="cross_party_magnitude",
        threshold="divergence_threshold",
        basis="threshold_basis",
        differing_fields="cross_party_differing_fields",
        organization_count="org_count",
    ),
)


def _store_and_check_group_sizes(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Materialise rows before nesting them by key, and raise if a group exceeds the byte limit."""
    df, max_bytes = store(df, "members", ZSTD_OPTIONS), max_row_bytes(df.sparkSession)
    group_sizes = aggregate(df, keys, n_bytes="sum(octet_length(to_json(struct(*))))")
    if oversized := group_sizes.where(f"n_bytes > {max_bytes}").take(1):
        raise SnapshotError(
            f"the nested row of {oversized[0].asDict()} exceeds {MAX_ROW_BYTES}; "
            "the flat views and the JSON documents have no such limit"
        )
    return df


def _select_source_data(appearances: DataFrame) -> DataFrame:
    return project(appearances, *EVAL_KEY, source_data=_SOURCE_DATA_STRUCT)


def _with_composite_name(df: DataFrame, composites_dim: DataFrame) -> DataFrame:
    names = composites_dim.select("composite_slug", "composite_name")
    return lookup(df, names, ["composite_slug"])


def results(
    results_view: DataFrame,
    fact_table: DataFrame,
    models_dim: DataFrame,
    appearances: DataFrame,
    composites_dim: DataFrame,
) -> DataFrame:
    """Join each cell to its model, dataset and representative run, with that run's annotations."""
    runs = project(
        fact_table,
        *RESULT_KEY,
        "group_id",
        "retrieved_at",
        "benchmark_updated_at",
        generation_config=struct(
            "prompt_template",
            "inference_platform",
            "inference_engine",
            generation_args=struct(
                "temperature", "top_p", "top_k", "max_tokens", "reasoning"
            ),
            additional_details="generation_details_json",
        ),
        score_details=struct(
            "score",
            standard_error="score_se",
            sample_size="n_samples",
            confidence_interval=struct(
                lower="ci_lower", upper="ci_upper", level="ci_level"
            ),
        ),
        source_metadata=struct(
            "source_name",
            "source_type",
            "party",
            source_organization_name="org_raw",
            source_organization_url="org_url",
        ),
        eval_library=struct(name="library_name", version="library_version"),
        instance_file=struct(
            path="instance_file_path",
            format="instance_file_format",
            rows="instance_rows",
        ),
        annotations=_ANNOTATIONS_STRUCT,
    )
    cells = results_view.drop("source_info", "run_setup")
    view = lookup(
        cells,
        project(models_dim, "model_key", model_info=_MODEL_INFO_STRUCT),
        ["model_key"],
    )
    view = _with_composite_name(
        lookup(view, _select_source_data(appearances), EVAL_KEY), composites_dim
    )
    # Join the runs last because they have the widest rows.
    columns = dict.fromkeys([*RESULT_KEY, *cells.columns, *runs.columns, *view.columns])
    return view.join(runs, list(RESULT_KEY)).select(*columns)


def organisation_scores(fact_table: DataFrame) -> DataFrame:
    """Return per-organisation medians for cross-party annotations. Cells join on ``group_id``."""
    multi_org_scores = comparability.organisation_scores(
        fact_table.where("org_count > 1")
    )
    return multi_org_scores.select("group_id", "org_key", "org_name", "median_score")


def models(
    models_view: DataFrame,
    models_dim: DataFrame,
    nested_results: DataFrame,
    fact_table: DataFrame,
) -> DataFrame:
    """Build one row per model with its variants, summaries, top scores and evaluation metadata."""
    model_details = project(
        models_dim,
        "model_key",
        "raw_model_ids",
        "lineage_origin_org_id",
        model_info=_MODEL_INFO_STRUCT,
        variants=f"transform(variant_keys, id -> {struct('id', route=ids.url_encode('id'))})",
    )
    cell_fields = dict(
        benchmark_names="benchmark_name",
        source_urls="source_metadata.source_organization_url",
    )
    fact_fields = dict(
        source_types=DECLARED_TYPE,
        inference_engines="inference_engine",
        inference_platforms="inference_platform",
    )

    def unpivot_fields(df: DataFrame, fields: dict[str, str]) -> DataFrame:
        projections = (
            {"list": quote(name), "text": expr} for name, expr in fields.items()
        )
        return unpivot(df, ["model_key"], projections).where("text IS NOT NULL")

    field_values = (
        unpivot_fields(nested_results, cell_fields)
        .union(unpivot_fields(fact_table, fact_fields))
        .distinct()
    )
    list_aggs = {
        n: collect_sorted_set(f"IF(list = {quote(n)}, text, NULL)")
        for n in cell_fields | fact_fields
    }
    model_lists = aggregate(
        _store_and_check_group_sizes(field_values, ["model_key"]),
        ["model_key"],
        **list_aggs,
    )
    count_cols = {category: f"{category.lower()}_count" for category in CATEGORIES}
    view = models_view.join(model_details, "model_key").join(
        model_lists, "model_key", "left"
    )
    return project(
        extend(view, results_total="evaluations_count"),
        *model_details.columns,
        "model_route",
        "evaluations_count",
        "benchmarks_count",
        "verification_ratio",
        "reproducibility_status",
        "top_scores",
        **{name: coalesce_array(name) for name in list_aggs},
        categories=names_where(
            {category: f"{count_col} > 0" for category, count_col in count_cols.items()}
        ),
        category_stats=struct(**count_cols),
        score_summary=struct(
            count="evaluations_count",
            min="score_min",
            max="score_max",
            average="score_avg",
        ),
        evidence=struct(
            "evidence_count",
            "variant_count",
            "missing_config_count",
            "evaluator_count",
            "evaluator_names",
            "parties",
            "libraries",
            "latest_at",
            "latest_source",
        ),
        **SUMMARY_STRUCTS,
    )


def leaderboard_rows(nested_results: DataFrame) -> DataFrame:
    """Build one leaderboard row per eval and model."""
    display_struct = struct(
        "model_route", "model_info", "evaluated_at", "source_metadata"
    )
    return aggregate(
        leaderboards.exclude_rollups(nested_results),
        [name for name in CELL_KEY if name != "metric_key"],
        shown=f"min_by({display_struct}, metric_key)",
        scores=collect_ordered_map("metric_key", "score"),
        metrics_present="int(count(*))",
    ).selectExpr("* EXCEPT (shown)", "shown.*")


def evals(
    evals_view: DataFrame,
    eval_sources: DataFrame,
    boards: DataFrame,
    leaderboard_rows: DataFrame,
    appearances: DataFrame,
    composites_dim: DataFrame,
    canonical_metrics: DataFrame,
) -> DataFrame:
    """Build one row per eval with its card, its subtasks and all its ``leaderboard_rows``."""
    row_struct = struct(
        *(name for name in leaderboard_rows.columns if name not in EVAL_KEY)
    )
    rows_by_eval = aggregate(
        _store_and_check_group_sizes(leaderboard_rows, EVAL_KEY),
        EVAL_KEY,
        leaderboard_rows=collect_ordered_list(row_struct, "model_key"),
    )
    metric_struct = struct(
        "metric_key",
        "metric_name",
        "metric_unit",
        "lower_is_better",
        "models_count",
        "top_score",
        metric_route=ids.metric_route(),
    )
    metrics_by_eval = aggregate(
        with_metric_name(boards, canonical_metrics),
        EVAL_KEY,
        leaderboard_metrics=f"sort_array(collect_list({metric_struct}))",
    )
    view = _with_composite_name(evals_view, composites_dim)
    for detail_df in (
        eval_sources,
        metrics_by_eval,
        _select_source_data(appearances),
        rows_by_eval,
    ):
        view = view.join(detail_df, list(EVAL_KEY), "left")
    return project(
        view,
        "eval_route",
        *EVAL_KEY,
        "composite_name",
        "benchmark_name",
        "family_id",
        "family_name",
        "is_slice",
        "parent_id",
        "category",
        "has_card",
        "card",
        "source_data",
        "metrics_count",
        "models_count",
        "avg_score",
        "avg_score_norm",
        "is_summary_score",
        "third_party_ratio",
        "evaluator_names",
        "parties",
        "subtasks",
        metric_config=struct(
            "primary_metric",
            "metric_name",
            "metric_unit",
            "lower_is_better",
            "min_score",
            "max_score",
        ),
        best=struct(model_key="best_model", score="top_score"),
        worst=struct(model_key="worst_model", score="worst_score"),
        instance_data=struct(
            "url_count",
            "sample_urls",
            "models_with_instances",
            available="url_count > 0",
        ),
        **SUMMARY_STRUCTS,
        leaderboard_metrics=coalesce_array("leaderboard_metrics"),
        leaderboard_rows=coalesce_array("leaderboard_rows"),
    )
