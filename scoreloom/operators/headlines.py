"""Corpus-wide summary statistics."""

from pyspark.sql import DataFrame

from scoreloom.functions import ids
from scoreloom.functions.categories import CATEGORIES
from scoreloom.functions.sql import Sql, null_if_empty, quote
from scoreloom.operators import ranking
from scoreloom.operators.comparability import filter_comparable_facts
from scoreloom.operators.dimensions import with_category
from scoreloom.operators.documentation import AGENTIC_FIELDS, REQUIRED_FIELDS
from scoreloom.operators.leaderboards import (
    BOARD_KEY,
    CELL_KEY,
    EVAL_KEY,
    SIGNAL_COUNTS,
)
from scoreloom.operators.relational import (
    aggregate,
    create_label_table,
    extend,
    lookup,
    project,
    cross_join_single_rows,
    union_by_name,
    unpivot,
)


def _sum_or_zero(column: str) -> Sql:
    return f"coalesce(sum({column}), 0)"


def _rollup_by_scope(per_category: DataFrame, **measures: Sql) -> DataFrame:
    """Aggregate ``measures`` for the 'overall' scope and for every category, including empty ones."""
    all_categories = create_label_table(
        per_category.sparkSession, "category", CATEGORIES
    )
    padded = union_by_name(per_category, all_categories)
    scoped = extend(padded, scope="explode(array('overall', category))")
    return aggregate(scoped, ["scope"], **measures)


def summarise_reproducibility(
    documented_facts: DataFrame, categories: DataFrame
) -> DataFrame:
    """Count the measurements missing each required field, per scope.

    A measurement is a (model, benchmark, metric) triple. It is missing a field if any of its facts is.
    """
    fields = (*REQUIRED_FIELDS, *AGENTIC_FIELDS)
    conditions = {
        "gap_triples": "has_gap",
        "agentic_triples": "is_agentic",
        **{
            field: f"array_contains(missing_setup_fields, {quote(field)})"
            for field in fields
        },
    }
    triples = aggregate(
        filter_comparable_facts(documented_facts),
        ["model_key", "benchmark_key", "metric_key"],
        **{
            name: f"int(bool_or({condition}))" for name, condition in conditions.items()
        },
        total_triples="1",
    )
    sum_exprs = {name: _sum_or_zero(name) for name in ("total_triples", *conditions)}
    per_benchmark = aggregate(triples, ["benchmark_key"], **sum_exprs)
    return unpivot(
        _rollup_by_scope(with_category(per_benchmark, categories), **sum_exprs),
        ["scope", "total_triples", "gap_triples", "agentic_triples"],
        (
            {
                "field": quote(field),
                "gap_rate": "try_divide(gap_triples, total_triples)",
                "missing_count": field,
                "missing_rate": f"try_divide({field},"
                f" {'agentic_triples' if field in AGENTIC_FIELDS else 'total_triples'})",
            }
            for field in fields
        ),
    )


def summarise_signals(cell_signals: DataFrame, categories: DataFrame) -> DataFrame:
    """Aggregate cell completeness, provenance and comparability signals per scope."""
    per_benchmark = aggregate(
        cell_signals,
        ["benchmark_key"],
        total_cells="count(*)",
        completeness_sum="sum(completeness_score)",
        completeness_min="min(completeness_score)",
        completeness_max="max(completeness_score)",
        **SIGNAL_COUNTS,
    )
    return _rollup_by_scope(
        with_category(per_benchmark, categories),
        total_cells=_sum_or_zero("total_cells"),
        completeness_avg="sum(completeness_sum) / sum(total_cells)",
        completeness_min="min(completeness_min)",
        completeness_max="max(completeness_max)",
        **{name: _sum_or_zero(name) for name in SIGNAL_COUNTS},
    )


def _summarise_developers(
    cells: DataFrame, models_dim: DataFrame, benchmarks: DataFrame
) -> DataFrame:
    benchmark_names = project(benchmarks, "display_name", benchmark_key="benchmark_id")
    model_benchmarks = project(
        lookup(
            cells.select("model_key", "benchmark_key").distinct(),
            benchmark_names,
            ["benchmark_key"],
        ),
        "model_key",
        benchmark_name="coalesce(display_name, benchmark_key)",
    ).distinct()
    model_developers = project(
        models_dim.where("developer IS NOT NULL"), "model_key", name="developer"
    )
    benchmarks_per_model = aggregate(model_benchmarks, ["model_key"], names="count(*)")
    totals = aggregate(
        model_developers.join(benchmarks_per_model, "model_key", "left"),
        ["name"],
        model_count="count(*)",
        evaluation_count="sum(coalesce(names, 1))",
    )
    benchmark_counts = aggregate(
        lookup(model_benchmarks, model_developers, ["model_key"], "inner"),
        ["name"],
        benchmark_count="count(DISTINCT benchmark_name)",
    )
    return extend(
        totals.join(benchmark_counts, "name", "left"),
        benchmark_count="coalesce(benchmark_count, 0)",
    )


def rollups(
    categorised_cells: DataFrame, models_dim: DataFrame, benchmarks: DataFrame
) -> DataFrame:
    """Return evaluation counts by developer, model family, composite and category."""
    cells = categorised_cells
    cells_per_model = aggregate(cells, ["model_key"], cell_count="count(*)")
    by_dimension = {
        "developer": _summarise_developers(cells, models_dim, benchmarks),
        "model_family": project(
            models_dim.select("model_key").join(cells_per_model, "model_key", "left"),
            name="model_key",
            model_count="1L",
            evaluation_count="coalesce(cell_count, 0)",
        ),
        "composite": aggregate(
            extend(cells, name="composite_slug"),
            ["name"],
            model_count="count(DISTINCT model_key)",
            benchmark_count="count(DISTINCT benchmark_key)",
            evaluation_count="count(*)",
        ),
        "category": aggregate(
            extend(cells, name="category"),
            ["name"],
            model_count="count(DISTINCT model_key)",
            evaluation_count="count(DISTINCT benchmark_key, metric_key)",
        ),
    }
    return union_by_name(
        *(extend(df, dimension=quote(name)) for name, df in by_dimension.items())
    )


def rank_rollups(rollups_df: DataFrame) -> DataFrame:
    """Rank ``rollups`` rows within each dimension by descending evaluation count."""
    return ranking.with_row_numbers(
        rollups_df, ["dimension"], ["-evaluation_count", "name"]
    )


def with_rollup_labels(
    rollups_df: DataFrame, models: DataFrame, composites: DataFrame
) -> DataFrame:
    """Add a ``route`` to developer rows and a display name to model family and composite rows."""
    labels = union_by_name(
        project(models, dimension="'model_family'", name="model_key", label="family"),
        project(
            composites,
            dimension="'composite'",
            name="composite_slug",
            label="composite_name",
        ),
    )
    display_name = f"coalesce({null_if_empty('label')}, name)"
    return extend(
        lookup(rollups_df, labels, ["dimension", "name"]),
        route=f"IF(dimension = 'developer', {ids.url_encode('name')}, NULL)",
        family_name=f"IF(dimension = 'model_family', {display_name}, NULL)",
        composite_name=f"IF(dimension = 'composite', {display_name}, NULL)",
    ).drop("label")


def manifest(
    facts: DataFrame,
    appearances: DataFrame,
    family_roots: DataFrame,
    sources: DataFrame,
) -> DataFrame:
    """Return a single row of exact corpus counts."""

    def count_distinct(*columns: str) -> Sql:
        return f"count(DISTINCT {', '.join(columns)})"

    return cross_join_single_rows(
        aggregate(
            facts,
            [],
            fact_count="count(*)",
            model_count=count_distinct("model_key"),
            eval_count=count_distinct(*EVAL_KEY),
            metric_count=count_distinct(*BOARD_KEY),
            cell_count=count_distinct(*CELL_KEY),
            slice_count=count_distinct("benchmark_key", "slice_key"),
        ),
        aggregate(
            appearances,
            [],
            composite_count=count_distinct("composite_slug"),
            benchmark_count=count_distinct("benchmark_key"),
        ),
        aggregate(family_roots, [], family_count=count_distinct("family_key")),
        aggregate(sources, [], source_count="count(*)"),
    )
