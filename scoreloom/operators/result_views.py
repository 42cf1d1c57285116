"""Build the results view: leaderboard cells denormalised for display."""

from pyspark.sql import DataFrame

from scoreloom.functions import ids, metrics
from scoreloom.functions.sql import struct
from scoreloom.operators.leaderboards import CELL_KEY, EVAL_KEY
from scoreloom.operators.metric_metadata import with_metric_name
from scoreloom.operators.relational import extend, lookup, project
from scoreloom.operators.results import RESULT_KEY

# The fields that the view exposes from a cell's representative fact.
RUN_STRUCT = struct(
    "evaluated_at",
    source_info=struct(
        source_organization_name="org_raw", source_type="source_type", party="party"
    ),
    run_setup=struct("temperature", "top_p", "max_tokens", "reasoning"),
)


def with_routes(cells: DataFrame) -> DataFrame:
    return extend(
        cells,
        eval_route=ids.eval_route(),
        metric_route=ids.metric_route(),
        model_route=ids.url_encode("model_key"),
    )


def results_view(
    ranked_cells: DataFrame,
    cell_signals: DataFrame,
    appearances: DataFrame,
    models_dim: DataFrame,
    canonical_metrics: DataFrame,
) -> DataFrame:
    """Return each cell with its routes, signals, display context and representative run.

    The cells already carry ``RUN_STRUCT`` in their ``run`` column, so no facts are shuffled here.
    """
    benchmarks = project(
        appearances,
        *EVAL_KEY,
        "category",
        "family_id",
        "is_slice",
        benchmark_name="display_name",
        parent_id="IF(is_slice, parent_id, NULL)",
    )
    models = project(models_dim, "model_key", "developer", model_name="display_name")

    measure_columns = ranked_cells.drop(*RESULT_KEY, "org_raw", "run").columns
    cells = ranked_cells.select(*RESULT_KEY, *measure_columns, "run.*")
    # Join the display labels to the signals, whose rows are much narrower than the cells.
    context = lookup(cell_signals.drop("coverage"), benchmarks, EVAL_KEY)
    context = with_metric_name(
        lookup(context, models, ["model_key"]), canonical_metrics
    )
    return extend(
        with_routes(cells.join(context, list(CELL_KEY))),
        is_summary_score=metrics.is_summary_score("metric_key", "is_slice"),
    )
