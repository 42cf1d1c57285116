"""Fit model ratings adjusted for task difficulty.

Each observation is modelled as ``outcome = strength(model) - difficulty(task)``, with a ridge
penalty on all strengths and difficulties. Given the strengths, the difficulties have a closed
form, which leaves one sparse symmetric system over the models. It is solved by conjugate
gradients. All vectors are DataFrames; only three scalars per iteration are collected to the driver.
A broadcast join would send a vector through the driver in every iteration, so sort-merge joins are
used instead. Integer surrogate keys for models and tasks keep the shuffles small.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame

from scoreloom.errors import ScoreloomError
from scoreloom.functions.sql import Sql, struct
from scoreloom.operators.leaderboards import BOARD_KEY
from scoreloom.operators.relational import aggregate, extend, lookup, project
from scoreloom.runtime.scratch import store

_MAX_ITERATIONS = 500


@dataclass(frozen=True)
class Ratings:
    """``strengths`` per ``model_key`` and ``difficulties`` per ``task``, with observation counts."""

    strengths: DataFrame
    difficulties: DataFrame


def fit(observations: DataFrame, penalty: float, tolerance: float) -> Ratings:
    """Fit strengths and difficulties to rows of ``model_key``, ``task`` and ``outcome``.

    Every strength is guaranteed to be within ``tolerance`` of the optimum: the inverse of the system
    matrix is non-negative, so no error exceeds the largest ratio of a residual to the corresponding
    row sum.
    """
    weight = f"1 / (count(*) + {penalty}d)"
    tasks = _assign_surrogate_keys(
        observations, "task", "task_no", weight=weight, task_sum="sum(outcome)"
    )
    models = _assign_surrogate_keys(observations, "model_key", "model_no")
    weighted = _merge_join(
        _merge_join(observations, tasks, "task"), models, "model_key"
    )
    edges = weighted.select("model_no", "task_no", "outcome", "weight", "task_sum")
    edges = store(edges, "observations")
    state = aggregate(
        edges,
        ["model_no"],
        observations="count(*)",
        diagonal=f"sum(1 - weight) + {penalty}d",
        row_sum=f"(1 + sum(weight)) * {penalty}d",
        residual="sum(outcome - task_sum * weight)",
        strength="0d",
        direction="0d",
        direction_image="0d",
    )

    # This variant (Chronopoulos and Gear, 1989) needs only one global reduction per iteration.
    step_size = prev_energy = None
    for _ in range(_MAX_ITERATIONS):
        state = store(_with_matvec_product(state, edges, penalty), "ratings")
        stats = aggregate(
            state,
            [],
            energy="sum(residual * residual / diagonal)",
            curvature="sum(image * residual / diagonal)",
            error_bound="coalesce(max(abs(residual) / row_sum), 0d)",
        ).first()
        if stats.error_bound <= tolerance:
            return _build_ratings(state, edges, models, tasks)
        beta = stats.energy / prev_energy if prev_energy else 0.0
        correction = beta * stats.energy / step_size if step_size else 0.0
        step_size = stats.energy / (stats.curvature - correction)
        prev_energy = stats.energy
        state = _conjugate_gradient_step(state, beta, step_size)
    raise ScoreloomError(f"the ratings did not converge in {_MAX_ITERATIONS} steps")


def _assign_surrogate_keys(
    observations: DataFrame, key: str, number: str, **measures: Sql
) -> DataFrame:
    """Materialise one row per ``key`` with its measures and a surrogate key in column ``number``."""
    groups = aggregate(observations, [key], observations="count(*)", **measures)
    return store(extend(groups, **{number: "monotonically_increasing_id()"}), "numbers")


def _merge_join(rows: DataFrame, vector: DataFrame, key: str) -> DataFrame:
    return lookup(rows, vector.hint("merge"), [key])


def _with_matvec_product(
    state: DataFrame, edges: DataFrame, penalty: float
) -> DataFrame:
    """Add ``image``, the product of the system matrix and the Jacobi-preconditioned residual."""
    preconditioned = _merge_join(
        edges, project(state, "model_no", value="residual / diagonal"), "model_no"
    )
    per_task = aggregate(preconditioned, ["task_no"], mean="sum(value * weight)")
    per_model = aggregate(
        _merge_join(edges, per_task, "task_no"), ["model_no"], pull="sum(mean)"
    )
    matvec = f"(observations + {penalty}d) * residual / diagonal - pull"
    return extend(per_model.join(state.hint("merge"), "model_no"), image=matvec).drop(
        "pull"
    )


def _conjugate_gradient_step(
    state: DataFrame, beta: float, step_size: float
) -> DataFrame:
    with_new_direction = extend(
        state,
        direction=f"residual / diagonal + {beta!r}d * direction",
        direction_image=f"image + {beta!r}d * direction_image",
    )
    return extend(
        with_new_direction,
        strength=f"strength + {step_size!r}d * direction",
        residual=f"residual - {step_size!r}d * direction_image",
    )


def _build_ratings(
    state: DataFrame, edges: DataFrame, models: DataFrame, tasks: DataFrame
) -> Ratings:
    strengths = state.select("model_no", "strength")
    difficulties = aggregate(
        _merge_join(edges, strengths, "model_no"),
        ["task_no"],
        difficulty="sum((strength - outcome) * weight)",
    )
    return Ratings(
        _merge_join(models, strengths, "model_no").select(
            "model_key", "observations", "strength"
        ),
        _merge_join(tasks, difficulties, "task_no").select(
            "task", "observations", "difficulty"
        ),
    )


def build_board_observations(ranked_cells: DataFrame) -> DataFrame:
    """Return each cell's zero-centred percentile as its outcome, skipping single-model boards."""
    with_percentile = ranked_cells.where("percentile IS NOT NULL")
    return project(
        with_percentile,
        "model_key",
        task=struct(*BOARD_KEY),
        outcome="percentile - 0.5d",
    )


def fit_model_strengths(observations: DataFrame, penalty: float = 5.0) -> DataFrame:
    """Fit each model's ``rating`` from ``build_board_observations``: 1 is average, higher is better."""
    strengths = fit(observations, penalty, tolerance=5e-4).strengths
    return project(
        strengths, "model_key", board_count="observations", rating="1 + strength"
    )
