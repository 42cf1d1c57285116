"""Predict a model's score on a benchmark that it has not been evaluated on."""

from dataclasses import dataclass, fields

from pyspark.sql import DataFrame, SparkSession

from scoreloom.functions.sql import struct
from scoreloom.operators import ratings
from scoreloom.operators.relational import aggregate, extend, lookup, project
from scoreloom.runtime.scratch import store
from scoreloom.sinks.tables import read_table, write_tables

_TASK_KEY = ("benchmark_key", "metric_key")

# Hash-based holdout of 3/16 of the (model, benchmark) pairs, across all composites and metrics.
IS_HELD_OUT = "left(md5(concat(model_key, '|', benchmark_key)), 1) IN ('0', '1', '2')"


def filter_predictable_cells(cells: DataFrame) -> DataFrame:
    """Keep cells on a common scale: proportions in [0, 1] where higher is better."""
    return cells.where(
        "metric_unit = 'proportion' AND NOT lower_is_better AND score >= 0 AND score <= 1"
    )


@dataclass(frozen=True)
class ScoreModel:
    """Additive model that predicts a score as a (benchmark, metric) level plus a model strength.

    An unseen metric falls back on its benchmark's level and an unseen benchmark on the overall
    mean. An unseen model is treated as average.
    """

    overall: DataFrame
    benchmarks: DataFrame
    tasks: DataFrame
    models: DataFrame

    @classmethod
    def train(cls, cells: DataFrame, penalty: float = 0.5) -> "ScoreModel":
        overall = store(
            aggregate(cells, [], mean="coalesce(avg(score), 0.5d)"), "overall"
        )
        mean = f"{overall.first().mean!r}d"
        observations = project(
            cells, "model_key", task=struct(*_TASK_KEY), outcome=f"score - {mean}"
        )
        fitted = ratings.fit(observations, penalty, tolerance=0.01)
        levels = project(
            fitted.difficulties, "task.*", "observations", level=f"{mean} - difficulty"
        )
        tasks = store(
            levels.join(
                aggregate(cells, _TASK_KEY, task_mean="avg(score)"), list(_TASK_KEY)
            ),
            "tasks",
        )
        weighted_mean_level = "sum(level * observations) / sum(observations)"
        benchmarks = aggregate(
            tasks, ["benchmark_key"], benchmark_level=weighted_mean_level
        )
        return cls(
            overall,
            benchmarks,
            tasks.drop("observations"),
            fitted.strengths.drop("observations"),
        )

    def save(self, folder: str) -> None:
        write_tables(
            {field.name: getattr(self, field.name) for field in fields(self)}, folder
        )

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> "ScoreModel":
        return cls(*(read_table(spark, folder, field.name) for field in fields(cls)))

    def predict(self, pairs: DataFrame) -> DataFrame:
        """Add the ``predicted`` score and, for comparison, the training mean as ``baseline``."""
        mean = f"{self.overall.first().mean!r}d"
        joined = lookup(pairs, self.tasks, _TASK_KEY)
        joined = lookup(joined, self.benchmarks, ["benchmark_key"])
        joined = lookup(joined, self.models, ["model_key"])
        estimate = f"coalesce(level, benchmark_level, {mean}) + coalesce(strength, 0d)"
        return extend(
            joined,
            baseline=f"coalesce(task_mean, {mean})",
            predicted=f"least(greatest({estimate}, 0d), 1d)",
        ).drop("level", "task_mean", "benchmark_level", "strength")
