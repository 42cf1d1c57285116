"""Temperature scaling of classifier logits, and a confidence threshold for abstaining.

Both are fitted with Spark SQL aggregations over all held-out rows; only the aggregates are
collected to the driver.
"""

import math
from dataclasses import dataclass
from itertools import accumulate

from pyspark.sql import DataFrame

from scoreloom.functions.sql import Sql, let
from scoreloom.llm.frames import checkpoint
from scoreloom.operators.relational import aggregate, project

_TEMPERATURES = [2 ** (step / 4) for step in range(-4, 17)]
_CONFIDENCE_BINS = 200
_STANDARD_ERRORS = 2


@dataclass(frozen=True)
class Calibration:
    """The softmax temperature and the minimum confidence required to accept a prediction."""

    temperature: float
    threshold: float

    def confidence(self, logits: Sql) -> Sql:
        """Return an expression for the probability of the most likely class."""
        return f"1 / {_softmax_denominator(logits, self.temperature)}"


def argmax_class(logits: Sql) -> Sql:
    """Return an expression for the index of the largest logit, taking the first on ties."""
    return f"int(array_position({logits}, array_max({logits})) - 1)"


def calibrate(held_out_df: DataFrame, error_cost: float) -> Calibration:
    """Fit the temperature and threshold on rows with ``logits`` and a true class index ``label``.

    A correct prediction gains 1 and an incorrect one costs ``error_cost``. For a perfectly
    calibrated model, the break-even confidence is cost / (1 + cost). The threshold starts there and
    is raised as far as the held-out predictions show a net loss. Low-confidence rows are rare, so
    the loss must be statistically significant; otherwise noise would cause good documents to be
    dropped.
    """
    logits_df = checkpoint(held_out_df.select("logits", "label"), "held_out_logits")
    baseline = Calibration(
        _fit_temperature(logits_df), threshold=error_cost / (1 + error_cost)
    )
    predictions_df = project(
        logits_df,
        edge=f"floor({baseline.confidence('logits')} * {_CONFIDENCE_BINS} + 1) / {_CONFIDENCE_BINS}",
        gain=f"IF({argmax_class('logits')} = label, 1D, {-error_cost}D)",
    )
    bins = aggregate(
        predictions_df, ["edge"], gain="sum(gain)", variance="sum(gain * gain)"
    ).collect()
    bins = sorted(row for row in bins if baseline.threshold < row.edge < 1)
    cumulative_gains = accumulate((row.gain for row in bins), initial=0.0)
    std_errors = map(math.sqrt, accumulate((row.variance for row in bins), initial=0.0))
    gain_upper_bounds = (
        gain + _STANDARD_ERRORS * error
        for gain, error in zip(cumulative_gains, std_errors)
    )
    _, threshold = min(
        zip(gain_upper_bounds, [baseline.threshold, *(row.edge for row in bins)])
    )
    return Calibration(baseline.temperature, threshold)


def _fit_temperature(logits_df: DataFrame) -> float:
    """Return the candidate temperature that minimises cross-entropy.

    As in Platt scaling, labels are smoothed by 1 / (n + 2). Otherwise a model with no held-out
    errors would have its temperature driven towards zero.
    """
    log_normalisers = (
        f"avg(ln({_softmax_denominator('logits', temp)}))" for temp in _TEMPERATURES
    )
    mean_logit = "aggregate(logits, 0D, (total, logit) -> total + logit) / size(logits)"
    stats = aggregate(
        logits_df,
        [],
        n="count(*)",
        log_normalisers=f"array({', '.join(log_normalisers)})",
        true_gap="avg(array_max(logits) - logits[label])",
        mean_gap=f"avg(array_max(logits) - {mean_logit})",
    ).first()
    if stats.n == 0:
        return 1.0
    smoothing = 1 / (stats.n + 2)
    gap = (1 - smoothing) * stats.true_gap + smoothing * stats.mean_gap
    losses = (
        log_norm + gap / temp
        for log_norm, temp in zip(stats.log_normalisers, _TEMPERATURES)
    )
    return min(zip(losses, _TEMPERATURES))[1]


def _softmax_denominator(logits: Sql, temperature: float) -> Sql:
    term = f"exp((logit - top_logit) / {temperature}D)"
    total = f"aggregate({logits}, 0D, (total, logit) -> total + {term})"
    return let("top_logit", f"array_max({logits})", total)
