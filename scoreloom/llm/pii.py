"""Detect and redact personally identifiable information (PII).

Four strict rules match unambiguous PII: email addresses, IP addresses, card numbers and
international phone numbers. High-recall generators produce further candidates, which boosted trees
score on format and context, and which are filtered by a calibrated threshold for each kind.
Detection is a single projection of Spark SQL expressions, with no shuffle and no Python UDFs.
"""

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame, SparkSession

from scoreloom.functions.sql import Sql, case_when, matches, quote, struct
from scoreloom.llm.boosting import BoostedTrees, fit_platt_scaling, sigmoid
from scoreloom.llm.frames import literal_table, unnest_input_columns, nest_input_columns
from scoreloom.llm.pii_candidates import (
    GENERATED_KINDS,
    candidates,
    find_candidate_spans,
)
from scoreloom.llm.pii_examples import generate_synthetic_examples
from scoreloom.llm.spans import replace_spans, with_max_preceding_end
from scoreloom.operators.relational import extend, project

_TEXT = "make_valid_utf8(coalesce(string(text), ''))"
_CALIBRATION_FOLDS = 4
_UNREACHABLE_THRESHOLD = 2.0

# Minimum intersection over union with a ground-truth span of the same kind for a positive label.
_MIN_OVERLAP = 0.8


@dataclass(frozen=True)
class TrainingConfig:
    """Training hyperparameters.

    ``max_candidates`` caps the sample collected to the driver. A quarter of the sample is held out
    for calibration.
    """

    max_candidates: int = 50_000
    n_trees: int = 40
    depth: int = 4
    learning_rate: float = 0.4
    min_precision: float = 0.97


@dataclass(frozen=True)
class PiiModel:
    """Boosted trees with Platt scaling coefficients and a probability threshold for each kind."""

    trees: BoostedTrees
    slope: float
    intercept: float
    thresholds: dict[str, float]

    def probability(self, features: Sql) -> Sql:
        logit = f"{self.slope}D * {self.trees.margin_sql(features)} + {self.intercept}D"
        return f"1 / (1 + exp(-({logit})))"

    def threshold(self, kind: Sql) -> Sql:
        thresholds = self.thresholds.items()
        return case_when(
            (f"{kind} = {quote(name)}", f"{value}D") for name, value in thresholds
        )


def example_table(spark: SparkSession, seed: int = 0) -> DataFrame:
    """Return the built-in synthetic training examples as a DataFrame."""
    schema = "text: string, spans: array<struct<kind: string, start: int, end: int>>"
    return literal_table(spark, generate_synthetic_examples(seed=seed), schema)


def train_pii_model(
    examples: DataFrame, config: TrainingConfig = TrainingConfig()
) -> PiiModel:
    """Train on ``text`` and its labelled ``spans`` (kind, start, end), as in ``example_table``.

    A kind is disabled if no threshold reaches ``min_precision`` on the held-out candidates, so a
    model trained on empty input applies only the rules.
    """
    texts = project(examples, "spans", content=_TEXT)
    exploded = project(texts, "*", c=f"explode({candidates('content', 'true')})")
    intersection = "least(s.end, c.end) - greatest(s.start, c.start)"
    union = "greatest(s.end, c.end) - least(s.start, c.start)"
    is_match = f"s.kind = c.kind AND {intersection} >= {_MIN_OVERLAP} * ({union})"
    labelled = project(
        exploded,
        "c.kind",
        "c.features",
        label=f"exists(spans, s -> {is_match}) IS TRUE",
        is_held_out=f"pmod(xxhash64(content), {_CALIBRATION_FOLDS}) = 0",
        draw="xxhash64(content, c.kind, c.start)",
    )
    sample = labelled.orderBy("draw").take(config.max_candidates)
    if not sample:
        return PiiModel(
            BoostedTrees((0.0,)),
            1.0,
            0.0,
            dict.fromkeys(GENERATED_KINDS, _UNREACHABLE_THRESHOLD),
        )
    kinds, features, labels, held_out, _ = map(np.array, zip(*sample))

    hyperparams = (config.n_trees, config.depth, config.learning_rate)
    trees = BoostedTrees.fit(features[~held_out], labels[~held_out], *hyperparams)
    kinds, margins, labels = (
        kinds[held_out],
        trees.margins(features[held_out]),
        labels[held_out],
    )
    slope, intercept = fit_platt_scaling(margins, labels)
    probabilities = sigmoid(slope * margins + intercept)
    thresholds = {
        kind: _select_threshold(
            probabilities[kinds == kind], labels[kinds == kind], config.min_precision
        )
        for kind in GENERATED_KINDS
    }
    return PiiModel(trees, slope, intercept, thresholds)


def _select_threshold(
    probabilities: np.ndarray, labels: np.ndarray, min_precision: float
) -> float:
    """Return the lowest threshold, starting from 0.5, that achieves ``min_precision``."""
    for threshold in np.arange(50, 100) / 100:
        selected = labels[probabilities >= threshold]
        if len(selected) and selected.mean() >= min_precision:
            return float(threshold)
    return _UNREACHABLE_THRESHOLD


def find_personal_data(docs: DataFrame, model: PiiModel) -> DataFrame:
    """Add ``pii_spans``, sorted by start, and ``redacted``, the text with spans masked as '[KIND]'.

    Each span has ``kind``, ``start`` and ``end`` (in code points), ``probability`` and ``by_rule``.
    Rule matches are always kept. A selected candidate is dropped if another span contains it. For
    candidates with identical bounds, the higher probability wins, with ties broken by kind. Spans
    may still overlap.

    Texts are searched in full, regardless of length. Null text is treated as empty, yielding no
    spans and an empty ``redacted``. Rows are processed independently, so duplicate rows get the
    same spans and empty input produces empty output.
    """
    df = extend(
        nest_input_columns(docs, content=_TEXT), has_digit=matches("content", "[0-9]")
    )
    df = extend(df, pii_spans=_selected_spans(model))
    placeholder = "concat('[', upper(span.kind), ']')"
    df = extend(df, redacted=replace_spans("content", "pii_spans", placeholder))
    return unnest_input_columns(df, "pii_spans", "redacted")


def _selected_spans(model: PiiModel) -> Sql:
    def build_spans(detections: Sql, probability: Sql, by_rule: Sql) -> Sql:
        base_fields = dict(kind="s.kind", start="s.start", end="s.end")
        span = struct(**base_fields, probability=probability, by_rule=by_rule)
        return f"transform({detections}, s -> {span})"

    rule_spans = build_spans(find_candidate_spans("content", "has_digit"), "1D", "true")
    scored_spans = build_spans(
        candidates("content", "has_digit"), model.probability("s.features"), "false"
    )
    selected = (
        f"filter({scored_spans}, s -> s.probability >= {model.threshold('s.kind')})"
    )
    # In this sort order, a span is contained in another iff an earlier span ends at or after its end.
    sort_key = "s -> struct(s.start, -s.end, NOT s.by_rule, -s.probability, s AS span)"
    sorted_spans = (
        f"sort_array(transform(concat({rule_spans}, {selected}), {sort_key})).span"
    )
    return f"filter({with_max_preceding_end(sorted_spans)}, e -> e.span.by_rule OR e.span.end > e.reach).span"
