"""URL filtering with allow/block rules and a character-level classifier as the fallback.

One character-level Markov model is trained on allowed URLs and another on blocked URLs. Their
per-character log-likelihood ratio is calibrated on held-out URLs to give the probability that a
URL should be blocked. Classifying a DataFrame takes a single pass with no shuffle.
"""

import string
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from scoreloom.functions.sql import Sql, case_when, is_in, quote, struct
from scoreloom.llm.arrays import value_lengths, with_mapped_column
from scoreloom.llm.boosting import sigmoid
from scoreloom.llm.frames import checkpoint, unnest_input_columns, nest_input_columns
from scoreloom.llm.markov import MarkovModel, MarkovConfig, train_markov_model
from scoreloom.operators.relational import aggregate, evaluate_once, extend, project

ALLOW, BLOCK = "allow", "block"

_URL_EXPR = "coalesce(string(url), '')"
_HOST_AND_PATH_PATTERN = "://([^/?#]*+)([^?#]*+)"

_CALIBRATION_FOLDS = 5
_BINS_PER_NAT = 512
_L2_PENALTY = 1e-3
_NEWTON_STEPS = 50


@dataclass(frozen=True)
class UrlRule:
    """An allow or block rule for a host and its subdomains, limited to the prefix ``path``."""

    verdict: str
    host: str
    path: str = ""

    def __post_init__(self):
        if self.verdict not in (ALLOW, BLOCK):
            raise ValueError(f"a rule's verdict is {ALLOW!r} or {BLOCK!r}")

    @property
    def name(self) -> str:
        return self.host + self.path

    def fits(self, host: Sql, path: Sql) -> Sql:
        host_suffix = _ascii_lower(quote(f".{self.host}"))
        return f"endswith('.' || {host}, {host_suffix}) AND startswith({path}, {quote(self.path)})"


@dataclass(frozen=True)
class TrainingConfig:
    """Training settings. ``error_cost`` is the cost of a false block relative to a false allow."""

    orders: MarkovConfig = MarkovConfig()
    error_cost: float = 4.0


@dataclass(frozen=True)
class UrlModel:
    """Two Markov models, their Platt scaling coefficients and the block probability threshold."""

    accepted: MarkovModel
    rejected: MarkovModel
    slope: float = 0.0
    intercept: float = 0.0
    threshold: float = 1.0

    def log_ratios(self, urls: pa.BinaryArray) -> pa.Array:
        difference = self.rejected.log_likelihoods(
            urls
        ) - self.accepted.log_likelihoods(urls)
        return pa.array(difference / (value_lengths(urls) + 1))


def apply_rules(pages: DataFrame, rules: Sequence[UrlRule]) -> DataFrame:
    """Add the ``host`` and ``path`` of each ``url``, the matching ``rule`` and its ``verdict``.

    The host follows the first '://' and is ASCII-lowercased; the path ends before '?' or '#'. Both
    are empty if the URL is null or has no '://'. The longest matching rule takes precedence, with
    ties broken by the longer host and then in favour of blocking. If no rule matches, ``rule`` and
    ``verdict`` are null.
    """
    return unnest_input_columns(
        _with_matching_rule(pages, rules), "host", "path", "rule", "verdict"
    )


def train_url_model(
    examples: DataFrame, config: TrainingConfig = TrainingConfig()
) -> UrlModel:
    """Train on each ``url`` whose ``verdict`` is 'allow' or 'block', e.g. from ``apply_rules``.

    Examples are deduplicated but not sampled, and null or empty URLs are dropped. One in five URLs
    is held out for calibration. If either class is missing from the training or calibration split,
    the returned model blocks nothing.
    """
    labelled = project(examples, "verdict", content=f"binary({_URL_EXPR})")
    labelled = labelled.where(
        f"{is_in('verdict', (ALLOW, BLOCK))} AND length(content) > 0"
    )
    is_held_out = f"pmod(xxhash64(content), {_CALIBRATION_FOLDS}) = 0"
    urls = checkpoint(
        extend(labelled.distinct(), is_held_out=is_held_out), "labelled_urls"
    )
    models = [
        train_markov_model(
            urls.where(f"NOT is_held_out AND verdict = {quote(verdict)}"), config.orders
        )
        for verdict in (ALLOW, BLOCK)
    ]
    if urls.select("verdict", "is_held_out").distinct().count() < 4:
        return UrlModel(*models)
    coefficients = _fit_platt_scaling(
        _with_log_ratio(urls.where("is_held_out"), UrlModel(*models))
    )
    return UrlModel(*models, *coefficients, config.error_cost / (1 + config.error_cost))


def classify_urls(
    pages: DataFrame, rules: Sequence[UrlRule], model: UrlModel
) -> DataFrame:
    """Apply rules as in ``apply_rules``, falling back to the model's ``verdict`` if none matches.

    Also adds the per-character ``log_ratio`` and the ``block_probability``, both computed on the
    full URL without truncation. The model allows URLs exactly at the threshold. It also allows null
    or empty URLs, which have no characters to score and get null in both columns. Rows are scored
    independently, so duplicates get the same verdict and empty input gives empty output.
    """
    scored_df = _with_log_ratio(
        extend(_with_matching_rule(pages, rules), content="binary(address)"), model
    )
    scored_df = extend(scored_df, log_ratio="IF(address = '', NULL, log_ratio)")
    log_odds = f"{model.slope}D * log_ratio + {model.intercept}D"
    scored_df = extend(scored_df, block_probability=f"1 / (1 + exp(-({log_odds})))")
    model_verdict = (
        f"IF(block_probability > {model.threshold}D, {quote(BLOCK)}, {quote(ALLOW)})"
    )
    classified_df = extend(scored_df, verdict=f"coalesce(verdict, {model_verdict})")
    return unnest_input_columns(
        classified_df,
        "host",
        "path",
        "rule",
        "verdict",
        "log_ratio",
        "block_probability",
    )


def _ascii_lower(text: Sql) -> Sql:
    return f"translate({text}, '{string.ascii_uppercase}', '{string.ascii_lowercase}')"


def _with_matching_rule(pages: DataFrame, rules: Sequence[UrlRule]) -> DataFrame:
    host, path = (
        f"regexp_extract(address, {quote(_HOST_AND_PATH_PATTERN)}, {group})"
        for group in (1, 2)
    )
    parsed_df = extend(
        nest_input_columns(pages, address=_URL_EXPR), host=_ascii_lower(host), path=path
    )
    sorted_rules = sorted(
        rules, key=lambda r: (-len(r.name), -len(r.host), r.verdict != BLOCK)
    )
    cases = [
        (
            rule.fits("host", "path"),
            struct(rule=quote(rule.name), verdict=quote(rule.verdict)),
        )
        for rule in sorted_rules
    ]
    no_match = struct(rule="string(NULL)", verdict="string(NULL)")
    matched_df = evaluate_once(
        parsed_df, "winner", case_when(cases, no_match) if cases else no_match
    )
    return matched_df.select("input", "address", "host", "path", "winner.*")


def _with_log_ratio(df: DataFrame, model: UrlModel) -> DataFrame:
    return with_mapped_column(df, "log_ratio", "content", model.log_ratios, "double")


def _fit_platt_scaling(held_out: DataFrame) -> tuple[float, float]:
    """Fit Platt scaling on a histogram of log ratios and return the slope and intercept.

    Smoothing in the Markov models bounds the ratios, and therefore the number of bins collected.
    """
    binned = extend(
        held_out, ratio=f"round(log_ratio * {_BINS_PER_NAT}) / {_BINS_PER_NAT}"
    )
    bins = aggregate(
        binned, ["ratio"], n="count(*)", blocked=f"count_if(verdict = {quote(BLOCK)})"
    )
    ratios, counts, blocked = np.array(sorted(bins.collect())).T
    allowed = counts - blocked
    # Label smoothing keeps the coefficients finite even if the classes are perfectly separable.
    targets = blocked * (blocked.sum() + 1) / (blocked.sum() + 2) + allowed / (
        allowed.sum() + 2
    )
    features = np.column_stack([ratios, np.ones(len(ratios))])

    def loss(weights: np.ndarray) -> float:
        log_odds = features @ weights
        return (
            counts @ np.logaddexp(0, log_odds)
            - targets @ log_odds
            + _L2_PENALTY * weights @ weights / 2
        )

    weights = np.zeros(2)
    for _ in range(_NEWTON_STEPS):
        probs = sigmoid(features @ weights)
        hessian = features.T * (
            counts * probs * (1 - probs)
        ) @ features + _L2_PENALTY * np.eye(2)
        step = np.linalg.solve(
            hessian, features.T @ (targets - counts * probs) - _L2_PENALTY * weights
        )
        weights = min(
            (weights + step / 2**halvings for halvings in range(10)), key=loss
        )
    return float(weights[0]), float(weights[1])
