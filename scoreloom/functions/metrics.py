"""Metric classification and score comparison."""

from scoreloom.functions.sql import Sql, case_when, is_in, matches, quote, string_array
from scoreloom.functions.text import whole_word_pattern

# Patterns for inferring a metric's kind from its name. The first match wins.
KIND_PATTERNS = {
    "pass_rate": r"(?<!\w)pass\s*@?\s*\d",
    "exact_match": whole_word_pattern("em", r"exact~match\w*"),
    "f1": whole_word_pattern("f1"),
    "win_rate": whole_word_pattern("win~rate"),
    "elo": whole_word_pattern("elo"),
    "refusal_rate": whole_word_pattern("refusal~rate", "abstain~rate"),
    "cost": whole_word_pattern("cost", "usd", "dollar", "price"),
    "latency": whole_word_pattern("latency", "elapsed", "wall~time"),
    "throughput": whole_word_pattern("throughput") + r"|tokens?[\s_/]?per[\s_]?sec",
    "rank": whole_word_pattern("rank"),
    "standard_deviation": whole_word_pattern(
        "standard~deviation", "stddev", "variance"
    ),
    "difference": whole_word_pattern("sensitivity", "delta"),
    "ndcg": whole_word_pattern("ndcg", "mrr"),
    "bleu": whole_word_pattern("bleu"),
    "rouge": whole_word_pattern("rouge"),
    "count": whole_word_pattern("attempts", "retries", "tries"),
    "accuracy": whole_word_pattern(
        "accuracy", "acc", "correct", "harmlessness", "recall", "precision"
    ),
}

# Cheap substring prefilter: a name can only match a kind's pattern if it contains one of these.
_KIND_KEYWORDS = {
    "pass_rate": ("pass",),
    "exact_match": ("em", "exact"),
    "f1": ("f1",),
    "win_rate": ("win",),
    "elo": ("elo",),
    "refusal_rate": ("rate",),
    "cost": ("cost", "usd", "dollar", "price"),
    "latency": ("latency", "elapsed", "wall"),
    "throughput": ("throughput", "token"),
    "rank": ("rank",),
    "standard_deviation": ("dev", "variance"),
    "difference": ("sensitivity", "delta"),
    "ndcg": ("ndcg", "mrr"),
    "bleu": ("bleu",),
    "rouge": ("rouge",),
    "count": ("attempts", "tries"),
    "accuracy": ("acc", "rec", "harmlessness"),
}

# Display groups in the order in which they are shown.
GROUP_ORDER = (
    "capability",
    "robustness",
    "efficiency",
    "cost",
    "latency",
    "rank",
    "other",
)

# Metric kinds that map directly to a display group.
GROUP_KINDS = {
    "capability": ("accuracy", "elo", "score", "pass", "f1", "win_rate", "winrate"),
    "cost": ("cost",),
    "latency": ("latency", "throughput", "time"),
    "rank": ("rank",),
    "robustness": ("difference",),
}

# For other kinds, patterns for inferring the group from the metric name. The first match wins.
GROUP_PATTERNS = {
    "cost": whole_word_pattern("cost|usd|dollar|price"),
    "latency": whole_word_pattern(
        r"latency|throughput|elapsed|wall~time|tokens?[\s_/]?(?:per|sec|s)|p\d{2,3}|percentile"
    ),
    "rank": whole_word_pattern("rank"),
    "robustness": whole_word_pattern(
        "sensitivity|delta|stddev|standard~deviation|variance|robustness"
    ),
    "efficiency": whole_word_pattern("attempts|retries|tries"),
    "capability": whole_word_pattern(
        r"accuracy|acc|elo|score|pass@\d+|win~rate|f1|exact~match|em|bleu|rouge|recall|precision",
        "mrr|ndcg|coverage|correct|harmlessness",
    ),
}

# Metric names that mark a slice's score as the summary of its parent benchmark.
SUMMARY_METRICS = ("overall", "aggregate", "total", "all")


def _first_matching_label(
    name: Sql, patterns: dict[str, str], default: Sql = "NULL"
) -> Sql:
    rules = (
        (matches(name, f"(?i){pattern}"), quote(label))
        for label, pattern in patterns.items()
    )
    return case_when(rules, default)


def kind_from_name(name: Sql) -> Sql:
    """Infer a metric's kind from its name; null if no pattern matches."""

    def matches_kind(kind: str) -> Sql:
        has_keyword = " OR ".join(
            f"contains(lower({name}), {quote(keyword)})"
            for keyword in _KIND_KEYWORDS[kind]
        )
        return f"({has_keyword}) AND {matches(name, f'(?i){KIND_PATTERNS[kind]}')}"

    return case_when((matches_kind(kind), quote(kind)) for kind in KIND_PATTERNS)


def display_group(kind: Sql, name: Sql) -> Sql:
    """Derive a metric's display group from its kind, falling back to its name."""
    normalized_kind = f"lower(trim({kind}))"
    kind_rules = (
        (is_in(normalized_kind, kinds), quote(group))
        for group, kinds in GROUP_KINDS.items()
    )
    return case_when(
        kind_rules, otherwise=_first_matching_label(name, GROUP_PATTERNS, "'other'")
    )


def group_order(group: Sql) -> Sql:
    """Return the zero-based sort position of a display group."""
    return f"int(array_position({string_array(GROUP_ORDER)}, {group}) - 1)"


def finite(score: Sql) -> Sql:
    """Return the score, or null if it is NaN or infinite."""
    return f"IF(abs({score}) < double('Infinity'), {score}, NULL)"


def score_sort_key(
    score: Sql = "score", lower_is_better: Sql = "lower_is_better"
) -> Sql:
    """Return a sort key that orders better scores first, regardless of the metric's direction."""
    return f"IF({lower_is_better}, {score} + 0d, 0d - {score})"


def is_scale_anomaly(score: Sql, unit: Sql, minimum: Sql, maximum: Sql) -> Sql:
    """Check whether a score is outside its metric's valid range; never null."""
    is_invalid_proportion = f"{unit} = 'proportion' AND ({score} < 0 OR {score} > 1)"
    return f"coalesce({score} < {minimum} OR {score} > {maximum} OR ({is_invalid_proportion}), false)"


def threshold_basis(unit: Sql, minimum: Sql, maximum: Sql) -> Sql:
    """Choose the basis for the divergence threshold: the metric's unit, its range or a default."""
    return case_when(
        [
            (is_in(unit, ("proportion", "percent")), unit),
            (f"{maximum} > {minimum}", "'range_5pct'"),
        ],
        otherwise="'fallback_default'",
    )


def divergence_threshold(basis: Sql, minimum: Sql, maximum: Sql) -> Sql:
    """Return the maximum spread at which scores are considered consistent: 5% of the scale."""
    return case_when(
        [
            (f"{basis} = 'percent'", "5d"),
            (f"{basis} = 'range_5pct'", f"0.05d * ({maximum} - {minimum})"),
        ],
        otherwise="0.05d",
    )


def is_summary_score(metric: Sql, is_slice: Sql) -> Sql:
    return (
        f"coalesce({is_slice} AND {is_in(f'lower({metric})', SUMMARY_METRICS)}, false)"
    )
