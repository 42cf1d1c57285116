"""Normalize names and extract raw names from records."""

from scoreloom.functions.sql import Sql, null_if_empty, quote, regex_replace

# Unicode whitespace, as characters and as a pattern. U+3000 is the highest whitespace code point.
WHITESPACE_CHARS = "".join(filter(str.isspace, map(chr, range(0x3001))))
WHITESPACE_PATTERN = r"\p{IsWhite_Space}"


def strip(text: Sql) -> Sql:
    """Strip leading and trailing Unicode whitespace."""
    return f"btrim({text}, {quote(WHITESPACE_CHARS)})"


def normalize_name(name: Sql) -> Sql:
    """Convert a name to lowercase alphanumerics joined by '_': 'Pass @1' becomes 'pass_1'."""
    return f"btrim({regex_replace(f'lower({name})', '[^a-z0-9]+', '_')}, '_')"


def slugify(name: Sql) -> Sql:
    """Convert a name to lowercase alphanumerics and hyphens. Repeated hyphens are not collapsed."""
    hyphenated = f"replace(lower({name}), '_', '-')"
    return f"btrim({regex_replace(hyphenated, '[^a-z0-9-]+', '-')}, '-')"


def collapse_whitespace(text: Sql) -> Sql:
    """Collapse each run of ASCII whitespace to a single space and trim the result."""
    collapsed = regex_replace(text, r"\s+", " ")
    return f"trim({collapsed})"


def organisation_key(name: Sql) -> Sql:
    """Return the normalized key for matching organisation names, or null for a blank name."""
    return null_if_empty(collapse_whitespace(f"lower({name})"))


def whole_word_pattern(*terms: str) -> str:
    """Build a regex matching any term as a whole ASCII word; '~' is an optional space or '_'."""
    alternatives = "|".join(terms).replace("~", r"[\s_]?")
    return rf"(?<!\w)(?:{alternatives})(?!\w)"


def raw_benchmark(evaluation_name: Sql) -> Sql:
    return f"trim({evaluation_name})"


def raw_metric(description: Sql, metric_name: Sql, evaluation_name: Sql) -> Sql:
    """Extract the raw metric name from a result: 'Accuracy on X' becomes 'Accuracy'."""
    label = f"coalesce({description}, {metric_name}, {evaluation_name})"
    return f"trim(substring_index({label}, ' on ', 1))"


def raw_harness(name: Sql, version: Sql) -> Sql:
    """Return the harness name followed by its version, if known; null if both are missing."""
    known_version = f"IF(lower(trim({version})) IN ('', 'unknown'), NULL, {version})"
    return null_if_empty(f"trim(concat_ws(' ', {name}, {known_version}))")
