"""Derive stems and display titles from benchmark names."""

from scoreloom.functions.sql import (
    Sql,
    case_when,
    is_in,
    let,
    matches,
    quote,
    regex_replace,
)
from scoreloom.functions.text import WHITESPACE_PATTERN, strip

# Suffixes that mark a level, version or prompting variant of a benchmark, in order of precedence.
VARIANT_SUFFIXES = (
    r"-level-\d+",
    r"-l\d+",
    r"-v\d+(?:\.\d+)?",
    r"-(?:diamond|lite|mini|hard|extra|easy|pro)",
    r"-vs-[a-z0-9-]+",
    r"-(?:auto-avg|caption-length)",
    r"-(?:zero-shot|few-shot|cot)",
    r"_\d+shot",
)

# Names that leaderboards use to report aggregate scores as if they were benchmarks.
ROLLUP_NAMES = (
    "mean win rate",
    "mean score",
    "overall",
    "overall score",
    "score",
    "aggregate",
    "aggregate score",
    "mean",
    "total",
    "total score",
    "all",
    "rank",
    "elo",
    "average",
)

# Patterns for a metric name at the end of a label. A space matches any run of whitespace.
METRIC_SUFFIXES = (
    "(?:mean )?(?:score|accuracy|f1|em|loss)",
    r"pass@(?:\d+|k)",
    "standard error",
    "win rate",
    "avg(?: (?:attempts|latency|latency_ms))?",
    "average attempts",
    "mean",
    "rank",
    "elo",
)

_VERSION = r"^v\d+(\.\d+)*\z"
_TRAILING_PUNCTUATION = " \t-_:/"


def is_rollup(benchmark: Sql) -> Sql:
    return is_in(f"lower({benchmark})", ROLLUP_NAMES)


def strip_variant_suffixes(benchmark_id: Sql) -> Sql:
    """Repeatedly strip variant suffixes from an id: 'x-hard-v2' becomes 'x'."""
    replacements = (
        regex_replace("rest", rf"{suffix}\z", "") for suffix in VARIANT_SUFFIXES
    )
    candidates = (
        f"filter(array({', '.join(replacements)}), cut -> cut NOT IN (rest, ''))"
    )
    # Each suffix starts with a separator, so the separator count bounds the number of iterations.
    separators = f"regexp_extract_all({benchmark_id}, '[-_]', 0)"
    return f"aggregate({separators}, {benchmark_id}, (rest, step) -> coalesce(get({candidates}, 0), rest))"


def normalize_stem(name: Sql) -> Sql:
    """Lowercase a name and join its words with single hyphens."""
    return f"btrim({regex_replace(f'lower({name})', f'[-_{WHITESPACE_PATTERN}]+', '-')}, '-')"


def extract_metric_suffix(label: Sql) -> Sql:
    """Return the label's longest metric suffix that is preceded by other text, or null."""
    alternatives = "|".join(METRIC_SUFFIXES).replace(" ", f"{WHITESPACE_PATTERN}+")
    pattern = quote(rf"(?i)(?<={WHITESPACE_PATTERN})(?:{alternatives})\z")
    has_base = f"{strip_suffix(label, 'tail')} <> ''"
    return let(
        "tail", f"regexp_substr({label}, {pattern})", f"IF({has_base}, tail, NULL)"
    )


def strip_suffix(label: Sql, suffix: Sql) -> Sql:
    """Remove a suffix and the whitespace before it from a label."""
    return regex_replace(
        f"left({label}, length({label}) - length({suffix}))",
        rf"{WHITESPACE_PATTERN}+\z",
        "",
    )


def title_tokens(label: Sql) -> Sql:
    """Split a label into the tokens that ``format_display_name`` looks up in the acronym list."""
    return f"split({label}, {quote(f'[-_{WHITESPACE_PATTERN}]')})"


def format_display_name(label: Sql, acronyms: Sql) -> Sql:
    """Format a label for display. Casing is assumed intentional and kept if it has capitals."""
    formatted_token = case_when(
        [
            (f"array_contains({acronyms}, piece)", "upper(piece)"),
            (matches("piece", _VERSION), "piece"),
        ],
        otherwise="concat(upper(left(piece, 1)), substr(piece, 2))",
    )
    formatted_word = (
        f"array_join(transform(split(word, '-'), piece -> {formatted_token}), '-')"
    )
    cleaned_label = strip(f"replace({label}, '_', ' ')")
    words = f"split({cleaned_label}, {quote(f'{WHITESPACE_PATTERN}+')})"
    formatted_label = f"array_join(transform({words}, word -> {formatted_word}), ' ')"
    has_uppercase = matches(label, r"\p{IsUppercase}")
    return f"IF({has_uppercase}, {cleaned_label}, {formatted_label})"


def stem_to_title(stem: Sql, acronyms: Sql) -> Sql:
    """Convert a hyphenated id to a display title: 'web-qa' becomes 'Web QA'."""
    capitalized = "concat(upper(left(piece, 1)), lower(substr(piece, 2)))"
    formatted_token = (
        f"IF(array_contains({acronyms}, piece), upper(piece), {capitalized})"
    )
    return f"array_join(transform(array_remove(split({stem}, '-'), ''), piece -> {formatted_token}), ' ')"


def common_prefix(first: Sql, second: Sql) -> Sql:
    char_matches = (
        f"zip_with(split({first}, ''), split({second}, ''), (a, b) -> a <=> b)"
    )
    return f"left({first}, int(array_position(array_append({char_matches}, false), false)) - 1)"


def prefix_splits_word(name: Sql, prefix: Sql) -> Sql:
    """Check whether a letter or digit follows the prefix in the name."""
    return matches(f"substr({name}, length({prefix}) + 1, 1)", r"[\p{L}\p{N}]")


def prefix_to_title(prefix: Sql, ends_inside_word: Sql) -> Sql:
    """Strip any trailing partial word, initials and punctuation from a common prefix."""

    def strip_punctuation(text: Sql) -> Sql:
        return f"trim(TRAILING {quote(_TRAILING_PUNCTUATION)} FROM {text})"

    without_last_word = regex_replace(
        prefix, rf"(?:^|{WHITESPACE_PATTERN})[^{WHITESPACE_PATTERN}]*\z", ""
    )
    complete_words = strip_punctuation(
        f"IF({ends_inside_word}, {without_last_word}, {prefix})"
    )
    initials_pattern = rf"(?<=[^{WHITESPACE_PATTERN}])(?:{WHITESPACE_PATTERN}+\p{{L}})+{WHITESPACE_PATTERN}*\z"
    return strip_punctuation(regex_replace(complete_words, initials_pattern, ""))
