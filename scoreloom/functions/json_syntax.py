"""Validate and truncate JSON text without materializing its keys or values.

Spark's parsers treat input as malformed if it has a key of over 50,000 characters or 1,000 levels
of nesting. The expressions here have neither limit. Their regexes use only possessive quantifiers,
so they run in linear time without growing the stack.
"""

from scoreloom.functions.sql import Sql, let, matches, quote, struct, regex_replace

# Placeholder for the content that ``truncate_json`` removes.
TRUNCATION_MARKER = "(too long or deep for Spark)"

_MAX_NESTING_DEPTH = 900
_MAX_KEY_LENGTH = 20_000
_UNLIMITED = 2**31 - 1

_VALID_STRING_CHARS = r'(?:[^"\\\x00-\x1f]++|\\["\\/bfnrt]|\\u[0-9a-fA-F]{4})*+'
_STRING = r'"(?:[^"\\]++|\\.)*+"'
_SHORT_STRING = rf'"(?:[^"\\]|\\.){{0,{_MAX_KEY_LENGTH}}}+"'
_UP_TO_LONG_KEY = rf'\G((?:[^"]++|{_STRING}(?!\s*+:)|{_SHORT_STRING})*+){_STRING}'
_UP_TO_BRACKET = rf'\G(?:[^"\[\]{{}}]++|{_STRING})*+[\[\]{{}}]'


def from_json_strict(text: Sql, data_type: str, **options: int) -> Sql:
    """Call ``from_json``, accepting only standard JSON but strings and numbers of any length."""
    options |= dict(allowSingleQuotes=False, allowNonNumericNumbers=False)
    options |= dict(maxStringLen=_UNLIMITED, maxNumLen=_UNLIMITED)
    settings = ", ".join(
        f"{quote(name)}, {quote(str(value))}" for name, value in options.items()
    )
    return f"from_json({text}, {quote(data_type)}, map({settings}))"


def is_valid(text: Sql) -> Sql:
    """Check whether text of any size or depth is exactly one JSON value; false for null.

    Only a single JSON value can be skipped by the parser both as a field value and as the contents
    of an array. A trailing sentinel field confirms that the skip succeeded. The skeleton has only
    empty keys, so the input cannot spoof the sentinel.
    """

    def reaches_sentinel(prefix: str, suffix: str) -> Sql:
        wrapped = f"""concat('{{"":{prefix}', skeleton, '{suffix},"reached":true}}')"""
        return f"{from_json_strict(wrapped, 'reached boolean', maxNestingDepth=_UNLIMITED)}.reached"

    def length_without(brackets: str) -> Sql:
        return f"octet_length(translate(skeleton, '{brackets}', ''))"

    # Compare bracket counts first to reject truncated files before the parser tracks any nesting.
    checks = [
        f"{length_without('[{')} = {length_without(']}')}",
        reaches_sentinel("", ""),
        reaches_sentinel("[", "]"),
    ]
    return let("skeleton", _syntax_skeleton(text), f"({' AND '.join(checks)}) IS TRUE")


def starts_with_object(text: Sql) -> Sql:
    return matches(text, r"^\s*+\{")


def truncate_json(valid_object: Sql) -> Sql:
    """Replace overly long keys and deep values in a JSON object with ``TRUNCATION_MARKER``."""
    marker = f'"{TRUNCATION_MARKER}"'
    with_short_keys = regex_replace(valid_object, _UP_TO_LONG_KEY, f"$1{marker}")
    segments = f"regexp_extract_all({with_short_keys}, {quote(_UP_TO_BRACKET)}, 0)"

    def index_segments(is_opening: Sql, text: Sql) -> Sql:
        ends_with_opening = "right(pieces[at], 1) IN ('[', '{')"
        indices = f"filter(sequence(0, size(pieces) - 1), at -> ({ends_with_opening}) = {is_opening})"
        return f"transform({indices}, (at, n) -> {struct('at', text=text)})"

    # Each segment ends in an opening or closing bracket. If n earlier segments are of the same
    # type, the other (at - n) are of the opposite type, giving the depth without a running sum.
    opening = f"""CASE sign(2 * n + 1 - at - {_MAX_NESTING_DEPTH + 1})
        WHEN -1 THEN pieces[at]
        WHEN 0 THEN concat(left(pieces[at], length(pieces[at]) - 1), {quote(marker)})
    END"""
    closing = f"IF(at - 2 * n <= {_MAX_NESTING_DEPTH}, pieces[at], NULL)"
    retained = f"sort_array(concat({index_segments('true', opening)}, {index_segments('false', closing)})).text"
    return let("pieces", segments, f"array_join({retained}, '')")


def has_truncation_marker(text: Sql) -> Sql:
    return f"contains({text}, {quote(TRUNCATION_MARKER)})"


def _syntax_skeleton(text: Sql) -> Sql:
    """Empty all strings and cap digit runs at two digits, without changing JSON validity.

    A string with an illegal character is emptied only up to that character, so it stays invalid.
    """
    return regex_replace(
        text, rf'("){_VALID_STRING_CHARS}("?)|([0-9]{{2}})[0-9]++', "$1$2$3"
    )
