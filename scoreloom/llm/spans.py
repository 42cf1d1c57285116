"""Spark SQL expressions for text spans. Offsets are in code points, and ends are exclusive.

A text can have a very large number of spans, so these expressions avoid quadratic time in the span
count and never rescan the text for each span.
"""

from scoreloom.functions.sql import Sql, let, matches, quote, struct

_CONTEXT_BEFORE = 48
_CONTEXT_AFTER = 16
_LIST_SEPARATOR = r"^[\s,;/|&]*+(?:(?:and|or|und|oder|et|ou|y|o)\s++)?\z"


def find_matches_with_context(text: Sql, pattern: str) -> Sql:
    """Find the leftmost non-overlapping matches, with their offsets, values and surrounding text.

    For consecutive matches joined by list separators, ``before_list`` is the text preceding the
    first one. The pattern must not match the empty string.
    """
    # Matches are non-empty, so N neighboring matches always cover N characters of context.
    preceding = f"slice(tails, greatest(i - {_CONTEXT_BEFORE}, 0) + 1, least(i, {_CONTEXT_BEFORE}))"
    following = f"slice(heads, i + 2, {_CONTEXT_AFTER})"
    match = struct(
        start="ends[i] - length(value)",
        end="ends[i]",
        value="value",
        before=f"right(array_join({preceding}, '') || introductions[i], {_CONTEXT_BEFORE})",
        before_list="introductions[leaders[i]]",
        after=f"left(gaps[i + 1] || array_join({following}, ''), {_CONTEXT_AFTER})",
    )

    def map_matches(expr: Sql) -> Sql:
        return f"transform(found, (value, i) -> {expr})"

    list_start_index = f"IF({matches('gaps[i]', _LIST_SEPARATOR)}, 0, i)"
    bindings = dict(
        ends=_cumulative_aggregate(
            map_matches("length(gaps[i]) + length(value)"), "{} + {}"
        ),
        leaders=_cumulative_aggregate(
            map_matches(list_start_index), "greatest({}, {})"
        ),
        heads=map_matches(f"left(value || gaps[i + 1], {_CONTEXT_AFTER})"),
        tails=map_matches(f"right(introductions[i] || value, {_CONTEXT_BEFORE})"),
        introductions=map_matches(f"right(gaps[i], {_CONTEXT_BEFORE})"),
        gaps=f"split({text}, {quote(pattern)}, -1)",
    )
    result = map_matches(match)
    for name, values in bindings.items():
        result = let(name, values, result)
    matched_values = f"regexp_extract_all({text}, {quote(pattern)}, 0)"
    return let("found", matched_values, f"IF(size(found) = 0, array(), {result})")


def with_max_preceding_end(spans: Sql) -> Sql:
    """Pair each ``span`` with ``reach``, the maximum preceding end. Spans must be sorted by start."""
    entry = struct(span="span", reach="IF(i = 0, 0, furthest[i - 1])")
    running_max_end = _cumulative_aggregate("ordered.end", "greatest({}, {})")
    entries = let(
        "furthest", running_max_end, f"transform(ordered, (span, i) -> {entry})"
    )
    return let("ordered", spans, entries)


def replace_spans(text: Sql, spans: Sql, label: Sql) -> Sql:
    """Replace each span with ``label``, an expression over ``span``. Spans must be sorted by start.

    Overlapping spans are merged and take the label of the first.
    """

    def slice_text(start: Sql, end: Sql) -> Sql:
        # UTF-32 gives constant-time indexing. Prepending a BOM preserves a leading U+FEFF.
        byte_slice = f"substring(wide, 4 * {start} + 1, 4 * ({end} - {start}))"
        return f"decode(concat(X'0000FEFF', {byte_slice}), 'UTF-32')"

    gap_and_label = f"concat({slice_text('e.reach', 'e.span.start')}, {let('span', 'e.span', label)})"
    parts = f"transform({with_max_preceding_end(spans)}, e -> IF(e.span.start < e.reach, '', {gap_and_label}))"
    suffix = slice_text(f"array_max({spans}.end)", f"length({text})")
    replaced = let(
        "wide",
        f"encode({text}, 'UTF-32')",
        f"concat(array_join({parts}, ''), {suffix})",
    )
    return f"IF(size({spans}) = 0, {text}, {replaced})"


def _cumulative_aggregate(values: Sql, combine: str) -> Sql:
    """Compute the running sum or maximum of an array of non-negative integers.

    Appending to an array copies it, so the values are split into blocks of about sqrt(n) and
    scanned first within each block, then across blocks.
    """

    def prefix_scan(terms: Sql) -> Sql:
        step = (
            f"array_append(so_far, {combine.format('element_at(so_far, -1)', 'term')})"
        )
        return f"aggregate({terms}, array(0), (so_far, term) -> {step})"

    block_size = "int(sqrt(size(terms)) + 1)"
    block_scan = prefix_scan(f"slice(terms, first + 1, {block_size})")
    block_scans = (
        f"transform(sequence(0, size(terms), {block_size}), first -> {block_scan})"
    )
    carries = prefix_scan("transform(stretches, stretch -> element_at(stretch, -1))")
    with_carry = f"transform(slice(stretch, 2, {block_size}), own -> {combine.format('carries[n]', 'own')})"
    totals = let(
        "carries",
        carries,
        f"flatten(transform(stretches, (stretch, n) -> {with_carry}))",
    )
    return let("terms", values, let("stretches", block_scans, totals))
