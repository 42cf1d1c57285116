"""Small building blocks for Spark SQL expressions."""

from collections.abc import Iterable

Sql = str


def quote(text: str) -> Sql:
    """Escape and quote text as a SQL string literal."""
    escaped = text.replace("\\", "\\\\").replace("'", "\\'").replace("${", "$\\{")
    return f"'{escaped}'"


def string_array(values: Iterable[str]) -> Sql:
    return f"CAST(array({', '.join(map(quote, values))}) AS array<string>)"


def is_in(value: Sql, choices: Iterable[str]) -> Sql:
    return f"({value} IN ({', '.join(map(quote, choices))}))"


def matches(text: Sql, pattern: str) -> Sql:
    """Check whether the Java regular expression matches anywhere in the text."""
    return f"regexp_like({text}, {quote(pattern)})"


def regex_replace(text: Sql, pattern: str, replacement: str) -> Sql:
    return f"regexp_replace({text}, {quote(pattern)}, {quote(replacement)})"


def case_when(branches: Iterable[tuple[Sql, Sql]], otherwise: Sql = "NULL") -> Sql:
    """Build a CASE expression from (condition, value) pairs. The first match wins."""
    cases = " ".join(f"WHEN {condition} THEN {value}" for condition, value in branches)
    return f"CASE {cases} ELSE {otherwise} END"


def struct(*columns: str, **fields: Sql) -> Sql:
    """Build a struct from columns, which keep their names, followed by named expressions."""
    all_fields = {**{column: column for column in columns}, **fields}
    return f"named_struct({', '.join(f'{quote(name)}, {sql}' for name, sql in all_fields.items())})"


def let(name: str, value: Sql, body: Sql) -> Sql:
    """Evaluate ``value`` once and bind it to ``name`` within ``body``."""
    return f"transform(array({value}), {name} -> {body})[0]"


def null_if_empty(text: Sql) -> Sql:
    return f"nullif({text}, '')"


def coalesce_array(array: Sql) -> Sql:
    return f"coalesce({array}, array())"


def names_where(conditions: dict[str, Sql]) -> Sql:
    """Build an array of the names whose condition is true, preserving input order."""
    parts = (
        f"IF({condition}, array({quote(name)}), array())"
        for name, condition in conditions.items()
    )
    return f"concat({', '.join(parts)})"


def collect_sorted_set(value: Sql) -> Sql:
    """Aggregate function: collect sorted distinct non-null values, deduplicating map-side."""
    return f"sort_array(collect_set({value}))"


def collect_ordered_list(item: Sql, *order: Sql) -> Sql:
    """Aggregate function: collect items in ascending ``order``. Items may contain maps."""
    entry = struct(place=f"struct({', '.join(order)})", item=item)
    comparator = "(a, b) -> IF(a.place < b.place, -1, IF(a.place > b.place, 1, 0))"
    return f"array_sort(collect_list({entry}), {comparator}).item"


def collect_ordered_map(key: Sql, value: Sql) -> Sql:
    """Aggregate function: collect a map sorted by key. Keys must be unique and non-null."""
    return (
        f"map_from_entries({collect_ordered_list(struct(key=key, value=value), key)})"
    )
