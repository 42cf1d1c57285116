"""Parse untrusted JSON using Spark's VARIANT type, which preserves each value's JSON type."""

from scoreloom.functions.json_syntax import (
    truncate_json,
    is_valid,
    starts_with_object,
    from_json_strict,
)
from scoreloom.functions.sql import Sql, case_when, let, coalesce_array, quote, struct

# Input of up to this many bytes cannot hit any of Spark's parser limits.
_ALWAYS_PARSABLE_BYTES = 1000
_MAX_VARIANT_BYTES = 128 << 20
# Inferring the schema of a value nested hundreds of levels deep overflows the executor's stack.
_MAX_SCHEMA_DEPTH = 64

OVERSIZE_MESSAGE = (
    "has over 128 MB, 900 levels of nesting or a key of over 50,000 characters"
)


def parse(text: Sql) -> Sql:
    """Parse text as a variant, returning null unless it is exactly one JSON value."""
    checksum_matches = f"{get('sealed', '$[1]', 'string')} = {_checksum(text)}"
    return let(
        "sealed",
        parse_valid(_wrap_with_checksum(text)),
        f"IF({checksum_matches}, {get('sealed', '$[0]')}, NULL)",
    )


def parse_valid(text: Sql) -> Sql:
    """Parse the first JSON value in the text as a variant.

    Falls back to the slower ``from_json`` because ``try_parse_json`` fails on strings of 20 million
    characters.
    """
    fallback = from_json_strict(f"concat('[', {text}, ']')", "array<variant>")
    is_long = f"octet_length({text}) > {_ALWAYS_PARSABLE_BYTES}"
    return f"coalesce(try_parse_json({text}), IF({is_long}, get({fallback}, 0), NULL))"


def parse_document(content: Sql) -> Sql:
    """Parse JSON into a struct of ``document`` (as returned by ``parse``) and ``is_abridged``.

    The flag marks valid JSON that is deeply nested or does not fit in a variant. ``document`` then
    holds a fallback: the output of ``truncate_json`` for an object, or JSON null for anything else.
    Do not infer the schema of the whole fallback document. Only objects that exceed the byte limit
    have no fallback.
    """
    within_size_limit = f"octet_length({content}) <= {_MAX_VARIANT_BYTES}"
    fallback_json = f"IF({starts_with_object(content)}, IF({within_size_limit}, {truncate_json(content)}, NULL), 'null')"
    truncated_result = struct(
        document=let("stand_in", fallback_json, parse("stand_in")), is_abridged="true"
    )
    full_result = struct(document="whole", is_abridged="false")
    result = (
        f"IF(whole IS NULL AND {is_valid(content)}, {truncated_result}, {full_result})"
    )
    parsed = from_json_strict(
        _wrap_with_checksum(content),
        "array<variant>",
        maxNestingDepth=_MAX_SCHEMA_DEPTH,
    )
    checksum_matches = f"{get('get(sealed, 1)', '$', 'string')} = {_checksum(content)}"
    return let(
        "whole",
        let("sealed", parsed, f"IF({checksum_matches}, sealed[0], NULL)"),
        result,
    )


def parse_object_entries(content: Sql) -> Sql:
    """Parse a JSON object of any size into ``texts``, ``are_objects`` and ``is_abridged``.

    ``texts`` preserves the raw text of each value, but a string containing JSON looks the same as
    an object; ``are_objects`` distinguishes them. Both arrays are null unless the content is
    exactly one object.
    """

    def build_result(texts: Sql, source: Sql, is_truncated: bool) -> Sql:
        object_flags = f"transform({_parse_entries(source, 'variant')}, entry -> {is_object('entry.value')})"
        return struct(
            texts=texts, are_objects=object_flags, is_abridged=str(is_truncated)
        )

    fallback_struct = build_result(
        _parse_entries("stand_in", "string"), "stand_in", True
    )
    truncated_result = let("stand_in", truncate_json(content), fallback_struct)
    exceeds_limits = (
        f"whole IS NULL AND {starts_with_object(content)} AND {is_valid(content)}"
    )
    result = f"IF({exceeds_limits}, {truncated_result}, {build_result('whole', content, False)})"
    return let("whole", _parse_entries(content, "string"), result)


def raise_oversize_error(name: Sql) -> Sql:
    """Fail the job on valid input that exceeds Spark's limits, rather than silently drop it."""
    return f"raise_error(concat({name}, {quote(f' is valid, but {OVERSIZE_MESSAGE}')}))"


def _parse_entries(text: Sql, value_type: str) -> Sql:
    checksum = _checksum(text)
    wrapped = f"""concat('[', {text}, ',{{"', {checksum}, '":null}}]')"""
    objects = from_json_strict(wrapped, f"array<map<string,{value_type}>>")
    checksum_matches = f"map_keys(get(objects, 1)) = array({checksum})"
    return let(
        "objects", objects, f"IF({checksum_matches}, map_entries(objects[0]), NULL)"
    )


def _checksum(text: Sql) -> Sql:
    return f"string(xxhash64({text}))"


def _wrap_with_checksum(text: Sql) -> Sql:
    """Wrap the text in a JSON array, followed by its checksum.

    Spark's parsers stop after the first value and ignore trailing content. If the checksum is not
    the second element of the parsed array, the text was not exactly one value.
    """
    return f"concat('[', {text}, ',', {_checksum(text)}, ']')"


def get(value: Sql, path: str, data_type: str = "variant") -> Sql:
    """Extract the value at a path as the given type; null if it is missing or cannot be cast."""
    return f"try_variant_get({value}, {quote(path)}, {quote(data_type)})"


def type_at(value: Sql, path: str) -> Sql:
    """Return the type name at a path: VOID for a JSON null, or null if the path is missing."""
    is_array = f"{array_at(value, path, 'boolean')} IS NOT NULL"
    container_cases = [(is_object(value, path), "'OBJECT'"), (is_array, "'ARRAY'")]
    return case_when(
        container_cases, otherwise=f"schema_of_variant({get(value, path)})"
    )


def is_object(value: Sql, path: str = "$") -> Sql:
    return f"({get(value, path, 'struct<>')} IS NOT NULL)"


def is_present(value: Sql, path: str) -> Sql:
    """Check whether the path exists and its value is not JSON null."""
    return f"coalesce(to_json({get(value, path)}) <> 'null', false)"


def array_at(value: Sql, path: str = "$", element_type: str = "variant") -> Sql:
    """Extract the array at a path, or null if the value is not an array."""
    return get(value, path, f"array<{element_type}>")


def filter_strings(items: Sql) -> Sql:
    """Keep only the JSON strings in an array of variants; null input gives an empty array."""
    strings = f"filter({items}, item -> {type_at('item', '$')} = 'STRING')"
    return coalesce_array(f"CAST({strings} AS array<string>)")


def parse_string_array(text: Sql) -> Sql:
    """Parse a JSON array and return its string elements; other input gives an empty array."""
    return filter_strings(array_at(parse(text)))


def to_text(value: Sql) -> Sql:
    """Serialize a struct, array or map to JSON, keeping null fields. Null input stays null."""
    return f"to_json({value}, map('ignoreNullFields', 'false'))"


def to_json_text(value: Sql) -> Sql:
    """Serialize a value of any type to JSON. Null input becomes the string 'null'."""
    return f"regexp_extract({to_text(f'array({value})')}, '(?s)^.(.*).$', 1)"
