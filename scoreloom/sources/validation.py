"""Compile the record schema into Spark SQL expressions that return a document's first error.

Validation has two stages. JSON types and unknown keys are checked on the parsed document, because
a cast would silently coerce or drop them. All other rules are checked on the typed record.
"""

from collections.abc import Iterable, Iterator
from typing import NamedTuple

from pyspark.sql.types import ArrayType, MapType, StructField, StructType

from scoreloom.functions import jsons
from scoreloom.functions.sql import Sql, is_in, matches, quote, string_array
from scoreloom.sources.schema import DOCUMENT_SCHEMA, BOOLEAN, DOUBLE, STRING, LONG

_RECORD = StructField("record", DOCUMENT_SCHEMA, False, {"closed": True})

# Regexes for the variant type names that are compatible with each declared type.
_NUMERIC_TYPE_PATTERN = r"BIGINT|DOUBLE|DECIMAL\(\d+,\d+\)"
_TYPE_PATTERNS = {
    STRING: "STRING",
    BOOLEAN: "BOOLEAN",
    DOUBLE: _NUMERIC_TYPE_PATTERN,
    LONG: _NUMERIC_TYPE_PATTERN,
}


def first_validation_error(document: Sql, record: Sql, is_shallow: Sql) -> Sql:
    """Return a JSON object's first validation error, or null. ``record`` is its cast to a struct."""
    # Fast path: a single regex match on the document's inferred schema passes nearly every file.
    # Only the rest fall back to the slower per-field type check, which is authoritative.
    schema_matches = matches(
        f"schema_of_variant({document})", rf"^{_expected_type_pattern(_RECORD)}\z"
    )
    type_error = _type_error(_RECORD, _Place(document, "$", _RECORD.name))
    rule_error = _coalesce_errors(_rule_errors(_RECORD, record, _RECORD.name))
    return f"coalesce(IF({is_shallow} AND {schema_matches}, NULL, {type_error}), {rule_error})"


def _coalesce_errors(errors: Iterable[Sql]) -> Sql:
    return f"coalesce({', '.join([*errors, 'string(NULL)'])})"


def _first_element_error(elements: Sql, element_error: Sql) -> Sql:
    return f"aggregate({elements}, string(NULL), (found, member) -> nvl(found, {element_error}))"


def _error_if(condition: Sql, label: str, message: str) -> Sql:
    return f"IF({condition}, {quote(f'{label} {message}')}, NULL)"


def _element_field(container: ArrayType | MapType) -> StructField:
    is_array = isinstance(container, ArrayType)
    return StructField(
        "member", container.elementType if is_array else container.valueType, False
    )


def _expected_type_pattern(field: StructField) -> str:
    """Build a regex for inferred schemas whose types are all valid. Some valid ones do not match."""
    data_type = field.dataType
    if isinstance(data_type, ArrayType):
        pattern = f"ARRAY<{_expected_type_pattern(_element_field(data_type))}>"
    elif isinstance(data_type, MapType):
        pattern = rf"OBJECT<(?:\w+: {_expected_type_pattern(_element_field(data_type))}(?:, )?)*+>"
    elif isinstance(data_type, StructType):
        field_patterns = [
            f"{child.name}: {_expected_type_pattern(child)}" for child in data_type
        ]
        if not field.metadata.get("closed"):
            scalar_pattern = f"(?:VOID|STRING|BOOLEAN|{_NUMERIC_TYPE_PATTERN})"
            undeclared_key_pattern = rf"(?!(?:{'|'.join(data_type.names)}):)\w+"
            field_patterns.append(
                f"{undeclared_key_pattern}: (?:{scalar_pattern}|ARRAY<{scalar_pattern}>)"
            )
        pattern = f"OBJECT<(?:(?:{'|'.join(field_patterns)})(?:, )?)*+>"
    else:
        pattern = "BIGINT" if data_type == LONG else _TYPE_PATTERNS[data_type]
    return f"(?:{pattern}|VOID)"


class _Place(NamedTuple):
    """The location of a value: its enclosing variant, JSON path and label for error messages."""

    variant: Sql
    path: str
    label: str

    def child(self, name: str) -> "_Place":
        return _Place(self.variant, f"{self.path}.{name}", f"{self.label}.{name}")

    def read(self, data_type: str) -> Sql:
        return jsons.get(self.variant, self.path, data_type)


def _type_error(field: StructField, location: _Place) -> Sql:
    data_type = field.dataType
    if isinstance(data_type, StructType):
        type_matches = jsons.is_object(location.variant, location.path)
        value_errors = [
            _type_error(child, location.child(child.name)) for child in data_type
        ]
        if field.metadata.get("closed"):
            keys = f"map_keys({location.read('map<string,struct<>>')})"
            unknown_key = (
                f"get(array_except({keys}, {string_array(data_type.names)}), 0)"
            )
            value_errors.append(
                f"concat({quote(f'{location.label} has the unknown key ')}, {unknown_key})"
            )
    elif isinstance(data_type, ArrayType | MapType):
        map_values = f"map_values({location.read('map<string,variant>')})"
        elements = (
            location.read("array<variant>")
            if isinstance(data_type, ArrayType)
            else map_values
        )
        type_matches = f"{elements} IS NOT NULL"
        element_location = _Place("member", "$", f"{location.label}[]")
        value_errors = [
            _first_element_error(
                elements, _type_error(_element_field(data_type), element_location)
            )
        ]
    else:
        type_matches = matches(
            jsons.type_at(location.variant, location.path),
            f"^(?:{_TYPE_PATTERNS[data_type]})",
        )
        number = location.read("double")
        non_integer_error = _error_if(
            f"{number} % 1 <> 0", location.label, "is not whole"
        )
        # An integer that overflows 64 bits is null in the typed record, so check its range here.
        range_errors = _range_errors(field, number, location.label)
        value_errors = [non_integer_error, *range_errors] if data_type == LONG else []
    is_present = jsons.is_present(location.variant, location.path)
    mismatch_error = _error_if(is_present, location.label, "has the wrong type")
    return f"IF({type_matches}, {_coalesce_errors(value_errors)}, {mismatch_error})"


def _range_errors(field: StructField, value: Sql, label: str) -> Iterator[Sql]:
    rules = field.metadata
    if "minimum" in rules:
        yield _error_if(
            f"{value} < {rules['minimum']}", label, f"is below {rules['minimum']}"
        )
    if "maximum" in rules:
        yield _error_if(
            f"{value} > {rules['maximum']}", label, f"is above {rules['maximum']}"
        )


def _rule_errors(field: StructField, value: Sql, label: str) -> Iterator[Sql]:
    rules, data_type = field.metadata, field.dataType
    if not field.nullable:
        yield _error_if(f"{value} IS NULL", label, "is missing")
    if "choices" in rules:
        is_invalid_choice = f"NOT {is_in(value, rules['choices'])}"
        yield _error_if(
            is_invalid_choice, label, f"is not one of {', '.join(rules['choices'])}"
        )
    yield from _range_errors(field, value, label)

    if isinstance(data_type, ArrayType | MapType):
        elements = value if isinstance(data_type, ArrayType) else f"map_values({value})"
        element_errors = _rule_errors(_element_field(data_type), "member", f"{label}[]")
        yield _first_element_error(elements, _coalesce_errors(element_errors))
    elif isinstance(data_type, StructType) and data_type.fields:
        if rules.get("kept_as_json"):
            parsed = f"array(from_json({value}, {quote(data_type.simpleString())}))"
            nested_error = _first_element_error(
                parsed, _coalesce_errors(_object_errors(data_type, "member", label))
            )
        else:
            nested_error = _coalesce_errors(_object_errors(data_type, value, label))
        yield f"IF({value} IS NULL, NULL, {nested_error})"


def _object_errors(schema: StructType, value: Sql, label: str) -> Iterator[Sql]:
    for field in schema:
        yield from _rule_errors(field, f"{value}.{field.name}", f"{label}.{field.name}")
        for choice, required_fields in field.metadata.get("needs", {}).items():
            any_missing = " OR ".join(
                f"{value}.{required} IS NULL" for required in required_fields
            )
            message = f"needs {' and '.join(required_fields)} for {field.name} {choice}"
            yield _error_if(
                f"{value}.{field.name} = {quote(choice)} AND ({any_missing})",
                label,
                message,
            )
