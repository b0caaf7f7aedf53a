"""Strict, lossless JSON parsing built on `from_json`.

On its own, `from_json` ignores trailing content, round-trips floats through a double and cannot
distinguish the string "7" from the number 7. Three rewrites of the input work around this:

* The input is wrapped in an envelope: a two-element array that ends with a sentinel containing a
  random marker. The sentinel parses in second position only if the input is exactly one valid value.
* Numbers with a fraction or an exponent are masked as strings prefixed with that marker.
* A space is inserted after every double quote. This preserves the structure but marks every
  string, and no other type, with a leading space.

Member values are returned as text: strings unquoted, JSON null as null and the rest as JSON.
"""

from collections.abc import Callable, Mapping
from uuid import uuid4

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    DataType,
    MapType,
    StringType,
    StructField,
    StructType,
)

from footfall.functions.columns import ColumnOrName, as_column, let, unpack
from footfall.schemas import text_fields

_TEXT = StringType()
MEMBER_MAP = MapType(_TEXT, _TEXT)

# Randomly generated per process; never appears in the output.
_MARKER = uuid4().hex
_END_SENTINEL = f'{{"{_MARKER}":""}}'
_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "corrupt",
}
_STRING = r'"(?:[^"\\]++|\\.)*+"'
_NUMBER = r"-?(?:0|[1-9]\d*+)(?:\.\d++)?(?:[eE][+-]?\d++)?"
_UP_TO_FLOAT = (
    rf'\G((?:{_STRING}|[^"\d-]++|-?\d++(?![.eE]))*+)({_NUMBER})(?=\s*+[,\]}}])'
)


def _mask_floats(text: ColumnOrName) -> Column:
    return F.regexp_replace(text, _UP_TO_FLOAT, f'$1"{_MARKER}$2"')


def _unmask_floats(value: Column, value_type: DataType = _TEXT) -> Column:
    """Undo `_mask_floats` in a parsed string, or in each value of an array or map."""
    if isinstance(value_type, ArrayType):
        return F.transform(value, lambda element: _unmask_floats(element))
    if isinstance(value_type, MapType):
        return F.transform_values(value, lambda _, member: _unmask_floats(member))
    unmasked = F.regexp_replace(value, f'^{_MARKER}|"{_MARKER}([^"]*)"', "$1")
    return F.when(value.contains(_MARKER), unmasked).otherwise(value)


def _parse_envelope(text: ColumnOrName, value_type: DataType) -> Column:
    schema = StructType(
        [StructField(_MARKER, ArrayType(value_type)), StructField("corrupt", _TEXT)]
    )
    wrapped = F.concat(F.lit(f'{{"{_MARKER}":['), text, F.lit(f",{_END_SENTINEL}]}}"))
    return F.from_json(wrapped, schema, _STRICT_JSON_OPTIONS)


def _unwrap_envelope(
    envelope: Column,
    extract: Callable[[Column], Column],
    is_sentinel: Callable[[Column], Column] = lambda last: F.isnotnull(last[_MARKER]),
) -> Column:
    values = envelope[_MARKER]
    is_valid = (
        F.isnull(envelope["corrupt"])
        & (F.size(values) == 2)
        & is_sentinel(F.get(values, 1))
    )
    return F.when(is_valid, extract(F.get(values, 0)))


def parse_members(text: ColumnOrName) -> Column:
    """Parse top-level members into a map, keeping duplicate keys; null if not a valid object."""
    envelope = _parse_envelope(_mask_floats(text), MEMBER_MAP)
    return _unmask_floats(
        let(envelope, lambda parsed: _unwrap_envelope(parsed, as_column)), MEMBER_MAP
    )


def parse_members_at(text: ColumnOrName, key: str) -> Column:
    """Like `parse_members`, for the object under a top-level key. Assumes well-formed JSON."""
    parsed = F.from_json(_mask_floats(text), StructType([StructField(key, MEMBER_MAP)]))
    return _unmask_floats(parsed[key], MEMBER_MAP)


def unpack_object(text: ColumnOrName, schema: StructType) -> Column:
    """Expand a JSON object into one column per schema field, for use in `select`.

    Fields must be strings or arrays of strings. Duplicate keys keep their last value. All columns
    are null unless the text is a well-formed object that matches the schema.
    """

    def extract_fields(value: Column) -> Column:
        return F.struct(
            *(_unmask_floats(value[f.name], f.dataType).alias(f.name) for f in schema)
        )

    envelope = _parse_envelope(
        _mask_floats(text), StructType([*schema, *text_fields(_MARKER)])
    )
    return unpack(envelope, lambda parsed: _unwrap_envelope(parsed, extract_fields))


def unpack_members(text: ColumnOrName, columns: Mapping[str, str]) -> Column:
    """Like `unpack_object`, for string columns given as {column name: JSON key}."""
    return unpack_object(text, StructType(text_fields(*columns.values()))).alias(
        *columns
    )


def compact(text: ColumnOrName) -> Column:
    """Minify any JSON value by removing whitespace between tokens; null if the JSON is invalid."""
    minified = F.regexp_replace(text, rf'\G((?:{_STRING}|[^"\s]++)*+)\s++', "$1")
    return let(
        _parse_envelope(text, _TEXT),
        lambda parsed: _unwrap_envelope(
            parsed, lambda _: minified, lambda last: last == _END_SENTINEL
        ),
    )


def type_of_marked(value: Column) -> Column:
    """Return the JSON type of a member value, where strings are marked by a leading space."""
    return (
        F.when(F.isnull(value), "null")
        .when(value.startswith(" "), "string")
        .when(value.startswith("{"), "object")
        .when(value.startswith("["), "array")
        .when(value.isin("true", "false"), "boolean")
        .otherwise("number")
    )


def _marked_at(text: ColumnOrName, *path: str, value_type: DataType = _TEXT) -> Column:
    """Extract the value at a key path in well-formed JSON, marking strings with a leading space."""
    for key in reversed(path):
        value_type = StructType([StructField(f" {key}", value_type)])
    value = F.from_json(F.replace(text, F.lit('"'), F.lit('" ')), value_type)
    for key in path:
        value = value[f" {key}"]
    return value


def marked_values(text: ColumnOrName, *path: str) -> Column:
    """Return the values of the object at a key path, in order and marked for `type_of_marked`."""
    return F.map_values(_marked_at(text, *path, value_type=MEMBER_MAP))


def if_string(value: ColumnOrName, text: ColumnOrName, key: str) -> Column:
    """Return `value`, already parsed from `key` in `text`, if it was a JSON string, else null.

    The text is reparsed only for the rare values that look like another type.
    """
    value = as_column(value)
    is_ambiguous = value.rlike(rf"^(?:[\[{{]|(?:true|false|{_NUMBER})\z)")
    was_quoted = _marked_at(text, key).startswith(" ")
    return F.when(is_ambiguous, F.when(was_quoted, value)).otherwise(value)


def if_number(value: ColumnOrName, text: ColumnOrName, key: str) -> Column:
    """Cast `value`, already parsed from `key` in `text`, to double; null if not a JSON number."""
    value = as_column(value)
    was_quoted = _marked_at(text, key).startswith(" ")
    return F.when(value.rlike(rf"^{_NUMBER}\z"), F.when(~was_quoted, to_number(value)))


def quote_strings(elements: ColumnOrName, text: ColumnOrName, key: str) -> Column:
    """JSON-encode the strings in `elements`, an array already parsed from `key` in `text`."""

    def as_json(element: Column, marked: Column) -> Column:
        quoted = F.btrim(F.to_json(F.array(element)), F.lit("[]"))
        return F.when(marked.startswith(" "), quoted).otherwise(element)

    return F.zip_with(
        elements, _marked_at(text, key, value_type=ArrayType(_TEXT)), as_json
    )


def is_true(text: ColumnOrName, *path: str) -> Column:
    """Check if the value at a key path in well-formed JSON is the literal `true`."""
    return _marked_at(text, *path).eqNullSafe("true")


def to_number(value: ColumnOrName) -> Column:
    """Cast the text of a JSON number to double."""
    return as_column(value).try_cast("double")
