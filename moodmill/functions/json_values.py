"""Strict, lossless parsing of JSON with an unknown schema, built on ``from_json``.

Parsing values as strings with ``from_json`` is lossy: ``1.50`` becomes ``1.5``, and an object is
indistinguishable from a string containing braces. To avoid this, a single ``regexp_replace`` first
*tags* strings with a leading colon and numbers with a trailing colon::

    {"id": 7, "text": "hi"}    becomes    {":id": "7:", ":text": ":hi"}

In this module, a *value* is the ``from_json`` result for a member of tagged JSON: ``:hi``,
``7:``, ``true``, ``false``, the tagged text of an object or array, or null.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    DataType,
    LongType,
    MapType,
    StringType,
    StructField,
    StructType,
)

from moodmill.functions.columns import bind_once

_STRING_CONTENT = r'(?:[^"\\]++|\\.)*+'
_NUMBER = r"-?(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?+(?:[eE][+-]?[0-9]++)?+"
_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "unreadable",
}
_STRING_MAP_TYPE = MapType(StringType(), StringType())
_SENTINEL_OBJECT = '{"end":true}'
# Delimits untagged JSON. An integer has one representation, so substring search finds collisions.
_SENTINEL_NUMBER = -9081726354


def _parse_single_value(
    text: Column, data_type: DataType, is_sentinel: Callable[[Column], Column]
) -> Column:
    """Parse JSON into a one-element array of ``data_type``; null unless it has exactly one value.

    ``from_json`` ignores anything after the first value. To detect trailing content, the text is
    wrapped in an array and followed by an untagged sentinel that cannot occur in tagged JSON.
    """
    tagged = F.regexp_replace(
        text, rf'"({_STRING_CONTENT})"|({_NUMBER})(?!\s*:)', '"$2:$1"'
    )
    wrapped = F.concat(F.lit('{"items":['), tagged, F.lit(f",{_SENTINEL_OBJECT}]}}"))
    schema = (
        StructType().add("items", ArrayType(data_type)).add("unreadable", StringType())
    )

    def extract_if_valid(parsed: Column) -> Column:
        items = parsed["items"]
        is_valid = parsed["unreadable"].isNull() & is_sentinel(F.get(items, 1))
        return F.when(is_valid, F.slice(items, 1, 1))

    return bind_once(
        F.from_json(wrapped, schema, _STRICT_JSON_OPTIONS), extract_if_valid
    )


def _parse_single_object(text: Column, data_type: DataType) -> Column:
    return _parse_single_value(text, data_type, lambda item: item["end"].isNotNull())[0]


def _members_schema(names: tuple[str, ...]) -> StructType:
    return StructType(
        [StructField(f":{name}", StringType()) for name in dict.fromkeys(names)]
    )


def _entries(members: Column) -> Column:
    """Convert a parsed map to (name, value) structs, keeping the last value of a duplicate key."""
    keys = F.map_keys(members)
    values = F.map_values(members)
    distinct_keys = F.array_distinct(keys)
    last_values = F.transform(
        distinct_keys,
        lambda key: F.element_at(
            values, -F.array_position(F.reverse(keys), key).cast("int")
        ),
    )
    return F.zip_with(
        distinct_keys,
        F.when(F.size(distinct_keys) == F.size(keys), values).otherwise(last_values),
        lambda key, value: F.struct(
            string_text(key).alias("name"), value.alias("value")
        ),
    )


def is_json(text: Column) -> Column:
    """Check whether the text is exactly one standard JSON value."""
    return _parse_single_value(
        text, StringType(), lambda item: item == _SENTINEL_OBJECT
    ).isNotNull()


def parse_members(text: Column, *names: str) -> Column:
    """Parse the named members for ``get_member``; null unless the text is exactly one object."""
    return _parse_single_object(text, _members_schema(names).add("end", StringType()))


def parse_members_fast(text: Column, int_field: str, *string_fields: str) -> Column:
    """Parse like ``parse_members``, with a fast path for one integer member plus string members.

    Such input parses losslessly without tags. Anything else falls back to tagged parsing, including
    input with a string that ``from_json`` could have produced from a number, object or array.
    """
    item_schema = StructType().add(int_field, LongType())
    for name in string_fields:
        item_schema.add(name, StringType())
    schema = (
        StructType()
        .add("items", ArrayType(item_schema))
        .add("unreadable", StringType())
    )

    def to_tagged_members(parsed: Column) -> Column:
        start, item, end = (F.get(parsed["items"], i) for i in range(3))
        has_sentinels = (start[int_field] == _SENTINEL_NUMBER) & (
            end[int_field] == _SENTINEL_NUMBER
        )
        # Zero needs the fallback because it may have been written as -0.
        is_lossless = (
            parsed["unreadable"].isNull() & has_sentinels & (item[int_field] != 0)
        )
        values = [
            F.concat(item[int_field].cast("string"), F.lit(":")).alias(f":{int_field}")
        ]
        for name in string_fields:
            is_lossless &= item[name].isNull() | ~item[name].rlike(
                rf'\A(?:["\[{{]|{_NUMBER}\z)'
            )
            values.append(F.concat(F.lit(":"), item[name]).alias(f":{name}"))
        return F.when(
            is_lossless, F.struct(*values, F.lit(None).cast("string").alias("end"))
        )

    def parse_with_fallback(text: Column) -> Column:
        sentinel = f'{{"{int_field}":{_SENTINEL_NUMBER}}}'
        wrapped = F.concat(
            F.lit(f'{{"items":[{sentinel},'), text, F.lit(f",{sentinel}]}}")
        )
        fast_result = bind_once(
            F.from_json(wrapped, schema, _STRICT_JSON_OPTIONS), to_tagged_members
        )
        is_safe = ~text.contains(str(_SENTINEL_NUMBER))
        return F.coalesce(
            F.when(is_safe, fast_result), parse_members(text, int_field, *string_fields)
        )

    return bind_once(text, parse_with_fallback)


def parse_entries(text: Column) -> Column:
    """Parse all members as (name, value) structs; null unless the text is exactly one object."""
    return bind_once(_parse_single_object(text, _STRING_MAP_TYPE), _entries)


def parse_shape(text: Column) -> Column:
    """Parse JSON into a value with all strings emptied and all numbers normalized to 0 or 0.0.

    Keys, types and nesting are preserved, so most messages of the same type have the same shape.
    """
    shape = _parse_single_value(
        text, StringType(), lambda item: item == _SENTINEL_OBJECT
    )[0]
    key_or_scalar_pattern = (
        rf'(":{_STRING_CONTENT}"\s*:|"{_NUMBER}:")|(":){_STRING_CONTENT}(")'
    )
    shape = F.regexp_replace(shape, key_or_scalar_pattern, "$1$2$3")
    shape = F.regexp_replace(shape, r'(?<!\\)"-?[0-9]++:"', '"0:"')
    return F.regexp_replace(shape, r'(?<!\\)"-?[0-9]++[.eE][-+0-9eE]++:"', '"0.0:"')


def get_member(parsed: Column, name: str) -> Column:
    """Return a member's value from a ``parse_members`` result, or null if it is missing."""
    return parsed[f":{name}"]


def _parse_nested(value: Column, bracket: str, data_type: DataType) -> Column:
    return F.from_json(
        bind_once(value, lambda text: F.when(text.startswith(bracket), text)), data_type
    )


def get_path(value: Column, *path: str) -> Column:
    """Return the nested value at a path of member names, or null if the path does not exist."""
    for name in path:
        value = get_member(_parse_nested(value, "{", _members_schema((name,))), name)
    return value


def object_entries(value: Column) -> Column:
    """Return an object's members as (name, value) structs, or null for any other type."""
    return bind_once(_parse_nested(value, "{", _STRING_MAP_TYPE), _entries)


def elements(value: Column) -> Column:
    """Return an array's elements, or null for any other type."""
    return _parse_nested(value, "[", ArrayType(StringType()))


def is_nested(value: Column) -> Column:
    """Check whether the value is an object or an array."""
    return value.startswith("{") | value.startswith("[")


def json_type(value: Column) -> Column:
    """Return the type: ``null``, ``string``, ``object``, ``array``, ``number`` or ``boolean``."""
    return (
        F.when(value.isNull(), "null")
        .when(value.startswith(":"), "string")
        .when(value.startswith("{"), "object")
        .when(value.startswith("["), "array")
        .when(value.endswith(":"), "number")
        .otherwise("boolean")
    )


def string_text(value: Column) -> Column:
    """Return a string's untagged content, or null for any other type."""
    return F.when(value.startswith(":"), F.substr(value, F.lit(2)))


def scalar_text(value: Column) -> Column:
    """Return a string's content or the original text of a number or boolean, otherwise null."""
    return bind_once(
        value,
        lambda v: F.coalesce(
            string_text(v), F.when(~is_nested(v), F.rtrim(v, F.lit(":")))
        ),
    )


def nested_json(value: Column) -> Column:
    """Return an object or array as untagged JSON text, or null for any other type."""
    tagged_scalar_pattern = rf'("):({_STRING_CONTENT}")|"({_NUMBER}):"'
    return F.when(
        is_nested(value), F.regexp_replace(value, tagged_scalar_pattern, "$1$2$3")
    )
