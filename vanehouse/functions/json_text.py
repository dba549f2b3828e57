"""Strict JSON validation and lenient parsing, evaluated entirely in the JVM."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_position,
    coalesce,
    concat,
    from_json,
    left,
    lit,
    regexp_replace,
    struct,
    substr,
    transform,
    try_element_at,
    when,
    xxhash64,
)
from pyspark.sql.types import ArrayType, DataType, StringType, StructField, StructType

# Override Spark's defaults, which accept non-standard JSON and write only millisecond precision.
STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
MICROSECOND_TIMESTAMP_OPTIONS = {"timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"}

_STRING_LITERAL = r'"([^"\\]*+(?:\\.[^"\\]*+)*+)"'
_TAG = "'"


def is_json_object(text: Column) -> Column:
    """Return whether ``text`` is exactly one well-formed JSON object. Never returns null.

    Spark's parser stops after the first value and would accept ``{} junk``. The text is therefore
    wrapped in an array with a trailing sentinel, which is only parsed if the text is well formed.
    """
    sentinel = xxhash64(text).cast("string")
    wrapped = concat(lit("["), text, lit(',{"seal":"'), sentinel, lit('"}]'))
    sentinels = from_json(wrapped, "array<struct<seal:string>>", STRICT_JSON_OPTIONS)[
        "seal"
    ]
    is_valid = text.rlike(r"^\s*\{") & (array_position(sentinels, sentinel) == 2)
    return coalesce(is_valid, lit(False))


def tag_strings(text: Column) -> Column:
    """Prefix every JSON string literal, including keys, with a type tag.

    ``12`` and ``"12"`` are indistinguishable when parsed as strings. After tagging, the first
    character of a value identifies its JSON type.
    """
    return regexp_replace(text, _STRING_LITERAL, f'"{_TAG}$1"')


def untag(value: Column) -> Column:
    """Strip the type tag, if present, from a key or value parsed from tagged JSON."""
    return when(value.startswith(_TAG), substr(value, lit(2))).otherwise(value)


def parse_tagged_object(tagged_json: Column) -> Column:
    """Parse a tagged JSON object into a map of strings. Return null for non-objects."""
    return when(
        tagged_json.rlike(r"^\s*\{"),
        from_json(tagged_json, "map<string,string>", STRICT_JSON_OPTIONS),
    )


def member(members: Column, key: str) -> Column:
    """Look up ``key`` in a map returned by ``parse_tagged_object``."""
    return try_element_at(members, lit(_TAG + key))


def json_type(tagged_value: Column) -> Column:
    """Return a tagged value's JSON type: object, array, string, number, boolean or null."""
    first_char = left(tagged_value, lit(1))
    return (
        when(tagged_value.isNull(), "null")
        .when(first_char == "{", "object")
        .when(first_char == "[", "array")
        .when(first_char == _TAG, "string")
        .when(first_char.isin("t", "f"), "boolean")
        .otherwise("number")
    )


def parse_json_lenient(text: Column, schema: StructType) -> Column:
    """Parse well-formed JSON, setting only the values with a type mismatch to null.

    Plain ``from_json`` discards an entire numeric array if any element is not a number.
    """
    return _cast_tagged_value(
        from_json(tag_strings(text), _to_string_schema(schema), STRICT_JSON_OPTIONS),
        schema,
    )


def _to_string_schema(data_type: DataType) -> DataType:
    if isinstance(data_type, StructType):
        return StructType(
            [
                StructField(_TAG + f.name, _to_string_schema(f.dataType))
                for f in data_type
            ]
        )
    if isinstance(data_type, ArrayType):
        return ArrayType(_to_string_schema(data_type.elementType))
    return StringType()


def _cast_tagged_value(value: Column, data_type: DataType) -> Column:
    if isinstance(data_type, StructType):
        fields = [
            _cast_tagged_value(value[_TAG + f.name], f.dataType).alias(f.name)
            for f in data_type
        ]
        return when(value.isNotNull(), struct(*fields))
    if isinstance(data_type, ArrayType):
        return transform(
            value, lambda element: _cast_tagged_value(element, data_type.elementType)
        )
    return (
        untag(value) if isinstance(data_type, StringType) else value.try_cast(data_type)
    )
