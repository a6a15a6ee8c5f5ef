"""Strict JSON line parsing and typed field extraction. An invalid value affects only its field.

Spark's JSON parsers stop after the first value, so they would accept two concatenated records.
Each line is therefore parsed as the array `[line, hash of line]`, and is valid only if the second
element matches its hash. In this module, `record` refers to that array.

Spark's parser also rejects duplicate keys and very long or deeply nested values, and does not
round-trip some integers. Those rare lines fall back to Python, which rewrites them into a form
that the parser preserves.
"""

import json
from typing import Any

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import (
    array_size,
    arrow_udf,
    concat,
    isnotnull,
    lit,
    ltrim,
    map_keys,
    to_json,
    trim,
    try_parse_json,
    try_variant_get,
    when,
    xxhash64,
)
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DoubleType,
    LongType,
    StringType,
    StructField,
)

from feedback_lake.functions.numbers import parse_decimal, parse_integer

# Unquoted integers that do not round-trip through Spark's parser.
_LOSSY_INTEGER_PATTERN = r"[:,\[]\s*+(?:-0|-?[0-9]{39,}+)\s*+[,}\]]"
_MAX_NUMBER_CHARS = 38
_MAX_DEPTH = 200


class _RawNumber(str):
    """The source text of an unquoted JSON number."""

    def needs_quotes(self) -> bool:
        return self == "-0" or len(self) > _MAX_NUMBER_CHARS


def refuse_constant(word: str) -> None:
    """Reject NaN and Infinity, which Python's parser accepts but are not valid JSON."""
    raise ValueError(f"{word} is not JSON")


def _serialize_within_limits(value: Any, depth: int = 0) -> str:
    """Serialize to JSON, quoting numbers Spark may alter and nulling values beyond `_MAX_DEPTH`."""
    if depth > _MAX_DEPTH:
        return "null"
    if isinstance(value, dict):
        members = (
            f"{json.dumps(k)}:{_serialize_within_limits(v, depth + 1)}"
            for k, v in value.items()
        )
        return f"{{{','.join(members)}}}"
    if isinstance(value, list):
        return (
            f"[{','.join(_serialize_within_limits(item, depth + 1) for item in value)}]"
        )
    return (
        value
        if isinstance(value, _RawNumber) and not value.needs_quotes()
        else json.dumps(value)
    )


@arrow_udf(StringType())
def _sanitize_json_lines(lines: pa.Array) -> pa.Array:
    """Rewrite each line as the JSON text of a record that Spark can parse.

    A third element flags the numeric keys, so quoted numbers can be distinguished from strings.
    """
    decoder = json.JSONDecoder(
        parse_int=_RawNumber, parse_float=_RawNumber, parse_constant=refuse_constant
    )

    def sanitize_line(line: bytes) -> str | None:
        try:
            parsed = decoder.decode(line.decode(errors="replace"))
        except (ValueError, RecursionError):
            return None
        numeric_keys = {
            key: True for key, value in parsed.items() if isinstance(value, _RawNumber)
        }
        return _serialize_within_limits([parsed, None, numeric_keys])

    if lines.null_count == len(lines):
        return pa.nulls(len(lines), pa.string())
    return pa.array(
        [line and sanitize_line(line) for line in lines.to_pylist()], pa.string()
    )


def parse_fallback(line: Column, first_attempt: Column) -> Column:
    """Reparse a line that Spark may have wrongly rejected or altered; return null otherwise."""
    trimmed = trim(line, lit(" \t\r\n"))
    failed_or_lossy = first_attempt.isNull() | line.rlike(_LOSSY_INTEGER_PATTERN)
    needs_fallback = failed_or_lossy & trimmed.startswith("{") & trimmed.endswith("}")
    return try_parse_json(
        _sanitize_json_lines(when(needs_fallback, line.cast("binary")))
    )


def parse_with_checksum(line: Column | str) -> Column:
    """Parse the line and its hash as a JSON array, returning null if it is malformed."""
    checksum = xxhash64(line).cast("string")
    return try_parse_json(concat(lit("["), line, lit(","), checksum, lit("]")))


def is_single_object(line: Column | str, record: Column | str) -> Column:
    """Check whether the record's source line is exactly one JSON object."""
    checksum_matches = try_variant_get(record, "$[1]", "bigint") == xxhash64(line)
    return checksum_matches & ltrim(line, lit(" \t\r\n")).startswith("{")


def _get_field(record: Column | str, key: str, target_type: str = "variant") -> Column:
    return try_variant_get(record, f"$[0].{key}", target_type)


def has_key(record: Column | str, key: str) -> Column:
    """Check whether the record contains the key, even if its value is null."""
    return isnotnull(_get_field(record, key))


def json_text(record: Column | str, key: str) -> Column:
    """Return the value as compact JSON, which preserves its type: strings stay quoted."""
    return to_json(_get_field(record, key))


def get_string(record: Column | str, key: str) -> Column:
    """Return the value if it is a JSON string, otherwise null."""
    was_numeric = isnotnull(try_variant_get(record, f"$[2].{key}", "boolean"))
    is_string = json_text(record, key).startswith('"') & ~was_numeric
    return when(is_string, _get_field(record, key, "string"))


def get_raw_value(record: Column | str, field: StructField) -> Column:
    """Extract a scalar field, quoted or not, as a string, or an array as its declared type."""
    is_array = isinstance(field.dataType, ArrayType)
    return _get_field(
        record, field.name, field.dataType.simpleString() if is_array else "string"
    )


def cast_to_declared_type(raw_value: Column, dtype: DataType) -> Column:
    """Cast a raw value to its declared type, returning null if it cannot be parsed."""
    match dtype:
        case DoubleType():
            return parse_decimal(raw_value)
        case LongType():
            return parse_integer(raw_value)
        case BooleanType():
            return when(raw_value == "true", True).when(raw_value == "false", False)
    return raw_value


def array_length(record: Column | str, key: str) -> Column:
    """Return the length of an array field, or null if the value is not an array."""
    return array_size(_get_field(record, key, "array<variant>"))


def object_size(record: Column | str, key: str) -> Column:
    """Return the number of keys in an object field, or null if the value is not an object."""
    return array_size(map_keys(_get_field(record, key, "map<string,variant>")))
