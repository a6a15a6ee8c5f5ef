"""Canonical JSON serialization, and digests of records and datasets."""

import hashlib
import json

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    bit_xor,
    coalesce,
    col,
    conv,
    format_string,
    lit,
    make_valid_utf8,
    sha2,
    struct,
    substring,
    to_json,
    transform,
    transform_values,
    when,
)
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    DoubleType,
    FloatType,
    MapType,
    StructType,
)

from feedback_lake.functions.json_values import refuse_constant
from feedback_lake.functions.numbers import finite_or_null
from feedback_lake.operators.frames import evaluate_once
from feedback_lake.schemas import STRING

# Non-canonical output from Spark's JSON writer: some escapes, exponents and very long fractions.
_NOT_CANONICAL = r"\\u00[01][A-F]|(?:[0-9]E-?[0-9]++|[0-9.]{17})[,\]}]"


def _canonicalize_json(lines: pa.Array) -> list[bytes | None]:
    """Canonicalize lines in Python, because Spark's JSON types cannot distinguish 5 from 5.0."""
    decode = json.JSONDecoder(parse_constant=refuse_constant).decode
    encode = json.JSONEncoder(
        ensure_ascii=False, sort_keys=True, separators=(",", ":")
    ).encode

    def canonicalize_line(line: str | None) -> bytes | None:
        try:
            value = decode(line or "")
            if isinstance(value, dict):
                return encode(value).encode("utf-8", "backslashreplace")
        except (ValueError, RecursionError):
            pass
        return None

    return [canonicalize_line(line) for line in lines.to_pylist()]


@arrow_udf(STRING)
def canonical_json(lines: pa.Array) -> pa.Array:
    """Reserialize each JSON object compactly, with sorted keys and minimal escaping.

    Lines that are not JSON objects become null.
    """
    return pa.array(_canonicalize_json(lines), pa.string())


@arrow_udf(STRING)
def record_key(lines: pa.Array) -> pa.Array:
    """Return the SHA-256 of each line's canonical JSON, or null if it is not a JSON object."""
    digests = [
        data and hashlib.sha256(data).hexdigest() for data in _canonicalize_json(lines)
    ]
    return pa.array(digests, pa.string())


def to_json_safe(value: Column, dtype: DataType) -> Column:
    """Make a value JSON-safe: recursively convert NaN and infinity to null and binary to string."""
    if not any(name in dtype.simpleString() for name in ("float", "double", "binary")):
        return value
    if isinstance(dtype, (FloatType, DoubleType)):
        return finite_or_null(value)
    if isinstance(dtype, BinaryType):
        return make_valid_utf8(value.cast("string"))
    if isinstance(dtype, ArrayType):
        return transform(value, lambda item: to_json_safe(item, dtype.elementType))
    if isinstance(dtype, MapType):
        return transform_values(
            value, lambda _, item: to_json_safe(item, dtype.valueType)
        )
    if isinstance(dtype, StructType):
        fields = [to_json_safe(value[f.name], f.dataType).alias(f.name) for f in dtype]
        return when(value.isNotNull(), struct(*fields))
    return value


def _with_sorted_fields(value: Column, dtype: DataType) -> Column:
    if isinstance(dtype, ArrayType) and "struct" in dtype.simpleString():
        return transform(
            value, lambda item: _with_sorted_fields(item, dtype.elementType)
        )
    if isinstance(dtype, StructType):
        fields = [
            _with_sorted_fields(value[name], dtype[name].dataType).alias(name)
            for name in sorted(dtype.names)
        ]
        return when(value.isNotNull(), struct(*fields))
    return value


def with_json_line(df: DataFrame, schema: StructType) -> DataFrame:
    """Add a `line` column with the `schema` fields as a canonical JSON object, including nulls.

    Serialization runs in Spark. Only the rare lines that may be non-canonical are passed to the
    Python UDF, unless the schema contains a map, in which case all lines are.
    """
    values = [
        _with_sorted_fields(to_json_safe(col(f.name), f.dataType), f.dataType).alias(
            f.name
        )
        for f in sorted(schema, key=lambda field: field.name)
    ]
    json_col = to_json(struct(*values), {"ignoreNullFields": "false"})
    json_df = evaluate_once(df, "line", json_col)
    line = col("line")
    needs_udf = (
        lit(True) if "map<" in schema.simpleString() else line.rlike(_NOT_CANONICAL)
    )
    return json_df.withColumn(
        "line", coalesce(canonical_json(when(needs_udf, line)), line)
    )


def fingerprint(text: Column | str) -> Column:
    """Return the first 60 bits of the text's SHA-256 as an integer."""
    return conv(substring(sha2(text, 256), 1, 15), 16, 10).cast("bigint")


def set_digest(text: Column | str) -> Column:
    """Aggregate already distinct texts into an order-independent digest; 0 for empty input."""
    return coalesce(bit_xor(fingerprint(text)), lit(0))


def content_digest(text: Column | str) -> Column:
    """Aggregate texts into an order-independent hex digest where duplicates do not cancel out."""
    hash_sum = coalesce(F.sum(fingerprint(text).cast("decimal(28,0)")), lit(0))
    return format_string("%015x", (hash_sum % 2**60).cast("bigint"))
