"""Parsing of crawled product fields, where missing values have many representations."""

from pyspark.sql import Column
from pyspark.sql.functions import lower, size, when
from pyspark.sql.types import (
    ArrayType,
    DataType,
    DoubleType,
    FloatType,
    MapType,
    StringType,
)

from feedback_lake.functions.numbers import finite_or_null, parse_decimal
from feedback_lake.functions.text import strip
from feedback_lake.schemas import STRING

# Placeholders the crawler writes for missing values (case-insensitive).
NULL_TOKENS = ("", "none", "null", "nan")

PRICE_STATUSES = ("valid", "missing", "invalid")


def is_missing(value: Column, dtype: DataType = STRING) -> Column:
    """Check whether a value is null, a null token, an empty collection or a non-finite number."""
    if isinstance(dtype, StringType):
        return value.isNull() | lower(strip(value)).isin(*NULL_TOKENS)
    if isinstance(dtype, (ArrayType, MapType)):
        return value.isNull() | (size(value) == 0)
    if isinstance(dtype, (FloatType, DoubleType)):
        return finite_or_null(value).isNull()
    return value.isNull()


def parse_price(text: Column) -> Column:
    """Parse a price, returning null unless the whole text is a finite, non-negative decimal."""
    price = parse_decimal(strip(text))
    return when(price >= 0, price)


def price_status(text: Column) -> Column:
    """Classify price text as 'valid', 'missing' or 'invalid'."""
    return (
        when(is_missing(text), "missing")
        .when(parse_price(text).isNotNull(), "valid")
        .otherwise("invalid")
    )
