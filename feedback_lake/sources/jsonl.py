"""Parse review and product records from JSONL lines in batch or streaming DataFrames."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, isnull, when
from pyspark.sql.types import StructType

from feedback_lake.functions import json_values
from feedback_lake.operators.frames import evaluate_once
from feedback_lake.schemas import PRODUCT_RECORD, REVIEW_RECORD


def with_parsed_record(lines: DataFrame) -> DataFrame:
    """Add the parsed `record` and a `malformed` flag for lines that are not a single JSON object.

    Duplicate keys are accepted as valid JSON, and the last value is used.
    """
    parsed = evaluate_once(lines, "_parsed", json_values.parse_with_checksum("line"))
    record = coalesce(
        json_values.parse_fallback(col("line"), col("_parsed")),
        when(json_values.is_single_object("line", "_parsed"), col("_parsed")),
    )
    records = evaluate_once(parsed, "record", record).drop("_parsed")
    return records.withColumn("malformed", isnull("record"))


def _with_fields(lines: DataFrame, schema: StructType) -> DataFrame:
    raw_cols = {
        field.name: json_values.get_raw_value("record", field) for field in schema
    }
    typed_cols = {
        f.name: json_values.cast_to_declared_type(col(f.name), f.dataType)
        for f in schema
    }
    return with_parsed_record(lines).withColumns(raw_cols).withColumns(typed_cols)


def parse_reviews(lines: DataFrame) -> DataFrame:
    """Add the nine review fields to each line. All are null for malformed lines."""
    return _with_fields(lines, REVIEW_RECORD).withColumnRenamed(
        "timestamp", "timestamp_ms"
    )


def parse_products(lines: DataFrame) -> DataFrame:
    """Add the fourteen product fields and the feature, image and detail counts to each line.

    `price` stays a string because the crawled data mixes numbers, text and booleans in that field.
    """
    is_non_empty_price = ~json_values.json_text("record", "price").isin("[]", "{}")
    return _with_fields(lines, PRODUCT_RECORD).withColumns(
        {
            "price": when(is_non_empty_price, col("price")),
            "feature_count": json_values.array_length("record", "features"),
            "image_count": json_values.array_length("record", "images"),
            "detail_count": json_values.object_size("record", "details"),
        }
    )


def filter_well_formed(records: DataFrame) -> DataFrame:
    """Drop malformed lines and rename `line_no` to `source_row` to match the raw tables."""
    return records.filter("NOT malformed").withColumnRenamed("line_no", "source_row")
