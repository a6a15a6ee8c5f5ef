"""Explicit schemas for all datasets the lake reads and writes. Schema inference is never used."""

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    ByteType,
    DataType,
    DoubleType,
    IntegerType,
    LongType,
    ShortType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

STRING = StringType()
BOOLEAN = BooleanType()
TINYINT = ByteType()
SMALLINT = ShortType()
INT = IntegerType()
BIGINT = LongType()
DOUBLE = DoubleType()
TIMESTAMP = TimestampType()
STRINGS = ArrayType(STRING)


def struct(**fields: DataType) -> StructType:
    """Build a schema of nullable fields, in the order given."""
    return StructType(
        [StructField(name, data_type) for name, data_type in fields.items()]
    )


LINES = struct(line_no=BIGINT, file_name=STRING, line=STRING)

REVIEW_RECORD = struct(
    rating=DOUBLE,
    title=STRING,
    text=STRING,
    asin=STRING,
    parent_asin=STRING,
    user_id=STRING,
    timestamp=BIGINT,
    helpful_vote=BIGINT,
    verified_purchase=BOOLEAN,
)

PRODUCT_RECORD = struct(
    parent_asin=STRING,
    main_category=STRING,
    title=STRING,
    average_rating=DOUBLE,
    rating_number=BIGINT,
    features=STRINGS,
    description=STRINGS,
    price=STRING,
    images=ArrayType(struct(thumb=STRING, large=STRING, variant=STRING, hi_res=STRING)),
    videos=ArrayType(struct(title=STRING, url=STRING, user_id=STRING)),
    store=STRING,
    categories=STRINGS,
    details=STRING,
    bought_together=STRINGS,
)

RAW_REVIEWS = struct(
    source_row=BIGINT,
    rating=DOUBLE,
    title=STRING,
    text=STRING,
    asin=STRING,
    parent_asin=STRING,
    user_id=STRING,
    timestamp_ms=BIGINT,
    helpful_vote=BIGINT,
    verified_purchase=BOOLEAN,
    ingested_at=TIMESTAMP,
)

RAW_PRODUCTS = StructType(
    [*struct(source_row=BIGINT, shard_name=STRING), *PRODUCT_RECORD]
)

FACT_REVIEW = struct(
    review_id=STRING,
    rating=TINYINT,
    title_clean=STRING,
    text_clean=STRING,
    review_text=STRING,
    asin=STRING,
    parent_asin=STRING,
    user_id=STRING,
    review_ts=TIMESTAMP,
    review_month=STRING,
    helpful_vote=BIGINT,
    verified_purchase=BOOLEAN,
    text_length=INT,
    category=STRING,
    review_year=SMALLINT,
)
FACT_PARTITIONS = ("category", "review_year")

DIM_PRODUCT = struct(
    parent_asin=STRING,
    product_title=STRING,
    main_category=STRING,
    price=DOUBLE,
    price_status=STRING,
    average_rating=DOUBLE,
    rating_number=BIGINT,
    store=STRING,
)

PREDICTIONS = struct(
    review_id=STRING,
    user_id=STRING,
    parent_asin=STRING,
    rating=DOUBLE,
    actual_low_rating=INT,
    predicted_low_rating=INT,
    probability_low_rating=DOUBLE,
)

TIMED_PREDICTIONS = StructType([*PREDICTIONS, *struct(scored_at=TIMESTAMP)])

VALIDATION_SCORES = struct(
    review_id=STRING,
    job_name=STRING,
    actual_low_rating=INT,
    probability_low_rating=DOUBLE,
)

STAR_PREDICTIONS = struct(review_id=STRING, rating=INT, predicted_rating=INT)

MODEL_TERMS = struct(term=STRING, idf=DOUBLE, coefficient=DOUBLE)
