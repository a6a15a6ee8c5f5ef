"""Build the Silver product dimension from the raw product crawl."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, coalesce, col, struct, to_json, when, xxhash64

from feedback_lake.functions.canonical import to_json_safe
from feedback_lake.functions.numbers import finite_or_null
from feedback_lake.functions.product_values import parse_price, price_status
from feedback_lake.functions.text import is_not_blank, strip
from feedback_lake.operators.dedup import audit_duplicates, first_per_key
from feedback_lake.operators.frames import alias_columns
from feedback_lake.schemas import DIM_PRODUCT, PRODUCT_RECORD


def with_product_key(raw: DataFrame) -> DataFrame:
    """Keep rows with a non-blank `parent_asin` and add its trimmed value as `product_key`."""
    return raw.filter(is_not_blank("parent_asin")).withColumn(
        "product_key", strip("parent_asin")
    )


def crawled_keys(raw: DataFrame) -> DataFrame:
    """Return every non-blank `parent_asin` in the crawl, trimmed and including duplicates."""
    return with_product_key(raw).selectExpr("product_key AS parent_asin")


def deduplicate_products(raw: DataFrame) -> DataFrame:
    """Deduplicate on `product_key`, keeping the row with the lowest `source_row` unchanged."""
    return first_per_key(with_product_key(raw), ["product_key"], "source_row")


def with_price(raw: DataFrame) -> DataFrame:
    """Parse the `price` string into a number and add `price_status`."""
    price = col("price")
    return raw.withColumns(
        {"price": parse_price(price), "price_status": price_status(price)}
    )


def dim_product(raw: DataFrame) -> DataFrame:
    """Build one cleaned row per product, with all values taken from its first record."""
    cleaned_cols = {
        "parent_asin": col("product_key"),
        "product_title": strip("title"),
        "main_category": strip("main_category"),
        "average_rating": finite_or_null("average_rating"),
        "store": strip("store"),
    }
    return (
        with_price(deduplicate_products(raw))
        .withColumns(cleaned_cols)
        .select(*DIM_PRODUCT.names)
    )


def audit_duplicate_products(raw: DataFrame) -> DataFrame:
    """Report the first row, duplicate count and conflicting fields for each product key."""
    # Hash the JSON form because Spark's hash functions do not distinguish null, [] and [null].
    hashes = {
        field.name: xxhash64(
            to_json(array(to_json_safe(col(field.name), field.dataType)))
        )
        for field in PRODUCT_RECORD
    }
    audit = audit_duplicates(with_product_key(raw), "product_key", hashes)
    return audit.withColumnRenamed("product_key", "parent_asin")


def upserted(stored: DataFrame, updates: DataFrame) -> DataFrame:
    """Return the dimension with `updates` upserted, adding `change_type` and `previous_price`."""
    attributes = struct(*DIM_PRODUCT.names[1:])
    joined = stored.select("parent_asin", attributes.alias("old")).join(
        updates.select("parent_asin", attributes.alias("new")), "parent_asin", "full"
    )
    old, new = col("old"), col("new")
    change_type = (
        when(old.isNull(), "inserted")
        .when(new.isNull(), "kept")
        .when(old == new, "unchanged")
        .otherwise("updated")
    )
    return joined.withColumn("current", coalesce(new, old)).select(
        "parent_asin",
        "current.*",
        *alias_columns(change_type=change_type, previous_price=old["price"])
    )
