"""Filter the product crawl to products referenced by landed reviews, and report coverage."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    desc,
    inline,
    isnotnull,
    lit,
    nullif,
    struct,
    try_divide,
)

from feedback_lake.functions.canonical import with_json_line
from feedback_lake.functions.json_values import get_string
from feedback_lake.functions.numbers import or_zero, total, sum_if
from feedback_lake.functions.product_values import (
    PRICE_STATUSES,
    is_missing,
    price_status,
)
from feedback_lake.functions.text import strip
from feedback_lake.operators.frames import alias_columns, union_by_name
from feedback_lake.operators.joins import lookup_join
from feedback_lake.plans import products
from feedback_lake.schemas import PRODUCT_RECORD
from feedback_lake.sources.jsonl import with_parsed_record


def count_reviews_by_key(review_lines: DataFrame) -> DataFrame:
    """Count review lines by `parent_asin` and `malformed`. Missing keys are grouped as null."""
    key = nullif(strip(get_string("record", "parent_asin")), lit(""))
    keyed = with_parsed_record(review_lines).select(
        key.alias("parent_asin"), "malformed"
    )
    return keyed.groupBy("parent_asin", "malformed").agg(
        count("*").alias("review_count")
    )


def _filter_non_null_keys(review_counts: DataFrame) -> DataFrame:
    return review_counts.filter("parent_asin IS NOT NULL").select(
        "parent_asin", "review_count"
    )


def reviewed_keys(review_counts: DataFrame, crawl: DataFrame) -> DataFrame:
    """Return each reviewed product key, its review count and whether it exists in the crawl."""
    crawl_counts = products.crawled_keys(crawl).groupBy("parent_asin").count()
    return (
        _filter_non_null_keys(review_counts)
        .join(crawl_counts, "parent_asin", "left")
        .select("parent_asin", "review_count", isnotnull("count").alias("has_metadata"))
    )


def unmatched_keys(review_counts: DataFrame, crawl: DataFrame) -> DataFrame:
    """Return the sorted reviewed keys missing from the crawl, for the next crawl to fetch."""
    unmatched = reviewed_keys(review_counts, crawl).filter("NOT has_metadata")
    return unmatched.select("parent_asin", "review_count").orderBy("parent_asin")


def matching_rows(review_counts: DataFrame, crawl: DataFrame) -> DataFrame:
    """Filter the crawl to reviewed keys. Materialize `review_counts` first so its size is known."""
    keys = _filter_non_null_keys(review_counts).selectExpr("parent_asin AS product_key")
    keyed = products.with_product_key(crawl)
    return lookup_join(
        keyed, keys, ["product_key"], "left_semi", "source_row", stored=True
    )


def select_reviewed_products(review_counts: DataFrame, crawl: DataFrame) -> DataFrame:
    """Return the first crawled record for each reviewed key, with the key as `product_key`."""
    return products.deduplicate_products(matching_rows(review_counts, crawl))


def with_line(records: DataFrame) -> DataFrame:
    """Add a `line` column with the product fields serialized as canonical JSON."""
    return with_json_line(records, PRODUCT_RECORD)


def coverage(
    review_counts: DataFrame, matches: DataFrame, scanned_rows: int
) -> DataFrame:
    """Return one row reconciling review and crawl counts, with key- and review-level coverage."""
    keys = review_counts.join(
        products.audit_duplicate_products(matches), "parent_asin", "left"
    )
    has_key = isnotnull("parent_asin")
    is_matched = isnotnull("kept_source_row")
    counts = keys.agg(
        *alias_columns(
            review_rows=total("review_count"),
            malformed_review_rows=sum_if(col("malformed"), "review_count"),
            missing_parent_asin_rows=sum_if(
                ~has_key & ~col("malformed"), "review_count"
            ),
            reviews_with_parent_asin=sum_if(has_key, "review_count"),
            unique_review_parent_asins=count_if(has_key),
            matched_parent_asins=count_if(is_matched),
            unmatched_parent_asins_count=count_if(has_key & ~is_matched),
            reviews_matched_to_metadata=sum_if(is_matched, "review_count"),
            matching_metadata_rows=total("duplicate_rows") + count_if(is_matched),
            duplicate_metadata_rows=total("duplicate_rows"),
            conflicting_metadata_rows=total("conflicting_rows"),
        )
    )
    key_ratio = try_divide("matched_parent_asins", "unique_review_parent_asins")
    review_ratio = try_divide("reviews_matched_to_metadata", "reviews_with_parent_asin")
    review_columns = counts.columns[:8]
    crawl_columns = counts.columns[8:]
    return counts.select(
        *review_columns,
        lit(scanned_rows).cast("bigint").alias("source_rows_scanned"),
        *crawl_columns,
        *alias_columns(
            parent_asin_coverage=or_zero(key_ratio),
            review_level_join_coverage=or_zero(review_ratio),
        ),
    )


def shard_match_counts(crawl: DataFrame, matches: DataFrame) -> DataFrame:
    """Count the rows scanned and the rows matching a reviewed key in each shard."""
    combined = union_by_name(
        crawl.selectExpr("shard_name", "1 AS scanned"),
        matches.selectExpr("shard_name", "1 AS matched"),
    )
    counts = alias_columns(source_rows=count("scanned"), matching_rows=count("matched"))
    return combined.groupBy("shard_name").agg(*counts)


def value_counts(records: DataFrame) -> DataFrame:
    """Count products per missing field and price status, as (section, item, product_count) rows."""
    status = price_status(col("price"))
    checks = [
        *[
            ("missing_field", f.name, is_missing(col(f.name), f.dataType))
            for f in PRODUCT_RECORD
        ],
        *[("price_status", value, status == value) for value in PRICE_STATUSES],
    ]
    count_structs = [
        struct(
            *alias_columns(
                section=lit(section), item=lit(item), product_count=count_if(condition)
            )
        )
        for section, item, condition in checks
    ]
    return records.agg(array(*count_structs).alias("cells")).select(inline("cells"))


def category_counts(records: DataFrame) -> DataFrame:
    """Count records per raw main category, most frequent first."""
    return (
        records.filter(~is_missing(col("main_category")))
        .groupBy("main_category")
        .agg(count("*").alias("product_count"))
        .orderBy(desc("product_count"), "main_category")
    )


def validation(records: DataFrame) -> DataFrame:
    """Profile missing fields, price statuses and categories, each sorted by descending count."""
    categories = category_counts(records).selectExpr(
        "'main_category' AS section", "main_category AS item", "product_count"
    )
    profile = union_by_name(value_counts(records), categories)
    return profile.orderBy("section", desc("product_count"), "item")
