"""Build the Silver fact table from raw reviews: validate, clean, assign ids and deduplicate."""

import operator
from datetime import datetime, timezone
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    expr,
    isnull,
    length,
    lit,
    sha2,
    split_part,
    substring,
    substring_index,
    timestamp_millis,
    timestamp_seconds,
    unix_seconds,
    when,
    xxhash64,
    zeroifnull,
)

from feedback_lake.functions.labels import RATINGS, is_low_rating
from feedback_lake.functions.text import (
    has_content,
    is_not_blank,
    normalize_text,
    review_text,
    strip,
    to_nfkc,
)
from feedback_lake.functions.times import utc_month, utc_year
from feedback_lake.operators.dedup import audit_duplicates, first_per_key
from feedback_lake.operators.frames import alias_columns
from feedback_lake.schemas import FACT_REVIEW

DEFAULT_CATEGORY = "Electronics"

# Maximum absolute epoch milliseconds that fit a 64-bit nanosecond timestamp (years 1677 to 2262).
MAX_TIMESTAMP_MS = 9_223_372_036_854

REVIEW_ID_DIGITS = 24


def _validation_rules() -> dict[str, Column]:
    """Return the conditions a raw review must satisfy, keyed by rejection reason."""
    return {
        "invalid_rating": col("rating").isin(*RATINGS),
        "empty_text": has_content("title") | has_content("text"),
        "missing_parent_asin": is_not_blank("parent_asin"),
        "missing_user_id": is_not_blank("user_id"),
        "invalid_timestamp": col("timestamp_ms").between(
            -MAX_TIMESTAMP_MS, MAX_TIMESTAMP_MS
        ),
    }


def is_valid() -> Column:
    """Return a predicate that is true if a raw review passes all rules, otherwise false or null."""
    return reduce(operator.and_, _validation_rules().values())


def violations() -> dict[str, Column]:
    """Return a non-null flag per validation rule that is true if a raw review violates it."""
    return {
        reason: ~rule.eqNullSafe(True) for reason, rule in _validation_rules().items()
    }


def get_rejected_reviews(raw: DataFrame) -> DataFrame:
    """Return the raw rows that fail validation, unchanged, with a violation flag per rule."""
    flags = violations()
    return raw.withColumns(flags).filter(" OR ".join(flags))


def filter_by_ingestion_date(
    raw: DataFrame, since: str | None = None, before: str | None = None
) -> DataFrame:
    """Keep rows ingested between the UTC dates `since` (inclusive) and `before` (exclusive)."""

    def parse_utc_date(date: str) -> datetime:
        return datetime.fromisoformat(date).replace(tzinfo=timezone.utc)

    if since:
        raw = raw.filter(col("ingested_at") >= parse_utc_date(since))
    if before:
        raw = raw.filter(col("ingested_at") < parse_utc_date(before))
    return raw


def with_nfkc_text(raw: DataFrame) -> DataFrame:
    """Normalize title and text to NFKC so full-width letters and ligatures match plain ones."""
    return raw.withColumns({"title": to_nfkc("title"), "text": to_nfkc("text")})


def clean(raw: DataFrame) -> DataFrame:
    """Return the valid rows, cleaned and with a `review_id`, keeping duplicates and extra columns.

    Validation uses raw values, so the filter is pushed down and rejected text is never cleaned.
    """
    cleaned_cols = {key: strip(key) for key in ("asin", "parent_asin", "user_id")} | {
        "rating": col("rating").cast("tinyint"),
        "title_clean": normalize_text("title"),
        "text_clean": normalize_text("text"),
        "review_ts": timestamp_millis("timestamp_ms"),
        "helpful_vote": coalesce("helpful_vote", lit(0)),
    }
    natural_key = concat_ws(
        "|", "user_id", "parent_asin", "timestamp_ms", "review_text"
    )
    review_id = substring(sha2(natural_key, 256), 1, REVIEW_ID_DIGITS)
    return (
        raw.filter(is_valid())
        .withColumns(cleaned_cols)
        .withColumn("review_text", review_text("title_clean", "text_clean"))
        .withColumns({"review_id": review_id, "text_length": length("review_text")})
    )


def dedup_keys() -> dict[str, Column]:
    """Return keys shared by all raw rows with the same `review_id`, without cleaning their text.

    The keys are the third field of the natural key (the review timestamp) and a hash of the first.
    A delimiter inside `user_id` or `parent_asin` shifts the fields, so rows with different
    timestamps may share an id. In that case, whichever field is third is used as the timestamp.
    """
    key_prefix = concat_ws("|", strip("user_id"), strip("parent_asin"), "timestamp_ms")
    third_field = zeroifnull(
        split_part(key_prefix, lit("|"), lit(3)).try_cast("bigint")
    )
    has_delimiter = col("user_id").contains("|") | col("parent_asin").contains("|")
    return {
        "_instant": when(has_delimiter, third_field).otherwise(col("timestamp_ms")),
        "_author": F.hash(substring_index(strip("user_id"), "|", 1)),
    }


def as_facts(
    reviews: DataFrame, category: str = DEFAULT_CATEGORY, *extra_cols: str
) -> DataFrame:
    """Project deduplicated reviews to the fact table schema, followed by any `extra_cols`.

    `review_text` is rebuilt here so that the upstream step shuffles each text only once.
    """
    derived_cols = {
        "review_text": review_text("title_clean", "text_clean"),
        "review_month": utc_month("review_ts"),
        "category": lit(category),
        "review_year": utc_year("review_ts"),
    }
    return reviews.withColumns(derived_cols).select(*FACT_REVIEW.names, *extra_cols)


def fact_review(raw: DataFrame, category: str = DEFAULT_CATEGORY) -> DataFrame:
    """Build one fact row per review, keeping the valid record with the lowest `source_row`."""
    return as_facts(first_per_key(clean(raw), ["review_id"], "source_row"), category)


def low_rated_facts(raw: DataFrame, category: str = DEFAULT_CATEGORY) -> DataFrame:
    """Build fact rows for one- and two-star reviews only.

    Higher-rated rows must be included in deduplication because one may take precedence over a
    low-rated duplicate. Their text is set to null first, which removes most of the shuffle volume.
    """
    texts = {
        name: when(is_low_rating(), col(name)) for name in ("title_clean", "text_clean")
    }
    deduplicated = first_per_key(
        clean(raw).withColumns(texts), ["review_id"], "source_row"
    )
    return as_facts(deduplicated.filter(is_low_rating()), category)


def truncate_to_seconds(facts: DataFrame) -> DataFrame:
    """Truncate `review_ts` to whole seconds, leaving ids, months and years unchanged."""
    return facts.withColumn("review_ts", timestamp_seconds(unix_seconds("review_ts")))


def filter_category(facts: DataFrame, category: str) -> DataFrame:
    """Filter facts to one category. On a stored table this enables partition pruning."""
    return facts.filter(col("category") == category)


def audit_duplicate_reviews(raw: DataFrame) -> DataFrame:
    """Report the retained row and the removed and conflicting row counts per duplicated review."""
    fields = ("rating", "asin", "helpful_vote", "verified_purchase")
    payload_hash = xxhash64(*fields, *map(isnull, fields))
    audit = audit_duplicates(
        clean(raw), "review_id", {"payload": payload_hash}, ["parent_asin"]
    )
    return audit.filter("duplicate_rows > 0").selectExpr(
        "review_id",
        "parent_asin",
        "kept_source_row",
        "duplicate_rows AS removed_rows",
        "conflicting_rows",
    )


def audit_nfkc_changes(raw: DataFrame) -> DataFrame:
    """Return each row's cleaned, NFKC-normalized text and flag whether NFKC changed it."""
    normalized = with_nfkc_text(
        raw.selectExpr("*", "title AS raw_title", "text AS raw_text")
    )
    text_without_nfkc = review_text(
        normalize_text("raw_title"), normalize_text("raw_text")
    )
    differs_from_raw = expr("NOT (title <=> raw_title AND text <=> raw_text)")
    return (
        normalized.withColumns(
            {f"{name}_clean": normalize_text(name) for name in ("title", "text")}
        )
        .withColumn("review_text", review_text("title_clean", "text_clean"))
        .select(
            "source_row",
            "title_clean",
            "text_clean",
            "review_text",
            *alias_columns(
                text_length=length("review_text"),
                changed_by_nfkc=differs_from_raw
                & (col("review_text") != text_without_nfkc),
            ),
        )
    )
