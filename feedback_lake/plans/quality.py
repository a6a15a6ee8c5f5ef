"""Silver data quality checks and Silver-to-Gold reconciliation. All tolerate invalid data."""

import operator
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_distinct,
    count_if,
    create_map,
    explode,
    expr,
    floor,
    inline,
    isnull,
    lit,
    median,
    struct,
    try_divide,
)

from feedback_lake.functions.labels import RATINGS, SPLITS, is_low_rating, split_by_year
from feedback_lake.functions.numbers import percent, rounded_ratio, total, sum_if
from feedback_lake.functions.product_values import PRICE_STATUSES
from feedback_lake.functions.text import is_empty, is_not_blank
from feedback_lake.operators.frames import (
    alias_columns,
    combine_summaries,
    build_spine,
    union_by_name,
)
from feedback_lake.operators.joins import lookup_join
from feedback_lake.plans.gold import STAR_COUNTS
from feedback_lake.plans.reviews import (
    DEFAULT_CATEGORY,
    filter_category,
    is_valid,
    violations,
)

UNMATCHED_COLUMNS = ("review_id", "parent_asin", "asin", "user_id", "review_ts")

_MUST_EQUAL_FACT_ROWS = (
    "rating_aggregate_review_rows",
    "rating_star_count_rows",
    "product_aggregate_review_rows",
    "training_rows",
    "distinct_training_review_ids",
)
_MUST_BE_ZERO = (
    "missing_training_fields",
    "invalid_low_rating_labels",
    "users_in_multiple_splits",
)
_MUST_BE_POSITIVE = tuple(f"{split}_rows" for split in SPLITS)


def _is_not_in(name: str, allowed: Sequence[object]) -> Column:
    return ~col(name).isin(*allowed).eqNullSafe(True)


def fact_integrity(facts: DataFrame, category: str = DEFAULT_CATEGORY) -> DataFrame:
    """Summarize id uniqueness, missing values, invalid ratings and time range in one row."""
    return filter_category(facts, category).agg(
        *alias_columns(
            review_rows=count("*"),
            distinct_review_ids=count_distinct("review_id"),
            missing_review_id=count_if(is_empty("review_id")),
            missing_parent_asin=count_if(is_empty("parent_asin")),
            missing_user_id=count_if(is_empty("user_id")),
            empty_review_text=count_if(is_empty("review_text")),
            invalid_rating=count_if(_is_not_in("rating", RATINGS)),
            missing_review_ts=count_if(isnull("review_ts")),
            earliest_review=F.min("review_ts"),
            latest_review=F.max("review_ts"),
        )
    )


def product_integrity(products: DataFrame) -> DataFrame:
    """Summarize product key uniqueness, missing attributes and price statuses in one row."""
    status = col("price_status")
    return products.agg(
        *alias_columns(
            product_rows=count("*"),
            distinct_parent_asins=count_distinct("parent_asin"),
            missing_parent_asin=count_if(is_empty("parent_asin")),
            missing_product_title=count_if(is_empty("product_title")),
            missing_main_category=count_if(is_empty("main_category")),
            **{
                f"{name}_price_rows": count_if(status == name)
                for name in PRICE_STATUSES
            },
            negative_price_rows=count_if(col("price") < 0),
        )
    )


def join_coverage(
    facts: DataFrame, products: DataFrame, **conditions: Column
) -> DataFrame:
    """Summarize review-to-product join coverage in one row, aggregating by key before the join.

    The same pass counts the reviews that meet each of the named `conditions`.
    """
    product_keys = products.groupBy("parent_asin").agg(lit(True).alias("known"))
    condition_counts = {
        name: count_if(condition) for name, condition in conditions.items()
    }
    counts = facts.groupBy("parent_asin").agg(
        *alias_columns(count=count("*"), **condition_counts)
    )
    joined = counts.join(product_keys, "parent_asin", "left")
    review_count = total("count")
    matched_count = sum_if(col("known"), "count")
    return joined.agg(
        *alias_columns(
            review_rows=review_count,
            matched_review_rows=matched_count,
            unmatched_review_rows=review_count - matched_count,
            metadata_join_coverage_pct=percent(matched_count, review_count, 2),
            **{name: total(name) for name in conditions},
        )
    )


def unmatched_reviews(
    facts: DataFrame, products: DataFrame, stored: bool = False
) -> DataFrame:
    """Return the reviews that have no matching product."""
    reviews = facts.select(*UNMATCHED_COLUMNS)
    keys = products.select("parent_asin")
    unmatched = lookup_join(reviews, keys, ["parent_asin"], "left_anti", stored=stored)
    return unmatched.select(*UNMATCHED_COLUMNS)


def input_quality_metrics() -> list[Column]:
    """Return aggregates that count malformed lines, violations per rule and valid reviews."""
    is_parsed = ~col("malformed")
    return alias_columns(
        input_rows=count_if(is_parsed),
        malformed_json_rows=count_if("malformed"),
        **{
            f"{rule}_rows": count_if(is_parsed & failed)
            for rule, failed in violations().items()
        },
        valid_rows_before_deduplication=count_if(is_valid()),
    )


def fact_profile(facts: DataFrame) -> DataFrame:
    """Profile row count, verified rate, median text length, ratings and time range in one row.

    The exact median keeps one counter per distinct length, not one entry per review.
    """
    verified_count = count_if("verified_purchase")
    non_null_count = count("verified_purchase")
    return facts.agg(
        *alias_columns(
            output_rows=count("*"),
            verified_purchase_rate=rounded_ratio(verified_count, non_null_count, 4),
            median_text_length=floor(median("text_length")).cast("int"),
            rating_distribution=array(*[count_if(col("rating") == r) for r in RATINGS]),
            min_review_timestamp=F.min("review_ts"),
            max_review_timestamp=F.max("review_ts"),
        )
    )


def _rows_per_split() -> list[Column]:
    return [
        count_if(col("split_name") == split).alias(f"{split}_rows") for split in SPLITS
    ]


def reviewers_across_splits(training: DataFrame) -> DataFrame:
    """Find reviewers who leak across splits, checking the stored and temporal split schemes."""
    schemes = create_map(
        lit("user_hash"),
        "split_name",
        lit("temporal"),
        split_by_year(col("review_year")),
    )
    reviewers = (
        training.select("user_id", explode(schemes).alias("scheme", "split_name"))
        .groupBy("scheme", "user_id")
        .agg(*_rows_per_split())
    )
    split_count = sum((col(name) > 0).cast("int") for name in _MUST_BE_POSITIVE)
    return reviewers.select(
        "scheme", "user_id", split_count.alias("split_count"), *_MUST_BE_POSITIVE
    ).filter("split_count > 1")


def _invariants() -> list[tuple[str, str, Column, Column]]:
    """Return (metric name, comparison operator, expected value, pass condition) per invariant."""
    fact_rows = col("fact_rows")
    zero = lit(0).cast("bigint")
    return [
        *[
            (name, "=", fact_rows, col(name) == fact_rows)
            for name in _MUST_EQUAL_FACT_ROWS
        ],
        *[(name, "=", zero, col(name) == zero) for name in _MUST_BE_ZERO],
        *[(name, ">", zero, col(name) > zero) for name in _MUST_BE_POSITIVE],
    ]


def gold_reconciliation(
    facts: DataFrame,
    rating_monthly: DataFrame,
    product_monthly: DataFrame,
    training: DataFrame,
) -> DataFrame:
    """Return one row of totals, label checks and reviewer leakage, with an overall pass flag."""
    invalid_conditions = [
        *[
            is_empty(name)
            for name in ("review_id", "user_id", "parent_asin", "review_text")
        ],
        _is_not_in("rating", RATINGS),
        _is_not_in("low_rating", (0, 1)),
        _is_not_in("split_name", SPLITS),
    ]
    mislabelled = col("low_rating") != is_low_rating().cast("int")
    split_counts = training.groupBy("user_id").agg(
        count_distinct("split_name").alias("splits")
    )
    metrics = combine_summaries(
        facts.agg(count("*").alias("fact_rows")),
        rating_monthly.agg(
            total("review_count").alias("rating_aggregate_review_rows"),
            sum(map(total, STAR_COUNTS)).alias("rating_star_count_rows"),
        ),
        product_monthly.agg(
            total("review_count").alias("product_aggregate_review_rows")
        ),
        training.agg(
            *alias_columns(
                training_rows=count("*"),
                distinct_training_review_ids=count_distinct("review_id"),
                missing_training_fields=count_if(
                    reduce(operator.or_, invalid_conditions)
                ),
                invalid_low_rating_labels=count_if(mislabelled),
            ),
            *_rows_per_split(),
        ),
        split_counts.agg(count_if(col("splits") > 1).alias("users_in_multiple_splits")),
    )
    invariants = _invariants()
    passed = reduce(operator.and_, [condition for *_, condition in invariants])
    return metrics.select(
        "fact_rows", *[name for name, *_ in invariants], passed.alias("passed")
    )


def gold_invariants(reconciliation: DataFrame) -> DataFrame:
    """Unpivot a reconciliation row into one row per invariant, with expected and actual values."""
    checks = [
        struct(
            *alias_columns(
                invariant=lit(name),
                relation=lit(relation),
                expected=expected,
                actual=col(name),
                passed=condition,
            )
        )
        for name, relation, expected, condition in _invariants()
    ]
    return reconciliation.select(inline(array(*checks)))


def training_input_checks(
    training: DataFrame, splits: Sequence[str] = SPLITS
) -> DataFrame:
    """Report size, class balance, invalid rows and class weights for each split, even if empty."""
    label = col("low_rating")
    counts = training.filter(col("split_name").isin(*splits)).groupBy("split_name")
    counts = counts.agg(
        *alias_columns(
            row_count=count("*"),
            reviewer_count=count_distinct("user_id"),
            low_rating_rows=count_if(label == 1),
            other_rows=count_if(label == 0),
            empty_text_rows=count("*") - count_if(is_not_blank("review_text")),
            invalid_label_rows=count_if(_is_not_in("low_rating", (0, 1))),
        )
    )
    all_splits = union_by_name(
        counts, build_spine(training.sparkSession, split_name=splits)
    )
    derived_cols = {
        "low_weight": try_divide("row_count", 2 * col("low_rating_rows")),
        "other_weight": try_divide("row_count", 2 * col("other_rows")),
        "usable": expr(
            "low_rating_rows > 0 AND other_rows > 0 AND empty_text_rows + invalid_label_rows = 0"
        ),
    }
    return (
        all_splits.groupBy("split_name")
        .agg(*[total(name).alias(name) for name in counts.columns[1:]])
        .withColumns(derived_cols)
        .drop("other_rows")
    )
