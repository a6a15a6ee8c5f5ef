"""Complaint terms and themes extracted from each product's low-rated reviews."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    bitwise_not,
    coalesce,
    col,
    collect_list,
    count,
    desc,
    explode,
    expr,
    isnull,
    lit,
    ln,
    log1p,
    posexplode,
    row_number,
    size,
    sort_array,
    struct,
    when,
)

from feedback_lake.functions.labels import is_low_rating
from feedback_lake.functions.numbers import total
from feedback_lake.operators.associations import cluster_by_cooccurrence
from feedback_lake.operators.dedup import first_per_key, top_per_key
from feedback_lake.operators.frames import alias_columns
from feedback_lake.operators.joins import lookup_join
from feedback_lake.operators.scratch import materialize
from feedback_lake.operators.terms import term_totals, words_in_order

MIN_LOW_REVIEWS = 5

# Chi-squared critical value for a p-value of about 0.0001.
THEME_SIGNIFICANCE = 15.0

# Minimum lift (observed / expected co-occurrence) for nearby subjects to count as related.
MIN_RELATED_LIFT = 1.2
NEARBY_SUBJECTS = 8

THEME_NAME_WORDS = 3
NO_THEME = "(other)"

# English stop words, plus the 'br' token from '<br>' tags. These are excluded from themes.
FUNCTION_WORDS = """
    after all an and are as at be br but by can cannot every few for from had has have in is it its
    my no not of off on or our so than that the then they this to too up very was were when will
    with would
""".split()


def _term_usage(
    low_reviews: DataFrame, min_low_reviews: int, min_mentions: int
) -> DataFrame:
    """Compute per-product and overall document frequencies of recurring terms.

    The term appears in `product_reviews` of the product's `product_size` low-rated reviews, and in
    `all_reviews` of all `corpus_size` low-rated reviews.
    """
    usage = materialize(term_totals(low_reviews, "parent_asin").drop("corpus_count"))
    sizes = usage.filter("term IS NULL").selectExpr(
        "parent_asin", "document_count AS product_size"
    )
    (corpus_size,) = sizes.agg(total("product_size")).first()
    terms = usage.filter("term IS NOT NULL").withColumnRenamed(
        "document_count", "product_reviews"
    )
    global_counts = terms.groupBy("term").agg(
        F.sum("product_reviews").alias("all_reviews")
    )
    frequent_terms = lookup_join(
        terms.filter(col("product_reviews") >= min_mentions),
        sizes.filter(col("product_size") >= min_low_reviews),
        ["parent_asin"],
        spread_by="term",
        stored=True,
    )
    global_counts = global_counts.filter(col("all_reviews") >= min_mentions)
    term_stats = lookup_join(
        frequent_terms, global_counts, ["term"], spread_by="parent_asin"
    )
    return term_stats.withColumn("corpus_size", lit(corpus_size))


def complaint_terms(
    facts: DataFrame, limit: int = 10, min_low_reviews: int = MIN_LOW_REVIEWS
) -> DataFrame:
    """Return each product's top terms by TF-IDF score over low-rated reviews."""
    usage = _term_usage(facts.filter(is_low_rating()), min_low_reviews, min_mentions=2)
    scored = usage.selectExpr(
        "parent_asin",
        "term",
        "product_reviews",
        "all_reviews",
        "round(product_reviews * ln(corpus_size / all_reviews), 6) AS score",
    )
    return top_per_key(
        scored, ["parent_asin"], [desc("score"), "term"], limit, "term_rank"
    )


def complaint_themes(
    facts: DataFrame,
    products: DataFrame,
    min_theme_reviews: int = 3,
    min_low_reviews: int = MIN_LOW_REVIEWS,
) -> DataFrame:
    """Group each product's low-rated reviews into complaint themes.

    Subjects are words overrepresented in some product's low-rated reviews. Co-occurring subjects,
    such as 'battery', 'charger' and 'plug', are clustered into a topic. Each review is assigned the
    topic with the most matching words, with ties broken by earliest mention. A topic with at least
    `min_theme_reviews` for a product becomes a theme, named after its most frequent words there.

    The remaining reviews form a final group, so a product's counts sum to its low-rated total. Each
    row has its time range, its review with the most helpful votes, and its `lift` over the topic's
    share of all low-rated reviews. Products with fewer than `min_low_reviews` are excluded.
    """
    columns = ("review_id", "parent_asin", "review_ts", "helpful_vote", "review_text")
    low_reviews = materialize(facts.filter(is_low_rating()).select(*columns))
    mentions = _find_subject_mentions(
        low_reviews, _extract_subjects(low_reviews, min_theme_reviews, min_low_reviews)
    )
    assignments = materialize(_assign_main_topics(mentions))

    helpfulness_key = struct(bitwise_not("helpful_vote"), "review_id", "review_text")
    reviews = low_reviews.join(
        assignments.select("review_id", "topic"), "review_id", "left"
    ).select(
        "parent_asin",
        "topic",
        *alias_columns(
            review_count=lit(1),
            first_review_ts=col("review_ts"),
            last_review_ts=col("review_ts"),
            example=helpfulness_key,
        ),
    )
    frequent_topic = when(col("review_count") >= min_theme_reviews, col("topic"))
    themes = _aggregate_topic_groups(
        _aggregate_topic_groups(reviews).withColumn("topic", frequent_topic)
    )

    product_window = Window.partitionBy("parent_asin")
    rank_window = product_window.orderBy(isnull("topic"), desc("review_count"), "topic")
    return (
        themes.join(
            _describe_topics(assignments, low_reviews.count()),
            ["parent_asin", "topic"],
            "left",
        )
        .withColumn("theme_rank", row_number().over(rank_window))
        .withColumn("low", F.sum("review_count").over(product_window))
        .filter(col("low") >= min_low_reviews)
        .join(products, "parent_asin", "left")
        .selectExpr(
            "parent_asin",
            "product_title",
            "theme_rank",
            f"coalesce(theme, '{NO_THEME}') AS theme",
            "review_count",
            "review_count / low AS share_of_low_reviews",
            "review_count / low / usual_share AS lift",
            "first_review_ts",
            "last_review_ts",
            "example.review_id AS example_review_id",
            "example.review_text AS example_review_text",
        )
    )


def _extract_subjects(
    low_reviews: DataFrame, min_mentions: int, min_low_reviews: int
) -> DataFrame:
    """Return words overrepresented for some product, relative to all low-rated reviews.

    The difference must be significant under the binomial likelihood-ratio test.
    """
    hits = col("product_reviews")
    misses = expr("product_size - product_reviews")
    rate = expr("product_reviews / product_size")
    base_rate = expr("all_reviews / corpus_size")
    miss_llr = when(misses > 0, misses * (log1p(-rate) - log1p(-base_rate))).otherwise(
        0
    )
    g_statistic = F.round(2 * (hits * ln(rate / base_rate) + miss_llr), 6)
    is_content_word = ~col("term").contains(" ") & ~col("term").isin(FUNCTION_WORDS)
    is_subject = (
        is_content_word & (rate > base_rate) & (g_statistic >= THEME_SIGNIFICANCE)
    )
    usage = _term_usage(low_reviews, min_low_reviews, min_mentions)
    return materialize(usage.filter(is_subject).selectExpr("term AS word").distinct())


def _find_subject_mentions(low_reviews: DataFrame, subjects: DataFrame) -> DataFrame:
    """Return one row per review and mentioned subject, with its `position` and `topic`."""
    exploded_words = posexplode(words_in_order("review_text")).alias("position", "word")
    words = low_reviews.select("review_id", "parent_asin", exploded_words)
    mentions = materialize(lookup_join(words, subjects, ["word"]))
    window = (
        Window.partitionBy("review_id")
        .orderBy("position")
        .rowsBetween(1, NEARBY_SUBJECTS)
    )
    contexts = mentions.select(
        "word", collect_list("word").over(window).alias("others")
    )
    cooccurrences = contexts.selectExpr("word AS one", "explode(others) AS other")
    topics = cluster_by_cooccurrence(
        cooccurrences, MIN_RELATED_LIFT, THEME_SIGNIFICANCE
    )
    topics = topics.selectExpr("item AS word", "group AS topic")
    topic_mentions = lookup_join(mentions, topics, ["word"], "left", stored=True)
    return topic_mentions.withColumn("topic", coalesce("topic", "word"))


def _assign_main_topics(mentions: DataFrame) -> DataFrame:
    """Return the main topic and its matching `words` for each review that mentions a subject."""
    topics = mentions.groupBy("review_id", "parent_asin", "topic")
    topics = topics.agg(
        *alias_columns(words=collect_list("word"), position=F.min("position"))
    )
    return first_per_key(topics, ["review_id"], size("words").desc(), "position")


def _describe_topics(assignments: DataFrame, corpus_size: int) -> DataFrame:
    """Return each topic's per-product theme name and its share of all low-rated reviews."""
    keys = ["parent_asin", "topic"]
    counts = (
        assignments.select(*keys, explode("words").alias("word"))
        .groupBy(*keys, "word")
        .count()
    )
    top_words = top_per_key(
        counts, keys, [desc("count"), "word"], THEME_NAME_WORDS, "place"
    )
    theme_name = array_join(
        sort_array(collect_list(struct("place", "word"))).word, ", "
    )
    shares = assignments.groupBy("topic").agg(
        (count("*") / corpus_size).alias("usual_share")
    )
    theme_names = top_words.groupBy(*keys).agg(theme_name.alias("theme"))
    return lookup_join(theme_names, shares, ["topic"], spread_by="parent_asin")


def _aggregate_topic_groups(groups: DataFrame) -> DataFrame:
    return groups.groupBy("parent_asin", "topic").agg(
        *alias_columns(
            review_count=F.sum("review_count"),
            first_review_ts=F.min("first_review_ts"),
            last_review_ts=F.max("last_review_ts"),
            example=F.min("example"),
        )
    )
