"""Measure how well a saved model's vocabulary covers the reviews."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count_if, expr, isnull, lit, try_divide

from feedback_lake.functions.numbers import total, sum_if
from feedback_lake.models.text_model import TextModel
from feedback_lake.operators.frames import alias_columns
from feedback_lake.operators.terms import term_totals


def vocabulary_drift(facts: DataFrame, model_terms: DataFrame) -> DataFrame:
    """Count out-of-vocabulary terms, their occurrences and reviews with no known terms, by year."""
    vocabulary_df = model_terms.select("term", lit(1.0).alias("idf"))
    reviews = facts.select("review_id", "review_year", "review_text")
    is_oov = expr("term IS NOT NULL AND idf IS NULL")
    term_stats_df = (
        term_totals(reviews, "review_year")
        .join(vocabulary_df, "term", "left")
        .groupBy("review_year")
        .agg(
            *alias_columns(
                review_count=sum_if(isnull("term"), "document_count"),
                term_occurrences=total("corpus_count"),
                unknown_occurrences=sum_if(is_oov, "corpus_count"),
                distinct_unknown_terms=count_if(is_oov),
            )
        )
    )
    uncovered_df = (
        TextModel.from_frame(vocabulary_df, intercepts={})
        .with_margins(reviews)
        .groupBy("review_year")
        .agg(count_if(col("margins.known_terms") == 0).alias("uncovered_reviews"))
    )
    oov_rate = try_divide("unknown_occurrences", "term_occurrences")
    return term_stats_df.join(uncovered_df, "review_year").withColumn(
        "unknown_share", oov_rate
    )
