"""Alarms for ingestion data quality and model score drift."""

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    aggregate,
    array,
    avg,
    col,
    count,
    count_if,
    first,
    lit,
    ln,
    unix_micros,
    zip_with,
)

from feedback_lake.functions.numbers import total
from feedback_lake.functions.times import HOUR_MICROS, utc_month
from feedback_lake.operators.dedup import first_per_key
from feedback_lake.operators.frames import alias_columns, union_by_name
from feedback_lake.plans.calibration import BINS, probability_bin
from feedback_lake.plans.metrics import filter_valid_probabilities
from feedback_lake.plans.reviews import clean, is_valid


def load_quality_alarms(
    raw: DataFrame, max_reject_pct: int = 10, late_hours: int = 72
) -> DataFrame:
    """Count rejected, accepted, duplicate and late rows per load month; flag high reject rates."""
    load_month = utc_month("ingested_at").alias("load_month")
    input_counts = raw.groupBy(load_month).agg(
        *alias_columns(row_count=count("*"), valid=count_if(is_valid()))
    )
    delay = unix_micros("ingested_at") - unix_micros("review_ts")
    accepted_counts = (
        first_per_key(clean(raw), ["review_id"], "source_row")
        .groupBy(load_month)
        .agg(
            *alias_columns(
                accepted=count("*"), late=count_if(delay > late_hours * HOUR_MICROS)
            )
        )
    )
    row_count = total("row_count")
    rejected_count = row_count - total("valid")
    return (
        union_by_name(input_counts, accepted_counts)
        .groupBy("load_month")
        .agg(
            *alias_columns(
                row_count=row_count,
                rejected_rows=rejected_count,
                accepted_rows=total("accepted"),
                duplicate_rows=total("valid") - total("accepted"),
                late_rows=total("late"),
                reject_share=rejected_count / row_count,
                alarm=rejected_count * 100 > row_count * max_reject_pct,
            )
        )
    )


def score_drift(predictions: DataFrame, psi_threshold: float = 0.2) -> DataFrame:
    """Compute the monthly population stability index (PSI) of scores against the first month."""
    row_count = count("*")
    bin_index = probability_bin()
    shares = array(
        *[(count_if(bin_index == n) + 1) / (row_count + BINS) for n in range(BINS)]
    )
    monthly_stats = (
        filter_valid_probabilities(predictions)
        .groupBy(utc_month("scored_at").alias("score_month"))
        .agg(
            *alias_columns(
                row_count=row_count,
                average_probability=avg("probability_low_rating"),
                shares=shares,
            )
        )
    )
    month_window = Window.orderBy("score_month")
    psi_terms = zip_with(
        "shares", "baseline", lambda cur, base: (cur - base) * ln(cur / base)
    )
    return (
        monthly_stats.withColumn("baseline", first("shares").over(month_window))
        .withColumn(
            "stability_index", aggregate(psi_terms, lit(0.0), lambda acc, x: acc + x)
        )
        .withColumn("alarm", col("stability_index") > psi_threshold)
        .drop("shares", "baseline")
    )
