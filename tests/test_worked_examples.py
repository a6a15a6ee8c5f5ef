"""Report tests with small, hand-calculated examples covering boundary conditions."""

import math
import random
from datetime import timedelta
from itertools import count

import pytest

from feedback_lake.queries import evaluation, monitoring, products, scoring
from tests.builders import (
    DAY_MS,
    epoch_ms,
    with_source_rows,
    product,
    review,
    utc,
    write_tables,
)
from tests.comparison import collect_rows

# With the intercept of -0.5, 'bad' scores 0.81757448, 'meh' 0.62245933 and 'fine' 0.18242552.
TERMS = [
    {"term": term, "idf": 1.0, "coefficient": coefficient}
    for term, coefficient in {"bad": 2.0, "meh": 1.0, "fine": -1.0}.items()
]

_USER_ID_COUNTER = count()


def reviews(product_id, ratings, text="fine", at=epoch_ms(2023, 7, 1), **overrides):
    """Build one review of the product per rating, each with a unique user ID."""
    common_fields = {
        "parent_asin": product_id,
        "title": "",
        "text": text,
        "timestamp_ms": at,
        **overrides,
    }
    return [
        review(user_id=f"U{next(_USER_ID_COUNTER)}", rating=float(rating))
        | common_fields
        for rating in ratings
    ]


@pytest.fixture
def run(spark, tmp_path):
    def run_query(query, columns, **tables):
        tables = {name: with_source_rows(rows) for name, rows in tables.items()}
        data_dir = write_tables(tmp_path, past_model_terms=TERMS, **tables)
        result_df = query(spark, data_dir).select(*columns.split())
        return [
            tuple(row.values()) for row in collect_rows(result_df, *result_df.columns)
        ]

    return run_query


def close(*rows):
    return [pytest.approx(row, abs=1e-8) for row in rows]


def test_complaint_themes_group_related_terms_into_two_themes(run):
    term_groups = [
        ["battery", "charger", "plug", "drains"],
        ["hinge", "casing", "cracked", "latch"],
    ]
    rng = random.Random(0)
    rows = reviews("OTHER", [1] * 900, "really disappointing")
    for terms, review_count in zip(term_groups, (200, 150)):
        for _ in range(review_count):
            complaint = " and the ".join(rng.sample(terms, rng.randint(1, 3)))
            rows += reviews("A", [1], f"really disappointing, the {complaint}")
    rows += reviews("A", [2] * 7, "really disappointing") + reviews(
        "A", [5] * 9, "battery"
    )
    rows += reviews("TOO FEW", [1] * 4, "battery")
    columns = "parent_asin theme_rank review_count theme"
    power_theme, build_theme, fallback_theme, other_product_theme = run(
        products.complaint_themes, columns, raw_reviews=rows
    )
    assert (power_theme[:3], build_theme[:3]) == (("A", 1, 200), ("A", 2, 150))
    assert set(power_theme[3].split(", ")) < set(term_groups[0]) and set(
        build_theme[3].split(", ")
    ) < set(term_groups[1])
    assert (fallback_theme, other_product_theme) == (
        ("A", 3, 7, "(other)"),
        ("OTHER", 1, 900, "(other)"),
    )


def test_complaint_themes_are_not_truncated_per_product(run):
    rows = [row for n in range(10, 35) for row in reviews("A", [1] * 8, f"fault{n}")]
    rows += reviews("OTHER", [1] * 2000, "disappointing")
    themes = run(
        products.complaint_themes,
        "parent_asin theme review_count lift",
        raw_reviews=rows,
    )
    assert themes[:-1] == close(*[("A", f"fault{n}", 8, 11.0) for n in range(10, 35)])


def test_complaint_terms_require_five_low_ratings_and_two_mentions(run):
    rows = reviews("A", [1, 2], "leak leak") + reviews("A", [1, 1], "slow")
    rows += (
        reviews("A", [2], "once")
        + reviews("A", [3], "once")
        + reviews("B", [1] * 4, "slow")
    )
    columns = "term_rank parent_asin term product_reviews all_reviews score"
    # Expected scores are 2 * ln(9 / 2) and 2 * ln(9 / 6).
    assert run(products.product_complaint_terms, columns, raw_reviews=rows) == [
        (1, "A", "leak", 2, 2, 3.008155),
        (2, "A", "leak leak", 2, 2, 3.008155),
        (3, "A", "slow", 2, 6, 0.81093),
    ]


def test_emerging_issues_include_exact_20_point_rise_over_six_month_baseline(run):
    january_start_ms = epoch_ms(2023, 1, 1)
    december_end_ms = epoch_ms(2023, 1, 1) - 1
    rows = reviews("A", [1, 1, 5, 5, 5], at=january_start_ms) + reviews(
        "A", [1, 1, 2, 5, 5]
    )
    rows += reviews("OLD BASELINE", [5] * 5, at=december_end_ms) + reviews(
        "OLD BASELINE", [1] * 5
    )
    rows += reviews("FEW", [5] * 5, at=january_start_ms) + reviews("FEW", [1] * 4)
    rows += reviews("SMALL RISE", [5] * 5, at=january_start_ms) + reviews(
        "SMALL RISE", [1, *[5] * 5]
    )
    columns = (
        "parent_asin review_month baseline_review_count baseline_low_count share_rise"
    )
    actual = run(products.emerging_product_issues, columns, raw_reviews=rows)
    assert actual == close(("A", "2023-07", 5, 2, 0.2))


def test_risk_confidence_ranks_many_low_ratings_above_single_low_rating(run):
    rows = reviews("ONE", [1]) + reviews("HALF", [1, 5] * 5) + reviews("NONE", [5])
    product_rows = [
        product("ONE"),
        product("HALF"),
        product("NONE", main_category=None),
    ]
    columns = "parent_asin rate_lower rate_upper category_rank"
    assert run(
        products.product_risk_confidence,
        columns,
        raw_reviews=rows,
        raw_products=product_rows,
    ) == [
        ("HALF", 0.23659, 0.76341, 1),
        ("NONE", 0.0, 0.793457, 1),
        ("ONE", 0.206543, 1.0, 2),
    ]


def test_single_rating_residual_is_split_between_product_and_reviewer_effects(run):
    # Both effects converge to the fixed point of x = (2 - x) / 6, which is 2 / 7.
    rows = reviews("A", [5]) + reviews("B", [1])
    actual = run(
        products.reviewer_adjusted_ratings,
        "parent_asin adjusted_rating",
        raw_reviews=rows,
    )
    assert actual == close(("A", 3 + 2 / 7), ("B", 3 - 2 / 7))


def test_scorecard_counts_reviews_under_90_days_old_as_recent(run):
    cutoff_ms = epoch_ms(2023, 7, 1) - 90 * DAY_MS
    rows = reviews("A", [1], "bad", verified_purchase=None) + reviews(
        "A", [5], at=cutoff_ms + 1
    )
    rows += reviews("A", [2, 5, 5], at=cutoff_ms) + reviews("B", [1] * 4)
    columns = """parent_asin verified_share average_probability recent_review_count
        recent_low_share earlier_low_share riskiest_review_text"""
    product_rows = [product("A"), product("B")]
    actual = run(
        scoring.product_scorecard, columns, raw_reviews=rows, raw_products=product_rows
    )
    assert actual == close(("A", 0.8, 0.309455312, 2, 0.5, 1 / 3, "bad"))


def test_follow_up_queue_keeps_top_ten_by_probability_then_votes(run):
    rows = [
        row for n in range(11) for row in reviews("A", [1], f"meh v{n}", helpful_vote=n)
    ]
    rows += (
        reviews("A", [5], "bad")
        + reviews("A", [1], "fine")
        + reviews("UNKNOWN", [3], "meh")
    )
    columns = "store queue_position review_text"
    assert run(
        scoring.follow_up_queue, columns, raw_reviews=rows, raw_products=[product("A")]
    ) == [
        (None, 1, "meh"),
        ("Shop", 1, "bad"),
        *[("Shop", position, f"meh v{12 - position}") for position in range(2, 11)],
    ]


def test_model_approval_requires_higher_f1_without_recall_regression(run):
    labels = [1, 1, 1, 0, 0]
    scores_by_job = {
        "a": [0.62, 0.9, 0.9, 0.9, 0.9],
        "b": [0.619, 0.9, 0.9, 0.1, 0.1],
        "c": [0.62, 0.9, 0.9, 0.1, 0.1],
        "d": [1.0, 1.0, 1.0, 0.0, None],
    }
    rows = [
        dict(
            job_name=name,
            review_id=str(i),
            actual_low_rating=labels[i],
            probability_low_rating=p,
        )
        for name, scores in scores_by_job.items()
        for i, p in enumerate(scores)
    ]
    columns = "job_name shared_reviews fixed_reviews broken_reviews f1 recall approved"
    assert run(
        evaluation.model_approval, columns, past_validation_scores=rows * 2
    ) == close(
        ("b", 5, 2, 1, 0.8, 2 / 3, False),
        ("c", 5, 1, 0, 1.0, 1.0, True),
        ("d", 4, 0, 0, 1.0, 1.0, False),
    )


def test_score_drift_uses_ten_bins_and_first_month_as_baseline(run):
    scores_by_month = {1: [0.3] * 10 + [None, 1.1], 2: [0.399] * 10, 3: [0.299] * 10}
    rows = [
        {
            "review_id": "r",
            "probability_low_rating": score,
            "scored_at": utc(2023, month, 1),
        }
        for month, scores in scores_by_month.items()
        for score in scores
    ]
    columns = "score_month row_count stability_index alarm"
    # In March, two bins swap proportions (11 / 20 and 1 / 20) relative to the baseline.
    assert run(monitoring.score_drift, columns, past_predictions=rows) == close(
        ("2023-01", 10, 0, False),
        ("2023-02", 10, 0, False),
        ("2023-03", 10, math.log(11), True),
    )


def test_vocabulary_drift_counts_unigrams_and_bigrams(run):
    rows = reviews("A", [1], "bad new new") + reviews("A", [1], "new")
    rows += reviews("A", [1], "!", at=epoch_ms(2023, 1, 1) - 1)
    columns = """review_year review_count term_occurrences unknown_occurrences
        distinct_unknown_terms uncovered_reviews unknown_share"""
    assert run(monitoring.vocabulary_drift, columns, raw_reviews=rows) == close(
        (2022, 1, 0, 0, 0, 1, None), (2023, 2, 6, 5, 3, 1, 5 / 6)
    )


def test_load_quality_alarms_above_ten_percent_rejected_and_counts_late_after_three_days(
    run,
):
    ingested_at = utc(2023, 7, 4)
    rows = reviews("A", [5] * 8 + [9], ingested_at=ingested_at)
    rows += reviews("A", [5], ingested_at=ingested_at + timedelta(microseconds=1))
    rows += [{**row, "ingested_at": utc(2023, 8, 1)} for row in rows[:9]]
    columns = "load_month rejected_rows accepted_rows duplicate_rows late_rows alarm"
    assert run(monitoring.load_quality_alarms, columns, raw_reviews=rows) == [
        ("2023-07", 1, 9, 0, 1, False),
        ("2023-08", 1, 0, 8, 0, True),
    ]
