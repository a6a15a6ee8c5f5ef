"""Test data builders. All reviews, products and scores here are synthetic."""

import json
import math
import random
from datetime import datetime, timedelta, timezone
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from feedback_lake import schemas
from feedback_lake.operators.frames import from_dicts
from feedback_lake.sources.tables import SCHEMAS, table_path

DAY_MS = 86_400_000

PHRASES = {
    1: ["broke at once", "total junk", "never again"],
    2: ["rather weak", "hinge came loose", "not as described"],
    3: ["does the job", "so so", "nothing special"],
    4: ["works well", "good value", "minor quirks only"],
    5: ["simply superb", "love it", "best purchase ever"],
}
FILLER = [
    "the cable",
    "my desk",
    "café",
    "ﬁts",
    "after a week",
    "Ｕｓｂ hub",
    "箱",
    "a_b",
    "x",
    "42",
]


def utc(*parts: int) -> datetime:
    return datetime(*parts, tzinfo=timezone.utc)


def epoch_ms(*parts: int) -> int:
    return int(utc(*parts).timestamp() * 1000)


def review(**overrides) -> dict:
    """Build a valid raw review, with optional field overrides."""
    return {
        "rating": 5.0,
        "title": "Great",
        "text": "Works well",
        "asin": "VARIANT1",
        "parent_asin": "PARENT1",
        "user_id": "USER1",
        "timestamp_ms": 1_700_000_000_000,
        "helpful_vote": 2,
        "verified_purchase": True,
        "ingested_at": utc(2023, 11, 15),
        **overrides,
    }


def product(key: str | None = "PARENT1", **overrides) -> dict:
    """Build a crawled product record, with optional field overrides."""
    defaults = {
        "shard_name": "a",
        "title": "Hub",
        "main_category": "Cables",
        "store": "Shop",
    }
    return {"parent_asin": key, "price": "9.5", **defaults, **overrides}


def with_source_rows(rows: list[dict]) -> list[dict]:
    return [{"source_row": row_number, **row} for row_number, row in enumerate(rows, 1)]


def raw_reviews(spark, rows):
    return from_dicts(spark, with_source_rows(rows), schemas.RAW_REVIEWS)


def raw_products(spark, rows):
    return from_dicts(spark, with_source_rows(rows), schemas.RAW_PRODUCTS)


def review_line(**overrides) -> str:
    record = review(**overrides)
    record["timestamp"] = record["timestamp_ms"]
    return json.dumps({key: record[key] for key in schemas.REVIEW_RECORD.names})


def product_line(key: str | None = "PARENT1", **overrides) -> str:
    return json.dumps(product(key, **overrides))


def line_rows(
    lines: list[str], file_name: str = "a.jsonl", start: int = 1, step: int = 1
):
    return [
        {"line_no": start + index * step, "file_name": file_name, "line": line}
        for index, line in enumerate(lines)
    ]


def make_lines_df(spark, lines: list[str], **line_options):
    return from_dicts(spark, line_rows(lines, **line_options), schemas.LINES)


def write_jsonl(path: Path, lines: list[str]) -> str:
    """Write a JSONL file and return the path of its parent directory."""
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_bytes("".join(f"{line}\n" for line in lines).encode())
    return str(path.parent)


def write_rows(path: Path, rows: list[dict], schema) -> str:
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(rows, to_arrow_schema(schema)), path)
    return str(path)


def write_tables(folder: Path, **tables: list[dict]) -> str:
    """Write all input tables to a data directory. Omitted tables are written empty."""
    for name, schema in SCHEMAS.items():
        write_rows(Path(table_path(folder, name)), tables.get(name, []), schema)
    return str(folder)


def read_rows(data_dir: str, table: str) -> list[dict]:
    return pq.read_table(table_path(data_dir, table)).to_pylist()


def read_text(folder: Path | str, pattern: str) -> str:
    """Concatenate the contents of a directory's matching part files in path order."""
    return b"".join(
        path.read_bytes() for path in sorted(Path(folder).glob(pattern))
    ).decode()


def make_sentiment_reviews(count: int, seed: int = 0) -> list[dict]:
    """Generate valid reviews whose text correlates with the rating. About a third share one product."""
    rng = random.Random(seed)
    reviews = []
    for _ in range(count):
        rating = rng.choice([1, 2, 3, 4, 5, 5])
        sentiment = rating if rng.random() < 0.85 else rng.randint(1, 5)
        review_ts = utc(2020, 1, 1) + timedelta(hours=rng.randrange(4 * 365 * 24))
        reviews.append(
            review(
                rating=float(rating),
                title=rng.choice(PHRASES[sentiment]).title(),
                text=" ".join(
                    [*rng.choices(FILLER, k=4), *rng.choices(PHRASES[sentiment], k=2)]
                ),
                parent_asin=rng.choice(
                    ["P0", f"P{rng.randrange(12)}", f"P{rng.randrange(30)}"]
                ),
                user_id=f"Ü{rng.randrange(count // 3)}",
                timestamp_ms=int(review_ts.timestamp() * 1000),
                helpful_vote=rng.choice([0, 0, 1, 7, -1, None]),
                verified_purchase=rng.choice([True, True, False, None]),
                ingested_at=review_ts + timedelta(hours=rng.choice([1, 72, 73, 9000])),
            )
        )
    return reviews


def _make_dirty_reviews(rng: random.Random) -> list[dict]:
    reviews = make_sentiment_reviews(500)
    duplicates = [
        {
            **original,
            "text": original["text"].replace(" ", rng.choice([" ", "\t\n", "\u2003 "])),
            "rating": float(rng.randint(1, 5)),
            "asin": rng.choice([None, "", "VARIANT1"]),
            "ingested_at": original["ingested_at"]
            + timedelta(days=rng.choice([-400, 0, 400])),
        }
        for original in rng.choices(reviews, k=80)
    ]
    week_ms = 7 * DAY_MS
    burst_start_ms = epoch_ms(2022, 8, 1)
    offsets = [
        0,
        0,
        1,
        week_ms + 1,
        2 * week_ms + 2,
        2 * week_ms + 3,
        2 * week_ms + 4,
        3 * week_ms,
    ]
    burst_reviews = [
        review(
            rating=1.0,
            text="The latch snapped",
            parent_asin=key,
            user_id=f"Ü{index}",
            timestamp_ms=burst_start_ms + offset,
        )
        for key in ("P0", "P29")
        for index, offset in enumerate(offsets)
    ]
    edge_values = {
        "rating": [None, math.nan, math.inf, 0.0, 4.5, 300.0],
        "parent_asin": [None, "", "\u00a0", " P1\u3000", "p1", "P1\u200b"],
        "user_id": [None, "\x85", "\x1f", " Ü1\t"],
        "timestamp_ms": [
            None,
            0,
            -1,
            9223372036854,
            -9223372036854,
            9223372036855,
            -(2**63),
        ],
        "helpful_vote": [2**53, -(2**40)],
        "text": [None, "", "...", "long " * 8000, "a\x0bb\x0cc\u2028d\x1ce"],
    }
    edge_cases = [
        review(**{name: value})
        for name, values in edge_values.items()
        for value in values
    ]
    tokenless = [review(title=title, text=" . ") for title in (None, "..", "👍", "a")]
    rows = [
        *reviews,
        *duplicates,
        *burst_reviews,
        *edge_cases,
        *tokenless,
        *[reviews[0]] * 300,
    ]
    rng.shuffle(rows)
    return [{**row, "source_row": 7 * index - 50} for index, row in enumerate(rows)]


def _make_dirty_products(rng: random.Random) -> list[dict]:
    prices = [None, " None ", "NaN", "—", "1e2", "+.5", "5.", "-0"]
    prices += ["-3.5", "8.25d", "1_000", "1e999"]
    text_values = [None, "", " ", "None", "Cables", " Cables\u00a0", "cables", "Audio"]
    rows = [
        product(
            f"P{index}",
            price=prices[index % len(prices)],
            title=rng.choice(text_values),
            main_category=rng.choice(text_values),
            store=rng.choice(text_values),
            average_rating=rng.choice([None, math.nan, math.inf, 4.0, 3.25]),
            features=rng.choice([None, [], [None], ["a", 'b "c"\n']]),
            images=rng.choice([None, [], [None], [{"thumb": "t"}]]),
            details=rng.choice([None, "{}", '{"a": 1}']),
            bought_together=(
                [f" P{index + 1}", None, "GONE", f"P{index}"] if index % 9 else None
            ),
            shard_name=rng.choice("abc"),
        )
        for index in range(27)
    ]
    duplicates = [
        *rows[:4],
        {**rows[1], "store": "Other", "bought_together": ["P20"]},
        {**rows[2], "parent_asin": "P2 "},
        *[
            product("PARENT1", average_rating=rating)
            for rating in (math.nan, None, -math.inf)
        ],
        *[product("LISTS", features=items) for items in ([], None, [None], [""])],
    ]
    return with_source_rows([*rows, *duplicates, product(None), product("\t")])


def _make_dirty_lines(records: list[str], extra_lines: list[str]) -> list[dict]:
    # The malformed lines below are synthetic test data.
    malformed = ["", "  ", "null", "[]", "7", "{", "{}{}", "{},{}", "{}]", "{'a': 1}"]
    malformed.append(records[0][:40])
    lines = [*records, *extra_lines, *malformed * 3, "{}", *records[:20]]
    random.Random(3).shuffle(lines)
    midpoint = len(lines) // 2
    return [
        *line_rows(lines[:midpoint], "b.jsonl", start=-9000, step=97),
        *line_rows(lines[midpoint:], "a.jsonl", start=2**40, step=1001),
        *line_rows(records[:2], "c.JSONL", start=2**50),
        *line_rows(["{", "}"], "a.manifest.json", start=2**51),
    ]


def make_dirty_tables() -> dict[str, list[dict]]:
    """Build small versions of all eight input tables, with dirty data that fits their schemas."""
    rng = random.Random(1)
    scores = [
        None,
        math.nan,
        -0.5,
        0.0,
        0.05,
        0.29,
        0.3,
        0.57,
        0.62,
        0.12345,
        0.95,
        1.0,
        1.5,
    ]
    labels = [0, 0, 0, 0, 1, 1, 1, None, 2]
    predictions = [
        {
            "review_id": f"r{index}",
            "user_id": rng.choice(
                [None, "", 'a,"b"\\', " c\r\n", *map(str, range(30))]
            ),
            "parent_asin": rng.choice(
                ["P0", f"P{rng.randrange(30)}", f"P{index % 40}", None]
            ),
            "rating": rng.choice([1.0, 5.0, None, math.inf]),
            "actual_low_rating": rng.choice(labels),
            "predicted_low_rating": rng.choice(labels),
            "probability_low_rating": rng.choice([*scores, round(rng.random(), 8)]),
            "scored_at": utc(2023, 1, 1) + timedelta(hours=12 * rng.randrange(200)),
        }
        for index in range(400)
    ]
    validation_scores = [
        {
            "review_id": f"r{index}",
            "job_name": job,
            "actual_low_rating": (
                1 if job == "one class" else rng.choice([*labels, index % 2])
            ),
            "probability_low_rating": rng.choice(scores),
        }
        for job, indices in {
            "B": range(150),
            "a": range(50, 200),
            "b": range(200),
            "one class": range(500, 520),
        }.items()
        for index in indices
    ]
    star_predictions = [
        {
            "review_id": f"r{index}",
            "rating": rng.choice([None, 0, 1, 2, 5, 5]),
            "predicted_rating": rng.choice([None, 1, 3, 5, 6]),
        }
        for index in range(200)
    ]
    mistyped_reviews = [
        review_line(
            rating="4.0", helpful_vote="1,204", verified_purchase="true", title=2020
        ),
        review_line(
            rating="five", timestamp_ms="12", verified_purchase="unknown", text=False
        ),
        review_line(parent_asin=7, helpful_vote=2**63),
        review_line(parent_asin=" P3\u00a0"),
    ]
    prices = [None, True, 0, 19.99, "24.48", -1, [], {}, "[]", [1], " null"]
    product_lines = [
        product_line(
            f"P{n + 3}",
            price=prices[n % len(prices)],
            details={"a": 1},
            categories=["x"],
        )
        for n in range(30)
    ]
    mistyped_products = [
        product_line(" P4", features="none", details=[], average_rating="unrated")
    ]
    return {
        "raw_reviews": _make_dirty_reviews(rng),
        "raw_products": _make_dirty_products(rng),
        "review_lines": _make_dirty_lines(
            [review_line(**row) for row in make_sentiment_reviews(300, 2)],
            mistyped_reviews,
        ),
        "product_lines": _make_dirty_lines(
            product_lines, [*mistyped_products, product_line(), product_line(None)]
        ),
        "past_predictions": predictions + predictions[:40],
        "past_validation_scores": validation_scores + validation_scores[:40],
        "past_star_predictions": star_predictions + star_predictions[:10],
        "past_model_terms": [
            {"term": term, "idf": idf, "coefficient": coefficient}
            for term, idf, coefficient in [
                ("junk", 2.0, 3.0),
                ("came loose", 3.5, 2.5),
                ("latch", 4.0, 2.0),
                ("cafe", 1.2, -0.4),
                ("superb", 2.0, -3.0),
                ("works", 0.0, -1.0),
                ("love", math.nan, -2.0),
                ("never seen", 5.0, 1.0),
            ]
        ],
    }
