"""Builders for small test input tables. All reviews, products and corrupt lines are synthetic."""

import json
import math
import random
from datetime import datetime, timedelta, timezone
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from reviewlens.sources import tables

ALL_TABLES = (
    tables.REVIEWS,
    tables.PRODUCTS,
    tables.REVIEW_LINES,
    tables.PRODUCT_LINES,
    tables.REVIEW_UPDATES,
    tables.SCORE_LOG,
    tables.SAVED_MODEL,
    tables.STOP_WORDS,
)

NEW_YEAR_2024_MS = 1_704_067_200_000
MS_PER_DAY = 86_400_000
JULY_2024 = datetime(2024, 7, 1, tzinfo=timezone.utc)

_PHOTO = {"image_url": "a.jpg", "attachment_type": "IMAGE"}
_WORDS = (
    "Fit!",
    "fits",
    "outfit",
    "the",
    "NOT",
    "not,",
    "fabric",
    "Colour",
    "size",
    "ÉTÉ",
    "😍",
    "ｚ",
    "it’s",
    "",
)
_SEPARATORS = (" ", " ", " ", "  ", "\t", "\n", "\x0b", "\f", "\r\n", "\xa0")
_PRICES = (
    "19.99",
    "19.99",
    "$1,299.00",
    "18.",
    ".99",
    "-5",
    "10 - 20",
    "1.5 - 2.5",
    ".",
    "",
    "None",
    "１２",
    None,
)


def make_review(review_id: int, **overrides) -> dict:
    """Build a raw review from default values and ``overrides``."""
    defaults = {
        "review_id": review_id,
        "rating": 5.0,
        "title": "Nice",
        "text": "soft warm scarf",
        "images": [],
        "asin": "P1",
        "parent_asin": "P1",
        "user_id": "U1",
        "timestamp": NEW_YEAR_2024_MS,
        "helpful_vote": 0,
        "verified_purchase": True,
    }
    return {**defaults, **overrides}


def update(
    update_id: int,
    review_id: int,
    day_offset: int,
    *,
    is_deleted: bool = False,
    **overrides,
) -> dict:
    """Build a review change record dated ``day_offset`` days after 1 July 2024."""
    payload = (
        {"review_id": review_id} if is_deleted else make_review(review_id, **overrides)
    )
    return {
        "update_id": update_id,
        "changed_at": JULY_2024 + timedelta(day_offset),
        "is_deleted": is_deleted,
        **payload,
    }


def _to_line_rows(lines: list) -> list[dict]:
    return [
        {"line_id": n, "source_file": f"part-{n % 2}.jsonl", "line": line}
        for n, line in enumerate(lines)
    ]


def _make_edge_case_content(rng: random.Random) -> dict:
    text = "".join(
        rng.choice(_WORDS) + rng.choice(_SEPARATORS)
        for _ in range(rng.choice((1, 3, 12, 60)))
    )
    boundary_length_text = "x" * rng.choice(
        (49, 50, 149, 150, 299, 300, 499, 500, 999, 1000)
    )
    recent_ms = NEW_YEAR_2024_MS + rng.randrange(-1100, 60) * MS_PER_DAY
    return {
        "rating": rng.choice((1.0, 1.0, 1.0, 2.0, 4.5, 5.0, 5.0, 0.0, 7.0, None)),
        "title": rng.choice(("Nice", "", None)),
        "text": rng.choice(
            (
                text,
                text,
                text,
                text.strip(),
                " " + text,
                boundary_length_text,
                "",
                " \t",
                None,
            )
        ),
        "images": rng.choice(([], [], [_PHOTO], [None], [_PHOTO, _PHOTO], None)),
        "parent_asin": rng.choice(
            ("HOT", "HOT", "HOT", "hot", "", None, *(f"P{n}" for n in range(8)))
        ),
        "user_id": rng.choice(("", None, f"U{rng.randrange(50)}")),
        "timestamp": rng.choice(
            (
                recent_ms,
                recent_ms,
                recent_ms,
                NEW_YEAR_2024_MS,
                NEW_YEAR_2024_MS - 1,
                -1,
                None,
            )
        ),
        "helpful_vote": rng.choice((0, 0, 0, 1, 1, 40, -1, None)),
        "verified_purchase": rng.choice((True, True, False, None)),
    }


def _make_edge_case_lines(
    records: list[dict], type_mismatches: list[dict]
) -> list[dict]:
    valid_lines = [
        json.dumps(record, ensure_ascii=n % 2 == 0) for n, record in enumerate(records)
    ]
    malformed_lines = [
        None,
        "",
        "  ",
        "null",
        "404",
        "[1, 2]",
        f"[{valid_lines[0]}]",
        valid_lines[0][:-1],
        valid_lines[0] + "}",
        valid_lines[0] * 2,
    ]
    edge_case_lines = [
        "{}",
        valid_lines[0],
        f" {valid_lines[1]} ",
        '{"crawl": {"title": 3}}',
    ]
    return _to_line_rows(
        [
            *valid_lines,
            *malformed_lines,
            *edge_case_lines,
            *map(json.dumps, type_mismatches),
        ]
    )


def make_edge_case_rows(seed: int = 1) -> dict[str, list[dict]]:
    """Build rows for every table. A third of the reviews duplicate one review, whose product key is also duplicated."""
    rng = random.Random(seed)
    reviews = [make_review(n, **_make_edge_case_content(rng)) for n in range(400)]
    reviews += [
        make_review(400, rating=math.nan, text=""),
        make_review(-1, text="fits well " * 3000 + "colour"),
    ]
    reviews += (
        rng.sample(reviews, 20)
        + [make_review(401, parent_asin="HOT", rating=1.0, helpful_vote=2)] * 210
    )
    rng.shuffle(reviews)
    products = [
        {
            "parent_asin": rng.choice(
                ("HOT", "HOT", "HOT", "", None, "UNSOLD", *(f"P{n}" for n in range(6)))
            ),
            "title": rng.choice(("Scarf", "", None)),
            "price": rng.choice(_PRICES),
            "main_category": rng.choice(("Clothing", "Clothing ", "Shoes", None)),
            "store": rng.choice(("A, Ltd.", "a, ltd.", "B", None)),
        }
        for _ in range(40)
    ]
    updated_ids = [rng.choice((401, rng.randrange(380, 430))) for _ in range(120)]
    updates = [
        update(
            n,
            review_id,
            rng.randrange(5),
            is_deleted=n % 4 == 0,
            **_make_edge_case_content(rng),
        )
        for n, review_id in enumerate(updated_ids)
    ]
    scores = [
        {
            "review_id": rng.choice((401, rng.randrange(450), rng.randrange(450))),
            "model_name": name,
            "scored_at": rng.choice(
                (None, JULY_2024, JULY_2024 - timedelta(microseconds=1))
            ),
            "probability": rng.choice(
                (*[rng.random()] * 4, 0.0, 0.3, 0.5, 1.0, -1.0, math.nan, None)
            ),
            "audit_votes": rng.choice(votes),
        }
        for name, votes in {
            "a/b=c": (0, 1, 5, None),
            "": (0, 1),
            "none": (0, -1),
            "every": (2,),
        }.items()
        for _ in range(120)
    ]
    review_type_mismatches = [
        {"rating": "5"},
        {"text": 7},
        {"helpful_vote": 1.5},
        {"images": "none"},
        {"images": [3]},
    ]
    weights = {
        "INTERCEPT": -0.4,
        "": 0.1,
        "fit!": 0.5,
        "the": 9.0,
        "été": -0.3,
        "two words": 4.0,
        "Colour": 3.0,
    }
    return {
        "reviews": reviews,
        "products": products + products[:3],
        "review_lines": _make_edge_case_lines(
            [_make_edge_case_content(rng) for _ in range(40)], review_type_mismatches
        ),
        "product_lines": _make_edge_case_lines(
            products, [{"price": 12.5}, {"store": False}, {"title": ["untitled"]}]
        ),
        "review_updates": updates + updates[:10],
        "score_log": [*scores, *scores[:10], {"review_id": 1, "model_name": "failing"}],
        "saved_model": [
            {"feature": term, "idf": 1.5, "coefficient": value}
            for term, value in weights.items()
        ],
        "stop_words": [{"word": word} for word in ("the", "not", "it's")],
    }


def write_rows(path: Path, table: tables.Table, rows: list[dict]) -> None:
    """Write ``rows`` as one Parquet file with the declared schema of ``table``."""
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(rows, to_arrow_schema(table.schema)), path)


def write_all_tables(data_dir: Path, rows_by_table: dict[str, list[dict]]) -> str:
    """Write every table to ``data_dir``; tables missing from ``rows_by_table`` are written empty."""
    for table in ALL_TABLES:
        write_rows(Path(table.path(data_dir)), table, rows_by_table.get(table.name, []))
    return str(data_dir)
