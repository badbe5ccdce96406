"""Small input folders built by the tests themselves.

All rows are made up for the tests.
"""

from __future__ import annotations

import os

import pyarrow as pa
import pyarrow.parquet as pq

REVIEW_SCHEMA = pa.schema([
    ("reviewerID", pa.string()),
    ("asin", pa.string()),
    ("reviewerName", pa.string()),
    ("reviewText", pa.string()),
    ("overall", pa.float64()),
    ("summary", pa.string()),
    ("unixReviewTime", pa.int64()),
    ("reviewTime", pa.string()),
    ("category", pa.string()),
])

# The eight-review corpus: three categories, one review made only of stop words.
CORPUS = [
    ("B1", 100, "U1", "Book", "Great book, good plot. The plot is long!"),
    ("B2", 200, "U2", "Book", "Good book; slow plot"),
    ("B3", 300, "U1", "Book", "It's a great book"),
    ("K1", 400, "U3", "Kitchen", "Sharp knife, GOOD steel. Very sharp."),
    ("K2", 500, "U4", "Kitchen", "Great pan and good knife"),
    ("T1", 600, "U5", "Toy", "Fun fun FUN toy, good for kids"),
    ("T2", 700, "U6", "Toy", "Great toy, isn't cheap"),
    ("T3", 800, "U7", "Toy", "This is not for you"),
]
STOP_WORDS = ["the", "is", "it", "very", "and", "for", "this", "not", "you"]


def write_reviews(folder: str, rows, stop_words=STOP_WORDS) -> str:
    """Write ``(asin, time, reviewer, category, text)`` rows and a stop list as Parquet tables."""
    os.makedirs(folder, exist_ok=True)
    columns = {name: [] for name in REVIEW_SCHEMA.names}
    for asin, time, reviewer, category, text in rows:
        columns["reviewerID"].append(reviewer)
        columns["asin"].append(asin)
        columns["reviewerName"].append(None)
        columns["reviewText"].append(text)
        columns["overall"].append(5.0)
        columns["summary"].append(None)
        columns["unixReviewTime"].append(time)
        columns["reviewTime"].append(None)
        columns["category"].append(category)
    pq.write_table(pa.table(columns, schema=REVIEW_SCHEMA), os.path.join(folder, "reviews.parquet"))
    pq.write_table(pa.table({"word": pa.array(stop_words, pa.string())}), os.path.join(folder, "stop_words.parquet"))
    return folder


def write_feed(folder: str, lines) -> str:
    """Write ``(source_file, line_no, ingested_at, line)`` rows as the review_lines table."""
    os.makedirs(folder, exist_ok=True)
    table = pa.table({
        "source_file": pa.array([r[0] for r in lines], pa.string()),
        "line_no": pa.array([r[1] for r in lines], pa.int64()),
        "ingested_at": pa.array([r[2] for r in lines], pa.timestamp("us", tz="UTC")),
        "line": pa.array([r[3] for r in lines], pa.string()),
    })
    pq.write_table(table, os.path.join(folder, "review_lines.parquet"))
    return folder
