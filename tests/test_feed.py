"""Feed validation, typing, quarantine, merge and late arrivals on made-up lines."""

from __future__ import annotations

import datetime as dt

import pytest
from termsift.sources.feed import parsed_lines
from tests.fixtures import CORPUS, write_feed, write_reviews

T0 = dt.datetime(2018, 11, 10, tzinfo=dt.timezone.utc)
# Made-up feed lines covering every rule.
LINES = [
    ("f1", 1, T0, '{"reviewText":"good pan","category":"Kitchen","asin":"K2","unixReviewTime":500,"reviewerID":"U4","overall":4}'),
    ("f1", 2, T0, ""),
    ("f1", 3, T0, " \t "),
    ("f1", 4, T0, '{"reviewText":"cut off'),
    ("f1", 5, T0, "{'reviewText':'single','category':'Toy'}"),
    ("f1", 6, T0, '{"ReviewText":"wrong case","category":"Toy"}'),
    ("f1", 7, T0, '{"reviewText":null,"category":"Toy"}'),
    ("f1", 8, T0, '{"reviewText":"number category","category":5}'),
    ("f1", 9, T0, '{"reviewText":"caf\\u00e9","category":"Toy","unixReviewTime":"1541808000","asin":12,"overall":"5"}'),
    ("f1", 10, T0, '{"reviewText":"n/a time","category":"Toy","unixReviewTime":"n/a","extra":{"x":[1]}}'),
    ("f1", 11, T0, "[1, 2]"),
    ("f1", 12, T0, '{"reviewText":"x","category":"Toy"} trailing'),
    ("f2", 1, T0 + dt.timedelta(days=1), '{"reviewText":"newer pan","category":"Kitchen","asin":"K2","unixReviewTime":500,"reviewerID":"U4"}'),
    ("f2", 2, T0, '{"reviewText":"old review","category":"Book","asin":"B9","unixReviewTime":1400000000,"reviewerID":"U9"}'),
]


@pytest.fixture(scope="module")
def folder(tmp_path_factory):
    path = str(tmp_path_factory.mktemp("feed"))
    write_reviews(path, CORPUS)
    return write_feed(path, LINES)


def test_a_line_holds_exactly_one_object(spark):
    # Lines made up to hold more or less than one JSON object.
    good = '{"reviewText": "a", "category": "b"}'
    lines = [good, f" {good}\t", f"{good} {good}", f"{good},{good}", f"{good} x", f"{good},", f"[{good}]", f"{good}]", good[:-1], "1", "null"]
    frame = spark.createDataFrame(list(enumerate(lines)), "line_no int, line string")
    assert sorted(r.line_no for r in parsed_lines(frame).where("reason is null").collect()) == [0, 1]
