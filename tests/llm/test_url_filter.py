"""URL verdicts against a search of all rules. All URLs and rules are made up."""

from __future__ import annotations

import random
import re

from pyspark.sql import functions as F

from termsift.llm import url_filter


def plain(url, rules):
    rest = url.split("://", 1)[1] if url and "://" in url else None
    host = re.match(r"[^/?#]*", rest)[0] if rest is not None else ""
    path = re.match(r"[^?#]*", rest[len(host):])[0] if rest is not None else ""
    host = re.sub("[A-Z]", lambda m: m[0].lower(), host)
    fits = [(len(h + p), h + p, v) for h, p, v in rules if (host == h or host.endswith("." + h)) and path.startswith(p)]
    _, rule, verdict = max(fits, default=(0, None, url_filter.UNLISTED))
    return host, path, rule, verdict


def check(spark, urls, rules):
    pages = spark.createDataFrame([(i, u, "x", 1) for i, u in enumerate(urls)], "page_id long, url string, host string, first int")
    table = spark.createDataFrame(rules, "host string, path string, verdict string")
    got = {row.page_id: tuple(row)[1:] for row in url_filter.judge(pages, table).collect()}
    assert got == {i: plain(u, rules) for i, u in enumerate(urls)}


def test_own_rules_and_odd_urls(spark):
    urls = [None, "", "no scheme", "http://", "https://Example.ORG/es/1?x#y", "http://a.example.org/en/12", "http://org/", "http://org",
            "http://myorg/", "http://x.com/fr/", "http://x.com/de/a", "http://x.com/fr", "http://x.com?u=http://a.org/", "a://b://c.org/",
            "http://x.org:80/es/", "http://É.org/é/", "http://..org//", "http://x.com/de/" + "a" * 5000]
    check(spark, urls, url_filter.RULES)
    check(spark, urls[:4], [])


def test_many_rules(spark):
    rng = random.Random(4)
    host = lambda: ".".join(rng.choice("abcdef") for _ in range(rng.randint(1, 4)))
    path = lambda: "/" + "".join(rng.choice("xy/") for _ in range(rng.randint(0, 4)))
    rules = list({(h, p): (h, p, rng.choice(["allow", "block"])) for h, p in ((host(), path()) for _ in range(300))}.values())
    check(spark, [f"http://{host()}{path()}" for _ in range(3000)], rules)


def test_keys_with_one_equal_hash_differ_in_the_other(spark):
    """Two made-up keys of 16 bytes whose XXH64 with Spark's seed is equal: the second half undoes what the first changed."""
    whole, one, two, four, five = (1 << 64) - 1, 0x9E3779B185EBCA87, 0xC2B2AE3D27D4EB4F, 0x85EBCA77C2B2AE63, 0x27D4EB2F165667C5
    turn = lambda x, n: (x << n | x >> (64 - n)) & whole
    mix = lambda x: turn(x * two & whole, 31) * one & whole
    unmix = lambda x: turn(x * pow(one, -1, 1 << 64) & whole, 33) * pow(two, -1, 1 << 64) & whole
    after = lambda x: (turn((42 + five + 16) & whole ^ mix(x), 27) * one + four) & whole
    keys = [(1, 2), (3, unmix(after(1) ^ after(3) ^ mix(2)))]
    rows = [(b"".join(half.to_bytes(8, "little") for half in key),) for key in keys]
    first, second = url_filter._hashes(F.col("key"))
    (a, b), (c, d) = spark.createDataFrame(rows, "key binary").select(first, second).collect()
    assert a == c and b != d
