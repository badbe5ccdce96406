"""Exact de-duplication and key-based merging of review records."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MERGE_KEY = ("asin", "unixReviewTime", "reviewerID")


def exact_distinct(rows: DataFrame) -> DataFrame:
    """One copy of each distinct row, comparing every column (nested ones too, null equal to null).

    Copies are combined in each task before the shuffle, so a row repeated
    many times does not send every copy to one task.
    """
    return rows.distinct()


def latest_per_key(records: DataFrame, key=MERGE_KEY, order=("ingested_at", "source_file", "line_no")) -> DataFrame:
    """The record with the greatest ``order`` tuple for each key.

    ``max_by`` is a combinable aggregate, so a key with very many records is
    reduced in every task before its group is shuffled.
    """
    fields = [c for c in records.columns if c not in key]
    best = F.max_by(F.struct(*fields), F.struct(*order))
    return records.groupBy(*key).agg(best.alias("_best")).select(*key, "_best.*")


def upsert_reviews(reviews: DataFrame, feed: DataFrame, applied: DataFrame | None = None) -> tuple[DataFrame, DataFrame]:
    """Merge ``feed`` records into ``reviews``; returns ``(merged, applied lines)``.

    For every complete key present in the feed, the latest feed record
    (``ingested_at``, then ``source_file``, then ``line_no``) replaces all
    review rows with that key. Records with a null key part are appended.
    ``applied`` lists feed lines ``(source_file, line_no)`` merged by an
    earlier run; they are not appended again.
    """
    columns = reviews.columns
    if applied is not None:
        feed = feed.join(applied, ["source_file", "line_no"], "left_anti")
    complete = F.col("asin").isNotNull() & F.col("unixReviewTime").isNotNull() & F.col("reviewerID").isNotNull()
    keyed = feed.where(complete)
    loose = feed.where(~complete)
    latest = latest_per_key(keyed.select(*columns, "ingested_at", "source_file", "line_no"))
    kept = reviews.join(latest.select(*MERGE_KEY), list(MERGE_KEY), "left_anti")
    merged = kept.unionByName(latest.select(*columns)).unionByName(loose.select(*columns))
    return merged.select(*columns), feed.select("source_file", "line_no")
