"""Document keys of review rows."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def doc_key(asin: Column, review_time: Column, reviewer: Column, row_id: Column) -> Column:
    """``asin;unixReviewTime;reviewerID``, each null part replaced by the row id.

    Parts are used verbatim (leading zeros, case and white space kept); the
    time is written in decimal.
    """
    rid = row_id.cast("string")
    return F.concat_ws(
        ";",
        F.coalesce(asin, rid),
        F.coalesce(review_time.cast("string"), rid),
        F.coalesce(reviewer, rid),
    )


def full_doc_key(asin: Column, review_time: Column, reviewer: Column) -> Column:
    """The key built only from non-null parts; null when any part is missing."""
    return F.when(
        asin.isNotNull() & review_time.isNotNull() & reviewer.isNotNull(),
        F.concat_ws(";", asin, review_time.cast("string"), reviewer),
    )


def utc_day(epoch_seconds: Column) -> Column:
    """The UTC calendar day of an epoch-seconds value, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(epoch_seconds / F.lit(86_400)).cast("int"))
