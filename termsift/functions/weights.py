"""TF-IDF weights."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

IDF_FLOOR = "floor"
IDF_REAL = "real"


def idf(n: int, df: Column, kind: str = IDF_FLOOR) -> Column:
    """Inverse document frequency for a corpus of ``n`` documents.

    ``floor`` is ``ln(floor(n / df))`` with an integer quotient, the weighting of
    the original feature job; ``real`` is the ordinary ``ln(n / df)``.
    """
    if kind == IDF_FLOOR:
        quotient = (F.lit(n).cast("long") - F.lit(n).cast("long") % df) / df
        return F.ln(quotient)
    if kind == IDF_REAL:
        return F.ln(F.lit(n).cast("double") / df)
    raise ValueError(f"unknown idf kind {kind!r}")


def positive_weight(n: int, df: Column, kind: str = IDF_FLOOR) -> Column:
    """True where a term's weight is above zero, decided from ``df`` alone.

    With ``floor``, ``ln(floor(n/df)) > 0`` holds exactly when ``2*df <= n``;
    with ``real`` when ``df < n``. Stating the test on ``df`` lets Spark filter
    the small document-frequency side before it is joined to the postings.
    """
    if kind == IDF_FLOOR:
        return df * 2 <= F.lit(n)
    if kind == IDF_REAL:
        return df < F.lit(n)
    raise ValueError(f"unknown idf kind {kind!r}")
