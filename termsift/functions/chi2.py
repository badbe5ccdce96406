"""Contingency cells and the chi-square score of a (class, term) pair."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

CELLS_COMPAT = "compat"
CELLS_TEXTBOOK = "textbook"


def chi2(n: Column, a: Column, b: Column, c: Column, d: Column) -> Column:
    """``N(AD - BC)^2 / ((A+B)(A+C)(B+D)(C+D))`` in double precision; 0 if the denominator is 0.

    Every product is taken in doubles, so no 64-bit product can wrap around.
    """
    a, b, c, d = (x.cast("double") for x in (a, b, c, d))
    x = a * d - b * c
    num = n.cast("double") * (x * x)
    den = (a + b) * (a + c) * (b + d) * (c + d)
    return F.when(den == 0, F.lit(0.0)).otherwise(num / den)
