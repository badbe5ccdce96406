"""Per-class random samples that never leave a class empty."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# 2**53: uniform draws are the top 53 bits of a 64-bit row hash.
_UNIT = float(1 << 53)


def row_draw(row_id: str, seed: int) -> F.Column:
    """A pseudo-random number in [0, 1) fixed by the row id and the seed.

    Unlike ``rand()``, the draw does not depend on partitioning, so a
    recomputed task picks the same rows.
    """
    bits = F.shiftrightunsigned(F.xxhash64(F.col(row_id), F.lit(seed)), 11)
    return bits.cast("double") / F.lit(_UNIT)


def stratified_sample(rows: DataFrame, fraction: float, label: str = "category", seed: int = 17, row_id: str = "row_id") -> DataFrame:
    """Each row is kept with probability ``fraction``; a class with no kept row gets one row.

    The stand-in row is the class's row with the smallest draw, found with a
    combinable ``min_by`` aggregate, so a very large class is reduced in each
    task before its group is shuffled.
    """
    drawn = rows.withColumn("_draw", row_draw(row_id, seed))
    chosen = drawn.where(F.col("_draw") < F.lit(fraction))
    fallback = (
        drawn.groupBy(label)
        .agg(F.min_by(F.struct(*[c for c in rows.columns if c != label]), F.col("_draw")).alias("_row"),
             F.min("_draw").alias("_min"))
        .where(F.col("_min") >= F.lit(fraction))
        .select(label, "_row.*")
    )
    return chosen.drop("_draw").unionByName(fallback)
