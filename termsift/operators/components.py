"""Connected components of a link table, as a logarithmic number of joins.

Links are rewritten in turns: a node's larger neighbours are linked to its
smallest neighbour, then its smaller neighbours are. Every component becomes
a star around its smallest node, and long chains halve with each round.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _downward(links: DataFrame) -> DataFrame:
    """Distinct links from the larger to the smaller node; self-links and nulls go."""
    return links.where(F.col("high") != F.col("low")).select(
        F.greatest("high", "low").alias("high"), F.least("high", "low").alias("low")
    ).distinct()


def _signature(links: DataFrame) -> tuple:
    mark = F.xxhash64("high", "low")
    return tuple(links.agg(F.count(F.lit(1)), F.bit_xor(mark), F.sum(F.shiftright(mark, 24))).first())


def connected_components(links: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """``(node, component)`` for every linked node: the smallest node reachable from it.

    ``links`` may hold repeated links, either direction and self-links; a null
    end links nothing. Nodes without a link to another node are left out.
    Each round is checkpointed, so a lost executor costs one round at most.
    """
    links = _downward(links.select(F.col(a).alias("high"), F.col(b).alias("low"))).checkpoint()
    before = None
    while (now := _signature(links)) != before:
        before = now
        both = links.select(F.col("high").alias("node"), F.col("low").alias("other")).unionByName(
            links.select(F.col("low").alias("node"), F.col("high").alias("other"))
        )
        least = both.groupBy("node").agg(F.min("other").alias("_least"))
        to_least = F.least("node", "_least")
        upper = _downward(
            both.join(least, "node").where(F.col("other") > F.col("node"))
            .select(F.col("other").alias("high"), to_least.alias("low"))
        )
        lowest = upper.groupBy("high").agg(F.min("low").alias("_lowest"))
        lower = upper.join(lowest, "high").select(F.col("low").alias("high"), F.col("_lowest").alias("low"))
        links = _downward(lower.unionByName(lowest.withColumnRenamed("_lowest", "low"))).checkpoint()
    centres = links.select(F.col("low").alias("node"), F.col("low").alias("component")).distinct()
    return links.select(F.col("high").alias("node"), F.col("low").alias("component")).unionByName(centres)
