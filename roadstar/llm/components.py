"""Connected components of a graph of any size, by alternating large-star and small-star steps.

Each step replaces links by links to the smallest neighbour (Kiveris et al., "Connected Components
in MapReduce and Beyond", 2014); the number of links never grows, and a hub only meets the one row
that names its smallest neighbour.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadstar.llm.shared import stored


def _large_star(links: DataFrame) -> DataFrame:
    both = links.unionByName(links.select(F.col("low").alias("high"), F.col("high").alias("low")))
    least = both.groupBy("high").agg(F.least("high", F.min("low")).alias("root"))
    return both.join(least, "high").where("low > high").select(F.col("low").alias("high"), F.col("root").alias("low")).distinct()


def _small_star(links: DataFrame) -> DataFrame:
    least = links.groupBy("high").agg(F.min("low").alias("root"))
    moved = links.join(least, "high").where("low > root").select(F.col("low").alias("high"), F.col("root").alias("low"))
    return moved.unionByName(least.select("high", F.col("root").alias("low"))).distinct()


def connected_components(links: DataFrame, first: str, second: str) -> DataFrame:
    """``node`` and ``component`` (its smallest reachable node) for every node that has a link.

    Links with a null end, links of a node to itself and repeated links change nothing.
    """
    links = stored(links.select(F.greatest(first, second).alias("high"), F.least(first, second).alias("low"))
                   .where(F.col(first).isNotNull() & F.col(second).isNotNull() & (F.col("high") > F.col("low"))).distinct(), "links")
    state = None
    while True:
        seen = links.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("high", "low")), F.bit_xor(F.xxhash64("low", "high"))).first()
        if seen == state or not seen[0]:
            break
        state, links = seen, stored(_small_star(_large_star(links)), "links")
    return links.select(F.col("high").alias("node"), F.col("low").alias("component")).unionByName(
        links.select(F.col("low").alias("node"), F.col("low").alias("component")).distinct())
