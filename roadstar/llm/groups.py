"""Bringing together rows that share a key, so that every pair meets in a task of bounded size."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadstar.llm.shared import BROADCAST_IDS, stored


def cells(rows: DataFrame, key: list[str], members: list[str], cell_rows: int) -> DataFrame:
    """Gather the rows of each key in lists of about ``2 * cell_rows`` rows at most.

    A key with more rows than ``cell_rows`` is dealt into blocks by a hash of its members, and each
    two blocks meet in a cell of their own, so that a hot key is spread over many tasks and no pair
    is lost. Keys with a single row are dropped: they have no pairs.

    Returns the key, ``low`` and ``high`` (the two blocks of the cell; equal for pairs within a block) and
    ``rows``, an array of structs of ``block`` and the members. A row whose key is null has no partner.
    """
    # Counts add up before they are shuffled; most keys have one row and go no further.
    repeated = stored(rows.dropna(subset=key).groupBy(*key).agg(F.count(F.lit(1)).alias("_rows")).where("_rows > 1"), "repeated-keys")
    if repeated.count() <= BROADCAST_IDS:
        repeated = F.broadcast(repeated)
    counted = (rows.join(repeated, key).withColumn("_blocks", F.ceil(F.col("_rows") / cell_rows).cast("int"))
               .withColumn("block", F.pmod(F.xxhash64(*members), F.col("_blocks")).cast("int")))
    meets = F.transform(F.sequence(F.lit(0), F.col("_blocks") - 1),
                        lambda other: F.struct(F.least("block", other).alias("low"), F.greatest("block", other).alias("high")))
    return (counted.withColumn("_cell", F.explode(meets)).groupBy(*key, "_cell")
            .agg(F.collect_list(F.struct("block", *members)).alias("rows"))
            .where(F.size("rows") > 1).select(*key, "_cell.low", "_cell.high", "rows"))
