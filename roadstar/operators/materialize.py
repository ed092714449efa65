"""Materialising small intermediate tables so that their size is known.

Dimensions and other lookup tables are computed once, counted, and then
broadcast only when the count is under a bound. When the session names a
checkpoint folder (``spark.checkpoint.dir``, shared by the cluster), the table
is checkpointed there, which also cuts its lineage and survives lost
executors; otherwise it is persisted and recomputed from its lineage if a
cached block is lost.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame

# Lookup tables above this many rows are joined with a shuffle instead of broadcast.
BROADCAST_MAX_ROWS = 500_000


def checkpoint_dir(df: DataFrame) -> str | None:
    """The session's checkpoint folder, or None when unset."""
    spark = df.sparkSession
    conf_dir = spark.conf.get("spark.checkpoint.dir", None)
    if conf_dir:
        return conf_dir
    try:
        return spark.sparkContext.getCheckpointDir()
    except Exception:
        return None


def materialize(df: DataFrame) -> tuple[DataFrame, int]:
    """Compute ``df`` once and return it with its row count.

    With a checkpoint folder, ``df`` is persisted first so that writing the
    checkpoint reads the computed blocks instead of computing ``df`` again,
    then unpersisted once the checkpoint holds it.
    """
    if checkpoint_dir(df):
        df.persist(StorageLevel.MEMORY_AND_DISK)
        out = df.checkpoint(eager=True)
        n = out.count()
        df.unpersist()
        return out, n
    out = df.persist(StorageLevel.MEMORY_AND_DISK)
    return out, out.count()


def can_broadcast(rows: int | None, max_rows: int = BROADCAST_MAX_ROWS) -> bool:
    """True when a table of ``rows`` rows is known to be small enough to broadcast."""
    return rows is not None and rows <= max_rows
