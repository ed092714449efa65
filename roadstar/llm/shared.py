"""Reading tables by name, and keeping intermediate results in a folder that the whole cluster sees."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Tables of ids up to this many rows (8 bytes each) are broadcast; larger ones are joined with a shuffle.
BROADCAST_IDS = 500_000


def table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


def shared_folder(spark: SparkSession, name: str) -> str:
    """A path for a new folder below the session's checkpoint folder, which all executors share.

    A session on one machine that has no checkpoint folder gets a temporary one.
    """
    context = spark.sparkContext
    base = spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    if not base:
        if not context.master.startswith("local["):
            raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
        base = tempfile.mkdtemp(prefix="roadstar-")
        context.setCheckpointDir(base)
    return f"{base.rstrip('/')}/{name}-{uuid.uuid4().hex}"


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to the shared folder and read it back: computed once, and safe when executors are lost."""
    path = shared_folder(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def numbered_rows(df: DataFrame, name: str = "_row") -> DataFrame:
    """``df`` with a number of its own for each row, stored so that the numbers stay."""
    return stored(df.withColumn(name, F.monotonically_increasing_id()), "numbered-rows")


def without(rows: DataFrame, dropped: DataFrame, key: str) -> DataFrame:
    """``rows`` whose ``key`` isn't among those of ``dropped``; rows with a null key stay."""
    ids = stored(dropped.select(F.col(key).alias("_dropped")).distinct(), "dropped")
    if ids.count() <= BROADCAST_IDS:
        ids = F.broadcast(ids)
    return rows.join(ids, rows[key] == F.col("_dropped"), "left_anti")


def slices(batches: Iterator[pa.RecordBatch], max_bytes: int = 4_000_000) -> Iterator[pa.RecordBatch]:
    """Cut Arrow batches so that each holds about ``max_bytes``, however long its texts are."""
    for batch in batches:
        rows = max(1, int(batch.num_rows * max_bytes / max(batch.nbytes, 1)))
        for start in range(0, batch.num_rows, rows):
            yield batch.slice(start, rows)


def file_system(path: str) -> tuple[fs.FileSystem, str]:
    """The Arrow file system of a path or URI, and the path within it. Spark's s3a scheme is Arrow's s3."""
    return fs.FileSystem.from_uri(path.replace("s3a://", "s3://", 1))
