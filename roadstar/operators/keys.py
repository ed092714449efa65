"""Surrogate keys without gaps.

``dense_key`` numbers the rows of a small table (a dimension) in a total
order. ``running_key`` numbers a large table in source order without ever
moving a whole file, or the whole table, into one task: records are cut into
chunks of consecutive positions, chunk sizes are counted with a partial
aggregate, cumulative offsets are taken over the small table of chunk counts,
and each row's key is its chunk's offset plus its rank inside the chunk.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from roadstar.functions.paths import path_segments

# Records per chunk when numbering; bounds the rows one window task sorts.
CHUNK_ROWS = 1 << 20


def _asc(c: Column | str) -> Column:
    c = F.col(c) if isinstance(c, str) else c
    return c.asc_nulls_last()


def dense_key(df: DataFrame, order_by: Sequence[Column | str], key_name: str, key_type: str = "int") -> DataFrame:
    """Add ``key_name`` = 1..n in ascending order of ``order_by`` (nulls last, code points).

    Uses one ordered window over the whole table, so it is meant for
    dimensions, whose size is bounded by the variety of their attributes and
    does not grow with the number of records.
    """
    w = Window.orderBy(*[_asc(c) for c in order_by])
    cols = [F.row_number().over(w).cast(key_type).alias(key_name)] + [F.col(c) for c in df.columns]
    return df.select(*cols)


def dense_key_ranged(df: DataFrame, order_by: Sequence[Column | str], key_name: str, key_type: str = "int",
                     partitions: int = 64) -> DataFrame:
    """``dense_key`` for tables too large for one ordered window.

    Rows are range-partitioned in the key order and materialised, which
    pins each row's partition; partition sizes are counted into a small
    table of cumulative offsets, and each row's key is its partition's
    offset plus its rank inside the partition.
    """
    from roadstar.operators.materialize import materialize

    order = [_asc(c) for c in order_by]
    ranged, _ = materialize(df.repartitionByRange(partitions, *order).withColumn("__part", F.spark_partition_id()))
    sizes = ranged.groupBy("__part").agg(F.count(F.lit(1)).alias("__n"))
    # At most ``partitions`` rows.
    w_all = Window.orderBy("__part").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    offsets = sizes.select("__part", (F.sum("__n").over(w_all) - F.col("__n")).alias("__base"))
    j = ranged.join(F.broadcast(offsets), "__part")
    w = Window.partitionBy("__part").orderBy(*order)
    key = (F.col("__base") + F.row_number().over(w)).cast(key_type).alias(key_name)
    return j.select(key, *[F.col(c) for c in df.columns])


def chunk_counts(df: DataFrame, path_col: str = "file_path", pos_col: str = "record_no",
                 chunk_rows: int = CHUNK_ROWS, extra: Sequence[Column] = ()) -> DataFrame:
    """Rows per (file, chunk of ``chunk_rows`` consecutive positions), plus ``extra`` aggregates.

    The table is bounded by files + rows / chunk_rows and is built with a
    partial aggregate, so computing it never moves the rows themselves.
    """
    chunk = F.floor(F.col(pos_col) / F.lit(chunk_rows)).cast("bigint")
    return df.groupBy(F.col(path_col).alias(path_col), chunk.alias("__chunk")).agg(
        F.count(F.lit(1)).alias("__n"), *extra)


def running_key(
    df: DataFrame,
    key_name: str,
    path_col: str = "file_path",
    pos_col: str = "record_no",
    tiebreak: Sequence[Column | str] = (),
    start: int | Column = 1,
    chunk_rows: int = CHUNK_ROWS,
    counts: DataFrame | None = None,
) -> DataFrame:
    """Add ``key_name`` = start, start+1, ... in source order, as a bigint.

    Source order is the file path compared segment by segment, then the
    record position ``pos_col`` (1-based), then ``tiebreak``. Rows equal in
    the whole order are copies of each other, so their relative order does
    not change the result. ``counts`` may pass in ``chunk_counts`` of ``df``
    computed earlier with the same ``chunk_rows`` (for instance together with
    a validation), which saves one pass over ``df``.
    """
    chunk = F.floor(F.col(pos_col) / F.lit(chunk_rows)).cast("bigint")
    d = df.withColumn("__chunk", chunk)
    if counts is None:
        counts = chunk_counts(df, path_col, pos_col, chunk_rows)
    w_all = Window.orderBy(path_segments(path_col), F.col("__chunk")).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    offsets = counts.select(path_col, "__chunk", (F.sum("__n").over(w_all) - F.col("__n")).alias("__base"))
    joined = d.join(offsets, [path_col, "__chunk"], "inner")
    w_chunk = Window.partitionBy(path_col, "__chunk").orderBy(_asc(pos_col), *[_asc(c) for c in tiebreak])
    start_col = start if isinstance(start, Column) else F.lit(start)
    key = (start_col.cast("bigint") - 1 + F.col("__base") + F.row_number().over(w_chunk)).alias(key_name)
    return joined.select(key, *[F.col(c) for c in df.columns])
