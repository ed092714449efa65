"""The nearest vectors of many queries by a block matrix join.

Queries and vectors are dealt into blocks of bounded size, and each two blocks meet in a task as a tile.
There all vectors are rounded to whole numbers of one byte, whose products are exact and quick. What was
rounded away bounds the error of each product, so that most pairs are ruled out at once: those that can't
be among the nearest of their query even with the largest error in their favour. Only the others are
computed from the original vectors. The lists of all tiles of a query are merged with a heap, at most
``MERGED`` lists at a time. The result is exact.
"""

from __future__ import annotations

import heapq
import itertools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from roadstar.llm.shared import stored, table

NEAREST = 20
QUERY_EVERY = 20
QUERY_ROWS, VECTOR_ROWS = 8192, 4096
# Queries of a tile that are multiplied at a time.
STRIP = 256
MERGED = 64
FOUND = "query_id long, query_hash long, block int, near array<struct<far: double, vec_id: long>>"


def usable(vector: Column) -> Column:
    """Whether a vector is neither null nor zero and holds only finite numbers."""
    finite = F.forall(vector, lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def rounded(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Vectors as whole numbers of one byte, the size of a unit, and the lengths of the rounded vectors and of what was rounded away."""
    unit = np.abs(vectors).max(axis=1, keepdims=True) / 127
    whole = np.rint(vectors / unit).astype(np.int8)
    near = whole * unit
    return whole, unit[:, 0], np.linalg.norm(near, axis=1), np.linalg.norm(vectors - near, axis=1)


def tile_nearest(queries: np.ndarray, query_ids: np.ndarray, vectors: np.ndarray, ids: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Query (its row), vector id and inner product of the ``count`` nearest of each query, nearest first; a query's own id is left out."""
    whole, unit, length, lost = rounded(vectors)
    exact = np.float32 if vectors.shape[1] * 127 ** 2 < 2 ** 24 else np.float64  # sums of whole numbers stay exact
    columns, found = whole.astype(exact).T, []
    for at in range(0, len(queries), STRIP):
        some = queries[at:at + STRIP]
        part, size, near, away = rounded(some)
        product = (part.astype(exact) @ columns) * (size[:, None] * unit)
        # The last term covers the rounding of the floating-point numbers themselves.
        error = away[:, None] * length + (near + away)[:, None] * (lost + 1e-12 * length)
        product[query_ids[at:at + STRIP, None] == ids] = -np.inf
        least = product - error
        worst = np.partition(least, -count, axis=1)[:, -count, None] if len(ids) > count else -np.inf
        row, other = np.nonzero((product + error >= worst) & (product > -np.inf))
        score = (some[row] * vectors[other]).sum(axis=1)
        order = np.lexsort((ids[other], -score, row))
        begins = np.searchsorted(row, np.arange(len(some)))
        order = order[np.arange(len(order)) - begins[row[order]] < count]
        found.append((row[order] + at, ids[other[order]], score[order]))
    return tuple(map(np.concatenate, zip(*found)))


def _by_length(side: pa.Table) -> dict[int, tuple[np.ndarray, np.ndarray]]:
    """Rows and vectors of each length."""
    column, out = side.column("embedding").combine_chunks(), {}
    lengths = column.value_lengths().to_numpy()
    for length in np.unique(lengths).tolist():
        at = np.flatnonzero(lengths == length)
        out[length] = at, column.take(pa.array(at)).flatten().to_numpy().astype(np.float64).reshape(-1, length)
    return out


def _lists(starts: np.ndarray, scores: np.ndarray, ids: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(starts.astype(np.int32)), pa.StructArray.from_arrays([pa.array(-scores), pa.array(ids)], ["far", "vec_id"]))


def _tile(count: int):
    def run(left: pa.Table, right: pa.Table) -> pa.Table:
        made = [pa.table([pa.array([], t) for t in (pa.int64(), pa.int64(), pa.int32())] + [_lists(np.zeros(1), np.empty(0), np.empty(0, np.int64))], ["query_id", "query_hash", "block", "near"])]
        vectors = _by_length(right) if right.num_rows else {}
        for length, (at, queries) in (_by_length(left) if left.num_rows else {}).items():
            if length in vectors:
                query_ids, hashes = (left.column(c).to_numpy()[at] for c in ("vec_id", "hash"))
                _, once = np.unique(np.column_stack((query_ids, hashes)), axis=0, return_index=True)
                others, rows = vectors[length]
                row, ids, scores = tile_nearest(queries[once], query_ids[once], rows, right.column("vec_id").to_numpy()[others], count)
                block = np.full(len(once), right.column("block")[0].as_py(), np.int32)
                made.append(pa.table([pa.array(query_ids[once]), pa.array(hashes[once]), pa.array(block), _lists(np.searchsorted(row, np.arange(len(once) + 1)), scores, ids)], made[0].schema.names))
        return pa.concat_tables(made)
    return run


def _merge(count: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            near = [list(itertools.islice(heapq.merge(*([(n["far"], n["vec_id"]) for n in part["near"]] for part in parts)), count)) for parts in batch.column("parts").to_pylist()]
            merged = pa.array([[{"far": far, "vec_id": i} for far, i in found] for found in near], pa.list_(pa.struct([("far", pa.float64()), ("vec_id", pa.int64())])))
            yield pa.record_batch([*(batch.column(c) for c in ("query_id", "query_hash", "block")), merged], ["query_id", "query_hash", "block", "near"])
    return run


def nearest_vectors(queries: DataFrame, vectors: DataFrame, count: int = NEAREST, query_rows: int = QUERY_ROWS, vector_rows: int = VECTOR_ROWS) -> DataFrame:
    """``query_id``, ``rank`` (from 1), ``vec_id`` and ``score`` of the ``count`` vectors with the largest inner product for each query.

    Both tables have ``vec_id`` and ``embedding``. Vectors with the query's id aren't its neighbours, ties go
    to the smaller id, and queries with fewer vectors to choose from get all. Rows without id, and vectors
    that are null or zero or hold null or non-finite numbers, take no part; those of another length than the
    query's aren't compared with it. A vector that is repeated is found as often; a repeated query is
    answered once, and one id with two vectors twice.
    """
    spark = vectors.sparkSession
    rows = [side.select(F.col("vec_id").cast("long"), "embedding").where(usable(F.col("embedding")) & F.col("vec_id").isNotNull()) for side in (queries, vectors)]
    blocks = [side.count() // size + 1 for side, size in zip(rows, (query_rows, vector_rows))]
    tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))
    dealt = [side.withColumn("hash", F.xxhash64("embedding")).withColumn(own, F.pmod(F.xxhash64("vec_id"), F.lit(blocks[i])).cast("int"))
             .withColumn(other, F.explode(F.sequence(F.lit(0), F.lit(blocks[1 - i] - 1)))).repartition(min(tasks, blocks[0] * blocks[1]), "query_block", "block")
             for i, (side, own, other) in enumerate(zip(rows, ("query_block", "block"), ("block", "query_block")))]
    tiles = dealt[0].groupBy("query_block", "block").cogroup(dealt[1].groupBy("query_block", "block")).applyInArrow(_tile(count), FOUND)
    found, left = stored(tiles, "nearest"), blocks[1]
    while left:  # once for up to MERGED blocks, again for each further power
        left = left // MERGED if left > MERGED else 0
        parts = found.withColumn("block", F.floor(F.col("block") / MERGED).cast("int")).groupBy("query_id", "query_hash", "block").agg(F.collect_list(F.struct("near")).alias("parts"))
        found = parts.mapInArrow(_merge(count), FOUND)
    return found.select("query_id", F.posexplode("near").alias("at", "found")).select(
        "query_id", (F.col("at") + 1).alias("rank"), F.col("found.vec_id").alias("vec_id"), (-F.col("found.far")).alias("score"))


def nearest_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """The nearest embeddings of every one whose id is divisible by ``QUERY_EVERY``."""
    vectors = table(spark, root, "embeddings")
    return nearest_vectors(vectors.where(F.col("vec_id") % QUERY_EVERY == 0), vectors)
