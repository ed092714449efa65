"""Near-duplicate vectors by iterative quantisation and multi-index Hamming tables.

A rotation learned on a bounded sample makes the signs of a vector's coordinates a balanced binary code
in which similar vectors differ in few bits (Gong and Lazebnik, "Iterative Quantization", 2011). Codes
are cut into parts, with a table for each; two vectors meet if a part of them is equal. Parts get longer
with the number of vectors, so that few unlike vectors meet, and there are as many as it takes to find
the wanted share of links. Of those that meet, the ones with close codes are compared by their original
vectors. A pair counts only in the first table where it meets, so that no pair needs to be written out.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadstar.llm.components import connected_components
from roadstar.llm.groups import cells
from roadstar.llm.shared import stored, table

MIN_COSINE = 0.95
SAMPLE_VECTORS = 4000
# Share of the pairs at the least cosine that meet; of closer pairs more do.
RECALL = 0.99
CELL_ROWS = 1024
MEMBERS = ("block", "id", "mark", "bits", "copies")


class Code(NamedTuple):
    """The shape of a code, and how many of its bits may differ in vectors that are compared."""

    tables: int
    part_bits: int
    max_bits: int


def code_for(vectors: int, min_cosine: float, recall: float = RECALL) -> Code:
    """The code for so many vectors.

    A bit differs in two vectors with a chance of their angle over a half turn.
    """
    differs = math.acos(min_cosine) / math.pi
    part_bits = min(30, max(12, vectors.bit_length()))
    met = (1 - differs) ** part_bits
    tables = 1 if met == 1 else math.ceil(math.log(1 - recall) / math.log(1 - met))
    bits = tables * part_bits
    # Five standard deviations beyond the mean: one link in millions differs in more bits.
    return Code(tables, part_bits, math.ceil(bits * differs + 5 * math.sqrt(bits * differs * (1 - differs))))


def fit_rotation(vectors: np.ndarray, bits: int, rounds: int = 40) -> tuple[np.ndarray, np.ndarray]:
    """Centre and projection whose signs are the code of a unit vector.

    Vectors shorter than ``bits`` get several rotations one after another.
    """
    centre = vectors.mean(axis=0)
    moved, width = vectors - centre, vectors.shape[1]
    _, axes = np.linalg.eigh(moved.T @ moved)
    axes = axes[:, ::-1][:, :bits]
    made = []
    for seed in range(-(-bits // axes.shape[1])):
        turn = np.linalg.qr(np.random.default_rng(seed).normal(size=(axes.shape[1],) * 2))[0]
        reduced = moved @ axes
        for _ in range(rounds):
            left, _, right = np.linalg.svd(reduced.T @ np.where(reduced @ turn >= 0, 1.0, -1.0))
            turn = left @ right
        made.append(axes @ turn)
    return centre, np.concatenate(made, axis=1)[:, :bits].reshape(width, bits)


def unit_rows(column: pa.Array) -> dict[int, tuple[np.ndarray, np.ndarray]]:
    """Rows and unit vectors of each length, without those that are null, zero or not finite."""
    out, sizes = {}, column.value_lengths().fill_null(0).to_numpy(zero_copy_only=False)
    for size in np.unique(sizes[sizes > 0]).tolist():
        at = np.flatnonzero(sizes == size)
        rows = column.take(pa.array(at)).flatten().fill_null(np.nan).to_numpy(zero_copy_only=False).reshape(-1, size)
        most = np.abs(rows).max(axis=1, keepdims=True)
        good = (np.isfinite(most) & (most > 0)).ravel()
        rows = rows[good] / most[good]
        out[size] = at[good], rows / np.linalg.norm(rows, axis=1, keepdims=True)
    return out


def _codes(rotations: dict[int, tuple[np.ndarray, np.ndarray]], code: Code):
    bits = code.tables * code.part_bits

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            codes, copies = np.zeros((batch.num_rows, code.tables), np.int32), [None] * batch.num_rows
            sizes = np.zeros(batch.num_rows, np.int32)
            for size, (at, rows) in unit_rows(batch.column(1)).items():
                if size not in rotations:  # a length that the sample lacks
                    rotations[size] = fit_rotation(np.random.default_rng(size).normal(size=(256, size)), bits, rounds=0)
                centre, turn = rotations[size]
                codes[at] = ((rows - centre) @ turn >= 0).reshape(-1, code.tables, code.part_bits) @ (1 << np.arange(code.part_bits))
                sizes[at] = size
                for i, row in zip(at.tolist(), rows + 0.0):
                    copies[i] = xxhash.xxh3_128_digest(row.tobytes())
            yield pa.record_batch([batch.column(0), batch.column(2), pa.array(sizes), pa.FixedSizeListArray.from_arrays(codes.ravel(), code.tables).cast(pa.list_(pa.int32())), pa.array(copies, pa.binary())], ["vec_id", "mark", "size", "bits", "copy"])
    return run


def _parts(members: pa.StructArray) -> np.ndarray:
    """The codes of these members, a row for each and a column for each part."""
    return members.field("bits").flatten().to_numpy().reshape(len(members), -1)


def _pairs(table: int, low: int, high: int, block: np.ndarray, parts: np.ndarray, max_bits: int) -> np.ndarray:
    """Which rows of a cell are to be compared, as a matrix: each pair in one cell of one table."""
    close, step = np.empty((len(parts), len(parts)), bool), max(1, 2_000_000 // parts.size)
    for start in range(0, len(parts), step):
        difference = parts[start:start + step, None] ^ parts
        met_before = (difference[:, :, :table] == 0).any(axis=2)
        close[start:start + step] = ~met_before & (np.bitwise_count(difference).sum(axis=2, dtype=np.uint16) <= max_bits)
    np.fill_diagonal(close, False)
    if low != high:
        close &= block[:, None] != block
    return close


def _candidates(max_bits: int):
    """Keep the members of each cell that have a partner there."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = batch.column("rows")
            members = rows.flatten()
            offsets = rows.offsets.to_numpy() - rows.offsets[0].as_py()
            parts, block = _parts(members), members.field("block").to_numpy()
            table, low, high = (batch.column(c).to_numpy() for c in ("table", "low", "high"))
            to_next = np.bitwise_count(parts[:-1] ^ parts[1:]).sum(axis=1)
            kept = np.zeros(len(parts), bool)
            for i, (start, end) in enumerate(zip(offsets[:-1].tolist(), offsets[1:].tolist())):
                if end - start > 2 or to_next[start] <= max_bits:
                    kept[start:end] = _pairs(table[i], low[i], high[i], block[start:end], parts[start:end], max_bits).any(axis=1)
            owner = np.repeat(np.arange(batch.num_rows), np.diff(offsets))[kept]
            cell, chosen = batch.select(["size", "table", "part", "low", "high"]).take(pa.array(owner)), members.filter(pa.array(kept))
            yield pa.record_batch([*cell.columns, *(chosen.field(c) for c in MEMBERS)], [*cell.schema.names, *MEMBERS])
    return run


def _compare(min_cosine: float, max_bits: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                rows = batch.column("rows")[i].values
                ids, copies = rows.field("id").to_numpy(), rows.field("copies").to_numpy()
                (_, vectors), = unit_rows(rows.field("embedding")).values()
                linked = _pairs(*(batch.column(c)[i].as_py() for c in ("table", "low", "high")), rows.field("block").to_numpy(), _parts(rows), max_bits)
                linked &= vectors @ vectors.T >= min_cosine
                root, before = ids.copy(), None
                while before is None or (root != before).any():
                    before = root
                    root = np.minimum(root, np.where(linked, root, np.iinfo(np.int64).max).min(axis=1))
                yield pa.record_batch([pa.array(ids), pa.array(linked @ copies), pa.array(root)], ["id", "links", "root"])
    return run


def vector_groups(vectors: DataFrame, min_cosine: float = MIN_COSINE, recall: float = RECALL, sample_vectors: int = SAMPLE_VECTORS,
                  cell_rows: int = CELL_ROWS) -> DataFrame:
    """``vec_id``, ``n_links`` (vectors linked directly), ``component_id`` and ``kept`` of every row.

    Vectors link at a cosine of ``min_cosine`` or more; ``recall`` is the share of links at just this cosine
    that are found. The search takes more tables the higher the one is and the lower the other. Vectors that are null or zero, or hold null or
    non-finite values, link with nothing, and vectors of different length don't link. Equal vectors are
    compared once and counted as often as they occur. Different vectors with the same id count as one node:
    their links add up.
    """
    rows = vectors.select("vec_id", F.col("embedding").cast("array<double>").alias("embedding")).withColumn("mark", F.xxhash64("embedding"))
    code = code_for(rows.count(), min_cosine, recall)
    sample = rows.where("size(embedding) > 0").orderBy(F.xxhash64("vec_id"), "vec_id").limit(sample_vectors).toArrow().column("embedding").combine_chunks()
    sample = sample.combine_chunks() if isinstance(sample, pa.ChunkedArray) else sample
    rotations = {size: fit_rotation(units, code.tables * code.part_bits) for size, (_, units) in unit_rows(sample).items() if len(units)}
    coded = stored(rows.mapInArrow(_codes(rotations, code), "vec_id long, mark long, size int, bits array<int>, copy binary"), "vector-codes")
    distinct = stored(coded.where("copy is not null").groupBy("copy", "size", "bits").agg(F.min(F.struct("vec_id", "mark")).alias("least"), F.count(F.lit(1)).alias("copies")).select("copy", "size", "bits", F.col("least.vec_id").alias("id"), "least.mark", "copies"), "distinct-vectors")
    placed = distinct.select("id", "mark", "size", "bits", "copies", F.posexplode("bits").alias("table", "part"))
    cell = ["size", "table", "part", "low", "high"]
    found = cells(placed, ["size", "table", "part"], ["id", "mark", "bits", "copies"], cell_rows).mapInArrow(
        _candidates(code.max_bits), "size int, table int, part int, low int, high int, block int, id long, mark long, bits array<int>, copies long")
    # Rows that are repeated give the same member again, which a set holds once.
    originals = rows.select(F.col("vec_id").alias("id"), "mark", "embedding")
    groups = stored(found, "vector-candidates").join(originals, ["id", "mark"]).groupBy(*cell).agg(F.collect_set(F.struct("block", "id", "bits", "copies", "embedding")).alias("rows"))
    compared = stored(groups.mapInArrow(_compare(min_cosine, code.max_bits), "id long, links long, root long"), "vector-links")
    counts = compared.groupBy(F.col("id").alias("_id")).agg(F.sum("links").alias("links"))
    linked = connected_components(compared, "id", "root")
    groups = (distinct.join(counts, F.col("id") == F.col("_id"), "left").join(linked, F.col("id") == F.col("node"), "left")
              .select(F.col("copy").alias("_copy"), (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("links"), F.coalesce("component", "id").alias("component")))
    component = F.coalesce("component", "vec_id")
    return coded.join(groups, F.col("copy") == F.col("_copy"), "left").select(
        "vec_id", F.coalesce("links", F.lit(0)).alias("n_links"), component.alias("component_id"), (F.col("vec_id") == component).alias("kept"))


def near_duplicate_vectors(spark: SparkSession, root: str) -> DataFrame:
    """Links and group of every embedding."""
    return vector_groups(table(spark, root, "embeddings"))
