"""Near-duplicate documents by SimHash, found with covering locality-sensitive hashing.

A document's fingerprint has 64 bits, each the majority vote of the hashes of its word shingles.
Fingerprints that differ in at most ``max_bits`` bits are linked. To find every such pair without
comparing all, each bit position gets a non-zero vector of ``max_bits + 1`` bits, and each non-zero
vector of that length makes a table whose mask keeps the positions with an odd inner product. Some
vector is orthogonal to those of any ``max_bits`` differing positions, so every close pair collides
in some table (Pagh, "CoveringLSH: Locality-Sensitive Hashing without False Negatives", 2018).
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadstar.llm.components import connected_components
from roadstar.llm.groups import cells
from roadstar.llm.shared import numbered_rows, slices, stored, table, without

BITS = 64
SHINGLE_WORDS = 4
MAX_BITS = 4
HASH_SEED = 42
# Fingerprints of one bucket that a task compares with each other.
CELL_ROWS = 2048


def fingerprint(text: str | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """The SimHash of a whole text: A-Z in lower case, words between ASCII white space, repeats counted.

    A text with fewer words than a shingle is one shingle; a text without words has fingerprint 0.
    """
    joined = b" ".join((text or "").encode().lower().split())
    if not joined:
        return 0
    gaps = np.flatnonzero(np.frombuffer(joined, np.uint8) == 32).tolist()
    starts, ends = [0, *(gap + 1 for gap in gaps)], [*gaps, len(joined)]
    ends = ends[shingle_words - 1:] or ends[-1:]
    hashed = np.fromiter((xxhash.xxh64_intdigest(joined[i:j], HASH_SEED) for i, j in zip(starts, ends)), np.uint64, len(ends))
    votes = np.zeros(BITS, np.int64)
    for at in range(0, len(hashed), 65536):
        part = hashed[at:at + 65536].astype("<u8").view(np.uint8).reshape(-1, 8)
        votes += np.unpackbits(part, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * votes > len(hashed), bitorder="little").view("<u8")[0])


def _fingerprints(shingle_words: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            made = np.array([fingerprint(text, shingle_words) for text in batch.column(1).to_pylist()], np.uint64)
            yield pa.record_batch([batch.column(0), pa.array(made.view(np.int64))], ["doc_id", "bits"])
    return run


def covering_masks(max_bits: int) -> list[int]:
    """Masks over 64 bits such that any ``max_bits`` positions are all left out by one of them at least."""
    vectors = range(1, 2 ** (max_bits + 1))
    return [sum(1 << i for i in range(BITS) if (vectors[i % len(vectors)] & table_vector).bit_count() % 2) for table_vector in vectors]


def _near(ids: np.ndarray, bits: np.ndarray, max_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Link each row to the smallest id that it reaches within these rows, without listing all pairs."""
    root, rest = ids.copy(), np.argsort(ids, kind="stable")
    while len(rest):
        first, frontier = ids[rest[0]], [rest[0]]
        rest = rest[1:]
        while frontier and len(rest):
            close = np.bitwise_count(bits[rest] ^ bits[frontier.pop()]) <= max_bits
            found = rest[close]
            root[found] = first
            frontier.extend(found)
            rest = rest[~close]
    return ids[root != ids], root[root != ids]


def _links(max_bits: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = batch.column("rows")
            offsets, members = rows.offsets.to_numpy(), rows.values
            ids, bits = members.field("id").to_numpy(), members.field("bits").to_numpy().view(np.uint64)
            pairs = offsets[:-1][np.diff(offsets) == 2]
            pairs = pairs[np.bitwise_count(bits[pairs] ^ bits[pairs + 1]) <= max_bits]
            found = [(ids[pairs], ids[pairs + 1])]
            for i in np.flatnonzero(np.diff(offsets) > 2):
                at = slice(offsets[i], offsets[i + 1])
                found.append(_near(ids[at], bits[at], max_bits))
            yield pa.record_batch([pa.array(np.concatenate(side)) for side in zip(*found)], ["first", "second"])
    return run


def simhash_groups(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS, cell_rows: int = CELL_ROWS) -> DataFrame:
    """``doc_id``, ``fingerprint`` (16 hexadecimal digits) and ``component_id`` of every row of ``docs``.

    ``component_id`` is the smallest ``doc_id`` that links lead to, the document's own included. Equal
    fingerprints are compared once, so a large group of copies costs no more than one document.
    Null and empty texts have fingerprint 0 and are linked like others. A row without ``doc_id``
    keeps its fingerprint and takes the component of the fingerprint; it never names a component.
    """
    marked = stored(docs.select("doc_id", F.col("text").cast("string").alias("text"))
                    .mapInArrow(_fingerprints(shingle_words), "doc_id long, bits long"), "fingerprints")
    distinct = stored(marked.groupBy("bits").agg(F.min("doc_id").alias("id")), "distinct-fingerprints")
    keys = F.array(*(F.struct(F.lit(i).alias("table"), F.col("bits").bitwiseAND(F.lit(mask - (mask >> 63 << 64))).alias("masked"))
                     for i, mask in enumerate(covering_masks(max_bits))))
    placed = distinct.dropna().select("id", "bits", F.explode(keys).alias("key")).select("id", "bits", "key.*")
    links = cells(placed, ["table", "masked"], ["id", "bits"], cell_rows).select("rows").mapInArrow(_links(max_bits), "first long, second long")
    linked = connected_components(links, "first", "second")
    of_bits = distinct.join(linked, distinct["id"] == linked["node"], "left").select(
        F.col("bits").alias("_bits"), F.coalesce("component", "id").alias("component_id"))
    return marked.join(of_bits, marked["bits"] == of_bits["_bits"]).select(
        "doc_id", F.lpad(F.lower(F.hex("bits")), 16, "0").alias("fingerprint"), "component_id")


def near_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Fingerprint and group of every document."""
    return simhash_groups(table(spark, root, "documents"))


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """The first document of each group of near-duplicates, in stored order.

    Rows are judged one by one, even if they share an id. Those without id all stay.
    """
    rows = numbered_rows(docs)
    groups = simhash_groups(rows.where("doc_id is not null").select(F.col("_row").alias("doc_id"), "text"))
    return without(rows, groups.where("doc_id != component_id").select(F.col("doc_id").alias("_row")), "_row").drop("_row")
