"""Finding benchmark questions in documents, even with other numbers, names or units.

Texts become templates: numbers, units and names (capitalised words within a sentence) turn into typed
placeholders, other words lose case and punctuation. Windows of a template are hashed and joined with
those of the benchmark. Where they agree, the values behind the placeholders must too: within one
occurrence, the same value of the question always stands for the same value of the document. A document
holds an item if such windows cover enough of it.

The first word of a sentence has a capital in any case, so that it is taken both for a name and for a plain
word. Questions that are too short for a window, or mostly placeholders, would match too much as templates.
They are sought word for word.

Document windows are first looked up in a bit table of fixed size that all benchmark windows have
marked; only those it lets through are joined, whatever the size of the benchmark.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadstar.llm.shared import slices, stored, table, without
from roadstar.llm.toxicity import split_words
from roadstar.llm.words import WordTable, kept_table

WINDOW = 8
SHORTEST = 4
MIN_COVERAGE = 0.5
TABLE_BITS = 24
UNITS = frozenset("mm cm m km in ft mi mg g kg t oz lb ml l cl gal s sec min h hr ms kb mb gb w kw kwh v a hz khz mhz ghz "
                  "pa kpa bar j kj cal kcal mph kph km/h m/s °c °f % $ € £ usd eur gbp".split())
NOTHING, WORD, NAME, NUMBER, UNIT = range(5)
PLACEHOLDERS = np.array([0, 0, *(xxhash.xxh64_intdigest(k) for k in ("<name>", "<number>", "<unit>"))], np.uint64)
NUMERAL = re.compile(r"[^\w]*\d[\d.,:/]*[^\w]*|[^\w]*\d+(st|nd|rd|th)?[^\w]*")
EDGES = re.compile(r"^[\W_]+|[\W_]+$")
ROW = np.dtype([("hash", np.uint64), ("kind", np.uint8), ("ends", bool)])
FOUND = "id long, window long, position int, slots array<string>, literal int, reading int"
# How words are read: those that open a sentence as plain words or as names, or every word as it is written.
PLAIN, NAMES, WRITTEN = range(3)


def describe(words: list[str]) -> np.ndarray:
    """Of each word: the hash of its bare lower-case form, its kind, and whether a sentence ends with it."""
    rows = []
    for word in words:
        bare = EDGES.sub("", word)
        low = bare.lower()
        kind = (NUMBER if NUMERAL.fullmatch(word) else UNIT if low in UNITS or word.lower() in UNITS else NOTHING if not bare
                else NAME if bare[0].isupper() and bare[1:].islower() else WORD)
        rows.append((xxhash.xxh64_intdigest(low or word), kind, word[-1] in ".!?:" or word[-2:-1] in ".!?"))
    return np.array(rows, ROW)


def _templates(known: WordTable, texts: pa.Array) -> Iterator[tuple[int, pa.Array, np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """For each reading: the words, their kinds and hashes within the template, the text each belongs to, and which words read differently than as plain ones."""
    words, lengths = split_words(texts)
    rows, owner = known(words), np.repeat(np.arange(len(texts)), lengths)
    opens = np.ones(len(owner), bool)
    opens[1:] = rows["ends"][:-1] | (owner[1:] != owner[:-1])
    opens &= rows["kind"] == NAME
    real = np.flatnonzero(rows["kind"] != NOTHING)  # mere punctuation is no part of a template
    bare, opens, belongs = words.take(pa.array(real)), opens[real], owner[real]
    for reading in (PLAIN, NAMES):
        kind = np.where(opens, NAME if reading == NAMES else WORD, rows["kind"][real])
        yield reading, bare, kind, np.where(kind > WORD, PLACEHOLDERS[kind], rows["hash"][real]), belongs, opens | (reading == PLAIN)
    yield WRITTEN, words, np.full(len(owner), WORD), rows["hash"] ^ np.uint64(WRITTEN), owner, np.ones(len(owner), bool)


def _windows(hashes: np.ndarray, length: int) -> np.ndarray:
    """The hash of every ``length`` words that follow each other; it depends on the length too."""
    n = max(0, len(hashes) - length + 1)
    out = np.full(n, length, np.uint64)
    for i in range(length):
        out = (out ^ hashes[i:i + n]) * np.uint64(0x9E3779B97F4A7C15)
        out ^= out >> np.uint64(29)
    return out


def _find(lengths: dict[int, list[int]] | None, marks: np.ndarray | None):
    """Windows of each text: of all ``lengths`` of each reading where ``marks`` lets them through, or, without these, of the length that fits the text."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = kept_table("templates", lambda: WordTable(describe))
        for batch in slices(batches):
            ids, texts = batch.column(0), batch.column(1)
            for reading, words, kind, hashes, owner, differs in _templates(known, texts):
                begins, sizes = np.searchsorted(owner, np.arange(len(texts))), np.bincount(owner, minlength=len(texts))
                different = np.concatenate(([0], np.cumsum(differs)))
                for length in range(1 if reading == WRITTEN else SHORTEST, WINDOW + 1) if lengths is None else lengths.get(reading, []):
                    made = _windows(hashes, length)
                    good = (owner[:len(made)] == owner[length - 1:]) & (different[length:] > different[:len(made)])
                    if marks is None:
                        at = np.flatnonzero(good)
                        at = at[np.minimum(sizes[owner[at]], WINDOW) == length]
                    else:
                        slot = made >> np.uint64(64 - TABLE_BITS)
                        at = np.flatnonzero(good & (marks[slot >> np.uint64(3)] >> (slot & np.uint64(7)).astype(np.uint8) & 1 == 1))
                    inner = at[:, None] + np.arange(length)
                    slots = kind[inner] > WORD
                    flat = words.take(pa.array(inner[slots])).to_pylist()
                    ends = np.cumsum(slots.sum(axis=1)).tolist()
                    values = [[EDGES.sub("", v).lower() or v for v in flat[i:j]] for i, j in zip([0, *ends], ends)]
                    yield pa.record_batch([ids.take(pa.array(owner[at])), pa.array(made[at].view(np.int64)), pa.array((at - begins[owner[at]]).astype(np.int32)),
                                           pa.array(values, pa.list_(pa.string())), pa.array((~slots).sum(axis=1).astype(np.int32)), pa.array(np.full(len(at), reading, np.int32))],
                                          ["id", "window", "position", "slots", "literal", "reading"])
    return run


def _mark(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    marks = np.zeros(1 << TABLE_BITS, bool)
    for batch in batches:
        marks[batch.column(0).to_numpy().view(np.uint64) >> np.uint64(64 - TABLE_BITS)] = True
    yield pa.record_batch([pa.array([np.packbits(marks, bitorder="little").tobytes()], pa.binary())], ["marks"])


def find_leaks(docs: DataFrame, benchmark: DataFrame, min_coverage: float = MIN_COVERAGE) -> DataFrame:
    """``doc_id``, ``item_id``, ``coverage`` and ``reworded`` for each benchmark item that a document holds.

    ``coverage`` is the share of the item's windows found; ``reworded`` says that some number, name or
    unit differs. Windows that are mostly placeholders are too common to tell anything; an item without
    others, or of fewer than four words, is found where it stands word for word, whatever the case. Null
    texts and rows without id hold nothing; repeated rows count once.
    """
    items = benchmark.select(F.col("item_id").cast("long").alias("id"), F.col("text").cast("string").alias("text")).dropna().distinct()
    windows = stored(items.mapInArrow(_find(None, None), FOUND).where("2 * literal > size(slots) + literal"), "template-windows")
    templates = windows.where(F.col("reading") != WRITTEN)
    windows = stored(templates.unionByName(windows.where(F.col("reading") == WRITTEN).join(templates.select("id").distinct(), "id", "left_anti")), "benchmark-windows")
    # Four tables of 2 MB at most come to the driver, and one goes to the executors, whatever the benchmark's size.
    parts = windows.select("window").coalesce(4).mapInArrow(_mark, "marks binary").collect()
    marks = np.bitwise_or.reduce([np.frombuffer(bytes(p.marks), np.uint8) for p in parts] or [np.zeros(1 << TABLE_BITS - 3, np.uint8)])
    found = {(r["reading"] == WRITTEN, r["length"]) for r in windows.select("reading", (F.size("slots") + F.col("literal")).alias("length")).distinct().collect()}
    # Templates of both readings are sought in both: a word may open a sentence in one text and not in the other.
    lengths = {reading: sorted(length for written, length in found if written == (reading == WRITTEN)) for reading in (PLAIN, NAMES, WRITTEN)}
    if not found:
        return docs.sparkSession.createDataFrame([], "doc_id long, item_id long, coverage double, reworded boolean")
    rows = docs.select(F.col("doc_id").alias("id"), F.col("text").cast("string").alias("text")).dropna()
    found = rows.mapInArrow(_find(lengths, marks), FOUND).select(F.col("id").alias("doc_id"), "window", F.col("position").alias("at"), F.col("slots").alias("values"))
    item = windows.select(F.col("id").alias("item_id"), "window", "position", "slots")
    pairs = found.join(item, "window").where(F.size("slots") == F.size("values"))
    # An occurrence lies at one distance from the item; one that gives two values for the same value is chance.
    shift = ["doc_id", "item_id", (F.col("at") - F.col("position")).alias("shift")]
    seen = pairs.groupBy(*shift).agg(F.collect_set("position").alias("positions"),
                                     F.array_distinct(F.flatten(F.collect_set(F.arrays_zip("slots", "values")))).alias("meant"))
    consistent = seen.where(F.size("meant") == F.size(F.array_distinct(F.transform("meant", lambda m: m["slots"]))))
    totals = item.groupBy("item_id").agg(F.count_distinct("position").alias("windows"))
    covered = consistent.groupBy("doc_id", "item_id").agg(F.size(F.array_distinct(F.flatten(F.collect_list("positions")))).alias("hit"),
                                                          F.bool_or(F.exists("meant", lambda m: m["slots"] != m["values"])).alias("reworded"))
    return covered.join(totals, "item_id").withColumn("coverage", F.col("hit") / F.col("windows")).where(F.col("coverage") >= min_coverage).select(
        "doc_id", "item_id", "coverage", "reworded")


def benchmark_leaks(spark: SparkSession, root: str) -> DataFrame:
    """Which documents hold which benchmark items."""
    return find_leaks(table(spark, root, "documents"), table(spark, root, "benchmark"))


def drop_leaks(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """The documents that hold no benchmark item. Rows without id stay; all rows of an id go if one of them holds an item."""
    return without(docs, find_leaks(docs, table(spark, root, "benchmark")), "doc_id")
