"""Mixing sources to target weights by systematic sampling.

Every document of a source is expected equally often: the source's target over its size. Documents
stand in order of size within their source, expected copies are summed along that order, one offset
is added, and a document is taken once for each whole number that its part of the sum crosses.
Neighbours are of similar size, so that what one lacks the next makes up.

Documents that are long for their source could throw it off its target. They come first, the longest
before the others, and what each is expected to give is worked out anew from what the source still
lacks. The other documents then share what is missing after them.

The order needs no task that holds a source: documents are counted in groups of bounded size
(source, class of size, block by a hash), the counts are summed along the groups, and documents are
numbered within their group alone. A source has few long documents, so they fit in one row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from roadstar.llm.shared import numbered_rows, stored, table

WORD = r"[^\x20\x09-\x0D]+"
WEIGHTS = (1, 2, 3)
MOST_COPIES = 3
# One offset for the whole mix, so that reruns agree; a multiple of a power of two keeps sums exact.
OFFSET = 0.6180419921875
# There are as many blocks as it takes for each to hold about this many documents of all sources.
BLOCK_DOCS = 8192
# A document is long if it holds more than about this part of its source's words: 80 documents of a source at most.
LONG_PART = 1 / 64


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = WEIGHTS, most_copies: int = MOST_COPIES) -> DataFrame:
    """``source``, ``source_size`` and ``target`` from the size of each source, a row for each.

    Sources in order of code point, null last, take the weights in turn. Their targets share the sum of
    all sizes by weight, but none exceeds ``most_copies`` times its size: with a level L each source
    gets ``min(most_copies * size, L * weight)``, and L is where these add up to the sum of sizes.
    """
    by_name, to_cap = Window.orderBy(F.col("source").asc_nulls_last()), Window.orderBy("cap_level", F.col("source").asc_nulls_last())
    weight = F.element_at(F.array(*map(F.lit, weights)), (F.row_number().over(by_name) - 1) % len(weights) + 1)
    caps = sizes.withColumn("weight", weight.cast("double")).withColumn("cap_level", most_copies * F.col("source_size") / F.col("weight"))
    everything = Window.partitionBy()
    capped = F.coalesce(F.sum("source_size").over(to_cap.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    left = F.sum("weight").over(to_cap.rowsBetween(0, Window.unboundedFollowing))
    levels = caps.withColumn("level", (F.sum("source_size").over(everything) - most_copies * capped) / left)
    level = F.min_by(F.when(F.col("level") <= F.col("cap_level"), F.col("level")),
                     F.when(F.col("level") <= F.col("cap_level"), F.col("cap_level"))).over(everything)
    return levels.withColumn("_level", level).select(
        "source", "source_size", F.least(most_copies * F.col("source_size").cast("double"), F.col("_level") * F.col("weight")).alias("target"))


def source_key(source: Column) -> Column:
    """The source as text that is never null, so that plain equality joins sources without a name too."""
    return F.coalesce(F.concat(F.lit("="), source), F.lit(""))


def size_class(size: Column) -> Column:
    """Classes of documents whose sizes differ by a fifth at most; 0 holds those without words."""
    return F.floor(4 * F.log2(size + 1))


def long_document_copies(sizes: Column, target: Column, source_size: Column, most_copies: int, offset: float) -> Column:
    """Copies of each of a source's long documents, given their ``sizes`` from the longest down.

    Each expects what the source lacks by then, over the words that are left to give it.
    """
    start = F.struct(F.lit(0.0).alias("taken"), F.lit(0.0).alias("passed"), F.lit(0.0).alias("expected"), F.array().cast("array<bigint>").alias("copies"))

    def take(state: Column, size: Column) -> Column:
        rate = F.greatest(F.lit(0.0), F.least(F.lit(float(most_copies)), (target - state["taken"]) / (source_size - state["passed"])))
        copies = F.floor(state["expected"] + rate + offset) - F.floor(state["expected"] + offset)
        return F.struct((state["taken"] + copies * size).alias("taken"), (state["passed"] + size).alias("passed"),
                        (state["expected"] + rate).alias("expected"), F.concat(state["copies"], F.array(copies)).alias("copies"))

    return F.aggregate(sizes, start, take, lambda state: state["copies"])


def mix_sources(docs: DataFrame, weights: tuple[int, ...] = WEIGHTS, most_copies: int = MOST_COPIES, offset: float = OFFSET,
                block_docs: int = BLOCK_DOCS) -> DataFrame:
    """``doc_id``, ``size`` (words), ``source_size``, ``target`` and ``copies`` of every row of ``docs``.

    Null and empty texts have size 0 and are never taken more often than others; a null source is a
    source of its own. Rows that repeat a ``doc_id`` count as documents of their own.
    """
    sized = stored(docs.select("doc_id", source_key(F.col("source").cast("string")).alias("key"),
                               F.coalesce(F.regexp_count(F.col("text").cast("string"), F.lit(WORD)), F.lit(0)).cast("long").alias("size")), "sizes")
    blocks = sized.count() // block_docs + 1
    placed = sized.select("*", size_class(F.col("size")).alias("class"), F.pmod(F.xxhash64("doc_id", "size"), F.lit(blocks)).alias("block"))
    group = ["key", "class", "block"]
    groups = stored(placed.groupBy(*group).agg(F.count(F.lit(1)).alias("docs"), F.sum("size").alias("words")), "size-groups")
    sizes = groups.groupBy("key").agg(F.sum("words").alias("source_size")).select(F.when(F.col("key") != "", F.expr("substring(key, 2)")).alias("source"), "source_size")
    targets = stored(source_targets(sizes, weights, most_copies).select(source_key(F.col("source")).alias("key"), "source_size", "target"), "source-targets")
    # Sources meet their targets here, where a source has few rows, and not among the documents.
    marked = groups.join(targets, "key").withColumn("long", (F.col("class") > 0) & (F.col("class") >= size_class(F.col("source_size") * LONG_PART)))

    long_sizes = F.transform("docs", lambda doc: doc["size"])
    long = (placed.join(marked.where("long").select(*group, "source_size", "target"), group).groupBy("key", "source_size", "target")
            .agg(F.sort_array(F.collect_list(F.struct("size", "doc_id")), asc=False).alias("docs")))
    long = stored(long.withColumn("copies", long_document_copies(long_sizes, F.col("target"), F.col("source_size"), most_copies, offset)), "long-documents")
    given = long.select("key", F.explode(F.arrays_zip("docs", "copies")).alias("at"), "source_size", "target").select(
        "key", "at.docs.doc_id", "at.docs.size", "source_size", "target", "at.copies")

    passed = given.groupBy("key").agg(F.sum("size").alias("passed"), F.sum(F.col("size") * F.col("copies")).alias("taken"))
    left = F.col("source_size") - F.coalesce("passed", F.lit(0))
    lacks = F.greatest(F.lit(0.0), F.col("target") - F.coalesce("taken", F.lit(0)))
    rates = targets.join(passed, "key", "left").select("key", F.when(left > 0, F.least(F.lit(float(most_copies)), lacks / left)).otherwise(0.0).alias("rate"))
    along = Window.partitionBy("key").orderBy("class", "block").rowsBetween(Window.unboundedPreceding, -1)
    before = marked.where("not long").select(*group, "source_size", "target", F.coalesce(F.sum("docs").over(along), F.lit(0)).alias("before")).join(rates, "key")
    rows = placed.withColumn("number", F.row_number().over(Window.partitionBy(*group).orderBy("size", "doc_id"))).join(before, group)
    number = F.col("before") + F.col("number")
    copies = F.floor(number * F.col("rate") + offset) - F.floor((number - 1) * F.col("rate") + offset)
    return rows.select("doc_id", "size", "source_size", "target", F.least(copies, F.lit(most_copies)).cast("long").alias("copies")).unionByName(given.drop("key"))


def mixed_corpus(spark: SparkSession, root: str) -> DataFrame:
    """How many words of each document the mix takes."""
    return mix_sources(table(spark, root, "documents")).select(
        "doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"))


def take_mix(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """The documents as often as the mix takes them; rows that share an id, or have none, are documents of their own."""
    rows = numbered_rows(docs)
    counts = mix_sources(rows.select(F.col("_row").alias("doc_id"), "text", "source")).where("copies > 0").select(
        F.col("doc_id").alias("_id"), F.col("copies").cast("int").alias("_copies"))
    found = rows.join(counts, F.col("_row") == F.col("_id"))
    return found.withColumn("_copy", F.explode(F.sequence(F.lit(1), "_copies"))).select(*docs.columns)
