"""Finding records of the same accident under different ids, although some details disagree.

Records are compared if they agree on any three of the four details that tell accidents apart best: date,
time, place and kilometre. So one of these may be wrong, and groups stay small. Each detail then speaks for or
against a pair by how likely it is to agree by chance (Fellegi and Sunter, "A Theory for Record Linkage",
1969): few accidents share a minute, many share dry weather. For the four details this goes by their very
value: to share a village tells more than to share a large city. A detail that both records lack says nothing. A
pair is taken if the evidence outweighs how rare duplicates are among all pairs, and leaves little doubt.
"""

from __future__ import annotations

import math
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roadstar.operators.lookup import lookup
from roadstar.operators.staging import staged

IDENTIFYING = ("data_acidente", "hora_acidente", "chv_localidade", "km")
# How often a detail of the same accident is told in the same way.
AGREEMENT = 0.9
# How sure a pair must be to be taken.
CERTAINTY = 0.95


def _frequencies(records: DataFrame, columns: list[str]) -> DataFrame:
    """``column_name``, ``value`` and ``n``, the number of records with it."""
    values = records.select(F.inline(F.array(*(F.struct(F.lit(c).alias("column_name"), F.col(c).alias("value")) for c in columns))))
    return staged(values.groupBy("column_name", "value").agg(F.count(F.lit(1)).cast("double").alias("n")), "frequencies")


def _chance(frequencies: DataFrame) -> dict[str, float]:
    """For each column, how likely two records agree on it by chance; null agrees with null."""
    shares = frequencies.groupBy("column_name").agg((F.sum(F.col("n") * F.col("n")) / F.pow(F.sum("n"), 2)).alias("chance"))
    return {r["column_name"]: min(max(r["chance"], 1e-9), 1 - 1e-9) for r in shares.collect()}  # a row for each column


def linked_records(records: DataFrame, key: str, identifying: tuple[str, ...] = IDENTIFYING, agreement: float = AGREEMENT) -> DataFrame:
    """Pairs of records that tell of the same thing: ``first`` and ``second``, the smaller key first.

    ``records`` has one row for each ``key`` and text columns, of which all but the key are compared. Records
    that lack two of the ``identifying`` columns or more are only compared by the others that they have.
    """
    columns = [c for c in records.columns if c != key]
    records = staged(records, "linkage")
    frequencies, many = _frequencies(records, columns), records.count()
    chance = _chance(frequencies)
    blocks = F.array_compact(F.array(*(
        F.when(sum((F.col(c).isNull().cast("int") for c in three), F.lit(0)) < 2, F.xxhash64(F.lit(i), *(F.coalesce(c, F.lit("")) for c in three)))
        for i, three in enumerate(combinations(identifying, len(identifying) - 1)))))
    shared = [f"{c}__n" for c in identifying]  # how many records have the same value
    for c, n in zip(identifying, shared):
        records = lookup(records, frequencies.where(F.col("column_name") == c), [(c, "value")], {"n": n})
    placed = records.select(F.struct(F.col(key).alias("id"), *columns, *shared).alias("row"), F.explode(blocks).alias("block"))
    first, second = placed.select("block", F.col("row").alias("a")), placed.select("block", F.col("row").alias("b"))
    # Each record stands in several blocks, which Spark's estimate of the size leaves out: it would broadcast them all.
    pairs = first.join(second.hint("merge"), "block").where(F.col("a.id") < F.col("b.id"))

    def weight(c: str) -> Column:
        first, second = F.col(f"a.{c}"), F.col(f"b.{c}")
        by_chance = F.col(f"a.{c}__n") / many if c in identifying else F.lit(chance[c])
        return F.when(first.isNull() & second.isNull(), 0.0).when(first == second, F.log2(agreement / by_chance)).otherwise(
            math.log2((1 - agreement) / (1 - chance[c])))

    # Each record has a duplicate at most here and there: the odds before any evidence are one to their number.
    evidence = sum((weight(c) for c in columns), F.lit(0.0))
    needed = math.log2(max(many, 2)) + math.log2(CERTAINTY / (1 - CERTAINTY))
    return pairs.where(evidence > needed).select(F.col("a.id").alias("first"), F.col("b.id").alias("second")).distinct()
