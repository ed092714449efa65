"""Integrity checks of gold tables, as reports plus gates that raise on them.

Parquet tables enforce neither primary keys, foreign keys nor declared text
lengths, so each rule is a Spark job that counts violations in one pass.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadstar.operators.lookup import lookup

class NullKeyError(ValueError):
    """A fact has null foreign keys; the load must not proceed."""


def null_key_counts(df: DataFrame, table: str, keys: Sequence[str]) -> DataFrame:
    """One row per key column: ``table_name, column_name, null_count`` (0 included), in one pass."""
    counts = df.agg(*[F.count_if(F.col(k).isNull()).cast("bigint").alias(k) for k in keys])
    stacked = F.explode(F.array(*[F.struct(F.lit(k).alias("column_name"), F.col(k).alias("null_count")) for k in keys]))
    return counts.select(stacked.alias("s")).select(
        F.lit(table).alias("table_name"), F.col("s.column_name"), F.col("s.null_count"))


def assert_no_null_keys(rows: Iterable, table: str | None = None) -> None:
    """Raise ``NullKeyError`` naming each table and its non-zero null counts."""
    bad: dict[str, list[str]] = {}
    for r in rows:
        if r["null_count"]:
            bad.setdefault(r["table_name"], []).append(f"{r['column_name']}: {r['null_count']}")
    if bad:
        detail = "; ".join(f"{t} has null keys ({', '.join(v)})" for t, v in bad.items())
        raise NullKeyError(detail)


def primary_key_report(df: DataFrame, table: str, key: str) -> DataFrame:
    """``table_name, rows, null_keys, duplicate_keys`` for one table.

    Keys are counted with a partial aggregate, so a repeated key never
    collects its rows in one task.
    """
    per_key = df.groupBy(key).agg(F.count(F.lit(1)).alias("n"))
    return per_key.agg(
        F.sum("n").cast("bigint").alias("rows"),
        F.sum(F.when(F.col(key).isNull(), F.col("n")).otherwise(0)).cast("bigint").alias("null_keys"),
        F.count_if(F.col(key).isNotNull() & (F.col("n") > 1)).cast("bigint").alias("duplicate_keys"),
    ).select(F.lit(table).alias("table_name"), F.coalesce("rows", F.lit(0)).alias("rows"),
             F.coalesce("null_keys", F.lit(0)).alias("null_keys"), "duplicate_keys")


def missing_foreign_keys(fact: DataFrame, fact_name: str, keys: Sequence[tuple[str, DataFrame, str, int | None]]) -> DataFrame:
    """``table_name, column_name, missing``: rows whose non-null key is absent from the dimension, in one pass over the fact.

    ``keys`` holds the fact's column, the dimension, its key, and the dimension's number of rows if known.
    """
    for column, dim, dim_key, rows in keys:
        present = dim.select(dim_key, F.lit(True).alias("present")).distinct()
        fact = lookup(fact, present, [(column, dim_key)], {"present": f"__has_{column}"}, rows)
    counts = fact.agg(*(F.count_if(F.col(c).isNotNull() & F.col(f"__has_{c}").isNull()).cast("bigint").alias(c) for c, *_ in keys))
    stacked = F.explode(F.array(*(F.struct(F.lit(c).alias("column_name"), F.col(c).alias("missing")) for c, *_ in keys)))
    return counts.select(stacked.alias("s")).select(F.lit(fact_name).alias("table_name"), "s.column_name", "s.missing")
