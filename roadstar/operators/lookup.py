"""Null-safe lookups of surrogate keys.

A lookup is a left outer equi-join in which null matches null. The lookup
table is broadcast only when its row count is known and both its rows and its
values are under a bound, since the driver holds it as rows; otherwise both sides are shuffled and merged, whatever Spark takes their size
for: attribute tables are tiny as files, and a broadcast of millions of their
rows fills the driver. The shuffle is on the match columns plus a salt: each
input row gets one of ``salts`` buckets from a hash of its columns, and the
lookup table is repeated once per bucket, so a key held by a large share of
the input is spread over ``salts`` tasks.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from math import ceil

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadstar.operators.materialize import BROADCAST_MAX_ROWS, can_broadcast

# Lookup tables of more values than this are merged too: half a million rows of many texts fill hundreds of MB.
BROADCAST_MAX_VALUES = 1_000_000
# Rows that one task of a merge takes. Spark sizes tasks by compressed bytes, which may be a tenth of the rows in memory.
TASK_ROWS = 200_000
LEAST_TASKS = 8


def lookup(
    df: DataFrame,
    table: DataFrame,
    on: Sequence[tuple[str, str]],
    take: Sequence[str] | dict[str, str],
    table_rows: int | None = None,
    how: str = "left",
    max_broadcast_rows: int = BROADCAST_MAX_ROWS,
    salts: int = 4,
) -> DataFrame:
    """Join ``table`` to ``df`` on ``(df column, table column)`` pairs, null equal to null.

    ``take`` names the table columns to add to ``df`` (a dict renames them:
    table column -> output name); every other table column is dropped. A
    ``df`` column with the name of an added column is replaced by it. A key
    held by several table rows multiplies the row, as a relational join
    does. ``salts`` (used only without broadcast) spreads hot keys.
    """
    take = dict(take) if isinstance(take, dict) else {c: c for c in take}
    needed = list(dict.fromkeys([r for _, r in on] + list(take)))
    renamed = table.select(*[F.col(c).alias(f"__lk_{c}") for c in needed])
    small = can_broadcast(table_rows, min(max_broadcast_rows, BROADCAST_MAX_VALUES // len(needed)))
    if small or salts <= 1:
        left = df
        cond = reduce(lambda a, b: a & b, [left[l].eqNullSafe(renamed[f"__lk_{r}"]) for l, r in on])
    else:
        left = df.withColumn("__salt", F.pmod(F.xxhash64(*[F.col(c) for c in df.columns]), F.lit(salts)))
        renamed = renamed.withColumn("__lk_salt", F.explode(F.sequence(F.lit(0), F.lit(salts - 1)).cast("array<bigint>")))
        cond = reduce(lambda a, b: a & b, [left[l].eqNullSafe(renamed[f"__lk_{r}"]) for l, r in on])
        cond = cond & (left["__salt"] == renamed["__lk_salt"])
    joined = left.join(renamed.hint("broadcast" if small else "merge"), cond, how)
    outs = set(take.values())
    kept = [left[c] for c in df.columns if c not in outs]
    return joined.select(*kept, *[renamed[f"__lk_{c}"].alias(o) for c, o in take.items()])


def join_null_safe(left: DataFrame, right: DataFrame, on: tuple[str, str], how: str = "left", parts: int = 16) -> DataFrame:
    """Join ``right``, which has one row per key, to ``left``; null equals null.

    Rows of ``left`` without a key may be many. They are dealt over ``parts`` tasks by a hash of their
    columns, and the one row of ``right`` that they look for is repeated for each. Keys grow with the records,
    so neither side is broadcast, and the number of tasks follows the rows of ``left``.
    """
    key, other = on
    tasks = max(LEAST_TASKS, ceil(left.count() / TASK_ROWS))
    # Part 0 is for rows with a key.
    dealt = F.when(F.col(key).isNull(), F.pmod(F.xxhash64(*map(F.col, left.columns)), F.lit(parts)) + 1).otherwise(0).cast("int")
    places = F.when(F.col(other).isNull(), F.sequence(F.lit(1), F.lit(parts))).otherwise(F.array(F.lit(0)))
    left = left.withColumns({"__key": F.coalesce(F.col(key).cast("string"), F.lit("")), "__part": dealt})
    right = right.withColumns({"__key": F.coalesce(F.col(other).cast("string"), F.lit("")), "__part": F.explode(places)})
    left, right = (side.repartition(tasks, "__key", "__part") for side in (left, right))
    return left.join(right.hint("merge"), ["__key", "__part"], how).drop("__key", "__part")
