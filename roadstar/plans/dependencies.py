"""Which columns identify a record, and which follow from others.

A set of columns determines another column if adding that column to the set gives no more distinct
combinations, and it is a key if it has as many as there are distinct records. So counts of combinations are
all that is needed. They are taken level by level, a pass for many sets at once, and a set is left out as
soon as a part of it tells all that it could: if the part is a key, or determines another column of the set.
"""

from __future__ import annotations

from itertools import batched

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadstar.operators.staging import staged
from roadstar.sources.tables import DATASETS, LOCALITIES, VEHICLES, data_columns, read_records

# Column sets counted in one pass over the records.
SETS_AT_ONCE = 64
SETS = "dataset_name string, column_set string, determines string"


def _distinct_counts(hashes: DataFrame, sets: list[frozenset[str]]) -> dict[frozenset[str], int]:
    """How many distinct combinations the records have in each set of columns."""
    counts = {}
    for some in batched(sets, SETS_AT_ONCE):
        rows = F.inline(F.array(*(F.struct(F.lit(i).alias("i"), F.xxhash64(F.lit(1), *sorted(s)).alias("a"), F.xxhash64(F.lit(2), *sorted(s)).alias("b")) for i, s in enumerate(some))))
        for r in hashes.select(rows).groupBy("i").agg(F.count_distinct("a", "b").alias("n")).collect():  # a row for each set
            counts[some[r["i"]]] = r["n"]
    return {s: counts.get(s, 0) for s in sets}


def minimal_dependencies(records: DataFrame) -> list[tuple[frozenset[str], str | None]]:
    """Each minimal set of columns with a column that it determines, or with None if it is a key.

    Records are compared on all columns, null equal to null, and equal ones count once. Columns are few:
    the sets, of which there may be ``2 ** columns`` in the worst case, are handled by the driver.
    """
    columns = records.columns
    # Two hashes of 64 bits stand for a value; null has one of its own.
    hashes = staged(records.distinct().select(*(F.xxhash64(F.lit(c), F.col(c).isNull(), c).alias(c) for c in columns)), "column-hashes")
    everything = hashes.count()
    found: list[tuple[frozenset[str], str | None]] = []
    level = {frozenset(): min(everything, 1)}
    while level:
        found += [(s, None) for s, n in level.items() if n == everything]
        wider = {s | {c} for s in level for c in columns if c not in s}
        known = _distinct_counts(hashes, sorted(wider, key=sorted))
        for s, n in level.items():
            found += [(s, c) for c in columns if c not in s and known[s | {c}] == n and not any(d == c and part < s for part, d in found)]
        keys = [s for s, c in found if c is None]
        # What goes on are sets of which every part was worth counting, and has fewer combinations.
        level = {s: n for s, n in known.items() if not any(k <= s for k in keys) and all(level.get(s - {c}, n) < n for c in s)}
    return found


def keys_and_dependencies(spark: SparkSession, root: str, tables: tuple[str, ...] = (LOCALITIES, VEHICLES)) -> DataFrame:
    """Minimal keys and dependencies of the raw records of ``tables``: ``dataset_name, column_set, determines`` (null for a key)."""
    rows = []
    for name, table in DATASETS.items():
        if table in tables:
            records = read_records(spark, root, table)
            columns = data_columns(records)
            rows += [(name, ",".join(c for c in columns if c in s), c) for s, c in minimal_dependencies(records.select(*columns))]
    return spark.createDataFrame(rows, SETS)
