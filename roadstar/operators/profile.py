"""Column profiles of wide text tables.

All data columns are unpivoted into ``(dataset_name, column_name, value)``
and counted per distinct value once, with map-side partial aggregation.
Every per-column summary (missing values, distinct values, numbers, dates,
statistics) is then computed from that value table, so each distinct text
is parsed once however often it occurs, and a table's width does not
multiply the input through an ``Expand`` per distinct count. Summaries are
joined from the list of columns, so an empty table still reports each
column.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from roadstar.functions.dates import parse_date_text
from roadstar.functions.nulls import PROFILE_NULL_TOKENS
from roadstar.functions.numbers import is_number, to_double
from roadstar.sources.tables import data_columns

NUMERIC_SHARE = 0.9
DATETIME_SHARE = 0.9


def missing_as_null(c: str):
    """The value, or null when it is null, a single space or a null token."""
    col = F.col(c)
    return F.when(~col.isin(*PROFILE_NULL_TOKENS), col)


def column_list(spark: SparkSession, datasets: Mapping[str, DataFrame]) -> DataFrame:
    """``dataset_name, column_name, position`` of every data column (schema metadata only)."""
    rows = [(name, c, i) for name, df in datasets.items() for i, c in enumerate(data_columns(df))]
    return spark.createDataFrame(rows, "dataset_name string, column_name string, position int")


def row_counts(spark: SparkSession, datasets: Mapping[str, DataFrame]) -> DataFrame:
    """``dataset_name, rows, columns`` per dataset."""
    parts = [df.agg(F.count(F.lit(1)).alias("rows")).select(F.lit(name).alias("dataset_name"), "rows",
                                                             F.lit(len(data_columns(df))).alias("columns"))
             for name, df in datasets.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def long_values(datasets: Mapping[str, DataFrame]) -> DataFrame:
    """``dataset_name, column_name, value`` with missing values as null; one row per cell."""
    parts = []
    for name, df in datasets.items():
        cols = data_columns(df)
        cells = df.select(*[missing_as_null(c).alias(c) for c in cols])
        parts.append(cells.unpivot([], cols, "column_name", "value").select(
            F.lit(name).alias("dataset_name"), "column_name", "value"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def value_counts(datasets: Mapping[str, DataFrame]) -> DataFrame:
    """``dataset_name, column_name, value, cnt``: each distinct value (null = missing) and its count."""
    return long_values(datasets).groupBy("dataset_name", "column_name", "value").agg(F.count(F.lit(1)).alias("cnt"))


def column_summary(spark: SparkSession, datasets: Mapping[str, DataFrame], values: DataFrame | None = None) -> DataFrame:
    """Per column: rows, null_count, non_null_count, null_pct, distinct_count, numeric and date counts."""
    values = value_counts(datasets) if values is None else values
    per = values.groupBy("dataset_name", "column_name").agg(*value_summary())
    cols = column_list(spark, datasets).join(F.broadcast(row_counts(spark, datasets)), "dataset_name")
    out = cols.join(per, ["dataset_name", "column_name"], "left")
    return filled_summary(out, "dataset_name", "column_name", "position", "rows", "columns")


def value_summary() -> list[Column]:
    """Aggregates over ``value`` and ``cnt``: null, distinct, numeric and date counts."""
    return [
        F.sum(F.when(F.col("value").isNull(), F.col("cnt")).otherwise(0)).alias("null_count"),
        F.count("value").alias("distinct_count"),
        F.sum(F.when(is_number("value"), F.col("cnt")).otherwise(0)).alias("numeric_count"),
        F.sum(F.when(parse_date_text("value").isNotNull(), F.col("cnt")).otherwise(0)).alias("date_count"),
    ]


def filled_summary(summary: DataFrame, *keep: str) -> DataFrame:
    """``keep`` and the counts of ``value_summary``, 0 where a column has no rows, with the share of nulls."""
    rows = F.col("rows")
    nulls = F.coalesce("null_count", F.lit(0)).cast("bigint")
    pct = F.when(rows > 0, F.bround(nulls / rows * 100, 2)).otherwise(F.lit(0.0))
    return summary.select(
        *keep, nulls.alias("null_count"), (rows - nulls).cast("bigint").alias("non_null_count"), pct.alias("null_pct"),
        F.coalesce("distinct_count", F.lit(0)).cast("bigint").alias("distinct_count"),
        F.coalesce("numeric_count", F.lit(0)).cast("bigint").alias("numeric_count"),
        F.coalesce("date_count", F.lit(0)).cast("bigint").alias("date_count"),
    )


def inferred_type(summary: DataFrame) -> DataFrame:
    """Adds ``numeric_ratio``, ``datetime_ratio`` (missing rows in the denominator) and ``inferred_type``."""
    rows = F.col("rows")
    num = F.when(rows > 0, F.col("numeric_count") / rows)
    dat = F.when(rows > 0, F.col("date_count") / rows)
    kind = (F.when(num >= NUMERIC_SHARE, "probably_numeric").when(dat >= DATETIME_SHARE, "probably_datetime")
            .otherwise("string_or_categorical"))
    return summary.select("*", num.alias("numeric_ratio"), dat.alias("datetime_ratio"), kind.alias("inferred_type"))


def numeric_values(values: DataFrame) -> DataFrame:
    """``dataset_name, column_name, x, cnt``: each distinct number of a column and its count."""
    x = values.select("dataset_name", "column_name", to_double("value").alias("x"), "cnt").where(F.col("x").isNotNull())
    return x.groupBy("dataset_name", "column_name", "x").agg(F.sum("cnt").alias("cnt"))


def exact_quantiles(nums: DataFrame, keys: list[str], probs: tuple[float, ...] = (0.25, 0.5, 0.75),
                    buckets: int = 128) -> DataFrame:
    """Exact quantiles by linear interpolation at rank ``p * (n - 1)`` of weighted values.

    ``nums`` holds ``keys``, a value ``x`` and its count ``cnt`` (one row per
    distinct value). Values are cut into ordered buckets at approximate
    quantiles of the distinct values, bucket counts are accumulated over
    the small bucket table, and only the buckets holding a wanted rank are
    sorted, each in its own task. No group ever sorts all of a column's
    values, however many distinct values it has. Returns ``keys`` and ``q``
    (array of doubles, one per probability).
    """
    inner = [i / buckets for i in range(1, buckets)]
    totals = nums.groupBy(*keys).agg(F.sum("cnt").alias("__n"), F.percentile_approx("x", inner, 1000).alias("__bounds"))
    # One row per key (a column of a dataset).
    tb = F.broadcast(totals)
    nb = nums.join(tb, keys).select(*keys, "x", "cnt", "__n",
                                    F.size(F.filter("__bounds", lambda t: t < F.col("x"))).alias("__b"))
    btab = nb.groupBy(*keys, "__b").agg(F.sum("cnt").alias("__bn"))
    wb = Window.partitionBy(*keys).orderBy("__b").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    btab = btab.select(*keys, "__b", "__bn", (F.sum("__bn").over(wb) - F.col("__bn")).alias("__bstart"))
    pos = [(F.lit(p) * (F.col("__n") - 1)) for p in probs]
    ranks = totals.select(*keys, F.explode(F.array_distinct(F.array(
        *[F.floor(x).cast("bigint") for x in pos], *[F.ceil(x).cast("bigint") for x in pos]))).alias("__rank"))
    need = ranks.join(btab, keys).where((F.col("__rank") >= F.col("__bstart")) &
                                        (F.col("__rank") < F.col("__bstart") + F.col("__bn")))
    need = need.select(*keys, "__rank", "__b", "__bstart")
    # At most 2 * len(probs) rows per key.
    cand = nb.join(F.broadcast(need.select(*keys, "__b").distinct()), keys + ["__b"], "left_semi")
    wc = Window.partitionBy(*keys, "__b").orderBy("x").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    cand = cand.select(*keys, "__b", "x", "cnt", F.sum("cnt").over(wc).alias("__cend"))
    hit = cand.join(F.broadcast(need), keys + ["__b"]).where(
        (F.col("__rank") >= F.col("__bstart") + F.col("__cend") - F.col("cnt")) &
        (F.col("__rank") < F.col("__bstart") + F.col("__cend")))
    at = hit.groupBy(*keys).agg(F.map_from_entries(F.collect_list(F.struct("__rank", "x"))).alias("__at"))
    out = totals.join(at, keys)
    qs = []
    for x in pos:
        lo, hi = F.floor(x).cast("bigint"), F.ceil(x).cast("bigint")
        vlo, vhi = F.element_at("__at", lo), F.element_at("__at", hi)
        qs.append(vlo + (vhi - vlo) * (x - F.floor(x)))
    return out.select(*keys, F.array(*qs).alias("q"))


def descriptive_stats(spark: SparkSession, datasets: Mapping[str, DataFrame], values: DataFrame | None = None) -> DataFrame:
    """count, mean, sample std, min, linear quartiles at p(n-1), max of each column's numbers.

    A dataset with no number in any column gives no rows; a column without
    numbers gives count 0 and null statistics.
    """
    values = value_counts(datasets) if values is None else values
    nums = numeric_values(values)
    base = nums.groupBy("dataset_name", "column_name").agg(
        F.sum("cnt").cast("bigint").alias("count"),
        (F.sum(F.col("x") * F.col("cnt")) / F.sum("cnt")).alias("mean"),
        F.min("x").alias("min"), F.max("x").alias("max"),
    ).join(exact_quantiles(nums, ["dataset_name", "column_name"]), ["dataset_name", "column_name"])
    dev = nums.join(base.select("dataset_name", "column_name", "mean", "count"), ["dataset_name", "column_name"])
    var = dev.groupBy("dataset_name", "column_name").agg(
        F.sum(F.col("cnt") * (F.col("x") - F.col("mean")) * (F.col("x") - F.col("mean"))).alias("ss"))
    stats = base.join(var, ["dataset_name", "column_name"])
    cols = column_list(spark, datasets)
    with_numbers = stats.select("dataset_name").distinct()
    out = cols.join(with_numbers, "dataset_name", "left_semi").join(stats, ["dataset_name", "column_name"], "left")
    n = F.coalesce(F.col("count"), F.lit(0)).cast("bigint")
    std = F.when(n > 1, F.sqrt(F.col("ss") / (n - 1)))
    return out.select(
        "dataset_name", "column_name", "position", n.alias("count"), "mean", std.alias("std"), "min",
        F.col("q")[0].alias("q25"), F.col("q")[1].alias("q50"), F.col("q")[2].alias("q75"), "max",
    )


def duplicate_rows(datasets: Mapping[str, DataFrame]) -> DataFrame:
    """``dataset_name, rows, duplicate_rows``: rows minus distinct rows, missing equal to missing.

    Equal rows are combined by a partial aggregate, so a large group of
    copies never lands in one task whole.
    """
    parts = []
    for name, df in datasets.items():
        cols = data_columns(df)
        g = df.select(*[missing_as_null(c).alias(c) for c in cols]).groupBy(*cols).agg(F.count(F.lit(1)).alias("n"))
        parts.append(g.agg(F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("rows"),
                           F.coalesce(F.sum(F.col("n") - 1), F.lit(0)).cast("bigint").alias("duplicate_rows"))
                     .select(F.lit(name).alias("dataset_name"), "rows", F.lit(len(cols)).cast("int").alias("columns"),
                             "duplicate_rows"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def ranked(df: DataFrame, order, top_n: int, rank_name: str = "rank") -> DataFrame:
    """First ``top_n`` rows per dataset in ``order``, numbered from 1 (a small per-column table)."""
    w = Window.partitionBy("dataset_name").orderBy(*order)
    return df.select("*", F.row_number().over(w).cast("int").alias(rank_name)).where(F.col(rank_name) <= top_n)
