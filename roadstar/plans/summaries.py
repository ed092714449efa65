"""Profiles that add up: each snapshot is summarised once, and what has landed so far is profiled from summaries.

A summary holds exact counts, a theta sketch of a column's distinct texts and a KLL sketch of its numbers.
Merging sketches gives that of all their values together, so that a text found in several snapshots counts
once, and errors don't grow with the number of sketches.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from roadstar.functions.numbers import to_double
from roadstar.functions.paths import reference_date
from roadstar.operators.profile import missing_as_null
from roadstar.operators.staging import output_folder
from roadstar.sources.tables import DATASETS, data_columns, read_table

# 2 ** 14 hashes estimate distinct values to 0.8 % (standard error); k = 800 keeps ranks within 0.4 %.
DISTINCT_LOG, RANK_K = 14, 800
SUMMARIES = ("dataset_name string, column_name string, records bigint, non_missing bigint, texts binary, numbers bigint, ranks binary, "
             "reference_date string")


def summarise(name: str, records: DataFrame) -> DataFrame:
    """A summary of each column and snapshot of a dataset, in one pass that keeps records whole."""
    columns = data_columns(records)
    value = {c: missing_as_null(c) for c in columns}
    sums = records.groupBy(reference_date("file_path").alias("reference_date")).agg(F.count(F.lit(1)).alias("records"), *(
        F.struct(F.lit(c).alias("column_name"), F.count(value[c]).alias("non_missing"), F.theta_sketch_agg(value[c], DISTINCT_LOG).alias("texts"),
                 F.count(to_double(value[c])).alias("numbers"), F.kll_sketch_agg_double(to_double(value[c]), RANK_K).alias("ranks")).alias(f"s{i}")
        for i, c in enumerate(columns)))
    return sums.select(F.lit(name).alias("dataset_name"), "reference_date", "records", F.inline(F.array(*(f"s{i}" for i in range(len(columns)))))).select(
        *(c.split()[0] for c in SUMMARIES.split(", ")))


def stored_summaries(spark: SparkSession, folder: str) -> DataFrame:
    """All summaries of ``folder``; none before the first snapshot."""
    try:
        return spark.read.schema(SUMMARIES).parquet(folder)
    except AnalysisException as e:
        if e.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], SUMMARIES)


def add_snapshots(datasets: Mapping[str, DataFrame], folder: str) -> None:
    """Summarise the snapshots of each dataset that ``folder`` doesn't hold yet; records of others aren't read again.

    ``datasets`` are record tables. Where they are partitioned by snapshot, only new partitions are scanned.
    """
    for name, records in datasets.items():
        known = stored_summaries(records.sparkSession, folder).where(F.col("dataset_name") == name).select("reference_date").distinct()
        dates = [r["reference_date"] for r in known.collect()]  # one text for each snapshot
        new = records.where(~reference_date("file_path").isin(dates)) if dates else records
        summarise(name, new).write.mode("append").partitionBy("reference_date").parquet(folder)


def profile_so_far(summaries: DataFrame) -> DataFrame:
    """The profile of each column over all snapshots up to each, from summaries alone."""
    until = Window.partitionBy("dataset_name", "column_name").orderBy("reference_date").rowsBetween(Window.unboundedPreceding, 0)
    merged = summaries.select("dataset_name", "column_name", "reference_date", *(F.sum(c).over(until).alias(c) for c in ("records", "non_missing", "numbers")),
                              F.theta_union_agg("texts", DISTINCT_LOG).over(until).alias("texts"), F.kll_merge_agg_double("ranks", RANK_K).over(until).alias("ranks"))
    return merged.select("dataset_name", "column_name", "reference_date", "records", "non_missing", F.theta_sketch_estimate("texts").cast("double").alias("approx_distinct"),
                         "numbers", F.when(F.col("numbers") > 0, F.kll_sketch_get_quantile_double("ranks", F.lit(0.5))).alias("approx_median"))


def profile_merged_summaries(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    """Profile the four domains after each snapshot, from summaries stored in ``folder`` (by default a fresh one)."""
    folder = folder or output_folder(spark, "summaries")
    add_snapshots({name: read_table(spark, root, table) for name, table in DATASETS.items()}, folder)
    return profile_so_far(stored_summaries(spark, folder))
