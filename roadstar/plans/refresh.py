"""Bringing silver up to date after files landed, changed or went.

The state of a silver folder lists its landed files: a digest of each file's content, its records, and the
run that wrote them. A run reads only files whose digest is new, writes their rows beside the others and
then a new state. Silver is what the latest state names, so that rows of files that changed or went are gone
with it, a run that fails changes nothing, and no file is ever rewritten.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyarrow import fs
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadstar.operators.materialize import can_broadcast
from roadstar.operators.staging import staged
from roadstar.plans.ingest import routed, silver_rows
from roadstar.sources.csv import root_uri

STATE = "file_path string, domain_name string, digest string, rows bigint, written int, run int"
PIECE = 1 << 23


def file_digests(files: DataFrame, landing_root: str) -> DataFrame:
    """``file_path`` and the SHA-256 of the content of each landed file, read piece by piece."""
    root = root_uri(landing_root).replace("s3a://", "s3://", 1)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        system, base = fs.FileSystem.from_uri(root)
        for batch in batches:
            digests = []
            for path in batch.column("file_path").to_pylist():
                digest = hashlib.sha256()
                with system.open_input_stream(f"{base}/{path}", compression=None) as file:
                    while piece := file.read(PIECE):
                        digest.update(piece)
                digests.append(digest.hexdigest())
            yield pa.record_batch([batch.column("file_path"), pa.array(digests, pa.string())], ["file_path", "digest"])

    return files.select("file_path").repartition("file_path").mapInArrow(run, "file_path string, digest string")


def silver_state(spark: SparkSession, folder: str) -> tuple[int, DataFrame]:
    """The number of the latest run (0 before the first) and the files as it left them."""
    try:
        states = spark.read.schema(STATE).parquet(f"{folder}/_state")
        last = states.agg(F.max("run")).first()[0] or 0
        return last, states.where(F.col("run") == last)
    except AnalysisException as e:
        if e.getCondition() != "PATH_NOT_FOUND":
            raise
        return 0, spark.createDataFrame([], STATE)


def current_silver(spark: SparkSession, folder: str, domain: str, columns: tuple[str, ...]) -> DataFrame:
    """The silver rows of ``domain`` that the latest state names: source position, snapshot and ``columns``."""
    schema = "source_relative_path string, source_row_number bigint, " + "".join(f"`{c}` string, " for c in columns) + "written int, reference_date string"
    files = silver_state(spark, folder)[1].where((F.col("domain_name") == domain) & (F.col("rows") > 0)).select(F.col("file_path").alias("source_relative_path"), "written")
    many = files.count()
    if not many:
        return spark.createDataFrame([], schema).drop("written")
    rows = spark.read.schema(schema).parquet(f"{folder}/{domain}")
    return rows.join(F.broadcast(files) if can_broadcast(many) else files, ["source_relative_path", "written"], "left_semi").drop("written")


def refresh_silver(spark: SparkSession, landing_root: str, catalog: DataFrame, folder: str, aliases: dict[str, str] | None = None) -> DataFrame:
    """Make the silver data in ``folder`` that of the landed ``.csv`` files in ``catalog``.

    Returns ``file_path``, ``status`` (new, removed, changed or unchanged), ``rows_before`` and ``rows_after``
    of each file that was known before or is there now; files without a domain are left out. A run without
    changes writes nothing.
    """
    folder = folder.rstrip("/")
    number, before = silver_state(spark, folder)
    files = routed(catalog).where(~F.col("refused"))
    now = staged(file_digests(files, landing_root), "digests")
    old = before.select("file_path", F.col("digest").alias("old_digest"), F.col("rows").alias("rows_before"), "written", F.col("domain_name").alias("old_domain"))
    status = (F.when(F.col("old_digest").isNull(), "new").when(F.col("digest").isNull(), "removed")
              .when(F.col("digest") != F.col("old_digest"), "changed").otherwise("unchanged"))
    compared = staged(now.join(old, "file_path", "full").withColumn("status", status), "compared")
    run, fresh = number + 1, compared.where(F.col("status").isin("new", "changed"))
    read = staged(files.join(fresh.select("file_path"), "file_path", "left_semi"), "changed-files")
    counts = spark.createDataFrame([], "file_path string, domain_name string, rows bigint")
    for domain in sorted(r["domain_name"] for r in read.select("domain_name").distinct().collect()):
        path = f"{folder}/{domain}/written={run}"
        silver_rows(spark, landing_root, read.where(F.col("domain_name") == domain), domain, aliases).write.mode("overwrite").partitionBy("reference_date").parquet(path)
        rows = spark.read.schema("source_relative_path string").parquet(path)
        counts = counts.unionByName(rows.groupBy(F.col("source_relative_path").alias("file_path")).agg(F.count(F.lit(1)).alias("rows")).select(
            "file_path", F.lit(domain).alias("domain_name"), "rows"))
    after = staged(compared.join(read.select("file_path", F.col("domain_name").alias("new_domain")), "file_path", "left").join(counts.drop("domain_name"), "file_path", "left").withColumn(
        "rows_after", F.when(F.col("status") == "unchanged", F.col("rows_before")).when(F.col("status") == "removed", 0).otherwise(F.coalesce("rows", F.lit(0)))), "refreshed")
    if after.where("status != 'unchanged'").count():
        state = after.where("status != 'removed'").select("file_path", F.coalesce("new_domain", "old_domain").alias("domain_name"), "digest", F.col("rows_after").alias("rows"),
                                                          F.when(F.col("status") == "unchanged", F.col("written")).otherwise(run).alias("written"))
        state.write.mode("errorifexists").parquet(f"{folder}/_state/run={run}")
    return after.select("file_path", "status", F.coalesce("rows_before", F.lit(0)).cast("bigint").alias("rows_before"), F.col("rows_after").cast("bigint"))
