"""Running counts of accident records per accident month, as snapshot records stream in.

Two streaming aggregations share one source: records per month, and
distinct accident ids per month (streaming deduplication of ``(month, id)``
followed by a count). Both keep their state in the stream checkpoint, so a
restart neither loses nor double-counts records, and late records of any
age land in their own month. Each micro-batch overwrites the small result
table with the complete counts, which makes a replayed batch harmless.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from roadstar.functions.dates import parse_date_text
from roadstar.functions.nulls import null_if_token
from roadstar.functions.numbers import trim_ws


def month_of_records(records: DataFrame) -> DataFrame:
    """``month`` (first day of the parsed accident date's month) and trimmed ``id`` of each record."""
    return records.select(F.trunc(parse_date_text("data_acidente"), "month").alias("month"),
                          null_if_token(trim_ws("num_acidente")).alias("id"))


def _overwrite(path: str):
    """Write each batch as one file. The counts are moved to one task once they are made, so that counting keeps all its tasks."""
    def run(batch: DataFrame, batch_id: int) -> None:
        batch.repartition(1).write.mode("overwrite").parquet(path)
    return run


def start_monthly(records: DataFrame, out_dir: str, checkpoint_dir: str, available_now: bool = True
                  ) -> list[StreamingQuery]:
    """Start both counting streams over a streaming DataFrame of accident records."""
    m = month_of_records(records)
    by_month = m.groupBy("month").agg(F.count(F.lit(1)).alias("records"))
    ids = m.where(F.col("id").isNotNull()).dropDuplicates(["month", "id"]).groupBy("month").agg(
        F.count(F.lit(1)).alias("accidents"))
    queries = []
    for name, agg in (("records", by_month), ("accidents", ids)):
        w = (agg.writeStream.outputMode("complete").foreachBatch(_overwrite(f"{out_dir}/{name}"))
             .option("checkpointLocation", f"{checkpoint_dir}/{name}"))
        w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime="1 minute")
        queries.append(w.start())
    return queries


def monthly_counts(spark: SparkSession, out_dir: str) -> DataFrame:
    """``month, records, accidents`` from the two result tables."""
    r = spark.read.parquet(f"{out_dir}/records")
    a = spark.read.parquet(f"{out_dir}/accidents")
    j = r.join(a, r["month"].eqNullSafe(a["month"]), "left")
    return j.select(r["month"], "records", F.coalesce("accidents", F.lit(0)).cast("bigint").alias("accidents"))
