"""The current record of each accident as a stored table, of which a snapshot rewrites only what it touches.

The table is cut into parts by a hash of the id. Merging or withdrawing a snapshot reads and writes only the
parts that hold its ids.
"""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadstar.functions.paths import reference_date
from roadstar.operators.materialize import can_broadcast
from roadstar.operators.ordered import first_in_order
from roadstar.operators.staging import staged
from roadstar.plans.model import DOMAIN_COLUMNS, DOMAIN_PREFIX
from roadstar.plans.records import current_state, source_order, trimmed_id
from roadstar.plans.silver import read_silver, silver_records
from roadstar.sources.tables import ACCIDENTS, RECORD_TABLES

COLUMNS = "num_acidente string, file_path string, record_no bigint, reference_date string, versions bigint"


@dataclass(frozen=True)
class CurrentTable:
    """Current records under ``folder``, in ``parts`` parts; the number must stay the same."""

    spark: SparkSession
    folder: str
    parts: int = 256

    def create(self) -> None:
        self.spark.createDataFrame([], COLUMNS + ", part int").write.partitionBy("part").parquet(self.folder)

    def read(self) -> DataFrame:
        return self.spark.read.schema(COLUMNS + ", part int").parquet(self.folder)

    def _placed(self, rows: DataFrame) -> DataFrame:
        return rows.withColumn("part", F.pmod(F.xxhash64("num_acidente"), F.lit(self.parts)).cast("int"))

    def touched(self, ids: DataFrame) -> list[int]:
        """The parts that hold any of ``ids`` or would."""
        return sorted(r["part"] for r in self._placed(ids).select("part").distinct().collect())

    def _write(self, rows: DataFrame, touched: Iterable[int]) -> None:
        """Replace the ``touched`` parts by ``rows``, also those that get none."""
        rows = staged(rows.repartition("part"), "current-parts")
        rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("part").parquet(self.folder)
        filled = {r["part"] for r in rows.select("part").distinct().collect()}
        for part in set(touched) - filled:
            rows.drop("part").limit(0).write.mode("overwrite").parquet(f"{self.folder}/part={part}")

    def merge(self, records: DataFrame) -> None:
        """Take in the accident records of files that weren't merged before."""
        new = staged(self._placed(current_state(records)), "snapshot-state")
        touched = self.touched(new)
        both = self.read().where(F.col("part").isin(touched)).unionByName(new)
        taken = ["file_path", "record_no", "reference_date"]
        merged = first_in_order(both, ["num_acidente", "part"], [F.col("reference_date"), *source_order()], taken, last=True, extra=[F.sum("versions").alias("versions")])
        self._write(merged.select(*self.read().columns), touched)

    def replace(self, ids: DataFrame, rows: DataFrame) -> None:
        """Put ``rows`` in the place of those of ``ids``, which may have none any more."""
        touched = self.touched(ids)
        kept = self.read().where(F.col("part").isin(touched)).join(ids, "num_acidente", "left_anti")
        self._write(kept.unionByName(self._placed(rows)), touched)


def withdraw_snapshot(table: CurrentTable, silver_root: str, snapshot: str) -> DataFrame:
    """Take all records of ``snapshot`` out of silver and the current table.

    Returns each accident whose current record was among them: ``num_acidente``, ``outcome`` (restored or
    removed), and place and snapshot of the record that is current now. Silver goes last, so that a job that
    was stopped can be run again. Withdrawing a snapshot twice changes nothing.
    """
    spark, root = table.spark, silver_root.rstrip("/")
    silver = read_silver(spark, f"{root}/{DOMAIN_PREFIX[ACCIDENTS]}", DOMAIN_COLUMNS[ACCIDENTS])
    of_snapshot = F.col("reference_date") == snapshot
    ids = staged(silver.where(of_snapshot).select(trimmed_id().alias("num_acidente")).dropna().distinct(), "withdrawn-ids")
    small = F.broadcast(ids) if can_broadcast(ids.count()) else ids
    lost = staged(table.read().where(of_snapshot).select("num_acidente"), "withdrawn-accidents")
    others = silver_records(silver.where(~of_snapshot)).withColumn("id", trimmed_id())
    now = staged(current_state(others.join(small.withColumnRenamed("num_acidente", "id"), "id", "left_semi").drop("id")), "restored")
    if ids.count():
        table.replace(ids, now)
    for name in RECORD_TABLES:
        path = f"{root}/{DOMAIN_PREFIX[name]}"
        rows = read_silver(spark, path, DOMAIN_COLUMNS[name])
        if rows.where(of_snapshot).limit(1).count():
            rows.drop("reference_date").limit(0).write.mode("overwrite").parquet(f"{path}/reference_date={snapshot}")
    outcome = F.when(F.col("file_path").isNull(), "removed").otherwise("restored")
    return lost.join(now, "num_acidente", "left").select("num_acidente", outcome.alias("outcome"), "file_path", "record_no", "reference_date")
