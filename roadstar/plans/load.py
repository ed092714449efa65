"""From landed CSV files to the published gold star, through stored silver."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadstar.plans.ingest import raw_to_silver_run
from roadstar.plans.model import DOMAIN_PREFIX
from roadstar.plans.publish import GoldStore, rebuild_by_file
from roadstar.plans.star import Star
from roadstar.sources.tables import ACCIDENTS, VEHICLES, VICTIMS

FACT_OF_DOMAIN = {
    DOMAIN_PREFIX[ACCIDENTS]: "fato_acidente",
    DOMAIN_PREFIX[VICTIMS]: "fato_vitima",
    DOMAIN_PREFIX[VEHICLES]: "fato_veiculo_acidente",
}


def landing_to_gold(spark: SparkSession, landing_root: str, catalog: DataFrame, silver_root: str, gold_root: str) -> DataFrame:
    """Ingest all landed files into silver, build the star from silver alone, and publish it.

    Returns a row for each ``.csv`` file: ``file_path``, ``silver_rows``, the ``fact_table`` that its
    domain feeds, and the ``fact_rows`` made from its records with their ``first_key`` and ``last_key``.
    A null key in any fact raises ``NullKeyError``, and the gold tables stay as they were.
    """
    files = raw_to_silver_run(spark, landing_root, catalog, silver_root)
    keys = rebuild_by_file(GoldStore(spark, gold_root), Star.from_silver(spark, silver_root)).withColumnRenamed("table_name", "fact_table")
    fact = F.coalesce(*(F.when(F.col("domain_name") == domain, table) for domain, table in FACT_OF_DOMAIN.items()))
    return files.withColumn("fact_table", fact).join(keys, ["file_path", "fact_table"], "left").select(
        "file_path", F.col("rows_written").alias("silver_rows"), "fact_table", F.coalesce("fact_rows", F.lit(0)).alias("fact_rows"), "first_key", "last_key")
