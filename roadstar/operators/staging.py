"""Folders for a run's output, and intermediate tables written once and read back."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

OUTPUT_DIR_CONF = "spark.roadstar.outputDir"


def output_folder(spark: SparkSession, name: str) -> str:
    """A fresh output folder for a run: under ``spark.roadstar.outputDir``, else the checkpoint folder,
    else (local sessions only) a new temporary folder."""
    base = spark.conf.get(OUTPUT_DIR_CONF, None)
    if not base:
        ck = None
        try:
            ck = spark.sparkContext.getCheckpointDir()
        except Exception:
            ck = None
        base = ck
    if not base:
        if not spark.sparkContext.master.startswith("local"):
            raise ValueError(f"set {OUTPUT_DIR_CONF} or spark.checkpoint.dir to a shared folder")
        base = tempfile.mkdtemp(prefix="roadstar-")
    return os.path.join(base, f"{name}-{uuid.uuid4().hex}") if "://" not in base else f"{base.rstrip('/')}/{name}-{uuid.uuid4().hex}"


def staged(df: DataFrame, name: str, partition_by: tuple[str, ...] = ()) -> DataFrame:
    """Write ``df`` as Parquet to a folder of its own and read it back.

    Values that depend on how a scan was split, such as row ids, stay as they were written.
    """
    path = output_folder(df.sparkSession, name)
    df.write.partitionBy(*partition_by).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
