"""Landed record tables.

Each domain is stored as one table of records: ``file_path`` (the landed
file's path relative to the landing root), ``record_no`` (the record's
position in that file, from 1) and one text column per CSV column, null where
the file's header lacks the column or the record lacks trailing fields.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadstar.functions.nulls import NULL_TOKENS, null_if_token

LINEAGE_KEYS = ("file_path", "record_no")

ACCIDENTS = "accident_rows"
LOCALITIES = "locality_rows"
VICTIMS = "victim_rows"
VEHICLES = "vehicle_rows"
LANDING_FILES = "landing_files"
RECORD_TABLES = (ACCIDENTS, LOCALITIES, VICTIMS, VEHICLES)

# Profiled datasets: report name and record table.
DATASETS: dict[str, str] = {
    "acidentes": ACCIDENTS,
    "localidade": LOCALITIES,
    "tipoveiculo": VEHICLES,
    "vitimas": VICTIMS,
}


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one stored table under ``root``."""
    return spark.read.parquet(table_path(root, name))


def data_columns(df: DataFrame) -> list[str]:
    """Columns of a record table other than ``file_path`` and ``record_no``."""
    return [c for c in df.columns if c not in LINEAGE_KEYS]


def nulled(df: DataFrame, columns: Sequence[str] | None = None, tokens: tuple[str, ...] = NULL_TOKENS) -> DataFrame:
    """Replace null tokens by null in ``columns`` (default: all data columns)."""
    cols = set(data_columns(df) if columns is None else columns)
    return df.select(*[null_if_token(c, tokens).alias(c) if c in cols else F.col(c) for c in df.columns])


def read_records(spark: SparkSession, root: str, name: str) -> DataFrame:
    """A record table with null tokens read as null in every data column."""
    return nulled(read_table(spark, root, name))
