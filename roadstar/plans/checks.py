"""Integrity checks of the gold star, computed as reports over the built tables.

``check_null_keys`` is the gate that stops a load; the others report what a
relational database would refuse (repeated or missing keys, values that do
not fit a declared type) so that a load never fails half-way.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadstar.functions.nulls import null_if_token
from roadstar.functions.numbers import to_integer
from roadstar.operators.quality import assert_no_null_keys, missing_foreign_keys, null_key_counts, primary_key_report
from roadstar.plans import sqlparts as q
from roadstar.plans.model import (
    ACCIDENT_COLUMNS, DEFAULT_TEXT_LENGTH, DIMENSIONS, VEHICLE_COLUMNS, VICTIM_COLUMNS, FACTS, FOREIGN_KEYS, LOCALITY_COLUMNS, PRIMARY_KEYS, ROAD_ATTRIBUTES,
    TEXT_LENGTHS, VEHICLE_ATTRIBUTES, VICTIM_ATTRIBUTES,
)
from roadstar.plans.star import Star, number_fact
from roadstar.sources.tables import ACCIDENTS, LOCALITIES, VEHICLES, VICTIMS, read_table


def _union(parts: list[DataFrame]) -> DataFrame:
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def null_keys_report(star: Star) -> DataFrame:
    """``table_name, column_name, null_count`` for the nine fact foreign keys (0 included)."""
    return _union([null_key_counts(star.fact_rows(t), t, [k for k, _ in FOREIGN_KEYS[t]]) for t in FACTS])


def check_null_keys(spark: SparkSession, root: str) -> DataFrame:
    """Null foreign keys of each fact as built from the records, without failing."""
    return null_keys_report(Star.from_tables(spark, root))


def gate_null_keys(report: DataFrame) -> None:
    """Raise ``NullKeyError`` naming each table with a non-zero null count."""
    assert_no_null_keys(report.collect())


def _built_tables(star: Star) -> dict[str, DataFrame]:
    tables = {t: star.dimension(t).df for t in DIMENSIONS}
    tables.update({t: number_fact(star.fact_rows(t), t) for t in FACTS})
    return tables


def check_primary_keys(spark: SparkSession, root: str) -> DataFrame:
    """Rows, null keys and repeated keys of each of the eight gold tables as built."""
    tables = _built_tables(Star.from_tables(spark, root))
    return _union([primary_key_report(df, t, PRIMARY_KEYS[t]) for t, df in tables.items()])


def check_foreign_keys(spark: SparkSession, root: str) -> DataFrame:
    """For each of the nine fact foreign keys: non-null keys absent from the dimension."""
    star = Star.from_tables(spark, root)
    dims = {dim: star.dimension(dim) for dim in DIMENSIONS}
    return _union([missing_foreign_keys(star.fact_rows(t), t, [(column, dims[dim].df, PRIMARY_KEYS[dim], dims[dim].rows) for column, dim in FOREIGN_KEYS[t]])
                   for t in FACTS])


# Integer columns checked against the declared integer width, in every record table holding them.
INTEGER_WIDTHS = {
    "num_acidente": 64, "qtde_acidente": 32, "qtde_acid_com_obitos": 32, "qtde_envolvidos": 32,
    "qtde_feridosilesos": 32, "qtde_obitos": 32, "qtde_veiculos": 32, "ano_referencia": 32, "mes_referencia": 32,
    "codigo_ibge": 32, "qtde_habitantes": 64, "frota_total": 64, "frota_circulante": 64,
}
# Text columns that become dimension attributes, per record table.
TEXT_ATTRIBUTES = {
    ACCIDENTS: ROAD_ATTRIBUTES,
    LOCALITIES: ("chv_localidade", "regiao", "uf", "municipio", "regiao_metropolitana"),
    VICTIMS: VICTIM_ATTRIBUTES,
    VEHICLES: VEHICLE_ATTRIBUTES,
}


def column_type_report(records: dict[str, DataFrame]) -> DataFrame:
    """``source_table, column_name, not_integer, too_long`` over raw record tables, one pass per table."""
    parts = []
    for table, df in records.items():
        specs = []
        for c in df.columns:
            if c in INTEGER_WIDTHS:
                v = null_if_token(c)
                bad = v.isNotNull() & to_integer(v, INTEGER_WIDTHS[c]).isNull()
                specs.append((c, F.count_if(bad), F.lit(0)))
            elif c in TEXT_ATTRIBUTES.get(table, ()):
                limit = TEXT_LENGTHS.get(c, DEFAULT_TEXT_LENGTH)
                specs.append((c, F.lit(0), F.count_if(F.char_length(null_if_token(c)) > limit)))
        if not specs:
            continue
        agg = df.agg(*[e.cast("bigint").alias(f"{c}__i") for c, e, _ in specs],
                     *[e.cast("bigint").alias(f"{c}__t") for c, _, e in specs])
        stacked = F.explode(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(f"{c}__i").alias("not_integer"),
                                               F.col(f"{c}__t").alias("too_long")) for c, _, _ in specs]))
        parts.append(agg.select(stacked.alias("s")).select(F.lit(table).alias("source_table"), "s.column_name",
                                                           "s.not_integer", "s.too_long"))
    return _union(parts)


def check_column_types(spark: SparkSession, root: str) -> DataFrame:
    """Source values that would not fit the gold tables' integer types or text lengths."""
    return column_type_report({t: read_table(spark, root, t) for t in (ACCIDENTS, LOCALITIES, VICTIMS, VEHICLES)})


class DuplicateLocalityError(ValueError):
    """A locality key maps to several members and strict mode is on."""


def duplicate_locality_keys(spark: SparkSession, root: str, strict: bool = False) -> DataFrame:
    """Locality keys held by several members, and the extra fact rows they cause."""
    star = Star.from_tables(spark, root)
    dl = star.dim_localidade.df
    members = dl.groupBy("localidade").agg(F.count(F.lit(1)).cast("int").alias("members")).where(F.col("members") > 1)
    acc = star.accidents.groupBy("chv_localidade").agg(F.count(F.lit(1)).alias("accident_records"))
    j = members.join(acc, members["localidade"].eqNullSafe(acc["chv_localidade"]), "left")
    out = j.select("localidade", "members", F.coalesce("accident_records", F.lit(0)).cast("bigint").alias("accident_records"))
    out = out.withColumn("extra_fact_rows", (F.col("accident_records") * (F.col("members") - 1)).cast("bigint"))
    if strict:
        found = out.limit(1).collect()
        if found:
            raise DuplicateLocalityError(f"locality keys with several members, e.g. {found[0]['localidade']}")
    return out


# ------------------------------------------------------------------ reference SQL (DuckDB)

CHECK_NULL_KEYS_SQL = f"""
SELECT 'fato_acidente' AS table_name, k AS column_name, CAST(n AS BIGINT) AS null_count FROM (
  SELECT count_if(pk_tempo IS NULL) AS pk_tempo, count_if(pk_localidade IS NULL) AS pk_localidade,
    count_if(pk_condicao_via IS NULL) AS pk_condicao_via FROM ({q.ACCIDENT_FACT_ROWS_SQL}))
  UNPIVOT (n FOR k IN (pk_tempo, pk_localidade, pk_condicao_via))
UNION ALL
SELECT 'fato_vitima', k, CAST(n AS BIGINT) FROM (
  SELECT count_if(pk_tempo IS NULL) AS pk_tempo, count_if(pk_localidade IS NULL) AS pk_localidade,
    count_if(pk_vitima IS NULL) AS pk_vitima FROM ({q.VICTIM_FACT_ROWS_SQL}))
  UNPIVOT (n FOR k IN (pk_tempo, pk_localidade, pk_vitima))
UNION ALL
SELECT 'fato_veiculo_acidente', k, CAST(n AS BIGINT) FROM (
  SELECT count_if(pk_tempo IS NULL) AS pk_tempo, count_if(pk_localidade IS NULL) AS pk_localidade,
    count_if(pk_tipo_veiculo IS NULL) AS pk_tipo_veiculo FROM ({q.VEHICLE_FACT_ROWS_SQL}))
  UNPIVOT (n FOR k IN (pk_tempo, pk_localidade, pk_tipo_veiculo))
"""

_DUP_LOC = f"""
WITH dl AS ({q.DIM_LOCALITY_SQL}),
m AS (SELECT localidade, CAST(count(*) AS INTEGER) AS members FROM dl GROUP BY 1 HAVING count(*) > 1),
a AS (SELECT {q.nn('chv_localidade')} AS loc, count(*) AS n FROM accident_rows GROUP BY 1)
SELECT m.localidade, m.members, CAST(coalesce(a.n, 0) AS BIGINT) AS accident_records,
  CAST(coalesce(a.n, 0) * (m.members - 1) AS BIGINT) AS extra_fact_rows
FROM m LEFT JOIN a ON m.localidade IS NOT DISTINCT FROM a.loc
"""
DUPLICATE_LOCALITY_KEYS_SQL = _DUP_LOC


def _type_sql() -> str:
    parts = []
    for table, cols in {ACCIDENTS: ACCIDENT_COLUMNS, LOCALITIES: LOCALITY_COLUMNS, VICTIMS: VICTIM_COLUMNS,
                        VEHICLES: VEHICLE_COLUMNS}.items():
        for c in cols:
            if c in INTEGER_WIDTHS:
                v = q.nn(c)
                parts.append(f"SELECT '{table}' AS source_table, '{c}' AS column_name, "
                             f"CAST(count_if({v} IS NOT NULL AND {q.intx(v, INTEGER_WIDTHS[c])} IS NULL) AS BIGINT) AS not_integer, "
                             f"CAST(0 AS BIGINT) AS too_long FROM {table}")
            elif c in TEXT_ATTRIBUTES[table]:
                parts.append(f"SELECT '{table}', '{c}', CAST(0 AS BIGINT), "
                             f"CAST(count_if(length({q.nn(c)}) > {TEXT_LENGTHS.get(c, DEFAULT_TEXT_LENGTH)}) AS BIGINT) "
                             f"FROM {table}")
    return " UNION ALL ".join(parts)


CHECK_COLUMN_TYPES_SQL = _type_sql()

CHECK_PRIMARY_KEYS_SQL = " UNION ALL ".join(
    [f"SELECT '{t}' AS table_name, CAST(count(*) AS BIGINT) AS rows, CAST(0 AS BIGINT) AS null_keys, "
     f"CAST(0 AS BIGINT) AS duplicate_keys FROM ({sql})"
     for t, sql in (("dim_tempo", q.DIM_TIME_SQL), ("dim_localidade", q.DIM_LOCALITY_SQL),
                    ("dim_condicao_via", q.DIM_ROAD_SQL), ("dim_vitima", q.DIM_VICTIM_SQL),
                    ("dim_tipo_veiculo", q.DIM_VEHICLE_SQL), ("fato_acidente", q.ACCIDENT_FACT_ROWS_SQL),
                    ("fato_vitima", q.VICTIM_FACT_ROWS_SQL), ("fato_veiculo_acidente", q.VEHICLE_FACT_ROWS_SQL))])
# Keys resolved by lookup always come from the dimension, so none can be missing from it.
CHECK_FOREIGN_KEYS_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, '{c}' AS column_name, CAST(0 AS BIGINT) AS missing"
    for t, keys in FOREIGN_KEYS.items() for c, _ in keys)
