"""Dimensions and facts of the accident star.

Dimensions are the distinct attribute combinations observed in the records,
keyed 1..n in attribute order; they stay small as records grow, so they are
materialised, counted and broadcast into the fact lookups. Facts keep every
record of every snapshot, resolve their keys by null-safe lookups, and are
numbered in source order by ``running_key``.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from roadstar.functions.dates import calendar_parts, parse_date_text
from roadstar.functions.numbers import to_integer
from roadstar.functions.paths import path_segments
from roadstar.operators.keys import chunk_counts, dense_key, dense_key_ranged, running_key
from roadstar.operators.lookup import join_null_safe, lookup
from roadstar.operators.materialize import materialize
from roadstar.operators.ordered import first_in_order
from roadstar.operators.quality import assert_no_null_keys
from roadstar.operators.staging import staged
from roadstar.plans.model import (
    ACCIDENT_MEASURES,
    DOMAIN_COLUMNS,
    DOMAIN_PREFIX,
    FOREIGN_KEYS,
    LOCALITY_COLUMNS,
    LOCALITY_INTEGERS,
    LOCALITY_RENAMES,
    ROAD_ATTRIBUTES,
    VEHICLE_ATTRIBUTES,
    VICTIM_ATTRIBUTES,
)
from roadstar.plans.silver import read_silver, silver_records
from roadstar.sources.tables import ACCIDENTS, LOCALITIES, VEHICLES, VICTIMS, read_records

LOCALITY_OUTPUT = (
    "localidade", "ano_ref", "mes_ref", "regiao", "uf", "cod_ibge", "municipio", "regiao_metropolitana",
    "qtde_habitantes", "frota_total", "frota_circulante",
)


@dataclass(frozen=True)
class Dimension:
    """A materialised dimension and its row count."""

    df: DataFrame
    rows: int | None = None


# ---------------------------------------------------------------- dimensions


def _key(members: DataFrame, order, key_name: str, partitions: int | None) -> DataFrame:
    """Number members 1..n in ``order``: one ordered window, or range partitions when ``partitions`` is set."""
    if partitions:
        return dense_key_ranged(members, order, key_name, partitions=partitions)
    return dense_key(members, order, key_name)


def dim_time(accidents: DataFrame, partitions: int | None = None) -> DataFrame:
    """One member per distinct parsed accident date, keyed in date order; null member last."""
    texts = accidents.select("data_acidente").distinct()  # far fewer than records
    dates = texts.select(parse_date_text("data_acidente").alias("data")).distinct()
    keyed = _key(dates, ["data"], "pk_tempo", partitions)
    parts = calendar_parts("data")
    return keyed.select("pk_tempo", "data", *[v.alias(k) for k, v in parts.items()])


def locality_attributes() -> list[Column]:
    """The locality dimension's columns from those of a locality record, whole numbers as integers."""
    return [(to_integer(c, LOCALITY_INTEGERS[c]) if c in LOCALITY_INTEGERS else F.col(c)).alias(LOCALITY_RENAMES.get(c, c))
            for c in LOCALITY_COLUMNS]


def dim_locality(localities: DataFrame, partitions: int | None = None) -> DataFrame:
    """Distinct locality rows after integer coercion, keyed by all eleven columns in order."""
    return _key(localities.select(*locality_attributes()).distinct(), LOCALITY_OUTPUT, "pk_localidade", partitions)


def attribute_dimension(records: DataFrame, attributes: tuple[str, ...], key_name: str,
                        partitions: int | None = None) -> DataFrame:
    """Distinct combinations of ``attributes`` (null equal to null), keyed in attribute order."""
    members = records.select(*attributes).distinct()
    return _key(members, attributes, key_name, partitions)


def dim_road_condition(accidents: DataFrame, partitions: int | None = None) -> DataFrame:
    return attribute_dimension(accidents, ROAD_ATTRIBUTES, "pk_condicao_via", partitions)


def dim_victim(victims: DataFrame, partitions: int | None = None) -> DataFrame:
    return attribute_dimension(victims, VICTIM_ATTRIBUTES, "pk_vitima", partitions)


def dim_vehicle_type(vehicles: DataFrame, partitions: int | None = None) -> DataFrame:
    return attribute_dimension(vehicles, VEHICLE_ATTRIBUTES, "pk_tipo_veiculo", partitions)


def accident_first_seen(accidents: DataFrame) -> DataFrame:
    """Per accident id text (exactly as stored; null a group), its first record in source order."""
    return first_in_order(
        accidents,
        group_by=["num_acidente"],
        order_by=[path_segments("file_path"), F.col("record_no")],
        take=["data_acidente", "chv_localidade", "file_path", "record_no"],
    )


# ---------------------------------------------------------------- facts


def victim_flags(envolvidos, feridos, obitos) -> dict:
    """Gold victim flags from integer counts; a comparison with null gives false."""
    return {
        "flag_obito": F.coalesce(obitos > 0, F.lit(False)),
        "flag_ferido": F.coalesce((envolvidos > 1) & (feridos < envolvidos), F.lit(False)),
    }


def _time_and_locality(df: DataFrame, dims: "Star", carry_time=None, carry_locality=None, time: bool = True) -> DataFrame:
    """Resolve the time key (unless ``time`` is off: that lookup never changes row counts) and the locality key."""
    f = df.withColumn("__data", parse_date_text("data_acidente"))
    if time or carry_time:
        f = lookup(f, dims.dim_tempo.df, [("__data", "data")], {"pk_tempo": "pk_tempo", **(carry_time or {})},
                   dims.dim_tempo.rows)
    else:
        f = f.withColumn("pk_tempo", F.lit(None).cast("int"))
    f = lookup(f, dims.dim_localidade.df, [("chv_localidade", "localidade")],
               {"pk_localidade": "pk_localidade", **(carry_locality or {})}, dims.dim_localidade.rows)
    return f


def accident_fact_rows(star: "Star", carry_time=None, carry_locality=None, carry_road=None,
                       road: bool = True) -> DataFrame:
    """Accident fact rows before numbering, with ``file_path``/``record_no`` for ordering.

    ``road=False`` leaves out the road-condition lookup (and its key) for
    queries that do not use it; the lookup is on a distinct dimension, so it
    never changes the number of rows.
    """
    f = _time_and_locality(star.accidents, star, carry_time, carry_locality)
    if road or carry_road:
        f = lookup(f, star.dim_condicao_via.df, [(a, a) for a in ROAD_ATTRIBUTES],
                   {"pk_condicao_via": "pk_condicao_via", **(carry_road or {})}, star.dim_condicao_via.rows)
    extra = list((carry_time or {}).values()) + list((carry_locality or {}).values()) + list((carry_road or {}).values())
    return f.select(
        "file_path", "record_no",
        to_integer("num_acidente", 64).alias("num_acidente"),
        "pk_tempo", "pk_localidade", *(["pk_condicao_via"] if road or carry_road else []),
        *[to_integer(m, 32).alias(m) for m in ACCIDENT_MEASURES],
        *extra,
    )


def victim_fact_rows(star: "Star", carry_time=None, carry_locality=None, carry_victim=None,
                     time: bool = True) -> DataFrame:
    """Victim fact rows before numbering; ``time=False`` skips the time lookup (``pk_tempo`` null)."""
    f = _time_and_locality(star.victims, star, carry_time, carry_locality, time)
    f = lookup(f, star.dim_vitima.df, [(a, a) for a in VICTIM_ATTRIBUTES],
               {"pk_vitima": "pk_vitima", **(carry_victim or {})}, star.dim_vitima.rows)
    flags = victim_flags(to_integer("qtde_envolvidos"), to_integer("qtde_feridosilesos"), to_integer("qtde_obitos"))
    extra = list((carry_time or {}).values()) + list((carry_locality or {}).values()) + list((carry_victim or {}).values())
    return f.select(
        "file_path", "record_no",
        to_integer("num_acidente", 64).alias("num_acidente"),
        "pk_tempo", "pk_localidade", "pk_vitima",
        flags["flag_obito"].alias("flag_obito"), flags["flag_ferido"].alias("flag_ferido"),
        *extra,
    )


def vehicle_fact_rows(star: "Star", carry_time=None, carry_locality=None, carry_vehicle=None,
                      time: bool = True) -> DataFrame:
    """Vehicle rows inherit date and locality from their accident's first record (exact id text).

    ``time=False`` skips the time lookup (``pk_tempo`` null).
    """
    first = star.first_seen.select(
        F.col("num_acidente").alias("__fs_id"),
        F.col("data_acidente").alias("__fs_data"),
        F.col("chv_localidade").alias("__fs_loc"),
    )
    v = join_null_safe(star.vehicles, first, ("num_acidente", "__fs_id")).drop("__fs_id").withColumnsRenamed(
        {"__fs_data": "data_acidente", "__fs_loc": "chv_localidade"})
    f = _time_and_locality(v, star, carry_time, carry_locality, time)
    f = lookup(f, star.dim_tipo_veiculo.df, [(a, a) for a in VEHICLE_ATTRIBUTES],
               {"pk_tipo_veiculo": "pk_tipo_veiculo", **(carry_vehicle or {})}, star.dim_tipo_veiculo.rows)
    extra = list((carry_time or {}).values()) + list((carry_locality or {}).values()) + list((carry_vehicle or {}).values())
    return f.select(
        "file_path", "record_no",
        to_integer("num_acidente", 64).alias("num_acidente"),
        "pk_tempo", "pk_localidade", "pk_tipo_veiculo",
        to_integer("qtde_veiculos", 32).alias("qtde_veiculos"),
        *extra,
    )


FACT_COLUMNS = {
    "fato_acidente": ("pk_fato_acidente", "num_acidente", "pk_tempo", "pk_localidade", "pk_condicao_via",
                      *ACCIDENT_MEASURES),
    "fato_vitima": ("pk_fato_vitima", "num_acidente", "pk_tempo", "pk_localidade", "pk_vitima", "flag_obito",
                    "flag_ferido"),
    "fato_veiculo_acidente": ("pk_fato_veiculo", "num_acidente", "pk_tempo", "pk_localidade", "pk_tipo_veiculo",
                              "qtde_veiculos"),
}
FACT_KEYS = {"fato_acidente": "pk_fato_acidente", "fato_vitima": "pk_fato_vitima",
             "fato_veiculo_acidente": "pk_fato_veiculo"}


def number_fact(rows: DataFrame, table: str, start=1, counts: DataFrame | None = None) -> DataFrame:
    """Number fact rows 1..N (or from ``start``) in source order; rows of one record by locality key."""
    keyed = running_key(rows, FACT_KEYS[table], tiebreak=["pk_localidade"], start=start, counts=counts)
    return keyed.select(*FACT_COLUMNS[table])


def counts_with_null_keys(rows: DataFrame, table: str) -> tuple[DataFrame, list]:
    """Chunk counts for numbering plus the null count of each foreign key, in one pass over the rows.

    Returns the materialised chunk counts and the null-key report rows.
    """
    keys = [k for k, _ in FOREIGN_KEYS[table]]
    counts, _ = materialize(chunk_counts(rows, extra=[F.count_if(F.col(k).isNull()).alias(k) for k in keys]))
    totals = counts.agg(*[F.coalesce(F.sum(k), F.lit(0)).alias(k) for k in keys]).first()
    report = [{"table_name": table, "column_name": k, "null_count": int(totals[k])} for k in keys]
    return counts, report


def prepared_fact(star: "Star", table: str) -> tuple[DataFrame, DataFrame, list]:
    """A fact's rows before numbering, their chunk counts and the null-key report.

    The rows are stored, so that the lookups run once for the null-key gate and the numbering together.
    """
    rows = staged(star.fact_rows(table), table)
    return rows, *counts_with_null_keys(rows, table)


class Star:
    """Inputs and dimensions of one star build, each dimension computed once.

    ``accidents``, ``localities``, ``victims``, ``vehicles`` are record frames
    (``file_path``, ``record_no`` and text columns with null tokens as null).
    Stored dimensions may be passed in to resolve keys against them, and a
    first-seen accident lookup covering more accidents than ``accidents``.
    ``dimension_partitions`` numbers dimensions over that many range
    partitions instead of one ordered window, for very large dimensions.
    """

    def __init__(self, accidents: DataFrame, localities: DataFrame, victims: DataFrame | None = None,
                 vehicles: DataFrame | None = None, dimensions: dict[str, Dimension] | None = None,
                 first_seen: DataFrame | None = None, dimension_partitions: int | None = None):
        self.accidents = accidents
        self.dimension_partitions = dimension_partitions
        self._first_seen = first_seen
        self.localities = localities
        self.victims = victims
        self.vehicles = vehicles
        self._given = dict(dimensions or {})

    @classmethod
    def from_tables(cls, spark: SparkSession, root: str) -> "Star":
        return cls(read_records(spark, root, ACCIDENTS), read_records(spark, root, LOCALITIES),
                   read_records(spark, root, VICTIMS), read_records(spark, root, VEHICLES))

    @classmethod
    def from_silver(cls, spark: SparkSession, silver_root: str) -> "Star":
        """The star of stored silver data, one folder for each domain."""
        return cls(*(silver_records(read_silver(spark, f"{silver_root.rstrip('/')}/{DOMAIN_PREFIX[t]}", DOMAIN_COLUMNS[t]))
                     for t in (ACCIDENTS, LOCALITIES, VICTIMS, VEHICLES)))

    def _dim(self, name: str, build) -> Dimension:
        if name not in self._given:
            df, n = materialize(build())
            self._given[name] = Dimension(df, n)
        return self._given[name]

    def dimension_plan(self, table: str) -> DataFrame:
        """The dimension as given, or its (lazy) plan from the records."""
        if table in self._given:
            return self._given[table].df
        p = self.dimension_partitions
        return {"dim_tempo": lambda: dim_time(self.accidents, p),
                "dim_localidade": lambda: dim_locality(self.localities, p),
                "dim_condicao_via": lambda: dim_road_condition(self.accidents, p),
                "dim_vitima": lambda: dim_victim(self.victims, p),
                "dim_tipo_veiculo": lambda: dim_vehicle_type(self.vehicles, p)}[table]()

    @property
    def dim_tempo(self) -> Dimension:
        return self._dim("dim_tempo", lambda: self.dimension_plan("dim_tempo"))

    @property
    def dim_localidade(self) -> Dimension:
        return self._dim("dim_localidade", lambda: self.dimension_plan("dim_localidade"))

    @property
    def dim_condicao_via(self) -> Dimension:
        return self._dim("dim_condicao_via", lambda: self.dimension_plan("dim_condicao_via"))

    @property
    def dim_vitima(self) -> Dimension:
        return self._dim("dim_vitima", lambda: self.dimension_plan("dim_vitima"))

    @property
    def dim_tipo_veiculo(self) -> Dimension:
        return self._dim("dim_tipo_veiculo", lambda: self.dimension_plan("dim_tipo_veiculo"))

    def dimension(self, table: str) -> Dimension:
        return getattr(self, table)

    @cached_property
    def first_seen(self) -> DataFrame:
        """Accident id -> first record, given or computed from ``accidents``."""
        return self._first_seen if self._first_seen is not None else accident_first_seen(self.accidents)

    def fact_rows(self, table: str) -> DataFrame:
        return {"fato_acidente": accident_fact_rows, "fato_vitima": victim_fact_rows,
                "fato_veiculo_acidente": vehicle_fact_rows}[table](self)

    def fact(self, table: str, check: bool = True, start=1) -> DataFrame:
        """A numbered fact; with ``check`` the null-key gate runs first and raises on a null key."""
        if not check:
            return number_fact(self.fact_rows(table), table, start)
        rows, counts, report = prepared_fact(self, table)
        assert_no_null_keys(report, table)
        return number_fact(rows, table, start, counts=counts)
