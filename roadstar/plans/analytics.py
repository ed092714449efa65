"""Analytical queries over the accident star.

Each query builds the fact rows it needs with the dimension attributes it
groups by carried along from the (broadcast) key lookups, so no second join
back to the dimensions is needed, and aggregates with partial aggregation.
Fact rows repeated by snapshots, or by several members of one locality,
count each time, as they do in the stored facts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadstar.plans import sqlparts as q
from roadstar.plans.star import Star, accident_fact_rows, vehicle_fact_rows, victim_fact_rows


def _sum0(c: str, alias: str) -> F.Column:
    return F.coalesce(F.sum(c), F.lit(0)).cast("bigint").alias(alias)


def region_year_totals(star: Star) -> DataFrame:
    """Accidents and deaths per (regiao, ano) of the fact rows' dimension members."""
    f = accident_fact_rows(star, carry_time={"ano": "ano"}, carry_locality={"regiao": "regiao"}, road=False)
    return f.groupBy("regiao", "ano").agg(_sum0("qtde_acidente", "accidents"), _sum0("qtde_obitos", "deaths"))


def accidents_deaths_by_region_year(spark: SparkSession, root: str) -> DataFrame:
    """How many accidents and deaths were there per region and year."""
    return region_year_totals(Star.from_tables(spark, root))


_ACC = f"""
SELECT {q.datex(q.nn('data_acidente'))} AS d, {q.nn('chv_localidade')} AS loc,
  {q.intx(q.nn('qtde_acidente'), 32)} AS qa, {q.intx(q.nn('qtde_acid_com_obitos'), 32)} AS qf,
  {q.intx(q.nn('qtde_obitos'), 32)} AS qo
FROM accident_rows
"""

REGION_YEAR_TOTALS_SQL = f"""
WITH acc AS ({_ACC}), dl AS ({q.DIM_LOCALITY_SQL})
SELECT dl.regiao AS regiao, CAST(year(acc.d) AS INTEGER) AS ano,
  CAST(coalesce(sum(acc.qa), 0) AS BIGINT) AS accidents, CAST(coalesce(sum(acc.qo), 0) AS BIGINT) AS deaths
FROM acc LEFT JOIN dl ON acc.loc IS NOT DISTINCT FROM dl.localidade
GROUP BY 1, 2
"""


def _fatal_rate(fatal: str, total: str):
    return F.when(F.col(total) != 0, F.col(fatal) / F.col(total))


def accidents_by_month(spark: SparkSession, root: str) -> DataFrame:
    """Accidents, fatal accidents and deaths per ``mes_ano`` of the time member (null member: null)."""
    f = accident_fact_rows(Star.from_tables(spark, root), carry_time={"mes_ano": "mes_ano"}, road=False)
    return f.groupBy("mes_ano").agg(_sum0("qtde_acidente", "accidents"), _sum0("qtde_acid_com_obitos", "fatal_accidents"),
                                    _sum0("qtde_obitos", "deaths"))


def deaths_by_weekday(spark: SparkSession, root: str) -> DataFrame:
    """Accidents and deaths per English weekday name of the accident date."""
    f = accident_fact_rows(Star.from_tables(spark, root), carry_time={"dia_semana": "dia_semana"}, road=False)
    return f.groupBy("dia_semana").agg(_sum0("qtde_acidente", "accidents"), _sum0("qtde_obitos", "deaths"))


def fatality_rate_by_road_condition(spark: SparkSession, root: str) -> DataFrame:
    """Share of fatal accidents per part of day and road type of the road-condition member."""
    f = accident_fact_rows(Star.from_tables(spark, root), carry_road={"fase_dia": "fase_dia", "tp_pista": "tp_pista"})
    agg = f.groupBy("fase_dia", "tp_pista").agg(_sum0("qtde_acidente", "accidents"), _sum0("qtde_acid_com_obitos", "fatal"))
    return agg.select("fase_dia", "tp_pista", "accidents", "fatal", _fatal_rate("fatal", "accidents").alias("fatal_rate"))


def victims_by_age_and_severity(spark: SparkSession, root: str) -> DataFrame:
    """Victim fact rows, deaths and injured per age band and injury severity of the victim member."""
    f = victim_fact_rows(Star.from_tables(spark, root),
                         carry_victim={"faixa_idade": "faixa_idade", "gravidade_lesao": "gravidade_lesao"}, time=False)
    return f.groupBy("faixa_idade", "gravidade_lesao").agg(
        F.count(F.lit(1)).alias("victims"), F.count_if("flag_obito").cast("bigint").alias("deaths"),
        F.count_if("flag_ferido").cast("bigint").alias("injured"))


def vehicle_types_in_fatal_accidents(spark: SparkSession, root: str) -> DataFrame:
    """Vehicles per vehicle type, overall and in accidents whose fact rows record a death."""
    star = Star.from_tables(spark, root)
    fatal_ids = (accident_fact_rows(star, road=False).where(F.col("qtde_obitos") > 0)
                 .select(F.col("num_acidente").alias("__fatal_id")).distinct())
    v = vehicle_fact_rows(star, carry_vehicle={"tipo_veiculo": "tipo_veiculo"}, time=False)
    v = v.join(fatal_ids, v["num_acidente"] == fatal_ids["__fatal_id"], "left")
    return v.groupBy("tipo_veiculo").agg(
        _sum0("qtde_veiculos", "vehicles"),
        F.coalesce(F.sum(F.when(F.col("__fatal_id").isNotNull(), F.col("qtde_veiculos"))), F.lit(0)).cast("bigint")
        .alias("fatal_vehicles"))


def accidents_per_100k_by_state(spark: SparkSession, root: str) -> DataFrame:
    """Accidents per 100,000 inhabitants of each state (uf).

    A locality's population is the largest among its members; a state's is
    the sum over the localities having a member in it.
    """
    star = Star.from_tables(spark, root)
    f = accident_fact_rows(star, carry_locality={"uf": "uf"}, road=False)
    acc = f.groupBy("uf").agg(_sum0("qtde_acidente", "accidents"))
    dl = star.dim_localidade.df
    loc_pop = dl.groupBy("localidade").agg(F.max("qtde_habitantes").alias("hab"))
    pairs = dl.select("uf", "localidade").distinct()
    pairs = pairs.join(loc_pop, pairs["localidade"].eqNullSafe(loc_pop["localidade"]), "left").select(pairs["uf"], "hab")
    pop = pairs.groupBy("uf").agg(F.sum("hab").cast("bigint").alias("population"))
    out = acc.join(pop, acc["uf"].eqNullSafe(pop["uf"]), "left")
    rate = F.when(F.col("population") != 0, F.col("accidents") * F.lit(100000.0) / F.col("population"))
    return out.select(acc["uf"], "accidents", "population", rate.alias("rate"))


def alcohol_share_by_region(spark: SparkSession, root: str) -> DataFrame:
    """Share of victim fact rows with suspected alcohol (``SIM`` once trimmed and upper-cased) per region."""
    from roadstar.functions.numbers import trim_ws

    f = victim_fact_rows(Star.from_tables(spark, root), carry_locality={"regiao": "regiao"},
                         carry_victim={"susp_alcool": "susp_alcool"}, time=False)
    yes = F.upper(trim_ws("susp_alcool")) == "SIM"
    agg = f.groupBy("regiao").agg(F.count(F.lit(1)).alias("victims"), F.count_if(yes).cast("bigint").alias("alcohol"))
    return agg.select("regiao", "victims", "alcohol", (F.col("alcohol") / F.col("victims")).alias("share"))


ACCIDENTS_BY_MONTH_SQL = f"""
SELECT mes_ano, CAST(coalesce(sum(qtde_acidente), 0) AS BIGINT) AS accidents,
  CAST(coalesce(sum(qtde_acid_com_obitos), 0) AS BIGINT) AS fatal_accidents,
  CAST(coalesce(sum(qtde_obitos), 0) AS BIGINT) AS deaths
FROM ({q.ACCIDENT_FACT_ROWS_SQL}) GROUP BY 1
"""
DEATHS_BY_WEEKDAY_SQL = f"""
SELECT dia_semana, CAST(coalesce(sum(qtde_acidente), 0) AS BIGINT) AS accidents,
  CAST(coalesce(sum(qtde_obitos), 0) AS BIGINT) AS deaths
FROM ({q.ACCIDENT_FACT_ROWS_SQL}) GROUP BY 1
"""
FATALITY_RATE_BY_ROAD_CONDITION_SQL = f"""
SELECT fase_dia, tp_pista, accidents, fatal, CASE WHEN accidents <> 0 THEN fatal / accidents END AS fatal_rate
FROM (SELECT fase_dia, tp_pista, CAST(coalesce(sum(qtde_acidente), 0) AS BIGINT) AS accidents,
        CAST(coalesce(sum(qtde_acid_com_obitos), 0) AS BIGINT) AS fatal
      FROM ({q.ACCIDENT_FACT_ROWS_SQL}) GROUP BY 1, 2)
"""
VICTIMS_BY_AGE_AND_SEVERITY_SQL = f"""
SELECT faixa_idade, gravidade_lesao, CAST(count(*) AS BIGINT) AS victims,
  CAST(count_if(flag_obito) AS BIGINT) AS deaths, CAST(count_if(flag_ferido) AS BIGINT) AS injured
FROM ({q.VICTIM_FACT_ROWS_SQL}) GROUP BY 1, 2
"""
VEHICLE_TYPES_IN_FATAL_ACCIDENTS_SQL = f"""
WITH fatal AS (SELECT DISTINCT num_acidente FROM ({q.ACCIDENT_FACT_ROWS_SQL}) WHERE qtde_obitos > 0)
SELECT v.tipo_veiculo, CAST(coalesce(sum(v.qtde_veiculos), 0) AS BIGINT) AS vehicles,
  CAST(coalesce(sum(CASE WHEN fatal.num_acidente IS NOT NULL THEN v.qtde_veiculos END), 0) AS BIGINT) AS fatal_vehicles
FROM ({q.VEHICLE_FACT_ROWS_SQL}) v LEFT JOIN fatal ON v.num_acidente = fatal.num_acidente
GROUP BY 1
"""
ACCIDENTS_PER_100K_BY_STATE_SQL = f"""
WITH dl AS ({q.DIM_LOCALITY_SQL}),
pop AS (SELECT p.uf, CAST(sum(h.hab) AS BIGINT) AS population
        FROM (SELECT DISTINCT uf, localidade FROM dl) p
        LEFT JOIN (SELECT localidade, max(qtde_habitantes) AS hab FROM dl GROUP BY 1) h
          ON p.localidade IS NOT DISTINCT FROM h.localidade
        GROUP BY 1),
acc AS (SELECT uf, CAST(coalesce(sum(qtde_acidente), 0) AS BIGINT) AS accidents FROM ({q.ACCIDENT_FACT_ROWS_SQL}) GROUP BY 1)
SELECT acc.uf, acc.accidents, pop.population,
  CASE WHEN pop.population <> 0 THEN acc.accidents * 100000.0 / pop.population END AS rate
FROM acc LEFT JOIN pop ON acc.uf IS NOT DISTINCT FROM pop.uf
"""
ALCOHOL_SHARE_BY_REGION_SQL = f"""
SELECT regiao, victims, alcohol, alcohol / victims AS share
FROM (SELECT regiao, CAST(count(*) AS BIGINT) AS victims,
        CAST(count_if(coalesce(upper({q.tr('susp_alcool')}) = 'SIM', false)) AS BIGINT) AS alcohol
      FROM ({q.VICTIM_FACT_ROWS_SQL}) GROUP BY 1)
"""


def locality_fleet_rates(spark: SparkSession, root: str) -> DataFrame:
    """Accidents per 1,000 registered vehicles of each locality.

    Accident fact rows count as in the other star queries (repeats and
    several members of one locality count each time); a locality's fleet is
    the largest ``frota_total`` among its members.
    """
    star = Star.from_tables(spark, root)
    f = accident_fact_rows(star, carry_locality={"localidade": "localidade"}, road=False)
    acc = f.groupBy("localidade").agg(_sum0("qtde_acidente", "accidents"))
    fleet = star.dim_localidade.df.groupBy("localidade").agg(F.max("frota_total").alias("frota_total"))
    out = acc.join(fleet, acc["localidade"].eqNullSafe(fleet["localidade"]), "left")
    rate = F.when(F.col("frota_total") != 0, F.col("accidents") * F.lit(1000.0) / F.col("frota_total"))
    return out.select(acc["localidade"], "accidents", "frota_total", rate.alias("rate_per_1000"))


def victims_by_role_and_equipment(spark: SparkSession, root: str) -> DataFrame:
    """Victim fact rows, deaths and injured per role and safety equipment of the victim member."""
    f = victim_fact_rows(Star.from_tables(spark, root),
                         carry_victim={"tp_envolvido": "tp_envolvido", "equip_seguranca": "equip_seguranca"}, time=False)
    return f.groupBy("tp_envolvido", "equip_seguranca").agg(
        F.count(F.lit(1)).alias("victims"), F.count_if("flag_obito").cast("bigint").alias("deaths"),
        F.count_if("flag_ferido").cast("bigint").alias("injured"))


LOCALITY_FLEET_RATES_SQL = f"""
WITH dl AS ({q.DIM_LOCALITY_SQL}),
acc AS (SELECT localidade, CAST(coalesce(sum(qtde_acidente), 0) AS BIGINT) AS accidents
        FROM ({q.ACCIDENT_FACT_ROWS_SQL}) GROUP BY 1),
fleet AS (SELECT localidade, max(frota_total) AS frota_total FROM dl GROUP BY 1)
SELECT acc.localidade, acc.accidents, fleet.frota_total,
  CASE WHEN fleet.frota_total <> 0 THEN acc.accidents * 1000.0 / fleet.frota_total END AS rate_per_1000
FROM acc LEFT JOIN fleet ON acc.localidade IS NOT DISTINCT FROM fleet.localidade
"""
VICTIMS_BY_ROLE_AND_EQUIPMENT_SQL = f"""
SELECT tp_envolvido, equip_seguranca, CAST(count(*) AS BIGINT) AS victims,
  CAST(count_if(flag_obito) AS BIGINT) AS deaths, CAST(count_if(flag_ferido) AS BIGINT) AS injured
FROM ({q.VICTIM_FACT_ROWS_SQL}) GROUP BY 1, 2
"""
