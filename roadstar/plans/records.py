"""Queries over the landed accident, victim and vehicle records themselves.

These read the record tables directly (no star): revisions across
snapshots, late reports, orphans, coercion reports and silver rules. Groups
are formed with partial aggregates (``min_by``/``max_by``, counts), so an id
or locality holding a large share of the records is combined on the map side.
"""

from __future__ import annotations

import datetime

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from roadstar.functions.dates import parse_date_text
from roadstar.functions.flags import normalize_flag
from roadstar.functions.nulls import PROFILE_NULL_TOKENS, null_if_token
from roadstar.functions.numbers import to_double, to_integer, trim_ws
from roadstar.functions.paths import path_segments, reference_date
from roadstar.operators.materialize import can_broadcast
from roadstar.operators.staging import staged
from roadstar.operators.lookup import join_null_safe
from roadstar.operators.ordered import first_in_order
from roadstar.plans import sqlparts as q
from roadstar.plans.model import FLAG_COLUMNS
from roadstar.plans.star import victim_flags
from roadstar.sources.tables import (
    ACCIDENTS, LANDING_FILES, LOCALITIES, VEHICLES, VICTIMS, data_columns, read_records, read_table,
)

def source_order() -> tuple[Column, Column]:
    """Path segments, then record position: the order records were landed in."""
    return path_segments("file_path"), F.col("record_no")


def trimmed_id(c: str = "num_acidente") -> Column:
    """Accident id text trimmed; null and null tokens give null."""
    return null_if_token(trim_ws(c))


# ------------------------------------------------------------------ snapshots and revisions


def current_state(records: DataFrame, carry: tuple[str, ...] = ()) -> DataFrame:
    """Per trimmed id, the record of its latest snapshot (ties: last in source order) and its record count.

    ``carry`` names further columns of that record to return.
    """
    place = ["file_path", "record_no", "reference_date"]
    r = records.select(trimmed_id().alias("num_acidente"), "file_path", "record_no",
                       reference_date("file_path").alias("reference_date"), *carry).where(F.col("num_acidente").isNotNull())
    return first_in_order(
        r, ["num_acidente"], [F.col("reference_date"), *source_order()], [*place, *carry],
        last=True, extra=[F.count(F.lit(1)).alias("versions")],
    ).select("num_acidente", *place, "versions", *carry)


def merge_snapshot(current: DataFrame, merged_files: DataFrame, new_records: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Merge newly landed accident records into a current-state table.

    ``merged_files`` lists the ``file_path`` values already merged; records of
    those files are skipped, so merging the same snapshot twice changes
    nothing. Returns the new current table and the new list of merged files.
    """
    fresh = new_records.join(merged_files.select("file_path").distinct(), "file_path", "left_anti")
    delta = current_state(fresh)
    both = current.unionByName(delta)
    merged = first_in_order(
        both, ["num_acidente"], [F.col("reference_date"), *source_order()], ["file_path", "record_no", "reference_date"],
        last=True, extra=[F.sum("versions").cast("bigint").alias("versions")],
    ).select("num_acidente", "file_path", "record_no", "reference_date", "versions")
    files = merged_files.select("file_path").unionByName(fresh.select("file_path")).distinct()
    return merged, files


def accident_current_state(spark: SparkSession, root: str) -> DataFrame:
    """One current row per accident, from merging the snapshots into the current table one after another."""
    records = read_records(spark, root, ACCIDENTS).select("num_acidente", "file_path", "record_no", reference_date("file_path").alias("reference_date"))
    records = staged(records, "snapshots", ("reference_date",))
    snapshots = sorted(r[0] for r in records.select("reference_date").distinct().collect())
    current, files = current_state(records.limit(0)), records.select("file_path").limit(0)
    for snapshot in snapshots:
        current, files = merge_snapshot(current, files, records.where(F.col("reference_date") == snapshot))
        current, files = staged(current, "current-state"), staged(files, "merged-files")
    return current


def snapshot_revisions(spark: SparkSession, root: str) -> DataFrame:
    """Accidents sent in several snapshots, and whether their data changed between sendings."""
    acc = read_records(spark, root, ACCIDENTS)
    data = F.struct(*[F.col(c) for c in data_columns(acc)])
    r = acc.select(trimmed_id().alias("id"), reference_date("file_path").alias("ref"), data.alias("data"))
    per = r.where(F.col("id").isNotNull()).groupBy("id").agg(
        F.count(F.lit(1)).alias("records"), F.count_distinct("ref").cast("int").alias("snapshots"),
        F.count_distinct("data").cast("int").alias("versions"))
    return per.where(F.col("snapshots") >= 2).select(
        F.col("id").alias("num_acidente"), "records", "snapshots", "versions", (F.col("versions") > 1).alias("changed"))


def late_reported_accidents(spark: SparkSession, root: str) -> DataFrame:
    """Per snapshot: accidents first seen there, how many over 180 days late, and the largest lag."""
    acc = read_records(spark, root, ACCIDENTS)
    r = acc.select(trimmed_id().alias("id"), "file_path", "record_no", "data_acidente").where(F.col("id").isNotNull())
    first = first_in_order(r, ["id"], source_order(), ["file_path", "data_acidente"])
    ref = reference_date("file_path")
    lag = F.datediff(F.try_to_date(ref, "yyyyMMdd"), parse_date_text("data_acidente"))
    f = first.select(ref.alias("reference_date"), lag.alias("lag"))
    return f.groupBy("reference_date").agg(
        F.count(F.lit(1)).alias("first_seen"), F.count_if(F.col("lag") > 180).cast("bigint").alias("late_180"),
        F.max("lag").cast("int").alias("max_lag_days"))


def victim_count_mismatch(spark: SparkSession, root: str) -> DataFrame:
    """(id, snapshot) pairs whose declared people involved differ from the victim records sent with them."""
    acc = read_records(spark, root, ACCIDENTS)
    vic = read_records(spark, root, VICTIMS)
    a = (acc.select(trimmed_id().alias("num_acidente"), reference_date("file_path").alias("reference_date"),
                    to_integer("qtde_envolvidos").alias("env"))
         .where(F.col("num_acidente").isNotNull())
         .groupBy("num_acidente", "reference_date").agg(F.max("env").alias("declared")))
    v = (vic.select(trimmed_id().alias("num_acidente"), reference_date("file_path").alias("reference_date"))
         .where(F.col("num_acidente").isNotNull())
         .groupBy("num_acidente", "reference_date").agg(F.count(F.lit(1)).alias("victim_records")))
    j = a.join(v, ["num_acidente", "reference_date"], "inner")
    return j.where(F.col("declared").isNull() | (F.col("declared") != F.col("victim_records"))).select(
        "num_acidente", "reference_date", "declared", "victim_records")


# ------------------------------------------------------------------ counts over records


def accidents_by_hour(spark: SparkSession, root: str) -> DataFrame:
    """Distinct accident ids per hour of ``hora_acidente`` (``H:MM``/``HH:MM``; anything else the null hour)."""
    acc = read_records(spark, root, ACCIDENTS)
    t = trim_ws("hora_acidente")
    hour = F.when(t.rlike(r"^([01]?[0-9]|2[0-3]):[0-5][0-9]$"), F.split(t, ":").getItem(0).cast("int"))
    r = acc.select(hour.alias("hour"), trimmed_id().alias("id")).where(F.col("id").isNotNull())
    return r.groupBy("hour").agg(F.count_distinct("id").alias("accidents"))


def top_accident_localities(spark: SparkSession, root: str, top_n: int = 20) -> DataFrame:
    """The ``top_n`` localities with the most distinct accident ids; ties by locality code."""
    acc = read_records(spark, root, ACCIDENTS)
    r = acc.select("chv_localidade", trimmed_id().alias("id")).where(F.col("id").isNotNull())
    per = r.groupBy("chv_localidade").agg(F.count_distinct("id").alias("accidents"))
    order = [F.col("accidents").desc(), F.col("chv_localidade").asc_nulls_last()]
    top = per.orderBy(*order).limit(top_n)
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"), "chv_localidade", "accidents")


def victims_per_accident(spark: SparkSession, root: str) -> DataFrame:
    """How many accident ids have n victim records, for each n."""
    vic = read_records(spark, root, VICTIMS)
    per = vic.where(F.col("num_acidente").isNotNull()).groupBy("num_acidente").agg(F.count(F.lit(1)).alias("n"))
    return per.groupBy("n").agg(F.count(F.lit(1)).alias("accidents"))


def _orphans(records: DataFrame, accidents: DataFrame, extra: tuple[str, ...] = ()) -> DataFrame:
    ids = accidents.select(F.col("num_acidente").alias("__id")).distinct()
    o = join_null_safe(records, ids, ("num_acidente", "__id"), "left_anti")
    return o.select("file_path", "record_no", "num_acidente", *extra)


def vehicle_orphans(spark: SparkSession, root: str) -> DataFrame:
    """Vehicle records whose exact id text matches no accident record."""
    return _orphans(read_records(spark, root, VEHICLES), read_records(spark, root, ACCIDENTS))


def victim_orphans(spark: SparkSession, root: str) -> DataFrame:
    """Victim records whose exact id text matches no accident record in any snapshot."""
    return _orphans(read_records(spark, root, VICTIMS), read_records(spark, root, ACCIDENTS), ("chv_localidade",))


# ------------------------------------------------------------------ coercion reports


def unparsed_dates(spark: SparkSession, root: str) -> DataFrame:
    """Raw date texts that parse to no date, with their record counts, per table."""
    parts = []
    for name in (ACCIDENTS, VICTIMS):
        t = read_table(spark, root, name)
        parts.append(t.where(parse_date_text("data_acidente").isNull())
                     .groupBy(F.col("data_acidente").alias("raw_value")).agg(F.count(F.lit(1)).alias("records"))
                     .select(F.lit(name).alias("source_table"), "raw_value", "records"))
    return parts[0].unionByName(parts[1])


def coerce_dates(spark: SparkSession, root: str) -> DataFrame:
    """Every distinct accident-date text of accidents and victims, with its parsed date."""
    raw = (read_table(spark, root, ACCIDENTS).select("data_acidente")
           .unionByName(read_table(spark, root, VICTIMS).select("data_acidente")).distinct())
    return raw.select(F.col("data_acidente").alias("raw_value"), parse_date_text("data_acidente").alias("parsed"))


LOCALITY_NUMERIC = ("ano_referencia", "mes_referencia", "codigo_ibge", "qtde_habitantes", "frota_total", "frota_circulante")


def coerce_numeric_columns(spark: SparkSession, root: str) -> DataFrame:
    """Locality numeric text columns as integers; bad text becomes null."""
    loc = read_table(spark, root, LOCALITIES)
    return loc.select("file_path", "record_no", *[to_integer(c, 64).alias(c) for c in LOCALITY_NUMERIC])


def normalize_flags(spark: SparkSession, root: str) -> DataFrame:
    """Every distinct raw flag text of the four domains and its normalised value."""
    vals = None
    for table, cols in FLAG_COLUMNS.items():
        t = read_table(spark, root, table)
        for c in cols:
            part = t.select(F.col(c).alias("raw_value"))
            vals = part if vals is None else vals.unionByName(part)
    d = vals.distinct()
    return d.select("raw_value", normalize_flag("raw_value").alias("normalized"))


# ------------------------------------------------------------------ silver rules


def domain_rules_silver(spark: SparkSession, root: str) -> DataFrame:
    """The accident domain's silver rules switched on: its three road flags normalised."""
    from roadstar.plans.silver import RULES_ON, apply_domain_rules

    acc = read_table(spark, root, ACCIDENTS)
    out = apply_domain_rules(acc, "accident_rows", aliases=RULES_ON)
    return out.select("file_path", "record_no", *FLAG_COLUMNS["accident_rows"])


def victim_flags_silver(spark: SparkSession, root: str) -> DataFrame:
    """Victim silver rules: two flags normalised, three counts coerced, injury and death flags derived."""
    from roadstar.plans.silver import RULES_ON, apply_domain_rules

    vic = read_table(spark, root, VICTIMS)
    out = apply_domain_rules(vic, "victim_rows", aliases=RULES_ON)
    return out.select("file_path", "record_no", "ind_motorista", "susp_alcool", "qtde_envolvidos",
                      "qtde_feridosilesos", "qtde_obitos", "flag_ferido", "flag_obito")


def victim_flags_gold(spark: SparkSession, root: str) -> DataFrame:
    """Each victim record's death and injury flags, as the gold victim fact derives them."""
    vic = read_table(spark, root, VICTIMS)
    f = victim_flags(to_integer("qtde_envolvidos"), to_integer("qtde_feridosilesos"), to_integer("qtde_obitos"))
    return vic.select("file_path", "record_no", f["flag_obito"].alias("flag_obito"), f["flag_ferido"].alias("flag_ferido"))


def silver_drop_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Accident records kept after removing repeats of an earlier record's data columns."""
    acc = read_records(spark, root, ACCIDENTS)
    cols = data_columns(acc)
    kept = first_in_order(acc, cols, source_order(), ["file_path", "record_no"])
    return kept.select("file_path", "record_no", "num_acidente")


def _blank(c: str) -> Column:
    return F.col(c).isNull() | F.col(c).isin(*PROFILE_NULL_TOKENS) | F.col(c).rlike(r"^\s*$")


def silver_handle_nulls(spark: SparkSession, root: str, fill: str = "NAO INFORMADO") -> DataFrame:
    """Drop records lacking id, date or locality; fill missing road attributes with ``fill``."""
    acc = read_table(spark, root, ACCIDENTS)
    kept = acc.where(~(_blank("num_acidente") | _blank("data_acidente") | _blank("chv_localidade")))
    return kept.select("file_path", "record_no",
                       *[F.when(_blank(c), F.lit(fill)).otherwise(F.col(c)).alias(c)
                         for c in ("fase_dia", "lim_velocidade", "tp_pista")])


RUN_DATE = datetime.date(2024, 1, 1)


def ingestion_date_column(spark: SparkSession, root: str, run_date: datetime.date = RUN_DATE) -> DataFrame:
    """Every accident record stamped with the load date passed in, so that reruns repeat."""
    acc = read_table(spark, root, ACCIDENTS)
    return acc.select("file_path", "record_no", F.lit(run_date).cast("date").alias("ingestion_date"))


# Catalog rows carry a header array each; a smaller bound than for narrow lookup tables.
CATALOG_BROADCAST_MAX_ROWS = 100_000


def short_records(spark: SparkSession, root: str) -> DataFrame:
    """Records missing trailing fields of their file's header: fields present before the first gap."""
    files = read_table(spark, root, LANDING_FILES).select(F.col("file_path").alias("__fp"), "header")
    # One row per landed file; broadcast only when the catalog is known to be small.
    small = can_broadcast(files.count(), CATALOG_BROADCAST_MAX_ROWS)
    parts = []
    for name in (ACCIDENTS, LOCALITIES, VICTIMS, VEHICLES):
        t = read_table(spark, root, name)
        cols = data_columns(t)
        by_name = F.map_from_arrays(F.array(*[F.lit(c) for c in cols]), F.array(*[F.col(c) for c in cols]))
        j = t.join(F.broadcast(files) if small else files, t["file_path"] == files["__fp"], "inner")
        vals = F.transform("header", lambda h: F.element_at(by_name, h))
        gap = F.array_position(F.transform(vals, lambda x: x.isNull()), True)
        parts.append(j.select("file_path", "record_no", gap.alias("gap"), F.size("header").alias("expected"))
                     .where(F.col("gap") > 0)
                     .select("file_path", "record_no", (F.col("gap") - 1).cast("int").alias("fields"),
                             F.col("expected").cast("int").alias("expected")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


# ------------------------------------------------------------------ single-column reports


def column_value_counts(df: DataFrame, column: str) -> DataFrame:
    """Frequency of each exact value of ``column``; null and null tokens count as one null value."""
    return df.groupBy(null_if_token(column).alias("value")).agg(F.count(F.lit(1)).alias("count"))


def value_counts(spark: SparkSession, root: str, table: str = VICTIMS, column: str = "gravidade_lesao") -> DataFrame:
    """Frequency of each value of a chosen raw column, missing values included."""
    return column_value_counts(read_table(spark, root, table), column)


def top_values(df: DataFrame, column: str, top_n: int = 10, null_label: str = "<<NULL>>") -> DataFrame:
    """Most frequent values of ``column`` with missing values shown as ``null_label``; ties by value."""
    spark = df.sparkSession
    if column not in df.columns:
        return spark.createDataFrame([], "rank int, value string, count bigint")
    v = F.when(F.col(column).isNull() | F.col(column).isin(*PROFILE_NULL_TOKENS), F.lit(null_label)).otherwise(F.col(column))
    per = df.groupBy(v.alias("value")).agg(F.count(F.lit(1)).alias("count"))
    order = [F.col("count").desc(), F.col("value").asc()]
    top = per.orderBy(*order).limit(top_n)
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"), "value", "count")


def top_categories(spark: SparkSession, root: str, table: str = ACCIDENTS, column: str = "tp_acidente",
                   top_n: int = 10) -> DataFrame:
    """Most frequent values of a chosen categorical raw column."""
    return top_values(read_table(spark, root, table), column, top_n)


def histogram(df: DataFrame, column: str, bins: int = 30) -> DataFrame:
    """Equal-width histogram of the numbers in ``column``; empty bins included, no numbers no rows.

    The bounds are one aggregate row computed first; bins then come from a
    grouped count, and the bin list is generated from the bounds, not joined
    against the data.
    """
    spark = df.sparkSession
    schema = "bin int, lower double, upper double, count bigint"
    if column not in df.columns:
        return spark.createDataFrame([], schema)
    x = df.select(to_double(column).alias("x")).where(F.col("x").isNotNull())
    bounds = x.agg(F.min("x").alias("lo"), F.max("x").alias("hi")).first()
    if bounds is None or bounds["lo"] is None:
        return spark.createDataFrame([], schema)
    lo, hi = float(bounds["lo"]), float(bounds["hi"])
    if lo == hi:
        lo, hi = lo - 0.5, hi + 0.5
    w = (hi - lo) / bins
    b = F.least(F.floor((F.col("x") - F.lit(lo)) / F.lit(w)).cast("int") + 1, F.lit(bins))
    counts = x.groupBy(b.alias("bin")).agg(F.count(F.lit(1)).alias("count"))
    all_bins = spark.range(1, bins + 1).select(F.col("id").cast("int").alias("bin"))
    out = all_bins.join(F.broadcast(counts), "bin", "left")
    return out.select("bin", (F.lit(lo) + (F.col("bin") - 1) * F.lit(w)).alias("lower"),
                      (F.lit(lo) + F.col("bin") * F.lit(w)).alias("upper"),
                      F.coalesce("count", F.lit(0)).cast("bigint").alias("count"))


def numeric_histogram(spark: SparkSession, root: str, table: str = ACCIDENTS, column: str = "qtde_envolvidos",
                      bins: int = 30) -> DataFrame:
    """Equal-width histogram of the numeric values of a chosen raw column."""
    return histogram(read_table(spark, root, table), column, bins)


# ------------------------------------------------------------------ reference SQL (DuckDB)

_TID = q.nn(q.tr("num_acidente"))
_REF = "regexp_extract(regexp_replace(regexp_extract(file_path, '[^/]*$'), '\\.[^.]*$', ''), '[^_]*$')"
_ORD = f"{{'s': {q.segs('file_path')}, 'r': record_no}}"
_ACC_DATA = ", ".join(f"{q.nn(c)}" for c in (
    "num_acidente", "data_acidente", "chv_localidade", "fase_dia", "lim_velocidade", "tp_pista", "ind_guardrail",
    "ind_cantcentral", "ind_acostamento", "qtde_acidente", "qtde_acid_com_obitos", "qtde_envolvidos",
    "qtde_feridosilesos", "qtde_obitos", "hora_acidente", "tp_acidente", "cond_meteorologica", "km", "obs_local"))

ACCIDENT_CURRENT_STATE_SQL = f"""
SELECT id AS num_acidente, p.f AS file_path, p.r AS record_no, p.d AS reference_date, versions
FROM (SELECT id, arg_max({{'f': file_path, 'r': record_no, 'd': ref}}, {{'d': ref, 'o': ord}}) AS p,
        CAST(count(*) AS BIGINT) AS versions
      FROM (SELECT {_TID} AS id, file_path, record_no, {_REF} AS ref, {_ORD} AS ord FROM accident_rows)
      WHERE id IS NOT NULL GROUP BY id)
"""
SNAPSHOT_REVISIONS_SQL = f"""
SELECT id AS num_acidente, CAST(count(*) AS BIGINT) AS records, CAST(count(DISTINCT ref) AS INTEGER) AS snapshots,
  CAST(count(DISTINCT data) AS INTEGER) AS versions, count(DISTINCT data) > 1 AS changed
FROM (SELECT {_TID} AS id, {_REF} AS ref, [{_ACC_DATA}] AS data FROM accident_rows)
WHERE id IS NOT NULL GROUP BY id HAVING count(DISTINCT ref) >= 2
"""
LATE_REPORTED_ACCIDENTS_SQL = f"""
SELECT ref AS reference_date, CAST(count(*) AS BIGINT) AS first_seen, CAST(count_if(lag > 180) AS BIGINT) AS late_180,
  CAST(max(lag) AS INTEGER) AS max_lag_days
FROM (SELECT p.ref AS ref, CAST(TRY_STRPTIME(p.ref, '%Y%m%d') AS DATE) - {q.datex('p.d')} AS lag
      FROM (SELECT id, arg_min({{'ref': ref, 'd': data_acidente}}, ord) AS p
            FROM (SELECT {_TID} AS id, {_REF} AS ref, data_acidente, {_ORD} AS ord FROM accident_rows)
            WHERE id IS NOT NULL GROUP BY id))
GROUP BY ref
"""
VICTIM_COUNT_MISMATCH_SQL = f"""
WITH a AS (SELECT {_TID} AS id, {_REF} AS ref, max({q.intx('qtde_envolvidos')}) AS declared FROM accident_rows
           WHERE {_TID} IS NOT NULL GROUP BY 1, 2),
v AS (SELECT {_TID} AS id, {_REF} AS ref, CAST(count(*) AS BIGINT) AS victim_records FROM victim_rows
      WHERE {_TID} IS NOT NULL GROUP BY 1, 2)
SELECT a.id AS num_acidente, a.ref AS reference_date, a.declared, v.victim_records
FROM a JOIN v ON a.id = v.id AND a.ref = v.ref
WHERE a.declared IS NULL OR a.declared <> v.victim_records
"""
ACCIDENTS_BY_HOUR_SQL = f"""
SELECT CASE WHEN regexp_matches({q.tr('hora_acidente')}, '^([01]?[0-9]|2[0-3]):[0-5][0-9]$')
       THEN CAST(split_part({q.tr('hora_acidente')}, ':', 1) AS INTEGER) END AS hour,
  CAST(count(DISTINCT {_TID}) AS BIGINT) AS accidents
FROM accident_rows WHERE {_TID} IS NOT NULL GROUP BY 1
"""
TOP_ACCIDENT_LOCALITIES_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY accidents DESC, loc ASC NULLS LAST) AS INTEGER) AS rank, loc AS chv_localidade,
  accidents
FROM (SELECT {q.nn('chv_localidade')} AS loc, CAST(count(DISTINCT {_TID}) AS BIGINT) AS accidents
      FROM accident_rows WHERE {_TID} IS NOT NULL GROUP BY 1)
ORDER BY accidents DESC, loc ASC NULLS LAST LIMIT 20
"""
VICTIMS_PER_ACCIDENT_SQL = f"""
SELECT n, CAST(count(*) AS BIGINT) AS accidents
FROM (SELECT {q.nn('num_acidente')} AS id, CAST(count(*) AS BIGINT) AS n FROM victim_rows
      WHERE {q.nn('num_acidente')} IS NOT NULL GROUP BY 1)
GROUP BY n
"""
VEHICLE_ORPHANS_SQL = f"""
SELECT file_path, record_no, {q.nn('num_acidente')} AS num_acidente FROM vehicle_rows r
WHERE NOT EXISTS (SELECT 1 FROM accident_rows a WHERE {q.nn('a.num_acidente')} IS NOT DISTINCT FROM {q.nn('r.num_acidente')})
"""
VICTIM_ORPHANS_SQL = f"""
SELECT file_path, record_no, {q.nn('num_acidente')} AS num_acidente, {q.nn('chv_localidade')} AS chv_localidade
FROM victim_rows r
WHERE NOT EXISTS (SELECT 1 FROM accident_rows a WHERE {q.nn('a.num_acidente')} IS NOT DISTINCT FROM {q.nn('r.num_acidente')})
"""
UNPARSED_DATES_SQL = f"""
SELECT 'accident_rows' AS source_table, data_acidente AS raw_value, CAST(count(*) AS BIGINT) AS records
FROM accident_rows WHERE {q.datex('data_acidente')} IS NULL GROUP BY 2
UNION ALL
SELECT 'victim_rows', data_acidente, CAST(count(*) AS BIGINT) FROM victim_rows WHERE {q.datex('data_acidente')} IS NULL GROUP BY 2
"""
COERCE_DATES_SQL = f"""
SELECT raw_value, {q.datex('raw_value')} AS parsed
FROM (SELECT data_acidente AS raw_value FROM accident_rows UNION SELECT data_acidente FROM victim_rows)
"""
COERCE_NUMERIC_COLUMNS_SQL = ("SELECT file_path, record_no, "
                              + ", ".join(f"{q.intx(c)} AS {c}" for c in LOCALITY_NUMERIC) + " FROM locality_rows")


def _flag_sql(x: str) -> str:
    v = f"upper({q.tr(q.nn(x))})"
    return (f"CASE WHEN {v} = 'SIM' THEN 'true' WHEN {v} IN ('NAO', 'NÃO') THEN 'false' "
            f"WHEN {v} = 'DESCONHECIDO' THEN '' WHEN {v} = 'NAO APLICAVEL' THEN 'NA' END")


NORMALIZE_FLAGS_SQL = f"""
SELECT raw_value, {_flag_sql('raw_value')} AS normalized FROM (
  SELECT ind_guardrail AS raw_value FROM accident_rows UNION SELECT ind_cantcentral FROM accident_rows
  UNION SELECT ind_acostamento FROM accident_rows UNION SELECT regiao_metropolitana FROM locality_rows
  UNION SELECT ind_motorista FROM victim_rows UNION SELECT susp_alcool FROM victim_rows
  UNION SELECT ind_veic_estrangeiro FROM vehicle_rows)
"""
DOMAIN_RULES_SILVER_SQL = f"""
SELECT file_path, record_no, {_flag_sql('ind_guardrail')} AS ind_guardrail, {_flag_sql('ind_cantcentral')} AS ind_cantcentral,
  {_flag_sql('ind_acostamento')} AS ind_acostamento FROM accident_rows
"""
VICTIM_FLAGS_SILVER_SQL = f"""
SELECT file_path, record_no, {_flag_sql('ind_motorista')} AS ind_motorista, {_flag_sql('susp_alcool')} AS susp_alcool,
  {q.intx('qtde_envolvidos')} AS qtde_envolvidos, {q.intx('qtde_feridosilesos')} AS qtde_feridosilesos,
  {q.intx('qtde_obitos')} AS qtde_obitos, coalesce({q.intx('qtde_feridosilesos')} > 0, false) AS flag_ferido,
  coalesce({q.intx('qtde_obitos')} > 0, false) AS flag_obito
FROM victim_rows
"""
VICTIM_FLAGS_GOLD_SQL = f"""
SELECT file_path, record_no, coalesce({q.intx('qtde_obitos')} > 0, false) AS flag_obito,
  coalesce({q.intx('qtde_envolvidos')} > 1 AND {q.intx('qtde_feridosilesos')} < {q.intx('qtde_envolvidos')}, false) AS flag_ferido
FROM victim_rows
"""
SILVER_DROP_DUPLICATES_SQL = f"""
SELECT p.f AS file_path, p.r AS record_no, p.n AS num_acidente
FROM (SELECT arg_min({{'f': file_path, 'r': record_no, 'n': {q.nn('num_acidente')}}}, {_ORD}) AS p
      FROM accident_rows GROUP BY {_ACC_DATA})
"""


def _blank_sql(c: str) -> str:
    return f"({c} IS NULL OR {c} IN {q.PROFILE_TOKENS} OR regexp_matches({c}, '^\\s*$'))"


SILVER_HANDLE_NULLS_SQL = f"""
SELECT file_path, record_no, {', '.join(f"CASE WHEN {_blank_sql(c)} THEN 'NAO INFORMADO' ELSE {c} END AS {c}"
                                        for c in ('fase_dia', 'lim_velocidade', 'tp_pista'))}
FROM accident_rows
WHERE NOT ({_blank_sql('num_acidente')} OR {_blank_sql('data_acidente')} OR {_blank_sql('chv_localidade')})
"""
INGESTION_DATE_COLUMN_SQL = "SELECT file_path, record_no, DATE '2024-01-01' AS ingestion_date FROM accident_rows"
VALUE_COUNTS_SQL = f"SELECT {q.nn('gravidade_lesao')} AS value, CAST(count(*) AS BIGINT) AS count FROM victim_rows GROUP BY 1"
TOP_CATEGORIES_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY count DESC, value) AS INTEGER) AS rank, value, count
FROM (SELECT CASE WHEN tp_acidente IS NULL OR tp_acidente IN {q.PROFILE_TOKENS} THEN '<<NULL>>' ELSE tp_acidente END AS value,
        CAST(count(*) AS BIGINT) AS count FROM accident_rows GROUP BY 1)
ORDER BY count DESC, value LIMIT 10
"""
NUMERIC_HISTOGRAM_SQL = f"""
WITH x AS (SELECT {q.num('qtde_envolvidos')} AS v FROM accident_rows),
b AS (SELECT CASE WHEN min(v) = max(v) THEN min(v) - 0.5 ELSE min(v) END AS lo,
             CASE WHEN min(v) = max(v) THEN max(v) + 0.5 ELSE max(v) END AS hi FROM x WHERE v IS NOT NULL),
bins AS (SELECT CAST(i AS INTEGER) AS bin, lo + (i - 1) * (hi - lo) / 30 AS lower, lo + i * (hi - lo) / 30 AS upper
         FROM b, range(1, 31) t(i) WHERE lo IS NOT NULL),
c AS (SELECT CAST(least(floor((v - lo) / ((hi - lo) / 30)) + 1, 30) AS INTEGER) AS bin, count(*) AS n
      FROM x, b WHERE v IS NOT NULL GROUP BY 1)
SELECT bins.bin, bins.lower, bins.upper, CAST(coalesce(c.n, 0) AS BIGINT) AS count FROM bins LEFT JOIN c USING (bin)
"""
