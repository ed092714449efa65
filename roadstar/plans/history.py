"""What was known when: versions of localities and accidents over the snapshots.

Every snapshot sends localities again and revises some accidents. The records of one id and snapshot are
first reduced to the last of them, as partial aggregates, so that what is then put in order for each id has
a row for each snapshot at most.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from roadstar.functions.dates import calendar_parts, parse_date_text
from roadstar.functions.numbers import to_integer
from roadstar.functions.paths import reference_date
from roadstar.operators.lookup import lookup
from roadstar.operators.materialize import can_broadcast, materialize
from roadstar.operators.ordered import first_in_order
from roadstar.plans import sqlparts as q
from roadstar.plans.model import ACCIDENT_COLUMNS
from roadstar.plans.records import current_state, source_order, trimmed_id
from roadstar.plans.star import LOCALITY_OUTPUT, locality_attributes
from roadstar.sources.tables import ACCIDENTS, LANDING_FILES, LOCALITIES, VEHICLES, VICTIMS, read_records, read_table


def last_of_snapshot(records: DataFrame, key: Column, take: list[str]) -> DataFrame:
    """``id``, ``reference_date`` and the ``take`` columns of the last record of each id and snapshot; null ids are left out."""
    rows = records.withColumn("id", key).withColumn("reference_date", reference_date("file_path")).where("id is not null")
    return first_in_order(rows, ["id", "reference_date"], source_order(), take, last=True)


# ------------------------------------------------------------------ localities


def locality_versions(localities: DataFrame) -> DataFrame:
    """Each version of a locality's attributes with the snapshots from ``valid_from`` to before ``valid_to``.

    A version begins where an attribute differs from the snapshot before that has the locality, even if it
    returns to an earlier value.
    """
    attributes = LOCALITY_OUTPUT[1:]
    rows = localities.select("file_path", "record_no", *locality_attributes())
    in_order = Window.partitionBy("id").orderBy("reference_date")
    sent = last_of_snapshot(rows, F.col("localidade"), list(attributes)).withColumn("state", F.struct(*attributes))
    changed = sent.withColumn("before", F.lag("state").over(in_order)).where(~F.col("state").eqNullSafe(F.col("before")))
    return changed.select(
        F.col("id").alias("localidade"), F.row_number().over(in_order).alias("version"), F.col("reference_date").alias("valid_from"),
        F.lead("reference_date").over(in_order).alias("valid_to"), *attributes)


def locality_history(spark: SparkSession, root: str) -> DataFrame:
    """The versions of every locality."""
    return locality_versions(read_records(spark, root, LOCALITIES))


# ------------------------------------------------------------------ accidents


def _latest_sent(records: DataFrame, columns: list[str], name: str) -> DataFrame:
    """Per accident, the records of the latest snapshot that has any, as a list in source order."""
    rows = records.select(trimmed_id().alias("id"), reference_date("file_path").alias("sent"),
                          F.struct(*(c.alias(f"o{i}") for i, c in enumerate(source_order())), F.struct(*columns).alias("row")).alias("at"))
    sent = rows.where("id is not null").groupBy("id", "sent").agg(F.sort_array(F.collect_list("at")).alias("rows"))
    return sent.groupBy("id").agg(F.max_by("rows", "sent").alias("rows")).select(
        F.col("id").alias(f"{name}_id"), F.transform("rows", lambda r: r["row"]).alias(name))


def case_files(accidents: DataFrame, localities: DataFrame, victims: DataFrame, vehicles: DataFrame) -> DataFrame:
    """One row per accident: its current record, its locality as of that record's snapshot, its latest victims and vehicles.

    Victims and vehicles come from the latest snapshot that sent any for the accident. Records without an
    accident don't appear, and an accident without such records has empty lists.
    """
    current = current_state(accidents, ("data_acidente", "chv_localidade", "qtde_obitos"))
    # A locality has a version per snapshot at most: all of them fit in one row, and the join stays one to one.
    versions = locality_versions(localities).groupBy("localidade").agg(F.collect_list(F.struct("valid_from", "municipio", "uf")).alias("versions"))
    versions, rows = materialize(versions)
    found = lookup(current, versions, [("chv_localidade", "localidade")], ["versions"], rows)
    known = F.array_max(F.filter("versions", lambda v: v["valid_from"] <= F.col("reference_date")))
    people = _latest_sent(victims, ["tp_envolvido", "faixa_idade", "gravidade_lesao"], "victims")
    cars = _latest_sent(vehicles, ["tipo_veiculo"], "vehicles")
    joined = (found.withColumn("known", known).join(people, F.col("num_acidente") == F.col("victims_id"), "left")
              .join(cars, F.col("num_acidente") == F.col("vehicles_id"), "left"))
    return joined.select(
        "num_acidente", "reference_date", parse_date_text("data_acidente").alias("data"), F.col("chv_localidade").alias("localidade"),
        "known.municipio", "known.uf", to_integer("qtde_obitos", 32).alias("qtde_obitos"),
        F.coalesce("victims", F.array().cast(people.schema["victims"].dataType)).alias("victims"),
        F.coalesce(F.transform("vehicles", lambda v: v["tipo_veiculo"]), F.array().cast("array<string>")).alias("vehicles"))


def accident_case_files(spark: SparkSession, root: str) -> DataFrame:
    """The case file of every accident."""
    return case_files(*(read_records(spark, root, t) for t in (ACCIDENTS, LOCALITIES, VICTIMS, VEHICLES)))


def _comparable(column: str) -> Column:
    """A value as text that is equal however a date or count was written."""
    if column == "data_acidente":
        return parse_date_text(column).cast("string")
    return to_integer(column, 32).cast("string") if column.startswith("qtde_") else F.col(column)


def change_log(accidents: DataFrame, catalog: DataFrame) -> DataFrame:
    """One row per accident, snapshot and column whose value differs from the snapshot before that has the accident.

    Columns that one of the two files lacks in its header (``catalog``) aren't compared.
    """
    columns = [c for c in ACCIDENT_COLUMNS if c != "num_acidente"]
    last = last_of_snapshot(accidents, trimmed_id(), ["file_path", *columns])
    # Only ids that were sent more than once can have changed, which few of them are.
    revised = Window.partitionBy("id")
    last = last.withColumn("sendings", F.count(F.lit(1)).over(revised)).where("sendings > 1")
    files = catalog.select(F.col("file_path").alias("file"), "header")
    rows = last.join(F.broadcast(files) if can_broadcast(catalog.count(), 100_000) else files, F.col("file_path") == F.col("file"), "left")
    in_order = Window.partitionBy("id").orderBy("reference_date")
    state = F.struct("reference_date", "header", *(_comparable(c).alias(c) for c in columns))
    pairs = rows.select("id", "reference_date", state.alias("new")).withColumn("old", F.lag("new").over(in_order)).where("old is not null")
    compared = F.array(*(F.struct(F.lit(c).alias("column_name"), F.col(f"old.{c}").alias("old_value"), F.col(f"new.{c}").alias("new_value")) for c in columns))
    differ = F.filter(compared, lambda v: ~v["old_value"].eqNullSafe(v["new_value"]) & F.array_contains("old.header", v["column_name"])
                      & F.array_contains("new.header", v["column_name"]))
    return pairs.select("id", "reference_date", F.col("old.reference_date").alias("previous_date"), F.explode(differ).alias("v")).select(
        F.col("id").alias("num_acidente"), "reference_date", "v.column_name", "previous_date", "v.old_value", "v.new_value")


def accident_change_log(spark: SparkSession, root: str) -> DataFrame:
    """Every change of an accident's data from one snapshot to the next."""
    return change_log(read_records(spark, root, ACCIDENTS), read_table(spark, root, LANDING_FILES))


# ------------------------------------------------------------------ monthly figures


def figures_as_known(accidents: DataFrame) -> DataFrame:
    """Accidents, fatal accidents and deaths per month of accident, as known after each snapshot.

    A record counts from its snapshot on until the accident is sent again. So each sending adds to one month
    and takes from the month where the accident stood before; these differences are summed over snapshots.
    """
    last = last_of_snapshot(accidents, trimmed_id(), ["data_acidente", "qtde_obitos"])
    deaths = F.coalesce(to_integer("qtde_obitos", 32).cast("bigint"), F.lit(0))
    state = F.struct(calendar_parts(parse_date_text("data_acidente"))["mes_ano"].alias("mes_ano"), F.lit(1).alias("accidents"),
                     F.when(deaths > 0, 1).otherwise(0).alias("fatal_accidents"), deaths.alias("deaths"))
    sent = last.select("id", "reference_date", state.alias("new")).withColumn("old", F.lag("new").over(Window.partitionBy("id").orderBy("reference_date")))
    measures = ("accidents", "fatal_accidents", "deaths")
    moves = F.array(F.struct("new.mes_ano", *(F.col(f"new.{m}").cast("bigint").alias(m) for m in measures)),
                    F.struct("old.mes_ano", *((-F.col(f"old.{m}")).cast("bigint").alias(m) for m in measures)))
    changes = sent.select("reference_date", F.inline(F.when(F.col("old").isNull(), F.slice(moves, 1, 1)).otherwise(moves))).groupBy(
        "reference_date", "mes_ano").agg(*(F.sum(m).alias(m) for m in measures))
    changes, _ = materialize(changes)
    # From here on there is a row per snapshot and month. Months without a change in a snapshot still have figures.
    dates = F.collect_set("reference_date").over(Window.partitionBy())
    months = changes.withColumn("dates", dates).groupBy("mes_ano").agg(F.min("reference_date").alias("first"), F.first("dates").alias("dates"))
    still = months.select(F.explode(F.filter("dates", lambda d: d >= F.col("first"))).alias("reference_date"), "mes_ano", *(F.lit(0).cast("bigint").alias(m) for m in measures))
    until = Window.partitionBy("mes_ano").orderBy("reference_date")
    figures = changes.unionByName(still).groupBy("reference_date", "mes_ano").agg(*(F.sum(m).alias(m) for m in measures))
    return figures.select("reference_date", "mes_ano", *(F.sum(m).over(until).alias(m) for m in measures)).where("accidents > 0")


def monthly_figures_as_known(spark: SparkSession, root: str) -> DataFrame:
    """The monthly figures that each snapshot gave."""
    return figures_as_known(read_records(spark, root, ACCIDENTS))


def expected_accidents(figures: DataFrame) -> DataFrame:
    """How many accidents each month will have once late reports are in, from how earlier months grew with age.

    ``figures`` are monthly figures as known after each snapshot; all that follows has a row per month and age.
    A month of age 0 is known from a snapshot taken in the month itself. The growth from each age to the next
    is that of all months that have both ages, and a month is expected to grow like them from its age on.
    """
    number = lambda text: F.floor(text / 100) * 12 + text % 100  # months since year 0
    taken = number(F.date_format(F.try_to_date("reference_date", "yyyyMMdd"), "yyyyMM").cast("int"))
    figures = figures.select("reference_date", number(F.col("mes_ano")).alias("month"), taken.alias("taken"), "accidents").where("taken is not null")
    snapshots = figures.groupBy("taken").agg(F.max("reference_date").alias("reference_date"))
    first = F.min("taken").over(Window.partitionBy())
    ages = snapshots.withColumn("first", first).withColumn("month", F.explode(F.sequence("first", "taken")))
    known = ages.join(figures.select("reference_date", "month", "accidents"), ["reference_date", "month"], "left").select(
        "month", (F.col("taken") - F.col("month")).alias("age"), F.coalesce("accidents", F.lit(0)).alias("known"))
    known, _ = materialize(known)
    later = known.select("month", (F.col("age") - 1).alias("age"), F.col("known").alias("grown"))
    growth = known.join(later, ["month", "age"]).groupBy("age").agg((F.try_divide(F.sum("grown"), F.sum("known"))).alias("growth"))
    factor = F.product(F.coalesce("growth", F.lit(1.0))).over(Window.partitionBy().orderBy(F.col("age").desc()))
    ages = known.select("age").distinct().join(growth, "age", "left").select("age", factor.alias("factor"))
    latest = known.groupBy("month").agg(F.max("age").alias("age"), F.max_by("known", "age").alias("known"))
    return latest.join(ages, "age").select(
        (F.floor((F.col("month") - 1) / 12) * 100 + (F.col("month") - 1) % 12 + 1).cast("int").alias("mes_ano"), F.col("age").cast("int").alias("age"),
        "known", (F.col("known") * F.col("factor")).alias("expected"))


def expected_monthly_accidents(spark: SparkSession, root: str) -> DataFrame:
    """The expected final number of accidents of each month that snapshots cover."""
    return expected_accidents(monthly_figures_as_known(spark, root))


# ------------------------------------------------------------------ reference SQL

_REF = "regexp_extract(regexp_replace(string_split(file_path, '/')[-1], '\\.[^.]*$', ''), '([^_]*)$', 1)"
_ORDER = f"{{'s': {q.segs('file_path')}, 'r': record_no}}"
_ID = f"nullif({q.nn(q.tr('num_acidente'))}, '')"
_ATTRIBUTES = ", ".join(LOCALITY_OUTPUT[1:])

LOCALITY_HISTORY_SQL = f"""
WITH sent AS (SELECT *, {_REF} AS ref, {_ORDER} AS ord FROM locality_rows),
last AS (SELECT * FROM sent QUALIFY row_number() OVER (PARTITION BY {q.nn('chv_localidade')}, ref ORDER BY ord DESC) = 1),
typed AS (SELECT {q.nn('chv_localidade')} AS localidade, ref, {q.intx(q.nn('ano_referencia'), 32)} AS ano_ref,
    {q.intx(q.nn('mes_referencia'), 32)} AS mes_ref, {q.nn('regiao')} AS regiao, {q.nn('uf')} AS uf, {q.intx(q.nn('codigo_ibge'), 32)} AS cod_ibge,
    {q.nn('municipio')} AS municipio, {q.nn('regiao_metropolitana')} AS regiao_metropolitana, {q.intx(q.nn('qtde_habitantes'))} AS qtde_habitantes,
    {q.intx(q.nn('frota_total'))} AS frota_total, {q.intx(q.nn('frota_circulante'))} AS frota_circulante FROM last),
compared AS (SELECT *, row({_ATTRIBUTES}) IS DISTINCT FROM lag(row({_ATTRIBUTES})) OVER w OR row_number() OVER w = 1 AS starts
    FROM typed WHERE localidade IS NOT NULL WINDOW w AS (PARTITION BY localidade ORDER BY ref))
SELECT localidade, row_number() OVER w, ref, lead(ref) OVER w, {_ATTRIBUTES} FROM compared WHERE starts WINDOW w AS (PARTITION BY localidade ORDER BY ref)
"""

_VALUE = lambda c: f"CAST({q.datex(q.nn(c))} AS VARCHAR)" if c == "data_acidente" else f"CAST({q.intx(q.nn(c), 32)} AS VARCHAR)" if c.startswith("qtde_") else q.nn(c)
ACCIDENT_CHANGE_LOG_SQL = f"""
WITH sent AS (SELECT *, {_ID} AS id, {_REF} AS ref FROM accident_rows),
last AS (SELECT s.*, f.header FROM (SELECT * FROM sent WHERE id IS NOT NULL QUALIFY row_number() OVER (PARTITION BY id, ref ORDER BY {_ORDER} DESC) = 1) s
    LEFT JOIN landing_files f USING (file_path)),
long AS ({" UNION ALL ".join(f"SELECT id, ref, header, '{c}' AS c, {_VALUE(c)} AS v FROM last" for c in ACCIDENT_COLUMNS if c != "num_acidente")}),
pairs AS (SELECT *, lag(v) OVER w AS old, lag(ref) OVER w AS before, lag(header) OVER w AS old_header FROM long WINDOW w AS (PARTITION BY id, c ORDER BY ref))
SELECT id, ref, c, before, old, v FROM pairs
WHERE before IS NOT NULL AND v IS DISTINCT FROM old AND list_contains(header, c) AND list_contains(old_header, c)
"""

MONTHLY_FIGURES_AS_KNOWN_SQL = f"""
WITH sent AS (SELECT {_ID} AS id, {_REF} AS ref, {_ORDER} AS ord, {q.datex(q.nn('data_acidente'))} AS d, {q.intx(q.nn('qtde_obitos'), 32)} AS o FROM accident_rows),
dates AS (SELECT DISTINCT ref AS day FROM sent),
known AS (SELECT day, id, arg_max({{'d': d, 'o': o}}, {{'r': ref, 'o': ord}}) AS s FROM dates JOIN sent ON ref <= day WHERE id IS NOT NULL GROUP BY day, id)
SELECT day, CAST(year(s.d) * 100 + month(s.d) AS INTEGER), count(*), count(*) FILTER (s.o > 0), CAST(coalesce(sum(s.o), 0) AS BIGINT) FROM known GROUP BY 1, 2
"""
