"""Gold star storage: staged versions and an append-only publication log.

Every job writes its tables into a fresh version folder, validates them
there, and only then appends one record to the publication log naming the
files of each table. Readers take the latest record, so a failed or
half-written run never changes what is published, and a published table is
never rewritten in place: a reload points the facts at new files and keeps
the dimensions' files; an append adds files to a fact. The log also keeps each
table's row count and largest key, so an append needn't read stored facts.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType

from roadstar.functions.numbers import is_number, to_integer
from roadstar.functions.paths import path_segments
from roadstar.operators.keys import dense_key
from roadstar.operators.materialize import can_broadcast, materialize
from roadstar.operators.quality import assert_no_null_keys, primary_key_report
from roadstar.operators.staging import staged as intermediate
from roadstar.plans.model import (
    ACCIDENT_MEASURES, DEFAULT_TEXT_LENGTH, DIMENSIONS, FACTS, FOREIGN_KEYS, GOLD_SCHEMAS, PRIMARY_KEYS, TEXT_LENGTHS,
)
from roadstar.plans.star import Dimension, Star, counts_with_null_keys, number_fact, prepared_fact
from roadstar.sources.tables import ACCIDENTS, VEHICLES, VICTIMS

LOG_SCHEMA = "seq bigint, version string, tables map<string, array<string>>, totals map<string, struct<rows: bigint, max_key: bigint>>"


class PublishError(RuntimeError):
    """Staged tables failed validation; nothing was published."""


class GoldStore:
    """Versioned gold tables under ``root`` (a folder shared by the cluster)."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.log_dir = f"{self.root}/_published"

    def _log(self) -> DataFrame | None:
        try:
            return self.spark.read.schema(LOG_SCHEMA).option("recursiveFileLookup", "true").json(self.log_dir)
        except AnalysisException as e:
            if e.getCondition() != "PATH_NOT_FOUND":
                raise
            return None

    def _latest(self) -> Row | None:
        log = self._log()
        return log.orderBy(F.col("seq").desc()).first() if log is not None else None

    def current(self) -> tuple[int, dict[str, list[str]]]:
        """``(seq, table -> files)`` of the latest publication; ``(0, {})`` before the first."""
        last = self._latest()
        if last is None:
            return 0, {}
        return int(last["seq"]), {k: list(v) for k, v in last["tables"].items()}

    def totals(self) -> dict[str, Row]:
        """``rows`` and ``max_key`` (0 without rows) of each published table, as the log has them."""
        last = self._latest()
        return dict(last["totals"]) if last else {}

    def tables(self) -> dict[str, list[str]]:
        return self.current()[1]

    def read(self, table: str, tables: dict[str, list[str]] | None = None) -> DataFrame:
        """A published table; ``tables`` (from ``current``) saves reading the log again."""
        paths = (self.tables() if tables is None else tables).get(table)
        if not paths:
            raise KeyError(f"gold table {table} is not published")
        return self.spark.read.parquet(*paths)

    def new_version(self) -> tuple[str, str]:
        version = uuid.uuid4().hex
        return version, f"{self.root}/versions/{version}"

    def publish(self, version: str, tables: dict[str, list[str]], totals: dict[str, tuple[int, int]]) -> None:
        """Make ``tables`` the published ones; ``totals`` holds rows and largest key of each.

        Each publication has a folder of its number, which must not exist: of two that follow the same
        one, the later fails instead of hiding the other.
        """
        number = self.current()[0] + 1
        entry = self.spark.createDataFrame([(number, version, tables, totals)], LOG_SCHEMA)
        entry.coalesce(1).write.mode("errorifexists").json(f"{self.log_dir}/{number:09d}")


def _stage(df: DataFrame, path: str) -> DataFrame:
    df.write.mode("errorifexists").parquet(path)
    return df.sparkSession.read.parquet(path)


def _validate(staged: dict[str, DataFrame]) -> None:
    """Null or repeated primary keys in any table stop the publication."""
    reports = _union([primary_key_report(df, t, PRIMARY_KEYS[t]) for t, df in staged.items()]).collect()
    bad = [f"{r['table_name']}: {r['null_keys']} null and {r['duplicate_keys']} repeated keys"
           for r in reports if r["null_keys"] or r["duplicate_keys"]]
    if bad:
        raise PublishError("; ".join(bad))


def _totals(tables: dict[str, DataFrame]) -> dict[str, Row]:
    """``rows``, ``min_key`` and ``max_key`` (0 without rows) of each table, in one job."""
    key = {t: F.col(PRIMARY_KEYS[t]).cast("bigint") for t in tables}
    parts = [df.agg(F.count(F.lit(1)).alias("rows"), F.coalesce(F.min(key[t]), F.lit(0)).alias("min_key"),
                    F.coalesce(F.max(key[t]), F.lit(0)).alias("max_key")).withColumn("table_name", F.lit(t)) for t, df in tables.items()]
    return {r["table_name"]: r for r in _union(parts).collect()}


def _logged(totals: dict[str, Row]) -> dict[str, tuple[int, int]]:
    return {t: (r["rows"], r["max_key"]) for t, r in totals.items()}


def _gated_facts(star: Star, starts: dict[str, int] | None = None) -> tuple[dict[str, DataFrame], dict[str, DataFrame]]:
    """Numbered facts, after the null-key gate has passed for all three, and the counts behind their numbers.

    The gate's null counts come from the same pass that counts rows per
    chunk for the numbering, so no fact is written before every fact is
    known to have all its keys.
    """
    prepared = {t: prepared_fact(star, t) for t in FACTS}
    assert_no_null_keys([line for _, _, report in prepared.values() for line in report])
    return ({t: number_fact(rows, t, (starts or {}).get(t, 1), counts=counts) for t, (rows, counts, _) in prepared.items()},
            {t: counts for t, (_, counts, _) in prepared.items()})


def _union(parts: list[DataFrame]) -> DataFrame:
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def _stored_dimensions(store: GoldStore) -> dict[str, Dimension]:
    (_, published), totals = store.current(), store.totals()
    return {t: Dimension(store.read(t, published), totals[t]["rows"]) for t in DIMENSIONS}


def _rebuild(store: GoldStore, star: Star, facts_of: Callable = _gated_facts) -> tuple[dict[str, Row], dict[str, DataFrame]]:
    """Build and publish all tables; ``facts_of`` makes the facts, their counts and perhaps further tables from a star."""
    version, base = store.new_version()
    staged = {t: _stage(star.dimension_plan(t), f"{base}/{t}") for t in DIMENSIONS}
    dims = {t: Dimension(staged[t], r["rows"]) for t, r in _totals(staged).items()}
    facts, counts, *others = facts_of(Star(star.accidents, star.localities, star.victims, star.vehicles, dimensions=dims))
    staged |= {t: _stage(df, f"{base}/{t}") for t, df in facts.items()}
    _validate(staged)
    totals = _totals(staged)
    added = {t: _stage(df, f"{base}/{t}").count() for other in others for t, df in other.items()}
    store.publish(version, {t: [f"{base}/{t}"] for t in [*staged, *added]}, _logged(totals) | {t: (rows, 0) for t, rows in added.items()})
    return totals, counts


def rebuild_all(store: GoldStore, star: Star) -> DataFrame:
    """Build the five dimensions, then the three facts; stage, validate, and publish all eight together.

    Returns ``table_name, rows, max_key`` of the published tables.
    """
    totals, _ = _rebuild(store, star)
    return store.spark.createDataFrame([(t, r["rows"], r["max_key"]) for t, r in totals.items()], "table_name string, rows bigint, max_key bigint")


def rebuild_by_file(store: GoldStore, star: Star) -> DataFrame:
    """Rebuild and publish as ``rebuild_all`` does, and tell which fact keys the records of each file got.

    Returns ``table_name, file_path, fact_rows, first_key, last_key``. Keys follow the order of files, so
    the counts that numbered the facts give them without another look at the facts.
    """
    _, counts = _rebuild(store, star)
    files = _union([c.groupBy("file_path").agg(F.sum("__n").alias("fact_rows")).withColumn("table_name", F.lit(t)) for t, c in counts.items()])
    last = F.sum("fact_rows").over(Window.partitionBy("table_name").orderBy(path_segments("file_path")))
    return files.select("table_name", "file_path", "fact_rows", (last - F.col("fact_rows") + 1).alias("first_key"), last.alias("last_key"))


def reload_facts(store: GoldStore, star_records: Star) -> DataFrame:
    """Rebuild the three facts against the stored dimensions, keys from 1, and switch only the facts.

    Returns ``table_name, rows`` of the new facts.
    """
    star = Star(star_records.accidents, star_records.localities, star_records.victims, star_records.vehicles,
                dimensions=_stored_dimensions(store))
    version, base = store.new_version()
    staged = {t: _stage(df, f"{base}/{t}") for t, df in _gated_facts(star)[0].items()}
    _validate(staged)
    totals = _totals(staged)
    store.publish(version, {**store.tables(), **{t: [f"{base}/{t}"] for t in FACTS}}, _logged(store.totals()) | _logged(totals))
    return store.spark.createDataFrame([(t, r["rows"]) for t, r in totals.items()], "table_name string, rows bigint")


# What each fact refuses: number text in these columns of its records that isn't a whole number of so many bits.
FACT_RECORDS = {
    "fato_acidente": (ACCIDENTS, "accidents", {"num_acidente": 64, **{m: 32 for m in ACCIDENT_MEASURES}}),
    "fato_vitima": (VICTIMS, "victims", {"num_acidente": 64}),
    "fato_veiculo_acidente": (VEHICLES, "vehicles", {"num_acidente": 64, "qtde_veiculos": 32}),
}
QUARANTINE = "quarantine"


def refused_records(star: Star, table: str, rows: DataFrame) -> DataFrame:
    """``file_path``, ``record_no`` and ``reasons`` (fact columns at fault) of the records that ``table`` can't take.

    ``rows`` are the fact's rows before numbering. A record is refused as a whole, even if only one of its
    rows lacks a key.
    """
    _, records, integers = FACT_RECORDS[table]
    named = lambda bad: F.array_compact(F.array(*(F.when(is_bad, F.lit(c)) for c, is_bad in bad.items())))
    without_key = rows.select("file_path", "record_no", named({k: F.col(k).isNull() for k, _ in FOREIGN_KEYS[table]}).alias("reasons"))
    unfit = getattr(star, records).select("file_path", "record_no", named(
        {c: is_number(c) & to_integer(c, bits).isNull() for c, bits in integers.items()}).alias("reasons"))
    return without_key.unionByName(unfit).where(F.size("reasons") > 0).groupBy("file_path", "record_no").agg(
        F.array_sort(F.array_distinct(F.flatten(F.collect_list("reasons")))).alias("reasons"))


def _facts_and_quarantine(star: Star) -> tuple[dict[str, DataFrame], dict[str, DataFrame], dict[str, DataFrame]]:
    facts, counted, quarantine = {}, {}, []
    for t in FACTS:
        rows = intermediate(star.fact_rows(t), t)
        refused, many = materialize(refused_records(star, t, rows))
        taken = rows.join(F.broadcast(refused) if can_broadcast(many) else refused, ["file_path", "record_no"], "left_anti")
        counted[t], report = counts_with_null_keys(taken, t)
        assert_no_null_keys(report, t)
        facts[t] = number_fact(taken, t, counts=counted[t])
        quarantine.append(refused.select(F.lit(FACT_RECORDS[t][0]).alias("source_table"), "file_path", "record_no", "reasons"))
    return facts, counted, {QUARANTINE: _union(quarantine)}


def load_with_quarantine(store: GoldStore, star: Star) -> DataFrame:
    """Rebuild and publish all tables without the records that gold can't take, which are published as a table of their own.

    Dimensions, and the first record of each accident, come from all records. Facts are numbered without
    gaps. Returns the quarantine: ``source_table, file_path, record_no, reasons``.
    """
    _rebuild(store, star, _facts_and_quarantine)
    return store.read(QUARANTINE)


def new_members(store: GoldStore, star: Star) -> dict[str, DataFrame]:
    """For each dimension, the members that the star's records have and the store lacks.

    Members are compared on all attributes, null equal to null. They are numbered on from the largest
    stored key, in the order in which the dimension is numbered when it is built.
    """
    published, totals, found = store.tables(), store.totals(), {}
    for t in DIMENSIONS:
        key, columns = PRIMARY_KEYS[t], [c.split()[0] for c in GOLD_SCHEMAS[t].split(", ")]
        attributes = [c for c in columns if c != key]
        fresh = star.dimension_plan(t).select(*attributes).subtract(store.read(t, published).select(*attributes))
        found[t] = dense_key(fresh, attributes, key).withColumn(key, (F.col(key) + totals[t]["max_key"]).cast("int")).select(*columns)
    return found


def append_snapshot(store: GoldStore, new_records: Star, first_seen: DataFrame) -> DataFrame:
    """Append newly landed records to the stored star: their new dimension members, then their facts.

    No stored row or key changes. ``first_seen`` covers all accidents known so far, as in ``append_facts``.
    A fact with a null key stops the job before anything is published. Returns ``table_name, rows_before,
    rows_appended, first_new_key, last_new_key`` (keys null if nothing was appended) of all eight tables.
    """
    before, published = store.totals(), store.tables()
    version, base = store.new_version()
    staged = {t: _stage(df, f"{base}/{t}") for t, df in new_members(store, new_records).items()}
    members = _totals(staged)
    grown = {t: Dimension(store.read(t, published).unionByName(staged[t]), before[t]["rows"] + members[t]["rows"]) for t in DIMENSIONS}
    facts, _ = _gated_facts(Star(new_records.accidents, new_records.localities, new_records.victims, new_records.vehicles,
                                 dimensions=grown, first_seen=first_seen), {t: before[t]["max_key"] + 1 for t in FACTS})
    staged |= {t: _stage(df, f"{base}/{t}") for t, df in facts.items()}
    _validate(staged)
    added = _totals(staged)
    store.publish(version, published | {t: published[t] + [f"{base}/{t}"] for t in staged if added[t]["rows"]},
                  _logged(before) | {t: (before[t]["rows"] + r["rows"], max(before[t]["max_key"], r["max_key"])) for t, r in added.items()})
    report = [(t, before[t]["rows"], r["rows"], r["min_key"] if r["rows"] else None, r["max_key"] if r["rows"] else None) for t, r in added.items()]
    return store.spark.createDataFrame(
        report, "table_name string, rows_before bigint, rows_appended bigint, first_new_key bigint, last_new_key bigint")


def append_facts(store: GoldStore, new_records: Star, first_seen: DataFrame) -> DataFrame:
    """Append the facts of newly landed records, numbered on from each stored fact's largest key.

    Dimensions are the stored ones; ``append_snapshot`` adds new members too. ``first_seen`` (accident
    id -> first record) covers all accidents known so far, so that new vehicle records inherit from
    accidents landed earlier. Stored facts aren't read: new keys are unique among themselves and lie
    above the largest stored one. Returns ``table_name, rows_before, rows_appended, first_new_key,
    last_new_key``.
    """
    before, published = store.totals(), store.tables()
    star = Star(new_records.accidents, new_records.localities, new_records.victims, new_records.vehicles,
                dimensions=_stored_dimensions(store), first_seen=first_seen)
    version, base = store.new_version()
    facts, _ = _gated_facts(star, {t: before[t]["max_key"] + 1 for t in FACTS})
    staged = {t: _stage(df, f"{base}/{t}") for t, df in facts.items()}
    _validate(staged)
    added = _totals(staged)
    clashes = [t for t in FACTS if added[t]["rows"] and added[t]["min_key"] <= before[t]["max_key"]]
    if clashes:
        raise PublishError(f"appended keys collide with stored keys in {', '.join(clashes)}")
    grown = {t: (before[t]["rows"] + r["rows"], max(before[t]["max_key"], r["max_key"])) for t, r in added.items()}
    store.publish(version, published | {t: published[t] + [f"{base}/{t}"] for t in FACTS}, _logged(before) | grown)
    report = [(t, before[t]["rows"], r["rows"], before[t]["max_key"] + 1, before[t]["max_key"] + r["rows"]) for t, r in added.items()]
    return store.spark.createDataFrame(
        report, "table_name string, rows_before bigint, rows_appended bigint, first_new_key bigint, last_new_key bigint")


def create_tables(store: GoldStore) -> list[str]:
    """Publish those of the eight gold tables that don't exist yet, empty and with their declared types.

    Returns their names. Tables that exist keep their files.
    """
    published = store.tables()
    missing = [t for t in GOLD_SCHEMAS if t not in published]
    if missing:
        version, base = store.new_version()
        for t in missing:
            store.spark.createDataFrame([], GOLD_SCHEMAS[t]).write.parquet(f"{base}/{t}")
        store.publish(version, {**published, **{t: [f"{base}/{t}"] for t in missing}}, _logged(store.totals()) | {t: (0, 0) for t in missing})
    return missing


def replace_table(store: GoldStore, table: str, rows: DataFrame) -> None:
    """Publish ``rows`` as the whole content of one gold table, once its primary key has been checked."""
    version, base = store.new_version()
    staged = {table: _stage(rows, f"{base}/{table}")}
    _validate(staged)
    store.publish(version, {**store.tables(), table: [f"{base}/{table}"]}, _logged(store.totals()) | _logged(_totals(staged)))


def declared_columns(spark: SparkSession) -> DataFrame:
    """``table_name, position, column_name, data_type, max_length`` (of text, else null) of each gold table's columns."""
    rows = [(t, i, f.name, f.dataType.simpleString(), TEXT_LENGTHS.get(f.name, DEFAULT_TEXT_LENGTH) if isinstance(f.dataType, StringType) else None)
            for t, schema in GOLD_SCHEMAS.items() for i, f in enumerate(StructType.fromDDL(schema), 1)]
    return spark.createDataFrame(rows, "table_name string, position int, column_name string, data_type string, max_length int")


def table_row_counts(store: GoldStore) -> DataFrame:
    """``table_name, total_rows`` of each published gold table."""
    out, published = None, store.tables()
    for t in DIMENSIONS + FACTS:
        part = store.read(t, published).agg(F.count(F.lit(1)).alias("total_rows")).select(
            F.lit(t).alias("table_name"), "total_rows")
        out = part if out is None else out.unionByName(part)
    return out


def table_preview(store: GoldStore, rows: int = 5) -> DataFrame:
    """The ``rows`` smallest primary keys of each published gold table (a checkable preview)."""
    out, published = None, store.tables()
    for t in DIMENSIONS + FACTS:
        key = PRIMARY_KEYS[t]
        part = store.read(t, published).select(F.col(key).cast("bigint").alias("pk")).orderBy("pk").limit(rows).select(
            F.lit(t).alias("table_name"), "pk")
        out = part if out is None else out.unionByName(part)
    return out
