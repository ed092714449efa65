import datetime

import pytest
from pyspark.sql import functions as F

from golden import ACCIDENTS, write_tables
from roadstar.operators import profile as P
from roadstar.plans import records
from roadstar.plans.records import current_state, histogram, merge_snapshot, top_values
from roadstar.sources.tables import read_records


@pytest.fixture(scope="module")
def golden(spark, tmp_path_factory):
    return write_tables(spark, str(tmp_path_factory.mktemp("golden-records")))


def test_histogram_bins(spark):
    df = spark.createDataFrame([("0",), ("5",), ("10",), ("x",), (None,), ("nan",)], "v string")
    assert [(r["bin"], r["count"]) for r in histogram(df, "v", 2).orderBy("bin").collect()] == [(1, 1), (2, 2)]
    same = spark.createDataFrame([("7",), ("7",)], "v string")
    got = [tuple(r) for r in histogram(same, "v", 2).orderBy("bin").collect()]
    assert got == [(1, 6.5, 7.0, 0), (2, 7.0, 7.5, 2)]
    assert histogram(df, "missing", 2).count() == 0
    assert histogram(spark.createDataFrame([("a",)], "v string"), "v", 2).count() == 0


def test_top_values_labels_missing(spark):
    df = spark.createDataFrame([(v,) for v in ["b", "a", "a", " ", None, "NA", "c"]], "v string")
    assert [tuple(r) for r in top_values(df, "v", 2).collect()] == [(1, "<<NULL>>", 3), (2, "a", 2)]
    assert top_values(df, "nope").count() == 0


def test_current_state_merge_is_idempotent(spark, golden):
    acc = read_records(spark, golden, "accident_rows")
    batch = {tuple(r) for r in current_state(acc).collect()}
    s1 = acc.where(F.col("file_path").startswith("s1/"))
    s2 = acc.where(F.col("file_path").startswith("s2/"))
    empty_state = current_state(acc.limit(0))
    empty_files = acc.select("file_path").limit(0)
    cur, files = merge_snapshot(empty_state, empty_files, s1)
    cur, files = merge_snapshot(cur, files, s2)
    assert {tuple(r) for r in cur.collect()} == batch
    again, _ = merge_snapshot(cur, files, s2)
    assert {tuple(r) for r in again.collect()} == batch
    assert ("2", "s2/Acidentes_DadosAbertos_20230712.csv", 1, "20230712", 2) in batch


def test_late_reports_and_revisions(spark, golden):
    late = {r["reference_date"]: tuple(r) for r in records.late_reported_accidents(spark, golden).collect()}
    lag = (datetime.date(2023, 6, 13) - datetime.date(2023, 1, 1)).days
    assert late["20230613"] == ("20230613", 4, 0, lag)
    rev = [tuple(r) for r in records.snapshot_revisions(spark, golden).collect()]
    assert rev == [("2", 2, 2, 2, True)]


def test_profile_edge_cases(spark):
    nums = {"d": spark.createDataFrame([(v,) for v in ["1", "2", "3", "10"]], "x string")}
    s = P.descriptive_stats(spark, nums).first()
    assert (s["q25"], s["q50"], s["q75"]) == (1.75, 2.5, 4.75)
    one = P.descriptive_stats(spark, {"d": spark.createDataFrame([("4",)], "x string")}).first()
    assert one["count"] == 1 and one["std"] is None
    assert P.descriptive_stats(spark, {"d": spark.createDataFrame([("a",)], "x string")}).count() == 0
    rows32 = spark.createDataFrame([(None,)] + [("v",)] * 31, "x string")
    assert P.column_summary(spark, {"d": rows32}).first()["null_pct"] == 3.12
    empty = P.column_summary(spark, {"d": spark.createDataFrame([], "x string")}).first()
    assert (empty["rows"], empty["null_count"], empty["null_pct"]) == (0, 0, 0.0)
    dup = spark.createDataFrame([("a", None), ("a", None), ("a", "NA")], "x string, y string")
    assert P.duplicate_rows({"d": dup}).first()["duplicate_rows"] == 2
    nine = spark.createDataFrame([(str(i),) for i in range(9)] + [(None,)], "x string")
    eight = spark.createDataFrame([(str(i),) for i in range(8)] + [(None,), (None,)], "x string")
    assert P.inferred_type(P.column_summary(spark, {"d": nine})).first()["inferred_type"] == "probably_numeric"
    assert P.inferred_type(P.column_summary(spark, {"d": eight})).first()["inferred_type"] == "string_or_categorical"


def test_first_file_profile(spark):
    cols = ["num_acidente", "data_acidente", "chv_localidade", "fase_dia", "lim_velocidade", "tp_pista", "ind_guardrail",
            "ind_cantcentral", "ind_acostamento", "qtde_acidente", "qtde_acid_com_obitos", "qtde_envolvidos",
            "qtde_feridosilesos", "qtde_obitos"]
    df = spark.createDataFrame([r[2:] for r in ACCIDENTS[:4]], ", ".join(f"{c} string" for c in cols))
    ds = {"first": df}
    from roadstar.plans.profiling import overview

    ov = overview(P.column_summary(spark, ds), P.duplicate_rows(ds)).first()
    assert (ov["rows"], ov["columns"], ov["duplicate_rows"], ov["columns_with_nulls"], ov["max_null_pct"]) == (
        4, 14, 0, 2, 25.0)
    t = P.inferred_type(P.column_summary(spark, ds)).where("column_name = 'qtde_envolvidos'").first()
    assert t["inferred_type"] == "string_or_categorical" and t["numeric_ratio"] == 0.75
    st = P.descriptive_stats(spark, ds).where("column_name = 'qtde_envolvidos'").first()
    assert (st["count"], st["mean"], st["std"], st["q25"], st["q50"], st["q75"]) == (3, 2.0, 1.0, 1.5, 2.0, 2.5)


def test_unparsed_and_coerced_dates(spark, golden):
    got = {(r[0], r[1]): r[2] for r in records.unparsed_dates(spark, golden).collect()}
    assert got == {("accident_rows", "2023-02-30"): 1}
    parsed = {r[0]: r[1] for r in records.coerce_dates(spark, golden).collect()}
    assert parsed["2023-01-03"] == datetime.date(2023, 1, 3) and parsed["2023-02-30"] is None
