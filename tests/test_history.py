"""What was known when; all records are made up for these tests."""

import datetime
import os

import pytest

from conftest import assert_same
from golden import LOC_COLS, VEH_COLS, VIC_COLS, schema
from roadstar.plans import history
from roadstar.plans.model import ACCIDENT_COLUMNS

DATES = ("20230101", "20230215", "20230301", "20230405")


def records(spark, columns, rows):
    """Rows of (snapshot, record number, values by name); other columns are null."""
    return spark.createDataFrame([(f"s/X_{at}.csv", no, *(values.get(c) for c in columns)) for at, no, values in rows], schema(columns))


def localities(spark):
    sent = [("20230101", "12"), ("20230215", "12.0"), ("20230301", "13"), ("20230405", "12")]
    rows = [(at, 2, {"chv_localidade": "A", "uf": "SP", "municipio": f"m{float(n):g}", "qtde_habitantes": n}) for at, n in sent]
    return records(spark, LOC_COLS, [*rows, ("20230301", 1, {"chv_localidade": "A", "uf": "XX"}), ("20230215", 3, {"chv_localidade": "B"}), ("20230215", 4, {"uf": "SP"})])


def test_values_that_return_make_a_new_version(spark):
    got = [(r.localidade, r.version, r.valid_from, r.valid_to, r.qtde_habitantes) for r in history.locality_versions(localities(spark)).collect()]
    assert sorted(got) == [("A", 1, "20230101", "20230301", 12), ("A", 2, "20230301", "20230405", 13), ("A", 3, "20230405", None, 12), ("B", 1, "20230215", None, None)]


def accidents(spark):
    return records(spark, ACCIDENT_COLUMNS, [
        ("20230101", 1, {"num_acidente": "1", "data_acidente": "2023-01-05", "chv_localidade": "A", "qtde_obitos": "2", "km": "1"}),
        ("20230215", 1, {"num_acidente": " 1 ", "data_acidente": "05/01/2023", "chv_localidade": "A", "qtde_obitos": "2.0", "km": "2"}),
        ("20230301", 1, {"num_acidente": "1", "data_acidente": "2023-02-01", "chv_localidade": "A", "qtde_obitos": "x", "km": "2"}),
        ("20230301", 2, {"num_acidente": "2", "data_acidente": None, "chv_localidade": "Z"}), ("20230301", 3, {"num_acidente": None})])


def test_each_accident_has_one_case_file(spark):
    people = [("20230101", 1, {"num_acidente": "1", "tp_envolvido": "old"}), ("20230215", 2, {"num_acidente": "1", "tp_envolvido": "second"}),
              ("20230215", 1, {"num_acidente": "1", "tp_envolvido": "first"}), ("20230215", 3, {"num_acidente": "9", "tp_envolvido": "of no accident"})]
    cars = [("20230101", 1, {"num_acidente": "1", "tipo_veiculo": None}), ("20230101", 2, {"num_acidente": "1", "tipo_veiculo": "CAR"})]
    files = history.case_files(accidents(spark), localities(spark), records(spark, VIC_COLS, people), records(spark, VEH_COLS, cars))
    got = {r.num_acidente: r for r in files.collect()}
    assert set(got) == {"1", "2"}
    assert tuple(got["1"])[1:7] == ("20230301", datetime.date(2023, 2, 1), "A", "m13", "SP", None)
    assert [v.tp_envolvido for v in got["1"].victims] == ["first", "second"] and got["1"].vehicles == [None, "CAR"]
    assert tuple(got["2"])[1:] == ("20230301", None, "Z", None, None, None, [], [])


def test_other_ways_of_writing_are_no_change(spark):
    header = list(ACCIDENT_COLUMNS)
    catalog = spark.createDataFrame([(f"s/X_{at}.csv", header if at != "20230301" else [c for c in header if c != "qtde_obitos"]) for at in DATES], "file_path string, header array<string>")
    got = {tuple(r) for r in history.change_log(accidents(spark), catalog).collect()}
    assert got == {("1", "20230215", "km", "20230101", "1", "2"), ("1", "20230301", "data_acidente", "20230215", "2023-01-05", "2023-02-01")}


def test_figures_fall_when_accidents_move(spark):
    figures = history.figures_as_known(accidents(spark))
    assert {tuple(r) for r in figures.collect()} == {("20230101", 202301, 1, 1, 2), ("20230215", 202301, 1, 1, 2), ("20230301", 202302, 1, 0, 0), ("20230301", None, 1, 0, 0)}


def test_months_grow_as_earlier_ones_did(spark):
    known = [("20230131", 202301, 10), ("20230228", 202301, 15), ("20230228", 202302, 20), ("20230331", 202301, 15), ("20230331", 202302, 30), ("20230331", 202303, 8), ("20230331", None, 9)]
    got = {r.mes_ano: (r.age, r.known, r.expected) for r in history.expected_accidents(spark.createDataFrame(known, "reference_date string, mes_ano int, accidents bigint")).collect()}
    assert got == {202301: (2, 15, 15.0), 202302: (1, 30, 30.0), 202303: (0, 8, pytest.approx(12.0))}


@pytest.mark.parametrize("name", ["locality_history", "accident_change_log", "monthly_figures_as_known"])
def test_matches_reference_sql(spark, data_dir, name):
    root = os.path.join(data_dir, "sf0.001")
    assert_same(getattr(history, name)(spark, root), root, getattr(history, f"{name.upper()}_SQL"))
