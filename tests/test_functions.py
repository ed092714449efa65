import datetime

from pyspark.sql import functions as F

from roadstar.functions import (
    domain_name, file_name, file_stem, is_missing, is_number, null_if_token, parent_folder,
    parse_date_text, reference_date, to_double, to_integer,
)


def one_col(spark, values, expr):
    df = spark.createDataFrame([(v,) for v in values], "v string")
    return [r[0] for r in df.select(expr(F.col("v"))).collect()]


def test_integer_text(spark):
    vals = ["2", " 2 ", "2.0", "1e3", "1e0", "+4", "-3", "007", "1,5", "2.5", "nan", "inf", "1d", "-", "x", "NA", "",
            None, "99999999999999999999", "2147483648", "\t5\n"]
    assert one_col(spark, vals, lambda c: to_integer(c, 64)) == [
        2, 2, 2, 1000, 1, 4, -3, 7, None, None, None, None, None, None, None, None, None, None, None, 2147483648, 5]
    assert one_col(spark, ["2147483647", "2147483648", "-2147483648"], lambda c: to_integer(c, 32)) == [
        2147483647, None, -2147483648]


def test_number_text(spark):
    assert one_col(spark, ["1.5", " -2e1 ", "nan", "inf", "1,5", "1d", None, "."], is_number) == [
        True, True, False, False, False, False, False, False]
    assert one_col(spark, ["1.5", "x"], to_double) == [1.5, None]


def test_date_text(spark):
    vals = ["2023-01-05", " 2023-01-05 ", "2023-01-05 00:00:00", "05/01/2023", "2023-02-30", "2022-13-01",
            "0000-00-00", "invalid", "NA", "", None, "2023-1-5", "20230105"]
    d = datetime.date(2023, 1, 5)
    assert one_col(spark, vals, parse_date_text) == [d, d, d, d] + [None] * 9


def test_null_tokens(spark):
    vals = ["", "NA", "null", "NULL", "None", "n/a", "x", " ", "na", None]
    assert one_col(spark, vals, null_if_token) == [None] * 5 + [None, "x", " ", "na", None]
    assert one_col(spark, vals, is_missing) == [True] * 6 + [False, True, False, True]


def test_paths(spark):
    vals = ["remessa_000/202301/Acidentes_DadosAbertos_20230116.csv", "referencia/notas.csv", "a_b_20230613.csv",
            "plain.csv", "x/LEIAME.txt"]
    df = spark.createDataFrame([(v,) for v in vals], "p string")
    rows = df.select(file_name("p"), parent_folder("p"), file_stem("p"), domain_name("p"), reference_date("p")).collect()
    assert [tuple(r) for r in rows] == [
        ("Acidentes_DadosAbertos_20230116.csv", "202301", "Acidentes_DadosAbertos_20230116", "Acidentes_DadosAbertos",
         "20230116"),
        ("notas.csv", "referencia", "notas", "", "notas"),
        ("a_b_20230613.csv", "", "a_b_20230613", "a_b", "20230613"),
        ("plain.csv", "", "plain", "", "plain"),
        ("LEIAME.txt", "x", "LEIAME", "", "LEIAME"),
    ]
