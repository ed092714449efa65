import os

import pytest
from pyspark.sql import functions as F

HEAD = ["num_acidente", "data_acidente", "obs_local"]


def write(root, path, text, encoding="utf-8", bom=False):
    full = os.path.join(root, path)
    os.makedirs(os.path.dirname(full), exist_ok=True)
    with open(full, "wb") as f:
        if bom:
            f.write(b"\xef\xbb\xbf")
        f.write(text.encode(encoding))


@pytest.fixture
def landing(spark, tmp_path):
    """Made-up landed files: quoting, a quoted newline, drifted headers, Latin-1, a BOM, an empty file."""
    root = str(tmp_path / "landing")
    write(root, "r1/a/Acidentes_DadosAbertos_20230101.csv",
          'num_acidente;data_acidente;obs_local\n007;2023-01-01;"x""y;z"\n8;2023-01-02;"linha 1\nlinha 2"\n9; 2023-01-03 ;\n10;NA\n',
          bom=True)
    write(root, "r1/b/Acidentes_DadosAbertos_20230201.csv",
          "data_acidente;num_acidente\n2023-02-01;11\n", encoding="latin-1")
    write(root, "r1/Vitimas_DadosAbertos_20230101.csv", "num_acidente;genero\n7;MASCULINO \n8;Não informado\n",
          encoding="latin-1")
    write(root, "r1/notas.csv", "observacao\n")
    write(root, "r1/LEIAME.txt", "texto\n")
    rows = [
        ("r1/a/Acidentes_DadosAbertos_20230101.csv", HEAD, "UTF-8", True),
        ("r1/b/Acidentes_DadosAbertos_20230201.csv", ["data_acidente", "num_acidente"], "ISO-8859-1", False),
        ("r1/Vitimas_DadosAbertos_20230101.csv", ["num_acidente", "genero"], "ISO-8859-1", False),
        ("r1/notas.csv", ["observacao"], "UTF-8", False),
        ("r1/LEIAME.txt", ["texto"], "UTF-8", False),
    ]
    catalog = spark.createDataFrame(rows, "file_path string, header array<string>, encoding string, has_bom boolean")
    return root, catalog


def test_profile_of_each_landed_file(spark, landing):
    from roadstar.plans.profiling import profile_files

    root, catalog = landing
    got = {(r[0].split("/")[-1][:9], r[1]): tuple(r)[2:] for r in profile_files(spark, root, catalog).collect() if "20230201" not in r[0]}
    text, number = "string_or_categorical", "probably_numeric"
    assert got == {
        ("Acidentes", 1): ("num_acidente", 0, 4, 0.0, 4, number), ("Acidentes", 2): ("data_acidente", 1, 3, 25.0, 3, text),
        ("Acidentes", 3): ("obs_local", 2, 2, 50.0, 2, text),
        ("Vitimas_D", 1): ("num_acidente", 0, 2, 0.0, 2, number), ("Vitimas_D", 2): ("genero", 0, 2, 0.0, 2, text),
        ("notas.csv", 1): ("observacao", 0, 0, 0.0, 0, text)}
    misread = profile_files(spark, root, catalog.where("file_path like '%Vitimas%'").withColumn("header", F.array(F.lit("line"))), sep="|", encoding="ISO-8859-1")
    assert [tuple(r)[1:7] for r in misread.collect()] == [(1, "line", 0, 2, 0.0, 2)]


def test_profile_straight_from_landed_files(spark, landing):
    from roadstar.plans.profiling import profile_landed

    root, catalog = landing
    rows = {(r[0], r[1]): tuple(r)[2:] for r in profile_landed(spark, root, catalog).collect()}
    assert rows[("Acidentes_DadosAbertos", "obs_local")] == (5, 3, 2, "string_or_categorical")
    assert rows[("Acidentes_DadosAbertos", "num_acidente")][3] == "probably_numeric"
    assert rows[("Vitimas_DadosAbertos", "genero")] == (2, 0, 2, "string_or_categorical")
    first = {(r[0], r[1]): r[2] for r in profile_landed(spark, root, catalog, sample_rows=2).collect()}
    assert first[("Acidentes_DadosAbertos", "num_acidente")] == 2
