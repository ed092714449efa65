import datetime

import pytest

from golden import ACCIDENTS, LOCALITIES, S1, write_tables
from roadstar.plans import analytics, checks
from roadstar.plans.star import Star


@pytest.fixture(scope="module")
def golden(spark, tmp_path_factory):
    return write_tables(spark, str(tmp_path_factory.mktemp("golden")))


def rows(df, *cols):
    return sorted(tuple(r) for r in df.select(*cols).collect()) if cols else sorted(tuple(r) for r in df.collect())


def test_flagship(spark, golden):
    got = {tuple(r) for r in analytics.accidents_deaths_by_region_year(spark, golden).collect()}
    assert got == {("SUDESTE", 2023, 4, 2), ("SUDESTE", None, 1, 0)}


def test_column_type_violations(spark, tmp_path):
    loc = LOCALITIES + [(LOCALITIES[0][0], 4, "SP02", "2023", "1", "SUDESTE", "SPX", "1", "X", "SIM", "1", "1", "1")]
    acc = ACCIDENTS + [(S1, 5, "5", "2023-01-02", "SP01", "MANHA", "60", "SIMPLES", "SIM", "NAO", "NAO", "1", "0", "1",
                        "1", "1.5")]
    root = write_tables(spark, str(tmp_path), accidents=acc, localities=loc)
    rep = {(r[0], r[1]): (r[2], r[3]) for r in checks.check_column_types(spark, root).collect()}
    assert rep[("locality_rows", "uf")] == (0, 1)
    # accident 4 carries 'x' in qtde_envolvidos; 'NA' is a null token
    assert rep[("accident_rows", "qtde_obitos")] == (1, 0)
    assert rep[("accident_rows", "qtde_envolvidos")] == (1, 0)
    assert rep[("accident_rows", "qtde_feridosilesos")] == (0, 0)


def test_star_reuses_given_dimensions(spark, golden):
    star = Star.from_tables(spark, golden)
    first = star.dim_tempo
    assert star.dim_tempo is first and first.rows == 4


def test_ranged_dimension_numbering_builds_the_same_star(spark, golden):
    plain = Star.from_tables(spark, golden)
    ranged = Star(plain.accidents, plain.localities, plain.victims, plain.vehicles, dimension_partitions=3)
    for t in ("dim_tempo", "dim_localidade", "dim_condicao_via", "dim_vitima", "dim_tipo_veiculo"):
        assert {tuple(r) for r in plain.dimension(t).df.collect()} == {tuple(r) for r in ranged.dimension(t).df.collect()}
    assert ({tuple(r) for r in plain.fact("fato_acidente").collect()}
            == {tuple(r) for r in ranged.fact("fato_acidente").collect()})
