import pytest
from pyspark.sql import functions as F

from golden import ACCIDENTS, S1, write_tables
from roadstar.operators.quality import NullKeyError
from roadstar.plans import publish
from roadstar.plans.star import Star, accident_first_seen, dim_time
from roadstar.sources.tables import read_records


def test_rebuild_reload_append_and_a_failed_rebuild(spark, tmp_path):
    root = write_tables(spark, str(tmp_path / "tables"))
    store = publish.GoldStore(spark, str(tmp_path / "gold"))
    summary = {r[0]: (r[1], r[2]) for r in publish.rebuild_all(store, Star.from_tables(spark, root)).collect()}
    assert summary == {"dim_tempo": (4, 4), "dim_localidade": (2, 2), "dim_condicao_via": (4, 4), "dim_vitima": (2, 2),
                       "dim_tipo_veiculo": (3, 3), "fato_acidente": (5, 5), "fato_vitima": (3, 3),
                       "fato_veiculo_acidente": (3, 3)}
    published = store.tables()
    counts = {r[0]: r[1] for r in publish.table_row_counts(store).collect()}
    assert counts["fato_acidente"] == 5
    preview = publish.table_preview(store).where(F.col("table_name") == "fato_acidente").collect()
    assert [r["pk"] for r in preview] == [1, 2, 3, 4, 5]

    reloaded = {r[0]: r[1] for r in publish.reload_facts(store, Star.from_tables(spark, root)).collect()}
    assert reloaded == {"fato_acidente": 5, "fato_vitima": 3, "fato_veiculo_acidente": 3}
    after = store.tables()
    assert after["dim_tempo"] == published["dim_tempo"] and after["fato_acidente"] != published["fato_acidente"]

    new = write_tables(spark, str(tmp_path / "new"))
    star_new = Star(read_records(spark, new, "accident_rows").where(F.col("file_path").startswith("s2/")),
                    read_records(spark, new, "locality_rows"),
                    read_records(spark, new, "victim_rows").limit(0), read_records(spark, new, "vehicle_rows").limit(0))
    rep = {r[0]: tuple(r)[1:] for r in publish.append_facts(store, star_new, accident_first_seen(read_records(spark, root, "accident_rows"))).collect()}
    assert rep["fato_acidente"] == (5, 1, 6, 6)
    keys = sorted(r[0] for r in store.read("fato_acidente").select("pk_fato_acidente").collect())
    assert keys == [1, 2, 3, 4, 5, 6]

    before_fail = store.tables()
    bad = write_tables(spark, str(tmp_path / "bad"), accidents=ACCIDENTS + [
        (S1, 5, "5", "2023-01-02", "XX99", "MANHA", "60", "SIMPLES", "SIM", "NAO", "NAO", "1", "0", "1", "1", "0")])
    with pytest.raises(NullKeyError):
        publish.rebuild_all(store, Star.from_tables(spark, bad))
    assert store.tables() == before_fail


def test_created_tables_are_typed_and_match_a_rebuild(spark, tmp_path):
    from pyspark.sql.types import _parse_datatype_string

    from roadstar.plans.model import GOLD_SCHEMAS

    store = publish.GoldStore(spark, str(tmp_path / "gold"))
    assert publish.create_tables(store)
    assert not publish.create_tables(store)
    assert {r[0]: r[1] for r in publish.table_row_counts(store).collect()} == {t: 0 for t in GOLD_SCHEMAS}
    root = write_tables(spark, str(tmp_path / "tables"))
    publish.rebuild_all(store, Star.from_tables(spark, root))
    for t, ddl in GOLD_SCHEMAS.items():
        got = [(f.name, f.dataType) for f in store.read(t).schema.fields]
        want = [(f.name, f.dataType) for f in _parse_datatype_string(ddl).fields]
        assert got == want, t


def test_created_tables_leave_filled_ones_alone(spark, tmp_path):
    store = publish.GoldStore(spark, str(tmp_path / "gold"))
    publish.create_tables(store)
    root = write_tables(spark, str(tmp_path / "tables"))
    publish.replace_table(store, "dim_tempo", dim_time(read_records(spark, root, "accident_rows")))
    files = store.tables()
    assert publish.create_tables(store) == [] and store.tables() == files
    assert {r[0]: r[1] for r in publish.table_row_counts(store).collect() if r[1]} == {"dim_tempo": 4}
    assert {t: total["rows"] for t, total in store.totals().items() if total["rows"]} == {"dim_tempo": 4}
    with pytest.raises(publish.PublishError):
        publish.replace_table(store, "dim_tempo", store.read("dim_tempo").withColumn("pk_tempo", F.lit(1)))
    declared = {(r.table_name, r.column_name): tuple(r)[1:2] + tuple(r)[3:] for r in publish.declared_columns(spark).collect()}
    assert declared["dim_tempo", "dia_semana"] == (6, "string", 20)
    assert declared["dim_localidade", "uf"] == (6, "string", 2) and declared["fato_vitima", "flag_obito"] == (6, "boolean", None)
