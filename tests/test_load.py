"""The whole way from CSV files to gold tables, on the made-up records of ``golden``."""

import os

import pytest

import golden
from roadstar.operators.quality import NullKeyError
from roadstar.plans.load import landing_to_gold
from roadstar.plans.model import GOLD_SCHEMAS
from roadstar.plans.publish import GoldStore, rebuild_all
from roadstar.plans.star import Star


def land(spark, root, more=()):
    """Write the golden records, and ``more`` accidents, as landed files; returns their catalog."""
    files = {"s3/Vitimas_DadosAbertos_20230814.csv": (golden.VIC_COLS, []), "s3/notas.csv": (["nota"], [])}
    for rows, columns in ((golden.ACCIDENTS + list(more), golden.ACC_COLS), (golden.LOCALITIES, golden.LOC_COLS),
                          (golden.VICTIMS, golden.VIC_COLS), (golden.VEHICLES, golden.VEH_COLS)):
        for path, _, *values in rows:
            files.setdefault(path, (columns, []))[1].append(values)
    for path, (header, rows) in files.items():
        os.makedirs(os.path.dirname(f"{root}/{path}"), exist_ok=True)
        with open(f"{root}/{path}", "w", encoding="utf-8") as f:
            f.writelines(";".join(row) + "\n" for row in [header, *rows])
    return spark.createDataFrame([(path, header, "UTF-8") for path, (header, _) in files.items()], "file_path string, header array<string>, encoding string")


def test_files_become_the_same_star_as_their_records(spark, scratch_dir):
    catalog = land(spark, f"{scratch_dir}/land")
    got = {tuple(r) for r in landing_to_gold(spark, f"{scratch_dir}/land", catalog, f"{scratch_dir}/silver", f"{scratch_dir}/gold").collect()}
    assert got == {(golden.S1, 4, "fato_acidente", 4, 1, 4), (golden.S2, 1, "fato_acidente", 1, 5, 5), (golden.L1, 3, None, 0, None, None),
                   (golden.V1, 3, "fato_vitima", 3, 1, 3), (golden.T1, 3, "fato_veiculo_acidente", 3, 1, 3),
                   ("s3/Vitimas_DadosAbertos_20230814.csv", 0, "fato_vitima", 0, None, None), ("s3/notas.csv", 0, None, 0, None, None)}
    store, plain = GoldStore(spark, f"{scratch_dir}/gold"), GoldStore(spark, f"{scratch_dir}/plain")
    rebuild_all(plain, Star.from_tables(spark, golden.write_tables(spark, f"{scratch_dir}/tables")))
    for table in GOLD_SCHEMAS:
        assert {tuple(r) for r in store.read(table).collect()} == {tuple(r) for r in plain.read(table).collect()}, table

    published = store.tables()
    unknown = (golden.S1, 5, "5", "2023-01-02", "XX99", *golden.ACCIDENTS[0][5:])
    catalog = land(spark, f"{scratch_dir}/bad", [unknown])
    with pytest.raises(NullKeyError):
        landing_to_gold(spark, f"{scratch_dir}/bad", catalog, f"{scratch_dir}/silver", f"{scratch_dir}/gold")
    assert store.tables() == published
