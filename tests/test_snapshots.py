"""Snapshots that arrive, change or are taken back; all records are made up for these tests."""

import csv
import glob
import os

import pytest

import golden
from roadstar.operators.quality import NullKeyError, missing_foreign_keys, primary_key_report
from roadstar.plans import current, dependencies, linkage, profiling, publish, refresh, summaries
from roadstar.plans.records import current_state
from roadstar.plans.silver import silver_frame, write_silver
from roadstar.plans.star import Star, accident_first_seen
from roadstar.sources.tables import RECORD_TABLES, read_records, read_table

NEW = "s2/Acidentes_DadosAbertos_20230814.csv"


def test_new_members_get_new_keys_and_old_ones_keep_theirs(spark, scratch_dir):
    root, store = golden.write_tables(spark, f"{scratch_dir}/a"), publish.GoldStore(spark, f"{scratch_dir}/gold")
    publish.rebuild_all(store, Star.from_tables(spark, root))
    before = {t: {tuple(r) for r in store.read(t).collect()} for t in ("dim_tempo", "dim_localidade", "fato_acidente")}
    accident = (NEW, 1, "9", "2022-05-05", "MG01", *golden.ACCIDENTS[0][5:])
    place = ("s2/Localidade_DadosAbertos_20230814.csv", 1, "MG01", *golden.LOCALITIES[0][3:])
    more = Star.from_tables(spark, golden.write_tables(spark, f"{scratch_dir}/b", [accident], [place]))
    more = Star(more.accidents, more.localities, more.victims.limit(0), more.vehicles.limit(0))
    lost = Star(more.accidents, more.localities.limit(0), more.victims, more.vehicles)
    with pytest.raises(NullKeyError):
        publish.append_snapshot(store, lost, accident_first_seen(more.accidents))
    assert {tuple(r) for r in store.read("dim_tempo").collect()} == before["dim_tempo"]
    got = {r[0]: tuple(r)[1:] for r in publish.append_snapshot(store, more, accident_first_seen(more.accidents)).collect()}
    assert got["dim_tempo"] == (4, 1, 5, 5) and got["dim_localidade"] == (2, 1, 3, 3) and got["dim_condicao_via"] == (4, 0, None, None) and got["fato_acidente"] == (5, 1, 6, 6)
    for table, rows in before.items():
        added = {tuple(r) for r in store.read(table).collect()} - rows
        assert len(added) == 1, table
    fact = store.read("fato_acidente").where("pk_fato_acidente = 6").first()
    assert (fact.pk_tempo, fact.pk_localidade) == (5, 3)


def test_records_are_published_or_quarantined(spark, scratch_dir):
    first, values = golden.ACCIDENTS[0], list(golden.ACCIDENTS[0])
    values[1], values[11], values[13] = 5, "1.5", "99999999999"
    unplaced = (golden.S1, 6, "6", "2023-01-02", "XX99", *first[5:])
    root = golden.write_tables(spark, f"{scratch_dir}/t", [*golden.ACCIDENTS, tuple(values), unplaced])
    store = publish.GoldStore(spark, f"{scratch_dir}/gold")
    got = {tuple(r)[:3]: r.reasons for r in publish.load_with_quarantine(store, Star.from_tables(spark, root)).collect()}
    assert got == {("accident_rows", golden.S1, 5): ["qtde_acidente", "qtde_envolvidos"], ("accident_rows", golden.S1, 6): ["pk_localidade"]}
    assert sorted(r[0] for r in store.read("fato_acidente").select("pk_fato_acidente").collect()) == [1, 2, 3, 4, 5]


def test_broken_keys_are_reported(spark):
    fact = spark.createDataFrame([(1, 1), (1, 2), (None, 7), (3, None)], "pk int, fk int")
    assert tuple(primary_key_report(fact, "t", "pk").first()) == ("t", 4, 1, 1)
    dim = spark.createDataFrame([(1,), (2,)], "id int")
    for rows in (None, 3):  # joined with a shuffle, and broadcast
        keys = [("fk", dim, "id", rows), ("pk", dim, "id", rows)]
        assert {(r.column_name, r.missing) for r in missing_foreign_keys(fact, "t", keys).collect()} == {("fk", 1), ("pk", 1)}


def land(root, files):
    for path, text in files.items():
        os.makedirs(os.path.dirname(f"{root}/{path}"), exist_ok=True)
        with open(f"{root}/{path}", "w", encoding="utf-8") as f:
            f.write(text)


def test_only_changed_files_are_read_again(spark, scratch_dir):
    root, silver = f"{scratch_dir}/land", f"{scratch_dir}/silver"
    catalog = spark.createDataFrame([(f"d/D_{i}.csv", ["a"], "UTF-8") for i in range(4)], "file_path string, header array<string>, encoding string")
    land(root, {f"d/D_{i}.csv": f"a\n{i}\n{i}\n" for i in range(4)})
    refresh.refresh_silver(spark, root, catalog.where("file_path != 'd/D_3.csv'"), silver)
    written = set(glob.glob(f"{silver}/**/*.parquet", recursive=True))
    land(root, {"d/D_0.csv": "a\n0\n0\n", "d/D_1.csv": "a\n"})
    rest = catalog.where("file_path != 'd/D_2.csv'")
    got = {tuple(r) for r in refresh.refresh_silver(spark, root, rest, silver).collect()}
    assert got == {("d/D_0.csv", "unchanged", 2, 2), ("d/D_1.csv", "changed", 2, 0), ("d/D_2.csv", "removed", 2, 0), ("d/D_3.csv", "new", 0, 2)}
    assert sorted(r.a for r in refresh.current_silver(spark, silver, "D", ("a",)).collect()) == ["0", "0", "3", "3"]
    after = set(glob.glob(f"{silver}/**/*.parquet", recursive=True))
    assert written < after
    assert {r.status for r in refresh.refresh_silver(spark, root, rest, silver).collect()} == {"unchanged"}
    assert set(glob.glob(f"{silver}/**/*.parquet", recursive=True)) == after


def test_a_withdrawn_snapshot_leaves_the_records_before_it(spark, scratch_dir):
    root, silver = golden.write_tables(spark, f"{scratch_dir}/t", [*golden.ACCIDENTS, (golden.S2, 2, "8", *golden.ACCIDENTS[0][3:])]), f"{scratch_dir}/silver"
    for name in RECORD_TABLES:
        write_silver(silver_frame(read_table(spark, root, name), current.DOMAIN_COLUMNS[name]), f"{silver}/{current.DOMAIN_PREFIX[name]}")
    table, records = current.CurrentTable(spark, f"{scratch_dir}/current", parts=64), read_records(spark, root, "accident_rows")
    table.create()
    table.merge(records.where(f"file_path = '{golden.S1}'"))
    files = set(glob.glob(f"{table.folder}/*/*.parquet"))
    table.merge(records.where(f"file_path = '{golden.S2}'"))
    assert len(files & set(glob.glob(f"{table.folder}/*/*.parquet"))) >= len(files) - 2  # the parts of two ids are new
    assert {tuple(r)[:5] for r in table.read().collect()} == {tuple(r) for r in current_state(records).collect()}
    assert {tuple(r) for r in current.withdraw_snapshot(table, silver, "20230712").collect()} == {("2", "restored", golden.S1, 2, "20230613"), ("8", "removed", None, None, None)}
    assert {tuple(r)[:5] for r in table.read().collect()} == {tuple(r) for r in current_state(records.where(f"file_path = '{golden.S1}'")).collect()}
    assert current.withdraw_snapshot(table, silver, "20230712").count() == 0


def test_summaries_add_up(spark, scratch_dir):
    rows = [(f"s/X_{day}.csv", i, str(i % 700 + 100 * day), "NA") for day in (1, 2, 3) for i in range(1000)]
    data = {"x": spark.createDataFrame(rows, "file_path string, record_no bigint, a string, b string")}
    summaries.add_snapshots({"x": data["x"].where("file_path < 's/X_3'")}, scratch_dir + "/s")
    summaries.add_snapshots(data, scratch_dir + "/s")
    stored = summaries.stored_summaries(spark, scratch_dir + "/s")
    assert stored.count() == 6
    got = {(r.column_name, r.reference_date): r for r in summaries.profile_so_far(stored).collect()}
    for day in (1, 2, 3):
        texts, r = [int(t) for path, _, t, _ in rows if path <= f"s/X_{day}.csv"], got["a", str(day)]
        assert (r.records, r.non_missing, r.numbers) == (1000 * day,) * 3 and abs(r.approx_distinct / len(set(texts)) - 1) < 0.05
        assert abs(sum(t < r.approx_median for t in texts) / len(texts) - 0.5) < 0.02
        assert tuple(got["b", str(day)])[3:] == (1000 * day, 0, 0.0, 0, None)


def test_duplicates_with_wrong_details_are_linked(spark):
    rows = [(f"{i:03}", f"2023-01-{i % 28 + 1:02}", f"{i % 24:02}:{i % 60:02}", f"L{i % 40}", str(i), "dry" if i % 3 else "wet") for i in range(300)]
    wrong = [(f"R{r[0]}", *r[1:n], "other", *r[n + 1:]) for n, r in zip((1, 2, 3, 4, 5), rows[::60])]
    table = spark.createDataFrame(rows + wrong, "id string, data_acidente string, hora_acidente string, chv_localidade string, km string, weather string")
    assert {tuple(r) for r in linkage.linked_records(table, "id").collect()} == {(r[0], f"R{r[0]}") for r in rows[::60]}


def test_minimal_keys_and_dependencies(spark):
    table = spark.createDataFrame([("1", "x", None, "c"), ("2", "x", None, "c"), ("3", None, "y", "c"), ("3", None, "y", "c")], "a string, b string, d string, e string")
    got = {("".join(sorted(s)), c) for s, c in dependencies.minimal_dependencies(table)}
    assert got == {("", "e"), ("a", None), ("a", "b"), ("a", "d"), ("b", "d"), ("d", "b")}


def test_reports_hold_the_profile(spark, scratch_dir):
    root = golden.write_tables(spark, f"{scratch_dir}/t")
    profile = {(r.dataset_name, r.column_name): r for r in profiling.profile_datasets(spark, root, f"{scratch_dir}/reports").collect()}
    (path,) = glob.glob(f"{scratch_dir}/reports/acidentes_nulls/*.csv")
    with open(path, encoding="utf-8", newline="") as f:
        lines = list(csv.DictReader(f))
    assert len(lines) == len(golden.ACC_COLS) and lines[0]["column_name"] in ("lim_velocidade", "qtde_feridosilesos")
    assert all(int(line["null_count"]) == profile["acidentes", line["column_name"]].null_count for line in lines)
    assert len(glob.glob(f"{scratch_dir}/reports/*/*.csv")) == 13
