import os

import pandas as pd

from roadstar.functions.nulls import PROFILE_NULL_TOKENS
from roadstar.plans import profiling, records


def test_approximate_profiles_are_within_their_bounds(spark, data_dir):
    root = os.path.join(data_dir, "sf0.01")
    exact = {(r[0], r[1]): r[5] for r in profiling.profile_nulls(spark, root).collect()}
    approx = {(r[0], r[1]): r[2] for r in profiling.profile_distinct_approx(spark, root).collect()}
    assert set(exact) == set(approx)
    for k, n in exact.items():
        assert (approx[k] == 0) if n == 0 else abs(approx[k] - n) <= 0.05 * n, (k, n, approx[k])
    stats = {(r[0], r[1]): r for r in profiling.profile_stats(spark, root).collect()}
    for r in profiling.profile_quantiles_approx(spark, root).collect():
        s = stats[(r["dataset_name"], r["column_name"])]
        assert r["count"] == s["count"]
        for q in ("q25", "q50", "q75"):
            assert s["min"] <= r[q] <= s["max"]


def test_short_records_by_brute_force(spark, data_dir):
    root = os.path.join(data_dir, "sf0.001")
    headers = {r["file_path"]: list(r["header"])
               for r in spark.read.parquet(f"{root}/landing_files.parquet").collect()}
    expected = set()
    for table in ("accident_rows", "locality_rows", "victim_rows", "vehicle_rows"):
        df = pd.read_parquet(f"{root}/{table}.parquet")
        for rec in df.to_dict("records"):
            header = headers.get(rec["file_path"])
            if header is None:
                continue
            values = [rec.get(h) for h in header]
            missing = [i for i, v in enumerate(values) if v is None]
            if missing:
                expected.add((rec["file_path"], rec["record_no"], missing[0], len(header)))
    got = {tuple(r) for r in records.short_records(spark, root).collect()}
    assert got == expected


def test_value_counts_add_up(spark, data_dir):
    root = os.path.join(data_dir, "sf0.01")
    total = spark.read.parquet(f"{root}/victim_rows.parquet").count()
    assert sum(r["count"] for r in records.value_counts(spark, root).collect()) == total
    assert " " not in PROFILE_NULL_TOKENS[:-1]
