import random

from pyspark.sql import functions as F

from roadstar.operators.keys import dense_key, running_key
from roadstar.operators.ordered import first_in_order
from roadstar.functions.paths import path_segments


def test_running_key_matches_a_full_sort(spark):
    rng = random.Random(7)
    files = ["a/b.csv", "a-x/b.csv", "a/b/c.csv", "z.csv", "a/a.csv"]
    data = []
    for f in files:
        for pos in range(1, rng.randint(1, 40)):
            for copy in range(rng.choice([1, 1, 1, 2])):
                data.append((f, pos, rng.choice([None, 1, 2, 3])))
    df = spark.createDataFrame(data, "file_path string, record_no bigint, loc int")
    expected = sorted(data, key=lambda r: (r[0].split("/"), r[1], (r[2] is None, r[2] or 0)))
    for parts, chunk in ((1, 3), (7, 5), (3, 1 << 20)):
        keyed = running_key(df.repartition(parts), "k", tiebreak=["loc"], chunk_rows=chunk, start=10)
        got = [(r["file_path"], r["record_no"], r["loc"]) for r in keyed.orderBy("k").collect()]
        keys = [r["k"] for r in keyed.orderBy("k").collect()]
        assert keys == list(range(10, 10 + len(data)))
        assert got == expected


def test_dense_key_orders_nulls_last_by_code_point(spark):
    df = spark.createDataFrame([("b",), (None,), ("B",), ("a",), ("á",)], "v string")
    got = [(r["pk"], r["v"]) for r in dense_key(df, ["v"], "pk").orderBy("pk").collect()]
    assert got == [(1, "B"), (2, "a"), (3, "b"), (4, "á"), (5, None)]


def test_first_in_order_handles_a_hot_group(spark):
    rows = [("hot", f"f{i % 3}/x.csv", i) for i in range(1, 3000)] + [("cold", "f9/x.csv", 5), (None, "f0/x.csv", 2)]
    df = spark.createDataFrame(rows, "id string, file_path string, record_no bigint").repartition(8)
    out = first_in_order(df, ["id"], [path_segments("file_path"), F.col("record_no")], ["file_path", "record_no"],
                         extra=[F.count(F.lit(1)).alias("n")])
    got = {r["id"]: (r["file_path"], r["record_no"], r["n"]) for r in out.collect()}
    assert got == {"hot": ("f0/x.csv", 3, 2999), "cold": ("f9/x.csv", 5, 1), None: ("f0/x.csv", 2, 1)}


def test_lookup_gives_the_same_rows_broadcast_or_shuffled(spark):
    from roadstar.operators.lookup import lookup

    facts = spark.createDataFrame([("a", 1), ("a", 2), (None, 3), ("b", 4), ("z", 5)] + [("a", i) for i in range(6, 300)],
                                  "k string, v int")
    dim = spark.createDataFrame([(1, "a"), (2, None), (3, "b"), (4, "b")], "pk int, k string")
    small = lookup(facts, dim, [("k", "k")], ["pk"], table_rows=4)
    big = lookup(facts, dim, [("k", "k")], ["pk"], table_rows=4, max_broadcast_rows=0)
    assert sorted(map(tuple, small.collect()), key=str) == sorted(map(tuple, big.collect()), key=str)
    got = {(r["v"], r["pk"]) for r in small.where("v <= 5").collect()}
    assert got == {(1, 1), (2, 1), (3, 2), (4, 3), (4, 4), (5, None)}


def test_running_key_with_precomputed_counts(spark):
    from roadstar.operators.keys import chunk_counts

    data = [("f/a.csv", p) for p in range(1, 50)] + [("e/b.csv", p) for p in range(1, 20)]
    df = spark.createDataFrame(data, "file_path string, record_no bigint")
    counts = chunk_counts(df, chunk_rows=7)
    a = [tuple(r) for r in running_key(df, "k", chunk_rows=7, counts=counts).orderBy("k").collect()]
    b = [tuple(r) for r in running_key(df, "k", chunk_rows=7).orderBy("k").collect()]
    assert a == b and [r[0] for r in a] == list(range(1, len(data) + 1))
    assert a[0][1:] == ("e/b.csv", 1)


def test_ranged_dense_key_equals_the_single_window(spark):
    from roadstar.operators.keys import dense_key_ranged

    rng = random.Random(3)
    rows = {(rng.choice(["a", "b", None, "á", "B"]), rng.choice([None, "x", "y", "10", "9"]), rng.randint(0, 40))
            for _ in range(600)}
    df = spark.createDataFrame(sorted(rows, key=str), "p string, q string, r int").repartition(5)
    one = {tuple(r) for r in dense_key(df, ["p", "q", "r"], "pk").collect()}
    ranged = {tuple(r) for r in dense_key_ranged(df, ["p", "q", "r"], "pk", partitions=7).collect()}
    assert one == ranged
    assert sorted(r[0] for r in ranged) == list(range(1, len(rows) + 1))


def test_large_lookup_tables_are_never_broadcast(spark, scratch_dir):
    """A stored attribute table is tiny as a file, so Spark would broadcast it unless told otherwise."""
    from roadstar.operators.lookup import join_null_safe, lookup

    spark.range(50).selectExpr("cast(id % 7 as string) AS k", "id AS pk").write.parquet(f"{scratch_dir}/dim")
    dim, facts = spark.read.parquet(f"{scratch_dir}/dim"), spark.createDataFrame([("1",), (None,)], "k string")
    for joined in (lookup(facts, dim, [("k", "k")], ["pk"], table_rows=1_000_000), lookup(facts, dim, [("k", "k")], ["pk"], salts=1),
                   join_null_safe(facts, dim.select(dim["k"].alias("other")).distinct(), ("k", "other"))):
        joined.collect()
        assert "Broadcast" not in joined._jdf.queryExecution().executedPlan().toString()


def test_linked_records_are_compared_without_a_broadcast(spark):
    from roadstar.plans.linkage import IDENTIFYING, linked_records

    rows = [(str(i), *(f"{c}{i % 40}" for c in IDENTIFYING), str(i % 3)) for i in range(80)]
    pairs = linked_records(spark.createDataFrame(rows, ["id", *IDENTIFYING, "lane"]), "id")
    pairs.collect()
    assert "Broadcast" not in pairs._jdf.queryExecution().executedPlan().toString()


def test_records_that_share_only_common_values_are_not_linked(spark):
    """Made-up records: in a large city, many agree on the day and the place, and none tells the kilometre."""
    from roadstar.plans.linkage import IDENTIFYING, linked_records

    city = [(f"c{i}", f"day{i % 20}", f"{i // 20}:00", "city", None, "dry") for i in range(400)]
    villages = [(f"v{i}", f"day{i}", f"{i}:30", f"village{i}", str(i), "dry") for i in range(100)]
    twice = [("x7", "day7", "7:30", "village7", "8", "dry")]
    pairs = linked_records(spark.createDataFrame(city + villages + twice, ["id", *IDENTIFYING, "weather"]), "id")
    assert [tuple(r) for r in pairs.collect()] == [("v7", "x7")]


def test_joins_on_ids_use_more_tasks_for_more_rows(spark, monkeypatch):
    from roadstar.operators import lookup

    monkeypatch.setattr(lookup, "TASK_ROWS", 10)
    rows = spark.range(200).selectExpr("if(id % 4 = 0, null, cast(id as string)) AS k", "id AS v")
    ids = spark.createDataFrame([(None,), ("",), ("1",), ("2",)], "other string")
    missing = lookup.join_null_safe(rows, ids, ("k", "other"), "left_anti")
    assert sorted(r["v"] for r in missing.collect()) == [v for v in range(200) if v % 4 and v not in (1, 2)]
    assert missing.rdd.getNumPartitions() == 20


def test_lookup_tables_of_many_texts_are_merged(spark):
    from roadstar.operators.lookup import lookup

    columns = [f"c{i}" for i in range(7)]
    facts, dim = spark.createDataFrame([("a",) * 7], columns), spark.createDataFrame([(*"aaaaaaa", 1)], [*columns, "pk"])
    wide = lookup(facts, dim, [(c, c) for c in columns], ["pk"], table_rows=400_000)
    assert [r["pk"] for r in wide.collect()] == [1]
    assert "Broadcast" not in wide._jdf.queryExecution().executedPlan().toString()
