import os
import tempfile

import duckdb
import pytest

from roadstar.session import get_session


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="roadstar-tests-")
    s = get_session("local[*]", app_name="roadstar-tests", shuffle_partitions=8,
                    checkpoint_dir=os.path.join(scratch, "checkpoints"))
    s.sparkContext.setLogLevel("ERROR")
    yield s


@pytest.fixture(scope="session")
def data_dir():
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture
def scratch_dir():
    return tempfile.mkdtemp(prefix="roadstar-run-")


def duck(root: str, sql: str):
    con = duckdb.connect()
    for name in ("accident_rows", "locality_rows", "victim_rows", "vehicle_rows", "landing_files"):
        path = os.path.join(root, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM '{path}'")
    return con.execute(sql).fetchall()


def _norm(v):
    if isinstance(v, float):
        return round(v, 6)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x)) for k, x in v.items()))
    return v


def rows_of(records):
    out = [tuple(_norm(v) for v in r) for r in records]
    return sorted(out, key=lambda r: tuple((x is None, str(x)) for x in r))


def assert_same(df, root: str, sql: str):
    got = rows_of([tuple(r) for r in df.collect()])
    exp = rows_of(duck(root, sql))
    assert len(got) == len(exp), (len(got), len(exp))
    for g, e in zip(got, exp):
        assert g == e, (g, e)
