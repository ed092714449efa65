"""Values and files at the edges of what the jobs accept; all are made up for these tests."""

import os

import pytest
from pyspark.errors import AnalysisException

from roadstar.functions.numbers import to_integer
from roadstar.plans.publish import GoldStore
from roadstar.plans.silver import silver_victims

CATALOG = "file_path string, header array<string>, encoding string"


def test_only_whole_values_are_integers(spark):
    texts = {"1e-20": None, "2.0000000000000000001": None, "2.000": 2, "10e-1": 1, "1.5e1": 15, "0.0e-3": 0, "-12": -12, "1e3": 1000, "": None, "x": None, "1e-1": None}
    got = spark.createDataFrame([(t,) for t in texts], "t string").select("t", to_integer("t")).collect()
    assert dict(map(tuple, got)) == texts


def test_a_damaged_publication_log_is_no_empty_store(spark, scratch_dir, monkeypatch):
    store = GoldStore(spark, f"{scratch_dir}/gold")
    assert store.current() == (0, {})
    store.log_dir = "unknownscheme://log"
    with pytest.raises(Exception) as error:
        store.current()
    assert not isinstance(error.value, AnalysisException) or error.value.getCondition() != "PATH_NOT_FOUND"


def test_silver_is_written_by_snapshot(spark, data_dir):
    silver = silver_victims(spark, os.path.join(data_dir, "sf0.001"))
    assert silver.inputFiles() and all("/reference_date=" in f for f in silver.inputFiles())
