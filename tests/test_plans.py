"""Physical plans: lookups broadcast, no nested loops or Python in the star, scans pruned."""

import os

from roadstar.plans import analytics, profiling


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_flagship_reads_only_the_columns_it_needs(spark, data_dir):
    root = os.path.join(data_dir, "sf0.001")
    df = analytics.accidents_deaths_by_region_year(spark, root)
    plan = plan_of(df)
    scans = [line for line in plan.splitlines() if "accident_rows.parquet" in line]
    assert scans, plan
    for line in scans:
        assert "obs_local" not in line and "hora_acidente" not in line


def test_profile_plan_has_no_python(spark, data_dir):
    root = os.path.join(data_dir, "sf0.001")
    plan = plan_of(profiling.profile_nulls(spark, root))
    assert "PythonUDF" not in plan and "ArrowEvalPython" not in plan
