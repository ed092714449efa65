"""Profiling jobs over the four landed domains.

Datasets are ``acidentes``, ``localidade``, ``tipoveiculo`` and ``vitimas``;
their columns are the record tables' data columns. A value is missing when
it is null, a single space or a null token. One value table per run feeds
all summaries (see ``roadstar.operators.profile``); only the small
per-column summaries are ever written or returned.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadstar.functions.nulls import PROFILE_NULL_TOKENS
from roadstar.functions.paths import path_segments
from roadstar.operators import profile as P
from roadstar.operators.materialize import materialize
from roadstar.operators.staging import output_folder, staged
from roadstar.plans import sqlparts as q
from roadstar.plans.landing import csv_files
from roadstar.sources.csv import scan_cells
from roadstar.sources.tables import DATASETS, data_columns, read_table


def read_datasets(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    """The four domains as profiled datasets: data columns only."""
    out = {}
    for name, table in DATASETS.items():
        t = read_table(spark, root, table)
        out[name] = t.select(*data_columns(t))
    return out


def _summary(spark: SparkSession, root: str) -> DataFrame:
    return P.column_summary(spark, read_datasets(spark, root))


def profile_nulls(spark: SparkSession, root: str) -> DataFrame:
    """Null summary per column of each domain: counts, percentage and distinct values."""
    s = _summary(spark, root)
    return s.select("dataset_name", "column_name", "null_count", "non_null_count", "null_pct", "distinct_count")


def profile_types(spark: SparkSession, root: str) -> DataFrame:
    """Likely type of each column from the share of values that parse as numbers or dates."""
    s = P.inferred_type(_summary(spark, root))
    return s.select("dataset_name", "column_name", F.lit("string").alias("stored_type"), "numeric_ratio",
                    "datetime_ratio", "inferred_type")


def profile_stats(spark: SparkSession, root: str) -> DataFrame:
    """Descriptive statistics of every column after coercing values to numbers."""
    s = P.descriptive_stats(spark, read_datasets(spark, root))
    return s.drop("position")


def profile_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Rows, columns and surplus duplicate rows of each domain."""
    return P.duplicate_rows(read_datasets(spark, root)).select("dataset_name", "rows", "columns", "duplicate_rows")


def overview(summary: DataFrame, duplicates: DataFrame) -> DataFrame:
    per = summary.groupBy("dataset_name").agg(
        F.count_if(F.col("null_count") > 0).cast("int").alias("columns_with_nulls"),
        F.max(F.when(F.col("rows") > 0, F.bround(F.col("null_count") / F.col("rows") * 100, 2)).otherwise(0.0))
        .alias("max_null_pct"))
    return duplicates.join(per, "dataset_name", "left").select(
        "dataset_name", "rows", "columns", "duplicate_rows",
        F.coalesce("columns_with_nulls", F.lit(0)).cast("int").alias("columns_with_nulls"),
        F.coalesce("max_null_pct", F.lit(0.0)).alias("max_null_pct"))


def profile_overview(spark: SparkSession, root: str) -> DataFrame:
    """One line per domain: size, duplicates and how many columns have missing values."""
    ds = read_datasets(spark, root)
    return overview(P.column_summary(spark, ds), P.duplicate_rows(ds))


def top_null_columns(spark: SparkSession, root: str, top_n: int = 15) -> DataFrame:
    """Per domain, the ``top_n`` columns with the most missing values (columns with none left out)."""
    s = _summary(spark, root).where(F.col("null_count") > 0)
    r = P.ranked(s, [F.col("null_count").desc(), F.col("column_name").asc()], top_n)
    return r.select("dataset_name", "rank", "column_name", "null_count")


def top_cardinality_columns(spark: SparkSession, root: str, top_n: int = 15) -> DataFrame:
    """Per domain, the ``top_n`` columns with the most distinct values."""
    s = _summary(spark, root)
    r = P.ranked(s, [F.col("distinct_count").desc(), F.col("column_name").asc()], top_n)
    return r.select("dataset_name", "rank", "column_name", "distinct_count")


def profile_distinct_approx(spark: SparkSession, root: str, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct non-missing texts per column (HyperLogLog++, relative std. error ``rsd``)."""
    long = P.long_values(read_datasets(spark, root))
    est = long.groupBy("dataset_name", "column_name").agg(
        F.approx_count_distinct("value", rsd).cast("double").alias("approx_distinct"))
    cols = P.column_list(spark, read_datasets(spark, root))
    return cols.join(est, ["dataset_name", "column_name"], "left").select(
        "dataset_name", "column_name", F.coalesce("approx_distinct", F.lit(0.0)).alias("approx_distinct"))


def profile_quantiles_approx(spark: SparkSession, root: str, accuracy: int = 10000) -> DataFrame:
    """Approximate quartiles (Greenwald-Khanna summaries) and exact count of each column's numbers."""
    from roadstar.functions.numbers import to_double

    long = P.long_values(read_datasets(spark, root))
    x = long.select("dataset_name", "column_name", to_double("value").alias("x")).where(F.col("x").isNotNull())
    agg = x.groupBy("dataset_name", "column_name").agg(
        F.count(F.lit(1)).alias("count"),
        F.percentile_approx("x", [0.25, 0.5, 0.75], accuracy).alias("q"))
    return agg.select("dataset_name", "column_name", "count", F.col("q")[0].alias("q25"), F.col("q")[1].alias("q50"),
                      F.col("q")[2].alias("q75"))


def profile_first_rows(spark: SparkSession, root: str, sample_rows: int = 1000) -> DataFrame:
    """Null profile of only the first ``sample_rows`` records of each domain, in source order."""
    heads = {}
    for name, table in DATASETS.items():
        t = read_table(spark, root, table)
        head = t.orderBy(path_segments("file_path"), F.col("record_no")).limit(sample_rows)
        heads[name] = head.select(*data_columns(t))
    s = P.column_summary(spark, heads)
    return s.select("dataset_name", "column_name", "rows", "null_count", "distinct_count")


def profile_datasets(spark: SparkSession, root: str, output_dir: str | None = None) -> DataFrame:
    """Per column of each domain: nulls, distinct values and likely type; the summary reports are saved as CSV."""
    ds = read_datasets(spark, root)
    reports, summary = profile_reports(spark, ds)
    write_reports(reports, output_dir or output_folder(spark, "profile-reports"))
    return summary.select("dataset_name", "column_name", "null_count", "non_null_count", "null_pct", "distinct_count",
                    "inferred_type")


def report_name(name: str) -> str:
    return name.lower().replace(" ", "_")


def profile_reports(spark: SparkSession, datasets: dict[str, DataFrame]) -> tuple[dict[str, DataFrame], DataFrame]:
    """Every report (``overview_summary`` and per dataset nulls, column types and descriptive stats), and the summary behind them.

    The values of all datasets are counted once and stored; everything else is read from there.
    """
    values = staged(P.value_counts(datasets), "value-counts")
    # The summaries hold one row per column: computed once, then sliced per report.
    summary, _ = materialize(P.inferred_type(P.column_summary(spark, datasets, values)))
    stats, _ = materialize(P.descriptive_stats(spark, datasets, values))
    dups, _ = materialize(P.duplicate_rows(datasets))
    reports = {"overview_summary": overview(summary, dups).orderBy("dataset_name")}
    for name in datasets:
        s = summary.where(F.col("dataset_name") == name)
        reports[report_name(f"{name}_nulls")] = s.orderBy(F.col("null_count").desc(), "column_name").select(
            "column_name", "null_count", "null_pct", "non_null_count", "distinct_count")
        reports[report_name(f"{name}_column_types")] = s.orderBy("position").select(
            "column_name", F.lit("string").alias("stored_type"), "numeric_ratio", "datetime_ratio", "inferred_type")
        reports[report_name(f"{name}_descriptive_stats")] = stats.where(F.col("dataset_name") == name).orderBy(
            "position").select("column_name", "count", "mean", "std", "min", "q25", "q50", "q75", "max")
    return reports, summary


def write_report(df: DataFrame, path: str) -> None:
    """One CSV file with header; quotes escaped by doubling, white space kept."""
    (df.coalesce(1).write.mode("overwrite")
     .option("header", True).option("quote", '"').option("escape", '"')
     .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
     .csv(path))


def export_reports(spark: SparkSession, datasets: dict[str, DataFrame], output_dir: str | None) -> DataFrame:
    """Write every report under ``output_dir``; return ``report_name, rows`` (data lines written).

    Nothing is written, and no rows are returned, when ``output_dir`` is None.
    """
    counts = write_reports(profile_reports(spark, datasets)[0], output_dir) if output_dir else []
    return spark.createDataFrame(counts, "report_name string, rows bigint")


def write_reports(reports: dict[str, DataFrame], output_dir: str) -> list[tuple[str, int]]:
    """Write each report to a folder of its name; returns the names with the number of data lines."""
    for name, report in reports.items():
        write_report(report, f"{output_dir.rstrip('/')}/{name}")
    return [(name, report.count()) for name, report in reports.items()]


def profile_csv_export(spark: SparkSession, root: str, output_dir: str | None = None) -> DataFrame:
    """Save the profiling reports of the four domains as CSV; one row per report with its data lines."""
    out = output_dir or output_folder(spark, "profile-reports")
    return export_reports(spark, read_datasets(spark, root), out)


# ------------------------------------------------------------------ reference SQL (DuckDB)

_DS = {"acidentes": "accident_rows", "localidade": "locality_rows", "tipoveiculo": "vehicle_rows", "vitimas": "victim_rows"}
_LONG = " UNION ALL ".join(
    f"SELECT '{n}' AS dataset_name, column_name, CASE WHEN value IN {q.PROFILE_TOKENS} OR value = chr(1) THEN NULL "
    f"ELSE value END AS value FROM (UNPIVOT (SELECT coalesce(COLUMNS(* EXCLUDE (file_path, record_no)), chr(1)) FROM {t}) "
    f"ON COLUMNS(*) INTO NAME column_name VALUE value)"
    for n, t in _DS.items())
_ROWS = " UNION ALL ".join(f"SELECT '{n}' AS dataset_name, CAST(count(*) AS BIGINT) AS rows FROM {t}" for n, t in _DS.items())
_SUMMARY = f"""
SELECT l.dataset_name, l.column_name, r.rows,
  CAST(count_if(l.value IS NULL) AS BIGINT) AS null_count, CAST(count(l.value) AS BIGINT) AS non_null_count,
  CASE WHEN r.rows > 0 THEN round_even(count_if(l.value IS NULL) * 100.0 / r.rows, 2) ELSE 0.0 END AS null_pct,
  CAST(count(DISTINCT l.value) AS BIGINT) AS distinct_count,
  count_if({q.is_num('l.value')}) AS numeric_count, count_if({q.datex('l.value')} IS NOT NULL) AS date_count
FROM ({_LONG}) l JOIN ({_ROWS}) r USING (dataset_name)
GROUP BY 1, 2, 3
"""
PROFILE_NULLS_SQL = f"""
SELECT dataset_name, column_name, null_count, non_null_count, null_pct, distinct_count FROM ({_SUMMARY})
"""
PROFILE_TYPES_SQL = f"""
SELECT dataset_name, column_name, 'string' AS stored_type, numeric_count / rows AS numeric_ratio,
  date_count / rows AS datetime_ratio,
  CASE WHEN numeric_count / rows >= 0.9 THEN 'probably_numeric' WHEN date_count / rows >= 0.9 THEN 'probably_datetime'
       ELSE 'string_or_categorical' END AS inferred_type
FROM ({_SUMMARY})
"""
TOP_NULL_COLUMNS_SQL = f"""
SELECT dataset_name, rank, column_name, null_count FROM (
  SELECT dataset_name, CAST(row_number() OVER (PARTITION BY dataset_name ORDER BY null_count DESC, column_name) AS INTEGER) AS rank,
    column_name, null_count FROM ({_SUMMARY}) WHERE null_count > 0)
WHERE rank <= 15
"""
TOP_CARDINALITY_COLUMNS_SQL = f"""
SELECT dataset_name, rank, column_name, distinct_count FROM (
  SELECT dataset_name, CAST(row_number() OVER (PARTITION BY dataset_name ORDER BY distinct_count DESC, column_name) AS INTEGER) AS rank,
    column_name, distinct_count FROM ({_SUMMARY}))
WHERE rank <= 15
"""
_CLEAN = "CASE WHEN COLUMNS(* EXCLUDE (file_path, record_no)) IN {tok} THEN NULL ELSE COLUMNS(* EXCLUDE (file_path, record_no)) END"
_DUPS = " UNION ALL ".join(
    f"SELECT '{n}' AS dataset_name, CAST((SELECT count(*) FROM {t}) AS BIGINT) AS rows, "
    f"CAST((SELECT count(*) FROM {t}) - (SELECT count(*) FROM (SELECT DISTINCT {_CLEAN.format(tok=q.PROFILE_TOKENS)} FROM {t})) AS BIGINT) "
    f"AS duplicate_rows"
    for n, t in _DS.items())
PROFILE_DUPLICATES_SQL = f"""
SELECT d.dataset_name, d.rows, CAST(c.columns AS INTEGER) AS columns, d.duplicate_rows
FROM ({_DUPS}) d JOIN (SELECT dataset_name, count(*) AS columns FROM ({_SUMMARY}) GROUP BY 1) c USING (dataset_name)
"""
PROFILE_OVERVIEW_SQL = f"""
SELECT d.dataset_name, d.rows, CAST(c.columns AS INTEGER) AS columns, d.duplicate_rows,
  CAST(c.columns_with_nulls AS INTEGER) AS columns_with_nulls, c.max_null_pct
FROM ({_DUPS}) d JOIN (SELECT dataset_name, count(*) AS columns, count_if(null_count > 0) AS columns_with_nulls,
  max(null_pct) AS max_null_pct FROM ({_SUMMARY}) GROUP BY 1) c USING (dataset_name)
"""
PROFILE_STATS_SQL = f"""
SELECT dataset_name, column_name, CAST(count(x) AS BIGINT) AS count, avg(x) AS mean, stddev_samp(x) AS std, min(x) AS min,
  quantile_cont(x, 0.25) AS q25, quantile_cont(x, 0.5) AS q50, quantile_cont(x, 0.75) AS q75, max(x) AS max
FROM (SELECT dataset_name, column_name, {q.num('value')} AS x FROM ({_LONG}))
WHERE dataset_name IN (SELECT dataset_name FROM ({_LONG}) WHERE {q.is_num('value')})
GROUP BY 1, 2
"""

PROFILE_DATASETS_SQL = f"""
SELECT dataset_name, column_name, null_count, non_null_count, null_pct, distinct_count,
  CASE WHEN numeric_count / rows >= 0.9 THEN 'probably_numeric' WHEN date_count / rows >= 0.9 THEN 'probably_datetime'
       ELSE 'string_or_categorical' END AS inferred_type
FROM ({_SUMMARY})
"""
_HEADS = " UNION ALL ".join(
    f"SELECT '{n}' AS dataset_name, column_name, CASE WHEN value IN {q.PROFILE_TOKENS} OR value = chr(1) THEN NULL "
    f"ELSE value END AS value FROM (UNPIVOT (SELECT coalesce(COLUMNS(* EXCLUDE (file_path, record_no)), chr(1)) FROM "
    f"(SELECT * FROM {t} ORDER BY {q.segs('file_path')}, record_no LIMIT 1000)) ON COLUMNS(*) INTO NAME column_name VALUE value)"
    for n, t in _DS.items())
PROFILE_FIRST_ROWS_SQL = f"""
SELECT dataset_name, column_name, CAST(count(*) AS BIGINT) AS rows, CAST(count_if(value IS NULL) AS BIGINT) AS null_count,
  CAST(count(DISTINCT value) AS BIGINT) AS distinct_count
FROM ({_HEADS}) GROUP BY 1, 2
"""


def profile_landed(spark: SparkSession, landing_root: str, catalog: DataFrame, sample_rows: int | None = None,
                   splittable: bool = False) -> DataFrame:
    """Null and type profile of landed CSV files per domain, read straight from storage.

    Each domain's files are read by their own headers; with ``sample_rows``
    only the first records in source order are profiled.
    """
    from roadstar.plans.ingest import routed
    from roadstar.sources.csv import scan_landed

    files = routed(catalog).where(~F.col("refused"))
    datasets = {}
    for r in files.select("domain_name").distinct().orderBy("domain_name").collect():
        recs = scan_landed(spark, landing_root, files.where(F.col("domain_name") == r["domain_name"]),
                           splittable=splittable)
        if sample_rows is not None:
            recs = recs.orderBy(path_segments("file_path"), F.col("record_no")).limit(sample_rows)
        datasets[r["domain_name"]] = recs.select(*data_columns(recs))
    if not datasets:
        return spark.createDataFrame([], "dataset_name string, column_name string, rows bigint, null_count bigint, "
                                         "distinct_count bigint, inferred_type string")
    s = P.inferred_type(P.column_summary(spark, datasets))
    return s.select("dataset_name", "column_name", "rows", "null_count", "distinct_count", "inferred_type")


def profile_files(spark: SparkSession, landing_root: str, catalog: DataFrame, sep: str = ";", encoding: str | None = None,
                  splittable: bool = False) -> DataFrame:
    """Null and type profile of each column of each landed ``.csv`` file, read straight from storage.

    Files have the encoding that the catalog names, or ``encoding`` if one is given. Returns ``file_path,
    position, column_name, null_count, non_null_count, null_pct, distinct_count, inferred_type``; a file
    without records gives its columns with counts of 0.
    """
    files = csv_files(catalog)
    if encoding:
        files = files.withColumn("encoding", F.lit(encoding))
    values = scan_cells(spark, landing_root, files, PROFILE_NULL_TOKENS, sep, splittable).groupBy("file_path", "position", "value").agg(F.count(F.lit(1)).alias("cnt"))
    per = values.groupBy("file_path", "position").agg(F.sum("cnt").alias("rows"), *P.value_summary())
    columns = files.select("file_path", F.posexplode("header").alias("at", "column_name")).withColumn("position", F.col("at") + 1)
    found = columns.join(per, ["file_path", "position"], "left").fillna(0, "rows")
    return P.inferred_type(P.filled_summary(found, "file_path", "position", "column_name", "rows")).select(
        "file_path", "position", "column_name", "null_count", "non_null_count", "null_pct", "distinct_count", "inferred_type")
