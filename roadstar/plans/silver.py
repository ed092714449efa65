"""Silver layer: landed records as text with lineage, per-domain rules, partitioned Parquet.

Silver keeps every record of every landed file (repeats and revisions
included) with null tokens as null and five lineage columns plus the
record's position in its file. Domain rules are keyed by exact rule-domain
name; landed domain names reach them only through an alias map, so by default
landed files pass through unchanged and ``RULES_ON`` switches the rules on.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadstar.functions.flags import normalize_flag
from roadstar.functions.numbers import to_integer
from roadstar.functions.paths import domain_name, file_name, parent_folder, reference_date
from roadstar.operators.staging import output_folder
from roadstar.plans.model import DOMAIN_COLUMNS, DOMAIN_PREFIX
from roadstar.sources.tables import ACCIDENTS, LOCALITIES, VEHICLES, VICTIMS, data_columns, nulled, read_table

LINEAGE = ("source_relative_path", "source_row_number", "source_file_name", "source_parent_folder", "domain_name",
           "reference_date")


def _flags(*cols: str) -> Callable[[DataFrame], DataFrame]:
    def rule(df: DataFrame) -> DataFrame:
        return df.withColumns({c: normalize_flag(c) for c in cols})
    return rule


def _victim_rule(df: DataFrame) -> DataFrame:
    df = _flags("ind_motorista", "susp_alcool")(df)
    df = df.withColumns({c: to_integer(c, 64) for c in ("qtde_envolvidos", "qtde_feridosilesos", "qtde_obitos")})
    return df.withColumns({
        "flag_ferido": F.coalesce(F.col("qtde_feridosilesos") > 0, F.lit(False)),
        "flag_obito": F.coalesce(F.col("qtde_obitos") > 0, F.lit(False)),
    })


# Rules per rule-domain name.
DOMAIN_RULES: dict[str, Callable[[DataFrame], DataFrame]] = {
    "acidentes_dados_abertos": _flags("ind_guardrail", "ind_cantcentral", "ind_acostamento"),
    "localidade": _flags("regiao_metropolitana"),
    "vitimas": _victim_rule,
    "tipo_veiculo": _flags("ind_veic_estrangeiro"),
}

# Alias map that switches the rules on for landed domain names and record tables.
RULES_ON: dict[str, str] = {
    "Acidentes_DadosAbertos": "acidentes_dados_abertos",
    "Localidade_DadosAbertos": "localidade",
    "Vitimas_DadosAbertos": "vitimas",
    "TipoVeiculo_DadosAbertos": "tipo_veiculo",
    ACCIDENTS: "acidentes_dados_abertos",
    LOCALITIES: "localidade",
    VICTIMS: "vitimas",
    VEHICLES: "tipo_veiculo",
}


def apply_domain_rules(df: DataFrame, domain: str, aliases: dict[str, str] | None = None) -> DataFrame:
    """Apply the rules of ``domain`` (resolved through ``aliases``); unknown domains pass through."""
    rule = DOMAIN_RULES.get((aliases or {}).get(domain, domain))
    return rule(df) if rule else df


def lineage(path_col: str = "file_path", pos_col: str = "record_no") -> list:
    return [
        F.col(path_col).alias("source_relative_path"),
        F.col(pos_col).cast("bigint").alias("source_row_number"),
        file_name(path_col).alias("source_file_name"),
        parent_folder(path_col).alias("source_parent_folder"),
        domain_name(path_col).alias("domain_name"),
        reference_date(path_col).alias("reference_date"),
    ]


def silver_frame(records: DataFrame, columns: tuple[str, ...] | None = None) -> DataFrame:
    """Records as silver rows: lineage first, then the data columns with null tokens as null."""
    cols = list(columns) if columns else data_columns(records)
    n = nulled(records, cols)
    return n.select(*lineage(), *[F.col(c) if c in n.columns else F.lit(None).cast("string").alias(c) for c in cols])


def write_silver(df: DataFrame, path: str) -> None:
    """Replace a domain's silver data at ``path``, partitioned by ``reference_date``."""
    df.write.mode("overwrite").partitionBy("reference_date").parquet(path)


def read_silver(spark: SparkSession, path: str, columns: tuple[str, ...]) -> DataFrame:
    """Read a domain's silver data with an explicit schema, so partition values stay text.

    A domain of which nothing has landed yet has no folder, and no rows.
    """
    schema = ", ".join([
        "source_relative_path string", "source_row_number bigint", "source_file_name string",
        "source_parent_folder string", "domain_name string", *[f"`{c}` string" for c in columns],
        "reference_date string",
    ])
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as e:
        if e.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)


def silver_records(silver: DataFrame) -> DataFrame:
    """Silver rows back as record frames (``file_path``, ``record_no``, data columns)."""
    data = [c for c in silver.columns if c not in LINEAGE]
    return silver.select(F.col("source_relative_path").alias("file_path"),
                         F.col("source_row_number").alias("record_no"), *data)


def _silver_of(table: str, name: str) -> Callable[[SparkSession, str], DataFrame]:
    def query(spark: SparkSession, root: str) -> DataFrame:
        rows, path = silver_frame(read_table(spark, root, table), DOMAIN_COLUMNS[table]), output_folder(spark, name)
        write_silver(rows, path)
        return read_silver(spark, path, DOMAIN_COLUMNS[table]).select(*rows.columns)
    query.__name__ = query.__qualname__ = name
    query.__doc__ = f"Write the silver table of all {DOMAIN_PREFIX[table]} records, partitioned by snapshot date, and read it."
    return query


silver_accidents = _silver_of(ACCIDENTS, "silver_accidents")
silver_localities = _silver_of(LOCALITIES, "silver_localities")
silver_victims = _silver_of(VICTIMS, "silver_victims")
silver_vehicles = _silver_of(VEHICLES, "silver_vehicles")


def _silver_sql(table: str) -> str:
    from roadstar.plans import sqlparts as q

    fn = "regexp_extract(file_path, '[^/]*$')"
    stem = f"regexp_replace({fn}, '\\.[^.]*$', '')"
    return (f"SELECT file_path AS source_relative_path, record_no AS source_row_number, {fn} AS source_file_name, "
            f"CASE WHEN contains(file_path, '/') THEN regexp_extract(file_path, '([^/]*)/[^/]*$', 1) ELSE '' END "
            f"AS source_parent_folder, "
            f"CASE WHEN contains({stem}, '_') THEN regexp_extract({stem}, '^(.*)_[^_]*$', 1) ELSE '' END AS domain_name, "
            f"regexp_extract({stem}, '[^_]*$') AS reference_date, "
            + ", ".join(f"{q.nn(c)} AS {c}" for c in DOMAIN_COLUMNS[table]) + f" FROM {table}")


SILVER_ACCIDENTS_SQL = _silver_sql(ACCIDENTS)
SILVER_LOCALITIES_SQL = _silver_sql(LOCALITIES)
SILVER_VICTIMS_SQL = _silver_sql(VICTIMS)
SILVER_VEHICLES_SQL = _silver_sql(VEHICLES)
