"""Flat CSV extracts of the registry, one for each state, for analysts without a database."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from corpreg.catalog import read_table
from corpreg.functions.columns import full_id, parse_decimal_comma
from corpreg.operators.joins import tax_regime, unique_lookup
from corpreg.session import new_run_dir
from corpreg.sinks.files import csv_options
from corpreg.specs import Dialect

KEY = "cnpj_basico"
DIALECT = Dialect(encoding="UTF-8")

# Each label's code column, lookup table, and the lookup's code and label columns.
LABELS = {
    "natureza": ("natureza_juridica", "natureza", "codigo_natureza_juridica",
                 "descricao_natureza_juridica"),
    "motivo": ("motivo_situacao_cadastral", "motivos", "codigo_motivo", "descricao_motivo"),
    "atividade": ("cnae_fiscal_principal", "cnaes", "cnpj_basico", "cnae_fiscal_secundaria"),
    "municipio": ("municipio", "municipios", "codigo_municipio", "nome_municipio"),
    "pais": ("pais", "paises", "codigo_pais", "nome_pais"),
}


def real_day(text: str) -> Column:
    """Eight digits as a date; null if they name no day."""
    return F.when(F.col(text).rlike(r"^[0-9]{8}\z"), F.expr(f"try_to_date({text}, 'yyyyMMdd')"))


def flat_rows(tables: dict[str, DataFrame]) -> DataFrame:
    """A row for each distinct establishment, with its company, tax regime and labels.

    Of several company rows with one root, the least counts. Codes missing from their lookup
    have no label, and establishments without a company stay.
    """
    companies = tables["empresas"].groupBy(KEY).agg(F.min(F.struct(
        "razao_social", "natureza_juridica", "qualificacao_do_responsavel", "capital_social",
        "porte_da_empresa", "ente_federativo_responsavel")).alias("company"))
    rows = (tables["estabelecimentos"].distinct().join(
        companies.select(KEY, "company.razao_social", "company.natureza_juridica",
                         "company.capital_social"), KEY, "left")
        .join(tax_regime(tables["simples"]), KEY, "left"))
    for label, (code, lookup, lookup_code, lookup_label) in LABELS.items():
        names = unique_lookup(tables[lookup], lookup_code, lookup_label).select(
            F.col("_code").alias(f"_{label}_code"), F.col("_label").alias(f"_{label}"))
        rows = rows.join(names, F.col(code) == F.col(f"_{label}_code"), "left")
    return rows.select(
        full_id().alias("cnpj"), "razao_social", F.col("_natureza").alias("natureza"),
        parse_decimal_comma("capital_social").alias("capital"), "nome_fantasia",
        "situacao_cadastral", F.col("_motivo").alias("motivo"),
        real_day("data_de_inicio_da_atividade").alias("inicio"),
        F.col("_atividade").alias("atividade"), F.upper(F.trim("uf")).alias("uf"),
        F.col("_municipio").alias("municipio"), F.col("_pais").alias("pais"), "ddd1", "telefone1",
        "correio_eletronico", F.col("simples.optante_simples").alias("optante_simples"),
        F.col("simples.optante_mei").alias("optante_mei"))


def write_extracts(rows: DataFrame, path: str) -> DataFrame:
    """Write a folder of CSV files with header lines for each ``uf``; return their rows.

    Earlier extracts at ``path`` are replaced. A large state's rows are written by many tasks.
    """
    # Folder names can't be empty, so states get a letter in front. Null has its own folder.
    keyed = rows.withColumn("extract", F.concat(F.lit("v"), "uf"))
    (keyed.repartitionByRange("extract", "cnpj").write.mode("overwrite").partitionBy("extract")
     .options(**csv_options(DIALECT, header=True)).csv(path))
    return (rows.sparkSession.read.schema(rows.schema).options(**csv_options(DIALECT, header=True))
            .csv(path).select(*rows.columns))


def flat_extracts(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Publish the registry as decoded CSV extracts by state, and read them back."""
    names = ["empresas", "estabelecimentos", "simples", *[label[1] for label in LABELS.values()]]
    rows = flat_rows({name: read_table(spark, root, name) for name in names})
    return write_extracts(rows, out or new_run_dir(spark, "extracts"))
