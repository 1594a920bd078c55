"""Storage jobs: write registry tables in each format and read them back.

Each job writes under a fresh folder of the session's checkpoint folder (or
a caller-given path) and returns what was written, read back, so the round
trip is checked by comparing with the input.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from corpreg.catalog import read_table, table_path
from corpreg.session import new_run_dir
from corpreg.sinks import clustered, files
from corpreg.sources.delimited import scan_delimited
from corpreg.sources.parquet import scan_parquet as scan_parquet_spec
from corpreg.specs import ESTABELECIMENTOS, SIMPLES, SOCIOS, TableSpec


def write_parquet(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Write socios as Parquet (replacing earlier output) and read it back."""
    out = out or new_run_dir(spark, "socios.parquet")
    files.write_parquet(read_table(spark, root, "socios"), out)
    return scan_parquet_spec(spark, out, SOCIOS)


def write_csv(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Export estabelecimentos as dump-dialect CSV with a header; read it back by position."""
    out = out or new_run_dir(spark, "estabelecimentos.csv")
    files.write_csv(read_table(spark, root, "estabelecimentos"), out)
    return scan_delimited(spark, out, ESTABELECIMENTOS.columns, header=True)


def scan_exported_csv(spark: SparkSession, path: str, spec: TableSpec = SOCIOS) -> DataFrame:
    """Exported CSV files with a header line, by position, under the serving names."""
    return scan_delimited(spark, path, spec.serving_columns, header=True)


def scan_parquet(spark: SparkSession, root: str) -> DataFrame:
    """The simples table opened with its declared all-text schema."""
    return scan_parquet_spec(spark, table_path(root, "simples"), SIMPLES)


# Establishments are filtered by these columns, by state above all.
CLUSTER_BY = ("situacao_cadastral", "cnae_fiscal_principal", "municipio", "cnpj_basico")


def write_clustered(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Lay out establishments by state and by the other filter columns; read them back.

    Within a file, rows are sorted by root and branch.
    """
    out = out or new_run_dir(spark, "estabelecimentos.clustered")
    clustered.write_clustered(read_table(spark, root, "estabelecimentos"), out,
                              sort_by=["cnpj_basico", "cnpj_ordem"], curve_by=CLUSTER_BY,
                              partition_by=["uf"])
    return read_clustered(spark, out)


def read_clustered(spark: SparkSession, path: str, spec: TableSpec = ESTABELECIMENTOS,
                   **equals: str) -> DataFrame:
    """Open establishments laid out by :func:`write_clustered`, all or those with given values."""
    return clustered.read_clustered(spark, path, spec.columns, ["uf"], **equals)
