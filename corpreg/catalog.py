"""Opening the registry's consolidated tables from a folder of Parquet tables.

A folder holds one ``<table>.parquet`` (a file or a directory of part files)
per table. Registry tables are read with their declared all-text schema, so a
stored column of another type fails the read instead of being cast silently.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from corpreg.specs import SPECS, TableSpec


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read table ``name`` from ``root``; registry tables get their declared schema."""
    spec = SPECS.get(name)
    if spec is None:
        return spark.read.parquet(table_path(root, name))
    return read_spec(spark, root, spec)


def read_spec(spark: SparkSession, root: str, spec: TableSpec) -> DataFrame:
    from corpreg.sources.parquet import scan_parquet

    return scan_parquet(spark, table_path(root, spec.name), spec)
