"""Consolidated Parquet tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from corpreg.specs import TableSpec


def scan_parquet(spark: SparkSession, path: str, spec: TableSpec) -> DataFrame:
    """Open a consolidated table with its declared all-text schema.

    Values come back unchanged (codes keep leading zeros). The stored schema
    is checked against the spec from the file footers, which costs no data
    read: a column stored with another type raises instead of being cast.
    """
    stored = spark.read.parquet(path)
    wrong = [(f.name, f.dataType.simpleString()) for f in stored.schema.fields
             if f.name in spec.columns and not isinstance(f.dataType, T.StringType)]
    missing = [c for c in spec.columns if c not in stored.columns]
    if wrong or missing:
        raise TypeError(f"{path}: not the declared all-text schema of {spec.name}; "
                        f"wrong types {wrong}, missing {missing}")
    return spark.read.schema(spec.schema).parquet(path)
