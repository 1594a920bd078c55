"""Loading the serving tables into a relational target, all or nothing.

A load first measures every constraint the serving schema declares (keys
and column widths) on every table. Only when no table has a violation are
the tables written, and then all of them. Two targets are offered:

- :class:`FolderTarget` stores each table as Parquet under one version
  folder and commits the version with one small file, so the ten tables
  change together or not at all.
- :class:`JdbcTarget` writes through Spark's JDBC writer, each table in
  overwrite mode with ``truncate`` so declared keys and indexes survive.
  A JDBC load is all or nothing up to the validation; the writes themselves
  are one transaction per table partition, as Spark's JDBC writer does.
"""

from __future__ import annotations

import time
import uuid
from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from corpreg.sinks.clustered import read_clustered, write_clustered
from corpreg.sinks.collection import current_version


class FolderTarget:
    """Serving tables under ``root/v-<id>/<table>``, the current version named in ``_commits``."""

    def __init__(self, root: str, layouts: Mapping[str, dict] | None = None):
        self.root = root.rstrip("/")
        self.layouts = dict(layouts or {})

    def replace_all(self, spark: SparkSession, tables: Mapping[str, DataFrame]) -> str:
        version = f"{self.root}/v-{uuid.uuid4().hex}"
        for name, df in tables.items():
            if name in self.layouts:
                write_clustered(df, f"{version}/{name}", **self.layouts[name])
            else:
                df.write.mode("errorifexists").parquet(f"{version}/{name}")
        stamp = f"{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"
        (spark.createDataFrame([(f"{stamp}\t{version}",)], "value string").coalesce(1)
         .write.mode("append").text(f"{self.root}/_commits"))
        return version

    def read(self, spark: SparkSession, table: str, **equals: str) -> DataFrame:
        """A table of the current version; with ``equals``, its rows with these values.

        Values of the columns that the table is laid out by choose the files to open.
        """
        version = current_version(spark, self.root)
        if version is None:
            raise FileNotFoundError(f"{self.root} was never loaded")
        path = f"{version}/{table}"
        rows = spark.read.parquet(path)
        if table in self.layouts and equals:
            return read_clustered(spark, path, rows.columns, **equals)
        for column, value in equals.items():
            rows = rows.where(F.col(column) == value)
        return rows


@dataclass
class JdbcTarget:
    """A database reached through Spark's JDBC writer."""

    url: str
    properties: dict = field(default_factory=dict)

    def replace_all(self, spark: SparkSession, tables: Mapping[str, DataFrame]) -> str:
        for name, df in tables.items():
            (df.write.mode("overwrite").option("truncate", "true")
             .jdbc(self.url, name, properties=self.properties))
        return self.url
