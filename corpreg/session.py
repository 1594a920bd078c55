"""Session-level helpers: where jobs stage output, and what they pick as parameters."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

def work_root(spark: SparkSession) -> str:
    """The shared folder jobs stage into.

    It is the cluster's ``spark.checkpoint.dir``. Where that is unset (a
    local session) the checkpoint folder of the context or, failing that, a
    folder under the SQL warehouse is used and registered as checkpoint dir.
    """
    conf = spark.conf.get("spark.checkpoint.dir", None)
    if conf:
        return conf.rstrip("/")
    sc = spark.sparkContext
    current = sc._jsc.sc().getCheckpointDir()
    if current.isDefined():
        return current.get().rstrip("/")
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder that all executors share")
    warehouse = spark.conf.get("spark.sql.warehouse.dir").rstrip("/")
    root = f"{warehouse}/_corpreg_checkpoints"
    sc.setCheckpointDir(root)
    return sc._jsc.sc().getCheckpointDir().get().rstrip("/")


def new_run_dir(spark: SparkSession, label: str) -> str:
    """A fresh folder under :func:`work_root` for one run of one job."""
    return f"{work_root(spark)}/{label}-{uuid.uuid4().hex[:12]}"


def staged(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` once under :func:`work_root` and read it back, so it is computed once."""
    path = new_run_dir(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def most_frequent(df: DataFrame, column: str):
    """The most frequent non-null value of ``column``; ties go to the smallest value.

    A parameter picker for example queries: one aggregate, one value returned.
    """
    row = (df.where(F.col(column).isNotNull())
           .groupBy(column).count()
           .orderBy(F.col("count").desc(), F.col(column).asc())
           .select(column).first())
    return None if row is None else row[0]
