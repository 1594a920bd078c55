"""File sinks: Parquet, CSV in the dump's dialect and JSON Lines.

Every writer replaces the output at its path as a whole (Spark's overwrite
mode), writes in parallel, one file set per task, and never funnels rows
through one task. Formats are checked before any work starts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from corpreg.specs import REGISTRY_DIALECT, Dialect, spark_encoding

FORMATS = ("parquet", "csv", "json")


def check_format(fmt: str) -> str:
    """The format name if supported; raises before any work otherwise."""
    if fmt not in FORMATS:
        raise ValueError(f"unknown output format {fmt!r}; use one of {', '.join(FORMATS)}")
    return fmt


def csv_options(dialect: Dialect = REGISTRY_DIALECT, header: bool = False) -> dict[str, str]:
    """Reader and writer options of the dump's CSV dialect.

    ``escape`` equal to the quote makes a quote inside a quoted value a
    doubled quote, as the dump writes it; ``quoteAll`` quotes every field so
    spaces and separators survive. Empty fields read back as null.
    """
    return {"sep": dialect.sep, "quote": dialect.quote, "escape": dialect.quote,
            "encoding": spark_encoding(dialect.encoding), "header": str(header).lower(),
            "multiLine": "true", "quoteAll": "true", "ignoreLeadingWhiteSpace": "false",
            "ignoreTrailingWhiteSpace": "false", "nullValue": "", "emptyValue": "",
            "mode": "FAILFAST"}


def encodable(df: DataFrame, dialect: Dialect) -> DataFrame:
    """``df`` with a check that every text can be written in the dialect's encoding.

    Encoders replace a character they lack by ``?``; here it is an error instead.
    """
    name = spark_encoding(dialect.encoding)
    if name.upper().startswith("UTF"):
        return df
    checked = {}
    for field in df.schema.fields:
        if field.dataType.simpleString() == "string":
            c = F.col(f"`{field.name}`")
            foreign = c.rlike(r"[^\x{00}-\x{FF}]")
            checked[field.name] = F.when(foreign, F.raise_error(F.concat(
                F.lit(f"{field.name} can't be written as {name}: "), c))).otherwise(c)
    return df.withColumns(checked)


def write_table(df: DataFrame, path: str, fmt: str = "parquet",
                dialect: Dialect = REGISTRY_DIALECT) -> None:
    """Write a table in ``fmt``, replacing anything at ``path``."""
    check_format(fmt)
    writer = (encodable(df, dialect) if fmt == "csv" else df).write.mode("overwrite")
    if fmt == "parquet":
        writer.parquet(path)
    elif fmt == "csv":
        writer.options(**csv_options(dialect, header=True)).csv(path)
    else:
        writer.json(path)


def write_parquet(df: DataFrame, path: str) -> None:
    """Write Parquet, replacing any earlier output at ``path``."""
    df.write.mode("overwrite").parquet(path)


def write_csv(df: DataFrame, path: str, dialect: Dialect = REGISTRY_DIALECT,
              header: bool = True) -> None:
    """Write CSV in the dump's dialect, one file per task, with a header line in each."""
    (encodable(df, dialect).write.mode("overwrite")
     .options(**csv_options(dialect, header=header)).csv(path))


def write_jsonl(df: DataFrame, path: str) -> None:
    """Write one JSON document per line, replacing any earlier output at ``path``."""
    df.write.mode("overwrite").option("ignoreNullFields", "false").json(path)


def remove_own_output(spark: SparkSession, path: str) -> None:
    """Delete a folder this run wrote itself (for example a refused version)."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    fs.delete(hpath, True)
