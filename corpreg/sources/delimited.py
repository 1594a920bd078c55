"""Plain delimited text in the registry dialect, read with Spark's CSV reader.

Headerless dump files and exported files with a header line are both read by
position against an explicit all-text schema: nothing is inferred, codes keep
their leading zeros, and no value is trimmed. Quoted fields may span lines,
so files are read whole (``multiLine``); each file is one task, and a folder
of many files is read in parallel.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from corpreg.specs import REGISTRY_DIALECT, Dialect, spark_encoding


def reader_options(dialect: Dialect = REGISTRY_DIALECT, header: bool = False) -> dict[str, str]:
    """CSV reader options of the dialect: a quote inside quotes is a doubled quote."""
    return {"sep": dialect.sep, "quote": dialect.quote, "escape": dialect.quote,
            "encoding": spark_encoding(dialect.encoding), "header": str(header).lower(),
            "enforceSchema": "true", "multiLine": "true", "mode": "PERMISSIVE",
            "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false",
            "nullValue": "", "emptyValue": ""}


# Holds the text of a record that has more or fewer fields than columns.
_UNEVEN = "_uneven"


def _all_text(columns) -> T.StructType:
    return T.StructType([T.StructField(c, T.StringType(), True) for c in columns])


def _path_exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.globStatus(hpath)) and len(fs.globStatus(hpath)) > 0


def scan_delimited(spark: SparkSession, path: str, columns, dialect: Dialect = REGISTRY_DIALECT,
                   header: bool = False) -> DataFrame:
    """Rows of the delimited files at ``path``, by position, as the given text columns.

    A record with more fields than columns is an error, even if those are empty. Short records
    are padded with nulls; an empty field, quoted or not, is null; every other value is kept
    exactly. With ``header`` the first line of each file is skipped whatever it holds. A
    missing path gives no rows.
    """
    schema = _all_text(columns)
    if not _path_exists(spark, path):
        return spark.createDataFrame([], schema)
    raw = (spark.read.schema(schema.add(_UNEVEN, "string"))
           .options(**reader_options(dialect, header), columnPruning="false",
                    columnNameOfCorruptRecord=_UNEVEN).csv(path))
    # Spark doesn't read this column alone, so nothing of another is put in front of it.
    text = F.concat(F.substring(F.coalesce(columns[0], F.lit("")), 1, 0), _UNEVEN)
    # Separators outside quotes; a doubled quote ends one quoted part and starts the next.
    plain = F.regexp_replace(text, f"{dialect.quote}[^{dialect.quote}]*{dialect.quote}", "")
    fields = F.length(plain) - F.length(F.replace(plain, F.lit(dialect.sep), F.lit(""))) + 1
    long = F.raise_error(F.lit(f"a record has more than {len(columns)} fields"))
    raw = raw.where(F.when(fields > len(columns), long.cast("boolean")).otherwise(True))
    return raw.select(*[F.when(F.col(c) != "", F.col(c)).alias(c) for c in columns])
