"""JSON Lines documents, read with a declared schema; bad lines are set aside.

A line is bad if it isn't one complete JSON object (``not_json``), or if a value can't be
read as the schema's type (``type``). Nothing is inferred: a field missing from a
line is null, and one missing from the schema is ignored. Files are split like
any text, so one large file is read by many tasks.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from corpreg.session import new_run_dir

NOT_JSON, WRONG_TYPE = "not_json", "type"
_CORRUPT = "_corrupt"


@dataclass(frozen=True)
class JsonLines:
    """The documents of a set of files, and ``file``, ``line``, ``reason`` of the bad lines."""

    documents: DataFrame
    rejects: DataFrame


def parse_jsonl(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Every line that isn't blank: ``file``, ``line``, ``document`` and ``reason`` if it is bad."""
    lines = (spark.read.text(path).select(F.col("_metadata.file_path").alias("file"),
                                          F.col("value").alias("line"))
             .where(F.trim(F.translate("line", "\t\r", "  ")) != ""))
    # As an array's first element, a line must be one value, and nothing can follow it.
    whole = (F.json_array_length(F.concat(F.lit("["), "line", F.lit(",0]"))) == 2) & F.ltrim(
        F.translate("line", "\t", " ")).startswith("{")
    parsed = lines.withColumn("document", F.from_json(
        "line", T.StructType([*schema.fields, T.StructField(_CORRUPT, T.StringType())]),
        {"mode": "PERMISSIVE", "columnNameOfCorruptRecord": _CORRUPT}))
    reason = (F.when(~F.coalesce(whole, F.lit(False)), NOT_JSON)
              .when(F.col(f"document.{_CORRUPT}").isNotNull(), WRONG_TYPE))
    return parsed.withColumn("reason", reason)


def scan_jsonl(spark: SparkSession, path: str, schema: T.StructType,
               stage_dir: str | None = None) -> JsonLines:
    """Read documents and set bad lines aside.

    Lines are parsed once, into ``stage_dir`` (by default a new folder in the shared work
    folder), so that reading documents and rejects doesn't parse them twice.
    """
    stage_dir = stage_dir or new_run_dir(spark, "json-lines")
    parsed = parse_jsonl(spark, path, schema)
    bad = F.col("reason").isNotNull()
    (parsed.select("file", F.when(bad, F.col("line")).alias("line"),
                   F.when(~bad, F.struct(*[F.col(f"document.`{f.name}`").alias(f.name)
                                           for f in schema.fields])).alias("document"), "reason")
     .write.parquet(stage_dir))
    staged = spark.read.parquet(stage_dir)
    return JsonLines(staged.where(~bad).select("document.*"),
                     staged.where(bad).select("file", "line", "reason"))
