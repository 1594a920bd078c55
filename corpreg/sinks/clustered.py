"""Tables laid out so that equality filters on several columns read few files.

Rows are dealt to files along a space-filling curve over the filter columns: each column is cut
into ranges of about equally many rows, and the bits of the range numbers are interleaved.
Rows that are alike in any of the columns so share few files. The least and greatest value of
every filter column in every file lie beside the data, and :func:`read_clustered` opens only
files that can hold the wanted values. A table can also be partitioned into one folder per value.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Each column gives the curve so many bits: 16 ranges.
CURVE_BITS = 4
BOUNDS = "_bounds"


def _number(column: str) -> Column:
    """The first seven bytes of a text as a number, in the same order."""
    start = F.rpad(F.substring(F.hex(F.col(column).cast("string")), 1, 14), 14, "0")
    return F.conv(start, 16, 10).cast("long")


def curve_place(df: DataFrame, columns: Sequence[str], bits: int = CURVE_BITS) -> Column:
    """A row's place on the curve through the ranges of ``columns``; nulls lie in the first."""
    steps = [i / (1 << bits) for i in range(1, 1 << bits)]
    cuts = df.agg(*[F.percentile_approx(_number(c), steps).alias(str(i))
                    for i, c in enumerate(columns)]).first()
    place = F.lit(0)
    ranges = []
    for c, ends in zip(columns, cuts):
        number = _number(c)
        ranges.append(sum((F.when(number > end, 1).otherwise(0) for end in ends or []), F.lit(0)))
    for bit in range(bits - 1, -1, -1):
        for number in ranges:
            place = place * 2 + F.shiftright(number, bit).bitwiseAND(F.lit(1))
    return place


def _folder(column: str) -> str:
    return f"{column}_key"


def write_clustered(df: DataFrame, path: str, sort_by: Sequence[str],
                    curve_by: Sequence[str] = (), partition_by: Sequence[str] = (),
                    files: int | None = None) -> None:
    """Write ``df`` as Parquet, replacing anything at ``path``.

    Each value of ``partition_by`` gets its own folder, within which rows follow the curve through
    ``curve_by`` from file to file and ``sort_by`` within a file. A value that many rows share is
    spread over many tasks. ``files`` is the least number of files, by default Spark's choice.
    """
    # Folder names can't be empty, so values get a letter in front. Null has its own folder.
    keyed = df.withColumns({_folder(c): F.concat(F.lit("v"), F.col(c)) for c in partition_by})
    folders = [_folder(c) for c in partition_by]
    place = [curve_place(df, curve_by)] if curve_by else []
    order = [*map(F.col, folders), *place, *map(F.col, sort_by)]
    dealt = keyed.repartitionByRange(*([files] if files else []), *order)
    (dealt.drop(*partition_by).sortWithinPartitions(*folders, *sort_by)
     .write.mode("overwrite").partitionBy(*folders).parquet(path))
    if curve_by:
        stored = df.sparkSession.read.parquet(path)
        (stored.groupBy(F.col("_metadata.file_path").alias("file"))
         .agg(*[f(c).alias(f"{name}_{c}") for c in curve_by
                for name, f in (("low", F.min), ("high", F.max))])
         .write.parquet(f"{path}/{BOUNDS}"))


def files_with(spark: SparkSession, path: str, **equals: str) -> list[str]:
    """The files at ``path`` that can hold rows with all these values in curve columns."""
    bounds = spark.read.parquet(f"{path}/{BOUNDS}")
    for c, value in equals.items():
        bounds = bounds.where(F.lit(value).between(F.col(f"low_{c}"), F.col(f"high_{c}")))
    return [unquote(row.file) for row in bounds.select("file").collect()]


def read_clustered(spark: SparkSession, path: str, columns: Iterable[str],
                   partition_by: Sequence[str] = (), **equals: str) -> DataFrame:
    """The table's ``columns``, unchanged; with ``equals``, only rows with these values.

    Values of curve columns choose the files to open. A filter on a partition column, given
    here or applied later, reads only its folders.
    """
    columns = list(columns)
    chosen = {c: value for c, value in equals.items() if c not in partition_by}
    files = files_with(spark, path, **chosen) if chosen else [path]
    stored = spark.read.option("basePath", path).parquet(*files or [path])
    rows = stored.select(*[F.expr(f"substring(`{_folder(c)}`, 2)").alias(c)
                           if c in partition_by else F.col(c) for c in columns])
    for c, value in equals.items():
        rows = rows.where(F.col(c) == value)
    return rows if files else rows.limit(0)
