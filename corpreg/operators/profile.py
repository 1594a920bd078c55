"""Table profiling: row counts, layout, column statistics and previews.

Each function takes named DataFrames and returns one small DataFrame. Table
metadata (column names and types) comes from schemas on the driver; every
figure computed from rows is a Spark aggregate.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F


def _union(parts: list[DataFrame]) -> DataFrame:
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def count_rows(tables: Mapping[str, DataFrame]) -> DataFrame:
    """One row per table: ``table`` and ``n_rows`` (repeats and null rows included)."""
    return _union([df.agg(F.count(F.lit(1)).alias("n_rows"))
                   .select(F.lit(name).alias("table"), "n_rows")
                   for name, df in tables.items()])


def stored_bytes(spark: SparkSession, paths: Mapping[str, str]) -> DataFrame:
    """Stored size of each table: the summed length of its files, read from the listing only."""
    parts = []
    for name, path in paths.items():
        listing = (spark.read.format("binaryFile").option("recursiveFileLookup", "true")
                   .load(path).select("length"))
        parts.append(listing.agg(F.coalesce(F.sum("length"), F.lit(0)).cast("bigint")
                                 .alias("bytes")).select(F.lit(name).alias("table"), "bytes"))
    return _union(parts)


def profile_tables(spark: SparkSession, tables: Mapping[str, DataFrame],
                   paths: Mapping[str, str]) -> DataFrame:
    """Per (table, column): rows, column count, stored bytes, position, name and type."""
    layout = [(name, len(df.columns), i + 1, f.name, f.dataType.simpleString())
              for name, df in tables.items() for i, f in enumerate(df.schema.fields)]
    meta = spark.createDataFrame(
        layout, "table string, n_cols int, position int, column string, type string")
    return (meta.join(count_rows(tables), "table").join(stored_bytes(spark, paths), "table")
            .select("table", "n_rows", "n_cols", "bytes", "position", "column", "type"))


def _unpivot(df: DataFrame, columns: list[str]) -> DataFrame:
    pairs = F.array(*[F.struct(F.lit(c).alias("column"), F.col(c).cast("string").alias("value"))
                      for c in columns])
    return df.select(F.inline(pairs))


def column_stats(df: DataFrame, columns: Iterable[str] | None = None) -> DataFrame:
    """Exact per-column statistics: null fraction, distinct non-null values, mean width.

    An empty table has null fractions and widths.

    Counts and widths come from one aggregate pass. Distinct counts come from
    the unpivoted ``(column, value)`` pairs, deduplicated map-side before the
    shuffle, then counted per column: no per-column ``count(distinct)``
    expansion of the table.
    """
    columns = list(columns if columns is not None else df.columns)
    aggs = [F.count(F.lit(1)).alias("_rows")]
    for i, c in enumerate(columns):
        aggs += [F.count(F.col(c)).alias(f"_nn{i}"),
                 F.avg(F.char_length(F.col(c).cast("string"))).alias(f"_w{i}")]
    totals = df.agg(*aggs)
    per_col = totals.select(F.inline(F.array(*[
        F.struct(F.lit(c).alias("column"),
                 (1 - F.try_divide(f"_nn{i}", "_rows")).alias("null_fraction"),
                 F.col(f"_w{i}").alias("avg_width"))
        for i, c in enumerate(columns)])))
    distinct = (_unpivot(df, columns).where(F.col("value").isNotNull())
                .distinct()
                .groupBy("column").agg(F.count(F.lit(1)).alias("n_distinct")))
    return (per_col.join(distinct, "column", "left")
            .select("column", F.col("null_fraction").cast("double").alias("null_fraction"),
                    F.coalesce("n_distinct", F.lit(0)).cast("bigint").alias("n_distinct"),
                    F.col("avg_width").cast("double").alias("avg_width")))


def column_stats_approx(df: DataFrame, columns: Iterable[str] | None = None,
                        log_size: int = 11) -> DataFrame:
    """Estimated distinct non-null values per column, from HyperLogLog sketches.

    One aggregate pass; each task keeps one small sketch per column and only
    sketches cross the shuffle. A sketch of ``2 ** log_size`` registers has a relative standard
    error of about ``0.8 / sqrt(2 ** log_size)``: 1.8% by default.
    """
    columns = list(columns if columns is not None else df.columns)
    est = df.agg(*[F.hll_sketch_estimate(F.hll_sketch_agg(F.col(c).cast("string"), F.lit(log_size)))
                   .alias(f"_d{i}") for i, c in enumerate(columns)])
    return est.select(F.inline(F.array(*[
        F.struct(F.lit(c).alias("column"), F.col(f"_d{i}").cast("double").alias("approx_distinct"))
        for i, c in enumerate(columns)])))


def preview_rows(tables: Mapping[str, DataFrame], n: int = 3) -> DataFrame:
    """First ``n`` rows of each table, ordered by all columns, as column-value pairs.

    Ordering by every column (ascending, nulls first) makes the preview
    repeatable; ``orderBy().limit()`` plans as a top-k per task.
    """
    parts = []
    for name, df in tables.items():
        cols = df.columns
        order = [F.col(c).asc_nulls_first() for c in cols]
        top = df.orderBy(*order).limit(n)
        numbered = top.withColumn("row", F.row_number().over(Window.orderBy(*order)))
        cells = F.array(*[F.struct(F.lit(i + 1).alias("position"), F.lit(c).alias("column"),
                                   F.col(c).cast("string").alias("value"))
                          for i, c in enumerate(cols)])
        parts.append(numbered.select(F.lit(name).alias("table"), F.col("row").cast("int"),
                                     F.inline(cells)))
    return _union(parts)
