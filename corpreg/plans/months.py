"""Jobs over several monthly dumps: what changed from each month to the next.

A manifest of landed archives has one folder per month, ``YYYY-MM``; files elsewhere are ignored.
A month counts for a table only if it has archives for it and all of them are good,
so that a missing shard never looks like companies that left.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from corpreg.catalog import read_table
from corpreg.plans.ingest import staged_parse
from corpreg.sources import archives as arc
from corpreg.specs import EMPRESAS, TableSpec


def period_of(path: Column) -> Column:
    """The month that an archive's first folder names; null for any other folder."""
    month = F.regexp_extract(path, "^([0-9]{4}-[0-9]{2})/", 1)
    return F.when(month != "", month)


def complete_months(manifest: DataFrame, spec: TableSpec) -> tuple[DataFrame, list[str]]:
    """A table's rows in all months that count, and these months in order.

    Rows have the table's raw columns and ``month``, the place of their month in the list.
    """
    parsed = staged_parse(manifest.where(period_of(F.col("path")).isNotNull()), [spec])
    # One row a month comes to the driver.
    months = [r.period for r in arc.statuses(parsed)
              .groupBy(period_of(F.col("path")).alias("period"))
              .agg(F.every(F.col("status") == "ok").alias("complete"))
              .where("complete").orderBy("period").collect()]
    place = F.array_position(F.lit(months).cast("array<string>"), period_of(F.col("path"))) - 1
    rows = arc.good_rows(parsed, spec).withColumn("month", place.cast("int")).where("month >= 0")
    return rows.select("month", *spec.columns), months


def changed_sets(rows: DataFrame, months: list[str], key: str) -> DataFrame:
    """What each month changed: ``period``, ``previous``, ``key``, ``change`` and ``fields``.

    A key stands for the set of its distinct records in a month; order and copies don't matter.
    It is ``added``, ``removed`` or ``changed``, and then ``fields`` names the columns whose
    sets of values differ. All months are compared in one pass, shuffled by key once.
    """
    columns = [c for c in rows.columns if c != "month"]
    records = (rows.where(F.col(key).isNotNull()).groupBy(key, "month")
               .agg(F.sort_array(F.collect_set(F.struct(*columns))).alias("records")))
    by_month = Window.partitionBy(key).orderBy("month")
    seen = records.select(
        key, "month", "records", F.lag("records").over(by_month).alias("before"),
        F.coalesce(F.lag("month").over(by_month) == F.col("month") - 1, F.lit(False)).alias("was"),
        F.coalesce(F.lead("month").over(by_month) == F.col("month") + 1, F.lit(False)).alias("stays"))

    def values(records: str, c: str) -> Column:
        return F.sort_array(F.array_distinct(F.col(f"{records}.`{c}`")))

    differing = F.array_compact(F.array(*[
        F.when(~values("records", c).eqNullSafe(values("before", c)), c) for c in columns]))

    def event(when: Column, month: Column, change: str, fields: Column) -> Column:
        return F.when(when, F.struct(month.alias("month"), F.lit(change).alias("change"),
                                     fields.cast("array<string>").alias("fields")))

    month, none = F.col("month"), F.lit(None)
    events = F.array_compact(F.array(
        event(~F.col("was") & (month > 0), month, "added", none),
        event(F.col("was") & ~F.col("records").eqNullSafe(F.col("before")), month, "changed",
              differing),
        event(~F.col("stays") & (month < len(months) - 1), month + 1, "removed", none)))
    names = F.lit(months).cast("array<string>")
    return seen.select(key, F.explode(events).alias("e")).select(
        F.get(names, F.col("e.month")).alias("period"),
        F.get(names, F.col("e.month") - 1).alias("previous"), key, "e.change", "e.fields")


def company_changes(spark: SparkSession, root: str) -> DataFrame:
    """Companies that appeared, disappeared or changed from each monthly dump to the next."""
    rows, months = complete_months(read_table(spark, root, "landings"), EMPRESAS)
    return changed_sets(rows, months, "cnpj_basico")
