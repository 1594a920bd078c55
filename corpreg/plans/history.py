"""All monthly dumps of establishments as one history, without repeating unchanged rows.

The history has a row for each distinct record and unbroken run of months that hold it, with the
run's first and last month. It is kept in one folder per added month: the rows that ended
before stay where they are, and only runs that reached the last month are rewritten.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from corpreg.catalog import read_table
from corpreg.plans.months import complete_months
from corpreg.session import staged
from corpreg.specs import ESTABELECIMENTOS


def build_history(rows: DataFrame, months: list[str]) -> DataFrame:
    """The history of ``rows``, whose ``month`` is a place in ``months``, in one shuffle.

    Within a run, months minus their rank stay the same.
    """
    columns = [c for c in rows.columns if c != "month"]
    held = rows.groupBy(*columns).agg(F.sort_array(F.collect_set("month")).alias("held"))
    runs = held.select(*columns, F.posexplode("held").alias("rank", "month")).groupBy(
        *columns, (F.col("month") - F.col("rank")).alias("run")).agg(
        F.min("month").alias("first"), F.max("month").alias("last"))
    names = F.lit(months).cast("array<string>")
    return runs.select(*columns, F.get(names, F.col("first")).alias("valid_from"),
                       F.get(names, F.col("last")).alias("valid_to"))


def add_month(history: DataFrame, rows: DataFrame, month: str) -> DataFrame:
    """``history`` with a later month's records: runs that reached its last month go on or end.

    Copies of a record count once. Only the open runs meet the new records.
    """
    columns = [c for c in history.columns if c not in ("valid_from", "valid_to")]
    last = history.agg(F.max("valid_to")).first()[0]
    if last is not None and month <= last:
        raise ValueError(f"{month} doesn't follow {last}")
    is_open = F.col("valid_to") == last
    new = rows.select(*columns, F.lit(month).alias("valid_from"), F.lit(month).alias("valid_to"))
    going = history.where(is_open).unionByName(new).groupBy(*columns).agg(
        F.min("valid_from").alias("valid_from"), F.max("valid_to").alias("valid_to"))
    return history.where(~is_open).unionByName(going)


def month_of(history: DataFrame, month: str) -> DataFrame:
    """The distinct records of one past month."""
    return history.where(F.lit(month).between(F.col("valid_from"), F.col("valid_to"))).drop(
        "valid_from", "valid_to")


def establishment_history(spark: SparkSession, root: str) -> DataFrame:
    """The history of establishments over all months that count.

    The months before the last are stored at once, and the last is added to them.
    """
    rows, months = complete_months(read_table(spark, root, "landings"), ESTABELECIMENTOS)
    before = staged(build_history(rows.where(F.col("month") < len(months) - 1), months), "history")
    if not months:
        return before
    last = rows.where(F.col("month") == len(months) - 1).drop("month")
    return staged(add_month(before, last, months[-1]), "history")
