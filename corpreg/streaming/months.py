"""Monthly dumps as a stream: every table at its newest month, with statistics kept current.

Archives of several months arrive in any order, some of them late. A batch's archives are parsed
once. Rows go to ``<table>/batch=<b>/period=<month>``, outcomes to ``_ledger/batch=<b>`` and
column statistics to ``_stats/batch=<b>``; a batch that is replayed after a stop replaces its own
folders, so nothing is lost or counted twice. Which month a table shows follows from the
ledger alone: the greatest with a good archive. A late older month is stored without being shown.

Statistics are kept as sketches that can be combined, so those of a month, or of all months
together, never need older archives again.
"""

from __future__ import annotations

from collections.abc import Iterable
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from corpreg.plans.months import period_of
from corpreg.sources import archives as arc
from corpreg.specs import REGISTRY, TableSpec
from corpreg.streaming.ingest import LEDGER_SCHEMA

# 2**12 registers: distinct counts are within 2% two times of three, and hardly ever off by 6%.
SKETCH_BITS = 12
STATS_SCHEMA = ("`table` string, period string, `column` string, n_rows long, n_nulls long, "
                "sketch binary, batch long")


def column_sketches(parsed: DataFrame, spec: TableSpec) -> DataFrame:
    """Counts and distinct-value sketches of a table's good rows, by month and column."""
    rows = arc.good_rows(parsed, spec).withColumn("period", period_of(F.col("path")))
    columns = [F.struct(F.lit(c).alias("column"), F.count(F.lit(1)).alias("n_rows"),
                        F.count_if(F.col(c).isNull()).alias("n_nulls"),
                        F.hll_sketch_agg(c, F.lit(SKETCH_BITS)).alias("sketch"))
               for c in spec.columns]
    return rows.groupBy("period").agg(F.array(*columns).alias("c")).select(
        F.lit(spec.name).alias("table"), "period", F.inline("c"))


def process_months(batch: DataFrame, batch_id: int, out_root: str,
                   specs: Iterable[TableSpec] = REGISTRY) -> None:
    """Store one batch of archives; all that it writes lies in folders of its own."""
    spark, specs = batch.sparkSession, list(specs)
    monthly = batch.where(period_of(F.col("path")).isNotNull())
    stage = f"{out_root}/_staged/batch={batch_id}"
    arc.stage(arc.parse_archives(arc.route_archives(monthly, specs), specs), stage)
    parsed = arc.read_stage(spark, stage)
    ledger = arc.statuses(parsed)
    good = {r.table for r in ledger.where("status = 'ok'").select("table").distinct().collect()}
    tables = [spec for spec in specs if spec.name in good]
    for spec in tables:
        (arc.good_rows(parsed, spec).select(*spec.columns, period_of(F.col("path")).alias("period"))
         .write.mode("overwrite").partitionBy("period")
         .parquet(f"{out_root}/{spec.name}/batch={batch_id}"))
    if tables:
        reduce(DataFrame.unionByName, [column_sketches(parsed, spec) for spec in tables]) \
            .write.mode("overwrite").parquet(f"{out_root}/_stats/batch={batch_id}")
    # The ledger comes last: readers see a batch's rows only once it is written.
    ledger.write.mode("overwrite").parquet(f"{out_root}/_ledger/batch={batch_id}")


def start_months(stream: DataFrame, out_root: str, checkpoint: str,
                 specs: Iterable[TableSpec] = REGISTRY) -> StreamingQuery:
    """Take in what has arrived, then stop. Started again, it goes on with what came since.

    ``stream`` has ``path`` and either ``content`` or a ``location`` that executors can read.
    """
    specs, out_root = list(specs), out_root.rstrip("/")
    return (stream.writeStream.foreachBatch(lambda df, b: process_months(df, b, out_root, specs))
            .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())


def monthly_ledger(spark: SparkSession, out_root: str) -> DataFrame:
    """The outcome of every archive so far, with its month."""
    return (spark.read.schema(LEDGER_SCHEMA).parquet(f"{out_root.rstrip('/')}/_ledger")
            .withColumn("period", period_of(F.col("path"))))


def current_months(spark: SparkSession, out_root: str) -> DataFrame:
    """Each table's newest month with a good archive, and that month's archives and rows."""
    good = F.col("status") == "ok"
    months = monthly_ledger(spark, out_root).groupBy("table", "period").agg(
        F.count(F.lit(1)).alias("n_archives"), F.count_if(good).alias("n_good"),
        F.coalesce(F.sum(F.when(good, F.col("n_rows"))), F.lit(0)).alias("n_rows"))
    newest = F.max_by(F.struct("period", "n_archives", "n_good", "n_rows"), "period")
    return months.where("n_good > 0").groupBy("table").agg(newest.alias("m")).select("table", "m.*")


def read_current(spark: SparkSession, out_root: str, spec: TableSpec) -> DataFrame:
    """The rows of a table's newest month; none if it has no good archive yet."""
    ledger = monthly_ledger(spark, out_root).where((F.col("table") == spec.name)
                                                   & (F.col("status") == "ok"))
    month = ledger.agg(F.max("period")).first()[0]
    if month is None:
        return spark.createDataFrame([], spec.schema)
    batches = [r.batch for r in ledger.where(F.col("period") == month).select("batch")
               .distinct().collect()]
    folder = f"{out_root.rstrip('/')}/{spec.name}"
    return (spark.read.schema(spec.schema).option("basePath", folder)
            .parquet(*[f"{folder}/batch={b}/period={month}" for b in batches])
            .select(*spec.columns))


def combined_stats(spark: SparkSession, out_root: str) -> DataFrame:
    """Statistics of every column by month, and over all months in rows with a null ``period``.

    ``approx_distinct`` counts a value once, however many archives or months hold it.
    """
    stored = spark.read.schema(STATS_SCHEMA).parquet(f"{out_root.rstrip('/')}/_stats")
    figures = [F.sum("n_rows").alias("n_rows"), F.sum("n_nulls").alias("n_nulls"),
               F.hll_sketch_estimate(F.hll_union_agg("sketch")).cast("double")
               .alias("approx_distinct")]
    by_month = stored.groupBy("table", "period", "column").agg(*figures)
    overall = stored.groupBy("table", "column").agg(*figures).withColumn(
        "period", F.lit(None).cast("string"))
    return by_month.unionByName(overall)
