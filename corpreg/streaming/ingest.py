"""Incremental ingest: shard archives appended to their tables as they land.

The stream of a landing folder (:func:`corpreg.sources.zipped.stream_shards`) hands each
micro-batch's parsed archives to :func:`process_batch`. Every output of batch ``b`` is written
to a ``batch=<b>`` folder in overwrite mode. The stream remembers which files form batch ``b``,
so a batch replayed after a stop rewrites the same folders with the same rows: each good
archive's rows land once, and a restart resumes without loss or repeats.

Layout under ``out_root``: ``<table>/batch=<b>/`` for the rows of good archives,
``_ledger/batch=<b>/`` for one outcome row per (archive, table) routing,
``_staged/batch=<b>/`` for the parsed batch.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from corpreg.sources import archives as arc
from corpreg.sources.zipped import stream_shards
from corpreg.specs import REGISTRY, TableSpec


def process_batch(parsed: DataFrame, batch_id: int, out_root: str,
                  specs: Iterable[TableSpec] = REGISTRY) -> None:
    """Write the rows and the ledger of one micro-batch of parsed archives, idempotently."""
    spark = parsed.sparkSession
    out_root = out_root.rstrip("/")
    stage_dir = f"{out_root}/_staged/batch={batch_id}"
    arc.stage(parsed, stage_dir)
    parsed = arc.read_stage(spark, stage_dir)
    ledger = arc.statuses(parsed)
    ledger.write.mode("overwrite").parquet(f"{out_root}/_ledger/batch={batch_id}")
    tables = {r["table"] for r in ledger.where(F.col("status") == "ok").select("table")
              .distinct().collect()}
    for spec in specs:
        if spec.name in tables:
            rows = arc.good_rows(parsed, spec)
            rows.write.mode("overwrite").parquet(f"{out_root}/{spec.name}/batch={batch_id}")


def start_ingest(spark: SparkSession, landing: str, out_root: str, checkpoint: str,
                 specs: Iterable[TableSpec] = REGISTRY, available_now: bool = True
                 ) -> StreamingQuery:
    """Start ingesting what lands in ``landing``; ``available_now`` stops once all is taken in."""
    specs = list(specs)
    writer = (stream_shards(spark, landing, f"{checkpoint.rstrip('/')}-files", specs).writeStream
              .foreachBatch(lambda parsed, b: process_batch(parsed, b, out_root, specs))
              .option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


LEDGER_SCHEMA = T.StructType([
    T.StructField("path", T.StringType()), T.StructField("table", T.StringType()),
    T.StructField("status", T.StringType()), T.StructField("reason", T.StringType()),
    T.StructField("n_rows", T.LongType()), T.StructField("batch", T.LongType()),
])


def ingest_tally(spark: SparkSession, out_root: str) -> DataFrame:
    """Per table with a routed archive: archives, good archives and rows, from the ledger.

    Only batches the stream committed are present; a batch replayed after a
    stop has replaced its own folder, so nothing is counted twice.
    """
    ledger = spark.read.schema(LEDGER_SCHEMA).parquet(f"{out_root.rstrip('/')}/_ledger")
    return (ledger.groupBy("table")
            .agg(F.count(F.lit(1)).alias("n_archives"),
                 F.count(F.when(F.col("status") == "ok", 1)).alias("n_good"),
                 F.coalesce(F.sum(F.when(F.col("status") == "ok", F.col("n_rows"))),
                            F.lit(0)).cast("bigint").alias("n_rows")))


def read_ingested(spark: SparkSession, out_root: str, spec: TableSpec) -> DataFrame:
    """All rows appended to one table so far, raw columns in order."""
    return spark.read.parquet(f"{out_root.rstrip('/')}/{spec.name}").select(*spec.columns)
