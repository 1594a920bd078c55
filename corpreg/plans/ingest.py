"""Ingest jobs: discover, route and parse shard archives, and refresh the tables.

The input is an archive manifest: one row per file of a shard folder tree,
with its relative ``path``, ``modified``, ``length`` and either the file's
bytes (``content``) or a ``location`` executors can read
(:func:`corpreg.sources.archives.list_archive_folder`). Parsing runs once per
job and is staged to Parquet under the session's checkpoint folder; the
ledger, the tables and the tallies are all read from that stage.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from corpreg.catalog import read_table
from corpreg.sinks.files import check_format, write_table
from corpreg.session import new_run_dir
from corpreg.sources import archives as arc
from corpreg.specs import (ESTABELECIMENTOS, REGISTRY, REGISTRY_DIALECT, SOCIOS, Dialect,
                           TableSpec)


def _manifest(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "archives")


def staged_parse(manifest: DataFrame, specs: Iterable[TableSpec] = REGISTRY,
                 stage_dir: str | None = None, dialect: Dialect = REGISTRY_DIALECT) -> DataFrame:
    """Route and parse every archive of ``manifest`` once; return the staged output.

    Archives named by location are spread over tasks by path, so one task opens few of
    them. Archives stored in the manifest are parsed where they are read: their bytes
    never cross a shuffle.
    """
    spark = manifest.sparkSession
    specs = list(specs)
    stage_dir = stage_dir or new_run_dir(spark, "parsed")
    routed = arc.route_archives(manifest, specs)
    if "content" not in routed.columns:
        routed = routed.repartition(int(spark.conf.get("spark.sql.shuffle.partitions")), "path")
    parsed = arc.parse_archives(routed, specs, dialect)
    arc.stage(parsed, stage_dir)
    return arc.read_stage(spark, stage_dir)


def discover_archives(spark: SparkSession, root: str) -> DataFrame:
    """Every ``.zip`` file of the shard folder: path, name and size; no content read."""
    return arc.discover_archives(_manifest(spark, root))


DISCOVER_ARCHIVES_SQL = """
SELECT path, regexp_extract(path, '[^/]*$') AS name, length AS size FROM archives
WHERE suffix(regexp_extract(path, '[^/]*$'), '.zip')
"""


def route_archives(spark: SparkSession, root: str) -> DataFrame:
    """Each ``.zip`` file with every table whose prefix starts its stem."""
    return arc.route_archives(_manifest(spark, root).select("path")).select("path", "table")


_ROUTES_SQL = "(VALUES " + ", ".join(f"('{s.name}', '{s.prefix}')" for s in REGISTRY) + \
    ") AS t(tbl, prefix)"

ROUTE_ARCHIVES_SQL = f"""
SELECT a.path, t.tbl AS "table" FROM archives a, {_ROUTES_SQL}
WHERE suffix(regexp_extract(a.path, '[^/]*$'), '.zip')
  AND starts_with(split_part(regexp_extract(a.path, '[^/]*$'), '.', 1), t.prefix)
"""


def scan_zip_csv(spark: SparkSession, root: str) -> DataFrame:
    """Raw rows of the good archives routed to socios, tagged with path and record."""
    parsed = staged_parse(_manifest(spark, root), [SOCIOS])
    return arc.good_rows(parsed, SOCIOS)


def archive_ledger(spark: SparkSession, root: str) -> DataFrame:
    """One row per (archive, table) routing: status, failure reason and record count."""
    return arc.statuses(staged_parse(_manifest(spark, root)))


def ledger_summary(spark: SparkSession, root: str) -> DataFrame:
    """Routings counted by status and reason, with the rows of the loaded ones."""
    ledger = arc.statuses(staged_parse(_manifest(spark, root)))
    return (ledger.groupBy("status", "reason")
            .agg(F.count(F.lit(1)).alias("n"),
                 F.sum(F.when(F.col("status") == "ok", F.col("n_rows"))).cast("bigint")
                 .alias("rows")))


def merge_shards(spark: SparkSession, root: str) -> DataFrame:
    """The bag union of the records of every good estabelecimentos archive."""
    parsed = staged_parse(_manifest(spark, root), [ESTABELECIMENTOS])
    return arc.good_rows(parsed, ESTABELECIMENTOS).select(*ESTABELECIMENTOS.columns)


def refresh(manifest: DataFrame, out_root: str, fmt: str = "parquet",
            specs: Iterable[TableSpec] = REGISTRY, stage_dir: str | None = None) -> DataFrame:
    """Consolidate each table's good shards into ``out_root/<table>``; return the tally.

    The format is checked before any work. Archives are parsed once; each
    table with at least one good archive is rewritten whole from the rows of
    its good archives (raw columns, all text, empty fields null), so a rerun
    gives the same tables. A table without a good archive keeps its previous
    output. The ledger of every routing is written to ``out_root/_ledger``.
    """
    check_format(fmt)
    specs = list(specs)
    spark = manifest.sparkSession
    parsed = staged_parse(manifest, specs, stage_dir)
    ledger = arc.statuses(parsed)
    ledger.write.mode("overwrite").parquet(f"{out_root.rstrip('/')}/_ledger")
    ledger = spark.read.parquet(f"{out_root.rstrip('/')}/_ledger")
    tally = (ledger.groupBy("table")
             .agg(F.count(F.lit(1)).alias("n_archives"),
                  F.count(F.when(F.col("status") == "ok", 1)).alias("n_good"),
                  F.coalesce(F.sum(F.when(F.col("status") == "ok", F.col("n_rows"))),
                             F.lit(0)).cast("bigint").alias("n_rows")))
    good = {r["table"] for r in tally.where(F.col("n_good") > 0).select("table").collect()}
    for spec in specs:
        if spec.name in good:
            rows = arc.good_rows(parsed, spec).select(*spec.columns)
            write_table(rows, f"{out_root.rstrip('/')}/{spec.name}", fmt)
    names = spark.createDataFrame([(s.name,) for s in specs], "table string")
    return (names.join(tally, "table", "left")
            .select("table", F.coalesce("n_archives", F.lit(0)).cast("bigint").alias("n_archives"),
                    F.coalesce("n_good", F.lit(0)).cast("bigint").alias("n_good"),
                    F.coalesce("n_rows", F.lit(0)).cast("bigint").alias("n_rows"),
                    (F.coalesce("n_good", F.lit(0)) > 0).alias("replaced")))


def refresh_tables(spark: SparkSession, root: str, out_root: str | None = None,
                   fmt: str = "parquet") -> DataFrame:
    """Refresh every registry table from the folder's shard archives."""
    check_format(fmt)
    out_root = out_root or new_run_dir(spark, "tables")
    tally = refresh(_manifest(spark, root), out_root, fmt)
    # The tally is tiny; materialise it so the returned frame does not re-run the job.
    return spark.createDataFrame(tally.collect(), tally.schema)
