"""One month from zipped shards to the searchable company collection."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from corpreg.catalog import read_table
from corpreg.operators.documents import build_documents
from corpreg.plans.documents import DOCUMENT_TABLES, publish
from corpreg.plans.ingest import refresh
from corpreg.session import new_run_dir
from corpreg.specs import SPECS


def publish_month(manifest: DataFrame, target: str) -> DataFrame:
    """Consolidate the archives of ``manifest`` and publish their companies below ``target``.

    ``target`` gets the tables with the ledger of every archive (``tables``), the documents as
    a versioned collection and as JSON Lines, and the search index. A table without a good
    archive counts as empty; rows without a company root give no document. The collection
    changes only once the new one is complete. Returns the stored documents.
    """
    spark = manifest.sparkSession
    done = {r["table"] for r in refresh(manifest, f"{target}/tables").collect() if r.replaced}
    tables = [spark.read.schema(SPECS[name].schema).parquet(f"{target}/tables/{name}")
              if name in done else spark.createDataFrame([], SPECS[name].schema)
              for name in DOCUMENT_TABLES]
    companies, *others = tables
    return publish(build_documents(companies.where("cnpj_basico IS NOT NULL"), *others), target)


def run_month(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Turn the month's shard archives into the company collection; a row per company."""
    stored = publish_month(read_table(spark, root, "archives"), target or new_run_dir(spark, "month"))
    return stored.select(
        "_id", "razao_social", "capital_social",
        F.col("natureza_juridica.descricao").alias("natureza"),
        F.size("estabelecimentos").cast("long").alias("n_establishments"),
        F.size("socios").cast("long").alias("n_partners"),
        F.col("simples.optante_simples").alias("optante_simples"))
