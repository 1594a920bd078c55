"""A document collection stored as versioned Parquet folders with a commit log.

``<root>/v-<id>/`` holds one version of the documents; ``<root>/_commits/``
holds one small text file per replace, naming the version it made current.
Readers take the greatest commit, so a replace is one small file appearing:
readers see the old documents or the new ones, never a mix, and a failed or
refused load leaves the previous version current.

The unique-id check runs on the written version, reading only its ``_id``
column, so the documents are built once. A version that fails the check was
made by this run and is removed again.
"""

from __future__ import annotations

import time
import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from corpreg.sinks.files import remove_own_output

# Entries of the search index that one task sorts and writes.
INDEX_ENTRIES = 500_000


@dataclass(frozen=True)
class ReplaceResult:
    n_documents: int
    n_ids: int
    replaced: bool
    version: str | None


def _commits(root: str) -> str:
    return f"{root.rstrip('/')}/_commits"


def current_version(spark: SparkSession, root: str) -> str | None:
    """Path of the current version of the collection at ``root``; None if never loaded."""
    try:
        log = spark.read.text(_commits(root))
    except Exception as exc:  # no commit folder yet
        if "PATH_NOT_FOUND" in str(exc) or "does not exist" in str(exc):
            return None
        raise
    last = log.agg(F.max("value")).first()[0]
    return None if last is None else last.split("\t", 1)[1]


def read_collection(spark: SparkSession, root: str) -> DataFrame:
    """The documents of the current version; fails if the collection was never loaded."""
    version = current_version(spark, root)
    if version is None:
        raise FileNotFoundError(f"collection {root} has no committed version")
    return spark.read.parquet(version)


def id_counts(docs: DataFrame, id_col: str = "_id") -> tuple[int, int]:
    """(documents, distinct ids) in one shuffle: ids are counted per value first."""
    per_id = docs.groupBy(id_col).agg(F.count(F.lit(1)).alias("_n"))
    row = per_id.agg(F.coalesce(F.sum("_n"), F.lit(0)).alias("docs"),
                     F.count(F.lit(1)).alias("ids")).first()
    return int(row["docs"]), int(row["ids"])


def replace_collection(docs: DataFrame, root: str, id_col: str = "_id") -> ReplaceResult:
    """Replace the whole collection at ``root`` by ``docs``, or refuse if an id repeats.

    The documents are written to a new version folder, the ids of that
    folder are checked, and only a version with unique ids is committed. The
    previous version stays current when the load is refused or fails.
    """
    spark = docs.sparkSession
    root = root.rstrip("/")
    version = f"{root}/v-{uuid.uuid4().hex}"
    docs.write.mode("errorifexists").parquet(version)
    n_docs, n_ids = id_counts(spark.read.parquet(version).select(id_col), id_col)
    if n_docs != n_ids:
        remove_own_output(spark, version)
        return ReplaceResult(n_docs, n_ids, False, None)
    stamp = f"{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"
    (spark.createDataFrame([(f"{stamp}\t{version}",)], "value string").coalesce(1)
     .write.mode("append").text(_commits(root)))
    return ReplaceResult(n_docs, n_ids, True, version)


def publish_index(entries: DataFrame, path: str) -> None:
    """Write search entries (``field``, ``value``, ``_id``), replacing the index at ``path``.

    Rows are dealt by ranges of all three columns, so a value that half of all documents
    share is spread over tasks like any other. The number of tasks follows that of entries, which
    are small: by their size alone, a few tasks would get them all.
    """
    order = ["field", "value", "_id"]
    tasks = 1 + entries.count() // INDEX_ENTRIES
    (entries.repartitionByRange(tasks, *order).sortWithinPartitions(*order)
     .write.mode("overwrite").partitionBy("field").parquet(path))
