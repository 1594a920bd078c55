"""Labelled documents, for fitting classifiers: all labels, and bounded samples."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# No classifier here needs more rows; the sample is taken by hash, whatever the table's size.
SAMPLE_ROWS = 20_000


def in_fold(doc_id: str, folds: int, fold: int) -> Column:
    """Whether a document lies in a fold, by the checksum of its id's digits."""
    return F.pmod(F.crc32(F.col(doc_id).cast("string").cast("binary")), F.lit(folds)) == fold


def known_labels(labels: DataFrame, label: str, held_out: tuple[int, int] | None = None
                 ) -> DataFrame:
    """``doc_id`` and ``label`` of all rows in which neither is null.

    ``held_out`` is ``(folds, fold)``: no label of that fold is read.
    """
    known = labels.select("doc_id", F.col(label).cast("int").alias("label")).dropna()
    return known.where(~in_fold("doc_id", *held_out)) if held_out else known


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str,
                    held_out: tuple[int, int] | None = None, rows: int = SAMPLE_ROWS) -> DataFrame:
    """``doc_id``, ``text`` and ``label`` (0 or 1) of at most ``rows`` labelled documents."""
    chosen = known_labels(labels, label, held_out).orderBy(F.xxhash64("doc_id"), "doc_id").limit(rows)
    # At most ``rows`` rows of two numbers are broadcast.
    return docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
