"""Corpus preparation: drop toxic, poor and repeated documents, then pack the rest.

Each stage takes ``(spark, docs, root)``: the documents that the stage before it kept,
and the folder of tables that holds the labels. All but the last return documents.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from corpreg.llm import jaccard, packing, quality, toxicity
from corpreg.llm.staging import staged, table


def without_toxic(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents that the toxicity classifier doesn't reject."""
    return toxicity.drop_toxic(docs, table(spark, root, "labels"))


def good_quality(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents that the quality classifier accepts."""
    return quality.keep_good(docs, table(spark, root, "labels"))


def without_near_duplicates(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """One document of each group whose sets of five-word shingles are 80% alike."""
    return jaccard.drop_near_duplicates(docs)


def packed(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Pieces of the documents in training sequences."""
    return packing.packed_documents(docs)


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("toxicity", without_toxic),
    ("quality", good_quality),
    ("near_duplicates", without_near_duplicates),
    ("packing", packed),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Apply all stages to ``documents``, each on the written output of the one before."""
    docs = table(spark, root, "documents")
    for name, stage in STAGES[:-1]:
        docs = staged(stage(spark, docs, root), name)
    return STAGES[-1][1](spark, docs, root)
