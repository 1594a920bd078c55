"""Approximate nearest neighbours by multi-index hashing of learned binary codes.

A rotation learned on a sample turns vectors into codes of ``BITS`` bits in which near
vectors differ in few places. Codes are cut into substrings, each with its own index. If two
codes differ in at most ``r`` bits, one of their ``PARTS`` substrings differs in at most
``r / PARTS``, so looking up all such substrings finds every code within ``r``. What is
found is ranked by the inner product of the vectors themselves.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from corpreg.llm.staging import staged, table

BITS, PARTS = 64, 4
# Rows that the rotation and the radius are learned on; all rows are indexed.
SAMPLE_ROWS = 20_000
# Share of true neighbours in the sample that must lie within the radius.
WITHIN = 0.98
# Vectors and queries that meet in one task.
BLOCK_ROWS = 10_000


def usable(vector: Column) -> Column:
    """Whether a vector has direction and only finite components."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


@dataclass(frozen=True)
class Codes:
    """A learned code: centre, rotation, longest vector, and the radius to search."""

    centre: np.ndarray
    rotation: np.ndarray
    longest: float
    radius: int

    def encode(self, vectors: np.ndarray, queries: bool = False) -> np.ndarray:
        """Codes as integers.

        Vectors get one more component that makes all equally long, queries a zero, so that
        the largest inner product becomes the smallest angle.
        """
        rest = np.zeros(len(vectors)) if queries else np.sqrt(np.maximum(
            self.longest**2 - (vectors**2).sum(axis=1), 0))
        signs = (np.column_stack([vectors, rest]) - self.centre) @ self.rotation > 0
        return np.packbits(signs, axis=1).view(np.uint64).ravel()


def learn_codes(sample: np.ndarray, longest: float, neighbours: int) -> Codes:
    """Alternate between codes and the rotation that fits them best, then measure the radius."""
    rest = np.sqrt(np.maximum(longest**2 - (sample**2).sum(axis=1), 0))
    points = np.column_stack([sample, rest])
    centre = points.mean(axis=0)
    _, axes = np.linalg.eigh(np.cov(points.T) if len(points) > 1 else np.eye(points.shape[1]))
    rng = np.random.default_rng(0)
    # More bits than dimensions: further bits are random mixtures of all axes.
    extra = rng.normal(size=(points.shape[1], max(0, BITS - points.shape[1])))
    axes = np.column_stack([axes[:, ::-1], extra / np.sqrt(points.shape[1])])[:, :BITS]
    low = (points - centre) @ axes
    turn = np.linalg.qr(rng.normal(size=(BITS, BITS)))[0]
    for _ in range(30):
        left, _, right = np.linalg.svd(np.sign(low @ turn).T @ low)
        turn = (left @ right).T
    codes = Codes(centre, axes @ turn, longest, BITS)

    asked = sample[:500]
    scores = asked @ sample.T
    scores[np.arange(len(asked)), np.arange(len(asked))] = -np.inf
    nearest = np.argsort(-scores, axis=1)[:, :min(neighbours, max(len(sample) - 1, 1))]
    far = np.bitwise_count(codes.encode(asked, queries=True)[:, None]
                           ^ codes.encode(sample)[nearest])
    return Codes(centre, codes.rotation, longest, int(np.quantile(far, WITHIN, method="higher")))


class MultiIndex:
    """The rows of one block by each substring of their codes."""

    def __init__(self, codes: np.ndarray):
        self.codes = codes
        self.indexes = []
        for part in codes.view(np.uint16).reshape(-1, PARTS).T:
            values, counts = np.unique(part, return_counts=True)
            self.indexes.append((values, counts, np.argsort(part, kind="stable")))

    def within(self, code: np.uint64, radius: int) -> np.ndarray:
        """All rows whose codes differ from ``code`` in at most ``radius`` bits."""
        found = np.zeros(len(self.codes), bool)
        parts = np.array([code]).view(np.uint16)
        for part, (values, counts, rows) in zip(parts, self.indexes):
            near = np.bitwise_count(values ^ part) <= radius // PARTS
            found[rows[np.repeat(near, counts)]] = True
        rows = np.flatnonzero(found)
        return rows[np.bitwise_count(self.codes[rows] ^ code) <= radius]


def nearest_vectors(vectors: DataFrame, queries: Column, neighbours: int = 20) -> DataFrame:
    """The ``neighbours`` nearest other rows of each row of ``vectors`` that ``queries`` selects.

    ``vectors`` has ``vec_id`` and ``embedding``. Returns ``query_id``, ``rank``, ``vec_id`` and
    ``score``, the inner product; ties go to the smaller ``vec_id``. Unusable vectors take no
    part. Queries and vectors meet block by block, each pair of blocks in one task; where
    the radius holds too few rows of a block, it is widened until it holds enough or all.
    """
    rows = staged(vectors.select("vec_id", F.col("embedding").cast("array<double>").alias("v"))
                  .where(usable(F.col("v")) & F.col("vec_id").isNotNull()), "vectors")
    norm = F.sqrt(F.aggregate("v", F.lit(0.0), lambda total, x: total + x * x))
    size = rows.agg(F.count(F.lit(1)).alias("n"), F.max(norm).alias("longest"),
                    F.count(F.when(queries, 1)).alias("queries")).first()
    schema = "query_id long, vec_id long, score double"
    spark = vectors.sparkSession
    if not size["queries"]:
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    sample = rows.orderBy(F.xxhash64("vec_id"), "vec_id").limit(SAMPLE_ROWS).toPandas()
    codes = learn_codes(np.stack(sample["v"]), size["longest"], neighbours)

    def meet(asked: pd.DataFrame, block: pd.DataFrame) -> pd.DataFrame:
        if not len(asked) or not len(block):
            return pd.DataFrame({"query_id": [], "vec_id": [], "score": []})
        points, ids = np.stack(block["v"]), block["vec_id"].to_numpy()
        index, found = MultiIndex(codes.encode(points)), []
        wanted = np.stack(asked["v"])
        for query, vector, code in zip(asked["vec_id"].tolist(), wanted,
                                       codes.encode(wanted, queries=True)):
            radius = codes.radius
            near = index.within(code, radius)
            while len(near) <= neighbours and radius < BITS:
                radius += PARTS
                near = index.within(code, radius)
            near = near[ids[near] != query]
            scores = points[near] @ vector
            best = np.lexsort((ids[near], -scores))[:neighbours]
            found.append(pd.DataFrame({"query_id": query, "vec_id": ids[near][best],
                                       "score": scores[best]}))
        return pd.concat(found)

    def dealt(part: DataFrame, own: str, count: int, other: str, others: int) -> DataFrame:
        return (part.withColumn(own, F.pmod(F.xxhash64("vec_id"), F.lit(count)))
                .withColumn(other, F.explode(F.sequence(F.lit(0).cast("long"),
                                                        F.lit(others - 1).cast("long"))))
                .groupBy("asked", "block"))

    ask, blocks = 1 + size["queries"] // BLOCK_ROWS, 1 + size["n"] // BLOCK_ROWS
    met = (dealt(rows.where(queries), "asked", ask, "block", blocks)
           .cogroup(dealt(rows, "block", blocks, "asked", ask)).applyInPandas(meet, schema))
    order = Window.partitionBy("query_id").orderBy(F.col("score").desc(), "vec_id")
    return (met.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= neighbours)
            .select("query_id", "rank", "vec_id", "score"))


def embedding_neighbours(spark: SparkSession, root: str) -> DataFrame:
    """The 20 nearest of all ``embeddings`` to each whose id is divisible by 20."""
    return nearest_vectors(table(spark, root, "embeddings"), F.col("vec_id") % 20 == 0)
