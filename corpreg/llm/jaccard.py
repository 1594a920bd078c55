"""Near duplicates by word-shingle Jaccard similarity: an exact grouped prefix join.

Every text becomes its set of distinct shingles. Sets are compared only if they
share one of their rarest shingles, of which a set needs to show few (its
prefix) for no similar pair to be missed. Sets with the same size and the same
prefix form one group, and groups are joined instead of sets:

1. each group is paired with one pivot group per shared prefix shingle, which
   takes as many pairs as there are prefix entries, however common the shingle;
2. pairs that pass the size, position and parity filters are expanded to their
   members and verified on the whole sets, and links give components;
3. groups on a shared shingle that are not all in one component yet are paired
   with each other, filtered, expanded and verified in the same way.

The result has the components of all links, but copies that are already tied
together are never expanded into all their pairs.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from corpreg.llm.shingles import shingle_set, word_hashes
from corpreg.llm.staging import staged, table, text_chunks
from corpreg.operators.components import connected_components

# Counters of shingle frequency: a fixed table, whatever the size of the corpus.
COUNTER_BITS = 20
_SLICES = 64
# Bits of a set's parity vector: a 1 where an odd number of its shingles fall.
PARITY_WORDS = 8
# Rows of two ids and two sizes that may be sent to every executor, 32 bytes each.
BROADCAST_ROWS = 500_000


@dataclass(frozen=True)
class Similarity:
    """Shingles of ``words`` words; sets link at ``percent`` of 100 or more."""

    words: int = 5
    percent: int = 80

    def prefix(self, n: int) -> int:
        """How many of its rarest shingles a set of ``n`` must show."""
        return n - -(-self.percent * n // 100) + 1

    def overlap(self, n: Column, m: Column) -> Column:
        """The least intersection of linked sets of sizes ``n`` and ``m``."""
        return F.ceil((n + m) * self.percent / (100 + self.percent) - 1e-6)

    def sizes_fit(self, n: Column, m: Column) -> Column:
        return F.least(n, m) * 100 >= F.greatest(n, m) * self.percent


def _sets(batch: pa.RecordBatch, rule: Similarity) -> Iterator[tuple[int, np.ndarray]]:
    for start, texts in text_chunks(batch, "text"):
        for i, words in enumerate(word_hashes(texts), start):
            yield i, shingle_set(words, rule.words)


def _counter(shingles: np.ndarray) -> np.ndarray:
    return (shingles >> np.uint64(64 - COUNTER_BITS)).astype(np.int64)


def shingle_frequencies(docs: DataFrame, rule: Similarity) -> np.ndarray:
    """How many sets hold a shingle of each of ``2 ** COUNTER_BITS`` hash ranges.

    Every task sums its own rows, and the sums are added up slice by slice, so
    only the fixed table itself reaches the driver.
    """
    def count(batches):
        total = np.zeros(1 << COUNTER_BITS, np.int64)
        for batch in batches:
            for _, texts in text_chunks(batch, "text"):
                sets = [shingle_set(words, rule.words) for words in word_hashes(texts)]
                total += np.bincount(_counter(np.concatenate(sets)), minlength=len(total))
        yield from slices(enumerate(np.split(total, _SLICES)))

    def add(batches):
        sums: dict[int, np.ndarray] = {}
        for batch in batches:
            for k, packed in zip(batch["slice"].to_pylist(), batch["counts"].to_pylist()):
                part = np.frombuffer(zlib.decompress(packed), np.int64)
                sums[k] = sums[k] + part if k in sums else part
        yield from slices(sums.items())

    def slices(parts):
        for k, part in parts:
            yield pa.RecordBatch.from_pydict({"slice": pa.array([k], pa.int32()),
                                              "counts": [zlib.compress(part.tobytes(), 1)]})

    schema = "slice int, counts binary"
    sums = (docs.select("text").mapInArrow(count, schema)
            .repartition(_SLICES, "slice").mapInArrow(add, schema))
    total = np.zeros((_SLICES, (1 << COUNTER_BITS) // _SLICES), np.int64)
    for row in sums.collect():
        total[row["slice"]] = np.frombuffer(zlib.decompress(row["counts"]), np.int64)
    return total.ravel()


def set_signatures(docs: DataFrame, rule: Similarity) -> DataFrame:
    """Per document: set size, digests of set and prefix, prefix in rarity order, and parity."""
    frequency = docs.sparkSession.sparkContext.broadcast(shingle_frequencies(docs, rule))
    schema = pa.schema([("doc_id", pa.int64()), ("n_shingles", pa.int64()),
                        ("set_key", pa.binary()), ("prefix_key", pa.binary()),
                        ("prefix", pa.list_(pa.int64())),
                        ("parity", pa.list_(pa.int64()))])

    def sign(batches):
        for batch in batches:
            ids = batch["doc_id"].to_pylist()
            out = {name: [] for name in schema.names}
            for i, shingles in _sets(batch, rule):
                n = len(shingles)
                rarest = np.lexsort((shingles, frequency.value[_counter(shingles)]))
                odd = np.bincount((shingles % np.uint64(64 * PARITY_WORDS)).astype(np.int64),
                                  minlength=64 * PARITY_WORDS).astype(np.uint8) & 1
                out["doc_id"].append(ids[i])
                out["n_shingles"].append(n)
                out["set_key"].append(xxhash.xxh3_128_digest(shingles.tobytes()))
                prefix = shingles[rarest[:rule.prefix(n) if n else 0]]
                out["prefix_key"].append(xxhash.xxh3_128_digest(b"%d " % n + prefix.tobytes()))
                out["prefix"].append(prefix.view(np.int64))
                out["parity"].append(np.packbits(odd).view(np.int64))
            yield pa.RecordBatch.from_pydict(out, schema=schema)

    return docs.select("doc_id", "text").mapInArrow(
        sign, "doc_id long, n_shingles long, set_key binary, prefix_key binary, "
              "prefix array<long>, parity array<long>")


def _sent_if_small(df: DataFrame) -> DataFrame:
    """``df`` for a broadcast join if it is small; otherwise Spark shuffles both sides."""
    return F.broadcast(df) if df.count() <= BROADCAST_ROWS else df


def _verified(pairs: DataFrame, sets: DataFrame, docs: DataFrame, rule: Similarity) -> DataFrame:
    """The pairs (``a``, ``b``) of set ids whose sets are similar enough.

    Parity vectors differ in at most as many bits as the sets differ in
    shingles, which settles most pairs without their sets. Only documents of
    the other pairs are read and shingled again.
    """
    size = {k: sets.select(F.col("set_id").alias(k), F.col("n").alias(f"n_{k}"),
                           F.col("parity").alias(f"parity_{k}")) for k in "ab"}
    n, m = F.col("n_a"), F.col("n_b")
    differing = sum((F.bit_count(F.col("parity_a")[i].bitwiseXOR(F.col("parity_b")[i]))
                     for i in range(PARITY_WORDS)), F.lit(0))
    near = staged(pairs.join(size["a"], "a").join(size["b"], "b")
                  .where(rule.sizes_fit(n, m) & (differing <= n + m - 2 * rule.overlap(n, m)))
                  .select("a", "b", "n_a", "n_b"), "near-pairs")
    # Pairs go to their texts where these lie, and only those texts are sent to each other:
    # a text is smaller than its hashes.
    texts = docs.select("doc_id", "text")
    first = texts.toDF("a", "text_a").join(
        _sent_if_small(near.select("a").distinct()), "a", "left_semi")
    second = texts.toDF("b", "text_b").join(_sent_if_small(near.select("a", "b")), "b")

    def compare(batches):
        for batch in batches:
            similar = []
            for a, b in zip(batch["text_a"], batch["text_b"]):
                x, y = (shingle_set(words, rule.words) for words in word_hashes(
                    [text.as_py().encode("utf-8", "surrogatepass") for text in (a, b)]))
                shared = len(np.intersect1d(x, y, assume_unique=True))
                similar.append(100 * shared >= rule.percent * (len(x) + len(y) - shared))
            yield batch.select(["a", "b"]).filter(pa.array(similar, pa.bool_()))

    return second.join(first, "a").mapInArrow(compare, "a long, b long")


def near_duplicates(docs: DataFrame, rule: Similarity = Similarity()) -> DataFrame:
    """``doc_id``, ``n_shingles`` and ``component_id`` of every document.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored. The
    component is the smallest ``doc_id`` reachable over links. Null and blank texts
    have no shingles and link with nothing, not even each other. Repeated rows
    come back as often as they are in ``docs``; an empty table gives no rows.
    """
    signed = staged(set_signatures(docs, rule), "signatures")
    shown = signed.where("n_shingles > 0").withColumnRenamed("n_shingles", "n")
    sets = staged(shown.groupBy("n", "set_key")
                  .agg(F.min("doc_id").alias("set_id"), F.first("prefix_key").alias("prefix_key"),
                       F.first("parity").alias("parity")), "sets")
    # A prefix is only carried once for each group, never for each set.
    groups = shown.groupBy("n", "prefix_key").agg(F.min("doc_id").alias("group_id"),
                                                  F.first("prefix").alias("prefix"))
    entries = groups.select("group_id", "n", F.posexplode("prefix").alias("pos", "token"))
    pivots = (entries.groupBy("token")
              .agg(F.min("group_id").alias("pivot"), F.count(F.lit(1)).alias("entries"))
              .where("entries > 1"))
    shared = staged(entries.join(pivots.drop("entries"), "token"), "prefix-entries")

    def close(n, pos, m, other) -> Column:
        rest = F.least(n - pos - 1, m - other - 1)
        return rule.sizes_fit(n, m) & (rest + 1 >= rule.overlap(n, m))

    sizes = sets.groupBy("prefix_key").agg(F.min("set_id").alias("group_id"),
                                           F.count(F.lit(1)).alias("members"))
    members = staged(sets.select("set_id", "prefix_key").join(sizes, "prefix_key")
                     .select("set_id", "group_id", "members"), "group-members")
    large = members.where("members > 1").select("group_id").distinct()
    members = members.drop("members")

    to_pivot = (shared.where("group_id != pivot").select(F.col("pivot").alias("a"), "group_id")
                .unionByName(large.select(F.col("group_id").alias("a"), "group_id")).distinct())
    pairs = to_pivot.join(members, "group_id").where("a != set_id").select(
        "a", F.col("set_id").alias("b"))
    links = staged(_verified(pairs, sets, docs, rule), "links")

    tied = connected_components(links)
    placed = staged(members.join(tied.withColumnRenamed("node", "set_id"), "set_id", "left")
                    .withColumn("component", F.coalesce("component", "set_id")), "placed")
    spans = placed.groupBy("group_id").agg(F.min("component").alias("lo"),
                                           F.max("component").alias("hi"))
    entries = shared.select("token", "group_id", "n", "pos").join(spans, "group_id")
    apart = (entries.groupBy("token").agg(F.min("lo").alias("main"), F.max("hi").alias("last"))
             .where("main < last").drop("last"))
    entries = staged(entries.join(apart, "token")
                     .withColumn("in_main", F.expr("lo = main AND hi = main")), "apart")
    x, y = entries.where("NOT in_main").alias("x"), entries.alias("y")
    across = (x.join(y, (F.col("x.token") == F.col("y.token"))
                     & (F.col("y.in_main") | (F.col("x.group_id") < F.col("y.group_id")))
                     & ((F.col("x.lo") != F.col("y.lo")) | (F.col("x.hi") != F.col("y.hi"))
                        | (F.col("x.lo") != F.col("x.hi")))
                     & close(F.col("x.n"), F.col("x.pos"), F.col("y.n"), F.col("y.pos")))
              .select(F.col("x.group_id").alias("g"), F.col("y.group_id").alias("h")))
    mixed = spans.where("lo < hi").select(F.col("group_id").alias("g"),
                                          F.col("group_id").alias("h"))
    left = placed.select(F.col("group_id").alias("g"), F.col("set_id").alias("a"),
                         F.col("component").alias("c"))
    right = placed.select(F.col("group_id").alias("h"), F.col("set_id").alias("b"),
                          F.col("component").alias("d"))
    pairs = (across.unionByName(mixed).distinct().join(left, "g").join(right, "h")
             .where("c != d").select("a", "b"))
    links = links.unionByName(staged(_verified(pairs, sets, docs, rule), "links"))

    tied = connected_components(links).withColumnRenamed("node", "set_id")
    classes = (sets.select("set_key", "n", "set_id").join(tied, "set_id", "left")
               .select("set_key", F.col("n").alias("n_shingles"),
                       F.coalesce("component", "set_id").alias("component_id")))
    return (signed.select("doc_id", "n_shingles", "set_key")
            .join(classes, ["set_key", "n_shingles"], "left")
            .select("doc_id", "n_shingles",
                    F.coalesce("component_id", "doc_id").alias("component_id")))


def drop_near_duplicates(docs: DataFrame, rule: Similarity = Similarity()) -> DataFrame:
    """``docs`` with one document of each component, the one with the smallest id.

    Of rows with the same id and text, one stays. Rows that share an id but no text all stay
    if that id does.
    """
    found = staged(near_duplicates(docs, rule).select("doc_id", "component_id"), "components")
    # Small tables of ids, written so that Spark knows their sizes and need not shuffle texts.
    gone = staged(found.where("doc_id != component_id").select("doc_id"), "near-copies")
    again = staged(found.groupBy("doc_id").count().where("count > 1").select("doc_id"), "repeated")
    once = docs.join(again, "doc_id", "left_anti").select(*docs.columns).unionByName(
        docs.join(again, "doc_id", "left_semi").select(*docs.columns)
        .dropDuplicates(["doc_id", "text"]))
    return once.join(gone, "doc_id", "left_anti").select(*docs.columns)


def ninety_percent_components(spark: SparkSession, root: str) -> DataFrame:
    """Components of ``documents`` whose sets of three-word shingles are 90% alike."""
    return near_duplicates(table(spark, root, "documents"), Similarity(words=3, percent=90))
