"""How the sources of each language differ in their words.

Terms are runs of letters: ASCII letters, lower-cased, and all characters beyond ASCII. Only
terms in enough documents of their language count. They are found by refining prefixes: each
level counts the documents that hold a prefix of so many bytes, drops those in too few,
and the next level looks only at longer prefixes of what is left. What the last level leaves
is counted whole, so the many rare terms never reach the shuffle of whole terms.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from corpreg.llm.staging import staged, table, text_chunks

# A term counts from so many documents of its language on.
LEAST_DOCUMENTS = 3
# Bytes of the prefixes at each level.
LEVELS = (4, 8)
# Kept prefixes are marked in a table of so many bits. A prefix that shares the bit of
# a kept one stays until its terms are counted whole, so results don't depend on the size.
LIVE_BITS = 1 << 25
TOP_TERMS = 200
# Text that a task counts at a time. It adds up the counts of many such slices, and holds so many
# bytes of them before it hands them on in batches of so many rows.
SLICE_BYTES = 2 << 20
COUNTS_BYTES = 16 << 20
BATCH_ROWS = 1 << 16

# Separators become blanks and capitals small letters; everything else stays.
_TERM_BYTES = bytes(b + 32 if 0x41 <= b <= 0x5A else b if b >= 0x80 or 0x61 <= b <= 0x7A else 0x20
                    for b in range(256))


def coded_terms(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray, pa.Array]:
    """Each term's text, its place in the list of distinct terms, and that list."""
    data = np.frombuffer((b" ".join(texts) + b" ").translate(_TERM_BYTES), np.uint8)
    inside = data != 0x20
    edges = np.flatnonzero(np.diff(inside, prepend=False))
    starts, ends = edges[::2], edges[1::2]
    offsets = np.append(0, np.cumsum(ends - starts)).astype(np.int32)
    terms = pa.BinaryArray.from_buffers(
        pa.binary(), len(starts), [None, pa.py_buffer(offsets), pa.py_buffer(data[inside])])
    coded = terms.dictionary_encode()
    text_ends = np.cumsum([len(text) + 1 for text in texts])
    return np.searchsorted(text_ends, starts, "right"), coded.indices.to_numpy(), coded.dictionary


def _slices(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, list[bytes]]]:
    for batch in batches:
        for first, texts in text_chunks(batch, "text", SLICE_BYTES):
            yield batch.slice(first, len(texts)), texts


def _added_up(counts: Iterator[pa.Table], keys: list[str]) -> Iterator[pa.Table]:
    """Sum up all columns but ``keys``, over as many tables as fit in ``COUNTS_BYTES``."""
    waiting, size = [], 0

    def total() -> pa.Table:
        table = pa.concat_tables(waiting)
        sums = [name for name in table.column_names if name not in keys]
        return (table.group_by(keys, use_threads=False).aggregate([(name, "sum") for name in sums])
                .select(keys + [f"{name}_sum" for name in sums]).rename_columns(keys + sums))

    for table in counts:
        waiting.append(table)
        size += table.nbytes
        if size > COUNTS_BYTES:
            waiting = [total()]
            size = waiting[0].nbytes
            # Where little was saved, more text would not save much either.
            if size > COUNTS_BYTES // 2:
                yield waiting.pop()
                size = 0
                # Arrow would keep what it has freed, and a worker lives on for other tasks.
                pa.default_memory_pool().release_unused()
    if waiting:
        yield total()
    pa.default_memory_pool().release_unused()


def _live(prefixes: pa.Array, lang: str, live: np.ndarray) -> np.ndarray:
    seed = xxhash.xxh64_intdigest(lang.encode(), 42)
    places = np.fromiter((xxhash.xxh64_intdigest(p, seed) for p in prefixes.to_pylist()),
                         np.uint64, len(prefixes)) % np.uint64(LIVE_BITS)
    return live[places // np.uint64(64)] >> (places % np.uint64(64)) & np.uint64(1) == 1


def _living(counts: pa.Table, column: str, before: int, live: np.ndarray | None
            ) -> Iterator[pa.Table]:
    """The rows where the first ``before`` bytes of ``column`` are live, by language."""
    if live is None:
        yield counts
        return
    for lang in counts["lang"].unique().to_pylist():
        own = counts.filter(pc.equal(counts["lang"], lang))
        starts = pc.binary_slice(own[column], 0, before).combine_chunks().dictionary_encode()
        yield own.filter(pa.array(_live(starts.dictionary, lang, live)[starts.indices.to_numpy()]))


def _marked(kept: DataFrame) -> np.ndarray:
    """A bit for each ``lang``, ``prefix``; at most ``LIVE_BITS / 64`` rows reach the driver."""
    place = F.pmod(F.xxhash64("lang", "prefix"), F.lit(LIVE_BITS))
    words = (kept.select((place / 64).cast("int").alias("word"), (place % 64).alias("bit"))
             .groupBy("word").agg(F.bit_or(F.expr("shiftleft(1L, cast(bit as int))")).alias("bits"))
             .toPandas())
    live = np.zeros(LIVE_BITS // 64, np.uint64)
    live[words["word"].to_numpy()] = words["bits"].to_numpy(np.int64).view(np.uint64)
    return live


def count_prefixes(docs: DataFrame, size: int, before: int, live: np.ndarray | None) -> DataFrame:
    """``lang``, ``prefix``, ``n``: documents with a term that starts so; a task's own sums.

    Prefixes have ``size`` bytes, or are whole terms of fewer. Those whose first ``before`` bytes
    aren't ``live`` are left out.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
        for batch, texts in _slices(batches):
            text, term, terms = coded_terms(texts)
            starts = pc.binary_slice(terms, 0, size).dictionary_encode()
            prefixes = starts.dictionary
            langs = batch["lang"].dictionary_encode()
            # Each text counts once for a prefix, however many of its terms start so.
            held, _ = np.unique(text * len(prefixes) + starts.indices.to_numpy()[term],
                                return_counts=True)
            text, prefix = np.divmod(held, max(len(prefixes), 1))
            lang = langs.indices.to_numpy()[text]
            for i, name in enumerate(langs.dictionary.to_pylist()):
                n = np.bincount(prefix[lang == i], minlength=len(prefixes))
                found = prefixes.take(pa.array(np.flatnonzero(n)))
                yield pa.table({"lang": pa.array([name] * len(found), pa.string()),
                                "prefix": found, "n": n[n > 0]})

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for counts in _added_up(count(batches), ["lang", "prefix"]):
            for kept in _living(counts, "prefix", before, live):
                yield from kept.to_batches(BATCH_ROWS)

    return docs.select("lang", "text").mapInArrow(add_up, "lang string, prefix binary, n long")


def count_terms(docs: DataFrame, before: int, live: np.ndarray) -> DataFrame:
    """``lang``, ``source``, ``term``, ``documents``, ``uses`` of live terms; a task's own sums."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
        for batch, texts in _slices(batches):
            text, term, terms = coded_terms(texts)
            size = max(len(terms), 1)
            named = pa.StructArray.from_arrays([batch["lang"], batch["source"]],
                                               ["lang", "source"]).to_pylist()
            groups = [(g["lang"], g["source"]) for g in named]
            numbers = {group: i for i, group in enumerate(dict.fromkeys(groups))}
            group = np.array([numbers[g] for g in groups])
            held, _ = np.unique(text * size + term, return_counts=True)
            # A group's sums for a term, by documents and by uses; both have the same order.
            place, documents = np.unique(group[held // size] * size + held % size,
                                         return_counts=True)
            _, uses = np.unique(group[text] * size + term, return_counts=True)
            group, term = np.divmod(place, size)
            langs, sources = (pa.array(names, pa.string()) for names in zip(*numbers))
            yield pa.table({"lang": langs.take(pa.array(group)),
                            "source": sources.take(pa.array(group)),
                            "term": terms.take(pa.array(term)), "documents": documents,
                            "uses": uses})

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for counts in _added_up(count(batches), ["lang", "source", "term"]):
            for kept in _living(counts, "term", before, live):
                named = kept.set_column(2, "term", kept["term"].cast(pa.string()))
                yield from named.to_batches(BATCH_ROWS)

    return docs.select("lang", "source", "text").mapInArrow(
        add_up, "lang string, source string, term string, documents long, uses long")


def kept_terms(docs: DataFrame, least: int = LEAST_DOCUMENTS,
               levels: tuple[int, ...] = LEVELS) -> DataFrame:
    """The terms in at least ``least`` documents of their ``lang``, with their uses by source.

    ``docs`` has ``lang``, ``source`` and ``text``, none of them null but the text. Returns
    ``lang``, ``term``, ``uses`` and ``parts``, an array of ``source`` and ``uses``. An array
    has one entry for each source at most.
    """
    before, live = 0, None
    for size in levels:
        counted = count_prefixes(docs, size, before, live).groupBy("lang", "prefix")
        live = _marked(counted.agg(F.sum("n").alias("n")).where(F.col("n") >= least))
        before = size
    return (count_terms(docs, before, live).groupBy("lang", "source", "term")
            .agg(F.sum("documents").alias("documents"), F.sum("uses").alias("uses"))
            .groupBy("lang", "term")
            .agg(F.sum("documents").alias("documents"), F.sum("uses").alias("total"),
                 F.collect_list(F.struct("source", "uses")).alias("parts"))
            .where(F.col("documents") >= least)
            .select("lang", "term", F.col("total").alias("uses"), "parts"))


def chance(uses: str, total: str, terms: str) -> Column:
    """A term's smoothed share of all uses, in whole billionths and one more."""
    return F.expr(f"1 + (1000000000BD * cast({uses} + 1 as decimal(20,0)))"
                  f" div cast(greatest({total} + {terms}, 1) as decimal(20,0))")


def distance(p: str, q: str) -> str:
    """SQL for the square of the difference of two chances over the second, rounded down."""
    return f"((({p}) - ({q})) * (({p}) - ({q}))) div ({q})"


def source_divergence(docs: DataFrame, least: int = LEAST_DOCUMENTS,
                      top: int = TOP_TERMS) -> DataFrame:
    """Compare each source of a language with the others, and its terms with the language.

    ``docs`` has ``lang``, ``source`` and ``text``; nulls are empty strings, each row is a document,
    and other columns are ignored. Returns ``lang``, ``source``, ``part``, ``item``, ``value`` and
    ``rank``. Part ``pair`` has a row for each other source: how far the shares of all kept terms
    lie apart. Part ``term`` has the ``top`` terms that the source uses more than its language.
    """
    docs = docs.select(*[F.coalesce(name, F.lit("")).alias(name)
                         for name in ("lang", "source", "text")])
    kept = staged(kept_terms(docs, least), "terms")
    used = kept.select("lang", "term", "uses", F.explode("parts").alias("part"))
    groups = docs.select("lang", "source").distinct().join(
        used.groupBy("lang", "part.source").agg(F.sum("part.uses").alias("total")),
        ["lang", "source"], "left").fillna(0, "total")
    # One row a language, with the totals of its sources.
    langs = staged(groups.groupBy("lang").agg(
        F.map_from_entries(F.collect_list(F.struct("source", "total"))).alias("totals")).join(
        kept.groupBy("lang").agg(F.count(F.lit(1)).alias("terms"), F.sum("uses").alias("tokens")),
        "lang", "left").fillna(0, ["terms", "tokens"]), "languages")

    priced = staged(
        used.join(langs, "lang").select(
            "lang", "term", "part.source",
            chance("part.uses", "totals[part.source]", "terms").alias("p"),
            chance("0", "totals[part.source]", "terms").alias("p0"),
            chance("uses", "tokens", "terms").alias("q")), "chances")

    order = Window.partitionBy("lang", "source").orderBy(F.col("value").desc(), "item")
    terms = (priced.where("p > q")
             .select("lang", "source", F.lit("term").alias("part"), F.col("term").alias("item"),
                     F.expr(distance("p", "q")).alias("value"))
             .withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top))
    return _pairs(priced, langs).withColumn("rank", F.row_number().over(order)).unionByName(terms)


def _pairs(priced: DataFrame, langs: DataFrame) -> DataFrame:
    """Sum distances over all terms for each two sources, touching only terms that they use.

    Start as if no term was used by either. Then correct this for the terms that one of
    them uses, by how often each chance occurs, and for those that both use.
    """
    sources = langs.select("lang", "terms", F.explode("totals").alias("source", "total")).select(
        "lang", "terms", "source", chance("0", "total", "terms").alias("p0"))
    others = sources.select("lang", F.col("source").alias("item"), F.col("p0").alias("q0"))
    neither = distance("p0", "q0")
    pairs = sources.join(others, "lang").where("source != item")
    start = pairs.select("lang", "source", "item", F.expr(f"terms * ({neither})").alias("value"))

    one = priced.groupBy("lang", "source", "p", "p0").agg(F.count(F.lit(1)).alias("n")) \
        .join(others, "lang").where("source != item")
    first = one.select("lang", "source", "item", F.expr(
        f"n * ({distance('p', 'q0')} - {neither})").alias("value"))
    second = one.select("lang", F.col("item").alias("source"), F.col("source").alias("item"),
                        F.expr(f"n * ({distance('q0', 'p')} - {distance('q0', 'p0')})")
                        .alias("value"))

    both = (priced.groupBy("lang", "term").agg(F.collect_list(F.struct("source", "p", "p0"))
                                               .alias("parts")).where(F.size("parts") > 1)
            .withColumn("a", F.explode("parts")).withColumn("b", F.explode("parts"))
            .where("a.source != b.source")
            .select("lang", "a.source", F.col("b.source").alias("item"), F.expr(
                f"{distance('a.p', 'b.p')} - {distance('a.p', 'b.p0')}"
                f" - {distance('a.p0', 'b.p')} + {distance('a.p0', 'b.p0')}").alias("value")))
    return (start.unionByName(first).unionByName(second).unionByName(both)
            .groupBy("lang", "source", "item").agg(F.sum("value").alias("value"))
            .select("lang", "source", F.lit("pair").alias("part"), "item", "value"))


def corpus_divergence(spark: SparkSession, root: str) -> DataFrame:
    """How the sources of ``documents`` differ, by language."""
    return source_divergence(table(spark, root, "documents"))


# The same report, stated directly.
SOURCE_DIVERGENCE_SQL = r"""
WITH docs AS (
  SELECT row_number() OVER () AS doc, coalesce(lang, '') AS lang, coalesce(source, '') AS source,
         regexp_extract_all(translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ',
                                      'abcdefghijklmnopqrstuvwxyz'),
                            '[^\x00-\x40\x5B-\x60\x7B-\x7F]+') AS terms
  FROM documents),
uses AS (SELECT doc, lang, source, unnest(terms) AS term FROM docs),
kept AS (SELECT lang, term, count(*) AS uses FROM uses GROUP BY ALL
         HAVING count(DISTINCT doc) >= 3),
langs AS (SELECT lang, count(*) AS v, sum(uses) AS n FROM kept GROUP BY lang),
counts AS (SELECT lang, source, term, count(*) AS uses FROM uses SEMI JOIN kept USING (lang, term)
           GROUP BY ALL),
groups AS (
  SELECT lang, source, coalesce(sum(uses), 0) AS n
  FROM (SELECT DISTINCT lang, source FROM docs) LEFT JOIN counts USING (lang, source) GROUP BY ALL),
chances AS (
  SELECT g.lang, g.source, k.term, coalesce(c.uses, 0) AS uses,
         (1 + (1000000000::HUGEINT * (coalesce(c.uses, 0) + 1)) // (g.n + l.v))::HUGEINT AS p,
         (1 + (1000000000::HUGEINT * (k.uses + 1)) // (l.n + l.v))::HUGEINT AS q
  FROM groups g JOIN kept k USING (lang) JOIN langs l USING (lang)
  LEFT JOIN counts c ON c.lang = g.lang AND c.source = g.source AND c.term = k.term),
pairs AS (
  SELECT a.lang, a.source, b.source AS item, sum((a.p - b.p) * (a.p - b.p) // b.p) AS value
  FROM chances a JOIN chances b ON a.lang = b.lang AND a.term = b.term AND a.source != b.source
  GROUP BY ALL),
both_parts AS (
  SELECT a.lang, a.source, 'pair' AS part, b.source AS item, coalesce(value, 0) AS value
  FROM groups a JOIN groups b ON a.lang = b.lang AND a.source != b.source
  LEFT JOIN pairs p ON p.lang = a.lang AND p.source = a.source AND p.item = b.source
  UNION ALL
  SELECT lang, source, 'term', term, (p - q) * (p - q) // q FROM chances WHERE uses > 0 AND p > q)
SELECT lang, source, part, item, value::BIGINT AS value, rank::INTEGER AS rank FROM (
  SELECT *, row_number() OVER (PARTITION BY lang, source, part
                               ORDER BY value DESC, encode(item)) AS rank FROM both_parts)
WHERE part = 'pair' OR rank <= 200
"""
