"""Document fingerprints: bottom-k sketches of word shingles, with built-in functions only.

A sketch holds the ``SIZE`` smallest distinct hashes of a text's shingles, in order. Sketches
of parts merge into the sketch of the whole, and two sketches estimate how alike
two texts are, how much of one is in the other, and how many shingles a text has.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from corpreg.llm.staging import table

SIZE = 128
SHINGLE_WORDS = 5
_RANGE = 2.0**64


def sketch(text: Column, words: int = SHINGLE_WORDS, size: int = SIZE) -> Column:
    """The sketch of a text as an array; null and blank texts have an empty one.

    A text of fewer than ``words`` words has its whole word sequence as one shingle.
    """
    tokens = F.filter(F.split(F.coalesce(text, F.lit("")), r"\s+"), lambda w: w != "")

    def shingles(w: Column) -> Column:
        last = F.greatest(F.size(w) - words, F.lit(0))
        return F.when(F.size(w) == 0, F.array().cast("array<bigint>")).otherwise(F.transform(
            F.sequence(F.lit(0), last),
            lambda i: F.xxhash64(*[F.get(w, i + k) for k in range(words)])))

    # One-element arrays hold what is used more than once, so it is computed once.
    hashes = F.transform(F.array(tokens), shingles)[0]
    return F.slice(F.sort_array(F.array_distinct(hashes)), 1, size)


def merge(a: Column, b: Column, size: int = SIZE) -> Column:
    """The sketch of two texts' shingles together."""
    return F.slice(F.sort_array(F.array_union(a, b)), 1, size)


def resemblance(a: Column, b: Column, size: int = SIZE) -> Column:
    """Estimated Jaccard similarity, 0 to 1; two empty sketches are alike."""
    union = merge(a, b, size)
    both = F.size(F.array_intersect(F.array_intersect(union, a), b))
    return F.when(F.size(union) == 0, 1.0).otherwise(both / F.size(union))


def distinct_shingles(a: Column, size: int = SIZE) -> Column:
    """Estimated number of distinct shingles; exact below ``size``."""
    filled = (F.element_at(a, -1).cast("double") + _RANGE / 2) / _RANGE
    return F.when(F.size(a) < size, F.size(a).cast("double")).otherwise((size - 1) / filled)


def containment(a: Column, b: Column, size: int = SIZE) -> Column:
    """Estimated share of the first text's shingles that the second has; 1 for an empty first."""
    shared = resemblance(a, b, size) * distinct_shingles(merge(a, b, size), size)
    return F.when(F.size(a) == 0, 1.0).otherwise(
        F.least(F.lit(1.0), shared / distinct_shingles(a, size)))


def as_text(a: Column) -> Column:
    """A sketch as a string: its hashes as 16 hexadecimal digits each."""
    return F.array_join(F.transform(a, lambda h: F.lpad(F.lower(F.hex(h)), 16, "0")), "")


def with_next(docs: DataFrame, order: str, column: str, name: str) -> DataFrame:
    """Add ``column`` of the row that follows in ``order``; the first row follows the last.

    Rows are dealt to ranges of ``order`` whose bounds are values of the table, and
    each range also gets the first row of the next, so one shuffle is enough. Repeated
    values of ``order`` follow each other.
    """
    ranges = 4 * int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    shares = [i / ranges for i in range(ranges)]
    found = docs.agg(F.percentile_approx(order, shares, 100 * ranges).alias("b"),
                     F.min(order).alias("least")).first()
    bounds = sorted({*(found["b"] or []), found["least"]} - {None})
    starts = F.array(*[F.lit(b).cast("long") for b in bounds]) if bounds \
        else F.array().cast("array<bigint>")
    number = F.size(F.filter(starts, lambda b: b <= F.col(order)))
    first = F.array_contains(starts, F.col(order))
    before = F.when(number > 1, number - 1).otherwise(F.lit(len(bounds)))
    own = F.struct(number.alias("range"), F.lit(False).alias("guest"))
    guest = F.struct(before.alias("range"), F.lit(True).alias("guest"))
    places = F.when(first, F.array(own, guest)).otherwise(F.array(own))
    dealt = docs.withColumn("_place", F.explode(places))
    following = F.lead(column).over(
        Window.partitionBy("_place.range").orderBy("_place.guest", order))
    return dealt.withColumn(name, following).where("NOT _place.guest").drop("_place")


def edited(text: Column, other: Column) -> Column:
    """``text`` with its last half replaced by as much of the beginning of ``other``."""
    half = F.floor(F.length(text) / 2).cast("int")
    return F.concat(F.substring(text, F.lit(1), F.length(text) - half),
                    F.substring(other, F.lit(1), half))


def fingerprinted(spark: SparkSession, root: str) -> DataFrame:
    """Fingerprints of all ``documents``, and how they tell texts from edited and other ones."""
    docs = table(spark, root, "documents").select(
        "doc_id", F.coalesce("text", F.lit("")).alias("text"))
    texts = (with_next(docs, "doc_id", "text", "next")
             .withColumn("edited", edited(F.col("text"), F.col("next"))))
    sketches = texts.select(
        "doc_id", F.length("text").cast("long").alias("n_chars"),
        F.sha2(F.col("edited").cast("binary"), 256).alias("edited_sha256"),
        sketch(F.col("text")).alias("own"), sketch(F.col("edited")).alias("changed"),
        sketch(F.col("next")).alias("other"))
    return sketches.select("doc_id", "n_chars", "edited_sha256",
                           as_text(F.col("own")).alias("fingerprint"),
                           as_text(F.col("changed")).alias("edited_fingerprint"),
                           resemblance(F.col("own"), F.col("changed")).alias("near_edited"),
                           resemblance(F.col("own"), F.col("other")).alias("near_next"))
