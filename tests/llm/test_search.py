import numpy as np
import pytest
from pyspark.sql import functions as F

from corpreg.llm import hamming, sketches, url_lists


def test_neighbours_against_brute_force(spark):
    rng = np.random.default_rng(5)
    points = rng.normal(size=(1500, 24)) * rng.uniform(0.5, 2, (1500, 1))
    points[700:720] = points[0]  # repeated vectors tie
    rows = [(i, p.tolist(), "x") for i, p in enumerate(points)]
    odd = [(2000, None, ""), (2020, [0.0] * 24, ""), (2040, [float("nan")] * 24, ""),
           (2060, [None] * 24, ""), (2080, [float("inf")] * 24, ""), (2100, [], "")]
    vectors = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>, score string")
    found = hamming.nearest_vectors(vectors, F.col("vec_id") % 20 == 0, 10).toPandas()
    assert set(found["query_id"]) == set(range(0, 1500, 20)) and len(found) == 750
    hits = 0
    for query, rows in found.groupby("query_id"):
        scores = points @ points[query]
        scores[query] = -np.inf
        best = np.lexsort((np.arange(1500), -scores))[:10]
        rows = rows.sort_values("rank")
        assert np.allclose(rows["score"], scores[rows["vec_id"]])
        hits += len(set(best) & set(rows["vec_id"]))
    assert hits >= 0.9 * 750
    few = hamming.nearest_vectors(vectors.where("vec_id < 5"), F.col("vec_id") == 0, 10)
    assert few.count() == 4
    assert hamming.nearest_vectors(vectors.limit(0), F.lit(True)).count() == 0


def shingles(text):
    words = (text or "").split()
    return {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def test_sketches_estimate_and_merge(spark):
    a = " ".join(f"w{i}" for i in range(900))
    b = " ".join(f"w{i}" for i in range(300, 1500))
    row = spark.createDataFrame([(a, b)], "a string, b string").select(
        sketches.sketch(F.col("a")).alias("a"), sketches.sketch(F.col("b")).alias("b"),
        sketches.sketch(F.concat_ws(" ", "a", "b")).alias("whole"))
    got = row.select(sketches.resemblance(F.col("a"), F.col("b")),
                     sketches.containment(F.col("a"), F.col("b")),
                     sketches.distinct_shingles(F.col("b")),
                     sketches.resemblance(sketches.merge(F.col("a"), F.col("b")), F.col("whole"))
                     ).first()
    x, y = shingles(a), shingles(b)
    assert got[0] == pytest.approx(len(x & y) / len(x | y), abs=0.15)
    assert got[1] == pytest.approx(len(x & y) / len(x), abs=0.25)
    assert got[2] == pytest.approx(len(y), rel=0.3)
    assert got[3] > 0.9  # the joined text has a few shingles over the seam


def test_next_row_wraps_and_odd_texts_have_sketches(odd_docs, no_docs):
    docs = odd_docs.select((F.col("doc_id") * 7).alias("k"), "text", "label")
    found = {r.k: r.after for r in sketches.with_next(docs, "k", "k", "after").collect()}
    assert found == {7 * i: 7 * ((i + 1) % 14) for i in range(14)}
    own = odd_docs.select("doc_id", sketches.sketch(F.col("text")).alias("s")).collect()
    sizes = {r.doc_id: len(r.s) for r in own}
    assert [sizes[i] for i in range(7)] == [0, 0, 0, 1, 1, 1, 2]
    assert sketches.with_next(no_docs, "doc_id", "text", "after").count() == 0


def test_lists_apply_as_they_were_at_fetch_time(spark):
    entries = spark.createDataFrame(
        [("Example.com", "spam", 10, True), ("example.com", "spam", 20, False),
         ("example.com", "spam", 30, True), ("a.example.com", "adult", 15, True),
         ("example.com", None, 1, True), (None, "spam", 1, True)],
        "domain string, category string, changed int, listed boolean")
    captures = [(1, "http://a.example.com/x", 9), (2, "http://a.example.com/x", 10),
                (3, "https://A.example.com:80/", 17), (4, "http://example.com", 20),
                (5, "http://b.example.com?q", 30), (6, "http://badexample.com/", 30),
                (7, None, 30), (8, "no address", 30), (9, "http://example.com/", None),
                (4, "http://example.com", 20)]
    found = url_lists.listed_captures(
        spark.createDataFrame(captures, "page_id int, url string, fetched_at int"), entries)
    rules = sorted((r.page_id, r.rule, tuple(r.categories)) for r in found.where("rejected").collect())
    assert rules == [(2, "example.com", ("spam",)), (3, "a.example.com", ("adult", "spam")),
                     (5, "example.com", ("spam",))]
    assert found.count() == len(captures)
