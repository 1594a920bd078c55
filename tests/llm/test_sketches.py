import hashlib

from pyspark.sql import functions as F

from corpreg.llm import sketches


def test_fingerprints_of_edited_texts(spark, tmp_dir):
    # Made-up texts: null, empty, one word, odd length, signs of more than one byte, and copies.
    texts = [None, "", "one", "a b c d e f g h i j k l m n o", "äöü 🎉 " * 40, "x" * 3,
             " ".join(f"w{i}" for i in range(900)), " ".join(f"w{i}" for i in range(900)), "last"]
    ids = [3 * i + 1 for i in range(len(texts))]
    spark.createDataFrame(list(zip(ids, texts)), "doc_id long, text string").repartition(4) \
        .write.parquet(f"{tmp_dir}/documents.parquet")
    rows = {r.doc_id: r for r in sketches.fingerprinted(spark, tmp_dir).collect()}
    assert sorted(rows) == ids
    for i, doc_id in enumerate(ids):
        text, after = texts[i] or "", texts[(i + 1) % len(texts)] or ""
        half = len(text) // 2
        edited = text[:len(text) - half] + after[:half]
        assert rows[doc_id].n_chars == len(text)
        assert rows[doc_id].edited_sha256 == hashlib.sha256(edited.encode()).hexdigest()
    first, copy = rows[ids[6]], rows[ids[7]]
    assert first.fingerprint == copy.fingerprint and first.near_next == 1
    assert copy.near_next == 0 < copy.near_edited
    assert rows[ids[0]].fingerprint == rows[ids[1]].fingerprint == ""


def test_estimates_are_near_the_truth(spark):
    a, b = range(0, 3000), range(1000, 4000)
    text = " ".join
    df = spark.createDataFrame([(text(f"w{i}" for i in a), text(f"w{i}" for i in b))], "a string, b string")
    row = df.select(sketches.sketch(F.col("a"), 1, 1024).alias("a"),
                    sketches.sketch(F.col("b"), 1, 1024).alias("b")).select(
        sketches.resemblance(F.col("a"), F.col("b"), 1024).alias("resemblance"),
        sketches.containment(F.col("a"), F.col("b"), 1024).alias("containment"),
        sketches.distinct_shingles(F.col("a"), 1024).alias("distinct")).first()
    assert abs(row.resemblance - 0.5) < 0.06 and abs(row.containment - 2 / 3) < 0.08
    assert abs(row.distinct - 3000) < 300
