import random

import pytest
from pyspark.sql import functions as F

from corpreg.llm import quality, toxicity


@pytest.fixture(scope="module")
def labelled(spark):
    """Made-up prose, shouted junk, and texts with an insult of this test's own ("zorblat")."""
    rng = random.Random(1)
    docs, labels = [], []
    for i in range(600):
        words = ["".join(rng.choices("abcdefgh", k=rng.randrange(2, 9))) for _ in range(60)]
        good, toxic = i % 4 != 0, i % 5 == 0
        if toxic:
            for at in rng.sample(range(60), 5):
                words[at] = "zorblat" + rng.choice(["", "ed", "ing"])
        if not good:
            words = [w.upper() + "!!" for w in words]
        docs.append((i, " ".join(words)))
        labels.append((i, int(good), int(toxic)))
    return (spark.createDataFrame(docs, "doc_id long, text string"),
            spark.createDataFrame(labels, "doc_id long, quality int, toxic int"))


def test_quality_on_held_out_documents(labelled):
    docs, labels = labelled
    model = quality.train(docs, labels, quality.HELD_OUT)
    rows = docs.select("doc_id", quality.quality_score(model).alias("s")).collect()
    right = sum((r.s >= quality.ACCEPTED) == (r.doc_id % 4 != 0) for r in rows)
    assert right >= 0.97 * len(rows) and all(0 <= r.s <= 1 for r in rows)


def test_quality_learns_from_every_label(spark):
    # Made-up texts; the only three junk ones have the greatest id hashes of 20,100.
    ids = spark.range(20_100).select(F.col("id").alias("doc_id"))
    junk = [r.doc_id for r in ids.orderBy(F.xxhash64("doc_id").desc()).limit(3).collect()]
    bad = F.col("doc_id").isin(junk)
    docs = ids.withColumn("text", F.when(bad, "BUY!! NOW!! 5 5 5").otherwise("a plain short line"))
    model = quality.train(docs, ids.withColumn("quality", (~bad).cast("int")))
    dropped = docs.where(quality.quality_score(model) < quality.ACCEPTED).collect()
    assert sorted(r.doc_id for r in dropped) == sorted(junk)


def test_toxicity_on_held_out_documents(labelled):
    docs, labels = labelled
    model = toxicity.train(docs, labels, toxicity.HELD_OUT)
    assert any("zorblat".startswith(stem) for stem in model.lexicon)
    rows = toxicity.with_toxicity(docs, model, "s").collect()
    right = sum((r.s >= toxicity.REJECTED) == (r.doc_id % 5 == 0) for r in rows)
    assert right >= 0.97 * len(rows) and all(0 <= r.s <= 1 for r in rows)


def test_labels_of_the_held_out_fold_go_unread(labelled):
    docs, labels = labelled
    held = labels.where(toxicity.in_fold("doc_id", *toxicity.HELD_OUT))
    turned = labels.join(held, "doc_id", "left_anti").unionByName(
        held.selectExpr("doc_id", "1 - quality AS quality", "1 - toxic AS toxic"))
    scores = [toxicity.with_toxicity(docs, toxicity.train(docs, given, toxicity.HELD_OUT), "s")
              .select("doc_id", "s").toPandas().sort_values("doc_id")["s"].tolist()
              for given in (labels, turned)]
    assert scores[0] == scores[1] and len(set(scores[0])) > 2


def test_few_labels_still_find_an_insult(labelled):
    docs, labels = labelled
    model = toxicity.train(docs, labels.where("doc_id < 80"))
    rows = toxicity.with_toxicity(docs.where("doc_id >= 80"), model, "s").collect()
    ranked = sorted(rows, key=lambda r: -r.s)
    assert sum(r.doc_id % 5 == 0 for r in ranked[:104]) >= 95


def test_odd_texts_and_columns(labelled, odd_docs, no_docs):
    docs, labels = labelled
    for model, kept in ((quality.train(docs, labels), None), (toxicity.train(docs, labels), None)):
        if isinstance(model, toxicity.Toxicity):
            rows = toxicity.with_toxicity(odd_docs, model, "s").select("text", "s").collect()
        else:
            rows = odd_docs.select("text", quality.quality_score(model).alias("s")).collect()
        scores = {}
        for text, score in rows:
            scores.setdefault(text or "", set()).add(score)
        assert len(rows) == 14 and all(len(s) == 1 for s in scores.values())
    # Without any usable label, everything is kept.
    for kept in (quality.keep_good(odd_docs, labels.limit(0)),
                 toxicity.drop_toxic(odd_docs, labels.limit(0))):
        assert kept.columns == odd_docs.columns and kept.count() == 14
    assert quality.keep_good(no_docs, labels).count() == 0
    assert toxicity.drop_toxic(no_docs, labels).count() == 0


def test_disguised_words_and_second_persons():
    measures = toxicity.Measures(frozenset({"idio"}))
    assert measures.judge("idiots!") == 1 and measures.judge("1d1ot") == 2
    assert measures.judge("ideas") == 0
    plain, near = measures.of("what an idiot that is"), measures.of("you are an idiot there")
    assert plain[0] == near[0] and plain[3] == 0 < near[3]
