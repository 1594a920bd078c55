"""Toxic texts by gradient-boosted trees over dense measures, with isotonic calibration.

The lexicon is learned: beginnings of words that labelled toxic documents use many
times as often as others. A document's measures are how dense its lexicon words are,
how many stand near a second person, how many are disguised (``1d10t``), and how it uses
capitals and punctuation. Trees give a raw score, and an isotonic fit on rows that the
trees have not seen turns it into a chance.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.linalg import Vectors
from pyspark.ml.regression import IsotonicRegression, IsotonicRegressionModel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from corpreg.llm.labelled import in_fold, labelled_sample
from corpreg.llm.staging import staged, table

REJECTED = 0.7
HELD_OUT = (3, 1)
# Beginnings of words in the lexicon: their lengths, number, and how telling they are. They occur
# in a share of the toxic documents, and in three of them at least.
STEM_LENGTHS = (4, 5, 6, 7, 8, 12)
LEXICON_SIZE = 1_000
LEAST_SHARE, LEAST_USES, LEAST_RATIO = 0.005, 3, 10.0
# Weight of the calibrated chance in a score. It has few steps; on each, the trees' own score and
# the density of lexicon words keep the order.
CALIBRATED = 0.9

# Second persons in English, German, French and Spanish.
SECOND_PERSON = frozenset("""you your yours du dich dir dein deine ihr euch euer tu te toi ton ta
    tes vous votre vos tú ti contigo usted ustedes vosotros os vuestro""".split())
# Digits and signs that stand for letters.
DISGUISE = str.maketrans("013457@$", "oieastas")
_EDGE = ".,;:!?\"'()[]{}*#$%&|-_"
_NEAR = 3


@dataclass(frozen=True)
class Toxicity:
    """A fitted model; without trees every text gets ``share``."""

    lexicon: frozenset[str]
    share: float
    trees: GBTClassificationModel | None = None
    calibration: IsotonicRegressionModel | None = None


def learn_lexicon(sample: DataFrame) -> frozenset[str]:
    """Stems used at least ``LEAST_RATIO`` times as often per toxic document as per other."""
    words = sample.select("label", F.explode(F.array_distinct(F.split(
        F.lower("text"), r"[^\p{L}]+"))).alias("word")).where("length(word) >= 4")
    toxic, other = F.sum("label"), F.sum(1 - F.col("label"))
    counts = words.groupBy("word").agg(toxic.alias("toxic"), other.alias("other"))
    stems = F.array_distinct(F.array(*[F.substring("word", 1, n) for n in STEM_LENGTHS]))
    uses = (counts.select(F.explode(stems).alias("stem"), "toxic", "other")
            .groupBy("stem").agg(F.sum("toxic").alias("toxic"), F.sum("other").alias("other")))
    n = sample.agg(toxic.alias("toxic"), other.alias("other")).first()
    if not n["toxic"] or not n["other"]:
        return frozenset()
    ratio = (F.col("toxic") / n["toxic"]) / ((F.col("other") + 1) / n["other"])
    least = max(LEAST_USES, LEAST_SHARE * n["toxic"])
    best = (uses.where((F.col("toxic") >= least) & (ratio >= LEAST_RATIO))
            .orderBy(F.col("toxic").desc(), "stem").limit(LEXICON_SIZE))
    return frozenset(row["stem"] for row in best.collect())


class Measures:
    """The dense measures of texts, given a lexicon; remembers words it has judged."""

    REMEMBERED = 300_000

    def __init__(self, lexicon: frozenset[str]):
        self.lexicon, self.known = lexicon, {}

    def judge(self, word: str) -> int:
        """2 for a disguised lexicon word, 1 for a plain one, else 0."""
        bare = word.strip(_EDGE)
        if any(bare[:n] in self.lexicon for n in STEM_LENGTHS):
            return 1
        shown = bare.translate(DISGUISE)
        return 2 * (shown != bare and any(shown[:n] in self.lexicon for n in STEM_LENGTHS))

    def of(self, text: str | None) -> list[float]:
        text = text or ""
        words = text.lower().split()
        if len(self.known) > self.REMEMBERED:
            self.known.clear()
        for word in set(words).difference(self.known):
            self.known[word] = self.judge(word)
        kinds = [self.known[word] for word in words]
        hits = [i for i, kind in enumerate(kinds) if kind] if any(kinds) else []
        near = sum(any(w.strip(_EDGE) in SECOND_PERSON for w in words[max(i - _NEAR, 0):i + _NEAR + 1])
                   for i in hits)
        n, size = max(len(words), 1), max(len(text), 1)
        return [len(hits) / n, float(len(hits)), float(len({words[i] for i in hits})), near / n,
                kinds.count(2) / n, sum(map(str.isupper, text.split())) / n,
                text.count("!") / size, (text.count(".") + text.count(",")) / size,
                float(np.log1p(len(words)))]


def _features(lexicon: frozenset[str], text: str = "text") -> Column:
    measures = Measures(lexicon)

    @F.arrow_udf("array<double>")
    def measure(texts: pa.Array) -> pa.Array:
        return pa.array([measures.of(text.as_py()) for text in texts], pa.list_(pa.float64()))

    return measure(F.col(text))


def train(docs: DataFrame, labels: DataFrame, held_out: tuple[int, int] | None = None) -> Toxicity:
    """Fit on the labelled sample of ``docs``; only its measures reach the driver.

    Each half of the sample is measured with a lexicon of the other half, so that the trees see
    texts as unknown to it as those they will score.
    Without both labels there is nothing to tell apart: every text gets the share of 1s.
    """
    sample = staged(labelled_sample(docs, labels, "toxic", held_out), "labelled")
    lexicon = learn_lexicon(sample)
    half = in_fold("doc_id", 2, 0)
    measured = [sample.where(own).select(
        "doc_id", _features(learn_lexicon(sample.where(~own))).alias("values"), "label")
        for own in (half, ~half)]
    rows = measured[0].unionByName(measured[1]).orderBy("label", "doc_id").collect()
    share = float(np.mean([row["label"] for row in rows])) if rows else 0.0
    parts = [[(Vectors.dense(row["values"]), float(row["label"])) for i, row in enumerate(rows)
              if (i % 4 == 3) == late] for late in (False, True)]
    if any(len({label for _, label in part}) < 2 for part in parts):
        return Toxicity(lexicon, share)
    seen, unseen = (docs.sparkSession.createDataFrame(part, ["features", "label"]).coalesce(1)
                    for part in parts)
    trees = GBTClassifier(maxIter=15, maxDepth=3, stepSize=0.3, seed=1).fit(seen)
    raw = trees.transform(unseen).select(vector_to_array("probability")[1].alias("raw"), "label")
    calibration = IsotonicRegression(featuresCol="raw").fit(raw)
    return Toxicity(lexicon, share, trees, calibration)


def with_toxicity(docs: DataFrame, model: Toxicity, column: str) -> DataFrame:
    """Add the chance that a text is toxic; a null text counts as an empty one."""
    if model.trees is None:
        return docs.withColumn(column, F.lit(model.share))
    own = [f"{column}_{part}" for part in ("features", "raw", "chances", "chance", "class",
                                            "calibrated")]
    features, raw, chances, chance, kind, calibrated = own
    trees = (model.trees.copy().setFeaturesCol(features).setRawPredictionCol(raw)
             .setProbabilityCol(chances).setPredictionCol(kind))
    calibration = model.calibration.copy().setFeaturesCol(chance).setPredictionCol(calibrated)
    scored = trees.transform(docs.withColumn(features, array_to_vector(_features(model.lexicon))))
    density = F.sqrt(vector_to_array(features)[0])
    return calibration.transform(scored.withColumn(chance, vector_to_array(chances)[1])).withColumn(
        column, CALIBRATED * F.col(calibrated)
        + (1 - CALIBRATED) / 2 * (F.col(chance) + density)).drop(*own)


def drop_toxic(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The rows of ``docs`` that are not rejected, with their columns."""
    score = "toxicity_of_text"
    return (with_toxicity(docs, train(docs, labels), score)
            .where(F.col(score) < REJECTED).select(*docs.columns))


def scored_toxicity(spark: SparkSession, root: str) -> DataFrame:
    """Toxicity of all ``documents``: ``doc_id``, ``held_out``, ``score``, ``predicted``.

    Labels of the held-out fold are not used.
    """
    docs = table(spark, root, "documents").select("doc_id", "text")
    model = train(docs, table(spark, root, "labels"), HELD_OUT)
    return (with_toxicity(docs, model, "score")
            .select("doc_id", in_fold("doc_id", *HELD_OUT).alias("held_out"), "score",
                    (F.col("score") >= REJECTED).cast("int").alias("predicted")))
