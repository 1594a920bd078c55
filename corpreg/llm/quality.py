"""Text quality from preferences: a Bradley-Terry model over pairs of documents.

In each pair one labelled document is preferred to the other. A document's worth is a
weighted sum of its measures, and the chance that it is preferred is the logistic
function of the difference in worth, so fitting needs differences of measures only.
Documents are accepted from a quantile of the worth of the labelled ones upward.
"""

from __future__ import annotations

from dataclasses import dataclass
from operator import eq

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from corpreg.llm.labelled import in_fold, known_labels
from corpreg.llm.staging import staged, table
from corpreg.operators.serving import assign_row_ids

# Preference pairs to fit on at least, and the score at the quantile from which documents pass.
PAIRS = 100_000
ACCEPTED = 0.7
HELD_OUT = (4, 2)


def measures(text: str | None) -> list[float]:
    """Shares and lengths that tell prose from junk, each between 0 and about 1."""
    text = text or ""
    words, lines = text.split(), text.split("\n")
    n = max(len(words), 1)
    plain = sum(map(str.isalpha, words)) / n
    capital = sum(map(str.isupper, words)) / n
    repeated = sum(map(eq, words, words[1:])) / n
    distinct = len(set(words)) / n
    marks = [text.count(c) / n for c in "|!*#$%&.,"]
    digits = sum(map(str.isdigit, words)) / n
    lines = 1 - len(set(lines)) / len(lines)
    length = sum(map(len, words)) / n / 20
    shares = [1 - plain, capital, repeated, 1 - distinct, digits, lines, *marks]
    return [*shares, *np.sqrt(shares).tolist(), length, np.log1p(len(words)) / 10]


@dataclass(frozen=True)
class Preference:
    """Weights of the measures, and the worth from which a document passes."""

    weights: np.ndarray
    threshold: float

    def score(self, values: np.ndarray) -> np.ndarray:
        """0 to 1, and ``ACCEPTED`` at the threshold."""
        worth = values @ self.weights - self.threshold
        return 1 / (1 + np.exp(-np.clip(worth + np.log(ACCEPTED / (1 - ACCEPTED)), -30, 30)))


def _measured(texts: pa.Array) -> np.ndarray:
    return np.array([measures(text.as_py()) for text in texts]).reshape(len(texts), -1)


def _matrix(values: pa.Array) -> np.ndarray:
    return values.flatten().to_numpy().reshape(len(values), -1)


def preference_pairs(numbered: DataFrame, bad: int, good: int, least: int = PAIRS) -> DataFrame:
    """Differences in measures, ``features``, and whether the first of the two is preferred.

    ``numbered`` has ``row``, ``label`` and ``values``: first the ``bad`` rows labelled 0, from 1 on,
    then the ``good`` ones. Every row is in a pair. Those of the commoner label meet one of the other
    each, or more until there are ``least`` pairs, or all there are.
    """
    many, few = max(bad, good), min(bad, good)
    common = int(good > bad)
    at = F.col("row") - F.when(F.col("label") == 1, bad + 1).otherwise(1)
    rows = numbered.select("label", "values", at.alias("at"))
    turns = F.explode(F.sequence(F.lit(0), F.lit(min(few, -(-least // many)) - 1)))
    first = (rows.where(F.col("label") == common).select("at", "values", turns.alias("turn"))
             .select("values", (F.col("at") + F.col("turn")).alias("sum"))
             .select("values", (F.col("sum") % few).alias("at"),
                     (F.col("sum") % 2).alias("swapped")))
    other = rows.where(F.col("label") != common).select("at", F.col("values").alias("others"))
    sign = 1 - 2 * F.col("swapped")
    return first.join(other, "at").select(
        array_to_vector(F.zip_with("values", "others", lambda x, y: (x - y) * sign))
        .alias("features"),
        (F.col("swapped") != common).cast("double").alias("preferred"))


def best_threshold(numbered: DataFrame, weights: np.ndarray, bad: int, good: int) -> float:
    """The quantile of worth that best tells the labels apart, counted over all rows."""
    @F.arrow_udf("double")
    def worth(values: pa.Array) -> pa.Array:
        return pa.array(_matrix(values) @ weights)

    rows = staged(numbered.select("label", worth("values").alias("worth")), "worth")
    levels = np.unique(rows.approxQuantile("worth", np.linspace(0, 1, 201).tolist(), 0.001))

    @F.arrow_udf("int")
    def levels_reached(worths: pa.Array) -> pa.Array:
        return pa.array(np.searchsorted(levels, worths.to_numpy(), side="right"), pa.int32())

    reached = np.zeros((2, len(levels) + 1))
    for row in rows.groupBy("label", levels_reached("worth").alias("n")).count().collect():
        reached[row["label"], row["n"]] = row["count"]
    below = reached.cumsum(axis=1)[:, :-1]
    return float(levels[int(np.argmax(below[0] / bad - below[1] / good))])


def fit_preferences(rows: DataFrame) -> Preference:
    """Fit on pairs of a document labelled 1 and one labelled 0, in which all of them take part.

    ``rows`` has ``doc_id``, ``label`` and ``values``. Without both labels nothing can be
    compared: every document passes, or none if all are labelled 0.
    """
    # Numbering reads its rows twice, so they are measured before.
    rows = staged(rows.where("label IN (0, 1)").withColumn("mixed", F.xxhash64("doc_id")), "measured")
    numbered = assign_row_ids(rows, ["label", "mixed", "doc_id"], "row")
    counts = {row["label"]: row["count"] for row in numbered.groupBy("label").count().collect()}
    bad, good = counts.get(0, 0), counts.get(1, 0)
    if not bad or not good:
        return Preference(np.zeros(len(measures(""))), 1.0 if bad else 0.0)
    pairs = staged(preference_pairs(numbered, bad, good), "pairs")
    # The logistic function of a difference in worth, so there is no intercept.
    fitted = LogisticRegression(labelCol="preferred", fitIntercept=False, standardization=False,
                                regParam=1e-4).fit(pairs)
    weights = fitted.coefficients.toArray()
    return Preference(weights, best_threshold(numbered, weights, bad, good))


def train(docs: DataFrame, labels: DataFrame, held_out: tuple[int, int] | None = None
          ) -> Preference:
    """Fit on all labelled rows of ``docs``. Texts are measured first, so that none is shuffled."""
    @F.arrow_udf("array<double>")
    def measure(texts: pa.Array) -> pa.Array:
        return pa.array(list(_measured(texts)), pa.list_(pa.float64()))

    known = known_labels(labels, "quality", held_out)
    used = docs.where(~in_fold("doc_id", *held_out)) if held_out else docs
    return fit_preferences(used.select("doc_id", measure("text").alias("values"))
                           .join(known, "doc_id"))


def quality_score(model: Preference, text: str = "text") -> Column:
    """The score of a text column; a null text counts as an empty one."""
    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        return pa.array(model.score(_measured(texts)), pa.float64())

    return score(F.col(text))


def keep_good(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The rows of ``docs`` that pass, with their columns."""
    model = train(docs, labels)
    return docs.where(quality_score(model) >= ACCEPTED)


def scored_quality(spark: SparkSession, root: str) -> DataFrame:
    """Quality of all ``documents``: ``doc_id``, ``held_out``, ``score``, ``predicted``.

    Labels of the held-out fold are not used.
    """
    docs = table(spark, root, "documents")
    model = train(docs, table(spark, root, "labels"), HELD_OUT)
    return (docs.select("doc_id", in_fold("doc_id", *HELD_OUT).alias("held_out"),
                        quality_score(model).alias("score"))
            .withColumn("predicted", (F.col("score") >= ACCEPTED).cast("int")))
