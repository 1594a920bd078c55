import math

import numpy as np
from pyspark.sql import functions as F

from corpreg.llm import hard_negatives

SCHEMA = "vec_id long, embedding array<float>, label int, place string"


def brute_force(rows):
    """All hard negatives of rows whose id is divisible by 10, from all scores."""
    rows = [(i, label, [math.floor(256 * x) for x in v]) for i, v, label, _ in rows
            if None not in (i, v, label) and all(x is not None and math.isfinite(x) for x in v)]
    found = []
    for anchor, label, vector in rows:
        if anchor % 10:
            continue
        scored = sorted((-sum(map(int.__mul__, v, vector)), i, other) for i, other, v in rows
                        if i != anchor)
        for score, positive, _ in [s for s in scored if s[2] == label][:5]:
            near = [s for s in scored if s[2] != label and 30 * -score <= -100 * s[0] <= 90 * -score]
            found += [(anchor, positive, rank, i, -score, -s)
                      for rank, (s, i, _) in enumerate(near[:10], 1)]
    return sorted(found)


def mined(spark, rows):
    return sorted(tuple(row) for row in hard_negatives.mine_hard_negatives(
        spark.createDataFrame(rows, SCHEMA).repartition(3), F.col("vec_id") % 10 == 0).collect())


def test_mining_equals_brute_force(spark):
    rng = np.random.default_rng(1)
    centres = rng.normal(size=(6, 12))
    rows = [(i, (centres[i % 6] + rng.normal(size=12) / 2).astype("f4").tolist(), int(i % 4), "x")
            for i in range(600)]
    assert mined(spark, rows) == brute_force(rows)


def test_odd_rows(spark):
    # Made-up vectors: ties, repeats of one vector, zeros, a label of its own, and unusable rows.
    rows = [(i, [1.0, 0.5], i % 2, None) for i in range(40)] + [
        (40, [0.0, 0.0], 0, None), (41, [-1.0, 2.0], 1, None), (50, [0.5, -3.0], 7, None),
        (60, None, 0, None), (70, [1.0, None], 0, None), (80, [1.0, float("nan")], 1, None),
        (90, [float("inf"), 1.0], 1, None), (100, [1.0, 1.0], None, None), (None, [1.0, 1.0], 1, None)]
    assert mined(spark, rows) == brute_force(rows)
    assert mined(spark, []) == [] and mined(spark, rows[43:]) == []


def test_curve_visits_each_cell_beside_the_last():
    for dimensions in (2, 3):
        cells = np.stack(np.meshgrid(*[range(8)] * dimensions), -1).reshape(-1, dimensions)
        keys = hard_negatives.hilbert_keys(cells, 3)
        assert sorted(keys) == list(range(len(cells)))
        assert (np.abs(np.diff(cells[np.argsort(keys)], axis=0)).sum(axis=1) == 1).all()


def test_bounds_hold_and_pass_over_far_blocks():
    rng = np.random.default_rng(2)
    anchors = rng.integers(-50, 50, (20, 5))
    blocks = rng.integers(-50, 50, (30, 1, 5)) * 3 + rng.integers(-9, 10, (30, 40, 5))
    least, most = hard_negatives.score_bounds(anchors, blocks.min(axis=1), blocks.max(axis=1))
    scores = np.einsum("ad,bnd->abn", anchors, blocks)
    assert (least <= scores.min(axis=2)).all() and (most >= scores.max(axis=2)).all()
    tenth = np.sort(scores.max(axis=2), axis=1)[:, -10, None]
    assert (most < tenth).mean() > 0.4


def test_large_numbers_stay_exact():
    a = np.array([[2**40 + 1, 3]])
    assert hard_negatives.dot(a, np.array([[2**20 + 1, 1]])).tolist() == [[(2**40 + 1) * (2**20 + 1) + 3]]
