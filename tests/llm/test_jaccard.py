import random

import pytest

from corpreg.llm.jaccard import Similarity, drop_near_duplicates, near_duplicates
from corpreg.operators.components import connected_components


def brute_force(rows, rule):
    """Component of each document over all pairs."""
    sets = {}
    for doc_id, text in rows:
        words = (text or "").encode().lower().split()
        size = min(rule.words, len(words))
        sets[doc_id] = {tuple(words[i:i + size]) for i in range(len(words) - size + 1)} \
            if words else set()
    parent = {doc_id: doc_id for doc_id in sets}

    def root(x):
        while parent[x] != x:
            x = parent[x]
        return x

    for a in sets:
        for b in sets:
            if a < b and sets[a] and sets[b]:
                shared = len(sets[a] & sets[b])
                if 100 * shared >= rule.percent * (len(sets[a]) + len(sets[b]) - shared):
                    low, high = sorted((root(a), root(b)))
                    parent[high] = low
    return {(d, len(sets[d]), root(d)) for d in sets}


def made_up_texts():
    """Originals with copies that differ in up to a dozen words, so many lie near the threshold."""
    rng = random.Random(3)
    rows = []
    for _ in range(12):
        words = [f"w{rng.randrange(400)}" for _ in range(rng.choice([4, 30, 120]))]
        for _ in range(12):
            copy = list(words)
            for _ in range(rng.randrange(12)):
                copy[rng.randrange(len(copy))] = f"n{rng.randrange(9)}"
            rows.append((len(rows), " ".join(copy)))
    return rows


@pytest.mark.parametrize("rule", [Similarity(3, 90), Similarity(5, 80), Similarity(1, 50)])
def test_components_equal_all_pairs(spark, rule):
    rows = made_up_texts() + [(900, None), (901, ""), (902, "A b"), (903, "a  B"), (904, "a b c")]
    found = near_duplicates(spark.createDataFrame(rows, "doc_id long, text string"), rule)
    assert {tuple(r) for r in found.collect()} == brute_force(rows, rule)


def test_odd_texts(odd_docs, no_docs):
    found = {r.doc_id: r.component_id for r in near_duplicates(odd_docs).collect()}
    # Blank texts stay apart, others go to their first copy.
    assert found == {i: i if i < 7 or i < 10 else i - 7 for i in range(14)}
    kept = drop_near_duplicates(odd_docs)
    assert kept.columns == odd_docs.columns and kept.count() == 10
    assert near_duplicates(no_docs).count() == 0


def test_repeated_rows_leave_one(spark):
    # Made-up rows: exact repeats, a null text twice, and one id with two texts.
    rows = [(1, "a b c d e f g", "x"), (1, "a b c d e f g", "x"), (2, "a b c d e f g", "y"),
            (3, None, "x"), (3, None, "x"), (4, "one text", "x"), (4, "another text", "x")]
    kept = drop_near_duplicates(spark.createDataFrame(rows, "doc_id long, text string, s string"))
    assert sorted(map(str, map(tuple, kept.collect()))) == sorted(
        map(str, [rows[0], rows[3], rows[5], rows[6]]))


def test_components_of_a_chain_and_a_star(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 130)] + [(7, 7), (3, 2)]
    found = connected_components(spark.createDataFrame(links, "a long, b long")).collect()
    assert {tuple(r) for r in found} == {(i, 0) for i in range(41)} | {
        (i, 100) for i in range(100, 130)}
