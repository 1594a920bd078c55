"""The history of monthly dumps, and one month from shards to the collection."""

import random
from collections import Counter

from corpreg.plans import history, monthly_run
from corpreg.sinks.collection import read_collection
from test_archives import _manifest, _zip
from test_months import A, B, zipped

MONTHS = ["2025-01", "2025-02", "2025-04", "2025-05", "2025-06"]


def made(spark, seed):
    """Made-up records that come, go and return, some twice in a month and some with nulls."""
    draw = random.Random(seed)
    rows = [(month, str(key), draw.choice(["x", None]))
            for month in range(5) for key in range(12) if draw.random() < 0.6]
    return rows + rows[::3], spark.createDataFrame(rows + rows[::3], "month int, a string, b string")


def test_every_month_can_be_read_back(spark):
    rows, df = made(spark, 5)
    whole = history.build_history(df, MONTHS)
    stored = Counter(map(tuple, whole.collect()))
    assert max(stored.values()) == 1
    for i, month in enumerate(MONTHS):
        got = history.month_of(whole, month).collect()
        assert Counter(map(tuple, got)) == Counter({row[1:] for row in rows if row[0] == i})
    step = history.build_history(df.where("month < 0"), MONTHS)
    for i, month in enumerate(MONTHS):
        step = history.add_month(step, df.where(f"month = {i}").drop("month"), month)
    assert Counter(map(tuple, step.collect())) == stored


def test_a_month_becomes_a_collection(spark, tmp_dir):
    # Made-up shards: one company twice, one without a root, a damaged shard, no partners at all.
    files = [("2025-07/Empresas0.zip", zipped(A, B)), ("2025-07/Empresas1.zip", zipped(A)[:-30]),
             ("2025-07/Empresas2.zip", zipped(("", "no root", "01"), A)),
             ("2025-07/Naturezas.zip", _zip([("n", b'"2062";"Limitada"\n')])),
             ("2025-07/Estabelecimentos0.zip", _zip([("e", b'"1";"0001";"91"\n"9";"0001";"00"\n')]))]
    rows = monthly_run.publish_month(_manifest(spark, files), tmp_dir).collect()
    found = {r["_id"]: (r.razao_social, r.natureza_juridica.descricao, len(r.estabelecimentos),
                        len(r.socios)) for r in rows}
    assert found == {"1": ("A", "Limitada", 1, 0), "2": ("B", "Limitada", 0, 0)}
    assert read_collection(spark, f"{tmp_dir}/collection").count() == 2
    assert spark.read.parquet(f"{tmp_dir}/tables/_ledger").count() == 5
    assert spark.read.text(f"{tmp_dir}/documents.jsonl").count() == 2
    assert spark.read.parquet(f"{tmp_dir}/search_index").where("_id = '1'").count() > 0
