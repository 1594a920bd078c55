"""Monthly dumps that arrive in any order, with stops in between."""

import random

import pytest

from corpreg.specs import EMPRESAS, SOCIOS
from corpreg.streaming import months
from test_archives import _manifest
from test_months import A, B, C, D, zipped

FILES = [("2025-01/Empresas0.zip", zipped(A, B)), ("2025-02/Empresas0.zip", zipped(A, B, B)),
         ("2025-02/Empresas1.zip", zipped(C, D)), ("2025-02/Empresas2.zip", zipped(A)[:-30]),
         ("2025-03/Empresas0.zip", b"the newest month has no good archive yet"),
         ("2025-01/Socios0.zip", b"damaged"), ("2025-04-old/Empresas0.zip", zipped(D)),
         ("Empresas0.zip", zipped(D))]


@pytest.mark.parametrize("seed", [1, 2])
def test_arrival_order_and_stops_do_not_matter(spark, tmp_dir, seed):
    files = random.Random(seed).sample(FILES, len(FILES))
    for step in range(0, len(files), 3):
        manifest = _manifest(spark, files[step:step + 3])
        manifest.coalesce(1).write.mode("append").parquet(f"{tmp_dir}/landing")
        stream = spark.readStream.schema(manifest.schema).parquet(f"{tmp_dir}/landing")
        months.start_months(stream, f"{tmp_dir}/store", f"{tmp_dir}/checkpoint").awaitTermination()
    store = f"{tmp_dir}/store"
    assert [tuple(r) for r in months.current_months(spark, store).collect()] == [
        ("empresas", "2025-02", 3, 2, 5)]
    current = months.read_current(spark, store, EMPRESAS)
    assert sorted(r.cnpj_basico for r in current.collect()) == ["1", "2", "2", "3", "4"]
    assert months.read_current(spark, store, SOCIOS).count() == 0
    assert months.monthly_ledger(spark, store).count() == 6
    stats = {(r.period, r.column): (r.n_rows, r.n_nulls, round(r.approx_distinct))
             for r in months.combined_stats(spark, store).collect()}
    assert stats["2025-01", "cnpj_basico"] == (2, 0, 2)
    assert stats["2025-02", "cnpj_basico"] == (5, 0, 4)
    assert stats[None, "cnpj_basico"] == (7, 0, 4)
    assert stats[None, "ente_federativo_responsavel"] == (7, 7, 0)


def test_a_replayed_batch_replaces_its_own_rows(spark, tmp_dir):
    store = f"{tmp_dir}/store"
    months.process_months(_manifest(spark, FILES[:1]), 0, store)
    for _ in range(2):
        months.process_months(_manifest(spark, FILES[1:2]), 1, store)
    assert months.read_current(spark, store, EMPRESAS).count() == 3
    assert months.combined_stats(spark, store).where(
        "period IS NULL AND column = 'cnpj_basico'").first().n_rows == 5
