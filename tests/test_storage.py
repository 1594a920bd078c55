"""Round trips through every sink, the collection's all-or-nothing replace, and the stream."""

import datetime as dt
import io
import os
import zipfile
from collections import Counter

from pyspark.sql import functions as F

from corpreg.catalog import read_table
from corpreg.plans import storage
from corpreg.sinks import collection, files
from corpreg.sources.delimited import scan_delimited
from corpreg.sources.archives import good_rows, statuses
from corpreg.sources.zipped import read_shards
from corpreg.specs import EMPRESAS, ESTABELECIMENTOS, SOCIOS
from corpreg.streaming.ingest import ingest_tally, read_ingested, start_ingest


def _bag(df):
    return Counter(tuple(r) for r in df.collect())


def test_write_parquet_replaces(spark, sf001, tmp_dir):
    src = read_table(spark, sf001, "socios")
    out = os.path.join(tmp_dir, "p")
    storage.write_parquet(spark, sf001, out)
    back = storage.write_parquet(spark, sf001, out)
    assert back.columns == list(SOCIOS.columns)
    assert _bag(back) == _bag(src)


def test_write_csv_round_trip(spark, sf001, tmp_dir):
    src = read_table(spark, sf001, "estabelecimentos")
    back = storage.write_csv(spark, sf001, os.path.join(tmp_dir, "c"))
    empty_as_null = src.select(*[F.when(F.col(c) != "", F.col(c)).alias(c) for c in src.columns])
    assert _bag(back) == _bag(empty_as_null)


def test_csv_keeps_awkward_values(spark, tmp_dir):
    # Made-up values with separators, quotes, backslashes, spaces and line breaks.
    rows = [(' lead', 'a;b', 'say "hi"', 'C:\\', 'two\nlines', None, '')]
    df = spark.createDataFrame(rows, ", ".join(f"c{i} string" for i in range(7)))
    out = os.path.join(tmp_dir, "awkward")
    files.write_csv(df, out)
    back = scan_delimited(spark, out, df.columns, header=True).collect()
    assert tuple(back[0]) == (' lead', 'a;b', 'say "hi"', 'C:\\', 'two\nlines', None, None)


def test_missing_export_gives_no_rows(spark, tmp_dir):
    df = storage.scan_exported_csv(spark, os.path.join(tmp_dir, "nothing-here"))
    assert df.count() == 0 and df.columns == list(SOCIOS.serving_columns)


def test_write_clustered_keeps_rows_and_prunes(spark, sf001, tmp_dir):
    src = read_table(spark, sf001, "estabelecimentos")
    out = os.path.join(tmp_dir, "clustered")
    back = storage.write_clustered(spark, sf001, out)
    assert back.columns == list(ESTABELECIMENTOS.columns)
    assert _bag(back) == _bag(src)
    plan = back.where(F.col("uf") == "SP")._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(uf" in plan


def test_collection_refuses_repeated_ids(spark, tmp_dir):
    root = os.path.join(tmp_dir, "coll")
    first = spark.createDataFrame([("1", "a"), ("2", "b")], "_id string, v string")
    assert collection.replace_collection(first, root).replaced
    dup = spark.createDataFrame([("1", "x"), ("1", "y"), ("3", "z")], "_id string, v string")
    res = collection.replace_collection(dup, root)
    assert (res.n_documents, res.n_ids, res.replaced) == (3, 2, False)
    assert _bag(collection.read_collection(spark, root)) == _bag(first)
    again = spark.createDataFrame([("9", "q")], "_id string, v string")
    assert collection.replace_collection(again, root).replaced
    assert _bag(collection.read_collection(spark, root)) == _bag(again)


def _zip(text):
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w") as zf:
        zf.writestr("m.csv", text.encode("latin-1"))
    return buf.getvalue()


def test_stream_restart_appends_once(spark, tmp_dir):
    landing = os.path.join(tmp_dir, "landing")
    os.makedirs(os.path.join(landing, "2025-07"))
    # Made-up shard contents for the test.
    shards = {"Empresas0.zip": _zip('"1";"A"\n"2";"B"\n'), "Empresas1.zip": _zip('"3";"C"\n'),
              "Socios0.zip": b"broken", "Socios1.zip": _zip('"1";"2";"ANA"\n'), "Socios2.zip": b""}
    out, ckpt = os.path.join(tmp_dir, "out"), os.path.join(tmp_dir, "ckpt")
    # Two shards land and are ingested; the stream stops; two more land and
    # the restarted stream picks up only those.
    for i, (name, data) in enumerate(sorted(shards.items())):
        path = os.path.join(landing, "2025-07", name)
        with open(path, "wb") as f:
            f.write(data)
        t = (dt.datetime(2025, 7, 1) + dt.timedelta(hours=i)).timestamp()
        os.utime(path, (t, t))
        if i in (1, 4):
            start_ingest(spark, landing, out, ckpt).awaitTermination()
    tally = {r["table"]: (r["n_archives"], r["n_good"], r["n_rows"])
             for r in ingest_tally(spark, out).collect()}
    assert tally == {"empresas": (2, 2, 3), "socios": (3, 1, 1)}
    assert read_ingested(spark, out, EMPRESAS).count() == 3


def test_a_folder_of_shards_is_a_table(spark, tmp_dir):
    os.makedirs(f"{tmp_dir}/2025-07/more")
    # Made-up shards: a good one, an empty file, one of two tables, and names of no table.
    for name, data in {"Empresas0.zip": _zip('"1";"A"\n"2";"B"\n'), "more/Socios0.zip": b"",
                       "Outros0.zip": _zip('"1"'), "empresas1.zip": _zip('"1"'),
                       "Empresas2.ZIP": b""}.items():
        with open(f"{tmp_dir}/2025-07/{name}", "wb") as file:
            file.write(data)
    parsed = read_shards(spark, tmp_dir)
    assert {tuple(r) for r in statuses(parsed).collect()} == {
        ("2025-07/Empresas0.zip", "empresas", "ok", None, 2),
        ("2025-07/more/Socios0.zip", "socios", "failed", "unreadable", None)}
    assert {r.cnpj_basico for r in good_rows(parsed, EMPRESAS).collect()} == {"1", "2"}


def test_index_tasks_follow_the_number_of_entries(spark, tmp_dir, monkeypatch):
    monkeypatch.setattr(collection, "INDEX_ENTRIES", 500)
    entries = spark.range(10_000).selectExpr("'uf' AS field", "'SP' AS value",
                                             "lpad(id, 8, '0') AS _id")
    collection.publish_index(entries, f"{tmp_dir}/index")
    files_of = spark.read.parquet(f"{tmp_dir}/index").groupBy(F.input_file_name()).count().collect()
    assert sum(f["count"] for f in files_of) == 10_000
    assert max(f["count"] for f in files_of) < 1_500
