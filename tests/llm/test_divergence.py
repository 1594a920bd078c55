import duckdb
import pyarrow as pa
import pytest

from corpreg.llm import divergence

COLUMNS = ["lang", "source", "part", "item", "value", "rank"]


def stated(frame):
    """The report by plain SQL over the same documents."""
    database = duckdb.connect()
    database.register("documents", frame)
    return sorted(tuple(row) for row in database.sql(divergence.SOURCE_DIVERGENCE_SQL).fetchall())


def made(report):
    assert report.columns == COLUMNS
    return sorted(tuple(row) for row in report.collect())


def test_report_equals_sql(spark, sf0001):
    docs = spark.read.parquet(f"{sf0001}/documents.parquet")
    assert made(divergence.corpus_divergence(spark, sf0001)) == stated(docs.toPandas())


def test_odd_rows(spark):
    # Made-up rows: nulls, ties, repeats, a language without kept terms and a source without words.
    rows = [("en", "a", "One two TWO", 1), ("en", "b", "two one-one é", 1), ("en", "b", "two É é", 1),
            ("en", None, "one\0one é two" * 9, 1), ("en", "c", "", 1), ("en", "c", None, 1),
            ("en", "d", "?? 12", 1), (None, "a", "prefixed prefixes prefix", 1),
            (None, "b", "prefixed prefixes prefix", 1), (None, "b", "prefixed prefix", 1),
            ("fr", "a", "seul", 1), ("fr", "b", "seul", 1)]
    docs = spark.createDataFrame(rows, "lang string, source string, text string, value int")
    assert made(divergence.source_divergence(docs)) == stated(docs.toPandas())
    assert made(divergence.source_divergence(docs.limit(0))) == []


@pytest.mark.parametrize("levels", [(1,), (2, 3, 5), (4, 8, 16)])
def test_levels_do_not_change_the_terms(spark, sf0001, levels):
    docs = spark.read.parquet(f"{sf0001}/documents.parquet").where("lang = 'de'")
    direct = duckdb.connect()
    direct.register("documents", docs.toPandas())
    want = {term for term, in direct.sql(
        "SELECT term FROM (SELECT doc_id, unnest(regexp_extract_all(translate(text, "
        "'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), "
        r"'[^\x00-\x40\x5B-\x60\x7B-\x7F]+')) AS term FROM documents) "
        "GROUP BY term HAVING count(DISTINCT doc_id) >= 3").fetchall()}
    kept = divergence.kept_terms(docs, levels=levels).collect()
    assert {row.term for row in kept} == want and len(kept) == len(want)
    assert all(row.uses == sum(part.uses for part in row.parts) for row in kept)


def test_prefixes_in_too_few_documents_are_dropped(spark):
    docs = spark.createDataFrame([("en", "shared single"), ("en", "shared"), ("en", "shares")],
                                 "lang string, text string")
    counted = divergence.count_prefixes(docs, 4, 0, None).groupBy("lang", "prefix").sum("n")
    assert {bytes(r.prefix): r["sum(n)"] for r in counted.collect()} == {b"shar": 3, b"sing": 1}
    live = divergence._marked(counted.where("`sum(n)` >= 3"))
    longer = divergence.count_prefixes(docs, 6, 4, live).collect()
    assert {bytes(r.prefix) for r in longer} == {b"shared", b"shares"}


def test_counts_of_many_slices_are_added_up_in_bounded_memory(monkeypatch):
    slices = [pa.table({"lang": ["en", "en"], "prefix": [b"both", b"%04d" % i], "n": [2, 1]})
              for i in range(400)]
    sizes = []
    for limit in (1 << 20, 2_000):
        monkeypatch.setattr(divergence, "COUNTS_BYTES", limit)
        tables = list(divergence._added_up(iter(slices), ["lang", "prefix"]))
        rows = [row for table in tables for row in table.to_pylist()]
        assert sum(row["n"] for row in rows if row["prefix"] == b"both") == 800
        assert sum(row["n"] for row in rows if row["prefix"] != b"both") == 400
        assert all(table.nbytes <= limit + slices[0].nbytes for table in tables)
        sizes.append(len(tables))
    assert sizes[0] == 1 < sizes[1]


def test_a_task_counts_a_term_once_for_all_its_slices(spark):
    # 22 MB of made-up text, more than a task splits into terms at a time.
    docs = spark.range(0, 220, 1, 1).selectExpr(
        "'en' AS lang", "'a' AS source", "repeat('shared words ', 8000) AS text")
    live = divergence._marked(spark.createDataFrame([("en", b"shar")], "lang string, prefix binary"))
    assert [tuple(row) for row in divergence.count_terms(docs, 4, live).collect()] == [
        ("en", "a", "shared", 220, 220 * 8000)]
