"""Column functions and small operators on rows built in the test."""

import pytest
from pyspark.sql import functions as F

from corpreg.functions.columns import decode_enum, format_id, full_id, parse_decimal_comma
from corpreg.operators import joins, profile, serving, validate
from corpreg.sinks import files
from corpreg.sources import delimited
from corpreg.specs import ESTABELECIMENTOS, STATUS_LABELS


def test_no_task_holds_all_tax_regimes(spark):
    companies = spark.createDataFrame([("1", "A"), ("1", "B"), ("2", "C")],
                                      "cnpj_basico string, razao_social string")
    simples = spark.createDataFrame([("1", "S", None), ("3", "N", "S")], "cnpj_basico string, "
                                    "opcao_pelo_simples string, opcao_pelo_mei string")
    joined = joins.attach_tax_regime(companies, simples)
    assert "BroadcastHashJoin" not in joined._jdf.queryExecution().executedPlan().toString()
    assert sorted((r.razao_social, r.simples and tuple(r.simples)) for r in joined.collect()) == [
        ("A", (True, None)), ("B", (True, None)), ("C", None)]


def test_ids_and_mask(spark):
    df = spark.createDataFrame([("12345678", "0001", "90"), ("1234567", "0001", "90"),
                                (None, "0001", "90")], "b string, o string, d string")
    got = df.select(full_id("b", "o", "d").alias("c")).select(
        "c", format_id("c").alias("f")).collect()
    assert got[0]["f"] == "12.345.678/0001-90"
    assert got[1]["c"] == "1234567000190" and got[1]["f"] is None
    assert got[2]["c"] is None and got[2]["f"] is None


def test_decimal_comma(spark):
    values = ["17949,05", "000000001000,50", "0,00", "abc", "1.234,56", " 1,00", "", None, "7",
              "1000,50\n"]
    df = spark.createDataFrame([(v,) for v in values], "v string")
    got = [r[0] for r in df.select(parse_decimal_comma("v")).collect()]
    assert [None if g is None else str(g) for g in got] == [
        "17949.05", "1000.50", "0.00", None, None, None, None, None, "7.00", None]


def test_enum_unknown_and_null(spark):
    df = spark.createDataFrame([("02",), ("99",), (None,)], "s string")
    got = df.select(decode_enum("s", STATUS_LABELS).alias("x")).collect()
    assert got[0]["x"]["descricao"] == "Ativa"
    assert got[1]["x"]["codigo"] == "99" and got[1]["x"]["descricao"] is None
    assert got[2]["x"] is None


def test_normalize_nulls_is_idempotent(spark):
    df = spark.createDataFrame([("NA",), (" NA ",), ("-",), ("null",), ("",), ("SEM NOME",)],
                               "v string")
    once = serving.normalize_nulls(df)
    assert [r[0] for r in once.collect()] == [None, " NA ", "-", None, None, "SEM NOME"]
    assert once.collect() == serving.normalize_nulls(once).collect()


def test_width_violations_ignore_trailing_spaces(spark):
    cols = ESTABELECIMENTOS.columns
    base = {c: None for c in cols}
    rows = []
    for uf in ("SP  ", "SPX"):
        r = dict(base, cnpj_basico="00000001", cnpj_ordem="0001", cnpj_dv="01", uf=uf)
        rows.append(tuple(r[c] for c in cols))
    df = spark.createDataFrame(rows, ESTABELECIMENTOS.schema)
    got = validate.width_violations(df, ESTABELECIMENTOS).collect()
    assert [(r["column"], r["length"], r["limit"]) for r in got] == [("uf", 3, 2)]


def test_assign_row_ids_dense_and_order_free(spark):
    rows = [("b", "1"), ("a", None), ("a", "1"), ("a", "1"), (None, "2")]
    df = spark.createDataFrame(rows, "x string, y string")
    a = serving.assign_row_ids(df, ["x", "y"]).orderBy("id").collect()
    b = serving.assign_row_ids(df.repartition(3).orderBy(F.rand(7)), ["x", "y"],
                               num_partitions=2).orderBy("id").collect()
    assert [r["id"] for r in a] == [1, 2, 3, 4, 5]
    assert [tuple(r) for r in a] == [tuple(r) for r in b]
    assert [(r["x"], r["y"]) for r in a] == [(None, "2"), ("a", None), ("a", "1"), ("a", "1"),
                                           ("b", "1")]


# A made-up listing page for the test.
PAGE = """<html><body><!-- <a href="2099-12/">old</a> -->
<script>var m = '<a href="2098-01/">';</script>
<table><tr><td><a href="2025-06/">2025-06/</a></td><td>x</td><td>-</td></tr>
<tr><td><a href='2025-07/'>2025-07/</a></td><td>x</td><td>-</td></tr>
<tr><td><a href="2024-05-old/">old</a></td><td>x</td><td>-</td></tr>
<tr><td><a href="Empresas0.zip">E</a></td><td>2025-07-01 10:00</td><td>1234</td></tr>
<tr><td><a href="Socios0.zip">S</a></td><td>2025-07-01 10:00</td><td>-</td></tr>
<tr><td><a href="Dicionario.ZIP">D</a></td><td>2025-07-01 10:00</td><td>99</td></tr>
</table></body></html>"""


def test_stats_of_an_empty_table_and_estimates(spark):
    df = spark.range(30_000).select(F.col("id").cast("string").alias("a"),
                                    (F.col("id") % 7).cast("string").alias("b"))
    near = {r["column"]: r["approx_distinct"] for r in profile.column_stats_approx(df).collect()}
    assert near["a"] == pytest.approx(30_000, rel=0.1) and near["b"] == pytest.approx(7, rel=0.1)
    empty = profile.column_stats(df.limit(0)).collect()
    assert {(r["column"], r["null_fraction"], r["n_distinct"]) for r in empty} == {
        ("a", None, 0), ("b", None, 0)}


def test_text_that_csv_cannot_hold_is_an_error(spark, tmp_dir):
    files.write_csv(spark.createDataFrame([("é;\"x\"",)], "a string"), f"{tmp_dir}/fine")
    back = delimited.scan_delimited(spark, f"{tmp_dir}/fine", ["a"], header=True).collect()
    assert back[0]["a"] == 'é;"x"'
    with pytest.raises(Exception, match="can't be written"):
        files.write_csv(spark.createDataFrame([("€ 5",)], "a string"), f"{tmp_dir}/euro")


@pytest.mark.parametrize("record", ['"1";"2";"";"4"', '1;2;', '"1;\n""x""";2;;', '"1";"2";""'])
def test_empty_surplus_fields_are_an_error_too(spark, tmp_dir, record):
    with open(f"{tmp_dir}/long.csv", "w", encoding="latin-1") as file:
        file.write(f'"a";"b"\n"short"\n{record}\n')
    with pytest.raises(Exception, match="more than 2 fields"):
        delimited.scan_delimited(spark, tmp_dir, ["a", "b"]).collect()


def test_short_records_are_no_error(spark, tmp_dir):
    with open(f"{tmp_dir}/short.csv", "w", encoding="latin-1") as file:
        file.write('"a;b;c;""d"""\n\n"e";\n')
    rows = delimited.scan_delimited(spark, tmp_dir, ["a", "b"]).collect()
    assert [tuple(r) for r in rows] == [('a;b;c;"d"', None), ("e", None)]


def test_surplus_fields_are_an_error(spark, tmp_dir):
    spark.createDataFrame([('"1";"2";"3"',)], "value string").write.text(f"{tmp_dir}/long")
    assert delimited.scan_delimited(spark, f"{tmp_dir}/long", ["a", "b", "c"]).count() == 1
    with pytest.raises(Exception, match="more than 2 fields"):
        delimited.scan_delimited(spark, f"{tmp_dir}/long", ["a", "b"]).collect()
