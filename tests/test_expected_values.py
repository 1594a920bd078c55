"""Whole jobs on small made-up tables, with results worked out by hand."""

from decimal import Decimal

import pytest

from corpreg.plans import checks, documents, extracts, ingest
from corpreg.specs import REGISTRY
from test_archives import _manifest, _zip

INDEX = '<a href="../">up</a><a href="2025-06/">x</a><a href="2025-07/">x</a><a href="temp/">x</a>'
ROW = '<tr><td><a href="{}">f</a></td><td>2025-07-01</td><td>{}</td></tr>'
SHARD = _zip([("m", b'"1";"a"\n"2";"b"\n')])


@pytest.fixture(scope="module")
def root(spark, tmp_path_factory):
    root = str(tmp_path_factory.mktemp("registry"))
    month = "".join(ROW.format(*row) for row in [
        ("Paises0.zip", len(SHARD)), ("Motivos0.zip", 5), ("Cnaes0.zip", "-"), ("Socios0.zip", 9),
        ("LEIAME.pdf", 7)])
    spark.createDataFrame([("http://example.test/", INDEX), ("http://example.test/2025-07/", month)],
                          "url string, html string").write.parquet(f"{root}/listing_pages.parquet")
    _manifest(spark, [("2025-07/Paises0.zip", SHARD), ("2025-07/Motivos0.zip", b"broken"),
                      ("2025-07/Cnaes0.zip", SHARD), ("2025-06/Socios0.zip", _zip([]))]
              ).write.parquet(f"{root}/archives.parquet")
    rows = {
        "empresas": [("11111111", "PADARIA SOL LTDA", "2062", "49", "1234,50", "01", None),
                     ("22222222", "SEM FILIAIS", None, None, "x", "99", None)],
        "estabelecimentos": [
            ("11111111", "0002", "72", "2", None, "08", *[None] * 5, "9999999", *[None] * 7, "RJ",
             None, *[None] * 9),
            ("11111111", "0001", "91", "1", "SOL", "02", *[None] * 5, "1091102", *[None] * 7, "SP",
             "7107", *[None] * 6, "sol@example.test", None, None),
            ("33333333", "0001", "00", "1", "ORPHAN", "02", *[None] * 24)],
        "socios": [("11111111", "2", "ANA", *[None] * 8), ("11111111", "1", "HOLDING", *[None] * 8),
                   ("11111111", "2", "ANA", *[None] * 8)],
        "simples": [("11111111", "S", None, None, "N", None, None)],
        "natureza": [("2062", "Sociedade Limitada")], "municipios": [("7107", "SAO PAULO")],
        "cnaes": [("1091102", "Padaria")]}
    for spec in REGISTRY:
        spark.createDataFrame(rows.get(spec.name, []), spec.schema).write.parquet(
            f"{root}/{spec.name}.parquet")
    return root


def values(df, *columns):
    return sorted((tuple(r) for r in df.select(*columns or df.columns).collect()), key=str)


def test_documents(spark, root):
    found = {r["_id"]: r.asDict(recursive=True) for r in
             documents.build_documents(spark, root).collect()}
    assert found.keys() == {"11111111", "22222222"}
    branch = {"cnpj": "11111111000272", "cnpj_formatado": "11.111.111/0002-72", "matriz": False,
              "nome_fantasia": None, "situacao_cadastral": {"codigo": "08", "descricao": "Baixada"},
              "endereco": {"uf": "RJ", "municipio": None}, "contato": {"email": None},
              "cnae_principal": {"codigo": "9999999", "descricao": None}}
    head = {"cnpj": "11111111000191", "cnpj_formatado": "11.111.111/0001-91", "matriz": True,
            "nome_fantasia": "SOL", "situacao_cadastral": {"codigo": "02", "descricao": "Ativa"},
            "endereco": {"uf": "SP", "municipio": {"codigo": "7107", "nome": "SAO PAULO"}},
            "contato": {"email": "sol@example.test"},
            "cnae_principal": {"codigo": "1091102", "descricao": "Padaria"}}
    ana = {"nome": "ANA", "tipo": {"codigo": "2", "descricao": "Pessoa Física"}}
    holding = {"nome": "HOLDING", "tipo": {"codigo": "1", "descricao": "Pessoa Jurídica"}}
    assert found["11111111"] == {
        "_id": "11111111", "cnpj_basico": "11111111", "razao_social": "PADARIA SOL LTDA",
        "natureza_juridica": {"codigo": "2062", "descricao": "Sociedade Limitada"},
        "capital_social": Decimal("1234.50"),
        "porte": {"codigo": "01", "descricao": "Micro Empresa"},
        "estabelecimentos": [head, branch], "socios": [ana, ana, holding],
        "simples": {"optante_simples": True, "optante_mei": False}}
    alone = found["22222222"]
    assert alone["estabelecimentos"] == alone["socios"] == []
    assert alone["simples"] is alone["natureza_juridica"] is alone["capital_social"] is None
    assert alone["porte"] == {"codigo": "99", "descricao": None}


def test_filters_on_establishments(spark, root):
    assert values(documents.find_all(spark, root, "SP", "08")) == [("11111111",)]
    assert values(documents.find_all_same_element(spark, root, "SP", "08")) == []
    assert values(documents.find_any(spark, root, "1091102")) == [("11111111",)]
    assert values(documents.companies_by_municipality(spark, root, "0000")) == []


def test_filters_read_only_what_they_test(spark, root):
    plan = documents.find_all(spark, root, "SP", "08")._jdf.queryExecution().executedPlan().toString()
    assert "ReadSchema: struct<cnpj_basico:string,uf:string>" in plan
    assert "razao_social" not in plan and "collect_list" not in plan


def test_ledger(spark, root):
    assert values(ingest.ledger_summary(spark, root)) == [
        ("failed", "members", 1, None), ("failed", "unreadable", 1, None), ("ok", None, 2, 4)]


def test_profile(spark, root):
    rows = [r for r in checks.profile_tables(spark, root).collect() if r.table == "simples"]
    assert [(r.n_rows, r.n_cols, r.position, r.column, r.type) for r in
            sorted(rows, key=lambda r: r.position)][1] == (1, 7, 2, "opcao_pelo_simples", "string")
    assert len(rows) == 7 and all(r.bytes > 0 for r in rows)


def test_flat_extracts(spark, root, tmp_dir):
    rows = {r.cnpj: r.asDict() for r in extracts.flat_extracts(spark, root, tmp_dir).collect()}
    assert rows.keys() == {"11111111000191", "11111111000272", "33333333000100"}
    head, orphan = rows["11111111000191"], rows["33333333000100"]
    assert head | {"correio_eletronico": None} == {
        "cnpj": "11111111000191", "razao_social": "PADARIA SOL LTDA",
        "natureza": "Sociedade Limitada", "capital": Decimal("1234.50"), "nome_fantasia": "SOL",
        "situacao_cadastral": "02", "motivo": None, "inicio": None, "atividade": "Padaria",
        "uf": "SP", "municipio": "SAO PAULO", "pais": None, "ddd1": None, "telefone1": None,
        "correio_eletronico": None, "optante_simples": True, "optante_mei": False}
    assert orphan["razao_social"] is orphan["optante_simples"] is orphan["uf"] is None
    first = spark.read.text(f"{tmp_dir}/extract=vRJ").first()[0]
    assert first.startswith('"cnpj";"razao_social"') or first.startswith("cnpj;razao_social")


def test_only_real_days_are_dates(spark):
    days = ["20240229", "20230229", "00000000", "0", "2024-1-1", None, "99999999"]
    df = spark.createDataFrame([(d,) for d in days], "d string")
    assert [str(r[0]) for r in df.select(extracts.real_day("d")).collect()] == [
        "2024-02-29", *["None"] * 6]
