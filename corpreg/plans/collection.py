"""Searches on the stored company collection and on its published index."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from corpreg.catalog import read_table
from corpreg.operators import documents as ops
from corpreg.plans import documents as fresh
from corpreg.session import most_frequent, new_run_dir
from corpreg.sinks.collection import publish_index, read_collection, replace_collection

_OFFICES = "estabelecimentos"


def read_collection_queries(spark: SparkSession, root: str, target: str | None = None
                            ) -> DataFrame:
    """The documented company searches on a stored collection: one row per search and match.

    The documents are first stored as a new version at ``target``. Each search then reads
    only the document fields that it tests.
    """
    target = target or new_run_dir(spark, "collection")
    replace_collection(fresh.build_documents(spark, root), target)
    docs = read_collection(spark, target)
    greatest = docs.select(F.max(F.array_max(f"{_OFFICES}.cnpj"))).first()[0]
    activity = most_frequent(read_table(spark, root, _OFFICES), "cnae_fiscal_principal")
    found = {
        "name": ops.text_search(docs, "razao_social", "restaurante"),
        "active_in_state": ops.find_all(docs, {f"{_OFFICES}.endereco.uf": "SP",
                                               f"{_OFFICES}.situacao_cadastral.codigo": "02"}),
        "activity": ops.find_any(docs, f"{_OFFICES}.cnae_principal.codigo", activity),
        "partner": ops.find_regex(docs, "socios.nome", "SILVA"),
        "simples": ops.find_flag(docs, "simples.optante_simples"),
    }
    if greatest is not None:
        found["full_id"] = ops.find_any(docs, f"{_OFFICES}.cnpj", greatest)
    parts = [ids.select(F.lit(name).alias("query"), "_id") for name, ids in found.items()]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


READ_COLLECTION_QUERIES_SQL = f"""
SELECT 'name' AS query, _id FROM ({fresh.TEXT_SEARCH_SQL})
UNION ALL SELECT 'active_in_state', _id FROM ({fresh.FIND_ALL_SQL})
UNION ALL SELECT 'activity', _id FROM ({fresh.FIND_ANY_SQL})
UNION ALL SELECT 'simples', _id FROM ({fresh.FIND_FLAG_SQL})
UNION ALL SELECT DISTINCT 'partner', cnpj_basico FROM socios
  WHERE contains(nome_do_socio, 'SILVA') AND cnpj_basico IN (SELECT cnpj_basico FROM empresas)
UNION ALL SELECT 'full_id', max(cnpj_basico || cnpj_ordem || cnpj_dv)[:8] FROM estabelecimentos
  WHERE cnpj_basico IN (SELECT cnpj_basico FROM empresas)
"""


def search_index_lookup(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Equality searches answered from the published index, without reading documents.

    The index lies in one folder per field, sorted by value: a search reads its field's
    folder only, and there only row groups whose range of values holds its own.
    """
    target = target or new_run_dir(spark, "search-index")
    publish_index(ops.search_keys(fresh.build_documents(spark, root), fresh.SEARCHED_PATHS), target)
    searches = [
        ("razao_social", "restaurante"), (f"{_OFFICES}.endereco.uf", "SP"),
        (f"{_OFFICES}.situacao_cadastral.codigo", "02"),
        (f"{_OFFICES}.endereco.municipio.codigo",
         most_frequent(read_table(spark, root, _OFFICES), "municipio")),
        ("socios.nome", most_frequent(read_table(spark, root, "socios"), "nome_do_socio"))]
    index = spark.read.parquet(target)
    wanted = F.lit(False)
    for field, value in searches:
        wanted = wanted | ((F.col("field") == field) & (F.col("value") == F.lit(value)))
    return index.where(wanted).select("field", "value", "_id")


SEARCH_INDEX_LOOKUP_SQL = f"""
WITH e AS (SELECT * FROM estabelecimentos WHERE cnpj_basico IN (SELECT cnpj_basico FROM empresas)),
     s AS (SELECT * FROM socios WHERE cnpj_basico IN (SELECT cnpj_basico FROM empresas))
SELECT 'razao_social' AS field, 'restaurante' AS value, _id FROM ({fresh.TEXT_SEARCH_SQL})
UNION SELECT 'estabelecimentos.endereco.uf', uf, cnpj_basico FROM e WHERE uf = 'SP'
UNION SELECT 'estabelecimentos.situacao_cadastral.codigo', situacao_cadastral, cnpj_basico FROM e
  WHERE situacao_cadastral = '02'
UNION SELECT 'estabelecimentos.endereco.municipio.codigo', municipio, cnpj_basico FROM e
  WHERE municipio = (SELECT municipio FROM estabelecimentos GROUP BY 1 ORDER BY count(*) DESC, 1
                     LIMIT 1)
UNION SELECT 'socios.nome', nome_do_socio, cnpj_basico FROM s
  WHERE nome_do_socio = (SELECT nome_do_socio FROM socios WHERE nome_do_socio IS NOT NULL
                         GROUP BY 1 ORDER BY count(*) DESC, 1 LIMIT 1)
"""
