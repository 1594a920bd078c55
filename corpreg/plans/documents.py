"""Document jobs: build the company documents, load and publish them, and query them.

The query jobs build the documents from the registry tables of a folder and
filter them; Catalyst prunes the nested columns a filter does not touch. A
stored collection (:func:`corpreg.sinks.collection.read_collection`) is
queried with the same operator functions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from corpreg.catalog import read_table
from corpreg.functions.columns import full_id
from corpreg.operators import documents as docs_ops
from corpreg.operators.search import filter_by_code
from corpreg.session import most_frequent, new_run_dir
from corpreg.sinks import files
from corpreg.sinks.collection import publish_index, replace_collection
from corpreg.sources import jsonl

DOCUMENT_TABLES = ("empresas", "estabelecimentos", "socios", "simples", "natureza",
                   "municipios", "cnaes")

# Paths of a document that searches filter on, indexed by publish_documents.
SEARCHED_PATHS = ("razao_social", "estabelecimentos.endereco.uf",
                  "estabelecimentos.endereco.municipio.codigo",
                  "estabelecimentos.cnae_principal.codigo",
                  "estabelecimentos.situacao_cadastral.codigo", "estabelecimentos.cnpj",
                  "socios.nome")


def build_documents(spark: SparkSession, root: str) -> DataFrame:
    """One nested document per distinct company root of the folder's tables."""
    t = {n: read_table(spark, root, n) for n in DOCUMENT_TABLES}
    return docs_ops.build_documents(t["empresas"], t["estabelecimentos"], t["socios"],
                                    t["simples"], t["natureza"], t["municipios"], t["cnaes"])


def write_jsonl(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Write the company documents as JSON Lines, replacing earlier files; return their lines.

    Each document is one line of UTF-8 text, which any document store can import.
    """
    out = out or new_run_dir(spark, "documents.jsonl")
    files.write_jsonl(build_documents(spark, root), out)
    return spark.read.text(out).select(F.get_json_object("value", "$._id").alias("_id"),
                                       F.col("value").alias("line"))


def scan_jsonl(spark: SparkSession, root: str) -> DataFrame:
    """The company documents, written as JSON Lines and read back with their declared schema."""
    out = new_run_dir(spark, "documents.jsonl")
    files.write_jsonl(build_documents(spark, root), out)
    return jsonl.scan_jsonl(spark, out, docs_ops.DOCUMENT_SCHEMA).documents


# Document roots: the distinct company roots; the queries below restrict to them.
_DOC_ROOTS = "(SELECT DISTINCT cnpj_basico FROM empresas)"


def _companies_with(spark: SparkSession, root: str, *conditions: dict[str, str]) -> DataFrame:
    """Companies that have, for each condition, an establishment with all its values.

    What a filter on the documents finds, read from the tables: only the tested columns, and
    no document is built.
    """
    found = read_table(spark, root, "empresas").select(F.col("cnpj_basico").alias("_id")).distinct()
    establishments = read_table(spark, root, "estabelecimentos")
    for equals in conditions:
        rows = filter_by_code(establishments, **equals).select(F.col("cnpj_basico").alias("_id"))
        found = found.join(rows, "_id", "left_semi")
    return found


def find_any(spark: SparkSession, root: str, code: str | None = None) -> DataFrame:
    """Companies with any establishment of main activity ``code`` (default: the most common)."""
    code = code if code is not None else most_frequent(
        read_table(spark, root, "estabelecimentos"), "cnae_fiscal_principal")
    return _companies_with(spark, root, {"cnae_fiscal_principal": code})


FIND_ANY_SQL = f"""
SELECT DISTINCT e.cnpj_basico AS _id FROM estabelecimentos e
WHERE e.cnpj_basico IN {_DOC_ROOTS} AND e.cnae_fiscal_principal = (
  SELECT cnae_fiscal_principal FROM estabelecimentos WHERE cnae_fiscal_principal IS NOT NULL
  GROUP BY 1 ORDER BY count(*) DESC, 1 LIMIT 1)
"""


def companies_by_municipality(spark: SparkSession, root: str,
                              municipio: str | None = None) -> DataFrame:
    """Companies with any establishment in a municipality (default: the most common)."""
    code = municipio if municipio is not None else most_frequent(
        read_table(spark, root, "estabelecimentos"), "municipio")
    return _companies_with(spark, root, {"municipio": code})


COMPANIES_BY_MUNICIPALITY_SQL = f"""
SELECT DISTINCT e.cnpj_basico AS _id FROM estabelecimentos e
WHERE e.cnpj_basico IN {_DOC_ROOTS} AND e.municipio = (
  SELECT municipio FROM estabelecimentos WHERE municipio IS NOT NULL
  GROUP BY 1 ORDER BY count(*) DESC, 1 LIMIT 1)
"""


def find_all(spark: SparkSession, root: str, uf: str = "SP", situacao: str = "02"
             ) -> DataFrame:
    """Companies with an establishment in ``uf`` and one (maybe another) in status ``situacao``."""
    return _companies_with(spark, root, {"uf": uf}, {"situacao_cadastral": situacao})


FIND_ALL_SQL = f"""
SELECT cnpj_basico AS _id FROM {_DOC_ROOTS} c
WHERE EXISTS (SELECT 1 FROM estabelecimentos e WHERE e.cnpj_basico = c.cnpj_basico AND e.uf = 'SP')
  AND EXISTS (SELECT 1 FROM estabelecimentos e WHERE e.cnpj_basico = c.cnpj_basico
              AND e.situacao_cadastral = '02')
"""


def find_all_same_element(spark: SparkSession, root: str, uf: str = "SP",
                          situacao: str = "02") -> DataFrame:
    """Companies with one establishment that is both in ``uf`` and in status ``situacao``."""
    return _companies_with(spark, root, {"uf": uf, "situacao_cadastral": situacao})


FIND_ALL_SAME_ELEMENT_SQL = f"""
SELECT DISTINCT e.cnpj_basico AS _id FROM estabelecimentos e
WHERE e.cnpj_basico IN {_DOC_ROOTS} AND e.uf = 'SP' AND e.situacao_cadastral = '02'
"""


def find_by_full_id(spark: SparkSession, root: str, cnpj: str | None = None) -> DataFrame:
    """The company owning establishment ``cnpj`` (default: the smallest id of a known company)."""
    if cnpj is None:
        e = read_table(spark, root, "estabelecimentos")
        companies = read_table(spark, root, "empresas").select("cnpj_basico")
        cnpj = (e.join(companies, "cnpj_basico", "left_semi")
                .select(full_id().alias("cnpj")).where(F.col("cnpj").isNotNull())
                .agg(F.min("cnpj")).first()[0])
    if cnpj is None:
        return build_documents(spark, root).select("_id").limit(0)
    return docs_ops.find_by_full_id(build_documents(spark, root), cnpj)


FIND_BY_FULL_ID_SQL = f"""
WITH x AS (SELECT min(cnpj_basico || cnpj_ordem || cnpj_dv) AS id FROM estabelecimentos
           WHERE cnpj_basico IN {_DOC_ROOTS})
SELECT DISTINCT e.cnpj_basico AS _id FROM estabelecimentos e, x
WHERE e.cnpj_basico IN {_DOC_ROOTS} AND e.cnpj_basico = substr(x.id, 1, 8)
  AND e.cnpj_basico || e.cnpj_ordem || e.cnpj_dv = x.id
"""


def find_regex(spark: SparkSession, root: str, pattern: str = "SILVA") -> DataFrame:
    """Companies with a partner whose name matches ``pattern`` (unanchored, case-sensitive)."""
    return docs_ops.find_regex(build_documents(spark, root), "socios.nome", pattern)


FIND_REGEX_SQL = f"""
SELECT DISTINCT s.cnpj_basico AS _id FROM socios s
WHERE s.cnpj_basico IN {_DOC_ROOTS} AND regexp_matches(s.nome_do_socio, 'SILVA')
"""


def find_flag(spark: SparkSession, root: str) -> DataFrame:
    """Companies that opted into the simplified tax regime."""
    return docs_ops.find_flag(build_documents(spark, root), "simples.optante_simples")


FIND_FLAG_SQL = f"""
SELECT DISTINCT s.cnpj_basico AS _id FROM simples s
WHERE s.cnpj_basico IN {_DOC_ROOTS} AND s.opcao_pelo_simples = 'S'
"""


def text_search(spark: SparkSession, root: str, query: str = "restaurante") -> DataFrame:
    """Companies whose legal name holds any query word, ignoring case and accents."""
    return docs_ops.text_search(build_documents(spark, root), "razao_social", query)


TEXT_SEARCH_SQL = """
WITH c AS (SELECT cnpj_basico, razao_social, row_number() OVER (PARTITION BY cnpj_basico ORDER BY
             razao_social COLLATE "C" ASC NULLS FIRST, natureza_juridica COLLATE "C" ASC NULLS FIRST,
             qualificacao_do_responsavel COLLATE "C" ASC NULLS FIRST,
             capital_social COLLATE "C" ASC NULLS FIRST, porte_da_empresa COLLATE "C" ASC NULLS FIRST,
             ente_federativo_responsavel COLLATE "C" ASC NULLS FIRST) AS r FROM empresas)
SELECT cnpj_basico AS _id FROM c WHERE r = 1 AND list_has_any(
  regexp_extract_all(strip_accents(lower(razao_social)), '[\\p{L}\\p{Nd}]+'), ['restaurante'])
"""


def load_documents(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Replace the collection at ``target`` with freshly built documents, unless an id repeats.

    Without ``target`` a new collection folder is made under the session's
    checkpoint folder. One row: documents offered, distinct ids, replaced.
    """
    target = target or new_run_dir(spark, "collection")
    result = replace_collection(build_documents(spark, root), target)
    return spark.createDataFrame([(result.n_documents, result.n_ids, result.replaced)],
                                 "n_documents bigint, n_ids bigint, replaced boolean")


LOAD_DOCUMENTS_SQL = """
SELECT count(DISTINCT cnpj_basico) AS n_documents, count(DISTINCT cnpj_basico) AS n_ids,
       true AS replaced FROM empresas
"""


def publish(docs: DataFrame, target: str) -> DataFrame:
    """Store documents as the current collection below ``target``; return the stored ones.

    Documents are built once into a new collection version; the JSON Lines export and the
    search index are written from that stored version. A repeated ``_id`` refuses the load
    before anything is exported.
    """
    spark = docs.sparkSession
    result = replace_collection(docs, f"{target}/collection")
    if not result.replaced:
        raise ValueError(f"refused: {result.n_documents} documents but {result.n_ids} ids")
    stored = spark.read.parquet(result.version)
    files.write_jsonl(stored, f"{target}/documents.jsonl")
    publish_index(docs_ops.search_keys(stored, SEARCHED_PATHS), f"{target}/search_index")
    return stored


def publish_documents(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Whole document job: build, store as a collection, export JSON Lines, index paths.

    The figures come from the stored version.
    """
    stored = publish(build_documents(spark, root), target or new_run_dir(spark, "publish"))
    return stored.agg(
        F.count(F.lit(1)).alias("n_documents"),
        F.coalesce(F.sum(F.size("estabelecimentos")), F.lit(0)).cast("bigint")
        .alias("n_establishments"),
        F.coalesce(F.sum(F.size("socios")), F.lit(0)).cast("bigint").alias("n_partners"),
        F.count(F.when(F.col("simples.optante_simples") == F.lit(True), 1))
        .alias("n_simples"),
        F.count(F.when(F.size("estabelecimentos") == 0, 1)).alias("n_without_establishment"))


PUBLISH_DOCUMENTS_SQL = f"""
WITH r AS {_DOC_ROOTS},
     e AS (SELECT cnpj_basico, count(*) AS n FROM estabelecimentos GROUP BY 1),
     s AS (SELECT cnpj_basico, count(*) AS n FROM socios GROUP BY 1),
     t AS (SELECT cnpj_basico, bool_or(opcao_pelo_simples = 'S') AS opt FROM simples GROUP BY 1)
SELECT count(*) AS n_documents, coalesce(sum(e.n), 0)::BIGINT AS n_establishments,
       coalesce(sum(s.n), 0)::BIGINT AS n_partners,
       count(*) FILTER (WHERE t.opt) AS n_simples,
       count(*) FILTER (WHERE e.n IS NULL) AS n_without_establishment
FROM r LEFT JOIN e USING (cnpj_basico) LEFT JOIN s USING (cnpj_basico)
       LEFT JOIN t USING (cnpj_basico)
"""
