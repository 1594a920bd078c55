"""Company documents: one nested record per company, and queries over them.

A document embeds a company's establishments and partners as arrays and its
tax regime as a struct, with codes decoded to ``struct<codigo, descricao>``
pairs. Each child table is aggregated per root before any join, so
establishments never multiply by partners, and all four frames end up
hash-partitioned on ``cnpj_basico``: the final joins add no shuffle.

The ``find_*`` functions are the document queries: conditions on a dotted
path into the arrays, with "any element" semantics by default.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from corpreg.functions.columns import (coded, decode_enum, decode_flag, format_id, full_id,
                                       parse_decimal_comma)
from corpreg.functions.text import WORD_PATTERN, fold, folded_words
from corpreg.operators.joins import tax_regime, unique_lookup
from corpreg.specs import PARTNER_TYPE_LABELS, SIZE_LABELS, STATUS_LABELS

KEY = "cnpj_basico"

_CODED = T.StructType([T.StructField("codigo", T.StringType()),
                       T.StructField("descricao", T.StringType())])

DOCUMENT_SCHEMA = T.StructType([
    T.StructField("_id", T.StringType()),
    T.StructField("cnpj_basico", T.StringType()),
    T.StructField("razao_social", T.StringType()),
    T.StructField("natureza_juridica", _CODED),
    T.StructField("capital_social", T.DecimalType(19, 2)),
    T.StructField("porte", _CODED),
    T.StructField("estabelecimentos", T.ArrayType(T.StructType([
        T.StructField("cnpj", T.StringType()),
        T.StructField("cnpj_formatado", T.StringType()),
        T.StructField("matriz", T.BooleanType()),
        T.StructField("nome_fantasia", T.StringType()),
        T.StructField("situacao_cadastral", _CODED),
        T.StructField("endereco", T.StructType([
            T.StructField("uf", T.StringType()),
            T.StructField("municipio", T.StructType([
                T.StructField("codigo", T.StringType()),
                T.StructField("nome", T.StringType())]))])),
        T.StructField("contato", T.StructType([T.StructField("email", T.StringType())])),
        T.StructField("cnae_principal", _CODED),
    ]))),
    T.StructField("socios", T.ArrayType(T.StructType([
        T.StructField("nome", T.StringType()),
        T.StructField("tipo", _CODED)]))),
    T.StructField("simples", T.StructType([
        T.StructField("optante_simples", T.BooleanType()),
        T.StructField("optante_mei", T.BooleanType())])),
])


def nest_children(child: DataFrame, element: Column, key: str = KEY, name: str = "children",
                  count: str | None = "n") -> DataFrame:
    """Gather a child table into one sorted array per root.

    ``element`` is the struct each row becomes; arrays sort ascending by the
    struct's fields in order, nulls first, and keep repeats. Partial
    aggregation runs before the shuffle; one root's array is built in one
    task, which is the document model's own limit on a company's size.
    """
    aggs = [F.sort_array(F.collect_list(element)).alias(name)]
    if count:
        aggs.insert(0, F.count(F.lit(1)).alias(count))
    return child.groupBy(key).agg(*aggs)


def establishment_elements(establishments: DataFrame, municipios: DataFrame,
                           cnaes: DataFrame, status_labels: Mapping[str, str] = STATUS_LABELS,
                           head_office: str = "1") -> DataFrame:
    """Establishment rows as document elements, with municipality and activity decoded."""
    mun = unique_lookup(municipios, "codigo_municipio", "nome_municipio")
    cna = unique_lookup(cnaes, "cnpj_basico", "cnae_fiscal_secundaria")
    e = establishments.select(KEY, "cnpj_ordem", "cnpj_dv", "identificador_matriz_filial",
                              "nome_fantasia", "situacao_cadastral", "uf", "municipio",
                              "correio_eletronico", "cnae_fiscal_principal")
    e = (e.join(mun.select(F.col("_code").alias("_mun"), F.col("_label").alias("_mun_nome")),
                F.col("municipio") == F.col("_mun"), "left")
         .join(cna.select(F.col("_code").alias("_cnae"), F.col("_label").alias("_cnae_desc")),
               F.col("cnae_fiscal_principal") == F.col("_cnae"), "left"))
    cnpj = full_id()
    element = F.struct(
        cnpj.alias("cnpj"),
        format_id(cnpj).alias("cnpj_formatado"),
        decode_flag("identificador_matriz_filial", head_office).alias("matriz"),
        F.col("nome_fantasia"),
        decode_enum("situacao_cadastral", status_labels).alias("situacao_cadastral"),
        F.struct(F.col("uf"),
                 F.when(F.col("municipio").isNotNull(),
                        F.struct(F.col("municipio").alias("codigo"),
                                 F.col("_mun_nome").alias("nome"))).alias("municipio")
                 ).alias("endereco"),
        F.struct(F.col("correio_eletronico").alias("email")).alias("contato"),
        coded("cnae_fiscal_principal", "_cnae_desc").alias("cnae_principal"),
    )
    return e.select(KEY, element.alias("element"))


def build_documents(empresas: DataFrame, estabelecimentos: DataFrame, socios: DataFrame,
                    simples: DataFrame, natureza: DataFrame, municipios: DataFrame,
                    cnaes: DataFrame) -> DataFrame:
    """One document per distinct company root, children of unknown roots left out.

    A root listed twice in ``empresas`` keeps its smallest row (all columns
    compared in order), so every company yields exactly one document. No
    children give empty arrays; no tax-regime row gives a null struct.
    """
    company = (empresas.groupBy(KEY)
               .agg(F.min(F.struct(*[c for c in empresas.columns if c != KEY])).alias("_row"))
               .select(KEY, "_row.*"))
    nat = unique_lookup(natureza, "codigo_natureza_juridica", "descricao_natureza_juridica")
    company = company.join(nat, F.col("natureza_juridica") == F.col("_code"), "left")

    est = nest_children(establishment_elements(estabelecimentos, municipios, cnaes),
                        F.col("element"), name="estabelecimentos", count=None)
    partner = F.struct(F.col("nome_do_socio").alias("nome"),
                       decode_enum("identificador_de_socio", PARTNER_TYPE_LABELS).alias("tipo"))
    soc = nest_children(socios, partner, name="socios", count=None)
    reg = tax_regime(simples)

    empty_est = F.array().cast(DOCUMENT_SCHEMA["estabelecimentos"].dataType)
    empty_soc = F.array().cast(DOCUMENT_SCHEMA["socios"].dataType)
    docs = (company.join(est, KEY, "left").join(soc, KEY, "left").join(reg, KEY, "left")
            .select(F.col(KEY).alias("_id"), F.col(KEY), F.col("razao_social"),
                    coded("natureza_juridica", "_label").alias("natureza_juridica"),
                    parse_decimal_comma("capital_social").alias("capital_social"),
                    decode_enum("porte_da_empresa", SIZE_LABELS).alias("porte"),
                    F.coalesce("estabelecimentos", empty_est).alias("estabelecimentos"),
                    F.coalesce("socios", empty_soc).alias("socios"),
                    F.col("simples")))
    return docs


# ------------------------------------------------------------------ queries


def _ids(docs: DataFrame, cond: Column) -> DataFrame:
    return docs.where(cond).select("_id")


def find_any(docs: DataFrame, path: str, value) -> DataFrame:
    """Documents where any array element has ``value`` at a dotted ``path``.

    ``array_contains`` on ``a.b.c`` reads only that leaf of the nested column.
    """
    return _ids(docs, F.array_contains(F.col(path), F.lit(value)))


def find_all(docs: DataFrame, conditions: Mapping[str, object], same_element: bool = False
             ) -> DataFrame:
    """Documents meeting every ``path == value`` condition.

    By default each condition may be met by a different array element; with
    ``same_element`` one element must meet them all. All paths must then
    start with the same array field.
    """
    if not same_element:
        cond = F.lit(True)
        for p, v in conditions.items():
            cond = cond & F.array_contains(F.col(p), F.lit(v))
        return _ids(docs, cond)
    arrays = {p.split(".", 1)[0] for p in conditions}
    if len(arrays) != 1:
        raise ValueError("same_element conditions must all be on one array field")
    array = arrays.pop()

    def elem_matches(x: Column) -> Column:
        cond = F.lit(True)
        for p, v in conditions.items():
            leaf = x
            for part in p.split(".")[1:]:
                leaf = leaf[part]
            cond = cond & (leaf == F.lit(v))
        return cond

    return _ids(docs, F.exists(F.col(array), elem_matches))


def find_by_full_id(docs: DataFrame, cnpj: str, path: str = "estabelecimentos.cnpj") -> DataFrame:
    """The company owning a 14-character establishment id.

    The root test ``_id == id[:8]`` is a plain column filter that reaches the
    scan of stored documents; the array test then confirms the branch.
    """
    return _ids(docs, (F.col("_id") == F.lit(cnpj[:8])) & F.array_contains(F.col(path), cnpj))


def find_regex(docs: DataFrame, path: str, pattern: str) -> DataFrame:
    """Documents where any element at ``path`` matches a regex (unanchored, case-sensitive)."""
    array, leaf = path.split(".", 1)

    def get(x: Column) -> Column:
        for part in leaf.split("."):
            x = x[part]
        return x

    return _ids(docs, F.exists(F.col(array), lambda x: get(x).rlike(pattern)))


def find_flag(docs: DataFrame, path: str) -> DataFrame:
    """Documents whose boolean at ``path`` is true (null or false do not match)."""
    return _ids(docs, F.col(path) == F.lit(True))


def text_search(df: DataFrame, column: str, query: str, id_col: str = "_id") -> DataFrame:
    """Rows whose ``column`` holds any query word as a whole word, ignoring case and accents.

    Both sides are folded (lower case, accents removed) and split into runs
    of letters and digits; query words are ORed. The query side is a
    constant the optimizer folds once.
    """
    q = F.regexp_extract_all(fold(F.lit(query)), F.lit(WORD_PATTERN), 0)
    return df.where(F.arrays_overlap(folded_words(column), q) == F.lit(True)).select(id_col)


def search_keys(docs: DataFrame, paths: Iterable[str]) -> DataFrame:
    """An inverted table ``(field, value, _id)`` for the searched paths of documents.

    Stored partitioned by ``field`` and sorted by ``value``, it turns an
    equality search on an array path into a pruned scan plus a semi join.
    """
    parts = []
    for p in paths:
        if p == "razao_social":
            values = folded_words(p)
        else:
            c = F.col(p)
            is_array = isinstance(docs.select(c).schema.fields[0].dataType, T.ArrayType)
            values = c if is_array else F.array(c)
        values = F.transform(values, lambda v: v.cast("string"))
        parts.append(docs.select(F.lit(p).alias("field"),
                                 F.explode(F.array_distinct(values)).alias("value"), "_id"))
    out = parts[0]
    for x in parts[1:]:
        out = out.unionByName(x)
    return out.where(F.col("value").isNotNull())
