"""Jobs that derive, decode and join registry columns.

Each job takes ``(spark, root)``, reads the tables it needs from the folder
``root`` and returns a DataFrame. The ``*_SQL`` constants state the same
results in plain SQL over tables named as in the folder; the tests compare
both.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from corpreg.catalog import read_table
from corpreg.functions.columns import decode_enum as decode_enum_column
from corpreg.functions.columns import decode_flag, format_id as format_id_column
from corpreg.functions.columns import full_id as full_id_column
from corpreg.functions.columns import parse_decimal_comma as parse_decimal_column
from corpreg.operators import joins, serving
from corpreg.operators.documents import nest_children as nest
from corpreg.specs import EMPRESAS, ESTABELECIMENTOS, SOCIOS, STATUS_LABELS

ID_PARTS = ("cnpj_basico", "cnpj_ordem", "cnpj_dv")


def decode_lookup(spark: SparkSession, root: str) -> DataFrame:
    """Each establishment's municipality code as a ``struct<codigo, nome>``."""
    e = read_table(spark, root, "estabelecimentos").select(*ID_PARTS, "municipio")
    m = read_table(spark, root, "municipios")
    return joins.decode_lookup(e, "municipio", m, "codigo_municipio", "nome_municipio",
                               label_field="nome")


DECODE_LOOKUP_SQL = """
WITH m AS (SELECT codigo_municipio, min(nome_municipio COLLATE "C") AS nome
           FROM municipios GROUP BY codigo_municipio)
SELECT e.cnpj_basico, e.cnpj_ordem, e.cnpj_dv,
       CASE WHEN e.municipio IS NULL THEN NULL
            ELSE struct_pack(codigo := e.municipio, nome := m.nome) END AS municipio
FROM estabelecimentos e LEFT JOIN m ON e.municipio = m.codigo_municipio
"""


def attach_tax_regime(spark: SparkSession, root: str) -> DataFrame:
    """Each company row with its optional tax regime as two boolean flags."""
    return joins.attach_tax_regime(read_table(spark, root, "empresas"),
                                   read_table(spark, root, "simples"))


ATTACH_TAX_REGIME_SQL = """
SELECT c.cnpj_basico, c.razao_social,
       CASE WHEN s.cnpj_basico IS NULL THEN NULL
            ELSE struct_pack(optante_simples := s.opcao_pelo_simples = 'S',
                             optante_mei := s.opcao_pelo_mei = 'S') END AS simples
FROM empresas c LEFT JOIN simples s ON s.cnpj_basico = c.cnpj_basico
"""


def nest_children(spark: SparkSession, root: str) -> DataFrame:
    """One row per establishment root with its rows gathered into a sorted array."""
    e = read_table(spark, root, "estabelecimentos")
    element = F.struct(full_id_column().alias("cnpj"), F.col("uf"), F.col("situacao_cadastral"))
    return nest(e, element, name="estabelecimentos", count="n")


NEST_CHILDREN_SQL = """
SELECT cnpj_basico, count(*) AS n,
       list(struct_pack(cnpj := cnpj_basico || cnpj_ordem || cnpj_dv, uf := uf,
                        situacao_cadastral := situacao_cadastral)
            ORDER BY cnpj_basico || cnpj_ordem || cnpj_dv ASC NULLS FIRST,
                     uf COLLATE "C" ASC NULLS FIRST,
                     situacao_cadastral COLLATE "C" ASC NULLS FIRST) AS estabelecimentos
FROM estabelecimentos GROUP BY cnpj_basico
"""


def full_id(spark: SparkSession, root: str) -> DataFrame:
    """Each establishment's 14-character id from its three parts, as stored."""
    e = read_table(spark, root, "estabelecimentos")
    return e.select(*ID_PARTS, full_id_column().alias("cnpj"))


FULL_ID_SQL = """
SELECT cnpj_basico, cnpj_ordem, cnpj_dv, cnpj_basico || cnpj_ordem || cnpj_dv AS cnpj
FROM estabelecimentos
"""


def format_id(spark: SparkSession, root: str) -> DataFrame:
    """Each establishment's id and its display mask ``NN.NNN.NNN/NNNN-NN``."""
    e = read_table(spark, root, "estabelecimentos")
    cnpj = full_id_column()
    return e.select(cnpj.alias("cnpj"), format_id_column(cnpj).alias("cnpj_formatado"))


FORMAT_ID_SQL = """
SELECT cnpj, CASE WHEN length(cnpj) = 14 THEN
  substr(cnpj, 1, 2) || '.' || substr(cnpj, 3, 3) || '.' || substr(cnpj, 6, 3) || '/' ||
  substr(cnpj, 9, 4) || '-' || substr(cnpj, 13, 2) END AS cnpj_formatado
FROM (SELECT cnpj_basico || cnpj_ordem || cnpj_dv AS cnpj FROM estabelecimentos)
"""


def decode_flags(spark: SparkSession, root: str, true_value: str = "1") -> DataFrame:
    """The head-office flag of each establishment as a boolean."""
    e = read_table(spark, root, "estabelecimentos")
    return e.select(*ID_PARTS,
                    decode_flag("identificador_matriz_filial", true_value).alias("matriz"))


DECODE_FLAGS_SQL = """
SELECT cnpj_basico, cnpj_ordem, cnpj_dv, identificador_matriz_filial = '1' AS matriz
FROM estabelecimentos
"""


def decode_enum(spark: SparkSession, root: str, mapping=None) -> DataFrame:
    """The status code as ``struct<codigo, descricao>`` through a caller-given mapping."""
    mapping = STATUS_LABELS if mapping is None else mapping
    e = read_table(spark, root, "estabelecimentos")
    return e.select(*ID_PARTS,
                    decode_enum_column("situacao_cadastral", mapping).alias("situacao_cadastral"))


DECODE_ENUM_SQL = """
SELECT cnpj_basico, cnpj_ordem, cnpj_dv,
  CASE WHEN situacao_cadastral IS NULL THEN NULL ELSE struct_pack(
    codigo := situacao_cadastral,
    descricao := CASE situacao_cadastral WHEN '01' THEN 'Nula' WHEN '02' THEN 'Ativa'
      WHEN '03' THEN 'Suspensa' WHEN '04' THEN 'Inapta' WHEN '08' THEN 'Baixada' END) END
  AS situacao_cadastral
FROM estabelecimentos
"""


def company_establishments(spark: SparkSession, root: str) -> DataFrame:
    """Every (company row, establishment row) pair with the same root."""
    return joins.company_establishments(read_table(spark, root, "empresas"),
                                        read_table(spark, root, "estabelecimentos"))


COMPANY_ESTABLISHMENTS_SQL = """
SELECT c.cnpj_basico, c.razao_social, e.cnpj_ordem, e.cnpj_dv, e.nome_fantasia, e.telefone1,
       e.correio_eletronico AS email
FROM empresas c JOIN estabelecimentos e ON e.cnpj_basico = c.cnpj_basico
"""


def company_partners(spark: SparkSession, root: str) -> DataFrame:
    """Companies with their partners, companies without partners kept once."""
    return joins.company_partners(read_table(spark, root, "empresas"),
                                  read_table(spark, root, "socios"))


COMPANY_PARTNERS_SQL = """
SELECT c.cnpj_basico, c.razao_social, s.nome_do_socio, s.identificador_de_socio,
       s.qualificacao_do_socio
FROM empresas c LEFT JOIN socios s ON s.cnpj_basico = c.cnpj_basico
"""


def to_serving(spark: SparkSession, root: str) -> DataFrame:
    """Establishments under their serving column names."""
    return serving.to_serving(read_table(spark, root, "estabelecimentos"), ESTABELECIMENTOS)


TO_SERVING_SQL = "SELECT " + ", ".join(
    f"{r} AS {s}" for r, s in zip(ESTABELECIMENTOS.columns, ESTABELECIMENTOS.serving_columns)
) + " FROM estabelecimentos"


def normalize_nulls(spark: SparkSession, root: str) -> DataFrame:
    """Establishments with the dump parser's null tokens turned into nulls."""
    return serving.normalize_nulls(read_table(spark, root, "estabelecimentos"))


_NULL_TOKENS_SQL = ("'', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', "
                    "'1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', "
                    "'nan', 'null'")

NORMALIZE_NULLS_SQL = "SELECT " + ", ".join(
    f"CASE WHEN {c} IN ({_NULL_TOKENS_SQL}) THEN NULL ELSE {c} END AS {c}"
    for c in ESTABELECIMENTOS.columns) + " FROM estabelecimentos"


def apply_schema(spark: SparkSession, root: str) -> DataFrame:
    """Company rows typed by the spec: capital as decimal(19,2), the rest as text."""
    return serving.apply_schema(read_table(spark, root, "empresas"), EMPRESAS)


_CAPITAL_SQL = ("CASE WHEN regexp_full_match(capital_social, '[0-9]+(,[0-9]{1,2})?') "
                "THEN TRY_CAST(replace(capital_social, ',', '.') AS DECIMAL(19,2)) END")

APPLY_SCHEMA_SQL = "SELECT " + ", ".join(
    f"{_CAPITAL_SQL} AS capital_social" if c == "capital_social" else c
    for c in EMPRESAS.columns) + " FROM empresas"


def parse_decimal_comma(spark: SparkSession, root: str) -> DataFrame:
    """Each company's capital text beside its decimal value."""
    c = read_table(spark, root, "empresas")
    return c.select("cnpj_basico", "capital_social",
                    parse_decimal_column("capital_social").alias("capital"))


PARSE_DECIMAL_COMMA_SQL = f"""
SELECT cnpj_basico, capital_social, {_CAPITAL_SQL} AS capital FROM empresas
"""


def assign_row_ids(spark: SparkSession, root: str) -> DataFrame:
    """Partner rows numbered densely from 1 by all columns, under serving names."""
    s = read_table(spark, root, "socios")
    numbered = serving.assign_row_ids(s, list(SOCIOS.columns))
    return numbered.select("id", *[F.col(r).alias(n)
                                   for r, n in zip(SOCIOS.columns, SOCIOS.serving_columns)])


ASSIGN_ROW_IDS_SQL = "SELECT row_number() OVER (ORDER BY " + ", ".join(
    f'{c} COLLATE "C" ASC NULLS FIRST' for c in SOCIOS.columns) + ") AS id, " + ", ".join(
    f"{r} AS {n}" for r, n in zip(SOCIOS.columns, SOCIOS.serving_columns)) + " FROM socios"
