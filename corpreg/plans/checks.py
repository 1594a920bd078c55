"""Jobs that check and profile the registry tables of a folder.

Each job takes ``(spark, root)`` and returns one DataFrame; the ``*_SQL``
constants state the same result in plain SQL for the tests.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from corpreg.catalog import read_table, table_path
from corpreg.operators import profile, validate
from corpreg.specs import ESTABELECIMENTOS, REGISTRY

REGISTRY_NAMES = tuple(s.name for s in REGISTRY)
MAIN_NAMES = ("empresas", "estabelecimentos", "socios", "simples")
# Every table of a registry folder: the ten registry tables plus the shard
# manifest and the fetched listing pages.
ALL_NAMES = REGISTRY_NAMES + ("archives", "listing_pages")


def key_violations(spark: SparkSession, root: str) -> DataFrame:
    """Establishment keys that have a null part or occur more than once."""
    e = read_table(spark, root, "estabelecimentos")
    return validate.key_violations(e, ESTABELECIMENTOS.key)


KEY_VIOLATIONS_SQL = """
SELECT cnpj_basico, cnpj_ordem, cnpj_dv, count(*) AS n,
       CASE WHEN cnpj_basico IS NULL OR cnpj_ordem IS NULL OR cnpj_dv IS NULL
            THEN 'null' ELSE 'duplicate' END AS reason
FROM estabelecimentos GROUP BY ALL
HAVING count(*) > 1 OR cnpj_basico IS NULL OR cnpj_ordem IS NULL OR cnpj_dv IS NULL
"""


def width_violations(spark: SparkSession, root: str) -> DataFrame:
    """Establishment values longer than their serving width, trailing spaces aside."""
    e = read_table(spark, root, "estabelecimentos")
    return validate.width_violations(e, ESTABELECIMENTOS)


WIDTH_VIOLATIONS_SQL = " UNION ALL ".join(
    f"SELECT cnpj_basico, cnpj_ordem, cnpj_dv, '{c}' AS \"column\", "
    f"CAST(length(rtrim({c}, ' ')) AS INTEGER) AS length, {w} AS \"limit\" "
    f"FROM estabelecimentos WHERE length(rtrim({c}, ' ')) > {w}"
    for c, w in ESTABELECIMENTOS.width_of().items())


def orphan_children(spark: SparkSession, root: str) -> DataFrame:
    """Child rows whose root has no company row, counted per (table, root)."""
    companies = read_table(spark, root, "empresas")
    children = {n: read_table(spark, root, n) for n in ("estabelecimentos", "socios", "simples")}
    return validate.orphan_children(companies, children)


ORPHAN_CHILDREN_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS \"table\", cnpj_basico, count(*) AS n_rows FROM {t} "
    f"WHERE cnpj_basico NOT IN (SELECT cnpj_basico FROM empresas) GROUP BY cnpj_basico"
    for t in ("estabelecimentos", "socios", "simples"))

# (table, column, lookup, lookup code column) pairs checked by unknown_codes.
CODE_CHECKS = (
    ("empresas", "natureza_juridica", "natureza", "codigo_natureza_juridica"),
    ("empresas", "qualificacao_do_responsavel", "qualificacoes", "codigo_qualificacao"),
    ("socios", "qualificacao_do_socio", "qualificacoes", "codigo_qualificacao"),
    ("estabelecimentos", "motivo_situacao_cadastral", "motivos", "codigo_motivo"),
    ("estabelecimentos", "municipio", "municipios", "codigo_municipio"),
    ("estabelecimentos", "cnae_fiscal_principal", "cnaes", "cnpj_basico"),
    ("estabelecimentos", "pais", "paises", "codigo_pais"),
    ("socios", "pais", "paises", "codigo_pais"),
)


def unknown_codes(spark: SparkSession, root: str) -> DataFrame:
    """Codes used in the main tables that their lookup does not list."""
    frames = {}

    def t(name):
        if name not in frames:
            frames[name] = read_table(spark, root, name)
        return frames[name]

    return validate.unknown_codes([(table, column, t(table), t(lookup), code)
                                   for table, column, lookup, code in CODE_CHECKS])


UNKNOWN_CODES_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS \"table\", '{c}' AS \"column\", {c} AS code, count(*) AS n_rows "
    f"FROM {t} WHERE {c} IS NOT NULL AND {c} NOT IN "
    f"(SELECT {k} FROM {lk} WHERE {k} IS NOT NULL) GROUP BY {c}"
    for t, c, lk, k in CODE_CHECKS)


def count_rows(spark: SparkSession, root: str) -> DataFrame:
    """Rows of each of the ten registry tables."""
    return profile.count_rows({n: read_table(spark, root, n) for n in REGISTRY_NAMES})


COUNT_ROWS_SQL = " UNION ALL ".join(
    f"SELECT '{n}' AS \"table\", count(*) AS n_rows FROM {n}" for n in REGISTRY_NAMES)


def profile_tables(spark: SparkSession, root: str) -> DataFrame:
    """Per (table, column): rows, columns, stored bytes, position, name and type."""
    tables = {n: read_table(spark, root, n) for n in ALL_NAMES}
    paths = {n: table_path(root, n) for n in ALL_NAMES}
    return profile.profile_tables(spark, tables, paths)


def column_stats(spark: SparkSession, root: str) -> DataFrame:
    """Exact null share, distinct count and mean width of every establishment column."""
    return profile.column_stats(read_table(spark, root, "estabelecimentos"))


COLUMN_STATS_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS \"column\", 1 - count({c}) / count(*) AS null_fraction, "
    f"count(DISTINCT {c}) AS n_distinct, avg(length({c})) AS avg_width FROM estabelecimentos"
    for c in ESTABELECIMENTOS.columns)


def column_stats_approx(spark: SparkSession, root: str) -> DataFrame:
    """Estimated distinct count of every establishment column (HyperLogLog, 1.8% standard error)."""
    return profile.column_stats_approx(read_table(spark, root, "estabelecimentos"))


def preview_rows(spark: SparkSession, root: str) -> DataFrame:
    """First three rows of each main table, ordered by all columns, as cells."""
    return profile.preview_rows({n: read_table(spark, root, n) for n in MAIN_NAMES})


def _preview_sql(name: str, columns) -> str:
    order = ", ".join(f'{c} COLLATE "C" ASC NULLS FIRST' for c in columns)
    cells = ", ".join(f"struct_pack(position := {i + 1}, \"column\" := '{c}', value := {c})"
                      for i, c in enumerate(columns))
    return (f"SELECT '{name}' AS \"table\", CAST(r AS INTEGER) AS row, "
            f"cell.position::INTEGER AS position, cell.\"column\" AS \"column\", "
            f"cell.value AS value FROM (SELECT row_number() OVER (ORDER BY {order}) AS r, "
            f"unnest([{cells}]) AS cell FROM {name}) WHERE r <= 3")


def _preview_all_sql() -> str:
    from corpreg.specs import SPECS

    return " UNION ALL ".join(_preview_sql(n, SPECS[n].columns) for n in MAIN_NAMES)


PREVIEW_ROWS_SQL = _preview_all_sql()
