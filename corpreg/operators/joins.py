"""Joins between companies, their children and the lookup tables.

Every main-table join is an equi-join on ``cnpj_basico``; the planner
shuffles both sides on it once (or broadcasts a side whose measured size is
small, via AQE). Lookups have a fixed size and are first reduced to one row
per code, so a code listed twice can never multiply rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from corpreg.functions.columns import coded, decode_flag

KEY = "cnpj_basico"


def company_establishments(companies: DataFrame, establishments: DataFrame) -> DataFrame:
    """Inner join on the company root: one row per (company row, establishment row)."""
    e = establishments.select(KEY, "cnpj_ordem", "cnpj_dv", "nome_fantasia", "telefone1",
                              F.col("correio_eletronico").alias("email"))
    return (companies.select(KEY, "razao_social").join(e, KEY, "inner")
            .select(KEY, "razao_social", "cnpj_ordem", "cnpj_dv", "nome_fantasia", "telefone1",
                    "email"))


def company_partners(companies: DataFrame, partners: DataFrame, how: str = "left") -> DataFrame:
    """Companies with their partners; by default companies without partners stay, once."""
    p = partners.select(KEY, "nome_do_socio", "identificador_de_socio", "qualificacao_do_socio")
    return (companies.select(KEY, "razao_social").join(p, KEY, how)
            .select(KEY, "razao_social", "nome_do_socio", "identificador_de_socio",
                    "qualificacao_do_socio"))


def unique_lookup(lookup: DataFrame, code: str, label: str) -> DataFrame:
    """One row per code: the smallest label (binary order) when a code is listed twice."""
    return (lookup.where(F.col(code).isNotNull())
            .groupBy(F.col(code).alias("_code")).agg(F.min(label).alias("_label")))


def decode_lookup(df: DataFrame, column: str, lookup: DataFrame, code: str, label: str,
                  out: str | None = None, label_field: str = "descricao") -> DataFrame:
    """Replace ``column`` by ``struct<codigo, label_field>`` from a lookup table.

    Left join on the exact code: unknown codes keep a null label, a null code
    gives a null struct, and no row is ever duplicated.
    """
    out = out or column
    lk = unique_lookup(lookup, code, label)
    joined = df.join(lk, df[column] == lk["_code"], "left")
    value = F.when(F.col(column).isNotNull(),
                   F.struct(F.col(column).alias("codigo"), F.col("_label").alias(label_field)))
    cols = [value.alias(out) if c == column else F.col(c) for c in df.columns]
    if out != column:
        cols.append(value.alias(out))
    return joined.select(*cols)


def tax_regime(simples: DataFrame, simples_true: str = "S", mei_true: str = "S") -> DataFrame:
    """One row per root of the tax-regime table: ``cnpj_basico`` and the ``simples`` struct.

    Should a root appear twice, its smallest struct is kept, so a company
    never gets two regimes.
    """
    flags = F.struct(decode_flag("opcao_pelo_simples", simples_true).alias("optante_simples"),
                     decode_flag("opcao_pelo_mei", mei_true).alias("optante_mei"))
    return simples.groupBy(KEY).agg(F.min(flags).alias("simples"))


def attach_tax_regime(companies: DataFrame, simples: DataFrame) -> DataFrame:
    """Left join of each company row to its optional regime; null struct without one.

    Both sides grow with the registry, so they are merged: no task holds a whole table.
    """
    return (companies.select(KEY, "razao_social")
            .join(tax_regime(simples).hint("merge"), KEY, "left")
            .select(KEY, "razao_social", "simples"))


__all__ = ["company_establishments", "company_partners", "decode_lookup", "attach_tax_regime",
           "tax_regime", "unique_lookup", "coded"]
