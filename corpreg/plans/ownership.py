"""Who belongs together: groups of companies tied by ownership."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from corpreg.catalog import read_table
from corpreg.operators.components import connected_components
from corpreg.session import staged


def ownership_links(socios: DataFrame) -> DataFrame:
    """Company partners: the owned company's root and its owner's, as ``owned`` and ``owner``.

    Only partners with a full 14-digit id name a company.
    """
    company = ((F.col("identificador_de_socio") == "1")
               & F.col("cnpj_ou_cpf_do_socio").rlike(r"^[0-9]{14}\z"))
    return (socios.where(company & F.col("cnpj_basico").isNotNull())
            .select(F.col("cnpj_basico").alias("owned"),
                    F.substring("cnpj_ou_cpf_do_socio", 1, 8).alias("owner")).distinct())


def grouped_companies(links: DataFrame) -> DataFrame:
    """The group of every root in ``links``: the roots that chains of links tie to it.

    Returns ``cnpj_basico``, ``group_id`` (the group's least root) and ``n_companies``. Direction,
    repeats and circles don't matter; a root linked only to itself is a group of one.
    """
    ends = links.select(F.explode(F.array(*links.columns)).alias("cnpj_basico")).distinct()
    groups = ends.join(connected_components(links).withColumnRenamed("node", "cnpj_basico"),
                       "cnpj_basico", "left").select(
        "cnpj_basico", F.coalesce("component", "cnpj_basico").alias("group_id"))
    sizes = groups.groupBy("group_id").agg(F.count(F.lit(1)).alias("n_companies"))
    return groups.join(sizes, "group_id").select("cnpj_basico", "group_id", "n_companies")


def corporate_groups(spark: SparkSession, root: str) -> DataFrame:
    """Groups of companies tied together as each other's partners, directly or through chains."""
    return grouped_companies(ownership_links(read_table(spark, root, "socios")))


CORPORATE_GROUPS_SQL = """
WITH RECURSIVE links AS (
  SELECT DISTINCT cnpj_basico AS a, substr(cnpj_ou_cpf_do_socio, 1, 8) AS b FROM socios
  WHERE identificador_de_socio = '1' AND regexp_full_match(cnpj_ou_cpf_do_socio, '[0-9]{14}')),
edges AS (SELECT a, b FROM links UNION SELECT b, a FROM links),
reached AS (
  SELECT a AS root, a AS other FROM edges
  UNION SELECT r.root, e.b FROM reached r JOIN edges e ON e.a = r.other)
SELECT root AS cnpj_basico, min(other) AS group_id, count(*) AS n_companies
FROM reached GROUP BY root
"""


OWNER = ["identificador_de_socio", "nome_do_socio", "cnpj_ou_cpf_do_socio"]


def end_owners(socios: DataFrame) -> DataFrame:
    """Who finally stands behind each company, over any chain of companies that own it.

    Partners that are companies with partners of their own pass on their owners; all others are
    end owners. Returns ``cnpj_basico``, the owner's three columns and ``n_links``, the fewest
    companies between them. Each round carries owners found in the last one over one more
    link, so there are as many as the longest shortest chain, and circles end by themselves.
    """
    known = socios.select(F.col("cnpj_basico").alias("owner")).distinct()
    links = staged(ownership_links(socios).join(known, "owner", "left_semi"), "links")
    company = F.substring("cnpj_ou_cpf_do_socio", 1, 8)
    is_link = ((F.col("identificador_de_socio") == "1")
               & F.col("cnpj_ou_cpf_do_socio").rlike(r"^[0-9]{14}\z"))
    named = socios.select("cnpj_basico", *OWNER, F.when(is_link, company).alias("owner")).distinct()
    # Most owners are people. They need no look at the companies, where a join would send them all,
    # with their null root, to one task.
    people = named.where(F.col("owner").isNull())
    firms = named.where(F.col("owner").isNotNull()).join(known, "owner", "left_anti")
    found = new = staged(people.unionByName(firms).select(
        "cnpj_basico", *OWNER, F.lit(0).alias("n_links")), "owners")
    while not new.isEmpty():
        passed = new.withColumnRenamed("cnpj_basico", "owner").join(links, "owner").select(
            F.col("owned").alias("cnpj_basico"), *OWNER, (F.col("n_links") + 1).alias("n_links"))
        seen = [passed[c].eqNullSafe(found[c]) for c in ["cnpj_basico", *OWNER]]
        new = staged(passed.distinct().join(found, seen, "left_anti"), "owners")
        found = found.unionByName(new)
    return found


def ultimate_owners(spark: SparkSession, root: str) -> DataFrame:
    """The people and other end owners of every company, with the fewest links to each."""
    return end_owners(read_table(spark, root, "socios"))
