"""Reports on where companies are active, and on openings and closures over time."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from corpreg.catalog import read_table

ACTIVE, CLOSED = "02", "08"


def activity_by_municipality(spark: SparkSession, root: str) -> DataFrame:
    """Active establishments and companies per municipality and line of business.

    A row counts for its main activity and once for each other secondary one. Rows are
    counted per company first, so a company with thousands of branches is one row of the
    second step, and no distinct count is needed. Exact copies of a row count once.
    """
    active = (read_table(spark, root, "estabelecimentos")
              .where(F.col("situacao_cadastral") == ACTIVE).distinct())
    main = F.col("cnae_fiscal_principal")
    listed = F.transform(F.split(F.coalesce("cnae_fiscal_secundaria", F.lit("")), ","),
                         lambda a: F.trim(a))
    secondary = F.array_distinct(F.filter(listed, lambda a: (a != "") & (a != main)))
    found = F.array_union(F.array(main), secondary)
    rows = active.select("municipio", "cnpj_basico", main.alias("main"),
                         F.explode(found).alias("activity"))
    is_main = F.col("activity") == F.col("main")
    per_company = (rows.groupBy("municipio", "activity", "cnpj_basico")
                   .agg(F.count_if(is_main).alias("n_main"),
                        F.count_if(~is_main).alias("n_secondary")))
    counts = (per_company.groupBy("municipio", "activity")
              .agg(F.sum("n_main").alias("n_main"), F.sum("n_secondary").alias("n_secondary"),
                   F.count(F.lit(1)).alias("n_companies")))
    # The activity table names its columns after others: code first, then label.
    labels = read_table(spark, root, "cnaes").toDF("activity", "description")
    return (counts.join(labels, "activity", "left")
            .select("municipio", "activity", "description", "n_main", "n_secondary",
                    "n_companies"))


ACTIVITY_BY_MUNICIPALITY_SQL = """
WITH active AS (SELECT DISTINCT * FROM estabelecimentos WHERE situacao_cadastral = '02'),
numbered AS (SELECT row_number() OVER () AS id, municipio, cnpj_basico,
                    cnae_fiscal_principal AS main, cnae_fiscal_secundaria AS others FROM active),
found AS (
  SELECT id, municipio, cnpj_basico, main AS activity, true AS is_main FROM numbered
  UNION
  SELECT id, municipio, cnpj_basico, code, false FROM (
    SELECT *, trim(unnest(string_split(others, ','))) AS code FROM numbered)
  WHERE code <> '' AND code <> main)
SELECT municipio, activity, any_value(c.cnae_fiscal_secundaria) AS description,
       count(*) FILTER (is_main) AS n_main, count(*) FILTER (NOT is_main) AS n_secondary,
       count(DISTINCT f.cnpj_basico) AS n_companies
FROM found f LEFT JOIN cnaes c ON c.cnpj_basico = f.activity GROUP BY ALL
"""


def _month(column: str):
    """The month of a date of eight digits as ``YYYY-MM``; null if there is no such day."""
    text = F.when(F.col(column).rlike(r"^[0-9]{8}\z"), F.col(column))
    return F.date_format(F.try_to_date(text, "yyyyMMdd"), "yyyy-MM")


def openings_and_closures(spark: SparkSession, root: str) -> DataFrame:
    """Establishments opened and closed per state and month, and open at the month's end.

    Counts are taken per state and month before the running total, whose windows then hold
    at most one row a month. Establishments without a start date are left out; exact
    copies of a row count once.
    """
    rows = (read_table(spark, root, "estabelecimentos").distinct()
            .select(F.upper(F.trim("uf")).alias("uf"),
                    _month("data_de_inicio_da_atividade").alias("opened"),
                    F.when(F.col("situacao_cadastral") == CLOSED,
                           _month("data_situacao_cadastral")).alias("closed"))
            .where(F.col("opened").isNotNull()))
    moves = F.array(F.struct(F.col("opened").alias("month"), F.lit(1).alias("up"),
                             F.lit(0).alias("down")),
                    F.struct(F.col("closed").alias("month"), F.lit(0).alias("up"),
                             F.lit(1).alias("down")))
    counts = (rows.select("uf", F.inline(moves)).where(F.col("month").isNotNull())
              .groupBy("uf", "month").agg(F.sum("up").alias("n_opened"),
                                          F.sum("down").alias("n_closed")))
    so_far = Window.partitionBy("uf").orderBy("month")
    return counts.withColumn("n_open", F.sum(F.col("n_opened") - F.col("n_closed")).over(so_far))


OPENINGS_AND_CLOSURES_SQL = """
WITH e AS (
  SELECT upper(trim(uf)) AS uf, situacao_cadastral AS status,
         CASE WHEN regexp_full_match(data_de_inicio_da_atividade, '[0-9]{8}')
              THEN try_strptime(data_de_inicio_da_atividade, '%Y%m%d') END AS opened,
         CASE WHEN regexp_full_match(data_situacao_cadastral, '[0-9]{8}')
              THEN try_strptime(data_situacao_cadastral, '%Y%m%d') END AS changed
  FROM (SELECT DISTINCT * FROM estabelecimentos)),
moves AS (
  SELECT uf, strftime(opened, '%Y-%m') AS month, 1 AS up, 0 AS down FROM e WHERE opened IS NOT NULL
  UNION ALL
  SELECT uf, strftime(changed, '%Y-%m'), 0, 1 FROM e
  WHERE opened IS NOT NULL AND changed IS NOT NULL AND status = '08'),
counts AS (SELECT uf, month, sum(up)::BIGINT AS n_opened, sum(down)::BIGINT AS n_closed
           FROM moves GROUP BY ALL)
SELECT *, (sum(n_opened - n_closed) OVER (PARTITION BY uf ORDER BY month))::BIGINT AS n_open
FROM counts
"""
