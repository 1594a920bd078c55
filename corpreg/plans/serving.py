"""The relational load: serving tables validated together and replaced all or none."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from corpreg.catalog import read_table
from corpreg.operators import serving, validate
from corpreg.session import new_run_dir, staged
from corpreg.sinks.relational import FolderTarget
from corpreg.specs import REGISTRY, SOCIOS, TableSpec

# Layout of the serving tables in a folder target: a table's files can be told apart by any of
# the columns that it is searched by.
SERVING_LAYOUTS = {
    "estabelecimentos": {"curve_by": ["uf", "situacao_cadastral", "cnae_principal", "municipio",
                                      "cnpj_basico"], "sort_by": ["cnpj_basico", "cnpj_ordem"]},
    "empresas": {"curve_by": ["cnpj_basico", "razao_social"], "sort_by": ["cnpj_basico"]},
    "socios": {"curve_by": ["cnpj_basico", "nome"], "sort_by": ["cnpj_basico"]},
    "simples": {"curve_by": ["cnpj_basico"], "sort_by": ["cnpj_basico"]},
}


def serving_frame(df: DataFrame, spec: TableSpec) -> DataFrame:
    """A raw table under serving names; socios also gets its dense generated id."""
    if spec.name == SOCIOS.name:
        numbered = serving.assign_row_ids(df, list(spec.columns))
        return numbered.select("id", *[F.col(r).alias(s)
                                       for r, s in zip(spec.columns, spec.serving_columns)])
    return serving.to_serving(df, spec)


def constraint_report(tables: dict[str, DataFrame], specs=REGISTRY) -> DataFrame:
    """Per serving table: rows, key violations and width violations, from raw frames.

    Keys and widths are measured on the raw columns (the values are the same
    under serving names). Each table's figures are one aggregate; socios has
    a generated key and never violates it.
    """
    parts = []
    for spec in specs:
        df = tables[spec.name]
        widths = spec.width_of()
        over = F.lit(0).cast("bigint")
        for c, w in widths.items():
            over = over + F.when(F.char_length(F.rtrim(F.col(c))) > w, 1).otherwise(0)
        # Rows and widths in one pass over the table.
        figures = df.agg(F.count(F.lit(1)).alias("n_rows"),
                         F.coalesce(F.sum(over), F.lit(0)).cast("bigint")
                         .alias("width_violations"))
        figures = figures.select(F.lit(spec.served_as).alias("table"), "*")
        if spec.key:
            keys = (validate.count_key_violations(df, spec.key)
                    .select(F.lit(spec.served_as).alias("table"), "key_violations"))
            figures = figures.join(keys, "table")
        else:
            figures = figures.withColumn("key_violations", F.lit(0).cast("bigint"))
        parts.append(figures.select("table", "n_rows", "key_violations", "width_violations"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def load_relational(spark: SparkSession, root: str, target=None) -> DataFrame:
    """Validate the ten serving tables and replace them in ``target`` only if all pass.

    ``target`` is a :class:`~corpreg.sinks.relational.FolderTarget` or
    :class:`~corpreg.sinks.relational.JdbcTarget`; by default a new folder
    target under the session's checkpoint folder. The report is computed and
    materialised first; the write happens only when every figure is zero.
    """
    target = target or FolderTarget(new_run_dir(spark, "serving"), SERVING_LAYOUTS)
    tables = {s.name: read_table(spark, root, s.name) for s in REGISTRY}
    report = constraint_report(tables).collect()
    ok = all(r["key_violations"] == 0 and r["width_violations"] == 0 for r in report)
    if ok:
        target.replace_all(spark, {s.served_as: serving_frame(tables[s.name], s)
                                   for s in REGISTRY})
    rows = [(r["table"], r["n_rows"], r["key_violations"], r["width_violations"], ok)
            for r in report]
    return spark.createDataFrame(rows, "table string, n_rows bigint, key_violations bigint, "
                                       "width_violations bigint, loaded boolean")


def judged_rows(df: DataFrame, spec: TableSpec) -> DataFrame:
    """Raw rows of a table, once each, with ``copies`` and the ``reasons`` to reject them.

    A row is rejected for a key with a null part (``null_key``), for a key that another row
    shares (``repeated_key``), and for a value over its width (``width``). A table
    with a generated key keeps all copies and has only widths to check.

    Keys are counted first, from their columns alone. Only rows whose key occurs again can be copies
    or share a key, so only these are compared; where they are few, no other row is shuffled.
    """
    widths = [F.char_length(F.rtrim(F.col(c))) > w for c, w in spec.width_of().items()]
    wide = F.coalesce(F.greatest(*widths, F.lit(False), F.lit(False)), F.lit(False))
    rows = df.select(*spec.columns, F.lit(0).cast("long").alias("copies"),
                     F.lit(False).alias("_shared"))
    null_key = F.lit(False)
    if spec.key:
        key = list(spec.key)
        null_key = F.greatest(*[F.col(c).isNull() for c in key], F.lit(False))
        again = staged(df.groupBy(*key).agg(F.count(F.lit(1)).alias("_rows")).where("_rows > 1")
                       .select(*[F.col(c).alias(f"_{c}") for c in key]), "repeated-keys")
        same = [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in key]
        once = (df.join(again, same, "left_semi").groupBy(*spec.columns)
                .agg((F.count(F.lit(1)) - 1).alias("copies")))
        shared = (once.where(~null_key).groupBy(*key).agg(F.count(F.lit(1)).alias("_rows"))
                  .where("_rows > 1").withColumn("_shared", F.lit(True)).drop("_rows"))
        compared = once.join(shared, key, "left").select(
            *spec.columns, "copies", F.col("_shared").isNotNull().alias("_shared"))
        rows = rows.join(again, same, "left_anti").unionByName(compared)
    reasons = F.array_compact(F.array(F.when(null_key, "null_key"),
                                      F.when(F.col("_shared"), "repeated_key"),
                                      F.when(wide, "width")))
    return rows.select(*spec.columns, "copies", reasons.alias("reasons"))


def load_valid_rows(spark: SparkSession, root: str, target: FolderTarget | None = None,
                    rejects: str | None = None) -> DataFrame:
    """Load all rows that break no constraint into ``target``, and set the others aside.

    All ten tables change together. Rejected rows go to ``rejects``: ``table``, ``reasons`` and
    the row as JSON. Returns, per table, its rows, dropped copies, rejected and loaded rows.
    """
    target = target or FolderTarget(new_run_dir(spark, "serving"), SERVING_LAYOUTS)
    rejects = rejects or new_run_dir(spark, "rejected-rows")
    good, bad, figures = {}, [], []
    for spec in REGISTRY:
        rows = staged(judged_rows(read_table(spark, root, spec.name), spec), spec.name)
        refused = F.size("reasons") > 0
        good[spec.served_as] = serving_frame(rows.where(~refused).select(*spec.columns), spec)
        table = F.lit(spec.served_as).alias("table")
        bad.append(rows.where(refused).select(table, "reasons", F.to_json(
            F.struct(*spec.columns), {"ignoreNullFields": "false"}).alias("row")))
        figures.append(rows.agg(
            (F.count(F.lit(1)) + F.coalesce(F.sum("copies"), F.lit(0))).alias("n_rows"),
            F.coalesce(F.sum("copies"), F.lit(0)).alias("n_copies"),
            F.count(F.when(refused, 1)).alias("n_rejected")).select(table, "*"))
    reduce(DataFrame.unionByName, bad).write.mode("overwrite").parquet(rejects)
    target.replace_all(spark, good)
    loaded = [target.read(spark, name).agg(F.count(F.lit(1)).alias("n_loaded"))
              .select(F.lit(name).alias("table"), "n_loaded") for name in good]
    return reduce(DataFrame.unionByName, figures).join(
        reduce(DataFrame.unionByName, loaded), "table")


def _load_valid_rows_sql() -> str:
    parts = []
    for spec in REGISTRY:
        bad = " OR ".join(f"length(rtrim({c}, ' ')) > {w}" for c, w in spec.width_of().items())
        rows, key = f"(SELECT * FROM {spec.name})", "false"
        if spec.key:
            rows = f"(SELECT DISTINCT * FROM {spec.name})"
            key = (" OR ".join(f"{c} IS NULL" for c in spec.key)
                   + f" OR count(*) OVER (PARTITION BY {', '.join(spec.key)}) > 1")
        parts.append(f"""
SELECT '{spec.served_as}' AS "table", (SELECT count(*) FROM {spec.name}) AS n_rows,
       (SELECT count(*) FROM {spec.name}) - count(*) AS n_copies,
       count(*) FILTER (WHERE bad) AS n_rejected, count(*) FILTER (WHERE NOT bad) AS n_loaded
FROM (SELECT coalesce({bad}, false) OR {key} AS bad FROM {rows})""")
    return " UNION ALL ".join(parts)


LOAD_VALID_ROWS_SQL = _load_valid_rows_sql()


def _load_relational_sql() -> str:
    parts = []
    for spec in REGISTRY:
        t = spec.name
        if spec.key:
            k = ", ".join(spec.key)
            null = " OR ".join(f"{c} IS NULL" for c in spec.key)
            keys = (f"(SELECT coalesce(sum(n), 0) FROM (SELECT count(*) AS n, bool_or({null}) "
                    f"AS nul FROM {t} GROUP BY {k}) WHERE n > 1 OR nul)")
        else:
            keys = "0"
        widths = " + ".join(
            f"count(*) FILTER (WHERE length(rtrim({c}, ' ')) > {w})"
            for c, w in spec.width_of().items()) or "0"
        parts.append(f"SELECT '{spec.served_as}' AS \"table\", count(*) AS n_rows, "
                     f"CAST({keys} AS BIGINT) AS key_violations, "
                     f"CAST({widths} AS BIGINT) AS width_violations FROM {t}")
    union = " UNION ALL ".join(parts)
    return (f"WITH r AS ({union}) SELECT *, (SELECT sum(key_violations + width_violations) = 0 "
            f"FROM r) AS loaded FROM r")


LOAD_RELATIONAL_SQL = _load_relational_sql()
