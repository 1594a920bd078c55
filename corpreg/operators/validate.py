"""Constraint checks the serving schema declares but the raw dump does not enforce.

Keys, widths, orphan children and codes missing from lookups. Each returns
the violating rows (empty when the table is clean) so a load can refuse to
replace anything while a single one is present.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from corpreg.specs import TableSpec


def key_violations(df: DataFrame, keys: Iterable[str]) -> DataFrame:
    """Key values that are null in any part or occur in more than one row.

    One row per distinct key value (nulls group with nulls): the key columns,
    ``n`` (rows with that value, exact copies included) and ``reason``
    (``null`` or ``duplicate``). Counting is partially aggregated before the
    shuffle, so a hot key costs one row per map task.
    """
    keys = list(keys)
    any_null = F.lit(False)
    for k in keys:
        any_null = any_null | F.col(k).isNull()
    return (df.groupBy(*keys).agg(F.count(F.lit(1)).alias("n"))
            .where(any_null | (F.col("n") > 1))
            .select(*keys, "n", F.when(any_null, "null").otherwise("duplicate").alias("reason")))


def width_violations(df: DataFrame, spec: TableSpec, key: Iterable[str] | None = None,
                     widths: Mapping[str, int] | None = None) -> DataFrame:
    """Values longer than their column's declared width; trailing spaces do not count.

    One pass over the table with no shuffle: every bounded column is measured
    in one projection and the violations are exploded. Output: the row's key
    columns, ``column`` (raw name), ``length`` and ``limit``.
    """
    key = list(key if key is not None else spec.key)
    widths = dict(widths if widths is not None else spec.width_of())
    checks = F.array(*[
        F.struct(F.lit(c).alias("column"),
                 F.char_length(F.rtrim(F.col(c))).cast("int").alias("length"),
                 F.lit(w).cast("int").alias("limit"))
        for c, w in widths.items()])
    over = F.filter(checks, lambda x: x["length"] > x["limit"])
    return (df.select(*key, over.alias("_v"))
            .where(F.size("_v") > 0)
            .select(*key, F.inline("_v")))


def count_key_violations(df: DataFrame, keys: Iterable[str]) -> DataFrame:
    """Rows whose key has a null part or is shared with another row, as one-row frame."""
    v = key_violations(df, keys)
    return v.agg(F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("key_violations"))


def orphan_children(companies: DataFrame, children: Mapping[str, DataFrame],
                    key: str = "cnpj_basico") -> DataFrame:
    """Child rows whose root has no company row: table, root and number of rows.

    Each child table is counted per root first (partial aggregation), then
    anti-joined with the distinct company roots, so only one row per root
    crosses the join.
    """
    roots = companies.select(key).distinct()
    parts = []
    for name, child in children.items():
        counted = child.groupBy(key).agg(F.count(F.lit(1)).alias("n_rows"))
        parts.append(counted.join(roots, key, "left_anti")
                     .select(F.lit(name).alias("table"), key, "n_rows"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def unknown_codes(checks: Iterable[tuple[str, str, DataFrame, DataFrame, str]]) -> DataFrame:
    """Codes used in a table that its lookup does not list.

    ``checks`` holds ``(table, column, frame, lookup, lookup_code_column)``.
    Codes are counted per value before the anti join; lookups have a fixed,
    small size, so the planner broadcasts them from their measured size.
    """
    parts = []
    for table, column, frame, lookup, code in checks:
        used = (frame.where(F.col(column).isNotNull())
                .groupBy(F.col(column).alias("code")).agg(F.count(F.lit(1)).alias("n_rows")))
        listed = lookup.select(F.col(code).alias("code")).distinct()
        parts.append(used.join(listed, "code", "left_anti")
                     .select(F.lit(table).alias("table"), F.lit(column).alias("column"),
                             "code", "n_rows"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
