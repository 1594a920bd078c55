"""Raw rows to serving rows: null tokens, typing, serving names and generated ids."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from corpreg.functions.columns import null_if_token, parse_decimal_comma
from corpreg.specs import DEFAULT_NULL_TOKENS, TableSpec


def normalize_nulls(df: DataFrame, tokens: Iterable[str] = DEFAULT_NULL_TOKENS,
                    columns: Iterable[str] | None = None) -> DataFrame:
    """Null every value equal to one of ``tokens`` (exact, case-sensitive), in one select.

    Idempotent: a null stays null and no other value changes.
    """
    tokens = list(tokens)
    columns = set(columns if columns is not None else df.columns)
    return df.select(*[null_if_token(c, tokens).alias(c) if c in columns else F.col(c)
                       for c in df.columns])


def apply_schema(df: DataFrame, spec: TableSpec, precision: int = 19, scale: int = 2) -> DataFrame:
    """Type raw rows by the spec: text columns stay text, numeric ones become decimals.

    Numeric columns are read with a decimal comma; text that is not a plain
    decimal-comma number becomes null.
    """
    return df.select(*[
        parse_decimal_comma(c, precision, scale).alias(c) if c in spec.numeric else F.col(c)
        for c in spec.columns])


def to_serving(df: DataFrame, spec: TableSpec) -> DataFrame:
    """Rename raw columns to their serving names, by position; values unchanged."""
    return df.select(*[F.col(r).alias(s) for r, s in zip(spec.columns, spec.serving_columns)])


def assign_row_ids(df: DataFrame, order_by: Iterable[str], id_col: str = "id",
                   num_partitions: int | None = None) -> DataFrame:
    """Number rows densely from 1 in the order of ``order_by`` (ascending, nulls first).

    No global window: rows are range-partitioned on the order columns plus a
    unique tiebreaker (so a group of exact copies can still be split across
    tasks), sorted within partitions and checkpointed. Per-partition counts
    (one small row per partition) give each partition its offset; a row's id
    is that offset plus its position in the partition. Exact copies are
    interchangeable, so the tiebreaker does not change the result, which does
    not depend on how the input is split.
    """
    spark: SparkSession = df.sparkSession
    order_by = list(order_by)
    n = num_partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    from corpreg.session import work_root

    work_root(spark)
    ordered = (df.withColumn("_tie", F.monotonically_increasing_id())
               .repartitionByRange(n, *[F.col(c).asc_nulls_first() for c in order_by + ["_tie"]])
               .sortWithinPartitions(*[F.col(c).asc_nulls_first() for c in order_by + ["_tie"]])
               .drop("_tie")
               .checkpoint(eager=True))
    local = ordered.select("*", F.spark_partition_id().alias("_part"),
                           F.monotonically_increasing_id().alias("_mid"))
    counts = local.groupBy("_part").count().collect()
    offsets, running = [], 0
    for part, cnt in sorted((r["_part"], r["count"]) for r in counts):
        offsets.append((part, running))
        running += cnt
    offs = spark.createDataFrame(offsets or [(0, 0)], "_part int, _offset bigint")
    # Position inside a partition: the low 33 bits of the generated id.
    pos = F.col("_mid") - F.shiftleft(F.col("_part").cast("bigint"), 33)
    return (local.join(F.broadcast(offs), "_part")
            .select((F.col("_offset") + pos + 1).alias(id_col), *df.columns))
