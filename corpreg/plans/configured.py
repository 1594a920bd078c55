"""Tables that a configuration file declares, refreshed without a code change.

The file is YAML: ``csv_sep``, ``csv_dec``, ``csv_quote`` and ``csv_enc`` describe the archives'
members, ``export_format`` the output, and ``dtypes`` names each table with its columns and
their types, in the order of the members' fields. A table takes the archives whose
names start with its own, title-cased.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from corpreg.plans.ingest import staged_parse
from corpreg.session import new_run_dir
from corpreg.sinks.files import check_format, write_table
from corpreg.sources.archives import good_rows
from corpreg.specs import Dialect, TableSpec, spark_encoding

TYPES = {"string": "string", "str": "string", "float": "double"}
_SETTINGS = {"csv_sep": "sep", "csv_quote": "quote", "csv_dec": "decimal", "csv_enc": "encoding"}


@dataclass(frozen=True)
class Configuration:
    """Declared tables, each column's Spark type by table, the archives' dialect, the format."""

    tables: tuple[TableSpec, ...]
    types: dict[str, dict[str, str]]
    dialect: Dialect
    export_format: str


def parse_configuration(text: str) -> Configuration:
    """Check a configuration as a whole; anything unknown in it is an error."""
    import yaml

    declared = yaml.safe_load(text)
    if not isinstance(declared, dict) or not isinstance(declared.get("dtypes"), dict):
        raise ValueError("a configuration declares its tables under 'dtypes'")
    export_format = check_format(declared.get("export_format", "parquet"))
    tables, types = [], {}
    for table, columns in declared["dtypes"].items():
        if not isinstance(columns, dict) or not columns:
            raise ValueError(f"table {table} declares no columns")
        unknown = {c: kind for c, kind in columns.items() if kind not in TYPES}
        if unknown:
            raise ValueError(f"table {table} has unknown types {unknown}; use {sorted(TYPES)}")
        names = tuple(map(str, columns))
        types[table] = {str(c): TYPES[kind] for c, kind in columns.items()}
        tables.append(TableSpec(table, names, names, (None,) * len(names)))
    dialect = {ours: str(declared[theirs]) for theirs, ours in _SETTINGS.items()
               if theirs in declared}
    if "encoding" in dialect:
        dialect["encoding"] = spark_encoding(dialect["encoding"])
    return Configuration(tuple(tables), types, Dialect(**dialect), export_format)


def read_configuration(spark: SparkSession, path: str) -> Configuration:
    return parse_configuration(spark.read.text(path, wholetext=True).first()[0])


def typed(column: str, kind: str, dialect: Dialect) -> Column:
    """A raw text as its declared type: a number is digits, with a decimal part or without."""
    if kind == "string":
        return F.col(column)
    number = F.col(column).rlike(rf"^[0-9]+(\Q{dialect.decimal}\E[0-9]+)?\z")
    return F.when(number, F.replace(column, F.lit(dialect.decimal), F.lit(".")).cast(kind))


def refresh_from_config(manifest: DataFrame, config: str, out_root: str | None = None) -> DataFrame:
    """Write every table that the file ``config`` declares from its good archives in ``manifest``.

    The whole file is checked before any work. Each table goes to ``out_root/<table>`` in the
    configured format; one without a good archive is written empty. Returns a row per table and
    column: ``position``, ``type``, the table's rows, the column's values and a number column's sum.
    """
    spark = manifest.sparkSession
    wanted = read_configuration(spark, config)
    out_root = out_root or new_run_dir(spark, "configured")
    parsed = staged_parse(manifest, wanted.tables, dialect=wanted.dialect)
    reports = []
    for spec in wanted.tables:
        types = wanted.types[spec.name]
        rows = good_rows(parsed, spec).select(
            *[typed(c, types[c], wanted.dialect).alias(c) for c in spec.columns])
        write_table(rows, f"{out_root}/{spec.name}", wanted.export_format, wanted.dialect)
        columns = [F.struct(
            F.lit(i).alias("position"), F.lit(c).alias("column"), F.lit(types[c]).alias("type"),
            F.count(c).alias("n_values"),
            (F.sum(c) if types[c] == "double" else F.lit(None).cast("double")).alias("total"))
            for i, c in enumerate(spec.columns, 1)]
        reports.append(rows.agg(F.count(F.lit(1)).alias("n_rows"), F.array(*columns).alias("c"))
                       .select(F.lit(spec.name).alias("table"), "n_rows", F.inline("c")))
    return reduce(DataFrame.unionByName, reports).select(
        "table", "position", "column", "type", "n_rows", "n_values", "total")
