"""Shard archives: discovery, routing to tables, and parsing of their CSV member.

A monthly dump arrives as ZIP archives, each holding one headerless CSV file
of one table. The archive manifest is a DataFrame with one row per file
(``path``, ``modified``, ``length`` and, when the bytes are stored in a
table, ``content``). Discovery and routing are column expressions on that
manifest. Parsing is the one step that runs Python on executors: each task
opens its archives with ``zipfile`` and streams the member through the
``csv`` module, yielding bounded Arrow batches.

Parsing is all or nothing per archive: rows are emitted as they are read and
every archive ends with one status row. Callers stage the output once and
keep only rows of archives whose status is ``ok`` (:func:`good_rows`), so a
bad record near the end of a large archive never leaks its earlier rows.
"""

from __future__ import annotations

import csv
import io
import lzma
import struct
import zipfile
import zlib
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from corpreg.specs import REGISTRY, REGISTRY_DIALECT, Dialect, TableSpec

# Outcome reasons of a failed archive.
UNREADABLE = "unreadable"  # not a ZIP, empty, damaged, or encrypted
MEMBERS = "members"  # zero or several members
LONG_ROW = "long_row"  # a record with more fields than the table has columns

# Rows per Arrow batch yielded by the parser; bounds a task's memory.
BATCH_ROWS = 20_000

PARSED_SCHEMA = T.StructType([
    T.StructField("path", T.StringType(), False),
    T.StructField("table", T.StringType(), False),
    T.StructField("record", T.LongType(), True),
    T.StructField("fields", T.ArrayType(T.StringType()), True),
    T.StructField("status", T.StringType(), True),
    T.StructField("reason", T.StringType(), True),
    T.StructField("n_rows", T.LongType(), True),
])


# ---------------------------------------------------------------- discovery


def file_name(path: Column) -> Column:
    """The part of a path after its last '/'."""
    return F.substring_index(path, "/", -1)


def stem(name: Column) -> Column:
    """A file name up to its first '.'."""
    return F.substring_index(name, ".", 1)


def discover_archives(manifest: DataFrame) -> DataFrame:
    """Files whose name ends in ``.zip`` exactly (case matters): path, name, size.

    Zero-byte files are kept. Only ``path`` and ``length`` are read, so a
    manifest stored with file contents never has its content column scanned.
    """
    return (manifest
            .select("path", file_name(F.col("path")).alias("name"),
                    F.col("length").cast("bigint").alias("size"))
            .where(F.col("name").endswith(".zip")))


def list_archive_folder(spark: SparkSession, root: str) -> DataFrame:
    """Manifest of a real folder tree: relative path, modified, length, location; no content read.

    Every file is listed, empty ones too.
    """
    from pyarrow import fs

    root = root.rstrip("/")
    store, folder = fs.FileSystem.from_uri(root if ":" in root else f"file://{root}")
    files = store.get_file_info(fs.FileSelector(folder, recursive=True))
    rows = [(f.path[len(folder):].lstrip("/"), f.mtime, f.size) for f in files if f.is_file]
    return spark.createDataFrame(rows, "path string, modified timestamp, length long").withColumn(
        "location", F.concat(F.lit(f"{root if ':' in root else f'file://{root}'}/"), "path"))


def route_archives(manifest: DataFrame, specs: Iterable[TableSpec] = REGISTRY) -> DataFrame:
    """One row per (archive, table) whose title-cased name starts the archive's stem.

    The spec list is a literal array in the plan (no join): each ``.zip``
    file is matched against every prefix, case-sensitively. Files matching no
    table are absent. Extra manifest columns (such as ``content``) are kept.
    """
    specs = list(specs)
    prefixes = F.array(*[F.struct(F.lit(s.prefix).alias("prefix"), F.lit(s.name).alias("table"))
                         for s in specs])
    name = file_name(F.col("path"))
    s = stem(name)
    matched = F.filter(prefixes, lambda p: s.startswith(p["prefix"]))
    return (manifest
            .where(name.endswith(".zip"))
            .withColumn("_t", F.explode(F.transform(matched, lambda p: p["table"])))
            .withColumn("table", F.col("_t")).drop("_t"))


# ------------------------------------------------------------------ parsing


# What damaged, encrypted or unsupported archives raise, by part and compression.
_DAMAGE = (zipfile.BadZipFile, zlib.error, lzma.LZMAError, struct.error, csv.Error, EOFError,
           NotImplementedError, OSError, RuntimeError, ValueError)


class StoredFile:
    """A file whose failed reads are remembered.

    The ZIP reader and its decompressors raise the same kinds of errors for damaged data
    as storage does for a failed read. ``error`` tells them apart: a storage error must
    fail the task, so that Spark tries it again, and not count as a bad archive.
    """

    def __init__(self, file):
        self.file, self.error = file, None

    def read(self, *size):
        try:
            return self.file.read(*size)
        except OSError as error:
            self.error = error
            raise

    def __getattr__(self, name):
        return getattr(self.file, name)


def _open_file(location: str) -> StoredFile:
    """Open a file for random access through Arrow's filesystem layer.

    Works for local, HDFS and object-store URIs; the ZIP reader seeks to the
    central directory and streams the member, so the archive is never held
    in memory whole.
    """
    from pyarrow import fs

    filesystem, path = fs.FileSystem.from_uri(location)
    return StoredFile(filesystem.open_input_file(path))


def parse_archive(data, n_cols: int, dialect: Dialect = REGISTRY_DIALECT
                  ) -> Iterator[tuple[int | None, list[str | None] | None, str | None, str | None, int | None]]:
    """Parse one archive; yields ``(record, fields, status, reason, n_rows)``.

    ``data`` is the archive's bytes or a :class:`StoredFile`.

    Record rows come first, in file order, numbered from 1 among non-blank
    records; short records are padded with nulls and empty fields are null.
    The last item is the archive's status row: ``ok`` with its record count,
    or ``failed`` with a reason. Only data errors fail an archive.
    """
    def unreadable():
        if isinstance(data, StoredFile) and data.error:
            raise data.error
        return None, None, "failed", UNREADABLE, None

    try:
        zf = zipfile.ZipFile(io.BytesIO(data) if isinstance(data, (bytes, bytearray)) else data)
        members = zf.infolist()
    except _DAMAGE:
        yield unreadable()
        return
    if len(members) != 1:
        yield None, None, "failed", MEMBERS, None
        return
    if members[0].flag_bits & 1:  # encrypted
        yield None, None, "failed", UNREADABLE, None
        return
    n = 0
    try:
        with zf.open(members[0]) as raw:
            text = io.TextIOWrapper(raw, encoding=dialect.python_encoding, newline="")
            reader = csv.reader(text, delimiter=dialect.sep, quotechar=dialect.quote,
                                doublequote=True, strict=False)
            for rec in reader:
                if not rec:
                    continue
                if len(rec) > n_cols:
                    yield None, None, "failed", LONG_ROW, None
                    return
                n += 1
                fields = [v if v != "" else None for v in rec]
                if len(fields) < n_cols:
                    fields += [None] * (n_cols - len(fields))
                yield n, fields, None, None, None
    except _DAMAGE:
        yield unreadable()
        return
    yield None, None, "ok", None, n


def parser(n_cols_by_table: dict[str, int], dialect: Dialect, batch_rows: int):
    arrow_schema = pa.schema([
        ("path", pa.string()), ("table", pa.string()), ("record", pa.int64()),
        ("fields", pa.list_(pa.string())), ("status", pa.string()),
        ("reason", pa.string()), ("n_rows", pa.int64()),
    ])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        csv.field_size_limit(2**31 - 1)
        cols = {k: [] for k in arrow_schema.names}

        def flush():
            out = pa.RecordBatch.from_pydict(cols, schema=arrow_schema)
            for v in cols.values():
                v.clear()
            return out

        for batch in batches:
            names = batch.schema.names
            contents = batch.column("content") if "content" in names else None
            locations = batch.column("location").to_pylist() if "location" in names else None
            paths = batch.column("path").to_pylist()
            tables = batch.column("table").to_pylist()
            for i, (path, table) in enumerate(zip(paths, tables)):
                # One archive at a time: its stored bytes, or a file streamed
                # from its location.
                data = contents[i].as_py() if contents is not None else None
                handle = None
                if data is None and locations is not None and locations[i] is not None:
                    handle = data = _open_file(locations[i])
                if data is None:
                    data = b""
                for record, fields, status, reason, n_rows in parse_archive(
                        data, n_cols_by_table[table], dialect):
                    cols["path"].append(path)
                    cols["table"].append(table)
                    cols["record"].append(record)
                    cols["fields"].append(fields)
                    cols["status"].append(status)
                    cols["reason"].append(reason)
                    cols["n_rows"].append(n_rows)
                    if len(cols["path"]) >= batch_rows:
                        yield flush()
                if handle is not None:
                    handle.close()
        if cols["path"]:
            yield flush()

    return run


def parse_archives(routed: DataFrame, specs: Iterable[TableSpec] = REGISTRY,
                   dialect: Dialect = REGISTRY_DIALECT, batch_rows: int = BATCH_ROWS) -> DataFrame:
    """Parse every routed archive: record rows plus one status row per (archive, table).

    ``routed`` has ``path``, ``table`` and either ``content`` (the bytes) or
    ``location`` (a URI readable from executors). Output follows
    ``PARSED_SCHEMA``; ``fields`` holds the raw values by position.
    """
    n_cols = {s.name: len(s.columns) for s in specs}
    source_cols = [c for c in ("content", "location") if c in routed.columns]
    return routed.select("path", "table", *source_cols).mapInArrow(
        parser(n_cols, dialect, batch_rows), PARSED_SCHEMA)


def stage(parsed: DataFrame, path: str) -> None:
    """Write parsed output once, partitioned by table, so later reads prune by table."""
    parsed.write.mode("overwrite").partitionBy("table").parquet(path)


def read_stage(spark: SparkSession, path: str) -> DataFrame:
    schema = T.StructType([f for f in PARSED_SCHEMA.fields if f.name != "table"]
                          + [T.StructField("table", T.StringType(), True)])
    return spark.read.schema(schema).parquet(path)


def statuses(parsed: DataFrame) -> DataFrame:
    """The ledger: one row per (archive, table) with status, reason and n_rows."""
    return (parsed.where(F.col("status").isNotNull())
            .select("path", "table", "status", "reason", "n_rows"))


def good_rows(parsed: DataFrame, spec: TableSpec) -> DataFrame:
    """Rows of the good archives of one table, as the table's raw columns.

    Failed archives are removed with a semi join on their ledger rows; the
    ledger has one row per archive, and AQE broadcasts it from its real size.
    """
    mine = parsed.where(F.col("table") == spec.name)
    ok = statuses(mine).where(F.col("status") == "ok").select("path")
    rows = mine.where(F.col("status").isNull()).join(ok, "path", "left_semi")
    return rows.select("path", "record",
                       *[F.col("fields")[i].alias(c) for i, c in enumerate(spec.columns)])
