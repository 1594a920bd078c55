"""A Spark data source for folders of zipped CSV shards, for batch reads and for streams.

Planning lists the folder and makes one partition per archive that belongs to a table. Tasks get
locations only and read their archive in place, member and all, in bounded batches, so
archives of any size load. Rows are those of :func:`corpreg.sources.archives.parse_archives`.

A stream remembers which files it has handed out in small text files in ``log``, one for each
step. Offsets are numbers of steps, so a restarted stream plans the same archives for the
same step, and a file of any age is taken once, whenever it arrives.
"""

from __future__ import annotations

import json
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.datasource import (DataSource, DataSourceReader, DataSourceStreamReader,
                                    InputPartition)

from corpreg.sources import archives as arc
from corpreg.specs import REGISTRY, REGISTRY_DIALECT

FORMAT = "zipped_shards"


@dataclass
class Archive(InputPartition):
    """One archive: its path below the folder, where it lies, and the tables it belongs to."""

    path: str
    location: str
    tables: list[str]


class Shards:
    """The archives of a folder, by the source's options ``path`` and ``tables``."""

    def __init__(self, options: dict):
        self.folder = options["path"].rstrip("/")
        self.columns = json.loads(options["tables"])

    def listed(self) -> list[Archive]:
        """Every archive at any depth that starts with a table's name, empty files included."""
        store, root = fs.FileSystem.from_uri(self.folder)
        found = []
        for file in store.get_file_info(fs.FileSelector(root, recursive=True)):
            tables = [t for t in self.columns
                      if file.base_name.split(".")[0].startswith(t.title())]
            if file.type == fs.FileType.File and file.base_name.endswith(".zip") and tables:
                path = file.path[len(root):].lstrip("/")
                found.append(Archive(path, f"{self.folder}/{path}", tables))
        return sorted(found, key=lambda archive: archive.path)

    def rows(self, archive: Archive) -> Iterator[pa.RecordBatch]:
        parse = arc.parser(self.columns, REGISTRY_DIALECT, arc.BATCH_ROWS)
        return parse(iter([pa.RecordBatch.from_pylist([
            {"path": archive.path, "table": table, "location": archive.location}
            for table in archive.tables])]))


class ShardReader(DataSourceReader):
    def __init__(self, options: dict):
        self.shards = Shards(options)

    def partitions(self) -> Sequence[Archive]:
        return self.shards.listed()

    def read(self, partition: Archive | None) -> Iterator[pa.RecordBatch]:
        return self.shards.rows(partition) if partition else iter(())


class ShardStreamReader(DataSourceStreamReader):
    def __init__(self, options: dict):
        self.shards, self.log = Shards(options), options["log"].rstrip("/")

    def _steps(self) -> list[int]:
        store, folder = fs.FileSystem.from_uri(self.log)
        files = store.get_file_info(fs.FileSelector(folder, allow_not_found=True))
        return sorted(int(f.base_name) for f in files if f.base_name.isdigit())

    def _planned(self, step: int) -> list[Archive]:
        store, folder = fs.FileSystem.from_uri(self.log)
        with store.open_input_stream(f"{folder}/{step}") as file:
            return [Archive(**archive) for archive in json.loads(file.read())]

    def initialOffset(self) -> dict:
        return {"step": 0}

    def latestOffset(self) -> dict:
        """Plan a further step if files have come that no earlier one has."""
        steps = self._steps()
        known = {archive.path for step in steps for archive in self._planned(step)}
        new = [archive for archive in self.shards.listed() if archive.path not in known]
        last = steps[-1] if steps else 0
        if new:
            last += 1
            store, folder = fs.FileSystem.from_uri(self.log)
            store.create_dir(folder, recursive=True)
            # A file appears whole under its number, or not at all.
            with store.open_output_stream(f"{folder}/_{last}") as file:
                file.write(json.dumps([vars(archive) for archive in new]).encode())
            store.move(f"{folder}/_{last}", f"{folder}/{last}")
        return {"step": last}

    def partitions(self, start: dict, end: dict) -> Sequence[Archive]:
        return [archive for step in range(start["step"] + 1, end["step"] + 1)
                for archive in self._planned(step)]

    def read(self, partition: Archive) -> Iterator[pa.RecordBatch]:
        return self.shards.rows(partition)


class ShardSource(DataSource):
    """``path``: the folder; ``tables``: JSON of table names and column counts; ``log``: see above."""

    @classmethod
    def name(cls) -> str:
        return FORMAT

    def schema(self):
        return arc.PARSED_SCHEMA

    def reader(self, schema) -> ShardReader:
        return ShardReader(dict(self.options))

    def streamReader(self, schema) -> ShardStreamReader:
        return ShardStreamReader(dict(self.options))


def _options(spark: SparkSession, folder: str, specs) -> dict:
    spark.dataSource.register(ShardSource)
    folder = folder if "://" in folder or folder.startswith("file:") else f"file://{folder}"
    return {"path": folder, "tables": json.dumps({s.name: len(s.columns) for s in specs})}


def read_shards(spark: SparkSession, folder: str, specs=REGISTRY) -> DataFrame:
    """The parsed records and outcomes of all archives below ``folder``."""
    return spark.read.format(FORMAT).options(**_options(spark, folder, specs)).load()


def stream_shards(spark: SparkSession, folder: str, log: str, specs=REGISTRY) -> DataFrame:
    """The same as a stream: each archive once, in the step after it arrived."""
    log = log if "://" in log or log.startswith("file:") else f"file://{log}"
    return (spark.readStream.format(FORMAT).options(**_options(spark, folder, specs), log=log)
            .load())
