"""Reading corpus tables, and cutting lineage with tables in the shared folder."""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from corpreg.session import new_run_dir

# Text handed to numpy at a time; arrays of eight bytes a character follow from it.
CHUNK_BYTES = 1 << 20
_BLANK = re.compile(rb"\s")


def table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


def staged(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` once as Parquet in the shared work folder and read it back.

    Later steps then recompute nothing, and a lost executor costs only its own tasks.
    """
    path = new_run_dir(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def text_chunks(batch: pa.RecordBatch, column: str, limit: int = CHUNK_BYTES
                ) -> Iterator[tuple[int, list[bytes]]]:
    """Split a batch's texts into runs of about ``limit`` bytes: first row, UTF-8 texts.

    A null text is an empty one. A longer text is a run of its own.
    """
    start, size, texts = 0, 0, []
    for i, value in enumerate(batch.column(column)):
        text = (value.as_py() or "").encode("utf-8", "surrogatepass")
        if texts and size + len(text) > limit:
            yield start, texts
            start, size, texts = i, 0, []
        texts.append(text)
        size += len(text)
    if texts:
        yield start, texts


def blank_cuts(text: bytes, limit: int = CHUNK_BYTES) -> Iterator[bytes]:
    """The text in parts of about ``limit`` bytes, cut only before ASCII blanks."""
    start = 0
    while start < len(text):
        blank = _BLANK.search(text, start + limit)
        end = blank.start() if blank else len(text)
        yield text[start:end]
        start = end
