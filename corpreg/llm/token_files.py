"""Token ids in files: each document compressed by itself, all with one shared dictionary.

A file holds one zstandard frame per document, then an index as an Arrow stream (``doc_id``,
``offset``, ``bytes``, ``n_tokens``; its metadata names the dictionary by its SHA-256), then the
index's length in eight bytes and ``MAGIC``. The dictionary is trained on serialized id arrays,
so that even a short document compresses well, and one document is read without
its neighbours. Files follow each other in ascending order of document ids.
"""

from __future__ import annotations

import hashlib
import io
import uuid
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from corpreg.llm.staging import staged, table, text_chunks
from corpreg.llm.vocabulary import tokenizer_folder, word_encoder
from corpreg.session import new_run_dir

END_ID = 2
MAGIC = b"IDFRAMES"
# The dictionary serves short documents. It is trained on those of at most so many bytes among
# so many documents, chosen by the hashes of their ids.
SAMPLE_ROWS, SAMPLE_TEXT_BYTES = 4_000, 8_192
DICTIONARY_BYTES = 64 << 10
LEVEL = 3
# Ids handed over at a time when files are read.
BATCH_BYTES = 4 << 20
_INDEX = pa.schema([("doc_id", pa.int64()), ("offset", pa.int64()), ("bytes", pa.int64()),
                    ("n_tokens", pa.int64())])


def train_dictionary(arrays: list[bytes]) -> bytes:
    """A dictionary for serialized id arrays; where they are too few to train on, their end."""
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, arrays, k=64, d=8).as_bytes()
    except zstandard.ZstdError:
        return b"".join(arrays)[-DICTIONARY_BYTES:]


def _name(dictionary: bytes) -> str:
    return hashlib.sha256(dictionary).hexdigest()


def _open(location: str) -> pa.NativeFile:
    store, path = fs.FileSystem.from_uri(location)
    return store.open_input_file(path)


def _new_file(location: str) -> pa.NativeFile:
    store, path = fs.FileSystem.from_uri(location)
    store.create_dir(path.rsplit("/", 1)[0], recursive=True)
    return store.open_output_stream(path, compression=None)


class FrameWriter:
    """Writes one file: documents first, and the index on closing."""

    def __init__(self, out: pa.NativeFile, dictionary: bytes):
        self.out, self.size, self.batches = out, 0, []
        self.schema = _INDEX.with_metadata({"dictionary": _name(dictionary)})
        self.packer = zstandard.ZstdCompressor(
            level=LEVEL, write_dict_id=False,
            dict_data=zstandard.ZstdCompressionDict(dictionary) if dictionary else None)

    def write(self, doc_ids: list[int | None], arrays: list[bytes]) -> None:
        frames = [self.packer.compress(ids) for ids in arrays]
        sizes = np.array([len(frame) for frame in frames], np.int64)
        self.batches.append(pa.record_batch(
            [pa.array(doc_ids, pa.int64()), pa.array(self.size + np.cumsum(sizes) - sizes),
             pa.array(sizes), pa.array([len(ids) // 2 for ids in arrays], pa.int64())],
            schema=self.schema))
        self.out.write(b"".join(frames))
        self.size += int(sizes.sum())

    def close(self) -> pa.Table:
        index = io.BytesIO()
        with pa.ipc.new_stream(index, self.schema) as stream:
            for batch in self.batches:
                stream.write_batch(batch)
        self.out.write(index.getvalue() + len(index.getvalue()).to_bytes(8, "little") + MAGIC)
        self.out.close()
        return pa.Table.from_batches(self.batches, self.schema)


class FrameReader:
    """Reads single documents of one file through its index."""

    def __init__(self, source: pa.NativeFile, dictionary: bytes):
        self.source, size = source, source.size()
        end = source.read_at(16, size - 16)
        if end[8:] != MAGIC:
            raise ValueError("not a file of token ids")
        length = int.from_bytes(end[:8], "little")
        self.index = pa.ipc.open_stream(source.read_at(length, size - 16 - length)).read_all()
        if self.index.schema.metadata[b"dictionary"].decode() != _name(dictionary):
            raise ValueError("the file was written with another dictionary")
        self.unpacker = zstandard.ZstdDecompressor(
            dict_data=zstandard.ZstdCompressionDict(dictionary) if dictionary else None)

    def read(self, offset: int, size: int) -> np.ndarray:
        """The ids of the document whose frame starts at ``offset``."""
        frame = self.source.read_at(size, offset)
        return np.frombuffer(self.unpacker.decompress(frame), "<u2")


@dataclass(frozen=True)
class TokenFiles:
    """A written table: its dictionary and, in order, each file with its first id's place."""

    dictionary: bytes
    files: DataFrame


def write_token_files(docs: DataFrame, folder: str, tokenizers: str | None = None) -> TokenFiles:
    """Encode ``doc_id``, ``text`` and write the ids to ``folder`` in ascending ``doc_id`` order.

    Every document ends with ``END_ID``; an empty or null text has no other id. Null ids come
    first, equal ones in an order of their own texts' hashes, and each row is a document of its
    own. Other columns are ignored. A file's name is new in every attempt, and only files
    of finished tasks are listed. An empty table gives no files.
    """
    tokenizers = tokenizer_folder(tokenizers)
    end = np.array([END_ID], "<u2").tobytes()
    deal = F.xxhash64("doc_id")
    last = docs.select(deal.alias("deal")).orderBy("deal").limit(SAMPLE_ROWS).agg(
        F.max("deal")).first()[0]
    sample = docs.where((deal <= F.lit(last)) & F.octet_length("text").between(
        1, SAMPLE_TEXT_BYTES)).select("text").limit(SAMPLE_ROWS).toPandas()
    encoder = word_encoder(tokenizers)
    dictionary = train_dictionary([encoder.encode(t.encode()) + end for t in sample["text"]])
    store, path = fs.FileSystem.from_uri(folder)
    store.create_dir(path, recursive=True)
    with _new_file(f"{folder}/{_name(dictionary)}.dictionary") as out:
        out.write(dictionary)

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, writer = word_encoder(tokenizers), None
        part = TaskContext.get().partitionId()
        target = f"{folder}/{part:06}-{uuid.uuid4().hex[:12]}.ids"
        for batch in batches:
            for first, texts in text_chunks(batch, "text"):
                writer = writer or FrameWriter(_new_file(target), dictionary)
                writer.write(batch["doc_id"][first:first + len(texts)].to_pylist(),
                             [encoder.encode(text) + end for text in texts])
        if writer:
            index = writer.close()
            ids = pc.min_max(index["doc_id"]).as_py()
            yield pa.RecordBatch.from_pylist([{
                "part": part, "location": target, "first_id": ids["min"], "last_id": ids["max"],
                "n_tokens": pc.sum(index["n_tokens"]).as_py()}],
                schema=pa.schema([("part", pa.int64()), ("location", pa.string()),
                                  ("first_id", pa.int64()), ("last_id", pa.int64()),
                                  ("n_tokens", pa.int64())]))

    order = ["doc_id", "deal"]
    written = staged(
        docs.select("doc_id", "text", F.xxhash64("text").alias("deal"))
        .repartitionByRange(*order).sortWithinPartitions(*order)
        .mapInArrow(write, "part long, location string, first_id long, last_id long, "
                           "n_tokens long"), "token-files")
    # One row a file.
    files, start = [], 0
    for file in written.orderBy("part").collect():
        files.append((file.location, start, file.first_id, file.last_id))
        start += file.n_tokens
    return TokenFiles(dictionary, docs.sparkSession.createDataFrame(
        files, "location string, start long, first_id long, last_id long"))


def read_token_files(written: TokenFiles, only: Iterable[int] | None = None) -> DataFrame:
    """``doc_id``, ``start`` (ids of all documents before it) and ``ids`` of each document.

    ``ids`` are little-endian unsigned 32-bit integers. ``only`` names documents to read: files
    without them aren't opened, and of the others only the index and those frames are read.
    """
    files, dictionary = written.files, written.dictionary
    schema = pa.schema([("doc_id", pa.int64()), ("start", pa.int64()), ("ids", pa.binary())])
    wanted = None if only is None else pa.array(sorted(set(only)), pa.int64())
    if wanted is not None:
        near = [F.lit(i).between(F.col("first_id"), F.col("last_id")) for i in wanted.to_pylist()]
        files = files.where(F.greatest(*near, F.lit(False), F.lit(False)))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for location, before in zip(*(batch[c].to_pylist() for c in ("location", "start"))):
                with _open(location) as source:
                    reader = FrameReader(source, dictionary)
                    counts = reader.index["n_tokens"].to_numpy()
                    index = reader.index.append_column(
                        "start", pa.array(before + np.cumsum(counts) - counts))
                    if wanted is not None:
                        index = index.filter(pc.is_in(index["doc_id"], wanted))
                    rows, size = [], 0
                    for doc_id, offset, length, count, start in zip(
                            *(column.to_pylist() for column in index.columns)):
                        rows.append((doc_id, start,
                                     reader.read(offset, length).astype("<u4").tobytes()))
                        size += 4 * count
                        if size > BATCH_BYTES:
                            yield _batch(rows, schema)
                            rows, size = [], 0
                    if rows:
                        yield _batch(rows, schema)

    return (files.select("location", "start")
            .repartition(files.sparkSession.sparkContext.defaultParallelism * 4)
            .mapInArrow(read, "doc_id long, start long, ids binary"))


def _batch(rows: list[tuple], schema: pa.Schema) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays(
        [pa.array(column, field.type) for column, field in zip(zip(*rows), schema)], schema=schema)


def stored_corpus(spark: SparkSession, root: str) -> DataFrame:
    """Write all of ``documents`` as token files and read each document's ids back.

    One row per document: where its ids start, how many there are, and their checksum.
    """
    written = write_token_files(table(spark, root, "documents"), new_run_dir(spark, "token-ids"))
    return read_token_files(written).select(
        "doc_id", "start", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.crc32("ids").alias("ids_crc32"))
