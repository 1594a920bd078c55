"""Packing tokenized documents into training sequences of a fixed length.

Documents are tokenized where they lie and cut into windows: a document longer
than the window gives full windows and a rest. The rests are dealt at random
to bins of about ``PIECES_PER_BIN``, and each bin is packed on its own by best-fit
decreasing: the longest piece first, each into the open window with the least room
that still holds it. Only piece lengths are shuffled, never texts or ids.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from corpreg.llm.staging import staged, table, text_chunks
from corpreg.llm.vocabulary import byte_encoder, tokenizer_folder

WINDOW = 2048
SEPARATOR_ID = 1
# Enough pieces that a bin's last, half-empty windows don't count.
PIECES_PER_BIN = 50_000

_PIECE = ("doc_id long, start long, length long, ids_crc32 long, doc_tokens long, "
          "ids array<int>")


def cut_documents(docs: DataFrame, window: int = WINDOW, folder: str | None = None,
                  keep_ids: bool = False) -> DataFrame:
    """Tokenize ``doc_id``, ``text`` and cut each document into pieces of at most ``window``.

    Every document ends with ``SEPARATOR_ID``, so an empty or null text is one
    piece of one id. ``ids`` is null unless ``keep_ids``. Other columns are ignored.
    """
    folder = tokenizer_folder(folder)
    schema = pa.schema([("doc_id", pa.int64()), ("start", pa.int64()), ("length", pa.int64()),
                        ("ids_crc32", pa.int64()), ("doc_tokens", pa.int64()),
                        ("ids", pa.list_(pa.int32()))])

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = byte_encoder(folder)
        for batch in batches:
            doc_ids = batch["doc_id"].to_pylist()
            for first, texts in text_chunks(batch, "text"):
                rows = []
                for i, text in enumerate(texts, first):
                    ids = np.append(encoder.encode(text.decode()), np.uint32(SEPARATOR_ID))
                    for start in range(0, len(ids), window):
                        piece = ids[start:start + window].astype("<u4")
                        rows.append((doc_ids[i], start, len(piece), zlib.crc32(piece.tobytes()),
                                     len(ids), piece.astype(np.int32) if keep_ids else None))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(column, field.type) for column, field in zip(zip(*rows), schema)],
                    schema=schema)

    return docs.select("doc_id", "text").mapInArrow(cut, _PIECE)


class OpenWindows:
    """Windows by the room left in them: a segment tree over capacities."""

    def __init__(self, window: int):
        self.size = 1 << window.bit_length()
        self.tree = bytearray(2 * self.size)
        self.open: list[list[int]] = [[] for _ in range(window + 1)]

    def put(self, number: int, room: int) -> None:
        self.open[room].append(number)
        node = room + self.size
        while node and not self.tree[node]:
            self.tree[node] = 1
            node >>= 1

    def take(self, length: int) -> tuple[int, int] | None:
        """Remove the window with the least room of at least ``length``: its number and room."""
        node = length + self.size
        if not self.tree[node]:
            while node > 1 and (node & 1 or not self.tree[node + 1]):
                node >>= 1
            if node <= 1:
                return None
            node += 1
            while node < self.size:
                node = 2 * node if self.tree[2 * node] else 2 * node + 1
        room = node - self.size
        number = self.open[room].pop()
        if not self.open[room]:
            self.tree[node] = 0
            node >>= 1
            while node and not (self.tree[2 * node] or self.tree[2 * node + 1]):
                self.tree[node] = 0
                node >>= 1
        return number, room


def best_fit_decreasing(lengths: np.ndarray, window: int) -> tuple[np.ndarray, np.ndarray]:
    """The window number and the offset of each piece."""
    numbers, offsets = np.empty(len(lengths), np.int64), np.empty(len(lengths), np.int64)
    windows, used = OpenWindows(window), 0
    for i in np.argsort(-lengths, kind="stable").tolist():
        length = int(lengths[i])
        found = windows.take(length)
        if found is None:
            found, used = (used, window), used + 1
        number, room = found
        numbers[i], offsets[i] = number, window - room
        if room > length:
            windows.put(number, room - length)
    return numbers, offsets


def pack(pieces: DataFrame, window: int = WINDOW) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to pieces with a ``length`` of 1 to ``window``.

    Every piece lies in one sequence, without gaps from offset 0. An empty table gives none.
    """
    bins = 1 + pieces.count() // PIECES_PER_BIN
    out = pieces.withColumns({"sequence_id": F.lit(0).cast("long"),
                              "offset": F.lit(0).cast("long")})
    columns = out.columns

    def fill(key: tuple, group: pd.DataFrame) -> pd.DataFrame:
        numbers, offsets = best_fit_decreasing(group["length"].to_numpy(), window)
        return group.assign(sequence_id=numbers * bins + key[0], offset=offsets)[columns]

    dealt = F.pmod(F.xxhash64("doc_id", "start"), F.lit(bins))
    return pieces.groupBy(dealt.alias("bin")).applyInPandas(fill, out.schema)


def packed_documents(docs: DataFrame, folder: str | None = None) -> DataFrame:
    """Tokenize, cut and pack documents; one row per piece, without its ids."""
    return pack(staged(cut_documents(docs, folder=folder).drop("ids"), "pieces"))


def packed_corpus(spark: SparkSession, root: str) -> DataFrame:
    """All of ``documents`` in sequences of at most 2048 tokens."""
    return packed_documents(table(spark, root, "documents"))
