"""Hard negatives: rows of other labels that score close to an anchor's positives, but below.

Rows lie in Parquet files in the order of a Hilbert curve, within their label. Each row group is a
block, and a table of zone maps holds the least and greatest value of every dimension in it.
From these, interval arithmetic bounds the scores that an anchor can have in a block. An
anchor's task reads only blocks whose bounds reach into one of its windows: first of its own
label for the positives, then of the others for scores within a share of each positive's.
Blocks are read from the shared folder where they are needed; no vectors of candidates are shuffled.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.dataset as ds
import pyarrow.parquet as pq
from pyarrow import fs
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from corpreg.llm.staging import staged
from corpreg.session import new_run_dir

BLOCK_ROWS = 4096
# Anchors that a task searches for together.
ANCHORS_AT_ONCE = 128
# The curve runs through the dimensions that vary most, with so many steps in each: 56 bits.
CURVE_DIMENSIONS, CURVE_BITS = 8, 7
# Zone maps looked at together.
ZONES_AT_ONCE = 20_000


def hilbert_keys(points: np.ndarray, bits: int) -> np.ndarray:
    """Places on a Hilbert curve of rows of whole numbers below ``2**bits``.

    Level by level from the top, each coordinate's bit turns or swaps what lies below it
    (Skilling, 2004); the bits, as a Gray code read across the dimensions, give the place.
    """
    x = points.T.astype(np.int64).copy()
    for level in range(bits - 1, 0, -1):
        below = (1 << level) - 1
        for axis in x:
            turned = (axis >> level & 1).astype(bool)
            swap = np.where(turned, 0, (x[0] ^ axis) & below)
            x[0] ^= np.where(turned, below, swap)
            axis ^= swap
    x[1:] ^= np.bitwise_xor.accumulate(x, axis=0)[:-1]
    flip = np.zeros(x.shape[1], np.int64)
    for level in range(bits - 1, 0, -1):
        flip ^= np.where(x[-1] >> level & 1, (1 << level) - 1, 0)
    x ^= flip
    key = np.zeros(x.shape[1], np.int64)
    for level in range(bits - 1, -1, -1):
        for axis in x:
            key = key << 1 | (axis >> level & 1)
    return key


def dot(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Exact products of rows of whole numbers: by floating point where it is exact."""
    if not a.size or not b.size:
        return np.zeros((len(a), len(b)), np.int64)
    most = float(np.abs(a).max()) * float(np.abs(b).max()) * a.shape[1]
    if most < 1 << 53:
        return (a.astype(float) @ b.astype(float).T).astype(np.int64)
    return a @ b.T


def score_bounds(anchors: np.ndarray, lows: np.ndarray, highs: np.ndarray
                 ) -> tuple[np.ndarray, np.ndarray]:
    """The least and greatest score that each anchor can have in each block."""
    up, down = np.maximum(anchors, 0), np.minimum(anchors, 0)
    return dot(up, lows) + dot(down, highs), dot(up, highs) + dot(down, lows)


def whole_numbers(vectors: DataFrame, scale: int) -> DataFrame:
    """``vec_id``, ``label`` and ``v``: components times ``scale``, rounded down.

    Rows with a null id, label or vector, or a null or non-finite component, are left out.
    """
    x = F.col("embedding").cast("array<double>")
    finite = F.forall(x, lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < float("inf")))
    return (vectors.where(finite & F.col("vec_id").isNotNull() & F.col("label").isNotNull())
            .select("vec_id", F.col("label").cast("string"),
                    F.transform(x, lambda c: F.floor(c * scale)).alias("v")))


def _matrix(column: pa.Array, width: int) -> np.ndarray:
    """Rows of equal width; shorter ones end with zeros."""
    flat, sizes = column.flatten().to_numpy(), column.value_lengths().to_numpy()
    if len(flat) == len(column) * width:
        return flat.reshape(-1, width)
    out = np.zeros((len(column), width), np.int64)
    out[np.arange(width) < sizes[:, None]] = flat
    return out


def on_curve(rows: DataFrame) -> tuple[DataFrame, int]:
    """Add ``place``, a row's place on the curve; also return the number of dimensions."""
    spread = (rows.select(F.posexplode("v").alias("d", "x")).groupBy("d")
              .agg(F.min("x").alias("low"), F.max("x").alias("high"), F.var_pop("x").alias("var"))
              .toPandas())
    width = len(spread)
    chosen = spread.sort_values(["var", "d"], ascending=[False, True])[:CURVE_DIMENSIONS]
    axes, low = chosen["d"].to_numpy(), chosen["low"].to_numpy()
    span = np.maximum(chosen["high"].to_numpy() - low, 1)

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = (_matrix(batch["v"], width)[:, axes] - low) / span * ((1 << CURVE_BITS) - 1)
            keys = hilbert_keys(x, CURVE_BITS) if width else np.zeros(len(batch), np.int64)
            yield batch.append_column("place", pa.array(keys))

    return rows.mapInArrow(place, "vec_id long, label string, v array<long>, place long"), width


def write_blocks(placed: DataFrame, width: int, folder: str) -> DataFrame:
    """Write the rows as blocks in curve order and return a zone map for each.

    A zone map has ``location``, ``block``, ``label``, ``lows`` and ``highs``. A file's name is new
    in every attempt, and only blocks of finished tasks are listed.
    """
    schema = pa.schema([("vec_id", pa.int64()), ("v", pa.list_(pa.int64()))])
    zone = pa.schema([("location", pa.string()), ("block", pa.int32()), ("label", pa.string()),
                      ("lows", pa.list_(pa.int64())), ("highs", pa.list_(pa.int64()))])

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        target, out, zones = f"{folder}/{uuid.uuid4().hex}.parquet", None, []
        waiting: list[pa.RecordBatch] = []

        def flush() -> None:
            nonlocal out, waiting
            rows = pa.Table.from_batches(waiting).combine_chunks()
            if out is None:
                store, path = fs.FileSystem.from_uri(target)
                store.create_dir(path.rsplit("/", 1)[0], recursive=True)
                out = pq.ParquetWriter(store.open_output_stream(path, compression=None), schema)
            out.write_table(rows.select(["vec_id", "v"]).cast(schema), row_group_size=len(rows))
            values = _matrix(rows["v"].combine_chunks(), width)
            zones.append((target, len(zones), rows["label"][0].as_py(), values.min(axis=0),
                          values.max(axis=0)))
            waiting = []

        for batch in batches:
            labels = batch["label"].to_numpy(zero_copy_only=False)
            cuts = [0, *(np.flatnonzero(labels[1:] != labels[:-1]) + 1), len(labels)]
            for start, end in zip(cuts, cuts[1:]):
                if waiting and waiting[0]["label"][0].as_py() != labels[start]:
                    flush()
                while start < end:
                    part = batch.slice(start, min(end - start, BLOCK_ROWS - sum(map(len, waiting))))
                    waiting.append(part)
                    start += len(part)
                    if sum(map(len, waiting)) == BLOCK_ROWS:
                        flush()
        if waiting:
            flush()
        if out:
            out.close()
            yield pa.RecordBatch.from_arrays(
                [pa.array(column, field.type) for column, field in zip(zip(*zones), zone)],
                schema=zone)

    order = ["label", "place", "vec_id"]
    return staged(placed.repartitionByRange(*order).sortWithinPartitions(*order).mapInArrow(
        write, "location string, block int, label string, lows array<long>, highs array<long>"),
        "zones")


class Window:
    """The best rows found so far with a score from ``low`` to ``high``: ``size`` at most."""

    def __init__(self, size: int, low: int, high: int):
        self.size, self.floor, self.high = size, low, high
        self.scores, self.ids = np.empty(0, np.int64), np.empty(0, np.int64)

    def offer(self, scores: np.ndarray, ids: np.ndarray) -> None:
        near = np.flatnonzero((scores >= self.floor) & (scores <= self.high))
        if len(near):
            scores = np.append(self.scores, scores[near])
            ids = np.append(self.ids, ids[near])
            best = np.lexsort((ids, -scores))[:self.size]
            self.scores, self.ids = scores[best], ids[best]
            if len(best) == self.size:
                self.floor = int(self.scores[-1])


@lru_cache(maxsize=8)
def _file(location: str) -> pq.ParquetFile:
    store, path = fs.FileSystem.from_uri(location)
    return pq.ParquetFile(store.open_input_file(path))


def search(anchors: np.ndarray, windows: list[list[Window]], labels: np.ndarray, own: bool,
           ids: np.ndarray, zones: ds.Dataset) -> int:
    """Fill every anchor's windows from the blocks of its own label, or of the others.

    Blocks with the highest possible scores come first, so that later ones can be passed over.
    Returns the number of blocks read.
    """
    read, width = 0, anchors.shape[1]
    for zone in zones.to_batches(batch_size=ZONES_AT_ONCE):
        if not len(zone):
            continue
        least, most = score_bounds(anchors, _matrix(zone["lows"], width),
                                   _matrix(zone["highs"], width))
        fits = (zone["label"].to_numpy(zero_copy_only=False)[None, :] == labels[:, None]) == own
        for b in np.argsort(-np.where(fits, most, most.min()).max(axis=0), kind="stable"):
            needed = [i for i in np.flatnonzero(fits[:, b])
                      if any(most[i, b] >= w.floor and least[i, b] <= w.high for w in windows[i])]
            if not needed:
                continue
            rows = _file(zone["location"][b].as_py()).read_row_group(zone["block"][b].as_py())
            read += 1
            found = rows["vec_id"].to_numpy()
            scores = dot(anchors[needed], _matrix(rows["v"].combine_chunks(), width))
            for i, row in zip(needed, scores):
                other = found != ids[i]
                for window in windows[i]:
                    window.offer(row[other], found[other])
    return read


def mine_hard_negatives(vectors: DataFrame, anchors: Column, positives: int = 5,
                        negatives: int = 10, shares: tuple[int, int] = (30, 90),
                        scale: int = 256) -> DataFrame:
    """Hard negatives for each of the best ``positives`` of every row that ``anchors`` selects.

    ``vectors`` has ``vec_id``, ``embedding`` and ``label``; other columns are ignored. A score is
    the inner product of components times ``scale``, rounded down. Positives are the anchor's best
    other rows of its label. Negatives are the best rows of other labels whose scores are
    between the two ``shares``, in percent, of the positive's. Ties go to the smaller id.
    Returns ``anchor_id``, ``positive_id``, ``rank``, ``negative_id``, ``positive_score`` and
    ``negative_score``. Unusable rows take no part, shorter vectors end with zeros,
    and repeated rows count each. An empty table gives no rows.
    """
    rows = staged(whole_numbers(vectors, scale), "vectors")
    placed, width = on_curve(rows)
    spark = vectors.sparkSession
    zones = write_blocks(placed, width, new_run_dir(spark, "blocks")).inputFiles()
    low, high = shares
    schema = pa.schema([(name, pa.int64()) for name in
                        ("anchor_id", "positive_id", "rank", "negative_id", "positive_score",
                         "negative_score")])
    bottom, top = np.iinfo(np.int64).min, np.iinfo(np.int64).max

    def mine(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if not zones:
            return
        store, _ = fs.FileSystem.from_uri(zones[0])
        maps = ds.dataset([fs.FileSystem.from_uri(z)[1] for z in zones], filesystem=store)
        for whole in batches:
            for start in range(0, len(whole), ANCHORS_AT_ONCE):
                batch = whole.slice(start, ANCHORS_AT_ONCE)
                ids, points = batch["vec_id"].to_numpy(), _matrix(batch["v"], width)
                labels = batch["label"].to_numpy(zero_copy_only=False)
                best = [[Window(positives, bottom, top)] for _ in ids]
                search(points, best, labels, True, ids, maps)
                # A score times 100 must lie between the positive's score times either share.
                near = [[Window(negatives, -(-low * int(s) // 100), high * int(s) // 100)
                         for s in found.scores] for found, in best]
                search(points, near, labels, False, ids, maps)
                out = [(anchor, positive, rank, negative, score, other)
                       for anchor, (found,), each in zip(ids, best, near)
                       for positive, score, window in zip(found.ids, found.scores, each)
                       for rank, (negative, other) in enumerate(zip(window.ids, window.scores), 1)]
                if out:
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(column, pa.int64()) for column in zip(*out)], schema=schema)

    asked = placed.where(anchors)
    tasks = 1 + rows.where(anchors).count() // ANCHORS_AT_ONCE
    # Neighbours on the curve need the same blocks.
    return (asked.repartitionByRange(tasks, "label", "place", "vec_id")
            .select("vec_id", "label", "v")
            .mapInArrow(mine, "anchor_id long, positive_id long, rank long, negative_id long, "
                              "positive_score long, negative_score long")
            .withColumn("rank", F.col("rank").cast("int")))
