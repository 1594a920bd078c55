"""Converting legacy ARC archives to WARC, storing each repeated payload once.

An ARC file declares its version in its first record; later records have a header line
whose fields depend on that version, and a block of the declared length. Each becomes
a WARC record with a synthesised id, timestamp, type and digests. Archives are
opened where they lie, by a task of their own: only digests are shuffled.
"""

from __future__ import annotations

import gzip
import hashlib
import uuid
import zlib
from collections.abc import Iterator
from datetime import datetime
from typing import BinaryIO

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from corpreg.llm.staging import staged
from corpreg.session import new_run_dir

# Header fields by format version; the last is always the block's length.
ARC_FIELDS = {
    b"1": ["url", "ip", "date", "type", "length"],
    b"2": ["url", "ip", "date", "type", "status", "checksum", "location", "offset", "filename",
           "length"],
}
# HTTP header that carries a capture's number, and the field a revisit names another's in.
NUMBER_HEADER = "X-Capture-Number"
REFERS_TO = "WARC-Refers-To-Capture-Number"
# Smaller payloads are always stored: a reference to another record saves nothing.
LEAST_REVISITED = 1000
_END = b"\r\n\r\n"
_REVISIT = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def _read(stream: BinaryIO, length: int) -> bytes:
    block = stream.read(length)
    if len(block) < length:
        raise ValueError(f"a block of {length} bytes ends after {len(block)}")
    return block


def read_arc(stream: BinaryIO) -> Iterator[tuple[dict[str, str], bytes]]:
    """Header fields and block of each capture; a damaged archive is an error."""
    intro = stream.readline()
    if not intro.startswith(b"filedesc:"):
        raise ValueError("not an ARC file: it doesn't begin with its description")
    version = _read(stream, int(intro.split()[-1])).split(b" ", 1)[0]
    if version not in ARC_FIELDS:
        raise ValueError(f"unknown ARC version {version[:20]!r}")
    fields = ARC_FIELDS[version]
    while line := stream.readline():
        if values := line.strip().decode().rsplit(" ", len(fields) - 1):
            if values == [""]:
                continue
            if len(values) < len(fields):
                raise ValueError(f"a header line has {len(values)} of {len(fields)} fields")
            header = dict(zip(fields, values))
            yield header, _read(stream, int(header["length"]))


def http_headers(head: bytes) -> dict[str, str]:
    lines = head.decode("latin-1").split("\r\n")[1:]
    return {name.lower(): value.strip() for name, _, value in (x.partition(":") for x in lines)}


def warc_record(headers: dict[str, str], block: bytes) -> bytes:
    """One record, compressed on its own so that readers can start at it."""
    lines = ["WARC/1.1", *(f"{name}: {value}" for name, value in headers.items()),
             f"Content-Length: {len(block)}"]
    packer = zlib.compressobj(1, zlib.DEFLATED, 31)
    return packer.compress("\r\n".join(lines).encode() + _END + block + _END) + packer.flush()


def read_warc(stream: BinaryIO) -> Iterator[tuple[dict[str, str], bytes]]:
    """Headers, with names in lower case, and block of each record."""
    while line := stream.readline():
        if not line.startswith(b"WARC/"):
            raise ValueError("not a WARC record")
        headers = {}
        while (line := stream.readline()).strip():
            name, _, value = line.decode().partition(":")
            headers[name.lower()] = value.strip()
        yield headers, _read(stream, int(headers["content-length"]))
        _read(stream, len(_END))


def _open(location: str) -> gzip.GzipFile:
    store, path = fs.FileSystem.from_uri(location)
    return gzip.GzipFile(fileobj=store.open_input_file(path))


def _spread(archives: DataFrame) -> DataFrame:
    """One archive or a few to a task; rows hold only locations."""
    return archives.repartition(max(archives.sparkSession.sparkContext.defaultParallelism,
                                    int(archives.sparkSession.conf.get(
                                        "spark.sql.shuffle.partitions"))))


def arc_payloads(archives: DataFrame) -> DataFrame:
    """``location``, ``number``, ``digest`` and ``bytes`` of every capture's payload."""
    schema = pa.schema([("location", pa.string()), ("number", pa.int64()),
                        ("digest", pa.string()), ("bytes", pa.int64())])

    def scan(batches):
        for batch in batches:
            for location in batch["location"].to_pylist():
                rows = []
                with _open(location) as stream:
                    for _, block in read_arc(stream):
                        head, _, payload = block.partition(_END)
                        rows.append((location, int(http_headers(head)[NUMBER_HEADER.lower()]),
                                     hashlib.sha1(payload).hexdigest(), len(payload)))
                yield pa.RecordBatch.from_arrays(
                    [pa.array([r[i] for r in rows], f.type) for i, f in enumerate(schema)],
                    schema=schema)

    return _spread(archives.select("location").dropna()).mapInArrow(
        scan, "location string, number long, digest string, bytes long")


def _converted(header: dict[str, str], block: bytes, refers_to: int | None) -> bytes:
    head, _, payload = block.partition(_END)
    digest = hashlib.sha1(payload).hexdigest()
    name = uuid.uuid5(uuid.NAMESPACE_URL, f"{header['url']} {header['date']} "
                                          f"{hashlib.sha1(block).hexdigest()}")
    date = datetime.strptime(header["date"], "%Y%m%d%H%M%S").strftime("%Y-%m-%dT%H:%M:%SZ")
    stored = block if refers_to is None else head + _END
    headers = {"WARC-Type": "response" if refers_to is None else "revisit",
               "WARC-Record-ID": f"<urn:uuid:{name}>", "WARC-Date": date,
               "WARC-Target-URI": header["url"], "WARC-IP-Address": header["ip"],
               "WARC-Payload-Digest": f"sha1:{digest}",
               "WARC-Block-Digest": f"sha1:{hashlib.sha1(stored).hexdigest()}",
               "Content-Type": "application/http; msgtype=response"}
    if refers_to is not None:
        headers |= {"WARC-Profile": _REVISIT, REFERS_TO: str(refers_to)}
    return warc_record(headers, stored)


def convert(archives: DataFrame, folder: str, least: int = LEAST_REVISITED) -> DataFrame:
    """Write a WARC file for each ARC file at ``location``; return their ``location``.

    Captures are HTTP responses with a ``NUMBER_HEADER``. Of those with equal payloads of
    at least ``least`` bytes, the one with the greatest number is stored whole and the others
    are revisits that name it. Null locations are left out. A file's name is new in
    every attempt, and only files of finished tasks are listed.
    """
    found = staged(arc_payloads(archives), "payloads")
    latest = (found.where(F.col("bytes") >= least).groupBy("digest")
              .agg(F.max("number").alias("refers_to"), F.count(F.lit(1)).alias("n"))
              .where("n > 1").drop("n"))
    again = (found.join(latest, "digest").where("number < refers_to")
             .groupBy("location").agg(F.collect_list(F.struct("number", "refers_to"))
                                      .alias("revisits")))
    jobs = archives.select("location").dropna().join(again, "location", "left")

    def write(batches):
        for batch in batches:
            for row in batch.to_pylist():
                revisits = {r["number"]: r["refers_to"] for r in row["revisits"] or []}
                name = row["location"].rsplit("/", 1)[-1].removesuffix(".arc.gz")
                target = f"{folder}/{name}-{uuid.uuid4().hex[:12]}.warc.gz"
                store, path = fs.FileSystem.from_uri(target)
                store.create_dir(path.rsplit("/", 1)[0], recursive=True)
                with _open(row["location"]) as stream, \
                        store.open_output_stream(path, compression=None) as out:
                    for header, block in read_arc(stream):
                        number = int(http_headers(block.partition(_END)[0])[NUMBER_HEADER.lower()])
                        out.write(_converted(header, block, revisits.get(number)))
                yield pa.RecordBatch.from_pydict({"location": [target]})

    return staged(_spread(jobs).mapInArrow(write, "location string"), "warc-files")


def read_captures(archives: DataFrame) -> DataFrame:
    """Every record of WARC files at ``location``: number, payload size and digest, and type.

    The payload of a stored response must match its digest. A revisit has the size that its
    HTTP headers declare, and ``refers_to``.
    """
    schema = pa.schema([("number", pa.int64()), ("payload_bytes", pa.int64()),
                        ("payload_digest", pa.string()), ("record_type", pa.string()),
                        ("refers_to", pa.int64())])

    def read(batches):
        for batch in batches:
            for location in batch["location"].to_pylist():
                rows = []
                with _open(location) as stream:
                    for headers, block in read_warc(stream):
                        head, _, payload = block.partition(_END)
                        http = http_headers(head)
                        digest = headers["warc-payload-digest"].removeprefix("sha1:")
                        other, size = headers.get(REFERS_TO.lower()), len(payload)
                        if other is not None:
                            other, size = int(other), int(http["content-length"])
                        elif hashlib.sha1(payload).hexdigest() != digest:
                            raise ValueError(f"a payload of {location} differs from its digest")
                        rows.append((int(http[NUMBER_HEADER.lower()]), size, digest,
                                     headers["warc-type"], other))
                yield pa.RecordBatch.from_arrays(
                    [pa.array([r[i] for r in rows], f.type) for i, f in enumerate(schema)],
                    schema=schema)

    return _spread(archives).mapInArrow(
        read, "number long, payload_bytes long, payload_digest string, record_type string, "
              "refers_to long")


def archived_captures(archives: DataFrame) -> DataFrame:
    """Convert ARC files to WARC files in the shared work folder, and read these back."""
    return read_captures(convert(archives, new_run_dir(archives.sparkSession, "warc")))
