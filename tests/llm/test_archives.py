import gzip
import io

import pytest

from corpreg.llm import archives

V1 = b"1 0 Example\nURL IP-address Archive-date Content-type Archive-length"
V2 = (b"2 0 Example\nURL IP-address Archive-date Content-type Result-code Checksum Location Offset "
      b"Filename Archive-length")


def arc(version, captures):
    """A made-up archive of ``(number, payload)``."""
    out = b"filedesc://x 0.0.0.0 20080101000000 text/plain %d\n%s\n\n" % (len(version), version)
    for number, payload in captures:
        block = (b"HTTP/1.1 200 OK\r\nContent-Length: %d\r\nX-Capture-Number: %d\r\n\r\n"
                 % (len(payload), number)) + payload
        middle = b"200 - - 0 x.arc " if version is V2 else b""
        out += b"http://example.com/%d 192.0.2.1 20080203040506 text/html %s%d\n%s\n" % (
            number, middle, len(block), block)
    return out


def test_repeats_become_revisits_of_the_latest(spark, tmp_dir):
    long, short = b"line\r\n\r\nWARC/1.1\r\n" * 99, b"short"
    files = [arc(V1, [(1, long), (2, short), (3, b"")]), arc(V2, [(4, long), (5, short)]),
             arc(V2, [(6, long[:-1] + b"x")]), arc(V1, [])]
    rows = []
    for i, data in enumerate(files):
        with gzip.open(f"{tmp_dir}/{i}.arc.gz", "wb") as file:
            file.write(data)
        rows.append((f"file://{tmp_dir}/{i}.arc.gz",))
    found = archives.archived_captures(spark.createDataFrame(rows + [(None,)], "location string"))
    got = {r.number: (r.payload_bytes, r.record_type, r.refers_to) for r in found.collect()}
    n = len(long)
    assert got == {1: (n, "revisit", 4), 2: (5, "response", None), 3: (0, "response", None),
                   4: (n, "response", None), 5: (5, "response", None), 6: (n, "response", None)}


def test_fields_follow_the_version():
    for version in (V1, V2):
        (header, block), = archives.read_arc(io.BytesIO(arc(version, [(8, b"x")])))
        assert header["url"] == "http://example.com/8" and block.endswith(b"\r\n\r\nx")
        assert header["date"] == "20080203040506" and int(header["length"]) == len(block)


@pytest.mark.parametrize("damage", [lambda d: d[:-5], lambda d: b"x" + d,
                                    lambda d: d.replace(b"1 0 Example", b"7 0 Example")])
def test_damage_is_an_error(damage):
    with pytest.raises(ValueError):
        list(archives.read_arc(io.BytesIO(damage(arc(V1, [(1, b"payload")])))))
