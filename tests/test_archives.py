"""Shard archives built in the test: routing, parsing, the ledger and the refresh job."""

import datetime as dt
import io
import os
import zipfile

import pytest
from pyspark.sql import functions as F

from corpreg.plans.ingest import refresh
from corpreg.sources import archives as arc
from corpreg.specs import EMPRESAS, ESTABELECIMENTOS, SOCIOS
from corpreg.sinks.files import check_format

# Made-up registry rows for the test, in the dump's dialect.
GOOD_EMPRESAS = (
    '"00000001";"JOÃO ""A;B""";"2062";"49";"1000,50";"01";""\n'
    '\n'
    '"00000002";"LINE\nBREAK";"2062";"49";"0,00";"05";\n'
    '"00000003";"C:\\";" p "\n'
).encode("latin-1")


def _zip(members):
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w", zipfile.ZIP_DEFLATED) as zf:
        for name, data in members:
            zf.writestr(name, data)
    return buf.getvalue()


def _manifest(spark, files):
    t = dt.datetime(2025, 7, 1)
    rows = [(p, t + dt.timedelta(minutes=i), len(c), bytearray(c))
            for i, (p, c) in enumerate(files)]
    return spark.createDataFrame(rows, "path string, modified timestamp, length long, "
                                       "content binary")


def _long_row():
    fields = ";".join(f'"{i}"' for i in range(31))
    return (fields + "\n").encode("latin-1")


@pytest.fixture(scope="module")
def manifest(spark):
    good = _zip([("K3241.K03200Y0.D50614.EMPRECSV", GOOD_EMPRESAS)])
    files = [
        ("2025-07/Empresas0.zip", good),
        ("2025-07/extra/Empresas6.zip", good),
        ("2025-07/Empresas1.zip", _zip([("a.csv", b'"1"\n'), ("b.csv", b'"2"\n')])),
        ("2025-07/Socios1.zip", _zip([])),
        ("2025-07/Socios2.zip", _zip([("s.csv", b'"1";"2"\n' * 500)])[:-30]),
        ("2025-07/Simples0.zip", b""),
        ("2025-07/Paises0.zip", b"not a zip at all"),
        ("2025-07/Estabelecimentos0.zip", _zip([("e.csv", b'"1";"2"\n' + _long_row())])),
        ("2025-07/Socios7.part.zip", _zip([("s.csv", b'"00000001";"2";"ANA"\n')])),
        ("2025-07/Naturezas.zip", _zip([("n.csv", b'"2062";"Sociedade"\n')])),
        ("2025-07/empresas9.zip", good),
        ("2025-07/Empresas7.ZIP", good),
        ("2025-07/Outros0.zip", good),
        ("2025-07/LEIAME0.txt", b"readme"),
    ]
    return _manifest(spark, files)


def test_discover_keeps_only_dot_zip(manifest):
    names = {r["name"] for r in arc.discover_archives(manifest).collect()}
    assert "Empresas7.ZIP" not in names and "LEIAME0.txt" not in names
    assert {"Socios7.part.zip", "Simples0.zip", "empresas9.zip", "Outros0.zip"} <= names


def test_route_by_title_cased_prefix(manifest):
    routes = {(r["path"].split("/")[-1], r["table"])
              for r in arc.route_archives(manifest).select("path", "table").collect()}
    assert ("Naturezas.zip", "natureza") in routes
    assert ("Socios7.part.zip", "socios") in routes
    assert not any(n in ("empresas9.zip", "Outros0.zip", "Empresas7.ZIP") for n, _ in routes)


def test_ledger_reasons(manifest):
    parsed = arc.parse_archives(arc.route_archives(manifest))
    ledger = {r["path"].split("/")[-1]: (r["status"], r["reason"], r["n_rows"])
              for r in arc.statuses(parsed).collect()}
    assert ledger["Empresas0.zip"] == ("ok", None, 3)
    assert ledger["Empresas6.zip"] == ("ok", None, 3)
    assert ledger["Empresas1.zip"] == ("failed", "members", None)
    assert ledger["Socios1.zip"] == ("failed", "members", None)
    assert ledger["Socios2.zip"] == ("failed", "unreadable", None)
    assert ledger["Simples0.zip"] == ("failed", "unreadable", None)
    assert ledger["Paises0.zip"] == ("failed", "unreadable", None)
    assert ledger["Estabelecimentos0.zip"] == ("failed", "long_row", None)
    assert ledger["Socios7.part.zip"] == ("ok", None, 1)


def test_fields_parsed_exactly(manifest):
    parsed = arc.parse_archives(arc.route_archives(manifest))
    rows = (arc.good_rows(parsed, EMPRESAS)
            .where(F.col("path") == "2025-07/Empresas0.zip").orderBy("record").collect())
    assert [r["record"] for r in rows] == [1, 2, 3]
    assert rows[0]["cnpj_basico"] == "00000001"
    assert rows[0]["razao_social"] == 'JOÃO "A;B"'
    assert rows[0]["ente_federativo_responsavel"] is None
    assert rows[1]["razao_social"] == "LINE\nBREAK"
    assert rows[2]["razao_social"] == "C:\\" and rows[2]["natureza_juridica"] == " p "
    assert rows[2]["capital_social"] is None


def test_no_row_of_a_bad_archive(manifest):
    parsed = arc.parse_archives(arc.route_archives(manifest))
    assert arc.good_rows(parsed, ESTABELECIMENTOS).count() == 0
    assert arc.good_rows(parsed, SOCIOS).count() == 1


def test_refresh_writes_good_tables_and_keeps_old(spark, manifest, tmp_dir):
    out = os.path.join(tmp_dir, "tables")
    old = spark.createDataFrame([("x",)], "cnpj_basico string")
    old.write.parquet(os.path.join(out, "estabelecimentos"))
    tally = {r["table"]: r for r in refresh(manifest, out).collect()}
    assert tally["empresas"]["n_archives"] == 3 and tally["empresas"]["n_good"] == 2
    assert tally["empresas"]["n_rows"] == 6 and tally["empresas"]["replaced"]
    assert not tally["estabelecimentos"]["replaced"]
    assert not tally["motivos"]["replaced"] and tally["motivos"]["n_archives"] == 0
    empresas = spark.read.parquet(os.path.join(out, "empresas"))
    assert empresas.columns == list(EMPRESAS.columns) and empresas.count() == 6
    # The table without a good archive keeps its earlier output.
    assert spark.read.parquet(os.path.join(out, "estabelecimentos")).count() == 1
    # A rerun gives the same tables.
    refresh(manifest, out).collect()
    assert spark.read.parquet(os.path.join(out, "empresas")).count() == 6


def test_unknown_format_rejected_before_work():
    with pytest.raises(ValueError):
        check_format("xlsx")


def test_parse_from_folder_locations(spark, tmp_dir):
    folder = os.path.join(tmp_dir, "shards")
    os.makedirs(os.path.join(folder, "2025-07", "extra"))
    good = _zip([("m.csv", GOOD_EMPRESAS)])
    for rel, data in [("2025-07/Empresas0.zip", good), ("2025-07/extra/Empresas6.zip", good),
                      ("2025-07/Socios0.zip", b"broken")]:
        with open(os.path.join(folder, rel), "wb") as f:
            f.write(data)
    listing = arc.list_archive_folder(spark, folder)
    assert sorted(r["path"] for r in listing.collect()) == [
        "2025-07/Empresas0.zip", "2025-07/Socios0.zip", "2025-07/extra/Empresas6.zip"]
    parsed = arc.parse_archives(arc.route_archives(listing))
    ledger = {r["path"]: (r["status"], r["n_rows"]) for r in arc.statuses(parsed).collect()}
    assert ledger == {"2025-07/Empresas0.zip": ("ok", 3), "2025-07/extra/Empresas6.zip": ("ok", 3),
                      "2025-07/Socios0.zip": ("failed", None)}
    assert arc.good_rows(parsed, EMPRESAS).count() == 6


def test_encrypted_member_is_unreadable():
    data = bytearray(_zip([("e.csv", b'"1"\n')]))
    data[data.index(b"PK\x01\x02") + 8] |= 1  # the directory's flag for encryption
    assert list(arc.parse_archive(bytes(data), 7)) == [
        (None, None, "failed", arc.UNREADABLE, None)]


def _compressed(method, data=GOOD_EMPRESAS * 50):
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w", method) as zf:
        zf.writestr("m.csv", data)
    return buf.getvalue()


def _damaged(method):
    """An archive with an intact directory whose member's data is overwritten in the middle."""
    data = bytearray(_compressed(method))
    middle = data.index(b"m.csv") + 60
    data[middle:middle + 40] = b"\x55" * 40
    return bytes(data)


def _unsupported_version():
    """An archive whose member needs version 9.9 of the format to be read."""
    data = bytearray(_compressed(zipfile.ZIP_STORED))
    entry = data.index(b"PK\x01\x02")
    data[entry + 6] = 99
    return bytes(data)


def test_every_kind_of_damage_is_isolated(spark):
    bad = {"bzip2": _damaged(zipfile.ZIP_BZIP2), "lzma": _damaged(zipfile.ZIP_LZMA),
           "deflate": _damaged(zipfile.ZIP_DEFLATED), "version": _unsupported_version(),
           "short": _compressed(zipfile.ZIP_DEFLATED)[:40]}
    files = [(f"2025-07/Empresas{i}.{name}.zip", data) for i, (name, data) in enumerate(bad.items())]
    files.append(("2025-07/Empresas9.zip", _compressed(zipfile.ZIP_LZMA)))
    ledger = arc.statuses(arc.parse_archives(arc.route_archives(_manifest(spark, files)))).collect()
    assert {r.path.split("/")[1]: r.reason for r in ledger} == {
        path.split("/")[1]: None if path.endswith("9.zip") else "unreadable" for path, _ in files}


class FailingStorage(io.BytesIO):
    """A file whose storage fails once so much of it was read."""

    def __init__(self, data, after):
        super().__init__(data)
        self.left = after

    def read(self, *size):
        self.left -= 1
        if self.left < 0:
            raise OSError("storage went away")
        return super().read(*size)


@pytest.mark.parametrize("method", [zipfile.ZIP_DEFLATED, zipfile.ZIP_BZIP2])
def test_a_storage_error_is_no_bad_archive(method):
    whole = _compressed(method)
    for after in range(5):
        with pytest.raises(OSError, match="storage went away"):
            list(arc.parse_archive(arc.StoredFile(FailingStorage(whole, after)), 7))
    assert list(arc.parse_archive(arc.StoredFile(io.BytesIO(whole)), 7))[-1][2:] == ("ok", None, 150)
    assert list(arc.parse_archive(arc.StoredFile(io.BytesIO(b"no zip")), 7)) == [
        (None, None, "failed", "unreadable", None)]
