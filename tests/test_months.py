"""Comparing monthly dumps, on archives built in the test and against SQL."""

import datetime as dt
import io
import zipfile

import pytest

from corpreg.plans import months
from corpreg.specs import EMPRESAS


def zipped(*rows):
    """A made-up shard of ``(root, name, size code)`` rows."""
    text = "".join(f'"{root}";"{name}";"2062";"49";"0,00";"{size}";""\n' for root, name, size in rows)
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        archive.writestr("companies.csv", text.encode("latin-1"))
    return buffer.getvalue()


A, B, C, D = ("1", "A", "01"), ("2", "B", "01"), ("3", "C", "01"), ("4", "D", "01")
FILES = [
    ("2025-01/Empresas0.zip", zipped(A, B)),
    ("2025-01/Empresas1.zip", zipped(C, C)),
    # A damaged shard: this month must not look as if its companies had left.
    ("2025-02/Empresas0.zip", zipped(A)),
    ("2025-02/Empresas1.zip", zipped(B)[:-30]),
    # B has a new name and size, C a second record, D is new; A is repeated only.
    ("2025-03/Empresas0.zip", zipped(("2", "BB", "05"), C, A)),
    ("2025-03/Empresas1.zip", zipped(A, ("3", "C", "03"), D)),
    ("2025-04/Empresas0.zip", zipped(A, ("3", "C", "03"), C)),
    ("2025-05/Empresas0.zip", zipped(A, B, ("3", "C", "03"), C)),
    ("2025-05-old/Empresas0.zip", zipped(D)),
    ("2025-05/Socios0.zip", b"damaged, but of another table"),
    ("2025-05/LEIAME.txt", b"not an archive"),
]


@pytest.fixture(scope="module")
def manifest(spark):
    day = dt.datetime(2025, 6, 1)
    return spark.createDataFrame([(path, day, len(data), bytearray(data)) for path, data in FILES],
                                 "path string, modified timestamp, length long, content binary")


def test_changes_between_complete_months(manifest):
    rows, found = months.complete_months(manifest, EMPRESAS)
    assert found == ["2025-01", "2025-03", "2025-04", "2025-05"]
    changes = {(r.period, r.cnpj_basico): (r.previous, r.change, r.fields)
               for r in months.changed_sets(rows, found, "cnpj_basico").collect()}
    assert changes == {
        ("2025-03", "2"): ("2025-01", "changed", ["razao_social", "porte_da_empresa"]),
        ("2025-03", "3"): ("2025-01", "changed", ["porte_da_empresa"]),
        ("2025-03", "4"): ("2025-01", "added", None),
        ("2025-04", "2"): ("2025-03", "removed", None),
        ("2025-04", "4"): ("2025-03", "removed", None),
        ("2025-05", "2"): ("2025-04", "added", None),
    }


def test_no_complete_month(manifest):
    rows, found = months.complete_months(manifest.where("path LIKE '2025-02%'"), EMPRESAS)
    assert found == [] and months.changed_sets(rows, found, "cnpj_basico").count() == 0
