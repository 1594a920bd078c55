"""Tables declared by a configuration file."""

import pytest

from corpreg.plans import configured
from test_archives import _manifest, _zip

CONFIGURATION = """
csv_sep: '|'
csv_dec: '.'
csv_quote: "'"
csv_enc: latin1
export_format: {format}
dtypes:
  precos: {{codigo: string, valor: {kind}}}
  vazios: {{a: str}}
"""
# Made-up members: a quoted separator, numbers that aren't plain, a short and a long record.
GOOD = "'01|x'|1.5\n\n'02'|2\n'03'|1,5\n'04'|-1\n'é'|\n'06'\n".encode("latin-1")
LONG = b"'07'|1|2\n"


def configuration(spark, folder, **values):
    text = CONFIGURATION.format(**{"format": "csv", "kind": "float"} | values)
    spark.createDataFrame([(text,)], "value string").coalesce(1).write.text(folder)
    return folder


def test_declared_tables_are_written_and_counted(spark, tmp_dir):
    manifest = _manifest(spark, [("Precos1.zip", _zip([("a", GOOD)])),
                                 ("x/Precos2.zip", _zip([("a", GOOD)])),
                                 ("Precos3.zip", _zip([("a", LONG)])), ("precos4.zip", b"")])
    rows = configured.refresh_from_config(manifest, configuration(spark, f"{tmp_dir}/c"),
                                          f"{tmp_dir}/out").collect()
    assert [tuple(r) for r in sorted(rows)] == [
        ("precos", 1, "codigo", "string", 12, 12, None), ("precos", 2, "valor", "double", 12, 4, 7.0),
        ("vazios", 1, "a", "string", 0, 0, None)]
    written = spark.read.csv(f"{tmp_dir}/out/precos", sep="|", quote="'", header=True,
                             encoding="ISO-8859-1")
    assert written.columns == ["codigo", "valor"]
    assert {r.codigo for r in written.collect()} == {"01|x", "02", "03", "04", "é", "06"}


@pytest.mark.parametrize("wrong,message", [({"kind": "date"}, "unknown types"),
                                           ({"format": "feather"}, "unknown output format")])
def test_an_unknown_type_or_format_fails_before_any_work(spark, tmp_dir, wrong, message):
    path = configuration(spark, f"{tmp_dir}/c", **wrong)
    with pytest.raises(ValueError, match=message):
        configured.refresh_from_config(_manifest(spark, []), path, f"{tmp_dir}/out")
    with pytest.raises(Exception, match="PATH_NOT_FOUND"):
        spark.read.text(f"{tmp_dir}/out")
