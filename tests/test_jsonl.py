"""JSON Lines: documents come back unchanged, bad lines are set aside with their file."""

import json
from collections import Counter

from pyspark.sql import functions as F

from corpreg.operators.documents import DOCUMENT_SCHEMA
from corpreg.plans import documents
from corpreg.sources.jsonl import scan_jsonl

SCHEMA = "_id string, n decimal(19,2), flag boolean, parts array<struct<x: string>>"


def test_bad_lines_are_set_aside(spark, tmp_dir):
    # Made-up lines, some of them broken on purpose.
    good = ['{"_id": "1", "n": 1000.50, "flag": true, "parts": [{"x": "a\\nb \\"q\\" \\\\"}]}',
            '{"_id": "2", "parts": [], "unknown": {"y": 1}}', ' {"_id":null}\t', "{}"]
    bad = {'{"_id": "3", "n": 1': "not_json", '{"_id": "4"} {"_id": "5"}': "not_json",
           '[{"_id": "6"}]': "not_json", "text": "not_json", '"7"': "not_json",
           '{"_id": "8", "n": "many"}': "type", '{"_id": "9", "flag": "S"}': "type",
           '{"_id": "10", "parts": [{"x": "1"}, 2]}': "type"}
    with open(f"{tmp_dir}/a.jsonl", "w") as a, open(f"{tmp_dir}/b c%20.jsonl", "w") as b:
        a.write("\n".join([*good[:2], "", *bad]) + "\n")
        b.write("\r\n".join([*good[2:], "  ", "broken"]))
    schema = spark.createDataFrame([], SCHEMA).schema
    found = scan_jsonl(spark, tmp_dir, schema)
    assert found.documents.schema == schema
    rows = {r["_id"] or i: r for i, r in enumerate(found.documents.collect())}
    assert len(rows) == 4 and str(rows["1"].n) == "1000.50" and rows["1"].flag is True
    assert rows["1"].parts[0].x == 'a\nb "q" \\' and rows["2"].parts == []
    rejects = {r.line: (r.file.rsplit("/", 1)[1][0], r.reason) for r in found.rejects.collect()}
    assert rejects == {line: ("a", reason) for line, reason in bad.items()} | {
        "broken": ("b", "not_json")}


def test_documents_survive_a_round_trip(spark, sf0001):
    want = documents.build_documents(spark, sf0001)
    back = documents.scan_jsonl(spark, sf0001)
    assert back.schema == DOCUMENT_SCHEMA
    assert Counter(back.select(F.to_json(F.struct("*"))).collect()) == Counter(
        want.select(F.to_json(F.struct("*"))).collect())


def test_lines_hold_one_whole_document_each(spark, sf0001, tmp_dir):
    want = {r["_id"]: r for r in documents.build_documents(spark, sf0001).collect()}
    documents.write_jsonl(spark, sf0001, f"{tmp_dir}/out")
    rows = documents.write_jsonl(spark, sf0001, f"{tmp_dir}/out").collect()
    assert len(rows) == len(want)
    for row in rows:
        parsed, document = json.loads(row.line, parse_float=str), want[row["_id"]]
        assert parsed["_id"] == document["_id"] and parsed["razao_social"] == document.razao_social
        assert parsed["capital_social"] == (None if document.capital_social is None
                                            else str(document.capital_social))
        assert len(parsed["estabelecimentos"]) == len(document.estabelecimentos)
        assert [p["nome"] for p in parsed["socios"]] == [p.nome for p in document.socios]
