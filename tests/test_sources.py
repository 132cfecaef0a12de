"""Readers and writers: raw JSON lines, tab-separated text, staging."""

from __future__ import annotations

import collections
import os

from pyspark.sql import functions as F

from graphloom.sinks.files import stage, write_tsv
from graphloom.sources import json_lines
from graphloom.sources.tsv import parse_tsv_lines, read_tsv
from tests import json_reference as ref
from tests.conftest import norm

# Lines made up for the test: a byte-order mark, trailing text, repeated members, drifted
# types and malformed shapes.
TRICKY = [
    '﻿  {"bill_id": "hr1-1", "congress": 113, "subjects": ["a", null], "number": 12}  ',
    '{"bill_id": "hr2-1"} junk',
    '{"bill_id": "hr3-1", "bill_id": "hr3-2"}',
    '[{"bill_id": "hr4-1"}]',
    'null',
    '',
    '   ',
    '{"bill_id": ""}',
    '{"bill_id": 5}',
    '{"bill_id": "hr5-1", "congress": true}',
    '{"bill_id": "hr6-1", "sponsor": "x"}',
    '{"bill_id": "hr7-1", "subjects": {"0": "a"}}',
    '{"bill_id": "hr8-1", "cosponsors": {"name": "A", "state": "B"}}',
    '{"bill_id": "hr9-1", "cosponsors": [{"name": "A", "state": "B"}, null, "x"]}',
    '{"bill_id": "hr10-1", "official_title": "caf\\u00e9 \\"quoted\\"", "extra": {"deep": [1, 2]}}',
    '{"bill_id": "hr11-1", "summary": {"text": ["no"], "as": 1, "date": null}}',
    '{"bill_id": "hr12-1"',
    '{"bill_id": "hr13-1"},',
    '{"bill_id": "hr14-1", "subjects": [7, true, {"x": 1}], "status": 1.5}',
    '{"bill_id":"hr15-1","congress":1.50,"number":1e3 ,"status":-0,"status_at":1.0,"bill_type":' + "1234567890" * 5 + "}",
    r'{"bill_id": "hr16-1", "official_title": "a: 12, \"b\": 3, \\", "number": -12.5E+07, "sponsor": {"thomas_id": 0012}}',
    r'{"bill_id": "hr17-1", "official_title": "a: 12, \"b\": 3, \\", "number": -12.5E+07, "sponsor": {"thomas_id": 12}}',
    '{"bill_id": 18}', '{"bill_id": "hr19-1", 7: 8}', '{"bill_id": "hr20-1", "number": 7 8}', '{"bill_id": "hr21-1", "number": 1.}',
    '{"bill_id": "hr22-1", "subjects": ["1, 2", 3]}', '{"bill_id": "hr23-1", "official_title": "' + "\\u00e9 12, " * 20000 + '", "number": 1.10}',
]


def _lines(spark, texts):
    return spark.createDataFrame([(i, "f.json", t) for i, t in enumerate(texts)],
                                 "line_id bigint, source_file string, line string")


def _compare(spark, lines_df):
    raw = {r["line_id"]: r["line"] for r in lines_df.collect()}
    verdicts = {r["line_id"]: r["reason"] for r in json_lines.validate(lines_df).collect()}
    assert verdicts == {k: ref.verdict(v) for k, v in raw.items()}
    typed = {r[0]: norm(tuple(r[1:])) for r in json_lines.scan_typed(lines_df).collect()}
    expected = {}
    for k, v in raw.items():
        ok, value = ref.parse(v)
        if ok and isinstance(value, dict):
            expected[k] = norm(ref.typed(value))
    assert typed == expected
    schemaless = {r["line_id"]: r["bill_id"] for r in json_lines.scan_schemaless(lines_df).collect()}
    assert set(schemaless) == set(expected)


def test_tricky_lines_match_plain_python(spark):
    _compare(spark, _lines(spark, TRICKY))


def test_feed_lines_match_plain_python(spark, data_root):
    for folder in ("odd", "sf0.01"):
        _compare(spark, spark.read.parquet(os.path.join(data_root, folder, "bill_json_lines.parquet")))


def test_ingest_splits_accepted_and_quarantined(spark):
    accepted, quarantine = json_lines.ingest(_lines(spark, TRICKY))
    ok = {r["line_id"] for r in accepted.collect()}
    bad = {r["line_id"]: r["reason"] for r in quarantine.collect()}
    assert ok.isdisjoint(bad) and len(ok) + len(bad) == len(TRICKY)
    assert bad[1] == "not_json" and bad[3] == "not_object" and bad[5] == "empty" and bad[9] == "bad_shape"
    first = accepted.where(F.col("line_id") == 0).first()
    assert first["congress"] == "113" and first["subjects"] == ["a", None] and first["number"] == "12"


def test_tsv_scan_by_position(spark):
    # Dictionary lines made up for the test.
    lines = ["k\t1\tbill", "k2\t\tsubject", "k3\t99999999999999999999\tbill", "k4\t-5\tbill\textra",
             "k5\t7", "", "\t3\tcongress", " sp \t4\tsponsor\r", "k6\t1e3\tbill", "k7\t+4\tbill"]
    df = spark.createDataFrame([(i, t) for i, t in enumerate(lines)], "line_id bigint, line string")
    got = {r["line_id"]: (r["key_value"], r["node_id"], r["node_type"]) for r in parse_tsv_lines(df).collect()}
    assert got == {0: ("k", 1, "bill"), 1: ("k2", None, "subject"), 2: ("k3", None, "bill"),
                   3: ("k4", -5, "bill"), 4: ("k5", 7, None), 6: (None, 3, "congress"),
                   7: (" sp ", 4, "sponsor\r"), 8: ("k6", None, "bill"), 9: ("k7", None, "bill")}


def test_tsv_round_trip_keeps_values(spark, tmp_path):
    # Keys made up for the test, holding the characters a tab-separated file must protect.
    keys = ["plain", " lead", "trail ", "tab\there", "new\nline", 'quote"d', '"', "é ü 漢", "", None, "cr\r"]
    df = spark.createDataFrame([(k, i, "subject") for i, k in enumerate(keys)],
                               "key_value string, node_id bigint, node_type string")
    path = str(tmp_path / "dict")
    write_tsv(df, path)
    write_tsv(df, path)
    back = read_tsv(spark, path, "key_value string, node_id bigint, node_type string")
    expected = collections.Counter((None if k == "" else k, i, "subject") for i, k in enumerate(keys))
    assert collections.Counter(tuple(r) for r in back.collect()) == expected


def test_stage_round_trip(spark, tmp_path):
    df = spark.createDataFrame([("b", "x\ty"), ("b", None), ("b", None)], "bill_id string, key_value string")
    back = stage(df, str(tmp_path / "stage"))
    assert collections.Counter(tuple(r) for r in back.collect()) == collections.Counter(tuple(r) for r in df.collect())


def test_json_files_typed_and_schemaless(spark, tmp_path):
    from graphloom.sources.bills import read_bills, read_bills_schemaless
    # Records made up for the test, one with an undeclared member and a drifted type.
    path = tmp_path / "bills.jsonl"
    path.write_text('{"bill_id": "hr1-1", "congress": "110", "subjects": ["a"], "extra": 1}\n'
                    '{"bill_id": 7, "congress": 111}\n', encoding="utf-8")
    typed = {r["congress"]: r for r in read_bills(spark, str(path)).collect()}
    assert typed["110"]["bill_id"] == "hr1-1" and typed["110"]["subjects"] == ["a"]
    loose = read_bills_schemaless(spark, str(path))
    assert loose.columns == ["bill_id", "object"]
    got = sorted((r["bill_id"] or "", str(r["object"])) for r in loose.collect())
    assert got[0][0] == "" and got[1][0] == "hr1-1" and '"extra":1' in got[1][1]
