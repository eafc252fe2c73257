"""Typed JSON reads and document validation."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from feedstar.functions import json as J


def _read(spark, text, fn, path):
    df = spark.createDataFrame([(text,)], "t string").select(fn(J.parse(F.col("t")), path).alias("v"))
    return df.collect()[0]["v"]


def test_long_reads_are_type_exact(spark):
    assert _read(spark, '{"id": 3000000000}', J.get_long, "$.id") == 3000000000
    assert _read(spark, '{"id": 1.0}', J.get_long, "$.id") == 1
    assert _read(spark, '{"id": 1.5}', J.get_long, "$.id") is None
    assert _read(spark, '{"id": "12"}', J.get_long, "$.id") is None
    assert _read(spark, '{"id": null}', J.get_long, "$.id") is None
    assert _read(spark, '{"ID": 5}', J.get_long, "$.id") is None


def test_string_and_double_reads(spark):
    assert _read(spark, '{"t": "  A "}', J.get_string, "$.t") == "  A "
    assert _read(spark, '{"t": ""}', J.get_string, "$.t") == ""
    assert _read(spark, '{"t": 5}', J.get_string, "$.t") is None
    assert _read(spark, '{"p": 2}', J.get_double, "$.p") == 2.0
    assert _read(spark, '{"p": "2"}', J.get_double, "$.p") is None
    # Made-up non-Latin title, escaped in the document.
    assert _read(spark, '{"t": "\\u65e5\\u672c"}', J.get_string, "$.t") == "日本"


def test_date_reads(spark):
    assert _read(spark, '{"d": "2023-02-28"}', J.get_date, "$.d") == dt.date(2023, 2, 28)
    for bad in ('""', '"2025"', '"2023-02-30"', '"2023-2-3"', "20230101", "null"):
        assert _read(spark, '{"d": %s}' % bad, J.get_date, "$.d") is None


def test_long_array_reads(spark):
    assert _read(spark, '{"g": [1, 1, 2]}', J.get_long_array, "$.g") == [1, 1, 2]
    assert _read(spark, '{"g": []}', J.get_long_array, "$.g") == []
    assert _read(spark, '{"g": [1, null]}', J.get_long_array, "$.g") == [1, None]
    assert _read(spark, '{"g": null}', J.get_long_array, "$.g") is None
    assert _read(spark, '{"g": {"a": 1}}', J.get_long_array, "$.g") is None
    assert _read(spark, '{}', J.get_long_array, "$.g") is None


def test_document_problems(spark):
    cases = {
        "": "empty", "  \n": "empty", '{"a":': "invalid", '{"a":1}{"b":2}': "multiple",
        '{"a":1} xyz': "multiple", '[1,2] [3]': "multiple", '"x"]': "multiple", "null x": "multiple",
        '{"a":1,"a":2} {': "multiple",
        '{"a":1}': None, "[1, 2]": None, ' {"a": 1, "a": 2} ': None, "null": None, "12": None,
    }
    df = spark.createDataFrame([(k,) for k in cases], "t string")
    got = {r["t"]: r["p"] for r in df.select("t", J.document_problem(F.col("t")).alias("p")).collect()}
    assert got == cases


def test_root_kind_and_items(spark):
    rows = [('[{"a":1},{"a":2},3]', "array", 3), ('{"a":1,"a":2}', "object", 2), ('"s"', "string", None),
            ("true", "boolean", None), ("null", "null", None), ("1.5", "number", None), ("{", None, None)]
    df = spark.createDataFrame([(r[0],) for r in rows], "t string")
    got = {r["t"]: (r["k"], r["n"]) for r in
           df.select("t", J.root_kind(F.col("t")).alias("k"), J.root_items(F.col("t")).alias("n")).collect()}
    assert got == {r[0]: (r[1], r[2]) for r in rows}
