"""JSON checks take one value and nothing after it. All texts are made up for the test."""

from __future__ import annotations

from dyadspark.functions import ids, jsontext
from dyadspark.sinks.files import local_path

import pytest


def test_one_json_value_only(spark):
    cases = {'{"a":1}': True, '{"a":1} junk': False, '{"a":1}{"b":2}': False, '1,2': False, '1,"~"': False, '1,"~"] junk': False, '1,"~",null': False, '"~"': True,
             '[1, 2]': True, '{"a":1,"a":2}': True, "null": True, "": False, "{": False, None: False, ' {"a": 1}\n': True}
    df = spark.createDataFrame([(k, v) for k, v in cases.items()], "t string, e boolean")
    assert df.where(jsontext.is_json("t") != df.e).collect() == []


def test_whole_keys_do_not_end_in_a_line_break(spark):
    df = spark.createDataFrame([("V00_S0001",), ("V00_S0001\n",)], "k string")
    assert [r[0] for r in df.select(ids.key_kind("k")).collect()] == ["session", None]


def test_file_uris_and_other_schemes():
    assert local_path("file:/a/b") == local_path("file:///a/b") == local_path("/a/b") == "/a/b"
    with pytest.raises(ValueError):
        local_path("hdfs://host/a")
