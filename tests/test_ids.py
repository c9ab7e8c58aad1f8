"""Id grammars, key parsing and formatting on hand-made rows, including malformed ids."""

from __future__ import annotations

from pyspark.sql import functions as F

from dyadspark.functions import ids
from dyadspark.operators import catalog, keys

CATALOG = "file_id string, label string, split string, batch_idx int, archive_idx int, row_ord long"


def _catalog(spark, file_ids):
    return spark.createDataFrame(
        [(f, "improvised", "dev", 0, 1, i) for i, f in enumerate(file_ids)], CATALOG)


def test_three_grammars_on_a_letter_suffix(spark):
    df = _catalog(spark, ["V00_S0809_I00000582_P0844A"])
    rows = {r.grammar: r for r in catalog.parse_file_ids(df).collect()}
    assert rows["digits"].participant == "0844"
    assert rows["word"].participant == "0844A"
    assert rows["search"].participant == "P0844"
    assert rows["digits"].session == "0809"


def test_bad_ids_give_nulls(spark):
    bad = ["", "free text", "V00_S0809_I00000582", "Vx_S0809_I1_P1", "xV00_S1_I1_P1", "v00_s1_i1_p1"]
    df = _catalog(spark, bad)
    out = catalog.parse_file_ids(df).where("grammar = 'digits'").collect()
    assert all(r.vendor is None and r.participant is None for r in out)
    search = {r.row_ord: r for r in catalog.parse_file_ids(df).where("grammar = 'search'").collect()}
    assert search[4].participant == "P1"


def test_unparsed_reasons(spark):
    df = _catalog(spark, ["V00_S1_I1_P1", "V00_S1_I1_P1 ", "V00_S1_I1_P1A", "junk", None])
    out = {r.row_ord: (r.reason, r.prefix_ok) for r in catalog.unparsed_file_ids(df).collect()}
    assert 0 not in out
    assert out[1] == ("trailing_text", True)
    assert out[2] == ("trailing_text", True)
    assert out[3] == ("no_match", False)
    assert out[4] == ("no_match", False)


def test_format_keys_keeps_leading_zeros(spark):
    df = _catalog(spark, ["V00_S0809_I00000582_P0947", "V00_S0809_I00000582_P0947X"])
    out = {r.row_ord: r for r in catalog.format_keys(df).collect()}
    assert out[0].file_key == "V00_S0809_I00000582_P0947" and out[0].same_as_id
    assert out[0].session_key == "V00_S0809"
    assert not out[1].same_as_id


def test_partial_keys(spark):
    df = spark.createDataFrame(
        [(0, "V00_S0809"), (1, "V00_S0809_I00000582"), (2, "S0809"), (3, " v00_s0001"), (4, ""),
         (5, "V00_S08")], "pos int, key string")
    out = {r.pos: r for r in keys.parse_partial_keys(df).collect()}
    assert (out[0].kind, out[0].vendor, out[0].session, out[0].interaction) == ("session", "00", "0809", None)
    assert (out[1].kind, out[1].interaction) == ("interaction", "00000582")
    assert all(out[i].kind is None and out[i].vendor is None for i in (2, 3, 4))
    assert out[5].kind == "session"


def test_padding_never_truncates(spark):
    df = spark.createDataFrame([("7", "12"), ("123", "12345")], "v string, s string")
    out = df.select(ids.pad_text("v", 2).alias("v"), ids.pad_text("s", 4).alias("s")).collect()
    assert [(r.v, r.s) for r in out] == [("07", "0012"), ("123", "12345")]
    n = spark.createDataFrame([(5,), (12345,)], "n int").select(ids.zero_pad(F.col("n"), 4).alias("p"))
    assert [r.p for r in n.collect()] == ["0005", "12345"]


def test_strict_id_check(spark):
    import pytest
    good = _catalog(spark, ["V00_S0809_I00000582_P0947"])
    assert keys.check_file_ids(good) is good
    with pytest.raises(ValueError):
        keys.check_file_ids(_catalog(spark, ["V00_S0809_I00000582_P0947", "V00_S0809"]))
    keys.check_file_ids(_catalog(spark, ["V00_S0809_I00000582_PAB"]), grammar="word")
