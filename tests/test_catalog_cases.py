"""Catalog and selection operators on small hand-made catalogs with known answers."""

from __future__ import annotations

import pytest

from dyadspark.operators import catalog, selection

CATALOG = "file_id string, label string, split string, batch_idx int, archive_idx int, row_ord long"

FOUR = [
    ("V00_S0809_I00000582_P0947", "improvised", "dev", 0, 5),
    ("V00_S0809_I00000582_P0948", "improvised", "dev", 0, 5),
    ("V01_S0223_I00000127_P1505", "improvised", "dev", 0, 3),
    ("V03_S0456_I00000789_P2001", "naturalistic", "train", 1, 10),
]


@pytest.fixture()
def four(spark):
    return spark.createDataFrame([r + (i,) for i, r in enumerate(FOUR)], CATALOG)


def _keys(spark, items):
    return spark.createDataFrame(list(enumerate(items)), "pos int, key string")


def test_defaults_and_vendor_filter(four):
    assert catalog.sampling_candidates(four).count() == 3
    rows = catalog.filter_catalog(four, "naturalistic", "train").collect()
    assert [r.file_id for r in rows] == ["V03_S0456_I00000789_P2001"]
    assert catalog.filter_catalog(four, "unknown", "dev").count() == 0


def test_listings(four):
    sessions = catalog.available_keys(four, "session").orderBy("rank").collect()
    assert [(r.rank, r.session_key) for r in sessions] == [(0, "V00_S0809"), (1, "V01_S0223")]
    assert catalog.available_keys(four, "session", limit=1).count() == 1
    assert catalog.available_keys(four, "session", limit=0).count() == 0
    assert [r.batch_idx for r in catalog.list_batches(four).collect()] == [0]
    assert [r.archive_idx for r in catalog.list_archives(four, batch=0).collect()] == [3, 5]
    assert catalog.list_archives(four, batch=999).count() == 0
    with pytest.raises(ValueError):
        catalog.available_keys(four, "participant")


def test_summary(four):
    rows = {r.interaction_key: r for r in catalog.interaction_summary(four).collect()}
    s = rows["V00_S0809_I00000582"]
    assert (s.vendor, s.session, s.num_participants) == ("00", "0809", 2)
    assert s.participants == ["0947", "0948"]
    assert "V99_S0000_I00000000" not in rows


def test_resolve_and_groups(spark, four):
    got = selection.resolve_keys(_keys(spark, ["V00_S0809"]), four, "session").collect()
    assert sorted(r.file_id[-4:] for r in got) == ["0947", "0948"]
    pairs = selection.interaction_pairs(_keys(spark, ["V00_S0809_I00000582"]), four).collect()
    assert sorted((r.group_rank, r.member_rank) for r in pairs) == [(0, 0), (0, 1)]
    groups = selection.session_groups(_keys(spark, ["V00_S0809"]), four, recordings_per_session=2).collect()
    assert len(groups) == 2 and {r.group_rank for r in groups} == {0}
    with pytest.raises(ValueError):
        selection.resolve_keys(_keys(spark, ["V00_S0809_I1"]), four, "session").collect()
    assert selection.resolve_keys(_keys(spark, ["V00_S08"]), four, "session").count() == 0


def test_repeated_keys_repeat_recordings(spark, four):
    got = selection.resolve_keys(_keys(spark, ["V01_S0223", "V01_S0223"]), four, "session").collect()
    assert sorted((r.key_pos, r.member_rank) for r in got) == [(0, 0), (1, 0)]
    groups = selection.session_groups(_keys(spark, ["V01_S0223", "V77_S0000", "V01_S0223"]), four).collect()
    assert sorted(r.group_rank for r in groups) == [0, 1]


def test_row_order_not_id_order(spark):
    rows = [("V00_S0001_I1_P0002", "improvised", "dev", 0, 1, 0),
            ("V00_S0001_I1_P0001", "improvised", "dev", 0, 2, 1),
            ("V00_S0001_I1_P0003", "improvised", "dev", 0, 3, 2)]
    cat = spark.createDataFrame(rows, CATALOG)
    pairs = selection.interaction_pairs(_keys(spark, ["V00_S0001_I1"]), cat).collect()
    assert {r.member_rank: r.file_id for r in pairs} == {0: "V00_S0001_I1_P0002", 1: "V00_S0001_I1_P0001"}
    summary = catalog.interaction_summary(cat).first()
    assert (summary.archive_idx, summary.file_ids[0]) == (1, "V00_S0001_I1_P0002")


def test_locate_over_whole_catalog(spark, four):
    got = {r.file_id: r for r in selection.locate_recordings(
        _keys(spark, ["V03_S0456_I00000789_P2001", "V09_S0000_I0_P0"]), four).collect()}
    assert got["V03_S0456_I00000789_P2001"].found and got["V03_S0456_I00000789_P2001"].archive_idx == 10
    assert not got["V09_S0000_I0_P0"].found


def _scale_catalog(spark):
    """Ten vendors, a hundred sessions each, ten conversations of two recordings."""
    rows = []
    n = 0
    for v in range(10):
        for s in range(100):
            for i in range(10):
                for p in range(2):
                    rows.append((f"V{v:02d}_S{s:04d}_I{i:08d}_P{p:04d}", "improvised", "dev", v, s, n))
                    n += 1
    return spark.createDataFrame(rows, CATALOG)


def test_sampling_is_repeatable_exact_and_partition_invariant(spark):
    cat = _scale_catalog(spark)
    a = [r.file_id for r in selection.sample_recordings(cat, 100, seed=7).orderBy("member_rank").collect()]
    b = [r.file_id for r in selection.sample_recordings(cat.repartition(13), 100, seed=7)
         .orderBy("member_rank").collect()]
    c = [r.file_id for r in selection.sample_recordings(cat, 100, seed=8).orderBy("member_rank").collect()]
    assert a == b and len(a) == 100 and len(set(a)) == 100 and a != c
    assert all(f.startswith(("V00", "V01")) for f in a)
    assert selection.sample_recordings(cat, 10 ** 6, seed=7).count() == 4000
    with pytest.raises(ValueError):
        selection.sample_recordings(cat, 5, label="naturalistic")


def test_sample_pairs_and_sessions(spark):
    cat = _scale_catalog(spark)
    pairs = selection.sample_pairs(cat, 5, seed=1).collect()
    assert len(pairs) == 10 and len({r.group_key for r in pairs}) == 5
    assert all(r.file_id.startswith(r.group_key + "_") for r in pairs)
    sessions = selection.sample_sessions(cat, 3, k=4, seed=1).collect()
    assert len(sessions) == 12 and sorted({r.member_rank for r in sessions}) == [0, 1, 2, 3]
    assert selection.sample_pairs(cat, 0, seed=1).count() == 0


def test_flatten_keeps_duplicates(spark, four):
    groups = selection.session_groups(_keys(spark, ["V00_S0809", "V00_S0809"]), four)
    work = selection.flatten_selection(groups).orderBy("work_pos").collect()
    assert [r.work_pos for r in work] == [0, 1, 2, 3]
    assert [r.file_id[-4:] for r in work] == ["0947", "0948", "0947", "0948"]


def test_prefix_match_reproduces_loose_lookup(spark, four):
    exact = selection.resolve_keys(_keys(spark, ["V00_S08"]), four, "session")
    loose = selection.resolve_keys(_keys(spark, ["V00_S08", "V01_S0223"]), four, "session", match="prefix")
    assert exact.count() == 0
    got = sorted((r.key_pos, r.file_id[-4:]) for r in loose.collect())
    assert got == [(0, "0947"), (0, "0948"), (1, "1505")]
