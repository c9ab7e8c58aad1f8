"""WARC archives: an exact round trip, merged order, and damaged files."""

from __future__ import annotations

import gzip
import hashlib
import random
from datetime import datetime, timedelta

import pytest

from dyadspark.llm.warc import capture_history, members, merge_runs, parse, read_archive, url_key, write_archives

SCHEMA = "page_id long, url string, html string, seen timestamp, archive int, digest string"
LONG = "<p>ü</p>" * 200
FIRST = datetime(2024, 3, 1)


def test_loser_tree_merges_any_runs():
    rng = random.Random(2)
    for k in range(10):
        runs = [sorted(bytes([rng.randrange(9)]) for _ in range(rng.randrange(6))) for _ in range(k)]
        found = list(merge_runs(runs))
        assert [(runs[r][i], r, i) for r, i in found] == sorted((key, r, i) for r, run in enumerate(runs) for i, key in enumerate(run))


def test_round_trip_and_global_order(spark, scratch):
    rows = [(i, f"https://www.b{i % 7}.example.com/p?{i % 3}#x", f"page {i} " * (i * 9), FIRST + timedelta(hours=(i * 37) % 50)) for i in range(60)]
    rows += [(100 + i, "http://a.example.org/hot", LONG, FIRST + timedelta(seconds=-i)) for i in range(40)]
    rows += [(7, None, None, None), (8, "http://[bad\r\nWARC-Type: fake", "", FIRST), (None, "x y", LONG, FIRST), (139, "http://a.example.org/hot", LONG, FIRST),
             (200, "u", "s" * 999, FIRST), (201, "u", "s" * 999, FIRST), (202, "u", "s" * 400_000, FIRST)]
    df = spark.createDataFrame([(*r, 1, "clash") for r in rows], SCHEMA).repartition(3)
    archives = write_archives(df, f"{scratch}/new folder", time_col="seen", archive_bytes=2000)
    assert archives.count() > 3
    found = capture_history(archives, range_entries=20).orderBy("range", "place").collect()
    assert len(found) == len(rows) and len({r.range for r in found}) > 3
    assert max(sum(r.range == part for r in found) for part in {r.range for r in found}) < 60
    keys = [(url_key(r.url), r.captured_at, -1 if r.page_id is None else r.page_id) for r in found]
    assert keys == sorted(keys)
    expected = [(str(i), len((h or "").encode()), hashlib.sha1((h or "").encode()).hexdigest(), 139 if h == LONG and i != 139 else None)
                for i, _, h, _ in rows]
    assert sorted(((str(r.page_id), r.payload_bytes, r.payload_digest, r.refers_to) for r in found), key=str) == sorted(expected, key=str)
    assert all(r.record_type == ("response" if r.refers_to is None else "revisit") for r in found)


def test_records_are_ordinary_gzip_and_damage_is_noticed(spark, scratch):
    df = spark.createDataFrame([(1, "http://a.example/", LONG), (2, "http://b.example/", "two")], "page_id long, url string, html string")
    name = write_archives(df.coalesce(1), scratch).first().archive
    with gzip.open(name) as f:
        assert f.read().count(b"WARC/1.1\r\n") == 2
    places = [(at, parse(content)) for at, content in members(name)]
    assert places[0][1][2] == LONG.encode() and places[1][1][2] == b"two"
    data = open(name, "rb").read()
    with open(f"{scratch}/cut", "wb") as f:
        f.write(data[:-9])
    with pytest.raises(EOFError):
        read_archive(f"{scratch}/cut")
    with open(f"{scratch}/forged", "wb") as f:
        f.write(gzip.compress(gzip.decompress(data[places[1][0]:]).replace(b"two", b"six")))
    with pytest.raises(ValueError, match="digest"):
        read_archive(f"{scratch}/forged")


def test_no_pages(spark, scratch):
    none = write_archives(spark.createDataFrame([], SCHEMA), scratch)
    assert none.count() == 0 and capture_history(none).collect() == []
