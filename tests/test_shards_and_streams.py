"""Tar shard reading and shard ingest round trips, and streaming jobs against their batch versions."""

from __future__ import annotations

import io
import os
import tarfile
import urllib.request

import pandas as pd
from pyarrow import fs
from dyadspark.plans import archives
from dyadspark.sinks import files
from dyadspark.sources import shards
from web import Web

CATALOG = "file_id string, label string, split string, batch_idx int, archive_idx int, row_ord long"


def make_tar(path, members):
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with tarfile.open(path, "w") as tar:
        for name, data in members:
            info = tarfile.TarInfo(name)
            info.size = len(data)
            tar.addfile(info, io.BytesIO(data))


def test_shard_samples_group_by_basename(spark, scratch):
    a = os.path.join(scratch, "a.tar")
    make_tar(a, [("V00_S1_I1_P1.wav", b"w1"), ("V00_S1_I1_P1.json", b"{}"), ("V00_S1_I1_P1.npz", b"z"),
                 ("V00_S1_I1_P2.wav", b"w2"), ("V00_S1_I1_P2.mp4", b"m")])
    b = os.path.join(scratch, "b.tar")
    with open(b, "wb") as fh:  # a truncated shard, made up for the test
        with open(a, "rb") as src:
            fh.write(src.read()[:700])
    rows = shards.read_shard_samples(spark, [a, b]).collect()
    good = {r.file_id: r for r in rows if r.shard == a}
    assert good["V00_S1_I1_P1"].wav == b"w1" and good["V00_S1_I1_P1"].json == "{}"
    assert good["V00_S1_I1_P1"].n_members == 3 and good["V00_S1_I1_P2"].mp4 == b"m"
    assert any(r.error for r in rows if r.shard == b)
    only_json = shards.read_shard_samples(spark, [a], ["json"]).collect()
    assert all(r.wav is None for r in only_json)


def test_ingest_archives_resumes(spark, scratch):
    cat = spark.createDataFrame([("V00_S1_I1_P1", "improvised", "dev", 0, 1, 0),
                                 ("V00_S1_I1_P2", "improvised", "dev", 0, 2, 1),
                                 ("V00_S1_I2_P1", "improvised", "dev", 1, 1, 2)], CATALOG)
    src = os.path.join(scratch, "src")
    make_tar(os.path.join(src, "improvised/dev/0000/0001.tar"), [("V00_S1_I1_P1.wav", b"a")])
    make_tar(os.path.join(src, "improvised/dev/0000/0002.tar"), [("V00_S1_I1_P2.wav", b"b")])
    # a shard with a member that points outside its folder, made up for the test
    make_tar(os.path.join(src, "improvised/dev/0001/0001.tar"), [("../escape.txt", b"x")])
    out = os.path.join(scratch, "out")
    none_done = spark.createDataFrame([], "run_id string, label string, split string, batch_idx int, "
                                          "archive_idx int, extracted boolean")
    first = {r.batch_idx: r for r in archives.ingest_archives(cat, none_done, src, out).collect()}
    assert first[0].ok is True and first[0].n_fetched == 2
    assert first[1].ok is False
    assert os.path.exists(os.path.join(out, "improvised/dev/0000/0001/V00_S1_I1_P1.wav"))
    assert not os.path.exists(os.path.join(out, "improvised/dev/0000/0001.tar"))
    assert not os.path.exists(os.path.join(out, "improvised/dev/0001/escape.txt"))
    assert not os.path.exists(os.path.join(out, "improvised/dev/0001/0001"))
    second = {r.batch_idx: r for r in archives.ingest_archives(cat, none_done, src, out).collect()}
    assert second[0].ok and second[0].n_fetched == 0 and second[0].n_skipped == 2


def test_many_shards_share_tasks(spark, scratch, monkeypatch):
    monkeypatch.setattr(archives, "MAX_TASKS", 2)
    cat = spark.createDataFrame([(f"V00_S1_I1_P{a}", "improvised", "dev", 0, a, a) for a in range(6)], CATALOG)
    for a in range(6):
        make_tar(f"{scratch}/src/improvised/dev/0000/000{a}.tar", [(f"V00_S1_I1_P{a}.wav", b"a")])
    done = spark.createDataFrame([], archives.SHARD_STATUS)
    batch = archives.ingest_archives(cat, done, f"{scratch}/src", f"{scratch}/out").first()
    assert batch.ok and batch.n_fetched == 6
    written = [f for _, _, names in os.walk(f"{scratch}/out/_done_shards") for f in names if f.startswith("part-")]
    assert 1 <= len(written) <= 2


def test_a_shard_from_the_web_goes_on_where_it_stopped(scratch, monkeypatch):
    shard = os.path.join(scratch, "shard.tar")
    make_tar(shard, [("V00_S1_I1_P1.wav", b"a" * 5000), ("V00_S1_I1_P1.json", b"{}")])
    with open(shard, "rb") as fh:
        web = Web(fh.read(), limit=7000)
    monkeypatch.setattr(urllib.request, "urlopen", web)
    monkeypatch.setattr(files.download, "__defaults__", (2000,))
    plan = pd.DataFrame([("improvised", "dev", 0, 1, "improvised/dev/0000/0001.tar")], columns=["label", "split", "batch_idx", "archive_idx", "tar_path"])
    fetch = archives._fetch_and_extract("https://made.up", f"{scratch}/out", True, "run")
    assert not next(fetch([plan])).ok[0]
    web.limit, web.asked = 10 ** 6, []
    assert next(fetch([plan])).ok[0]
    assert min(low for method, low in web.asked if method == "GET") == 6000
    with open(f"{scratch}/out/improvised/dev/0000/0001/V00_S1_I1_P1.wav", "rb") as fh:
        assert fh.read() == b"a" * 5000


def test_shards_are_extracted_into_any_store(scratch, monkeypatch):
    stores = []
    monkeypatch.setattr(files, "_connect", lambda store: stores.append(store) or (fs.SubTreeFileSystem(f"{scratch}/store", fs.LocalFileSystem()), ""))
    wav = "V00_S1_I1_P1.wav"
    make_tar(f"{scratch}/in/improvised/dev/0000/0001.tar", [(wav, b"old"), ("V00_S1_I1_P1.json", b"{}"), (wav, b"corrected")])
    make_tar(f"{scratch}/in/improvised/dev/0000/0002.tar", [(wav, b"a" * 5000)])
    os.truncate(f"{scratch}/in/improvised/dev/0000/0002.tar", 3000)
    make_tar(f"{scratch}/in/improvised/dev/0000/0003.tar", [(wav, b"a"), ("../outside", b"x")])
    os.makedirs(f"{scratch}/store")
    plan = pd.DataFrame([("improvised", "dev", 0, a, f"improvised/dev/0000/000{a}.tar") for a in (1, 2, 3)],
                        columns=["label", "split", "batch_idx", "archive_idx", "tar_path"])
    done = next(archives._fetch_and_extract(f"{scratch}/in", "s3a://made-up/out/", True, "run")([plan]))
    assert done.ok.tolist() == [True, False, False] and done.n_members[0] == 2
    assert set(stores) == {"s3://made-up"}
    folder = f"{scratch}/store/out/improvised/dev/0000"
    # The failed shards stay as they came, without any extracted file.
    assert sorted(os.listdir(folder)) == ["0001", "0002.tar", "0003.tar"]
    with open(f"{folder}/0001/{wav}", "rb") as fh:
        assert fh.read() == b"corrected"


def test_samples_of_a_shard_on_the_web(monkeypatch, scratch):
    make_tar(f"{scratch}/s.tar", [("V00_S1_I1_P1.mp4", b"m" * (5 << 20)), ("V00_S1_I1_P1.json", b"[1]")])
    with open(f"{scratch}/s.tar", "rb") as fh:
        web = Web(fh.read(), limit=10 ** 9)
    monkeypatch.setattr(urllib.request, "urlopen", web)
    with files.open_seekable("https://made.up/s.tar") as shard:
        rows = list(shards.read_samples(shard, "s", ["json"]))
    assert [(r[0], r[3], r[4]) for r in rows] == [("V00_S1_I1_P1", None, "[1]")]
    assert 10 ** 9 - web.limit < 5 << 20  # the video was skipped, not read
