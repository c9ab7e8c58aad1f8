"""Manifests, asset statuses and bundles on small made-up catalogs, listings and documents."""

from __future__ import annotations

import io
import json
import os
import zipfile

import numpy as np
import pytest

from dyadspark.operators import manifest
from dyadspark.plans import ingest

CATALOG = "file_id string, label string, split string, batch_idx int, archive_idx int, row_ord long"
REGISTRY = "ordinal int, asset_group string, feature string, ext string, optional boolean"
ENTRIES = [(0, "audio", None, "wav", False), (1, "video", None, "mp4", False),
           (2, "smplh", "body_pose", "npy", False), (3, "movement", "expression", "npy", False),
           (4, "movement_v4", "expression", "npy", False), (5, "metadata", "transcript", "jsonl", True),
           (6, "metadata", "vad", "jsonl", False), (7, "annotations", "1P-IS", "json", True)]
A = "V00_S0001_I00000001_P0001"
B = "V00_S0001_I00000001_P0002"


@pytest.fixture()
def store(spark):
    cat = spark.createDataFrame([(A, "improvised", "dev", 3, 12, 5), (B, "improvised", "dev", 3, 7, 6),
                                 (A, "naturalistic", "test", 9, 9, 9)], CATALOG)
    reg = spark.createDataFrame(ENTRIES, REGISTRY)
    base = "improvised/dev"
    objects = [(f"{base}/audio/{A}.wav", 10), (f"{base}/smplh/body_pose/{A}.npy", 80),
               (f"{base}/movement_v4/expression/{A}.npy", 0), (f"{base}/metadata/vad/{A}.jsonl", 40),
               (f"{base}/metadata/transcript/{A}.jsonl", 0), (f"{base}/annotations/1P-IS/{A}.json", 9),
               (f"{base}/audio/{B}.wav", 10), (f"{base}/metadata/vad/{B}.jsonl", 20)]
    remote = spark.createDataFrame(objects, "object_key string, size_bytes long")
    docs = spark.createDataFrame([
        (f"{base}/metadata/vad/{A}.jsonl", '{"start": 0.1, "end": 0.4, "is_speech": true}\n\n  \n{"start": 1, "end": 2}\n'),
        (f"{base}/metadata/transcript/{A}.jsonl", ""),
        (f"{base}/annotations/1P-IS/{A}.json", '{"note": "caf\\u00e9"}'),
        (f"{base}/metadata/vad/{B}.jsonl", '{"start": 0.1, "end": 0.4}\n{"start": 0.5, "end"'),
    ], "object_key string, body string")
    return cat, reg, remote, docs


def _ids(spark, *file_ids):
    return spark.createDataFrame([(f,) for f in file_ids], "file_id string")


def test_manifest_sizes_and_keys(spark, store):
    cat, reg, _, _ = store
    full = manifest.asset_manifest(_ids(spark, A, A), cat, reg).collect()
    assert len(full) == len(ENTRIES)
    keys = {r.ordinal: r.object_key for r in full}
    assert keys[0] == f"improvised/dev/audio/{A}.wav"
    assert keys[4] == f"improvised/dev/movement_v4/expression/{A}.npy"
    light = manifest.asset_manifest(_ids(spark, A), cat, reg, include_video=False, groups=["metadata"])
    assert sorted(r.ordinal for r in light.collect()) == [0, 5, 6]
    feats = manifest.asset_manifest(_ids(spark, A), cat, reg, include_video=False, groups="features")
    assert sorted(r.ordinal for r in feats.collect()) == [0, 2, 3, 4]
    with pytest.raises(ValueError):
        manifest.asset_manifest(_ids(spark, A), cat, reg, groups=["nonsense"])
    with pytest.raises(Exception):
        manifest.asset_manifest(_ids(spark, "V09_S0000_I0_P0"), cat, reg).collect()


def test_statuses(spark, store):
    cat, reg, remote, docs = store
    status = {(r.file_id, r.ordinal): r for r in ingest.fetch_assets(
        _ids(spark, A, B), cat, reg, remote, docs).collect()}
    assert status[(A, 0)].status == "ok" and status[(A, 0)].bytes == 10
    assert status[(A, 1)].status == "absent" and status[(A, 1)].bytes is None and status[(A, 1)].error
    assert status[(A, 4)].status == "ok"
    assert status[(A, 5)].status == "ok"
    assert status[(B, 6)].status == "failed" and status[(B, 6)].bytes == 20


def test_bundles_and_ingest(spark, store, scratch):
    cat, reg, remote, docs = store
    entries = manifest.bundle_entries(_ids(spark, A, B), cat, reg, remote, docs)
    values = {(r.file_id, r.bundle_key): json.loads(r.value_json) for r in entries.collect()}
    assert values[(A, "id")] == A
    assert values[(A, "metadata:vad")] == [{"start": 0.1, "end": 0.4, "is_speech": True}, {"start": 1, "end": 2}]
    assert values[(A, "metadata:transcript")] == []
    assert values[(A, "annotations:1P-IS")] == {"note": "café"}
    assert (B, "metadata:vad") not in values
    located = manifest.locate_requested(_ids(spark, A, B), cat, require_found=False)
    written = {r.file_id: r for r in ingest.write_json_bundles(entries, located, scratch).collect()}
    path = written[A].path
    assert path == os.path.join(scratch, "improvised/dev/0003/0012", f"{A}.json")
    with open(path) as fh:
        doc = json.load(fh)
    assert sorted(doc) == written[A].bundle_keys == ["annotations:1P-IS", "id", "metadata:transcript", "metadata:vad"]
    sel = spark.createDataFrame([(A, 0, 0), (B, 0, 1), ("V09_S0000_I0_P0", 0, 2)],
                                "file_id string, group_rank int, member_rank int")
    rows = {r.file_id: r for r in ingest.ingest_recordings(sel, cat, reg, remote, docs, dry_run=True).collect()}
    assert rows[A].status == "ok" and rows[A].local_dir == "improvised/dev/0003/0012"
    assert rows[A].assets_ok == 6 and rows[A].assets_absent == 2
    assert rows[B].status == "incomplete" and rows[B].bundle_keys == ["id"]
    assert rows["V09_S0000_I0_P0"].status == "unknown" and rows["V09_S0000_I0_P0"].local_dir is None


def test_dry_run_writes_nothing(spark, store, scratch):
    cat, reg, remote, docs = store
    sel = spark.createDataFrame([(A, 0, 0)], "file_id string, group_rank int, member_rank int")
    ingest.ingest_recordings(sel, cat, reg, remote, docs, dry_run=True, out_root=scratch).collect()
    assert os.listdir(scratch) == []


def test_feature_bundle_round_trip(spark, store, scratch):
    cat, reg, remote, _ = store
    src = os.path.join(scratch, "src")
    arr = np.arange(6, dtype=np.float64).reshape(3, 2) / 3
    for key in (f"improvised/dev/smplh/body_pose/{A}.npy", f"improvised/dev/movement_v4/expression/{A}.npy"):
        os.makedirs(os.path.dirname(os.path.join(src, key)), exist_ok=True)
        np.save(os.path.join(src, key), arr)
    located, objects = manifest.tensor_objects(_ids(spark, A, B), cat, reg, remote)
    out = os.path.join(scratch, "out")
    rows = ingest.write_feature_bundles(objects, located, src, out).collect()
    assert [r.file_id for r in rows] == [A]
    with zipfile.ZipFile(rows[0].path) as zf:
        assert zf.namelist() == ["movement_v4:expression.npy", "smplh:body_pose.npy"]
        assert all(i.compress_type == zipfile.ZIP_STORED for i in zf.infolist())
        back = np.load(io.BytesIO(zf.read("smplh:body_pose.npy")))
    assert back.dtype == np.float32 and np.allclose(back, arr)


def test_archive_plan_pending_and_sizes(spark, store):
    cat, _, _, _ = store
    plan = manifest.archive_plan(cat)
    assert sorted((r.batch_idx, r.archive_idx) for r in plan.collect()) == [(3, 7), (3, 12)]
    listed = manifest.archive_plan(cat, batches=[3, 4], archive_list=[1, 2])
    assert sorted((r.batch_idx, r.archive_idx) for r in listed.collect()) == [(3, 1), (3, 2), (4, 1), (4, 2)]
    assert listed.first().tar_path.startswith("improvised/dev/000")
    done = spark.createDataFrame([("r1", "improvised", "dev", 3, 7, True), ("r2", "improvised", "dev", 3, 12, None)],
                                 "run_id string, label string, split string, batch_idx int, archive_idx int, extracted boolean")
    assert [r.archive_idx for r in manifest.pending_archives(plan, done).collect()] == [12]
    remote = spark.createDataFrame([("improvised/dev/0003/0007.tar", 1 << 30)], "object_key string, size_bytes long")
    sizes = {(r.batch_idx, r.archive_idx): r for r in manifest.archive_sizes(plan, remote).collect()}
    assert sizes[(3, 7)].size_gib == 1.0 and sizes[(3, 12)].present is False
    assert sizes[(None, None)].size_bytes == 1 << 30


def test_real_fetch_copies_media_and_reports_failures(spark, store, scratch):
    cat, reg, remote, docs = store
    src = os.path.join(scratch, "mirror")
    os.makedirs(os.path.join(src, "improvised/dev/audio"))
    with open(os.path.join(src, f"improvised/dev/audio/{A}.wav"), "wb") as fh:
        fh.write(b"RIFF-made-up-audio")
    out = os.path.join(scratch, "out")
    status = {(r.file_id, r.ordinal): r for r in ingest.fetch_assets(
        _ids(spark, A, B), cat, reg, remote, docs, dry_run=False, source_root=src, out_root=out).collect()}
    assert status[(A, 0)].status == "ok"
    with open(os.path.join(out, "improvised/dev/0003/0012", f"{A}.wav"), "rb") as fh:
        assert fh.read() == b"RIFF-made-up-audio"
    assert status[(B, 0)].status == "failed" and "No such file" in status[(B, 0)].error
    assert status[(A, 1)].status == "absent"


def test_real_ingest_writes_bundles_and_features(spark, store, scratch):
    cat, reg, remote, docs = store
    src = os.path.join(scratch, "mirror")
    for key in (f"improvised/dev/smplh/body_pose/{A}.npy", f"improvised/dev/movement_v4/expression/{A}.npy"):
        os.makedirs(os.path.dirname(os.path.join(src, key)), exist_ok=True)
        np.save(os.path.join(src, key), np.ones((2, 2)))
    os.makedirs(os.path.join(src, "improvised/dev/audio"), exist_ok=True)
    for fid in (A, B):
        with open(os.path.join(src, f"improvised/dev/audio/{fid}.wav"), "wb") as fh:
            fh.write(b"made-up")
    out = os.path.join(scratch, "out")
    sel = spark.createDataFrame([(A, 0, 0), (B, 0, 1)], "file_id string, group_rank int, member_rank int")
    rows = {r.file_id: r for r in ingest.ingest_recordings(sel, cat, reg, remote, docs, out_root=out,
                                                            source_root=src).collect()}
    folder = os.path.join(out, rows[A].local_dir)
    assert sorted(os.listdir(folder)) == [f"{A}.json", f"{A}.npz", f"{A}.wav"]
    b_folder = os.path.join(out, rows[B].local_dir)
    assert sorted(os.listdir(b_folder)) == [f"{B}.json", f"{B}.wav"]
    with open(os.path.join(b_folder, f"{B}.json")) as fh:
        assert json.load(fh) == {"id": B}


def test_schema_driven_downcast(spark):
    from dyadspark.functions.tensors import downcast_columns
    df = spark.createDataFrame(
        [([1.0, 2.5], 3.0, {"a": [0.1]}, [[1.0]], (["x"], [2.0]))],
        "t array<double>, s double, m map<string,array<double>>, n array<array<double>>, "
        "st struct<names:array<string>, v:array<double>>")
    out = downcast_columns(df)
    types = dict(out.dtypes)
    assert types["t"] == "array<float>" and types["s"] == "double"
    assert types["m"] == "map<string,array<float>>" and types["n"] == "array<array<float>>"
    assert types["st"] == "struct<names:array<string>,v:array<float>>"
    assert out.first().t == [1.0, 2.5]


def test_frame_view(spark, scratch):
    from dyadspark.functions.tensors import npz_bytes
    from dyadspark.sources.local import scan_feature_frames
    data = npz_bytes({"smplh:body_pose": np.arange(12, dtype=np.float32).reshape(3, 2, 2),
                      "smplh:is_valid": np.array([True, False, True])})
    df = spark.createDataFrame([(f"/l/improvised/dev/0000/0001/{A}.npz", len(data), data)],
                               "path string, size_bytes long, content binary")
    rows = {(r.tensor, r.frame): r.values for r in scan_feature_frames(df).collect()}
    assert rows[("smplh:body_pose", 2)] == [8.0, 9.0, 10.0, 11.0]
    assert rows[("smplh:is_valid", 1)] == [0.0]


def test_bundles_that_cannot_be_written_fail_the_job(spark, scratch):
    blocked = os.path.join(scratch, "out")
    os.makedirs(blocked)
    with open(os.path.join(blocked, "improvised"), "w") as f:
        f.write("a file where the folder should be")
    entries = spark.createDataFrame([("V00_S0001_I00000001_P0001", "id", '"x"')], "file_id string, bundle_key string, value_json string")
    located = spark.createDataFrame([("V00_S0001_I00000001_P0001", "improvised", "dev", 0, 0)],
                                    "file_id string, label string, split string, batch_idx int, archive_idx int")
    with pytest.raises(OSError, match="1 JSON bundles were not written"):
        ingest.write_json_bundles(entries, located, blocked)
