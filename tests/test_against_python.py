"""Jobs without SQL checked against straightforward Python over the same tables."""

from __future__ import annotations

import io
import json
import os
import wave

import numpy as np
import pyarrow.parquet as pq
import pytest

from dyadspark.functions import signal
from dyadspark.plans import jobs

NULLS = {"", "#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan", "1.#IND", "1.#QNAN",
         "<NA>", "N/A", "NA", "NULL", "NaN", "None", "n/a", "nan", "null"}
SCALES = ["sf0.001", "sf0.01", "odd"]


def table(data_dir, name):
    return pq.read_table(os.path.join(data_dir, f"{name}.parquet")).to_pylist()


def folder(scale):
    from conftest import data_root
    return os.path.join(data_root(), scale)


@pytest.mark.parametrize("scale", SCALES)
def test_scan_dimensions(spark, scale):
    d = folder(scale)
    keys = {"relationships": ("vendor_id", "session_id"), "prompts": ("prompt_hash", None),
            "participants": ("vendor_id", "participant_id")}
    want = []
    for name, (k1, k2) in keys.items():
        for i, row in enumerate(table(d, name)):
            n = sum(1 for v in row.values() if v is None or v in NULLS)
            want.append((name, i, row[k1], row[k2] if k2 else None, n))
    got = [tuple(r) for r in jobs.scan_dimensions(spark, d).collect()]
    assert sorted(got, key=repr) == sorted(want, key=repr)


def _lines(body):
    return [line.strip() for line in body.split("\n") if line.strip()]


@pytest.mark.parametrize("scale", SCALES)
def test_bundle_metadata(spark, scale):
    d = folder(scale)
    ids = json.loads([r for r in table(d, "key_lists") if r["list_name"] == "single_ids"][0]["keys_json"])
    first = {}
    for r in sorted(table(d, "filelist"), key=lambda r: r["row_ord"]):
        first.setdefault(r["file_id"], r)
    listed = {r["object_key"] for r in table(d, "remote_objects")}
    docs = {r["object_key"]: r["body"] for r in table(d, "metadata_docs")}
    registry = [r for r in table(d, "asset_registry") if r["asset_group"] in ("metadata", "annotations")]
    want = {}
    for fid in set(ids):
        if fid not in first:
            continue
        loc = first[fid]
        want[(fid, "id")] = fid
        for e in registry:
            if loc["label"] is None or loc["split"] is None:
                continue
            key = f"{loc['label']}/{loc['split']}/{e['asset_group']}/{e['feature']}/{fid}.{e['ext']}"
            if key not in listed or key not in docs:
                continue
            try:
                if e["ext"] == "jsonl":
                    value = [json.loads(line) for line in _lines(docs[key])]
                else:
                    value = json.loads(docs[key])
            except ValueError:
                continue
            want[(fid, f"{e['asset_group']}:{e['feature']}")] = value
    got = {(r.file_id, r.bundle_key): json.loads(r.value_json)
           for r in jobs.bundle_metadata(spark, d).collect()}
    assert got == want


@pytest.mark.parametrize("scale", SCALES)
def test_vad_segments(spark, scale):
    d = folder(scale)
    want = {}
    for r in table(d, "local_files"):
        if not r["path"].endswith(".json"):
            continue
        try:
            doc = json.loads(r["content"].decode("utf-8"))
            segs = doc.get("metadata:vad", []) if isinstance(doc, dict) else None
            pairs = [[s["start"], s["end"]] for s in segs] if segs is not None else None
            if pairs is not None and any(a is None or b is None for a, b in pairs):
                pairs = None
        except (ValueError, KeyError, TypeError):
            pairs = None
        want[r["path"]] = pairs
    got = {r.path: r.segments for r in jobs.vad_segments(spark, d).collect()}
    assert got.keys() == want.keys()
    for path, pairs in want.items():
        if pairs is None:
            assert got[path] is None, path
        else:
            assert got[path] == [[float(a), float(b)] for a, b in pairs], path


@pytest.mark.parametrize("scale", SCALES)
def test_decode_and_resample(spark, scale):
    d = folder(scale)
    want = {}
    for r in table(d, "local_files"):
        if not r["path"].endswith(".wav"):
            continue
        try:
            with wave.open(io.BytesIO(r["content"])) as w:
                assert w.getsampwidth() == 2
                rate, ch = w.getframerate(), w.getnchannels()
                pcm = np.frombuffer(w.readframes(w.getnframes()), dtype="<i2")
        except Exception:
            want[r["path"]] = None
            continue
        x = pcm.reshape(-1, ch).astype(np.float64).mean(axis=1) / 32768.0
        up, down = signal.ratio(rate)
        if (up, down) == (1, 1):
            y = x
        else:
            h = signal._filter(up, down)
            half = (len(h) - 1) // 2
            z = np.zeros(len(x) * up)
            z[::up] = x
            full = np.convolve(z, h)
            n_out = -(-len(x) * up // down)
            y = full[half + np.arange(n_out) * down]
        want[r["path"]] = (rate, len(x), float(np.abs(x).sum()), len(y), float(np.sqrt(np.mean(y * y))))
    dec = {r.path: r for r in jobs.decode_mono(spark, d).collect()}
    res = {r.path: r for r in jobs.resample_audio(spark, d).collect()}
    for path, exp in want.items():
        if exp is None:
            assert not dec[path].ok and path not in res
            continue
        rate, n, sum_abs, n_out, rms = exp
        assert dec[path].ok and dec[path].sample_rate == rate and dec[path].n_samples == n
        assert abs(dec[path].sum_abs - sum_abs) < 1e-6 * max(1.0, sum_abs)
        assert res[path].n_out == n_out and abs(res[path].rms - rms) <= 1e-6 * max(rms, 1e-9)


@pytest.mark.parametrize("scale", SCALES)
def test_scan_features_and_downcast(spark, scale):
    import re
    import zipfile
    d = folder(scale)
    want, want_down = {}, {}
    for r in table(d, "local_files"):
        m = re.search(r"(?:^|/)(V[0-9]+_S[0-9]+_I[0-9]+_P[0-9]+)\.npz$", r["path"])
        if not m:
            continue
        fid = m.group(1)
        try:
            with zipfile.ZipFile(io.BytesIO(r["content"])) as zf:
                members = [(n[:-4], np.load(io.BytesIO(zf.read(n)), allow_pickle=False)) for n in zf.namelist()]
        except Exception:
            want[(fid, None)] = (None, None, False)
            continue
        for name, arr in members:
            total = float(np.count_nonzero(arr)) if arr.dtype == bool else float(arr.sum(dtype=np.float64))
            want[(fid, name)] = (str(arr.dtype), list(arr.shape), True, total)
            narrow = arr.astype(np.float32) if arr.dtype == np.float64 else arr
            t2 = float(np.count_nonzero(narrow)) if narrow.dtype == bool else float(narrow.sum(dtype=np.float64))
            want_down[(fid, name)] = (str(arr.dtype), str(narrow.dtype), t2)
    got = {(r.file_id, r.tensor): r for r in jobs.scan_features(spark, d).collect()}
    assert got.keys() == want.keys()
    for k, w in want.items():
        if not w[2]:
            assert not got[k].ok
            continue
        g = got[k]
        assert (g.dtype, g.shape, g.ok) == (w[0], w[1], True)
        assert abs(g.value_sum - w[3]) <= 1e-9 * max(1.0, abs(w[3]))
    down = {(r.file_id, r.tensor): r for r in jobs.downcast_floats(spark, d).collect()}
    assert down.keys() == want_down.keys()
    for k, (din, dout, total) in want_down.items():
        assert (down[k].dtype_in, down[k].dtype_out) == (din, dout)
        assert abs(down[k].value_sum - total) <= 1e-9 * max(1.0, abs(total))


@pytest.mark.parametrize("scale", SCALES)
def test_stereo_lengths_follow_the_resampled_sides(spark, scale):
    import re
    d = folder(scale)
    groups = {}
    for r in table(d, "local_files"):
        name = r["path"].rsplit("/", 1)[-1]
        if not name.endswith(".wav"):
            continue
        m = re.search(r"(V[0-9]+_S[0-9]+_I[0-9]+)_P[0-9]+", name[:-4])
        if m:
            groups.setdefault(m.group(1), []).append(r["path"])
    lengths = {r.path: r.n_out for r in jobs.resample_audio(spark, d).collect()}
    want = {}
    for key, paths in groups.items():
        if len(paths) != 2 or not all(p in lengths for p in paths):
            continue
        first, second = sorted(paths, key=lambda p: p.rsplit("/", 1)[-1][:-4])
        want[key] = (lengths[first], lengths[second], max(lengths[first], lengths[second]))
    got = {r.interaction_key: (r.len_0, r.len_1, r.n_samples)
           for r in jobs.merge_stereo(spark, d, write=False).collect()}
    assert got == want
