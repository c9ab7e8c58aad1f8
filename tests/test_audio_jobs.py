"""Local audio jobs on a small folder listing built by the test (made-up WAVs and JSON bundles)."""

from __future__ import annotations

import json
import os
import wave

import numpy as np
import pytest
from dyadspark.plans import preprocess

from test_signal import wav_bytes

LISTING = "path string, size_bytes long, content binary"
ROOT = "/corpus/local/improvised/dev/0000"


def tone(n, seat, rate):
    k = np.arange(n)
    return ((k * (seat + 3) + 7) % 2001 - 1000).astype(np.int16)


def vad(segments):
    return json.dumps({"id": "x", "metadata:vad": segments}).encode()


@pytest.fixture()
def listing(spark):
    files = {
        # a clean pair whose path order is opposite to its id order
        f"{ROOT}/0009/V00_S0001_I00000001_P0001.wav": wav_bytes(tone(4800, 0, 48000), 48000),
        f"{ROOT}/0001/V00_S0001_I00000001_P0002.wav": wav_bytes(tone(2205, 1, 44100), 44100),
        f"{ROOT}/0009/V00_S0001_I00000001_P0001.json": vad([{"start": 0.5, "end": 1.0, "is_speech": True},
                                                             {"start": 0.2, "end": 0.9, "is_speech": False}]),
        # a pair with a corrupt WAV
        f"{ROOT}/0002/V00_S0001_I00000002_P0001.wav": b"RIFF\x10\x00\x00\x00WAVEbroken",
        f"{ROOT}/0003/V00_S0001_I00000002_P0002.wav": wav_bytes(tone(1600, 1, 16000), 16000),
        # a pair whose VAD is malformed
        f"{ROOT}/0004/V00_S0001_I00000003_P0001.wav": wav_bytes(tone(480, 0, 48000), 48000),
        f"{ROOT}/0004/V00_S0001_I00000003_P0002.wav": wav_bytes(tone(960, 1, 48000), 48000),
        f"{ROOT}/0004/V00_S0001_I00000003_P0002.json": b'{"metadata:vad": [{"start": 1.0}',
        # one, and three, files in a conversation
        f"{ROOT}/0005/V00_S0001_I00000004_P0001.wav": wav_bytes(tone(480, 0, 48000), 48000),
        f"{ROOT}/0006/V00_S0001_I00000005_P0001.wav": wav_bytes(tone(480, 0, 48000), 48000),
        f"{ROOT}/0006/V00_S0001_I00000005_P0002.wav": wav_bytes(tone(480, 1, 48000), 48000),
        f"{ROOT}/0006/V00_S0001_I00000005_P0003.wav": wav_bytes(tone(480, 2, 48000), 48000),
        f"{ROOT}/0006/notes_0.txt": b"notes",
        f"{ROOT}/0006/prefix-V00_S0001_I00000006_P0009-take2.wav": wav_bytes(tone(480, 0, 48000), 48000),
    }
    rows = [(p, len(c), c) for p, c in files.items()]
    return spark.createDataFrame(rows, LISTING)


def test_preprocess_writes_good_pairs_only(spark, listing, scratch):
    status = {r.interaction_key: r for r in preprocess.preprocess_pairs(listing, scratch).collect()}
    assert status["V00_S0001_I00000001"].status == "ok"
    assert status["V00_S0001_I00000001"].n_samples == 1600
    assert status["V00_S0001_I00000002"].status == "failed"
    assert status["V00_S0001_I00000003"].status == "failed"
    assert "V00_S0001_I00000005" not in status
    wav_path = os.path.join(scratch, "wavs", "V00_S0001_I00000001.wav")
    with wave.open(wav_path) as w:
        assert (w.getnchannels(), w.getframerate(), w.getnframes()) == (2, 16000, 1600)
    assert not os.path.exists(os.path.join(scratch, "wavs", "V00_S0001_I00000003.wav"))
    with open(os.path.join(scratch, "vad", "V00_S0001_I00000001.json")) as fh:
        assert json.load(fh) == [[[0.5, 1.0], [0.2, 0.9]], []]
    cmap = spark.read.option("header", True).csv(os.path.join(scratch, "channel_map.csv")).collect()
    assert os.path.isfile(os.path.join(scratch, "channel_map.csv"))
    assert [r.interaction_key for r in cmap] == ["V00_S0001_I00000001"]
    skipped = spark.read.parquet(os.path.join(scratch, "skipped")).collect()
    assert {r.interaction_key for r in skipped} == {"V00_S0001_I00000004", "V00_S0001_I00000005",
                                                    "V00_S0001_I00000006"}


def test_no_pair_is_an_error(spark):
    rows = [(f"{ROOT}/0001/V00_S0001_I00000001_P0001.wav", 10, wav_bytes(tone(10, 0, 16000), 16000))]
    with pytest.raises(ValueError):
        preprocess.preprocess_pairs(spark.createDataFrame(rows, LISTING), "/tmp/unused-preprocess-out")


def test_preprocess_from_files_on_disk(spark, listing, scratch):
    from dyadspark.sources.local import list_folder
    root = os.path.join(scratch, "local")
    for r in listing.collect():
        target = root + r.path
        os.makedirs(os.path.dirname(target), exist_ok=True)
        with open(target, "wb") as fh:
            fh.write(bytes(r.content))
    files = list_folder(spark, root)
    out = os.path.join(scratch, "out")
    status = {r.interaction_key: r.status for r in preprocess.preprocess_pairs(files, out, from_table=False).collect()}
    assert status == {"V00_S0001_I00000001": "ok", "V00_S0001_I00000002": "failed",
                      "V00_S0001_I00000003": "failed"}
    with open(os.path.join(out, "vad", "V00_S0001_I00000001.json")) as fh:
        assert json.load(fh) == [[[0.5, 1.0], [0.2, 0.9]], []]
