"""Preprocessing: each local conversation with exactly two WAV files becomes a 16 kHz stereo WAV,
a merged VAD file and a channel-map row.

Discovery, channel assignment and VAD merging are Spark expressions over paths and JSON. The
signal work runs in one grouped Arrow stage with exactly two rows per conversation: decode both
sides, resample to 16 kHz, pad the shorter at the end, and write ``wavs/<key>.wav`` and
``vad/<key>.json`` under a temporary name before renaming. VAD is validated before anything is
written, so a pair with bad JSON fails alone and leaves no file. The status table is written once
and read back; the channel map is derived from it.
"""

from __future__ import annotations

import json
import os

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dyadspark.functions import signal
from dyadspark.operators import audio
from dyadspark.sinks import files

STEREO_SCHEMA = ("interaction_key string, len_0 long, len_1 long, n_samples long, padded_channel int, "
                 "rms_0 double, rms_1 double, ok boolean, error string")
STATUS_COLUMNS = audio.CHANNEL_MAP_COLUMNS + ["status", "n_samples"]


def _sides(cmap: DataFrame, contents: DataFrame | None, extra: list[str]) -> DataFrame:
    """Long form of a channel map: one row per (pair, channel) with the path (and content)."""
    sides = cmap.select("interaction_key", *extra, F.explode(F.array(
        F.struct(F.lit(0).alias("channel"), F.col("channel_0_path").alias("path")),
        F.struct(F.lit(1).alias("channel"), F.col("channel_1_path").alias("path")))).alias("_s")
    ).select("interaction_key", *extra, "_s.channel", "_s.path")
    if contents is not None:
        # Only WAV contents can match; the rest of the folder stays out of the shuffle.
        sides = sides.join(contents.where(F.col("path").endswith(".wav")).select("path", "content"), "path", "left")
    return sides


def _read(path: str, content) -> bytes:
    if content is not None:
        return bytes(content)
    local = path[len("file:"):] if path.startswith("file:") and not path.startswith("file://") else path
    with files.open_source(local) as source:
        return source.read()


def _stereo(pdf: pd.DataFrame):
    """Decode, resample and pad both sides of one pair; returns (key, channels, lengths)."""
    pdf = pdf.sort_values("channel")
    signals = []
    contents = pdf["content"] if "content" in pdf else [None] * len(pdf)
    for path, content in zip(pdf["path"], contents):
        rate, _, x = signal.decode_wav(_read(path, content))
        signals.append(signal.resample(x, rate))
    lengths = [len(s) for s in signals]
    n = max(lengths)
    return [signal.pad_end(s, n) for s in signals], lengths, n


def _stereo_stats(out_root: str | None):
    def run(pdf: pd.DataFrame) -> pd.DataFrame:
        key = pdf["interaction_key"].iloc[0]
        try:
            chans, lengths, n = _stereo(pdf)
            if out_root:
                files.atomic_write(os.path.join(out_root, "wavs", f"{key}.wav"), signal.encode_wav(chans))
            padded = None if lengths[0] == lengths[1] else (0 if lengths[0] < lengths[1] else 1)
            row = (key, lengths[0], lengths[1], n, padded, signal.rms(chans[0]), signal.rms(chans[1]),
                   True, None)
        except (ValueError, OSError) as exc:
            row = (key, None, None, None, None, None, None, False, f"{type(exc).__name__}: {exc}")
        return pd.DataFrame([row], columns=["interaction_key", "len_0", "len_1", "n_samples",
                                            "padded_channel", "rms_0", "rms_1", "ok", "error"])
    return run


def merge_stereo(cmap: DataFrame, contents: DataFrame | None = None, out_root: str | None = None) -> DataFrame:
    """Per pair: resampled side lengths, common length, padded channel and RMS of both channels.

    Pairs where a side does not decode are left out. With ``out_root`` the stereo WAVs are written.
    """
    sides = _sides(cmap, contents, [])
    stats = sides.groupBy("interaction_key").applyInPandas(_stereo_stats(out_root), STEREO_SCHEMA)
    return stats.where("ok").drop("ok", "error")


def _pair_job(out_root: str):
    def run(pdf: pd.DataFrame) -> pd.DataFrame:
        first = pdf.iloc[0]
        base = [first["interaction_key"], first["channel_0_file_id"], first["channel_0_participant"],
                first["channel_1_file_id"], first["channel_1_participant"]]
        if not bool(first["vad_valid"]):
            return pd.DataFrame([base + ["failed", None]], columns=STATUS_COLUMNS)
        try:
            chans, _, n = _stereo(pdf)
            key = first["interaction_key"]
            vad = json.loads(first["vad_json"])
            files.atomic_write(os.path.join(out_root, "wavs", f"{key}.wav"), signal.encode_wav(chans))
            files.atomic_write(os.path.join(out_root, "vad", f"{key}.json"), json.dumps(vad).encode())
            return pd.DataFrame([base + ["ok", int(n)]], columns=STATUS_COLUMNS)
        except (ValueError, OSError):
            return pd.DataFrame([base + ["failed", None]], columns=STATUS_COLUMNS)
    return run


def preprocess_pairs(local_files: DataFrame, out_root: str, from_table: bool = True) -> DataFrame:
    """Stereo WAVs, merged VAD files and the channel map for every exactly-two-file conversation.

    ``local_files`` lists the folder (``path``, ``size_bytes`` and, with ``from_table``, ``content``).
    Without ``from_table`` the listing needs paths only: each pair task opens its two WAVs, and the
    JSON documents are read by path, so no audio bytes cross a shuffle.
    ``out_root`` is a path or a URI that both Spark and ``sinks.files`` can write to.
    Returns the status table (``ok`` or ``failed`` per pair); skipped groups are written to
    ``out_root/skipped``. Finding no pair at all is an error.
    """
    groups = audio.discover_pairs(audio.scan_audio_files(local_files))
    pairs = groups.where("is_pair")
    if pairs.isEmpty():
        raise ValueError("no conversation with exactly two WAV files")
    groups.where("NOT is_pair").write.mode("errorifexists").parquet(os.path.join(out_root, "skipped"))
    cmap = audio.channel_map(pairs).withColumns(
        {f"channel_{k}_file_id": F.regexp_extract(f"channel_{k}_file_id", audio.SEARCH_FILE_ID, 0) for k in (0, 1)})
    if from_table:
        docs = local_files
    else:
        from dyadspark.sources.local import read_contents
        docs = read_contents(local_files.where(F.col("path").endswith(".json")))
    merged = audio.merge_vad(cmap, audio.vad_segments(docs))
    pair_rows = merged.select(*cmap.columns, F.to_json("vad").alias("vad_json"),
                              F.col("valid").alias("vad_valid"))
    extra = [c for c in pair_rows.columns if c not in ("interaction_key", "channel_0_path", "channel_1_path")]
    sides = _sides(pair_rows, local_files if from_table else None, extra)
    status = sides.groupBy("interaction_key").applyInPandas(
        _pair_job(out_root), ", ".join([f"{c} string" for c in STATUS_COLUMNS[:-1]] + ["n_samples long"]))
    status_path = os.path.join(out_root, "status")
    status.write.mode("errorifexists").parquet(status_path)
    written = status.sparkSession.read.parquet(status_path)
    audio.write_channel_map(written.where(F.col("status") == "ok"), os.path.join(out_root, "channel_map.csv"))
    return written
