"""Emotional arousal over time, from the tensors inside the shards.

A recording's tensors have one value for each video frame. They are read where their shard is; only what a
comparison needs is shuffled.
"""

from __future__ import annotations

import json

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dyadspark.functions import ids, tensors

FRAMES_PER_SECOND = 30
MAX_LAG = 30
AROUSAL, VALID = "movement:emotion_arousal", "movement:is_valid"


def frames(npz: bytes) -> tuple[np.ndarray, np.ndarray] | None:
    """Arousal and validity of each frame, or None if the archive can't be read or lacks one of them."""
    try:
        found = dict(tensors.read_npz(npz))
        arousal, valid = found[AROUSAL].astype(np.float64).ravel(), found[VALID].astype(bool).ravel()
    except Exception:  # a damaged archive can fail in many ways
        return None
    return (arousal, valid) if len(arousal) == len(valid) else None


def speaks(n_frames: int, segments: list) -> np.ndarray:
    """Whether the person speaks in each frame; segments without both times don't count."""
    times, out = np.arange(n_frames) / FRAMES_PER_SECOND, np.zeros(n_frames, bool)
    for s in segments or []:
        if isinstance(s, dict) and s.get("is_speech") is True and all(type(s.get(k)) in (int, float) for k in ("start", "end")):
            out[np.searchsorted(times, s["start"]):np.searchsorted(times, s["end"])] = True
    return out


def speaking_arousal(samples: DataFrame) -> DataFrame:
    """Mean arousal of each person while speaking and while listening, one row for each sample.

    ``samples`` are those of ``sources.shards.shard_samples``. Samples without a readable JSON document or
    both tensors are left out, and so are frames marked as invalid.
    """
    def run(batches):
        for batch in batches:
            rows = []
            for key, name, text, npz in batch.itertuples(index=False):
                found = frames(npz)
                try:
                    document = json.loads(text)
                except ValueError:
                    continue
                if found is None:
                    continue
                arousal, valid = found
                speaking = speaks(len(arousal), document.get("metadata:vad") if isinstance(document, dict) else None)
                sides = [arousal[valid & speaking], arousal[valid & ~speaking]]
                rows.append((key, name, *map(len, sides), *(float(s.mean()) if len(s) else None for s in sides)))
            yield pd.DataFrame(rows, columns=["object_key", "file_id", "frames_speaking", "frames_listening", "arousal_speaking", "arousal_listening"])

    return samples.where("json is not null and npz is not null").select("shard", "file_id", "json", "npz").mapInPandas(
        run, "object_key string, file_id string, frames_speaking long, frames_listening long, arousal_speaking double, arousal_listening double")


def best_lag(x: np.ndarray, y: np.ndarray) -> tuple[float | None, int | None, float | None]:
    """Correlation without a shift, and the shift of ``y`` with the largest correlation; ties go to the
    smallest shift. All are None if a side never changes."""
    scale = float(np.sqrt((x * x).sum() * (y * y).sum()))
    if scale == 0:
        return None, None, None
    size = max(len(x), len(y)) + MAX_LAG
    x, y = np.pad(x, (MAX_LAG, size - len(x))), np.pad(y, (MAX_LAG, size - len(y)))
    found = {k: round(float(np.dot(x[MAX_LAG:size], y[MAX_LAG + k:size + k])) / scale, 12) for k in range(-MAX_LAG, MAX_LAG + 1)}
    lag = min(found, key=lambda k: (-found[k], abs(k), k))
    return found[0], lag, found[lag]


def partner_arousal(samples: DataFrame) -> DataFrame:
    """Whether two people's arousal moves together, and which of them follows the other.

    A conversation needs exactly two recordings with both tensors; a recording found in several shards counts
    in the first one. ``best_lag`` is in frames: above 0, side 1 follows side 0.
    """
    def centred(batches):
        for batch in batches:
            rows = []
            for key, name, npz in batch.itertuples(index=False):
                found = frames(npz)
                if found is not None:
                    arousal, valid = found
                    mean = arousal[valid].mean() if valid.any() else 0.0
                    rows.append((key, name, np.where(valid, arousal - mean, 0.0)))
            yield pd.DataFrame(rows, columns=["object_key", "file_id", "x"])

    def compared(batches):
        for batch in batches:
            found = [best_lag(np.asarray(x), np.asarray(y)) for x, y in zip(batch["x"], batch["y"], strict=True)]
            out = batch[["interaction_key", "file_id_0", "file_id_1"]].assign(
                sync=[f[0] for f in found], best_lag=pd.array([f[1] for f in found], "Int32"), best_sync=[f[2] for f in found])
            yield out

    read = samples.where("npz is not null").where(F.col("file_id").rlike(ids.WHOLE_ID)).select("shard", "file_id", "npz").mapInPandas(
        centred, "object_key string, file_id string, x array<double>")
    sides = read.groupBy("file_id").agg(F.min_by("x", "object_key").alias("x")).withColumn("interaction_key", ids.interaction_key_of("file_id"))
    # The smallest and the largest id are all that is kept, however many recordings a conversation has.
    pairs = sides.groupBy("interaction_key").agg(
        F.count("*").alias("_n"), F.min(F.struct("file_id", "x")).alias("a"), F.max(F.struct("file_id", "x")).alias("b")).where("_n = 2")
    return pairs.select("interaction_key", F.col("a.file_id").alias("file_id_0"), F.col("b.file_id").alias("file_id_1"), F.col("a.x").alias("x"),
                        F.col("b.x").alias("y")).mapInPandas(
        compared, "interaction_key string, file_id_0 string, file_id_1 string, sync double, best_lag int, best_sync double")
