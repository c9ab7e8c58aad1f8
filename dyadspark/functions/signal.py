"""PCM WAV decoding and encoding and polyphase resampling with NumPy (per recording, in tasks).

Resampling follows the usual polyphase design: with the rate ratio ``up/down`` reduced by its gcd,
``M = max(up, down)`` and ``H = 10 * M``, the filter is ``h[n] = sinc(n / M) * kaiser(beta=5)`` for
``n = -H..H``, scaled to sum to ``up``; then ``y[m] = sum_k x[k] * h[m*down - k*up]`` for
``m = 0 .. ceil(N*up/down) - 1``. Outputs are evaluated phase by phase, in chunks, so memory stays
proportional to the chunk and the filter, not to ``N * up``.
"""

from __future__ import annotations

import io
import math
import wave
from functools import lru_cache

import numpy as np

TARGET_RATE = 16_000
KAISER_BETA = 5.0
HALF_WIDTH_PER_RATE = 10
_CHUNK = 1 << 15


def decode_wav(data: bytes) -> tuple[int, int, np.ndarray]:
    """(sample_rate, channels, mono float64 samples) of a 16-bit PCM RIFF/WAVE file.

    Samples are the integers divided by 32768; several channels are averaged per frame. Raises
    ``ValueError`` for anything that is not 16-bit integer PCM.
    """
    if len(data) < 12 or data[:4] != b"RIFF" or data[8:12] != b"WAVE":
        raise ValueError("not a RIFF/WAVE file")
    try:
        with wave.open(io.BytesIO(data), "rb") as w:
            rate, channels, width = w.getframerate(), w.getnchannels(), w.getsampwidth()
            frames = w.readframes(w.getnframes())
    except (wave.Error, EOFError) as exc:
        raise ValueError(f"unreadable WAV header: {exc}") from exc
    if width != 2:
        raise ValueError(f"not 16-bit PCM (sample width {width})")
    if channels < 1 or rate <= 0:
        raise ValueError("bad channel count or rate")
    pcm = np.frombuffer(frames[: len(frames) - len(frames) % (2 * channels)], dtype="<i2")
    samples = pcm.astype(np.float64) / 32768.0
    if channels > 1:
        samples = samples.reshape(-1, channels).mean(axis=1)
    return rate, channels, samples


@lru_cache(maxsize=32)
def _filter(up: int, down: int) -> np.ndarray:
    m = max(up, down)
    half = HALF_WIDTH_PER_RATE * m
    n = np.arange(-half, half + 1, dtype=np.float64)
    h = np.sinc(n / m) * np.kaiser(2 * half + 1, KAISER_BETA)
    return h * (up / h.sum())


def ratio(rate: int, target: int = TARGET_RATE) -> tuple[int, int]:
    g = math.gcd(target, rate)
    return target // g, rate // g


def output_length(n: int, rate: int, target: int = TARGET_RATE) -> int:
    up, down = ratio(rate, target)
    return 0 if n == 0 else -(-n * up // down)


def resample(x: np.ndarray, rate: int, target: int = TARGET_RATE) -> np.ndarray:
    """Polyphase low-pass resampling of ``x`` from ``rate`` to ``target``; equal rates return ``x``."""
    if rate == target:
        return np.asarray(x, dtype=np.float64)
    up, down = ratio(rate, target)
    h = _filter(up, down)
    half = (len(h) - 1) // 2
    n = len(x)
    n_out = output_length(n, rate, target)
    taps = 2 * half // up + 2
    y = np.empty(n_out, dtype=np.float64)
    xs = np.asarray(x, dtype=np.float64)
    for start in range(0, n_out, _CHUNK):
        m = np.arange(start, min(n_out, start + _CHUNK), dtype=np.int64)
        t = m * down
        kmin = -((half - t) // up)  # ceil((t - half) / up)
        ks = kmin[:, None] + np.arange(taps, dtype=np.int64)[None, :]
        idx = t[:, None] - ks * up
        valid = (ks >= 0) & (ks < n) & (idx >= -half) & (idx <= half)
        vals = xs[np.clip(ks, 0, max(n - 1, 0))] * h[np.clip(idx + half, 0, len(h) - 1)]
        y[m] = np.where(valid, vals, 0.0).sum(axis=1)
    return y


def to_pcm16(samples: np.ndarray) -> np.ndarray:
    """Float samples in [-1, 1) as 16-bit integers: scaled by 32768, rounded and clipped."""
    return np.clip(np.rint(samples * 32768.0), -32768, 32767).astype("<i2")


def encode_wav(channels: list[np.ndarray], rate: int = TARGET_RATE) -> bytes:
    """A 16-bit PCM WAV of equal-length float channels, interleaved."""
    frames = np.stack([to_pcm16(c) for c in channels], axis=1) if channels else np.zeros((0, 1), "<i2")
    buf = io.BytesIO()
    with wave.open(buf, "wb") as w:
        w.setnchannels(len(channels))
        w.setsampwidth(2)
        w.setframerate(rate)
        w.writeframes(frames.tobytes())
    return buf.getvalue()


def pad_end(a: np.ndarray, n: int) -> np.ndarray:
    """``a`` followed by zeros up to length ``n``."""
    return a if len(a) >= n else np.concatenate([a, np.zeros(n - len(a), dtype=a.dtype)])


def rms(a: np.ndarray) -> float | None:
    return float(np.sqrt(np.mean(np.square(a)))) if len(a) else None


def peak(a: np.ndarray) -> float | None:
    return float(np.max(np.abs(a))) if len(a) else None
