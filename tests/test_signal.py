"""Signal helpers: decoding, polyphase resampling against a brute-force sum, pass and stop band."""

from __future__ import annotations

import io
import wave

import numpy as np
import pytest

from dyadspark.functions import signal


def wav_bytes(samples: np.ndarray, rate: int, channels: int = 1, width: int = 2) -> bytes:
    buf = io.BytesIO()
    with wave.open(buf, "wb") as w:
        w.setnchannels(channels)
        w.setsampwidth(width)
        w.setframerate(rate)
        w.writeframes(samples.astype("<i2" if width == 2 else "u1").tobytes())
    return buf.getvalue()


def brute_resample(x, rate, target=16000):
    up, down = signal.ratio(rate, target)
    h = signal._filter(up, down)
    half = (len(h) - 1) // 2
    y = np.zeros(signal.output_length(len(x), rate, target))
    for m in range(len(y)):
        for k in range(len(x)):
            i = m * down - k * up
            if -half <= i <= half:
                y[m] += x[k] * h[i + half]
    return y


@pytest.mark.parametrize("rate", [48000, 44100, 22050, 8000])
def test_resample_matches_definition(rate):
    x = np.random.default_rng(rate).standard_normal(257)
    got = signal.resample(x, rate)
    assert len(got) == -(-257 * signal.ratio(rate)[0] // signal.ratio(rate)[1])
    assert np.abs(got - brute_resample(x, rate)).max() < 1e-9


def test_filter_shape_and_bands():
    assert len(signal._filter(1, 3)) == 61
    assert abs(signal._filter(1, 3).sum() - 1.0) < 1e-12
    t = np.arange(48000) / 48000
    low = signal.resample(np.sin(2 * np.pi * 1000 * t), 48000)[2000:14000]
    high = signal.resample(np.sin(2 * np.pi * 12000 * t), 48000)[2000:14000]
    assert abs(np.abs(low).max() - 1.0) < 2e-3
    assert np.abs(high).max() < 1e-3


def test_equal_rate_is_identity():
    x = np.linspace(-1, 1, 50)
    assert np.array_equal(signal.resample(x, 16000), x)


def test_decode_mono_mean_and_scaling():
    frames = np.array([[32767, -32768], [100, 300]], dtype=np.int16)
    rate, ch, x = signal.decode_wav(wav_bytes(frames.reshape(-1), 48000, channels=2))
    assert (rate, ch) == (48000, 2)
    assert np.allclose(x, [(32767 - 32768) / 2 / 32768, 200 / 32768])


def test_decode_refuses_non_pcm16():
    with pytest.raises(ValueError):
        signal.decode_wav(b"RIFF\x00\x00\x00\x00WAVEjunk")
    with pytest.raises(ValueError):
        signal.decode_wav(wav_bytes(np.array([1, 2, 3]), 8000, width=1))
    with pytest.raises(ValueError):
        signal.decode_wav(b"not a wav at all")


def test_encode_round_trip_and_clipping():
    left = np.array([0.0, 0.5, -1.0, 1.5])
    right = np.array([0.25, -0.25, 0.0, -2.0])
    data = signal.encode_wav([left, right])
    with wave.open(io.BytesIO(data)) as w:
        assert (w.getnchannels(), w.getframerate(), w.getsampwidth()) == (2, 16000, 2)
        pcm = np.frombuffer(w.readframes(4), dtype="<i2").reshape(4, 2)
    assert pcm[:, 0].tolist() == [0, 16384, -32768, 32767]
    assert pcm[:, 1].tolist() == [8192, -8192, 0, -32768]
    assert signal.pad_end(np.array([1.0]), 3).tolist() == [1.0, 0.0, 0.0]
