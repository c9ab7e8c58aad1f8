"""Conversation figures against plain Python. All documents are made up for the tests."""

from __future__ import annotations

import io
import json
import random
import statistics
import tarfile
from itertools import pairwise

import numpy as np

from dyadspark.functions.tensors import npz_bytes
from dyadspark.operators import arousal, dialogue
from dyadspark.sources.shards import shard_samples


def vad_doc(key: str, segments: list, extra: str = "") -> tuple[str, str]:
    lines = [json.dumps({"start": s, "end": e, "is_speech": speech}) for s, e, speech in segments]
    return f"improvised/dev/metadata/vad/{key}.jsonl", "\n".join([*lines, extra])


def spoken(segments: list) -> set[int]:
    """Every millisecond in which there is speech."""
    return {t for s, e, speech in segments if speech for t in range(round(s * 1000), round(e * 1000))}


def stretches(times: set[int]) -> list[tuple[int, int]]:
    starts, ends = sorted(t for t in times if t - 1 not in times), sorted(t + 1 for t in times if t + 1 not in times)
    return list(zip(starts, ends, strict=True))


def test_turn_taking(spark):
    rng = random.Random(1)
    docs, expected = [], {}
    for i in range(25):
        sides = [[(s := rng.randrange(300) / 100, s + rng.randrange(1, 40) / 100, rng.random() < 0.8) for _ in range(rng.randrange(9))] for _ in range(2)]
        key = f"V00_S0001_I{i:04d}"
        junk = '{"start": "1", "end": 9, "is_speech": true}\n{"start": 1, "end": 9, "is_speech": "true"}\n[1]\n{"start": 1\n{"start": 2, "end": 2, "is_speech": true}'
        docs += [vad_doc(f"{key}_P0002", sides[1], junk), vad_doc(f"{key}_P0001", sides[0] * 2)]
        both = [spoken(s) for s in sides]
        order = sorted((s, e, side) for side in (0, 1) for s, e in stretches(both[side]))
        gaps = [b[0] - a[1] for a, b in pairwise(order) if a[2] != b[2]]
        expected[key] = (len(both[0]), len(both[1]), len(both[0] & both[1]), len(gaps), statistics.mean(gaps) if gaps else None)
    docs += [vad_doc("V00_S0001_I9999_P1", [(0, 1, True)]), vad_doc("V00_S0001_I9999_P1x", [(0, 1, True)])]
    docs += [vad_doc(f"V00_S0001_I9998_P{p}", [(0, 1, True)]) for p in range(3)]
    found = dialogue.turn_taking(spark.createDataFrame(docs, "object_key string, body string")).collect()
    assert {r.interaction_key for r in found} == set(expected)
    for r in found:
        assert r.file_id_0 < r.file_id_1
        assert (r.speech_0_ms, r.speech_1_ms, r.overlap_ms, r.n_changes) == expected[r.interaction_key][:4]
        wanted = expected[r.interaction_key][4]
        assert r.mean_gap_ms == wanted if wanted is None else abs(r.mean_gap_ms - wanted) < 1e-9


def test_dialogue(spark):
    def doc(person, lines):
        return f"naturalistic/test/metadata/transcript/V00_S1_I1_P{person}.jsonl", "\n".join(lines)
    docs = [doc(1, ['{"start": 0, "end": 9, "text": " Hé "}', '{"start": 1, "end": 2, "text": "you"}', '{"start": 5, "end": 6, "text": 7}', "broken",
                    '{"start": 8, "end": 9, "text": ""}', '{"start": 8, "end": 9, "text": ""}']),
            doc(2, ['{"start": 1.5, "end": 3, "text": "Yes"}', '{"start": 1, "end": 3, "text": "Oh"}', '{"end": 3, "text": "no start"}']), doc(3, [""])]
    found = dialogue.dialogue_transcripts(spark.createDataFrame(docs, "object_key string, body string")).orderBy("turn_no").collect()
    assert [(r.turn_no, r.file_id[-1], r.start, r.end, r.n_lines, r.text) for r in found] == [
        (0, "1", 0, 9, 2, " Hé  you"), (1, "2", 1, 3, 2, "Oh Yes"), (2, "1", 8, 9, 2, " ")]


def test_personality_and_talk(spark):
    docs = [vad_doc("V03_S1_I1_P01", [(0, 3, True)]), vad_doc("V03_S1_I1_P02", [(0, 1, True)]), vad_doc("V03_S1_I2_P01", [(0, 1, True)]),
            vad_doc("V03_S1_I2_P03", [(0, 1, True)]), vad_doc("V03_S1_I3_P03", []), vad_doc("V03_S1_I3_P04", [])]
    people = [("V03", "01", " 4.0 ", "x"), ("03", "01", "2", None), ("03", "02", "1.0", "3"), ("03", "03", "2.0", ""), ("03", "04", "5", "1")]
    rest = [f"'1' as {t}_raw" for t in dialogue.TRAITS[2:]]
    table = spark.createDataFrame(people, "vendor_id string, participant_id string, extraversion_raw string, agreeableness_raw string").selectExpr("*", *rest)
    found = {r.trait: r for r in dialogue.personality_and_talk(spark.createDataFrame(docs, "object_key string, body string"), table).collect()}
    shares, scores = [0.625, 0.25, 0.5], [3, 1, 2]
    r = found["extraversion"]
    assert (r.n_people, r.mean_score) == (3, 2) and abs(r.mean_talk_share - statistics.mean(shares)) < 1e-12
    assert abs(r.correlation - statistics.correlation(scores, shares)) < 1e-12
    assert (found["agreeableness"].n_people, found["agreeableness"].correlation) == (1, None)
    assert len(found) == 5 and found["openness"].correlation is None


def tar(members: list[tuple[str, bytes]]) -> bytes:
    out = io.BytesIO()
    with tarfile.open(fileobj=out, mode="w") as t:
        for name, data in members:
            info = tarfile.TarInfo(name)
            info.size = len(data)
            t.addfile(info, io.BytesIO(data))
    return out.getvalue()


def npz(values: list[float], valid: list[bool]) -> bytes:
    return npz_bytes({arousal.AROUSAL: np.array(values)[:, None], arousal.VALID: np.array(valid)[:, None]})


def test_samples_and_arousal(spark):
    one, two = "V00_S1_I1_P1", "V00_S1_I1_P2"
    vad = json.dumps({"metadata:vad": [{"start": 0.03, "end": 0.07, "is_speech": True}, {"start": 0.05, "is_speech": True}, {"start": 0.2, "end": 0.3, "is_speech": False}]}).encode()
    wave = [float(np.sin(i / 4)) for i in range(90)]
    whole = tar([(f"{one}.json", b"{broken"), (f"{one}.npz", npz([1, 2, 4, 8], [True, True, True, False])), ("notes.txt", b"x"), (f"{two}.json", b"{}"), (f"{one}.json", vad)])
    cut = tar([(f"{two}.npz", npz(wave, [True] * 90)), (f"{two}.json", b"[]"), (f"{one}.json", b"{}" * 3000)])
    cut = cut[:cut.rindex(b"{}{}") - 100]
    shards = spark.createDataFrame([("a", whole), ("b", cut), ("c", b"<html>busy</html>"), ("d", b""), ("e", None)], "object_key string, content binary")
    samples = shard_samples(shards).collect()
    assert {(r.shard, r.file_id, r.n_members) for r in samples if r.error is None} == {("a", one, 2), ("a", two, 1), ("b", two, 2)}
    assert {r.shard for r in samples if r.error} == {"b", "c", "d", "e"}
    assert next(r.json for r in samples if r.file_id == one).encode() == vad
    found = {r.object_key: tuple(r)[1:] for r in arousal.speaking_arousal(shard_samples(shards, ["json", "npz"])).collect()}
    assert found == {"a": (one, 2, 1, 3.0, 1.0), "b": (two, 0, 90, None, float(np.mean(wave)))}


def test_partner_arousal(spark):
    rng = np.random.default_rng(3)
    x = rng.normal(size=200)
    late, still = np.concatenate([rng.normal(size=7), x])[:180], [1.0] * 5
    members = [("V1_S1_I1_P1", x), ("V1_S1_I1_P2", late), ("V1_S1_I2_P1", still), ("V1_S1_I2_P2", x), *((f"V1_S1_I3_P{p}", x) for p in range(3)), ("V1_S1_I4_P1", x)]
    first = tar([(f"{name}.npz", npz(list(v), [True] * len(v))) for name, v in members])
    again = tar([("V1_S1_I1_P2.npz", npz(list(x), [True] * 200))])
    shards = spark.createDataFrame([("b", again), ("a", first)], "object_key string, content binary")
    found = {r.interaction_key: r for r in arousal.partner_arousal(shard_samples(shards)).collect()}
    assert set(found) == {"V1_S1_I1", "V1_S1_I2"} and found["V1_S1_I2"].best_lag is None
    r, a, b = found["V1_S1_I1"], x - x.mean(), late - late.mean()
    plain = {k: sum(a[i] * b[i + k] for i in range(200) if 0 <= i + k < 180) / np.sqrt((a * a).sum() * (b * b).sum()) for k in range(-30, 31)}
    assert r.best_lag == max(plain, key=plain.get) == 7
    assert abs(r.best_sync - plain[7]) < 1e-9 and abs(r.sync - plain[0]) < 1e-9
