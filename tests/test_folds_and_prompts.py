"""Folds, prompt checks and refresh plans against plain Python, on made-up rows and on the tables."""

from __future__ import annotations

import json
import math
import re
from collections import Counter, defaultdict
from datetime import datetime

from dyadspark.operators import dialogue, folds, manifest
from dyadspark.plans import jobs
from dyadspark.sources.tables import read_table

WHOLE = re.compile(r"(V\d+)_(S\d+)_(I\d+)_(P\d+)", re.A)


def test_folds_share_nobody(spark, sf01):
    filelist = read_table(spark, sf01, "filelist")
    lines = [(m, r.split) for r in filelist.collect() if (m := WHOLE.fullmatch(r.file_id))]
    root: dict[str, str] = {}

    def top(x):
        while root.setdefault(x, x) != x:
            x = root[x]
        return x

    people, splits = defaultdict(set), defaultdict(set)
    for m, _ in lines:
        people["_".join(m.groups()[:3])].add(f"{m[1]}_{m[4]}")
    for group in people.values():
        for p in group:
            a, b = sorted((top(p), top(min(group))))
            root[b] = a
    for m, split in lines:
        splits[top(f"{m[1]}_{m[4]}")] |= {split} - {None}
    found = folds.speaker_disjoint_folds(filelist.union(filelist), 4).collect()
    size, persons = Counter(top(min(g)) for g in people.values()), Counter(map(top, list(root)))
    assert {(r.interaction_key, r.group_id, r.n_people, r.n_conversations, tuple(r.splits)) for r in found} == {
        (key, g := top(min(group)), persons[g], size[g], tuple(sorted(splits[g]))) for key, group in people.items()}
    assert len({(r.group_id, r.fold) for r in found}) == len(size) and len(found) == len(people)
    assert max(Counter(r.fold for r in found).values()) <= len(people) / 4 + max(size.values()) and {r.fold for r in found} <= set(range(4))


def test_folds_of_single_people(spark):
    rows = [(f"V1_S1_I{i}_P{i}", "train" if i % 2 else None) for i in range(40)] + [("V1_S1_I1_P1x", "dev")]
    found = folds.speaker_disjoint_folds(spark.createDataFrame(rows, "file_id string, split string")).collect()
    assert Counter(r.fold for r in found) == {i: 8 for i in range(5)}
    assert folds.speaker_disjoint_folds(spark.createDataFrame([], "file_id string, split string")).collect() == []


def test_prompts_that_fit_better(spark):
    prompts = {"01": "Talk about the river, the RIVER!", "02": "Talk about école trips", "03": None, "04": "Talk", "05": "the sea"}
    said = {"I01": ["an École", "trips 2x"], "I02": ["the école"], "I03": ["river"], "I04": ["zzz"], "I05": ["..."]}
    docs = [(f"a/b/metadata/transcript/V1_S1_{i}_P1.jsonl", "\n".join(json.dumps({"start": n, "end": n, "text": t}) for n, t in enumerate(lines)))
            for i, lines in said.items()]
    catalog = [(f"V1_S1_I{h}_P1",) for h in ("01", "02", "03", "04")] + [("V1_S2_I05_P1",), ("V1_S1_I05_P1x",)]
    found = {r.interaction_key[-3:]: r for r in dialogue.prompt_mismatch(
        spark.createDataFrame(docs, "object_key string, body string"), spark.createDataFrame(catalog, "file_id string"),
        spark.createDataFrame([*prompts.items(), ("02", "Talk")], "prompt_hash string, prompt_text string")).collect()}
    words = {h: set(re.findall(r"[^\W\d_]+", t.lower())) for h, t in prompts.items() if t}
    weight = {w: math.log(len(words) / sum(w in v for v in words.values())) ** 2 for v in words.values() for w in v}

    def score(i, h):
        own = {w for t in said[i] for w in re.findall(r"[^\W\d_]+", t.lower())}
        norm = math.sqrt(sum(weight.get(w, 0) for w in own) * sum(weight[w] for w in words[h]))
        return round(sum(weight[w] for w in own & words[h]) / norm, 6) if norm else 0.0

    assert set(found) == {"I01", "I02", "I03", "I04"}
    for i, r in found.items():
        scores = {h: score(i, h) for h in ("01", "02", "04")}
        best = min(scores, key=lambda h: (-scores[h], h != i[1:], h))
        assert (r.best_prompt, r.best_score, r.own_score) == (best, scores[best], scores.get(i[1:]))
        assert r.suspect == (None if i == "I03" else best != i[1:])


def test_files_to_fetch_again(spark):
    t = [datetime(2025, 1, d) for d in (1, 2, 3)]
    one, two = "V1_S1_I1_P1", "V1_S1_I1_P2"
    local = [(f"/x/a/b/0001/0002/{one}.wav", t[1]), (f"/x/a/b/0001/0002/{one}.json", t[1]), ("/x/a/b/0001/0002/notes.txt", t[0]), (f"/x/a/b/0001/0002/{two}.mp4", t[2])]
    store = [(f"a/b/audio/{one}.wav", t[1], 5), (f"a/b/metadata/vad/{one}.jsonl", t[2], 7), (f"a/b/annotations/x/{one}.json", t[0], 1), (f"a/b/movement/y/{one}.npy", t[0], 9),
             (f"a/b/movement/y/{one}.npy.part", t[0], 9), (f"a/c/audio/{two}.wav", t[2], 3), ("a/b/0001/0002.tar", t[2], 99), (f"a/b/video/{two}.mp4", t[2], 4)]
    registry = [("audio", None, "wav"), ("video", None, "mp4"), ("metadata", "vad", "jsonl"), ("annotations", "x", "json"), ("movement", "y", "npy")]
    found = manifest.local_refresh_plan(
        spark.createDataFrame(local, "path string, modified timestamp"), spark.createDataFrame(store, "object_key string, modified timestamp, size_bytes long"),
        spark.createDataFrame(registry, "asset_group string, feature string, ext string")).collect()
    assert sorted(map(tuple, found)) == [(f"/x/a/b/0001/0002/{one}.json", one, "stale", 2, 1, 8), (f"/x/a/b/0001/0002/{one}.npz", one, "missing", 1, 1, 9)]


def test_jobs_on_the_tables(spark, sf01, odd):
    for name in ("turn_taking", "dialogue_transcripts", "personality_and_talk", "prompt_mismatch", "speaking_arousal", "partner_arousal", "local_refresh_plan"):
        assert getattr(jobs, name)(spark, sf01).count() > 0, name
        getattr(jobs, name)(spark, odd).collect()
