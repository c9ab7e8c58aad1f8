"""Spelling variants against plain edit distances."""

from __future__ import annotations

import random
import re
from collections import Counter

from dyadspark.llm.spelling import count_words, near_words, one_edit_apart, spelling_forms, spelling_variants


def near(a: str, b: str) -> bool:
    """Whether one inserted, deleted or replaced letter turns ``a`` into ``b``."""
    if abs(len(a) - len(b)) > 1 or a == b:
        return False
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b, strict=True)) == 1
    short, long = sorted((a, b), key=len)
    return any(long[:i] + long[i + 1:] == short for i in range(len(long)))


def some_words(n: int, letters: str, low: int, high: int, seed: int) -> list[str]:
    rng = random.Random(seed)
    return sorted({"".join(rng.choices(letters, k=rng.randint(low, high))) for _ in range(n)})


def test_scan_of_a_sorted_list():
    for seed in range(20):
        words = some_words(150, "abé", 1, 7, seed)
        found = list(one_edit_apart(words, list(range(len(words)))))
        assert len(found) == len(set(found))
        assert set(found) == {(i, j) for i, a in enumerate(words) for j, b in enumerate(words) if near(a, b)}


def test_near_words_in_small_and_divided_blocks(spark):
    words = some_words(300, "abcÿ", 1, 9, 5) + ["a" * 400, "a" * 401]
    df = spark.createDataFrame([(w, i) for i, w in enumerate(words)], "word string, n long")
    expected = {(a, b, j) for a in words for j, b in enumerate(words) if near(a, b)}
    for size in (10_000, 12):
        found = [tuple(r) for r in near_words(df, size).collect()]
        assert len(found) == len(expected) and set(found) == expected


def test_forms_and_roots(spark):
    counts = {"colour": 40, "color": 90, "colou": 3, "colouur": 5, "coloour": 20, "colouurs": 2, "other": 3, "tower": 6, "towel": 12, "towed": 12}
    df = spark.createDataFrame(list(counts.items()), "word string, n long")
    found = {r.word: r for r in spelling_forms(df).collect()}
    assert set(found) == set(counts)
    for word, r in found.items():
        around = [w for w in counts if near(w, word)]
        best = min(around, key=lambda w: (-counts[w], w), default=None)
        form = best if best and counts[best] >= 2 * counts[word] else None
        assert (r.form, r.n_near, r.form_n, r.n) == (form, len(around), form and counts[form], counts[word])
        root = word
        while found[root].form:
            root = found[root].form
        assert r.root == root
    assert found["colouurs"].root == "color" and found["tower"].form == "towed"


def test_words_of_whole_texts(spark):
    texts = ["Straße, STRASSE straßen; Éclair éclair ÉCLAIR×2", None, "", "x" * 5000 + " house " * 3, "houses " * 3 + "Houſe", "a1b2 wörd_wörd wörd"]
    df = spark.createDataFrame([(t, i) for i, t in enumerate(texts)] * 2, "text string, word int")
    lower = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    expected = Counter(w for t in texts if t for w in re.findall("[A-Za-zÀ-ÿ]+", t.translate(lower)))
    assert dict(count_words(df, min_length=1, min_count=1).collect()) == {w: 2 * n for w, n in expected.items()}
    assert {r.word: r.form for r in spelling_variants(df).collect()} == {"house": None, "houses": None}
    assert spelling_variants(df.limit(0)).collect() == []
