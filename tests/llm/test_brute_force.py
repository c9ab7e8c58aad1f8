"""Text operators against plain, slow versions of what they compute, on made-up texts."""

from __future__ import annotations

import itertools
import math
import os
import random
import re
import struct
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
import xxhash
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from dyadspark.llm import imatch, licenses, packing, simhash, toxicity

VOCABULARY = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "word_bpe_49k.json")
DRAW = random.Random(11)


def drawn(words: list[str], n: int) -> str:
    return " ".join(DRAW.choice(words) for _ in range(n))


@pytest.mark.skipif(not os.path.exists(VOCABULARY), reason="TOKENIZER_DIR is not set")
def test_pieces_are_cuts_of_the_token_ids(spark):
    texts = [drawn(["river", "stones,", "Weiß", "日本", "don't"], n) for n in (1, 12, 13, 60, 200)] + ["", None]
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    tokenizer = Tokenizer.from_file(VOCABULARY)
    expected = set()
    for i, text in enumerate(texts):
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids + [1]
        for piece, start in enumerate(range(0, len(ids), 40)):
            part = ids[start:start + 40]
            expected.add((i, piece, start, len(part), zlib.crc32(b"".join(struct.pack("<I", x) for x in part))))
    assert {tuple(r) for r in packing.tokenized_pieces(df, VOCABULARY, capacity=40).collect()} == expected


def test_fingerprint_bits_follow_the_majority_of_shingles():
    texts = [drawn(["A", "b", "ÉÉ", "c.", "d e"], n) for n in (1, 3, 4, 5, 9, 70)] + ["x\x0by\x1cz  w\tq", " \t", "", None]
    for text in texts:
        lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        words = re.findall(r"[^\x20\x09-\x0D]+", lower)
        shingles = [" ".join(words[i:i + 4]) for i in range(max(1, len(words) - 3))] if words else []
        hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
        assert simhash.simhash(text) == sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_fingerprints_agree_where_the_terms_of_a_subset_do(spark):
    words = [f"w{i}" for i in range(400)]
    texts = [drawn(words[:40 + 6 * i], 5 + 2 * i) for i in range(60)]
    texts += [" ".join(reversed(texts[30].split())), texts[40] + " w0 W1, w2", "only here", "here only", "", None]
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    terms = [set(re.findall(r"\w+", (t or "").lower())) for t in texts]
    found = Counter(itertools.chain.from_iterable(terms))
    kept = {w for w, n in found.items() if 0.05 * len(texts) <= n <= 0.4 * len(texts)}
    every = spark.createDataFrame([(w,) for w in found], "word string").select("word", F.xxhash64("word").alias("term"))
    named = {r.word: r for r in every.withColumn("subset", imatch.subset(F.col("term"))).collect()}
    lexicon = imatch.lexicon(df, min_share=0.05, max_share=0.4)
    assert {tuple(r) for r in lexicon.collect()} == {(named[w].term, named[w].subset) for w in kept if named[w].subset is not None}

    prints = {r.doc_id: r.text_print for r in imatch.fingerprints(df, lexicon, ["text"], ["doc_id"]).collect()}
    own = [[{w for w in t & kept if named[w].subset == s} for s in range(imatch.SUBSETS)] for t in terms]
    with_terms = [i for i, sets in enumerate(own) if any(sets)]
    assert len(with_terms) > 40
    for i, j in itertools.combinations(with_terms, 2):
        assert [a == b for a, b in zip(prints[i], prints[j], strict=True)] == [a == b for a, b in zip(own[i], own[j], strict=True)]
    # Texts without lexicon terms are told apart by all their terms; empty ones have none.
    assert prints[30] == prints[60] and prints[62] == prints[63] and all(prints[62])
    assert prints[64] == prints[65] == [0] * imatch.SUBSETS

    pairs = spark.createDataFrame([(prints[i], prints[j]) for i, j in ((30, 60), (40, 61), (5, 50), (64, 65), (64, 30))],
                                  "a array<int>, b array<int>")
    for a, b, near in pairs.select("a", "b", imatch.likeness(F.col("a"), F.col("b"))).collect():
        used = [(x, y) for x, y in zip(a, b, strict=True) if x or y]
        assert math.isclose(near, sum(x == y for x, y in used) / len(used) if used else 1.0)


def test_phrases_stand_where_their_words_do(spark):
    words = sorted({w for p in licenses.PHRASES for w in p.split()} | {"x"})
    texts = [drawn(words, n) for n in (0, 1, 2, 3, 30, 300, 3000)] + [drawn(["cc", "by", "mit", "license"], 200)]
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    for row in licenses.find_licenses(df).collect():
        split = texts[row.doc_id].split()
        expected = [(label, at) for phrase, label in licenses.PHRASES.items() for at in range(len(split))
                    if split[at:at + len(phrase.split())] == phrase.split()]
        assert sorted((p.label, p.start) for p in row.places if p.base) == sorted(expected)
        assert row.n_words == len(split)


def test_later_links_learn_from_models_that_did_not_see_the_row(spark, monkeypatch):
    # Made-up labels: "grumf..." words are rude; "zonk" stands only in copies of one text, which share a fold.
    words = ["the", "of", "river", "stone", "old", "runs"]
    rows = [(f"{drawn(words, 20)} {i}", 0, 0) for i in range(300)]
    rows += [(f"{drawn(words, 20)} grumf {i}", 1, i % 2) for i in range(40)] + [("a zonk by the river", 1, 1)] * 6
    calls, fit = [], toxicity._logistic
    monkeypatch.setattr(toxicity, "_logistic", lambda x, y: calls.append((x, y, fit(x, y))) or calls[-1][2])
    df = spark.createDataFrame(rows, "text string, rude int, toxic int")
    chain = toxicity.train_chain(df, ["rude", "toxic"])
    folds, (own, rude, _), (later, _, _) = calls[:toxicity.FOLDS], calls[toxicity.FOLDS], calls[-1]
    assert sum(len(own) - len(x) for x, _, _ in folds) == len(own) == len(later) == len(rows)
    earlier = later[:, -1]
    each = np.stack([1 / (1 + np.exp(-np.clip(own @ w, -30, 30))) for _, _, w in folds])
    assert np.isclose(each, earlier).any(0).all()
    alone = (rude == 1) & (own[:, 4] == 0)
    assert alone.sum() == 6 and earlier[alone].max() < 0.5 < earlier[(rude == 1) & ~alone].min()
    new = spark.createDataFrame([(1, "a zonk by the river")], "doc_id long, text string")
    assert toxicity.classify(new, chain).first().rude > 0.5
