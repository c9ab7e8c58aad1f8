"""The text-corpus operators against brute force, on small made-up rows with nulls, repeats and long texts."""

from __future__ import annotations

import itertools
import math
import os
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from dyadspark.functions import components
from dyadspark.llm import (
    bpe, hmm, html_text, imatch, licenses, neighbours, packing, simhash, toxicity,
)

VOCABULARY = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "word_bpe_49k.json")
DRAW = random.Random(3)
WORDS = ["the", "of", "river", "stone", "Weiß", "crème", "walking", "don't", "12", "trees,", "o'clock.", "日本"]


def some_text(n: int) -> str:
    return " ".join(DRAW.choice(WORDS) + str(DRAW.randrange(40)) * (DRAW.random() < 0.5) for _ in range(n))


#: Made up for the tests: ordinary, repeated, empty, blank, null, very long, and texts with odd characters.
TEXTS = [*(some_text(n) for n in (1, 2, 5, 40, 80, 80, 300)), some_text(40_000), "", " \t\n", None,
         "a\x1cb\x1d c\x0bd\x85e f", "<|endoftext|>x <|startoftext|>", "ΟΔΟΣ Σ İ é é", "🙂🙂 !!!??? ...", "same text", "same text"]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, "clash", 1.0) for i, t in enumerate(TEXTS)]
    rows += [(15, TEXTS[15], None, None), (None, "no id", None, None)]
    return spark.createDataFrame(rows, "doc_id long, text string, ids string, length double")


def test_encoding_equals_the_library_and_decodes(docs, spark):
    library = Tokenizer.from_file(VOCABULARY)
    found = bpe.decode_ids(bpe.encode_documents(docs, VOCABULARY), VOCABULARY).collect()
    assert len(found) == docs.count()
    texts = dict(enumerate(TEXTS)) | {None: "no id"}
    for r in found:
        wanted = library.encode(texts[r.doc_id] or "", add_special_tokens=False).ids
        assert r.ids == wanted
        assert r.decoded == library.decode(wanted, skip_special_tokens=False)
    assert sorted(bpe.round_trip(docs, VOCABULARY).collect(), key=str) == sorted(found, key=str)
    assert bpe.decode_ids(bpe.encode_documents(docs.limit(0), VOCABULARY), VOCABULARY).count() == 0
    assert bpe.round_trip(docs.limit(0), VOCABULARY).count() == 0


def test_packing_places_every_token_once(docs):
    rows = packing.pack(packing.tokenized_pieces(docs, VOCABULARY), pieces_per_partition=6).toPandas()
    library = Tokenizer.from_file(VOCABULARY)
    total = sum(len(library.encode(t or "", add_special_tokens=False).ids) + 1 for t in [*TEXTS, TEXTS[15], "no id"])
    assert rows.length.sum() == total and rows.length.between(1, 4096).all()
    for _, g in rows.sort_values("offset").groupby("sequence_id"):
        assert (g.offset == g.length.cumsum() - g.length).all() and g.length.sum() <= 4096
    assert packing.pack(packing.tokenized_pieces(docs.limit(0), VOCABULARY)).count() == 0


def test_many_open_pieces_are_not_gathered_in_one_task(spark, monkeypatch):
    monkeypatch.setattr(packing, "MAX_ROUNDS", 1)
    pieces = spark.range(400).selectExpr("id AS doc_id", "2100L + id AS length")  # no two fit one sequence
    rows = packing.pack(pieces, pieces_per_partition=50).toPandas()
    assert sorted(rows.doc_id) == list(range(400)) and rows.sequence_id.nunique() == 400
    assert rows.groupby(rows.sequence_id // 2**28).size().max() < 200


def test_bound_never_exceeds_a_packing():
    for seed in range(40):
        lengths = np.random.default_rng(seed).integers(1, 101, 60)
        sequence, _, used = packing.best_fit(lengths, 100)
        assert np.bincount(sequence, lengths).max() <= 100
        assert packing.sequence_bound(lengths, 100) <= len(used)
    assert packing.sequence_bound(np.array([51, 51, 51]), 100) == 3


def _roots(prints: dict[int, int], bits: int) -> dict[int, int]:
    root = {i: i for i in prints}
    changed = True
    while changed:
        changed = False
        for a in prints:
            for b in prints:
                if (prints[a] ^ prints[b]).bit_count() <= bits and root[a] != root[b]:
                    root[a] = root[b] = min(root[a], root[b])
                    changed = True
    return root


def test_near_fingerprints_link_whatever_the_bucket_size(spark):
    draw = random.Random(5)
    centre, prints = draw.getrandbits(64), {}
    for i in range(260):  # one dense group of near copies among others
        value = centre if i % 3 else draw.getrandbits(64)
        for _ in range(draw.randrange(6)):
            value ^= 1 << draw.randrange(64)
        prints[i] = value
    prints = dict((i, v) for v, i in {v: i for i, v in reversed(prints.items())}.items())
    rows = [(simhash._signed(v), i) for i, v in prints.items()]
    distinct = spark.createDataFrame(rows, "fp long, node long")
    for most in (20_000, 60):
        found = dict(components.connected_components(simhash.near_links(distinct, 4, max_bucket=most)).collect())
        assert {i: found.get(i, i) for i in prints} == _roots(prints, 4)


def test_near_duplicates_of_odd_rows(docs, spark):
    rows = simhash.near_duplicates(docs).collect()
    assert len(rows) == docs.count()
    by_id = {r.doc_id: r for r in rows}
    assert by_id[16].component_id == 15 and by_id[8].fp == by_id[9].fp == by_id[10].fp == 0
    assert by_id[10].component_id == 8
    kept = Counter(r.doc_id for r in simhash.keep_one(docs).collect())
    assert kept[15] == 1 and kept[16] == 0 and kept[None] == 1
    assert simhash.near_duplicates(docs.limit(0)).count() == 0


def test_a_repeated_id_keeps_the_text_that_is_no_copy(spark):
    one, two = some_text(90), some_text(90)
    rows = [(1, one), (5, one), (5, two), (7, one), (8, two)]
    kept = simhash.keep_one(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted(map(tuple, kept)) == [(1, one), (5, two)]


def test_edited_texts_follow_the_next_document(docs, spark):
    ordered = docs.where("doc_id is not null").dropDuplicates(["doc_id"])
    found = {r.doc_id: r.next for r in imatch.with_next(ordered, "doc_id", "text").collect()}
    assert found == {i: TEXTS[(i - 1) % len(TEXTS)] or "" for i in range(len(TEXTS))}
    prints = imatch.fingerprints(docs, imatch.lexicon(docs, min_share=0.05, max_share=0.9), ["text"], ["doc_id"]).collect()
    assert len(prints) == docs.count()
    by_id = {r.doc_id: r.text_print for r in prints}
    assert by_id[15] == by_id[16] and by_id[15] != by_id[3]
    assert imatch.with_next(docs.limit(0), "doc_id", "text").count() == 0


def test_licence_phrases_and_notices(spark):
    notice = ("Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
              "documentation files (the \"Software\"), to deal in the Software without any restriction")
    texts = ["MIT License. mit-license mit licence", "cc by cc by-NC", notice, None, "", "gnu general public", "x"]
    rows = {r.doc_id: r for r in licenses.find_licenses(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()}
    assert [(p.label, p.start) for p in rows[0].places if p.base] == [("mit", 0), ("mit", 2)]
    assert [(p.start, p.end) for p in rows[1].places if p.base] == [(0, 2), (2, 4)]
    assert [p.label for p in rows[2].places] == ["mit"] and not rows[2].places[0].base
    assert [rows[i].places for i in (3, 4, 5, 6)] == [[]] * 4 and rows[3].n_words == 0


def test_short_notice_with_an_added_word(spark):
    texts = ["this is free and open unencumbered software released into the public domain",
             "this is free and good software released to all in the public domain"]
    found = licenses.find_licenses(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    places = {r.doc_id: [(p.label, p.start, p.coverage) for p in r.places] for r in found}
    assert places == {0: [("unlicense", 0, 0.9)], 1: []}


def test_page_text_without_template_and_menus(spark):
    page = ("<html><head><title>t</title></head><body><nav><a>menu {i}</a></nav><div class='ad'>buy {i}</div><article><h1>Head {i}</h1>"
            "<p>Read on</p><p>One &amp; <b>t{i}wo</b>\n three<br>four{i}<p>five{i}<script>var a='</p>';</script></article>"
            "<section id=comments><p>hi {i}</p></section><footer>f {i}</footer>")
    rows = [(i, "http://a.example/x", page.replace("{i}", str(i))) for i in range(12)] + [(90, None, None), (91, "bad", "<p>only <i>te</i>xt")]
    found = {r.page_id: r.text for r in html_text.extract_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert found[3] == "Head 3 One & t3wo three four3 five3"  # "Read on" is the same on every page
    assert found[90] == "" and found[91] == "only text"


@pytest.mark.parametrize(("page", "text"), [
    ('<body class="has-sidebar"><div class="content no-sidebar">kept</div></body>', "kept"),
    ('<div style="overflow:hidden">one</div><div class="overflow-hidden">two</div><p aria-hidden="false">three</p>', "one two three"),
    ('<article class="related"><p data-note="hidden">kept</p></article><div class="hidden md:block">too</div>', "kept too"),
    ('<p>before</p><svg class="icon"/><p>after</p><svg><text>drawn</text></svg>', "before after"),
    ('<p hidden>a</p><p aria-hidden=true>b</p><p style="color:red; display: none">c</p><p class="hidden">d</p><p>kept</p>', "kept"),
    ('<div class="site-footer">a</div><div id="sidebar-left">b</div><div class="box ad">c</div><div role=navigation>d</div>kept', "kept"),
])
def test_only_parts_around_the_article_are_left_out(page, text):
    assert " ".join(html_text.page_blocks(page)[1]) == text


def test_every_query_gets_all_its_neighbours(spark, monkeypatch):
    monkeypatch.setattr(neighbours, "LEAF_VECTORS", 3)  # far smaller leaves than neighbours asked for
    vectors = np.random.default_rng(4).normal(size=(500, 6)).astype(np.float32)
    df = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)], "vec_id long, embedding array<float>")
    asked = df.where("vec_id % 20 == 0")
    found = neighbours.nearest(df, asked, 20, recall=0.5, query_block=7)
    assert {r["count"] for r in found.groupBy("query_id").count().collect()} == {20}
    assert found.count() == found.select("query_id", "vec_id").distinct().count() == 500


def test_scores_of_no_texts(spark):
    assert hmm.score_texts(spark.createDataFrame([], "doc_id long, text string, held boolean"), "held").collect() == []
    held_only = spark.createDataFrame([(1, "a b", True)], "doc_id long, text string, held boolean")
    assert hmm.score_texts(held_only, "held").first().train_tokens == 0
    empty = spark.createDataFrame([(1, None, False), (2, "", False)], "doc_id long, text string, held boolean")
    assert {(r.n_tokens, r.n_known, r.train_tokens) for r in hmm.score_texts(empty, "held").collect()} == {(1, 1, 2)}


def test_every_block_of_documents_is_counted_alike(spark):
    rows = 2 * hmm.BLOCK_ROWS - 1  # made up: as many words as the id's last digit, all known
    words = F.array_join(F.array_repeat(F.lit("Ab"), (F.col("doc_id") % 10).cast("int")), " ")
    df = spark.range(rows).coalesce(1).withColumnRenamed("id", "doc_id").withColumn("text", words).withColumn("held", F.lit(False))
    found = hmm.score_texts(df, "held").select("doc_id", "n_tokens", "n_known", "train_tokens").collect()
    total = sum(i % 10 + 1 for i in range(rows))
    assert sorted(map(tuple, found)) == [(i, i % 10 + 1, i % 10 + 1, total) for i in range(rows)]


def expected_by_hand(model: hmm.Model, symbols: list[int]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Expected first states, moves and emissions, summed over every path of states."""
    states, weight = len(model.start), 0.0
    start, moves, emitted = np.zeros(states), np.zeros((states, states)), np.zeros_like(model.emit)
    for path in itertools.product(range(states), repeat=len(symbols)):
        p = model.start[path[0]] * np.prod([model.move[a, b] for a, b in itertools.pairwise(path)])
        p *= np.prod([model.emit[s, k] for s, k in zip(symbols, path, strict=True)])
        weight += p
        start[path[0]] += p
        for a, b in itertools.pairwise(path):
            moves[a, b] += p
        for s, k in zip(symbols, path, strict=True):
            emitted[s, k] += p
    return start / weight, moves / weight, emitted / weight


def test_baum_welch_counts_sum_over_all_state_paths():
    draw = np.random.default_rng(6)
    model = hmm.Model(draw.dirichlet([1, 1]), draw.dirichlet([1, 1], 2), draw.random((hmm.SYMBOLS, 2)))
    texts = [[0, 3, 1, 1], [2, 0], [5]]
    windows = np.array([t + [hmm.SYMBOLS] * (4 - len(t)) for t in texts]).T
    found = hmm.expected_counts(model, windows, np.ones(3, bool))
    for got, parts in zip(found, zip(*(expected_by_hand(model, t) for t in texts), strict=True), strict=True):
        assert np.allclose(got, sum(parts), atol=1e-4)


def test_neighbours_equal_brute_force_on_few_vectors(spark):
    draw = np.random.default_rng(1)
    vectors = draw.normal(size=(400, 8)).astype(np.float32)
    vectors[100:250] = vectors[100]  # a third are copies
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    odd = [(900, None), (901, [0.0] * 8), (902, [float("nan")] * 8), (903, [None] * 8), (904, [1.0])]
    df = spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>")
    found = neighbours.nearest(df, df.where("vec_id % 20 == 0"), 5, recall=1.0).toPandas()
    exact = vectors.astype(float) @ vectors.astype(float).T
    right = 0
    for q, g in found.groupby("query_id"):
        others = np.array([i for i in range(400) if i != q])
        wanted = others[np.lexsort((others, -exact[q, others]))[:5]]
        right += len(set(wanted) & set(g.vec_id))
        assert np.allclose(g.score, exact[q, g.vec_id])
    assert found.query_id.nunique() == 20 and right >= 0.9 * 100


def test_language_model_scores(spark):
    rows = [(i, " ".join(DRAW.choice(["a", "b", "c", f"w{DRAW.randrange(60)}"]) for _ in range(DRAW.randrange(60))), i % 5 == 0) for i in range(150)]
    rows += [(200, None, True), (201, "", False), (None, "A a\tb", None)]
    found = hmm.score_texts(spark.createDataFrame(rows, "doc_id long, text string, held boolean"), "held").collect()
    train = Counter(w for _, t, h in rows if h is False for w in [*(t or "").lower().split(), None])
    n, v = sum(train.values()), len(train)
    texts = {i: (t or "").lower().split() + [None] for i, t, _ in rows}
    assert len(found) == len(rows)
    for r in found:
        words = texts[r.doc_id]
        assert (r.n_tokens, r.n_known, r.train_tokens) == (len(words), sum(train[w] > 0 for w in words), n)
        assert math.isclose(r.base_score, sum(math.log10((train[w] + 0.1) / (n + 0.1 * (v + 1))) for w in words), rel_tol=1e-9)
        assert math.isfinite(r.score) and r.score < 0


def test_forward_recursion_sums_over_all_state_paths():
    draw = np.random.default_rng(2)
    model = hmm.Model(draw.dirichlet([1, 1]), draw.dirichlet([1, 1], 2), draw.dirichlet([1] * 4, 2).T)
    texts = [[0, 3, 1], [2], [1, 1, 0, 3, 2]]
    found = hmm.forward(model, np.array(sum(texts, [])), np.array([3, 1, 5]))
    for text, score in zip(texts, found, strict=True):
        total = 0.0
        for path in np.ndindex(*[2] * len(text)):
            p = model.start[path[0]] * model.emit[text[0], path[0]]
            for t in range(1, len(text)):
                p *= model.move[path[t - 1], path[t]] * model.emit[text[t], path[t]]
            total += p
        assert math.isclose(score, math.log10(total), rel_tol=1e-9)


def test_copies_do_not_exceed_the_training_sample(spark):
    copies = spark.range(3000).selectExpr("id AS doc_id", "concat('text ', id % 3) AS text", "0 AS toxic")
    rows = toxicity.training_rows(copies, ["toxic"], max_rows=600).toPandas()
    assert 450 < len(rows) < 750 and rows.text.nunique() == 3
    assert (rows.groupby("text")._fold.nunique() == 1).all()
