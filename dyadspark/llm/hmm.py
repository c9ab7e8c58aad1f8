"""Language-model scores of whole texts from a hidden Markov model over words.

Latent states emit symbols. Frequent words are symbols of their own; any other word is the symbol of
its spelling class, followed by the word's share of that class, discounted so that one unseen word per
class has its part. Probabilities of all words and the end therefore sum to one after any beginning.

Word counts cover the whole training corpus. A block of documents keeps numbers of its own for its
words, and only the block's distinct words meet the corpus counts in a join; the texts stay in place. The
states are trained by Baum-Welch: every task adds up expected counts over its blocks, Spark sums them
by symbol, and the driver sees one row per symbol. The scaled forward recursion then gives every
text's exact likelihood.
"""

from __future__ import annotations

import os
import uuid
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dyadspark.llm.bpe import steps
from dyadspark.llm.staging import stage

STATES = 8
WORDS = 16_384
CLASSES = 2048
END = WORDS + CLASSES
SYMBOLS = END + 1
WINDOW = 128
WARM_WINDOWS = 6000
WARM_PASSES = 15
PASSES = 3
BLOCK_ROWS = 5000
BLOCK_BYTES = 16 << 20


def word_key(word: bytes) -> int:
    """A word's hash; its lowest bits are its class, shared by words that begin and end alike."""
    return xxhash.xxh3_64_intdigest(word) // CLASSES * CLASSES + xxhash.xxh32_intdigest(word[:2] + b" " + word[-1:]) % CLASSES


def number_words(df: DataFrame, id_col: str, text_col: str, held_col: str) -> DataFrame:
    """One row per block of documents: ids, word positions as numbers into the block's own list of
    distinct words, and for each of those its key and count in training texts."""
    kind = df.schema[id_col].dataType.simpleString()

    def run(batches):
        for b in steps(batches, BLOCK_ROWS, BLOCK_BYTES):
            # Trimmed first: Arrow's ascii_lower misreads a cast slice, which the trimmed copy no longer is.
            text = pc.ascii_lower(pc.ascii_trim_whitespace(pc.fill_null(b.column(1), "").cast(pa.large_string())))
            split = pc.ascii_split_whitespace(text)
            coded = split.flatten().dictionary_encode()
            codes = coded.indices.to_numpy()
            n = np.diff(split.offsets.to_numpy())
            empty = (pc.binary_length(text).to_numpy(zero_copy_only=False) == 0)
            keep = np.repeat(~empty, n)
            codes, n = codes[keep], np.where(empty, 0, n)
            held = b.column(2).to_numpy(zero_copy_only=False).astype(bool)
            words = coded.dictionary.cast(pa.large_binary()).to_numpy(zero_copy_only=False).tolist()
            count = np.bincount(codes[np.repeat(~held, n)], minlength=len(words))
            keys = np.array([word_key(w) for w in words], np.uint64).view(np.int64)
            def one(x):
                return pa.array([x])

            yield pa.RecordBatch.from_arrays([
                one(uuid.uuid4().int >> 65), pa.ListArray.from_arrays(pa.array([0, b.num_rows], pa.int32()), b.column(0)),
                one(held.tolist()), one(n.astype(np.int32).tobytes()), one(codes.astype(np.int32).tobytes()),
                pa.ListArray.from_arrays(pa.array([0, len(words)], pa.int32()), pa.array(keys)),
                pa.ListArray.from_arrays(pa.array([0, len(words)], pa.int32()), pa.array(count.astype(np.int32)))],
                ["block", "ids", "held", "lengths", "codes", "words", "counts"])

    return df.select(id_col, text_col, F.coalesce(held_col, F.lit(True)).alias("held")).mapInArrow(
        run, f"block long, ids array<{kind}>, held array<boolean>, lengths binary, codes binary, words array<long>, counts array<int>")


@dataclass(frozen=True)
class Corpus:
    """Totals of the training texts, and each class's tokens, distinct words and discount."""

    tokens: int
    distinct: int
    texts: int
    class_tokens: np.ndarray
    class_words: np.ndarray
    discount: float

    def end_score(self) -> float:
        """The unigram model's log10 probability of an end."""
        return float(np.log10((self.texts + 0.1) / (self.tokens + 0.1 * (self.distinct + 1))))

    def word_scores(self, symbol: np.ndarray, count: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Of each distinct word, the unigram model's log10 probability and that within its symbol."""
        base = np.log10((count + 0.1) / (self.tokens + 0.1 * (self.distinct + 1)))
        within = np.zeros(len(symbol))
        rare = symbol >= WORDS
        group, c = symbol[rare] - WORDS, count[rare]
        total = self.class_tokens[group]
        share = np.where(c > 0, c - self.discount, self.discount * self.class_words[group]) / np.maximum(total, 1)
        within[rare] = np.log10(np.where(total > 0, share, 1.0))
        return base, within


@dataclass
class Model:
    """Start, transition and emission probabilities (symbols by states)."""

    start: np.ndarray
    move: np.ndarray
    emit: np.ndarray

    def settled(self) -> np.ndarray:
        """The states' shares in a long text."""
        p = np.full(len(self.start), 1 / len(self.start))
        for _ in range(200):
            p = p @ self.move
        return p / p.sum()


def expected_counts(model: Model, windows: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Baum-Welch counts of starts, moves and emissions over ``windows`` (time by window).

    Windows are filled up with the symbol ``SYMBOLS``. Those that do not open a text start from the
    settled shares of the states.
    """
    states = len(model.start)
    emit = np.vstack([model.emit, np.ones(states)]).astype(np.float32)
    move = model.move.astype(np.float32)
    steps, n = windows.shape
    ahead, scale = np.empty((steps, n, states), np.float32), np.empty((steps, n, 1), np.float32)
    now = np.where(first[:, None], model.start, model.settled()).astype(np.float32)
    for t in range(steps):
        now = (now @ move if t else now) * emit[windows[t]]
        scale[t] = now.sum(1, keepdims=True)
        now /= scale[t]
        ahead[t] = now
    back, moves = np.ones((n, states), np.float32), np.zeros((states, states))
    for t in range(steps - 1, -1, -1):
        share = emit[windows[t]] * back / scale[t]
        ahead[t] *= back
        if t:
            # ahead[t - 1] still holds the forward part alone.
            moves += ahead[t - 1].T @ (share * (windows[t] < SYMBOLS)[:, None])
            back = share @ move.T
    symbols, shares = windows.ravel(), ahead.reshape(-1, states)
    emitted = np.column_stack([np.bincount(symbols, shares[:, k], SYMBOLS + 1)[:SYMBOLS] for k in range(states)])
    return ahead[0][first].sum(0).astype(float), moves * model.move, emitted


def improved(start: np.ndarray, moves: np.ndarray, emitted: np.ndarray) -> Model:
    """The model that fits expected counts best, smoothed a little towards their averages."""
    share = (emitted.sum(1) + 1e-3) / (emitted.sum() + 1e-3 * SYMBOLS)
    weight = max(1.0, 1e-4 * emitted.sum())
    return Model((start + 0.1) / (start + 0.1).sum(), (moves + 0.1) / (moves + 0.1).sum(1, keepdims=True),
                 (emitted + weight * share[:, None]) / (emitted.sum(0) + weight))


def _windows(symbols: np.ndarray, lengths: np.ndarray, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The wanted texts cut into windows (time by window), and which of them open a text."""
    starts = (np.cumsum(lengths) - lengths)[wanted]
    n = lengths[wanted]
    parts = -(-n // WINDOW)
    number = np.arange(parts.sum()) - np.repeat(np.cumsum(parts) - parts, parts)
    begin, end = np.repeat(starts, parts) + WINDOW * number, np.repeat(starts + n, parts)
    at = begin[None, :] + np.arange(WINDOW)[:, None]
    return np.where(at < end, symbols[np.minimum(at, len(symbols) - 1)], SYMBOLS).astype(np.int64), number == 0


def forward(model: Model, symbols: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The log10 probability of each whole text by the scaled forward recursion, all texts abreast."""
    order = np.argsort(-lengths, kind="stable")
    starts, n = (np.cumsum(lengths) - lengths)[order], lengths[order]
    running = np.searchsorted(-n, -np.arange(int(n.max(initial=0))), side="left")
    total, now = np.zeros(len(n)), np.tile(model.start, (len(n), 1))
    for t, m in enumerate(running.tolist()):
        now = (now[:m] @ model.move if t else now[:m]) * model.emit[symbols[starts[:m] + t]]
        scale = now.sum(1)
        now /= scale[:, None]
        total[:m] += np.log10(scale)
    out = np.empty(len(n))
    out[order] = total
    return out


def _read(b: pa.RecordBatch):
    for symbols, lengths, held in zip(b.column("symbols"), b.column("lengths"), b.column("held"), strict=True):
        yield (np.frombuffer(symbols.as_py(), np.uint16), np.frombuffer(lengths.as_py(), np.int32).astype(np.int64),
               np.array(held.as_py(), bool))


def _train(encoded: DataFrame, texts: int, tokens: int) -> Model:
    """States found on a bounded number of windows, then trained on all of them."""
    rng = np.random.default_rng(11)
    share = min(1.0, WARM_WINDOWS / max(1, texts + tokens / WINDOW))

    def sample(batches):
        for b in batches:
            for symbols, lengths, held in _read(b):
                windows, first = _windows(symbols, lengths, np.flatnonzero(~held))
                keep = np.random.default_rng(len(symbols)).random(len(first)) < share
                yield pa.RecordBatch.from_arrays([pa.array([np.ascontiguousarray(windows[:, keep].T).astype(np.uint16).tobytes()]),
                                                  pa.array([first[keep].tobytes()])], ["windows", "first"])

    some = encoded.select("symbols", "lengths", "held").mapInArrow(sample, "windows binary, first binary").collect()
    windows = np.concatenate([np.empty(0, np.uint16), *(np.frombuffer(r["windows"], np.uint16) for r in some)]).reshape(-1, WINDOW).T.astype(np.int64)
    first = np.concatenate([np.empty(0, bool), *(np.frombuffer(r["first"], bool) for r in some)])
    usual = np.bincount(windows.ravel(), minlength=SYMBOLS + 1)[:SYMBOLS] + 0.01
    emitted = usual[:, None] * rng.gamma(1.0, size=(SYMBOLS, STATES))
    model = improved(np.ones(STATES), np.eye(STATES) * 20 + 1, emitted)
    for _ in range(WARM_PASSES if windows.shape[1] else 0):
        model = improved(*expected_counts(model, windows, first))

    names = [f"s{k}" for k in range(STATES)]
    for _ in range(PASSES):
        shared = encoded.sparkSession.sparkContext.broadcast(model)

        def count(batches, shared=shared):
            start, moves, emitted = np.zeros((1, STATES)), np.zeros((STATES, STATES)), np.zeros((SYMBOLS, STATES))
            for b in batches:
                for symbols, lengths, held in _read(b):
                    wanted = np.flatnonzero(~held)
                    for part in np.array_split(wanted, max(1, int(lengths[wanted].sum()) // 400_000)):
                        w, f = _windows(symbols, lengths, part)
                        for at in range(0, w.shape[1], 4096):
                            s, m, e = expected_counts(shared.value, w[:, at:at + 4096], f[at:at + 4096])
                            start, moves, emitted = start + s, moves + m, emitted + e
            table = np.vstack([start, moves, emitted])
            used = np.flatnonzero(table.any(1))
            yield pa.RecordBatch.from_arrays([pa.array(used), *(pa.array(table[used, k]) for k in range(STATES))], ["row", *names])

        sums = (encoded.select("symbols", "lengths", "held").mapInArrow(count, "row long, " + ", ".join(f"{c} double" for c in names))
                .groupBy("row").agg(*(F.sum(c).alias(c) for c in names)).collect())
        table = np.zeros((1 + STATES + SYMBOLS, STATES))
        for r in sums:
            table[r["row"]] = r[1:]
        model = improved(table[0], table[1:1 + STATES], table[1 + STATES:])
    return model


def score_texts(df: DataFrame, held_col: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Scores of every whole text, one row per input row, by a model of the rows not held out.

    ``id_col, held_out, n_tokens, n_known, train_tokens, base_score, score``: ``base_score`` is an
    add-0.1 unigram model over the same tokens, ``score`` the hidden Markov model, both log10. Words
    end at ASCII white space and A-Z are lower-cased; each text has one end token. A null text is
    empty; a null in ``held_col`` counts as held out. Repeated rows and null ids are kept.
    """
    kind = df.schema[id_col].dataType.simpleString()
    blocks = stage(number_words(df, id_col, text_col, held_col), "blocks")
    found = blocks.select("block", F.posexplode(F.arrays_zip("words", "counts")).alias("at", "w")).select(
        "block", "at", F.col("w.words").alias("word"), F.col("w.counts").alias("n"))
    words = stage(found.groupBy("word").agg(F.sum("n").cast("int").alias("c")), "word_counts")
    texts = blocks.agg(F.sum(F.size(F.filter("held", lambda h: ~h)))).first()[0] or 0
    top = df.sparkSession.createDataFrame(
        [(r["word"], i) for i, r in enumerate(words.where("c > 1").orderBy(F.desc("c"), "word").limit(WORDS).collect())],
        "word long, symbol int")
    corpus = _totals(words, top, texts)
    counted = found.select("block", "at", "word").join(words, "word").join(F.broadcast(top), "word", "left").select(
        "block", "at", "c", F.coalesce("symbol", WORDS + F.col("word").bitwiseAND(CLASSES - 1)).cast("int").alias("symbol"))
    shared = df.sparkSession.sparkContext.broadcast(corpus)

    def encode(ours: pa.Table, theirs: pa.Table) -> pa.Table:
        codes, lengths = (np.frombuffer(theirs[c][0].as_py(), np.int32) for c in ("codes", "lengths"))
        symbol, count = np.zeros(len(ours), np.int32), np.zeros(len(ours), np.int32)
        at = ours["at"].to_numpy()
        symbol[at], count[at] = ours["symbol"].to_numpy(), ours["c"].to_numpy()
        base, within = shared.value.word_scores(symbol, count)
        row = np.repeat(np.arange(len(lengths), dtype=np.int32), lengths)
        # An end token closes every text.
        symbols = np.full(len(codes) + len(lengths), END, np.uint16)
        symbols[np.arange(len(codes)) + row] = symbol[codes]
        end, known = shared.value.end_score(), int(texts > 0)

        def total(per_word: np.ndarray) -> np.ndarray:
            return np.bincount(row, per_word[codes], len(lengths)).astype(per_word.dtype)

        def one(values: np.ndarray) -> pa.Array:
            return pa.ListArray.from_arrays(pa.array([0, len(values)], pa.int32()), pa.array(values))

        return pa.table({"ids": theirs["ids"], "held": theirs["held"], "lengths": pa.array([(lengths + 1).astype(np.int32).tobytes()]),
                         "symbols": pa.array([symbols.tobytes()]), "known": one(total((count > 0).astype(np.int64)) + known),
                         "base": one(total(base) + end), "within": one(total(within))})

    encoded = stage(
        counted.groupBy("block").cogroup(blocks.select(F.col("block").alias("of"), "ids", "held", "lengths", "codes").groupBy("of"))
        .applyInArrow(encode, f"ids array<{kind}>, held array<boolean>, lengths binary, symbols binary, known array<long>, "
                              "base array<double>, within array<double>"), "encoded")
    model = df.sparkSession.sparkContext.broadcast(_train(encoded, texts, corpus.tokens))

    def score(batches):
        for b in batches:
            for i, (symbols, lengths, held) in enumerate(_read(b)):
                ids, known, base, within = (b.column(c)[i].values for c in ("ids", "known", "base", "within"))
                yield pa.RecordBatch.from_arrays(
                    [ids, pa.array(held), pa.array(lengths), known, pa.array(np.full(len(lengths), corpus.tokens)), base,
                     pa.array(forward(model.value, symbols, lengths) + within.to_numpy())],
                    [id_col, "held_out", "n_tokens", "n_known", "train_tokens", "base_score", "score"])

    return encoded.mapInArrow(score, f"`{id_col}` {kind}, held_out boolean, n_tokens long, n_known long, train_tokens long, "
                                     "base_score double, score double")


def _totals(words: DataFrame, top: DataFrame, texts: int) -> Corpus:
    """Totals over all words, and over each class's words that are no symbols themselves."""
    seen = F.count(F.when(F.col("c") > 0, 1))
    tokens, distinct, once, twice = words.agg(F.sum("c"), seen, F.count(F.when(F.col("c") == 1, 1)), F.count(F.when(F.col("c") == 2, 1))).first()
    class_tokens, class_words = np.zeros(CLASSES), np.zeros(CLASSES)
    rest = words.join(F.broadcast(top), "word", "left_anti")
    for k, t, w in rest.groupBy(F.col("word").bitwiseAND(CLASSES - 1)).agg(F.sum("c"), seen).collect():
        class_tokens[k], class_words[k] = t, w
    return Corpus(int((tokens or 0) + texts), int(distinct + (texts > 0)), int(texts), class_tokens, class_words,
                  min(0.95, max(0.05, once / max(once + 2 * twice, 1))))


def document_scores(spark, data_dir: str) -> DataFrame:
    """Language-model scores of all documents; a tenth of them, by a checksum of the id, is held out."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    held = F.crc32(F.col("doc_id").cast("string")) % 10 == 0
    return score_texts(docs.select("doc_id", "text", held.alias("held_out")), "held_out")
