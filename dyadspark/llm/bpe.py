"""Byte-pair encoding of whole texts with a word-final vocabulary, and the way back.

Each batch's distinct new words are visited as a trie, depth first. A trie node keeps one number:
the last token of the encoding of the text from the root to that node. A longer prefix extends that
state, so what words share at their start is encoded once. A task keeps encoded words between
batches in tables of bounded size, from which frequent words never drop out.
"""

from __future__ import annotations

import gc
import json
import os
import re
from array import array
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

WORD_END = "</w>"
MAX_CACHED_CHUNKS = 400_000
MAX_CACHED_WORDS = 250_000
MAX_CACHED_PAIRS = 500_000
ROWS_PER_STEP = 4000
BYTES_PER_STEP = 4 << 20

# What the vocabulary's pre-tokenizer splits words into.
_PIECES = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d|\p{L}+|\p{N}|[^\s\p{L}\p{N}]+")
# str.split() also splits on these four, which the vocabulary treats as ordinary symbols.
_SEPARATORS = r"[\x1c-\x1f]"
_SPACES = re.compile("[\t-\r \x85\xa0  -     　]+")


def _byte_letters() -> list[str]:
    """The printable letter that stands for each byte in a byte-level vocabulary."""
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in shown]
    letters = {b: chr(b) for b in shown} | {b: chr(256 + i) for i, b in enumerate(hidden)}
    return [letters[b] for b in range(256)]


def _lengths(tokens: dict[str, int]) -> dict[str, tuple[int, ...]]:
    """By the last three letters of a word, the lengths its last token can have, longest first."""
    found: dict[str, set[int]] = {}
    for t in tokens:
        found.setdefault(t[-3:], {1, 2}).add(len(t))
    return {tail: tuple(sorted(n, reverse=True)) for tail, n in found.items()}


class Recent:
    """A table that forgets, once more than ``limit`` entries are new, those not used since it last did."""

    def __init__(self, limit: int):
        self.limit = limit
        self.newer: dict[str, bytes] = {}
        self.older: dict[str, bytes] = {}

    def missing(self, keys: Iterable[str]) -> list[str]:
        """The keys to be added to ``newer``. All others are there afterwards."""
        if len(self.newer) > self.limit:
            self.older, self.newer = self.newer, {}
        newer, older = self.newer, self.older
        asked = [k for k in keys if k not in newer]
        newer.update((k, older[k]) for k in asked if k in older)
        return [k for k in asked if k not in older]


class PrefixEncoder:
    """Encodes texts exactly as the vocabulary file's own library does, special tokens included."""

    def __init__(self, vocabulary: str):
        model = json.loads(vocabulary)["model"]
        self.library = Tokenizer.from_str(vocabulary)
        self.library.no_truncation()
        self.library.no_padding()
        self.ids: dict[str, int] = model["vocab"]
        self.special = [t.content for t in self.library.get_added_tokens_decoder().values()]
        self.letters = _byte_letters()
        pairs = [tuple(m) if isinstance(m, list) else tuple(m.split(" ")) for m in model["merges"]]
        self.rank = {self.ids[a] << 20 | self.ids[b]: r for r, (a, b) in enumerate(pairs)}
        self.parts = {self.ids[a + b]: (self.ids[a], self.ids[b], r) for r, (a, b) in enumerate(pairs)}
        self.size = {i: len(t.removesuffix(WORD_END)) for t, i in self.ids.items()}
        inner = {t: i for t, i in self.ids.items() if not t.endswith(WORD_END) and t not in self.special}
        final = {t.removesuffix(WORD_END): i for t, i in self.ids.items() if t.endswith(WORD_END)}
        self.inner, self.final = (inner, _lengths(inner)), (final, _lengths(final))
        self.edges: dict[int, tuple[list, list]] = {}
        self.stable: dict[int, bool] = {}
        self.chunks, self.words = Recent(MAX_CACHED_CHUNKS), Recent(MAX_CACHED_WORDS)

    def _edge(self, token: int) -> tuple[list, list]:
        """The tokens that touch ``token``'s right and left end while it is built, each with the
        rank of the merge that uses it up."""
        found = self.edges.get(token)
        if found is None:
            sides = []
            for side in (1, 0):
                chain, at, until = [], token, float("inf")
                while True:
                    chain.append((at, until))
                    made = self.parts.get(at)
                    if made is None:
                        break
                    at, until = made[side], made[2]
                sides.append(chain)
            found = self.edges[token] = (sides[0], sides[1])
        return found

    def _stays(self, left: int, right: int) -> bool:
        """Whether two neighbouring tokens stay apart: no merge over their border comes first."""
        rank, known = self.rank, True
        for a, a_until in self._edge(left)[0]:
            for b, b_until in self._edge(right)[1]:
                r = rank.get(a << 20 | b)
                if r is not None and r < a_until and r <= b_until:
                    known = False
        if len(self.stable) > MAX_CACHED_PAIRS:
            self.stable.clear()
        self.stable[left << 20 | right] = known
        return known

    def _last(self, word: str, end: int, path: list[int], final: bool = False) -> int:
        """The last token of ``word[:end]``. ``path`` keeps those of shorter prefixes, -1 where no
        longer prefix has asked yet."""
        tokens, lengths = self.final if final else self.inner
        for n in lengths.get(word[end - 3 if end > 3 else 0:end], (2, 1)):
            start = end - n
            if start >= 0 and (token := tokens.get(word[start:end])) is not None:
                if start == 0:
                    return token
                before = path[start]
                if before < 0:
                    before = path[start] = self._last(word, start, path)
                stays = self.stable.get(before << 20 | token)
                if self._stays(before, token) if stays is None else stays:
                    return token
        raise ValueError(f"the vocabulary cannot spell {word!r}")

    def encode_words(self, words: Iterable[str]) -> dict[str, bytes]:
        """Token ids (32-bit) of each distinct word, in the vocabulary's letters.

        Sorted words come in the order of a depth-first walk over their trie; ``path`` holds the
        states of the nodes from the root to the present one.
        """
        out, path, before, size = {}, [-1], "", self.size
        for word in sorted(words):
            shared, most = 0, min(len(before), len(word))
            while shared < most and before[shared] == word[shared]:
                shared += 1
            del path[shared + 1:]
            path += [-1] * (len(word) - shared)
            tokens = [self._last(word, len(word), path, True)]
            at = len(word) - size[tokens[0]]
            while at:
                tokens.append(path[at])
                at -= size[path[at]]
            tokens.reverse()
            out[word] = array("i", tokens).tobytes()
            before = word
        return out

    def _split(self, chunk: str) -> list[str]:
        """The words of a chunk without white space, in the vocabulary's letters."""
        if chunk.isascii() and chunk.isalpha():
            return [chunk.lower()]
        if chunk.isascii() and chunk.isprintable():
            return _PIECES.findall(chunk.lower())
        if max(chunk) < "Ā":
            letters = self.letters
            return ["".join([letters[b] for b in p.encode()]) for p in _PIECES.findall(chunk.lower())]
        plain = self.library.normalizer.normalize_str(chunk)
        return [p for p, _ in self.library.pre_tokenizer.pre_tokenize_str(plain)]

    def _learn(self, chunks: list[str]) -> None:
        """Encode new chunks; words they share with earlier ones are known."""
        special, encoded = self.special, self.chunks.newer
        split = {c: self._split(c) for c in chunks if not any(s in c for s in special)}
        new = self.words.missing({w for ws in split.values() for w in ws})
        words = self.words.newer
        words.update(self.encode_words(new))
        for chunk in chunks:
            if chunk in split:
                encoded[chunk] = b"".join([words[w] for w in split[chunk]])
            else:
                encoded[chunk] = array("i", self.library.encode(chunk, add_special_tokens=False).ids).tobytes()

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The token ids of all whole texts on end, and where each text's ids begin and end.

        Null counts as empty. Arrow splits the texts at white space and numbers the distinct
        chunks; only those pass through Python.
        """
        texts = pc.fill_null(texts.cast(pa.large_string()), "")
        if pc.any(pc.match_substring_regex(texts, _SEPARATORS)).as_py():
            split = pa.array([_SPACES.split(t) for t in texts.to_pylist()], pa.large_list(pa.large_string()))
        else:
            split = pc.utf8_split_whitespace(texts)
        coded = split.flatten().dictionary_encode()
        chunks, codes = coded.dictionary.to_numpy(zero_copy_only=False).tolist(), coded.indices.to_numpy()
        if new := self.chunks.missing(chunks):
            self._learn(new)
        known = self.chunks.newer
        pool = [known[c] for c in chunks]
        sizes = np.fromiter(map(len, pool), np.int64, len(pool)) // 4
        starts = np.cumsum(sizes) - sizes
        n = sizes[codes]
        ends = np.concatenate([[0], np.cumsum(n)])
        flat = np.frombuffer(b"".join(pool), np.int32)
        ids = flat[np.repeat(starts[codes] - ends[:-1], n) + np.arange(ends[-1])]
        offsets = split.offsets.to_numpy()
        return ids, ends[offsets - offsets[0]]


_LOADED: dict[int, PrefixEncoder] = {}


def encoder(vocabulary) -> PrefixEncoder:
    """This Python worker's encoder for a broadcast vocabulary."""
    text = vocabulary.value
    key = hash(text)
    if key not in _LOADED:
        _LOADED[key] = PrefixEncoder(text)
        gc.freeze()  # the tables live as long as the worker: no need to look through them again
    return _LOADED[key]


_DECODERS: dict[int, tuple[Tokenizer, np.ndarray]] = {}


def decoder(vocabulary) -> tuple[Tokenizer, np.ndarray]:
    """This Python worker's library for a broadcast vocabulary, and the token of each id."""
    text = vocabulary.value
    key = hash(text)
    if key not in _DECODERS:
        library = _LOADED[key].library if key in _LOADED else Tokenizer.from_str(text)
        tokens = library.get_vocab()
        words = np.full(max(tokens.values()) + 1, "", object)
        words[list(tokens.values())] = list(tokens)
        _DECODERS[key] = library, words
    return _DECODERS[key]


def decode(vocabulary, flat: np.ndarray, ends: np.ndarray) -> pa.Array:
    """The text of each stretch of ids, special tokens included."""
    library, words = decoder(vocabulary)
    bounds = zip(ends[:-1], ends[1:], strict=True)
    if library.decoder is None:  # the library then joins tokens by spaces
        return pa.array([" ".join(words[flat[a:z]].tolist()) for a, z in bounds], pa.string())
    return pa.array([library.decode(flat[a:z].tolist(), skip_special_tokens=False) for a, z in bounds], pa.string())


def share_vocabulary(df: DataFrame, path: str):
    """The vocabulary file's text (a few MB), sent to every executor once."""
    with open(path, encoding="utf-8") as f:
        return df.sparkSession.sparkContext.broadcast(f.read())


def steps(batches: Iterator[pa.RecordBatch], rows: int = ROWS_PER_STEP, size: int = BYTES_PER_STEP) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of at most ``rows``, fewer where they would exceed about ``size`` bytes."""
    for batch in batches:
        n = max(1, min(rows, size * batch.num_rows // max(batch.nbytes, 1)))
        for at in range(0, batch.num_rows, n):
            yield batch.slice(at, n)


def lists(flat: np.ndarray, ends: np.ndarray) -> pa.ListArray:
    """One Arrow list for each stretch of ``flat``."""
    return pa.ListArray.from_arrays(pa.array(ends.astype(np.int32)), pa.array(flat))


def encode_documents(df: DataFrame, vocabulary_path: str, id_col: str = "doc_id",
                     text_col: str = "text") -> DataFrame:
    """``(id_col, ids)``: the token ids of every whole text, one output row per input row.

    A null or blank text gives an empty array. Repeated rows and null ids are kept; other columns
    are not read.
    """
    shared = share_vocabulary(df, vocabulary_path)

    def run(batches):
        enc = encoder(shared)
        for b in steps(batches):
            yield pa.RecordBatch.from_arrays([b.column(0), lists(*enc.encode(b.column(1)))], [id_col, "ids"])

    kind = df.schema[id_col].dataType.simpleString()
    return df.select(id_col, text_col).mapInArrow(run, f"`{id_col}` {kind}, ids array<int>")


def decode_ids(df: DataFrame, vocabulary_path: str, id_col: str = "doc_id") -> DataFrame:
    """``(id_col, ids, decoded)``: the text the vocabulary file's library decodes from ``ids``.

    Special tokens are shown. Null or empty ids give an empty text.
    """
    shared = share_vocabulary(df, vocabulary_path)

    def run(batches):
        for b in steps(batches, ROWS_PER_STEP // 4):
            ids = b.column(1).fill_null(pa.scalar([], b.column(1).type))
            ends = ids.offsets.to_numpy() - ids.offsets[0].as_py()
            yield pa.RecordBatch.from_arrays([b.column(0), ids, decode(shared, ids.flatten().to_numpy(), ends)], [id_col, "ids", "decoded"])

    kind = df.schema[id_col].dataType.simpleString()
    return df.select(id_col, "ids").mapInArrow(run, f"`{id_col}` {kind}, ids array<int>, decoded string")


def round_trip(df: DataFrame, vocabulary_path: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(id_col, ids, decoded)``: every whole text encoded, and decoded again by the same Python worker.

    The rows are those of ``decode_ids`` over ``encode_documents``, for half the workers and their memory.
    """
    shared = share_vocabulary(df, vocabulary_path)

    def run(batches):
        enc = encoder(shared)
        for b in steps(batches, ROWS_PER_STEP // 2):
            ids, ends = enc.encode(b.column(1))
            yield pa.RecordBatch.from_arrays([b.column(0), lists(ids, ends), decode(shared, ids, ends)], [id_col, "ids", "decoded"])

    kind = df.schema[id_col].dataType.simpleString()
    return df.select(id_col, text_col).mapInArrow(run, f"`{id_col}` {kind}, ids array<int>, decoded string")


def encoding_digests(spark, data_dir: str, vocabulary_path: str | None = None) -> DataFrame:
    """Digests of every document's encoding and of what it decodes to."""
    path = vocabulary_path or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return round_trip(spark.read.parquet(f"{data_dir}/documents.parquet"), path).select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))
