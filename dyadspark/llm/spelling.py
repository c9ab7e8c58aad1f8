"""Group the spelling variants of a corpus vocabulary.

Two words are near if one code point is inserted, deleted or replaced. Near words share a half, so words
meet in blocks by their first or last half. A block too large for one task is divided again: its words must
also share half of what is left. In a block, each word runs down the sorted list of words. The rows of its
edit matrix, three cells wide, are kept for the letters a word shares with the one before it, and where a
row exceeds one edit, all words with that beginning are skipped.

A word's form is its most frequent near word, if that is much more frequent. Forms lead to a root.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dyadspark.llm.bpe import steps
from dyadspark.llm.staging import stage

MIN_LENGTH = 5
MIN_COUNT = 3
RATIO = 2
BLOCK_WORDS = 20_000

RUNS = re.compile("[A-Za-zÀ-ÿ]+")
_LAST = chr(0x10FFFF)


def count_words(df: DataFrame, text_col: str = "text", min_length: int = MIN_LENGTH, min_count: int = MIN_COUNT) -> DataFrame:
    """``(word, n)``: runs of Latin letters in whole texts, A-Z in lower case, and how often each occurs.

    Null and empty texts have none; repeated rows count again. Words are counted within each batch before
    they are shuffled.
    """
    def run(batches):
        for b in steps(batches):
            found: Counter[str] = Counter()
            for text in b.column(0).to_pylist():
                if text:
                    found.update(RUNS.findall(text.encode().lower().decode()))
            words = [w for w in found if len(w) >= min_length]
            yield pa.RecordBatch.from_arrays([pa.array(words, pa.string()), pa.array([found[w] for w in words], pa.int64())], ["word", "n"])

    return (df.select(text_col).mapInArrow(run, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))
            .where(F.col("n") >= min_count))


def one_edit_apart(words: list[str], asked: list[int]) -> Iterator[tuple[int, int]]:
    """Places ``(i, j)`` in the sorted, distinct ``words``: ``i`` is of ``asked``, and ``j`` one edit away.

    ``rows[d]`` holds the edit matrix's cells for the first ``d`` letters of the listed word against
    ``d - 1``, ``d`` and ``d + 1`` letters of the one asked for, cut off at two edits.
    """
    shared = [0] * len(words)
    for i in range(1, len(words)):
        a, b, most = words[i - 1], words[i], min(len(words[i - 1]), len(words[i]))
        n = 0
        while n < most and a[n] == b[n]:
            n += 1
        shared[i] = n
    longest = max(map(len, words), default=0)
    for i in asked:
        query = words[i]
        size, padded = len(query), query + "\0" * (longest + 2)
        rows = [(2, 0, 1)] + [(2, 2, 2)] * (longest + 1)
        at, depth = 0, 0
        while at < len(words):
            word = words[at]
            depth = min(depth, shared[at])
            less, same, more = rows[depth]
            while depth < len(word):
                letter = word[depth]
                # Cells of the next row, from the row above and from the left.
                low = min(less + (padded[depth - 1] != letter) if depth else 1, same + 1)
                mid = min(same + (padded[depth] != letter), more + 1, low + 1)
                high = min(more + (padded[depth + 1] != letter), mid + 1)
                depth += 1
                less, same, more = rows[depth] = (low if low < 2 else 2, mid if mid < 2 else 2, high if high < 2 else 2)
                if less + same + more == 6:
                    break
            if less + same + more == 6:
                at = bisect_left(words, word[:depth] + _LAST, at + 1)
                depth -= 1
                continue
            apart = size - len(word)
            if at != i and -1 <= apart <= 1 and rows[len(word)][apart + 1] == 1:
                yield i, at
            at += 1


def _halves(keyed: DataFrame) -> DataFrame:
    """The words of each block dealt to two new ones: they share the first or the last half of the letters
    between the ``first`` and the ``last`` ones shared so far."""
    half = F.floor((F.col("least") - F.col("first") - F.col("last")) / 2).cast("int")
    keyed = keyed.select("word", "n", "least", F.explode(F.array(
        F.struct((F.col("first") + half).alias("first"), "last"),
        F.struct("first", (F.col("least") - F.col("first") - half).alias("last")))).alias("_"))
    return keyed.select("word", "n", "least", "_.first", "_.last").withColumn("key", F.concat_ws(
        " ", F.col("least"), F.col("first"), F.substring("word", F.lit(1), F.col("first")), F.expr("right(word, last)")))


def near_words(vocabulary: DataFrame, block_words: int = BLOCK_WORDS) -> DataFrame:
    """``(word, near, near_n)``: all pairs of words one edit apart, in both directions.

    ``vocabulary`` has distinct words with their counts ``n``. Blocks of more than ``block_words`` words are
    divided until their words can differ in one letter only, so no task holds an unbounded one.
    """
    # A pair meets in the blocks for the length of its shorter word.
    left = _halves(vocabulary.where("word is not null").select(
        "word", "n", F.explode(F.array(F.length("word"), F.length("word") - 1)).alias("least")).where("least > 0")
        .withColumns({"first": F.lit(0), "last": F.lit(0)}))
    ready = None
    while True:
        left = stage(left, "spelling_blocks")
        large = stage(left.where("first + last < least - 1").groupBy("key").count().where(F.col("count") > block_words).select("key"), "large_blocks")
        done = left.join(large, "key", "left_anti") if large.head(1) else left
        ready = done if ready is None else ready.unionByName(done)
        if done is left:
            break
        left = _halves(left.join(large, "key", "left_semi"))

    def search(block: pa.Table) -> pa.Table:
        rows = sorted(set(zip(block["word"].to_pylist(), block["n"].to_pylist(), strict=True)))
        words, least = [w for w, _ in rows], block["least"][0].as_py()
        pairs = list(one_edit_apart(words, [i for i, w in enumerate(words) if len(w) == least]))
        pairs += [(j, i) for i, j in pairs if len(words[j]) > least]
        return pa.table({"word": pa.array([words[i] for i, _ in pairs], pa.string()), "near": pa.array([words[j] for _, j in pairs], pa.string()),
                         "near_n": pa.array([rows[j][1] for _, j in pairs], pa.int64())})

    several = ready.groupBy("key").agg(F.count("*").alias("_n")).where("_n > 1").select("key")
    return (ready.join(several, "key", "left_semi").select("key", "word", "n", "least").groupBy("key")
            .applyInArrow(search, "word string, near string, near_n long").distinct())


def spelling_forms(vocabulary: DataFrame, ratio: int = RATIO, block_words: int = BLOCK_WORDS) -> DataFrame:
    """``(word, form, root, n, n_near, form_n)`` for every word of ``vocabulary(word, n)``.

    ``form`` is the near word of largest ``n`` (ties: the first in code-point order), or null unless it is
    at least ``ratio`` times as frequent as the word. ``root`` follows forms to the last; a word without one
    is its own root. An empty vocabulary gives no rows.
    """
    vocabulary = stage(vocabulary, "vocabulary")
    best = near_words(vocabulary, block_words).groupBy("word").agg(
        F.count("*").alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("rank"), "near")).alias("best"))
    kept = -F.col("best.rank") >= ratio * F.col("n")
    words = stage(vocabulary.join(best, "word", "left").select(
        "word", F.when(kept, F.col("best.near")).alias("form"), "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
        F.when(kept, -F.col("best.rank")).alias("form_n")), "forms")
    # Each pass doubles the steps taken. Counts grow by ``ratio`` at each step, so few are needed.
    roots = words.where("form is not null").select("word", F.col("form").alias("root"))
    while True:
        roots = stage(roots, "roots")
        onward = roots.select(F.col("word").alias("root"), F.col("root").alias("_next"))
        if not roots.join(onward, "root", "left_semi").head(1):
            break
        roots = roots.join(onward, "root", "left").select("word", F.coalesce("_next", "root").alias("root"))
    return words.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")


def spelling_variants(df: DataFrame, text_col: str = "text") -> DataFrame:
    """The spelling forms of all words that are frequent and long enough in the texts of ``df``."""
    return spelling_forms(count_words(df, text_col))
