"""Toxicity categories of documents by a classifier chain.

Each category has its own logistic model, and the models form a chain: a later one also sees the
probabilities of the categories before it. While training, those come from models that did not see
the row (out of fold), as they will for new documents. A model's features say how a text is written
and how much evidence its words carry: a word or word stem is evidence if labelled documents of the
category have it far more often than others. Stems catch inflected and compounded forms.
"""

from __future__ import annotations

import zlib
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from dyadspark.llm.bpe import steps
from dyadspark.llm.staging import stage

MAX_TRAINING_ROWS = 20_000
FOLDS = 5
STEMS = (4, 5)
MIN_DOCS = 4
MIN_RATIO = 20.0
MAX_EVIDENCE = 50_000
THRESHOLD = 0.5
ROWS_PER_STEP = 1000

_LETTERS = bytes(c if chr(c).isalnum() or c >= 128 else 32 for c in range(256))
_MARKS = bytes(c for c in range(256) if c < 128 and not chr(c).isalnum() and c not in b" \t\n\r\x0b\x0c.,;:'\"()-")


def text_terms(text: str | None) -> tuple[np.ndarray, list[float]]:
    """Hashes of a whole text's distinct words and stems, and measures of how it is written."""
    data = (text or "").encode()
    raw = data.split()
    words = data.lower().translate(_LETTERS).split()
    distinct = set(words)
    terms = {zlib.crc32(w) for w in distinct}
    for n in STEMS:
        terms |= {zlib.crc32(s, n) for s in {w[:n] for w in distinct if len(w) > n}}
    total = max(len(raw), 1)
    again = sum(a == b for a, b in zip(raw, raw[1:], strict=False)) / total
    marks = (len(data) - len(data.translate(None, _MARKS))) / total
    upper = sum(w.isupper() and len(w) > 1 for w in raw) / total
    return np.fromiter(terms, np.int64, len(terms)), [min(again, 1.0) * 4, min(marks, 2.0), upper * 4]


@dataclass(frozen=True)
class Link:
    """One category's model: evidence terms (sorted) with their log ratios, and linear weights."""

    category: str
    terms: np.ndarray
    ratios: np.ndarray
    weights: np.ndarray

    def features(self, terms: np.ndarray, ends: np.ndarray, style: np.ndarray, earlier: np.ndarray) -> np.ndarray:
        return _features(self.terms, self.ratios, terms, ends, style, earlier)

    def probability(self, features: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(features @ self.weights, -30, 30)))


def _features(known: np.ndarray, ratios: np.ndarray, terms: np.ndarray, ends: np.ndarray, style: np.ndarray,
              earlier: np.ndarray) -> np.ndarray:
    """Per document: 1, writing measures, evidence (sum and strongest), earlier probabilities."""
    rows = np.repeat(np.arange(len(ends) - 1), np.diff(ends))
    weight = np.zeros(len(terms))
    if len(known):
        at = np.minimum(np.searchsorted(known, terms), len(known) - 1)
        weight = np.where(known[at] == terms, ratios[at], 0.0)
    total = np.bincount(rows, weight, len(ends) - 1)
    most = np.zeros(len(ends) - 1)
    np.maximum.at(most, rows, weight)
    return np.column_stack([np.ones(len(total)), style, np.log1p(total), most / 4, earlier])


def _logistic(x: np.ndarray, y: np.ndarray, ridge: float = 1e-2) -> np.ndarray:
    """Ridge logistic regression by Newton's method."""
    w = np.zeros(x.shape[1])
    for _ in range(25):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        step = np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + ridge * len(y) * 0.01 * np.eye(len(w)) + 1e-9 * np.eye(len(w)),
                               x.T @ (y - p) - ridge * len(y) * 0.01 * w)
        w += step
        if np.abs(step).max() < 1e-6:
            break
    return w


def _evidence(counts: list, folds: int, category: int, rows: np.ndarray, positive: np.ndarray,
              without: int | None) -> tuple[np.ndarray, np.ndarray]:
    """Terms of a category with their log ratios, counted outside fold ``without``."""
    term = np.array([c[0] for c in counts], np.int64)
    table = np.array([c[1] for c in counts], float).reshape(len(counts), folds, -1)
    use = [f for f in range(folds) if f != without]
    pos = table[:, use, 1 + category].sum(1)
    neg = table[:, use, 0].sum(1) - pos
    n_pos, n_neg = positive[use].sum(), rows[use].sum() - positive[use].sum()
    ratio = (pos / max(n_pos, 1)) / ((neg + 0.5) / max(n_neg, 1))
    keep = np.flatnonzero((pos >= MIN_DOCS) & (ratio >= MIN_RATIO))
    keep = keep[np.argsort(-(pos * np.log(ratio + 1e-9))[keep], kind="stable")][:MAX_EVIDENCE]
    keep = keep[np.argsort(term[keep])]
    return term[keep], np.log(ratio[keep])


def _columns(batch: pa.RecordBatch, at: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    found = [text_terms(t) for t in batch.column(at).to_pylist()]
    ends = np.concatenate([[0], np.cumsum([len(t) for t, _ in found], dtype=np.int64)])
    terms = np.concatenate([np.empty(0, np.int64), *(t for t, _ in found)])
    return terms, ends, np.array([s for _, s in found], float).reshape(-1, 3)


def training_rows(labelled: DataFrame, categories: list[str], text_col: str = "text", max_rows: int = MAX_TRAINING_ROWS) -> DataFrame:
    """About ``max_rows`` labelled rows at most: the text, the categories as ``_0, _1 ...`` and the ``_fold``.

    Rows are chosen by a hash of all their columns, so copies of a text under different ids are chosen one
    by one. Folds follow the text alone, so copies share one.
    """
    known = F.col(text_col).isNotNull()
    for c in categories:
        known = known & F.col(c).isNotNull()
    rows = labelled.where(known).select(
        text_col, *(F.col(c).cast("int").alias(f"_{i}") for i, c in enumerate(categories)),
        F.pmod(F.shiftright(F.xxhash64(text_col), 20), F.lit(FOLDS)).cast("int").alias("_fold"),
        F.xxhash64(*(F.col(f"`{c}`") for c in labelled.columns)).alias("_h"))
    total = rows.count()
    if total > max_rows:
        rows = rows.where(F.pmod("_h", F.lit(1_000_000)) < int(1_000_000 * max_rows / total))
    return rows.drop("_h")


def train_chain(labelled: DataFrame, categories: list[str], text_col: str = "text",
                max_rows: int = MAX_TRAINING_ROWS) -> list[Link]:
    """The chain's models, in the order of ``categories`` (0/1 columns of ``labelled``).

    About ``max_rows`` labelled rows are used at most (see ``training_rows``). Rows where a
    category or the text is null are left out. Without labelled rows all probabilities are 0.
    """
    sample = stage(training_rows(labelled, categories, text_col, max_rows), "labelled")
    names = [f"_{i}" for i in range(len(categories))]
    size = {r["_fold"]: r for r in sample.groupBy("_fold").agg(F.count("*").alias("n"), *(F.sum(c).alias(c) for c in names)).collect()}
    n = np.array([size[f]["n"] if f in size else 0 for f in range(FOLDS)], float)
    if not n.sum():
        return [Link(c, np.empty(0, np.int64), np.empty(0), np.array([-30.0, *[0.0] * (5 + i)])) for i, c in enumerate(categories)]

    def terms(batches):
        for b in steps(batches, ROWS_PER_STEP):
            flat, ends, _ = _columns(b, 0)
            row = np.repeat(np.arange(b.num_rows), np.diff(ends))
            yield pa.RecordBatch.from_arrays(
                [pa.array(flat), *(b.column(i).take(pa.array(row)) for i in range(1, b.num_columns))], ["term", "fold", *names])

    fields = ", ".join(f"{c} int" for c in names)
    per_fold = [F.sum((F.col("fold") == f).cast("int") * v) for f in range(FOLDS) for v in (F.lit(1), *map(F.col, names))]
    counted = (sample.select(text_col, "_fold", *names).mapInArrow(terms, f"term long, fold int, {fields}")
               .groupBy("term").agg(F.greatest(*(F.sum(c) for c in names), F.lit(0)).alias("most"), F.array(*per_fold).alias("n")))
    # A term found in MIN_DOCS positive rows of a bounded sample: the table is bounded with it.
    counts = [(r["term"], r["n"]) for r in counted.where(F.col("most") >= MIN_DOCS).where(_telling(names, n, size)).select("term", "n").collect()]
    tables = [[_evidence(counts, FOLDS, i, n, np.array([size[f][c] if f in size else 0 for f in range(FOLDS)], float), f)
               for f in [*range(FOLDS), None]] for i, c in enumerate(names)]

    def measure(batches):
        for b in steps(batches, ROWS_PER_STEP):
            flat, ends, style = _columns(b, 0)
            fold = b.column(1).to_numpy()
            out = []
            for per_category in tables:
                found = [_features(*t, flat, ends, style, np.empty((b.num_rows, 0))) for t in per_category[:FOLDS]]
                out.append(np.stack(found)[fold, np.arange(b.num_rows)] if b.num_rows else found[0])
            flat_out = np.concatenate(out, axis=1).ravel()
            each = np.arange(b.num_rows + 1, dtype=np.int32) * (6 * len(tables))
            yield pa.RecordBatch.from_arrays([b.column(1), *(b.column(i) for i in range(2, b.num_columns)),
                                              pa.ListArray.from_arrays(pa.array(each), pa.array(flat_out))], ["fold", *names, "x"])

    data = sample.select(text_col, "_fold", *names).mapInArrow(measure, f"fold int, {fields}, x array<double>").collect()
    fold, x = np.array([r["fold"] for r in data]), np.array([r["x"] for r in data])
    earlier, chain = np.empty((len(data), 0)), []
    for i, (category, name) in enumerate(zip(categories, names, strict=True)):
        y = np.array([r[name] for r in data], float)
        own = np.column_stack([x[:, 6 * i:6 * i + 6], earlier])
        unseen = np.zeros(len(y))
        for f in range(FOLDS):
            w = _logistic(own[fold != f], y[fold != f])
            unseen[fold == f] = 1 / (1 + np.exp(-np.clip(own[fold == f] @ w, -30, 30)))
        chain.append(Link(category, *tables[i][FOLDS], _logistic(own, y)))
        earlier = np.column_stack([earlier, unseen])
    return chain


def _telling(names: list[str], n: np.ndarray, size: dict):
    """Whether a term is at least half as telling as evidence must be, for any category."""
    keep = F.lit(False)
    for i, c in enumerate(names):
        n_pos = max(sum(size[f][c] for f in size), 1)
        step = len(names) + 1
        pos = sum((F.get("n", F.lit(f * step + 1 + i)) for f in range(FOLDS)), F.lit(0))
        neg = sum((F.get("n", F.lit(f * step)) for f in range(FOLDS)), F.lit(0)) - pos
        keep = keep | (pos / n_pos >= MIN_RATIO / 4 * neg / max(n.sum() - n_pos, 1))
    return keep


def classify(df: DataFrame, chain: list[Link], keep: Sequence[str] = ("doc_id",), text_col: str = "text") -> DataFrame:
    """The columns ``keep`` and one probability column per category, one row per input row.

    Null counts as an empty text. Repeated rows and null ids are kept; other columns are not read.
    """
    shared = df.sparkSession.sparkContext.broadcast(chain)
    names = [link.category for link in chain]
    read = list(dict.fromkeys([text_col, *keep]))
    schema = T.StructType([*(df.schema[c] for c in keep), *(T.StructField(c, T.DoubleType()) for c in names)])

    def run(batches):
        for b in steps(batches, ROWS_PER_STEP):
            flat, ends, style = _columns(b, 0)
            found = np.empty((b.num_rows, 0))
            for link in shared.value:
                found = np.column_stack([found, link.probability(link.features(flat, ends, style, found))])
            yield pa.RecordBatch.from_arrays([*(b.column(read.index(c)) for c in keep), *(pa.array(found[:, i].copy()) for i in range(len(names)))],
                                             [*keep, *names])

    return df.select(*read).mapInArrow(run, schema)


def chosen_labels(labels: DataFrame, max_rows: int = MAX_TRAINING_ROWS) -> DataFrame:
    """About ``max_rows`` of the distinct rows of ``labels`` at most, by a hash of the whole row."""
    labels = labels.distinct()
    total = labels.count()
    share = int(1_000_000 * max_rows / max(total, 1))
    return labels if total <= max_rows else labels.where(F.pmod(F.xxhash64(F.lit(9), *labels.columns), F.lit(1_000_000)) < share)


def labelled_chain(spark, data_dir: str) -> list[Link]:
    """A chain for low quality, then toxicity, from the labelled documents.

    Rows are chosen from the labels alone, so few enough to be sent to the documents.
    """
    labels = chosen_labels(spark.read.parquet(f"{data_dir}/labels.parquet").where("quality is not null and toxic is not null").select(
        "doc_id", (1 - F.col("quality")).alias("low_quality"), "toxic"))
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    return train_chain(stage(docs.join(F.broadcast(labels), "doc_id"), "labelled_texts"), ["low_quality", "toxic"])


def toxic_documents(spark, data_dir: str) -> DataFrame:
    """Every document's probability of each category, and whether it counts as toxic."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    return classify(docs, labelled_chain(spark, data_dir)).withColumn("is_toxic", F.col("toxic") >= THRESHOLD)
