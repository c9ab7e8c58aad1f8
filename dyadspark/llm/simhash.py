"""Near-duplicate documents by SimHash fingerprints that differ in a few bits.

Candidates come from the generalised pigeonhole principle. The 64 bits are split into groups of
correlated bits. Thresholds t_i with sum(t_i + 1) = max_bits + 1 are given to the groups by dynamic
programming on estimated candidate counts (a threshold of -1 leaves a group out). Two fingerprints
within ``max_bits`` of each other are then within t_i in some group i, so they meet in a bucket, where
their full distance is checked. The estimates steer cost only; every link is found whatever they say.
"""

from __future__ import annotations

from functools import reduce
from math import comb

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from dyadspark.llm.bpe import steps
from dyadspark.functions.components import connected_components
from dyadspark.llm.staging import stage

SHINGLE_WORDS = 4
MAX_BITS = 4
HASH_SEED = 42
SAMPLE_FINGERPRINTS = 4096
MAX_BUCKET = 20_000
SMALL_BUCKET = 48


def simhash(text: str | None, words: int = SHINGLE_WORDS) -> int:
    """The fingerprint of a whole text: a bit is set if it is set in over half the shingles' hashes.

    Words are lower-cased (A-Z) and end at ASCII white space. Null and blank texts have fingerprint 0.
    """
    found = (text or "").encode().lower().split()
    if not found:
        return 0
    data = b" ".join(found)
    ends = np.cumsum(np.fromiter(map(len, found), np.int64, len(found)) + 1)
    starts = ends - np.fromiter(map(len, found), np.int64, len(found)) - 1
    n = max(1, len(found) - words + 1)
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(data[a:z], HASH_SEED) for a, z in
                       zip(starts[:n].tolist(), (ends[-n:] - 1).tolist(), strict=True)], np.uint64)
    ones = np.zeros(64, np.int64)
    for at in range(0, n, 65_536):
        ones += np.unpackbits(hashes[at:at + 65_536].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype=np.int64)
    return int(np.packbits(2 * ones > n, bitorder="little").view(np.uint64)[0])


def fingerprint_documents(df: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                          words: int = SHINGLE_WORDS) -> DataFrame:
    """``(id_col, fp)`` for every row, the fingerprint as a signed 64-bit integer."""
    schema = T.StructType([df.schema[id_col], T.StructField("fp", T.LongType())])

    def run(batches):
        for b in steps(batches):
            found = np.array([simhash(t, words) for t in b.column(1).to_pylist()], np.uint64)
            yield pa.RecordBatch.from_arrays([b.column(0), pa.array(found.view(np.int64))], [id_col, "fp"])

    return df.select(id_col, text_col).mapInArrow(run, schema)


def _bit_statistics(distinct: DataFrame) -> np.ndarray:
    """How often each pair of bits is set together, over all distinct fingerprints (64 rows)."""
    def run(batches):
        total = np.zeros((64, 64))
        for b in batches:
            for at in range(0, b.num_rows, 65_536):
                fp = b.column(0).slice(at, 65_536).to_numpy(zero_copy_only=False)
                bits = np.unpackbits(fp.astype(np.int64).view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").astype(np.float32)
                total += bits.T @ bits
        yield pa.RecordBatch.from_arrays([pa.array(range(64), pa.int32()), *map(pa.array, total.T.copy())],
                                         ["bit", *(f"b{i}" for i in range(64))])

    sums = distinct.select("fp").mapInArrow(run, "bit int, " + ", ".join(f"b{i} double" for i in range(64)))
    rows = sums.groupBy("bit").agg(*(F.sum(f"b{i}") for i in range(64))).orderBy("bit").collect()
    return np.array([r[1:] for r in rows], float).reshape(-1, 64)


def group_bits(together: np.ndarray, count: int, groups: int) -> list[list[int]]:
    """The bits in ``groups`` groups of nearly equal size, each grown by its most correlated bits."""
    share = np.diag(together) / max(count, 1)
    spread = np.sqrt(np.maximum(share * (1 - share), 1e-9))
    tied = np.abs((together / max(count, 1) - np.outer(share, share)) / np.outer(spread, spread))
    free, out = list(range(64)), []
    for size in (len(x) for x in np.array_split(np.arange(64), groups)):
        group = [free.pop(0)]
        while len(group) < size:
            group.append(free.pop(int(np.argmax(tied[np.ix_(free, group)].sum(1)))))
        out.append(sorted(group))
    return out


def allocate(costs: list[list[float]], budget: int) -> tuple[float, list[int]]:
    """Thresholds from -1 with ``sum(t + 1) == budget`` and the least total cost.

    ``costs[i][t + 1]`` is the cost of threshold ``t`` in group ``i``.
    """
    best: dict[int, tuple[float, list[int]]] = {0: (0.0, [])}
    for cost in costs:
        following: dict[int, tuple[float, list[int]]] = {}
        for used, (sum_so_far, chosen) in best.items():
            for extra, c in enumerate(cost):
                total = used + extra
                if total <= budget and (total not in following or sum_so_far + c < following[total][0]):
                    following[total] = (sum_so_far + c, [*chosen, extra - 1])
        best = following
    return best[budget]


def plan_buckets(together: np.ndarray, count: int, sample: np.ndarray, max_bits: int) -> list[tuple[int, int]]:
    """``(mask, threshold)`` of each bit group in use, at the least estimated cost."""
    other = sample[np.random.default_rng(0).permutation(len(sample))]
    pairs = max(len(sample), 1)
    plans = []
    for groups in range(2, max_bits + 2):
        masks = [sum(1 << b for b in g) for g in group_bits(together, count, groups)]
        costs = []
        for mask in masks:
            apart = np.concatenate([np.bitwise_count((sample ^ np.roll(other, s)) & np.uint64(mask)) for s in range(64)])
            width = mask.bit_count()
            cost = [0.0]
            for t in range(min(max_bits, 2) + 1):
                probes = sum(comb(width, d) for d in range(t + 1))
                floor = sum(comb(width, d) for d in range(t + 1)) / 2 ** width
                near = max(float((apart <= t).sum()) / (64 * pairs), floor)
                cost.append(count * probes * 20 + count * count * near * probes)
            costs.append(cost)
        plans.append((*allocate(costs, max_bits + 1), masks))
    _, thresholds, masks = min(plans, key=lambda p: p[0])
    return [(m, t) for m, t in zip(masks, thresholds, strict=True) if t >= 0]


def _signed(value: int) -> int:
    return value - (1 << 64) if value >= 1 << 63 else value


def _flips(mask: int, radius: int) -> list[int]:
    """Every change of up to ``radius`` bits of ``mask``."""
    bits = [1 << b for b in range(64) if mask >> b & 1]
    found = {0}
    for _ in range(radius):
        found |= {f ^ b for f in found for b in bits}
    return sorted(f for f in found if f.bit_count() <= radius)


def _bucket_links(batches, max_bits: int):
    """Checked links within each bucket, enough to connect all that are connected in it."""
    for batch in batches:
        fps, ids = batch.column(0), batch.column(1)
        ends = fps.offsets.to_numpy() - fps.offsets[0].as_py()
        fp, node = fps.flatten().to_numpy().view(np.uint64), ids.flatten().to_numpy()
        size = np.diff(ends)
        row = np.repeat(np.arange(len(size)), size)
        a, b = [], []
        small = np.flatnonzero((size <= SMALL_BUCKET)[row]) if len(row) else np.empty(0, np.int64)
        f, n, r = fp[small], node[small], row[small]
        for shift in range(1, int(size[size <= SMALL_BUCKET].max(initial=0))):
            near = (r[shift:] == r[:-shift]) & (np.bitwise_count(f[shift:] ^ f[:-shift]) <= max_bits)
            a.append(n[shift:][near])
            b.append(n[:-shift][near])
        for k in np.flatnonzero(size > SMALL_BUCKET).tolist():
            left_fp, left = fp[ends[k]:ends[k + 1]], node[ends[k]:ends[k + 1]]
            waiting: list[tuple[int, int]] = []
            while len(left) or waiting:
                if not waiting:
                    waiting.append((int(left_fp[0]), int(left[0])))
                    left_fp, left = left_fp[1:], left[1:]
                at, name = waiting.pop()
                near = np.bitwise_count(left_fp ^ np.uint64(at)) <= max_bits
                if near.any():
                    a.append(left[near])
                    b.append(np.full(int(near.sum()), name, np.int64))
                    waiting += zip(left_fp[near].tolist(), left[near].tolist(), strict=True)
                    left_fp, left = left_fp[~near], left[~near]
        one = np.concatenate(a) if a else np.empty(0, np.int64)
        two = np.concatenate(b) if b else np.empty(0, np.int64)
        yield pa.RecordBatch.from_arrays([pa.array(one), pa.array(two)], ["a", "b"])


def near_links(distinct: DataFrame, max_bits: int = MAX_BITS, max_bucket: int = MAX_BUCKET) -> DataFrame:
    """Links ``(a, b)`` that connect all ``node`` of ``distinct(fp, node)`` within ``max_bits``.

    ``distinct`` must be stored, with each fingerprint once. Buckets above ``max_bucket`` are split
    by the bits their members don't share yet, in max_bits + 1 parts of which a close pair shares at
    least one; with so few bits left, a bucket cannot stay large.
    """
    count = distinct.count()
    sample = np.array([r[0] for r in distinct.select("fp").orderBy(F.xxhash64("fp")).limit(SAMPLE_FINGERPRINTS).collect()],
                      np.int64).view(np.uint64)
    plan = plan_buckets(_bit_statistics(distinct), count, sample, max_bits)
    # One entry for each bucket a fingerprint belongs to: the bits all members share, and their values.
    keys = F.array(*(F.struct(F.lit(_signed(m)).alias("mask"), F.lit(_signed(f)).alias("flip"))
                     for m, t in plan for f in _flips(m, t)))
    entries = (distinct.select("fp", "node", F.explode(keys).alias("k"))
               .select("fp", "node", "k.mask", F.col("fp").bitwiseXOR(F.col("k.flip")).bitwiseAND(F.col("k.mask")).alias("key")))
    found = []
    masks = [m for m, _ in plan]
    while True:
        sizes = entries.groupBy("mask", "key").agg(F.count("*").alias("n"))
        large = stage(sizes.where(F.col("n") > max_bucket), "large_buckets")
        some = bool(large.take(1))
        fitting = entries.join(large, ["mask", "key"], "left_anti") if some else entries
        lists = (fitting.groupBy("mask", "key").agg(F.collect_list("fp").alias("fps"), F.collect_list("node").alias("nodes"))
                 .where(F.size("fps") > 1).select("fps", "nodes"))
        found.append(lists.mapInArrow(lambda b: _bucket_links(b, max_bits), "a long, b long"))
        if not some:
            return reduce(DataFrame.union, found)
        finer, masks = {m: _split_mask(m, max_bits + 1) for m in masks}, [s for m in masks for s in _split_mask(m, max_bits + 1)]
        parts = F.create_map(*(x for m, subs in finer.items() for x in (
            F.lit(_signed(m)), F.array(*(F.lit(_signed(s)) for s in subs)))))
        entries = stage(entries.join(large.drop("n"), ["mask", "key"], "left_semi")
                        .withColumn("finer", F.explode(parts[F.col("mask")]))
                        # The shared value stays in the key; the added bits are the member's own.
                        .select("fp", "node", F.col("finer").alias("mask"),
                                F.col("key").bitwiseOR(F.col("fp").bitwiseAND(F.col("finer").bitwiseAND(F.bitwise_not("mask")))).alias("key"))
                        .distinct(), "split_buckets")


def _split_mask(mask: int, parts: int) -> list[int]:
    """``mask`` joined with each of ``parts`` shares of the bits outside it."""
    free = [b for b in range(64) if not mask >> b & 1]
    return [mask | sum(1 << free[i] for i in share) for share in np.array_split(np.arange(len(free)), parts) if len(share)]


def near_duplicates(df: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                    words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """``(id_col, fp, component_id)``, one row per input row.

    ``component_id`` is the smallest id reachable over links of at most ``max_bits`` differing bits.
    Ids are integers. Rows with a null id get the component of their fingerprint, null if no row
    with an id shares it. Null and blank texts share fingerprint 0. An empty table stays empty.
    """
    prints = stage(fingerprint_documents(df.withColumn(id_col, F.col(id_col).cast("long")), id_col, text_col, words), "fingerprints")
    distinct = stage(prints.groupBy("fp").agg(F.min(id_col).alias("node")).where("node is not null"), "distinct_fingerprints")
    roots = connected_components(near_links(distinct, max_bits))
    classes = distinct.join(roots, "node", "left").select("fp", F.coalesce("root", "node").alias("component_id"))
    return prints.join(classes, "fp", "left").select(id_col, "fp", "component_id")


def keep_one(df: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``df`` with one row of each near-duplicate group, the one with the smallest id.

    Rows that repeat an id are one document, of which one row stays: one that copies no earlier document,
    if there is any. Rows with a null id all stay.
    """
    found = stage(near_duplicates(df, id_col, text_col), "duplicate_groups")
    ids = stage(found.where(F.col(id_col).isNotNull()).groupBy(id_col)
                .agg(F.count("*").alias("n"), F.bool_and(F.col(id_col) != F.col("component_id")).alias("copy"))
                .where("copy or n > 1"), "duplicate_or_repeated_ids")
    # Stored ids have a known size: while they are few, Spark sends them to the texts, not the texts to them.
    gone = stage(ids.where("copy").select(id_col), "duplicate_ids")
    kept = df.join(gone, id_col, "left_anti").select(df.columns)
    repeated = stage(ids.where("not copy").select(id_col), "repeated_ids")
    if not repeated.take(1):
        return kept
    rows = kept.join(repeated, id_col, "left_semi").select(F.struct(*df.columns).alias("_row"), F.col(text_col).alias("_text"))
    groups = found.join(repeated, id_col, "left_semi").select(F.col(id_col).alias("_id"), "fp", "component_id").distinct()
    own = (fingerprint_documents(rows, "_row", "_text").withColumn("_id", F.col("_row")[id_col].cast("long")).join(groups, ["_id", "fp"])
           .groupBy("_id").agg(F.min_by("_row", F.struct(F.col("component_id") != F.col("_id"), F.xxhash64(F.col("_row")[text_col]))).alias("_row")))
    return kept.join(repeated, id_col, "left_anti").select(df.columns).unionByName(own.select("_row.*"))


def near_duplicate_documents(spark, data_dir: str) -> DataFrame:
    """Every document's fingerprint in hexadecimal and the smallest id of its near-duplicate group."""
    found = near_duplicates(spark.read.parquet(f"{data_dir}/documents.parquet"))
    return found.select("doc_id", F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id")
