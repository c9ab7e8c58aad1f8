"""Approximate nearest neighbours with a hierarchical k-means tree and best-bin-first search.

The tree is fitted on a bounded sample and every vector is filed under a leaf. A query walks the tree
through a priority queue, most promising node first. How many leaves it visits is calibrated: exact
neighbours of some queries, found over all vectors, show how far the visits must widen to reach the
wanted recall. Equal vectors are searched once and spread out at the end, so a vector that fills a third
of the table costs as much as any other.
"""

from __future__ import annotations

import heapq
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dyadspark.llm.staging import stage

LEAF_VECTORS = 100
MAX_LEAVES = 16_384
MAX_SAMPLE = 60_000
BRANCHES = 8
SHARD_VECTORS = 20_000
QUERY_BLOCK = 50_000
CALIBRATION_QUERIES = 256
RECALL = 0.97


@dataclass(frozen=True)
class Tree:
    """Centroids of all nodes; each node's children, or none; the number of each leaf, else -1."""

    centres: np.ndarray
    reach: np.ndarray
    children: list[list[int]]
    leaf: np.ndarray

    def assign(self, vectors: np.ndarray) -> np.ndarray:
        """The leaf each vector is filed under: the nearest centroid on every level."""
        out, waiting = np.zeros(len(vectors), np.int32), [(0, np.arange(len(vectors)))]
        while waiting:
            node, rows = waiting.pop()
            if not self.children[node]:
                out[rows] = self.leaf[node]
                continue
            centres = self.centres[self.children[node]]
            near = (vectors[rows] @ centres.T - (centres ** 2).sum(1) / 2).argmax(1)
            waiting += [(c, rows[near == i]) for i, c in enumerate(self.children[node]) if (near == i).any()]
        return out

    def visits(self, query: np.ndarray, most: int, filled: np.ndarray | None = None, least: int = 0) -> list[int]:
        """The first ``most`` leaves in best-bin-first order, and more until they hold ``least`` vectors.

        ``filled`` has the number of vectors in each leaf.
        """
        worth = self.centres @ query + np.linalg.norm(query) * self.reach
        queue, out, held = [(-worth[0], 0)], [], 0
        while queue and (len(out) < most or held < least):
            node = heapq.heappop(queue)[1]
            if self.children[node]:
                for c in self.children[node]:
                    heapq.heappush(queue, (-worth[c], c))
            else:
                out.append(int(self.leaf[node]))
                held += 0 if filled is None else int(filled[self.leaf[node]])
        return out


def _kmeans(x: np.ndarray, k: int, rng: np.random.Generator, passes: int = 8) -> np.ndarray:
    centres = x[rng.choice(len(x), k, replace=False)]
    for _ in range(passes):
        near = (x @ centres.T - (centres ** 2).sum(1) / 2).argmax(1)
        for i in range(k):
            if (near == i).any():
                centres[i] = x[near == i].mean(0)
    return (x @ centres.T - (centres ** 2).sum(1) / 2).argmax(1)


def fit_tree(sample: np.ndarray, leaves: int) -> Tree:
    """A tree with about ``leaves`` leaves."""
    rng, most = np.random.default_rng(7), max(1, len(sample) // max(leaves, 1))
    centres, reach, children, leaf = [], [], [], []
    waiting, found = [(np.arange(len(sample)), -1)], 0
    while waiting:
        rows, parent = waiting.pop()
        x, node = sample[rows], len(centres)
        centres.append(x.mean(0))
        reach.append(float(np.sqrt(((x - centres[-1]) ** 2).sum(1).mean())) / 8)
        children.append([])
        if parent >= 0:
            children[parent].append(node)
        parts = []
        if len(rows) > most:
            near = _kmeans(x, min(BRANCHES, -(-len(rows) // most)), rng)
            parts = [rows[near == i] for i in np.unique(near)]
        if len(parts) > 1:
            leaf.append(-1)
            waiting += [(p, node) for p in parts]
        else:
            leaf.append(found)
            found += 1
    return Tree(np.array(centres), np.array(reach), children, np.array(leaf, np.int32))


def _matrix(column, size: int) -> np.ndarray:
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return column.flatten().to_numpy(zero_copy_only=False).reshape(-1, size).astype(np.float64)


def _best(scores: np.ndarray, nodes: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Scores and nodes of the ``k`` best, ties to the smaller node."""
    if len(scores) > k:
        cut = np.partition(scores, -k)[-k]
        keep = np.flatnonzero(scores >= cut)
        scores, nodes = scores[keep], nodes[keep]
    order = np.lexsort((nodes, -scores))[:k]
    return scores[order], nodes[order]


def nearest(df: DataFrame, queries: DataFrame, k: int = 20, id_col: str = "vec_id", vector_col: str = "embedding",
            recall: float = RECALL, query_block: int = QUERY_BLOCK) -> DataFrame:
    """``(query_id, rank, id_col, score)``: the ``k`` rows of ``df`` with the largest inner product.

    ``queries`` are rows of ``df``; a query is no neighbour of itself. Ties go to the smaller id.
    Vectors that are null, zero, of another length than most, or that hold null or non-finite
    components take no part, nor do null ids. Repeated rows count once. Empty tables give no rows.
    """
    valid = F.col("v").isNotNull() & ~F.exists("v", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf"))) & \
        F.exists("v", lambda x: x != 0) & F.col("id").isNotNull()
    rows = df.select(F.col(id_col).cast("long").alias("id"), F.col(vector_col).alias("v")).where(valid)
    size = rows.agg(F.mode(F.size("v"))).first()[0]
    if size is None:
        return df.sparkSession.createDataFrame([], f"query_id long, rank int, `{id_col}` long, score double")
    # Of equal vectors, a query needs the k + 1 smallest ids at most: one may be its own.
    first = Window.partitionBy("v").orderBy("id")
    rows = rows.where(F.size("v") == size).distinct()
    distinct = stage(rows.withColumn("_n", F.row_number().over(first)).where(F.col("_n") <= k + 1)
                     .groupBy("v").agg(F.array_sort(F.collect_list("id")).alias("ids"))
                     .select(F.col("ids")[0].alias("node"), "v", "ids"), "vectors")
    asked = queries.select(F.col(id_col).cast("long").alias("query_id"), F.col(vector_col).alias("v")).distinct()
    asked = stage(asked.join(distinct.select("node", "v"), "v").select("query_id", "node", "v"), "queries")
    unique = asked.select("node", "v").dropDuplicates(["node"])

    total = distinct.count()
    by_hash = F.xxhash64("node")
    sample = distinct.select("v", "node").where(F.pmod(by_hash, F.lit(1 << 20)) < int((1 << 20) * min(1.0, MAX_SAMPLE / total)) + 1)
    fitted = fit_tree(_matrix(sample.select("v").toArrow().column(0), size), min(MAX_LEAVES, -(-total // LEAF_VECTORS)))
    tree = df.sparkSession.sparkContext.broadcast(fitted)

    def file_rows(batches):
        for b in batches:
            yield pa.RecordBatch.from_arrays([b.column(0), b.column(1), pa.array(tree.value.assign(_matrix(b.column(1), size)))],
                                             ["node", "v", "leaf"])

    filed = stage(distinct.select("node", "v").mapInArrow(file_rows, "node long, v array<float>, leaf int"), "filed")
    visits = _calibrate(filed, unique.orderBy(by_hash).limit(CALIBRATION_QUERIES), fitted, k + 1, size, recall)

    # Neighbouring leaves share a shard; a leaf too large for one is spread over several.
    counts = dict(filed.groupBy("leaf").count().collect())
    sizes = np.array([counts.get(leaf, 0) for leaf in range(int(fitted.leaf.max()) + 1)])
    shards, at, filled = {}, 0, 0
    for leaf in range(int(fitted.leaf.max()) + 1):
        n = counts.get(leaf, 0)
        if filled and filled + n > SHARD_VECTORS:
            at, filled = at + 1, 0
        parts = max(1, -(-n // SHARD_VECTORS))
        shards[leaf] = (at, parts)
        at, filled = (at + parts, 0) if parts > 1 else (at, filled + n)
    places = df.sparkSession.createDataFrame([(leaf, a, p) for leaf, (a, p) in shards.items()], "leaf int, first int, parts int")
    members = (filed.join(F.broadcast(places), "leaf")
               .select("node", "v", "leaf", (F.col("first") + F.pmod(by_hash, "parts")).cast("int").alias("shard")))

    def route(batches):
        for b in batches:
            vectors, node, shard, leaves = _matrix(b.column(1), size), [], [], []
            for i, q in enumerate(vectors):
                own: dict[int, list[int]] = {}
                for leaf in tree.value.visits(q, visits, sizes, k + 1):
                    for s in range(shards[leaf][0], shards[leaf][0] + shards[leaf][1]):
                        own.setdefault(s, []).append(leaf)
                node += [i] * len(own)
                shard += own
                leaves += own.values()
            taken = pa.array(node, pa.int64())
            yield pa.RecordBatch.from_arrays([b.column(0).take(taken), b.column(1).take(taken), pa.array(shard, pa.int32()),
                                              pa.array(leaves, pa.list_(pa.int32()))], ["query", "v", "shard", "leaves"])

    routed = stage(unique.mapInArrow(route, "query long, v array<float>, shard int, leaves array<int>"), "routed")
    # Only a shard that very many queries visit is copied, once for each block of them.
    blocks = routed.groupBy("shard").agg(F.ceil(F.count("*") / query_block).cast("int").alias("blocks"))
    routed = routed.join(blocks, "shard").withColumn("block", F.pmod(F.xxhash64("query"), "blocks").cast("int")).drop("blocks")
    members = members.join(blocks, "shard").withColumn("block", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))).drop("blocks")

    def search(ours: pa.Table, theirs: pa.Table) -> pa.Table:
        query, node, score = [], [], []
        if len(ours) and len(theirs):
            vectors, names = _matrix(ours["v"], size), ours["node"].to_numpy()
            leaf = ours["leaf"].to_numpy()
            order = np.argsort(leaf, kind="stable")
            vectors, names, leaf = vectors[order], names[order], leaf[order]
            wanted, asked_by = _matrix(theirs["v"], size), theirs["query"].to_numpy()
            for i, leaves in enumerate(theirs["leaves"].to_pylist()):
                low, high = np.searchsorted(leaf, leaves), np.searchsorted(leaf, leaves, side="right")
                at = np.concatenate([np.arange(a, z) for a, z in zip(low, high, strict=True)])
                s, n = _best(vectors[at] @ wanted[i], names[at], k + 1)
                query.append(np.full(len(s), asked_by[i]))
                node.append(n)
                score.append(s)
        return pa.table({"query": np.concatenate([*query, np.empty(0, np.int64)]).astype(np.int64),
                         "node": np.concatenate([*node, np.empty(0, np.int64)]).astype(np.int64),
                         "score": np.concatenate([*score, np.empty(0)])})

    near = (members.groupBy("shard", "block").cogroup(routed.groupBy("shard", "block"))
            .applyInArrow(search, "query long, node long, score double"))
    best = Window.partitionBy("query").orderBy(F.desc("score"), "node")
    near = near.withColumn("_n", F.row_number().over(best)).where(F.col("_n") <= k + 1).drop("_n")
    spread = near.join(distinct.select("node", "ids"), "node").select("query", "score", F.explode("ids").alias("id"))
    by_id = Window.partitionBy("query").orderBy(F.desc("score"), "id")
    spread = spread.withColumn("_n", F.row_number().over(by_id)).where(F.col("_n") <= k + 1).drop("_n")
    rank = Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    return (asked.select("query_id", F.col("node").alias("query")).join(spread, "query").where("query_id <> id")
            .withColumn("rank", F.row_number().over(rank)).where(F.col("rank") <= k)
            .select("query_id", "rank", F.col("id").alias(id_col), "score"))


def _calibrate(filed: DataFrame, some: DataFrame, tree: Tree, k: int, size: int, recall: float) -> int:
    """How many leaves to visit so that the exact neighbours of ``some`` queries are met."""
    known = some.toArrow()
    if not len(known):
        return 1
    wanted = _matrix(known["v"], size)

    def exact(batches):
        for b in batches:
            scores, leaf = _matrix(b.column(1), size) @ wanted.T, b.column(2).to_numpy()
            top = min(k, len(scores))
            at = np.argpartition(-scores, top - 1, axis=0)[:top] if top else np.empty((0, len(wanted)), int)
            asked = np.tile(np.arange(len(wanted)), top)
            yield pa.RecordBatch.from_arrays([pa.array(asked), pa.array(leaf[at.ravel()]), pa.array(np.take_along_axis(scores, at, 0).ravel())],
                                             ["query", "leaf", "score"])

    best = Window.partitionBy("query").orderBy(F.desc("score"))
    truth = (filed.select("node", "v", "leaf").mapInArrow(exact, "query long, leaf int, score double")
             .withColumn("_n", F.row_number().over(best)).where(F.col("_n") <= k).select("query", "leaf").collect())
    order = [{leaf: i for i, leaf in enumerate(tree.visits(q, len(tree.leaf)))} for q in wanted]
    met = np.sort([order[r["query"]][r["leaf"]] for r in truth])
    return int(met[min(len(met) - 1, int(np.ceil(recall * len(met))))]) + 1


def embedding_neighbours(spark, data_dir: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth embedding."""
    rows = spark.read.parquet(f"{data_dir}/embeddings.parquet")
    return nearest(rows, rows.where(F.col("vec_id") % 20 == 0))
