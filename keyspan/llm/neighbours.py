"""Approximate nearest neighbours by hierarchical navigable small-world graphs.

Vectors are dealt to shards of bounded size. Each shard gets a graph of its
own, stored as flat arrays of neighbours in one row of a table. A query walks
the graph of every shard, and the nearest vectors of all shards are merged.
"""

from __future__ import annotations

import heapq
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keyspan.llm.storage import stored

SHARD_VECTORS = 4096
LINKS = 12          # per node on the upper levels, twice as many on the lowest
BUILD_WIDTH = 64    # candidates kept while a node is inserted
SEARCH_WIDTH = 128
QUERY_BLOCK = 8192

_INDEX = "dim int, levels int, ids binary, copies binary, vectors binary, nodes binary, neighbours binary"


class Graph(NamedTuple):
    """Distinct vectors and, for each level, a row of neighbours per node (-1 fills up)."""

    vectors: np.ndarray
    norms: np.ndarray
    levels: list[np.ndarray]
    top: int


def _near(graph: Graph, q: np.ndarray, nodes: np.ndarray) -> np.ndarray:
    """Squared distances less the square of ``q`` itself."""
    return graph.norms[nodes] - 2 * (graph.vectors[nodes] @ q)


def _walk(graph: Graph, q: np.ndarray, start: list[tuple[float, int]], level: int, width: int) -> list[tuple[float, int]]:
    """The ``width`` nearest nodes that a best-first walk on ``level`` finds, nearest first."""
    links = graph.levels[level]
    seen = {n for _, n in start}
    ahead = list(start)
    heapq.heapify(ahead)
    best = [(-d, n) for d, n in start]
    heapq.heapify(best)
    while ahead:
        d, node = heapq.heappop(ahead)
        if len(best) >= width and d > -best[0][0]:
            break
        fresh = [n for n in links[node].tolist() if n >= 0 and n not in seen]
        if not fresh:
            continue
        seen.update(fresh)
        for d, n in zip(_near(graph, q, np.array(fresh)).tolist(), fresh, strict=True):
            if len(best) < width:
                heapq.heappush(best, (-d, n))
            elif d < -best[0][0]:
                heapq.heapreplace(best, (-d, n))
            else:
                continue
            heapq.heappush(ahead, (d, n))
    return sorted((-d, n) for d, n in best)


def _spread(graph: Graph, base: np.ndarray, nodes: np.ndarray, most: int) -> np.ndarray:
    """Up to ``most`` of ``nodes`` near ``base``, leaving out those nearer to a chosen one than to ``base``."""
    near = _near(graph, base, nodes) + base @ base
    order = np.argsort(near, kind="stable")
    nodes, near = nodes[order], near[order]
    x = graph.vectors[nodes]
    between = graph.norms[nodes][:, None] + graph.norms[nodes][None, :] - 2 * (x @ x.T)
    open_ = np.ones(len(nodes), bool)
    chosen = []
    while len(chosen) < most and open_.any():
        k = int(open_.argmax())
        chosen.append(k)
        open_ &= between[k] > near
        open_[k] = False
    return nodes[chosen]


def build_graph(vectors: np.ndarray, seed: int = 1) -> Graph:
    """The graph of distinct ``vectors``."""
    n = len(vectors)
    rng = np.random.default_rng(seed)
    height = np.minimum((-np.log(rng.random(n)) / np.log(LINKS)).astype(int), 8)
    height[0] = height.max()
    levels = [np.full((n, LINKS * (2 if k == 0 else 1)), -1, np.int32) for k in range(int(height[0]) + 1)]
    graph = Graph(vectors, (vectors ** 2).sum(axis=1), levels, 0)
    for node in range(1, n):
        q = vectors[node]
        start = [(float(_near(graph, q, np.array([0]))[0]), 0)]
        for level in reversed(range(len(levels))):
            inserted = level <= height[node]
            start = _walk(graph, q, start, level, BUILD_WIDTH if inserted else 1)
            if not inserted:
                continue
            chosen = _spread(graph, q, np.array([m for _, m in start]), LINKS)
            links = levels[level]
            links[node, :len(chosen)] = chosen
            for other in chosen:
                row = links[other]
                free = np.flatnonzero(row < 0)
                if len(free):
                    row[free[0]] = node
                else:
                    kept = _spread(graph, vectors[other], np.append(row, node), len(row))
                    row[:] = -1
                    row[:len(kept)] = kept
    return graph


def search_graph(graph: Graph, q: np.ndarray, width: int) -> np.ndarray:
    """About the ``width`` nodes nearest to ``q``; all nodes when there are no more."""
    if len(graph.vectors) <= width:
        return np.arange(len(graph.vectors))
    start = [(float(_near(graph, q, np.array([graph.top]))[0]), graph.top)]
    for level in reversed(range(len(graph.levels))):
        start = _walk(graph, q, start, level, width if level == 0 else 1)
    return np.array([n for _, n in start])


def _usable(embedding: str):
    x = F.col(embedding)
    return (x.isNotNull() & F.exists(x, lambda v: v != 0)
            & ~F.exists(x, lambda v: v.isNull() | F.isnan(v) | (F.abs(v) == float("inf"))))


def build_index(vectors: DataFrame, copies: int, shard_vectors: int = SHARD_VECTORS) -> DataFrame:
    """A stored table with one graph per row over ``vectors(vec_id, embedding)``.

    Equal vectors of a shard are one node, which keeps the ``copies`` smallest ids.
    """
    shards = -(-vectors.count() // shard_vectors) or 1

    def build(table: pa.Table) -> pa.Table:
        order = np.argsort(ids := table.column("vec_id").to_numpy(), kind="stable")
        values = table.column("embedding").combine_chunks()
        x = values.flatten().to_numpy().astype(np.float64).reshape(len(ids), -1)[order]
        distinct, node = np.unique(x, axis=0, return_inverse=True)
        node = node.reshape(-1)
        by_node = np.argsort(node, kind="stable")
        rank = np.arange(len(ids)) - np.searchsorted(node[by_node], node[by_node])
        kept = by_node[rank < copies]
        graph = build_graph(distinct)
        upper = [np.flatnonzero((level >= 0).any(axis=1)).astype(np.int32) for level in graph.levels[1:]]
        return pa.table({
            "dim": pa.array([x.shape[1]], pa.int32()), "levels": pa.array([len(graph.levels)], pa.int32()),
            "ids": [ids[order][kept].tobytes()], "copies": [np.bincount(node[kept]).astype(np.int64).tobytes()],
            "vectors": [distinct.tobytes()],
            "nodes": [b"".join(np.append(np.int32(len(u)), u).astype(np.int32).tobytes() for u in upper)],
            "neighbours": [graph.levels[0].tobytes() + b"".join(
                level[u].tobytes() for level, u in zip(graph.levels[1:], upper, strict=True))]})

    return stored(vectors.groupBy(F.size("embedding").alias("dim"), F.pmod(F.xxhash64("vec_id"), F.lit(shards)).alias("shard"))
                  .applyInArrow(build, _INDEX), "graphs")


def _graph(row: dict) -> Graph:
    vectors = np.frombuffer(row["vectors"], np.float64).reshape(-1, row["dim"])
    flat, nodes = np.frombuffer(row["neighbours"], np.int32), np.frombuffer(row["nodes"], np.int32)
    at = len(vectors) * 2 * LINKS
    levels = [flat[:at].reshape(-1, 2 * LINKS)]
    for _ in range(row["levels"] - 1):
        used, nodes = nodes[1:1 + nodes[0]], nodes[1 + nodes[0]:]
        level = np.full((len(vectors), LINKS), -1, np.int32)
        level[used] = flat[at:at + len(used) * LINKS].reshape(-1, LINKS)
        at += len(used) * LINKS
        levels.append(level)
    return Graph(vectors, (vectors ** 2).sum(axis=1), levels, 0)


def nearest(vectors: DataFrame, queries: DataFrame, k: int = 10, width: int = SEARCH_WIDTH,
            query_block: int = QUERY_BLOCK) -> DataFrame:
    """``(query_id, rank, vec_id, score)``: about the ``k`` nearest of ``vectors`` for each row of ``queries``.

    Both hold ``(vec_id, embedding)``. ``score`` is the exact Euclidean
    distance; ties go to the smaller id, and a row with the query's own id is
    left out. Queries are sent to the graphs in blocks of about
    ``query_block``.

    Null or all-zero vectors and those with a null, infinite or NaN component
    take no part; vectors of different lengths are not compared. Repeated
    queries count once. A query finds fewer than ``k`` rows only where there
    are no more.
    """
    spark = vectors.sparkSession
    pick = [F.col("vec_id").cast("long"), F.col("embedding").cast("array<double>")]
    index = build_index(vectors.where(_usable("embedding") & F.col("vec_id").isNotNull()).select(*pick), k + 1)
    queries = queries.where(_usable("embedding") & F.col("vec_id").isNotNull()).select(*pick).dropDuplicates(["vec_id"])
    blocks = -(-queries.count() // query_block) or 1
    parts = None
    for b in range(blocks):
        block = queries.where(F.pmod(F.xxhash64("vec_id", F.lit(b"block")), F.lit(blocks)) == b).toArrow()
        known = spark.sparkContext.broadcast(
            (block.column("vec_id").to_pylist(), [np.array(x) for x in block.column("embedding").to_pylist()]))

        def search(batches, known=known):
            for batch in batches:
                for row in batch.to_pylist():
                    graph = _graph(row)
                    ids, copies = np.frombuffer(row["ids"], np.int64), np.frombuffer(row["copies"], np.int64)
                    first = np.cumsum(copies) - copies
                    found = []
                    for query, q in zip(*known.value, strict=True):
                        if len(q) != row["dim"]:
                            continue
                        nodes = search_graph(graph, q, width)
                        distance = np.sqrt(((graph.vectors[nodes] - q) ** 2).sum(axis=1))
                        near = [(d, i) for d, n in zip(distance.tolist(), nodes, strict=True)
                                for i in ids[first[n]:first[n] + copies[n]].tolist() if i != query]
                        found += [(query, i, d) for d, i in heapq.nsmallest(k, near)]
                    yield pa.record_batch([pa.array([f[0] for f in found], pa.int64()), pa.array([f[1] for f in found], pa.int64()),
                                           pa.array([f[2] for f in found], pa.float64())], names=["query_id", "vec_id", "score"])

        part = index.mapInArrow(search, "query_id long, vec_id long, score double")
        parts = part if parts is None else parts.unionByName(part)
    # Every shard gives a query k rows at most, so a query's rows stay few.
    best = F.slice(F.array_sort(F.collect_set(F.struct("score", "vec_id"))), 1, k)
    return (parts.groupBy("query_id").agg(best.alias("best"))
            .select("query_id", F.posexplode("best").alias("rank", "b"))
            .select("query_id", (F.col("rank") + 1).alias("rank"), "b.vec_id", "b.score"))


def nearest_embeddings(spark, base_dir: str) -> DataFrame:
    """The ten nearest embeddings of every one whose id is divisible by 100."""
    vectors = spark.read.parquet(f"{base_dir}/embeddings.parquet")
    return nearest(vectors, vectors.where("vec_id % 100 = 0"))
