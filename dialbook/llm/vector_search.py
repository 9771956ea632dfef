"""Exact top-k search by inner product over KD-trees, one tree per shard.

Vectors are spread over shards by a hash of their id and queries over blocks of
bounded size.  A shard's tree splits at the median of its widest axis and keeps
a tight bounding box per node.  A query visits boxes best bound first and stops
when no remaining box can reach its k-th score.  Each query starts on one home
shard; the k-th score found there travels with it to all other shards.
"""

from __future__ import annotations

import heapq
import math

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dialbook.session import run_folder
from dialbook.sources.sinks import table_materialize

HITS = "query_id long, vec_id long, score long"
# Beyond this, sums of products are no longer exact in doubles.
EXACT = 2.0 ** 53


def quantise(vector: Column, scale: int = 256) -> Column:
    """Each component x as floor(scale * x), computed in doubles."""
    return F.transform(vector, lambda x: F.floor(x.cast("double") * F.lit(float(scale))))


def usable(vector: Column) -> Column:
    """True for a vector with at least one component, all of them finite."""
    finite = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != F.lit(math.inf))
    return F.coalesce((F.size(vector) > 0) & F.forall(vector, finite), F.lit(False))


class KdTree:
    """Complete binary tree over points, nodes numbered as in a heap."""

    def __init__(self, ids: np.ndarray, points: np.ndarray, leaf_rows: int = 64):
        depth = max(0, math.ceil(math.log2(len(ids) / leaf_rows)))
        order = np.argsort(ids, kind="stable")
        edges = [0, len(ids)]
        for _ in range(depth):
            halves = [0]
            for start, end in zip(edges, edges[1:]):
                part = points[order[start:end]]
                axis = int(np.argmax(part.max(axis=0) - part.min(axis=0)))
                middle = (end - start) // 2
                order[start:end] = order[start:end][np.argpartition(part[:, axis], middle)]
                halves += [start + middle, end]
            edges = halves
        self.ids, self.points = ids[order], points[order]
        self.edges, self.first_leaf = edges, 2 ** depth - 1
        starts = edges[:-1]
        low = [np.minimum.reduceat(self.points, starts, axis=0)]
        high = [np.maximum.reduceat(self.points, starts, axis=0)]
        least = [np.minimum.reduceat(self.ids, starts)]
        for _ in range(depth):
            low.insert(0, np.minimum(low[0][::2], low[0][1::2]))
            high.insert(0, np.maximum(high[0][::2], high[0][1::2]))
            least.insert(0, np.minimum(least[0][::2], least[0][1::2]))
        self.low, self.high = np.concatenate(low), np.concatenate(high)
        self.least = np.concatenate(least)

    def search(self, query: np.ndarray, own: int, bounds: np.ndarray, k: int, floor) -> list:
        """Up to k pairs (score, -id), none below ``floor``, without ``own``."""
        best: list = []
        open_nodes = [(-bounds[0], 0)]
        while open_nodes:
            bound, node = heapq.heappop(open_nodes)
            kth = best[0] if len(best) == k else (floor, -math.inf)
            if -bound < kth[0]:
                break
            if (-bound, -self.least[node]) < kth:
                continue
            if node < self.first_leaf:
                for child in (2 * node + 1, 2 * node + 2):
                    if bounds[child] >= kth[0]:
                        heapq.heappush(open_nodes, (-bounds[child], child))
                continue
            leaf = slice(*self.edges[node - self.first_leaf:node - self.first_leaf + 2])
            scores, ids = self.points[leaf] @ query, self.ids[leaf]
            for at in np.flatnonzero((scores >= kth[0]) & (ids != own)):
                hit = (scores[at], -ids[at])
                if len(best) < k:
                    heapq.heappush(best, hit)
                elif hit > best[0]:
                    heapq.heapreplace(best, hit)
        return best

    def bounds(self, queries: np.ndarray) -> np.ndarray:
        """Largest inner product each query can reach in each node's box."""
        return np.maximum(queries, 0) @ self.high.T + np.minimum(queries, 0) @ self.low.T


def search_shard(queries: pd.DataFrame, vectors: pd.DataFrame, k: int) -> pd.DataFrame:
    """The best hits of a block of queries in one shard."""
    if queries.empty or vectors.empty:
        return pd.DataFrame({"query_id": [], "vec_id": [], "score": []}, dtype="int64")
    points, asked = np.stack(vectors["vector"]), np.stack(queries["vector"])
    largest = float(np.abs(points.astype(float)).max()) * float(np.abs(asked.astype(float)).max())
    # Python integers take over where doubles would round
    kind = float if largest * points.shape[1] < EXACT else object
    points, asked = points.astype(kind), asked.astype(kind)
    tree = KdTree(vectors["id"].to_numpy(), points)
    bounds = tree.bounds(asked)
    found = []
    for at, (own, floor) in enumerate(zip(queries["id"], queries["floor"])):
        least = -math.inf if pd.isna(floor) else int(floor)
        found += [(own, -v, min(max(int(s), -2 ** 63), 2 ** 63 - 1))
                  for s, v in tree.search(asked[at], own, bounds[at], k, least)]
    return pd.DataFrame(found, columns=["query_id", "vec_id", "score"], dtype="int64")


def top_k(vectors: DataFrame, queries: DataFrame, k: int = 5,
          shard_rows: int = 4096, block_rows: int = 1024) -> DataFrame:
    """The k vectors with the highest inner product for each query.

    Both inputs have ``id`` (long) and ``vector`` (array of long).  A query never
    finds rows of its own id; ties go to the smaller id; a query with fewer than
    k partners returns all it has.  Rows without id or vector take no part.
    Vectors are compared only with vectors of the same length.  Repeated rows
    count as often as they occur.  Returns query_id, rank (from 1), vec_id, score.
    """
    spark = vectors.sparkSession
    present = F.col("id").isNotNull() & F.col("vector").isNotNull() & (F.size("vector") > 0)
    vectors = vectors.select("id", "vector").where(present)
    # new names for the same columns, since queries are often taken from the vectors themselves
    queries = queries.where(present).select(F.col("id").alias("id"), F.col("vector").alias("vector"))
    shards = max(1, math.ceil(vectors.count() / shard_rows))
    blocks = max(1, math.ceil(queries.count() / block_rows))
    length = F.size("vector").alias("length")
    shard_of = F.pmod(F.xxhash64("id"), F.lit(shards)).cast("int")
    block_of = F.pmod(F.xxhash64("id", F.lit(1)), F.lit(blocks)).cast("int")
    home = F.pmod("block", F.lit(shards)).cast("int")
    keys = ["length", "shard", "block"]

    placed = vectors.select("*", length, shard_of.alias("shard"))
    asked = queries.select("*", length, block_of.alias("block"))
    every_block = F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))).alias("block")
    every_shard = F.explode(F.sequence(F.lit(0), F.lit(shards - 1))).alias("shard")

    def search(some_queries: DataFrame, some_vectors: DataFrame) -> DataFrame:
        return some_queries.groupBy(keys).cogroup(some_vectors.groupBy(keys)).applyInPandas(
            lambda q, v: search_shard(q, v, k), HITS)

    at_home = search(
        asked.select("*", home.alias("shard"), F.lit(None).cast("long").alias("floor")),
        placed.select("*", every_block).where(F.col("shard") == home))
    at_home = table_materialize(at_home, run_folder(spark, "top-k"))
    if shards > 1:
        kth = at_home.groupBy(F.col("query_id").alias("id")).agg(
            F.when(F.count("*") >= k, F.min("score")).alias("floor"))
        away = search(
            asked.join(kth.dropDuplicates(["id"]), "id", "left").select("*", every_shard)
            .where(F.col("shard") != home),
            placed.select("*", every_block).where(F.col("shard") != home))
        at_home = at_home.unionByName(away)
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (at_home.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))
