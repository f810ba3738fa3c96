"""Approximate nearest neighbours by inner product, through a forest of hash prefixes.

The vectors are dealt over shards by a hash of their id. A shard's forest has many trees; each
gives every vector a long string of bits, one per random hyperplane, and is simply the sorted
array of those strings. A query descends each tree to the strings that share its longest
prefix, then climbs in all trees at once, shortening the prefix bit by bit, until enough
candidates have come together. These are scored exactly, and the shards' best are merged.

Queries come in blocks, and each block meets each shard in a task of its own, so a task's
memory is bounded by the sizes of a shard and a block, however many rows there are.
"""

from __future__ import annotations

from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

TREES = 64
BITS = 24
#: A query climbs until its trees together hold this many candidates per vector of the shard,
#: repeats included. Neighbours that are hardly nearer than the rest need a wide search.
REACH = 0.55
SHARD_ROWS = 8192
BLOCK_ROWS = 4096

_FOUND = pa.schema([("query_id", pa.int64()), ("vec_id", pa.int64()), ("score", pa.float64())])


def usable(vector: Column) -> Column:
    """Not null, not all zero, and every component a finite number."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


class HashForest:
    """The trees over one shard's vectors."""

    def __init__(self, vectors: np.ndarray, seed: int):
        self.planes = np.random.default_rng(seed).standard_normal((vectors.shape[1], TREES * BITS)).astype(np.float32)
        strings = self.strings(vectors)
        self.order = np.argsort(strings, axis=1, kind="stable")
        self.sorted = np.take_along_axis(strings, self.order, axis=1)

    def strings(self, vectors: np.ndarray) -> np.ndarray:
        """A row per tree with a hash string per vector, as an integer of BITS bits."""
        out = np.empty((TREES, len(vectors)), np.int64)
        for t in range(TREES):
            bits = vectors @ self.planes[:, t * BITS:(t + 1) * BITS] > 0
            out[t] = bits @ (1 << np.arange(BITS, dtype=np.int64)[::-1])
        return out

    def candidates(self, queries: np.ndarray, least: int):
        """For each query in turn, the positions of its candidates: `least` per tree on average,
        and more in a large shard."""
        strings, enough = self.strings(queries), max(REACH * self.order.shape[1], TREES * least)
        first, end = np.zeros((2, TREES, len(queries)), np.int64)
        climbing = np.arange(len(queries))
        for shortened in range(BITS + 1):
            low = strings[:, climbing] >> shortened << shortened
            for t in range(TREES):
                first[t, climbing] = np.searchsorted(self.sorted[t], low[t])
                end[t, climbing] = np.searchsorted(self.sorted[t], low[t] + (1 << shortened))
            climbing = climbing[(end - first)[:, climbing].sum(axis=0) < enough]
            if not len(climbing):
                break
        for q in range(len(queries)):
            near = np.zeros(self.order.shape[1], bool)
            for t in range(TREES):
                near[self.order[t, first[t, q]:end[t, q]]] = True
            yield np.flatnonzero(near)


def _once(rows: pa.Table) -> pa.Table:
    """The rows in order of id, one for each id."""
    rows = rows.sort_by("id")
    return rows.filter(pa.array(np.append(True, np.diff(rows["id"].to_numpy()) != 0)[:rows.num_rows]))


def nearest(vectors: DataFrame, queries: DataFrame, k: int = 20, key: str = "vec_id", vector: str = "embedding",
            seed: int = 3, shard_rows: int = SHARD_ROWS, block_rows: int = BLOCK_ROWS) -> DataFrame:
    """The k nearest found for each query: query_id, rank from 1, vec_id, score.

    The score is the inner product in double precision; ties go to the smaller id, and a row is
never its own neighbour. Both tables hold `key` and `vector`; a row delivered twice counts
    once, and one without a key takes no part. Vectors that are
    null, zero, have a null or non-finite component, or not the table's most frequent length
    take no part. An empty table, or one without usable vectors, gives an empty result."""
    lengths = (vectors.where(usable(F.col(vector))).groupBy(F.size(vector).alias("n")).count()
               .orderBy(F.desc("count"), "n").limit(1).collect())
    length, rows = lengths[0] if lengths else (0, 0)
    picked = lambda df: (df.where(usable(F.col(vector)) & (F.size(vector) == length) & F.col(key).isNotNull())
                         .select(F.col(key).cast("long").alias("id"), F.col(vector).cast("array<double>").alias("v")))
    base, asked = picked(vectors), picked(queries)
    shards, blocks = max(1, ceil(rows / shard_rows)), max(1, ceil(asked.count() / block_rows))
    deal = lambda n: F.pmod(F.xxhash64("id"), F.lit(n)).cast("int")
    each = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    base = base.withColumn("shard", deal(shards)).withColumn("block", each(blocks))
    asked = asked.withColumn("block", deal(blocks)).withColumn("shard", each(shards))

    def search(cell: tuple, own: pa.Table, asking: pa.Table) -> pa.Table:
        if not own.num_rows or not asking.num_rows:
            return _FOUND.empty_table()
        own, asking = _once(own), _once(asking)
        ids, v = own["id"].to_numpy(), own["v"].combine_chunks().flatten().to_numpy().reshape(-1, length)
        queries = asking["v"].combine_chunks().flatten().to_numpy().reshape(-1, length)
        forest, found = HashForest(v.astype(np.float32), seed + cell[0].as_py()), []
        for query_id, q, near in zip(asking["id"].to_pylist(), queries, forest.candidates(queries.astype(np.float32), k + 1)):
            near = near[ids[near] != query_id]
            if len(near) > k:
                rough = v[near] @ q
                near = near[rough >= np.partition(rough, -k)[-k] - 1e-9 * (1 + np.abs(rough).max())]
            score = (v[near] * q).sum(axis=1)  # the same order of additions for each row, so equal vectors tie
            best = np.lexsort((ids[near], -score))[:k]
            found.append((np.full(len(best), query_id), ids[near][best], score[best]))
        return pa.table([np.concatenate(c) for c in zip(*found)], schema=_FOUND)

    found = (base.groupBy("shard", "block").cogroup(asked.groupBy("shard", "block"))
             .applyInArrow(search, "query_id long, vec_id long, score double"))
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
