"""Nearest-neighbour search by collision counting on sorted projections.

Every vector is projected on many random lines, and each line keeps its values
sorted.  A query opens a window around its own value on a line; a vector in
the window collides with the query.  Near vectors collide on many lines, so
those with enough collisions are verified with the original vectors.  Virtual
rehashing widens the windows for larger and larger radii until the verified
neighbours are closer than the radius searched.

Windows are opened on the lines on which the query lies furthest out: few
vectors are there by chance, so collisions on them say the most.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import ceil

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from chronoweave.llm.embedding_dedup import usable
from chronoweave.llm.storage import read, written

#: Random lines, and how many of them a query uses.
LINES, USED = 384, 32
#: Cosines whose radii are searched in turn; the last one admits every vector.
LEVELS = (0.9, 0.6, 0.42, 0.34, 0.26, 0.15, 0.0, -2.0)
#: Standard deviations below the expected collisions at which a vector is still verified.
SLACK = 1.5
#: Half the width of a window at radius one.
REACH = 0.9
#: Vectors that one set of sorted lines holds, and queries that search it together.
SHARD, QUERIES = 16384, 1024


def _below(x: np.ndarray) -> np.ndarray:
    """The standard normal distribution function (a close logistic form)."""
    return 1 / (1 + np.exp(-np.clip(1.5976 * x + 0.070566 * x**3, -40, 40)))


class SortedLines:
    """The vectors of one shard on their sorted lines."""

    def __init__(self, vectors: np.ndarray, lines: int = LINES):
        self.vectors = vectors
        top = np.abs(vectors).max()
        scaled = vectors / top
        lengths = np.linalg.norm(scaled, axis=1)
        # With one more coordinate all vectors get the same length; then the largest inner product is the nearest vector.
        self.length = lengths.max()
        rest = np.sqrt(np.maximum(self.length**2 - lengths**2, 0))
        unit = np.column_stack([scaled, rest]) / self.length
        self.scale = top * self.length
        self.lines = np.random.default_rng(vectors.shape[1]).standard_normal((unit.shape[1], lines))
        values = (unit @ self.lines).T
        self.order = np.argsort(values, axis=1).astype(np.int32)
        self.values = np.take_along_axis(values, self.order, axis=1)

    def nearest(self, query: np.ndarray, k: int, skip: int = -1) -> tuple[np.ndarray, np.ndarray]:
        """Rows and inner products of the ``k`` nearest found, and of all that tie with the last."""
        n = len(self.vectors)
        size = np.abs(query).max()
        length = np.linalg.norm(query / size) * size
        at = (query / length) @ self.lines[:-1]
        used = np.argsort(-np.abs(at))[:USED]
        out = np.abs(at[used])
        hits = np.zeros(n, np.int32)
        low = np.array([np.searchsorted(self.values[j], at[j]) for j in used])
        high = low.copy()
        verified = np.zeros(n, bool)
        if skip >= 0:
            verified[skip] = True
        rows, scores = np.zeros(0, np.int64), np.zeros(0)
        for level in LEVELS:
            if level < -1:
                new = np.flatnonzero(~verified)
            else:
                reach = REACH * np.sqrt(2 - 2 * level)
                parts = []
                for i, j in enumerate(used):
                    a, b = np.searchsorted(self.values[j], [at[j] - reach, at[j] + reach])
                    parts += [self.order[j, a : low[i]], self.order[j, high[i] : b]]
                    low[i], high[i] = min(a, low[i]), max(b, high[i])
                hits += np.bincount(np.concatenate(parts), minlength=n).astype(np.int32)
                spread = np.sqrt(1 - level**2) + 1e-9
                chance = _below(((1 - level) * out + reach) / spread) - _below(((1 - level) * out - reach) / spread)
                least = chance.sum() - SLACK * np.sqrt((chance * (1 - chance)).sum())
                new = np.flatnonzero((hits >= least) & ~verified)
            verified[new] = True
            rows = np.concatenate([rows, new])
            # Products of the original numbers, added in a fixed order: equal vectors score alike.
            scores = np.concatenate([scores, np.add.reduce(self.vectors[new] * query, axis=1)])
            if len(rows) >= k:
                worst = np.partition(scores, len(scores) - k)[len(scores) - k]
                keep = scores >= worst
                rows, scores = rows[keep], scores[keep]
                if worst >= level * length * self.scale:
                    break
        return rows, scores


def nearest_neighbours(vectors: DataFrame, is_query: Column, k: int = 20) -> DataFrame:
    """The ``k`` rows of ``vectors(vec_id, embedding)`` with the largest inner product, for each query row.

    Returns ``query_id``, ``rank`` from 1, ``vec_id`` and ``score``, the inner
    product in double precision.  Ties go to the smaller vec_id; a query does
    not find its own row.  With fewer than ``k`` other vectors all are found.

    The vectors are dealt into shards, each with its own sorted lines, and
    blocks of queries search every shard; the best of all shards win.  Null,
    empty and zero vectors and those with null or non-finite components take
    no part, nor do rows without a vec_id; vectors only meet others of their
    length.  Rows that repeat a vec_id count once, with the vector that sorts
    first.  Other columns are ignored.
    """
    rows = vectors.withColumn("_asked", is_query).select(
        F.col("vec_id").cast("long").alias("vec_id"), F.col("embedding").cast("array<double>").alias("vector"), F.col("_asked").alias("asked")
    )
    rows = rows.where(usable(F.col("vector")) & F.col("vec_id").isNotNull())
    rows = written(rows.groupBy("vec_id").agg(F.min(F.struct("vector", "asked")).alias("row")).select("vec_id", "row.*"), "search")
    total = rows.agg(F.count("*").alias("n"), F.count(F.when(F.col("asked"), 1)).alias("q")).first()
    shards, blocks = max(1, ceil(total["n"] / SHARD)), max(1, ceil(total["q"] / QUERIES))

    def part(of: int, salt: int) -> Column:
        return F.pmod(F.xxhash64(F.lit(salt), "vec_id"), F.lit(of)).cast("int")

    stored = rows.select("vec_id", "vector", F.lit(False).alias("asks"), part(shards, 1).alias("shard"), F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))).alias("block"))
    asking = rows.where("asked").select("vec_id", "vector", F.lit(True).alias("asks"), F.explode(F.sequence(F.lit(0), F.lit(shards - 1))).alias("shard"), part(blocks, 2).alias("block"))

    def search(group: pd.DataFrame) -> pd.DataFrame:
        asks = group["asks"].to_numpy()
        ids = group["vec_id"].to_numpy()
        found = [pd.DataFrame({"query_id": ids[:0], "vec_id": ids[:0], "score": np.zeros(0)})]
        if asks.any() and not asks.all():
            mine = ids[~asks]
            order = np.argsort(mine)
            mine = mine[order]
            lines = SortedLines(np.stack(group["vector"][~asks].to_list())[order])
            for query, vector in zip(ids[asks], group["vector"][asks]):
                own = int(np.searchsorted(mine, query))
                rows, scores = lines.nearest(vector, k, own if own < len(mine) and mine[own] == query else -1)
                best = np.lexsort((mine[rows], -scores))[:k]
                found.append(pd.DataFrame({"query_id": query, "vec_id": mine[rows[best]], "score": scores[best]}))
        return pd.concat(found)

    near = (
        stored.unionByName(asking)
        .withColumn("dim", F.size("vector"))
        .groupBy("dim", "shard", "block")
        .applyInPandas(search, "query_id long, vec_id long, score double")
    )
    # Each shard returns k rows at most, so a query's group stays small.
    best = near.groupBy("query_id").agg(F.slice(F.array_sort(F.collect_list(F.struct((-F.col("score")).alias("less"), "vec_id"))), 1, k).alias("top"))
    return best.select("query_id", F.posexplode("top").alias("at", "hit")).select(
        "query_id", (F.col("at") + 1).cast("int").alias("rank"), "hit.vec_id", (-F.col("hit.less")).alias("score")
    )


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 nearest embeddings of every embedding whose id is divisible by 20."""
    return nearest_neighbours(read(spark, data_dir, "embeddings"), F.col("vec_id") % 20 == 0)
