"""Link near-identical embeddings found by cross-polytope hashing.

A hash rotates the unit vector with signed fast Hadamard transforms and names
the closest vertex of the cross-polytope: the coordinate of largest magnitude
and its sign.  A bucket key joins several such hashes.  Each vector enters its
own bucket of every table and, as multiprobe, the buckets it came closest to
entering, so near pairs meet in few tables.  All pairs in a bucket are checked
by their cosine.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from chronoweave.llm.bucket_links import Items, crowded, grouped, link_within
from chronoweave.llm.storage import checkpointed, read, written

TABLES = 10
#: Hashes joined in one bucket key.
HASHES = 3
#: Buckets a vector enters per table: its own and the nearest others.
PROBES = 4


def usable(vector: Column) -> Column:
    """Whether an array holds finite numbers only, and not just zeros."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def hadamard(x: np.ndarray) -> np.ndarray:
    """The Walsh-Hadamard transform of each row, scaled to keep lengths; the width is a power of two."""
    n, width = x.shape
    step = 1
    while step < width:
        x = x.reshape(n, width // (2 * step), 2, step)
        x = np.stack([x[:, :, 0] + x[:, :, 1], x[:, :, 0] - x[:, :, 1]], axis=2)
        step *= 2
    return x.reshape(n, width) / np.sqrt(width)


def polytope_buckets(unit: np.ndarray, tables: int = TABLES, hashes: int = HASHES, probes: int = PROBES) -> np.ndarray:
    """Bucket keys of each unit vector: one row with ``tables * probes`` numbers."""
    n, dim = unit.shape
    width = max(2, 1 << (dim - 1).bit_length())
    padded = np.zeros((n, width), np.float32)
    padded[:, :dim] = unit
    rng = np.random.default_rng(dim)
    out = np.empty((n, tables, probes), np.int64)
    rows = np.arange(n)
    for t in range(tables):
        best, second, gap = [], [], []
        for _ in range(hashes):
            turned = padded
            for _ in range(3):
                turned = hadamard(turned * rng.choice(np.float32([-1, 1]), width))
            size = np.abs(turned)
            top = np.argpartition(-size, 1, axis=1)[:, :2]
            swap = size[rows, top[:, 0]] < size[rows, top[:, 1]]
            top[swap] = top[swap, ::-1]
            for place, found in ((0, best), (1, second)):
                found.append(2 * top[:, place] + (turned[rows, top[:, place]] < 0))
            gap.append(size[rows, top[:, 0]] - size[rows, top[:, 1]])
        best, second, gap = np.stack(best, 1), np.stack(second, 1), np.stack(gap, 1)
        # Probe order: no change, then the change of one hash with the least loss first.
        order = np.argsort(gap, axis=1)
        for p in range(probes):
            code = best.copy()
            if p:
                at = order[:, p - 1]
                code[rows, at] = second[rows, at]
            key = np.full(n, t * 65537 + dim, np.uint64)
            for h in range(hashes):
                key = (key ^ code[:, h].astype(np.uint64)) * np.uint64(0x9E3779B97F4A7C15)
                key ^= key >> np.uint64(31)
            out[:, t, p] = key.view(np.int64)
    return out.reshape(n, -1)


def _hash_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        ids, vectors = batch.column("id"), batch.column("vector").to_pylist()
        sizes = np.array([len(v) for v in vectors])
        for dim in np.unique(sizes):
            at = np.flatnonzero(sizes == dim)
            unit = np.array([vectors[k] for k in at], np.float64)
            unit /= np.abs(unit).max(axis=1, keepdims=True)
            unit /= np.linalg.norm(unit, axis=1, keepdims=True)
            keys = polytope_buckets(unit)
            yield pa.RecordBatch.from_arrays([pa.array(keys.ravel()), ids.take(pa.array(np.repeat(at, keys.shape[1])))], ["bucket", "id"])


def _close(threshold: float):
    def match(items: Items) -> np.ndarray:
        sizes = np.array([len(x) for x in items["vector"]])
        linked = np.zeros((len(sizes), len(sizes)), bool)
        for dim in set(sizes.tolist()):
            at = np.flatnonzero(sizes == dim)
            x = np.stack(items["vector"][at]).astype(np.float64)
            x /= np.abs(x).max(axis=1, keepdims=True)
            x /= np.linalg.norm(x, axis=1, keepdims=True)
            linked[np.ix_(at, at)] = x @ x.T >= threshold
        return linked

    return match


def embedding_groups(vectors: DataFrame, threshold: float = 0.95) -> DataFrame:
    """Link the vectors whose cosine is ``threshold`` or more.

    Takes ``vectors(vec_id, embedding)`` and returns one row per row:
    ``vec_id``; ``n_links``, the number of other rows linked directly;
    ``component_id``, the least vec_id reachable by links; ``kept``, whether
    it is that vector.

    Cosines are taken in double precision.  Vectors that are null, empty, all
    zero or hold a null, NaN or infinite component link with nothing; so do
    vectors of different length.  Equal vectors are compared once and counted
    in full.  Rows that repeat a vec_id count as rows of their own with that
    id.  Other columns are ignored.
    """
    rows = vectors.select(F.col("vec_id").cast("long").alias("vec_id"), F.col("embedding").cast("array<double>").alias("vector"))
    rows = rows.withColumn("id", F.when(usable(F.col("vector")), F.xxhash64("vector")))
    full = rows.where("id is not null")
    classes = checkpointed(full.groupBy("id").agg(F.count("*").alias("copies"), F.min("vec_id").alias("first")))
    firsts = classes.select(F.col("id").alias("class"), "first", F.col("copies").alias("weight"))
    is_first = F.col("vec_id").eqNullSafe(F.col("first")) & (F.col("id") == F.col("class"))
    unique = written(full.join(firsts, is_first).select("id", "weight", "vector"), "vectors")
    members = written(unique.select("id", "vector").mapInArrow(_hash_batches, "bucket long, id long"), "polytope")
    found = checkpointed(link_within(unique.join(crowded(members), "id"), _close(threshold)))
    group = F.coalesce("group", "vec_id")
    return rows.select("vec_id", "id").join(grouped(classes, found), "id", "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), group.alias("component_id"), group.eqNullSafe(F.col("vec_id")).alias("kept")
    )


def near_duplicate_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate groups of all embeddings at a cosine of 0.95 or more."""
    return embedding_groups(read(spark, data_dir, "embeddings"))
