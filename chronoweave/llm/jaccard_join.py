"""Find near-duplicate documents with a chosen-path similarity join.

Documents are sets of word shingles.  A run starts with all sets in one
bucket and splits it by shared tokens: each node of the recursion samples one
token position, at times two, and sends every set to the child named by the
token it holds there.  Similar sets mostly take the same path.  Buckets that
have become small are compared in full; several runs bring the recall of
borderline pairs near one.  Tokens come from a fixed-size min-hash sketch of
each set, so a position holds the same token in two sets with a probability
equal to their Jaccard similarity.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from chronoweave.llm.bucket_links import BLOCK, Items, crowded, grouped, link_within, shared_columns
from chronoweave.llm.shingles import min_hashes, shingle_sets
from chronoweave.llm.storage import checkpointed, read, written

SKETCH = 64
#: Levels after which a bucket that is still crowded counts as dense and is compared in tiles.
MAX_DEPTH = 4


def runs_needed(threshold: float, recall: float, depth: int = MAX_DEPTH) -> int:
    """Runs after which a pair at ``threshold`` has met with probability ``recall``.

    A node has a second child with the probability that keeps one common
    child per node on average, ``1 / threshold - 1``.
    """
    second = min(1.0, 1 / threshold - 1)
    met = 1.0
    for _ in range(depth):
        met = 1 - (1 - threshold * met) * (1 - second * threshold * met)
    return int(np.ceil(np.log(1 - recall) / np.log(1 - met)))


def _features(words: int):
    def make(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from hashlib import blake2b

        for whole in batches:
            for low in range(0, len(whole), 1000):
                batch = whole.slice(low, 1000)
                sets = list(shingle_sets(batch.column("text").to_pylist(), words))
                full = [k for k, s in enumerate(sets) if len(s)]
                sketches = [None] * len(sets)
                if full:
                    for k, row in zip(full, min_hashes([sets[k] for k in full], SKETCH).view(np.int32)):
                        sketches[k] = row
                raw = [s.tobytes() for s in sets]
                keys = [int.from_bytes(blake2b(x, digest_size=8).digest(), "little", signed=True) if x else None for x in raw]
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id"), pa.array(keys, pa.int64()), pa.array(sketches, pa.list_(pa.int32())), pa.array(raw, pa.binary())],
                    ["doc_id", "id", "sketch", "shingles"],
                )

    return make


def _children(node: Column, sketch: Column, second: float) -> Column:
    """The buckets below ``node`` that a set with this sketch goes to."""

    def child(salt: int) -> Column:
        at = F.pmod(F.xxhash64(F.lit(salt), node), F.lit(SKETCH)).cast("int")
        return F.xxhash64(node, at, F.get(sketch, at))

    twice = F.pmod(F.xxhash64(F.lit(3), node), F.lit(10_000)) < int(second * 10_000)
    return F.array_compact(F.array(child(1), F.when(twice, child(2))))


def chosen_path_buckets(sketches: DataFrame, threshold: float, recall: float, block: int = BLOCK) -> DataFrame:
    """Buckets ``(bucket, id)`` in which similar sets of ``sketches(id, sketch)`` meet."""
    second = min(1.0, 1 / threshold - 1)
    runs = F.array(*[F.lit(r).cast("long") for r in range(runs_needed(threshold, recall))])
    nodes = sketches.select("id", "sketch", F.explode(runs).alias("node"))
    leaves = None
    for depth in range(1, MAX_DEPTH + 1):
        below = nodes.select("id", F.explode(_children(F.col("node"), F.col("sketch"), second)).alias("bucket")).distinct()
        sizes = below.groupBy("bucket").agg(F.count("*").alias("n")).where("n > 1")
        below = written(below.join(sizes, "bucket"), "paths")
        small = below if depth == MAX_DEPTH else below.where(F.col("n") <= block)
        leaves = small if leaves is None else leaves.unionByName(small)
        large = below.where(F.col("n") > block)
        if depth == MAX_DEPTH or large.isEmpty():
            break
        nodes = large.select("id", F.col("bucket").alias("node")).join(sketches, "id")
    return leaves.select("bucket", "id")


def _similar(threshold: float):
    def match(items: Items) -> np.ndarray:
        sets = [np.frombuffer(x, np.uint32) for x in items["shingles"]]
        sizes = np.array([len(s) for s in sets])
        common = shared_columns(np.repeat(np.arange(len(sets)), sizes), np.concatenate(sets), len(sets))
        return common >= threshold * (sizes[:, None] + sizes[None, :] - common) - 1e-6

    return match


def jaccard_groups(docs: DataFrame, threshold: float = 0.8, words: int = 5, recall: float = 0.995) -> DataFrame:
    """Group the documents whose word-shingle sets have a Jaccard similarity of ``threshold`` or more.

    Returns one row per row of ``docs(doc_id, text)``: ``doc_id``; ``n_links``,
    the number of other rows linked with it directly; ``group_id``, the least
    doc_id reachable by links; ``kept``, whether it is that document.

    Every linked pair was compared on its whole sets.  Exact copies of a set
    are compared once and counted in full.  Sets are held as 32-bit shingle
    hashes, and equal sets are recognised by a 64-bit hash.  Texts that are
    null or hold no word link with nothing and are kept.  Rows that repeat a
    doc_id count as documents of their own with that id.  Other columns of
    ``docs`` are ignored.
    """
    features = written(
        docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text")).mapInArrow(
            _features(words), "doc_id long, id long, sketch array<int>, shingles binary"
        ),
        "shingles",
    )
    full = features.where("id is not null")
    classes = checkpointed(full.groupBy("id").agg(F.count("*").alias("copies"), F.min("doc_id").alias("first")))
    candidates = crowded(chosen_path_buckets(full.select("id", "sketch"), threshold, recall))
    # Joined by document, not by class, so that a set with very many copies is no hot key.
    wanted = candidates.join(classes, "id").select(F.col("id").alias("class"), "first", F.col("copies").alias("weight"), "in")
    items = full.join(wanted, F.col("doc_id").eqNullSafe(F.col("first")) & (F.col("id") == F.col("class")))
    found = checkpointed(link_within(items.select("id", "weight", "in", "shingles"), _similar(threshold)))
    result = features.select("doc_id", "id").join(grouped(classes, found), "id", "left")
    group = F.coalesce("group", "doc_id")
    return result.select(
        "doc_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), group.alias("group_id"), group.eqNullSafe(F.col("doc_id")).alias("kept")
    )


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate groups of all documents: five-word shingles, similarity of 0.8 or more."""
    return jaccard_groups(read(spark, data_dir, "documents"))


def one_per_group(docs: DataFrame, threshold: float = 0.8) -> DataFrame:
    """``docs`` with one document of each near-duplicate group, the one with the least doc_id.

    Rows that share a doc_id stay or go together.
    """
    gone = jaccard_groups(docs, threshold).groupBy("doc_id").agg(F.max("kept").alias("stays")).where("not stays").select(F.col("doc_id").alias("gone"))
    return docs.join(gone, docs["doc_id"].cast("long") == F.col("gone"), "left_anti")
