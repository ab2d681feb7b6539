"""Verify the pairs that share a bucket, without listing them.

Similarity joins here put items into buckets first, so that similar items
meet.  This module does the second half: it compares the items of each bucket
with each other and reports, per item, how many others it links with and a
member of its group.  A bucket of any size is dealt out in tiles of bounded
size, so one crowded bucket is spread over many tasks, and rows grow with the
items in a bucket, never with their pairs.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chronoweave.llm.components import connected_components

#: Most items of one bucket that a tile takes from each of its two sides.
BLOCK = 256

#: The rows of one tile, by column.
Items = dict[str, np.ndarray]
Matcher = Callable[[Items], np.ndarray]


def runs_of(batches: Iterator[pd.DataFrame], key: str) -> Iterator[Items]:
    """Split batches of rows sorted by ``key`` into one set of rows per key."""
    held: Items = {}
    for batch in batches:
        columns = {c: batch[c].to_numpy() for c in batch.columns}
        if held:
            columns = {c: np.concatenate([held[c], x]) for c, x in columns.items()}
        keys = columns[key]
        cuts = [0, *(np.flatnonzero(keys[1:] != keys[:-1]) + 1).tolist()]
        for a, b in zip(cuts[:-1], cuts[1:]):
            yield {c: x[a:b] for c, x in columns.items()}
        # The last key may go on in the next batch.
        held = {c: x[cuts[-1] :] for c, x in columns.items()}
    if held and len(held[key]):
        yield held


def shared_columns(members: np.ndarray, values: np.ndarray, n: int, width: int = 4096) -> np.ndarray:
    """How many ``values`` each pair of ``n`` members has in common.

    ``members`` and ``values`` are parallel arrays that state which member
    holds which value, each at most once.
    """
    _, at, count = np.unique(values, return_inverse=True, return_counts=True)
    held = count[at] > 1
    members, at = members[held], at[held]
    _, at = np.unique(at, return_inverse=True)
    out = np.zeros((n, n), np.float32)
    order = np.argsort(at, kind="stable")
    members, at = members[order], at[order]
    total = int(at[-1]) + 1 if len(at) else 0
    for low in range(0, total, width):
        a, b = np.searchsorted(at, [low, low + width])
        grid = np.zeros((n, min(width, total - low)), np.float32)
        grid[members[a:b], at[a:b] - low] = 1
        out += grid @ grid.T
    return out


def groups_in(linked: np.ndarray) -> np.ndarray:
    """For each row of a symmetric link matrix, the first row of its component."""
    label = np.full(len(linked), -1)
    for start in range(len(linked)):
        if label[start] < 0:
            reached = np.zeros(len(linked), bool)
            front = np.array([start])
            reached[start] = True
            while len(front):
                new = linked[front].any(axis=0) & ~reached
                reached |= new
                front = np.flatnonzero(new)
            label[reached] = start
    return label


def _tile_links(tile: Items, matcher: Matcher) -> tuple[np.ndarray, np.ndarray, np.ndarray] | None:
    """Ids of the linked items of a tile, a member of their group, and how much weight they link with."""
    ids, once = np.unique(tile["id"], return_index=True)
    n = len(ids)
    side = tile["side"][once]
    if n < 2 or tile["across"][0] and (side == side[0]).all():
        return None
    tile = {c: x[once] for c, x in tile.items()}
    linked = matcher(tile)
    np.fill_diagonal(linked, False)
    if tile["across"][0]:
        linked &= side[:, None] != side[None, :]
    any_link = linked.any(axis=1)
    if not any_link.any():
        return None
    # A pair that also meets in a smaller bucket is counted there.
    who = np.repeat(np.arange(n), [len(x) for x in tile["buckets"]])
    where = np.concatenate(tile["buckets"])
    earlier = where < tile["bucket"][0]
    counted = linked
    if earlier.any():
        counted = linked & (shared_columns(who[earlier], where[earlier], n) == 0)
    links = (counted * tile["weight"][None, :]).sum(axis=1)
    return ids[any_link], ids[groups_in(linked)][any_link], links[any_link]


def crowded(members: DataFrame) -> DataFrame:
    """Keep what can yield a pair of ``members(bucket, id)``.

    Repeated rows count once and buckets with one item go.  Of several buckets
    that hold the same items one stays, because they give the same pairs.
    Returns ``(id, in)`` with the list of buckets, and their sizes, per item.
    """
    members = members.distinct()
    sizes = (
        members.groupBy("bucket")
        .agg(F.count("*").alias("n"), F.sum(F.xxhash64("id").cast("decimal(38,0)")).alias("who"))
        .where("n > 1")
        .groupBy("n", "who")
        .agg(F.min("bucket").alias("bucket"))
        .select("bucket", "n")
    )
    return members.join(sizes, "bucket").groupBy("id").agg(F.collect_list(F.struct("bucket", "n")).alias("in"))


def tiles(items: DataFrame, block: int = BLOCK) -> DataFrame:
    """The rows of ``items(id, in, ...)`` once for each tile they take part in.

    A tile compares two blocks of a bucket with each other, or one block with
    itself.  Adds ``bucket``, ``tile``, ``side`` (the item's block) and
    ``across`` (whether the tile has two blocks).
    """
    rows = items.select("*", F.explode("in").alias("b")).drop("in")
    parts = F.ceil(F.col("b.n") / F.lit(block)).cast("int")
    rows = rows.select(
        "*", F.col("b.bucket").alias("bucket"), parts.alias("parts"), F.pmod(F.xxhash64("id", "b.bucket"), parts).cast("int").alias("side")
    ).drop("b")
    rows = rows.select("*", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("other"))
    return rows.withColumns({
        "across": F.col("side") != F.col("other"),
        "tile": F.xxhash64("bucket", F.least("side", "other"), F.greatest("side", "other")),
    }).drop("parts", "other")


def link_within(items: DataFrame, matcher: Matcher, block: int = BLOCK) -> DataFrame:
    """Compare all items that share a bucket.

    ``items(id, weight, in, ...)`` holds each item with its buckets as
    :func:`crowded` gives them, the number of rows it stands for and the
    columns that ``matcher`` needs.  ``matcher`` gets the columns of some items
    and returns the matrix of linked pairs.

    Returns rows ``(id, label, links)``: per id, ``links`` sums to the weight
    of all items linked with it (each pair counts in one bucket only), and the
    edges ``id - label`` connect exactly the linked groups.
    """
    rows = tiles(items.withColumn("buckets", F.col("in.bucket")), block)

    def verify(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        ready = []

        def frame() -> pd.DataFrame:
            out = pd.DataFrame(dict(zip(("id", "label", "links"), map(np.concatenate, zip(*ready)))))
            ready.clear()
            return out

        for tile in runs_of(batches, "tile"):
            found = _tile_links(tile, matcher)
            if found is not None:
                ready.append(found)
            if len(ready) >= 1000:
                yield frame()
        if ready:
            yield frame()

    return rows.repartition("tile").sortWithinPartitions("tile").mapInPandas(verify, "id long, label long, links long")


def grouped(classes: DataFrame, found: DataFrame) -> DataFrame:
    """Add to ``classes(id, copies, first)`` what :func:`link_within` found.

    Returns ``(id, n_links, group)``: the linked rows other than the row
    itself, and the least ``first`` of all classes reachable by links.
    """
    sums = found.groupBy("id").agg(F.sum("links").alias("links"))
    parts = connected_components(found.select(F.col("id").alias("a"), F.col("label").alias("b")))
    rows = classes.join(sums, "id", "left").join(parts, "id", "left")
    rows = rows.select("id", "first", "component", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"))
    heads = rows.where("component is not null").groupBy("component").agg(F.min("first").alias("head"))
    return rows.join(heads, "component", "left").select("id", "n_links", F.coalesce("head", "first").alias("group"))
