"""Remove lines that repeat, exactly or nearly, across documents.

Near copies of a line are found by a segment-partition join.  Two lines at an
edit distance of at most ``edits`` share at least one of ``edits + 1`` segments
of the shorter one, at nearly the same place.  So each line is filed under its
own segments and probes for those of lines as long as itself or a little
shorter, only at the places where a match can be part of a close alignment.
Lines that meet are verified by a banded, bit-parallel edit distance.

In long lines whole words may differ, the more the longer the line: one word
for each segment of ``SEGMENT_WORDS`` words beyond the first.  Two such lines
share at least one segment untouched, wherever it has moved.  Each line is filed
under runs of words picked by their content, at least one from every segment,
so an equal segment yields an equal run.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator, Sequence
from operator import ne
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from chronoweave.llm.bucket_links import crowded, tiles
from chronoweave.llm.components import connected_components
from chronoweave.llm.shingles import BASE, INVERSE, mixed, powers
from chronoweave.llm.storage import broadcast_if_small, checkpointed, read, written

EDITS = 2
#: Shortest line, in characters, for which near copies count; shorter ones must be equal.
LEAST_CHARS = 24
#: Words of a long line's segment; a line of n segments may differ in n - 1 words.
SEGMENT_WORDS = 12
#: Words of the runs that long lines are filed under.
RUN_WORDS = 7

# Characters of scripts written without spaces count as words of their own.
_ALONE = [(0x0E00, 0x10A0), (0x1780, 0x1800), (0x2E80, 0x110000)]
_RANGES = "".join(f"{chr(a)}-{chr(b - 1)}" for a, b in _ALONE)
_WORDS = re.compile(f"[{_RANGES}]|[^ \n{_RANGES}]+")


def segment_moves(edits: int = EDITS) -> list[tuple[int, int, int]]:
    """Where a line may hold a segment of a line as long or slightly shorter.

    Each entry says by how many characters the other line is shorter, which of
    its segments is meant, and how far that segment has moved.  Places that no
    close alignment can use are left out.
    """
    return [
        (shorter, i, shift)
        for shorter in range(edits + 1)
        for i in range(edits + 1)
        for shift in range(max(-i, shorter - (edits - i)), min(i, shorter + (edits - i)) + 1)
    ]


def word_edits(words: int) -> int:
    """How many words may differ between near copies, the shorter of which has ``words`` words."""
    return max(words // SEGMENT_WORDS - 1, 0)


def _word_bounds(chars: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where the words of a text begin and end, as ``_WORDS`` finds them."""
    inside = (chars != 10) & (chars != 32)
    alone = np.zeros(len(chars), bool)
    for a, b in _ALONE:
        alone |= (chars >= a) & (chars < b)
    cut = np.ones(len(chars) + 1, bool)
    cut[1:-1] = ~inside[1:] | ~inside[:-1] | alone[1:] | alone[:-1]
    return np.flatnonzero(inside & cut[:-1]), np.flatnonzero(inside & cut[1:]) + 1


def run_keys(words: np.ndarray, first: np.ndarray, count: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Line numbers and hashes of the word runs that long lines are filed under.

    Line k has ``count[k]`` word hashes from ``first[k]`` on.  The run with the
    least hash of each stretch of ``SEGMENT_WORDS`` words is picked.  Lines meet
    only with lines of about their length.
    """
    long_ = np.flatnonzero(count >= 2 * SEGMENT_WORDS)
    if not len(long_):
        return long_, np.zeros(0, np.int64)
    runs = np.zeros(len(words) - RUN_WORDS + 1, np.uint64)
    for k in range(RUN_WORDS):
        runs = mixed(runs + words[k : k + len(runs)])
    stretches = count[long_] - SEGMENT_WORDS + 1
    line = np.repeat(long_, stretches)
    at = np.arange(len(line)) + np.repeat(first[long_] - np.cumsum(stretches) + stretches, stretches)
    least = runs[at]
    for k in range(1, SEGMENT_WORDS - RUN_WORDS + 1):
        np.minimum(least, runs[at + k], out=least)
    # Neighbouring stretches mostly pick the same run.
    new = np.ones(len(line), bool)
    new[1:] = (least[1:] != least[:-1]) | (line[1:] != line[:-1])
    line, least = line[new], least[new]
    size = count[line]
    band, next_band = (np.floor(2 * np.log2(x)).astype(np.uint64) for x in (size, size + size // SEGMENT_WORDS - 1))
    edge = band != next_band
    keys = np.concatenate([mixed(least + band), mixed(least[edge] + next_band[edge])])
    return np.concatenate([line, line[edge]]), keys.view(np.int64)


class Lines(NamedTuple):
    """The lines of some texts that are not empty, without the spaces around them."""

    text: np.ndarray  # number of the text
    pos: np.ndarray  # number of the line in it
    id: np.ndarray  # hash of the line


def line_keys(texts: list[str], edits: int, least_chars: int, keys_of: Callable[[np.ndarray], np.ndarray] | None = None) -> tuple[Lines, np.ndarray, np.ndarray]:
    """The lines of some texts, and the keys that some of them are filed under.

    ``keys_of`` gets the hashes of all lines and says which ones need keys.  The
    keys are given as two arrays, line hashes and keys.  Lines under
    ``least_chars`` characters have none.  All hashes come from running sums over
    the characters, so a substring costs the same whatever its length.
    """
    chars = np.frombuffer("".join([x + "\n" for x in texts]).encode("utf-32-le", "surrogatepass"), np.uint32)
    ends = np.flatnonzero(chars == 10)
    starts = np.concatenate([np.zeros(1, np.int64), ends[:-1] + 1])
    text_ends = np.cumsum([len(x) + 1 for x in texts])
    text = np.searchsorted(text_ends, ends, side="right")
    first_line = np.searchsorted(ends, np.concatenate([np.zeros(1, np.int64), text_ends[:-1]]))
    pos = np.arange(len(ends)) - first_line[text]
    solid = np.flatnonzero((chars != 10) & (chars != 32))
    a, b = np.searchsorted(solid, starts), np.searchsorted(solid, ends)
    full = b > a
    text, pos, starts, ends = text[full], pos[full], solid[a[full]], solid[b[full] - 1] + 1

    n = len(chars)
    sums = np.zeros(n + 1, np.uint64)
    np.cumsum((chars.astype(np.uint64) + np.uint64(1)) * powers(BASE, n), out=sums[1:])
    back = powers(INVERSE, n + 1)

    def hashed(low: np.ndarray, high: np.ndarray, *salt: np.ndarray | int) -> np.ndarray:
        out = (sums[high] - sums[low]) * back[low]
        for x in salt:
            out = mixed(out + np.asarray(x).astype(np.uint64))
        return mixed(out).view(np.int64)

    lines = Lines(text, pos, hashed(starts, ends, ends - starts))
    if keys_of is None:
        return lines, pos[:0], lines.id[:0]
    needed = keys_of(lines.id)
    starts, ends, ids = starts[needed], ends[needed], lines.id[needed]
    word_starts, word_ends = _word_bounds(chars)
    first_word = np.searchsorted(word_starts, starts)
    count = np.searchsorted(word_starts, ends) - first_word
    size = ends - starts
    run_line, runs = run_keys(hashed(word_starts, word_ends).view(np.uint64), first_word, np.where(size >= least_chars, count, 0))

    parts, moves = edits + 1, segment_moves(edits)
    # An edit changes three words at most and adds two, so longer lines meet by their runs anyway.
    by_runs = SEGMENT_WORDS * (3 * edits + 1) + 2 * edits
    long_ = np.flatnonzero((size >= max(least_chars, 2 * parts)) & (count < by_runs))
    keys = np.zeros((len(long_), len(moves)), np.int64)
    for k, (shorter, i, shift) in enumerate(moves):
        length = size[long_] - shorter
        base, extra = length // parts, length % parts
        # The last segments take one of the characters left over each.
        low = starts[long_] + base * i + np.maximum(extra - (parts - i), 0) + shift
        keys[:, k] = hashed(low, low + base + (i >= parts - extra), length, i)
    return lines, ids[np.concatenate([np.repeat(long_, len(moves)), run_line])], np.concatenate([keys.ravel(), runs])


def _blocks(texts: list[str], size: int = 1 << 16) -> Iterator[tuple[int, int]]:
    """Where groups of texts of about ``size`` characters begin and end."""
    low = held = 0
    for high, text in enumerate(texts, 1):
        held += len(text)
        if held >= size or high == len(texts):
            yield low, high
            low, held = high, 0


def _places(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The place and hash of every line."""
    for batch in batches:
        texts = batch.column("text").to_pylist()
        for low, high in _blocks(texts):
            lines, _, _ = line_keys(texts[low:high], 0, 0)
            at = pa.array(lines.text + low)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id").take(at), batch.column("document").take(at), pa.array(lines.pos.astype(np.int32)), pa.array(lines.id)],
                ["doc_id", "document", "pos", "id"],
            )


def _keys(edits: int, least_chars: int, bits: int):
    """File lines under their keys: rows of ``part``, the first ``bits`` bits of the keys, with many sorted ``keys`` and their line ``ids`` as bytes."""

    def file(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filed: set[int] = set()
        held: list[tuple[np.ndarray, np.ndarray]] = []

        def new(ids: np.ndarray) -> np.ndarray:
            """Lines that this task has not filed yet, as a line may occur in very many documents."""
            _, first = np.unique(ids, return_index=True)
            out = np.array([k for k, x in zip(first.tolist(), ids[first].tolist()) if x not in filed], np.int64)
            filed.update(ids[out].tolist())
            return out

        def packed() -> pa.RecordBatch:
            ids, keys = (np.concatenate(x) for x in zip(*held))
            held.clear()
            keys = keys.view(np.uint64)
            order = np.argsort(keys)
            ids, keys = ids[order], keys[order]
            part = (keys >> np.uint64(64 - bits)).astype(np.int32)
            cuts = [*np.flatnonzero(np.diff(part, prepend=-1)).tolist(), len(part)]
            parts = [[x[a:b].tobytes() for a, b in zip(cuts, cuts[1:])] for x in (keys, ids)]
            return pa.RecordBatch.from_arrays([pa.array(part[cuts[:-1]]), *map(pa.array, parts)], ["part", "keys", "ids"])

        for batch in batches:
            texts = batch.column("text").to_pylist()
            for low, high in _blocks(texts):
                _, ids, keys = line_keys(texts[low:high], edits, least_chars, new)
                if len(ids):
                    held.append((ids, keys))
                if sum(len(x) for x, _ in held) >= 1 << 21:
                    yield packed()
        if held:
            yield packed()

    return file


def shared_keys(blocks: Iterator[tuple[np.ndarray, np.ndarray]]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Of arrays of keys and ids, those pairs whose key comes with several ids; a pair may be given more than once.

    One id is remembered for each key, so memory follows the number of keys,
    not the ids of a frequent one.
    """
    none = np.zeros(0, np.int64)
    keys, first, told = none, none, np.zeros(0, bool)
    held: list[tuple[np.ndarray, np.ndarray]] = []

    def merged() -> tuple[np.ndarray, np.ndarray]:
        nonlocal keys, first, told
        all_keys, all_ids = (np.concatenate([x, *y]) for x, y in zip((keys, first), zip(*held)))
        held.clear()
        known = len(keys)
        order = np.argsort(all_keys, kind="stable")
        all_keys, all_ids = all_keys[order], all_ids[order]
        start = np.flatnonzero(np.concatenate([[True], all_keys[1:] != all_keys[:-1]]))
        group = np.repeat(np.arange(len(start)), np.diff(np.append(start, len(order))))
        other = all_ids != all_ids[start][group]
        was_told = np.zeros(len(start), bool)
        was_told[group[order < known]] = told
        shared = np.bincount(group[other], minlength=len(start)) > 0
        other[start[shared & ~was_told]] = True
        keys, first, told = all_keys[start], all_ids[start], was_told | shared
        return all_keys[other], all_ids[other]

    for block in blocks:
        held.append(block)
        if sum(len(x) for x, _ in held) >= max(1 << 18, len(keys)):
            yield merged()
    if held:
        yield merged()


def _shared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    blocks = (tuple(np.frombuffer(x.as_py(), np.int64) for x in row) for batch in batches for row in zip(batch.column("keys"), batch.column("ids")))
    for keys, ids in shared_keys(blocks):
        yield pa.RecordBatch.from_arrays([pa.array(keys), pa.array(ids)], ["bucket", "id"])


def _common(a: str, b: str) -> int:
    """Length of the common prefix."""
    low, high = 0, min(len(a), len(b))
    while low < high:
        middle = (low + high + 1) // 2
        if a[low:middle] == b[low:middle]:
            low = middle
        else:
            high = middle - 1
    return low


def within_edits(a: str, b: str, edits: int) -> bool:
    """Whether the edit distance of two strings is at most ``edits``.

    Bit j of the state for d edits says that the first j characters of ``a``
    turn into what has been read of ``b`` with d edits; only the band of places
    that can still succeed is kept.
    """
    if abs(len(a) - len(b)) > edits:
        return False
    start = _common(a, b)
    a, b = a[start:], b[start:]
    end = _common(a[::-1], b[::-1])
    a, b = a[: len(a) - end], b[: len(b) - end]
    places: dict[str, int] = {}
    for j, char in enumerate(a):
        places[char] = places.get(char, 0) | 1 << (j + 1)
    state = [(1 << (d + 1)) - 1 for d in range(edits + 1)]
    width = (1 << (2 * edits + 1)) - 1
    for i, char in enumerate(b, 1):
        match = places.get(char, 0)
        band = width << (i - edits) if i >= edits else width >> (edits - i)
        below_old = below_new = 0
        for d in range(edits + 1):
            old = state[d]
            new = (old << 1) & match
            if d:
                new |= below_old | below_old << 1 | below_new << 1
            new &= band
            state[d] = new
            below_old, below_new = old, new
        if not new:
            return False
    return bool(state[edits] >> len(a) & 1)


def within_word_edits(a: Sequence[str], b: Sequence[str], edits: int) -> bool:
    """Whether ``a`` turns into ``b`` by at most ``edits`` inserted, removed or replaced words.

    Two integers hold, bit by bit, where the distance rises and falls along
    ``a``; each word of ``b`` updates all of them at once.
    """
    if abs(len(a) - len(b)) > edits:
        return False
    start = _common(a, b)
    a, b = a[start:], b[start:]
    end = _common(a[::-1], b[::-1])
    a, b = a[: len(a) - end], b[: len(b) - end]
    if max(len(a), len(b)) <= edits or len(a) == len(b) and sum(map(ne, a, b)) <= edits:
        return True
    places: dict[str, int] = {}
    for j, word in enumerate(a):
        places[word] = places.get(word, 0) | 1 << j
    full, distance = (1 << len(a)) - 1, len(a)
    rises, falls = full, 0
    for left, word in zip(range(len(b) - 1, -1, -1), b):
        equal = places.get(word, 0)
        along = ((equal & rises) + rises ^ rises) | equal
        up, down = falls | full & ~(along | rises), rises & along
        distance += (up >> len(a) - 1 & 1) - (down >> len(a) - 1 & 1)
        if distance - left > edits:
            return False
        up, down = up << 1 | 1, down << 1
        rises, falls = full & (down | ~(equal | falls | up)), full & up & (equal | falls)
    return distance <= edits


def _whole_tiles(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Batches of rows sorted by tile, cut such that no tile is in two of them."""
    held = None
    for batch in batches:
        held = batch if held is None else pd.concat([held, batch], ignore_index=True)
        tile = held["tile"].to_numpy()
        cut = np.searchsorted(tile, tile[-1]) if len(tile) else 0
        if cut:
            yield held[:cut]
            held = held[cut:].reset_index(drop=True)
    if held is not None and len(held):
        yield held


def _profiles(lines: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For each line, how many characters fall into each of 32 classes and words into each of 128, and its number of words.

    Spaces do not count.  An edit changes two of these numbers by one at most.
    """
    found = []
    for low, high in _blocks(lines):
        chars = np.frombuffer("\n".join([*lines[low:high], ""]).encode("utf-32-le", "surrogatepass"), np.uint32)
        line = np.repeat(np.arange(high - low), [len(x) + 1 for x in lines[low:high]])
        codes = mixed(chars.astype(np.uint64))
        solid = (chars != 10) & (chars != 32)
        starts, ends = _word_bounds(chars)
        sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(codes)])
        counts = []
        for n, owner, kind in ((32, line[solid], codes[solid]), (128, line[starts], mixed(sums[ends] - sums[starts]))):
            classes = owner * n + (kind % np.uint64(n)).astype(np.int64)
            counts.append(np.bincount(classes, minlength=n * (high - low)).reshape(-1, n).astype(np.int16))
        found.append(counts)
    chars_in, words_in = map(np.concatenate, zip(*found))
    return chars_in, words_in, words_in.sum(1, dtype=np.int64)


def near_pairs(tiles: pd.DataFrame, edits: int) -> list[tuple[int, int]]:
    """Each near copy within the tiles of ``tiles(tile, id, side, across, line)``, paired with the least id of its group.

    All pairs of a tile are compared by their character and word counts, many
    at a time; only those that can be close are compared in full, unless
    earlier pairs connect them already.
    """
    ids, first, item = np.unique(tiles["id"].to_numpy(), return_index=True, return_inverse=True)
    lines = tiles["line"].to_numpy()[first].tolist()
    chars, words, size = _profiles(lines)
    most = np.maximum(size // SEGMENT_WORDS - 1, 0)
    tile, side, across = (tiles[c].to_numpy() for c in ("tile", "side", "across"))
    place = np.arange(len(tile))
    later = np.searchsorted(tile, tile, side="right") - place - 1
    split: dict[int, tuple[list[str], set[str]]] = {}
    head = list(range(len(ids)))

    def top(k: int) -> int:
        while head[k] != k:
            head[k] = head[head[k]]
            k = head[k]
        return k

    def close(a: int, b: int) -> bool:
        if size[a] > size[b]:
            a, b = b, a
        if len(split) > 1000:
            split.clear()
        for k in (a, b):
            if k not in split:
                split[k] = (w := _WORDS.findall(lines[k])), set(w)
        lost = max(len(split[a][1] - split[b][1]), len(split[b][1] - split[a][1]))
        # Each word that only one of the lines has takes an edit, and an edit changes three words at most.
        if lost > max(most[a], 3 * edits):
            return False
        return lost <= most[a] and within_word_edits(split[a][0], split[b][0], int(most[a])) or within_edits(lines[a], lines[b], edits)

    low = 0
    reach = np.cumsum(later)
    while low < len(tile):
        high = max(low + 1, int(np.searchsorted(reach, (reach[low - 1] if low else 0) + (1 << 16), side="right")))
        n = later[low:high]
        i = np.repeat(place[low:high], n)
        j = i + 1 + np.arange(len(i)) - np.repeat(np.cumsum(n) - n, n)
        i, j = (x[~across[i] | (side[i] != side[j])] for x in (i, j))
        a, b = item[i], item[j]
        few = np.minimum(most[a], most[b])
        near = np.abs(chars[a] - chars[b]).sum(1) <= 2 * edits
        wordy = np.flatnonzero(~near & (few > 0))
        near[wordy] = np.abs(words[a[wordy]] - words[b[wordy]]).sum(1) <= 2 * few[wordy]
        for x, y in zip(a[near].tolist(), b[near].tolist()):
            if (p := top(x)) != (q := top(y)) and close(x, y):
                head[max(p, q)] = min(p, q)
        low = high
    return [(int(ids[k]), int(ids[top(k)])) for k in range(len(ids)) if head[k] != k]


def _near(edits: int):
    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for tiles in _whole_tiles(batches):
            yield pd.DataFrame(near_pairs(tiles, edits), columns=["a", "b"], dtype="int64")

    return compare


def _document(docs: DataFrame) -> Column:
    return F.xxhash64(docs["doc_id"].cast("long"), docs["text"])


def repeated_lines(docs: DataFrame, edits: int = EDITS, least_chars: int = LEAST_CHARS) -> DataFrame:
    """The places of all lines of ``docs(doc_id, text)`` that repeat an earlier one.

    Returns ``(document, gone)``: a hash of doc_id and text, and the numbers of
    the lines, from 0.  Groups of near copies are closed under chains; in each,
    the line that comes first by doc_id and place is not listed.
    """
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), _document(docs).alias("document"), F.col("text").cast("string").alias("text")).where("text is not null")
    lines = texts.mapInArrow(_places, "doc_id long, document long, pos int, id long")
    lines = written(lines.select(F.struct("doc_id", "document", "pos").alias("place"), "id"), "lines")
    classes = written(lines.groupBy("id").agg(F.min("place").alias("first"), F.count("*").alias("copies")), "line_classes")

    # Most keys belong to one line.  All are shuffled once, packed by the first bits of the key, and only shared ones become rows.
    bits = max(1, int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")) - 1).bit_length()
    packed = texts.mapInArrow(_keys(edits, least_chars, bits), "part int, keys binary, ids binary").repartitionById(1 << bits, "part")
    shared = written(packed.select("keys", "ids").mapInArrow(_shared, "bucket long, id long"), "shared_keys")
    candidates = written(crowded(shared), "line_candidates")

    # The text of a candidate comes from the document that has it first.
    wanted = candidates.select("id").join(classes, "id").groupBy("first.document").agg(F.collect_list(F.struct("first.pos", "id")).alias("wanted"))
    wanted = checkpointed(wanted)
    if candidates.count() <= 1_000_000:
        # As many places and ids as there are candidates.
        wanted = F.broadcast(wanted)
    picked = F.transform("wanted", lambda w: F.struct(w["id"].alias("id"), F.trim(F.get("lines", w["pos"])).alias("line")))
    # Rows equal in doc_id and text have the same lines.
    told = texts.join(wanted, "document").withColumn("lines", F.split("text", "\n")).select(F.inline(picked)).dropDuplicates(["id"])
    items = tiles(candidates.join(told, "id")).select("tile", "id", "side", "across", "line")
    found = items.repartition("tile").sortWithinPartitions("tile").mapInPandas(_near(edits), "a long, b long")

    groups = connected_components(checkpointed(found))
    near = groups.join(classes, "id")
    heads = near.groupBy("component").agg(F.min("first").alias("head"))
    near = near.join(heads, "component").select("id", "head")
    equal = classes.where("copies > 1").join(groups, "id", "left_anti").select("id", F.col("first").alias("head"))
    repeated = broadcast_if_small(checkpointed(near.unionByName(equal)))
    return lines.select("id", "place").join(repeated, "id").where("place != head").groupBy("place.document").agg(F.collect_set("place.pos").alias("gone"))


def drop_repeated_lines(docs: DataFrame, edits: int = EDITS, least_chars: int = LEAST_CHARS) -> DataFrame:
    """``docs`` with each line kept only where it occurs first.

    Lines are compared without the spaces around them.  Lines of at least
    ``least_chars`` characters repeat if they are within ``edits`` edits, or if no
    more words differ than :func:`word_edits` allows for their length; shorter
    ones repeat if they are equal.  Empty lines stay.  First means in the order of
    doc_id (null first), then of the lines; rows equal in doc_id and text count
    as one document.

    Returns the columns of ``docs`` with the new ``text``, and ``lines_removed``
    (a column of that name is replaced).  A null text stays null; a document
    whose lines all occur earlier is left with an empty text.
    """
    docs = docs.drop("lines_removed")
    gone = checkpointed(repeated_lines(docs, edits, least_chars)).withColumnRenamed("document", "_document").withColumnRenamed("gone", "_gone")
    rows = docs.withColumn("_document", _document(docs)).join(broadcast_if_small(gone, 200_000), "_document", "left")
    rows = rows.withColumn("_lines", F.when(F.col("_gone").isNotNull(), F.split("text", "\n")))
    left = F.array_except(F.sequence(F.lit(0), F.size("_lines") - 1), F.col("_gone"))
    text = F.when(F.col("_gone").isNull(), F.col("text")).otherwise(F.array_join(F.transform(left, lambda k: F.get("_lines", k)), "\n"))
    removed = F.when(F.col("_gone").isNull(), 0).otherwise(F.size("_gone"))
    return rows.select(*[text.alias(c) if c == "text" else F.col(c) for c in docs.columns], removed.alias("lines_removed"))


def documents_without_repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents without the lines that an earlier place holds, exactly or nearly."""
    return drop_repeated_lines(read(spark, data_dir, "documents"))
