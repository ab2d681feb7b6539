"""Find stretches of a text that repeat with a fixed period, and collapse them.

The search names every factor of 1, 2, 4, ... words, such that equal factors
have equal names (a dictionary of basic factors).  For a period between one
length and its double, a run holds two equal factors of that length one period
apart.  Equal factors that follow each other at up to half their length form
arithmetic progressions; between progressions only few distances can be periods
of a run that begins where the words before the two factors differ.  Each such
distance is extended to the full run with the names of all lengths, and of the
periods found for one stretch the smallest stays.

All texts of a batch are searched together, on plain arrays.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Least length of a run in words; it must also hold two periods.
LEAST_WORDS = 12
#: Words that are searched together, unless one text is longer.
BLOCK = 1 << 18


def factor_names(names: np.ndarray, size: int) -> np.ndarray:
    """Names of all factors of twice ``size`` from those of ``size``.

    A name is the place of the factor's first occurrence.  A factor that occurs
    once is named after its own place, and so is every longer one there, so only
    places with repeated halves are sorted.
    """
    n = len(names)
    places = np.arange(n)
    repeated = np.bincount(names, minlength=n)[names] > 1
    both = np.flatnonzero(repeated[: max(n - size, 0)] & repeated[size:])
    out = places.copy()
    if len(both):
        keys = names[both] * n + names[both + size]
        order = np.argsort(keys, kind="stable")
        new = np.concatenate([[True], np.diff(keys[order]) != 0])
        out[both[order]] = both[order][new][np.cumsum(new) - 1]
    return out


def proposed_periods(names: np.ndarray, size: int, before: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places and periods, from ``size`` up to below its double, at which a run may begin.

    ``before`` is the word before each place; a run begins where it differs
    from the word one period later.
    """
    none = np.zeros(0, np.int64)
    repeated = np.flatnonzero(np.bincount(names, minlength=len(names))[names] > 1)
    if not len(repeated):
        return none, none
    at = repeated[np.argsort(names[repeated], kind="stable")]
    same = names[at[1:]] == names[at[:-1]]
    # Progressions: equal factors with steps of at most half their length.
    head = np.flatnonzero(np.concatenate([[True], ~same | (2 * np.diff(at) > size)]))
    tail = np.append(head[1:], len(at)) - 1
    own = np.repeat(np.arange(len(head)), tail - head + 1)
    starts, periods = [], []
    # Heads lie over half a length apart, so the fourth one is out of reach.
    for k in (1, 2, 3):
        i = np.flatnonzero(own + k < len(head))
        other = own[i] + k
        near = (names[at[head[other]]] == names[at[i]]) & (at[head[other]] < at[i] + 2 * size)
        i, other = i[near], other[near]
        if not len(i):
            break
        first = np.flatnonzero(before[at[i]] != before[at[head[other]]])
        starts.append(at[i[first]])
        periods.append(at[head[other[first]]] - at[i[first]])
        # All later members of a progression have the same word before them.
        long = tail[other] > head[other]
        i, other = i[long], other[long]
        inner = before[at[i]] != before[at[head[other] + 1]]
        i, other = i[inner], other[inner]
        step = at[head[other] + 1] - at[head[other]]
        gap = at[head[other]] - at[i]
        low = np.maximum(1, -((gap - size) // step))
        high = np.minimum(tail[other] - head[other], (2 * size - 1 - gap) // step)
        n = np.maximum(high - low + 1, 0)
        member = np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n) + np.repeat(low, n)
        starts.append(np.repeat(at[i], n))
        periods.append(np.repeat(gap, n) + member * np.repeat(step, n))
    start, period = (np.concatenate(x) if x else none for x in (starts, periods))
    fits = period >= size
    return start[fits], period[fits]


def find_runs(words: np.ndarray, least: int = LEAST_WORDS) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Starts, lengths and smallest periods of all runs in ``words``, by start, then period.

    ``words`` are numbers from 0 up to below their count; equal numbers are equal words.  A run is a
    stretch of at least ``least`` words and two periods that cannot be extended.
    """
    n = len(words)
    before = np.concatenate([[-1], words[:-1]])
    order = np.argsort(words, kind="stable")
    new = np.concatenate([[True], np.diff(words[order]) != 0])[:n]
    names = np.empty(n, np.int64)
    names[order] = order[new][np.cumsum(new) - 1]
    dictionary, size, found = [], 1, []
    while n and np.any(names != np.arange(n)):
        dictionary.append(names)
        found.append(proposed_periods(names, size, before))
        names, size = factor_names(names, size), 2 * size
    start, period = (np.concatenate(x) if found else np.zeros(0, np.int64) for x in (zip(*found) if found else ((), ())))
    # How long the text goes on alike at both places: by the longest equal factors first.
    same = np.zeros(len(start), np.int64)
    if len(start):
        for k in reversed(range(len(dictionary))):
            a, b = start + same, start + period + same
            equal = b < n
            equal[equal] = dictionary[k][a[equal]] == dictionary[k][b[equal]]
            same += equal.astype(np.int64) << k
    length = same + period
    run = (same >= period) & (length >= least)
    start, length, period = start[run], length[run], period[run]
    order = np.lexsort((period, length, start))
    start, length, period = start[order], length[order], period[order]
    smallest = np.concatenate([[True], (np.diff(start) != 0) | (np.diff(length) != 0)])[: len(start)]
    start, length, period = start[smallest], length[smallest], period[smallest]
    order = np.lexsort((period, start))
    return start[order], length[order], period[order]


def periodic_runs(docs: DataFrame, least: int = LEAST_WORDS) -> DataFrame:
    """Find the runs of every text of ``docs(doc_id, text)`` and collapse them.

    Words are separated by ASCII white space.  Returns ``doc_id``; ``n_words``;
    ``runs``, an array of ``start`` (word number from 0), ``length`` and
    ``period`` in words, by start, then period; and ``collapsed``, the text
    without the words that a run repeats after its first period, joined by
    single spaces.

    Null, empty and blank texts have no words, no runs and an empty
    ``collapsed``.  Texts of any length are searched whole.  Repeated rows are
    treated alike, and other columns are ignored.
    """

    def search(ids: list, texts: list[list[bytes]]) -> pa.RecordBatch:
        sizes = np.array([len(x) for x in texts])
        ends = np.cumsum(sizes)
        flat = [x for words in texts for x in words]
        codes = pd.factorize(np.array(flat, dtype=object))[0].astype(np.int64)
        # Words of different texts count as different, and a mark of its own ends each text.
        owner = np.repeat(np.arange(len(texts)), sizes)
        marked = np.full(len(flat) + len(texts), -1, np.int64)
        marked[np.arange(len(flat)) + owner] = owner * (len(flat) + 1) + codes
        marks = ends + np.arange(len(texts))
        marked[marks] = -1 - np.arange(len(texts))
        start, length, period = find_runs(pd.factorize(marked)[0].astype(np.int64), least)
        text = np.searchsorted(marks, start)
        start -= text
        # Words that some run repeats: count the runs that open and close.
        drop = np.cumsum(np.bincount(start + period, minlength=len(flat) + 1) - np.bincount(start + length, minlength=len(flat) + 1)) > 0
        kept = [b" ".join(w if not d.any() else [x for x, gone in zip(w, d) if not gone]) for w, d in zip(texts, np.split(drop[: len(flat)], ends[:-1]))]
        places = pa.ListArray.from_arrays(
            pa.array(np.searchsorted(text, np.arange(len(texts) + 1)), pa.int32()),
            pa.StructArray.from_arrays([pa.array(x, pa.int64()) for x in (start - (ends - sizes)[text], length, period)], ["start", "length", "period"]))
        return pa.RecordBatch.from_arrays([pa.array(ids, pa.int64()), pa.array(sizes, pa.int64()), places, pa.array(kept, pa.binary())], ["doc_id", "n_words", "runs", "collapsed"])

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, texts, held = [], [], 0
            for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text")):
                ids.append(doc_id)
                texts.append((text.as_py() or b"").split())
                held += len(texts[-1])
                if held >= BLOCK:
                    yield search(ids, texts)
                    ids, texts, held = [], [], 0
            if ids:
                yield search(ids, texts)

    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").cast("binary").alias("text"))
    found = rows.mapInArrow(find, "doc_id long, n_words long, runs array<struct<start long, length long, period long>>, collapsed binary")
    return found.withColumn("collapsed", F.col("collapsed").cast("string"))


def run_figures(docs: DataFrame) -> DataFrame:
    """Figures of the runs of every text of ``docs(doc_id, text)``.

    Returns ``doc_id``; ``n_runs``; ``start``, ``length``, ``period`` and
    ``exponent_milli`` (length over period in thousandths) of the longest run,
    of several the one that starts first, then has the smallest period; and the
    SHA-256 digests of the list of runs, a line for each, and of the collapsed text.
    """
    found = periodic_runs(docs)
    longest = F.array_min(F.transform("runs", lambda x: F.struct((-x["length"]).alias("shorter"), x["start"].alias("start"), x["period"].alias("period"))))
    lines = F.array_join(F.transform("runs", lambda x: F.concat(F.concat_ws(",", x["start"], x["length"], x["period"]), F.lit("\n"))), "")
    rows = found.select("doc_id", F.size("runs").cast("long").alias("n_runs"), longest.alias("top"), F.sha2(lines, 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256"))
    length, start, period = -F.col("top.shorter"), F.col("top.start"), F.col("top.period")
    return rows.select(
        "doc_id", "n_runs", start.alias("start"), length.alias("length"), period.alias("period"),
        F.floor(1000 * length / period).alias("exponent_milli"), "runs_sha256", "collapsed_sha256")
