"""Tell the language of a text by character language models.

Each language has an interpolated Kneser-Ney model over the last three
characters.  Characters are folded to 64 codes: a to z, 37 shared codes for all
other letters, and one for everything between words.  Four codes make a number
below 2^24, so a model has at most that many entries, however large the corpus
it is counted from.  The models are stored as sorted arrays of these numbers
with a column of probabilities for each language, and all languages are scored
in one search.

The language with the lowest cross-entropy per character wins.  The learnt
texts, all scored by the finished models, tell how sure a lead makes that
choice, and how high a cross-entropy still belongs to the language.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from chronoweave.llm.storage import read, written

ORDER, BITS = 4, 6
#: Characters that are scored together; longer texts are scored in such parts.
BLOCK = 1 << 20
#: What a lead of one nat may be worth; the calibration takes the best.
TRUSTS = 2.0 ** -np.arange(0, 12)
#: Steps for each factor of e in which the calibration counts values to find quantiles.
STEPS = 10_000
#: Share of the learnt rows whose cross-entropy counts as too high for their language.
REJECTED = 0.001
#: The language of texts without letters.
UNKNOWN = "und"


@lru_cache
def letter_codes() -> np.ndarray:
    """The code of every character: 1 to 26 for a to z, 27 to 63 for other letters, 0 for the rest."""
    codes = np.zeros(0x110000, np.uint8)
    for x in range(0x110000):
        if chr(x).isalpha():
            low = ord(chr(x).lower()[0])
            codes[x] = low - 96 if 97 <= low <= 122 else 27 + low % 37
    return codes


def grams(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """The number of each character with the three before it, and where every text's numbers end.

    Characters between words count once; nothing stands before a text.
    """
    joined = np.frombuffer("\0".join([*texts, ""]).encode("utf-32-le", "surrogatepass"), np.uint32)
    codes = letter_codes()[joined]
    kept = codes != 0
    kept[1:] |= codes[:-1] != 0
    ends = np.cumsum(kept)[np.cumsum([len(x) + 1 for x in texts]) - 1] if texts else np.zeros(0, np.int64)
    codes = codes[kept].astype(np.int32)
    starts = np.concatenate([[0], ends[:-1]])[: len(texts)]
    starts = starts[starts < ends]
    out = codes.copy()
    for back in range(1, ORDER):
        earlier = np.concatenate([np.zeros(back, np.int32), codes])[: len(codes)]
        for k in range(back):
            earlier[starts[starts + k < len(codes)] + k] = 0
        out |= earlier << (BITS * back)
    return out, ends


def parts(texts: list[str | None]) -> Iterator[tuple[np.ndarray, list[str]]]:
    """Texts in groups of about ``BLOCK`` characters, with the place of each; longer texts in several parts."""
    places, held, size = [], [], 0
    for place, text in enumerate(texts):
        for at in range(0, len(text or ""), BLOCK):
            places.append(place)
            held.append(text[at:at + BLOCK])
            size += len(held[-1])
            if size >= BLOCK:
                yield np.array(places), held
                places, held, size = [], [], 0
    if held:
        yield np.array(places), held


def gram_counts(docs: DataFrame) -> DataFrame:
    """How often each number of :func:`grams` occurs per language in ``docs(lang, text)``: ``lang, gram, n``."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            code, names = pd.factorize(batch.column("lang").to_numpy(zero_copy_only=False))
            found = []
            for places, texts in parts(batch.column("text").to_pylist()):
                numbers, ends = grams(texts)
                found.append(np.unique(np.repeat(code[places], np.diff(ends, prepend=0)) << 24 | numbers, return_counts=True))
            if found:
                keys, at = np.unique(np.concatenate([x for x, _ in found]), return_inverse=True)
                n = np.bincount(at, np.concatenate([n for _, n in found])).astype(np.int64)
                yield pa.RecordBatch.from_arrays([pa.array(names[keys >> 24], pa.string()), pa.array(keys & 0xFFFFFF, pa.int32()), pa.array(n)], ["lang", "gram", "n"])

    counted = docs.select("lang", "text").where("text is not null").mapInArrow(count, "lang string, gram int, n long")
    return counted.groupBy("lang", "gram").agg(F.sum("n").alias("n"))


class Level(NamedTuple):
    """All sequences of one length that some language has, with logarithms per language."""

    keys: np.ndarray
    chance: np.ndarray  # of the last character after the others
    contexts: np.ndarray
    rest: np.ndarray  # the share that a context leaves to the next shorter one


def _find(keys: np.ndarray, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    at = np.searchsorted(keys, wanted)
    at[at == len(keys)] = 0
    return at, keys[at] == wanted


def log_chances(levels: list[Level], numbers: np.ndarray) -> np.ndarray:
    """Logarithm of each character's probability, a column for each language."""
    if not levels:
        return np.full((len(numbers), 1), -BITS * np.log(2), np.float32)
    level = levels[-1]
    at, known = _find(level.keys, numbers)
    out = level.chance[at]
    if not known.all():
        new = numbers[~known]
        lower = log_chances(levels[:-1], new & ((1 << BITS * (len(levels) - 1)) - 1))
        at, known_context = _find(level.contexts, new >> BITS)
        out[~known] = lower + np.where(known_context[:, None], level.rest[at], 0)
    return out


def fit_models(counts: pd.DataFrame) -> tuple[list[str], list[Level]]:
    """Interpolated Kneser-Ney models from rows of ``lang, gram, n``, shortest sequences first."""
    names = sorted(counts["lang"].unique())
    tables = []
    for name in names:
        own = counts[counts["lang"] == name].sort_values("gram")
        by_length = [(own["gram"].to_numpy(np.int64), own["n"].to_numpy(float))]
        for length in range(ORDER - 1, 0, -1):
            # Shorter sequences count by the number of different characters before them.
            by_length.insert(0, tuple(np.unique(by_length[0][0] & ((1 << BITS * length) - 1), return_counts=True)))
        tables.append(by_length)
    levels: list[Level] = []
    for k in range(ORDER):
        keys = np.unique(np.concatenate([t[k][0] for t in tables]))
        contexts = np.unique(keys >> BITS)
        lower = log_chances(levels, keys & ((1 << BITS * k) - 1)) if k else log_chances([], keys)
        chance, rest = np.empty((len(keys), len(names)), np.float32), np.zeros((len(contexts), len(names)), np.float32)
        for column, t in enumerate(tables):
            own, n = t[k]
            once, twice = np.sum(n == 1), np.sum(n == 2)
            discount = once / (once + 2 * twice) if once and twice else 0.5
            at = np.searchsorted(contexts, own >> BITS)
            total, kinds = np.bincount(at, n, len(contexts)), np.bincount(at, minlength=len(contexts))
            left = np.where(total > 0, discount * kinds / np.maximum(total, 1), 1.0)
            rest[:, column] = np.log(left)
            context = np.searchsorted(contexts, keys >> BITS)
            p = left[context] * np.exp(lower[:, min(column, lower.shape[1] - 1)])
            seen = np.searchsorted(keys, own)
            p[seen] += (n - discount) / total[at]
            chance[:, column] = np.log(p)
        levels.append(Level(keys, chance, contexts, rest))
    return names, levels


def cross_entropies(levels: list[Level], texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
    """Cross-entropy per character of every text, a column for each language, and the number of characters."""
    sums, sizes = np.zeros((len(texts), levels[0].chance.shape[1])), np.zeros(len(texts), np.int64)
    for places, held in parts(texts):
        numbers, ends = grams(held)
        n = np.diff(ends, prepend=0)
        full = n > 0
        if full.any():
            np.add.at(sums, places[full], np.add.reduceat(log_chances(levels, numbers), (ends - n)[full], axis=0, dtype=np.float64))
            np.add.at(sizes, places, n)
    return -sums / np.maximum(sizes, 1)[:, None], sizes


#: Columns of :func:`known_leads`.
LEADS = pa.schema({"truth": pa.int64(), "size": pa.int64(), "own": pa.float64(), "best": pa.int64(), "lowest": pa.float64(), "second": pa.float64(), "losses": pa.list_(pa.float64())})


class Calibration(NamedTuple):
    """How cross-entropies turn into a score and a rejection."""

    trust: float  # what a lead of one nat in the whole text is worth
    usual: np.ndarray  # mean cross-entropy of each language
    spread: np.ndarray  # its deviation times the square root of the length
    limit: float  # deviations above the mean from which a text is rejected


def verdicts(entropy: np.ndarray, sizes: np.ndarray, fit: Calibration) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Best language, its probability, and how far its cross-entropy is above the usual."""
    best = entropy.argmin(1)
    lead = (entropy - entropy[np.arange(len(best)), best][:, None]) * sizes[:, None]
    score = 1 / np.exp(-fit.trust * lead).sum(1)
    above = (entropy[np.arange(len(best)), best] - fit.usual[best]) * np.sqrt(sizes) / fit.spread[best]
    return best, score, above


def known_leads(entropy: np.ndarray, sizes: np.ndarray, truth: np.ndarray) -> dict[str, np.ndarray]:
    """What :func:`calibrate` needs of texts whose language (column numbers in ``truth``) is known, a value per text."""
    rows = np.arange(len(truth))
    own, best = entropy[rows, truth], entropy.argmin(1)
    lead = (entropy - own[:, None]) * sizes[:, None]
    second = np.partition(lead, 1, 1)[:, 1] if entropy.shape[1] > 1 else np.zeros(len(truth))
    losses = np.stack([np.log(np.exp(np.minimum(-t * lead, 500)).sum(1)) for t in TRUSTS], 1)
    return {"truth": truth, "size": sizes, "own": own, "best": best, "lowest": entropy[rows, best], "second": second, "losses": losses}


def quantile(rows: DataFrame, value: Column, share: float) -> float:
    """The quantile of a value over all rows, between the two nearest by their distance.

    Rows are counted by steps of the value, of which there are few however many
    rows.  A value is rounded up by less than a ten-thousandth of one plus its size.
    """
    step = F.ceil(F.signum(value) * F.log1p(F.abs(value)) * STEPS)
    counts = rows.groupBy(step.alias("step")).count().toPandas().sort_values("step")
    place = share * (counts["count"].sum() - 1)
    nearest = np.searchsorted(counts["count"].cumsum().to_numpy(), [np.floor(place), np.ceil(place)], side="right")
    found = counts["step"].to_numpy(float)[nearest] / STEPS
    low, high = np.sign(found) * np.expm1(np.abs(found))
    return float(low + (place % 1) * (high - low))


def calibrate(leads: DataFrame, columns: int) -> Calibration:
    """Fit the calibration to all rows of :func:`known_leads`, for models of ``columns`` languages."""
    sums = {"n": F.count("*"), "own": F.sum("own"), "size": F.sum("size"), "first": F.sum(F.col("own") * F.col("size")), "square": F.sum(F.col("own") ** 2 * F.col("size"))}
    losses = {f"loss{k}": F.sum(F.get("losses", F.lit(k))) for k in range(len(TRUSTS))}
    by_truth = leads.groupBy("truth").agg(*[x.alias(name) for name, x in {**sums, **losses}.items()]).toPandas().set_index("truth")
    by_truth = by_truth.reindex(range(columns), fill_value=0).astype(float)
    n = by_truth["n"].to_numpy()
    if not n.sum():
        return Calibration(1.0, np.zeros(columns), np.ones(columns), np.inf)
    usual = np.where(n > 0, by_truth["own"] / np.maximum(n, 1), by_truth["own"].sum() / n.sum())
    squares = np.maximum(by_truth["square"] - 2 * usual * by_truth["first"] + usual ** 2 * by_truth["size"], 0).to_numpy()
    spread = np.sqrt((squares + 1) / (n + 1))
    # One made-up miss keeps texts without misses from full trust in any lead.
    loss = by_truth[list(losses)].sum().to_numpy() + TRUSTS * quantile(leads, F.col("second"), 0.5)
    usual_of, spread_of = (F.get(F.array(*map(F.lit, x.tolist())), F.col("best")) for x in (usual, spread))
    above = (F.col("lowest") - usual_of) * F.sqrt("size") / spread_of
    return Calibration(float(TRUSTS[loss.argmin()]), usual, spread, quantile(leads, above, 1 - REJECTED))


def identify_languages(docs: DataFrame, learnt: DataFrame) -> DataFrame:
    """Find the language of every text of ``docs(doc_id, text)`` among those of ``learnt(doc_id, lang, text)``.

    Returns ``doc_id``; ``lang``; ``score``, the calibrated probability of that
    language from 0 to 1; ``cross_entropy`` per character; and ``rejected``,
    whether that is too high for a text of the language.

    All rows of ``learnt`` with a text and a language are counted, and all of
    them set the score and the rejection.  Texts without a letter and null texts are ``und`` with a
    score of 0, and so are all texts if nothing was learnt.  On a tie the
    language first in the alphabet wins.  Repeated rows are treated alike, and
    other columns are ignored.
    """
    spark = docs.sparkSession
    known = learnt.select(F.col("lang").cast("string").alias("lang"), F.col("text").cast("string").alias("text")).where("lang is not null and text is not null")
    # Bounded by the number of languages times 2^24, see above.
    names, levels = fit_models(counts) if len(counts := gram_counts(known).toPandas()) else ([], [])
    shared = spark.sparkContext.broadcast(levels)

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            entropy, sizes = cross_entropies(shared.value, batch.column("text").to_pylist())
            full = sizes > 0
            truth = np.searchsorted(names, batch.column("lang").to_numpy(zero_copy_only=False).astype(str))
            found = known_leads(entropy[full], sizes[full], truth[full])
            found["losses"] = list(found["losses"])
            yield pa.RecordBatch.from_arrays([pa.array(x) if len(x) else pa.array([], LEADS.field(name).type) for name, x in found.items()], schema=LEADS)

    fit = None
    if names:
        # Written once, as the calibration reads it several times: a few numbers for each text.
        leads = known.select("lang", "text").mapInArrow(measure, "truth long, size long, own double, best long, lowest double, second double, losses array<double>")
        fit = calibrate(written(leads, "language_calibration"), len(names))

    def identify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            n = len(batch)
            lang, score, entropy, rejected = np.full(n, UNKNOWN, object), np.zeros(n), np.full(n, np.nan), np.ones(n, bool)
            if names:
                found, sizes = cross_entropies(shared.value, batch.column("text").to_pylist())
                best, chance, above = verdicts(found, sizes, fit)
                full = sizes > 0
                lang[full], score[full], rejected[full] = np.array(names, object)[best[full]], chance[full], above[full] > fit.limit
                entropy[full] = found[full, best[full]]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(lang, pa.string()), pa.array(score), pa.array(entropy, from_pandas=True), pa.array(rejected)],
                ["doc_id", "lang", "score", "cross_entropy", "rejected"])

    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return rows.mapInArrow(identify, "doc_id long, lang string, score double, cross_entropy double, rejected boolean")


def fold(doc_id: Column) -> Column:
    """The fifth of the documents, 0 to 4, that an id belongs to; the language of fifth 0 is never learnt."""
    return F.crc32(doc_id.cast("string").cast("binary")) % 5


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of all documents, learnt from four fifths of them.

    Returns ``doc_id``; ``held_out``, whether the document's language was kept
    from learning; ``lang_pred``; ``score``; ``cross_entropy``; ``rejected``.
    """
    docs = read(spark, data_dir, "documents")
    found = identify_languages(docs, docs.where(fold(F.col("doc_id")) != 0))
    held_out = F.coalesce(fold(F.col("doc_id")) == 0, F.lit(False))
    return found.select("doc_id", held_out.alias("held_out"), F.col("lang").alias("lang_pred"), "score", "cross_entropy", "rejected")
