"""Score documents for toxicity after undoing disguised spellings.

Insults are often written to slip past word lists: "1d10t", "i d i o t",
"iiidiot".  The written form is read as the output of a noisy channel.  Each
word becomes a lattice of the characters it may stand for, a character
language model counted over the whole corpus says how likely each reading is,
and a Viterbi search picks the best.  The restored words are then scored with
evidence learnt from labelled documents.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from math import exp

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from chronoweave.llm.storage import read, written

#: Letters that a character may stand for besides itself.
LOOKALIKES = {"0": "o", "1": "il", "3": "e", "4": "a", "5": "s", "7": "t", "8": "b", "9": "g", "@": "a", "$": "s", "!": "i", "|": "il", "+": "t", "€": "e"}
#: Cost, as a negative log probability, of each disguise.
LOOKALIKE_COST, REPEAT_COST, FILLER_COST, GAP_COST = 1.0, 0.7, 0.7, 2.0
#: Cost of taking a character that resembles a letter for a mere filler.
IGNORED_COST = 8.0
#: Score from which a document counts as toxic.
THRESHOLD = 0.3
#: Most labelled documents the evidence is learnt from.
LABELLED = 20_000
#: Words that a worker remembers before it starts afresh.
REMEMBERED = 400_000

# Characters of the language model: 0 for a word's end, then a to z, then letters with marks by their Latin-1 code.
_SIZE = 64
_CODE = np.zeros(256, np.int32)
_CODE[97:123] = np.arange(1, 27)
_CODE[0xDF:0x100] = np.arange(27, 60)
_CODE[[0xD7, 0xF7]] = 0

_MARKS = ".,;:?\"'()[]{}<>«»“”„…-–—*_#%&"
_STRETCHED = re.compile(r"(.)\1{3,}", re.S)
_BETWEEN_ALL = re.compile(r"[\W_]+")
_BETWEEN_MARKS = re.compile(rf"[^\w{re.escape(''.join(x for x in LOOKALIKES if not x.isdigit()))}]+|_+")
# Three or more pieces in a row, short enough to be parts of a word written apart.
_PIECES = re.compile(r"(?<!\S)(?:[^\s]{1,2}[ \t]{1,2}){2,}[^\s]{1,3}(?!\S)")


def _codes(text: str) -> np.ndarray:
    return _CODE[np.frombuffer(text.encode("latin-1", "replace"), np.uint8)]


def character_counts(docs: DataFrame) -> np.ndarray:
    """How often each run of three characters occurs in all texts, as an array of fixed size.

    Each task adds up its own texts, so what is gathered is one small table
    of counts per task, merged by a shuffle.
    """

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros(_SIZE**3, np.int64)
        held: list[str] = []
        size = 0

        def add() -> None:
            nonlocal size, total
            c = _codes(f"  {'  '.join(held)}  ")
            total += np.bincount((c[:-2] * _SIZE + c[1:-1]) * _SIZE + c[2:], minlength=_SIZE**3)
            held.clear()
            size = 0

        for batch in batches:
            for text in batch["text"]:
                held.append(text.lower())
                size += len(text)
                if size > 1 << 20:
                    add()
            add()
        at = np.flatnonzero(total)
        yield pd.DataFrame({"run": at.astype("int32"), "n": total[at]})

    rows = docs.where("text is not null").select(F.col("text").cast("string").alias("text"))
    out = np.zeros(_SIZE**3, np.int64)
    for row in rows.mapInPandas(count, "run int, n long").groupBy("run").agg(F.sum("n").alias("n")).collect():
        out[row["run"]] = row["n"]
    return out


class Restorer:
    """Reads a written word as the word it most likely stands for."""

    def __init__(self, counts: np.ndarray):
        runs = counts.reshape(_SIZE, _SIZE, _SIZE).astype(float)
        pairs, single = runs.sum(axis=0), runs.sum(axis=(0, 1))
        alone = (single + 1) / (single.sum() + _SIZE)
        after_one = (pairs + 50 * alone) / (pairs.sum(axis=1, keepdims=True) + 50)
        self.cost = (-np.log((runs + 5 * after_one) / (runs.sum(axis=2, keepdims=True) + 5))).tolist()
        # Letters whose doubling is so rare that a double is more likely a disguise.
        twice = np.diagonal(pairs) / np.maximum(pairs.sum(axis=1), 1)
        self.rarely_double = {chr(c) for c in range(97, 256) if _CODE[c] and twice[_CODE[c]] < 0.002}
        self._repeats = re.compile(rf"(.)\1\1|([{''.join(sorted(self.rarely_double))} ])\2").search

    def may_be_disguised(self, word: str) -> bool:
        """Whether the lattice of a word has more than one path worth searching."""
        if word.isalpha():
            return self._repeats(word) is not None
        return not word.isdigit() and any(map(str.isalpha, word))

    def lattice(self, word: str) -> list[list[tuple[str, float]]]:
        """For each run of equal characters, the strings it may stand for and their costs."""
        out = []
        for run in re.finditer(r"(.)\1*", word, re.S):
            char, n = run[1], len(run[0])
            if char == " ":
                # A gap ends a word and begins another, or stands inside one.
                ways = [("  ", 0.0), ("", GAP_COST)]
            elif char.isalpha():
                ways = [(char * n, 0.0)] if n < 3 else [(char, REPEAT_COST), (char * 2, REPEAT_COST)]
                if n == 2 and char in self.rarely_double:
                    ways.append((char, REPEAT_COST))
            else:
                ways = [(x * k, LOOKALIKE_COST * n) for x in LOOKALIKES.get(char, "") for k in {1, min(n, 2)}]
                ways.append(("", IGNORED_COST if char in LOOKALIKES else FILLER_COST))
            out.append(ways)
        return out

    def __call__(self, word: str) -> str:
        """The Viterbi path through the lattice of a word, or of pieces with gaps, in lower case."""
        # A path is its last string and the path before it, so long words cost no more per character.
        paths: dict[tuple[int, int], tuple[float, tuple | None]] = {(0, 0): (0.0, None)}
        for ways in self.lattice(word):
            reached: dict[tuple[int, int], tuple[float, tuple | None]] = {}
            for (a, b), (cost, path) in paths.items():
                for add, extra in ways:
                    total, x, y = cost + extra, a, b
                    for char in add:
                        z = int(_CODE[ord(char)]) if ord(char) < 256 else 0
                        total += self.cost[x][y][z]
                        x, y = y, z
                    if total < reached.get((x, y), (float("inf"),))[0]:
                        reached[x, y] = (total, (path, add))
            paths = reached
        path = min(((cost + self.cost[a][b][0], path) for (a, b), (cost, path) in paths.items()), key=lambda x: x[0])[1]
        out = []
        while path:
            path, add = path
            out.append(add)
        return "".join(reversed(out))


def _word_forms(written: str, restore: Restorer) -> tuple[str, ...]:
    word = written.strip(_MARKS)
    if restore.may_be_disguised(word):
        # Three equal characters can stand for all that more can.
        word = restore(_STRETCHED.sub(r"\1\1\1", word))
    return (word, word[:5] + "-", word[:4] + "-") if len(word) > 5 else (word,) if len(word) > 2 else ()


def forms(written: str, restore: Restorer) -> tuple[str, ...]:
    """What is looked up for a written word: the restored word and its first five and four letters.

    Marks inside may disguise one word or stand between several, so the parts
    between them are looked up as well, with and without the marks that
    resemble letters.
    """
    if written.isalnum():
        return _word_forms(written, restore)
    parts = {written, *_BETWEEN_MARKS.split(written), *_BETWEEN_ALL.split(written)}
    return tuple({x for part in parts if len(part) > 2 for x in _word_forms(part, restore)})


def written_words(text: str, restore: Restorer) -> set[str]:
    """The distinct words of a text, and those that rows of short pieces most likely stand for."""
    text = text.lower()
    words = set(text.split())
    for pieces in set(_PIECES.findall(text)):
        words.update(restore(" ".join(pieces.split())).split())
    return words


def learn_evidence(labelled: DataFrame, restore: Restorer) -> dict[str, float]:
    """How strongly each word form speaks for a toxic document.

    The weight is the lower bound of the log ratio of the form's shares among
    toxic and other documents of ``labelled(text, toxic)``, so that rare forms
    count little.  Only forms that speak for toxicity are kept.
    """

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        seen: dict[int, Counter] = {0: Counter(), 1: Counter()}
        known: dict[str, tuple[str, ...]] = {}
        docs = Counter()
        for batch in batches:
            for text, toxic in zip(batch["text"], batch["toxic"]):
                found: set[str] = set()
                for word in written_words(text, restore):
                    if word not in known:
                        known[word] = forms(word, restore)
                    found.update(known[word])
                seen[toxic].update(found)
                docs[toxic] += 1
        for toxic, counts in seen.items():
            counts[""] = docs[toxic]
            yield pd.DataFrame({"form": list(counts), "bad": [n * toxic for n in counts.values()], "good": [n * (1 - toxic) for n in counts.values()]})

    sums = labelled.mapInPandas(count, "form string, bad long, good long").groupBy("form").agg(F.sum("bad").alias("bad"), F.sum("good").alias("good"))
    whole = sums.where("form = ''").collect()
    if not whole or not whole[0]["bad"] or not whole[0]["good"]:
        return {}
    all_bad, all_good = whole[0]["bad"] + 1.0, whole[0]["good"] + 1.0
    bad, good = F.col("bad") + 0.5, F.col("good") + 0.5
    weight: Column = F.log(bad / all_bad) - F.log(good / all_good) - 1.64 * F.sqrt(1 / bad + 1 / good)
    rows = sums.where("form != '' and bad > 1").select("form", weight.alias("weight")).where("weight > 0.5")
    return {r["form"]: r["weight"] for r in rows.collect()}


class Scorer:
    """Turns a text into the two figures that decide: its strongest evidence and the sum of the three strongest."""

    def __init__(self, restore: Restorer, evidence: dict[str, float]):
        self.restore, self.evidence, self.known = restore, evidence, {}

    def _weight(self, word: str) -> float:
        if len(self.known) >= REMEMBERED:
            self.known.clear()
        found = max((self.evidence.get(x, 0.0) for x in forms(word, self.restore)), default=0.0)
        self.known[word] = found
        return found

    def __call__(self, text: str | None) -> tuple[float, float]:
        if not text:
            return 0.0, 0.0
        known = self.known
        weights = [w if (w := known.get(x)) is not None else self._weight(x) for x in written_words(text, self.restore)]
        top = sorted(filter(None, weights), reverse=True)[:3]
        return (top[0], sum(top)) if top else (0.0, 0.0)


def fit_scale(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """Logistic regression with a small ridge, by Newton steps."""
    a = np.column_stack([x, np.ones(len(x))])
    w = np.zeros(a.shape[1])
    for _ in range(25):
        p = 1 / (1 + np.exp(-np.clip(a @ w, -30, 30)))
        hessian = (a * (p * (1 - p))[:, None]).T @ a + np.diag([0.1, 0.1, 0.01])
        w += np.clip(np.linalg.solve(hessian, a.T @ (y - p) - np.array([0.1, 0.1, 0.01]) * w), -5, 5)
    return w


def held_out(doc_id: Column) -> Column:
    """Rows whose labels are never learnt from."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 4 == 2, F.lit(False))


def toxicity_scores(docs: DataFrame, labels: DataFrame, most_labelled: int = LABELLED) -> DataFrame:
    """Score every text of ``docs(doc_id, text)`` for toxicity.

    Returns ``doc_id``; ``held_out``, whether the row's label is kept from
    learning; ``score`` from 0 to 1; ``predicted``, 1 from a score of
    ``THRESHOLD`` on.  Only the text enters a score.

    ``labels(doc_id, toxic)`` is learnt from outside the held-out rows; of more
    than ``most_labelled`` labelled documents a hash of the id picks about that
    many.  The language model counts all texts.  Null and empty texts score as
    texts without evidence.  Without labels of both kinds every score is next to 0.
    Repeated rows score alike, repeated labels count by the largest, and other
    columns are ignored.
    """
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    known = labels.where("doc_id is not null and toxic is not null").groupBy(F.col("doc_id").cast("long").alias("doc_id")).agg(F.max("toxic").cast("int").alias("toxic"))
    known = known.where(~held_out(F.col("doc_id")))
    share = min(1.0, most_labelled / max(known.count(), 1))
    known = known.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < int(share * 1_000_000))
    # The sample is small whatever the corpus, so texts stay where they are and only the sampled ones are kept.
    learnt = written(rows.where("text is not null").join(F.broadcast(known), "doc_id").select("text", "toxic"), "labelled_texts")

    restore = Restorer(character_counts(rows))
    evidence = learn_evidence(learnt, restore)

    def figures(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        scorer = Scorer(restore, evidence)
        for batch in batches:
            top = np.array([scorer(x) for x in batch["text"]], float).reshape(-1, 2)
            yield pd.DataFrame({"most": top[:, 0], "total": top[:, 1], "toxic": batch["toxic"]})

    scale = np.array([0.0, 0.0, -30.0])
    if evidence:
        sample = learnt.mapInPandas(figures, "most double, total double, toxic int").toPandas()
        scale = fit_scale(sample[["most", "total"]].to_numpy(), sample["toxic"].to_numpy(float))

    def score(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        scorer = Scorer(restore, evidence)
        for batch in batches:
            found = [1 / (1 + exp(-max(-30.0, min(30.0, a * scale[0] + b * scale[1] + scale[2])))) for a, b in map(scorer, batch["text"])]
            yield pd.DataFrame({"doc_id": batch["doc_id"].astype("Int64"), "score": found})

    scored = rows.mapInPandas(score, "doc_id long, score double")
    return scored.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "score", (F.col("score") >= THRESHOLD).cast("int").alias("predicted"))


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity scores of all documents, learnt from the labels table."""
    return toxicity_scores(read(spark, data_dir, "documents"), read(spark, data_dir, "labels"))


def without_toxic(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``docs`` without the documents predicted toxic; rows that share a doc_id go together."""
    bad = toxicity_scores(docs, labels).where("predicted = 1").select(F.col("doc_id").alias("bad_id")).distinct()
    return docs.join(bad, docs["doc_id"].cast("long") == F.col("bad_id"), "left_anti")
