"""Run detection against a plain comparison at every distance."""

from __future__ import annotations

import hashlib
import random

import numpy as np
import pytest

from chronoweave.llm import periodic_runs as pr


def plain_runs(words, least):
    """Runs by comparing the words with themselves at every distance; the smallest period comes first."""
    n, found = len(words), {}
    for p in range(1, n // 2 + 1):
        i = 0
        while i + p < n:
            start = i
            while i + p < n and words[i] == words[i + p]:
                i += 1
            if i > start and i - start + p >= max(least, 2 * p):
                found.setdefault((start, i - start + p), p)
            i += i == start
    return sorted(((s, n, p) for (s, n), p in found.items()), key=lambda x: (x[0], x[2]))


def some_words(rng, n):
    """Few different words in repeated, nested and broken stretches."""
    kinds = rng.choice([1, 2, 3, 5])
    words = [rng.randrange(kinds) for _ in range(3)]
    while len(words) < n:
        at = rng.randrange(len(words))
        words += words[at:at + rng.randint(1, len(words) - at)] * rng.randint(1, 4)
        if rng.random() < 0.3:
            words.append(rng.randrange(kinds + 1))
    return words[:n]


@pytest.mark.parametrize("least", [2, 12])
def test_runs_match_a_plain_search(least):
    rng = random.Random(least)
    for _ in range(1500):
        words = some_words(rng, rng.randint(0, 120))
        got = [*zip(*[x.tolist() for x in pr.find_runs(np.array(words, np.int64), least)])]
        assert got == plain_runs(words, least), words


def test_figures_of_texts(spark, monkeypatch):
    monkeypatch.setattr(pr, "BLOCK", 500)
    rng = random.Random(9)
    # Made up for the test: odd white space, characters that only look like it, and a long text of one word.
    texts = [None, "", " \n\t ", "a b c\x1cd", " ".join(["x"] * 11), "\r\n".join(["x"] * 12), "é " * 20_000, "one two  three\x0bfour\x0cfive six " * 2]
    texts += [rng.choice([" ", "\n", "  "]).join(f"w{x}" for x in some_words(rng, rng.randint(0, 150))) for _ in range(200)]
    texts += texts[-5:]
    table = spark.createDataFrame([(k, x, "x") for k, x in enumerate(texts)], "doc_id long, text string, runs string")
    got = {r.doc_id: r for r in pr.run_figures(table).collect()}
    for k, text in enumerate(texts):
        words = [x.decode() for x in (text or "").encode().split()]
        runs = [(0, len(words), 1)] if len(words) > 10_000 else plain_runs(words, 12)
        top = min(runs, key=lambda x: (-x[1], x[0], x[2]), default=(None, None, None))
        kept = [w for i, w in enumerate(words) if not any(s + p <= i < s + n for s, n, p in runs)]
        digests = [hashlib.sha256(x.encode()).hexdigest() for x in ("".join(f"{s},{n},{p}\n" for s, n, p in runs), " ".join(kept))]
        exponent = 1000 * top[1] // top[2] if runs else None
        assert tuple(got[k])[1:] == (len(runs), *top, exponent, *digests), text


def test_no_texts(spark):
    assert pr.periodic_runs(spark.createDataFrame([], "doc_id long, text string")).count() == 0
