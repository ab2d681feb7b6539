"""Character language models: probabilities, held-out accuracy and odd texts."""

from __future__ import annotations

import random
from collections import Counter

import numpy as np
import pandas as pd

from chronoweave.llm import language_models as lm

# Word parts of three languages made up for the test.
PARTS = {"aa": ["ka", "lo", "mi", "ru", "ten"], "bb": ["ka", "sch", "ung", "ö", "lo"], "cc": ["да", "нет", "ro", "mi", "x"]}


def sentence(rng, lang, words):
    return " ".join("".join(rng.choices(PARTS[lang], k=rng.randint(1, 4))) for _ in range(words)) + "."


def counts_of(texts_by_lang):
    rows = []
    for lang, texts in texts_by_lang.items():
        numbers, n = np.unique(lm.grams(texts)[0], return_counts=True)
        rows.append(pd.DataFrame({"lang": lang, "gram": numbers, "n": n}))
    return pd.concat(rows)


def test_numbers_hold_three_earlier_characters():
    numbers, ends = lm.grams(["ab", " ", "", "--b  A1", "é"])
    code = {"é": int(lm.letter_codes()[ord("é")])}
    want = [[0, 0, 0, 1], [0, 0, 1, 2], [0, 1, 2, 0], [0, 0, 0, 2], [0, 0, 2, 0], [0, 2, 0, 1], [2, 0, 1, 0], [0, 0, 0, code["é"]], [0, 0, code["é"], 0]]
    assert [[x >> 18 & 63, x >> 12 & 63, x >> 6 & 63, x & 63] for x in numbers.tolist()] == want
    assert ends.tolist() == [3, 3, 3, 7, 9]


def test_probabilities_follow_the_formula_and_add_up_to_one():
    rng = random.Random(3)
    texts = {lang: [sentence(rng, lang, 6) for _ in range(8)] for lang in PARTS}
    names, levels = lm.fit_models(counts_of(texts))
    everything = np.arange(64)
    for column, lang in enumerate(names):
        count = [Counter(), Counter(), Counter(), Counter(lm.grams(texts[lang])[0].tolist())]
        for k in (2, 1, 0):
            count[k] = Counter(x % 64 ** (k + 1) for x in count[k + 1])

        def chance(number, k):
            if k < 0:
                return 1 / 64
            own = count[k]
            ones, twos = (sum(n == x for n in own.values()) for x in (1, 2))
            d = ones / (ones + 2 * twos) if ones and twos else 0.5
            same = [n for x, n in own.items() if x // 64 == number // 64]
            lower = chance(number % 64 ** k, k - 1)
            return (max(own[number] - d, 0) + d * len(same) * lower) / sum(same) if same else lower

        for context in [*{x // 64 for x in list(count[3])[::9]}, 5]:
            numbers = context * 64 + everything
            got = np.exp(lm.log_chances(levels, numbers)[:, column])
            assert abs(got.sum() - 1) < 1e-4
            assert np.allclose(got, [chance(int(x), 3) for x in numbers], rtol=1e-3)


def test_held_out_texts_and_odd_rows(spark, monkeypatch):
    monkeypatch.setattr(lm, "BLOCK", 3000)
    rng = random.Random(5)
    rows = [(k, lang, sentence(rng, lang, rng.randint(3, 60))) for k, lang in enumerate(sorted(PARTS) * 150)]
    rows += [(1000, "aa", None), (1001, None, "ka lo"), (None, "aa", "ka lo mi"), (1002, "aa", ""), (1003, "bb", "123 ... \n")]
    table = spark.createDataFrame(rows, "doc_id long, lang string, text string")
    asked = [(k, lang, sentence(rng, lang, 12)) for k, lang in enumerate(sorted(PARTS) * 50)]
    odd = [(500, "und", None), (501, "und", ""), (502, "und", "12 ... 🎉"), (503, "bb", "schung ö " * 3000), (503, "bb", "schung ö " * 3000), (None, "cc", "да нет"), (504, "strange", "qqq zzz qqq www " * 30)]
    docs = spark.createDataFrame(asked + odd, "doc_id long, score string, text string")
    got = sorted(lm.identify_languages(docs, table).collect(), key=repr)
    want = Counter((k, lang) for k, lang, _ in asked + odd if lang != "strange")
    right = sum((Counter((r.doc_id, r.lang) for r in got) & want).values())
    assert len(got) == len(asked + odd) and right >= 0.98 * sum(want.values())
    for r in got:
        assert 0 <= r.score <= 1
        assert (r.lang == "und") == (r.doc_id in (500, 501, 502)) and (r.cross_entropy is None) == (r.lang == "und")
        assert r.doc_id != 504 or r.rejected
    assert sum(r.rejected for r in got if r.doc_id is not None and r.doc_id < 500) <= 5


def test_every_learnt_text_calibrates(spark):
    rng = np.random.default_rng(2)
    truth, sizes = rng.integers(0, 3, 30_000), rng.integers(5, 400, 30_000)
    entropy = rng.normal(3, 0.2, (30_000, 3))
    entropy[np.arange(30_000), truth] -= 0.9
    found = lm.known_leads(entropy, sizes, truth)
    fit = lm.calibrate(spark.createDataFrame(pd.DataFrame({**found, "losses": found["losses"].tolist()})), 4)
    own = found["own"]
    usual = np.array([own[truth == k].mean() for k in range(3)] + [own.mean()])
    spread = np.sqrt([(((own - usual[k]) ** 2 * sizes)[truth == k].sum() + 1) / ((truth == k).sum() + 1) for k in range(4)])
    assert np.allclose(fit.usual, usual) and np.allclose(fit.spread, spread)
    _, _, above = lm.verdicts(entropy, sizes, fit)
    assert abs(fit.limit - np.quantile(above, 1 - lm.REJECTED)) < 1e-3 and (above > fit.limit).sum() == 30


def test_nothing_learnt_and_no_texts(spark):
    schema = "doc_id long, lang string, text string"
    some, none = spark.createDataFrame([(1, None, "words")], schema), spark.createDataFrame([], schema)
    assert [tuple(r)[:3] for r in lm.identify_languages(some, some).collect()] == [(1, "und", 0.0)]
    assert lm.identify_languages(none, none).count() == 0
