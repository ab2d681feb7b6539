"""Near-duplicate joins against brute force over small tables made up for the test."""

from __future__ import annotations

import random
import re

import numpy as np
import pytest

from chronoweave.llm.embedding_dedup import embedding_groups
from chronoweave.llm.jaccard_join import jaccard_groups, one_per_group
from chronoweave.llm.line_dedup import drop_repeated_lines, shared_keys, within_edits, within_word_edits, word_edits


def components(nodes, links):
    """Least node reachable from each node."""
    label = {n: n for n in nodes}
    changed = True
    while changed:
        changed = False
        for a, b in links:
            low = min(label[a], label[b])
            if label[a] != low or label[b] != low:
                label[a] = label[b] = low
                changed = True
    return label


def shingles(text):
    words = re.findall(r"\w+", (text or "").lower())
    return {tuple(words[k : k + 5]) for k in range(max(1, len(words) - 4))} if words else set()


def edit_distance(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


@pytest.fixture(scope="module")
def near_copies():
    """Made-up documents: clean ones, near copies of some, many exact copies of one, and odd rows."""
    rng = random.Random(5)
    text = lambda n: [f"w{rng.randrange(3000)}" for _ in range(n)]
    docs = [text(120) for _ in range(60)]
    for k in range(20):
        copy = list(docs[k])
        copy[rng.randrange(len(copy))] = "changed"
        docs.append(copy)
    docs += [docs[0]] * 300
    texts = [" ".join(d) for d in docs] + [None, None, "", "", "...", "two words", "Two  WORDS!", " ".join(text(30_000))]
    return list(enumerate(texts))


def test_jaccard_groups_equal_brute_force(spark, near_copies):
    sets = {k: shingles(t) for k, t in near_copies}
    links = [(a, b) for a in sets for b in range(a) if sets[a] and sets[b] and len(sets[a] & sets[b]) >= 0.8 * len(sets[a] | sets[b])]
    group = components(sets, links)
    want = {k: (sum(k in pair for pair in links), group[k], group[k] == k) for k in sets}
    docs = spark.createDataFrame([(k, t, k, "x") for k, t in near_copies], "doc_id long, text string, id long, kept string").repartition(5)
    got = {r.doc_id: (r.n_links, r.group_id, r.kept) for r in jaccard_groups(docs).collect()}
    assert got == want
    stay = one_per_group(docs)
    assert stay.columns == docs.columns
    assert {r.doc_id for r in stay.collect()} == {k for k in sets if group[k] == k}


def test_jaccard_groups_without_rows_ids_or_words(spark):
    schema = "doc_id long, text string"
    assert jaccard_groups(spark.createDataFrame([], schema)).count() == 0
    rows = [(None, "a b c d e f"), (1, "a b c d e f"), (1, "a b c d e f"), (2, None)]
    got = sorted((tuple(r) for r in jaccard_groups(spark.createDataFrame(rows, schema)).collect()), key=str)
    assert got == [(1, 2, 1, True), (1, 2, 1, True), (2, 0, 2, True), (None, 2, 1, False)]


def test_embedding_groups_equal_brute_force(spark):
    rng = np.random.default_rng(3)
    base = rng.normal(size=(80, 32))
    near = base[:30] + rng.normal(size=(30, 32)) * 0.12
    x = np.concatenate([base, near, np.repeat(base[:1], 200, axis=0) * 7])
    unit = x / np.linalg.norm(x, axis=1, keepdims=True)
    cosine = unit @ unit.T
    links = [(a, b) for a in range(len(x)) for b in range(a) if cosine[a, b] >= 0.95]
    group = components(range(len(x)), links)
    want = {k: (sum(k in pair for pair in links), group[k], group[k] == k) for k in group}
    odd = [None, [], [0.0] * 32, [1.0, None], [float("nan")] * 32, [float("inf")] * 32, [1.0, 2.0]]
    want |= {1000 + k: (0, 1000 + k, True) for k in range(len(odd))}
    rows = [(k, v.tolist(), "x") for k, v in enumerate(x)] + [(1000 + k, v, None) for k, v in enumerate(odd)]
    got = embedding_groups(spark.createDataFrame(rows, "vec_id long, embedding array<double>, first string").repartition(4)).collect()
    assert {r.vec_id: (r.n_links, r.component_id, r.kept) for r in got} == want
    assert embedding_groups(spark.createDataFrame([], "vec_id long, embedding array<float>")).count() == 0


def test_banded_distance_agrees_with_the_full_table():
    rng = random.Random(1)
    for _ in range(4000):
        a = "".join(rng.choice("abc") for _ in range(rng.randrange(12)))
        b = list(a)
        for _ in range(rng.randrange(5)):
            at = rng.randrange(len(b) + 1)
            b[at : at + rng.randrange(2)] = rng.choice(["", "a", "b", "c"])
        b = "".join(b)
        for edits in (0, 1, 2, 3):
            assert within_edits(a, b, edits) == (edit_distance(a, b) <= edits), (a, b, edits)


def test_repeated_lines_equal_brute_force(spark):
    rng = random.Random(7)
    line = lambda: "".join(rng.choice("abcdefgh ") for _ in range(rng.randrange(26, 60))).strip() + "."
    pool = [line() for _ in range(80)]

    def edited(x):
        x = list(x)
        for _ in range(rng.randrange(3)):
            at = rng.randrange(len(x))
            x[at : at + rng.randrange(2)] = rng.choice(["", "q", "z"])
        return "".join(x)

    docs = [(d, "\n".join(edited(rng.choice(pool)) if rng.random() < 0.4 else line() for _ in range(8))) for d in range(60)]
    docs += [(100 + d, "short\n\n  the very common line of this corpus  \nown " + str(d)) for d in range(200)]
    docs += [(400, None), (401, ""), (402, "\n\n")]
    places = [(d, k, x.strip()) for d, t in docs if t is not None for k, x in enumerate(t.split("\n")) if x.strip()]
    lines = sorted({x for *_, x in places})
    close = [(a, b) for k, a in enumerate(lines) for b in lines[:k] if min(len(a), len(b)) >= 24 and abs(len(a) - len(b)) <= 2 and edit_distance(a, b) <= 2]
    group, first = components(lines, close), {}
    for d, k, x in places:
        first.setdefault(group[x], (d, k))
    gone = {(d, k) for d, k, x in places if first[group[x]] != (d, k)}
    want = {d: (None if t is None else "\n".join(x for k, x in enumerate(t.split("\n")) if (d, k) not in gone), sum(g[0] == d for g in gone)) for d, t in docs}
    table = spark.createDataFrame([(d, t, "x", d) for d, t in docs], "doc_id long, text string, lines string, id long").repartition(5)
    result = drop_repeated_lines(table)
    assert result.columns == [*table.columns, "lines_removed"]
    assert {r.doc_id: (r.text, r.lines_removed) for r in result.collect()} == want
    assert drop_repeated_lines(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_word_distance_agrees_with_the_full_table():
    rng = random.Random(3)
    for _ in range(3000):
        a, b = ([rng.choice("ab") for _ in range(rng.randrange(9))] for _ in range(2))
        for edits in (0, 1, 2, 4):
            assert within_word_edits(a, b, edits) == (edit_distance(a, b) <= edits), (a, b, edits)


def test_long_lines_repeat_though_words_differ(spark):
    rng = random.Random(8)
    word = lambda: "".join(rng.choice("abcdefghij") for _ in range(rng.randrange(3, 12)))
    docs, want = [], {}
    for k in range(150):
        line = [word() for _ in range(rng.randrange(24, 200))]
        most = word_edits(len(line) - len(line) // 12)
        copy, far = list(line), list(line)
        for at in rng.sample(range(len(line)), most):
            copy[at : at + 1] = rng.choice([[word()], [word(), copy[at]], [word()]])
        for at in range(0, len(line), 6):
            far[at] = word()
        docs += [(k, " ".join(line)), (1000 + k, " ".join(copy)), (2000 + k, " ".join(far))]
        want |= {k: 0, 1000 + k: 1, 2000 + k: 0}
    chinese = "".join(chr(0x4E00 + rng.randrange(5000)) for _ in range(60))
    docs += [(5000, chinese), (5001, chinese[:20] + "一二三" + chinese[23:])]
    want |= {5000: 0, 5001: 1}
    # Joined and split words within the least edits, around the length from which only runs are filed.
    for k in range(80, 96):
        line = [word() for _ in range(k)]
        text = " ".join(line)
        docs += [(6000 + k, text), (7000 + k, text.replace(" ", "漢", 2))]
        want |= {6000 + k: 0, 7000 + k: 1}
    got = drop_repeated_lines(spark.createDataFrame(docs, "doc_id long, text string")).collect()
    assert {r.doc_id: r.lines_removed for r in got} == want


def test_shared_keys_need_two_ids():
    rng = np.random.default_rng(3)
    blocks = [(np.sort(rng.integers(0, 300_000, n)), rng.integers(0, 4, n)) for n in (200_000, 100_000, 5, 150_000, 300_000)]
    ids_of = {}
    for k, i in zip(*(np.concatenate(x).tolist() for x in zip(*blocks))):
        ids_of.setdefault(k, set()).add(i)
    got = {pair for keys, ids in shared_keys(iter(blocks)) for pair in zip(keys.tolist(), ids.tolist())}
    assert got == {(k, i) for k, ids in ids_of.items() if len(ids) > 1 for i in ids}
