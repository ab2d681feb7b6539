"""Source mix, licence scan, and the corpus pipeline on small tables made up for the test."""

from __future__ import annotations

import math
import random
import re
import textwrap
from collections import Counter

import corpus_pipeline
from chronoweave.llm.licence_scan import TEMPLATES, TEXTS, file_licences, match_statements
from chronoweave.llm.source_mix import mix_sources


def test_mix_reaches_the_target_weights_and_repeats_itself(spark):
    rows = [(k, f"text {k}", ["big", "big", "big", "big", "small", None][k % 6], "x") for k in range(12_000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, copy string")
    mixed = mix_sources(docs, {"big": 1, "small": 2, None: 1}).collect()
    share = Counter(r.source for r in mixed)
    for source, weight in (("big", 0.25), ("small", 0.5), (None, 0.25)):
        assert abs(share[source] / 12_000 - weight) < 0.03
    assert len({(r.doc_id, r.copy) for r in mixed}) == len(mixed)
    assert sorted(map(repr, mixed)) == sorted(map(repr, mix_sources(docs.repartition(7), {"big": 1, "small": 2, None: 1}).collect()))
    assert {r.source for r in mix_sources(docs, {"small": 1, "absent": 3}).collect()} == {"small"}


def test_mix_of_odd_rows(spark):
    schema = "doc_id long, text string, source string"
    assert mix_sources(spark.createDataFrame([], schema)).count() == 0
    rows = [(None, None, None)] * 50 + [(1, "", "a")] * 3
    copies = Counter((r.doc_id, r.copy) for r in mix_sources(spark.createDataFrame(rows, schema), size=20.0).collect())
    assert copies and all(n == (50 if doc is None else 3) for (doc, _), n in copies.items())


def test_files_inherit_the_nearest_licence(spark):
    files = [
        ("a/LICENSE", "Licensed under the Apache License, Version 2.0"),
        ("a/b/LICENSE", "Released under the MIT License"),
        ("a/x.py", "no word of it"),
        ("a/b/c/d/y.py", None),
        ("a/b/z.py", "# Licensed under the Apache License, Version 2.0\ncode"),
        ("other/y.py", ""),
        ("other/long.txt", "word " * 100_000),
        (None, "text"),
    ]
    table = spark.createDataFrame([(*f, "x") for f in files], "path string, text string, licence string")
    got = {r.path: (r.licence, r.found_in) for r in file_licences(table).collect()}
    assert got == {
        "a/LICENSE": ("Apache-2.0", "file"), "a/b/LICENSE": ("MIT", "file"), "a/x.py": ("Apache-2.0", "directory"),
        "a/b/c/d/y.py": ("MIT", "directory"), "a/b/z.py": ("Apache-2.0", "file"), "other/y.py": (None, None), "other/long.txt": (None, None), None: (None, None),
    }
    assert file_licences(table.limit(0)).count() == 0


def plain_words(text):
    return [x for x in re.split(r"[^\w.-]+|_", re.sub(r"[.,;:]+(\s|$)", " ", text.lower())) if x]


def test_full_texts_get_their_own_licence(spark):
    """Headers and licence files made up for the test from full texts, wrapped anew and with copyright lines."""
    holder = "Copyright (c) 2021, Jane Example and others. All rights reserved."
    files, want = [], {}
    for k, (licence, text) in enumerate(TEXTS):
        wrapped = textwrap.wrap(text, 60 + k)
        files.append((f"whole{k}/LICENSE", "\n".join([holder, "", *wrapped])))
        files.append((f"header{k}/x.py", "\n".join(["# " + x for x in [holder, *wrapped]] + ["import os", "print(1)"])))
        want[f"whole{k}/LICENSE"] = want[f"header{k}/x.py"] = licence
        files.append((f"whole{k}/deep/er/y.py", "code"))
        want[f"whole{k}/deep/er/y.py"] = licence
    files += [("own/COPYING", "All rights reserved."), ("own/z.py", "# All rights reserved\ncode")]
    want |= {"own/COPYING": "LicenseRef-Proprietary", "own/z.py": "LicenseRef-Proprietary"}
    got = {r.path: r for r in file_licences(spark.createDataFrame(files, "path string, text string")).collect()}
    assert {k: r.licence for k, r in got.items()} == want


def test_cosines_equal_a_plain_computation(spark):
    statements = ["Released under the MIT License, see there", "Licensed under CC BY 4.0", "copyright of nobody", " ".join(TEXTS[0][1].split()[:90])]
    got = {r.statement: r for r in match_statements(spark.createDataFrame([(x,) for x in statements], "statement string"), TEMPLATES).collect()}
    known = [Counter(plain_words(text)) for _, text in TEMPLATES]
    told = [Counter(plain_words(x)) for x in statements]
    df = Counter(x for words in known + told for x in words)
    n = len(known) + len(told)
    seen = set().union(*known)
    weight = lambda words: {x: tf * (math.log((n + 1) / ((df[x] if x in seen else 1) + 1)) + 1) for x, tf in words.items()}
    length = lambda v: math.sqrt(sum(x * x for x in v.values()))
    for text, words in zip(statements, told):
        v = weight(words)
        cosines = [sum(v.get(x, 0) * y for x, y in u.items()) / length(u) / length(v) for u in map(weight, known)]
        if max(cosines) > 0:
            assert abs(got[text].cosine - max(cosines)) < 1e-9 and got[text].licence == TEMPLATES[cosines.index(max(cosines))][0]


def test_pipeline_drops_copies_and_keeps_clean_documents(spark, tmp_path):
    rng = random.Random(8)
    text = lambda: "\n".join(" ".join(f"w{rng.randrange(5000)}" for _ in range(20)) for _ in range(6))
    texts = [text() for _ in range(80)]
    texts += [texts[0]] * 20 + [texts[1].replace(" ", "  ", 30), None, ""]
    docs = spark.createDataFrame([(k, t, "en", f"s{k % 3}", len(t or "")) for k, t in enumerate(texts)], "doc_id long, text string, lang string, source string, n_chars int")
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(k, 0) for k in range(50)], "doc_id long, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    stages = dict(corpus_pipeline.STAGES)
    for name in ("toxicity", "line dedup", "n-gram Jaccard join", "source mix"):
        out = stages[name](spark, docs, str(tmp_path))
        assert out.columns == docs.columns
        if name != "source mix":
            assert set(range(80)) <= {r.doc_id for r in out.collect()}, name
        assert stages[name](spark, docs.limit(0), str(tmp_path)).count() == 0
    result = corpus_pipeline.run(spark, str(tmp_path))
    assert 30 < result.count() < 200
    assert not {r.doc_id for r in result.collect()} & set(range(80, 100))
