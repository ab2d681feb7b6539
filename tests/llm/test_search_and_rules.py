"""Nearest neighbours and URL rules against brute force."""

from __future__ import annotations

import numpy as np
from pyspark.sql import functions as F

from chronoweave.llm.collision_search import nearest_neighbours
from chronoweave.llm.url_rules import PAGE_RULES, judge_urls


def test_neighbours_reach_their_recall_with_exact_scores(spark):
    rng = np.random.default_rng(2)
    centres = rng.normal(size=(40, 24))
    x = centres[rng.integers(0, 40, 3000)] + rng.normal(size=(3000, 24)) * 0.6
    x[:300] = x[0]
    rows = [(k, v.tolist()) for k, v in enumerate(x)] + [(5000, None), (5020, [0.0] * 24), (5040, [float("nan")] * 24), (None, x[1].tolist())]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>").withColumn("rank", F.lit("x"))
    found = {}
    for r in nearest_neighbours(table, F.col("vec_id") % 20 == 0).orderBy("query_id", "rank").collect():
        assert abs(r.score - x[r.query_id] @ x[r.vec_id]) < 1e-9
        found.setdefault(r.query_id, []).append(r.vec_id)
    assert set(found) == set(range(0, 3000, 20))
    hits = 0
    for q, got in found.items():
        score = x @ x[q]
        order = [k for k in np.lexsort((np.arange(len(x)), -np.round(score, 9))) if k != q][:20]
        assert len(got) == len(set(got)) == 20 and q not in got
        hits += len(set(order) & set(got))
    assert hits >= 0.9 * 20 * len(found)


def test_neighbours_of_few_vectors(spark):
    schema = "vec_id long, embedding array<float>"
    table = spark.createDataFrame([(0, [1.0, 0.0]), (1, [1.0, 0.0]), (2, [1.0, 0.0]), (3, [1.0])], schema)
    got = [tuple(r) for r in nearest_neighbours(table, F.col("vec_id") == 0).select("query_id", "rank", "vec_id", "score").orderBy("rank").collect()]
    assert got == [(0, 1, 1, 1.0), (0, 2, 2, 1.0)]
    assert nearest_neighbours(spark.createDataFrame([], schema), F.col("vec_id") == 0).count() == 0


def test_longest_fitting_rule_decides(spark):
    cases = [
        ("https://www.Example.NET/en/x?q#f", "www.example.net", "/en/x", "example.net/en/", "allow"),
        ("http://example.net/fr/", "example.net", "/fr/", "net/", "block"),
        ("http://notexample.com/de/", "notexample.com", "/de/", None, "allow"),
        ("http://a.b.example.com/de/1", "a.b.example.com", "/de/1", "example.com/de/", "block"),
        ("http://example.com/de", "example.com", "/de", None, "allow"),
        ("http://w.org/fr/a", "w.org", "/fr/a", "org/fr/", "allow"),
        ("http://net?x=/", "net", "", None, "allow"),
        ("http://net/", "net", "/", "net/", "block"),
        ("example.net/en/", "", "", None, "allow"),
        ("", "", "", None, "allow"),
        (None, "", "", None, "allow"),
        ("x://É.net/\n/é", "É.net", "/\n/é", "net/", "block"),
        ("http://x.com/" + "a/" * 50_000, "x.com", "/" + "a/" * 50_000, None, "allow"),
    ]
    pages = spark.createDataFrame([(k, c[0], "x") for k, c in enumerate(cases)], "page_id long, url string, host string")
    got = {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in judge_urls(pages, PAGE_RULES).collect()}
    assert got == {k: c[1:] for k, c in enumerate(cases)}
