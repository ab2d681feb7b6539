"""Call trees, critical paths and service maps against plain walks over every span."""

from __future__ import annotations

import json
import random

import pytest
from pyspark.sql import functions as F

from chronoweave.operators import trees
from chronoweave.plans import calls
from conftest import data_root


def plain_spans(lines):
    """Spans of JSON lines by the rules of the jobs, in a dict by trace and id."""
    spans = {}
    for line in lines:
        try:
            row = json.loads(line)
        except ValueError:
            continue
        if not isinstance(row, dict) or not all(isinstance(row.get(x), str) for x in ("root_id", "span_id")):
            continue
        s = spans.setdefault((row["root_id"], row["span_id"]), {"start": [], "end": [], "parent_id": [], "service": []})
        for name, kind in (("start", (int, float)), ("end", (int, float)), ("parent_id", str), ("service", str)):
            if isinstance(row.get(name), kind) and not isinstance(row[name], bool):
                s[name].append(row[name])
    for s in spans.values():
        s.update(start=min(s["start"], default=None), end=max(s["end"], default=None), parent_id=min(s["parent_id"], default=None), service=min(s["service"], default=None), children=[])
        s["valid"] = s["start"] is not None and s["end"] is not None and s["end"] >= s["start"]
    for (root, span), s in spans.items():
        parent = (root, s["parent_id"])
        s["parent"] = parent if s["parent_id"] is not None and parent in spans else None
        if s["parent"]:
            spans[parent]["children"].append((root, span))
    return spans


def plain_tree(spans):
    depth, below, order = {}, {}, [k for k, s in spans.items() if not s["parent"]]
    depth.update(dict.fromkeys(order, 0))
    for k in order:
        for c in spans[k]["children"]:
            depth[c] = depth[k] + 1
            order.append(c)
    for k in reversed(order):
        below[k] = sum(below[c] + 1 for c in spans[k]["children"])
    rows = []
    for k, s in spans.items():
        own = None
        if k in depth and s["valid"]:
            own, reached = s["end"] - s["start"], s["start"]
            for a, b in sorted((spans[c]["start"], spans[c]["end"]) for c in s["children"] if spans[c]["valid"]):
                a, b = max(a, reached), min(b, s["end"])
                if b > a:
                    own, reached = own - (b - a), b
        rows.append((*k, s["parent_id"], s["service"], depth.get(k), below.get(k), own))
    return rows


def plain_paths(spans):
    rows = []
    for top, s in spans.items():
        if s["parent"] or not s["valid"]:
            continue
        walked = [top]
        for k in walked:
            s = spans[k]
            t, own = s["end"], 0.0
            inside = [c for c in s["children"] if spans[c]["valid"] and spans[c]["end"] > spans[c]["start"] >= s["start"] and spans[c]["end"] <= s["end"]]
            inside.sort(key=lambda c: (-spans[c]["end"], spans[c]["start"], c[1]))
            for c in inside:
                if spans[c]["end"] <= t:
                    own, t = own + t - spans[c]["end"], spans[c]["start"]
                    walked.append(c)
            own += t - s["start"]
            if own > 0:
                rows.append((*k, top[1], s["service"], own))
    return rows


def plain_services(spans):
    found = {}
    for (root, span), s in spans.items():
        if s["parent"] and s["parent"] != (root, span):
            n, traces, times = found.setdefault((spans[s["parent"]]["service"], s["service"]), ([], set(), []))
            n.append(1)
            traces.add(root)
            times += [s["end"] - s["start"]] if s["valid"] else []
    return [(*k, len(n), len(traces), sum(times) / len(times) if times else None) for k, (n, traces, times) in found.items()]


JOBS = [(calls.trace_span_tree, plain_tree), (calls.trace_critical_path, plain_paths), (calls.service_dependencies, plain_services)]


def assert_rows(got, want):
    got, want = (sorted(map(tuple, x), key=lambda r: repr(r[:-1])) for x in (got, want))
    assert [r[:-1] for r in got] == [r[:-1] for r in want]
    for g, w in zip(got, want):
        assert g[-1] == w[-1] or abs(g[-1] - w[-1]) < 1e-5, (g, w)


@pytest.mark.parametrize("job, plain", JOBS, ids=[f.__name__ for f, _ in JOBS])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_tables(spark, job, plain, folder):
    d = str(data_root() / folder)
    lines = [r.line for r in spark.read.parquet(f"{d}/call_lines.parquet").collect() if r.line is not None]
    assert_rows(job(spark, d).collect(), plain(plain_spans(lines)))


@pytest.fixture
def made_up(spark, tmp_path):
    """Traces made up for the test: a long chain, cycles, one busy caller, ties and touching calls."""
    def line(root, span, parent=None, start=None, end=None, **more):
        return json.dumps({"root_id": root, "span_id": span, "parent_id": parent, "start": start, "end": end, **more})

    rng = random.Random(8)
    lines = [line("chain", f"s{k}", f"s{k - 1}" if k else None, k / 1000, 9 - k / 1000) for k in range(1200)]
    lines += [line("loop", "a", "a", 0, 1), line("loop", "b", "c", 0, 1), line("loop", "c", "b", 0, 1), line("loop", "d", "c", 0, 1), line("loop", "e", "gone", 0, 1, service="X")]
    lines += [line("busy", "top", None, 0, 1000, service="x")]
    lines += [line("busy", f"c{k}", "top", k, k + rng.choice([0, 0.5, 1, 1, 2.25]), service=rng.choice(["x", "y", None])) for k in range(900)]
    for t in range(40):
        lines.append(line(f"t{t}", "0", None, 0, 20))
        for k in range(1, 30):
            a = rng.randint(0, 19)
            lines.append(line(f"t{t}", str(k), str(rng.randrange(k)), a, a + rng.randint(-1, 6), service=rng.choice("pq")))
    lines += ["", "[]", "{", line("odd", "1", None, "5", 6), line("odd", "1", "z", 2), '{"root_id": "odd", "span_id": null}']
    spark.createDataFrame([(x,) for x in lines], "line string").write.parquet(str(tmp_path / "call_lines.parquet"))
    return str(tmp_path), lines


@pytest.mark.parametrize("job, plain", JOBS, ids=[f.__name__ for f, _ in JOBS])
def test_odd_traces(spark, made_up, job, plain):
    folder, lines = made_up
    assert_rows(job(spark, folder).collect(), plain(plain_spans(lines)))


def test_long_chain_takes_few_rounds(spark, monkeypatch):
    rounds, plain = [], trees.written
    monkeypatch.setattr(trees, "written", lambda *x: rounds.append(1) or plain(*x))
    nodes = spark.range(10_000).select(F.col("id").alias("node"), F.when(F.col("id") > 0, F.col("id") - 1).alias("parent"))
    got = trees.tree_positions(nodes, "node", "parent")
    assert got.filter("depth = node AND n_descendants = 9999 - node AND root = 0").count() == 10_000
    assert len(rounds) <= 16


def test_no_lines(spark, tmp_path):
    spark.createDataFrame([], "line string").write.parquet(str(tmp_path / "call_lines.parquet"))
    for job, _ in JOBS:
        assert job(spark, str(tmp_path)).count() == 0
