"""Topic audits, stack traces and worker load against plain Python over the same rows."""

from __future__ import annotations

import datetime as dt
import json
import re
from bisect import bisect_right
from collections import Counter, defaultdict

import pyarrow.parquet as pq
import pytest

import perf_reference as ref
from chronoweave.operators.asof import as_of
from chronoweave.operators.records import KAFKA_SCHEMA
from chronoweave.plans import perf
from conftest import data_root

KINDS = {str: "string", bool: "boolean", int: "number", float: "number", dict: "object", list: "array", type(None): "null"}


def naive(t):
    return t.replace(tzinfo=None) if t is not None else None


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request):
    return str(data_root() / request.param)


def plain_audit(rows):
    offsets = defaultdict(list)
    for r in rows:
        offsets[r["topic"], r["partition"]].append(r["offset"])
    audit, gaps = [], []
    for key, found in offsets.items():
        known = sorted(set(found))
        own = [(a + 1, b - 1) for a, b in zip(known, known[1:]) if b > a + 1]
        gaps += [(*key, *g) for g in own]
        missing = sum(b - a + 1 for a, b in own)
        audit.append((*key, len(found), len(known), len(found) - len(known), known[0], known[-1], missing, len(own), own[0][0] if own else None))
    return sorted(audit), sorted(gaps)


def plain_fields(rows):
    records = {(r["topic"], r["partition"], r["offset"]): r for r in rows}
    found, objects = defaultdict(list), Counter()
    for r in records.values():
        o = ref.payload_object(r["value"])
        if o is not None:
            day = r["timestamp"].date()
            objects[r["topic"], day] += 1
            for field, value in o.items():
                found[r["topic"], day, field, KINDS[type(value)]].append(r["timestamp"])
    return {k: (len(t), round(len(t) / objects[k[:2]], 9), naive(min(t))) for k, t in found.items()}


def plain_traces(recs):
    found = defaultdict(list)
    for r in recs:
        lines = (r["message"] or "").split("\n")
        at = next((k for k, x in enumerate(lines) if k and x.startswith("\tat ")), None)
        if at:
            name = re.sub(ref.TAG, "", lines[at - 1]).split(":")[0].strip()
            found[r["app_name"], name, lines[at][4:].split("(")[0]].append(r["event_time"])
    return {k: (len(t), min(filter(None, t), default=None), max(filter(None, t), default=None)) for k, t in found.items()}


def test_exception_groups(spark, folder):
    got = {tuple(r)[:3]: (r.n, naive(r.first_seen), naive(r.last_seen)) for r in perf.exception_groups(spark, folder).collect()}
    assert got == plain_traces(ref.records(f"{folder}/perf_messages.parquet").values())


def test_stack_traces_of_odd_messages(spark):
    # Made up for the test.
    messages = [
        None, "", "\tat a.b(C:1)", "x\n\tat a.b(C:1)\n\tat c.d(E:2)", "log\n  <k=v>java.E: why: so <p=>\n\tat a.b.C", "E\r\n\tat m\r\n", "E\n at x(1)\n\tatlas", "E\n\n\tat (z)", "no trace",
    ]
    got = perf.stack_traces(spark.createDataFrame([(k, x) for k, x in enumerate(messages)], "id int, message string")).collect()
    want = {k: next(iter(found))[1:] for k, x in enumerate(messages) if (found := plain_traces([{"message": x, "app_name": None, "event_time": None}]))}
    assert {r.id: (r.exception, r.frame) for r in got} == want and len(want) == 4


def plain_load(recs, ranges):
    origin = perf.RANGES_ORIGIN_MS
    spans = defaultdict(list)
    for r in ranges:
        if r["start"] is not None and r["end"] is not None and r["end"] >= r["start"]:
            spans[r["owner"]].append((round(r["start"] * 1000) + origin, round(r["end"] * 1000) + origin))
    merged = []
    for own in spans.values():
        reached = None
        for a, b in sorted(own):
            if reached is None or a > reached:
                merged.append([a, b])
            merged[-1][1] = reached = max(b, merged[-1][1])
    starts, ends = sorted(a for a, _ in merged), sorted(b + 1 for _, b in merged)
    found = defaultdict(list)
    for r in recs:
        tags = ref.tags(r["message"]) or {}
        if r["event_time"] is not None and "process" in tags:
            t = round((r["event_time"] - ref.EPOCH) / dt.timedelta(milliseconds=1))
            found[tags["process"], bisect_right(starts, t) - bisect_right(ends, t)].append((tags.get("process.result"), ref.duration(tags.get("process.duration"))))
    out = {}
    for k, rows in found.items():
        times = [x for _, x in rows if x is not None]
        out[k] = (len(rows), sum(x in ("Fail", "Timeout") for x, _ in rows), round(sum(times) / len(times), 6) if times else None)
    return out


def load_of(spark, folder):
    return {(r.process, r.busy_workers): (r.n, r.n_failed, r.avg_duration and round(r.avg_duration, 6)) for r in perf.slowness_by_worker_load(spark, folder).collect()}


def test_slowness_by_worker_load(spark, folder):
    recs = ref.records(f"{folder}/perf_messages.parquet").values()
    assert load_of(spark, folder) == plain_load(recs, pq.read_table(f"{folder}/time_ranges.parquet").to_pylist())


def test_split_intervals_change_no_load(spark, tmp_path):
    rows, week = [], dt.datetime(2026, 3, 2)
    for k in range(60):
        body = {"app_name": "a", "message": f"<process=p{k % 2}><process.duration={k}>", "timestamp": (week + dt.timedelta(seconds=k)).isoformat(timespec="milliseconds")}
        rows.append((None, json.dumps(body).encode(), "t", 0, k, week, 0))
    found = []
    for name, ranges in {"whole": [("a", 5.0, 40.0), ("b", 30.0, 50.0)], "split": [("a", 5.0, 20.0), ("a", 20.0, 40.0), ("a", 7.0, 9.0), ("b", 30.0, 50.0), ("b", 30.0, 50.0), ("b", 50.0, 49.0), ("c", None, 3.0)]}.items():
        spark.createDataFrame(rows, KAFKA_SCHEMA).write.parquet(str(tmp_path / name / "perf_messages.parquet"))
        spark.createDataFrame(ranges, "owner string, start double, end double").write.parquet(str(tmp_path / name / "time_ranges.parquet"))
        found.append(load_of(spark, str(tmp_path / name)))
    assert found[0] == found[1]
    assert {k: v[0] for k, v in found[0].items()} == Counter((f"p{k % 2}", (5 <= k <= 40) + (30 <= k <= 50)) for k in range(60))


def test_as_of_takes_the_latest_step_of_the_key(spark):
    steps = spark.createDataFrame([("a", 1, "x"), ("a", 5, "y"), ("b", 3, "z"), (None, 2, "n")], "k string, t int, v string")
    asked = [("a", 0), ("a", 1), ("a", 4), ("a", 5), ("a", 99), ("b", 2), ("b", 3), (None, 2), (None, 1), ("c", 7), ("a", 4)]
    got = as_of(spark.createDataFrame(asked, "k string, t int"), steps, "k", "t", "v", num_buckets=5).collect()
    want = [("a", 0, None), ("a", 1, "x"), ("a", 4, "x"), ("a", 4, "x"), ("a", 5, "y"), ("a", 99, "y"), ("b", 2, None), ("b", 3, "z"), ("c", 7, None), (None, 1, None), (None, 2, "n")]
    assert sorted(map(tuple, got), key=repr) == sorted(want, key=repr)
