"""Perf log jobs agree with a plain-Python statement of their rules."""

from __future__ import annotations

from collections import Counter, defaultdict

import pytest

import perf_reference as ref
from chronoweave.plans import perf
from conftest import data_root


def _ts(v):
    return v.replace(tzinfo=None) if v is not None else None


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def case(request):
    d = str(data_root() / request.param)
    return d, ref.records(f"{d}/perf_messages.parquet")


def test_payload_parse(spark, case):
    d, recs = case
    got = {(r.topic, r.partition, r.offset): (r.ip, r.app_name, r.message, _ts(r.timestamp))
           for r in perf.perf_payload_parse(spark, d).collect()}
    want = {k: (r["ip"], r["app_name"], r["message"], r["event_time"]) for k, r in recs.items()}
    assert got == want


def test_decode_values(spark, case):
    d, recs = case
    got = {(r.topic, r.partition, r.offset): r.value_text for r in perf.decode_kafka_values(spark, d).collect()}
    want = {k: (r["value"].decode("utf-8", "replace") if r["value"] is not None else None) for k, r in recs.items()}
    assert got == want


def test_sliding_and_tumbling_counts(spark, case):
    d, recs = case
    got = Counter({(_ts(r.window_start), r.ip, r.app_name): r["count"]
                   for r in perf.sliding_window_count(spark, d).collect()})
    assert got == ref.sliding_counts(recs)
    got_t = Counter({(_ts(r.window_start), r.ip, r.app_name): r["count"]
                     for r in perf.tumbling_window_count(spark, d).collect()})
    assert got_t == ref.sliding_counts(recs, 60, 60)
    timed = sum(1 for r in recs.values() if r["event_time"] is not None)
    assert sum(got.values()) == 6 * timed


def test_message_tags(spark, case):
    d, recs = case
    got = {(r.topic, r.partition, r.offset): (dict(r.tags) if r.tags is not None else None, r.n_tags)
           for r in perf.extract_message_tags(spark, d).collect()}
    want = {}
    for k, r in recs.items():
        t = ref.tags(r["message"])
        want[k] = (t, len(t) if t is not None else None)
    assert got == want


def test_tag_columns_and_stats(spark, case):
    d, recs = case
    rows = perf.perf_tag_columns(spark, d).collect()
    by_id = {(r.topic, r.partition, r.offset): r for r in rows}
    stats = defaultdict(lambda: [0, 0, []])
    for k, r in recs.items():
        t = ref.tags(r["message"]) or {}
        g = by_id[k]
        assert g.process == t.get("process")
        assert g.process_duration == ref.duration(t.get("process.duration"))
        fs = t.get("force.sell")
        assert g.force_sell == {"true": True, "false": False}.get(fs)
        assert g.echo_token == t.get("echo.token")
        if t.get("process") is not None:
            s = stats[(r["app_name"], t["process"])]
            s[0] += 1
            s[1] += t.get("process.result") == "Success"
            if g.process_duration is not None:
                s[2].append(g.process_duration)
    got = {(r.app_name, r.process): r for r in perf.process_duration_stats(spark, d).collect()}
    assert set(got) == set(stats)
    for key, (n, ok, ds) in stats.items():
        g = got[key]
        assert (g.n, g.n_success, g.n_timed) == (n, ok, len(ds))
        assert g.min_duration == (min(ds) if ds else None)
        assert g.max_duration == (max(ds) if ds else None)
        if ds:
            assert abs(g.avg_duration - sum(ds) / len(ds)) < 1e-9


def test_duration_quantiles_within_rank(spark, case):
    d, recs = case
    rows = perf.perf_tag_columns(spark, d).collect()
    groups = defaultdict(list)
    for r in rows:
        if r.process is not None and r.process_duration is not None:
            groups[(r.app_name, r.process)].append(r.process_duration)
    for g in perf.process_duration_quantiles(spark, d).collect():
        vals = groups[(g.app_name, g.process)]
        assert g.n == len(vals)
        assert g.p50 <= g.p95 <= g.p99
        for q, v in ((0.5, g.p50), (0.95, g.p95), (0.99, g.p99)):
            assert ref.rank_ok(vals, q, v)


def test_dedup_keeps_first_copy(spark, case):
    d, recs = case
    got = {(r.topic, r.partition, r.offset): r.n_copies for r in perf.perf_messages_dedup(spark, d).collect()}
    want = ref.first_copies(recs)
    assert got == want
    assert sum(got.values()) == len(recs)


def test_top_apps_per_minute(spark, case):
    d, recs = case
    c = Counter()
    for r in recs.values():
        if r["event_time"] is not None and r["app_name"] is not None:
            s = ref.window_starts(r["event_time"], 60, 60)[0]
            c[(s, r["app_name"])] += 1
    per = defaultdict(list)
    for (s, a), n in c.items():
        per[s].append((-n, a))
    want = {}
    for s, items in per.items():
        for i, (negn, a) in enumerate(sorted(items)[:3], start=1):
            want[(s, i)] = (a, -negn)
    got = {(_ts(r.window_start), r["rank"]): (r.app_name, r["count"]) for r in perf.top_apps_per_minute(spark, d).collect()}
    assert got == want


def test_host_clock_skew(spark, case):
    d, recs = case
    lags = defaultdict(list)
    for r in recs.values():
        if r["is_object"] and r["host"] is not None and r["event_time"] is not None:
            lags[r["host"]].append((r["kafka_time"] - r["event_time"]).total_seconds())
    got = perf.host_clock_skew(spark, d).collect()
    assert {g.host for g in got} == set(lags)
    for g in got:
        vals = lags[g.host]
        assert g.n == len(vals)
        assert g.n_ahead == sum(1 for v in vals if v < 0)
        assert abs(g.min_lag - min(vals)) < 1e-6 and abs(g.max_lag - max(vals)) < 1e-6
        assert ref.rank_ok(vals, 0.5, g.p50) and ref.rank_ok(vals, 0.99, g.p99)


def _hour(t):
    return t.replace(minute=0, second=0, microsecond=0)


def test_hourly_counts_and_failure_rates(spark, case):
    d, recs = case
    by_result, levels, fails = Counter(), Counter(), defaultdict(lambda: [0, 0, 0])
    for r in recs.values():
        t = ref.tags(r["message"]) or {}
        if r["event_time"] is not None:
            by_result[(_hour(r["event_time"]), r["app_name"], t.get("process"), t.get("process.result"))] += 1
            if r["is_object"]:
                levels[(_hour(r["event_time"]), r["app_name"], r["level"])] += 1
        if t.get("process.result") is not None:
            f = fails[(t.get("supplier"), t.get("channel"))]
            f[0] += 1
            f[1] += t["process.result"] == "Fail"
            f[2] += t["process.result"] == "Timeout"
    got = {(_ts(r.hour), r.app_name, r.process, r.process_result): r["count"]
           for r in perf.process_result_hourly(spark, d).collect()}
    assert got == dict(by_result)
    got = {(_ts(r.hour), r.app_name, r.level): r["count"] for r in perf.level_counts_hourly(spark, d).collect()}
    assert got == dict(levels)
    got = {(r.supplier, r.channel): (r.n, r.n_fail, r.n_timeout, r.fail_rate)
           for r in perf.supplier_failure_rates(spark, d).collect()}
    assert got == {k: (n, a, b, (a + b) / n) for k, (n, a, b) in fails.items()}


def test_process_sliding_counts(spark, case):
    d, recs = case
    want = Counter()
    for r in recs.values():
        t = ref.tags(r["message"]) or {}
        if r["event_time"] is None or t.get("process") is None:
            continue
        for s in ref.window_starts(r["event_time"], 60, 10):
            want[(s, r["app_name"], t["process"], t.get("process.result"))] += 1
    got = {(_ts(r.window_start), r.app_name, r.process, r.process_result): r["count"]
           for r in perf.process_sliding_counts(spark, d).collect()}
    assert got == dict(want)


def test_distinct_tokens_and_lag_quantiles(spark, case):
    d, recs = case
    tokens, lags = defaultdict(list), defaultdict(list)
    for r in recs.values():
        t = ref.tags(r["message"]) or {}
        if r["event_time"] is not None and t.get("echo.token") is not None:
            tokens[(_hour(r["event_time"]), r["app_name"])].append(t["echo.token"])
        if r["event_time"] is not None and r["app_name"] is not None:
            lags[r["app_name"]].append((r["kafka_time"] - r["event_time"]).total_seconds())
    got = perf.distinct_echo_tokens_approx(spark, d).collect()
    assert {(_ts(g.hour), g.app_name) for g in got} == set(tokens)
    for g in got:
        vals = tokens[(_ts(g.hour), g.app_name)]
        exact = len(set(vals))
        assert g.n == len(vals)
        assert abs(g.distinct_tokens - exact) <= max(2, 0.05 * exact)
    got = perf.ingest_lag_quantiles(spark, d).collect()
    assert {g.app_name for g in got} == set(lags)
    for g in got:
        vals = lags[g.app_name]
        assert g.n == len(vals) and abs(g.max_lag - max(vals)) < 1e-6
        assert ref.rank_ok(vals, 0.5, g.p50) and ref.rank_ok(vals, 0.99, g.p99)


def test_partition_lag_minutes(spark, case):
    d, recs = case
    groups = defaultdict(lambda: [0, []])
    for (topic, part, _), r in recs.items():
        g = groups[(topic, part, r["kafka_time"].replace(second=0, microsecond=0))]
        g[0] += 1
        if r["event_time"] is not None:
            g[1].append((r["kafka_time"] - r["event_time"]).total_seconds())
    got = {(r.topic, r.partition, _ts(r.minute)): r for r in perf.partition_lag_minutes(spark, d).collect()}
    assert set(got) == set(groups)
    for k, (n, lags) in groups.items():
        g = got[k]
        assert (g.n, g.n_timed) == (n, len(lags))
        if lags:
            assert abs(g.min_lag - min(lags)) < 1e-6 and abs(g.max_lag - max(lags)) < 1e-6
            assert abs(g.avg_lag - sum(lags) / len(lags)) < 1e-6
        else:
            assert g.min_lag is None and g.avg_lag is None


def test_error_bursts(spark, case):
    d, recs = case
    counts = defaultdict(lambda: [0, 0])
    for r in recs.values():
        if r["is_object"] and r["app_name"] is not None and r["event_time"] is not None:
            c = counts[(r["app_name"], _hour(r["event_time"]))]
            c[0] += 1
            c[1] += r["level"] == "ERROR"
    errors = defaultdict(list)
    for (app, _), (_, e) in counts.items():
        errors[app].append(e)
    # A low factor so that the small test tables have bursts to find.
    got = perf.error_bursts(spark, d, factor=1.0).collect()
    assert got
    for g in got:
        n, e = counts[(g.app_name, _ts(g.window_start))]
        assert (g.n, g.n_error) == (n, e)
        assert ref.rank_ok(errors[g.app_name], 0.5, g.median_errors)
        assert e > 1.0 * max(g.median_errors, 1)
    medians = {g.app_name: g.median_errors for g in got}
    flagged = {(g.app_name, _ts(g.window_start)) for g in got}
    for (app, hour), (_, e) in counts.items():
        if app in medians and e > 1.0 * max(medians[app], 1):
            assert (app, hour) in flagged
