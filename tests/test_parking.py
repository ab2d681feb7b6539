"""Parking jobs: tags, tag-based matching and published records round-trip."""

from __future__ import annotations

import datetime as dt
import json
import re

import pyarrow.parquet as pq
import pytest

import perf_reference as ref
from chronoweave.plans import parking
from conftest import data_root

LOG_TIME = re.compile(r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}(\.\d{1,3})?$")


def _ts(v):
    return v.replace(tzinfo=None) if v is not None else None


def _log_time(v):
    if v is None or not LOG_TIME.match(v):
        return None
    return dt.datetime.fromisoformat(v)


def _date(v):
    if v is None or not re.fullmatch(r"\d{4}-\d{2}-\d{2}", v):
        return None
    try:
        return dt.date.fromisoformat(v)
    except ValueError:
        return None


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request):
    return str(data_root() / request.param)


def test_tagged_lines_tags(spark, folder):
    rows = pq.read_table(f"{folder}/tagged_lines.parquet").to_pylist()
    want = {r["line_no"]: ref.tags(r["line"]) for r in rows}
    got = {r.line_no: dict(r.tags) for r in parking.tagged_lines_tags(spark, folder).collect()}
    assert got == want


def test_tag_examples(spark):
    df = spark.createDataFrame(
        [("<a=1><in.time=2024-01-01 12:00:00.5>",), ("<b=> <c=x=y>",), ("<a=1> <a=2>",), ("plain",),
         ("<open=1",), (None,)], "line string")
    from chronoweave.functions.tags import extract_tags

    got = [r.t for r in df.select(extract_tags("line").alias("t")).collect()]
    assert [dict(x) if x is not None else None for x in got] == [
        {"a": "1", "in.time": "2024-01-01 12:00:00.5"}, {"b": "", "c": "x=y"}, {"a": "2"}, {}, {}, None,
    ]


def test_parking_from_tags(spark, folder):
    rows = pq.read_table(f"{folder}/tagged_lines.parquet").to_pylist()
    firsts = {}
    outs = []
    for r in rows:
        t = ref.tags(r["line"])
        if t.get("process") == "ParkingInTime" and t.get("token") is not None:
            it = _log_time(t.get("in.time"))
            if it is not None:
                cur = firsts.get(t["token"])
                if cur is None or (it, r["line_no"]) < (cur[0], cur[1]):
                    firsts[t["token"]] = (it, r["line_no"], t)
        if t.get("process") == "ParkingOutTime" and t.get("token") is not None:
            ot = _log_time(t.get("out.time"))
            if ot is not None:
                outs.append((r["line_no"], t, ot))
    want = {}
    for line_no, t, ot in outs:
        f = firsts.get(t["token"])
        if f is None:
            continue
        it, _, ti = f
        ci = _date(ti.get("check.in"))
        want[line_no] = (t["token"], ti.get("hotel"), ti.get("supplier"), t.get("channel"), it, ot,
                         round((ot - it) / dt.timedelta(milliseconds=1)),
                         (ci - it.date()).days if ci else None)
    got = {r.line_no: (r.token, r.hotel, r.supplier, r.channel, _ts(r.in_time), _ts(r.out_time),
                       r.parking_time, r.advance_day)
           for r in parking.parking_from_tags(spark, folder).collect()}
    assert got == want


def test_published_outs_round_trip(spark, folder):
    typed = {(r.partition, r.offset): r for r in parking.outs(spark, folder).collect()
             if r.token is not None and r.event_time is not None}
    got = parking.parking_outs_publish(spark, folder).collect()
    assert len(got) == len(typed)
    for r in got:
        assert r.key is None
        body = json.loads(bytes(r.value).decode("utf-8"))
        t = typed[(r.source_partition, r.source_offset)]
        assert set(body) == {"process", "supplier", "channel", "hotel", "out_time", "token", "check_in"}
        assert (body["token"], body["hotel"], body["channel"], body["supplier"]) == (t.token, t.hotel, t.channel, t.supplier)
        us = round(float(body["out_time"]) * 1e6)
        assert us == round(_ts(t.event_time).replace(tzinfo=dt.timezone.utc).timestamp() * 1e6)
        assert body["check_in"] == (t.check_in.isoformat() if t.check_in else None)


def test_quantiles_within_rank(spark, folder):
    times = {}
    for r in parking.parking_times(spark, folder).collect():
        times.setdefault((r.supplier, r.channel), []).append(r.parking_time)
    for g in parking.parking_time_quantiles(spark, folder).collect():
        vals = times[(g.supplier, g.channel)]
        assert g.n == len(vals) and g.p50 <= g.p95
        assert ref.rank_ok(vals, 0.5, g.p50) and ref.rank_ok(vals, 0.95, g.p95)
