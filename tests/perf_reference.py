"""Plain-Python statement of the perf log rules, used to check the Spark jobs.

Reads the Parquet table with pyarrow and applies the rules record by record:
UTF-8 decoding with replacement, JSON objects only, fields as text, payload
time as UTC ISO text or epoch seconds, ``<key=value>`` tags with the last
value of a repeated key winning.
"""

from __future__ import annotations

import datetime as dt
import json
import math
import re
from collections import Counter, defaultdict

import pyarrow.parquet as pq

ISO = re.compile(r"^\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d{1,3})?$")
TAG = re.compile(r"<([^<>=]+)=([^<>]*)>")
EPOCH = dt.datetime(1970, 1, 1)


def _text(v):
    if v is None:
        return None
    if isinstance(v, bool):
        return "true" if v else "false"
    if isinstance(v, (int, float)):
        return json.dumps(v)
    if isinstance(v, str):
        return v
    return json.dumps(v)


def _time(v):
    if isinstance(v, bool):
        return None
    if isinstance(v, (int, float)):
        return EPOCH + dt.timedelta(microseconds=round(v * 1e6))
    if isinstance(v, str) and ISO.match(v):
        return dt.datetime.fromisoformat(v.replace(" ", "T"))
    return None


def payload_object(value: bytes | None):
    if value is None:
        return None
    s = value.decode("utf-8", "replace")
    if not s.lstrip(" \t\r\n").startswith("{"):
        return None
    try:
        o = json.loads(s)
    except ValueError:
        return None
    return o if isinstance(o, dict) else None


def tags(message):
    if message is None:
        return None
    out = {}
    for k, v in TAG.findall(message):
        out[k] = v
    return out


def records(path: str) -> dict:
    """Distinct records: id -> dict of parsed fields and raw columns."""
    out = {}
    for r in pq.read_table(path).to_pylist():
        k = (r["topic"], r["partition"], r["offset"])
        if k in out:
            continue
        o = payload_object(r["value"])
        g = o.get if o is not None else (lambda _k: None)
        out[k] = {
            "value": r["value"], "kafka_time": r["timestamp"].replace(tzinfo=None),
            "is_object": o is not None,
            "ip": _text(g("ip")), "app_name": _text(g("app_name")), "host": _text(g("host")),
            "level": _text(g("level")), "message": _text(g("message")), "event_time": _time(g("timestamp")),
        }
    return out


def window_starts(t: dt.datetime, size_s: int, slide_s: int):
    micros = (t - EPOCH) // dt.timedelta(microseconds=1)
    slide = slide_s * 1_000_000
    last = (micros // slide) * slide
    starts = []
    s = last
    while s > micros - size_s * 1_000_000:
        starts.append(EPOCH + dt.timedelta(microseconds=s))
        s -= slide
    return starts


def sliding_counts(recs: dict, size_s=60, slide_s=10, keys=("ip", "app_name")):
    c = Counter()
    for r in recs.values():
        if r["event_time"] is None:
            continue
        for s in window_starts(r["event_time"], size_s, slide_s):
            c[(s, *[r[k] for k in keys])] += 1
    return c


def duration(v):
    if v is not None and re.fullmatch(r"[+-]?[0-9]+", v):
        return int(v)
    return None


def first_copies(recs: dict):
    groups = defaultdict(list)
    out = {}
    for k, r in recs.items():
        if r["value"] is None:
            out[k] = 1
        else:
            groups[r["value"]].append((r["kafka_time"], k[1], k[2], k))
    for members in groups.values():
        out[min(members)[3]] = len(members)
    return out


def rank_ok(values, q, got, tol=0.01) -> bool:
    """``got`` is a value whose rank is within ``tol * n`` of ``q * n``."""
    vs = sorted(values)
    n = len(vs)
    lo = sum(1 for v in vs if v < got)
    hi = sum(1 for v in vs if v <= got)
    if hi == lo:
        return False
    target = q * n
    return lo - tol * n - 1 <= target <= hi + tol * n + 1 and not math.isnan(got)
