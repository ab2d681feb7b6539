"""Trace jobs that gather spans into lists, publish results or infer schemas."""

from __future__ import annotations

import json
import math

import pyarrow.parquet as pq
import pytest

from chronoweave.plans import traces
from conftest import data_root


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request):
    return str(data_root() / request.param)


@pytest.fixture(scope="module")
def busy(spark, folder):
    return {r.root_id: r.busy_time for r in traces.trace_busy_time(spark, folder).collect()}


def _valid_spans(spark, folder):
    out = {}
    for r in traces.valid_spans(spark, folder).collect():
        out.setdefault(r.root_id, []).append((r.start, r.end, r.span_id))
    return out


def test_busy_time_with_pairs_agrees_with_the_sweep(spark, folder, busy):
    spans = _valid_spans(spark, folder)
    rows = traces.trace_busy_time_with_pairs(spark, folder).collect()
    assert {r.root_id for r in rows} == set(busy)
    for r in rows:
        assert math.isclose(r.busy_time, busy[r.root_id], rel_tol=1e-9, abs_tol=1e-6)
        pairs = [(p.start, p.end) for p in r.pairs]
        assert pairs == sorted((s, e) for s, e, _ in spans[r.root_id])


def test_preview_rows_are_some_full_rows(spark, folder):
    full = {r.root_id: r.busy_time for r in traces.trace_busy_time_with_pairs(spark, folder).collect()}
    rows = traces.preview_rows(spark, folder).collect()
    assert len(rows) == min(20, len(full))
    assert all(full[r.root_id] == r.busy_time for r in rows)


def test_span_lists_are_sorted_and_complete(spark, folder):
    spans = _valid_spans(spark, folder)
    for r in traces.trace_span_lists(spark, folder).collect():
        got = [(s.start, s.end, s.span_id) for s in r.spans]
        assert got == sorted(spans[r.root_id])
        assert r.n_spans == len(got)


def test_busy_time_quantiles(spark, folder, busy):
    r = traces.busy_time_quantiles(spark, folder).first()
    vals = sorted(busy.values())
    assert r.n_traces == len(vals)
    if vals:
        assert r.max_busy == pytest.approx(vals[-1])
        assert r.p50 <= r.p90 <= r.p99 <= r.max_busy
        assert vals[0] <= r.p50


def test_published_results_decode_to_busy_time(spark, folder, busy):
    rows = traces.trace_results_publish(spark, folder).collect()
    assert len(rows) == len(busy)
    for r in rows:
        assert bytes(r.key).decode("utf-8") == r.root_id
        payload = json.loads(bytes(r.value).decode("utf-8"))
        assert payload["root_id"] == r.root_id
        assert payload["busy_time"] == pytest.approx(busy[r.root_id])


def test_inferred_columns_cover_every_key(spark, folder):
    keys = set()
    objects = 0
    for line in pq.read_table(f"{folder}/span_lines.parquet", columns=["line"]).column("line").to_pylist():
        try:
            v = json.loads(line) if line is not None else None
        except ValueError:
            continue
        if isinstance(v, dict):
            keys |= set(v)
            objects += 1
    df = traces.span_lines_inferred(spark, folder)
    assert set(df.columns) == keys | {"line_no"}
    assert df.count() == pq.read_metadata(f"{folder}/span_lines.parquet").num_rows
    assert objects > 0


def test_span_length_outliers_are_the_long_tail_of_each_service(spark, folder):
    spans = traces.service_spans(spark, folder).filter("start IS NOT NULL AND end IS NOT NULL AND end >= start")
    lengths = {}
    for r in spans.collect():
        lengths.setdefault(r.service, []).append(r.end - r.start)
    out = traces.span_length_outliers(spark, folder).collect()
    for r in out:
        vals = sorted(lengths[r.service])
        assert r.length == pytest.approx(r.end - r.start)
        assert r.length > r.threshold
        assert r.threshold in vals
        # An approximate 99th percentile leaves at most about 1% (plus rank error) above it.
        assert sum(1 for v in vals if v > r.threshold) <= 0.02 * len(vals) + 1
    per_service = {}
    for r in out:
        per_service.setdefault(r.service, set()).add((r.root_id, r.span_id))
    for service, keys in per_service.items():
        threshold = next(r.threshold for r in out if r.service == service)
        assert len(keys) == sum(1 for v in lengths[service] if v > threshold)
