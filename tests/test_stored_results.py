"""Jobs that write: tables changed in place, records in publishing order, and rows set aside."""

from __future__ import annotations

import json
import random
from datetime import date, datetime

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from chronoweave.functions.intervals import interval_hull, offset_date
from chronoweave.functions.json import apply_json_schema
from chronoweave.plans import parking, ranges, traces
from chronoweave.sources.kafka import in_time_order
from conftest import data_root, rows_of


def files(path):
    return {str(x.relative_to(path)): x.stat().st_mtime_ns for x in path.rglob("*.parquet")}


def test_only_folders_of_touched_owners_are_written_again(spark, tmp_path):
    schema = "owner string, start double, end double"
    rng = random.Random(2)
    old = [(f"o{k % 40}", float(a), a + 3.0) for k in range(600) for a in [rng.randint(0, 2000)]]
    new = [("o3", 5.0, 900.0), ("o3", 900.0, 901.0), ("new", 1.0, 2.0)]
    path = tmp_path / "merged"
    ranges.store_merged_ranges(spark.createDataFrame(old, schema), str(path))
    before = files(path)
    ranges.add_to_merged_ranges(spark.createDataFrame(new, schema), str(path))
    after = files(path)
    touched = {f"bucket={r[0]}" for r in spark.createDataFrame([("o3",), ("new",)], "owner string").select(ranges.owner_bucket()).collect()}
    for name in before.keys() | after.keys():
        assert (name.split("/")[0] in touched) == (before.get(name) != after.get(name)), name
    ranges.store_merged_ranges(spark.createDataFrame(old + new, schema), str(tmp_path / "whole"))
    assert rows_of(spark.read.parquet(str(path)).drop("bucket")) == rows_of(spark.read.parquet(str(tmp_path / "whole")).drop("bucket"))


def test_each_kafka_partition_is_written_by_time(spark):
    rows = spark.range(3000).select((F.rand(4) * 100).cast("int").alias("at"), "id")
    parts = in_time_order(rows, "at", 5, "id").rdd.glom().collect()
    assert [{r.partition for r in part} for part in parts] == [{k} for k in range(5)]
    assert all(part == sorted(part, key=lambda r: (r.at, r.id)) for part in parts) and min(map(len, parts)) > 400


@pytest.fixture
def sent(monkeypatch):
    """What jobs hand to the Kafka sink."""
    calls = []
    for module in (parking, traces):
        monkeypatch.setattr(module, "kafka_sink", lambda df, servers, topic, client_id: calls.append((df, servers, topic, client_id)))
    return calls


def test_out_events_are_published_by_time(spark, sent):
    folder = str(data_root() / "odd")
    parking.publish_outs(spark, folder, "host:1", "outs", 3)
    (df, *where), = sent
    assert where == ["host:1", "outs", "chronoweave-parking"] and df.columns == ["key", "value", "partition"]
    parts = [[json.loads(bytes(r.value))["out_time"] for r in part] for part in df.rdd.glom().collect()]
    assert len(parts) == 3 and all(part == sorted(part) and part for part in parts)
    assert sum(map(len, parts)) == parking.parking_outs_publish(spark, folder).count()


def test_busy_times_are_published(spark, sent):
    folder = str(data_root() / "odd")
    traces.publish_busy_times(spark, folder, "host:1", "busy")
    (df, *_), = sent
    got = {bytes(r.key).decode(): json.loads(bytes(r.value)) for r in df.collect()}
    want = {r.root_id: {"root_id": r.root_id, "busy_time": r.busy_time} for r in traces.trace_busy_time(spark, folder).collect()}
    assert got.keys() == want.keys() and all(abs(got[k]["busy_time"] - want[k]["busy_time"]) < 1e-6 for k in want)


def test_busy_time_job_sets_unusable_rows_aside(spark, tmp_path, capsys):
    folder = str(data_root() / "odd")
    paths = traces.busy_time_job(spark, folder, str(tmp_path))
    assert rows_of(spark.read.parquet(paths["invalid_spans"]).drop("n_lines")) == rows_of(traces.span_quarantine(spark, folder))
    unreadable = []
    for r in spark.read.parquet(f"{folder}/span_lines.parquet").collect():
        try:
            o = json.loads(r.line)
        except ValueError:
            o = None
        if not isinstance(o, dict) or not all(isinstance(o.get(x), str) for x in ("root_id", "span_id")):
            unreadable.append(r.line_no)
    assert unreadable and sorted(r.line_no for r in spark.read.parquet(paths["unreadable_lines"]).collect()) == sorted(unreadable)
    assert "busy_time" in capsys.readouterr().out


def test_global_merge_job_sets_invalid_ranges_aside(spark, tmp_path):
    folder = str(data_root() / "odd")
    paths = ranges.merged_table_job(spark, folder, str(tmp_path))
    rows = spark.read.parquet(f"{folder}/time_ranges.parquet").collect()
    bad = [r.range_id for r in rows if r.start is None or r.end is None or r.end < r.start]
    assert bad and sorted(r.range_id for r in spark.read.parquet(paths["invalid"]).collect()) == sorted(bad)
    assert spark.read.parquet(paths["merged"]).agg(F.sum("n_ranges")).first()[0] == len(rows) - len(bad)


def test_numbers_read_as_text_keep_their_digits(spark):
    # Made up for the test.
    cases = {
        '{"a": 10.50}': "10.50", '{"a":1e3}': "1e3", '{"a": %s}' % ("1234" * 11): "1234" * 11, '{"a": -0}': "-0", '{"a": "10.50"}': "10.50",
        '{"b": {"a": 3.10}, "c": "\\"a\\": 4.10", "d": [5.10], "a": 2.10}': "2.10", '{"a": 1.0, "a": 2.00}': "2.00", '{"a": null}': None, '{"a"': None,
    }
    df = spark.createDataFrame([(x,) for x in cases], "line string")
    schema = T.StructType([T.StructField("a", T.StringType())])
    assert [r.a for r in df.select(*apply_json_schema("line", schema, strict=False)).collect()] == [*cases.values()]


def test_hull_and_offset_date(spark):
    row = spark.createDataFrame([(1.0, 2.0, 0.5, 1.5, datetime(2024, 2, 28, 23, 30))], "a double, b double, c double, d double, t timestamp")
    spark.conf.set("spark.sql.session.timeZone", "Asia/Tokyo")
    shifted = spark.sql("SELECT timestamp_micros(1709163000000000) AS t").select(offset_date("t", 1)).first()[0]
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert tuple(row.select(interval_hull("a", "b", "c", "d")).first()[0]) == (0.5, 2.0)
    assert shifted == date(2024, 2, 29).isoformat()
