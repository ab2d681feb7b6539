"""Column shaping and interval operators against brute-force Python on built rows."""

from __future__ import annotations

import random

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import Row
from pyspark.sql import functions as F

from chronoweave.operators import columns as colops
from chronoweave.operators import intervals as iv
from chronoweave.operators import windows as win


def _merge(pairs):
    out = []
    for s, e in sorted(pairs):
        if out and s <= out[-1][1]:
            out[-1][1] = max(out[-1][1], e)
        else:
            out.append([s, e])
    return [tuple(p) for p in out]


def _random_rows(seed: int, n: int = 400):
    rng = random.Random(seed)
    rows = []
    for _ in range(n):
        key = rng.choice(["a", "a", "a", "b", "c", None])
        s = rng.randint(-20, 200)
        rows.append((key, s, s + rng.choice([0, 0, 1, 3, 10, 40])))
    # Odd rows: exact copies, a zero-length interval and touching neighbours.
    rows += [("a", 5, 9), ("a", 5, 9), ("d", 7, 7), ("e", 1, 3), ("e", 3, 5)]
    return rows


@pytest.mark.parametrize("seed", [1, 2])
def test_covered_duration_matches_brute_force(spark, seed):
    rows = _random_rows(seed)
    df = spark.createDataFrame(rows, "k string, s long, e long")
    got = {r.k: r.covered_length for r in iv.covered_duration(df, "k", "s", "e", num_buckets=5).collect()}
    want = {}
    for k in {r[0] for r in rows}:
        want[k] = sum(e - s for s, e in _merge([(s, e) for kk, s, e in rows if kk == k]))
    assert got == want


@pytest.mark.parametrize("seed", [3, 4])
def test_merge_intervals_by_key_matches_brute_force(spark, seed):
    rows = _random_rows(seed)
    df = spark.createDataFrame(rows, "k string, s long, e long")
    got = sorted((r.k or "", r.start, r.end) for r in iv.merge_intervals_by_key(df, ["k"], "s", "e", num_buckets=7).collect())
    want = sorted(
        (k or "", s, e) for k in {r[0] for r in rows} for s, e in _merge([(s, e) for kk, s, e in rows if kk == k])
    )
    assert got == want


def test_invalid_intervals_fail_or_drop(spark):
    df = spark.createDataFrame([("a", 1, 4), ("a", 6, 2), ("a", None, 3)], "k string, s long, e long")
    assert iv.covered_duration(df, "k", "s", "e", invalid="drop").collect()[0].covered_length == 3
    with pytest.raises(PySparkException):
        iv.covered_duration(df, "k", "s", "e", invalid="error").collect()


def test_flatten_struct_keeps_column_position(spark):
    df = spark.createDataFrame([Row(a=1, data=Row(x="u", y=2.5), z=True)])
    out = colops.flatten_struct(df, "data")
    assert out.columns == ["a", "x", "y", "z"]
    assert tuple(out.first()) == (1, "u", 2.5, True)


def test_project_columns_orders_and_renames(spark):
    df = spark.createDataFrame([(1, 2, 3)], "a int, b int, c int")
    out = colops.project_columns(df, "c", "a", bee="b")
    assert out.columns == ["c", "a", "bee"]
    assert tuple(out.first()) == (3, 1, 2)


def test_interval_arithmetic_derives_the_missing_side(spark):
    df = spark.createDataFrame([(10, 5, 25), (7, None, 3)], "s long, d long, e long")
    ends = [r.end for r in colops.interval_arithmetic(df, "s", duration="d").collect()]
    durs = [r.duration for r in colops.interval_arithmetic(df, "s", end="e").collect()]
    assert ends == [15, None] and durs == [15, -4]
    with pytest.raises(ValueError):
        colops.interval_arithmetic(df, "s", end="e", duration="d")


def test_finalized_window_count_on_a_table_counts_every_window(spark):
    # On a table (not a stream) the watermark has no effect: every window counts.
    df = spark.createDataFrame(
        [("x", "2026-01-01 00:00:05"), ("x", "2026-01-01 00:00:15"), ("y", "2026-01-01 00:01:00")],
        "k string, t string",
    ).withColumn("t", F.to_timestamp("t"))
    out = win.finalized_window_count(df, "t", ["k"], "20 seconds", "10 seconds", delay="1 minute")
    got = sorted((r.k, r.window_start.second, r.window_start.minute, r["count"]) for r in out.collect())
    assert got == [("x", 0, 0, 2), ("x", 10, 0, 1), ("x", 50, 59, 1), ("y", 0, 1, 1), ("y", 50, 0, 1)]


@pytest.mark.parametrize("width", [None, 0.5, 7.0, 1000.0])
def test_overlapping_pairs_match_brute_force_for_any_bucket_width(spark, width):
    rows = [(i, k, s, e) for i, (k, s, e) in enumerate(_random_rows(5, 200))]
    df = spark.createDataFrame(rows, "id long, k string, s long, e long")
    got = sorted((r.left_id, r.right_id, r.overlap_length)
                 for r in iv.overlapping_pairs(df, "k", "id", "s", "e", width).collect())
    want = sorted(
        (a[0], b[0], min(a[3], b[3]) - max(a[2], b[2]))
        for a in rows for b in rows
        if a[0] < b[0] and a[1] == b[1] and a[2] <= b[3] and b[2] <= a[3]
    )
    assert got == want


def test_a_very_long_interval_is_listed_in_few_buckets(spark):
    short = spark.range(1000).selectExpr("'k' as k", "id", "id * 2.0D as s", "id * 2.0D + 1 as e")
    df = short.unionByName(spark.createDataFrame([("k", 5000, 0.5, 1e9)], "k string, id long, s double, e double"))
    assert len(iv.pair_bucket_widths(df, "s", "e")) < 40
    got = iv.overlapping_pairs(df, "k", "id", "s", "e").collect()
    assert sorted(r.left_id for r in got) == list(range(1000)) and {r.right_id for r in got} == {5000}
