"""Interval operators: covered length, merging, labelling and sweeps.

All of them share one skew-safe plan.  A plain window over
``partitionBy(key).orderBy(start)`` would put a whole key (a long trace, a
busy owner, or the whole table when there is no key) into one task.  Instead:

1. identical intervals are collapsed first with a counting aggregate, which
   combines map-side, so repeated copies cost nothing downstream;
2. the distinct intervals are range-partitioned on ``(key, start)``; Spark
   samples the data to choose balanced bounds, so a hot key is spread over
   many buckets, each a contiguous run of its intervals;
3. each bucket runs the sweep locally with window functions, and a small
   per-bucket summary (its highest end, its number of new ranges) is carried
   across the buckets of a key by a window over the summary table, which has
   one row per bucket and key, never one per interval;
4. the carry is joined back (Spark broadcasts it when AQE finds it small) and
   the local results are corrected with it.

Endpoints are closed: ``[1, 3]`` and ``[3, 5]`` merge into ``[1, 5]``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from chronoweave.functions.intervals import interval_overlaps, interval_valid
from chronoweave.operators.joins import null_safe_join
from chronoweave.session import checkpoint_root

_B = "_bucket"
_N = "_copies"


def _keys(keys: Sequence[str] | str | None) -> list[str]:
    if keys is None:
        return []
    return [keys] if isinstance(keys, str) else list(keys)


def _num_buckets(df: DataFrame, num_buckets: int | None) -> int:
    if num_buckets:
        return int(num_buckets)
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def _join_on(left: DataFrame, right: DataFrame, cols: Sequence[str], how: str = "inner") -> DataFrame:
    return null_safe_join(left, right, cols, how)


def split_valid(df: DataFrame, start: str, end: str) -> tuple[DataFrame, DataFrame]:
    """Rows whose interval can be measured, and the rest (NULL end, reversed)."""
    ok = interval_valid(start, end)
    return df.filter(ok), df.filter(~ok | ok.isNull())


def check_valid(df: DataFrame, start: str, end: str, invalid: str = "error") -> DataFrame:
    """Apply an invalid-interval policy: ``"error"`` fails, ``"drop"`` filters."""
    ok = interval_valid(start, end)
    if invalid == "drop":
        return df.filter(ok)
    if invalid == "error":
        return df.filter(
            F.when(ok, F.lit(True)).otherwise(
                F.raise_error(F.lit("invalid interval: NULL endpoint or end < start"))
            )
        )
    raise ValueError(f"unknown invalid policy {invalid!r}")


def distinct_intervals(
    df: DataFrame, keys, start: str, end: str, weight: str | None = None
) -> DataFrame:
    """Collapse identical intervals into one row with their number of copies."""
    keys = _keys(keys)
    n = F.sum(weight) if weight else F.count(F.lit(1))
    return (
        df.select(*keys, F.col(start).alias("start"), F.col(end).alias("end"),
                  *([F.col(weight)] if weight else []))
        .groupBy(*keys, "start", "end")
        .agg(n.alias(_N))
    )


def _bucketed(df: DataFrame, keys: list[str], order: Sequence[str], num_buckets: int | None) -> DataFrame:
    n = _num_buckets(df, num_buckets)
    bucketed = df.repartitionByRange(n, *keys, *order).withColumn(_B, F.spark_partition_id())
    # The bucket of a row must be the same in every branch that reads it; a
    # reliable checkpoint fixes it (and cuts the lineage) once.
    checkpoint_root(df.sparkSession)
    return bucketed.checkpoint(eager=True)


def _carry(
    rows: DataFrame, keys: list[str], aggs: dict[str, Column], combine: dict[str, str]
) -> DataFrame:
    """Per bucket, aggregate ``aggs``; then carry them over earlier buckets.

    ``combine`` names, per aggregate, how earlier buckets combine ("max" or
    "sum").  Returns one row per (key, bucket) with ``<name>_before``.
    """
    summary = rows.groupBy(*keys, _B).agg(*[a.alias(k) for k, a in aggs.items()])
    w = Window.partitionBy(*keys).orderBy(_B).rowsBetween(Window.unboundedPreceding, -1)
    fns = {"max": F.max, "sum": F.sum}
    return summary.select(
        *keys, _B, *[fns[combine[k]](k).over(w).alias(f"{k}_before") for k in aggs]
    )


def _with_prev_end(intervals: DataFrame, keys: list[str], num_buckets: int | None) -> DataFrame:
    """Add ``_prev_end``: the highest end of all earlier intervals of the key."""
    b = _bucketed(intervals, keys, ["start", "end"], num_buckets)
    local = Window.partitionBy(*keys, _B).orderBy("start", "end").rowsBetween(
        Window.unboundedPreceding, -1
    )
    b = b.withColumn("_local_prev", F.max("end").over(local))
    carry = _carry(b, keys, {"_hi": F.max("end")}, {"_hi": "max"})
    out = _join_on(b, carry, keys + [_B])
    return out.withColumn("_prev_end", F.greatest("_local_prev", "_hi_before")).drop(
        "_local_prev", "_hi_before"
    )


def with_previous_end(intervals: DataFrame, keys, num_buckets: int | None = None) -> DataFrame:
    """Distinct ``keys, start, end`` rows with ``previous_end``, the highest end of all earlier ones of the key."""
    return _with_prev_end(intervals, _keys(keys), num_buckets).withColumnRenamed("_prev_end", "previous_end").drop(_B)


def covered_length(
    df: DataFrame,
    keys,
    start: str,
    end: str,
    floor: float | None = None,
    num_buckets: int | None = None,
) -> DataFrame:
    """Length of the union of each key's closed intervals.

    Input rows must be valid (see :func:`split_valid`).  Overlaps count once
    and gaps not at all.  With ``floor``, time below it is not measured but
    every key keeps a row (0 when all of it lies below).  Returns
    ``keys + [covered_length]``.
    """
    keys = _keys(keys)
    src = df
    if floor is not None:
        lo = F.lit(float(floor))
        src = df.withColumn(start, F.greatest(F.col(start), lo)).withColumn(
            end, F.greatest(F.col(end), lo)
        )
    d = distinct_intervals(src, keys, start, end)
    swept = _with_prev_end(d, keys, num_buckets)
    piece = F.when(F.col("_prev_end").isNull(), F.col("end") - F.col("start")).otherwise(
        F.greatest(F.lit(0.0), F.col("end") - F.greatest(F.col("start"), F.col("_prev_end")))
    )
    return swept.groupBy(*keys).agg(F.sum(piece).cast("double").alias("covered_length"))


def label_ranges(
    df: DataFrame, keys, start: str, end: str, num_buckets: int | None = None,
    weight: str | None = None,
) -> DataFrame:
    """Distinct intervals labelled with the ordinal of their merged range.

    Returns ``keys, start, end, _copies, range_ord``; ``range_ord`` counts a
    key's merged ranges from 1 in start order, so consecutive ranges have
    consecutive ordinals.
    """
    keys = _keys(keys)
    d = distinct_intervals(df, keys, start, end, weight)
    swept = _with_prev_end(d, keys, num_buckets)
    opens = (F.col("_prev_end").isNull() | (F.col("start") > F.col("_prev_end"))).cast("long")
    swept = swept.withColumn("_opens", opens)
    local = Window.partitionBy(*keys, _B).orderBy("start", "end").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    swept = swept.withColumn("_local_ord", F.sum("_opens").over(local))
    carry = _carry(swept, keys, {"_nopen": F.sum("_opens")}, {"_nopen": "sum"})
    out = _join_on(swept, carry, keys + [_B])
    return out.select(
        *keys, "start", "end", _N,
        (F.coalesce(F.col("_nopen_before"), F.lit(0)) + F.col("_local_ord")).alias("range_ord"),
    )


def merge_intervals(
    df: DataFrame, keys, start: str, end: str, num_buckets: int | None = None,
    weight: str | None = None,
) -> DataFrame:
    """Reduce each key's closed intervals to maximal disjoint ranges.

    Intervals that overlap or touch, directly or through a chain, form one
    range from the least start to the greatest end.  Returns
    ``keys, range_ord, start, end, n_ranges`` where ``n_ranges`` counts the
    input rows merged (copies included).  With no keys the whole table is
    merged, still without sending all rows to one task.
    """
    keys = _keys(keys)
    labelled = label_ranges(df, keys, start, end, num_buckets, weight)
    return labelled.groupBy(*keys, "range_ord").agg(
        F.min("start").alias("start"),
        F.max("end").alias("end"),
        F.sum(_N).cast("long").alias("n_ranges"),
    )


def covered_duration(
    df: DataFrame, keys, start: str, end: str, floor: float | None = None, invalid: str = "error",
    num_buckets: int | None = None,
) -> DataFrame:
    """Covered length per key, applying an invalid-interval policy first.

    ``invalid="error"`` fails the job on a NULL endpoint or a reversed
    interval; ``invalid="drop"`` leaves such rows out.  Returns
    ``keys, covered_length``.
    """
    return covered_length(check_valid(df, start, end, invalid), keys, start, end, floor, num_buckets)


def merge_intervals_by_key(
    df: DataFrame, keys, start: str, end: str, invalid: str = "error", num_buckets: int | None = None,
) -> DataFrame:
    """Maximal disjoint ranges per key, applying an invalid-interval policy first."""
    return merge_intervals(check_valid(df, start, end, invalid), keys, start, end, num_buckets)


def merge_intervals_global(df: DataFrame, start: str, end: str, num_buckets: int | None = None) -> DataFrame:
    """Merge all intervals of the table, whatever their key."""
    return merge_intervals(df, [], start, end, num_buckets)


def merge_intervals_incremental(
    merged: DataFrame, new: DataFrame, keys, start: str, end: str,
    weight: str = "n_ranges", num_buckets: int | None = None,
) -> DataFrame:
    """Add new intervals to an already merged table of disjoint ranges.

    Only keys that the new rows touch are re-merged: their stored ranges and
    the new intervals are unioned and merged again; every other key's ranges
    pass through untouched.  ``merged`` carries ``keys, start, end, weight``;
    new rows count one each.  Returns ``keys, start, end, weight``.
    """
    keys = _keys(keys)
    stored = merged.select(*keys, start, end, F.col(weight).cast("long").alias(_N))
    fresh = new.select(*keys, start, end, F.lit(1).cast("long").alias(_N))
    if keys:
        touched = fresh.select(*keys).distinct()
        affected = _join_on(stored, touched, keys, "left_semi")
        untouched = _join_on(stored, touched, keys, "left_anti")
    else:
        affected, untouched = stored, stored.limit(0)
    remerged = merge_intervals(
        affected.unionByName(fresh), keys, start, end, num_buckets, weight=_N
    ).select(*keys, "start", "end", F.col("n_ranges").alias(_N))
    return remerged.unionByName(untouched).withColumnRenamed(_N, weight)


def range_gaps(merged: DataFrame, keys) -> DataFrame:
    """Idle gaps between consecutive merged ranges of each key.

    Uses the consecutive ``range_ord`` of :func:`merge_intervals`, so the gap
    is an equi-join of each range with the next, not a window over the key.
    """
    keys = _keys(keys)
    a = merged.select(*keys, (F.col("range_ord") + 1).alias("_next"), F.col("end").alias("gap_start"))
    b = merged.select(*keys, F.col("range_ord").alias("_next"), F.col("start").alias("gap_end"))
    out = _join_on(a, b, keys + ["_next"])
    return out.select(
        *keys, "gap_start", "gap_end", (F.col("gap_end") - F.col("gap_start")).alias("gap_length")
    )


def depth_profile(
    df: DataFrame, keys, start: str, end: str, num_buckets: int | None = None
) -> DataFrame:
    """Number of closed intervals open at every start or end instant.

    Returns ``keys, t, open_count, after_count``: ``open_count`` counts
    intervals with start <= t <= end, ``after_count`` those with
    start <= t < end.  The running sums are bucketed like the merge, so a
    key's instants are never all in one task.
    """
    keys = _keys(keys)
    pts = df.select(
        *keys,
        F.explode(
            F.array(
                F.struct(F.col(start).alias("t"), F.lit(1).alias("ns"), F.lit(0).alias("ne")),
                F.struct(F.col(end).alias("t"), F.lit(0).alias("ns"), F.lit(1).alias("ne")),
            )
        ).alias("_p"),
    ).select(*keys, "_p.*")
    per_t = pts.groupBy(*keys, "t").agg(F.sum("ns").alias("ns"), F.sum("ne").alias("ne"))
    b = _bucketed(per_t, keys, ["t"], num_buckets)
    local = Window.partitionBy(*keys, _B).orderBy("t").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    b = b.withColumn("_cs", F.sum("ns").over(local)).withColumn("_ce", F.sum("ne").over(local))
    carry = _carry(b, keys, {"_s": F.sum("ns"), "_e": F.sum("ne")}, {"_s": "sum", "_e": "sum"})
    out = _join_on(b, carry, keys + [_B])
    cum_s = F.col("_cs") + F.coalesce(F.col("_s_before"), F.lit(0))
    cum_e = F.col("_ce") + F.coalesce(F.col("_e_before"), F.lit(0))
    return out.select(
        *keys, "t",
        (cum_s - (cum_e - F.col("ne"))).cast("long").alias("open_count"),
        (cum_s - cum_e).cast("long").alias("after_count"),
    )


def pair_bucket_widths(df: DataFrame, start: str, end: str, least: float | None = None) -> list[float]:
    """Time bucket widths for :func:`overlapping_pairs`, each twice the one before.

    The least width is by default the 90th percentile of interval lengths, so
    two intervals that meet in a bucket mostly do overlap; the last one
    covers the longest interval.  Only two numbers reach the driver.
    """
    length = (F.col(end) - F.col(start)).cast("double")
    row = df.select(F.percentile_approx(length, 0.9, 1000).alias("usual"), F.max(length).alias("longest")).first()
    widths = [float(least or row["usual"] or 1.0)]
    while widths[-1] < (row["longest"] or 0.0):
        widths.append(widths[-1] * 2)
    return widths


def overlapping_pairs(
    df: DataFrame, keys, id_col: str, start: str, end: str, bucket_width: float | None = None
) -> DataFrame:
    """Every pair of one key's closed intervals that overlap, touching included.

    An interval join: each interval is listed in the time buckets it covers,
    of the least width that is no shorter than itself, so in two at most,
    however long it is.  Its start probes the bucket that holds it at every
    width; a pair is found once, by the later start.  ``bucket_width`` is the
    least width, see :func:`pair_bucket_widths`.  Returns ``keys, left_id,
    right_id, overlap_length`` with ``left_id < right_id``.
    """
    keys = _keys(keys)
    widths = F.array(*[F.lit(w) for w in pair_bucket_widths(df, start, end, bucket_width)])
    own = F.filter(widths, lambda w: w >= F.col(end) - F.col(start))[0]
    cover = df.select(*keys, F.col(id_col).alias("a_id"), F.col(start).alias("a_s"), F.col(end).alias("a_e"), own.alias("_w"))
    cover = cover.withColumn("_tb", F.explode(F.sequence(F.floor(F.col("a_s") / F.col("_w")), F.floor(F.col("a_e") / F.col("_w")))))
    probe = df.select(
        *keys, F.col(id_col).alias("b_id"), F.col(start).alias("b_s"), F.col(end).alias("b_e"), F.explode(widths).alias("_w")
    ).withColumn("_tb", F.floor(F.col("b_s") / F.col("_w")))
    j = _join_on(cover, probe, keys + ["_w", "_tb"])
    later = (F.col("a_s") < F.col("b_s")) | ((F.col("a_s") == F.col("b_s")) & (F.col("a_id") < F.col("b_id")))
    j = j.filter(later & interval_overlaps("a_s", "a_e", "b_s", "b_e"))
    return j.select(
        *keys,
        F.least("a_id", "b_id").alias("left_id"),
        F.greatest("a_id", "b_id").alias("right_id"),
        (F.least("a_e", "b_e") - F.col("b_s")).alias("overlap_length"),
    )


def label_rows(
    df: DataFrame, keys, start: str, end: str, num_buckets: int | None = None
) -> DataFrame:
    """Each input row with the bounds of the merged range holding it.

    Adds ``group_start`` and ``group_end``.  The merge runs on distinct
    intervals; rows find their range by an equi-join on the interval, so many
    copies of one interval do not gather in one window.
    """
    keys = _keys(keys)
    labelled = label_ranges(df, keys, start, end, num_buckets)
    bounds = labelled.groupBy(*keys, "range_ord").agg(
        F.min("start").alias("group_start"), F.max("end").alias("group_end")
    )
    per_interval = _join_on(labelled.select(*keys, "start", "end", "range_ord"), bounds, keys + ["range_ord"])
    per_interval = per_interval.withColumnRenamed("start", "_s").withColumnRenamed("end", "_e")
    rows = df.withColumn("_s", F.col(start)).withColumn("_e", F.col(end))
    out = _join_on(rows, per_interval, keys + ["_s", "_e"])
    return out.drop("_s", "_e", "range_ord")


def split_by_day(
    ranges: DataFrame, keys, start: str = "start", end: str = "end", day_length: float = 86400.0
) -> DataFrame:
    """Cut disjoint ranges at day boundaries.

    Day ``d`` covers ``[d * day_length, (d + 1) * day_length)``.  Returns
    ``keys, day, covered_length`` for pieces longer than zero.
    """
    keys = _keys(keys)
    L = F.lit(float(day_length))
    days = F.sequence(F.floor(F.col(start) / L), F.floor(F.col(end) / L))
    pieces = ranges.select(*keys, start, end, F.explode(days).alias("day"))
    length = F.least(F.col(end), (F.col("day") + 1) * L) - F.greatest(F.col(start), F.col("day") * L)
    return (
        pieces.select(*keys, F.col("day").cast("int").alias("day"), length.alias("_len"))
        .filter(F.col("_len") > 0)
        .groupBy(*keys, "day")
        .agg(F.sum("_len").alias("covered_length"))
    )
