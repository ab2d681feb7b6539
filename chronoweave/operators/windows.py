"""Event-time windows: sliding and tumbling counts, watermarks, top-k."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def event_time_watermark(df: DataFrame, time: str, delay: str = "1 minute") -> DataFrame:
    """Watermark at the latest event time minus ``delay`` (streams only)."""
    return df.withWatermark(time, delay)


def sliding_window_count(
    df: DataFrame, time: str, keys: Sequence[str], size: str = "1 minute", slide: str | None = "10 seconds",
    name: str = "count",
) -> DataFrame:
    """Rows per epoch-aligned half-open window and key.

    Each timed row falls in ``size / slide`` windows; rows without a time fall
    in none; empty windows give no row.  NULL keys are groups of their own.
    Works on batch and streaming input (with a watermark for append mode).
    The aggregate is partial, so map tasks combine before the shuffle.
    """
    w = F.window(time, size, slide) if slide else F.window(time, size)
    return (
        df.filter(F.col(time).isNotNull())
        .groupBy(w.alias("window"), *keys)
        .agg(F.count(F.lit(1)).alias(name))
        .select(F.col("window.start").alias("window_start"), F.col("window.end").alias("window_end"),
                *keys, name)
    )


def tumbling_window_count(df: DataFrame, time: str, keys: Sequence[str], size: str = "1 minute") -> DataFrame:
    """Rows per non-overlapping epoch-aligned window and key."""
    return sliding_window_count(df, time, keys, size, None)


def finalized_window_count(
    stream: DataFrame, time: str, keys: Sequence[str], size: str = "1 minute", slide: str | None = "10 seconds",
    delay: str | None = "1 minute", ids: Sequence[str] = (),
) -> DataFrame:
    """Sliding window counts that a stream emits once each, when final.

    Written in append mode, a window's row is emitted when the watermark
    (latest event time minus ``delay``) passes the window's end, and its state
    is freed then.  A record behind the watermark still counts in those of its
    windows that are open.  Rows that agree in ``ids`` are copies of one record
    and count once; each record is remembered once, until its last window closes.
    Pass ``delay=None`` when the stream already carries a watermark on ``time``.
    """
    timed = stream if delay is None else event_time_watermark(stream, time, delay)
    rows = timed.filter(F.col(time).isNotNull())
    w = F.window(time, size, slide) if slide else F.window(time, size)
    if ids:
        # Copies are told by the last window, so a stream must see no other event time
        # on these rows: the time itself waits in a struct until they are dropped.
        rows = rows.select(*ids, *keys, F.struct(F.col(time).alias("time")).alias("_at"), w.alias("_last"))
        if slide:
            rows = rows.filter(F.col("_last.start") + F.expr(f"INTERVAL {slide}") > F.col("_at.time"))
        rows = rows.dropDuplicates([*ids, "_last"]).select(*keys, F.col("_at.time").alias(time))
    return rows.groupBy(w.alias("window"), *keys).agg(F.count(F.lit(1)).alias("count")).select(
        F.col("window.start").alias("window_start"), F.col("window.end").alias("window_end"), *keys, "count"
    )


def closed_windows(time: str, watermark: str, size: int = 60, slide: int = 10) -> Column:
    """How many of a row's sliding windows (lengths in seconds, ``size`` a multiple of ``slide``) end by ``watermark``.

    These are the windows in which a stream with that watermark no longer counts the row.
    A row without a time has none.
    """
    step = slide * 1_000_000
    at = F.unix_micros(time)
    since = F.unix_micros(F.lit(watermark).cast("timestamp")) - (at - F.pmod(at, F.lit(step)))
    return F.when(at.isNotNull(), F.greatest(F.lit(0), F.least(F.lit(size // slide), F.floor(since / step)))).otherwise(0)


def top_k_per_group(
    df: DataFrame, group: Sequence[str], order: Sequence, k: int, rank: str = "rank"
) -> DataFrame:
    """The first ``k`` rows of every group by ``order`` (a top-k report)."""
    w = Window.partitionBy(*group).orderBy(*order)
    return df.withColumn(rank, F.row_number().over(w)).filter(F.col(rank) <= k)
