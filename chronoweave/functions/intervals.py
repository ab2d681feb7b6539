"""Column expressions for closed intervals and their array forms."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from chronoweave.functions.times import utc_date


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def interval_overlaps(a_start, a_end, b_start, b_end) -> Column:
    """Closed intervals overlap; touching ends count as overlapping."""
    return (_c(a_start) <= _c(b_end)) & (_c(b_start) <= _c(a_end))


def interval_hull(a_start, a_end, b_start, b_end) -> Column:
    """Smallest interval holding both, as struct<start, end>."""
    return F.struct(
        F.least(_c(a_start), _c(b_start)).alias("start"),
        F.greatest(_c(a_end), _c(b_end)).alias("end"),
    )


def interval_valid(start, end) -> Column:
    """Both endpoints present and the end not before the start."""
    return _c(start).isNotNull() & _c(end).isNotNull() & (_c(end) >= _c(start))


def interval_end(start, duration) -> Column:
    """End derived from a start and a duration."""
    return _c(start) + _c(duration)


def interval_duration(start, end) -> Column:
    """Length derived from the endpoints (negative when reversed)."""
    return _c(end) - _c(start)


def sort_intervals(pairs: Column | str) -> Column:
    """Sort an array of struct<start, end, ...> by start, then end, ascending."""
    return F.sort_array(_c(pairs))


def interval_summary(pairs: Column | str, floor: float | None = None) -> Column:
    """Covered length and sorted pairs of an array of intervals.

    Returns ``struct<sum: double, pairs: array<struct<start, end>>>`` where
    ``sum`` is the length of the union of the closed intervals (overlaps count
    once) and ``pairs`` is the input sorted by start and end, not merged.  The
    fold runs as a higher-order function inside the JVM.  With ``floor``, time
    below it is not measured.
    """
    sorted_pairs = sort_intervals(pairs)

    def clamp(x: Column) -> Column:
        return x if floor is None else F.greatest(x, F.lit(float(floor)))

    zero = F.struct(F.lit(0.0).alias("total"), F.lit(None).cast("double").alias("high"))

    def step(acc: Column, p: Column) -> Column:
        s, e = clamp(p["start"].cast("double")), clamp(p["end"].cast("double"))
        low = F.when(acc["high"].isNull(), s).otherwise(F.greatest(s, acc["high"]))
        piece = F.greatest(F.lit(0.0), e - low)
        return F.struct(
            (acc["total"] + piece).alias("total"),
            F.greatest(acc["high"], e).alias("high"),
        )

    total = F.aggregate(sorted_pairs, zero, step, lambda acc: acc["total"])
    return F.struct(total.alias("sum"), sorted_pairs.alias("pairs"))


def epoch_seconds(ts: Column | str) -> Column:
    """Fractional epoch seconds of a timestamp (microsecond precision)."""
    return F.unix_micros(_c(ts)) / F.lit(1_000_000.0)


def offset_date(ts: Column | str, days: Column | int) -> Column:
    """UTC date of ``ts`` plus ``days``, as ISO text."""
    days = F.lit(days) if isinstance(days, int) else _c(days)
    return F.date_add(utc_date(ts), days).cast("string")
