"""Ordering operators: event-time order with explicit, gap-free positions."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from chronoweave.operators.intervals import _B, _bucketed, _carry, _join_on


def order_by_event_time(df: DataFrame, time: str, *tiebreak: str) -> DataFrame:
    """Rows in event-time order (ties by ``tiebreak``), as a producer sends them."""
    return df.orderBy(time, *tiebreak)


def with_position(df: DataFrame, order: Sequence[str], name: str = "position",
                  num_buckets: int | None = None) -> DataFrame:
    """Number rows from 1 in ``order`` without gaps, without one global task.

    Rows are range-partitioned on ``order``; each bucket numbers its rows
    locally and adds the row count of all earlier buckets, taken from a
    summary with one row per bucket.
    """
    b = _bucketed(df, [], list(order), num_buckets)
    local = Window.partitionBy(_B).orderBy(*order)
    b = b.withColumn("_local_pos", F.row_number().over(local))
    carry = _carry(b, [], {"_rows": F.count(F.lit(1))}, {"_rows": "sum"})
    out = _join_on(b, carry, [_B])
    pos = F.coalesce(F.col("_rows_before"), F.lit(0)) + F.col("_local_pos")
    return out.withColumn(name, pos.cast("long")).drop("_local_pos", "_rows_before", _B)
