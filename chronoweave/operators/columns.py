"""Column shaping: lift struct fields, pick and rename columns, derive interval ends."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chronoweave.functions.intervals import interval_duration, interval_end


def flatten_struct(df: DataFrame, col: str) -> DataFrame:
    """Replace a struct column by its fields as top-level columns, in place."""
    out = []
    for c in df.columns:
        out.append(F.col(f"`{c}`.*") if c == col else F.col(f"`{c}`"))
    return df.select(*out)


def project_columns(df: DataFrame, *cols: str, **aliases: str) -> DataFrame:
    """Keep ``cols`` in the given order, then each ``new_name=old_name`` of ``aliases``."""
    return df.select(*[F.col(f"`{c}`") for c in cols], *[F.col(f"`{old}`").alias(new) for new, old in aliases.items()])


def interval_arithmetic(
    df: DataFrame, start: str, end: str | None = None, duration: str | None = None,
    end_name: str = "end", duration_name: str = "duration",
) -> DataFrame:
    """Add the missing one of an interval's end and duration.

    Give ``duration`` to derive the end (``start + duration``), or ``end`` to
    derive the duration (``end - start``, negative when reversed).
    """
    if (end is None) == (duration is None):
        raise ValueError("give exactly one of end and duration")
    if duration is not None:
        return df.withColumn(end_name, interval_end(start, duration))
    return df.withColumn(duration_name, interval_duration(start, end))
