"""As-of lookups: the latest value that was known at an instant."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from chronoweave.operators.intervals import _B, _bucketed, _carry, _join_on, _keys


def as_of(
    lookups: DataFrame, steps: DataFrame, keys: Sequence[str] | str | None, time: str, value: str, num_buckets: int | None = None
) -> DataFrame:
    """Add to every lookup the ``value`` of its key's latest step at or before ``time``.

    Steps and lookups are laid in one order of key and time, cut into ranges of
    about equal size.  Each range takes the running maximum of its steps and
    the last step of the ranges before it, so no step is joined with the
    lookups after it and a key with very many rows spreads over many tasks.
    Lookups before the first step get NULL.  Of several steps of a key at one
    instant the greatest value counts.
    """
    keys = _keys(keys)
    rest = F.struct(*[c for c in lookups.columns if c not in keys])
    asked = lookups.select(*keys, F.col(time).alias("_t"), F.lit(1).alias("_kind"), rest.alias("_row"))
    known = steps.select(*keys, F.col(time).alias("_t"), F.lit(0).alias("_kind"), F.struct(F.col(time).alias("t"), F.col(value).alias("v")).alias("_step"))
    b = _bucketed(known.unionByName(asked, allowMissingColumns=True), keys, ["_t", "_kind"], num_buckets)
    so_far = Window.partitionBy(*keys, _B).orderBy("_t", "_kind").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    b = b.withColumn("_own", F.max("_step").over(so_far))
    carry = _carry(b, keys, {"_last": F.max("_step")}, {"_last": "max"})
    found = _join_on(b.filter("_kind = 1"), carry, [*keys, _B])
    return found.select(*keys, "_row.*", F.coalesce("_own", "_last_before")["v"].alias(value))
