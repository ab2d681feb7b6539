"""Join helpers."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def null_safe_join(left: DataFrame, right: DataFrame, cols: Sequence[str], how: str = "inner") -> DataFrame:
    """Equi-join on ``cols`` where NULL matches NULL, one copy of each key column.

    Group keys may be NULL (a NULL ip is a group of its own), so joins that
    bring per-group results back together must treat NULLs as equal.
    """
    renamed = {c: f"__r_{c}" for c in cols}
    r = right
    for c, n in renamed.items():
        r = r.withColumnRenamed(c, n)
    cond = F.lit(True)
    for c, n in renamed.items():
        cond = cond & left[c].eqNullSafe(r[n])
    out = left.join(r, cond, how)
    if how in ("left_semi", "left_anti", "semi", "anti", "leftsemi", "leftanti"):
        return out
    return out.drop(*renamed.values())
