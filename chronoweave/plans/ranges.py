"""Batch jobs over worker busy intervals (``time_ranges``).

Rows are ``range_id, owner, start, end, loaded_at`` with closed intervals in
seconds.  A row is usable when both endpoints are present and
``end >= start``; the others are set aside as invalid.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from chronoweave.functions.intervals import interval_valid
from chronoweave.operators import intervals as iv
from chronoweave.session import read_table, run_folder, written
from chronoweave.sources.sinks import write_table

# Load instant that separates the stored table from newly loaded rows in the
# incremental merge job.
DEFAULT_CUTOFF = dt.datetime(2026, 3, 5, tzinfo=dt.timezone.utc)


def time_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "time_ranges")


def valid_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    return time_ranges(spark, data_dir).filter(interval_valid("start", "end"))


def invalid_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    ok = interval_valid("start", "end")
    return time_ranges(spark, data_dir).filter(~ok | ok.isNull())


def merge_ranges_global(spark: SparkSession, data_dir: str) -> DataFrame:
    """All valid intervals, whatever the owner, reduced to disjoint ranges."""
    m = iv.merge_intervals(valid_ranges(spark, data_dir), [], "start", "end")
    return m.select("start", "end", "n_ranges")


def merge_ranges_by_owner(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each owner's valid intervals reduced to disjoint ranges."""
    m = iv.merge_intervals(valid_ranges(spark, data_dir), "owner", "start", "end")
    return m.select("owner", "start", "end", "n_ranges")


def merged_table_job(spark: SparkSession, data_dir: str, out_dir: str) -> dict[str, str]:
    """Write the global merge and the rows left out as invalid."""
    paths = {"merged": f"{out_dir}/merged", "invalid": f"{out_dir}/invalid"}
    write_table(invalid_ranges(spark, data_dir), paths["invalid"])
    write_table(merge_ranges_global(spark, data_dir), paths["merged"])
    return paths


#: Folders over which the owners of a stored table are spread.
OWNER_BUCKETS = 64
MERGED_TABLE = "owner string, start double, end double, n_ranges long, bucket int"


def _write_merged(ranges: DataFrame, path: str) -> None:
    # Large buckets are written by several tasks.
    rows = ranges.select(owner_bucket().alias("bucket"), "owner", "start", "end", F.col("n_ranges").cast("long").alias("n_ranges")).hint("rebalance", "bucket")
    rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("bucket").parquet(path)


def owner_bucket() -> Column:
    """The folder of a stored table that holds an owner's ranges."""
    return F.pmod(F.xxhash64("owner"), F.lit(OWNER_BUCKETS)).cast("int")


def store_merged_ranges(ranges: DataFrame, path: str) -> None:
    """Write a new table of merged ranges per owner at ``path``, spread over folders by owner."""
    _write_merged(iv.merge_intervals(ranges, "owner", "start", "end"), path)


def add_to_merged_ranges(new: DataFrame, path: str) -> None:
    """Add valid intervals to the table that :func:`store_merged_ranges` wrote at ``path``.

    Only the folders of owners with new intervals are read, and only they are
    written again; within them only those owners' ranges are merged anew.  The
    merged ranges are written aside first, so nothing reads a folder while it is
    replaced.
    """
    spark = new.sparkSession
    stored = spark.read.schema(MERGED_TABLE).parquet(path)
    # At most one number for every folder.
    touched = [r["bucket"] for r in new.select(owner_bucket().alias("bucket")).distinct().collect()]
    merged = iv.merge_intervals_incremental(stored.filter(F.col("bucket").isin(touched)), new, "owner", "start", "end")
    _write_merged(written(merged, "merged_ranges"), path)


def merge_ranges_incremental(
    spark: SparkSession, data_dir: str, cutoff: dt.datetime = DEFAULT_CUTOFF, out_dir: str | None = None
) -> DataFrame:
    """A stored merge of the rows loaded before ``cutoff``, updated in place with the later ones.

    The table is kept in ``merged`` under ``out_dir``.
    """
    v = valid_ranges(spark, data_dir)
    path = (out_dir or run_folder(spark, "merge_ranges_incremental")).rstrip("/") + "/merged"
    store_merged_ranges(v.filter(F.col("loaded_at") < F.lit(cutoff)), path)
    add_to_merged_ranges(v.filter(F.col("loaded_at") >= F.lit(cutoff)), path)
    return spark.read.schema(MERGED_TABLE).parquet(path).drop("bucket")


def range_covered_length(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per owner, the length covered by its valid intervals, and row counts."""
    t = time_ranges(spark, data_dir)
    ok = interval_valid("start", "end")
    counts = t.groupBy("owner").agg(
        F.count(F.when(ok, 1)).alias("n_ranges"),
        F.count(F.when(~ok | ok.isNull(), 1)).alias("n_invalid"),
    )
    cov = iv.covered_length(t.filter(ok), "owner", "start", "end")
    return cov.join(counts, "owner").select("owner", "covered_length", "n_ranges", "n_invalid")


def range_union_length_global(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total time covered by any valid interval, with counts and bounds."""
    merged = iv.merge_intervals(valid_ranges(spark, data_dir), [], "start", "end")
    return merged.agg(
        F.sum(F.col("end") - F.col("start")).cast("double").alias("covered_length"),
        F.sum("n_ranges").cast("long").alias("n_ranges"),
        F.count(F.lit(1)).alias("n_merged"),
        F.min("start").alias("first_start"),
        F.max("end").alias("last_end"),
    )


def overlapping_range_pairs(spark: SparkSession, data_dir: str, bucket_width: float | None = None) -> DataFrame:
    """Every pair of one owner's valid intervals that overlap or touch."""
    return iv.overlapping_pairs(valid_ranges(spark, data_dir), "owner", "range_id", "start", "end", bucket_width)


def range_group_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each valid interval with the owner's merged range that holds it."""
    rows = valid_ranges(spark, data_dir).select("range_id", "owner", "start", "end")
    return iv.label_rows(rows, "owner", "start", "end").select("range_id", "owner", "group_start", "group_end")


def owner_idle_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gaps between each owner's consecutive merged busy ranges."""
    merged = iv.merge_intervals(valid_ranges(spark, data_dir), "owner", "start", "end")
    return iv.range_gaps(merged, "owner")


def range_durations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Length of every interval and whether it can be used."""
    t = time_ranges(spark, data_dir)
    d = F.col("end") - F.col("start")
    status = (
        F.when(F.col("start").isNull(), "no_start")
        .when(F.col("end").isNull(), "open")
        .when(d < 0, "reversed")
        .otherwise("ok")
    )
    return t.select("range_id", "owner", "start", "end", d.alias("duration"), status.alias("status"))


def owner_daily_utilization(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per owner and day, the covered share of the day."""
    merged = iv.merge_intervals(valid_ranges(spark, data_dir), "owner", "start", "end")
    daily = iv.split_by_day(merged, "owner")
    return daily.select("owner", "day", "covered_length", (F.col("covered_length") / 86400.0).alias("utilization"))


def range_depth_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Open interval counts at every start or end instant of the table."""
    return iv.depth_profile(valid_ranges(spark, data_dir), [], "start", "end")


def owner_concurrency_peak(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per owner, the most of its valid intervals open at one instant, and the first such instant.

    Intervals are closed, so two that touch are open together at the shared
    instant.  The depth comes from the bucketed sweep (no owner's instants
    gather in one task) and the peak is a struct maximum, combined map-side.
    Returns ``owner, peak, peak_at, n_ranges``.
    """
    v = valid_ranges(spark, data_dir)
    depth = iv.depth_profile(v, "owner", "start", "end")
    peak = depth.groupBy("owner").agg(F.max(F.struct("open_count", (-F.col("t")).alias("neg_t"))).alias("_p"))
    n = v.groupBy("owner").agg(F.count(F.lit(1)).alias("n_ranges"))
    return peak.join(n, "owner").select(
        "owner", F.col("_p.open_count").alias("peak"), (-F.col("_p.neg_t")).alias("peak_at"), "n_ranges"
    )


JOBS = {
    "merge_ranges_global": merge_ranges_global,
    "merge_ranges_by_owner": merge_ranges_by_owner,
    "merge_ranges_incremental": merge_ranges_incremental,
    "range_covered_length": range_covered_length,
    "range_union_length_global": range_union_length_global,
    "overlapping_range_pairs": overlapping_range_pairs,
    "range_group_labels": range_group_labels,
    "owner_idle_gaps": owner_idle_gaps,
    "range_durations": range_durations,
    "owner_daily_utilization": owner_daily_utilization,
    "range_depth_timeline": range_depth_timeline,
    "owner_concurrency_peak": owner_concurrency_peak,
}
