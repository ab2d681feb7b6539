"""Batch jobs over performance logs delivered through Kafka (``perf_messages``).

Each row is a Kafka record whose ``value`` is a UTF-8 JSON log record with
``app_name, level, logger, ip, host, thread, message, type, timestamp``; the
payload ``timestamp`` is the event time.  ``message`` carries ``<key=value>``
tags such as ``process``, ``process.result`` and ``process.duration``.
A record is one ``(topic, partition, offset)``: rows present twice count once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chronoweave.functions.intervals import interval_valid
from chronoweave.functions.times import utc_hour, utc_minute
from chronoweave.functions.tags import TAG_PATTERN, boolean_value, extract_tags, integer_value, tag_value
from chronoweave.operators import intervals as iv
from chronoweave.operators import records as rec
from chronoweave.operators import windows as win
from chronoweave.operators.asof import as_of
from chronoweave.session import read_table

QUANTILE_ACCURACY = 10_000
DISTINCT_RSD = 0.01
#: Epoch millisecond from which the seconds of ``time_ranges`` count: 2026-03-02 00:00 UTC.
RANGES_ORIGIN_MS = 1_772_409_600_000


def perf_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "perf_messages")


def decode_kafka_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Payload bytes as text, one row per record."""
    m = perf_messages(spark, data_dir).select(*rec.RECORD_ID, "value")
    return rec.decode_value(rec.distinct_records(m))


def _parsed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every record row (copies included) with the four payload fields."""
    m = perf_messages(spark, data_dir).select(*rec.RECORD_ID, "value")
    return rec.parse_payload(m, rec.PERF_PAYLOAD_SCHEMA).drop("_is_object")


def perf_payload_parse(spark: SparkSession, data_dir: str) -> DataFrame:
    """The four-field payload of every record, readable or not."""
    m = perf_messages(spark, data_dir).select(*rec.RECORD_ID, "value")
    return rec.parse_payload(rec.distinct_records(m), rec.PERF_PAYLOAD_SCHEMA).drop("_is_object")


def perf_fields(spark: SparkSession, data_dir: str, *fields: str) -> DataFrame:
    """The record id and a few payload fields (``event_time`` for the time) of every record.

    Fields are parsed before copies are removed, so the de-duplicating
    shuffle carries only these columns.
    """
    parsed = _parsed(spark, data_dir).withColumnRenamed("timestamp", "event_time")
    carry = [f for f in fields if f == "event_time"]
    return rec.distinct_fields(parsed.select(*rec.RECORD_ID, *fields), carry=carry)


def perf_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct records with ip, app_name, message and ``event_time``."""
    return perf_payload_parse(spark, data_dir).withColumnRenamed("timestamp", "event_time")


def readable_fields(spark: SparkSession, data_dir: str, *fields: str) -> DataFrame:
    """The record id and a few fields of every record whose payload is a JSON object."""
    m = perf_messages(spark, data_dir).select(*rec.RECORD_ID, "value")
    p = rec.parse_payload(m, rec.PERF_LANDED_SCHEMA, time_name="event_time").filter("_is_object")
    return rec.distinct_fields(p.select(*rec.RECORD_ID, *fields), carry=[f for f in fields if f == "event_time"])


def sliding_window_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records per 60 s window sliding every 10 s, per ip and app."""
    r = perf_fields(spark, data_dir, "ip", "app_name", "event_time")
    return win.sliding_window_count(r, "event_time", ["ip", "app_name"], "60 seconds", "10 seconds")


def tumbling_window_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records per one-minute window, per ip and app."""
    r = perf_fields(spark, data_dir, "ip", "app_name", "event_time")
    return win.tumbling_window_count(r, "event_time", ["ip", "app_name"], "60 seconds")


def extract_message_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ``<key=value>`` tags of every record's message as a map."""
    r = perf_records(spark, data_dir)
    t = extract_tags("message")
    return r.select(*rec.RECORD_ID, t.alias("tags")).withColumn("n_tags", F.size("tags").cast("int")).select(
        *rec.RECORD_ID, "tags", F.when(F.col("tags").isNotNull(), F.col("n_tags")).alias("n_tags")
    )


def tag_columns(records: DataFrame) -> DataFrame:
    """Chosen perf tags as typed columns next to app, ip and event time.

    Each tag is read straight from the message, so no tag map is built.
    """
    m = F.col("message")
    return records.select(
        *rec.RECORD_ID, "app_name", "ip", "event_time",
        tag_value(m, "process").alias("process"),
        tag_value(m, "process.result").alias("process_result"),
        integer_value(tag_value(m, "process.duration")).alias("process_duration"),
        tag_value(m, "channel").alias("channel"),
        tag_value(m, "supplier").alias("supplier"),
        tag_value(m, "echo.token").alias("echo_token"),
        boolean_value(tag_value(m, "force.sell")).alias("force_sell"),
    )


def perf_tag_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tag columns of every distinct record.

    Tags are read before copies are removed, so the de-duplicating shuffle
    carries the few tag columns rather than whole messages.
    """
    parsed = _parsed(spark, data_dir).withColumnRenamed("timestamp", "event_time")
    return rec.distinct_fields(tag_columns(parsed), carry=("event_time", "process_duration", "force_sell"))


def process_duration_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, outcome mix and duration statistics per app and process."""
    t = perf_tag_columns(spark, data_dir).filter(F.col("process").isNotNull())
    d = F.col("process_duration")
    return t.groupBy("app_name", "process").agg(
        F.count(F.lit(1)).alias("n"),
        F.count(F.when(F.col("process_result") == "Success", 1)).alias("n_success"),
        F.count(d).alias("n_timed"),
        F.avg(d).alias("avg_duration"),
        F.min(d).alias("min_duration"),
        F.max(d).alias("max_duration"),
    )


def process_duration_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate p50, p95 and p99 of process duration per app and process."""
    t = perf_tag_columns(spark, data_dir).filter(
        F.col("process").isNotNull() & F.col("process_duration").isNotNull()
    )
    q = F.percentile_approx("process_duration", [0.5, 0.95, 0.99], QUANTILE_ACCURACY)
    return t.groupBy("app_name", "process").agg(F.count(F.lit(1)).alias("n"), q.alias("_q")).select(
        "app_name", "process", "n",
        F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p95"), F.col("_q")[2].alias("p99"),
    )


def process_result_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records per UTC hour, app, process and outcome."""
    t = perf_tag_columns(spark, data_dir).filter(F.col("event_time").isNotNull())
    return t.groupBy(utc_hour("event_time").alias("hour"), "app_name", "process", "process_result").agg(
        F.count(F.lit(1)).alias("count")
    )


def distinct_echo_tokens_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate distinct request tokens per UTC hour and app."""
    t = perf_tag_columns(spark, data_dir).filter(
        F.col("event_time").isNotNull() & F.col("echo_token").isNotNull()
    )
    g = t.groupBy(utc_hour("event_time").alias("hour"), "app_name").agg(
        F.count(F.lit(1)).alias("n"), F.approx_count_distinct("echo_token", DISTINCT_RSD).alias("_d")
    )
    return g.select("hour", "app_name", "n", F.least("n", "_d").alias("distinct_tokens"))


def top_apps_per_minute(spark: SparkSession, data_dir: str, k: int = 3) -> DataFrame:
    """For every minute, the ``k`` apps with the most records."""
    r = perf_fields(spark, data_dir, "app_name", "event_time").filter(F.col("app_name").isNotNull())
    counts = win.tumbling_window_count(r, "event_time", ["app_name"], "60 seconds")
    top = win.top_k_per_group(counts, ["window_start"], [F.col("count").desc(), F.col("app_name")], k)
    return top.select("window_start", F.col("rank").cast("int"), "app_name", "count")


def level_counts_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landed records per UTC hour, app and log level."""
    t = readable_fields(spark, data_dir, "app_name", "level", "event_time").filter(F.col("event_time").isNotNull())
    return t.groupBy(utc_hour("event_time").alias("hour"), "app_name", "level").agg(
        F.count(F.lit(1)).alias("count")
    )


def supplier_failure_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often processes fail or time out, per supplier and channel."""
    t = perf_tag_columns(spark, data_dir).filter(F.col("process_result").isNotNull())
    g = t.groupBy("supplier", "channel").agg(
        F.count(F.lit(1)).alias("n"),
        F.count(F.when(F.col("process_result") == "Fail", 1)).alias("n_fail"),
        F.count(F.when(F.col("process_result") == "Timeout", 1)).alias("n_timeout"),
    )
    return g.withColumn("fail_rate", (F.col("n_fail") + F.col("n_timeout")) / F.col("n"))


def process_sliding_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sliding 60 s counts per app, process and outcome."""
    t = perf_tag_columns(spark, data_dir).filter(F.col("process").isNotNull())
    return win.sliding_window_count(
        t, "event_time", ["app_name", "process", "process_result"], "60 seconds", "10 seconds"
    )


def ingest_lag_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per app, approximate quantiles of broker time minus event time."""
    m = perf_messages(spark, data_dir).select(*rec.RECORD_ID, "timestamp", "value")
    p = _lag_rows(m)
    q = F.percentile_approx("lag", [0.5, 0.95, 0.99], QUANTILE_ACCURACY)
    return p.groupBy("app_name").agg(F.count(F.lit(1)).alias("n"), q.alias("_q"), F.max("lag").alias("max_lag")).select(
        "app_name", "n", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p95"), F.col("_q")[2].alias("p99"),
        "max_lag",
    )


def _lag_rows(m: DataFrame) -> DataFrame:
    p = rec.parse_payload(
        m.withColumnRenamed("timestamp", "kafka_time"), rec.PERF_PAYLOAD_SCHEMA,
        keep=(*rec.RECORD_ID, "kafka_time"), time_name="event_time",
    )
    d = rec.distinct_fields(p.select(*rec.RECORD_ID, "kafka_time", "app_name", "event_time"), carry=("event_time",))
    lag = (F.unix_micros("kafka_time") - F.unix_micros("event_time")) / F.lit(1e6)
    return d.filter(F.col("app_name").isNotNull() & F.col("event_time").isNotNull()).select(
        "app_name", lag.alias("lag")
    )


def partition_lag_minutes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per topic partition and minute of broker append time: records and their delivery lag.

    Lag is the broker append time minus the payload's event time, in seconds;
    records without a readable event time count in ``n`` but not in the lag
    columns.  A partition whose lag climbs while others stay flat is falling
    behind.  Copies of a record count once.  Returns ``topic, partition,
    minute, n, n_timed, min_lag, avg_lag, max_lag``.
    """
    m = perf_messages(spark, data_dir).select(*rec.RECORD_ID, F.col("timestamp").alias("kafka_time"), "value")
    p = rec.parse_payload(m, rec.PERF_PAYLOAD_SCHEMA, keep=(*rec.RECORD_ID, "kafka_time"), time_name="event_time")
    d = rec.distinct_fields(p.select(*rec.RECORD_ID, "kafka_time", "event_time"), carry=("event_time",))
    lag = (F.unix_micros("kafka_time") - F.unix_micros("event_time")) / F.lit(1e6)
    minute = utc_minute("kafka_time")
    return d.groupBy("topic", "partition", minute.alias("minute")).agg(
        F.count(F.lit(1)).alias("n"),
        F.count(lag).alias("n_timed"),
        F.min(lag).alias("min_lag"),
        F.avg(lag).alias("avg_lag"),
        F.max(lag).alias("max_lag"),
    )


ERROR_BURST_FACTOR = 3.0


def error_bursts(
    spark: SparkSession, data_dir: str, size: str = "1 hour", factor: float = ERROR_BURST_FACTOR
) -> DataFrame:
    """Per app, the event-time windows whose error-level record count exceeds ``factor`` times the app's usual.

    Windows are epoch-aligned and ``size`` long; a window counts for an app
    when it has any record of that app.  The app's usual count is the
    approximate median of its per-window error counts (at least 1), a partial
    aggregate over the small per-window table.  Copies of a record count once.
    Returns ``app_name, window_start, window_end, n, n_error, median_errors, factor``.
    """
    d = readable_fields(spark, data_dir, "app_name", "level", "event_time")
    per_window = d.filter(F.col("app_name").isNotNull()).groupBy(
        "app_name", F.window("event_time", size).alias("w")
    ).agg(F.count(F.lit(1)).alias("n"), F.count(F.when(F.col("level") == "ERROR", 1)).alias("n_error"))
    usual = per_window.groupBy("app_name").agg(
        F.percentile_approx("n_error", 0.5, QUANTILE_ACCURACY).alias("median_errors")
    )
    j = per_window.join(usual, "app_name")
    limit = F.greatest(F.col("median_errors"), F.lit(1)) * F.lit(float(factor))
    return j.filter(F.col("n_error") > limit).select(
        "app_name", F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
        "n", "n_error", "median_errors", F.lit(float(factor)).alias("factor"),
    )


def host_clock_skew(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per sending host, how far payload event times sit from broker append times.

    Lag is the broker append time minus the payload's event time, in seconds.
    A host with many negative lags stamps records after they were appended: its
    clock runs ahead.  A long positive tail means a clock behind or slow
    delivery.  Copies of a record count once.  Returns ``host, n, n_ahead,
    ahead_share, min_lag, p50, p99, max_lag``; the two quantiles are
    approximate, the rest exact.
    """
    m = perf_messages(spark, data_dir).select(*rec.RECORD_ID, F.col("timestamp").alias("kafka_time"), "value")
    p = rec.parse_payload(m, rec.PERF_LANDED_SCHEMA, keep=(*rec.RECORD_ID, "kafka_time"), time_name="event_time")
    landed = rec.distinct_fields(
        p.filter("_is_object").select(*rec.RECORD_ID, "kafka_time", "host", "event_time"), carry=("event_time",)
    )
    lag = (F.unix_micros("kafka_time") - F.unix_micros("event_time")) / F.lit(1e6)
    rows = landed.filter(F.col("host").isNotNull() & F.col("event_time").isNotNull()).select("host", lag.alias("lag"))
    q = F.percentile_approx("lag", [0.5, 0.99], QUANTILE_ACCURACY)
    per_host = rows.groupBy("host").agg(
        F.count(F.lit(1)).alias("n"),
        F.count(F.when(F.col("lag") < 0, 1)).alias("n_ahead"),
        F.min("lag").alias("min_lag"),
        q.alias("_q"),
        F.max("lag").alias("max_lag"),
    )
    return per_host.select(
        "host", "n", "n_ahead", (F.col("n_ahead") / F.col("n")).alias("ahead_share"), "min_lag",
        F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p99"), "max_lag",
    )


def perf_messages_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """First copy of every payload, with the number of copies."""
    m = perf_messages(spark, data_dir).select(*rec.RECORD_ID, "timestamp", "value")
    return rec.first_copies(rec.distinct_fields(rec.payload_digest(m)))


#: What starts the first line of a stack trace after its header.
FRAME_START = "\n\tat "


def stack_traces(records: DataFrame) -> DataFrame:
    """Add ``exception`` and ``frame`` to the records whose ``message`` has a stack trace; others go.

    A trace begins at the first line, after a message's own first line, that
    starts with a tab and ``at``.  The line before it names the exception.
    """
    at = F.instr("message", FRAME_START)
    header = F.substring_index(F.left("message", at - 1), "\n", -1)
    name = F.substring_index(F.regexp_replace(header, TAG_PATTERN, ""), ":", 1)
    line = F.substring_index(F.substring("message", at + len(FRAME_START), F.length("message")), "\n", 1)
    return records.filter(at > 0).withColumns({
        "exception": F.regexp_replace(name, r"(?U)^\s+|\s+\z", ""), "frame": F.substring_index(line, "(", 1),
    })


def exception_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stack traces in messages, grouped by app, exception and topmost frame.

    Only the two names leave the parsing stage, never a trace.  Returns
    ``app_name, exception, frame, n, first_seen, last_seen``.
    """
    traces = stack_traces(_parsed(spark, data_dir).withColumnRenamed("timestamp", "event_time"))
    rows = rec.distinct_fields(traces.select(*rec.RECORD_ID, "app_name", "exception", "frame", "event_time"), carry=("event_time",))
    return rows.groupBy("app_name", "exception", "frame").agg(
        F.count("*").alias("n"), F.min("event_time").alias("first_seen"), F.max("event_time").alias("last_seen")
    )


def busy_owners(ranges: DataFrame, origin_ms: int) -> DataFrame:
    """How many owners of ``ranges(owner, start, end)`` are busy from each instant on where that changes.

    Intervals are closed and in seconds after ``origin_ms``.  Returns ``at``,
    in whole epoch milliseconds, and ``busy_workers``.
    """
    first, last = (F.round(F.col(x) * 1000).cast("long") + origin_ms for x in ("start", "end"))
    # An owner counts once however many of its intervals hold an instant.
    merged = iv.merge_intervals(ranges.filter(interval_valid("start", "end")).select("owner", first.alias("start"), (last + 1).alias("end")), "owner", "start", "end")
    return iv.depth_profile(merged, [], "start", "end").select(F.col("t").alias("at"), F.col("after_count").alias("busy_workers"))


def slowness_by_worker_load(spark: SparkSession, data_dir: str, origin_ms: int = RANGES_ORIGIN_MS) -> DataFrame:
    """Outcome and duration of perf processes by the number of workers busy at their event time.

    Records are added up per process and millisecond, then look up the latest
    change in the number of busy workers; no record is joined with intervals.
    ``origin_ms`` is the epoch millisecond from which intervals count.  Returns
    ``process, busy_workers, n, n_failed, avg_duration``.
    """
    t = perf_tag_columns(spark, data_dir).filter("process IS NOT NULL AND event_time IS NOT NULL")
    at = F.round(F.unix_micros("event_time") / 1000).cast("long")
    failed = F.count(F.when(F.col("process_result").isin("Fail", "Timeout"), 1))
    events = t.groupBy("process", at.alias("at")).agg(
        F.count("*").alias("n"), failed.alias("failed"), F.count("process_duration").alias("timed"), F.sum("process_duration").alias("time")
    )
    rows = as_of(events, busy_owners(read_table(spark, data_dir, "time_ranges"), origin_ms), None, "at", "busy_workers")
    return rows.groupBy("process", F.coalesce("busy_workers", F.lit(0)).alias("busy_workers")).agg(
        F.sum("n").alias("n"), F.sum("failed").alias("n_failed"), (F.sum("time") / F.sum("timed")).alias("avg_duration")
    )


JOBS = {
    "decode_kafka_values": decode_kafka_values,
    "perf_payload_parse": perf_payload_parse,
    "sliding_window_count": sliding_window_count,
    "tumbling_window_count": tumbling_window_count,
    "extract_message_tags": extract_message_tags,
    "perf_tag_columns": perf_tag_columns,
    "process_duration_stats": process_duration_stats,
    "process_duration_quantiles": process_duration_quantiles,
    "process_result_hourly": process_result_hourly,
    "distinct_echo_tokens_approx": distinct_echo_tokens_approx,
    "top_apps_per_minute": top_apps_per_minute,
    "level_counts_hourly": level_counts_hourly,
    "supplier_failure_rates": supplier_failure_rates,
    "process_sliding_counts": process_sliding_counts,
    "ingest_lag_quantiles": ingest_lag_quantiles,
    "perf_messages_dedup": perf_messages_dedup,
}
