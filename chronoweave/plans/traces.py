"""Batch jobs over span event lines: busy time and shape of each trace.

Every job reads the ``span_lines`` table (``line_no, source, received_at,
line``), applies the declared span event schema and pairs events into spans
by ``(root_id, span_id)``.  A span is valid when both endpoints are present
and ``end >= start``; busy time is the length of the union of a trace's
valid closed intervals, so overlapping spans count once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from chronoweave.functions.intervals import epoch_seconds, interval_summary, interval_valid
from chronoweave.functions.json import apply_json_schema, encode_json
from chronoweave.operators import intervals as iv
from chronoweave.operators import spans as sp
from chronoweave.operators.joins import null_safe_join
from chronoweave.session import read_table
from chronoweave.sources.kafka import kafka_sink
from chronoweave.sources.sinks import preview, write_table

BUSY_QUANTILE_ACCURACY = 10_000


def span_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "span_lines")


def span_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed span events of every JSON-object line (ids may be NULL)."""
    events, _ = sp.read_span_events(span_lines(spark, data_dir))
    return events


def spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per (root_id, span_id): least start, greatest end, line count."""
    return sp.assemble_spans(sp.identified(span_events(spark, data_dir)))


def valid_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    return spans(spark, data_dir).filter(interval_valid("start", "end"))


# --- readers ---------------------------------------------------------------

def span_lines_typed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Span lines read with the declared schema; unreadable lines left out."""
    return span_events(spark, data_dir).select(
        "line_no", "received_at", "root_id", "span_id", "start", "end"
    )


def span_lines_unreadable(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines that are empty, truncated or not JSON objects, with their line_no."""
    _, bad = sp.read_span_events(span_lines(spark, data_dir))
    return bad


def span_lines_inferred(spark: SparkSession, data_dir: str) -> DataFrame:
    """Span lines read with a schema inferred from every key seen.

    Inference is a distributed aggregate over the JSON keys and value types of
    all lines; only the small key-to-type table reaches the driver.
    """
    from chronoweave.sources.files import infer_json_columns

    return infer_json_columns(span_lines(spark, data_dir), "line", keep=("line_no",))


# --- spans -----------------------------------------------------------------

def assemble_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pair start and end lines into one interval per span."""
    return spans(spark, data_dir).select("root_id", "span_id", "start", "end", "n_lines")


def span_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Spans that cannot be measured, with the reason."""
    s = spans(spark, data_dir).withColumn("reason", sp.span_reason())
    return s.filter(F.col("reason").isNotNull()).select("root_id", "span_id", "start", "end", "reason")


def spans_to_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each assembled span split back into a start and an end event."""
    return sp.spans_to_events(spans(spark, data_dir))


def span_late_lines(spark: SparkSession, data_dir: str, min_delay_s: float = 60.0) -> DataFrame:
    """Lines received more than ``min_delay_s`` after the time they report."""
    ev = span_events(spark, data_dir)
    reported = F.coalesce(F.col("start"), F.col("end"))
    delay = epoch_seconds("received_at") - reported
    return (
        ev.select("line_no", "root_id", "span_id", "received_at", reported.alias("reported"),
                  delay.alias("delay_s"))
        .filter(F.col("reported").isNotNull() & (F.col("delay_s") > F.lit(min_delay_s)))
    )


# --- busy time -------------------------------------------------------------

def trace_busy_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Busy time per trace: union length of its valid spans."""
    out = iv.covered_length(valid_spans(spark, data_dir), "root_id", "start", "end")
    return out.select("root_id", F.col("covered_length").alias("busy_time"))


def trace_busy_time_floored(spark: SparkSession, data_dir: str) -> DataFrame:
    """Busy time per trace, not measuring time below zero."""
    out = iv.covered_length(valid_spans(spark, data_dir), "root_id", "start", "end", floor=0.0)
    return out.select("root_id", F.col("covered_length").alias("busy_time"))


def trace_busy_time_with_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Busy time per trace plus its valid spans sorted by start, then end.

    The trace's spans are gathered into one array (that array is the output),
    and the covered length is folded over it in the JVM.
    """
    lists = sp.collect_intervals(valid_spans(spark, data_dir), "root_id", name="pairs")
    summary = interval_summary("pairs")
    return lists.select("root_id", summary["sum"].alias("busy_time"), summary["pairs"].alias("pairs"))


def preview_rows(spark: SparkSession, data_dir: str, n: int = 20) -> DataFrame:
    """Print up to ``n`` rows of the busy time report, cells in full, and return them."""
    return preview(trace_busy_time_with_pairs(spark, data_dir), n)


def trace_span_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each trace's valid spans as one list sorted by start, end, span_id."""
    lists = sp.collect_intervals(valid_spans(spark, data_dir), "root_id", fields=("span_id",), name="_l")
    reordered = F.transform("_l", lambda x: F.struct(x["span_id"].alias("span_id"),
                                                     x["start"].alias("start"), x["end"].alias("end")))
    return lists.select("root_id", F.size("_l").cast("long").alias("n_spans"), reordered.alias("spans"))


def trace_merged_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each trace's maximal disjoint busy ranges."""
    m = iv.merge_intervals(valid_spans(spark, data_dir), "root_id", "start", "end")
    return m.select("root_id", "start", "end", F.col("n_ranges").alias("n_spans"))


def trace_idle_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each trace's idle gaps between its merged busy ranges, longest first.

    Gaps come from the consecutive merged ranges of the skew-safe sweep, as an
    equi-join of each range with the next, so a trace with very many spans is
    never gathered in one task; the order is a global, range-partitioned sort.
    Returns ``root_id, gap_start, gap_end, gap_length``.
    """
    merged = iv.merge_intervals(valid_spans(spark, data_dir), "root_id", "start", "end")
    gaps = iv.range_gaps(merged, "root_id")
    return gaps.orderBy("root_id", F.col("gap_length").desc(), "gap_start")


def trace_extent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hull, busy time and idle time inside the hull, per trace."""
    v = valid_spans(spark, data_dir)
    hull = v.groupBy("root_id").agg(
        F.min("start").alias("first_start"), F.max("end").alias("last_end"),
        F.count(F.lit(1)).alias("n_spans"),
    )
    busy = iv.covered_length(v, "root_id", "start", "end")
    j = hull.join(busy, "root_id")
    extent = F.col("last_end") - F.col("first_start")
    return j.select(
        "root_id", "first_start", "last_end", extent.alias("extent"),
        F.col("covered_length").alias("busy_time"),
        F.greatest(F.lit(0.0), extent - F.col("covered_length")).alias("idle_time"),
        "n_spans",
    )


def trace_concurrency_peak(spark: SparkSession, data_dir: str) -> DataFrame:
    """Largest number of a trace's spans open at one instant, and when first."""
    v = valid_spans(spark, data_dir)
    depth = iv.depth_profile(v, "root_id", "start", "end")
    peak = depth.groupBy("root_id").agg(F.max(F.struct("open_count", (-F.col("t")).alias("neg_t"))).alias("_p"))
    n = v.groupBy("root_id").agg(F.count(F.lit(1)).alias("n_spans"))
    return peak.join(n, "root_id").select(
        "root_id", F.col("_p.open_count").alias("peak"), (-F.col("_p.neg_t")).alias("peak_at"), "n_spans"
    )


def service_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assembled spans with the service their lines name (least name; NULL when none)."""
    schema = T.StructType(sp.SPAN_EVENT_SCHEMA.fields + [T.StructField("service", T.StringType())])
    events = span_lines(spark, data_dir).select(*apply_json_schema(F.col("line"), schema)).filter("_is_object")
    return sp.assemble_spans(sp.identified(events), extra={"service": F.min("service")})


def service_busy_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per service named on span lines, the busy time its spans give the traces it serves.

    A span's service is the one its lines name (the least name when they
    differ; NULL when none does).  Per trace and service the union length of
    that service's valid spans is measured, then summed over traces, next to
    the busy time of those traces: ``share`` is the part of their busy time
    that the service alone keeps busy.  Both measures use the skew-safe
    interval sweep, so a long trace is not gathered in one task.  Returns
    ``service, n_traces, n_spans, busy_time, traces_busy_time, share``.
    """
    valid = service_spans(spark, data_dir).filter(interval_valid("start", "end"))
    per_service = iv.covered_length(valid, ["root_id", "service"], "start", "end")
    per_trace = iv.covered_length(valid, "root_id", "start", "end").withColumnRenamed("covered_length", "trace_busy")
    totals = per_service.join(per_trace, "root_id").groupBy("service").agg(
        F.count(F.lit(1)).alias("n_traces"),
        F.sum("covered_length").alias("busy_time"),
        F.sum("trace_busy").alias("traces_busy_time"),
    )
    n_spans = valid.groupBy("service").agg(F.count(F.lit(1)).alias("n_spans"))
    share = F.when(F.col("traces_busy_time") > 0, F.col("busy_time") / F.col("traces_busy_time"))
    return null_safe_join(totals, n_spans, ["service"]).select(
        "service", "n_traces", "n_spans", "busy_time", "traces_busy_time", share.alias("share")
    )


SPAN_OUTLIER_QUANTILE = 0.99


def span_length_outliers(spark: SparkSession, data_dir: str, quantile: float = SPAN_OUTLIER_QUANTILE) -> DataFrame:
    """Valid spans longer than their service's ``quantile`` of span length, to find stuck calls.

    The per-service threshold is an approximate percentile, a partial
    aggregate, so a busy service is summarised map-side; the small threshold
    table is joined back to the spans (broadcast when AQE finds it small).
    Spans with no service form a group of their own.  Returns ``root_id,
    span_id, service, start, end, length, threshold``.
    """
    v = service_spans(spark, data_dir).filter(interval_valid("start", "end"))
    v = v.withColumn("length", F.col("end") - F.col("start"))
    limits = v.groupBy("service").agg(
        F.percentile_approx("length", quantile, BUSY_QUANTILE_ACCURACY).alias("threshold")
    )
    j = null_safe_join(v, limits, ["service"])
    return j.filter(F.col("length") > F.col("threshold")).select(
        "root_id", "span_id", "service", "start", "end", "length", "threshold"
    )


def busy_time_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate p50, p90 and p99 of busy time over all traces."""
    b = trace_busy_time(spark, data_dir)
    q = F.percentile_approx("busy_time", [0.5, 0.9, 0.99], BUSY_QUANTILE_ACCURACY)
    return b.agg(
        F.count(F.lit(1)).alias("n_traces"), q.alias("_q"), F.max("busy_time").alias("max_busy")
    ).select("n_traces", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"),
             F.col("_q")[2].alias("p99"), "max_busy")


def trace_results_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Busy time per trace as Kafka records: UTF-8 key and JSON value."""
    b = trace_busy_time(spark, data_dir)
    return b.select(
        "root_id", F.encode("root_id", "UTF-8").alias("key"), encode_json("root_id", "busy_time").alias("value")
    )


def publish_busy_times(spark: SparkSession, data_dir: str, servers: str, topic: str, client_id: str = "chronoweave-traces") -> None:
    """Publish busy time per trace to a Kafka topic, keyed by the trace's root id."""
    kafka_sink(trace_results_publish(spark, data_dir).select("key", "value"), servers, topic, client_id=client_id)


# --- jobs that write tables --------------------------------------------------

def busy_time_job(spark: SparkSession, data_dir: str, out_dir: str, show: bool = True) -> dict[str, str]:
    """Run the busy time report end to end and write its tables.

    Writes ``busy_time`` (the result), ``unreadable_lines`` (lines that are
    not JSON objects or lack ids) and ``invalid_spans`` (spans that cannot be
    measured) under ``out_dir`` and prints the result without cutting cells.
    """
    lines = span_lines(spark, data_dir)
    events, bad = sp.read_span_events(lines)
    no_ids = events.filter(F.col("root_id").isNull() | F.col("span_id").isNull()).join(
        lines.select("line_no", "line"), "line_no").select("line_no", "received_at", "line")
    assembled = sp.assemble_spans(sp.identified(events)).withColumn("reason", sp.span_reason())
    paths = {
        "unreadable_lines": f"{out_dir}/unreadable_lines",
        "invalid_spans": f"{out_dir}/invalid_spans",
        "busy_time": f"{out_dir}/busy_time",
    }
    write_table(bad.unionByName(no_ids), paths["unreadable_lines"])
    write_table(assembled.filter(F.col("reason").isNotNull()), paths["invalid_spans"])
    busy = iv.covered_length(assembled.filter(F.col("reason").isNull()), "root_id", "start", "end")
    write_table(busy.select("root_id", F.col("covered_length").alias("busy_time")), paths["busy_time"])
    if show:
        preview(spark.read.parquet(paths["busy_time"]))
    return paths


