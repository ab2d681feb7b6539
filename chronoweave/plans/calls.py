"""Batch jobs over span lines that name their caller (``call_lines``).

A span is one ``(root_id, span_id)`` with its least start, greatest end, and
least parent and service name.  Its parent is the span of the same trace that
it names; a parent that was never logged counts as none.  Times are taken as
whole microseconds, so that calls that touch leave no time between them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from chronoweave.functions.intervals import interval_valid
from chronoweave.operators import intervals as iv
from chronoweave.operators import spans as sp
from chronoweave.operators.asof import as_of
from chronoweave.operators.trees import chain_members, tree_positions
from chronoweave.functions.json import apply_json_schema, with_parsed
from chronoweave.session import read_table, written

CALL_SCHEMA = T.StructType([*sp.SPAN_EVENT_SCHEMA.fields, T.StructField("parent_id", T.StringType()), T.StructField("service", T.StringType())])


def call_spans(lines: DataFrame) -> DataFrame:
    """One row per span of ``lines(line)``: ``root_id, span_id, parent_id, service, start, end``, times in microseconds."""
    events = with_parsed(lines, (), apply_json_schema("line", CALL_SCHEMA)).filter("_is_object")
    spans = sp.assemble_spans(sp.identified(events), extra={"parent_id": F.min("parent_id"), "service": F.min("service")})
    return spans.select("root_id", "span_id", "parent_id", "service", *[F.round(F.col(x) * 1_000_000).cast("long").alias(x) for x in ("start", "end")])


def linked_spans(spans: DataFrame) -> DataFrame:
    """Spans with a number, ``node``, and the number and times of their parent: ``parent, parent_start, parent_end``.

    Both steps are written down, as the numbers must not change.
    """
    numbered = written(spans.withColumn("node", F.monotonically_increasing_id()), "linked_spans")
    parents = numbered.select(
        "root_id", F.col("span_id").alias("parent_id"), F.col("node").alias("parent"), F.col("start").alias("parent_start"), F.col("end").alias("parent_end")
    )
    return written(numbered.join(parents, ["root_id", "parent_id"], "left"), "linked_spans")


def span_tree(linked: DataFrame) -> DataFrame:
    """Depth, descendants and own time of every span of :func:`linked_spans`."""
    start, end = F.greatest("start", "parent_start"), F.least("end", "parent_end")
    shared = linked.filter(interval_valid("start", "end") & interval_valid("parent_start", "parent_end")).select(F.col("parent").alias("node"), start.alias("start"), end.alias("end"))
    waited = iv.covered_length(shared.filter("start < end"), "node", "start", "end")
    places = tree_positions(linked, "node", "parent").drop("root")
    own = F.when(interval_valid("start", "end") & F.col("depth").isNotNull(), (F.col("end") - F.col("start") - F.coalesce("covered_length", F.lit(0))) / 1e6)
    rows = linked.join(places, "node").join(waited, "node", "left")
    return rows.select("root_id", "span_id", "parent_id", "service", "depth", "n_descendants", own.alias("self_time"))


def critical_paths(linked: DataFrame) -> DataFrame:
    """The spans of :func:`linked_spans` that decided how long their trace took.

    A span is walked from its end to its start.  It last waited for the child
    that ended last; before that child's start, for the one that had ended last
    by then; and so on.  So each child has one sibling that comes next, and the
    children waited for are the chain that begins with the last one of all.
    Spans whose callers are all in such chains, up to the top, are on the path.
    """
    valid = linked.filter(interval_valid("start", "end"))
    inside = valid.filter("end > start AND parent != node AND start >= parent_start AND end <= parent_end")
    # Of children with the same end only the first by start and id can be waited for.
    first = F.min(F.struct("start", "span_id", "node"))
    children = inside.groupBy("parent", "end").agg(first.alias("c")).select("parent", "end", "c.start", "c.node")
    last = children.groupBy("parent").agg(F.max_by("node", "end").alias("node"))
    ended = children.select("parent", F.col("end").alias("at"), F.col("node").alias("next"))
    links = as_of(children.select("parent", F.col("start").alias("at"), "node"), ended, "parent", "at", "next")
    waited = valid.join(chain_members(links, last, "node", "next"), "node").select("node", "parent", "start", "end")
    times = waited.groupBy(F.col("parent").alias("node")).agg(F.sum(F.col("end") - F.col("start")).alias("waiting"))
    tops = valid.filter("parent IS NULL").select("node", "parent", "start", "end")
    path = tree_positions(tops.unionByName(waited), "node", "parent", sizes=False).filter("root IS NOT NULL").select("node", "root")
    top_ids = tops.select(F.col("node").alias("root")).join(valid.select(F.col("node").alias("root"), F.col("span_id").alias("top_id")), "root")
    own = (F.col("end") - F.col("start") - F.coalesce("waiting", F.lit(0))) / 1e6
    rows = valid.join(path, "node").join(times, "node", "left").join(top_ids, "root")
    return rows.select("root_id", "span_id", "top_id", "service", own.alias("path_time")).filter("path_time > 0")


def trace_span_tree(spark: SparkSession, data_dir: str) -> DataFrame:
    """The call tree of every trace: each span's depth, spans below it, and seconds in which no child ran.

    Returns ``root_id, span_id, parent_id, service, depth, n_descendants,
    self_time``; the last three are NULL where parents form a cycle, and the
    last one too for spans without usable times.
    """
    return span_tree(linked_spans(call_spans(read_table(spark, data_dir, "call_lines"))))


def trace_critical_path(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per trace, the spans that decided how long it took and the seconds each added.

    Returns ``root_id, span_id, top_id, service, path_time``.  The times of the
    spans below one top add up to its length.
    """
    return critical_paths(linked_spans(call_spans(read_table(spark, data_dir, "call_lines"))))


def service_dependencies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which service calls which, how often, in how many traces, and the mean seconds of a call.

    Calls are added up per caller span and service first, so a span with very
    many calls meets them as a few rows.  Spans without a service are a group
    of their own.  Returns ``caller, callee, n_calls, n_traces, avg_time``.
    """
    spans = call_spans(read_table(spark, data_dir, "call_lines"))
    length = F.when(interval_valid("start", "end"), F.col("end") - F.col("start"))
    calls = spans.filter("parent_id IS NOT NULL AND parent_id != span_id").groupBy("root_id", F.col("parent_id").alias("span_id"), F.col("service").alias("callee")).agg(
        F.count("*").alias("n"), F.count(length).alias("timed"), F.sum(length).alias("time")
    )
    callers = spans.select("root_id", "span_id", F.col("service").alias("caller"))
    per_trace = calls.join(callers, ["root_id", "span_id"]).groupBy("caller", "callee", "root_id").agg(*[F.sum(x).alias(x) for x in ("n", "timed", "time")])
    return per_trace.groupBy("caller", "callee").agg(
        F.sum("n").alias("n_calls"), F.count("*").alias("n_traces"), (F.sum("time") / F.sum("timed") / 1e6).alias("avg_time")
    )
