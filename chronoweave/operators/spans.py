"""Span operators: read span event lines, pair them into spans, split back.

A span event line is a JSON object with ``root_id``, ``span_id`` and either
``start`` or ``end`` (epoch seconds).  A trace is the bag of spans sharing a
``root_id``; spans have no parent links.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from chronoweave.functions.json import apply_json_schema, with_parsed

# Declared schema of one span event line; ids must be JSON strings and the
# endpoints JSON numbers, anything else reads as missing.
SPAN_EVENT_SCHEMA = T.StructType(
    [
        T.StructField("root_id", T.StringType()),
        T.StructField("span_id", T.StringType()),
        T.StructField("start", T.DoubleType()),
        T.StructField("end", T.DoubleType()),
    ]
)

SPAN_KEYS = ("root_id", "span_id")


def parse_span_lines(lines: DataFrame, line: str = "line", keep: tuple[str, ...] = ()) -> DataFrame:
    """Apply :data:`SPAN_EVENT_SCHEMA` to each line; adds ``_is_object``."""
    return with_parsed(lines, keep, apply_json_schema(F.col(line), SPAN_EVENT_SCHEMA))


def read_span_events(
    lines: DataFrame, line: str = "line", keep: tuple[str, ...] = ("line_no", "received_at")
) -> tuple[DataFrame, DataFrame]:
    """Typed span events, and the lines that are not JSON objects.

    Returns ``(events, unreadable)``; ``events`` has ``keep`` columns plus the
    schema's fields, ``unreadable`` the ``keep`` columns and the raw line.
    """
    parsed = parse_span_lines(lines, line, keep + (line,) if line not in keep else keep)
    events = parsed.filter("_is_object").drop("_is_object", *([line] if line not in keep else []))
    bad = parsed.filter(~F.col("_is_object")).select(*keep, line)
    return events, bad


def identified(events: DataFrame) -> DataFrame:
    """Events whose ``root_id`` and ``span_id`` are both present."""
    return events.filter(F.col("root_id").isNotNull() & F.col("span_id").isNotNull())


def assemble_spans(
    events: DataFrame, keys=SPAN_KEYS, start: str = "start", end: str = "end",
    extra: dict[str, Column] | None = None,
) -> DataFrame:
    """Pair start and end events into one interval per span.

    The start is the least start value and the end the greatest end value,
    ignoring NULLs, so repeated lines and arrival order do not matter; a
    missing half stays NULL.  ``n_lines`` counts the span's lines.  The
    aggregate combines map-side, so a span with many repeated lines costs one
    row per partition in the shuffle.
    """
    aggs = [
        F.min(start).alias("start"),
        F.max(end).alias("end"),
        F.count(F.lit(1)).alias("n_lines"),
    ]
    aggs += [c.alias(n) for n, c in (extra or {}).items()]
    return events.groupBy(*keys).agg(*aggs)


def span_reason(start: str = "start", end: str = "end") -> Column:
    """Why a span cannot be measured, or NULL when it can."""
    s, e = F.col(start), F.col(end)
    return (
        F.when(s.isNull() & e.isNull(), "no_times")
        .when(s.isNull(), "no_start")
        .when(e.isNull(), "no_end")
        .when(e < s, "reversed")
    )


def collect_intervals(
    spans: DataFrame, keys=("root_id",), start: str = "start", end: str = "end",
    fields: tuple[str, ...] = (), name: str = "time_pairs",
) -> DataFrame:
    """Gather each key's spans into one array of structs sorted by start, end.

    ``keys`` is a column name or a list of them.
    ``fields`` adds more struct fields after ``start`` and ``end`` (they take
    part in the sort order after them).
    """
    keys = [keys] if isinstance(keys, str) else list(keys)
    elem = F.struct(F.col(start).alias("start"), F.col(end).alias("end"), *[F.col(f) for f in fields])
    return spans.groupBy(*keys).agg(F.sort_array(F.collect_list(elem)).alias(name))


def spans_to_events(
    spans: DataFrame, keys=SPAN_KEYS, start: str = "start", end: str = "end"
) -> DataFrame:
    """Split each span into a 'start' event and an 'end' event (inverse of pairing).

    Missing halves give no event.
    """
    ev = F.explode(
        F.array(
            F.struct(F.lit("start").alias("kind"), F.col(start).alias("time")),
            F.struct(F.lit("end").alias("kind"), F.col(end).alias("time")),
        )
    )
    return (
        spans.select(*keys, ev.alias("_e"))
        .select(*keys, "_e.kind", "_e.time")
        .filter(F.col("time").isNotNull())
    )
