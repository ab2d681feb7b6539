"""Batch jobs over hotel parking events, results and tagged service logs.

Tables: ``parking_ins`` and ``parking_outs`` (Kafka records with JSON
payloads), ``parking_results`` (result logs with dotted keys) and
``tagged_lines`` (service log lines with ``<key=value>`` tags).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from chronoweave.functions.json import apply_json_schema, with_parsed, iso_date, log_time_utc
from chronoweave.functions.tags import extract_tags, tag_value
from chronoweave.functions.times import millis_between, utc_date
from chronoweave.operators import intervals as iv
from chronoweave.operators import parking as pk
from chronoweave.operators.joins import null_safe_join
from chronoweave.operators.ordering import with_position
from chronoweave.session import read_table
from chronoweave.sources.kafka import in_time_order, kafka_sink

QUANTILE_ACCURACY = 10_000
# Offsets, in seconds, of the out events generated for each in event.
FAN_OUT_OFFSETS = [-2, 0, 10, 29]

# Parking result log record; dotted JSON keys become snake_case columns.
PARKING_RESULT_SCHEMA = T.StructType(
    [
        T.StructField("level", T.StringType()),
        T.StructField("time", T.StringType()),
        T.StructField("msg", T.StringType()),
        T.StructField("token", T.StringType()),
        T.StructField("in_time", T.StringType()),
        T.StructField("out_time", T.StringType()),
        T.StructField("hotel", T.StringType()),
        T.StructField("supplier", T.StringType()),
        T.StructField("channel", T.StringType()),
        T.StructField("advance_day", T.LongType()),
        T.StructField("check_in", T.StringType()),
        T.StructField("parking_time", T.LongType()),
    ]
)
RESULT_KEYS = {"in_time": "in.time", "out_time": "out.time", "advance_day": "advance.day",
               "check_in": "check.in", "parking_time": "parking.time"}


def _typed(spark: SparkSession, data_dir: str, side: str) -> DataFrame:
    name = "parking_ins" if side == "in" else "parking_outs"
    return pk.typed_events(read_table(spark, data_dir, name), side)


def ins(spark: SparkSession, data_dir: str) -> DataFrame:
    return _typed(spark, data_dir, "in").filter("_is_object").drop("_is_object")


def outs(spark: SparkSession, data_dir: str) -> DataFrame:
    return _typed(spark, data_dir, "out").filter("_is_object").drop("_is_object")


def parking_events_typed(spark: SparkSession, data_dir: str) -> DataFrame:
    """In and out records of both topics as one typed table."""
    return ins(spark, data_dir).unionByName(outs(spark, data_dir)).select(*pk.TYPED_COLUMNS)


def parking_events_unreadable(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records of either topic whose payload is not a JSON object."""
    parts = []
    for name in ("parking_ins", "parking_outs"):
        r = read_table(spark, data_dir, name)
        t = pk.typed_events(r, "in" if name == "parking_ins" else "out")
        parts.append(t.filter(~F.col("_is_object")).select("topic", "partition", "offset"))
    return parts[0].unionByName(parts[1])


def parking_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each out event matched to its token's first in event."""
    return pk.match_parking(pk.first_in_events(ins(spark, data_dir)), outs(spark, data_dir))


def parking_token_fanout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per token's in event, how many out events it produced and how their parking times spread.

    Hotel, supplier and in time come from the token's first in event, so they
    are constant per token.  Out events are added up per token and instant
    before they meet the in event, so repeated instants of a token travel
    once.  Returns ``token, hotel, supplier, in_time, n_outs, first_out,
    last_out, min_parking_time, max_parking_time, avg_parking_time``.
    """
    instants = pk.usable_outs(outs(spark, data_dir)).groupBy("token", "event_time").agg(F.count(F.lit(1)).alias("n"))
    t = instants.join(pk.first_in_events(ins(spark, data_dir)), "token")
    t = t.withColumn("parking_time", millis_between("event_time", "in_time"))
    return t.groupBy("token", "hotel", "supplier", "in_time").agg(
        F.sum("n").alias("n_outs"),
        F.min("event_time").alias("first_out"),
        F.max("event_time").alias("last_out"),
        F.min("parking_time").alias("min_parking_time"),
        F.max("parking_time").alias("max_parking_time"),
        (F.sum(F.col("n") * F.col("parking_time")) / F.sum("n")).alias("avg_parking_time"),
    )


PARKING_TIME_BOUND_MS = 15_000


def parking_time_over_bound(spark: SparkSession, data_dir: str, bound_ms: int = PARKING_TIME_BOUND_MS) -> DataFrame:
    """Per supplier and channel, how many parking times exceed ``bound_ms`` and what share that is.

    A service-level report over the matched out events; the counts combine
    map-side.  Returns ``supplier, channel, n, n_over, over_share, bound_ms``.
    """
    t = parking_times(spark, data_dir)
    g = t.groupBy("supplier", "channel").agg(
        F.count(F.lit(1)).alias("n"),
        F.count(F.when(F.col("parking_time") > F.lit(bound_ms), 1)).alias("n_over"),
    )
    return g.select(
        "supplier", "channel", "n", "n_over", (F.col("n_over") / F.col("n")).alias("over_share"),
        F.lit(bound_ms).cast("bigint").alias("bound_ms"),
    )


HOUR_MICROS = 3_600_000_000


def hotel_parking_peaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per hotel and hour, the most cars parked at one instant and the first instant that reaches it.

    A car's stay runs from its token's first in event to the token's last out
    event at or after it; out events earlier than the in event are not stays.
    Stays are cut at hour boundaries (closed pieces, the last one ending a
    microsecond before the next hour), so a car parked across a boundary
    counts in both hours.  The depth comes from the bucketed sweep, so a hotel
    that holds most of the traffic never gathers its instants in one task, and
    the peak is a struct maximum combined map-side.  Returns ``hotel, hour,
    peak, peak_at, n_stays``.
    """
    last = pk.usable_outs(outs(spark, data_dir)).groupBy("token").agg(F.max("event_time").alias("out_time"))
    stays = pk.first_in_events(ins(spark, data_dir)).join(last, "token").filter("out_time >= in_time")
    s, e, H = F.unix_micros("in_time"), F.unix_micros("out_time"), F.lit(HOUR_MICROS)
    hours = F.sequence(F.floor(s / H), F.floor(e / H))
    cut = stays.select("hotel", s.alias("_s"), e.alias("_e"), F.explode(hours).alias("_h"))
    pieces = cut.select(
        "hotel",
        F.timestamp_micros(F.col("_h") * H).alias("hour"),
        F.timestamp_micros(F.greatest("_s", F.col("_h") * H)).alias("start"),
        F.timestamp_micros(F.least("_e", (F.col("_h") + 1) * H - 1)).alias("end"),
    )
    depth = iv.depth_profile(pieces, ["hotel", "hour"], "start", "end")
    peak = depth.groupBy("hotel", "hour").agg(
        F.max(F.struct("open_count", (-F.unix_micros("t")).alias("neg_t"))).alias("_p")
    )
    n = pieces.groupBy("hotel", "hour").agg(F.count(F.lit(1)).alias("n_stays"))
    return null_safe_join(peak, n, ["hotel", "hour"]).select(
        "hotel", "hour", F.col("_p.open_count").alias("peak"),
        F.timestamp_micros(-F.col("_p.neg_t")).alias("peak_at"), "n_stays",
    )


def parking_unmatched_outs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per token, the out events that have no in event."""
    first = pk.first_in_events(ins(spark, data_dir)).select("token")
    per_token = pk.usable_outs(outs(spark, data_dir)).groupBy("token").agg(
        F.count(F.lit(1)).alias("n_outs"), F.min("event_time").alias("first_out"),
        F.max("event_time").alias("last_out"),
    )
    return per_token.join(first, "token", "left_anti")


def parking_time_stats_by_hotel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per supplier and hotel, counts and exact parking time statistics."""
    t = parking_times(spark, data_dir)
    p = F.col("parking_time")
    return t.groupBy("supplier", "hotel").agg(
        F.count(F.lit(1)).alias("n"), F.countDistinct("token").alias("n_tokens"),
        F.count(F.when(p < 0, 1)).alias("n_early"), F.avg(p).alias("avg_parking_time"),
        F.min(p).alias("min_parking_time"), F.max(p).alias("max_parking_time"),
    )


def parking_time_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median and 95th percentile per supplier and channel."""
    t = parking_times(spark, data_dir)
    q = F.percentile_approx("parking_time", [0.5, 0.95], QUANTILE_ACCURACY)
    return t.groupBy("supplier", "channel").agg(F.count(F.lit(1)).alias("n"), q.alias("_q")).select(
        "supplier", "channel", "n", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p95")
    )


def parking_outs_event_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Out events in out_time order with a gap-free position."""
    o = outs(spark, data_dir).filter(F.col("event_time").isNotNull()).select(
        "partition", "offset", "token", F.col("event_time").alias("out_time")
    )
    return with_position(o, ["out_time", "partition", "offset"]).select(
        "position", "partition", "offset", "token", "out_time"
    )


def parking_outs_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Out events as unkeyed UTF-8 JSON records, with their source coordinates."""
    o = pk.usable_outs(outs(spark, data_dir)).withColumnRenamed("event_time", "out_time")
    return o.select(
        F.col("partition").alias("source_partition"), F.col("offset").alias("source_offset"),
        F.lit(None).cast("binary").alias("key"), pk.parking_json().alias("value"),
    )


def publish_outs(
    spark: SparkSession, data_dir: str, servers: str, topic: str, partitions: int, client_id: str = "chronoweave-parking"
) -> None:
    """Publish the out events to a Kafka topic of ``partitions`` partitions, gzip-compressed, each partition by out time."""
    o = pk.usable_outs(outs(spark, data_dir)).withColumnRenamed("event_time", "out_time").withColumnRenamed("partition", "source_partition")
    ordered = in_time_order(o, "out_time", partitions, "source_partition", "offset")
    kafka_sink(ordered.select(F.lit(None).cast("binary").alias("key"), pk.parking_json().alias("value"), "partition"), servers, topic, client_id=client_id)


def fan_out_parking_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each token's first in event expanded into shifted out events."""
    first = pk.first_in_events(ins(spark, data_dir))
    fo = pk.fan_out_events(first, "in_time", FAN_OUT_OFFSETS, keep=("token", "supplier", "hotel", "check_in"))
    return fo.select("token", "position", "offset_s", "out_time", "supplier", "hotel", "check_in")


def tagged_lines_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    """The tags of each service log line as a map."""
    t = read_table(spark, data_dir, "tagged_lines")
    return t.select("line_no", "logged_at", "host", extract_tags("line").alias("tags"))


def parking_from_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parking times from tagged in and out service log lines.

    Each needed tag is read straight from the line, so no tag map is built
    (a pushed-down filter on the process tag would otherwise build it twice).
    """
    t = read_table(spark, data_dir, "tagged_lines")
    line = F.col("line")
    proc = tag_value(line, "process")
    in_lines = t.select(
        "line_no", tag_value(line, "token").alias("token"), log_time_utc(tag_value(line, "in.time")).alias("in_time"),
        tag_value(line, "supplier").alias("supplier"), tag_value(line, "hotel").alias("hotel"),
        iso_date(tag_value(line, "check.in")).alias("check_in"), proc.alias("process"),
    ).filter((F.col("process") == "ParkingInTime") & F.col("token").isNotNull() & F.col("in_time").isNotNull())
    first = in_lines.groupBy("token").agg(
        F.min(F.struct("in_time", "line_no", "supplier", "hotel", "check_in")).alias("_f")
    ).select("token", "_f.in_time", "_f.supplier", "_f.hotel", "_f.check_in")
    out_lines = t.select(
        "line_no", tag_value(line, "token").alias("token"),
        log_time_utc(tag_value(line, "out.time")).alias("out_time"),
        tag_value(line, "channel").alias("channel"), proc.alias("process"),
    ).filter((F.col("process") == "ParkingOutTime") & F.col("token").isNotNull() & F.col("out_time").isNotNull())
    j = out_lines.join(first, "token")
    return j.select(
        "line_no", "token", "hotel", "supplier", "channel", "in_time", "out_time",
        millis_between("out_time", "in_time").alias("parking_time"),
        F.datediff("check_in", utc_date("in_time")).cast("int").alias("advance_day"),
    )


def _results(spark: SparkSession, data_dir: str) -> DataFrame:
    r = read_table(spark, data_dir, "parking_results")
    cols = apply_json_schema(F.col("value"), PARKING_RESULT_SCHEMA, strict=False, renames=RESULT_KEYS)
    p = with_parsed(r, ["line_no"], cols)
    return p.select(
        "line_no", "_is_object", "level", log_time_utc("time").alias("time"), "msg", "token",
        log_time_utc("in_time").alias("in_time"), log_time_utc("out_time").alias("out_time"),
        "hotel", "supplier", "channel", F.col("advance_day").try_cast("int").alias("advance_day"),
        iso_date("check_in").alias("check_in"), "parking_time",
    )


def read_parking_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parking result log lines as a typed table."""
    return _results(spark, data_dir).filter("_is_object").drop("_is_object")


def parking_results_unreadable(spark: SparkSession, data_dir: str) -> DataFrame:
    """Result log lines that are not JSON objects."""
    ok = _results(spark, data_dir).filter(~F.col("_is_object")).select("line_no")
    return read_table(spark, data_dir, "parking_results").join(ok, "line_no", "left_semi")


def parking_results_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Result records whose logged parking time disagrees with their times."""
    r = read_parking_results(spark, data_dir).filter(
        F.col("in_time").isNotNull() & F.col("out_time").isNotNull() & F.col("parking_time").isNotNull()
    )
    exp = millis_between("out_time", "in_time")
    return r.select("line_no", "token", "parking_time", exp.alias("expected_ms")).withColumn(
        "diff_ms", F.col("parking_time") - F.col("expected_ms")
    ).filter(F.col("diff_ms") != 0)


def parking_results_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per UTC day of in_time, supplier and channel: counts and time statistics."""
    r = read_parking_results(spark, data_dir).filter(
        F.col("in_time").isNotNull() & F.col("parking_time").isNotNull()
    )
    p = F.col("parking_time")
    return r.groupBy(utc_date("in_time").alias("day"), "supplier", "channel").agg(
        F.count(F.lit(1)).alias("n"), F.count(F.when(p < 0, 1)).alias("n_early"),
        F.avg(p).alias("avg_parking_time"), F.min(p).alias("min_parking_time"),
        F.max(p).alias("max_parking_time"),
    )


JOBS = {
    "parking_events_typed": parking_events_typed,
    "parking_times": parking_times,
    "parking_token_fanout": parking_token_fanout,
    "hotel_parking_peaks": hotel_parking_peaks,
    "parking_time_over_bound": parking_time_over_bound,
    "parking_unmatched_outs": parking_unmatched_outs,
    "parking_time_stats_by_hotel": parking_time_stats_by_hotel,
    "parking_time_quantiles": parking_time_quantiles,
    "parking_outs_event_order": parking_outs_event_order,
    "parking_outs_publish": parking_outs_publish,
    "fan_out_parking_events": fan_out_parking_events,
    "tagged_lines_tags": tagged_lines_tags,
    "parking_from_tags": parking_from_tags,
    "read_parking_results": read_parking_results,
    "parking_results_check": parking_results_check,
    "parking_results_daily": parking_results_daily,
}
