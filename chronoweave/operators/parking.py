"""Hotel parking events: typed records, in/out matching and fan-out.

An "in" event opens a parking stay for a token; "out" events for the same
token follow (or precede, when clocks or retries disagree).  Parking time is
the out time minus the in time in milliseconds; ``advance_day`` is how many
days ahead of the in day the stay was booked (``check_in`` minus the UTC date
of the in time).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from chronoweave.functions.intervals import epoch_seconds
from chronoweave.functions.json import apply_json_schema, utf8_text, with_parsed
from chronoweave.functions.times import add_seconds, millis_between, utc_date

# Payload of an in event on its topic.
PARKING_IN_SCHEMA = T.StructType(
    [
        T.StructField("process", T.StringType()),
        T.StructField("supplier", T.StringType()),
        T.StructField("hotel", T.StringType()),
        T.StructField("in_time", T.DoubleType()),
        T.StructField("token", T.StringType()),
        T.StructField("check_in", T.DateType()),
    ]
)

# Payload of an out event on its topic.
PARKING_OUT_SCHEMA = T.StructType(
    [
        T.StructField("process", T.StringType()),
        T.StructField("supplier", T.StringType()),
        T.StructField("channel", T.StringType()),
        T.StructField("hotel", T.StringType()),
        T.StructField("out_time", T.DoubleType()),
        T.StructField("token", T.StringType()),
        T.StructField("check_in", T.DateType()),
    ]
)

TYPED_COLUMNS = ["topic", "partition", "offset", "side", "process", "supplier", "channel",
                 "hotel", "token", "event_time", "check_in"]


def _epoch_time(seconds: Column) -> Column:
    return F.timestamp_micros(F.round(seconds * F.lit(1_000_000)).try_cast("long"))


def typed_events(records: DataFrame, side: str) -> DataFrame:
    """Parse one topic's records (``side`` 'in' or 'out'); adds ``_is_object``."""
    schema = PARKING_IN_SCHEMA if side == "in" else PARKING_OUT_SCHEMA
    time_field = "in_time" if side == "in" else "out_time"
    cols = apply_json_schema(utf8_text("value"), schema, strict=False)
    parsed = with_parsed(records, ("topic", "partition", "offset"), cols)
    if side == "in":
        parsed = parsed.withColumn("channel", F.lit(None).cast("string"))
    return parsed.select(
        "topic", "partition", "offset", F.lit(side).alias("side"), "process", "supplier", "channel",
        "hotel", "token", _epoch_time(F.col(time_field)).alias("event_time"), "check_in", "_is_object",
    )


def first_in_events(ins: DataFrame) -> DataFrame:
    """Per token, the in event with the least time (ties: partition, offset).

    A struct minimum keeps it map-side combinable, so a token with many in
    events never gathers them in one task.
    """
    usable = ins.filter(F.col("token").isNotNull() & F.col("event_time").isNotNull())
    first = usable.groupBy("token").agg(
        F.min(F.struct("event_time", "partition", "offset", "hotel", "supplier", "check_in")).alias("_f")
    )
    return first.select(
        "token", F.col("_f.event_time").alias("in_time"), F.col("_f.partition").alias("in_partition"),
        F.col("_f.offset").alias("in_offset"), F.col("_f.hotel").alias("hotel"),
        F.col("_f.supplier").alias("supplier"), F.col("_f.check_in").alias("check_in"),
    )


def usable_outs(outs: DataFrame) -> DataFrame:
    return outs.filter(F.col("token").isNotNull() & F.col("event_time").isNotNull())


def match_parking(first_ins: DataFrame, outs: DataFrame) -> DataFrame:
    """Every usable out event with its token's in event and derived times."""
    o = usable_outs(outs).select(
        F.col("partition").alias("out_partition"), F.col("offset").alias("out_offset"), "token",
        "channel", F.col("event_time").alias("out_time"),
    )
    j = o.join(first_ins, "token")
    return j.select(
        "out_partition", "out_offset", "token", "hotel", "supplier", "channel", "in_time", "out_time",
        millis_between("out_time", "in_time").alias("parking_time"),
        F.datediff("check_in", utc_date("in_time")).cast("int").alias("advance_day"),
    )


def fan_out_events(df: DataFrame, time: str, offsets: Sequence[int] | Column, keep: Sequence[str] = ()) -> DataFrame:
    """Expand each parent event into children shifted by ``offsets`` seconds.

    Adds ``position`` (index in the offsets list), ``offset_s`` and
    ``out_time = time + offset_s``; ``keep`` columns are inherited.
    """
    arr = offsets if isinstance(offsets, Column) else F.array(*[F.lit(int(x)) for x in offsets])
    ex = df.select(*keep, time, F.posexplode(arr).alias("position", "offset_s"))
    return ex.select(
        *keep, F.col("position").cast("int").alias("position"), F.col("offset_s").cast("int").alias("offset_s"),
        add_seconds(time, F.col("offset_s")).alias("out_time"),
    )


def parking_json(process="process", supplier="supplier", channel="channel", hotel="hotel",
                 out_time="out_time", token="token", check_in="check_in") -> Column:
    """An out event as UTF-8 JSON: times as epoch seconds, dates as ISO text, NULL fields as null."""
    seconds = epoch_seconds(out_time).cast("decimal(20,6)")
    body = F.struct(
        F.col(process).alias("process"), F.col(supplier).alias("supplier"), F.col(channel).alias("channel"),
        F.col(hotel).alias("hotel"), seconds.alias("out_time"), F.col(token).alias("token"),
        F.date_format(check_in, "yyyy-MM-dd").alias("check_in"),
    )
    return F.encode(F.to_json(body, {"ignoreNullFields": "false"}), "UTF-8")
