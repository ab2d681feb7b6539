"""Kafka-shaped records: decoding, payload parsing and de-duplication.

A record is identified by ``(topic, partition, offset)``; rows equal in those
columns are copies of one record (a landing that delivered it twice).
Redelivered records carry the same payload under another offset.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from chronoweave.functions.json import apply_json_schema, utf8_text

RECORD_ID = ("topic", "partition", "offset")

# Kafka source columns as Spark's Kafka connector delivers them.
KAFKA_SCHEMA = T.StructType(
    [
        T.StructField("key", T.BinaryType()),
        T.StructField("value", T.BinaryType()),
        T.StructField("topic", T.StringType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        T.StructField("timestamp", T.TimestampType()),
        T.StructField("timestampType", T.IntegerType()),
    ]
)

# The fixed four-field perf payload schema.
PERF_PAYLOAD_SCHEMA = T.StructType(
    [
        T.StructField("ip", T.StringType()),
        T.StructField("app_name", T.StringType()),
        T.StructField("message", T.StringType()),
        T.StructField("timestamp", T.TimestampType()),
    ]
)

# Payload fields a landed perf record keeps.
PERF_LANDED_SCHEMA = T.StructType(
    [
        T.StructField("ip", T.StringType()),
        T.StructField("app_name", T.StringType()),
        T.StructField("host", T.StringType()),
        T.StructField("level", T.StringType()),
        T.StructField("message", T.StringType()),
        T.StructField("timestamp", T.TimestampType()),
    ]
)


def distinct_records(df: DataFrame, id_cols: Sequence[str] = RECORD_ID) -> DataFrame:
    """One row per record id, for wide rows such as the raw payload.

    A sort-based aggregate on the id; columns a later step does not use are
    pruned from it.  Copies are equal in every column, so any copy will do.
    """
    return df.dropDuplicates(list(id_cols))


def distinct_fields(df: DataFrame, carry: Sequence[str] = ()) -> DataFrame:
    """One row per record id, for narrow rows: the id and a few fields derived from the record.

    Copies of a record are equal in every column, and so is anything parsed
    from them, so grouping on all columns leaves one row per id.  It is a
    hash aggregate, combined map-side, that shuffles only these columns:
    parse and project first, so the payload never crosses the network.

    Columns in ``carry`` (fixed-width ones: times, numbers, flags) ride along
    as aggregate values rather than grouping keys.  A later filter on them,
    such as the not-NULL test of a time window, then stays after the
    de-duplication instead of being pushed into the parse, where the parse
    would be repeated for it.  Columns must be groupable (no maps).
    """
    keys = [c for c in df.columns if c not in carry]
    if not carry:
        return df.distinct()
    return df.groupBy(*keys).agg(*[F.max(c).alias(c) for c in carry]).select(*df.columns)


def decode_value(df: DataFrame, col: str = "value", keep: Sequence[str] = RECORD_ID) -> DataFrame:
    """Payload bytes as UTF-8 text (invalid bytes become U+FFFD), other columns dropped."""
    return df.select(*keep, utf8_text(col).alias("value_text"))


def parse_payload(
    df: DataFrame, schema: T.StructType, col: str = "value", keep: Sequence[str] = RECORD_ID,
    time_name: str | None = None,
) -> DataFrame:
    """Decode and parse each payload with ``schema``, fields as top-level columns.

    String fields take the value's text (a number gives its digits); the
    timestamp field reads ISO text as UTC or a number as epoch seconds.
    Adds ``_is_object``; payloads that are NULL, not JSON or not an object
    give NULL fields.  ``time_name`` renames the schema's ``timestamp``.
    """
    cols = apply_json_schema(utf8_text(col), schema, strict=False)
    out = df.select(*keep, *cols)
    if time_name:
        out = out.withColumnRenamed("timestamp", time_name)
    return out


def landed_records(messages: DataFrame) -> DataFrame:
    """Kafka records as typed perf rows, with ``readable`` telling whether the payload is a JSON object.

    Only unreadable records keep their raw ``value``.
    """
    keep = (*RECORD_ID, "kafka_time", "value")
    p = parse_payload(messages.withColumnRenamed("timestamp", "kafka_time"), PERF_LANDED_SCHEMA, keep=keep, time_name="event_time")
    readable = F.coalesce("_is_object", F.lit(False))
    return p.withColumn("readable", readable).withColumn("value", F.when(~F.col("readable"), F.col("value"))).drop("_is_object")


def payload_digest(records: DataFrame, value: str = "value") -> DataFrame:
    """Replace the payload by its SHA-256 digest and length (NULL payload: NULL digest)."""
    rest = [c for c in records.columns if c != value]
    return records.select(*rest, F.sha2(F.col(value), 256).alias("_digest"), F.length(value).alias("_len"))


def first_copies(
    digested: DataFrame, order: Sequence[str] = ("timestamp", "partition", "offset"),
    keep: Sequence[str] = ("topic", "partition", "offset", "timestamp"),
) -> DataFrame:
    """Keep the first copy of every payload, with the number of copies.

    Copies are records with equal, non-NULL payload bytes.  Records come with
    a digest and length of the payload (see :func:`payload_digest`), so the
    shuffle carries 40 bytes per record instead of the payload; the first
    copy by ``order`` is taken with a struct minimum, which combines map-side,
    so a payload delivered very many times stays cheap.  NULL payloads are
    never copies of each other and each gives a row with ``n_copies`` 1.
    """
    order = list(order)
    rest = [c for c in keep if c not in order]
    nonnull = digested.filter(F.col("_digest").isNotNull())
    first = nonnull.groupBy("_digest", "_len").agg(
        F.min(F.struct(*order, *rest)).alias("_first"), F.count(F.lit(1)).alias("n_copies")
    )
    kept = first.select(*[F.col(f"_first.{c}").alias(c) for c in keep], "n_copies")
    nulls = digested.filter(F.col("_digest").isNull()).select(*keep, F.lit(1).cast("long").alias("n_copies"))
    return kept.unionByName(nulls)
