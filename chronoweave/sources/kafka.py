"""Kafka sources and sinks, and Kafka-shaped tables read as streams.

A real deployment needs Spark's Kafka connector on the classpath
(``org.apache.spark:spark-sql-kafka-0-10_2.13``); connection settings are
always parameters.  Kafka-shaped Parquet tables (``key, value, topic,
partition, offset, timestamp, timestampType``) can stand in for a topic: they
stream through the file source with the same columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from chronoweave.operators.records import KAFKA_SCHEMA
from chronoweave.sources.files import stream_table


def kafka_source(spark: SparkSession, servers: str, topic: str, starting_offsets: str | None = None,
                 **options) -> DataFrame:
    """Subscribe to one topic as a stream of Kafka records."""
    r = spark.readStream.format("kafka").option("kafka.bootstrap.servers", servers).option("subscribe", topic)
    if starting_offsets:
        r = r.option("startingOffsets", starting_offsets)
    for k, v in options.items():
        r = r.option(k, v)
    return r.load()


def kafka_batch_source(spark: SparkSession, servers: str, topic: str, **options) -> DataFrame:
    """Read a topic's retained records as a batch DataFrame."""
    r = spark.read.format("kafka").option("kafka.bootstrap.servers", servers).option("subscribe", topic)
    for k, v in options.items():
        r = r.option(k, v)
    return r.load()


def _producer_options(client_id: str | None, compression: str | None) -> dict[str, str]:
    opts = {}
    if compression:
        opts["kafka.compression.type"] = compression
    if client_id:
        opts["kafka.client.id"] = client_id
    return opts


def kafka_sink(df: DataFrame, servers: str, topic: str, client_id: str | None = None,
               compression: str | None = "gzip", **options) -> None:
    """Publish a batch DataFrame with ``value`` (and optional ``key`` and ``partition``) columns."""
    w = df.write.format("kafka").option("kafka.bootstrap.servers", servers).option("topic", topic)
    for k, v in {**_producer_options(client_id, compression), **options}.items():
        w = w.option(k, v)
    w.save()


def in_time_order(records: DataFrame, time: str, partitions: int, *tiebreak: str) -> DataFrame:
    """Records with the Kafka ``partition`` each will go to, such that every partition is written by time.

    A topic keeps the order of writing within a partition only.  So each of its
    ``partitions`` partitions gets one writing task, which sends its records by
    ``time``, then ``tiebreak``.  Records are dealt out by a hash of both, which
    keeps the partitions equal in size.
    """
    dealt = records.withColumn("partition", F.pmod(F.xxhash64(time, *tiebreak), F.lit(partitions)).cast("int"))
    return dealt.repartitionById(partitions, "partition").sortWithinPartitions(time, *tiebreak)


def kafka_stream_sink(stream: DataFrame, servers: str, topic: str, checkpoint: str,
                      client_id: str | None = None, compression: str | None = "gzip",
                      **options) -> DataStreamWriter:
    """A stream writer that publishes ``key``/``value`` rows to a topic."""
    w = (stream.writeStream.format("kafka").option("kafka.bootstrap.servers", servers)
         .option("topic", topic).option("checkpointLocation", checkpoint))
    for k, v in {**_producer_options(client_id, compression), **options}.items():
        w = w.option(k, v)
    return w


def kafka_table_stream(spark: SparkSession, data_dir: str, name: str, max_files: int | None = None) -> DataFrame:
    """Stream a Kafka-shaped Parquet table of a data folder."""
    return stream_table(spark, data_dir, name, KAFKA_SCHEMA, max_files)
