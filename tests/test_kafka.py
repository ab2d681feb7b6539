"""Options given to the Kafka connector, recorded without a broker; sending and receiving is not tested here."""

from unittest.mock import MagicMock

from chronoweave.sources import kafka


def options(chain) -> dict:
    """The options set on a reader or writer whose calls return itself."""
    return {c.args[0]: c.args[1] for c in chain.option.call_args_list}


def recorder():
    chain = MagicMock()
    chain.option.return_value = chain.format.return_value = chain
    return chain


def test_source_options():
    spark, reader = MagicMock(), recorder()
    spark.readStream = spark.read = reader
    kafka.kafka_source(spark, "host:1", "logs", "earliest", failOnDataLoss="false")
    reader.format.assert_called_with("kafka")
    assert options(reader) == {
        "kafka.bootstrap.servers": "host:1", "subscribe": "logs", "startingOffsets": "earliest", "failOnDataLoss": "false",
    }


def test_sink_options():
    df, writer = MagicMock(), recorder()
    df.write = writer
    kafka.kafka_sink(df, "host:1", "outs", client_id="me")
    assert options(writer) == {
        "kafka.bootstrap.servers": "host:1", "topic": "outs", "kafka.compression.type": "gzip", "kafka.client.id": "me",
    }
    writer.save.assert_called_once()
