"""Publishing keyed messages to a topic."""

from __future__ import annotations

from pyspark.sql import DataFrame


def write_kafka(messages: DataFrame, bootstrap_servers: str, topic: str = "transactions", **options: str) -> None:
    """Write ``(msg_key, msg_value)`` rows to a Kafka topic with acknowledgement from all
    replicas (needs the spark-sql-kafka connector on the classpath). The key decides
    the topic partition, so one user's events stay in order in one partition."""
    writer = (
        messages.selectExpr("msg_key AS key", "msg_value AS value")
        .write.format("kafka")
        .option("kafka.bootstrap.servers", bootstrap_servers)
        .option("topic", topic)
        .option("kafka.acks", "all")
    )
    for key, value in options.items():
        writer = writer.option(key, value)
    writer.save()
